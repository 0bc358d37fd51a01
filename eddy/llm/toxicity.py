"""Toxicity scores from a factorization machine over hashed terms.

A document is the set of its hashed terms: its words and the beginnings of its words, so
that inflected forms of one stem share a term.  The machine adds a weight for each term and
an interaction for each pair of terms, which catches pairs that are toxic only together.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.llm.inputs import is_held_out, labelled_sample, read_corpus_table, stored

WORD = re.compile(r"[^\W\d_]+")
PREFIXES = range(3, 9)
#: Words whose terms a task remembers before it starts afresh.
REMEMBERED = 200_000


def word_terms(word: str) -> list[int]:
    """Hashed terms of one lower-case word: the whole word and its beginnings."""
    return [zlib.crc32(f"{word} ".encode())] + [zlib.crc32(word[:k].encode()) for k in PREFIXES if k <= len(word)]


def text_terms(text: str | None) -> set[int]:
    return {term for word in set(WORD.findall((text or "").lower())) for term in word_terms(word)}


@dataclass(frozen=True)
class FactorizationMachine:
    """Weights of the known terms; ``terms`` maps a hashed term to its row."""

    terms: dict[int, int]
    bias: float
    linear: np.ndarray  # one weight per term
    factors: np.ndarray  # terms x rank

    def score(self, rows: list[list[int]]) -> np.ndarray:
        """Probability of label 1 for documents given as rows of known terms."""
        out = np.full(len(rows), self.bias)
        for i, known in enumerate(rows):
            if known:
                v = self.factors[known]
                out[i] += self.linear[known].sum() + 0.5 * float((v.sum(axis=0) ** 2 - (v**2).sum(axis=0)).sum())
        return 1 / (1 + np.exp(-np.clip(out, -30, 30)))


def fit_factorization_machine(
    rows: list[list[int]], y: np.ndarray, terms: dict[int, int], rank: int = 4, steps: int = 250,
    rate: float = 0.05, decay: float = 1e-4, seed: int = 7,
) -> FactorizationMachine:
    """Fit the machine to 0/1 labels under the logistic loss with Adam steps over all rows."""
    x = np.zeros((len(rows), len(terms)), dtype=np.float32)
    for i, known in enumerate(rows):
        x[i, known] = 1
    share = np.clip(y.mean(), 1e-3, 1 - 1e-3)
    rng = np.random.default_rng(seed)
    params = [
        np.array([np.log(share / (1 - share))], dtype=np.float32),
        np.zeros(len(terms), dtype=np.float32),
        rng.normal(0, 0.01, (len(terms), rank)).astype(np.float32),
    ]
    first, second = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params]
    for step in range(1, steps + 1):
        bias, linear, factors = params
        summed = x @ factors
        out = bias[0] + x @ linear + 0.5 * ((summed**2).sum(axis=1) - x @ (factors**2).sum(axis=1))
        error = (1 / (1 + np.exp(-np.clip(out, -30, 30))) - y).astype(np.float32) / len(y)
        pull = x.T @ error
        grads = [
            np.array([error.sum()], dtype=np.float32),
            pull + decay * linear,
            x.T @ (error[:, None] * summed) - pull[:, None] * factors + decay * factors,
        ]
        for p, g, m, s in zip(params, grads, first, second):
            m += 0.1 * (g - m)
            s += 0.001 * (g * g - s)
            p -= rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.999**step)) + 1e-8)
    return FactorizationMachine(terms, float(params[0][0]), params[1].astype(float), params[2].astype(float))


def telling_terms(sample: DataFrame, max_terms: int, least_docs: int = 3) -> list[int]:
    """The terms that tell the classes apart most (likelihood ratio), at most ``max_terms``."""

    def counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            seen: tuple[Counter, Counter] = (Counter(), Counter())
            for text, label in zip(batch["text"], batch["label"]):
                seen[label].update(text_terms(text))
            terms = list(seen[0].keys() | seen[1].keys())
            yield pd.DataFrame({"term": terms, "clean": [seen[0][t] for t in terms], "toxic": [seen[1][t] for t in terms]})

    sizes = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    n0, n1 = sizes.get(0, 0), sizes.get(1, 0)
    if not n0 or not n1:
        return []
    by_term = sample.mapInPandas(counts, "term bigint, clean bigint, toxic bigint").groupBy("term").agg(
        F.sum("clean").alias("c"), F.sum("toxic").alias("t")
    )
    part = lambda seen, size: f"if({seen} = 0, 0D, {seen} * ln({seen} * {float(n0 + n1)}D / ((c + t) * {float(size)}D)))"
    absent = lambda seen, size: (
        f"if({size} - {seen} = 0, 0D, ({size} - {seen}) * ln(({size} - {seen}) * {float(n0 + n1)}D"
        f" / (({n0 + n1} - c - t) * {float(size)}D)))"
    )
    ratio = F.expr(" + ".join([part("c", n0), part("t", n1), absent("c", n0), absent("t", n1)]))
    best = by_term.where(f"c + t >= {least_docs}").select("term", ratio.alias("ratio")).where("ratio > 8")
    return [r["term"] for r in best.orderBy(F.desc("ratio"), "term").limit(max_terms).collect()]


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, max_rows: int = 20_000, max_terms: int = 512
) -> FactorizationMachine | None:
    """A machine learned from at most ``max_rows`` labelled documents outside the held-out third.

    Only the numbers of the known terms of each document reach the driver.  None when the
    labels do not tell two classes apart.
    """
    sample = stored(labelled_sample(docs, labels, "toxic", max_rows))
    terms = {t: i for i, t in enumerate(telling_terms(sample, max_terms))}
    if not terms:
        return None

    def known(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [sorted(terms[t] for t in text_terms(text) & terms.keys()) for text in batch["text"]]
            yield pd.DataFrame({"known": rows, "label": batch["label"]})

    rows = sample.mapInPandas(known, "known array<int>, label int").collect()
    return fit_factorization_machine([list(r["known"]) for r in rows], np.array([r["label"] for r in rows], dtype=float), terms)


def toxicity_score(text: Column, model: FactorizationMachine | None) -> Column:
    """The probability that each text is toxic; null and empty texts get the score of no terms.

    Without a model every score is 0.
    """

    @F.pandas_udf("double")
    def scores(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        rows_of: dict[str, list[int]] = {}
        for texts in batches:
            known = []
            for text in texts if model else []:
                rows: set[int] = set()
                for word in set(WORD.findall((text or "").lower())):
                    found = rows_of.get(word)
                    if found is None:
                        if len(rows_of) >= REMEMBERED:
                            rows_of.clear()
                        found = rows_of[word] = [model.terms[t] for t in word_terms(word) if t in model.terms]
                    rows.update(found)
                known.append(sorted(rows))
            yield pd.Series(model.score(known) if model else np.zeros(len(texts)))

    return scores(text)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity score of every document, with the third that was held out marked."""
    docs = read_corpus_table(spark, tables_dir, "documents")
    model = fit_toxicity_model(docs, read_corpus_table(spark, tables_dir, "labels"))
    scored = docs.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), toxicity_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))
