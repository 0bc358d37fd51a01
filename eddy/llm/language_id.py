"""Language identification by rank-order profiles.

A profile lists the most frequent character n-grams of a language in order.  A document gets
the language whose profile is nearest by the out-of-place distance: for each frequent n-gram
of the document, how far its rank lies from its rank in the profile.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eddy.llm.inputs import is_held_out, read_corpus_table

NOT_LETTERS = re.compile(r"[\W\d_]+")
PROFILE = 300
UNKNOWN = "und"
#: Characters whose n-grams are counted together; bounds the memory that one long text takes.
BLOCK = 1 << 18


def ngram_counts(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams (one to three characters, as numbers) of a text and their counts.

    Letters are lower-cased, and whatever lies between words counts as one space.
    """
    clean = f" {NOT_LETTERS.sub(' ', (text or '').lower()).strip()} "
    codes = np.frombuffer(clean.encode("utf-32-le"), dtype="<u4").astype(np.int64)
    grams, counts = np.empty(0, np.int64), np.empty(0, np.int64)
    for start in range(0, len(codes), BLOCK):
        c = codes[start : start + BLOCK + 2]
        own = min(BLOCK, len(codes) - start)
        pairs, triples = c[:-1] << 21 | c[1:], c[:-2] << 42 | c[1:-1] << 21 | c[2:]
        found = np.concatenate([c[:own][c[:own] != 32], pairs[:own], triples[:own]])
        new, n = np.unique(found, return_counts=True)
        if len(grams):
            new, where = np.unique(np.concatenate([grams, new]), return_inverse=True)
            n = np.bincount(where, np.concatenate([counts, n]), len(new)).astype(np.int64)
        grams, counts = new, n
    return grams, counts


def ranked(grams: np.ndarray, counts: np.ndarray, size: int = PROFILE) -> np.ndarray:
    """The ``size`` most frequent n-grams, most frequent first, ties by their number."""
    return grams[np.lexsort((grams, -counts))[:size]]


def language_profiles(docs: DataFrame, max_docs: int = 2_000) -> dict[str, np.ndarray]:
    """The profile of every language in ``docs.lang``, learned outside the held-out third.

    About ``max_docs`` documents of each language are read, chosen by the hash of their id.
    """
    known = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull() & ~is_held_out(F.col("doc_id")))
    shares = [F.lit(x) for r in known.groupBy("lang").count().collect() for x in (r["lang"], max_docs / r["count"])]
    if not shares:
        return {}
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000
    sample = known.where(draw < F.create_map(*shares)[F.col("lang")]).select("lang", "text")

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                grams, counts = ngram_counts(" ".join(texts))
                yield pd.DataFrame({"lang": lang, "gram": grams, "n": counts})

    totals = sample.mapInPandas(counted, "lang string, gram bigint, n bigint").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    best = totals.withColumn("rank", F.row_number().over(order)).where(f"rank <= {PROFILE}").toPandas()
    return {lang: rows.sort_values("rank")["gram"].to_numpy() for lang, rows in best.groupby("lang")}


def nearest_language(text: str | None, names: list[str], grams: np.ndarray, ranks: np.ndarray) -> tuple[str, float]:
    """The language with the smallest out-of-place distance and a score from 0 to 1.

    ``ranks`` holds a row for each of the sorted ``grams`` and a column for each language; an
    n-gram that a profile lacks has the rank ``PROFILE``.
    """
    if not text or not names or not any(map(str.isalpha, text)):
        return UNKNOWN, 0.0
    own = ranked(*ngram_counts(text))
    at = np.minimum(np.searchsorted(grams, own), len(grams) - 1)
    found = np.where((grams[at] == own)[:, None], ranks[at], PROFILE)
    away = np.where(found == PROFILE, PROFILE, np.abs(found - np.arange(len(own))[:, None])).sum(axis=0)
    best = int(np.argmin(away))
    return names[best], 1 - float(away[best]) / (PROFILE * len(own))


def identify_language(text: Column, profiles: dict[str, np.ndarray]) -> Column:
    """A struct of ``lang_pred`` and ``score`` for each text.

    Texts that are null or have no letter are ``und`` with score 0, as is every text when no
    profile was learned.  Ties go to the first language by name.
    """
    names = sorted(profiles)
    grams = np.unique(np.concatenate([profiles[n] for n in names])) if names else np.empty(0, np.int64)
    ranks = np.full((len(grams), len(names)), PROFILE, dtype=np.int64)
    for column, name in enumerate(names):
        ranks[np.searchsorted(grams, profiles[name]), column] = np.arange(len(profiles[name]))

    @F.pandas_udf("lang_pred string, score double")
    def identified(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([nearest_language(t, names, grams, ranks) for t in texts], columns=["lang_pred", "score"])

    return identified(text)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document, with the third that was held out marked."""
    docs = read_corpus_table(spark, tables_dir, "documents")
    found = identify_language(F.col("text"), language_profiles(docs))
    return docs.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), found.alias("l")).select("doc_id", "held_out", "l.*")
