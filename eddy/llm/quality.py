"""Quality rules: gradient-boosted trees over statistics of each document.

Fixed rules reject documents that are too short or that mostly repeat themselves.  For the
rest, boosted trees learned from labelled documents give the probability of good quality.
The trees are flat numpy arrays, so a batch of documents is scored level by level without a
loop over documents.  Chosen statistics are monotonic: more symbols or more repetition
never raises a score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.llm.inputs import labelled_sample, read_corpus_table

SPACE = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 5

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
#: Statistics that the trees read, with the direction in which a score may move (0: any).
FEATURES = {
    "log_words": 0, "word_length": 0, "symbols_per_word": -1, "dup_line_share": -1,
    "repeat_share": -1, "distinct_share": 0, "upper_share": -1, "exclaim_per_word": -1,
    "stops_per_word": 0, "digits_per_word": 0,
}


def repeated_words(words: list[bytes]) -> int:
    """Words inside a window of five words that occurs at least twice, each counted once."""
    seen: set[tuple] = set()
    again: set[tuple] = set()
    windows = list(zip(*(words[i:] for i in range(WINDOW))))
    for window in windows:
        if window in seen:
            again.add(window)
        seen.add(window)
    if not again:
        return 0
    total = covered = 0
    for start, window in enumerate(windows):
        if window in again:
            total += start + WINDOW - max(start, covered)
            covered = start + WINDOW
    return total


def text_statistics(text: str | None) -> tuple:
    """The counts and the derived statistics of one whole text (null counts as empty)."""
    text = text or ""
    words = text.encode("utf-8").split()
    n = len(words)
    if not n:
        return (0,) * len(COUNTS) + (0.0,) * len(FEATURES)
    chars = len(text) - sum(map(text.count, SPACE))
    symbols = sum(map(text.count, SYMBOLS))
    lines: set[str] = set()
    n_lines = dup_lines = 0
    for line in text.split("\n"):
        if line.strip(SPACE):
            n_lines += 1
            dup_lines += line in lines
            lines.add(line)
    repeat = repeated_words(words)
    return (
        n, chars, symbols, dup_lines, repeat,
        float(np.log1p(n)), chars / n, symbols / n, dup_lines / n_lines, repeat / n,
        len(set(words)) / n, sum(map(bytes.isupper, words)) / n, text.count("!") / n,
        text.count(".") / n, sum(map(text.count, "0123456789")) / n,
    )


def statistics_frame(texts: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([text_statistics(t) for t in texts], columns=COUNTS + list(FEATURES))


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees in flat arrays: node ``i`` has the children ``2i+1`` and ``2i+2``."""

    feature: np.ndarray  # trees x inner nodes
    threshold: np.ndarray  # trees x inner nodes
    value: np.ndarray  # trees x leaves
    base: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of ``x``."""
        total = np.full(len(x), self.base)
        rows = np.arange(len(x))
        inner = self.feature.shape[1]
        for feature, threshold, value in zip(self.feature, self.threshold, self.value):
            node = np.zeros(len(x), dtype=np.int64)
            while inner and node.size and node[0] < inner:
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += value[node - inner]
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def _best_split(codes, grad, hess, cuts, signs, low, high, least):
    """The split with the largest gain that keeps the order its feature asks for."""
    best = (1e-6, None)
    leaf = lambda g, h: np.clip(-g / (h + 1.0), low, high)
    loss = lambda g, h, v: g * v + 0.5 * (h + 1.0) * v * v
    whole = loss(grad.sum(), hess.sum(), leaf(grad.sum(), hess.sum()))
    for j, cut in enumerate(cuts):
        if not len(cut):
            continue
        size = len(cut) + 1
        g = np.cumsum(np.bincount(codes[:, j], grad, size))
        h = np.cumsum(np.bincount(codes[:, j], hess, size))
        n = np.cumsum(np.bincount(codes[:, j], minlength=size))
        left, right = leaf(g[:-1], h[:-1]), leaf(g[-1] - g[:-1], h[-1] - h[:-1])
        gain = whole - loss(g[:-1], h[:-1], left) - loss(g[-1] - g[:-1], h[-1] - h[:-1], right)
        gain[(n[:-1] < least) | (n[-1] - n[:-1] < least) | (signs[j] * (right - left) < 0)] = 0
        k = int(np.argmax(gain))
        if gain[k] > best[0]:
            best = (gain[k], (j, k, float(left[k]), float(right[k])))
    return best[1]


def fit_boosted_trees(
    x: np.ndarray, y: np.ndarray, signs: list[int], trees: int = 60, depth: int = 3,
    rate: float = 0.2, bins: int = 64, least: int = 5,
) -> BoostedTrees:
    """Boosted trees for 0/1 labels under the logistic loss.

    ``signs`` holds 1, -1 or 0 for each feature: scores rise with it, fall with it, or move
    freely.  A split that breaks the order is not taken, and both sides are then bounded by
    the value between them, so the order holds for whole trees.
    """
    cuts = [np.unique(np.quantile(c, np.linspace(0, 1, bins + 1)[1:-1], method="lower")) for c in x.T]
    cuts = [c[c < col.max()] for c, col in zip(cuts, x.T)]
    codes = np.stack([np.searchsorted(c, col, side="left") for c, col in zip(cuts, x.T)], axis=1)
    share = np.clip(y.mean(), 1e-3, 1 - 1e-3)
    base = float(np.log(share / (1 - share)))
    inner, total = 2**depth - 1, np.full(len(y), base)
    feature = np.zeros((trees, inner), dtype=np.int64)
    threshold = np.full((trees, inner), np.inf)
    value = np.zeros((trees, inner + 1))
    for t in range(trees):
        p = 1 / (1 + np.exp(-total))
        grad, hess = p - y, p * (1 - p)
        nodes = {0: (np.arange(len(y)), -4.0, 4.0)}
        for i in range(inner):
            rows, low, high = nodes.pop(i)
            split = _best_split(codes[rows], grad[rows], hess[rows], cuts, signs, low, high, least) if len(rows) else None
            if split is None:  # every row goes left
                nodes[2 * i + 1], nodes[2 * i + 2] = (rows, low, high), (rows[:0], low, high)
                continue
            j, k, left, right = split
            feature[t, i], threshold[t, i] = j, cuts[j][k]
            below, middle = codes[rows, j] <= k, (left + right) / 2
            bounds = {1: ((low, middle), (middle, high)), -1: ((middle, high), (low, middle))}
            (l0, l1), (r0, r1) = bounds.get(signs[j], ((low, high), (low, high)))
            nodes[2 * i + 1], nodes[2 * i + 2] = (rows[below], l0, l1), (rows[~below], r0, r1)
        for i, (rows, low, high) in nodes.items():
            if len(rows):
                leaf = float(np.clip(-grad[rows].sum() / (hess[rows].sum() + 1.0), low, high)) * rate
                value[t, i - inner] = leaf
                total[rows] += leaf
    return BoostedTrees(feature, threshold, value, base)


def fit_quality_model(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000) -> BoostedTrees | None:
    """Trees learned from at most ``max_rows`` documents labelled in ``labels.quality``.

    Only the statistics reach the driver.  None when the labels hold a single class.
    """

    def measured(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield statistics_frame(batch["text"])[list(FEATURES)].assign(label=batch["label"])

    sample = labelled_sample(docs, labels, "quality", max_rows)
    rows = sample.mapInPandas(measured, ", ".join([f"{f} double" for f in FEATURES] + ["label int"])).toPandas()
    if rows["label"].nunique() < 2:
        return None
    return fit_boosted_trees(rows[list(FEATURES)].to_numpy(float), rows["label"].to_numpy(float), list(FEATURES.values()))


def judge_quality(text: Column, model: BoostedTrees | None, least_score: float = 0.5) -> Column:
    """A struct of the counts, ``base_failed``, ``score`` and ``kept`` for each text.

    Null and empty texts fail the fixed rules.  Without a model only those rules decide.
    """

    @F.pandas_udf(", ".join([f"{c} bigint" for c in COUNTS] + ["base_failed boolean", "score double", "kept boolean"]))
    def judged(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = statistics_frame(texts)
            out = rows[COUNTS].copy()
            out["base_failed"] = (out["n_words"] < 10) | (100 * out["n_repeat_words"] > 20 * out["n_words"])
            out["score"] = model.score(rows[list(FEATURES)].to_numpy(float)) if model else 1.0
            out["kept"] = ~out["base_failed"] & (out["score"] >= least_score)
            yield out

    return judged(text)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality counts and the verdict for every document."""
    docs = read_corpus_table(spark, tables_dir, "documents")
    model = fit_quality_model(docs, read_corpus_table(spark, tables_dir, "labels"))
    return docs.select("doc_id", judge_quality(F.col("text"), model).alias("q")).select("doc_id", "q.*")
