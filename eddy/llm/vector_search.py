"""Exact top-k search by inner product, with distributed histogram selection.

The queries are taken in blocks, and each block is scored against every row.  Tasks count the
scores of each query in a histogram; the merged histogram shows the bin that holds the k-th
best score, and the next pass divides that bin further, until the k-th score itself is known.
A last pass keeps the rows at or above it, and ties go to the smaller id.  Scores are never
stored or shuffled, only counts and final rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eddy.llm.inputs import read_corpus_table

BINS = 1024
#: Rows scored at a time in a task; with a block of queries this bounds the score matrix.
ROWS = 2048


def integer_vectors(df: DataFrame, scale: int = 256) -> DataFrame:
    """``vec_id`` and ``v``: every component times ``scale``, rounded down.

    Vectors that are null, or that hold a null or non-finite component, are left out, as are
    rows without an id.
    """
    scaled = "transform(embedding, x -> cast(x as double))"
    finite = f"vec_id is not null and forall({scaled}, x -> coalesce(not isnan(x) and abs(x) < double('Infinity'), false))"
    return df.where(finite).select("vec_id", F.expr(f"transform({scaled}, x -> floor({int(scale)} * x))").alias("v"))


def _scores(batch: pd.DataFrame, ids: np.ndarray, vectors: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Ids, scores against the queries (rows x queries) and which of those pairs count."""
    width = vectors.shape[1]
    rows = batch[batch["v"].map(len) == width]
    for start in range(0, len(rows), ROWS):
        part = rows.iloc[start : start + ROWS]
        v = np.array(part["v"].tolist(), dtype=np.int64).reshape(-1, width)
        exact = float(np.abs(v).max(initial=0)) * float(np.abs(vectors).max(initial=0)) * width < 2**53
        scores = (v.astype(float) @ vectors.T.astype(float)).astype(np.int64) if exact else v @ vectors.T
        own = part["vec_id"].to_numpy()
        yield own, scores, own[:, None] != ids[None, :]


def _search_block(rows: DataFrame, ids: np.ndarray, vectors: np.ndarray, k: int) -> DataFrame:
    """The ``k`` best rows for each query of one block."""
    reach = rows.select(F.max(F.expr("aggregate(v, 0D, (s, x) -> s + cast(x as double) * x)"))).first()[0] or 0.0
    bound = np.ceil(np.sqrt(reach) * np.sqrt((vectors.astype(float) ** 2).sum(axis=1))).astype(np.int64) + 1
    low, span = -bound, 2 * bound + 1
    width = np.maximum(1, -(-span // BINS))
    need = np.full(len(ids), k)  # how many of the k best lie in the current bin or below it

    while True:
        now_low, now_span, now_width, last = low, span, width, bool((width == 1).all())

        def histogram(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            total = np.zeros((len(ids), BINS), dtype=np.int64)
            shift = np.arange(len(ids)) * BINS
            for batch in batches:
                for _, scores, counts in _scores(batch, ids, vectors):
                    bins = (scores - now_low) // now_width
                    inside = counts & (scores >= now_low) & (scores < now_low + now_span)
                    total += np.bincount((bins + shift)[inside], minlength=total.size).reshape(total.shape)
            above = np.cumsum(total[:, ::-1], axis=1)[:, ::-1] - total
            query, bin_no = np.nonzero((total > 0) & (above < k))  # lower bins cannot hold the k-th score
            yield pd.DataFrame({"query": query, "bin": bin_no, "n": total[query, bin_no]})

        counted = rows.mapInPandas(histogram, "query int, bin int, n bigint").groupBy("query", "bin").agg(F.sum("n").alias("n"))
        found = counted.toPandas().sort_values(["query", "bin"], ascending=[True, False])
        found["upto"] = found.groupby("query")["n"].cumsum()
        wanted = found["query"].map(dict(enumerate(need)))
        reached = found[found["upto"] >= wanted].groupby("query").first()
        low = low.copy()
        none = np.setdiff1d(np.arange(len(ids)), reached.index)  # fewer than k rows: keep them all
        low[reached.index] += reached["bin"].to_numpy() * width[reached.index]
        need[reached.index] -= (reached["upto"] - reached["n"]).to_numpy()
        if last:
            break
        low[none], need[none] = -bound[none], np.iinfo(np.int64).max
        span, width = width, np.maximum(1, -(-width // BINS))

    def selected(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for own, scores, counts in _scores(batch, ids, vectors):
                row, query = np.nonzero(counts & (scores >= low))
                out = pd.DataFrame({"query_id": ids[query], "vec_id": own[row], "score": scores[row, query]})
                yield out.sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True]).groupby("query_id").head(k)

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    near = rows.mapInPandas(selected, "query_id bigint, vec_id bigint, score bigint")
    return near.withColumn("rank", F.row_number().over(best)).where(f"rank <= {k}").select("query_id", "rank", "vec_id", "score")


def exact_top_k(rows: DataFrame, queries: DataFrame, k: int = 5, block: int = 1024) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of the ``k`` best rows for each query.

    ``rows`` and ``queries`` have ``vec_id`` and an integer vector ``v``.  A row with the id
    of the query is no candidate; vectors of another length than the query's are none either.
    An id that queries repeat counts once.  A query with fewer than ``k`` candidates gets them
    all.  ``block`` queries at a time are sent to the tasks.
    """
    chosen = queries.groupBy("vec_id").agg(F.min("v").alias("v")).withColumn("width", F.size("v"))
    parts, after = [], None
    while True:
        rest = chosen if after is None else chosen.where((F.col("width") > after[0]) | ((F.col("width") == after[0]) & (F.col("vec_id") > after[1])))
        taken = rest.orderBy("width", "vec_id").limit(block).collect()
        if not taken:
            break
        after = (taken[-1]["width"], taken[-1]["vec_id"])
        for width in sorted({r["width"] for r in taken} - {0}):
            same = [r for r in taken if r["width"] == width]
            vectors = np.array([r["v"] for r in same], dtype=np.int64)
            parts.append(_search_block(rows, np.array([r["vec_id"] for r in same]), vectors, k))
    empty = rows.sparkSession.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score bigint")
    return reduce(DataFrame.unionByName, parts) if parts else empty


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best matches, among all vectors, of every vector whose id is divisible by 50."""
    rows = integer_vectors(read_corpus_table(spark, tables_dir, "embeddings"))
    return exact_top_k(rows, rows.where("vec_id % 50 = 0"))
