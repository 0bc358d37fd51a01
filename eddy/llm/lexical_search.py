"""Ranked search of all documents for many queries at once.

Queries share terms, so the sum of a shared set of terms is worked out once and not for every query.
The sets are mined from the queries: the two addends that most queries have in common become one,
again and again, until no two queries share a pair.  What results is a graph in which every node is
the sum of two others.  Tasks fill its leaves with the weights of the terms in a block of documents,
add up every node once, and give each query the sum of its own nodes.
"""

from __future__ import annotations

import heapq
import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eddy.llm.inputs import read_corpus_table
from eddy.session import work_dir

#: ASCII letters and digits, and everything beyond ASCII.
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
SMALL_LETTERS = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}
#: Cells of the table of partial sums that a task holds at a time.
CELLS = 1 << 21


def terms_of(text: str | None) -> list[str]:
    return TERM.findall((text or "").translate(SMALL_LETTERS))


def shared_sums(queries: list[Counter]) -> tuple[list[tuple[str, int]], list[tuple[int, int]], list[list[int]]]:
    """Leaves, sums and queries of the graph that all queries share.

    A leaf is a term and how often a query repeats it.  Sum number i has the node number
    ``len(leaves) + i`` and adds two nodes with smaller numbers.  A query is a list of nodes.
    """
    leaves = sorted({item for query in queries for item in query.items()})
    number = {leaf: i for i, leaf in enumerate(leaves)}
    nodes = [{number[item] for item in query.items()} for query in queries]
    holders: dict[int, set[int]] = {i: set() for i in range(len(leaves))}
    for q, mine in enumerate(nodes):
        for node in mine:
            holders[node].add(q)

    def partners(node: int) -> Counter:
        return Counter(other for q in holders[node] for other in nodes[q] if other != node)

    heap = [(-n, a, b) for a in holders for b, n in partners(a).items() if a < b and n > 1]
    heapq.heapify(heap)
    sums: list[tuple[int, int]] = []
    while heap:
        n, a, b = heapq.heappop(heap)
        both = holders[a] & holders[b]
        if len(both) < 2:
            continue
        if len(both) < -n:  # other sums have taken some of them
            heapq.heappush(heap, (-len(both), a, b))
            continue
        new = len(leaves) + len(sums)
        sums.append((a, b))
        holders[new] = both
        for q in both:
            nodes[q] = nodes[q] - {a, b} | {new}
        holders[a], holders[b] = holders[a] - both, holders[b] - both
        for other, n in partners(new).items():
            if n > 1:
                heapq.heappush(heap, (-n, other, new))
    return leaves, sums, [sorted(mine) for mine in nodes]


def count_terms(docs: DataFrame, vocabulary: list[str]) -> DataFrame:
    """``doc_id``, the number of terms of each text, and the places and counts of those in ``vocabulary``."""
    place = {term: i for i, term in enumerate(vocabulary)}

    @F.pandas_udf("n bigint, terms array<int>, counts array<int>")
    def counted(texts: pd.Series) -> pd.DataFrame:
        out = []
        for text in texts:
            found = Counter(terms_of(text))
            mine = {place[t]: n for t, n in found.items() if t in place}
            out.append((found.total(), list(mine), list(mine.values())))
        return pd.DataFrame(out, columns=["n", "terms", "counts"])

    return docs.select("doc_id", counted("text").alias("c")).select("doc_id", "c.*").where("n > 0")


def best_documents(counted: DataFrame, queries: list[Counter], vocabulary: list[str], k: int) -> DataFrame:
    """``query`` (its place in ``queries``), ``doc_id`` and ``score``: at least the ``k`` best of every query."""
    n_docs, n_terms = counted.agg(F.count("*"), F.sum("n")).first()
    holders = dict(counted.select(F.explode("terms").alias("t")).groupBy("t").count().collect())  # a row per query term
    weight = [math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders.get(i, 0) + 1))) for i in range(len(vocabulary))]
    leaves, sums, members = shared_sums(queries)
    place = {term: i for i, term in enumerate(vocabulary)}
    of_leaf = np.array([place[term] for term, _ in leaves], dtype="int64")
    times = np.array([n for _, n in leaves], dtype="int64")[:, None]
    weights = np.array(weight, dtype="int64")
    width = max(1, CELLS // (len(leaves) + len(sums) + len(vocabulary) + len(queries)))

    def scores(block: pd.DataFrame) -> np.ndarray:
        """A row for each query, a column for each document of the block."""
        sizes = block["terms"].str.len().to_numpy()
        column, term = np.repeat(np.arange(len(block)), sizes), np.concatenate(block["terms"].to_numpy()).astype("int64")
        count = np.concatenate(block["counts"].to_numpy()).astype("int64")
        length = 25 + 75 * block["n"].to_numpy("int64") * n_docs // n_terms
        parts = np.zeros((len(vocabulary), len(block)), dtype="int64")
        parts[term, column] = weights[term] * (1_000_000_000 * count // (1000 * count + 8 * length[column]))
        nodes = np.empty((len(leaves) + len(sums), len(block)), dtype="int64")
        nodes[: len(leaves)] = parts[of_leaf] * times
        for i, (a, b) in enumerate(sums, len(leaves)):
            np.add(nodes[a], nodes[b], out=nodes[i])
        return np.array([nodes[mine].sum(axis=0) for mine in members])

    def best(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept, least = pd.DataFrame({"query": [], "doc_id": [], "score": []}, dtype="int64"), np.ones(len(queries), dtype="int64")
        for batch in batches:
            for at in range(0, len(batch), width):
                block = batch.iloc[at : at + width]
                found = scores(block)
                query, column = np.nonzero(found >= least[:, None])
                new = pd.DataFrame({"query": query, "doc_id": block["doc_id"].to_numpy("int64")[column], "score": found[query, column]})
                kept = pd.concat([kept, new]).sort_values(["query", "score", "doc_id"], ascending=[True, False, True])
                kept = kept[kept.groupby("query").cumcount() < k]
                full = kept[kept.groupby("query").cumcount() == k - 1]
                least[full["query"]] = full["score"]
        yield kept

    return counted.where("doc_id is not null").mapInPandas(best, "query int, doc_id bigint, score bigint")


def search_documents(docs: DataFrame, items: DataFrame, k: int = 10, block: int = 2_000) -> DataFrame:
    """``item_id``, ``rank``, ``doc_id`` and ``score``: the ``k`` best documents of every item.

    A term counts more the rarer it is, and less in long documents; all documents count in the
    statistics.  Only scores above 0 are returned, equal ones by ascending ``doc_id``.  Items that
    repeat id and text are one; items without terms, and empty or null texts, find nothing.  Rows
    without a ``doc_id`` count in the statistics but are not found.  Documents are read once for each
    ``block`` of items, so neither a task nor the driver ever holds more of them.
    """
    spark, path = docs.sparkSession, work_dir(docs.sparkSession, "lexical_search")
    schema = "item_id bigint, rank int, doc_id bigint, score bigint"
    items.select(F.col("item_id").cast("bigint"), "text").distinct().withColumn("at", F.row_number().over(Window.orderBy("item_id", "text"))).write.parquet(f"{path}/items")
    items = spark.read.parquet(f"{path}/items")
    spark.createDataFrame([], schema).write.parquet(f"{path}/found")
    for start in range(1, items.count() + 1, block):
        rows = items.where(F.col("at").between(start, start + block - 1)).orderBy("at").collect()
        rows = [(row["item_id"], Counter(terms_of(row["text"]))) for row in rows]
        queries = [terms for _, terms in rows]
        vocabulary = sorted(set().union(*queries))
        count_terms(docs, vocabulary).write.parquet(f"{path}/counted/{start}")
        counted = spark.read.parquet(f"{path}/counted/{start}")
        if not vocabulary or counted.isEmpty():
            continue
        order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
        best = best_documents(counted, queries, vocabulary, k).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        ids = spark.createDataFrame([(i, item_id) for i, (item_id, _) in enumerate(rows)], "query int, item_id bigint")
        best.join(F.broadcast(ids), "query").select("item_id", "rank", "doc_id", "score").write.mode("append").parquet(f"{path}/found")
    return spark.read.schema(schema).parquet(f"{path}/found")


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return search_documents(*(read_corpus_table(spark, tables_dir, name) for name in ("documents", "benchmark")))
