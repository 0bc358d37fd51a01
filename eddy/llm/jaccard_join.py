"""Groups of documents that share most of their word shingles: an exact Jaccard join.

Candidates come from PartEnum signatures, never from comparing all pairs.  Sets are put into bands of
similar size.  Two similar sets of a band, or of neighbouring bands, differ in few shingles, so the
domain of all shingles is cut into as many blocks of three parts that at least one block holds at most
one difference.  Two of its three parts are then equal, so every set is signed by each pair of parts of
each block, and similar sets share a signature.

The sets of a signature are compared with the first of them, its pivot, never with one another.  Two
sets that are similar, but not connected by then, must also share many of the shingles in which each of
them differs from the pivot.  Only pairs that can share enough of those are compared as well.  So
thousands of copies that differ here and there cost a few comparisons each, and no link is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eddy.llm.components import connected_components
from eddy.llm.inputs import read_corpus_table, stored
from eddy.session import work_dir

_RANDOM = np.random.default_rng(11).integers(1, 2**63, 259, dtype="uint64")
#: A number for every byte; capital letters count as small ones.
BYTE = _RANDOM[:256].copy()
BYTE[ord("A") : ord("Z") + 1] = BYTE[ord("a") : ord("z") + 1]
BASE, MIX, TAG = (int(x) | 5 for x in _RANDOM[256:])
SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
#: Bytes of text hashed, and signatures returned, at a time; bounds the memory of a task.
BLOCK, ROWS = 1 << 20, 1 << 17


def powers(base: int, n: int) -> np.ndarray:
    """``base`` to the power of 0 to ``n`` - 1, modulo 2 ** 64."""
    out = np.full(n, base, dtype="uint64")
    out[:1] = 1
    return np.cumprod(out, dtype="uint64")


@cache
def block_powers() -> tuple[np.ndarray, np.ndarray]:
    return powers(BASE, 2 * BLOCK), powers(pow(BASE, -1, 2**64), 2 * BLOCK)


def scrambled(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(MIX)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(BASE)
    return x ^ (x >> np.uint64(32))


def word_hashes(data: np.ndarray) -> np.ndarray:
    """The hashes of the words in UTF-8 bytes, in order."""
    spaces = np.flatnonzero(SPACE[data])
    found, at = [], 0
    while at < len(data):
        cut = np.searchsorted(spaces, at + BLOCK)
        stop = int(spaces[cut]) if cut < len(spaces) else len(data)  # a word is never cut
        part = data[at:stop]
        rise, fall = (block_powers() if len(part) <= 2 * BLOCK else (powers(BASE, len(part)), powers(pow(BASE, -1, 2**64), len(part))))
        sums = np.zeros(len(part) + 1, dtype="uint64")
        np.cumsum(BYTE[part] * rise[: len(part)], out=sums[1:])
        edges = np.flatnonzero(np.diff(np.concatenate([[True], SPACE[part], [True]])))
        starts, ends = edges[::2], edges[1::2]
        found.append(scrambled((sums[ends] - sums[starts]) * fall[starts]))
        at = stop + 1
    return np.concatenate(found) if found else np.zeros(0, dtype="uint64")


def shingle_set(text: str | None, shingle_words: int = 3) -> np.ndarray:
    """The distinct hashes of all runs of ``shingle_words`` words, sorted; shorter texts make one run."""
    words = word_hashes(np.frombuffer((text or "").encode(), dtype="uint8"))
    if not len(words):
        return words
    width = min(shingle_words, len(words))
    runs = sum(words[i : len(words) - width + 1 + i] * factor for i, factor in enumerate(powers(TAG, width + 1)[1:]))
    return np.unique(scrambled(runs))


@cache
def band_tops(percent: int) -> np.ndarray:
    """The largest set size of every band; sets that are similar lie in one band or in neighbouring ones."""
    tops = [100 // percent]
    while tops[-1] < 1 << 40:
        tops.append((tops[-1] + 1) * 100 // percent)
    return np.array(tops)


def part_signatures(hashes: np.ndarray, percent: int = 90) -> np.ndarray:
    """The signatures of a set, for its own size band and for the next one."""
    band = int(np.searchsorted(band_tops(percent), len(hashes)))
    sums = np.concatenate([np.zeros(1, dtype="uint64"), np.cumsum(scrambled(hashes), dtype="uint64")])
    found = []
    for upto in (band, band + 1):
        differences = 2 * int(band_tops(percent)[upto]) * (100 - percent) // (100 + percent)
        blocks, parts = (differences // 2 + 1, 3) if differences else (1, 1)
        # Sorted hashes of one part lie side by side.
        edges = np.arange(1, blocks * parts, dtype="uint64") * np.uint64((2**64 - 1) // (blocks * parts))
        at = np.concatenate([[0], np.searchsorted(hashes, edges), [len(hashes)]])
        each = (sums[at[1:]] - sums[at[:-1]]).reshape(blocks, parts)
        pairs = each.sum(axis=1, keepdims=True, dtype="uint64") - each if parts > 1 else each
        names = np.arange(pairs.size, dtype="uint64") + np.uint64(upto << 40)
        found.append(scrambled(pairs.ravel() + scrambled(names)))
    return np.concatenate(found)


def signatures(docs: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """``signature`` and ``doc_id`` for every signature of every text with words."""

    def signed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids, found, held = [], [], 0
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                hashes = shingle_set(text, shingle_words)
                if len(hashes):
                    found.append(part_signatures(hashes, percent))
                    ids.append(np.full(len(found[-1]), doc_id, dtype="int64"))
                    held += len(found[-1])
                if held >= ROWS:
                    yield pd.DataFrame({"signature": np.concatenate(found).view("int64"), "doc_id": np.concatenate(ids)})
                    ids, found, held = [], [], 0
            if held:
                yield pd.DataFrame({"signature": np.concatenate(found).view("int64"), "doc_id": np.concatenate(ids)})

    return docs.select("doc_id", "text").mapInPandas(signed, "signature bigint, doc_id bigint")


def set_keys(text: Column, shingle_words: int) -> Column:
    """The size of each text's shingle set, and a 128-bit digest of it; null without words."""

    @F.pandas_udf("n bigint, digest binary")
    def keys(texts: pd.Series) -> pd.DataFrame:
        sets = (shingle_set(t, shingle_words) for t in texts)
        made = [(len(s), xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None) for s in sets]
        return pd.DataFrame(made, columns=["n", "digest"])

    return keys(text)


def shingle_sets(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``doc_id`` and the shingle hashes of each text as an array."""

    @F.pandas_udf("array<bigint>")
    def hashes(texts: pd.Series) -> pd.Series:
        return pd.Series([shingle_set(t, shingle_words).view("int64") for t in texts])

    return docs.select("doc_id", hashes("text").alias("hashes"))


def compared(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``linked`` and the shingles in which the two sets differ, for every pair."""
    pivots = sets.toDF("pivot", "theirs")
    both = pairs.join(pivots, "pivot").join(sets, "doc_id").withColumn("common", F.size(F.array_intersect("hashes", "theirs")))
    union = F.size("hashes") + F.size("theirs") - F.col("common")
    return both.select(
        "pivot", "doc_id", (100 * F.col("common") >= percent * union).alias("linked"), F.size("hashes").alias("size"),
        F.concat(F.array_except("hashes", "theirs"), F.array_except("theirs", "hashes")).alias("differences"),
    )


def pairs_beside_pivots(checked: DataFrame, labels: DataFrame, percent: int, path: str) -> DataFrame:
    """Pairs of one pivot that may be similar although links do not connect them yet.

    Sets that differ from the pivot in ``n`` and ``m`` shingles, and from each other in at most ``k``,
    share at least (n + m - k) / 2 of those.  Taken in one order, the rarest first, the shared ones
    all follow the first of them, so both sets must have that many ``left`` from there on.
    """
    spark = checked.sparkSession
    members = checked.join(labels, checked["doc_id"] == labels["node"], "left").select(
        F.col("pivot").alias("around"), "doc_id", F.coalesce("root", "doc_id").alias("root"), "size",
        F.size("differences").alias("n"), F.explode("differences").alias("shingle"),
    )
    group = ["around", "shingle"]
    holders = members.groupBy(*group).agg(F.count("*").alias("holders"), F.min("root").alias("low"), F.max("root").alias("high"))
    # Read from tables, both sides of a join are shuffled anew, and Spark can split one whose key very many sets share.
    holders.where("low < high").select(*group, "holders").write.parquet(f"{path}/holders")
    members = members.join(spark.read.parquet(f"{path}/holders"), group)
    rest = Window.partitionBy("around", "doc_id").orderBy(F.desc("holders"), F.desc("shingle"))
    members.withColumn("left", F.row_number().over(rest)).drop("holders").write.parquet(f"{path}/members")
    x = spark.read.parquet(f"{path}/members")
    x = x.where(f"left >= n - size * {100 - percent} / {2 * percent}")  # what the set with fewer differences needs
    y = spark.read.parquet(f"{path}/members").select(*group, *[F.col(c).alias(f"{c}_y") for c in ("doc_id", "root", "size", "n", "left")])
    most = f"floor((size + size_y) * {100 - percent} / {100 + percent})"
    pairs = x.join(y, group).where(f"root <> root_y and n <= n_y and 2 * least(left, left_y) >= n + n_y - {most}")
    return pairs.select(F.least("doc_id", "doc_id_y").alias("pivot"), F.greatest("doc_id", "doc_id_y").alias("doc_id")).distinct()


def similar_links(docs: DataFrame, shingle_words: int = 3, percent: int = 90) -> DataFrame:
    """``node`` and ``root`` of the components of similar documents; documents without a link have no row."""
    spark, path = docs.sparkSession, work_dir(docs.sparkSession, "jaccard_join")
    signed = signatures(docs, shingle_words, percent)
    first = signed.groupBy("signature").agg(F.min("doc_id").alias("pivot"), F.max("doc_id").alias("last"))
    first.where("pivot < last").drop("last").write.parquet(f"{path}/first")
    pairs = signed.join(spark.read.parquet(f"{path}/first"), "signature").where("doc_id <> pivot")
    pairs = stored(pairs.select("pivot", "doc_id").distinct())
    ids = pairs.select("doc_id").union(pairs.select("pivot")).distinct()
    shingle_sets(docs.join(ids, "doc_id", "left_semi"), shingle_words).write.parquet(f"{path}/sets")
    sets = spark.read.parquet(f"{path}/sets")
    compared(pairs, sets, percent).write.parquet(f"{path}/pivots")
    around = spark.read.parquet(f"{path}/pivots")
    links = around.where("linked").select("pivot", "doc_id")
    labels = connected_components(links)
    beside = compared(pairs_beside_pivots(around, labels, percent, path), sets, percent)
    return connected_components(stored(links.union(beside.where("linked").select("pivot", "doc_id"))))


def similar_document_groups(docs: DataFrame, shingle_words: int = 3, percent: int = 90) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for every row of ``docs``.

    Two documents are linked when the shingles they share are at least ``percent`` of all that either
    has; ``component_id`` is the smallest ``doc_id`` that links can reach.  Texts with the same set are
    folded into one before the search.  Null texts and texts without words have no shingles and stay
    alone.  Rows that repeat a ``doc_id`` with other texts count as one document in the links; rows
    without an id get the group of an equal text, if there is one.
    """
    spark, path = docs.sparkSession, work_dir(docs.sparkSession, "similar_documents")
    docs = docs.select(F.col("doc_id").cast("bigint"), "text")
    marked = stored(docs.select("doc_id", set_keys(F.col("text"), shingle_words).alias("k")).select("doc_id", "k.*"))
    leads = stored(marked.where("digest is not null").groupBy("digest").agg(F.min("doc_id").alias("lead")))
    leading = docs.join(leads.where("lead is not null").select(F.col("lead").alias("doc_id")).distinct(), "doc_id", "left_semi")
    labels = similar_links(leading, shingle_words, percent)
    groups = leads.join(labels, F.col("lead") == F.col("node"), "left")
    groups.select("digest", F.coalesce("root", "lead").alias("component_id")).write.parquet(path)
    found = marked.where("digest is not null").join(spark.read.parquet(path), "digest")
    alone = marked.where("digest is null").withColumn("component_id", F.col("doc_id"))
    return found.unionByName(alone).select("doc_id", F.col("n").alias("n_shingles"), "component_id")


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of shingles and group of similar documents for every document."""
    return similar_document_groups(read_corpus_table(spark, tables_dir, "documents"))
