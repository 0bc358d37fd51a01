"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

A fingerprint has 64 bits.  Documents are linked when their fingerprints differ in at most
two bits, and linked documents form groups.

Candidates come from an index, never from comparing all pairs: every fingerprint enumerates
the small Hamming ball (one changed bit) within each of its segments and is noted at those
index entries.  Two fingerprints differ in at most two bits exactly when they meet at an
entry.  An entry keeps its visitors as a bit mask of which bit was changed, so thousands
of near copies cost a few integers and no list of pairs.  The full distance is verified for
every link made.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.llm.components import connected_components
from eddy.llm.inputs import read_corpus_table, stored
from eddy.session import work_dir

SEED = 42
SEGMENTS = 4
SEGMENT_BITS = 64 // SEGMENTS
#: Hashes whose bits are counted together; bounds the memory that one long text takes.
BLOCK = 1 << 16


def fingerprint_of(text: str | None, shingle_words: int = 3) -> int:
    """The unsigned 64-bit fingerprint of a text; 0 without words."""
    words = (text or "").encode("utf-8").lower().split()  # bytes: only A-Z and ASCII space
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle_words))) if len(words) > shingle_words else [words]
    digest, join = xxhash.xxh64_intdigest, b" ".join
    hashes = np.array([digest(join(run), SEED) for run in runs], dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for i in range(0, len(hashes), BLOCK):
        bits = np.unpackbits(hashes[i : i + BLOCK].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """The fingerprint of each text as a signed bigint with the same bits."""

    @F.pandas_udf("bigint")
    def fingerprints(texts: pd.Series) -> pd.Series:
        made = np.fromiter((fingerprint_of(t, shingle_words) for t in texts), dtype=np.uint64, count=len(texts))
        return pd.Series(made.view(np.int64))

    return fingerprints(text)


def fingerprint_links(fingerprints: DataFrame, max_distance: int = 2) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct ``fp`` values within ``max_distance`` bits.

    A path of links joins any two such fingerprints.  ``max_distance`` is 1 or 2, the
    distances that balls of one changed bit decide exactly.
    """
    if max_distance not in (1, 2):
        raise ValueError("max_distance must be 1 or 2")
    balls = [
        F.struct(F.lit(segment * SEGMENT_BITS + bit).alias("bit"))
        for segment in range(SEGMENTS) for bit in range(SEGMENT_BITS)
    ]
    # Each small row becomes 65 index entries, so the rows are first spread over all tasks.
    tasks = int(fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    visits = fingerprints.select("fp").repartition(tasks).select("fp", F.explode(F.array(*balls, F.struct(F.lit(64).alias("bit")))).alias("v"))
    one_bit = "shiftleft(1L, v.bit)"
    visits = visits.select(
        F.expr(f"if(v.bit = 64, fp, fp ^ {one_bit})").alias("entry"),
        F.expr(f"if(v.bit = 64, 0L, {one_bit})").alias("changed"),
        F.expr("if(v.bit = 64, 1, 0)").alias("own"),
    )
    entries = visits.groupBy("entry").agg(F.bit_or("changed").alias("changed"), F.max("own").alias("own"))
    shared = entries.where("bit_count(changed) + own > 1" if max_distance == 2 else "own = 1 and changed <> 0")
    members = shared.select(
        F.expr("concat(transform(filter(sequence(0, 63), i -> (shiftright(changed, i) & 1L) = 1L),"
               " i -> entry ^ shiftleft(1L, i)), if(own = 1, array(entry), array()))").alias("fps"),
        "entry",
    )
    head = F.array_min("fps") if max_distance == 2 else F.col("entry")
    links = members.select(F.explode("fps").alias("a"), head.alias("b"))
    return links.where(f"a <> b and bit_count(a ^ b) <= {int(max_distance)}").distinct()


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` for every row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` that links can reach.  Texts without words
    share the fingerprint zero and are linked like any other.  Exact copies are folded into
    one fingerprint before the search.
    """
    prints = stored(docs.select("doc_id", simhash(F.col("text"), shingle_words).alias("fp")))
    firsts = prints.groupBy("fp").agg(F.min("doc_id").alias("first_id"))
    nodes = connected_components(stored(fingerprint_links(firsts, max_distance))).withColumnRenamed("node", "fp")
    linked = nodes.join(firsts, "fp")
    least = linked.groupBy("root").agg(F.min("first_id").alias("least_id"))
    grouped = nodes.join(least, "root").select("fp", "least_id")
    groups = firsts.join(grouped, "fp", "left").select("fp", F.coalesce("least_id", "first_id").alias("component_id"))
    # Read from a table, the groups are shuffled anew, and Spark can split the join where a third
    # of the rows share one fingerprint.
    path = work_dir(docs.sparkSession, "near_duplicates")
    groups.write.parquet(path)
    return prints.join(docs.sparkSession.read.parquet(path), "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and group of every document."""
    return near_duplicate_groups(read_corpus_table(spark, tables_dir, "documents"))
