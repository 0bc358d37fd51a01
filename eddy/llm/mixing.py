"""Mixing sources to target weights by iterative proportional fitting.

Documents fall into cells of one source, one language and one topic.  The inclusion
probability of each cell is raked: it is scaled in turn until the expected tokens of every
source, every language and every topic match their targets.  Documents are then drawn with
the probability of their cell.  Everything runs as DataFrame operations.
"""

from __future__ import annotations

import warnings
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eddy.llm.inputs import read_corpus_table, stored
from eddy.session import work_dir

MARGINS = ("source", "lang", "topic")
CHARS_PER_TOKEN = 4
#: Topics by literal cues in the text; the first one found decides.
TOPIC_CUES = {"tables": (" | ",), "software": ("License", "password=", "token = "), "contacts": ("@", "[email]", "[phone]")}


def topic_of(text: Column, cues: Mapping[str, tuple[str, ...]] = TOPIC_CUES) -> Column:
    """The first topic with a cue in the text, else ``general``."""
    found = [F.when(reduce(Column.__or__, [F.contains(text, F.lit(c)) for c in words]), topic) for topic, words in cues.items()]
    return F.coalesce(*found, F.lit("general"))


def with_cells(docs: DataFrame) -> DataFrame:
    """``doc_id``, the three margins (null as an empty value) and the estimated tokens."""
    margin = lambda name: F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
    text = F.coalesce("text", F.lit(""))
    tokens = F.greatest(F.lit(1), F.ceil(F.length(text) / CHARS_PER_TOKEN)).cast("double")
    return docs.select("doc_id", margin("source"), margin("lang"), topic_of(text).alias("topic"), tokens.alias("tokens"))


def flattened_targets(cells: DataFrame, power: float = 0.7) -> DataFrame:
    """Targets that lift small sources, languages and topics: shares to a power below one.

    Columns ``margin``, ``value`` and ``share``; the shares of a margin add up to one.
    """
    weight = F.pow(F.sum("tokens"), F.lit(power)).alias("weight")
    sizes = reduce(DataFrame.unionByName, [cells.groupBy(F.col(m).alias("value")).agg(weight).withColumn("margin", F.lit(m)) for m in MARGINS])
    share = F.col("weight") / F.sum("weight").over(Window.partitionBy("margin"))
    return sizes.select("margin", "value", share.alias("share"))


def rake(cells: DataFrame, targets: DataFrame, fraction: float, rounds: int = 30, tolerance: float = 0.005) -> DataFrame:
    """The cells with their inclusion ``probability``.

    Together the documents drawn hold about ``fraction`` of all tokens, split as ``targets``
    ask.  No probability exceeds one: where a small cell can't fill its target, the others of
    its margins make up for it.  A value without a target keeps its own share, and one with a target
    of zero is left out.  Raking ends when no probability moves by more than ``tolerance`` of
    itself, or after ``rounds``.  A warning tells when a target is then missed by more than one
    part in a hundred of all tokens drawn, because the documents can't meet it.
    """
    for m in MARGINS:
        goal = targets.where(F.col("margin") == m).select(F.col("value").alias(m), F.col("share").alias(f"{m}_share"))
        cells = cells.join(goal, m, "left")
    whole = cells.agg(F.sum("tokens")).first()[0] or 0.0
    cells = stored(cells.withColumn("probability", F.lit(float(fraction))))
    expected = lambda m: F.sum(F.col("tokens") * F.col("probability")).over(Window.partitionBy(m))
    wanted = lambda m: F.coalesce(F.col(f"{m}_share") * whole, F.sum("tokens").over(Window.partitionBy(m))) * fraction
    ratio = lambda a, b: F.when(b > 0, a / b)
    for _ in range(rounds):
        new = cells.withColumn("before", F.col("probability"))
        for m in MARGINS:
            new = new.withColumn("probability", F.least(F.lit(1.0), F.col("probability") * F.coalesce(ratio(wanted(m), expected(m)), F.lit(0.0))))
        new = stored(new)
        moved = new.agg(F.max(F.abs(ratio(F.col("probability"), F.col("before")) - 1))).first()[0]
        cells = new.drop("before")
        if moved is None or moved <= tolerance:
            break
    misses = cells.select(*[F.abs(expected(m) - wanted(m)).alias(m) for m in MARGINS]).agg(*[F.max(m).alias(m) for m in MARGINS]).first()
    missed = {m: round(misses[m] / (whole * fraction), 3) for m in MARGINS if (misses[m] or 0) > 0.01 * whole * fraction}
    if missed:
        warnings.warn(f"the documents can't meet all targets; greatest misses as shares of the tokens drawn: {missed}", stacklevel=2)
    return cells.select(*MARGINS, "probability")


def mix_documents(docs: DataFrame, fraction: float = 0.5, targets: DataFrame | None = None, seed: int = 11) -> DataFrame:
    """``doc_id``, its margins and tokens, its ``probability`` and whether it is ``kept``.

    Every document has a row.  The draw depends only on ``doc_id`` and ``seed``, so a task that
    runs again draws the same documents.  Null sources and languages are a value of their own.
    """
    rows = with_cells(docs)
    cells = stored(rows.groupBy(*MARGINS).agg(F.sum("tokens").alias("tokens")))
    raked = rake(cells, flattened_targets(cells) if targets is None else targets, fraction)
    # Written as a table, the cells have a known size, and Spark broadcasts them only if small.
    path = work_dir(docs.sparkSession, "mixing")
    raked.write.parquet(path)
    draw = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 53)) / F.lit(float(1 << 53))
    joined = rows.join(docs.sparkSession.read.parquet(path), list(MARGINS))
    return joined.select("doc_id", *MARGINS, "tokens", "probability", (draw < F.col("probability")).alias("kept"))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The calibrated probability of every document and whether the mix keeps it."""
    return mix_documents(read_corpus_table(spark, tables_dir, "documents"))
