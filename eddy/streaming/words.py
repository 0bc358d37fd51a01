"""Streaming jobs over the received text lines.

Each job has two layers: a function that takes a streaming DataFrame and output paths and
runs the stream (usable on any file, Kafka or other source), and a job taking
``(spark, tables_dir)`` that streams the stored ``raw_lines`` table through it and returns
the final stored answer.  Started again with the same ``out_path``, a job resumes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from eddy.functions.text import COMMA, SPACE, WHITESPACE
from eddy.operators.running import global_rank, running_aggregate
from eddy.operators.sinks import write_table
from eddy.operators.tokens import tokenize
from eddy.operators.windows import windowed
from eddy.plans.words import request_word_totals
from eddy.session import work_dir
from eddy.sources.replay import stream_table
from eddy.sources.tables import read_table
from eddy.streaming.sinks import epoch_sink, init_epoch_table, new_report, read_epochs, read_epochs_by_key, run, write_epoch

LINE_SCHEMA = StructType(
    [
        StructField("line_id", LongType()),
        StructField("batch_no", LongType()),
        StructField("arrived_at", TimestampType()),
        StructField("line", StringType()),
    ]
)


def feed_stream(spark: SparkSession, tables_dir: str, feed: str | None = None, max_bytes: int | None = None) -> DataFrame:
    """One feed (or all rows) of the stored ``raw_lines`` as a stream."""
    lines = stream_table(spark, tables_dir, "raw_lines", max_bytes=max_bytes)
    if feed is not None:
        lines = lines.where(F.col("feed") == feed)
    return lines.select(*LINE_SCHEMA.fieldNames())


def prose_stream(spark: SparkSession, tables_dir: str, batch_bytes: int = 64 * 1024 * 1024) -> DataFrame:
    """The prose as a stream, for counts per word and moment.

    Nearly every word is a new key there, and a task keeps all keys that it counts in memory.  So a
    micro-batch takes files of ``batch_bytes`` in all, and their lines are dealt out over its tasks.
    """
    return feed_stream(spark, tables_dir, "docs", batch_bytes).repartition("line_id", "line")


# Running word totals --------------------------------------------------------------------

COUNT_SCHEMA = StructType([StructField("word", StringType()), StructField("count", LongType())])


def run_word_totals(lines: DataFrame, changes: str, checkpoint: str, sep: str = SPACE, trigger: dict | None = None) -> None:
    """Keep running word totals in checkpointed state; store each batch's changed totals."""
    spark = lines.sparkSession
    init_epoch_table(spark, changes, COUNT_SCHEMA)
    tokens = tokenize(lines, "line", sep, token="word", position=None)
    totals = tokens.groupBy("word").agg(F.count(F.lit(1)).alias("count"))
    run(totals.writeStream.outputMode("update").foreachBatch(epoch_sink(changes)), checkpoint, trigger)


def latest_totals(spark: SparkSession, changes: str) -> DataFrame:
    """The latest stored total of every word (totals only grow, so the latest is the largest)."""
    return read_epochs(spark, changes, COUNT_SCHEMA).groupBy("word").agg(F.max("count").alias("count"))


def live_word_count(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Running prose word totals from a stream, with a report of the latest total per word
    and the word's rank in byte order.  Stopping and resuming never counts a token twice."""
    base = out_path or work_dir(spark, "live_word_count")
    lines = feed_stream(spark, tables_dir, "docs")
    run_word_totals(lines, f"{base}/changes", f"{base}/checkpoint")
    report = global_rank(latest_totals(spark, f"{base}/changes"), ["word"], "rank")
    return write_table(report.select("word", "count", "rank"), new_report(base))


def word_total_lookup(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Each request answered from the totals that the running word count keeps in its state.

    The count first takes in the prose that is new since the last call with this ``out_path``; what it
    has counted before is not read again.
    """
    base = out_path or work_dir(spark, "word_total_lookup")
    run_word_totals(feed_stream(spark, tables_dir, "docs"), f"{base}/changes", f"{base}/checkpoint")
    state = spark.read.format("statestore").load(f"{base}/checkpoint")
    return request_word_totals(spark, tables_dir, state.select("key.word", F.col("value.count").alias("total")))


# Sliding windows ------------------------------------------------------------------------

WINDOW_COUNT_SCHEMA = StructType(
    [
        StructField("window_start", TimestampType()),
        StructField("window_end", TimestampType()),
        StructField("word", StringType()),
        StructField("count", LongType()),
    ]
)


def run_sliding_counts(
    lines: DataFrame, changes: str, checkpoint: str, size: str = "2 seconds", slide: str = "1 second",
    watermark: str | None = None, trigger: dict | None = None,
) -> None:
    """Whitespace-separated word counts per sliding arrival-time window, in checkpointed state.

    ``watermark`` (for live input arriving in time order) lets Spark drop the state of
    closed windows; a replay of stored files, which may be picked up in any order, runs
    without one so that no row is ever dropped.
    """
    spark = lines.sparkSession
    init_epoch_table(spark, changes, WINDOW_COUNT_SCHEMA)
    if watermark:
        lines = lines.withWatermark("arrived_at", watermark)
    tokens = tokenize(lines, "line", WHITESPACE, keep=["arrived_at"], token="word", position=None)
    counts = windowed(tokens, "arrived_at", size, ["word"], {"count": F.count(F.lit(1))}, slide=slide).select(
        "window_start", "window_end", "word", "count"
    )
    run(counts.writeStream.outputMode("update").foreachBatch(epoch_sink(changes)), checkpoint, trigger)


def sliding_word_counts(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Prose word counts in 2 s arrival windows sliding every second, from a checkpointed stream."""
    base = out_path or work_dir(spark, "sliding_word_counts")
    run_sliding_counts(prose_stream(spark, tables_dir), f"{base}/changes", f"{base}/checkpoint")
    key = ["window_start", "window_end", "word"]
    stored = read_epochs_by_key(spark, f"{base}/changes", WINDOW_COUNT_SCHEMA, key)
    return stored.groupBy(*key).agg(F.max("count").alias("count"))


# Per-batch counts with a blocked-word side output -------------------------------------

BATCH_COUNT_SCHEMA = StructType(
    [StructField("batch_no", LongType()), StructField("word", StringType()), StructField("count", LongType())]
)
REJECTED_SCHEMA = StructType([StructField("batch_no", LongType()), StructField("rejected", LongType())])


def run_blacklist_counts(
    lines: DataFrame, blocked: DataFrame, counts: str, rejected: str, checkpoint: str, trigger: dict | None = None
) -> None:
    """Per arrival batch, counts of unblocked tag words, and blocked occurrences on the side.

    Counts are keyed by the ``batch_no`` column, so a batch split over several
    micro-batches is summed when read (``batch_counts``).  Spark broadcasts the
    blocked set when its size allows.
    """
    spark = lines.sparkSession
    init_epoch_table(spark, counts, BATCH_COUNT_SCHEMA)
    init_epoch_table(spark, rejected, REJECTED_SCHEMA)
    block_set = blocked.select("word").distinct()

    def per_batch(batch: DataFrame, epoch_id: int) -> None:
        tokens = tokenize(batch, "line", COMMA, keep=["batch_no"], token="word", position=None)
        tokens = tokens.join(block_set.withColumn("_blocked", F.lit(True)), "word", "left").persist()
        kept = tokens.where(F.col("_blocked").isNull()).groupBy("batch_no", "word").agg(F.count(F.lit(1)).alias("count"))
        hits = tokens.where(F.col("_blocked")).groupBy("batch_no").agg(F.count(F.lit(1)).alias("rejected"))
        write_epoch(kept, counts, epoch_id)
        write_epoch(hits, rejected, epoch_id)
        tokens.unpersist()

    run(lines.writeStream.foreachBatch(per_batch), checkpoint, trigger)


def batch_counts(spark: SparkSession, counts: str) -> DataFrame:
    return read_epochs(spark, counts, BATCH_COUNT_SCHEMA).groupBy("batch_no", "word").agg(
        F.sum("count").cast("bigint").alias("count")
    )


def rejected_per_batch(spark: SparkSession, rejected: str) -> DataFrame:
    return read_epochs(spark, rejected, REJECTED_SCHEMA).groupBy("batch_no").agg(
        F.sum("rejected").cast("bigint").alias("rejected")
    )


def blacklist_word_count(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Per-batch tag word counts without blocked words, from a stream; the blocked
    occurrences per batch are stored beside them (``rejected_per_batch``)."""
    base = out_path or work_dir(spark, "blacklist_word_count")
    lines = feed_stream(spark, tables_dir, "tags")
    blocked = read_table(spark, tables_dir, "blocked_words")
    run_blacklist_counts(lines, blocked, f"{base}/counts", f"{base}/rejected", f"{base}/checkpoint")
    return batch_counts(spark, f"{base}/counts")


# Record counts ------------------------------------------------------------------------

LINES_SCHEMA = StructType([StructField("lines", LongType())])
RECORDS_SCHEMA = StructType([StructField("batch_no", LongType()), StructField("records", LongType())])


def run_line_count(lines: DataFrame, counts: str, checkpoint: str, trigger: dict | None = None) -> None:
    """Store the row count of every micro-batch exactly once."""
    init_epoch_table(lines.sparkSession, counts, LINES_SCHEMA)

    def per_batch(batch: DataFrame, epoch_id: int) -> None:
        write_epoch(batch.agg(F.count(F.lit(1)).alias("lines")), counts, epoch_id)

    run(lines.writeStream.foreachBatch(per_batch), checkpoint, trigger)


def global_line_count_restartable(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Replay-safe count of all received lines: per-batch counts committed once, summed."""
    base = out_path or work_dir(spark, "global_line_count")
    lines = feed_stream(spark, tables_dir)
    run_line_count(lines, f"{base}/counts", f"{base}/checkpoint")
    stored = read_epochs(spark, f"{base}/counts", LINES_SCHEMA)
    return stored.agg(F.coalesce(F.sum("lines"), F.lit(0)).cast("bigint").alias("lines"))


def run_record_counts(lines: DataFrame, counts: str, checkpoint: str, trigger: dict | None = None) -> None:
    """Store, per micro-batch, how many records of each arrival batch it carried."""
    init_epoch_table(lines.sparkSession, counts, RECORDS_SCHEMA)

    def per_batch(batch: DataFrame, epoch_id: int) -> None:
        write_epoch(batch.groupBy("batch_no").agg(F.count(F.lit(1)).alias("records")), counts, epoch_id)

    run(lines.writeStream.foreachBatch(per_batch), checkpoint, trigger)


def records_with_total(spark: SparkSession, counts: str) -> DataFrame:
    """Records per arrival batch and the running total over batches."""
    per_batch = read_epochs(spark, counts, RECORDS_SCHEMA).groupBy("batch_no").agg(
        F.sum("records").cast("bigint").alias("records")
    )
    return running_aggregate(
        per_batch, {"total_records": F.col("records")}, [], ["batch_no"], F.col("batch_no").bitwiseAND(F.lit(~0xFFF))
    ).select("batch_no", "records", "total_records")


def file_watch_line_counts(spark: SparkSession, tables_dir: str, watch_dir: str | None = None) -> DataFrame:
    """Watch a folder for new line files; per arrival batch, records and running total.

    Each new file is picked up exactly once (the checkpoint records the files seen).
    """
    base = watch_dir or work_dir(spark, "file_watch")
    lines = feed_stream(spark, tables_dir)
    run_record_counts(lines, f"{base}/counts", f"{base}/checkpoint")
    return records_with_total(spark, f"{base}/counts")


# Reference SQL (DuckDB dialect) for the final answers of the streams ----------------------

LINE_COUNT_SQL = "SELECT count(*)::BIGINT AS lines FROM raw_lines"

RECORDS_PER_BATCH_SQL = """WITH per_batch AS (SELECT batch_no, count(*)::BIGINT AS records FROM raw_lines GROUP BY batch_no)
SELECT batch_no, records,
       (sum(records) OVER (ORDER BY batch_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))::BIGINT AS total_records
FROM per_batch"""
