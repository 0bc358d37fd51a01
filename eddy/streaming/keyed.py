"""Streaming forms of the keyed counts and sums.

Each job streams its stored table into checkpointed aggregates and stores what every
micro-batch changed; the answer is the last stored value of every key.  Started again with
the same ``out_path``, a job resumes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eddy.functions.text import COMMA, SPACE
from eddy.functions.time import millis_to_timestamp
from eddy.operators.aggregates import latest_by_key
from eddy.operators.sinks import write_table
from eddy.operators.windows import windowed
from eddy.plans.words import word_counts
from eddy.session import work_dir
from eddy.sources.replay import stream_table
from eddy.streaming.sinks import epoch_sink, init_epoch_table, new_report, read_epochs_by_key, run
from eddy.streaming.words import feed_stream, prose_stream


def run_to_latest(totals: DataFrame, keys: Sequence[str], base: str) -> DataFrame:
    """Run the streaming aggregate ``totals`` and return the latest stored row of every key."""
    spark, schema = totals.sparkSession, totals.schema
    init_epoch_table(spark, f"{base}/changes", schema)
    run(totals.writeStream.outputMode("update").foreachBatch(epoch_sink(f"{base}/changes")), f"{base}/checkpoint")
    values = [c for c in totals.columns if c not in keys]
    stored = read_epochs_by_key(spark, f"{base}/changes", schema, keys)
    return latest_by_key(stored, list(keys), values, ["epoch"]).select(*totals.columns)


def per_batch_word_counts(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Tag word counts that start anew with every arrival batch."""
    counts = word_counts(feed_stream(spark, tables_dir, "tags"), COMMA, keys=["batch_no"])
    return run_to_latest(counts, ["batch_no", "word"], out_path or work_dir(spark, "per_batch_word_counts"))


def running_totals_changed_keys(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Per arrival batch, the total so far of every prose word that occurs in it."""
    counts = word_counts(prose_stream(spark, tables_dir), SPACE, keys=["batch_no"])
    latest = run_to_latest(counts, ["batch_no", "word"], out_path or work_dir(spark, "running_totals"))
    upto = Window.partitionBy("word").orderBy("batch_no").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return latest.select("batch_no", "word", F.sum("count").over(upto).cast("bigint").alias("total"))


def tumbling_key_counts(spark: SparkSession, tables_dir: str, out_path: str | None = None, size: str = "10 seconds") -> DataFrame:
    """Events per key in event-time windows of ``size``; no event is dropped as late."""
    events = stream_table(spark, tables_dir, "timed_events").withColumn("event_time", millis_to_timestamp("event_ms"))
    counts = windowed(events, "event_time", size, ["event_key"], {"count": F.count(F.lit(1))})
    return run_to_latest(counts, ["event_key", "window_start", "window_end"], out_path or work_dir(spark, "tumbling_counts"))


def latest_contacts(people: DataFrame, attrs: DataFrame) -> DataFrame:
    """The current record of every id in two streams of records, whichever side comes first.

    The record with the greatest batch and row number counts, so neither the order of
    delivery nor a repeated delivery changes the result.  Ids that only attributes have are
    not ``listed`` yet.
    """
    person, attr = F.struct("batch_no", "row_id", "name", "tel"), F.struct("batch_no", "row_id", "sex")
    records = people.select(F.col("id_name").alias("id"), person.alias("person")).unionByName(
        attrs.select(F.col("id_sex").alias("id"), attr.alias("attr")), allowMissingColumns=True
    )
    latest = records.where("id is not null").groupBy("id").agg(F.max("person").alias("p"), F.max("attr").alias("a"))
    return latest.select(
        "id", "p.name", "p.tel", "a.sex", F.greatest("p.batch_no", "a.batch_no").alias("updated_batch"),
        F.col("p").isNotNull().alias("listed"),
    )


def contact_directory(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """One current record per person, kept from the streams of person and attribute records.

    The directory is stored as a table; attributes may arrive before or after their person.
    """
    base = out_path or work_dir(spark, "contact_directory")
    people, attrs = (stream_table(spark, tables_dir, name) for name in ("contacts", "contact_attrs"))
    current = run_to_latest(latest_contacts(people, attrs), ["id"], base)
    return write_table(current.where("listed").drop("listed"), new_report(base))
