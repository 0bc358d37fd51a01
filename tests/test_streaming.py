"""Streaming jobs: every registered job resumes after a stop without double counting, and its
final answer equals the stored-table form."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from eddy.plans import contacts, words
from eddy.sources.tables import SCHEMAS
from eddy.streaming import words as stream_words
from eddy.streaming.sinks import few_partitions, init_epoch_table, read_epochs, read_epochs_by_key, run, settings, write_epoch
from tests.conftest import make_tables

UTC = dt.timezone.utc
T0 = dt.datetime(2026, 3, 2, tzinfo=UTC)
STREAMED = ["raw_lines", "ad_logs", "contacts", "contact_attrs", "diagnosis_events"]


@pytest.fixture(scope="module")
def halves(spark, data_root, tmp_path_factory):
    """The smallest tables, each split into two deliveries by the parity of its first column."""
    source = f"{data_root}/sf0.001"
    parts = {}
    for name in STREAMED:
        df = spark.read.schema(SCHEMAS[name]).parquet(f"{source}/{name}.parquet")
        odd = F.pmod(F.xxhash64(df.columns[0]), F.lit(2)) == 1
        parts[name] = (df.where(~odd), df.where(odd))
    return source, parts


def test_rewriting_a_batch_replaces_it(spark, tmp_path):
    path = str(tmp_path / "t")
    schema = stream_words.COUNT_SCHEMA
    init_epoch_table(spark, path, schema)
    batch = spark.createDataFrame([("a", 1), ("b", 2)], schema)
    write_epoch(batch, path, 0)
    write_epoch(batch, path, 0)
    write_epoch(batch, path, 1)
    assert read_epochs(spark, path, schema).count() == 4


def test_tasks_of_the_latest_counts_stay_small(spark, tmp_path):
    path, schema = str(tmp_path / "t"), stream_words.COUNT_SCHEMA
    init_epoch_table(spark, path, schema)
    for epoch in (0, 1):
        write_epoch(spark.range(2_000).coalesce(1).select(F.col("id").cast("string").alias("word"), (F.col("id") + epoch).alias("count")), path, epoch)
    stored = read_epochs_by_key(spark, path, schema, ["word"], task_rows=400)
    tasks = stored.groupBy(F.spark_partition_id().alias("task")).agg(F.count("*").alias("n"), F.count_distinct("word").alias("words")).collect()
    assert sum(t.n for t in tasks) == 4_000 and sum(t.words for t in tasks) == 2_000 and max(t.n for t in tasks) < 800


def test_prose_of_one_file_is_dealt_out_and_files_come_in_several_batches(spark, tmp_path):
    # Made-up lines for the test.
    for part in (0, 1):
        rows = [(i, "docs", 0, T0 + dt.timedelta(seconds=i), f"word{i}") for i in range(part * 200, part * 200 + 200)]
        make_tables(spark, str(tmp_path / f"part{part}"), {"raw_lines": rows})
        spark.read.parquet(str(tmp_path / f"part{part}/raw_lines.parquet")).coalesce(1).write.mode("append").parquet(str(tmp_path / "raw_lines.parquet"))
    tasks = []
    lines = stream_words.prose_stream(spark, str(tmp_path), batch_bytes=1)
    sink = lambda batch, epoch: tasks.append([r["count"] for r in batch.groupBy(F.spark_partition_id()).count().collect()])
    with settings(spark, few_partitions(spark)):
        run(lines.writeStream.foreachBatch(sink), str(tmp_path / "checkpoint"))
    assert [sum(t) for t in tasks] == [200, 200] and all(max(t) < 150 for t in tasks)
