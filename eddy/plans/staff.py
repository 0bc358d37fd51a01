"""Staff-message jobs: ``name age title tel`` lines counted per name.

A line is accepted only with exactly four space-separated pieces (legacy split: a double
space gives an empty piece, so such a line is rejected).  Repeated messages count again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.functions.text import SPACE, java_split
from eddy.plans.words import feed_lines


def parse_staff(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Accepted messages ``(line_id, batch_no, name, age, title, tel)`` and rejected lines."""
    marked = lines.withColumn("_p", java_split(F.col("line"), SPACE)).withColumn(
        "_ok", F.coalesce((F.size("_p") == 4) & ~F.array_contains("_p", ""), F.lit(False))
    )
    accepted = marked.where("_ok").select(
        "line_id",
        "batch_no",
        F.col("_p")[0].alias("name"),
        F.col("_p")[1].alias("age"),
        F.col("_p")[2].alias("title"),
        F.col("_p")[3].alias("tel"),
    )
    rejected = marked.where(~F.col("_ok")).select("line_id", "batch_no", "line")
    return accepted, rejected


def staff_batch_name_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted staff messages per arrival batch and name."""
    accepted, _ = parse_staff(feed_lines(spark, tables_dir, "staff", ("line_id", "batch_no", "line")))
    return accepted.groupBy("batch_no", "name").agg(F.count(F.lit(1)).alias("count"))


def staff_name_counts_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted staff messages per name over all batches (stored-table form)."""
    accepted, _ = parse_staff(feed_lines(spark, tables_dir, "staff", ("line_id", "batch_no", "line")))
    return accepted.groupBy("name").agg(F.count(F.lit(1)).alias("count"))


# Reference SQL (DuckDB dialect) --------------------------------------------------------

_ACCEPTED_STAFF_SQL = """WITH msgs AS (
    SELECT batch_no, CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
        ELSE list_slice(string_split(line, ' '), 1, len(string_split(line, ' ')) - (length(line) - length(rtrim(line, ' ')))) END AS p
    FROM raw_lines WHERE feed = 'staff' AND line IS NOT NULL
), accepted AS (SELECT batch_no, p[1] AS name FROM msgs WHERE len(p) = 4)"""

STAFF_COUNTS_PER_BATCH_SQL = _ACCEPTED_STAFF_SQL + """
SELECT batch_no, name, count(*)::BIGINT AS count FROM accepted GROUP BY batch_no, name"""

STAFF_NAME_TOTALS_SQL = _ACCEPTED_STAFF_SQL + """
SELECT name, count(*)::BIGINT AS count FROM accepted GROUP BY name"""
