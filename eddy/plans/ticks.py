"""Tick-line jobs: ``key@seconds`` lines counted in event-time windows with bounded
disorder and allowed lateness.

Seconds count from a fixed base instant (``BASE_MS``).  Ticks arrive out of event-time
order; the watermark along the arrival order decides which are on time, late (still
counted, making their window fire again) or dropped (see ``eddy.operators.lateness``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.functions.text import AT, java_split, parse_integer
from eddy.operators.lateness import label_lateness, window_firings
from eddy.operators.sinks import write_table
from eddy.plans.words import feed_lines
from eddy.session import checkpoint_root, work_dir

# Base instant of the tick seconds: 2019-01-20 12:00 UTC in epoch milliseconds.
BASE_MS = 1_547_985_600_000
WINDOW_MS = 10_000
DISORDER_MS = 10_000
LATENESS_MS = 5_000
# Largest epoch-millisecond magnitude a timestamp can hold.
MAX_MS = 9_223_372_036_854_775


def parse_ticks(lines: DataFrame, base_ms: int = BASE_MS) -> tuple[DataFrame, DataFrame]:
    """Parsed ticks ``(line_id, key, event_ms, event_time, arrived_at)`` and rejected lines.

    A line parses when its second ``@``-piece is a strict integer; extra pieces are
    ignored and the key (piece 0) is kept exactly, even when empty.
    """
    pieces = lines.withColumn("_p", java_split(F.col("line"), AT))
    seconds = parse_integer(F.get(F.col("_p"), 1))
    event_ms = F.try_add(F.lit(base_ms), F.try_multiply(seconds, F.lit(1000)))
    reason = (
        F.when(F.col("line").isNull(), F.lit("null_line"))
        .when(F.size("_p") < 2, F.lit("no_seconds"))
        .when(seconds.isNull(), F.lit("bad_seconds"))
        .when(~F.coalesce(F.abs("event_ms") <= F.lit(MAX_MS), F.lit(False)), F.lit("out_of_range"))
    )
    marked = pieces.withColumn("event_ms", event_ms).withColumn("_reason", reason)
    record = F.struct(
        "line_id",
        F.col("_p")[0].alias("key"),
        "event_ms",
        F.timestamp_millis("event_ms").alias("event_time"),
        "arrived_at",
    )
    # Emitted through a generator, not a filter, so the split is not repeated (see
    # eddy.plans.adlogs.parse_lines).
    parsed = marked.select(F.inline(F.when(F.col("_reason").isNull(), F.array(record))))
    rejected = marked.select(
        F.inline(F.when(F.col("_reason").isNotNull(), F.array(F.struct("line_id", "line", F.col("_reason").alias("reason")))))
    )
    return parsed, rejected


def _ticks(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return parse_ticks(feed_lines(spark, tables_dir, "ticks", ("line_id", "arrived_at", "line")))


def tick_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tick lines that do not parse, with the reason."""
    _, rejected = _ticks(spark, tables_dir)
    return rejected


def parse_tick_lines(spark: SparkSession, tables_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Typed ticks; lines that do not parse are written to a quarantine table."""
    parsed, rejected = _ticks(spark, tables_dir)
    write_table(rejected, quarantine_path or work_dir(spark, "tick_quarantine"))
    return parsed.select("line_id", "key", "event_time")


def labelled_ticks(parsed: DataFrame, block_seconds: int = 1) -> DataFrame:
    """Ticks with watermark, window and lateness class in arrival order (arrived_at, line_id)."""
    secs = F.unix_seconds("arrived_at")
    return label_lateness(
        parsed,
        "event_ms",
        ["arrived_at", "line_id"],
        secs - F.pmod(secs, F.lit(block_seconds)),
        WINDOW_MS,
        DISORDER_MS,
        LATENESS_MS,
    )


def tick_lateness_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each parsed tick labelled ``on_time``, ``late`` or ``dropped``."""
    parsed, _ = _ticks(spark, tables_dir)
    return labelled_ticks(parsed).select(
        "line_id", "key", "event_time", F.timestamp_millis("window_start_ms").alias("window_start"), "class"
    )


def window_report(labelled: DataFrame) -> DataFrame:
    """Kept ticks per key and window, with the report line of each window."""
    counts = labelled.where(F.col("class") != "dropped").groupBy("key", "window_start_ms").agg(
        F.count(F.lit(1)).alias("count")
    )
    start = F.timestamp_millis("window_start_ms")
    end = F.timestamp_millis(F.col("window_start_ms") + F.lit(WINDOW_MS))
    fmt = "yyyy-MM-dd HH:mm:ss"
    report = F.format_string(
        "key:%s, window:[%s, %s), elements count:%d",
        F.col("key"),
        F.date_format(start, fmt),
        F.date_format(end, fmt),
        F.col("count"),
    )
    return counts.select("key", start.alias("window_start"), end.alias("window_end"), "count", report.alias("report"))


def tick_late_window_report(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Per key and 10 s window, the ticks kept under 10 s disorder and 5 s lateness, with
    report lines written as text; rejected lines are quarantined."""
    base = out_path or work_dir(spark, "tick_window_report")
    parsed, rejected = _ticks(spark, tables_dir)
    write_table(rejected, f"{base}/quarantine")
    report = write_table(window_report(labelled_ticks(parsed)), f"{base}/windows")
    report.select("report").write.text(f"{base}/report_lines")
    return report


def tick_window_firings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sequence of window results of a lateness-aware counter: one first firing, then
    one refiring per accepted late tick.  The labelled ticks are computed once and stored."""
    checkpoint_root(spark)
    parsed, _ = _ticks(spark, tables_dir)
    firings = window_firings(labelled_ticks(parsed).checkpoint(), ["key"], ["arrived_at", "line_id"], "line_id", WINDOW_MS)
    return firings.select(
        "key",
        F.timestamp_millis("window_start_ms").alias("window_start"),
        F.col("firing").cast("int"),
        "count",
        F.col("trigger_id").alias("trigger_line_id"),
    )


# Reference SQL (DuckDB dialect): a plain running max over the arrival order ------------

_CLASSED_TICKS_SQL = """WITH t AS (
    SELECT line_id, arrived_at, CASE WHEN line = '' THEN [''] WHEN rtrim(line, '@') = '' THEN []::VARCHAR[]
        ELSE list_slice(string_split(line, '@'), 1, len(string_split(line, '@')) - (length(line) - length(rtrim(line, '@')))) END AS p
    FROM raw_lines WHERE feed = 'ticks' AND line IS NOT NULL
), parsed AS (
    SELECT line_id, arrived_at, p[1] AS key, 1547985600000 + TRY_CAST(p[2] AS BIGINT) * 1000 AS event_ms
    FROM t WHERE len(p) >= 2 AND regexp_full_match(p[2], '[+-]?[0-9]+') AND TRY_CAST(p[2] AS BIGINT) IS NOT NULL
), lab AS (
    SELECT *, max(event_ms) OVER (ORDER BY arrived_at, line_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - 10000 AS wm,
           event_ms - ((event_ms % 10000) + 10000) % 10000 AS ws
    FROM parsed
), cls AS (
    SELECT *, ws + 10000 AS we,
           CASE WHEN wm < ws + 10000 - 1 THEN 'on_time' WHEN wm < ws + 10000 - 1 + 5000 THEN 'late' ELSE 'dropped' END AS class
    FROM lab
)"""

PARSED_TICKS_SQL = _CLASSED_TICKS_SQL + """
SELECT line_id, key, make_timestamp(event_ms * 1000) AS event_time FROM parsed"""

TICK_CLASSES_SQL = _CLASSED_TICKS_SQL + """
SELECT line_id, key, make_timestamp(event_ms * 1000) AS event_time, make_timestamp(ws * 1000) AS window_start, class FROM cls"""

TICK_WINDOW_REPORT_SQL = _CLASSED_TICKS_SQL + """
SELECT key, make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 10000) * 1000) AS window_end,
       count(*)::BIGINT AS count,
       printf('key:%s, window:[%s, %s), elements count:%d', key,
              strftime(make_timestamp(ws * 1000), '%Y-%m-%d %H:%M:%S'),
              strftime(make_timestamp((ws + 10000) * 1000), '%Y-%m-%d %H:%M:%S'), count(*)) AS report
FROM cls WHERE class <> 'dropped' GROUP BY key, ws"""

TICK_FIRINGS_SQL = _CLASSED_TICKS_SQL + """, win AS (
    SELECT key, ws, we, count(*) FILTER (WHERE class = 'on_time') AS on_time FROM cls WHERE class <> 'dropped' GROUP BY key, ws, we
), first_fire AS (
    SELECT w.key, w.ws, 1 AS firing, w.on_time AS count,
           (SELECT c.line_id FROM cls c WHERE c.wm >= w.we - 1 ORDER BY c.arrived_at, c.line_id LIMIT 1) AS trigger_line_id
    FROM win w WHERE w.on_time > 0
), late AS (
    SELECT key, ws, line_id, row_number() OVER (PARTITION BY key, ws ORDER BY arrived_at, line_id) AS j FROM cls WHERE class = 'late'
)
SELECT key, make_timestamp(ws * 1000) AS window_start, firing::INTEGER AS firing, count::BIGINT AS count, trigger_line_id FROM first_fire
UNION ALL
SELECT l.key, make_timestamp(l.ws * 1000), (l.j + CASE WHEN w.on_time > 0 THEN 1 ELSE 0 END)::INTEGER, (w.on_time + l.j)::BIGINT, l.line_id
FROM late l JOIN win w ON w.key = l.key AND w.ws = l.ws"""

TICK_QUARANTINE_SQL = """WITH t AS (
    SELECT line_id, line, CASE WHEN line = '' THEN [''] WHEN rtrim(line, '@') = '' THEN []::VARCHAR[]
        ELSE list_slice(string_split(line, '@'), 1, len(string_split(line, '@')) - (length(line) - length(rtrim(line, '@')))) END AS p
    FROM raw_lines WHERE feed = 'ticks'
)
SELECT line_id, line, CASE WHEN line IS NULL THEN 'null_line' WHEN len(p) < 2 THEN 'no_seconds' ELSE 'bad_seconds' END AS reason
FROM t WHERE line IS NULL OR len(p) < 2 OR NOT regexp_full_match(p[2], '[+-]?[0-9]+') OR TRY_CAST(p[2] AS BIGINT) IS NULL"""
