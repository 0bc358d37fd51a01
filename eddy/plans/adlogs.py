"""Ad-server log jobs: parsing tab-separated view, click and bill lines and the hourly report.

Field positions differ by kind and are declared in ``LAYOUTS`` (zero-based, after a
legacy tab split).  A line is rejected when a needed field is missing, its time is shorter
than 13 characters (the hour is the first 13), or a bill cost is not a strict integer.
Rejected lines go to a quarantine with their id.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eddy.functions.text import TAB, java_split, parse_integer
from eddy.operators.aggregates import top_k
from eddy.operators.joins import merge_metrics
from eddy.operators.sinks import write_table
from eddy.session import work_dir
from eddy.sources.tables import read_table, spread

# Zero-based field positions of each log kind: time, line item, account, group, cost.
LAYOUTS = {
    "view": {"time": 0, "line_item": 6, "account": 10, "ad_group": 12},
    "click": {"time": 0, "line_item": 4, "account": 5, "ad_group": 6},
    "bill": {"time": 6, "line_item": 1, "account": 3, "ad_group": 2, "cost": 4},
}
KEYS = ["hour", "line_item", "account", "ad_group"]


def _position(name: str) -> F.Column:
    """Zero-based position of field ``name`` for the line's kind (null if the kind lacks it)."""
    expr = None
    for kind, layout in LAYOUTS.items():
        if name in layout:
            pos = F.lit(layout[name])
            expr = F.when(F.col("kind") == kind, pos) if expr is None else expr.when(F.col("kind") == kind, pos)
    return expr


def parse_lines(logs: DataFrame, keep: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    """Typed rows and rejected rows (log_id, kind, line, reason) of ``logs`` (log_id, kind, line).

    Typed rows also carry the columns of ``logs`` that ``keep`` names.

    The line is split once; fields are picked by a position that depends on the kind.
    Accepted and rejected rows are emitted through ``inline`` of a one-element (or empty)
    array rather than a filter: Catalyst pushes a filter below the projection that split
    the line (and below any repartition), repeating the split for every field it tests;
    a generator is not crossed, so the split runs once per row, wherever the rows are.
    """
    needed = F.greatest(*[_position(n) for n in ("time", "line_item", "account", "ad_group")]) + 1
    needed = F.greatest(needed, F.coalesce(_position("cost") + 1, F.lit(0)))
    fields = logs.withColumn("_f", java_split(F.col("line"), TAB))
    time_text = F.get(F.col("_f"), _position("time"))
    cost = parse_integer(F.get(F.col("_f"), _position("cost")))
    reason = (
        F.when(~F.coalesce(F.col("kind").isin(*LAYOUTS), F.lit(False)), F.lit("unknown_kind"))
        .when(F.size("_f") < needed, F.lit("missing_field"))
        .when(F.length(time_text) < 13, F.lit("short_time"))
        .when((F.col("kind") == "bill") & cost.isNull(), F.lit("bad_cost"))
    )
    marked = fields.withColumn("_reason", reason)
    record = F.struct(
        "log_id",
        "kind",
        F.substring(time_text, 1, 13).alias("hour"),
        *[F.get(F.col("_f"), _position(n)).alias(n) for n in ("line_item", "account", "ad_group")],
        cost.alias("cost"),
        *keep,
    )
    parsed = marked.select(F.inline(F.when(F.col("_reason").isNull(), F.array(record))))
    rejected = marked.select(
        F.inline(F.when(F.col("_reason").isNotNull(), F.array(F.struct("log_id", "kind", "line", F.col("_reason").alias("reason")))))
    )
    return parsed, rejected


def ad_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spread(read_table(spark, tables_dir, "ad_logs", ["log_id", "kind", "line"]))


def parse_ad_logs(spark: SparkSession, tables_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Typed table of accepted log lines; rejected lines are written to a quarantine table."""
    parsed, rejected = parse_lines(ad_logs(spark, tables_dir))
    write_table(rejected, quarantine_path or work_dir(spark, "ad_log_quarantine"))
    return parsed


def hourly_report(parsed: DataFrame) -> DataFrame:
    """Views, clicks and cost per hour, line item, account and group; 0 where a log has no rows.

    One aggregate over the typed lines of all three kinds: every key found in any log gets
    a row, which is the full outer match of the three metrics, at the cost of a single
    shuffle.  Works on a stream as well (update mode).
    """
    return parsed.groupBy(*KEYS).agg(
        F.count(F.when(F.col("kind") == "view", 1)).alias("views"),
        F.count(F.when(F.col("kind") == "click", 1)).alias("clicks"),
        F.coalesce(F.sum(F.when(F.col("kind") == "bill", F.col("cost"))), F.lit(0).cast("bigint")).alias("cost"),
    )


def hourly_report_by_join(parsed: DataFrame) -> DataFrame:
    """The same report merged from three separately aggregated metric tables."""
    views = parsed.where(F.col("kind") == "view").groupBy(*KEYS).agg(F.count(F.lit(1)).alias("views"))
    clicks = parsed.where(F.col("kind") == "click").groupBy(*KEYS).agg(F.count(F.lit(1)).alias("clicks"))
    cost = parsed.where(F.col("kind") == "bill").groupBy(*KEYS).agg(F.sum("cost").alias("cost"))
    return merge_metrics({"views": views, "clicks": clicks, "cost": cost}, KEYS)


def ad_log_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rejected ad-server lines with the reason each was set aside."""
    _, rejected = parse_lines(ad_logs(spark, tables_dir))
    return rejected


def ad_hourly_report(
    spark: SparkSession, tables_dir: str, out_path: str | None = None, quarantine_path: str | None = None
) -> DataFrame:
    """The hourly ad report, stored as a table; rejected lines go to a quarantine table."""
    parsed, rejected = parse_lines(ad_logs(spark, tables_dir))
    base = out_path or work_dir(spark, "ad_hourly_report")
    write_table(rejected, quarantine_path or f"{base}/quarantine")
    return write_table(hourly_report(parsed), f"{base}/report")


def ad_running_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per line item and hour, the billed cost and the running cost up to that hour."""
    parsed, _ = parse_lines(ad_logs(spark, tables_dir).where(F.col("kind") == "bill"))
    hourly = parsed.groupBy("line_item", "hour").agg(F.sum("cost").alias("cost"))
    # One row per line item and hour: a line item has at most one row per hour.
    upto = Window.partitionBy("line_item").orderBy("hour").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return hourly.withColumn("running_cost", F.sum("cost").over(upto))


def _views(spark: SparkSession, tables_dir: str) -> DataFrame:
    parsed, _ = parse_lines(ad_logs(spark, tables_dir).where(F.col("kind") == "view"))
    return parsed


def ad_top_line_items_per_hour(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most viewed line items of every hour."""
    views = _views(spark, tables_dir).groupBy("hour", "line_item").agg(F.count(F.lit(1)).alias("views"))
    ranked = top_k(views, ["hour"], "views", k, tie=["line_item"])
    return ranked.select("hour", F.col("rank").cast("int"), "line_item", "views")


def ad_approx_distinct_line_items(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct viewed line items per hour (HyperLogLog++)."""
    return _views(spark, tables_dir).groupBy("hour").agg(
        F.approx_count_distinct("line_item", rsd).cast("double").alias("line_items")
    )


def _delay_at(share: float) -> F.Column:
    """The smallest delay that ``share`` of the late lines do not exceed, from sorted counts ``_d``."""

    def step(state: F.Column, d: F.Column) -> F.Column:
        seen = state["seen"] + d["n"]
        found = F.coalesce(state["found"], F.when(seen >= F.col("late_lines") * share, d["delay"]))
        return F.struct(seen.alias("seen"), found.alias("found"))

    start = F.struct(F.lit(0).cast("bigint").alias("seen"), F.lit(None).cast("bigint").alias("found"))
    return F.aggregate("_d", start, step, lambda state: state["found"])


def lines_with_start(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted lines with ``received_at`` and the ``start`` of their hour; hours that are no real time are left out."""
    logs = spread(read_table(spark, tables_dir, "ad_logs", ["log_id", "kind", "line", "received_at"]))
    parsed, _ = parse_lines(logs, keep=["received_at"])
    written = F.when(F.col("hour").rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}$"), F.translate("hour", "T", " "))
    return parsed.withColumn("start", F.try_to_timestamp(written, F.lit("yyyy-MM-dd HH"))).where("start is not null")


def ad_report_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rows of the hourly report that changed after their hour had ended, with the figures before and after.

    ``first_*`` are the figures from the lines that had arrived when the hour ended;
    ``corrected_at`` is the arrival of the last line after that.
    """
    late = F.col("received_at") > F.col("start") + F.expr("INTERVAL 1 HOUR")
    lines = lines_with_start(spark, tables_dir).withColumn("late", late)
    number = lambda kind, when: F.count(F.when((F.col("kind") == kind) & when, 1))
    cost = lambda when: F.coalesce(F.sum(F.when((F.col("kind") == "bill") & when, F.col("cost"))), F.lit(0).cast("bigint"))
    any_line = F.lit(True)
    return lines.groupBy(*KEYS).agg(
        number("view", ~F.col("late")).alias("first_views"), number("click", ~F.col("late")).alias("first_clicks"), cost(~F.col("late")).alias("first_cost"),
        number("view", any_line).alias("views"), number("click", any_line).alias("clicks"), cost(any_line).alias("cost"),
        F.max(F.when(F.col("late"), F.col("received_at"))).alias("corrected_at"),
    ).where("corrected_at is not null")


def ad_report_late_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per hour, how many accepted lines arrived after the hour had ended, and how late.

    The delays are in whole seconds, rounded up; they tell how long the rows of an hour must
    stay open.  Hours that are no real time are left out.
    """
    timed = lines_with_start(spark, tables_dir)
    micros = F.unix_micros("received_at") - F.unix_micros("start") - F.lit(3_600_000_000)
    delay = F.when(micros > 0, F.ceil(micros / 1_000_000)).cast("bigint")
    counts = timed.groupBy("hour", delay.alias("delay")).agg(F.count(F.lit(1)).alias("n"))
    return counts.groupBy("hour").agg(
        F.sum("n").alias("lines"), F.coalesce(F.sum(F.when(F.col("delay").isNotNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("late_lines"),
        F.max("delay").alias("max_delay_s"), F.sort_array(F.collect_list(F.when(F.col("delay").isNotNull(), F.struct("delay", "n")))).alias("_d"),
    ).select("hour", "lines", "late_lines", _delay_at(0.5).alias("median_delay_s"), _delay_at(0.99).alias("p99_delay_s"), "max_delay_s")


def ad_resent_charges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per account, the billed cost and the part of it that comes from lines sent again.

    Bill lines with equal text are one charge; all but one of them were sent again.
    """
    parsed, _ = parse_lines(ad_logs(spark, tables_dir).where(F.col("kind") == "bill"), keep=["line"])
    charges = parsed.groupBy("account", "cost", "line").agg(F.count(F.lit(1)).alias("n"))
    total = lambda value: F.sum(value).cast("bigint")
    return charges.groupBy("account").agg(
        total("n").alias("bill_lines"), total(F.col("n") - 1).alias("resent_lines"),
        total(F.col("cost") * F.col("n")).alias("cost"), total(F.col("cost") * (F.col("n") - 1)).alias("resent_cost"),
    )


# Reference SQL (DuckDB dialect) --------------------------------------------------------

PARSED_AD_LOGS_SQL = """WITH split AS (
    SELECT log_id, kind, CASE WHEN line = '' THEN [''] WHEN rtrim(line, chr(9)) = '' THEN []::VARCHAR[]
        ELSE list_slice(string_split(line, chr(9)), 1, len(string_split(line, chr(9))) - (length(line) - length(rtrim(line, chr(9))))) END AS f
    FROM ad_logs
), fields AS (
    SELECT log_id, kind,
        CASE kind WHEN 'view' THEN f[1] WHEN 'click' THEN f[1] WHEN 'bill' THEN f[7] END AS t,
        CASE kind WHEN 'view' THEN f[7] WHEN 'click' THEN f[5] WHEN 'bill' THEN f[2] END AS line_item,
        CASE kind WHEN 'view' THEN f[11] WHEN 'click' THEN f[6] WHEN 'bill' THEN f[4] END AS account,
        CASE kind WHEN 'view' THEN f[13] WHEN 'click' THEN f[7] WHEN 'bill' THEN f[3] END AS ad_group,
        CASE kind WHEN 'bill' THEN f[5] END AS cost_text
    FROM split
), parsed AS (
    SELECT log_id, kind, substr(t, 1, 13) AS hour, line_item, account, ad_group,
        CASE WHEN regexp_full_match(cost_text, '[+-]?[0-9]+') THEN TRY_CAST(cost_text AS BIGINT) END AS cost
    FROM fields
    WHERE kind IN ('view', 'click', 'bill') AND length(t) >= 13
      AND line_item IS NOT NULL AND account IS NOT NULL AND ad_group IS NOT NULL
), accepted AS (SELECT * FROM parsed WHERE kind <> 'bill' OR cost IS NOT NULL)"""

PARSE_AD_LOGS_SQL = PARSED_AD_LOGS_SQL + """
SELECT log_id, kind, hour, line_item, account, ad_group, cost FROM accepted"""

HOURLY_AD_REPORT_SQL = PARSED_AD_LOGS_SQL + """
SELECT hour, line_item, account, ad_group,
       count(*) FILTER (WHERE kind = 'view')::BIGINT AS views,
       count(*) FILTER (WHERE kind = 'click')::BIGINT AS clicks,
       coalesce(sum(cost) FILTER (WHERE kind = 'bill'), 0)::BIGINT AS cost
FROM accepted GROUP BY hour, line_item, account, ad_group"""

RUNNING_LINE_ITEM_COST_SQL = PARSED_AD_LOGS_SQL + """, hourly AS (
    SELECT line_item, hour, sum(cost)::BIGINT AS cost FROM accepted WHERE kind = 'bill' GROUP BY line_item, hour
)
SELECT line_item, hour, cost,
       (sum(cost) OVER (PARTITION BY line_item ORDER BY hour ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))::BIGINT AS running_cost
FROM hourly"""

AD_LOG_QUARANTINE_SQL = PARSED_AD_LOGS_SQL.replace("""), accepted AS (SELECT * FROM parsed WHERE kind <> 'bill' OR cost IS NOT NULL)""", ")") + """
SELECT s.log_id, s.kind, a.line,
       CASE WHEN s.kind IS NULL OR s.kind NOT IN ('view', 'click', 'bill') THEN 'unknown_kind'
            WHEN len(s.f) < CASE s.kind WHEN 'view' THEN 13 ELSE 7 END THEN 'missing_field'
            WHEN length(CASE s.kind WHEN 'bill' THEN s.f[7] ELSE s.f[1] END) < 13 THEN 'short_time'
            ELSE 'bad_cost' END AS reason
FROM split s JOIN ad_logs a USING (log_id)
WHERE s.log_id NOT IN (SELECT log_id FROM parsed WHERE kind <> 'bill' OR cost IS NOT NULL)"""


REPORT_CORRECTIONS_SQL = PARSED_AD_LOGS_SQL + """, timed AS (
    SELECT a.*, l.received_at, l.received_at > try_strptime(replace(hour, 'T', ' '), '%Y-%m-%d %H') + INTERVAL 1 HOUR AS late
    FROM accepted a JOIN ad_logs l USING (log_id) WHERE regexp_full_match(hour, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}')
)
SELECT hour, line_item, account, ad_group, count(*) FILTER (kind = 'view' AND NOT late) AS first_views,
       count(*) FILTER (kind = 'click' AND NOT late) AS first_clicks, coalesce(sum(cost) FILTER (NOT late), 0)::BIGINT AS first_cost,
       count(*) FILTER (kind = 'view') AS views, count(*) FILTER (kind = 'click') AS clicks, coalesce(sum(cost), 0)::BIGINT AS cost,
       max(received_at) FILTER (late) AS corrected_at
FROM timed WHERE late IS NOT NULL GROUP BY hour, line_item, account, ad_group HAVING bool_or(late)"""

RESENT_CHARGES_SQL = """WITH bills AS (
    SELECT line, split_part(line, chr(9), 4) AS account, TRY_CAST(split_part(line, chr(9), 5) AS BIGINT) AS cost, split_part(line, chr(9), 7) AS written,
           len(string_split(rtrim(line, chr(9)), chr(9))) AS fields
    FROM ad_logs WHERE kind = 'bill'
), charges AS (
    SELECT account, cost, line, count(*) AS n FROM bills
    WHERE fields >= 7 AND length(written) >= 13 AND regexp_full_match(split_part(line, chr(9), 5), '[+-]?[0-9]+') GROUP BY ALL
)
SELECT account, sum(n)::BIGINT AS bill_lines, sum(n - 1)::BIGINT AS resent_lines, sum(cost * n)::BIGINT AS cost,
       sum(cost * (n - 1))::BIGINT AS resent_cost FROM charges GROUP BY account"""
