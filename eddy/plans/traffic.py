"""Web-hit enrichment with client areas from an ``ip<TAB>area`` lookup, and per-window
area traffic files.

The lookup is a small, fixed reference file (about two thousand lines).  An ip listed
with two or more different areas is ambiguous and left out; identical repeats count once.
After that each ip has one area, so a hit matches at most one lookup row.  Spark broadcasts
the lookup while its size in bytes allows, and then the hits are not shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eddy.functions.text import TAB, java_split
from eddy.operators.sinks import write_table, write_window_files
from eddy.operators.windows import windowed
from eddy.session import work_dir
from eddy.sources.tables import read_table


def load_lookup(lines: DataFrame) -> DataFrame:
    """``(line_no, ip, area)`` from lines with exactly two tab-separated pieces, exact text."""
    parts = lines.withColumn("_p", java_split(F.col("line"), TAB))
    return parts.where(F.size("_p") == 2).select(
        "line_no", F.col("_p")[0].alias("ip"), F.col("_p")[1].alias("area")
    )


def lookup_status(lookup: DataFrame) -> DataFrame:
    """One row per lookup ip: its area when unique, and whether it is ambiguous."""
    return lookup.groupBy("ip").agg(
        (F.count_distinct("area") > 1).alias("ambiguous"), F.min("area").alias("_area")
    ).select("ip", "ambiguous", F.when(~F.col("ambiguous"), F.col("_area")).alias("area"))


def load_area_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ip-to-area table: lookup lines with exactly two fields, repeats kept."""
    return load_lookup(read_table(spark, tables_dir, "ip_areas"))


def _status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lookup_status(load_area_lookup(spark, tables_dir))


def _hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "ip_hits", ["hit_id", "ip", "hit_at"])


def enrich(hits: DataFrame, status: DataFrame) -> DataFrame:
    """Hits whose ip has exactly one known area, with that area."""
    unique = status.where(~F.col("ambiguous")).select("ip", "area")
    return hits.join(unique, "ip")


def ip_area_enrich(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every hit whose address has exactly one known area, with that area."""
    return enrich(_hits(spark, tables_dir), _status(spark, tables_dir)).select("hit_id", "ip", "hit_at", "area")


def unknown_ip_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hits that get no area, with the reason: ``null_ip``, ``ambiguous`` or ``no_match``."""
    hits = _hits(spark, tables_dir)
    joined = hits.join(_status(spark, tables_dir), "ip", "left")
    reason = (
        F.when(F.col("ip").isNull(), F.lit("null_ip"))
        .when(F.col("ambiguous"), F.lit("ambiguous"))
        .when(F.col("ambiguous").isNull(), F.lit("no_match"))
    )
    return joined.select("hit_id", "ip", reason.alias("reason")).where(F.col("reason").isNotNull())


def approx_distinct_ips_per_area_day(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct client addresses per area and day (HyperLogLog++)."""
    enriched = enrich(_hits(spark, tables_dir), _status(spark, tables_dir))
    return enriched.groupBy("area", F.to_date("hit_at").alias("day")).agg(
        F.approx_count_distinct("ip", rsd).cast("double").alias("distinct_ips")
    )


def area_window_counts(hits: DataFrame, status: DataFrame, size: str = "5 minutes") -> DataFrame:
    """Enriched hits per area in epoch-aligned windows of ``size``; works on a stream too."""
    enriched = enrich(hits, status)
    return windowed(enriched, "hit_at", size, ["area"], {"hits": F.count(F.lit(1))}).select(
        "window_start", "window_end", "area", "hits"
    )


def area_traffic_files(
    spark: SparkSession, tables_dir: str, out_path: str | None = None, size: str = "5 minutes", shards: int | None = 1
) -> DataFrame:
    """Hits per area and window, written as ``area<TAB>hits`` text, one folder per window.

    The counts are stored once, as a table beside the folders; the text is written from that
    table, and the table is returned.
    """
    out = out_path or work_dir(spark, "area_traffic")
    counts = area_window_counts(_hits(spark, tables_dir), _status(spark, tables_dir), size)
    line = F.concat_ws("\t", F.col("area"), F.col("hits").cast("string"))
    stored = write_table(counts, f"{out}/_counts")
    write_window_files(stored, f"{out}/windows", line, F.col("area"), shards)
    return stored


def visitor_sessions(spark: SparkSession, tables_dir: str, idle_minutes: int = 30) -> DataFrame:
    """Visits per client address, split after ``idle_minutes`` without a hit, with the area.

    Hits of one address within the same ``idle_minutes`` of the clock always belong together,
    so they are first reduced to one row; only those few rows are put in order per address.
    """
    idle = F.lit(idle_minutes * 60_000_000)
    hits = _hits(spark, tables_dir).where(F.col("ip").isNotNull())
    near = hits.groupBy("ip", F.floor(F.unix_micros("hit_at") / idle).alias("slot")).agg(
        F.min("hit_at").alias("first"), F.max("hit_at").alias("last"), F.count(F.lit(1)).alias("n")
    )
    order = Window.partitionBy("ip").orderBy("slot")
    gap = F.unix_micros("first") - F.unix_micros(F.lag("last").over(order))
    visits = near.withColumn("new", F.when(gap <= idle, 0).otherwise(1)).withColumn("visit", F.sum("new").over(order))
    found = visits.groupBy("ip", "visit").agg(
        F.min("first").alias("visit_start"), F.max("last").alias("visit_end"), F.sum("n").cast("bigint").alias("hits")
    )
    areas = _status(spark, tables_dir).select("ip", "area")
    return found.join(areas, "ip", "left").select("ip", "visit_start", "visit_end", "hits", "area")


# Reference SQL (DuckDB dialect) --------------------------------------------------------

_LOOKUP_SQL = """split AS (
    SELECT line_no, CASE WHEN line = '' THEN [''] WHEN rtrim(line, chr(9)) = '' THEN []::VARCHAR[]
        ELSE list_slice(string_split(line, chr(9)), 1, len(string_split(line, chr(9))) - (length(line) - length(rtrim(line, chr(9))))) END AS p
    FROM ip_areas
), lookup AS (SELECT line_no, p[1] AS ip, p[2] AS area FROM split WHERE len(p) = 2),
status AS (SELECT ip, count(DISTINCT area) > 1 AS ambiguous, min(area) AS area FROM lookup GROUP BY ip)"""

AREA_LOOKUP_SQL = f"""WITH {_LOOKUP_SQL}
SELECT line_no, ip, area FROM lookup"""

ENRICHED_HITS_SQL = f"""WITH {_LOOKUP_SQL}
SELECT h.hit_id, h.ip, h.hit_at, s.area FROM ip_hits h JOIN status s ON h.ip = s.ip AND NOT s.ambiguous"""

UNKNOWN_HITS_SQL = f"""WITH {_LOOKUP_SQL}
SELECT h.hit_id, h.ip, CASE WHEN h.ip IS NULL THEN 'null_ip' WHEN s.ambiguous THEN 'ambiguous' ELSE 'no_match' END AS reason
FROM ip_hits h LEFT JOIN status s ON h.ip = s.ip
WHERE s.ip IS NULL OR s.ambiguous"""

AREA_WINDOW_HITS_SQL = f"""WITH {_LOOKUP_SQL}
SELECT to_timestamp((epoch_us(h.hit_at) // 300000000) * 300) AS window_start,
       to_timestamp((epoch_us(h.hit_at) // 300000000) * 300 + 300) AS window_end,
       s.area, count(*)::BIGINT AS hits
FROM ip_hits h JOIN status s ON h.ip = s.ip AND NOT s.ambiguous
GROUP BY epoch_us(h.hit_at) // 300000000, s.area"""


VISITOR_SESSIONS_SQL = """WITH lines AS (
    SELECT string_split(rtrim(line, chr(9)), chr(9)) AS p FROM ip_areas
), areas AS (
    SELECT p[1] AS ip, CASE WHEN count(DISTINCT p[2]) = 1 THEN min(p[2]) END AS area FROM lines WHERE len(p) = 2 GROUP BY p[1]
), marked AS (
    SELECT ip, hit_at, CASE WHEN hit_at - lag(hit_at) OVER w <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS new
    FROM ip_hits WHERE ip IS NOT NULL WINDOW w AS (PARTITION BY ip ORDER BY hit_at)
), numbered AS (
    SELECT *, sum(new) OVER (PARTITION BY ip ORDER BY hit_at RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS visit FROM marked
), visits AS (
    SELECT ip, min(hit_at) AS visit_start, max(hit_at) AS visit_end, count(*)::BIGINT AS hits FROM numbered GROUP BY ip, visit
)
SELECT ip, visit_start, visit_end, hits, area FROM visits LEFT JOIN areas USING (ip)"""
