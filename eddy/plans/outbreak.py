"""Diagnosis-report jobs: code filter, nearest-site labels, hourly outbreak keys and alerts.

Reports arrive in small numbered batches; replayed batches repeat whole rows.  Sites are
a small reference table, applied as one array value (``eddy.operators.sites``) so
labelling a report is a projection: no join, no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eddy.functions.geo import equirect_km
from eddy.functions.text import integer_text
from eddy.functions.time import hour_of_epoch_ms
from eddy.operators.nearest import label_nearest
from eddy.operators.sites import label_sites, site_array
from eddy.sources.tables import read_table

DIAGNOSIS_COLUMNS = ["event_id", "batch_no", "lat", "lng", "event_ms", "diagnosis_code"]


def reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "diagnosis_events", DIAGNOSIS_COLUMNS)


def sites_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "sites")


def code_value(code: str = "diagnosis_code") -> F.Column:
    """The code as a 32-bit integer when it is strictly an optional sign and ASCII digits."""
    return F.when(integer_text(code), F.col(code).try_cast("int"))


def filter_codes(df: DataFrame, max_code: int = 322) -> DataFrame:
    """Reports whose code parses and is at most ``max_code`` (no lower bound), with ``code``."""
    return df.withColumn("code", code_value()).where(F.col("code") <= max_code)


def diagnosis_code_filter(spark: SparkSession, tables_dir: str, max_code: int = 322) -> DataFrame:
    """Reports whose code is an integer of at most ``max_code``; repeats stay."""
    kept = filter_codes(reports(spark, tables_dir), max_code)
    return kept.select("event_id", "batch_no", "lat", "lng", "event_ms", "code")


def nearest_site_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every report with its nearest site by equirectangular distance (``'NONE'`` without coordinates)."""
    df = reports(spark, tables_dir).select("event_id", "lat", "lng")
    return label_sites(df, sites_table(spark, tables_dir)).select("event_id", "lat", "lng", "site", "distance_km")


def nearest_site_legacy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every report labelled with the legacy (swapped-axis) distance, for parity with old results."""
    df = reports(spark, tables_dir).select("event_id", "lat", "lng")
    return label_sites(df, sites_table(spark, tables_dir), metric="legacy").select("event_id", "lat", "lng", "site")


def nearest_outbreak_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every diagnosis report with the outbreak report that was filed closest to it.

    ``outbreak_event_id`` is the smallest id at the nearest place; it and ``distance_km`` are
    null for reports without coordinates.
    """
    filed = read_table(spark, tables_dir, "outbreak_reports").select(F.col("event_id").alias("site"), "lat", "lng")
    near = label_nearest(reports(spark, tables_dir).select("event_id", "lat", "lng"), filed)
    return near.select("event_id", "lat", "lng", F.col("site").alias("outbreak_event_id"), "distance_km")


def with_outbreak_key(df: DataFrame, sites: DataFrame) -> DataFrame:
    """Add ``site``, ``hour`` (hours since the epoch) and ``outbreak_key`` = site:code:hour."""
    labelled = label_sites(df, sites)
    return labelled.withColumn("hour", hour_of_epoch_ms("event_ms")).withColumn(
        "outbreak_key",
        F.concat_ws(":", F.col("site"), F.col("diagnosis_code"), F.col("hour").cast("string")),
    )


def diagnosis_hour_keys(spark: SparkSession, tables_dir: str, max_code: int = 322) -> DataFrame:
    """Kept reports with their site, hour since the epoch and site:code:hour key."""
    kept = filter_codes(reports(spark, tables_dir), max_code)
    return with_outbreak_key(kept, sites_table(spark, tables_dir)).select("event_id", "site", "hour", "outbreak_key")


def site_distance_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distance from every distinct valid report location to every site.

    The answer is the product of locations and sites by definition; each location row
    expands the site array (one value, computed once) instead of joining two tables.
    """
    locs = (
        reports(spark, tables_dir)
        .select("lat", "lng")
        .where(F.col("lat").isNotNull() & ~F.isnan("lat") & F.col("lng").isNotNull() & ~F.isnan("lng"))
        .distinct()
    )
    pairs = locs.select("lat", "lng", F.explode(site_array(sites_table(spark, tables_dir))).alias("_s"))
    return pairs.select(
        "lat",
        "lng",
        F.col("_s.site").alias("site"),
        equirect_km(F.col("lat"), F.col("lng"), F.col("_s.lat"), F.col("_s.lng")).alias("distance_km"),
    )


def dedup_diagnosis_replays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per report id: replayed copies removed, values as stored."""
    return reports(spark, tables_dir).dropDuplicates(["event_id"])


def outbreak_counts_per_batch(spark: SparkSession, tables_dir: str, max_code: int = 322) -> DataFrame:
    """Kept reports counted per batch and site:code:hour key."""
    kept = filter_codes(reports(spark, tables_dir), max_code)
    keyed = with_outbreak_key(kept, sites_table(spark, tables_dir))
    return keyed.groupBy("batch_no", "site", "diagnosis_code", "hour").agg(F.count(F.lit(1)).alias("n"))


def outbreak_alert_log(spark: SparkSession, tables_dir: str, threshold: int = 10_000, max_code: int = 322) -> DataFrame:
    """Every batch in which a key is updated and its running count exceeds ``threshold``.

    Per-batch counts are small (one row per key and batch); the running count per key is a
    window over them, ordered by batch.
    """
    return alerts_above(outbreak_counts_per_batch(spark, tables_dir, max_code), threshold)


def alerts_above(per_batch: DataFrame, threshold: int) -> DataFrame:
    """The alerts of per-batch counts ``n``: batches that take or keep a key above ``threshold``."""
    upto = Window.partitionBy("site", "diagnosis_code", "hour").orderBy("batch_no").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running = per_batch.withColumn("count", F.sum("n").over(upto).cast("bigint"))
    return running.where(F.col("count") > threshold).select(
        "batch_no",
        "site",
        "diagnosis_code",
        "hour",
        "count",
        alert_text().alias("alert"),
    )


def outbreak_incidents(spark: SparkSession, tables_dir: str, threshold: int = 10_000) -> DataFrame:
    """Runs of consecutive hours in which a code exceeds ``threshold`` reports at a site."""
    kept = filter_codes(read_table(spark, tables_dir, "outbreak_reports"))
    key = ["site", "diagnosis_code"]
    hours = with_outbreak_key(kept, sites_table(spark, tables_dir)).groupBy(*key, "hour").agg(F.count(F.lit(1)).alias("n"))
    # Hours in a row keep the same difference to their rank.
    rank = F.row_number().over(Window.partitionBy(*key).orderBy("hour"))
    runs = hours.where(F.col("n") > threshold).withColumn("run", F.col("hour") - rank)
    return runs.groupBy(*key, "run").agg(
        F.min("hour").alias("first_hour"), F.max("hour").alias("last_hour"), F.sum("n").cast("bigint").alias("reports"), F.max("n").alias("peak")
    ).drop("run")


def alert_text() -> F.Column:
    """``Outbreak detected for [site:code:hour]``."""
    return F.concat(
        F.lit("Outbreak detected for ["),
        F.concat_ws(":", F.col("site"), F.col("diagnosis_code"), F.col("hour").cast("string")),
        F.lit("]"),
    )


def outbreak_counts(spark: SparkSession, tables_dir: str, max_code: int = 322) -> DataFrame:
    """Final count per site, code and hour over all batches (the stored-table form)."""
    per_batch = outbreak_counts_per_batch(spark, tables_dir, max_code)
    return per_batch.groupBy("site", "diagnosis_code", "hour").agg(F.sum("n").cast("bigint").alias("count"))


# Reference SQL (DuckDB dialect) --------------------------------------------------------

_KEPT_REPORTS_SQL = """kept AS (
    SELECT *, TRY_CAST(diagnosis_code AS INTEGER) AS code FROM diagnosis_events
    WHERE regexp_full_match(diagnosis_code, '[+-]?[0-9]+') AND TRY_CAST(diagnosis_code AS INTEGER) <= 322
)"""


def _nearest_sql(source: str, distance: str) -> str:
    """CTEs numbering the rows of ``source`` and labelling each with its least-distance site.

    NaN is recognised through its text form: DuckDB's ``isnan`` misses the NaN values read
    from these Parquet files.
    """
    return f"""numbered AS MATERIALIZED (SELECT row_number() OVER () AS rid, * FROM {source}),
distances AS (
    SELECT n.rid, s.site, {distance} AS km FROM numbered n, sites s
    WHERE n.lat IS NOT NULL AND n.lat::VARCHAR NOT ILIKE '%nan%' AND n.lng IS NOT NULL AND n.lng::VARCHAR NOT ILIKE '%nan%'
), best AS (
    SELECT rid, site, km FROM (
        SELECT rid, site, km, row_number() OVER (PARTITION BY rid ORDER BY km, site) AS rn FROM distances
    ) WHERE rn = 1
), labelled AS (
    SELECT n.*, coalesce(b.site, 'NONE') AS site, b.km AS distance_km FROM numbered n LEFT JOIN best b USING (rid)
)"""


_EQUIRECT_SQL = (
    "6371 * sqrt(pow((radians(s.lng) - radians(n.lng)) * cos((radians(s.lat) + radians(n.lat)) / 2), 2)"
    " + pow(radians(s.lat) - radians(n.lat), 2))"
)
_LEGACY_SQL = "6371 * sqrt(pow((s.lat - n.lng) * cos((s.lat + n.lng) / 2), 2) + pow(s.lng - n.lat, 2))"

CODE_FILTER_SQL = f"""WITH {_KEPT_REPORTS_SQL}
SELECT event_id, batch_no, lat, lng, event_ms, code FROM kept"""

LEGACY_SITE_LABEL_SQL = f"""WITH {_nearest_sql('diagnosis_events', _LEGACY_SQL)}
SELECT event_id, lat, lng, site FROM labelled"""

NEAREST_SITE_NAME_SQL = f"""WITH {_nearest_sql('diagnosis_events', _EQUIRECT_SQL)}
SELECT event_id, lat, lng, site FROM labelled"""

OUTBREAK_HOUR_KEYS_SQL = f"""WITH {_KEPT_REPORTS_SQL}, {_nearest_sql('kept', _EQUIRECT_SQL)}
SELECT event_id, site, event_ms // 3600000 AS hour,
       site || ':' || diagnosis_code || ':' || (event_ms // 3600000)::VARCHAR AS outbreak_key
FROM labelled"""

OUTBREAK_COUNTS_SQL = f"""WITH {_KEPT_REPORTS_SQL}, {_nearest_sql('kept', _EQUIRECT_SQL)}
SELECT site, diagnosis_code, event_ms // 3600000 AS hour, count(*)::BIGINT AS count
FROM labelled GROUP BY site, diagnosis_code, event_ms // 3600000"""

OUTBREAK_ALERTS_SQL = f"""WITH {_KEPT_REPORTS_SQL}, {_nearest_sql('kept', _EQUIRECT_SQL)}, per_batch AS (
    SELECT batch_no, site, diagnosis_code, event_ms // 3600000 AS hour, count(*) AS n FROM labelled GROUP BY ALL
), running AS (
    SELECT *, (sum(n) OVER (PARTITION BY site, diagnosis_code, hour ORDER BY batch_no
                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))::BIGINT AS count
    FROM per_batch
)
SELECT batch_no, site, diagnosis_code, hour, count,
       'Outbreak detected for [' || site || ':' || diagnosis_code || ':' || hour::VARCHAR || ']' AS alert
FROM running WHERE count > 10000"""

DEDUPLICATED_REPORTS_SQL = """SELECT DISTINCT ON (event_id) event_id, batch_no, lat, lng, event_ms, diagnosis_code
FROM diagnosis_events ORDER BY event_id"""
