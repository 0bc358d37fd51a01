"""Joins of person records (``contacts``) with attribute records (``contact_attrs``).

Ids are matched as exact text (``id_name`` to ``id_sex``); null ids never match, except
in the cogroup, where null is one group of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.operators.joins import cogroup_lists
from eddy.sources.tables import read_table


def people(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "contacts").alias("c")


def attributes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "contact_attrs").alias("a")


def _pair_ids() -> list[F.Column]:
    return [F.col("c.row_id").alias("contact_row_id"), F.col("a.row_id").alias("attr_row_id")]


def _join(spark: SparkSession, tables_dir: str, how: str) -> DataFrame:
    c, a = people(spark, tables_dir), attributes(spark, tables_dir)
    # Null ids match nothing.  The second key spreads them over the tasks of an outer join.
    spread = F.when(F.col("c.id_name").isNull(), F.col("c.row_id")).otherwise(0)
    spread_other = F.when(F.col("a.id_sex").isNull(), F.col("a.row_id")).otherwise(0)
    return c.join(a, (F.col("c.id_name") == F.col("a.id_sex")) & (spread == spread_other), how)


def contact_inner_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every matching pair of person and attribute records, batches ignored."""
    return _join(spark, tables_dir, "inner").select(
        *_pair_ids(), F.col("c.id_name").alias("id"), "c.name", "c.tel", "a.sex"
    )


def contact_left_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every person record with its matching attribute records, or nulls."""
    return _join(spark, tables_dir, "left").select(
        *_pair_ids(), F.col("c.id_name").alias("id"), "c.name", "c.tel", "a.sex"
    )


def contact_full_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matching pairs plus unmatched records of both sides, with one merged id column."""
    return _join(spark, tables_dir, "full").select(
        *_pair_ids(), F.coalesce("c.id_name", "a.id_sex").alias("id"), "c.name", "c.tel", "a.sex"
    )


def contact_cogroup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per id (null included), the sorted names and the sorted sex values side by side."""
    return cogroup_lists(
        people(spark, tables_dir), attributes(spark, tables_dir), "id_name", "id_sex", "name", "sex",
        "id", "names", "sexes",
    )


def batch_join(c: DataFrame, a: DataFrame) -> DataFrame:
    """Pairs of records with equal id inside the same batch only."""
    c, a = c.alias("c"), a.alias("a")
    cond = (F.col("c.batch_no") == F.col("a.batch_no")) & (F.col("c.id_name") == F.col("a.id_sex"))
    return c.join(a, cond).select(
        F.col("c.id_name").alias("id"), "c.name", "c.tel", "a.sex", F.col("c.batch_no").alias("batch_no")
    )


def contact_batch_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Person and attribute records joined on id within the same arrival batch."""
    return batch_join(people(spark, tables_dir), attributes(spark, tables_dir))


def with_phone_prefix(df: DataFrame, prefix: str = "186") -> DataFrame:
    """Rows whose ``tel`` starts with ``prefix``; a null phone never does."""
    return df.where(F.col("tel").startswith(prefix))


def contact_prefix_join_batch(spark: SparkSession, tables_dir: str, prefix: str = "186") -> DataFrame:
    """Same-batch pairs whose phone starts with ``prefix`` (stored-table form)."""
    return with_phone_prefix(contact_batch_join(spark, tables_dir), prefix)


# Reference SQL (DuckDB dialect) --------------------------------------------------------

CONTACT_INNER_JOIN_SQL = """SELECT c.row_id AS contact_row_id, a.row_id AS attr_row_id, c.id_name AS id, c.name, c.tel, a.sex
FROM contacts c JOIN contact_attrs a ON c.id_name = a.id_sex"""

CONTACT_LEFT_JOIN_SQL = """SELECT c.row_id AS contact_row_id, a.row_id AS attr_row_id, c.id_name AS id, c.name, c.tel, a.sex
FROM contacts c LEFT JOIN contact_attrs a ON c.id_name = a.id_sex"""

CONTACT_FULL_JOIN_SQL = """SELECT c.row_id AS contact_row_id, a.row_id AS attr_row_id, coalesce(c.id_name, a.id_sex) AS id, c.name, c.tel, a.sex
FROM contacts c FULL JOIN contact_attrs a ON c.id_name = a.id_sex"""

CONTACT_COGROUP_SQL = """WITH n AS (SELECT id_name AS id, list_sort(list(name) FILTER (WHERE name IS NOT NULL)) AS names FROM contacts GROUP BY id_name),
s AS (SELECT id_sex AS id, list_sort(list(sex) FILTER (WHERE sex IS NOT NULL)) AS sexes FROM contact_attrs GROUP BY id_sex)
SELECT coalesce(n.id, s.id) AS id, coalesce(n.names, []::VARCHAR[]) AS names, coalesce(s.sexes, []::VARCHAR[]) AS sexes
FROM n FULL JOIN s ON n.id IS NOT DISTINCT FROM s.id"""

CONTACT_BATCH_JOIN_SQL = """SELECT c.id_name AS id, c.name, c.tel, a.sex, c.batch_no
FROM contacts c JOIN contact_attrs a ON c.batch_no = a.batch_no AND c.id_name = a.id_sex"""

CONTACT_PREFIX_JOIN_SQL = CONTACT_BATCH_JOIN_SQL + " WHERE starts_with(c.tel, '186')"

CONTACT_DIRECTORY_SQL = """WITH people AS (
    SELECT id_name AS id, name, tel, batch_no FROM contacts WHERE id_name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id_name ORDER BY batch_no DESC, row_id DESC, name DESC, tel DESC NULLS LAST) = 1
), attrs AS (
    SELECT id_sex AS id, sex, batch_no FROM contact_attrs WHERE id_sex IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id_sex ORDER BY batch_no DESC, row_id DESC, sex DESC NULLS LAST) = 1
)
SELECT p.id, p.name, p.tel, a.sex, greatest(p.batch_no, a.batch_no) AS updated_batch
FROM people p LEFT JOIN attrs a ON a.id = p.id"""
