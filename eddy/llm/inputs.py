"""Readers and sampling shared by the text-preparation operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.session import checkpoint_root
from eddy.sources.tables import table_path


def read_corpus_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One of the corpus tables (``documents``, ``labels``, ``pages``, ``embeddings``)."""
    return spark.read.parquet(table_path(tables_dir, name))


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder, with its lineage cut."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def is_held_out(doc_id: Column) -> Column:
    """True for the third of the documents that no model may learn from."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 3 == 1


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label: str, max_rows: int, only_training: bool = True
) -> DataFrame:
    """Up to ``max_rows`` documents with their 0/1 ``label``: columns ``text`` and ``label``.

    The sample is the rows with the smallest hash of ``doc_id``, so it is the same on every
    run.  It is small by construction and therefore broadcast; the documents are not shuffled.
    """
    rows = labels.select(F.col("doc_id").alias("sample_id"), F.col(label).cast("int").alias("label"))
    rows = rows.where("sample_id is not null and label in (0, 1)")
    if only_training:
        rows = rows.where(~is_held_out(F.col("sample_id")))
    rows = rows.orderBy(F.xxhash64("sample_id"), "sample_id", "label").limit(max_rows)
    texts = docs.select(F.col("doc_id").alias("sample_id"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.join(F.broadcast(rows), "sample_id").select("text", "label")
