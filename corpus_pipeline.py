"""From raw documents to token ids: the stages that prepare a training corpus.

Each stage takes ``(spark, docs, sf_dir)`` and returns a DataFrame.  ``run`` writes the result
of every stage as Parquet, and the next stage reads it, so a failed run loses one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.llm.inputs import read_corpus_table
from eddy.llm.mixing import mix_documents
from eddy.llm.pii import fit_span_model, personal_spans
from eddy.llm.piece_tokenizer import read_model, tokenize_documents
from eddy.llm.quality import fit_quality_model, judge_quality
from eddy.llm.simhash import near_duplicate_groups
from eddy.session import work_dir


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality rules reject."""
    model = fit_quality_model(docs, read_corpus_table(spark, sf_dir, "labels"))
    return docs.where(judge_quality(F.col("text"), model)["kept"])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near copies.

    Rows without an id stay; rows that repeat an id stay or go together.
    """
    groups = near_duplicate_groups(docs, shingle_words=3, max_distance=2)
    copies = groups.where("doc_id <> component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti")


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by the name of its kind and count the characters anew."""
    found = personal_spans(docs, fit_span_model(docs))
    changed = {"text": F.col("redacted"), "n_chars": F.length("redacted").cast("bigint")}
    return found.select(*[changed.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns])


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Draw documents so that sources, languages and topics meet their target weights."""
    kept = mix_documents(docs).where("kept").select(F.col("doc_id").alias("kept_id")).distinct()
    return docs.join(kept, docs["doc_id"].eqNullSafe(kept["kept_id"]), "left_semi")


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every document that is left."""
    return tokenize_documents(docs, read_model())


STAGES = [
    ("quality rules", keep_good_documents),
    ("near duplicates", drop_near_duplicates),
    ("personal data", redact_personal_data),
    ("mixing", mix_sources),
    ("tokens", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages in order, from the stored documents; the result of the last one."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    folder = work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
