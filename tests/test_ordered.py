"""Jobs that depend on the order of arrival: stopped anywhere, they give the answer of the stored form."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from eddy.plans import words
from tests.conftest import rows_of


def requests_by_hand(spark, tables_dir):
    """Every request with the counts of its words in the prose of earlier arrival batches."""
    lines = spark.read.parquet(f"{tables_dir}/raw_lines.parquet").where("feed in ('docs', 'requests')").collect()
    pieces = lambda line: [] if line is None else [""] if line == "" else line.rstrip(" ").split(" ") if line.strip(" ") else []
    prose = Counter((r["batch_no"], w) for r in lines if r["feed"] == "docs" for w in pieces(r["line"]))
    total = lambda word, batch: sum(n for (b, w), n in prose.items() if w == word and b < batch)
    rows = [(r["line_id"], r["batch_no"], sum(total(w, r["batch_no"]) for w in pieces(r["line"]))) for r in lines if r["feed"] == "requests"]
    return spark.createDataFrame(rows, "request_id long, batch_no long, total long")


def test_counts_are_spread_over_wanted_marks_only(spark):
    counts = spark.range(40).selectExpr("concat('w', id % 3) word", "timestamp_seconds(300 * (id + 1)) window_end", "id + 1 n")
    done, upto = (F.timestamp_seconds(F.lit(300 * mark)) for mark in (20, 22))
    wanted = lambda mark: (mark > done) & (mark <= upto)
    ranked = rows_of(words.rising_words(counts, 2, wanted).collect())
    assert ranked and ranked == rows_of(words.rising_words(counts, 2).where(wanted(F.col("mark"))).collect())
