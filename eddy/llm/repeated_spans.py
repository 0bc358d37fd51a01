"""Removal of passages that repeat across documents.

Every run of several consecutive sentences is hashed.  Runs with the same hash are joined over
all documents; the first one in order of ``doc_id`` and place stays, and every sentence that
any later one covers is removed.

Copied passages often start or end inside a sentence.  So sentences are divided further: of every
``WINDOW`` consecutive words of a sentence, a part ends after the one with the smallest hash.  Wherever
a passage stands, the windows inside it choose the same words, so from 4 * ``WINDOW`` words on it always
holds three whole parts.  Whole sentences are divided alike everywhere, so repeated runs of them are
found however short they are.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.llm.inputs import read_corpus_table
from eddy.session import work_dir

#: A word with the white space around it.
WORD = re.compile(r"\s*\S+\s*|\s+")
#: How many runs, and characters of changed texts, leave a task at a time; bounds its memory.
RUNS, CHARACTERS = 1 << 15, 1 << 20
#: Of so many consecutive words, at least one ends a sentence part.
WINDOW = 12
#: The place of the run that ends with the text, and what the places of short runs count from.
LAST, SHORT = (1 << 31) - 1, 1 << 30


def chosen_words(words: list[str], ends: list[bool]) -> set[int]:
    """The places of the words with the smallest hash of any ``WINDOW`` consecutive ones of a sentence; of equal words the last."""
    if len(words) < WINDOW:
        return set()
    hashes = np.fromiter((zlib.crc32(w.encode()) for w in words), "uint32", len(words))
    back = np.lib.stride_tricks.sliding_window_view(hashes, WINDOW)[:, ::-1].argmin(axis=1)
    before = np.concatenate([[0], np.cumsum(ends)])
    inside = before[WINDOW - 1 : len(words)] == before[: len(words) - WINDOW + 1]
    return set((np.arange(WINDOW - 1, len(words)) - back)[inside].tolist())


def sentence_parts(text: str | None) -> tuple[list[str], list[int], list[bool]]:
    """The sentence parts of a text, their numbers of words, and which of them end a sentence.

    A part ends with a sentence, with a line, or after a word that its hash chooses.  The parts
    keep their white space; joined, they are the text.
    """
    pieces = WORD.findall(text or "")
    words = [piece.strip() for piece in pieces]
    ends = [word.endswith((".", "!", "?")) or "\n" in piece for piece, word in zip(pieces, words)]
    chosen = chosen_words(words, ends)
    parts, sizes, last, start = [], [], [], 0
    for end, ended in enumerate(ends, 1):
        if ended or end - 1 in chosen or end == len(pieces):
            parts.append("".join(pieces[start:end]))
            sizes.append(end - start)
            last.append(ended or end == len(pieces))
            start = end
    return parts, sizes, last


def runs_of(sizes: list[int], last: list[bool], run: int, least_words: int) -> dict[int, tuple[int, int]]:
    """Start and end (exclusive) of the runs of a text, by their place.

    From every part on, a run takes at least ``run`` parts and ``least_words`` words.  One more run,
    at the place ``LAST``, ends with the text where no other does, so that a copied text is covered to its end.
    ``run`` whole sentences with fewer words are a run too, at the place ``SHORT + start``.
    """
    runs, end, words = {}, 0, 0
    for start, size in enumerate(sizes):
        while end < len(sizes) and (end - start < run or words < least_words):
            words += sizes[end]
            end += 1
        if end - start < run or words < least_words:
            break
        runs[start] = (start, end)
        words -= size
    start, words = len(sizes), 0
    while start and (len(sizes) - start < run or words < least_words):
        start -= 1
        words += sizes[start]
    if words >= least_words and len(sizes) - start >= run and runs.get(start) != (start, len(sizes)):
        runs[LAST] = (start, len(sizes))
    ends = [0] + [i for i, ended in enumerate(last, 1) if ended]
    for start, end in zip(ends, ends[run:]):
        if end - start < least_words and sum(sizes[start:end]) < least_words:
            runs[SHORT + start] = (start, end)
    return runs


def sentence_runs(docs: DataFrame, run: int = 3, least_words: int = 20) -> DataFrame:
    """``hash``, ``place``, ``doc_id`` and ``digest`` of every run of sentence parts.

    White space is made even before hashing.  Texts with fewer than ``run`` sentences and
    ``least_words`` words have no run: what they share with others is too short to show copying.
    ``digest`` is a short hash of the text, which tells rows with the same id but other texts apart.
    Runs leave a task in slices, so its memory follows the longest text and not the batch.
    """

    def table(rows: list[int], places: list[int], hashes: list[int], batch: pd.DataFrame) -> pd.DataFrame:
        at = np.array(rows, dtype="int64")
        return pd.DataFrame({
            "hash": np.array(hashes, dtype="uint64").view("int64"), "place": np.array(places, dtype="int32"),
            "doc_id": batch["doc_id"].to_numpy()[at], "digest": batch["digest"].to_numpy()[at],
        })

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows, places, hashes = [], [], []
            for row, text in enumerate(batch["text"]):
                parts, sizes, last = sentence_parts(text)
                even = [" ".join(p.split()).encode() for p in parts]
                for place, (start, end) in runs_of(sizes, last, run, least_words).items():
                    rows.append(row)
                    places.append(place)
                    hashes.append(xxhash.xxh3_64_intdigest(b" ".join(even[start:end])))
                if len(rows) >= RUNS:
                    yield table(rows, places, hashes, batch)
                    rows, places, hashes = [], [], []
            yield table(rows, places, hashes, batch)

    rows = docs.select("doc_id", F.hash("text").alias("digest"), "text").where("doc_id is not null")
    return rows.mapInPandas(hashed, "hash bigint, place int, doc_id bigint, digest int")


def repeated_runs(docs: DataFrame, run: int = 3, least_words: int = 20) -> DataFrame:
    """``doc_id``, ``digest`` and the ``places`` of the runs that an earlier document or place has."""
    spark, path = docs.sparkSession, work_dir(docs.sparkSession, "repeated_spans")
    # A table of columns takes much less room than stored rows.
    sentence_runs(docs, run, least_words).write.parquet(f"{path}/runs")
    runs = spark.read.parquet(f"{path}/runs")
    here = F.struct("doc_id", "digest", "place")
    first = runs.groupBy("hash").agg(F.min(here).alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    # Read from a table, the first places are shuffled anew, and Spark can split the join where very
    # many documents share one passage.
    first.write.parquet(f"{path}/first")
    later = runs.join(spark.read.parquet(f"{path}/first"), "hash").where(here != F.col("first"))
    return later.groupBy("doc_id", "digest").agg(F.collect_set("place").alias("places"))


def without_runs(text: str | None, places: list[int], run: int, least_words: int) -> tuple[str | None, list[int]]:
    """The text without the runs at ``places``, and the numbers of the removed sentence parts."""
    if not len(places):
        return text, []
    parts, sizes, last = sentence_parts(text)
    runs = runs_of(sizes, last, run, least_words)
    gone, upto = [], 0
    for start, end in sorted(runs[p] for p in places if p in runs):
        gone += range(max(start, upto), end)
        upto = max(upto, end)
    drop = set(gone)
    return "".join(p for i, p in enumerate(parts) if i not in drop), gone


def remove_repeated_spans(docs: DataFrame, run: int = 3, least_words: int = 20) -> DataFrame:
    """``doc_id``, ``text`` without repeated passages, ``n_removed`` and ``removed_places``.

    Every row of ``docs`` has a row in the result.  Null texts stay null, and rows without a
    ``doc_id`` stay as they are, because nothing orders them.  A few words at the edges of a
    passage may stay, where its surroundings share their sentence part or no run fits.  Rows that repeat both id and
    text are one document and are treated alike.
    """
    gone = repeated_runs(docs, run, least_words)

    def changed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids, texts, removed, held = [], [], [], 0
            for doc_id, text, places in batch.itertuples(index=False):
                text, parts = without_runs(text, places, run, least_words)
                ids.append(doc_id)
                texts.append(text)
                removed.append(parts)
                held += len(text or "")
                if held >= CHARACTERS:
                    yield pd.DataFrame({"doc_id": pd.array(ids, "Int64"), "text": texts, "removed_places": removed})
                    ids, texts, removed, held = [], [], [], 0
            yield pd.DataFrame({"doc_id": pd.array(ids, "Int64"), "text": texts, "removed_places": removed})

    rows = docs.select("doc_id", "text", F.hash("text").alias("digest")).join(gone, ["doc_id", "digest"], "left")
    rows = rows.select(F.col("doc_id").cast("bigint"), "text", F.coalesce("places", F.array().cast("array<int>")).alias("places"))
    rows = rows.mapInPandas(changed, "doc_id bigint, text string, removed_places array<int>")
    return rows.select("doc_id", "text", F.size("removed_places").alias("n_removed"), "removed_places")


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the passages that an earlier document or place already has."""
    return remove_repeated_spans(read_corpus_table(spark, tables_dir, "documents"))
