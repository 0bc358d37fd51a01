"""Operators that learn: held-out accuracy, fixed counts and odd rows."""

import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from eddy.llm import language_id, quality, toxicity
from eddy.llm.inputs import is_held_out

DOCS = "doc_id long, text string, lang string, score double"


def words(seed: int, stems: str, n: int) -> str:
    """Made-up text from the given stems."""
    return " ".join(np.random.default_rng(seed).choice(stems.split(), n))


def test_held_out_is_a_third_by_checksum(spark):
    rows = spark.range(60).select("id", is_held_out(F.col("id")).alias("h")).collect()
    assert all(r["h"] == (zlib.crc32(str(r["id"]).encode()) % 3 == 1) for r in rows)


@pytest.fixture(scope="module")
def corpus(spark):
    """Two invented languages; a text is toxic when it names both an insult and a group."""
    rows, labels = [], []
    for i in range(600):
        north = i % 2 == 0
        text = words(i, "berg tal wald fluss stein" if north else "monte valle selva fiume pietra", 30)
        insult, group = i % 4 < 2, i % 3 == 0
        text += " grumble" * insult + " islanders" * group
        rows.append((i, text, "north" if north else "south", 0.5))
        labels.append((i, int(insult and group)))
    odd = [(1000, None, None, None), (1001, "", "north", None), (None, "berg tal", None, 1.0), (1003, "123 --", None, None), (1004, "wald " * 60_000, None, None)]
    return spark.createDataFrame(rows + odd, DOCS).cache(), spark.createDataFrame(labels + [(None, 1), (5000, None)], "doc_id long, toxic int")


def test_toxicity_learns_a_pair_of_terms(spark, corpus):
    docs, labels = corpus
    model = toxicity.fit_toxicity_model(docs, labels)
    scored = docs.select("doc_id", is_held_out(F.col("doc_id")).alias("h"), toxicity.toxicity_score(F.col("text"), model).alias("s"))
    rows = scored.join(labels, "doc_id").where("h").collect()
    assert len(rows) > 100 and all((r["s"] >= 0.7) == bool(r["toxic"]) for r in rows)
    assert scored.where("s between 0 and 1").count() == docs.count()


def test_toxicity_without_labels_is_zero(corpus):
    docs, labels = corpus
    model = toxicity.fit_toxicity_model(docs, labels.limit(0))
    assert model is None
    assert docs.select(toxicity.toxicity_score(F.col("text"), model).alias("s")).where("s <> 0").count() == 0


def test_language_profiles(corpus):
    docs, _ = corpus
    found = language_id.identify_language(F.col("text"), language_id.language_profiles(docs))
    rows = {r["doc_id"]: r for r in docs.select("doc_id", "lang", found.alias("l")).select("doc_id", "lang", "l.*").collect()}
    assert all(rows[i]["lang_pred"] == rows[i]["lang"] for i in range(600))
    assert [rows[i]["lang_pred"] for i in (1000, 1001, 1003, 1004)] == ["und", "und", "und", "north"]
    assert language_id.language_profiles(docs.limit(0)) == {}


def test_long_texts_are_counted_in_blocks(monkeypatch):
    text = words(3, "berg tal wald fluss stein", 400)
    whole = language_id.ngram_counts(text)
    monkeypatch.setattr(language_id, "BLOCK", 37)
    parts = language_id.ngram_counts(text)
    assert all((a == b).all() for a, b in zip(whole, parts))


def repeated_by_hand(w: list) -> int:
    windows = [tuple(w[i : i + 5]) for i in range(len(w) - 4)]
    return len({i + k for i, x in enumerate(windows) if windows.count(x) > 1 for k in range(5)})


@pytest.mark.parametrize("seed", range(8))
def test_repeated_words(seed):
    w = words(seed, "a b", 40).encode().split()
    assert quality.repeated_words(w) == repeated_by_hand(w)


def test_text_statistics():
    text = "one two\n\none two\n été\u00a0<b>| x\n"  # the no-break space is part of a word
    assert quality.text_statistics(text)[:5] == (6, 21, 3, 1, 0)
    assert quality.text_statistics(None)[:5] == quality.text_statistics(" \n\t")[:5] == (0, 0, 0, 0, 0)


def test_trees_keep_their_direction():
    rng = np.random.default_rng(1)
    x = rng.random((3000, 2))
    y = ((x[:, 0] < 0.6) ^ (rng.random(3000) < 0.1)).astype(float)
    model = quality.fit_boosted_trees(x, y, [-1, 0])
    assert ((model.score(x) > 0.5) == (x[:, 0] < 0.6)).mean() > 0.97
    for other in (0.1, 0.5, 0.9):
        line = np.column_stack([np.linspace(0, 1, 200), np.full(200, other)])
        assert (np.diff(model.score(line)) <= 1e-12).all()


def test_quality_verdicts(spark):
    good = [(i, words(i, "hill river stone cloud meadow lantern garden window bridge harbour", 60) + ".", 1) for i in range(100)]
    bad = [(i, words(i, "###hill %%river $$stone ##cloud &&meadow **lantern", 60), 0) for i in range(100, 200)]
    odd = [(300, None, None), (301, "too short", None), (302, "same words again and " * 20, None)]
    docs = spark.createDataFrame(good + bad + odd, "doc_id long, text string, quality int")
    model = quality.fit_quality_model(docs, docs)
    kept = {r["doc_id"]: r["q"] for r in docs.select("doc_id", quality.judge_quality(F.col("text"), model).alias("q")).collect()}
    assert all(kept[i]["kept"] == (i < 100) for i in range(200))
    assert all(kept[i]["base_failed"] and not kept[i]["kept"] for i in (300, 301, 302))
    assert quality.fit_quality_model(docs, docs.where("quality = 1")) is None


def test_numerals_are_no_letters():
    grams, ranks = language_id.ngram_counts("a sun")[0], np.zeros((len(language_id.ngram_counts("a sun")[0]), 1), dtype="int64")
    judge = lambda text: language_id.nearest_language(text, ["north"], grams, ranks)[0]
    assert [judge(t) for t in ("½ ²", "Ⅷ 3_", "", None, "1 é")] == ["und", "und", "und", "und", "north"]
