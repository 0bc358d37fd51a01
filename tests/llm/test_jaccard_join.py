"""Groups of similar documents: compared with all pairs of shingle sets."""

from itertools import combinations

import numpy as np
import pytest

from eddy.llm import jaccard_join
from tests.llm.test_search import groups_by_hand


def shingles(text, k=3):
    words = ("".join(c.lower() if c.isascii() else c for c in text or "")).encode().split()
    return {tuple(words[i : i + k]) for i in range(max(1, len(words) - k + 1))} if words else set()


def expected(rows, percent=90):
    sets = {i: shingles(t) for i, t in rows}
    close = [(a, b) for a, b in combinations(sets, 2) if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    root = groups_by_hand(sets, close)
    return {(i, len(sets[i]), root[i]) for i in sets}, close


def found(spark, rows, **more):
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, pivot string, n int")
    return jaccard_join.similar_document_groups(docs, **more)


@pytest.mark.parametrize("percent", [90, 80])
def test_groups_equal_those_of_all_pairs(spark, percent):
    rng = np.random.default_rng(percent)
    rows = []
    for size in (4, 12, 30, 90, 400):  # families of copies with a few changed words each
        base = [f"w{x}" for x in rng.integers(0, 10**6, size)]
        for _ in range(45):
            words = list(base)
            for at in rng.integers(0, size, rng.integers(0, 2 + size // 25)):
                words[at] = f"v{rng.integers(0, 4)}"
            rows.append((len(rows), " ".join(words[: size - rng.integers(0, 2)])))
    want, close = expected(rows, percent)
    assert {tuple(r) for r in found(spark, rows, percent=percent).collect()} == want
    assert len(close) > 500 and 20 < len({c for _, _, c in want}) < 200


def test_sets_linked_only_around_a_pivot(spark):
    # 40 texts, each too far from the first one, in pairs that are close to each other.
    rng = np.random.default_rng(1)
    base = [f"w{i}" for i in range(200)]
    rows = [(0, " ".join(base))]
    for _ in range(20):
        words = list(base)
        for at in rng.choice(np.arange(2, 198, 3), 8, replace=False):
            words[at] = f"n{rng.integers(10**9)}"
        rows += [(len(rows), " ".join(words)), (len(rows) + 1, " ".join(words[:-1] + ["end"]))]
    want, close = expected(rows)
    assert {tuple(r) for r in found(spark, rows).collect()} == want and len(close) >= 20


def test_odd_texts_and_rows(spark):
    long = " ".join(f"w{i}" for i in range(300_000))
    texts = {1: None, 2: "", 3: " \n\t", 4: "One", 5: "one", 6: "one two", 7: "TWO one", 8: "É a b", 9: "é a b", 10: long, 11: long + " x", 12: "z" * 3_000_000, 13: "a b c d"}
    rows = [*texts.items(), (14, "a b c a b c a b c")]
    want, _ = expected(rows)
    assert {tuple(r) for r in found(spark, rows).collect()} == want
    repeated = found(spark, [(5, "a b c d"), (5, "a b c d"), (None, "a b c d"), (3, "a b c d"), (None, None), (5, "other words stand here")])
    assert sorted((r["doc_id"] or 0, r["component_id"] or 0) for r in repeated.collect()) == [(0, 0), (0, 3), (3, 3), (5, 3), (5, 3), (5, 3)]
    assert found(spark, []).count() == 0
