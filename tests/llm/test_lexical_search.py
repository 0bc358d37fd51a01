"""Ranked search: compared with scoring every document for every query."""

import math
from collections import Counter

import numpy as np

from eddy.llm import lexical_search


def by_hand(docs, items, k=10):
    counts = {i: Counter(lexical_search.terms_of(t)) for i, t in docs}
    counts = {i: c for i, c in counts.items() if c}
    n, total = len(counts), sum(c.total() for c in counts.values())
    found = set()
    for item, text in items:
        ranked = []
        for doc, mine in counts.items():
            m, score = 100 - 75 + 75 * mine.total() * n // total, 0
            for term in lexical_search.terms_of(text):
                holders = sum(term in c for c in counts.values())
                score += math.floor(1000 * math.log((2 * n + 2) / (2 * holders + 1))) * (10**9 * mine[term] // (1000 * mine[term] + 8 * m))
            ranked += [(-score, doc)] if score > 0 else []
        found |= {(item, rank, doc, -s) for rank, (s, doc) in enumerate(sorted(ranked)[:k], 1)}
    return found


def search(spark, docs, items, **more):
    docs = spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, score int")
    return [tuple(r) for r in lexical_search.search_documents(docs, spark.createDataFrame(items, "item_id long, text string"), **more).collect()]


def test_ranking_equals_scoring_everything(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "CELLS", 1 << 10)
    rng = np.random.default_rng(6)
    text = lambda n: " ".join(f"t{int(x)}" for x in rng.zipf(1.3, n) if x < 10**6)
    docs = [(i, text(rng.integers(0, 60))) for i in range(150)] + [(200 + i, "same t1 t2 T3 text") for i in range(20)]
    docs += [(300, None), (301, " .,-"), (302, "É ü2_x漢 " * 3000)]
    items = [(i, text(12)) for i in range(30)] + [(40, "same-text text"), (41, None), (42, ""), (43, "É漢 ü2 nowhere"), (44, "nowhere")]
    for block in (7, 2_000):
        found = search(spark, docs, items, block=block)
        assert len(found) == len(set(found)) and set(found) == by_hand(docs, items)


def test_odd_rows_and_empty_tables(spark):
    docs = [(1, "a b"), (1, "a b"), (None, "a"), (2, "c")]
    assert [r[:3] for r in sorted(search(spark, docs, [(1, "a"), (1, "a")]))] == [(1, 1, 1), (1, 2, 1)]
    assert search(spark, [], [(1, "a")]) == search(spark, docs, []) == []


def test_shared_sums_are_the_queries():
    rng = np.random.default_rng(8)
    queries = [Counter(f"t{x}" for x in rng.integers(0, 12, 8)) for _ in range(40)]
    leaves, sums, members = lexical_search.shared_sums(queries)
    whole = [Counter({term: n}) for term, n in leaves]
    for a, b in sums:
        whole.append(whole[a] + whole[b])
    assert [sum((whole[i] for i in mine), Counter()) for mine in members] == queries
    assert len(sums) + sum(len(m) - 1 for m in members) < 0.8 * sum(len(q) - 1 for q in queries)
