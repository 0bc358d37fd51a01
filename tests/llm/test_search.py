"""Near duplicates, repeated passages, vector search: compared with brute force."""

from itertools import combinations

import numpy as np
import pytest

from eddy.llm import repeated_spans, simhash, vector_search
from eddy.llm.components import connected_components


def groups_by_hand(nodes, linked) -> dict:
    root = {n: n for n in nodes}
    for _ in nodes:
        for a, b in linked:
            root[a] = root[b] = min(root[a], root[b])
    return root


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(10, 40)] + [(5, 5), (3, 1), (1, 3)]
    found = {r["node"]: r["root"] for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    real = [e for e in edges if e[0] != e[1]]
    assert found == groups_by_hand({n for e in real for n in e}, real)


def test_links_connect_close_fingerprints_only(spark):
    rng = np.random.default_rng(2)
    seeds = rng.integers(-(2**63), 2**63 - 1, 12, dtype=np.int64).tolist()
    prints = {0, -1, *seeds}
    for s in seeds:
        for _ in range(12):
            flips = rng.choice(64, rng.integers(1, 5), replace=False)
            prints.add(int(np.int64(s) ^ np.bitwise_or.reduce(np.left_shift(np.int64(1), flips.astype(np.int64)))))
    distance = lambda a, b: ((a ^ b) & (2**64 - 1)).bit_count()
    frame = spark.createDataFrame([(p,) for p in prints], "fp long")
    for most in (1, 2):
        links = [tuple(r) for r in simhash.fingerprint_links(frame, most).collect()]
        assert all(distance(a, b) <= most for a, b in links)
        close = [(a, b) for a, b in combinations(prints, 2) if distance(a, b) <= most]
        assert groups_by_hand(prints, links) == groups_by_hand(prints, close)
    with pytest.raises(ValueError):
        simhash.fingerprint_links(frame, 3)


def test_near_duplicate_groups_of_odd_texts(spark):
    long = " ".join(f"w{i}" for i in range(100_000))
    rows = [(9, None, "x"), (4, " \n", "x"), (6, "One two", "x"), (5, "one  TWO", "x"), (8, long, "x"), (7, long, "x"), (7, long, "x"), (None, "one two", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fp string")
    found = simhash.near_duplicate_groups(docs)
    got = sorted((r["doc_id"] or 0, r["component_id"]) for r in found.collect())
    assert got == [(0, 5), (4, 4), (5, 5), (6, 5), (7, 7), (7, 7), (8, 7), (9, 4)]
    assert simhash.near_duplicate_groups(docs.limit(0)).count() == 0


PASSAGE = (
    "The old mill stands by the river. Nobody has worked there for years. Its wheel still turns in spring, when the snow "
    "melts. Children come to watch it from the bridge. Their teacher tells them how flour was made. In winter the wheel is "
    "frozen, and only the crows visit the roof. "
)


def test_repeated_passages_go_but_the_first(spark):
    rows = [
        (1, "A first start. " + PASSAGE + "An end of its own."), (2, "Quite another start here.\n" + PASSAGE), (3, PASSAGE + PASSAGE),
        (4, "Yes. No. Yes. No. Yes. No."), (5, None), (6, ""), (None, PASSAGE), (8, "Yes. No. Yes. No. Yes. No."), (9, "x" * 60_000),
        (10, "Same id. " + PASSAGE), (10, "Same id, and a text of its own."), (11, "z " + PASSAGE), (11, "z " + PASSAGE),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = repeated_spans.remove_repeated_spans(docs).collect()
    got = {r["doc_id"]: r for r in found if r["doc_id"] not in (10, 11)}
    assert len(found) == len(rows)
    assert sorted(r["n_removed"] > 0 for r in found if r["doc_id"] == 10) == [False, True]
    assert len({r["text"] for r in found if r["doc_id"] == 11}) == 1
    assert got[2]["text"].startswith("Quite another start here.\n") and got[2]["n_removed"] == len(got[2]["removed_places"]) >= 3
    assert len(got[2]["text"].split()) < 4 + 10 and len(got[3]["text"].split()) < 2 * 10
    assert (got[4]["text"], got[8]["text"]) == ("Yes. No. ", "")
    assert all(got[i]["text"] == text and got[i]["n_removed"] == 0 for i, text in rows if i not in (2, 3, 4, 8, 10, 11))
    assert repeated_spans.remove_repeated_spans(docs.limit(0)).count() == 0


def test_passages_that_start_and_end_inside_sentences_go(spark):
    rng = np.random.default_rng(9)
    prose = lambda n: " ".join(f"w{x}" for x in rng.integers(0, 10**9, n))
    passage = prose(80)  # no sentence ends in it
    rows = [(i, f"{prose(40)} {passage} {prose(40)}.") for i in range(30)] + [(50 + i, prose(120)) for i in range(30)]
    got = {r["doc_id"]: r["text"].split() for r in repeated_spans.remove_repeated_spans(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    shared = set(passage.split())
    for i, text in rows:
        kept = got[i]
        if 0 < i < 50:
            assert len(shared & set(kept)) < 50 and set(text.split()) - shared <= set(kept)
        else:
            assert kept == text.split()


def test_short_passages_inside_sentences_go(spark):
    rng = np.random.default_rng(3)
    prose = lambda n: " ".join(f"w{x}" for x in rng.integers(0, 10**9, n))
    passages = [prose(size) for size in range(51, 61) for _ in range(6)]
    rows = [(i, f"{prose(30)} {p} {prose(30)}.") for i, p in enumerate(passages + passages)]
    for r in repeated_spans.remove_repeated_spans(spark.createDataFrame(rows, "doc_id long, text string")).collect():
        text, kept = rows[r["doc_id"]][1].split(), set(r["text"].split())
        shared = set(passages[r["doc_id"] % len(passages)].split())
        assert set(text) - shared <= kept
        assert len(shared - kept) >= 20 if r["doc_id"] >= len(passages) else len(kept) == len(text)


def test_short_sentences_equal_brute_force(spark):
    rng = np.random.default_rng(5)
    pool = [" ".join(f"w{x}" for x in rng.integers(0, 10**6, rng.integers(1, 6))) + "." for _ in range(40)]
    texts = [[pool[x] for x in rng.integers(0, 40, rng.integers(1, 9))] for _ in range(60)]
    texts += [texts[i][:5] + [f"own{i}."] + texts[i][1:4] for i in range(0, 60, 3)]
    seen, want = set(), {}
    for i, text in enumerate(texts):
        gone = set()
        for at in range(len(text) - 2):
            run = tuple(text[at : at + 3])
            gone |= set(range(at, at + 3)) if run in seen else set()
            seen.add(run)
        want[i] = [s for at, s in enumerate(text) if at not in gone]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    got = {r["doc_id"]: r["text"].split() for r in repeated_spans.remove_repeated_spans(docs).collect()}
    assert got == {i: " ".join(t).split() for i, t in want.items()} and sum(map(len, want.values())) < sum(map(len, texts))


@pytest.mark.parametrize("text", ["", "a", "a.b c. d", "Wait... what?! Yes\n\n\nno.", " . . ", "v1.2.3 is out.\n", "\n", " \u3000\x1c x"])
def test_sentence_parts_lose_nothing(text):
    assert "".join(repeated_spans.sentence_parts(text)[0]) == text


def test_exact_top_k_with_ties(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(0, 1, (300, 6)).round(1)
    vectors[50:150] = vectors[50]  # a hundred equal vectors
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    odd = [(400, None), (401, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (402, [float("nan")] * 6), (403, [float("inf")] * 6), (404, [1.0]), (405, [])]
    frame = vector_search.integer_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>"))
    found = vector_search.exact_top_k(frame, frame.where("vec_id % 10 = 0"), k=5, block=7).collect()
    whole = np.floor(256 * vectors).astype(int)
    want = set()
    for q in range(0, 300, 10):
        best = sorted((-int(whole[q] @ v), i) for i, v in enumerate(whole) if i != q)[:5]
        want |= {(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)}
    assert {tuple(r) for r in found} == want
    few = frame.where("vec_id < 3")
    assert vector_search.exact_top_k(few, few).count() == 6
    assert vector_search.exact_top_k(few.limit(0), few.limit(0)).count() == 0
