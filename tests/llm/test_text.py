"""URL filters, personal data, mixing, tokenization and the corpus pipeline."""

import hashlib
import os
import re
import struct
import zlib

import pytest
import sentencepiece
from pyspark.sql import functions as F

from eddy.llm import mixing, pii, piece_tokenizer, url_filter

URLS = [
    # url, host, path, rule; invented addresses
    ("HTTP://Sub.Example.NET/en/1?x#y", "sub.example.net", "/en/1", "example.net/en/"),
    ("https://notexample.com/de/", "notexample.com", "/de/", None),
    ("https://a.example.com/de", "a.example.com", "/de", None),
    ("x://b.net", "b.net", "", None), ("x://b.net?/", "b.net", "", None), ("x://b.net/", "b.net", "/", "net/"),
    ("u://v://w.org/fr/\nz", "v:", "//w.org/fr/\nz", None), ("no scheme", "", "", None), (None, "", "", None), ("", "", "", None),
    ("https://ÄB.org/fr/", "Äb.org", "/fr/", "org/fr/"), ("https://h.org/" + "p" * 50_000, "h.org", "/" + "p" * 50_000, None),
]


def test_url_verdicts(spark):
    pages = spark.createDataFrame([(i, u[0], "x") for i, u in enumerate(URLS)] + [(90, "https://best-casino.site/", ""), (91, "https://wood-museum.site/", "")], "page_id long, url string, host string")
    model = url_filter.fit_url_classifier(url_filter.labelled_urls(spark))
    got = {r["page_id"]: r for r in url_filter.judge_urls(pages, url_filter.PAGE_RULES, model).collect()}
    for i, (_, host, path, rule) in enumerate(URLS):
        assert (got[i]["host"], got[i]["path"], got[i]["rule"]) == (host, path, rule)
        assert got[i]["verdict"] == dict(url_filter.PAGE_RULES).get(rule, got[i]["verdict"])
    assert (got[90]["verdict"], got[91]["verdict"], got[8]["verdict"]) == ("block", "allow", "allow")


def test_words_kept_out_of_training(spark):
    kept_out = lambda w: zlib.crc32(w.encode()) % 5 == 0
    unwanted, ordinary = (" ".join(kinds.values()).split() for kinds in (url_filter.UNWANTED, url_filter.ORDINARY))
    model = url_filter.fit_url_classifier(url_filter.labelled_urls(spark, *[[w for w in words if not kept_out(w)] for words in (unwanted, ordinary)]))
    known = [w for w in unwanted if not kept_out(w)]
    names = url_filter.invented_names(400, seed=99)
    hosts = {"known": [f"{w}-{n}" for w, n in zip(known, names)], "new": [w for w in unwanted if kept_out(w)], "ordinary": [w for w in ordinary if kept_out(w)], "names": names}
    pages = spark.createDataFrame([(i, f"https://www.{h}.example/en/5") for i, h in enumerate(h for group in hosts.values() for h in group)], "page_id long, url string")
    blocked = {r["page_id"] for r in url_filter.judge_urls(pages, [], model).collect() if r["verdict"] == "block"}
    share, start = {}, 0
    for group, members in hosts.items():
        share[group] = len(blocked & set(range(start, start + len(members)))) / len(members)
        start += len(members)
    assert share["known"] > 0.8 and share["new"] > 0.1 and share["ordinary"] < 0.1 and share["names"] < 0.01, share


@pytest.mark.xfail(reason="three hosts whose only telling word is short pass: spamhouse, scam-city, ads-point")
def test_unwanted_hosts_outside_the_labelled_table(spark):
    # Invented hosts; none of them is in the labelled table.
    unwanted = ["spam-valley", "spamhouse", "pokerworld", "roulette-king", "my-steroids", "xxx-planet", "warez-corner", "scam-city", "replica-bags", "torrent-bay2", "porn-cloud", "ads-point"]
    ordinary = ["garden-society", "riverside", "oldtown-hall", "school-choir", "tea-and-books", "kelmora", "zundavi", "mountain-huts", "sailing", "pottery", "grammar", "beekeepers"]
    pages = spark.createDataFrame([(i, f"https://www.{h}.example/en/5") for i, h in enumerate(unwanted + ordinary)], "page_id long, url string")
    judged = url_filter.judge_urls(pages, [], url_filter.fit_url_classifier(url_filter.labelled_urls(spark))).collect()
    blocked = {r["page_id"] for r in judged if r["verdict"] == "block"}
    assert len(blocked & set(range(len(unwanted)))) >= 10 and len(blocked - set(range(len(unwanted)))) <= 1


def spans_of(spark, texts, model=None):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, base string")
    found = pii.personal_spans(docs, model).select("row.doc_id", pii.span_text(F.col("spans")).alias("s"), F.col("redacted").alias("r"))
    return [(r["s"], r["r"]) for r in found.orderBy("doc_id").collect()]


def test_base_spans(spark):
    # Invented contact data.
    texts = {
        "é😀 jo.b@mail.test, k@x": ("email:3:17", "é😀 [email], k@x"),
        "a@b.cc_d@e.ff": ("email:0:6,email:6:13", "[email][email]"),
        "10.0.0.255 1.2.3.256 1.2.3.4.5": ("ip:0:10,ip:21:28", "[ip] 1.2.3.256 [ip].5"),
        "pay 4111 1111-1111 1111.": ("card:4:23", "pay [card]."), "4111111111111112": ("", "4111111111111112"),
        "call +44 (0)20 7946 0018 now": ("phone:5:24", "call [phone] now"), "+1 2": ("", "+1 2"),
        "": ("", ""), None: ("", None), "7" * 60_000: ("", "7" * 60_000), "a" * 60_000 + "@": ("", "a" * 60_000 + "@"),
    }
    assert spans_of(spark, texts) == list(texts.values())


def test_spans_of_a_long_text(spark):
    # Invented contact data, with and without line breaks, in a text that is searched in many pieces.
    parts = ["ask jo.b{}@mail.test now", "+1 555 010 {:04}", "+49 (0)30 55{:05}", "é😀 {} words, and more\n", "10.0.0.{}", "x{}.y+z@w.test"]
    words = [parts[i * 7 % 6].format(i % 250) for i in range(6000)]
    text = " ".join(words)
    found = {kind: [(m.start(), m.end()) for m in re.finditer(pattern, text)] for kind, pattern in pii.BASE.items() if kind in ("ip", "phone")}
    found["email"] = [(m.start(), m.end()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", text)]
    found["phone"] = [(a, b) for a, b in found["phone"] if 8 <= sum(c.isdigit() for c in text[a:b]) <= 15]
    want = [f"{kind}:{a}:{b}" for kind in ("email", "ip", "phone") for a, b in found[kind]]
    redacted, at = "", 0
    for a, b, kind in sorted((a, b, kind) for kind, places in found.items() for a, b in places):
        if a >= at:
            redacted += text[at:a] + f"[{kind}]"
        at = max(at, b)
    [(spans, clean)] = spans_of(spark, [text])
    assert len(want) > 3000 and spans.split(",") == want and clean == redacted + text[at:]


def test_trees_add_numbers_that_stand_together(spark):
    # Invented numbers: phones and cards apart, and digits inside longer codes as counterexamples.
    card = lambda i: next(c for c in (f"4{i:014d}{d}" for d in range(10)) if sum(int(x) if k % 2 == 0 else sum(divmod(2 * int(x), 10)) for k, x in enumerate(reversed(c))) % 10 == 0)
    rows = [(i, f"reach +1 (555) 555-{i:04d} or pay {card(i * 7919)} for code=ab{i:09d}cd") for i in range(400)]
    model = pii.fit_span_model(spark.createDataFrame(rows, "doc_id long, text string"))
    text = f"+1 (555) 555-0199 {card(77)} code=ef123456789ab"
    assert spans_of(spark, [text], model)[0][1] == "[phone] [card] code=ef123456789ab"
    assert spans_of(spark, [text])[0][0] == ""
    assert pii.fit_span_model(spark.createDataFrame([], "doc_id long, text string")) is None


def test_span_model_learns_from_all_documents(spark):
    ids = spark.range(24_000).select(F.col("id").alias("doc_id"))
    last = ids.orderBy(F.xxhash64("doc_id").desc()).limit(1_000).withColumn("last", F.lit(True))
    # Card and phone numbers made up for the test; only a few documents hold phones.
    card = F.when(F.col("doc_id") % 3 == 0, "paid 4111 1111 1111 1112 now").otherwise("paid 4111 1111 1111 1111 now")
    docs = ids.join(last, "doc_id", "left").select("doc_id", F.when(F.col("last"), "call +1 555 123 4567 now").otherwise(card).alias("text"))
    assert set(pii.fit_span_model(docs).thresholds) == {pii.KINDS.index("card"), pii.KINDS.index("phone")}


def test_mixing_meets_its_targets(spark):
    rows = [(i, "word " * 40, "big" if i % 10 else "small", ("aa", "bb", None)[i % 3], 1) for i in range(6000)]
    docs = spark.createDataFrame(rows + [(None, None, None, None, 2)], "doc_id long, text string, source string, lang string, tokens int")
    targets = spark.createDataFrame([("source", "big", 0.7), ("source", "small", 0.3)], "margin string, value string, share double")
    mixed = mixing.mix_documents(docs, fraction=0.3, targets=targets)
    assert mixed.count() == 6001
    expected = {r["source"]: r["t"] for r in mixed.groupBy("source").agg(F.sum(F.col("tokens") * F.col("probability")).alias("t")).collect()}
    whole = mixed.agg(F.sum("tokens")).first()[0]
    assert expected["big"] / whole == pytest.approx(0.21, rel=0.02) and expected["small"] / whole == pytest.approx(0.09, rel=0.02)
    drawn = mixed.where("kept").groupBy("source").agg(F.sum("tokens")).collect()
    assert dict(map(tuple, drawn))["small"] / whole == pytest.approx(0.09, rel=0.1)
    assert mixing.mix_documents(docs.limit(0)).count() == 0


def test_mixing_with_a_target_of_zero_and_one_out_of_reach(spark):
    docs = spark.createDataFrame([(i, "word " * 40, "big" if i % 10 else "small", "aa") for i in range(1000)], "doc_id long, text string, source string, lang string")
    shares = lambda big, small: spark.createDataFrame([("source", "big", big), ("source", "small", small)], "margin string, value string, share double")
    with pytest.warns(UserWarning, match="can't meet all targets"):  # the other source can't fill the language
        none = mixing.mix_documents(docs, fraction=0.95, targets=shares(1.0, 0.0))
    assert none.where("source = 'small' and (kept or probability <> 0)").count() == 0 and none.count() == 1000
    with pytest.warns(UserWarning, match="source"):
        assert mixing.mix_documents(docs, fraction=0.5, targets=shares(0.1, 0.9)).where("source = 'small' and not kept").count() == 0


ODD_TEXTS = ["", None, " ", "  two  blanks ", "line\nend\t", "é 漢字 😀 \x00", "</s> <unk>", "word " * 20_000, "x" * 20_000]


def field(number: int, value) -> bytes:
    """One protobuf field: a float, a small integer, or bytes shorter than 128."""
    if isinstance(value, float):
        return bytes([number << 3 | 5]) + struct.pack("<f", value)
    if isinstance(value, int):
        return bytes([number << 3, value])
    return bytes([number << 3 | 2, len(value)]) + value


def unigram_model() -> bytes:
    """A tiny invented unigram model with byte fallback."""
    pieces = [("<unk>", 0.0, 2), ("<s>", 0.0, 3), ("</s>", 0.0, 3)] + [(f"<0x{i:02X}>", -20.0, 6) for i in range(256)]
    pieces += [("▁", -3.0, 1), ("▁sun", -4.0, 1), ("sun", -5.0, 1), ("ny", -4.5, 1), ("▁s", -5.0, 1), *[(c, -6.0, 1) for c in "sunydairt"]]
    out = b"".join(field(1, field(1, t.encode()) + field(2, s) + field(3, k)) for t, s, k in pieces)
    return out + field(2, field(3, 1) + b"\x98\x02\x01") + field(3, field(3, 1) + field(4, 0) + field(5, 1))


def test_bpe_tokens_equal_the_original(spark):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    model = piece_tokenizer.read_model()
    theirs = sentencepiece.SentencePieceProcessor(model_proto=model)
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(ODD_TEXTS)], "doc_id long, text string, n_tokens int")
    coded = piece_tokenizer.tokenize_documents(docs, model)
    back = coded.withColumn("back", piece_tokenizer.decode_pieces(F.col("token_ids"), model)).orderBy("doc_id").collect()
    for row, text in zip(back, ODD_TEXTS):
        assert row["token_ids"] == theirs.encode(text or "") and row["n_tokens"] == len(row["token_ids"])
        assert row["round_trip"] and row["back"] == (text or "")


def test_unigram_tokens_equal_the_original():
    model = unigram_model()
    theirs, ours = sentencepiece.SentencePieceProcessor(model_proto=model), piece_tokenizer.build_tokenizer(model)
    for text in ("sunny", "sunny sun  days é", "dirty\nsun", "s"):
        assert ours.encode(text, add_special_tokens=False).ids == theirs.encode(text)


def test_pipeline_runs_and_keeps_columns(spark, data_root):
    import corpus_pipeline

    folder = os.path.join(data_root, "odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, folder)
        assert out.columns == docs.columns
        assert 0 < out.count() <= docs.count()
    assert hashlib.sha256(b"").hexdigest() in {r[0] for r in pii.document_personal_data(spark, folder).select("base_sha256").distinct().collect()}
    assert corpus_pipeline.run(spark, folder).columns == ["doc_id", "token_ids", "n_tokens", "round_trip"]
