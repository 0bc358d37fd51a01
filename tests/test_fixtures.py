"""Small invented inputs with known answers, one per behaviour the jobs must keep."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from eddy.functions.text import COMMA, TAB, java_piece, java_split, utf16_length
from eddy.operators.aggregates import bucket_totals, two_level_aggregate
from eddy.operators.joins import cogroup_lists, merge_metrics
from eddy.plans import adlogs, outbreak, ticks, traffic, words
from eddy.plans.contacts import batch_join, with_phone_prefix
from tests.conftest import make_tables

UTC = dt.timezone.utc
T0 = dt.datetime(2026, 3, 2, tzinfo=UTC)


def at(seconds: float) -> dt.datetime:
    return T0 + dt.timedelta(seconds=seconds)


def test_legacy_split_edge_cases(spark):
    cases = {"a,b,,": ["a", "b"], ",,": [], ",a": ["", "a"], "a,,b": ["a", "", "b"], "": [""], None: None}
    df = spark.createDataFrame([(k,) for k in cases], "v string")
    got = {r.v: r.p for r in df.select("v", java_split(F.col("v"), COMMA).alias("p")).collect()}
    assert got == cases
    pieces = df.select("v", *[java_piece("v", COMMA, i).alias(f"p{i}") for i in range(3)]).collect()
    for row in pieces:
        want = cases[row.v] or []
        assert [row.p0, row.p1, row.p2] == (want + [None, None, None])[:3]


def test_split_keeps_a_final_line_break_piece(spark):
    df = spark.createDataFrame([("a \n",), ("x\t\t",)], "v string")
    assert [r.p for r in df.select(java_split(F.col("v"), " ").alias("p")).collect()][0] == ["a", "\n"]
    assert [r.p for r in df.select(java_split(F.col("v"), TAB).alias("p")).collect()][1] == ["x"]


def test_utf16_length(spark):
    df = spark.createDataFrame([("ash",), ("é",), ("😀",), ("",)], "w string")
    assert [r.n for r in df.select(utf16_length("w").alias("n")).collect()] == [3, 1, 2, 0]


def test_word_count_of_tag_lines(spark, tmp_path):
    # Invented for the test: five deliveries of colour tags with empty fields and a null.
    lines = ["teal,,ochre", "mauve", "ochre,teal,teal,", None, "", "Teal,mauve,,,"]
    folder = make_tables(spark, str(tmp_path), {
        "raw_lines": [(i, "tags", i // 4, at(i), line) for i, line in enumerate(lines)],
        "blocked_words": [("mauve",), ("",)],
    })
    counts = {r.word: r["count"] for r in words.batch_word_count(spark, folder).collect()}
    assert counts == {"teal": 3, "ochre": 2, "mauve": 2, "": 2, "Teal": 1}
    rejected = words.rejected_word_total(spark, folder).orderBy("batch_no").collect()
    assert [(r.rejected, r.running_rejected) for r in rejected] == [(2, 2), (2, 4)]


def test_two_level_aggregate_depends_on_buckets_only(spark):
    # Values 40 and 2 lie on either side of the floor of 10; nulls never win.
    rows = [("p", 40, 0), ("p", 12, 0), ("p", 2, 1), ("p", None, 2), ("q", None, 3)]
    frame = spark.createDataFrame(rows, "k string, v int, b int")
    apart = {r.k: r.result for r in two_level_aggregate(frame, ["k"], F.col("b"), "v", 10).collect()}
    assert apart == {"p": 40 + 10 + 10, "q": 10}
    together = {r.k: r.result for r in two_level_aggregate(frame, ["k"], F.lit(0), "v", 10).collect()}
    assert together == {"p": 40, "q": 10}


def test_bucket_totals_zero_for_empty_bucket(spark):
    df = spark.createDataFrame([(-8, 3), (20, 0), (11, 3)], "v int, b int")
    got = {r.bucket: r.total for r in bucket_totals(spark, df, F.col("b"), 5, "v").collect()}
    assert got == {0: 20, 1: 0, 2: 0, 3: 3, 4: 0}


def test_cogroup_gives_empty_lists_and_one_null_group(spark):
    left = spark.createDataFrame([("x", 0.5), (None, -2.0), ("x", 0.25)], "k string, v double")
    right = spark.createDataFrame([("y", 31.0), (None, 6.0), (None, 5.0), ("y", 30.0)], "k string, v double")
    got = {r.id: (sorted(r.left_values), sorted(r.right_values)) for r in cogroup_lists(left, right, "k", "k", "v", "v").collect()}
    assert got == {"x": ([0.25, 0.5], []), "y": ([], [30.0, 31.0]), None: ([-2.0], [5.0, 6.0])}


def test_merge_metrics_zero_fills(spark):
    views = spark.createDataFrame([("k1", 2)], "key string, views long")
    clicks = spark.createDataFrame([("k1", 1), ("k2", 1)], "key string, clicks long")
    cost = spark.createDataFrame([("k1", 50), ("k3", 7)], "key string, cost long")
    got = {r.key: (r.views, r.clicks, r.cost) for r in merge_metrics({"views": views, "clicks": clicks, "cost": cost}, ["key"]).collect()}
    assert got == {"k1": (2, 1, 50), "k2": (0, 1, 0), "k3": (0, 0, 7)}


def test_ad_report_from_log_lines(spark, tmp_path):
    def view(item):
        f = [""] * 14
        f[0], f[6], f[10], f[12] = "2026-03-02 05:10:00", item, "acc", "grp"
        return "\t".join(f)

    def click(item):
        f = [""] * 15
        f[0], f[4], f[5], f[6] = "2026-03-02 05:20:00", item, "acc", "grp"
        return "\t".join(f)

    def bill(item, cost):
        f = ["x", item, "grp", "acc", cost, "cpm", "2026-03-02 05:30:00", "", "", "z"]
        return "\t".join(f)

    # Made-up ad-server lines for the test, with a bad cost and a short line.
    lines = [("view", view("L1")), ("view", view("L1")), ("click", click("L1")), ("bill", bill("L1", "30")),
             ("bill", bill("L1", "20")), ("click", click("L2")), ("bill", bill("L3", "7")),
             ("bill", bill("L3", "7x")), ("view", "2026-03-02 05\ta\tb")]
    folder = make_tables(spark, str(tmp_path), {
        "ad_logs": [(i, k, at(i), line) for i, (k, line) in enumerate(lines)]
    })
    got = {r.line_item: (r.views, r.clicks, r.cost) for r in adlogs.ad_hourly_report(spark, folder).collect()}
    assert got == {"L1": (2, 1, 50), "L2": (0, 1, 0), "L3": (0, 0, 7)}
    parsed = adlogs.parse_ad_logs(spark, folder)
    assert parsed.count() == 7


def test_late_ticks_of_two_keys(spark, tmp_path):
    # Made-up ticks of an oven and a sink.  A window is due when a tick lies ten seconds past its end,
    # whatever its key, and closed for good five seconds later.
    ticks_and_classes = [
        ("oven@104", "on_time"), ("sink@118", "on_time"), ("oven@101", "on_time"), ("sink@122", "on_time"), ("oven@109", "late"),
        ("sink@103", "late"), ("sink@131", "on_time"), ("oven@107", "dropped"), ("oven@116", "late"), ("sink@129", "on_time"),
    ]
    folder = make_tables(spark, str(tmp_path), {
        "raw_lines": [(i, "ticks", i, at(i), line) for i, (line, _) in enumerate(ticks_and_classes)]
    })
    classes = [r["class"] for r in ticks.tick_lateness_classes(spark, folder).orderBy("line_id").collect()]
    assert classes == [c for _, c in ticks_and_classes]
    second = lambda r: int(r.window_start.timestamp()) - ticks.BASE_MS // 1000
    report = {(r.key, second(r)): r["count"] for r in ticks.tick_late_window_report(spark, folder).collect()}
    assert report == {("oven", 100): 3, ("oven", 110): 1, ("sink", 100): 1, ("sink", 110): 1, ("sink", 120): 2, ("sink", 130): 1}
    firings = {(r.key, second(r), r.firing, r["count"], r.trigger_line_id) for r in ticks.tick_window_firings(spark, folder).collect()}
    assert firings == {
        ("oven", 100, 1, 2, 3), ("oven", 100, 2, 3, 4), ("oven", 110, 1, 1, 8), ("sink", 100, 1, 1, 5),
        ("sink", 110, 1, 1, 6), ("sink", 120, 1, 2, None), ("sink", 130, 1, 1, None),
    }


def test_far_ticks_are_kept(spark, tmp_path):
    # Two ticks almost three hundred years apart.
    folder = make_tables(spark, str(tmp_path), {"raw_lines": [(1, "ticks", 0, at(1), "k@1"), (2, "ticks", 0, at(2), "k@9000000000")]})
    assert ticks.parse_tick_lines(spark, folder).count() == 2
    assert [r["class"] for r in ticks.tick_lateness_classes(spark, folder).collect()] == ["on_time", "on_time"]
    assert ticks.tick_late_window_report(spark, folder).count() == 2
    firings = ticks.tick_window_firings(spark, folder).orderBy("window_start").collect()
    assert [(r["count"], r.trigger_line_id) for r in firings] == [(1, 2), (1, None)]


SITES = [("PHL", 39.875365, -75.249524), ("NYC", 40.71448, -74.00598), ("SF", -31.4250142, -62.0841809),
         ("LA", -34.05374, -118.24307)]


def test_nearest_site_both_metrics(spark, tmp_path):
    points = [(40.0, -75.0), (41.0, -74.0), (-30.0, -62.0), (-30.0, -118.0), (float("nan"), -70.0), (10.0, None)]
    folder = make_tables(spark, str(tmp_path), {
        "sites": SITES,
        "diagnosis_events": [(i, 0, lat, lng, 1547985600000, "322") for i, (lat, lng) in enumerate(points)],
    })
    legacy = [r.site for r in outbreak.nearest_site_legacy(spark, folder).orderBy("event_id").collect()]
    real = [r.site for r in outbreak.nearest_site_label(spark, folder).orderBy("event_id").collect()]
    assert legacy == ["SF", "SF", "SF", "PHL", "NONE", "NONE"]
    assert real == ["PHL", "NYC", "SF", "LA", "NONE", "NONE"]


def test_outbreak_alerts_repeat_above_threshold(spark, tmp_path):
    reports = [(i, i, -30.0, -62.0, 1547985600000, "322") for i in range(4)] + [(9, 3, -30.0, -62.0, 1547985600000, "323")]
    folder = make_tables(spark, str(tmp_path), {"sites": SITES, "diagnosis_events": reports})
    alerts = outbreak.outbreak_alert_log(spark, folder, threshold=2).orderBy("batch_no").collect()
    assert [(r.batch_no, r.alert) for r in alerts] == [(2, "Outbreak detected for [SF:322:429996]"),
                                                       (3, "Outbreak detected for [SF:322:429996]")]


def test_lookup_windows(spark, tmp_path):
    # Made-up lookup lines and client addresses for the test.
    lookup = ["192.0.2.1\tnorth", "192.0.2.2\tsouth", "192.0.2.3\teast\textra", "", "192.0.2.9\ta", "192.0.2.9\tb"]
    hits = [("192.0.2.1", 0), ("192.0.2.1", 299), ("192.0.2.1", 300), ("192.0.2.2", 10), ("198.51.100.7", 20),
            (None, 30), ("192.0.2.9", 40)]
    epoch = dt.datetime(1970, 1, 1, tzinfo=UTC)
    folder = make_tables(spark, str(tmp_path), {
        "ip_areas": [(i, line) for i, line in enumerate(lookup)],
        "ip_hits": [(i, ip, epoch + dt.timedelta(seconds=s), "/", 200) for i, (ip, s) in enumerate(hits)],
    })
    got = {(int(r.window_start.timestamp()), r.area): r.hits for r in traffic.area_traffic_files(spark, folder, shards=2).collect()}
    assert got == {(0, "north"): 2, (0, "south"): 1, (300, "north"): 1}
    reasons = {r.hit_id: r.reason for r in traffic.unknown_ip_hits(spark, folder).collect()}
    assert reasons == {4: "no_match", 5: "null_ip", 6: "ambiguous"}


def test_batch_join_only_within_a_batch(spark):
    # Invented persons: ids 71 and 72 meet in batch 5, id 73 arrives one batch apart.
    people = spark.createDataFrame([(5, "Ana", "71", "18600"), (5, "Bo", "72", "13900"), (5, "Cy", "73", "18611")],
                                   "batch_no long, name string, id_name string, tel string")
    attrs = spark.createDataFrame([(5, "x", "71"), (5, "F", "71"), (5, "M", "72"), (6, "F", "73"), (5, "M", None)],
                                  "batch_no long, sex string, id_sex string")
    joined = batch_join(people, attrs)
    assert sorted((r.id, r.sex) for r in joined.collect()) == [("71", "F"), ("71", "x"), ("72", "M")]
    assert sorted((r.name, r.sex) for r in with_phone_prefix(joined).collect()) == [("Ana", "F"), ("Ana", "x")]


def test_request_totals(spark, tmp_path):
    # Invented notes and requests: "rain" is noted three times, "snow" once.
    notes = ["rain then rain", "more rain", "snow", None]
    asked = {20: "rain snow hail", 21: None, 22: "snow snow", 23: "Rain"}
    rows = [(i, "docs", 0, at(i), s) for i, s in enumerate(notes)] + [(i, "requests", 0, at(i), s) for i, s in asked.items()]
    folder = make_tables(spark, str(tmp_path), {"raw_lines": rows})
    got = {r.request_id: r.total for r in words.word_total_lookup(spark, folder).collect()}
    assert got[20] == 4 and got[21] == 0 and got[23] == 0
    answers = {r.request_id: r.result for r in words.request_answers(spark, folder).collect()}
    assert answers == {i: s if s is None else s + "!" for i, s in asked.items()}


@pytest.mark.parametrize("block", [1, 3600])
def test_running_count_does_not_depend_on_blocks(spark, tmp_path, block):
    rows = [(i, "docs", i // 3, at(i * 0.5), "fir bay box" if i % 2 else "fir ash") for i in range(40)]
    folder = make_tables(spark, str(tmp_path), {"raw_lines": rows})
    got = words.running_count_per_token(spark, folder, block_seconds=block)
    per_word = {}
    for r in got.orderBy("line_id", "position").collect():
        per_word.setdefault(r.word, []).append(r["count"])
    assert all(v == list(range(1, len(v) + 1)) for v in per_word.values())
