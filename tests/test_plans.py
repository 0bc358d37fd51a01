"""Plan shape: work stays in JVM expressions, filters and columns reach the scan, site
labelling does not shuffle, and the window writer keeps to its file limit."""

from __future__ import annotations

import os

from eddy.plans import outbreak, traffic, words


def _explain(df) -> str:
    import contextlib
    import io

    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_feed_filter_and_columns_reach_the_scan(spark, tables_dir):
    text = _explain(words.filtered_word_count(spark, tables_dir))
    pushed = [line for line in text.splitlines() if line.startswith("PushedFilters")]
    assert pushed and "EqualTo(feed,docs)" in pushed[0] and "StringContains(line,the)" in pushed[0]
    assert "ReadSchema: struct<feed:string,line:string>" in text


def test_site_labelling_does_not_shuffle_reports(spark, tables_dir):
    text = _explain(outbreak.nearest_site_label(spark, tables_dir))
    main_plan = text.split("===== Subqueries =====")[0]
    assert "Exchange hashpartitioning" not in main_plan and "Join" not in main_plan


def test_window_files_respect_the_shard_limit(spark, tables_dir, tmp_path):
    out = str(tmp_path / "windows")
    traffic.area_traffic_files(spark, tables_dir, out_path=out, shards=2)
    out = os.path.join(out, "windows")
    folders = [d for d in os.listdir(out) if d.startswith("window=")]
    assert folders
    for folder in folders:
        files = [f for f in os.listdir(os.path.join(out, folder)) if not f.startswith(".") and not f.startswith("_")]
        assert 1 <= len(files) <= 2, folder
        assert ":" not in folder
