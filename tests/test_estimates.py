"""Estimates lie within their error of exact answers, and ranked reports have the right counts
at every rank, whatever order ties take.  The exact answers come from plain pandas."""

from __future__ import annotations

import math
import os
from types import SimpleNamespace

import pandas as pd
import pyarrow as pa
import pytest

from eddy.operators import rendered_text
from eddy.plans import adlogs, outbreak, traffic, words


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.01"


def read(folder: str, name: str) -> pd.DataFrame:
    """A stored table, its times as plain UTC."""
    frame = pd.read_parquet(f"{folder}/{name}.parquet")
    zoned = frame.select_dtypes("datetimetz").columns
    return frame.assign(**{c: frame[c].dt.tz_convert("UTC").dt.tz_localize(None) for c in zoned})


def pieces(line: str, sep: str) -> list[str]:
    """Split at every ``sep``; empty pieces at the end go, but an empty line is one piece."""
    found = line.split(sep)
    while found and not found[-1] and line:
        found.pop()
    return found


@pytest.fixture(scope="module")
def tokens(folder):
    lines = read(folder, "raw_lines").dropna(subset=["line"])

    def of(feed: str, sep: str) -> pd.DataFrame:
        own = lines[lines["feed"] == feed][["arrived_at", "line"]]
        return own.assign(word=own["line"].map(lambda x: pieces(x, sep))).explode("word").dropna(subset=["word"])

    return of


@pytest.fixture(scope="module")
def timed(folder):
    frame = read(folder, "timed_events")
    return frame.assign(hour=pd.to_datetime(frame["event_ms"], unit="ms").dt.floor("h"))


def close(got: pd.Series, exact: pd.Series, error: float = 0.05):
    got, exact = got.sort_index(), exact.sort_index()
    assert len(got) == len(exact) > 0
    assert ((got.to_numpy() - exact.to_numpy()).__abs__() <= error * exact.to_numpy() + 1e-9).all()


def best_counts(counts: pd.Series, levels: list, k: int = 10) -> list:
    """The ``k`` largest counts of every group, in order."""
    return sorted(v for _, group in counts.groupby(level=levels) for v in enumerate(sorted(group, reverse=True)[:k], 1))


def test_distinct_words(spark, folder, tokens):
    got = words.approx_distinct_words_per_hour(spark, folder).toPandas().set_index("hour")["distinct_words"]
    prose = tokens("docs", " ")
    close(got, prose.groupby(prose["arrived_at"].dt.floor("h"))["word"].nunique())


def test_distinct_line_items_and_addresses(spark, folder):
    parsed = adlogs.parse_ad_logs(spark, folder).where("kind = 'view'").toPandas()
    got = adlogs.ad_approx_distinct_line_items(spark, folder).toPandas().set_index("hour")["line_items"]
    close(got, parsed.groupby("hour")["line_item"].nunique())
    hits = traffic.ip_area_enrich(spark, folder).toPandas()
    got = traffic.approx_distinct_ips_per_area_day(spark, folder).toPandas().set_index(["area", "day"])["distinct_ips"]
    close(got, hits.groupby(["area", hits["hit_at"].dt.date])["ip"].nunique())
    top = adlogs.ad_top_line_items_per_hour(spark, folder).toPandas()
    assert sorted(zip(top["rank"], top["views"])) == best_counts(parsed.groupby(["hour", "line_item"]).size(), ["hour"])


def test_frequent_words(spark, folder, tokens):
    prose = tokens("docs", " ")
    counts = prose.groupby([prose["arrived_at"].dt.date.rename("day"), "word"]).size()
    share = counts / counts.groupby(level="day").transform("sum")
    got = words.approx_top_words_per_day(spark, folder).toPandas().set_index(["day", "word"])["est_count"]
    assert set(share[share >= 0.01].index) <= set(got.index) <= set(share[share >= 0.005].index)
    close(got, counts[got.index], 0.01)


def test_top_words_of_gapped_windows(spark, folder, tokens):
    tags = tokens("tags", ",")
    micros = tags["arrived_at"].astype("datetime64[us]").astype("int64")
    inside = micros % 5_000_000 >= 2_000_000
    counts = tags[inside].groupby([(micros[inside] // 5_000_000).rename("window"), "word"]).size()
    top = words.gapped_window_top_words(spark, folder).toPandas()
    assert sorted(zip(top["rank"], top["count"])) == best_counts(counts, ["window"])


def test_site_distances(spark, folder):
    sites = {r["site"]: r for r in outbreak.sites_table(spark, folder).collect()}
    rows = outbreak.site_distance_matrix(spark, folder).collect()
    assert rows and len(rows) % len(sites) == 0
    for r in rows[::7]:
        s = sites[r["site"]]
        x = math.radians(s["lng"] - r["lng"]) * math.cos(math.radians(s["lat"] + r["lat"]) / 2)
        assert r["distance_km"] == pytest.approx(6371 * math.hypot(x, math.radians(s["lat"] - r["lat"])), rel=1e-9)


def test_rendered_partitions_hold_every_word(spark, folder, tokens, tmp_path):
    files = words.partition_render(spark, folder, str(tmp_path), partitions=3).collect()
    assert sorted(os.listdir(tmp_path / "text")) == sorted(r["file"] for r in files) and len(files) == 3
    assert sorted(os.listdir(tmp_path)) == ["files", "text"]
    assert sum(r["words"] for r in files) == len(tokens("tags", ","))
    rendered = [(tmp_path / "text" / r["file"]).read_text() for r in files]
    assert all(t.startswith("{") and t.endswith("}") for t in rendered)
    assert sum(t.count(",") + 1 for t in rendered if t != "{}") == len(tokens("tags", ","))


def test_rendering_keeps_one_file_of_a_repeated_task(tmp_path, monkeypatch):
    task = SimpleNamespace(partitionId=lambda: 3)
    monkeypatch.setattr(rendered_text, "TaskContext", SimpleNamespace(get=lambda: task))
    batches = [pa.RecordBatch.from_pydict({"w": pa.array(part, pa.string())}) for part in (["a", "b"], [], ["c", None])]
    first, second = (rendered_text.RenderedTextWriter(str(tmp_path)) for _ in range(2))
    first.write(iter(batches))
    first.commit([first.write(iter(batches)), None])
    assert [f.read_text() for f in (tmp_path / "text").iterdir()] == ["{a,b,c,}"]
    second.abort([second.write(iter(batches))])
    assert len(list((tmp_path / "text").iterdir())) == 1 and sorted(f.name for f in tmp_path.iterdir()) == ["files", "text"]


def test_late_lines(spark, folder):
    logs = read(folder, "ad_logs")[["log_id", "received_at"]]
    rows = adlogs.parse_lines(adlogs.ad_logs(spark, folder))[0].select("log_id", "hour").toPandas().merge(logs, on="log_id")
    end = pd.to_datetime(rows["hour"].str.replace("T", " "), format="%Y-%m-%d %H", errors="coerce") + pd.Timedelta(hours=1)
    rows["delay"] = ((rows["received_at"] - end) / pd.Timedelta(seconds=1)).map(lambda d: math.ceil(d) if d > 0 else None)
    want = {}
    for hour, group in rows[end.notna()].groupby("hour"):
        late = sorted(group["delay"].dropna())
        at = lambda share: late[math.ceil(share * len(late)) - 1] if late else None
        want[hour] = (len(group), len(late), at(0.5), at(0.99), late[-1] if late else None)
    assert {r[0]: tuple(r[1:]) for r in adlogs.ad_report_late_lines(spark, folder).collect()} == want
