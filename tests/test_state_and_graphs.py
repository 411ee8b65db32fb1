"""Stateful jobs on small rows built here: clusters, caches, landing loads, streams, sketches."""

import datetime as dt
import hashlib
import itertools
import os
import random

from pyspark.sql import functions as F

from panelkit import jobs
from panelkit.plans import components as co
from panelkit.plans import incremental as inc
from panelkit.plans import ingest as ig
from panelkit.plans import live
from panelkit.plans import lookups as lk
from panelkit.schemas import ARTIST_LOOKUPS, CHART_ENTRIES, LANDING_FILES, LOAD_MANIFEST, TRACK_LOOKUPS


def test_components_match_brute_force(spark, tmp_dir):
    lists = ["['a', 'b']", "['c']", "['b', 'd']", "['e', 'f', 'g']", "['g', 'h']", "['a']", "[]", "['c', 'c']"]
    catalog = spark.createDataFrame([(str(i), t, None) for i, t in enumerate(lists)],
                                    "track_id string, artists string, artist_genres string")
    got = {r.artist: (r.component, r.component_size)
           for r in co.artist_collaboration_components(spark, catalog, tmp_dir).collect()}
    # Brute force: union every pair of names listed together.
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for t in lists:
        names = [n for n in t[2:-2].split("', '") if n]
        for n in names:
            find(n)
        for a, b in itertools.combinations(names, 2):
            parent[find(a)] = find(b)
    groups = {}
    for n in parent:
        groups.setdefault(find(n), set()).add(n)
    want = {n: (min(g), len(g)) for g in groups.values() for n in g}
    assert got == want


def test_long_chain_in_mixed_order_is_one_cluster(spark, tmp_dir):
    names = [f"n{i:05d}" for i in range(2000)]
    random.Random(1).shuffle(names)
    edges = spark.createDataFrame([*zip(names, names[1:]), ("x", "x")], "src string, dst string")
    got = co.connected_components(spark, edges, tmp_dir)
    assert {r.label: r["count"] for r in got.groupBy("label").count().collect()} == {"n00000": 2000, "x": 1}
    assert sum(name.startswith("round-") for name in os.listdir(tmp_dir)) < 40


def _log(spark, rows):
    return spark.createDataFrame(rows, TRACK_LOOKUPS)


def test_cache_merge_latest_usable_wins_and_replay_is_harmless(spark, tmp_dir):
    t0 = dt.datetime(2022, 1, 1)
    ok1 = '{"id": "t1", "artists": [{"id": "a1"}, {"id": "a2"}]}'
    ok2 = '{"id": "t1", "artists": [{"id": "a3"}]}'
    rows = [(1, "t1", t0, 200, ok1), (2, "t1", t0 + dt.timedelta(1), 200, ok2),
            (3, "t1", t0 + dt.timedelta(2), 500, None), (4, "t1", t0 + dt.timedelta(3), 200, '{"id": "t1", "art'),
            (5, "t2", t0, 404, '{"error": "not found"}'), (6, "t3", t0, 200, '{"id": "t3", "artists": []}')]
    root = os.path.join(tmp_dir, "cache")
    first = {r.track_id: r.artist_ids for r in lk.merge_into_cache(spark, _log(spark, rows), root, "track_id").collect()}
    again = {r.track_id: r.artist_ids for r in lk.merge_into_cache(spark, _log(spark, rows[:2]), root, "track_id").collect()}
    assert first == {"t1": ["a3"], "t3": []} and again == first


def test_merges_rewrite_only_what_they_touch_and_count_a_batch_once(spark, tmp_dir):
    def charts(*rows):
        return spark.createDataFrame([("t", 1, dt.date(2020, m, d), "a", "u" * 60, r, "top200", "x", n) for r, m, d, n in rows], CHART_ENTRIES)

    inc.merge_daily(spark, tmp_dir, charts(("R", 1, 1, 5), ("R", 2, 1, None), ("S", 2, 1, 7)), batch="a")
    first = set(os.listdir(f"{tmp_dir}/data"))
    for _ in range(2):
        inc.merge_daily(spark, tmp_dir, charts(("R", 2, 1, 1), ("R", 2, 2, 2)), batch="b")
    second, = set(os.listdir(f"{tmp_dir}/data")) - first
    assert [n for n in os.listdir(f"{tmp_dir}/data/{second}") if n.startswith("__part")] == ["__part=2020-02"]
    got = {(r.region, r.date.month, r.date.day): r.streams for r in inc.read_daily(spark, tmp_dir).collect()}
    assert got == {("R", 1, 1): 5, ("R", 2, 1): 1, ("S", 2, 1): 7, ("R", 2, 2): 2}


def test_live_lookups_ask_once_within_the_rate_and_go_on_where_they_stopped(spark, tmp_dir):
    charts = spark.createDataFrame([("t", 1, dt.date(2020, 1, 1), "a", f"https://x/track/{t}", "R", "top200", "x", 1) for t in [*"abcde", *"abc"] * 3], CHART_ENTRIES)
    t0 = dt.datetime(2030, 1, 1)
    log = _log(spark, [(7, "a", t0, 200, '{"artists": [{"id": "x1"}]}'), (9, "b", t0, 500, None)])
    genres = spark.createDataFrame([], ARTIST_LOOKUPS)

    def service(row):
        if row.get("track_id") == "d":
            raise ConnectionError("no route")
        if "artist_id" in row:
            return 200, '{"genres": ["pop", "É rock"]}' if row["artist_id"] != "y" else '{"genres": 5'
        return (200, '{"artists": [{"id": "y"}, {"id": "z"}]}') if row["track_id"] in "bc" else (404, None)

    def run():
        tracks = live.look_up_tracks(spark, charts, log, service, tmp_dir, rate=20, tasks=3, slice_seconds=0.1).collect()
        artists = live.look_up_artists(spark, charts, log, genres, service, tmp_dir, rate=20, tasks=2).collect()
        return {r.track_id: (r.status, r.artist_ids) for r in tracks}, {r.artist_id: (r.status, r.genres) for r in artists}

    assert run() == ({"b": (200, ["y", "z"]), "c": (200, ["y", "z"]), "d": (0, None), "e": (404, None)},
                     {"x1": (200, ["pop", "É rock"]), "y": (200, None), "z": (200, ["pop", "É rock"])})
    assert run() == ({"d": (0, None), "e": (404, None)}, {"y": (200, None)})
    asked = spark.read.parquet(f"{tmp_dir}/track_id-log").orderBy("requested_at").collect()
    assert len(asked) == 6 == len({r.lookup_id for r in asked}) and min(r.lookup_id for r in asked) > 9
    times = [r.requested_at for r in asked]
    assert all((b - a).total_seconds() > 0.03 for a, b in zip(times, times[1:]))
    cached = lk.reply_cache(spark, f"{tmp_dir}/track_id-cache", "track_id").read()
    assert {r.track_id for r in cached.collect()} == {"b", "c"}


def test_pending_reasons(spark):
    t0 = dt.datetime(2022, 1, 1)
    log = _log(spark, [(1, "a", t0, 404, None), (2, "b", t0, 200, '{"artists": []}'), (3, "c", t0, 503, None),
                       (4, "d", t0, 200, '{"artists": [{"id": "x"}]}'), (5, "d", t0 + dt.timedelta(1), 500, None)])
    keys = spark.createDataFrame([("a",), ("b",), ("c",), ("d",), ("e",)], "track_id string")
    got = {r.track_id: r.reason for r in lk.pending_lookups(keys, log, "track_id", lk.track_reply_artists).collect()}
    assert got == {"a": "not_found", "b": "empty", "c": "failed", "e": "never_requested"}


HEADER = "title,rank,date,artist,url,region,chart,trend,streams"
RECORD = '"a ""b"", c",1,2017-01-01,"X, Y",https://x/track/1,R,top200,NEW_ENTRY,5'


def _landing(spark, files):
    return spark.createDataFrame([(n, dt.datetime(2022, 1, 1), bytearray(c)) for n, c in files.items()], LANDING_FILES)


def test_landing_files_load_with_reasons_for_those_that_fail(spark, tmp_dir):
    # Made-up files, most of them broken on purpose.
    files = {
        "breaks.csv": f'{HEADER}\r\n\r\n"two\r\nlines",,2017-01-02,,u,R,c,t,\r\n{RECORD}\r\n{RECORD}'.encode(),
        "header only.csv": HEADER.encode(),
        "empty": b"", "blank": b"\n\n", "other": b"title,rank\n1,2\n", "bom": b"\xef\xbb\xbf" + HEADER.encode(),
        "open quote": f'{HEADER}\n{RECORD}\n"a,1'.encode(), "short": f"{HEADER}\n{RECORD}\n1,2\n".encode(),
        "text rank": f"{HEADER}\nt,x,2017-01-01,a,u,R,c,t,5".encode(), "large rank": f"{HEADER}\nt,{2**31},2017-01-01,a,u,R,c,t,5".encode(),
        "no day": f"{HEADER}\nt,1,2017-02-30,a,u,R,c,t,5".encode(), "fraction": f"{HEADER}\nt,1,2017-02-03,a,u,R,c,t,5.0".encode(),
        "latin": f"{HEADER}\n".encode() + "é,1,2017-01-01,a,u,R,c,t,5".encode("latin-1"),
    }
    got = {r.file_name: (r.outcome, r.reason, r.rows, r.streams)
           for r in ig.loaded_totals(spark, ig.load_changed(spark, _landing(spark, files), tmp_dir), tmp_dir).collect()}
    assert got.pop("breaks.csv") == ("loaded", None, 3, 10) and got.pop("header only.csv") == ("loaded", None, 0, 0)
    assert got.pop("empty") == ("failed", "empty", 0, 0)
    assert all(got.pop(n) == ("failed", "bad_header", 0, 0) for n in ("blank", "other", "bom"))
    assert len(got) == 7 and set(got.values()) == {("failed", "bad_row", 0, 0)}
    rows = sorted(ig.read_loaded(spark, tmp_dir).collect(), key=lambda r: r.title)
    assert (rows[0].title, rows[0].artist, rows[0].date, rows[0].rank) == ('a "b", c', "X, Y", dt.date(2017, 1, 1), 1)
    assert (rows[2].title, rows[2].artist, rows[2].rank, rows[2].streams) == ("two\r\nlines", None, None, None)


def test_later_runs_load_only_what_changed(spark, tmp_dir):
    def run(files):
        audit = ig.load_changed(spark, _landing(spark, files), tmp_dir)
        return {r.file_name: (r.outcome, r.reason, r.rows) for r in ig.loaded_totals(spark, audit, tmp_dir).collect()}

    good = f"{HEADER}\n{RECORD}\n".encode()
    files = {"a": good, "b": good, "c": b"", **{f"n{i}": good for i in range(300)}}
    assert set(run(files).values()) == {("loaded", None, 1), ("failed", "empty", 0)}
    assert run(files)["a"] == ("unchanged", None, 1) and ig.read_loaded(spark, tmp_dir).count() == 302
    files |= {"a": good + RECORD.encode(), "b": b"broken", "c": good}
    changed = run(files)
    assert (changed["a"], changed["b"], changed["c"], changed["n7"]) == (("loaded", None, 2), ("failed", "bad_header", 1), ("loaded", None, 1), ("unchanged", None, 1))
    assert run(files)["b"] == ("failed", "bad_header", 1)
    audit = ig.read_audit(spark, tmp_dir)
    assert audit.select("run_id").distinct().count() == 4 and audit.count() == 4 * 303


def test_a_recorded_file_whose_copy_is_missing_loads_again(spark, tmp_dir):
    landing = _landing(spark, {"one.csv": f"{HEADER}\n{RECORD}".encode(), "empty.csv": b""})
    digests = {r.file_name: r.digest for r in ig.file_digests(landing).collect()}
    assert digests["empty.csv"] == hashlib.sha256(b"").hexdigest()
    ig.seed_manifest(spark.createDataFrame([(n, d, dt.datetime(2022, 1, 1)) for n, d in digests.items()], LOAD_MANIFEST), tmp_dir)
    for actions in ({"load"}, {"skip"}):
        audit = ig.load_changed(spark, landing, tmp_dir, empty_fails=False).collect()
        assert {r.action for r in audit} == actions and {r.reason for r in audit} == {None}


def test_approx_sketches_stay_within_bounds(spark, sf001):
    exact = {(r.region, r.month): r.n for r in jobs.charts_fmt(spark, sf001).groupBy(
        "region", F.trunc("date", "month").alias("month")).agg(F.count_distinct("track_id").alias("n")).collect()}
    approx = {(r.region, r.month): r.approx_tracks for r in jobs.approx_distinct_tracks(spark, sf001).collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[k] - v) <= max(0.05 * v, 2) for k, v in exact.items())
    daily = jobs.charts_daily_sum(spark, sf001).where(F.col("streams").isNotNull()).withColumn("year", F.year("date"))
    values = {}
    for r in daily.collect():
        values.setdefault((r.region, r.year), []).append(r.streams)
    for r in jobs.approx_stream_quantiles(spark, sf001).collect():
        vals = sorted(values[(r.region, r.year)])
        n = len(vals)
        assert r.n == n
        for q, got in ((0.5, r.p50), (0.9, r.p90)):
            exact_pos = -(-int(q * n * 1000) // 1000)
            positions = [i + 1 for i, v in enumerate(vals) if v == got]
            assert positions and min(abs(p - max(exact_pos, 1)) for p in positions) <= 0.01 * n + 1e-9
