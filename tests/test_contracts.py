"""Stages on a few rows, with results worked out by hand."""

import datetime as dt
import os
import subprocess
import sys

import pytest
from pyspark.sql import functions as F

from panelkit import config
from panelkit.plans import catalog as cat
from panelkit.plans import indicators as ind
from panelkit.plans import lookups as lk
from panelkit.plans import quality as qu
from panelkit.plans import weather as we
from panelkit.schemas import INDICATOR_VALUES
from panelkit.sources import files as fl


def test_indicators_of_complete_years_only(spark):
    codes = ["SP.RUR.TOTL.ZS", "SP.DYN.TFRT.IN", "NY.GDP.PCAP.CD", "IT.CEL.SETS.P2", "SM.POP.REFG", "SP.POP.TOTL"]
    names = INDICATOR_VALUES.fieldNames()

    def row(country, code, **years):
        values = {"country_name": country, "indicator_code": code} | years
        return tuple(values.get(n) for n in names)

    rows = [row("Ostia ", code, y2016=float(i), y2017=None if i == 2 else 1.0, y2022=5.0) for i, code in enumerate(codes, 1)]
    rows += [row("Ostia ", codes[0], y2016=0.5), row("Ostia ", "OTHER", y2016=99.0)]  # a smaller repeat, another code
    rows += [row("Nul", code, y2018=0.0) for code in codes]
    got = sorted(map(tuple, ind.wdi_normalized(spark.createDataFrame(rows, INDICATOR_VALUES)).collect()))
    assert got == [("Nul", 2018, 0.0, 0.0, 0.0, 0.0, None), ("Ostia ", 2016, 1.0, 2.0, 3.0, 4.0, 5 / 6 * 1000)]


def test_artist_documents(spark):
    catalog = spark.createDataFrame([("t", "['b', 'a', 'b']", "['pop']"), ("t", "['a']", "['rock']"), ("u", None, None)],
                                    "track_id string, artists string, artist_genres string")
    a, b = "0cc175b9c0f1b6a831c399e269772661", "92eb5ffee6ae2fec3ad71c777531578f"
    ids = cat.track_artist_ids(catalog)
    assert [tuple(r) for r in ids.collect()] == [("t", [a, b])]
    assert [r.document for r in cat.track_artist_documents(ids).collect()] == ['{"id":"t","artists":[{"id":"%s"},{"id":"%s"}]}' % (a, b)]
    sets = cat.artist_genre_sets(catalog)
    assert sorted(map(tuple, sets.collect())) == [(a, ["pop", "rock"]), (b, ["pop"])]
    plays = spark.createDataFrame([("X", dt.date(2020, 1, 1), a, 7)], "region string, date date, artist_id string, streams long")
    assert sorted((r.genre, r.streams) for r in cat.charts_genres_by_artist(plays, sets).collect()) == [("pop", 7), ("rock", 7)]


def test_only_one_whole_json_object_is_usable(spark):
    bodies = ['{"a": []}', "{}", "{'a': []}", '{"a": []} xx', "{} {}", "{}, {}", "[1]", "3", "", None]
    got = spark.createDataFrame([(b,) for b in bodies], "body string").select(lk.is_json_object(F.col("body"))).collect()
    assert [bool(r[0]) for r in got] == [True, True] + [False] * 8


def test_line_break_after_a_track_id_is_no_part_of_it(spark):
    url = config.TRACK_URL_PREFIX + "a" * 22
    rows = [("t", 1, dt.date(2020, 1, 1), "a", u, "r", "top200", "x", 1) for u in (url, url + "\n")]
    columns = "title string, rank int, date date, artist string, url string, region string, chart string, trend string, streams long"
    assert [r[0] for r in spark.createDataFrame(rows, columns).select(qu.chart_row_reason()).collect()] == [None, "bad_url"]


def test_csv_keeps_edge_spaces_and_line_breaks(spark, tmp_dir):
    df = spark.createDataFrame([("Ostia ", " x"), ("two\nlines", 'a "b", c'), ("", None)], "a string, b string")
    fl.write_csv(df, f"{tmp_dir}/csv")
    back = fl.csv_to_parquet(spark, f"{tmp_dir}/csv", f"{tmp_dir}/parquet", df.schema, multiline=True)
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)


def test_large_csv_results_are_read_by_several_tasks(spark, tmp_dir, monkeypatch):
    monkeypatch.setattr(fl, "ROWS_PER_FILE", 10)
    df = spark.range(0, 95, numPartitions=1).selectExpr("id", "concat('two\nlines ', id) as text")
    fl.write_csv(df, f"{tmp_dir}/csv")
    back = fl.read_csv(spark, f"{tmp_dir}/csv", schema=df.schema, multiline=True)
    assert len(back.inputFiles()) == 10
    assert sorted(back.collect()) == sorted(df.collect())


def test_genre_lists_fan_out_after_the_join(spark, capsys):
    rows = spark.createDataFrame([("r", dt.date(2020, 1, 1), a, 5) for a in "xxyz"], "region string, date date, artist_id string, streams long")
    genres = spark.createDataFrame([("x", ["pop", "rock"]), ("y", []), ("z", None)], "artist_id string, genres array<string>")
    found = cat.charts_genres_by_artist(rows, genres)
    assert sorted((r.genre, r.streams) for r in found.collect()) == [("pop", 5), ("pop", 5), ("rock", 5), ("rock", 5)]
    found.explain()
    plan = capsys.readouterr().out
    assert plan.index("Generate") < plan.index("Join")


def test_hot_track_is_split(spark):
    changed = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
               "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2"}
    before = {k: spark.conf.get(k, None) for k in changed}
    for k, v in changed.items():
        spark.conf.set(k, v)
    try:
        n = F.col("id")
        fmt = spark.range(300_000).select(F.when(n % 10 < 8, "hot").otherwise((n % 500).cast("string")).alias("track_id"), F.sha2(n.cast("string"), 256).alias("region"),
                                          F.lit(dt.date(2020, 1, 1)).alias("date"), n.alias("streams"))
        bridge = fmt.select("track_id").distinct().withColumn("artist", F.lit("a"))
        joined = cat.charts_artists(fmt, bridge)
        assert len(joined.toPandas()) == 300_000
        assert "skew=true" in joined._jdf.queryExecution().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


@pytest.mark.parametrize("zone", ["America/New_York", "Asia/Tokyo"])
def test_date_range_does_not_depend_on_the_drivers_zone(zone):
    code = """
from panelkit.session import build_session
from panelkit.plans.weather import readings_in_range
spark = build_session("local[1]", "zone", 1)
days = ["2016-12-31 23:59:59", "2017-01-01 00:00:00", "2021-12-31 23:59:59", "2022-01-01 00:00:00"]
for kind in ("timestamp_ntz", "timestamp"):
    rows = spark.createDataFrame([(d,) for d in days], "t string").selectExpr(f"cast(t as {kind}) as date", "t")
    print("DAYS", [r.t for r in readings_in_range(rows, "2017-01-01", "2021-12-31").collect()] == days[1:3])
"""
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    run = subprocess.run([sys.executable, "-c", code], env=os.environ | {"TZ": zone}, cwd=root, capture_output=True, text=True, timeout=120)
    assert run.stdout.count("DAYS True") == 2, run.stdout + run.stderr[-2000:]
