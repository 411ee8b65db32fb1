"""Edge cases of the stages on small rows built here, including odd ones."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from panelkit.functions.columns import band_labels, format_fixed, list_column, url_last_segment, url_strip_prefix
from panelkit.operators.reshape import date_spine, interpolate_daily
from panelkit.plans import analytics as an
from panelkit.plans import catalog as cat
from panelkit.plans import charts as ch
from panelkit.plans import weather as we
from panelkit.schemas import WEATHER_READINGS, WEATHER_STATIONS


def test_list_text_parsing(spark):
    rows = [("[]",), ("['a, b']",), ("['a', 'a']",), (None,), ("['x', \"O'Marra\", 'y']",), ("['']",)]
    got = [r[0] for r in spark.createDataFrame(rows, "t string").select(list_column("t")).collect()]
    assert got[0] == [] and got[1] == ["a, b"] and got[2] == ["a", "a"] and got[3] is None
    # An element beside a double-quoted one stays glued to it.
    assert got[4] == ["x', \"O'Marra\", 'y"]
    assert got[5] == []


def test_band_edges(spark):
    zs = [(-1.6,), (-1.5,), (-0.5,), (0.5,), (1.5,), (1.6,), (None,)]
    got = [r[0] for r in spark.createDataFrame(zs, "z double").select(band_labels("z")).collect()]
    assert got == ["VERY LOW", "LOW", "AVERAGE", "AVERAGE", "HIGH", "VERY HIGH", "AVERAGE"]


def test_fixed_text_rounds_exact_binary_value(spark):
    vals = [(-0.734,), (0.825,), (12.0,), (1.005,), (-0.001,), (0.125,), (None,)]
    got = [r[0] for r in spark.createDataFrame(vals, "v double").select(format_fixed("v")).collect()]
    assert got == ["-0.73", "0.82", "12.00", "1.00", "-0.00", "0.13", None]


def test_url_ids_agree_on_well_formed_urls(spark):
    prefix = "https://open.tunecast.test/track/"
    df = spark.createDataFrame([(prefix + "A" * 22,), (prefix + "B" * 22 + "/",)], "url string")
    got = df.select(url_strip_prefix("url", prefix), url_last_segment("url")).collect()
    assert got[0][0] == got[0][1] == "A" * 22
    assert got[1][0] == "B" * 22 + "/" and got[1][1] == ""


def test_yearly_stats_single_and_equal_days(spark):
    daily = spark.createDataFrame(
        [("A", dt.date(2017, 1, 1), 5), ("B", dt.date(2017, 1, 1), 7), ("B", dt.date(2017, 1, 2), 7)],
        "region string, date date, streams bigint")
    samp = {r.region: r for r in ch.charts_yearly_stats(daily, ddof=1).collect()}
    pop = {r.region: r for r in ch.charts_yearly_stats(daily, ddof=0).collect()}
    assert samp["A"].stream_dev is None and pop["A"].stream_dev == 0.0
    assert samp["B"].stream_dev == 0.0
    bands = {r.region: r.popularity for r in ch.charts_daily_popularity(daily).collect()}
    assert bands == {"A": "AVERAGE", "B": "AVERAGE"}


def test_daily_sum_keeps_exact_bigint_and_skips_nulls(spark):
    rows = [("R", dt.date(2017, 1, 1), "u", 2**31), ("R", dt.date(2017, 1, 1), "u", 2**31),
            ("R", dt.date(2017, 1, 1), "u", None), ("S", dt.date(2017, 1, 1), "u", None)]
    fmt = spark.createDataFrame(rows, "region string, date date, track_id string, streams bigint")
    got = {r.region: r.streams for r in ch.charts_daily_sum(fmt).collect()}
    assert got == {"R": 2**32, "S": None}


def _readings(spark, rows):
    full = [(s, None, d, None, t, None, None, p, None, None, None) for s, d, t, p in rows]
    return spark.createDataFrame(full, WEATHER_READINGS)


def test_weather_date_range_pairing_and_defaults(spark):
    stations = spark.createDataFrame(
        [("03772", "c", "X", None, None, None, None, None), ("03772", "c", "Y", None, None, None, None, None),
         ("1", "c", None, None, None, None, None, None)], WEATHER_STATIONS)
    readings = _readings(spark, [
        ("03772", dt.datetime(2021, 12, 31, 0, 0), 1.0, None),
        ("03772", dt.datetime(2021, 12, 31, 13, 0), 3.0, None),
        ("03772", dt.datetime(2022, 1, 1, 0, 0), 9.0, 1.0),
        ("3772", dt.datetime(2021, 12, 31), 50.0, 1.0),
        ("03772", dt.datetime(2021, 12, 30), None, 2.0),
        ("1", dt.datetime(2021, 12, 30), 5.0, 2.0),
    ])
    got = {(r.country, r.date): (r.temperature_c, r.precipitation_mm)
           for r in we.daily_country_weather(readings, stations).collect()}
    assert got == {("X", dt.date(2021, 12, 31)): (2.0, 0.0), ("Y", dt.date(2021, 12, 31)): (2.0, 0.0)}
    tagged = we.station_country_weather(readings, stations).collect()
    assert {r.country for r in tagged} == {"Y"} and len(tagged) == 4


def test_date_spine(spark):
    assert date_spine(spark, "2017-01-01", "2021-12-31").count() == 1826
    assert date_spine(spark, "2020-02-29", "2020-02-29").collect()[0][0] == dt.date(2020, 2, 29)
    with pytest.raises(ValueError):
        date_spine(spark, "2020-01-02", "2020-01-01")


def test_interpolation_leap_year_and_missing_year(spark):
    rows = [("A", 2019, 0.0), ("A", 2020, 365.0), ("B", 2017, 1.0), ("B", 2019, 2.0)]
    df = spark.createDataFrame(rows, "country string, year int, v double")
    out = interpolate_daily(df, ["country"], "year", ["v"], "2017-01-01", "2021-12-31")
    last = {r.country: r.v for r in out.where(F.col("date") == "2020-12-31").collect()}
    assert abs(last["A"] - 366.0) < 1e-9
    assert out.where(F.col("country") == "B").count() == 0
    actual = interpolate_daily(df, ["country"], "year", ["v"], "2017-01-01", "2021-12-31", day_basis="actual")
    assert abs(actual.where(F.col("date") == "2020-12-31").collect()[0].v - 365.0) < 1e-9


def test_genre_fan_out_counts_fully_and_skips_days_without_genres(spark):
    fmt = spark.createDataFrame(
        [("R", dt.date(2017, 1, 1), "t1", 10), ("R", dt.date(2017, 1, 2), "t2", 4)],
        "region string, date date, track_id string, streams bigint")
    bridge = spark.createDataFrame([("t1", "pop"), ("t1", "rap"), ("t1", "pop"), ("t2", "Pop")],
                                   "track_id string, genre string")
    daily = cat.charts_daily_genres(cat.charts_genres(fmt, bridge)).collect()
    assert len(daily) == 1 and daily[0].pop == 20 and daily[0].rap == 10 and daily[0].rock == 0
    totals = cat.daily_genre_totals(fmt, cat.genre_weights(bridge)).where("has_genre").collect()
    assert len(totals) == 1 and totals[0].pop == 20 and totals[0].rap == 10


def test_top_k_ties_break_by_id(spark):
    fmt = spark.createDataFrame(
        [("R", dt.date(2017, 1, 1), f"t{i:02d}", 5) for i in range(12)] + [("R", dt.date(2017, 1, 1), "z", None)],
        "region string, date date, track_id string, streams bigint")
    got = an.top_tracks_by_region_year(fmt).orderBy("position").collect()
    assert [r.track_id for r in got] == [f"t{i:02d}" for i in range(10)]
    assert [r.position for r in got] == list(range(1, 11))


def test_correlation_guards(spark):
    panel = spark.createDataFrame(
        [("A", 1.0, 0.1), ("A", 2.0, 0.2), ("A", 3.0, 0.3), ("B", 1.0, 0.5), ("B", 2.0, 0.5), ("C", 1.0, 0.1)],
        "country string, temperature_c double, genre_pop double")
    got = {r.country: (r.n_days, r.correlation) for r in an.genre_weather_correlation(panel, ["pop"]).collect()}
    assert got["A"][0] == 3 and abs(got["A"][1] - 1.0) < 1e-12
    assert got["B"] == (2, None) and got["C"] == (1, None)
