"""Reports over countries on small rows, and catalog tables that are replaced whole."""

import datetime as dt
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelkit import config, jobs
from panelkit.plans import countries as ct
from panelkit.plans import forecast as fc
from panelkit.schemas import TRACK_LOOKUPS
from panelkit.sources import files as fl

DAY = dt.date(2020, 1, 1)


def test_traits_are_read_by_their_json_type(spark):
    # Made-up replies, some with fields of the wrong type.
    bodies = {"a": '{"popularity": 10, "duration_ms": 1000.5, "explicit": true}', "b": '{"popularity": "90", "duration_ms": null, "explicit": 1}',
              "c": '{"popularity": 30, "explicit": false}', "d": "[1]", "e": '{"popularity": 5'}
    log = spark.createDataFrame([(i, t, dt.datetime(2020, 1, 1), 200, b) for i, (t, b) in enumerate(bodies.items())], TRACK_LOOKUPS)
    fmt = spark.createDataFrame([("R", DAY, t, 1) for t in "aabcdef"], "region string, date date, track_id string, streams bigint")
    weather = spark.createDataFrame([("R", DAY, 1.0, 2.0)], "country string, date date, temperature_c double, precipitation_mm double")
    wdi = spark.createDataFrame([("R", DAY, *[3.0] * 5)], "country string, date date, " + ", ".join(f"{m} double" for m in config.INDICATOR_MEASURES))
    row, = ct.country_traits_panel(fmt, log, weather, wdi).collect()
    assert (row.tracks, row.known_tracks, row.mean_popularity, row.mean_duration_ms, row.explicit_share) == (6, 3, 20.0, 1000.5, 0.5)


@pytest.mark.parametrize("dependent", [False, True])
def test_effects_are_a_best_fit(spark, dependent):
    rng = random.Random(3)
    conditions = [[rng.gauss(15, 8), rng.expovariate(1), rng.uniform(0, 90), rng.gauss(2, 0.5), rng.gauss(40_000, 9000), rng.gauss(110, 9), rng.gauss(5, 1)] for _ in range(400)]
    if dependent:
        conditions = [[*c[:5], 3 * c[2] + 1, 7.0] for c in conditions]
    shares = [0.3 + 0.01 * c[0] - 1e-6 * c[4] + rng.gauss(0, 0.01) for c in conditions]
    columns = ["genre_" + g for g in config.GENRE_COLUMNS]
    rows = [(*c, s, *[None] * 19) for c, s in zip(conditions, shares)] + [(None, *conditions[0][1:], 0.5, *[0.5] * 19), (*conditions[0], math.nan, *[math.inf] * 19)]
    panel = spark.createDataFrame(rows, ", ".join(f"{c} double" for c in [*ct.CONDITIONS, *columns]))
    got = {r.genre: r for r in ct.genre_condition_effects(panel).collect()}
    assert len(got) == 20 and got["rap"].days == 0 and set(got["rap"][2:]) == {None}
    fit = np.column_stack([np.ones(400), conditions])
    least = np.linalg.lstsq(fit, np.array(shares), rcond=None)[0]
    errors = [np.sum((fit @ np.array(c) - shares) ** 2) for c in (got["pop"][2:], least)]
    assert got["pop"].days == 400 and errors[0] <= 1.000001 * errors[1] + 1e-6


def test_a_table_is_replaced_whole_while_it_is_read(spark, tmp_dir):
    first = fl.replace_table(spark.range(5).select(F.col("id").alias("n")), "some_stage", f"{tmp_dir}/1")
    second = fl.replace_table(first.where("n > 2"), "some_stage", f"{tmp_dir}/2")
    assert (first.count(), second.count(), spark.table("some_stage").count()) == (5, 2, 2)
    other = fl.replace_table(spark.range(3).select(F.col("id").cast("string").alias("name")), "default.some_stage", f"{tmp_dir}/3")
    assert spark.table("some_stage").columns == ["name"] == other.columns
    spark.range(1).write.saveAsTable("owned_stage")
    with pytest.raises(ValueError):
        fl.replace_table(spark.range(2), "owned_stage", f"{tmp_dir}/4")
    assert spark.table("owned_stage").count() == 1


def test_forecast_beats_last_week_on_days_it_has_not_seen(spark, sf001):
    rows = [r for r in jobs.stream_popularity_forecast(spark, sf001).collect() if r.streams is not None and r.last_week_streams is not None]
    assert len(rows) > 100 and min(r.date for r in rows) >= dt.date(2021, 1, 1)
    errors = [np.mean([abs(math.log1p(max(x, 0)) - math.log1p(r.streams)) for r in rows for x in [getattr(r, c)]]) for c in ("expected_streams", "last_week_streams")]
    assert errors[0] < 0.9 * errors[1], errors
    right = np.mean([r.popularity == r.expected_popularity for r in rows])
    assert right > 0.3, right


def test_least_squares_finds_the_line(spark):
    rows = spark.createDataFrame([(1.0, float(x), 2.0 * x, 3.0 + 4 * x) for x in range(9)] + [(1.0, None, 0.0, 5.0)], "one double, x double, twice double, y double")
    one, x, twice = fc.least_squares(rows, ["one", "x", "twice"], F.col("y"))
    assert abs(one - 3) < 1e-6 and abs(x + 2 * twice - 4) < 1e-6
    assert fc.least_squares(rows.limit(0), ["one", "x"], F.col("y")) == [0, 0]
