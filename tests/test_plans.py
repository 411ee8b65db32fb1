"""Physical plans: no Python evaluation or Cartesian products in the stages, one scan of the big inputs."""

import pytest

from panelkit import jobs

STAGES = ["charts_fmt", "charts_daily_sum", "charts_yearly_stats", "charts_daily_popularity", "station_country_weather",
          "daily_country_weather", "wdi_normalized", "wdi_interpolated", "api_track_to_artist", "api_track_to_genre",
          "charts_artists", "charts_genres", "charts_daily_genres", "charts_genre_popularity", "country_daily_panel"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", STAGES)
def test_stage_stays_in_the_jvm(spark, sf001, name):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan, f"{name} plans {node}"


def test_refreshed_stages_have_the_rows_of_their_jobs(spark, sf001):
    rows = {r.table_name: r.row_count for r in jobs.stage_tables_refresh(spark, sf001).collect()}
    assert len(rows) == 14 and rows == {name: getattr(jobs, name)(spark, sf001).count() for name in rows}
    assert {name: spark.table(f"default.{name}").count() for name in rows} == rows
    panel = jobs.panel_table(spark, sf001)
    assert panel.dtypes == jobs.country_daily_panel(spark, sf001).dtypes and spark.table("default.country_daily_panel").count() == panel.count()


def test_fixed_export_has_two_decimals(spark, sf001):
    exported = {(r.country, r.date): (r.temperature_c, r.precipitation_mm) for r in jobs.weather_export_fixed(spark, sf001).collect()}
    for r in jobs.daily_country_weather(spark, sf001).collect():
        for text, value in zip(exported[r.country, r.date], (r.temperature_c, r.precipitation_mm)):
            assert len(text.split(".")[1]) == 2 and abs(float(text) - value) <= 0.005 + 1e-9


def test_panel_reads_chart_rows_once(spark, sf001):
    plan = jobs.country_daily_panel(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("chart_entries.parquet") == 1


def test_indicator_reshape_reads_its_table_once(spark, sf001):
    plan = jobs.wdi_normalized(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("indicator_values.parquet") == 1
