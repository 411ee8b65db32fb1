"""CSV and table round trips on rows built here: quotes, commas, NULLs and leading zeros survive."""

import os

from panelkit.sources import files as fl
from panelkit.schemas import WEATHER_STATIONS


def _stations(spark):
    rows = [("03772", 'a "b", c', "X", None, None, None, 1.5, None),
            ("K000417", "Łąka", None, "Unknown", "PU", "PKW", None, -2.25),
            ("03772", 'a "b", c', "X", None, None, None, 1.5, None)]
    return spark.createDataFrame(rows, WEATHER_STATIONS)


def test_typed_round_trip_keeps_text_ids_quotes_and_nulls(spark, tmp_dir):
    path = os.path.join(tmp_dir, "stations")
    fl.write_csv(_stations(spark), path, header=True)
    back = fl.read_csv(spark, path, schema=WEATHER_STATIONS, header=True)
    assert sorted(back.collect()) == sorted(_stations(spark).collect())


def test_headerless_named_and_inferred_reads(spark, tmp_dir):
    path = os.path.join(tmp_dir, "plain")
    fl.write_csv(_stations(spark).select("station_id", "latitude"), path, header=False)
    named = fl.read_csv(spark, path, header=False, columns=["sid", "lat"])
    assert named.columns == ["sid", "lat"] and {r.sid for r in named.collect()} == {"03772", "K000417"}
    fl.write_csv(_stations(spark).select("station_id", "latitude"), path + "_h", header=True)
    inferred = fl.read_csv(spark, path + "_h", header=True, infer=True)
    assert dict(inferred.dtypes)["latitude"] == "double"


def test_tables_and_conversion_are_repeatable(spark, tmp_dir):
    src = os.path.join(tmp_dir, "src")
    fl.write_csv(_stations(spark), src, header=True)
    loc = os.path.join(tmp_dir, "tbl")
    fl.load_table(spark, "stations_test", src, WEATHER_STATIONS, location=loc)
    again = fl.load_table(spark, "stations_test", src, WEATHER_STATIONS, location=loc)
    assert again.count() == 3 and os.path.isdir(src)
    replaced = fl.replace_table(_stations(spark).limit(1), "stations_replaced", os.path.join(tmp_dir, "replaced"))
    assert replaced.count() == 1 and replaced.schema == WEATHER_STATIONS
    dst = os.path.join(tmp_dir, "dst")
    first = fl.csv_to_parquet(spark, src, dst, WEATHER_STATIONS).count()
    fl.write_csv(_stations(spark).limit(1), src, header=True)
    assert fl.csv_to_parquet(spark, src, dst, WEATHER_STATIONS).count() == first == 3


def test_sql_stage_publishes_a_named_result(spark, tmp_dir):
    out = fl.sql_stage(spark, "station_counts", "SELECT station_id, count(*) AS n FROM st GROUP BY station_id",
                       {"st": _stations(spark)}, os.path.join(tmp_dir, "counts"))
    assert {r.station_id: r.n for r in out.collect()} == {"03772": 2, "K000417": 1}
    assert spark.table("station_counts").count() == 2
