"""Streams that stop, go on with new files, and get a batch again."""

import datetime as dt
import os

from panelkit.plans import lookups as lk
from panelkit.schemas import CHART_ENTRIES, TRACK_LOOKUPS
from panelkit.streaming import stages as st


def test_a_stream_goes_on_where_it_stopped(spark, tmp_dir):
    source, progress, table = (os.path.join(tmp_dir, n) for n in ("source", "progress", "table"))

    def arrive(name, *rows):
        charts = [("t", 1, dt.date(2020, m, 1), "a", "u" * 60, r, chart, "x", n) for r, m, chart, n in rows]
        spark.createDataFrame(charts, CHART_ENTRIES).coalesce(1).write.parquet(os.path.join(source, name))

    def totals(progress):
        return {(r.region, r.date.month): r.streams for r in st.stream_charts_daily_sum(spark, source, progress, table).collect()}

    arrive("a", ("R", 1, "top200", 5), ("R", 2, "top200", None), ("R", 2, "viral50", 9))
    arrive("b", ("R", 1, "top200", 1), ("S", 3, "top200", 2))
    assert totals(progress) == {("R", 1): 6, ("R", 2): None, ("S", 3): 2}
    assert totals(progress) == {("R", 1): 6, ("R", 2): None, ("S", 3): 2}  # nothing new
    arrive("c", ("R", 2, "top200", 4), ("S", 3, "top200", 1))
    assert totals(progress) == {("R", 1): 6, ("R", 2): 4, ("S", 3): 3}
    assert totals(f"{progress}-lost") == {("R", 1): 6, ("R", 2): 4, ("S", 3): 3}  # every batch again


def test_late_rows_within_the_bound_count_and_later_ones_do_not(spark, tmp_dir):
    source = os.path.join(tmp_dir, "source")
    for name, days in (("a", (1, 20)), ("b", (18, 21)), ("c", (2, 20))):
        charts = [("t", 1, dt.date(2020, 1, d), "a", "u" * 60, "R", "top200", "x", 1) for d in days]
        spark.createDataFrame(charts, CHART_ENTRIES).coalesce(1).write.parquet(os.path.join(source, name))
    got = st.stream_late_chart_days(spark, source, os.path.join(tmp_dir, "progress"), os.path.join(tmp_dir, "table"))
    assert {r.date.day: r.streams for r in got.collect()} == {1: 1, 18: 1, 20: 2, 21: 1}


def test_replies_that_come_again_leave_the_cache_as_it_is(spark, tmp_dir):
    source, cache = os.path.join(tmp_dir, "source"), os.path.join(tmp_dir, "cache")
    for i, artist in enumerate("xy"):
        reply = [(i, "t", dt.datetime(2020, 1, 1 + i), 200, f'{{"artists": [{{"id": "{artist}"}}]}}')]
        spark.createDataFrame(reply, TRACK_LOOKUPS).coalesce(1).write.parquet(os.path.join(source, str(i)))
    for run in range(2):
        st.stream_lookup_cache_upsert(spark, source, os.path.join(tmp_dir, f"progress-{run}"), cache)
        assert [r.artist_ids for r in lk.reply_cache(spark, cache, "track_id").read().collect()] == [["y"]]


def test_each_chart_row_is_ingested_once_without_state_between_batches(spark, tmp_dir):
    source, progress, out = (os.path.join(tmp_dir, n) for n in ("source", "progress", "out"))

    def row(title, day, streams=1):
        return title, 1, day and dt.date(2020, 1, day), None, "u", "R", "top200", "x", streams

    def arrive(name, *rows):
        spark.createDataFrame(rows, CHART_ENTRIES).coalesce(1).write.parquet(os.path.join(source, name))

    def ingested(progress):
        return sorted(map(tuple, st.stream_chart_dedup_ingest(spark, source, progress, out).collect()), key=str)

    a, b, c, d, e = row("a", 1), row("b", None), row("a", 1, None), row("d", 2), row("A", 1)
    arrive("0", a, a, b)
    arrive("1", b, c, a, d)
    assert ingested(progress) == sorted([a, b, c, d], key=str)
    assert not os.path.exists(os.path.join(progress, "state"))  # it would grow with every row ever seen
    # Made up for the test, a write that broke off: one finished file of the next batch is in place, another was never moved there.
    for name, left in (("00000002-stopped", e), ("00000002-stopped/_temporary/0/task_0", d)):
        spark.createDataFrame([left], CHART_ENTRIES).coalesce(1).write.mode("append").parquet(os.path.join(out, name))
    arrive("2", e, d, row("f", 2))
    for again in (progress, progress, f"{progress}-lost"):
        assert ingested(again) == sorted([a, b, c, d, e, row("f", 2)], key=str)
