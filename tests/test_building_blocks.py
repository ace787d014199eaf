"""Public building blocks that the packaged jobs do not call themselves."""

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from builders import EDGE_HISTORY, write_tables
from funnelspark.functions.dates import month_end_dates, weekly_dates, window_bounds
from funnelspark.operators.clean import classify_event
from funnelspark.operators.joins import cohort_events
from funnelspark.operators.relational import distinct_ids, order_report, stage_attributes, union_ids
from funnelspark.operators.sequence import with_previous
from funnelspark.plans import quality


def test_date_helpers(spark):
    row = spark.range(1).select(
        weekly_dates("2016-06-30", 3).alias("w"), month_end_dates("2015-12-01", "2016-02-01").alias("m"),
        *window_bounds(F.lit(dt.date(2016, 5, 31)))).first()
    assert row.w == [dt.date(2016, 6, 30), dt.date(2016, 6, 23), dt.date(2016, 6, 16)]
    assert row.m == [dt.date(2015, 12, 31), dt.date(2016, 1, 31), dt.date(2016, 2, 29)]
    assert (row[2], row[3]) == (dt.date(2015, 5, 31), dt.date(2016, 2, 29))


def test_classify_and_attributes(spark):
    df = spark.createDataFrame([("created", "Prospect"), ("Created by lead convert", "Closed Lost"),
                                ("StageName", "Re-Qualify")], "field string, new_value string")
    rows = stage_attributes(classify_event(df), "new_value").collect()
    assert [r.event for r in rows] == ["stage_change", "opp_created", "stage_change"]
    assert [(r.rank, r.probability, r.label) for r in rows] == [(0, 10, None), (None, 0, None),
                                                               (None, None, None)]


def test_id_sets_and_ordering(spark):
    a = spark.createDataFrame([("x",), ("y",), ("y",)], "opportunity_id string")
    b = spark.createDataFrame([("y",), ("z",)], "opportunity_id string")
    assert sorted(r[0] for r in distinct_ids(a).collect()) == ["x", "y"]
    assert sorted(r[0] for r in union_ids(a, b).collect()) == ["x", "y", "z"]
    rows = spark.createDataFrame([("b", "Short List"), ("a", "PO In Progress"), ("a", "Qualified")],
                                 "g string, FromStage string")
    ordered = [(r.g, r.FromStage, r.position) for r in order_report(rows, by=("g",)).collect()]
    assert ordered == [("a", "Qualified", 1), ("a", "PO In Progress", 6), ("b", "Short List", 3)]
    events = spark.createDataFrame([("x", 1), ("z", 2)], "opportunity_id string, n int")
    assert [r.n for r in cohort_events(events, a).collect()] == [1]


def test_generic_previous_row(spark):
    df = spark.createDataFrame(
        [("d", 1, dt.datetime(2016, 1, 1, 9), "a"), ("d", 2, dt.datetime(2016, 1, 1, 9), "b"),
         ("d", 3, dt.datetime(2016, 1, 3, 8), "c"), ("e", 4, dt.datetime(2016, 1, 2, 8), "z")],
        "opportunity_id string, history_id long, edit_ts timestamp_ntz, v string")
    got = {r.history_id: r.prev_v for r in with_previous(df, ("v",)).collect()}
    assert got == {1: None, 2: "a", 3: "b", 4: None}


def test_quarantine_writes_both_tables(spark, data_root, tmp_path):
    data_dir = os.path.join(data_root, "sf0.001")
    flags = quality.split_quarantine(spark, data_dir, str(tmp_path / "clean"), str(tmp_path / "bad"))
    clean = spark.read.parquet(str(tmp_path / "clean"))
    bad = spark.read.parquet(str(tmp_path / "bad"))
    assert clean.count() == flags.filter("valid").count()
    assert bad.count() == flags.filter("NOT valid").count()
    assert clean.select("history_id").distinct().count() == clean.count()


def test_skip_expansion_on_hand_made_deals(spark, tmp_path):
    from funnelspark.operators.transitions import expand_skipped_stages
    folder = write_tables(spark, str(tmp_path), EDGE_HISTORY)
    rows = spark.read.parquet(f"{folder}/stage_history.parquet").select("opportunity_id", "old_value",
                                                                         "new_value")
    added = expand_skipped_stages(rows, keep_original=False)
    # every one of the hand-made rows: d03 skips one stage (2 steps), d05 six
    assert added.count() == 8
