"""Streaming jobs: late rows, re-synced copies and restarts from the checkpoint."""

import datetime as dt

from pyspark.sql import functions as F

from builders import write_tables
from funnelspark.sources.tables import STAGE_HISTORY
from funnelspark.streaming import history as streams


def _land(spark, folder, rows):
    spark.createDataFrame(rows, STAGE_HISTORY).coalesce(1).write.mode("append").parquet(folder)


def _row(hid, deal, when, old, new, synced=None, field="StageName"):
    t = dt.datetime.fromisoformat(when)
    return (hid, deal, t, field, old, new, dt.datetime.fromisoformat(synced) if synced else t)


# Made-up log rows: deal s1 moves forward, s2 gets a copy of an old row re-synced later and a late
# row synced months after its edit.
FIRST = [_row(1, "s1", "2016-01-04 09:00:00", "Prospect", "Qualified"),
         _row(2, "s1", "2016-02-01 09:00:00", "Qualified", "Buying Process id."),
         _row(3, "s2", "2016-01-05 09:00:00", "Prospect", "Qualification")]
SECOND = [_row(3, "s2", "2016-01-05 09:00:00", "Prospect", "Qualification"),
          _row(4, "s2", "2016-01-20 09:00:00", "Qualified", "Short List", synced="2016-06-01 00:00:00"),
          _row(5, "s1", "2016-01-10 09:00:00", "Qualified", "Closed Lost", synced="2016-06-02 00:00:00")]


def test_dedup_stream_restarts_without_duplicates(spark, tmp_path):
    landing, out, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    _land(spark, landing, FIRST)
    streams.history_dedup_stream(spark, landing, out, ckpt)
    _land(spark, landing, SECOND)
    streams.history_dedup_stream(spark, landing, out, ckpt)          # restart from the checkpoint
    streams.history_dedup_stream(spark, landing, out, ckpt)          # nothing new: no change
    ids = sorted(r.history_id for r in spark.read.parquet(out).collect())
    assert ids == [1, 2, 3, 4, 5]


def test_monthly_counts_add_late_rows_to_their_month(spark, tmp_path):
    landing, out, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    _land(spark, landing, FIRST)
    streams.monthly_stage_counts_stream(spark, landing, out, ckpt)
    _land(spark, landing, SECOND)
    streams.monthly_stage_counts_stream(spark, landing, out, ckpt)
    got = {(r.year, r.month, r.new_value): r["count"] for r in streams.read_latest_batch(spark, out).collect()}
    assert got == {(2016, 1, "Qualified"): 1, (2016, 2, "Buying Process id."): 1,
                   (2016, 1, "Qualification"): 1, (2016, 1, "Short List"): 1, (2016, 1, "Closed Lost"): 1}


def test_weekly_entries(spark, tmp_path):
    landing, out, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    _land(spark, landing, FIRST + SECOND)
    streams.weekly_stage_entries_stream(spark, landing, out, ckpt)
    got = {(r.week_start, r.stage): r.entries for r in streams.read_latest_batch(spark, out).collect()}
    assert got[(dt.date(2016, 1, 4), "Qualified")] == 2      # s1 enters, s2's old spelling maps on
    assert got[(dt.date(2016, 2, 1), "Buying Process id.")] == 1


def test_latest_stage_ignores_older_late_rows(spark, tmp_path):
    landing, out, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    _land(spark, landing, FIRST)
    streams.deal_latest_stage_stream(spark, landing, out, ckpt)
    _land(spark, landing, SECOND)
    streams.deal_latest_stage_stream(spark, landing, out, ckpt)
    got = {r.opportunity_id: (r.stage, r.history_id) for r in streams.read_deal_latest_stage(spark, out).collect()}
    assert got == {"s1": ("Buying Process id.", 2), "s2": ("Short List", 4)}
    compacted = streams.compact_deal_latest_stage(spark, out, str(tmp_path / "latest"))
    assert {r.opportunity_id: (r.stage, r.history_id) for r in compacted.collect()} == got


def test_report_stream_equals_batch_report(spark, tmp_path):
    from builders import EDGE_HISTORY
    from funnelspark.plans.conversion import conversion_report
    folder = write_tables(spark, str(tmp_path / "tables"), EDGE_HISTORY)
    history = spark.read.parquet(f"{folder}/stage_history.parquet")
    landing, out, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    as_of = dt.date(2016, 9, 1)
    cut = F.lit(dt.datetime(2016, 3, 1))
    history.filter(F.col("synced_ts") < cut).write.parquet(landing)
    streams.conversion_report_stream(spark, landing, folder, out, ckpt, as_of, as_of)
    history.filter(F.col("synced_ts") >= cut).write.mode("append").parquet(landing)
    history.filter(F.col("synced_ts") < cut).write.mode("append").parquet(landing)     # re-synced copies
    streams.conversion_report_stream(spark, landing, folder, out, ckpt, as_of, as_of)
    got = sorted(map(tuple, streams.read_latest_batch(spark, out).collect()))
    assert got == sorted(map(tuple, conversion_report(spark, folder, as_of, as_of).collect()))


def test_report_stream_counts_a_deal_whose_conversion_arrives_first(spark, tmp_path, capsys):
    # made-up deals: one leaves its stage after the cohort ended, and the edit that entered it comes later
    late = [("e1", "2016-07-01 09:00:00", "StageName", "Qualified", "Short List"),
            ("e1", "2016-02-01 09:00:00", "StageName", "Prospect", "Qualified"),
            ("e2", "2016-02-02 09:00:00", "StageName", "Prospect", "Qualified")]
    folder = write_tables(spark, str(tmp_path / "tables"), late)
    history = spark.read.parquet(f"{folder}/stage_history.parquet")
    landing, out, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    as_of, found = dt.date(2016, 9, 1), []
    for edit in (1, 2, 3, 2):
        history.filter(F.col("history_id") == edit).write.mode("append").parquet(landing)
        query = streams.conversion_report_stream(spark, landing, folder, out, ckpt, as_of, as_of)
        row = streams.read_latest_batch(spark, out).filter("FromStage = 'Qualified'").first()
        found.append((row.Numerator, row.Denominator))
    assert found == [(0, 0), (1, 1), (1, 2), (1, 2)]
    query.explain()
    plan = capsys.readouterr().out
    assert "StateStore" in plan or "Dedup" in plan, plan
    assert "Pandas" not in plan          # a Python call for each deal and stage takes most of the time on a long log
