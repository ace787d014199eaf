"""Stored and restated rates hold what they promise beyond single rows."""

import os

import pytest
from pyspark.sql import functions as F

from funnelspark.plans import conversion, deals, revisions
from support import rows_of


@pytest.fixture(scope="module")
def data_dir(data_root):
    return os.path.join(data_root, "sf0.01")


def test_resync_of_its_own_output_changes_nothing(spark, data_root, tmp_path):
    data_dir = os.path.join(data_root, "sf0.1")       # smaller folders hold no reruns
    first = revisions.stored_rates_resync(spark, data_dir, path=str(tmp_path / "one"))
    before = spark.read.parquet(f"{data_dir}/rate_records.parquet").count()
    reruns = spark.read.parquet(str(tmp_path / "one" / "reruns")).count()
    assert reruns > 0 and first.count() == before - reruns
    assert first.where("status = 'corrected'").count() > 0
    stored_now = spark.read.parquet(str(tmp_path / "one" / "records"))
    again = revisions.stored_rates_resync(spark, data_dir, records=stored_now, path=str(tmp_path / "two"))
    assert again.where("status != 'unchanged'").count() == 0
    assert spark.read.parquet(str(tmp_path / "two" / "reruns")).count() == 0
    assert rows_of(map(tuple, again.drop("status").collect())) == rows_of(map(tuple, stored_now.collect()))


def test_resync_keeps_records_of_other_stages_and_without_dates(spark, data_dir, tmp_path):
    known = spark.read.parquet(f"{data_dir}/rate_records.parquet").limit(1)
    odd = known.withColumns({"id": F.lit("a"), "from_stage": F.lit("Prospect"), "conversion_rate": F.lit(None).cast("double")})
    odd = odd.unionAll(known.withColumns({"id": F.lit("b"), "to_date": F.lit(None).cast("date")}))
    found = revisions.stored_rates_resync(spark, data_dir, records=odd, path=str(tmp_path / "odd"))
    assert rows_of(map(tuple, found.drop("status").collect())) == rows_of(map(tuple, odd.collect()))
    none = revisions.stored_rates_resync(spark, data_dir, records=odd.where("false"), path=str(tmp_path / "none"))
    assert none.count() == 0


def test_restated_reports_equal_the_backfill_and_only_grow(spark, data_dir):
    rows = revisions.late_row_restatement(spark, data_dir).collect()
    backfill = {(r.ToDate, r.FromStage): (r.Numerator, r.Denominator)
                for r in conversion.conversion_backfill_weekly(spark, data_dir).collect()}
    assert {(r.ToDate, r.FromStage): (r.numerator, r.denominator) for r in rows} == backfill
    assert all(r.first_numerator <= r.numerator and r.first_denominator <= r.denominator for r in rows)
    assert any(r.restated for r in rows)


def test_migration_continues_from_quarter_to_quarter(spark, data_dir):
    found = deals.quarterly_stage_migration(spark, data_dir).toPandas()
    periods = sorted(found.period.unique())
    assert len(periods) == 12
    for before, after in zip(periods, periods[1:]):
        ended = found[found.period == before].groupby("to_stage").deals.sum()
        started = found[(found.period == after) & found.from_stage.notna()].groupby("from_stage").deals.sum()
        assert ended.to_dict() == started.to_dict()


def test_maturity_needs_the_whole_horizon(spark, data_dir):
    rows = sorted(conversion.conversion_maturity_curve(spark, data_dir).collect(), key=lambda r: (r.stage, r.horizon))
    assert len(rows) == 72
    for one, two in zip(rows, rows[1:]):
        assert one.stage != two.stage or one.entered >= two.entered
        assert one.converted <= one.entered


def noting_transport(folder):
    """Refuses ids ending in X always and those ending in a digit the first time; notes what it got."""
    import json
    import uuid

    def send(records):
        with open(os.path.join(folder, uuid.uuid4().hex), "w") as out:
            json.dump(records, out)
        return [("ENTITY_IS_LOCKED", None) if r["id"][-1] == "X" else
                ("UNABLE_TO_LOCK_ROW", None) if r["id"][-1].isdigit() and r["attempt"] == 1 else ("success", None)
                for r in records]
    return send


def received(folder):
    import json

    return [r for name in os.listdir(folder) for r in json.load(open(os.path.join(folder, name)))]


def test_service_gets_only_what_differs_and_refused_records_again(spark, data_root, tmp_path):
    data_dir, inbox = os.path.join(data_root, "sf0.001"), tmp_path / "inbox"
    inbox.mkdir()
    transport = noting_transport(str(inbox))
    rows = revisions.service_rates_sync(spark, data_dir, transport, path=str(tmp_path / "one")).collect()
    assert rows
    for row in rows:
        expected = (3, "ENTITY_IS_LOCKED") if row.id[-1] == "X" else (2 if row.id[-1].isdigit() else 1, "success")
        assert (row.attempts, row.status) == expected
    assert len(received(inbox)) == sum(r.attempts for r in rows)
    now = spark.read.parquet(str(tmp_path / "one" / "service"))
    again = revisions.service_rates_sync(spark, data_dir, transport, service=now, path=str(tmp_path / "two")).collect()
    assert {r.id for r in again} == {r.id for r in rows if r.status != "success"}


def test_changes_between_a_target_and_a_service(spark):
    target = spark.createDataFrame([("new", 0.1), ("same", 0.2), ("old", 0.3), ("none", None), ("was", None), ("two", 0.5)],
                                   "id string, rate double")
    service = spark.createDataFrame([("same", 0.2), ("old", 0.4), ("none", None), ("was", 0.1), ("two", 0.5), ("two", 0.6),
                                     ("gone", 0.7), (None, 0.8)], "id string, rate double")
    found = {r.id: (r.action, r.rate) for r in revisions.rate_changes(target, service).collect()}
    assert found == {"new": ("create", 0.1), "old": ("update", 0.3), "was": ("update", None), "two": ("update", 0.5),
                     "gone": ("delete", None)}


def test_a_restarted_delivery_sends_no_batch_twice(spark, tmp_path):
    from funnelspark.sources.delivery import deliver

    inbox, journal = tmp_path / "inbox", tmp_path / "journal"
    inbox.mkdir()
    note, stop = noting_transport(str(inbox)), tmp_path / "stop"
    changes = spark.range(1000).selectExpr("concat('r', id, 'a') as id", "cast(null as double) as rate")

    def breaks_off(records):
        if stop.exists() and "r7a" in {r["id"] for r in records}:
            raise ConnectionError("made up for the test")
        return note(records)

    stop.touch()
    with pytest.raises(Exception, match="made up for the test"):
        deliver(changes, breaks_off, str(journal), batch_size=50).collect()
    stop.unlink()
    statuses = deliver(changes, breaks_off, f"file:{journal}", batch_size=50).collect()
    assert len(statuses) == 1000 and {s.status for s in statuses} == {"success"}
    ids = [r["id"] for r in received(inbox)]
    assert len(ids) == len(set(ids)) == 1000
