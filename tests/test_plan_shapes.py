"""The physical plans keep the properties the jobs rely on at scale."""

import contextlib
import io
import os
import re

import pytest
from pyspark.sql import functions as F

from funnelspark.plans import conversion, deals

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def operators_above(df, table: str) -> list[str]:
    """Lines of the plan from the scan of ``table`` up to the result."""
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("simple")
    lines = buf.getvalue().splitlines()
    at = next(i for i, line in enumerate(lines) if "FileScan" in line and table in line)
    depth, found = re.search("[A-Za-z]", lines[at]).start(), []
    for line in reversed(lines[:at]):
        start = re.search("[A-Za-z]|$", line).start()
        if start < depth:
            found.append(line)
            depth = start
    return found


@pytest.fixture(scope="module")
def data_dir(data_root):
    return os.path.join(data_root, "sf0.001")


def _history_scans(text: str) -> list[str]:
    blocks = re.split(r"\n\(\d+\) ", text)
    return [b for b in blocks if b.startswith("Scan parquet") and "stage_history.parquet" in b]


def test_backfill_scans_history_once_with_pushed_filters(spark, data_dir):
    text = plan_text(conversion.conversion_backfill_weekly(spark, data_dir))
    scans = _history_scans(text)
    assert len(scans) == 1
    pushed = re.search(r"PushedFilters: \[(.*)\]", scans[0]).group(1)
    assert "GreaterThanOrEqual(edit_ts" in pushed and "LessThanOrEqual(edit_ts" in pushed
    assert "In(field" in pushed
    schema = re.search(r"ReadSchema: (.*)", scans[0]).group(1)
    assert "synced_ts" not in schema and "history_id" not in schema


@pytest.mark.parametrize("job", [conversion.conversion_report, conversion.conversion_backfill_monthly,
                                 conversion.conversion_by_owner, deals.days_in_stage,
                                 deals.weekly_stage_inventory, deals.deal_stage_paths])
def test_hot_paths_stay_in_the_jvm(spark, data_dir, job):
    text = plan_text(job(spark, data_dir))
    assert not any(node in text for node in PYTHON_NODES)


@pytest.fixture(scope="module")
def busy_log(spark, tmp_path_factory):
    """A made-up log in which one deal has nine tenths of all edits, most of them on one day."""
    from builders import OWNER, ts

    from funnelspark.sources.tables import OPPORTUNITIES, SALES_USERS

    folder = str(tmp_path_factory.mktemp("busy"))
    busy = F.col("id") % 10 > 0
    when = F.when(busy & (F.col("id") % 3 > 0), F.lit(0)).otherwise(F.col("id") % 700)
    (spark.range(0, 40_000, numPartitions=6).select(
        F.col("id").alias("history_id"), F.when(busy, "busy").otherwise(F.concat(F.lit("d"), F.col("id") % 97)).alias("opportunity_id"),
        (F.lit(ts("2014-08-01 09:00")) + F.make_dt_interval(when.cast("int"), secs=F.col("id") % 3000)).cast("timestamp_ntz").alias("edit_ts"),
        F.lit("StageName").alias("field"), F.lit("Qualified").alias("old_value"), F.lit("Short List").alias("new_value"),
        F.lit(ts("2017-01-01 00:00")).cast("timestamp_ntz").alias("synced_ts")).write.parquet(f"{folder}/stage_history.parquet"))
    deals = [(d, OWNER, "New Business", d, "Qualified", ts("2014-01-01 00:00"), ts("2016-12-31 00:00"), "USA")
             for d in ("busy", *(f"d{i}" for i in range(97)))]
    spark.createDataFrame(deals, OPPORTUNITIES).write.parquet(f"{folder}/opportunities.parquet")
    spark.createDataFrame([(OWNER, "Owner One", "AE", True)], SALES_USERS).write.parquet(f"{folder}/sales_users.parquet")
    return folder


@pytest.fixture
def no_broadcasts(spark):
    """Joins as with tables too large to broadcast, and partitions left as they are shuffled."""
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.set(name, value) if value is not None else spark.conf.unset(name)


@pytest.mark.parametrize("job", [deals.days_in_stage, deals.transition_kinds, deals.clean_history_job,
                                 deals.stage_skip_expansion])
def test_edits_of_a_busy_deal_are_joined_in_many_tasks(spark, busy_log, no_broadcasts, job):
    rows = job(spark, busy_log)
    here = [r["count"] for r in rows.where("opportunity_id = 'busy'").groupBy(F.spark_partition_id()).count().collect()]
    assert len(here) >= 8 and max(here) < sum(here) / 3


@pytest.mark.parametrize("job", [deals.stage_duration_stats, deals.stage_duration_quantiles, deals.deal_stage_paths,
                                 deals.first_funnel_entry, deals.stage_as_of_snapshot, deals.weekly_stage_inventory,
                                 deals.time_to_close, deals.win_loss_by_fiscal_quarter, deals.regressed_deals,
                                 deals.reopened_deals, deals.probability_calibration, deals.stage_transition_matrix,
                                 deals.deal_stage_path_chunks, deals.stage_absorption_probabilities])
def test_deals_are_joined_to_a_reduced_log(spark, busy_log, no_broadcasts, job):
    """In every plan an aggregation lies between the log and the join with the deals."""
    path = operators_above(job(spark, busy_log), "stage_history.parquet")
    joins = [i for i, line in enumerate(path) if "SortMergeJoin [opportunity_id" in line]
    assert joins and any("Aggregate" in line for line in path[:joins[0]])


def test_frequent_keys_are_all_found(spark, busy_log):
    from funnelspark.operators.joins import frequent_keys

    log = spark.read.parquet(f"{busy_log}/stage_history.parquet")
    assert {r[0] for r in frequent_keys(log, "opportunity_id", 0.1).collect()} == {"busy"}
    assert frequent_keys(log, "opportunity_id", 0.001).count() == 98
    assert frequent_keys(log.where("false"), "opportunity_id").count() == 0
