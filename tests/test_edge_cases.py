"""Hand-made deals with known answers for the rate kernel and its helpers."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from builders import EDGE_HISTORY, write_tables
from funnelspark.funnel import DEFAULT_FUNNEL
from funnelspark.functions.dates import fiscal_quarter_label
from funnelspark.functions.numeric import truncate_rate
from funnelspark.operators.clean import (canonicalize_stages, fill_missing_stage, normalize_columns,
                                         scrub_values)
from funnelspark.plans import conversion
from funnelspark.plans.deals import stage_skip_expansion
from funnelspark.plans.report_route import filter_setbacks

AS_OF = dt.date(2016, 9, 1)

EXPECTED = {  # stage: (numerator, denominator, direct wins)
    "Qualified": (3, 4, 1),
    "Buying Process id.": (0, 1, 0),
    "Short List": (0, 2, 0),
    "Chosen Vendor": (0, 0, 0),
    "Negotiation/Review": (1, 1, 0),
    "PO In Progress": (0, 1, 0),
}


@pytest.fixture(scope="module")
def edge_dir(spark, tmp_path_factory):
    return write_tables(spark, str(tmp_path_factory.mktemp("edge")), EDGE_HISTORY)


def test_report_counts(spark, edge_dir):
    rows = {r.FromStage: r for r in conversion.conversion_report(spark, edge_dir, AS_OF, AS_OF).collect()}
    assert set(rows) == set(EXPECTED)
    for stage, (num, den, _) in EXPECTED.items():
        assert (rows[stage].Numerator, rows[stage].Denominator) == (num, den), stage
        assert rows[stage].ConversionRate == (num / den if den else 0.0)
    assert rows["Qualified"].FromDate == dt.date(2015, 9, 1)


def test_direct_wins(spark, edge_dir):
    rows = {r.FromStage: r.Numerator for r in conversion.closed_won_rate(spark, edge_dir, AS_OF).collect()}
    assert rows == {s: v[2] for s, v in EXPECTED.items()}


def test_end_of_day_counts_the_as_of_day(spark, edge_dir):
    rows = {r.FromStage: (r.Numerator, r.Denominator)
            for r in conversion.conversion_report_end_of_day(spark, edge_dir, AS_OF, AS_OF).collect()}
    assert rows["PO In Progress"] == (1, 1)
    assert rows["Qualified"] == (3, 4)


def test_week_of_backfill_equals_single_report(spark, edge_dir):
    weekly = conversion.conversion_backfill_weekly(spark, edge_dir, AS_OF, AS_OF, weeks=3)
    assert weekly.count() == 18
    for as_of in conversion.weekly_as_of_dates(AS_OF, 3):
        single = conversion.conversion_report(spark, edge_dir, as_of, AS_OF)
        week = weekly.filter(F.col("ToDate") == F.lit(as_of))
        assert sorted(map(tuple, single.collect())) == sorted(map(tuple, week.collect()))


def test_empty_window_reports_zero_of_zero(spark, edge_dir):
    rows = conversion.conversion_report(spark, edge_dir, dt.date(2010, 1, 1), AS_OF).collect()
    assert len(rows) == 6
    assert all((r.Numerator, r.Denominator, r.ConversionRate) == (0, 0, 0.0) for r in rows)


def test_duplicated_rows_change_nothing(spark, edge_dir, tmp_path):
    doubled = write_tables(spark, str(tmp_path), EDGE_HISTORY + EDGE_HISTORY[::-1])
    a = conversion.conversion_report(spark, edge_dir, AS_OF, AS_OF).collect()
    b = conversion.conversion_report(spark, doubled, AS_OF, AS_OF).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))


def test_skip_expansion_adds_one_row_per_step(spark, edge_dir):
    rows = stage_skip_expansion(spark, edge_dir, dt.date(2016, 12, 31))
    added = rows.filter("added")
    # in the window: d03 (Qualified -> Short List) adds 2, d05 (Qualified -> Closed Won) adds 6
    assert added.count() == 8
    assert added.filter(F.col("opportunity_id") == "d05").count() == 6
    steps = {(r.old_value, r.new_value) for r in added.filter(F.col("opportunity_id") == "d05").collect()}
    assert ("PO In Progress", "Closed Won") in steps and ("Qualified", "Buying Process id.") in steps
    # d04 and d01's first row lie before the window [2015-12-31, 2016-12-31]
    assert rows.filter(~F.col("added")).count() == len(EDGE_HISTORY) - 2


def test_setback_filter(spark):
    df = spark.createDataFrame([(o, n) for _, _, _, o, n in EDGE_HISTORY], "old_value string, new_value string")
    kept = {(r.old_value, r.new_value) for r in filter_setbacks(df).collect()}
    assert kept == {("Buying Process id.", "Qualified"), ("Short List", "Closed Lost")}


def test_month_arithmetic_clamps(spark):
    row = spark.range(1).select(F.add_months(F.lit(dt.date(2016, 2, 29)), -12).alias("a"),
                                F.add_months(F.lit(dt.date(2016, 5, 31)), -3).alias("b")).first()
    assert (row.a, row.b) == (dt.date(2015, 2, 28), dt.date(2016, 2, 29))


def test_fiscal_quarter_labels(spark):
    df = spark.createDataFrame([(dt.date(2015, 9, 30),), (dt.date(2015, 10, 1),)], "d date")
    assert [r[0] for r in df.select(fiscal_quarter_label(F.col("d"))).collect()] == ["2015Q4", "2016Q1"]


def test_truncation_in_decimal(spark):
    df = spark.createDataFrame([(2 / 3,), (0.57,), (1.0,), (3e-06,), (None,)], "r double")
    assert [r[0] for r in df.select(truncate_rate(F.col("r"))).collect()] == [0.6666, 0.57, 1.0, 0.0, None]


def test_normalize_columns(spark):
    df = spark.createDataFrame([(1, 2)], ["Field / Event", "Probability (%)"])
    assert normalize_columns(df).columns == ["FieldEvent", "Probability(%)"]
    with pytest.raises(ValueError):
        normalize_columns(spark.createDataFrame([(1, 2)], ["A B", "AB"]))


def test_scrub_then_fill(spark):
    df = spark.createDataFrame([("Qualified", "Rep A")], "old_value string, new_value string")
    names = spark.createDataFrame([("Rep A",)], "name string")
    out = fill_missing_stage(scrub_values(df, names)).first()
    assert (out.old_value, out.new_value) == ("Created", "Rep A")


def test_aliases_and_unknown_values(spark):
    df = spark.createDataFrame([("Qualification", "Prospecting"), ("Re-Qualify", "Short List ")],
                               "old_value string, new_value string")
    out = canonicalize_stages(df).collect()
    assert tuple(out[0]) == ("Qualified", "Prospect")
    assert tuple(out[1]) == ("Re-Qualify", "Short List ")
    ranks = df.select(DEFAULT_FUNNEL.rank(F.col("new_value"))).collect()
    assert ranks[1][0] is None


def test_results_do_not_depend_on_the_session_time_zone(spark, data_root):
    import os

    from funnelspark.plans import deals, report_route
    from support import assert_same, duck
    data_dir = os.path.join(data_root, "sf0.01")
    con = duck(data_dir)
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")   # has daylight-saving gaps
    try:
        for job, statement in [(conversion.conversion_report, conversion.CONVERSION_REPORT_SQL),
                               (deals.weekly_stage_inventory, deals.WEEKLY_STAGE_INVENTORY_SQL),
                               (report_route.report_export_clean, report_route.REPORT_EXPORT_CLEAN_SQL)]:
            assert_same(job(spark, data_dir), con, statement)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
