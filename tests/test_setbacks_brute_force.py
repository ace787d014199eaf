"""Setbacks and fiscal totals against a plain-pandas computation.

The export's edit times have minute resolution, so one deal can have several
stage rows in the same minute; the days since the previous row go to the one that
leaves the earliest funnel stage, then to the first in order of its values.
"""

import os

import pandas as pd
import pyarrow.parquet as pq
import pytest

from funnelspark.funnel import DEFAULT_FUNNEL
from funnelspark.plans import report_route

STAGE_FIELDS = {"StageName", "created", "Created by lead convert", "opportunityCreatedFromLead"}
ALIASES = {"Qualification": "Qualified", "Prospecting": "Prospect"}


def _stage_rows(data_dir: str) -> pd.DataFrame:
    rep = pq.read_table(os.path.join(data_dir, "history_report.parquet")).to_pandas()
    t1 = pd.to_datetime(rep["edit_date"], format="%m/%d/%Y %I:%M %p", errors="coerce")
    t2 = pd.to_datetime(rep["edit_date"], format="%Y-%m-%d %H:%M:%S", errors="coerce")
    rep["edit_ts"] = t1.fillna(t2)
    rep = rep[rep["opportunity_id"].notna() & rep["edit_ts"].notna()].copy()
    users = pq.read_table(os.path.join(data_dir, "sales_users.parquet")).to_pandas()
    sdr = set(users.loc[users["role"] == "SDR", "name"])
    hit = rep["old_value"].isin(sdr) | rep["new_value"].isin(sdr)
    rep.loc[hit, "old_value"] = None
    for c in ("old_value", "new_value"):
        rep[c] = rep[c].fillna("Created").map(lambda v: ALIASES.get(v, v))
    rep = rep[rep["field_event"].isin(STAGE_FIELDS)].copy()
    ranks = {stage: i for i, stage in enumerate(DEFAULT_FUNNEL.stages)}
    rep["rank"] = rep["old_value"].map(ranks).fillna(99)
    rep = rep.sort_values(["opportunity_id", "edit_ts", "rank", "old_value", "new_value"])
    rep["edit_date"] = rep["edit_ts"].dt.normalize()
    prev = rep.groupby("opportunity_id")["edit_date"].shift()
    rep["days"] = (rep["edit_date"] - prev).dt.days.fillna(0).astype("int64")
    shifted = rep["edit_date"] + pd.DateOffset(months=3)
    rep["fy"] = shifted.dt.year
    rep["fq"] = shifted.dt.year.astype(str) + "Q" + shifted.dt.quarter.astype(str)
    return rep[rep["fy"].isin([2014, 2015, 2016])]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data_dir(data_root, request):
    return os.path.join(data_root, request.param)


def test_fiscal_totals_match_pandas(spark, data_dir):
    rows = _stage_rows(data_dir)
    expect = {(k[0], k[1]): (int(v["days"].count()), int(v["days"].sum()))
              for k, v in rows.groupby(["fq", "old_value"])}
    got = {(r.period, r.old_value): (r["count"], r.days)
           for r in report_route.fiscal_stage_totals(spark, data_dir).collect()}
    assert got == expect


def test_setback_report_matches_pandas(spark, data_dir):
    rows = _stage_rows(data_dir)
    setback = rows[rows["new_value"].isin(["Closed Lost", "Closed Deferred"])
                   | ((rows["old_value"] == "Buying Process id.") & (rows["new_value"] == "Qualified"))]
    expect = {}
    for grain, col in (("year", "fy"), ("quarter", "fq")):
        for k, v in setback.groupby([col, "old_value", "new_value"]):
            expect[(grain, str(k[0]), k[1], k[2])] = (len(v), int(v["days"].sum()))
    got = {(r.grain, r.period, r.old_value, r.new_value): (r["count"], r.days)
           for r in report_route.setback_report(spark, data_dir).collect()}
    assert got == expect


def test_shares_of_a_grain_sum_to_all(spark, data_dir):
    found = report_route.setback_share(spark, data_dir).toPandas().groupby("grain")[["share_pct", "days_share_pct"]].sum()
    assert ((found - 100).abs() < 1e-6).all().all()


def test_row_order_of_the_export_does_not_matter(spark, data_root, tmp_path):
    source = os.path.join(data_root, "sf0.01")
    for name in ("history_report", "sales_users"):
        table = pq.read_table(os.path.join(source, f"{name}.parquet"))
        os.makedirs(tmp_path / f"{name}.parquet")
        pq.write_table(table.take(list(range(len(table)))[::-1]), tmp_path / f"{name}.parquet" / "part.parquet")
    given, turned = (sorted(map(tuple, report_route.fiscal_stage_totals(spark, folder).collect()))
                     for folder in (source, str(tmp_path)))
    assert given == turned
