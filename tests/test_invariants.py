"""Invariants between jobs, tolerances of the approximate jobs and a held-out model check."""

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from funnelspark.operators.chain import solve_chain
from funnelspark.plans import conversion, deals, propensity, quality, report_route
from support import duck


@pytest.fixture(scope="module")
def sf01(data_root):
    return os.path.join(data_root, "sf0.01")


def test_quarters_roll_up_to_years(spark, sf01):
    rows = report_route.setback_report(spark, sf01).collect()
    years = {(r.period, r.old_value, r.new_value): (r["count"], r.days) for r in rows if r.grain == "year"}
    sums = {}
    for r in rows:
        if r.grain == "quarter":
            key = (r.period[:4], r.old_value, r.new_value)
            c, d = sums.get(key, (0, 0))
            sums[key] = (c + r["count"], d + r.days)
    assert sums == years


def test_fiscal_totals_and_non_null_counts_agree(spark, sf01):
    totals = {(r.period, r.old_value): (r["count"], r.days)
              for r in report_route.fiscal_stage_totals(spark, sf01).collect()}
    counts = {(r.period, r.old_value): r.rows for r in report_route.fiscal_non_null_counts(spark, sf01).collect()}
    assert {k: v[0] for k, v in totals.items()} == counts
    assert all(v[1] == 0 for k, v in totals.items() if k[1] == "Created")


def test_setback_shares_sum_to_100(spark, sf01):
    rows = report_route.setback_share(spark, sf01).collect()
    for grain in ("year", "quarter"):
        assert math.isclose(sum(r.share_pct for r in rows if r.grain == grain), 100.0)
        assert math.isclose(sum(r.days_share_pct for r in rows if r.grain == grain), 100.0)


def test_splits_sum_to_the_report(spark, sf01):
    report = {r.FromStage: (r.Numerator, r.Denominator) for r in conversion.conversion_report(spark, sf01).collect()}
    for job in (conversion.conversion_by_owner, conversion.conversion_by_country,
                conversion.partner_conversion_split):
        sums = job(spark, sf01).groupBy("stage").agg(F.sum("Numerator"), F.sum("Denominator")).collect()
        assert {r[0]: (r[1], r[2]) for r in sums} == report


def test_new_business_rows_of_the_type_split_equal_the_report(spark, sf01):
    report = {r.FromStage: (r.Numerator, r.Denominator) for r in conversion.conversion_report(spark, sf01).collect()}
    split = conversion.conversion_by_deal_type(spark, sf01).filter(F.col("type") == "New Business").collect()
    assert {r.stage: (r.Numerator, r.Denominator) for r in split} == report


def test_won_counts_bounded(spark, sf01):
    report = {r.FromStage: r.Numerator for r in conversion.conversion_report(spark, sf01).collect()}
    direct = {r.FromStage: r for r in conversion.closed_won_rate(spark, sf01).collect()}
    eventual = {r.FromStage: r for r in conversion.closed_won_rate_eventual(spark, sf01).collect()}
    for s in report:
        assert direct[s].Numerator <= report[s]
        assert direct[s].Numerator <= eventual[s].Numerator <= eventual[s].Denominator
    assert direct["PO In Progress"].Numerator == report["PO In Progress"]


def test_approximate_backfill_within_tolerance(spark, sf01):
    approx = conversion.approx_weekly_cohort_sizes(spark, sf01)
    exact = conversion.conversion_backfill_weekly(spark, sf01)
    rows = approx.join(exact, ["ToDate", "FromStage"]).collect()
    assert len(rows) == 318
    for r in rows:
        for a, e in ((r.approx_numerator, r.Numerator), (r.approx_denominator, r.Denominator)):
            assert abs(a - e) <= (2 if e < 40 else 0.05 * e)


def test_monthly_active_deals_within_tolerance(spark, sf01):
    approx = {(r.year, r.month): r for r in quality.monthly_active_deals_approx(spark, sf01).collect()}
    exact = duck(sf01).sql("SELECT year(edit_ts), month(edit_ts), COUNT(DISTINCT opportunity_id), "
                           "COUNT(DISTINCT history_id) FROM stage_history GROUP BY ALL").fetchall()
    assert len(exact) == len(approx)
    for y, m, deals_n, rows_n in exact:
        a = approx[(y, m)]
        assert a.rows == rows_n
        assert abs(a.approx_deals - deals_n) <= (2 if deals_n < 60 else 0.03 * deals_n)


def test_quantiles_within_rank_error(spark, sf01):
    days = deals.days_in_stage(spark, sf01).select("old_value", "days_in_stage").toPandas()
    for r in deals.stage_duration_quantiles(spark, sf01).collect():
        values = np.sort(days.loc[days.old_value == r.stage, "days_in_stage"].to_numpy())
        assert r.rows == len(values)
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            assert np.mean(values <= v) >= q - 0.01 and np.mean(values < v) <= q + 0.01


def test_velocity_by_quarter_within_rank_error(spark, sf01):
    from funnelspark.functions.dates import fiscal_quarter_label
    days = (deals.days_in_stage(spark, sf01)
            .withColumn("fq", fiscal_quarter_label(F.to_date("edit_ts")))
            .select("fq", "old_value", "days_in_stage").toPandas())
    rows = deals.stage_velocity_by_quarter(spark, sf01).collect()
    assert rows
    for r in rows:
        values = np.sort(days.loc[(days.fq == r.fiscal_quarter) & (days.old_value == r.stage),
                                  "days_in_stage"].to_numpy())
        assert r.rows == len(values)
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            assert np.mean(values <= v) >= q - 0.01 and np.mean(values < v) <= q + 0.01


def test_owner_backfill_sums_to_backfill(spark, sf01):
    weekly = {(r.ToDate, r.FromStage): (r.Numerator, r.Denominator)
              for r in conversion.conversion_backfill_weekly(spark, sf01).collect()}
    sums = (conversion.conversion_backfill_by_owner(spark, sf01).groupBy("ToDate", "FromStage")
            .agg(F.sum("Numerator"), F.sum("Denominator")).collect())
    assert {(r[0], r[1]): (r[2], r[3]) for r in sums} == weekly


def _value_iteration(moves, won, lost, rounds=20000):
    states = sorted(set(moves.old_value) | set(moves.new_value) | {won, *lost})
    out = {s: sum(n for o, _, n in moves.itertuples(index=False) if o == s) for s in states}
    p = {s: 1.0 if s == won else 0.0 for s in states}
    for _ in range(rounds):
        nxt = dict(p)
        for s in states:
            if s in (won, *lost) or out[s] == 0:
                continue
            nxt[s] = sum(n / out[s] * p[b] for o, b, n in moves.itertuples(index=False) if o == s)
        p = nxt
    return p


def test_absorbing_chain_against_value_iteration(spark, sf01):
    from funnelspark.operators.chain import move_counts
    moves = move_counts(deals.stage_changes(spark, sf01).select("old_value", "new_value")).toPandas()
    solved = solve_chain(moves, "Closed Won", ("Closed Lost", "Closed Deferred"))
    iterated = _value_iteration(moves, "Closed Won", ("Closed Lost", "Closed Deferred"), rounds=3000)
    for r in solved.itertuples():
        assert abs(r.win_probability - iterated[r.state]) < 1e-6
    job = {r.state: r.win_probability for r in deals.stage_absorption_probabilities(spark, sf01).collect()}
    assert set(job) == set(solved.state)


def test_expected_steps_against_simulated_sums(spark, sf01):
    """Steps from repeated sums over the trimmed moves; a value that no move leaves ends a path."""
    rows = deals.logged_changes(spark, sf01, dedup=True, trim=True)
    rows = deals.of_known_deals(spark, sf01, rows).where("old_value != new_value").toPandas()
    share = rows.groupby("old_value").new_value.value_counts(normalize=True)
    states = [s for s in share.index.levels[0] if not s.startswith("Closed ") or s == "Closed Duplicate"]
    steps = dict.fromkeys(states, 0.0)
    for _ in range(3000):
        steps = {a: 1 + sum(p * steps.get(b, 0.0) for b, p in share[a].items()) for a in states}
    found = {r.state: r.steps for r in deals.expected_steps_to_close(spark, sf01).collect()}
    assert set(found) == set(states)
    assert all(math.isclose(found[s], steps[s], rel_tol=1e-6) for s in states)


def test_expected_steps_on_a_closed_chain():
    import pandas as pd
    # a made-up chain in which every state reaches an absorbing one
    moves = pd.DataFrame({"old_value": ["A", "A", "B", "B"], "new_value": ["B", "Closed Lost", "A", "Closed Won"],
                          "n": [1, 1, 1, 3]})
    out = solve_chain(moves, "Closed Won", ("Closed Lost",)).set_index("state")
    # e(A) = 1 + e(B)/2, e(B) = 1 + e(A)/4  ->  e(A) = 12/7, e(B) = 10/7
    assert math.isclose(out.loc["A", "steps"], 12 / 7) and math.isclose(out.loc["B", "steps"], 10 / 7)
    # p(A) = p(B)/2, p(B) = 3/4 + p(A)/4  ->  p(B) = 6/7, p(A) = 3/7
    assert math.isclose(out.loc["B", "win_probability"], 6 / 7)


def test_propensity_beats_chance_on_held_out_deals(spark, sf01):
    assert propensity.held_out_auc(spark, sf01) > 0.7
    _, feats = propensity.train_propensity(spark, sf01)
    scores = propensity.win_propensity_model(spark, sf01)
    deals = spark.read.parquet(f"{sf01}/opportunities.parquet")
    still_open = deals.filter(~F.col("stage_name").isin("Closed Won", "Closed Lost", "Closed Deferred"))
    assert scores.count() == still_open.count() == feats.filter(~F.col("closed")).count()
    assert scores.join(still_open, "opportunity_id", "left_anti").count() == 0
    assert scores.filter((F.col("win_probability") < 0) | (F.col("win_probability") > 1)).count() == 0
