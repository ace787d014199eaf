"""Conversion-rate jobs: the six-stage report, backfills, splits and variants.

All of them run the kernel of :mod:`funnelspark.operators.rates` over one scan
of the history log. Windows are data (an array of ``(as_of, start,
cohort_end)`` structs), so a 53-week backfill costs about one report.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from funnelspark.funnel import DEFAULT_FUNNEL, Funnel
from funnelspark.functions.dates import as_date
from funnelspark.functions.numeric import safe_ratio
from funnelspark.operators.clean import apply_clean_rules, clean_edits, extract_bounds, filter_history
from funnelspark.operators.joins import owned_deals
from funnelspark.operators.rates import (by_deal, membership_counts, stage_grid, stage_touches,
                                         window_memberships, window_table)
from funnelspark.plans import clean_sql as sql
from funnelspark.plans import defaults
from funnelspark.sources.partner import partner_exclusion_ids
from funnelspark.sources.tables import Tables

REPORT_COLUMNS = ["FromDate", "ToDate", "ReportDate", "FromStage", "ToStage", "ConversionRate",
                  "Numerator", "Denominator"]

GROUPS = {
    None: (),
    "owner": ("owner_id", "owner_name"),
    "country": ("account_country",),
    "segment": ("segment",),
    "type": ("type",),
}


# ---- windows ------------------------------------------------------------------
def report_windows(as_of_dates, lookback_months: int = 12, grace_months: int = 3) -> Column:
    """Array of ``(as_of, start, cohort_end)`` structs for a list of as-of dates."""
    dates = F.array(*[F.lit(as_date(d)) for d in as_of_dates])
    return F.transform(dates, lambda d: F.struct(
        d.alias("as_of"), F.add_months(d, -lookback_months).alias("start"),
        F.add_months(d, -grace_months).alias("cohort_end")))


def weekly_as_of_dates(as_of, weeks: int) -> list[dt.date]:
    t = as_date(as_of)
    return [t - dt.timedelta(days=7 * i) for i in range(weeks)]


def month_end_as_of_dates(first_month, last_month) -> list[dt.date]:
    first, last = as_date(first_month).replace(day=1), as_date(last_month).replace(day=1)
    out = []
    y, m = first.year, first.month
    while (y, m) <= (last.year, last.month):
        ny, nm = (y + 1, 1) if m == 12 else (y, m + 1)
        out.append(dt.date(ny, nm, 1) - dt.timedelta(days=1))
        y, m = ny, nm
    return out


def scan_bounds(as_of_dates, lookback_months: int = 12, end_of_day: bool = False):
    """Smallest extract range covering every window, for the scan's pushed filter."""
    bounds = [extract_bounds(d, lookback_months, end_of_day) for d in as_of_dates]
    return min(b[0] for b in bounds), max(b[1] for b in bounds), bounds[0][2]


# ---- the counting core --------------------------------------------------------
def cleaned_stage_rows(tables: Tables, funnel: Funnel, start_ts, end_ts, end_exclusive,
                       carry: tuple[str, ...] = ()) -> DataFrame:
    """History rows of the extract with cleaned values; no deal join yet."""
    rows = filter_history(tables.stage_history, funnel.history_fields, start_ts, end_ts, end_exclusive)
    rows = rows.select("opportunity_id", "edit_ts", "field", "old_value", "new_value", *carry)
    return apply_clean_rules(rows, tables.sales_users, funnel)


def deal_groups(tables: Tables, group: str | None, deal_type: str | None = "New Business",
                partner_ids: DataFrame | None = None) -> DataFrame:
    """Deals of the extract (type and owner checked) with their group columns."""
    owned = owned_deals(tables.opportunities, tables.sales_users, deal_type,
                        extra=("account_country", "type"))
    if group == "segment":
        ids = partner_ids.select("opportunity_id").distinct().withColumn("segment", F.lit("partner"))
        owned = owned.join(ids, "opportunity_id", "left") \
                     .withColumn("segment", F.coalesce(F.col("segment"), F.lit("direct")))
    return owned.select("opportunity_id", *GROUPS[group])


def conversion_counts(touches: DataFrame, deals: DataFrame, windows: DataFrame,
                      group_cols: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Counts per ``(group, window, stage)``, the membership rows behind them and
    the distinct groups of the deals that have any row.

    ``touches`` come from :func:`stage_touches`; ``deals`` has the deal id and
    the group columns; ``windows`` is a window table. The groups come from the
    same joined touches as the counts, so both share one scan and one shuffle.
    """
    touched = by_deal(touches).join(deals, "opportunity_id", "inner")
    members = window_memberships(touched, windows, group_cols)
    groups = touched.select(*group_cols).distinct()
    return membership_counts(members, windows, group_cols), members, groups


def _null_safe_join(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    cond = None
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys],
                     *[c for c in right.columns if c not in keys])
    for k in keys:
        c = F.col(k).eqNullSafe(F.col(f"_r_{k}"))
        cond = c if cond is None else cond & c
    return left.join(r, cond, "left").drop(*[f"_r_{k}" for k in keys])


def filled_counts(grid: DataFrame, counts: DataFrame, keys: list[str]) -> DataFrame:
    """Counts on the full grid of (group, window, stage); empty cohorts are 0 of 0."""
    out = _null_safe_join(grid, counts, keys)
    return out.withColumns({c: F.coalesce(F.col(c), F.lit(0).cast("bigint"))
                            for c in ("denominator", "numerator", "won_direct", "won_reached")})


def _grid(spark: SparkSession, windows: Column, funnel: Funnel, groups: DataFrame | None = None,
          group_cols: tuple[str, ...] = ()) -> DataFrame:
    base = spark.range(1).select(F.explode(windows).alias("w")) if groups is None else \
        groups.select(*group_cols, F.explode(windows).alias("w"))
    return stage_grid(base, funnel)


def rate_table(spark: SparkSession, data_dir: str, as_of_dates, *, group: str | None = None,
               end_of_day: bool = False, lookback_months: int = 12, grace_months: int = 3,
               funnel: Funnel = DEFAULT_FUNNEL, partner_ids: DataFrame | None = None,
               with_members: bool = False):
    """Zero-filled counts for every (group, window, stage).

    Columns: group columns, ``w`` (as_of, start, cohort_end), ``rank``, ``stage``,
    ``label``, ``denominator``, ``numerator``, ``won_direct``, ``won_reached``.
    """
    tables = Tables(spark, data_dir)
    windows = report_windows(as_of_dates, lookback_months, grace_months)
    start_ts, end_ts, excl = scan_bounds(as_of_dates, lookback_months, end_of_day)
    rows = cleaned_stage_rows(tables, funnel, start_ts, end_ts, excl)
    group_cols = GROUPS[group]
    touches = stage_touches(rows, funnel, end_of_day=end_of_day, keep_markers=bool(group_cols))
    deals = deal_groups(tables, group, deal_type=None if group == "type" else "New Business",
                        partner_ids=partner_ids)
    counts, members, groups = conversion_counts(touches, deals, window_table(spark, windows), group_cols)
    if group_cols:
        if group == "segment":
            groups = spark.createDataFrame([("direct",), ("partner",)], "segment string")
        grid = _grid(spark, windows, funnel, groups, group_cols)
    else:
        grid = _grid(spark, windows, funnel)
    out = filled_counts(grid, counts, [*group_cols, "w", "rank"])
    return (out, members) if with_members else out


def report_rows(counts: DataFrame, report_date, groups=()) -> DataFrame:
    """Counts in the published report layout, with the columns that split it."""
    return counts.select(
        F.col("w.start").alias("FromDate"), F.col("w.as_of").alias("ToDate"),
        F.lit(as_date(report_date)).alias("ReportDate"), *groups, F.col("stage").alias("FromStage"),
        F.col("label").alias("ToStage"),
        safe_ratio(F.col("numerator"), F.col("denominator")).alias("ConversionRate"),
        F.col("numerator").alias("Numerator"), F.col("denominator").alias("Denominator"))


# ---- jobs -------------------------------------------------------------------------
def conversion_report(spark: SparkSession, data_dir: str, as_of=defaults.AS_OF,
                      report_date=defaults.REPORT_DATE, end_of_day: bool = False,
                      funnel: Funnel = DEFAULT_FUNNEL) -> DataFrame:
    """Six rows: the share of each reported stage's cohort that moved forward.

    The cohort of stage ``s`` is the New Business deals with an edit dated in
    ``[as_of - 12 months, as_of - 3 months]`` whose old or new value is ``s``;
    the numerator counts those with an edit up to ``as_of`` 00:00 from ``s`` to a
    later stage. ``end_of_day`` keeps the whole day ``as_of`` in the extract.
    """
    counts = rate_table(spark, data_dir, [as_of], end_of_day=end_of_day, funnel=funnel)
    return report_rows(counts, report_date)


def conversion_report_end_of_day(spark: SparkSession, data_dir: str, as_of=defaults.AS_OF,
                                 report_date=defaults.REPORT_DATE) -> DataFrame:
    """The report with edits made during the as-of day included."""
    return conversion_report(spark, data_dir, as_of, report_date, end_of_day=True)


def conversion_backfill(spark: SparkSession, data_dir: str, as_of_dates, report_date,
                        funnel: Funnel = DEFAULT_FUNNEL) -> DataFrame:
    """Six report rows for each as-of date, from one scan of the history."""
    return report_rows(rate_table(spark, data_dir, as_of_dates, funnel=funnel), report_date)


def conversion_backfill_weekly(spark: SparkSession, data_dir: str, as_of=defaults.AS_OF,
                               report_date=defaults.REPORT_DATE, weeks: int = defaults.WEEKS) -> DataFrame:
    """Reports for ``weeks`` weekly as-of dates going back from ``as_of``."""
    return conversion_backfill(spark, data_dir, weekly_as_of_dates(as_of, weeks), report_date)


def conversion_backfill_monthly(spark: SparkSession, data_dir: str, first_month=defaults.FIRST_MONTH,
                                last_month=defaults.LAST_MONTH,
                                report_date=defaults.REPORT_DATE) -> DataFrame:
    """Reports for the last day of every month from ``first_month`` to ``last_month``."""
    return conversion_backfill(spark, data_dir, month_end_as_of_dates(first_month, last_month),
                               report_date)


def _won_rows(counts: DataFrame, column: str) -> DataFrame:
    return counts.select(
        F.col("w.start").alias("FromDate"), F.col("w.as_of").alias("ToDate"),
        F.col("stage").alias("FromStage"),
        safe_ratio(F.col(column), F.col("denominator")).alias("ClosedWonRate"),
        F.col(column).alias("Numerator"), F.col("denominator").alias("Denominator"))


def closed_won_rate(spark: SparkSession, data_dir: str, as_of=defaults.AS_OF) -> DataFrame:
    """Share of each stage's cohort that moved from the stage straight to Closed Won."""
    return _won_rows(rate_table(spark, data_dir, [as_of]), "won_direct")


def closed_won_rate_eventual(spark: SparkSession, data_dir: str, as_of=defaults.AS_OF) -> DataFrame:
    """Share of each stage's cohort with any move into Closed Won inside the window."""
    return _won_rows(rate_table(spark, data_dir, [as_of]), "won_reached")


def conversion_members(spark: SparkSession, data_dir: str, as_of=defaults.AS_OF,
                       funnel: Funnel = DEFAULT_FUNNEL) -> DataFrame:
    """Every cohort member of each reported stage, flagged when it converted."""
    _, members = rate_table(spark, data_dir, [as_of], with_members=True, funnel=funnel)
    return members.select(funnel.stage_name_of_rank(F.col("rank")).alias("stage"),
                          "opportunity_id", "converted")


def _split_rows(counts: DataFrame, group_cols) -> DataFrame:
    return counts.select(*group_cols, "stage", F.col("numerator").alias("Numerator"),
                         F.col("denominator").alias("Denominator"),
                         safe_ratio(F.col("numerator"), F.col("denominator")).alias("ConversionRate"))


def conversion_by_owner(spark: SparkSession, data_dir: str, as_of=defaults.AS_OF) -> DataFrame:
    """The six-stage report per deal owner; per stage the owners sum to the report."""
    return _split_rows(rate_table(spark, data_dir, [as_of], group="owner"), GROUPS["owner"])


def conversion_by_country(spark: SparkSession, data_dir: str, as_of=defaults.AS_OF) -> DataFrame:
    """The six-stage report per account country, values exactly as stored (null is a group)."""
    return _split_rows(rate_table(spark, data_dir, [as_of], group="country"), GROUPS["country"])


def conversion_backfill_by_owner(spark: SparkSession, data_dir: str, as_of=defaults.AS_OF,
                                 weeks: int = defaults.WEEKS) -> DataFrame:
    """The weekly backfill split by deal owner, for per-rep trend dashboards.

    Every owner with a row in any week's extract gets all weeks and stages
    (0 of 0 where the owner's deals had no cohort); per week and stage the
    owners sum to the backfill. One scan and one kernel pass for all weeks
    and owners.
    """
    counts = rate_table(spark, data_dir, weekly_as_of_dates(as_of, weeks), group="owner")
    return counts.select(
        "owner_id", "owner_name", F.col("w.start").alias("FromDate"), F.col("w.as_of").alias("ToDate"),
        F.col("stage").alias("FromStage"), F.col("numerator").alias("Numerator"),
        F.col("denominator").alias("Denominator"),
        safe_ratio(F.col("numerator"), F.col("denominator")).alias("ConversionRate"))


def conversion_backfill_by_country(spark: SparkSession, data_dir: str, as_of=defaults.AS_OF,
                                   report_date=defaults.REPORT_DATE, weeks: int = defaults.WEEKS) -> DataFrame:
    """The weekly backfill per account country as stored (null is a group), for trends per market.

    Every country with a row in any week's extract gets all weeks and stages.
    """
    counts = rate_table(spark, data_dir, weekly_as_of_dates(as_of, weeks), group="country")
    return report_rows(counts, report_date, GROUPS["country"])


def conversion_by_deal_type(spark: SparkSession, data_dir: str, as_of=defaults.AS_OF) -> DataFrame:
    """The six-stage report per deal type as stored (New Business, Renewal, Upsell, ...).

    The same cohorts and conversions as the report, over deals of every type;
    type values are compared exactly and a missing type is a group of its own.
    The New Business rows equal the report.
    """
    return _split_rows(rate_table(spark, data_dir, [as_of], group="type"), GROUPS["type"])


def partner_conversion_split(spark: SparkSession, data_dir: str, as_of=defaults.AS_OF) -> DataFrame:
    """The six-stage report for partner deals and for direct deals (twelve rows)."""
    ids = partner_exclusion_ids(spark, data_dir)
    return _split_rows(rate_table(spark, data_dir, [as_of], group="segment", partner_ids=ids),
                       GROUPS["segment"])


def top_converting_owners(spark: SparkSession, data_dir: str, as_of=defaults.AS_OF,
                          top: int = 10) -> DataFrame:
    """Per reported stage, the owners who converted the most deals out of it."""
    by_owner = conversion_by_owner(spark, data_dir, as_of).filter(F.col("Numerator") > 0)
    w = Window.partitionBy("stage").orderBy(F.col("Numerator").desc(), F.col("owner_id").asc())
    return (by_owner.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= top)
            .select("stage", F.col("rank").cast("int"), "owner_id", "owner_name", "Numerator",
                    "Denominator"))


def rate_drift_weekly(spark: SparkSession, data_dir: str, as_of=defaults.AS_OF,
                      weeks: int = defaults.WEEKS) -> DataFrame:
    """Week-over-week change of each stage's rate across the weekly backfill."""
    rows = conversion_backfill_weekly(spark, data_dir, as_of, defaults.REPORT_DATE, weeks)
    w = Window.partitionBy("FromStage").orderBy("ToDate")
    prev_rate = F.lag("ConversionRate").over(w)
    prev_den = F.lag("Denominator").over(w)
    return rows.select(
        "ToDate", "FromStage", F.col("ConversionRate").alias("rate"), prev_rate.alias("prev_rate"),
        (F.col("ConversionRate") - prev_rate).alias("delta"), F.col("Denominator").alias("denominator"),
        prev_den.alias("prev_denominator"))


# ---- how long cohorts must mature --------------------------------------------------------
def conversion_maturity_curve(spark: SparkSession, data_dir: str, as_of=defaults.AS_OF,
                              horizons=defaults.HORIZONS, funnel: Funnel = DEFAULT_FUNNEL) -> DataFrame:
    """Share of deals that moved forward within so many days of entering each stage.

    Where a stage's curve flattens, waiting longer changes its rate no more: that is how long
    its cohorts must mature before they are reported. For each horizon only deals count that
    entered the stage more than that many days before ``as_of``.

    The log is reduced to the dates of entries and forward moves of each deal and stage
    (bounded by the calendar), then to one wait per deal and stage, and deals are counted
    by age and wait, so the horizons meet a small table.
    """
    tables, end = Tables(spark, data_dir), as_date(as_of)
    edits = clean_edits(tables.stage_history, tables.sales_users, funnel, (funnel.stage_field,),
                        end_ts=dt.datetime.combine(end, dt.time()))
    old, new, date = funnel.rank(F.col("old_value")), funnel.rank(F.col("new_value")), F.col("edit_date")
    events = F.array(F.struct(new.alias("rank"), date.alias("entry"), F.lit(None).cast("date").alias("move")),
                     F.struct(old.alias("rank"), F.lit(None).cast("date").alias("entry"), F.when(new > old, date).alias("move")))
    per_deal = (edits.select("opportunity_id", F.explode(events).alias("e")).select("opportunity_id", "e.*")
                .filter(F.col("rank").isin(list(funnel.reported_ranks)))
                .groupBy("opportunity_id", "rank").agg(F.min("entry").alias("entry"), F.collect_set("move").alias("moves"))
                .filter("entry is not null").join(deal_groups(tables, None), "opportunity_id"))
    first_move = F.array_min(F.filter("moves", lambda move: move >= F.col("entry")))
    waits = per_deal.groupBy("rank", F.datediff(F.lit(end), "entry").alias("age"),
                             F.datediff(first_move, "entry").alias("wait")).agg(F.count(F.lit(1)).alias("n"))
    grid = stage_grid(spark.range(1).select(F.explode(F.array(*map(F.lit, horizons))).alias("horizon")), funnel)
    # the grid has one row per stage and horizon
    met = F.broadcast(grid).join(waits, "rank").filter(F.col("age") > F.col("horizon"))
    counts = met.groupBy("rank", "horizon").agg(
        F.sum("n").alias("entered"), F.sum(F.when(F.col("wait") <= F.col("horizon"), F.col("n"))).alias("converted"))
    entered, converted = (F.coalesce(c, F.lit(0)).cast("long") for c in ("entered", "converted"))
    return grid.join(counts, ["rank", "horizon"], "left").select(
        "stage", "horizon", entered.alias("entered"), converted.alias("converted"), safe_ratio(converted, entered).alias("rate"))


# ---- approximate backfill ----------------------------------------------------------------
def approx_weekly_cohort_sizes(spark: SparkSession, data_dir: str, as_of=defaults.AS_OF,
                               weeks: int = defaults.WEEKS, lg_config_k: int = 16,
                               funnel: Funnel = DEFAULT_FUNNEL) -> DataFrame:
    """Estimated numerators and denominators of the weekly backfill from day sketches.

    The edits are reduced to distinct stage touches (as in the exact kernel);
    then a HyperLogLog sketch of deals per (stage, day) for cohort touches and
    per (stage, day, due day) for forward moves replaces the per-deal window
    tests: the shuffle after it carries one sketch per (stage, day) per task,
    whatever the number of deals. Each window unions the sketches of its days:
    ``denominator ~ |X|`` and ``numerator ~ |X| + |Y| - |X u Y|`` where ``X`` is the
    cohort and ``Y`` the deals that moved forward inside the window.
    """
    tables = Tables(spark, data_dir)
    dates = weekly_as_of_dates(as_of, weeks)
    start_ts, end_ts, excl = scan_bounds(dates)
    rows = cleaned_stage_rows(tables, funnel, start_ts, end_ts, excl)
    # reduce to distinct touches first: the deal filter then never meets raw rows
    touch = stage_touches(rows, funnel).join(deal_groups(tables, None), "opportunity_id", "left_semi")
    cohort_days = touch.filter("touch").groupBy("rank", "d").agg(
        F.hll_sketch_agg("opportunity_id", lg_config_k).alias("s"))
    adv_days = touch.filter("adv").groupBy("rank", "d", "due").agg(
        F.hll_sketch_agg("opportunity_id", lg_config_k).alias("s"))
    windows = F.broadcast(spark.range(1).select(F.explode(report_windows(dates)).alias("w"))
                          .select("w", "w.*"))
    x = (cohort_days.join(windows, F.col("d").between(F.col("start"), F.col("cohort_end")))
         .groupBy("w", "rank").agg(F.hll_union_agg("s").alias("x")))
    y = (adv_days.join(windows, (F.col("d") >= F.col("start")) & (F.col("due") <= F.col("as_of")))
         .groupBy("w", "rank").agg(F.hll_union_agg("s").alias("y")))
    both = x.join(y, ["w", "rank"], "left")
    est_x = F.hll_sketch_estimate("x")
    est_y = F.coalesce(F.hll_sketch_estimate("y"), F.lit(0))
    est_xy = F.coalesce(F.hll_sketch_estimate(F.hll_union("x", "y")), est_x)
    counts = both.select("w", "rank", est_x.alias("den"),
                         F.greatest(F.least(est_x + est_y - est_xy, est_x), F.lit(0)).alias("num"))
    grid = _grid(spark, report_windows(dates), funnel)
    out = grid.join(counts, ["w", "rank"], "left")
    num = F.coalesce(F.col("num"), F.lit(0)).cast("bigint")
    den = F.coalesce(F.col("den"), F.lit(0)).cast("bigint")
    return out.select(F.col("w.as_of").alias("ToDate"), F.col("stage").alias("FromStage"),
                      num.alias("approx_numerator"), den.alias("approx_denominator"),
                      safe_ratio(num, den).alias("approx_rate"))


# ---- SQL statements of the default jobs (independent references for tests) ----------------
_T, _D = defaults.AS_OF.isoformat(), defaults.REPORT_DATE.isoformat()
_MONTHS = ((defaults.LAST_MONTH.year - defaults.FIRST_MONTH.year) * 12
           + defaults.LAST_MONTH.month - defaults.FIRST_MONTH.month + 1)
_REPORT = sql.REPORT_SELECT.format(report_date=_D)
_SPLIT = """SELECT {cols}, stage, num AS Numerator, den AS Denominator,
       CASE WHEN den = 0 THEN 0.0 ELSE num / den END AS ConversionRate FROM result"""
_WON = """SELECT start AS FromDate, as_of AS ToDate, stage AS FromStage,
       CASE WHEN den = 0 THEN 0.0 ELSE {c} / den END AS ClosedWonRate,
       {c} AS Numerator, den AS Denominator FROM result"""

CONVERSION_REPORT_SQL = sql.report_sql(_T, _D)
CONVERSION_REPORT_END_OF_DAY_SQL = sql.report_sql(_T, _D, end_of_day=True)
CONVERSION_BACKFILL_WEEKLY_SQL = sql.rate_sql(sql.weekly_as_of(_T, defaults.WEEKS), _REPORT)
CONVERSION_BACKFILL_MONTHLY_SQL = sql.rate_sql(
    sql.month_end_as_of(defaults.FIRST_MONTH.isoformat(), _MONTHS), _REPORT)
CLOSED_WON_RATE_SQL = sql.rate_sql(sql.single_as_of(_T), _WON.format(c="direct"))
CLOSED_WON_RATE_EVENTUAL_SQL = sql.rate_sql(sql.single_as_of(_T), _WON.format(c="reach"))
CONVERSION_MEMBERS_SQL = sql.rate_sql(sql.single_as_of(_T), """
SELECT d.stage, d.opportunity_id, n.opportunity_id IS NOT NULL AS converted
FROM den d LEFT JOIN num n
  ON n.as_of = d.as_of AND n.stage = d.stage AND n.opportunity_id = d.opportunity_id""")
CONVERSION_BY_OWNER_SQL = sql.rate_sql(sql.single_as_of(_T), _SPLIT.format(cols="owner_id, owner_name"),
                                       group_cols=("owner_id", "owner_name"))
CONVERSION_BY_COUNTRY_SQL = sql.rate_sql(sql.single_as_of(_T), _SPLIT.format(cols="account_country"),
                                         group_cols=("account_country",))
CONVERSION_BY_DEAL_TYPE_SQL = sql.rate_sql(sql.single_as_of(_T), _SPLIT.format(cols="type"),
                                           group_cols=("type",), deal_type=None)
CONVERSION_BACKFILL_BY_OWNER_SQL = sql.rate_sql(sql.weekly_as_of(_T, defaults.WEEKS), """
SELECT owner_id, owner_name, start AS FromDate, as_of AS ToDate, stage AS FromStage, num AS Numerator,
       den AS Denominator, CASE WHEN den = 0 THEN 0.0 ELSE num / den END AS ConversionRate
FROM result""", group_cols=("owner_id", "owner_name"), groups_per_window=False)
CONVERSION_BACKFILL_BY_COUNTRY_SQL = sql.rate_sql(
    sql.weekly_as_of(_T, defaults.WEEKS), _REPORT.replace("stage AS", "account_country, stage AS", 1),
    group_cols=("account_country",), groups_per_window=False)
PARTNER_CONVERSION_SPLIT_SQL = sql.rate_sql(sql.single_as_of(_T), _SPLIT.format(cols="segment"),
                                            group_cols=("segment",), extra_ctes=sql.PARTNER_IDS_CTE)
CONVERSION_MATURITY_CURVE_SQL = f"""
WITH {sql.clean_cte(f"h.edit_ts <= TIMESTAMP '{_T} 00:00:00'", fields="('StageName')")},
horizons AS (SELECT CAST(h AS INTEGER) AS horizon FROM (VALUES {", ".join(f"({h})" for h in defaults.HORIZONS)}) v(h)),
entries AS (SELECT opportunity_id, new_value AS stage, min(edit_date) AS entry FROM ranked
            WHERE new_rank BETWEEN 1 AND 6 GROUP BY ALL)
SELECT f.stage, h.horizon, COUNT(e.entry) AS entered,
       COUNT(e.entry) FILTER (WHERE EXISTS (
         SELECT 1 FROM ranked r WHERE r.opportunity_id = e.opportunity_id AND r.old_value = e.stage
           AND r.new_rank > r.old_rank AND r.edit_date BETWEEN e.entry AND e.entry + h.horizon)) AS converted,
       CASE WHEN entered = 0 THEN 0.0 ELSE converted / entered END AS rate
FROM funnel f JOIN horizons h ON f.rnk BETWEEN 1 AND 6
LEFT JOIN entries e ON e.stage = f.stage AND DATE '{_T}' - e.entry > h.horizon
GROUP BY f.stage, h.horizon"""
TOP_CONVERTING_OWNERS_SQL = sql.rate_sql(sql.single_as_of(_T), """
SELECT stage, CAST(rank AS INTEGER) AS rank, owner_id, owner_name, Numerator, Denominator FROM (
  SELECT stage, owner_id, owner_name, num AS Numerator, den AS Denominator,
         row_number() OVER (PARTITION BY stage ORDER BY num DESC, owner_id) AS rank
  FROM result WHERE num > 0)
WHERE rank <= 10""", group_cols=("owner_id", "owner_name"))
RATE_DRIFT_WEEKLY_SQL = sql.rate_sql(sql.weekly_as_of(_T, defaults.WEEKS), """
SELECT ToDate, FromStage, rate, prev_rate, rate - prev_rate AS delta, denominator, prev_denominator
FROM (SELECT as_of AS ToDate, stage AS FromStage,
             CASE WHEN den = 0 THEN 0.0 ELSE num / den END AS rate,
             lag(CASE WHEN den = 0 THEN 0.0 ELSE num / den END)
               OVER (PARTITION BY stage ORDER BY as_of) AS prev_rate,
             den AS denominator, lag(den) OVER (PARTITION BY stage ORDER BY as_of) AS prev_denominator
      FROM result)""")
