"""Jobs over the report exports: the clean transition file, the explicit-range
conversion table, setbacks by fiscal period and monthly activity counts.

The exports carry every cell as text, blank rows and footer rows; they are
typed by :mod:`funnelspark.sources.report_export` and then cleaned with the same
rules as the history log.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from funnelspark.funnel import DEFAULT_FUNNEL, Funnel
from funnelspark.functions.dates import as_date, fiscal_quarter_label, fiscal_year
from funnelspark.functions.numeric import safe_ratio
from funnelspark.operators.clean import apply_clean_rules, date_parts, drop_fields, transition_pair
from funnelspark.operators.joins import exclude_deals
from funnelspark.operators.rates import (by_deal, membership_counts, stage_touches,
                                         window_memberships, window_table)
from funnelspark.operators.relational import filter_fiscal_years, non_null_counts
from funnelspark.operators.sequence import daily_moves
from funnelspark.plans import clean_sql as sql
from funnelspark.plans import defaults
from funnelspark.plans.conversion import _grid, filled_counts
from funnelspark.sources.csv import sink_csv
from funnelspark.sources.partner import exclusion_ids
from funnelspark.sources.report_export import report_data_rows, typed_report_rows
from funnelspark.sources.tables import Tables

EXPORT_COLUMNS = ["opportunity_id", "event", "field", "old_value", "new_value", "stage_name",
                  "created_date", "edit_ts", "edit_date", "edit_year", "edit_month", "owner_name",
                  "account_country", "pair"]


def clean_export_rows(report: DataFrame, users: DataFrame, partner_ids: DataFrame | None = None,
                      funnel: Funnel = DEFAULT_FUNNEL) -> DataFrame:
    """Export data rows, partner deals removed, cleaned like the history log."""
    rows = typed_report_rows(report)
    if partner_ids is not None:
        rows = exclude_deals(rows, partner_ids)
    rows = apply_clean_rules(rows, users, funnel)
    return transition_pair(date_parts(rows))


def report_export_clean(spark: SparkSession, data_dir: str, funnel: Funnel = DEFAULT_FUNNEL) -> DataFrame:
    """The file route: the exported history as clean transitions, partner deals removed."""
    t = Tables(spark, data_dir)
    rows = clean_export_rows(t.history_report, t.sales_users, exclusion_ids(t.partner_report), funnel)
    return rows.select(*EXPORT_COLUMNS)


def write_clean_export(df: DataFrame, path: str) -> None:
    """Write the clean transitions as CSV with a header, the pair flattened."""
    sink_csv(df, path)


def conversion_range_table(spark: SparkSession, data_dir: str, run_date=defaults.RANGE_RUN_DATE,
                           offsets=defaults.RANGE_OFFSETS, funnel: Funnel = DEFAULT_FUNNEL) -> DataFrame:
    """Six-stage conversion table over the clean export for an explicit date range.

    ``offsets = (a, b)`` are 30-day months back from ``run_date``; the cohort and
    the conversions both use edit dates in ``[start, end]``.
    """
    a, b = offsets
    r = as_date(run_date)
    start, end = r - dt.timedelta(days=30 * a), r - dt.timedelta(days=30 * b)
    rows = report_export_clean(spark, data_dir, funnel).filter(
        F.col("edit_date").between(F.lit(start), F.lit(end)))
    windows = F.array(F.struct(F.lit(end).alias("as_of"), F.lit(start).alias("start"),
                               F.lit(end).alias("cohort_end")))
    table = window_table(spark, windows)
    members = window_memberships(by_deal(stage_touches(rows, funnel, end_of_day=True)), table)
    counts = filled_counts(_grid(spark, windows, funnel), membership_counts(members, table), ["w", "rank"])
    return counts.select(F.col("stage").alias("Stage"),
                         safe_ratio(F.col("numerator"), F.col("denominator")).alias("conv_rate"),
                         F.col("numerator").alias("nominator"), F.col("denominator"),
                         F.lit(start).alias("start_date"), F.lit(end).alias("end_date"))


# ---- setbacks by fiscal period ---------------------------------------------------------
def export_stage_rows(spark: SparkSession, data_dir: str, funnel: Funnel = DEFAULT_FUNNEL,
                      drop_field: str = "SDR Created By") -> DataFrame:
    """Stage and creation rows of the export, with their fiscal periods."""
    t = Tables(spark, data_dir)
    rows = clean_export_rows(t.history_report, t.sales_users, None, funnel)
    rows = drop_fields(rows, [drop_field])
    rows = rows.filter(F.col("field").isin(list(funnel.history_fields)))
    return rows.withColumns({"fiscal_year": fiscal_year(F.col("edit_date")),
                             "fiscal_quarter": fiscal_quarter_label(F.col("edit_date"))})


def export_moves(spark: SparkSession, data_dir: str, funnel: Funnel = DEFAULT_FUNNEL) -> DataFrame:
    """The export's stage rows counted per deal, date and pair of values, with the days before them.

    Days are measured from the deal's previous stage row before any period filter, so a
    quarter's totals do not depend on which quarters are kept. Edit times have whole minutes: of the
    rows of one minute, the one that leaves the earliest funnel stage comes first, then
    the values decide, so the place of a row in the file doesn't matter.
    """
    rank = F.coalesce(funnel.rank(F.col("old_value")), F.lit(funnel.last_rank + 1)).alias("rank")
    return daily_moves(export_stage_rows(spark, data_dir, funnel),
                       ("old_value", "new_value", "fiscal_year", "fiscal_quarter"),
                       ("edit_ts", rank, "old_value", "new_value"))


def filter_setbacks(rows: DataFrame, funnel: Funnel = DEFAULT_FUNNEL,
                    regressions=(("Buying Process id.", "Qualified"),), funnel_only: bool = False) -> DataFrame:
    """Moves into a lost stage, or listed moves back (by default Buying Process id. to Qualified).

    With ``funnel_only`` a loss counts only when it leaves a funnel stage.
    """
    lost = F.col("new_value").isin(list(funnel.lost_stages))
    if funnel_only:
        lost = lost & funnel.rank(F.col("old_value")).isNotNull()
    cond = lost
    for old, new in regressions:
        cond = cond | ((F.col("old_value") == old) & (F.col("new_value") == new))
    return rows.filter(cond)


def setback_report(spark: SparkSession, data_dir: str, years=defaults.FISCAL_YEARS,
                   funnel: Funnel = DEFAULT_FUNNEL) -> DataFrame:
    """Setbacks per fiscal year and per fiscal quarter in one pass (grouping sets)."""
    rows = filter_fiscal_years(filter_setbacks(export_moves(spark, data_dir, funnel), funnel), years)
    rows = rows.withColumn("fy_text", F.col("fiscal_year").cast("string"))
    agg = (rows.groupingSets([["fy_text", "old_value", "new_value"],
                              ["fiscal_quarter", "old_value", "new_value"]],
                             "fy_text", "fiscal_quarter", "old_value", "new_value")
           .agg(F.sum("rows").alias("count"), F.sum("days").alias("days"),
                F.grouping("fiscal_quarter").alias("_by_year")))
    return agg.select(
        F.when(F.col("_by_year") == 1, F.lit("year")).otherwise(F.lit("quarter")).alias("grain"),
        F.when(F.col("_by_year") == 1, F.col("fy_text")).otherwise(F.col("fiscal_quarter")).alias("period"),
        "old_value", "new_value", F.col("count").cast("bigint"), F.col("days").cast("bigint"))


def write_setback_report(df: DataFrame, path: str) -> None:
    """Write both groupings as CSV with a header, one folder per grain."""
    sink_csv(df.filter(F.col("grain") == "year"), f"{path.rstrip('/')}/year")
    sink_csv(df.filter(F.col("grain") == "quarter"), f"{path.rstrip('/')}/quarter")


def fiscal_stage_totals(spark: SparkSession, data_dir: str, years=defaults.FISCAL_YEARS) -> DataFrame:
    """Per fiscal quarter and stage left: stage changes and the days spent before them."""
    rows = filter_fiscal_years(export_moves(spark, data_dir), years)
    return (rows.groupBy(F.col("fiscal_quarter").alias("period"), "old_value")
            .agg(F.sum("rows").alias("count"), F.sum("days").alias("days")))


def fiscal_non_null_counts(spark: SparkSession, data_dir: str, years=defaults.FISCAL_YEARS) -> DataFrame:
    """Per fiscal quarter and stage left: rows and non-null values of each column."""
    rows = filter_fiscal_years(export_stage_rows(spark, data_dir), years)
    cols = ["new_value", "stage_name", "owner_name", "account_country", "created_date"]
    return non_null_counts(rows.withColumnRenamed("fiscal_quarter", "period"), ["period", "old_value"], cols)


def setback_share(spark: SparkSession, data_dir: str, years=defaults.FISCAL_YEARS) -> DataFrame:
    """Each setback group's percentage of its grain's setbacks, by count and by days."""
    rows = setback_report(spark, data_dir, years)
    w = Window.partitionBy("grain")
    total_days = F.sum("days").over(w)
    return rows.select(
        "grain", "period", "old_value", "new_value", "count",
        (F.lit(100.0) * F.col("count") / F.sum("count").over(w)).alias("share_pct"),
        F.when(total_days != 0, F.lit(100.0) * F.col("days") / total_days).alias("days_share_pct"))


def monthly_stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export rows per calendar month and raw new value (no cleaning)."""
    rows = report_data_rows(Tables(spark, data_dir).history_report).filter(F.col("new_value").isNotNull())
    return (rows.groupBy(F.year("edit_ts").alias("year"), F.month("edit_ts").alias("month"),
                         F.col("new_value").alias("stage"))
            .agg(F.count(F.lit(1)).alias("count")))


# ---- SQL statements of the default jobs (independent references for tests) ----------------
REPORT_EXPORT_CLEAN_SQL = f"""
WITH {sql.export_rows_cte(True)}
SELECT *, struct_pack(old := old_value, new := new_value) AS pair FROM export_clean"""

PARTNER_EXCLUSION_IDS_SQL = f"""
WITH {sql.PARTNER_IDS_CTE.lstrip(",").split(",\nseg AS")[0]}
SELECT opportunity_id FROM partner_ids"""

MONTHLY_STAGE_COUNTS_SQL = f"""
WITH {sql.export_rows_cte(False)}
SELECT CAST(year(edit_ts) AS INTEGER) AS year, CAST(month(edit_ts) AS INTEGER) AS month,
       new_value AS stage, CAST(COUNT(*) AS BIGINT) AS count
FROM export_rows WHERE new_value IS NOT NULL GROUP BY ALL"""

_R = defaults.RANGE_RUN_DATE
_START = (_R - dt.timedelta(days=30 * defaults.RANGE_OFFSETS[0])).isoformat()
_END = (_R - dt.timedelta(days=30 * defaults.RANGE_OFFSETS[1])).isoformat()
CONVERSION_RANGE_TABLE_SQL = f"""
WITH {sql.FUNNEL_VALUES_SQL.strip()},{sql.export_rows_cte(True)},
r AS (SELECT e.*, fo.rnk AS old_rank, fn.rnk AS new_rank FROM export_clean e
      LEFT JOIN funnel fo ON fo.stage = e.old_value LEFT JOIN funnel fn ON fn.stage = e.new_value
      WHERE e.edit_date BETWEEN DATE '{_START}' AND DATE '{_END}'),
stages AS (SELECT * FROM funnel WHERE rnk BETWEEN 1 AND 6),
den AS (SELECT DISTINCT s.stage, r.opportunity_id FROM stages s JOIN r
        ON (r.old_value = s.stage OR r.new_value = s.stage)),
num AS (SELECT DISTINCT old_value AS stage, opportunity_id FROM r WHERE new_rank > old_rank),
c AS (SELECT d.stage, COUNT(*) AS den, COUNT(n.opportunity_id) AS num FROM den d
      LEFT JOIN num n ON n.stage = d.stage AND n.opportunity_id = d.opportunity_id GROUP BY d.stage)
SELECT s.stage AS Stage, CASE WHEN COALESCE(c.den, 0) = 0 THEN 0.0 ELSE c.num / c.den END AS conv_rate,
       CAST(COALESCE(c.num, 0) AS BIGINT) AS nominator, CAST(COALESCE(c.den, 0) AS BIGINT) AS denominator,
       DATE '{_START}' AS start_date, DATE '{_END}' AS end_date
FROM stages s LEFT JOIN c ON c.stage = s.stage"""

FISCAL_NON_NULL_COUNTS_SQL = f"""
WITH {sql.export_rows_cte(False)},
stage_rows AS (
  SELECT *, CAST(year(edit_date + INTERVAL 3 MONTH) AS INTEGER) AS fy,
         {"CAST(year(edit_date + INTERVAL 3 MONTH) AS VARCHAR) || 'Q' || CAST(quarter(edit_date + INTERVAL 3 MONTH) AS VARCHAR)"} AS period
  FROM export_clean
  WHERE field IN ('StageName', 'created', 'Created by lead convert', 'opportunityCreatedFromLead'))
SELECT period, old_value, CAST(COUNT(*) AS BIGINT) AS rows, COUNT(new_value) AS new_value,
       COUNT(stage_name) AS stage_name, COUNT(owner_name) AS owner_name,
       COUNT(account_country) AS account_country, COUNT(created_date) AS created_date
FROM stage_rows WHERE fy IN {tuple(defaults.FISCAL_YEARS)} GROUP BY period, old_value"""
