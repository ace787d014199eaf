"""A stand-in stage log derived from the shared order tables.

Each order is a deal and each of its lines a stage edit; the arithmetic is
plain SQL so other engines can derive the same log and cross-check the
conversion report. Lines are ordered by (line number, ship date, part,
supplier, price, quantity) within their order, so only equal lines tie; the
partition is one order, so the window functions never see a hot key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from funnelspark.funnel import DEFAULT_FUNNEL, Funnel
from funnelspark.functions.dates import ts_lit
from funnelspark.functions.numeric import safe_ratio
from funnelspark.operators.rates import (by_deal, membership_counts, stage_touches,
                                         window_memberships, window_table)
from funnelspark.plans import clean_sql as sql
from funnelspark.plans import defaults
from funnelspark.plans.conversion import _grid, filled_counts, report_windows, scan_bounds
from funnelspark.sources.tables import read_table


def order_line_stage_log(orders: DataFrame, lineitem: DataFrame,
                         funnel: Funnel = DEFAULT_FUNNEL) -> DataFrame:
    """Stage rows ``opportunity_id, type, seq, edit_ts, field, old_value, new_value``."""
    deals = orders.select(
        F.col("o_orderkey"), F.col("o_orderdate"),
        F.when(F.col("o_orderpriority") == "5-LOW", F.lit("Renewal"))
         .otherwise(F.lit("New Business")).alias("type"))
    lines = lineitem.select("l_orderkey", "l_partkey", "l_suppkey", "l_linenumber", "l_quantity",
                            "l_shipdate", "l_extendedprice")
    w = Window.partitionBy("l_orderkey").orderBy("l_linenumber", "l_shipdate", "l_partkey",
                                                 "l_suppkey", "l_extendedprice", "l_quantity")
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    part, supplier, quantity = (F.coalesce(c, F.lit(0)) for c in ("l_partkey", "l_suppkey", "l_quantity"))
    pk10 = part % 10
    step = (F.when(pk10 == 6, 2).when(pk10 == 7, 3).when(pk10 == 8, -1).when(pk10 == 9, 0)
            .otherwise(1))
    rank = F.least(F.greatest(F.sum(step).over(running), F.lit(0)), F.lit(funnel.last_rank))
    pk20 = part % 20
    staged = lines.select(
        "l_orderkey", F.row_number().over(w).alias("seq"),
        F.when(pk20 == 9, F.lit("Closed Lost")).when(pk20 == 19, F.lit("Closed Deferred"))
         .otherwise(funnel.stage_name_of_rank(rank.cast("int"))).alias("new_value"),
        F.sum(quantity).over(running).alias("qty"), (supplier % 24).alias("hours"))
    ordered = Window.partitionBy("l_orderkey").orderBy("seq")
    staged = staged.withColumn(
        "old_value", F.coalesce(F.lag("new_value").over(ordered), F.lit(funnel.stages[0])))
    log = staged.join(deals, F.col("l_orderkey") == F.col("o_orderkey"))
    edit_ts = (F.col("o_orderdate")
               + F.make_dt_interval(days=(F.col("qty") * 3).cast("int"),
                                    hours=F.col("hours").cast("int")))
    return (log.filter(F.col("old_value") != F.col("new_value"))
            .select(F.col("o_orderkey").cast("string").alias("opportunity_id"), "type", "seq",
                    edit_ts.cast("timestamp_ntz").alias("edit_ts"),
                    F.lit(funnel.stage_field).alias("field"), "old_value", "new_value"))


def order_lines_funnel_report(spark: SparkSession, data_dir: str,
                              as_of=defaults.ORDER_LINES_AS_OF,
                              funnel: Funnel = DEFAULT_FUNNEL) -> DataFrame:
    """Conversion report (stage, counts, rate) over the order-line stage log."""
    log = order_line_stage_log(read_table(spark, data_dir, "orders"),
                               read_table(spark, data_dir, "lineitem"), funnel)
    start_ts, end_ts, _ = scan_bounds([as_of])
    rows = log.filter((F.col("type") == "New Business") & (F.col("edit_ts") >= ts_lit(start_ts))
                      & (F.col("edit_ts") <= ts_lit(end_ts)))
    windows = report_windows([as_of])
    table = window_table(spark, windows)
    members = window_memberships(by_deal(stage_touches(rows, funnel)), table)
    counts = filled_counts(_grid(spark, windows, funnel), membership_counts(members, table),
                           ["w", "rank"])
    return counts.select(F.col("stage").alias("FromStage"), F.col("numerator").alias("Numerator"),
                         F.col("denominator").alias("Denominator"),
                         safe_ratio(F.col("numerator"), F.col("denominator")).alias("ConversionRate"))


# ---- SQL statement of the default job (an independent reference for tests) ------------------
_STEP = ("CASE l_partkey % 10 WHEN 6 THEN 2 WHEN 7 THEN 3 WHEN 8 THEN -1 WHEN 9 THEN 0 ELSE 1 END")
_ORDER = "PARTITION BY l_orderkey ORDER BY " + ", ".join(f"{c} NULLS FIRST" for c in (
    "l_linenumber", "l_shipdate", "raw_part", "raw_supplier", "l_extendedprice", "raw_quantity"))
_A = defaults.ORDER_LINES_AS_OF.isoformat()
ORDER_LINES_FUNNEL_REPORT_SQL = f"""
WITH {sql.FUNNEL_VALUES_SQL.strip()},
filled AS (
  SELECT l_orderkey, l_linenumber, l_shipdate, l_extendedprice, l_partkey AS raw_part, l_suppkey AS raw_supplier,
         l_quantity AS raw_quantity, COALESCE(l_partkey, 0) AS l_partkey, COALESCE(l_suppkey, 0) AS l_suppkey,
         COALESCE(l_quantity, 0) AS l_quantity FROM lineitem),
lines AS (
  SELECT l.l_orderkey, l.l_partkey, l.l_suppkey, o.o_orderdate, o.o_orderpriority,
         row_number() OVER (w) AS seq,
         sum({_STEP}) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS rs,
         sum(l_quantity) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS qty
  FROM filled l JOIN orders o ON o.o_orderkey = l.l_orderkey
  WINDOW w AS ({_ORDER})),
staged AS (
  SELECT lines.*, CASE WHEN l_partkey % 20 = 9 THEN 'Closed Lost'
                       WHEN l_partkey % 20 = 19 THEN 'Closed Deferred' ELSE f.stage END AS new_value
  FROM lines JOIN funnel f ON f.rnk = greatest(least(rs, 7), 0)),
log AS (
  SELECT CAST(l_orderkey AS VARCHAR) AS opportunity_id, o_orderpriority,
         COALESCE(lag(new_value) OVER (PARTITION BY l_orderkey ORDER BY seq), 'Prospect') AS old_value,
         new_value,
         o_orderdate + to_days(CAST(3 * qty AS INTEGER)) + to_hours(CAST(l_suppkey % 24 AS INTEGER)) AS edit_ts
  FROM staged),
r AS (
  SELECT log.*, CAST(edit_ts AS DATE) AS edit_date, fo.rnk AS old_rank, fn.rnk AS new_rank
  FROM log LEFT JOIN funnel fo ON fo.stage = log.old_value LEFT JOIN funnel fn ON fn.stage = log.new_value
  WHERE old_value <> new_value AND o_orderpriority IS DISTINCT FROM '5-LOW'
    AND edit_ts >= CAST(DATE '{_A}' - INTERVAL 12 MONTH AS TIMESTAMP)
    AND edit_ts <= CAST(DATE '{_A}' AS TIMESTAMP)),
stages AS (SELECT * FROM funnel WHERE rnk BETWEEN 1 AND 6),
den AS (SELECT DISTINCT s.stage, r.opportunity_id FROM stages s JOIN r
        ON (r.old_value = s.stage OR r.new_value = s.stage)
        WHERE r.edit_date BETWEEN CAST(DATE '{_A}' - INTERVAL 12 MONTH AS DATE)
                              AND CAST(DATE '{_A}' - INTERVAL 3 MONTH AS DATE)),
num AS (SELECT DISTINCT old_value AS stage, opportunity_id FROM r WHERE new_rank > old_rank),
c AS (SELECT d.stage, COUNT(*) AS den, COUNT(n.opportunity_id) AS num FROM den d
      LEFT JOIN num n ON n.stage = d.stage AND n.opportunity_id = d.opportunity_id GROUP BY d.stage)
SELECT s.stage AS FromStage, CAST(COALESCE(c.num, 0) AS BIGINT) AS Numerator,
       CAST(COALESCE(c.den, 0) AS BIGINT) AS Denominator,
       CASE WHEN COALESCE(c.den, 0) = 0 THEN 0.0 ELSE c.num / c.den END AS ConversionRate
FROM stages s LEFT JOIN c ON c.stage = s.stage"""
