"""Data-quality jobs over the raw history log: de-duplication, row validation,
per-load quality counts, edit hotspots and approximate monthly activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from funnelspark.funnel import DEFAULT_FUNNEL, Funnel
from funnelspark.operators.joins import frequent_keys, spread_join
from funnelspark.operators.relational import append_rows, distinct_ids
from funnelspark.plans import clean_sql as sql
from funnelspark.session import checkpoint_dir
from funnelspark.sources.report_export import report_data_rows
from funnelspark.sources.tables import STAGE_HISTORY, Tables, write_history

HISTORY_COLUMNS = STAGE_HISTORY.fieldNames()


def dedup_history(history: DataFrame) -> DataFrame:
    """One row per history id. Copies are equal in every column, so any copy serves.

    ``dropDuplicates`` on the id is a hash aggregate: copies inside one input
    split merge map-side and the shuffle is keyed by the uniform id.
    """
    return history.dropDuplicates(["history_id"]).select(*HISTORY_COLUMNS)


def history_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The history log with backup re-sync copies removed."""
    return dedup_history(Tables(spark, data_dir).stage_history)


def write_history_dedup(spark: SparkSession, data_dir: str, path: str) -> None:
    """Write the de-duplicated log, partitioned by edit month."""
    write_history(history_dedup(spark, data_dir), path)


def allowed_stage_values(funnel: Funnel = DEFAULT_FUNNEL) -> list[str]:
    """Values a stage edit may carry: funnel stages, lost stages and old spellings."""
    return [*funnel.stages, *funnel.lost_stages, *[a for a, _ in funnel.aliases]]


def flagged_history(spark: SparkSession, data_dir: str, funnel: Funnel = DEFAULT_FUNNEL) -> DataFrame:
    """Distinct history rows with their copy count and every validation flag.

    The deal lookups run on distinct deal ids first (a map-side-combined
    aggregation), so the flood of rows of one busy deal never meets the deal
    table; only the small per-deal flag table is joined back.
    """
    t = Tables(spark, data_dir)
    rows = (t.stage_history.groupBy("history_id")
            .agg(F.count(F.lit(1)).alias("copies"),
                 *[F.any_value(c).alias(c) for c in HISTORY_COLUMNS if c != "history_id"]))
    deal_ids = rows.select("opportunity_id").distinct()
    users = t.sales_users.select(F.col("user_id").alias("owner_id"), F.lit(True).alias("_owner_known"))
    deals = (t.opportunities.select("opportunity_id", "owner_id", F.lit(True).alias("_deal_known"))
             .join(users, "owner_id", "left"))
    deal_flags = deal_ids.join(deals, "opportunity_id", "left").select(
        "opportunity_id",
        F.col("_deal_known").isNull().alias("missing_deal"),
        (F.col("_deal_known").isNotNull() & F.col("_owner_known").isNull()).alias("missing_owner"))
    allowed = allowed_stage_values(funnel)
    is_stage = F.col("field") == F.lit(funnel.stage_field)

    def bad(c):
        return F.col(c).isNotNull() & ~F.col(c).isin(allowed)

    aliases = [a for a, _ in funnel.aliases]
    out = rows.join(deal_flags, "opportunity_id", "left").withColumns({
        "bad_stage": is_stage & (bad("old_value") | bad("new_value")),
        "null_stage": is_stage & F.col("new_value").isNull(),
        "alias_value": is_stage & (F.col("old_value").isin(aliases) | F.col("new_value").isin(aliases)),
        "late_row": F.col("synced_ts") > F.col("edit_ts") + F.expr("INTERVAL 30 DAYS"),
    })
    return out.withColumn("valid", ~(F.col("missing_deal") | F.col("bad_stage") | F.col("null_stage")))


def history_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation result per distinct history row: copies, reasons and validity."""
    return flagged_history(spark, data_dir).select(
        "history_id", F.col("copies").cast("bigint"), "missing_deal", "bad_stage", "null_stage", "valid")


def split_quarantine(spark: SparkSession, data_dir: str, clean_path: str, quarantine_path: str) -> DataFrame:
    """Write valid rows once each to ``clean_path`` and the rest, with reasons, to
    ``quarantine_path``. The flagged rows are checkpointed first so both writes
    read the same result. Returns the per-row validation table."""
    checkpoint_dir(spark)
    flagged = flagged_history(spark, data_dir).checkpoint()
    flagged.filter("valid").select(*HISTORY_COLUMNS).write.parquet(clean_path)
    flagged.filter(~F.col("valid")).select(
        *HISTORY_COLUMNS, "copies", "missing_deal", "bad_stage", "null_stage").write.parquet(quarantine_path)
    return flagged.select("history_id", "copies", "missing_deal", "bad_stage", "null_stage", "valid")


QUALITY_CHECKS = ("duplicate_rows", "missing_deal", "bad_stage", "null_stage", "missing_owner",
                  "alias_value", "late_rows")


def history_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One count per data-quality check over the history log, and its share."""
    flagged = flagged_history(spark, data_dir)
    totals = flagged.agg(
        F.count(F.lit(1)).alias("distinct_rows"),
        (F.sum("copies") - F.count(F.lit(1))).alias("duplicate_rows"),
        *[F.count_if(F.col(c)).alias(n) for c, n in [
            ("missing_deal", "missing_deal"), ("bad_stage", "bad_stage"), ("null_stage", "null_stage"),
            ("missing_owner", "missing_owner"), ("alias_value", "alias_value"), ("late_row", "late_rows")]])
    stacked = totals.select("distinct_rows", F.explode(F.array(*[
        F.struct(F.lit(c).alias("check"), F.col(c).cast("bigint").alias("rows")) for c in QUALITY_CHECKS
    ])).alias("c"))
    return stacked.select("c.check", "c.rows",
                          F.try_divide(F.col("c.rows").cast("double"), F.col("distinct_rows")).alias("share"))


EDIT = ("opportunity_id", "edit_minute", "field", "old_value", "new_value")


def _counted_edits(rows: DataFrame, count: str) -> DataFrame:
    """Rows per edit, with its time cut to the minute as report exports have it."""
    seconds = F.make_dt_interval(secs=F.extract(F.lit("SECOND"), F.col("edit_ts")))
    return (rows.withColumn("edit_minute", F.col("edit_ts") - seconds)
            .groupBy(*EDIT).agg(F.count(F.lit(1)).alias(count)))


def compared_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every edit of the exported deals with its number of rows in the export and in the log.

    The counts of both sides are stacked and summed by edit, which also pairs nulls and
    repeated rows, so no join between the two can multiply or lose rows.
    """
    t = Tables(spark, data_dir)
    exported = report_data_rows(t.history_report).withColumnRenamed("field_event", "field")
    edits = _counted_edits(dedup_history(t.stage_history), "log_rows")
    logged = spread_join(edits, distinct_ids(exported), "opportunity_id", "edit_minute",
                         frequent_keys(t.stage_history, "opportunity_id"))
    both = append_rows(_counted_edits(exported, "export_rows"), logged)
    return both.groupBy(*EDIT).agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("export_rows", "log_rows")))


def edit_agreement(edits: DataFrame) -> DataFrame:
    """Rows on both sides and matched rows per month and field of the edits."""
    matched = F.least("export_rows", "log_rows")
    return edits.groupBy(F.year("edit_minute").alias("year"), F.month("edit_minute").alias("month"), "field").agg(
        F.sum("export_rows").alias("export_rows"), F.sum("log_rows").alias("log_rows"), F.sum(matched).alias("matched"))


def edit_hotspots(spark: SparkSession, data_dir: str, top: int = 20) -> DataFrame:
    """The deals with the most distinct logged edits and their share of all edits.

    Counting is one aggregation; the ranking takes the top rows per partition
    and merges them (no global sort of all deals).
    """
    history = Tables(spark, data_dir).stage_history
    per_deal = (history.select("opportunity_id", "history_id").distinct()
                .groupBy("opportunity_id").agg(F.count(F.lit(1)).alias("edits")))
    best = per_deal.orderBy(F.col("edits").desc(), F.col("opportunity_id").asc()).limit(top)
    total = per_deal.agg(F.sum("edits").alias("edits")).select(
        F.lit(None).cast("string").alias("opportunity_id"), "edits", F.lit(True).alias("_total"))
    both = best.withColumn("_total", F.lit(False)).unionByName(total)
    everything = Window.partitionBy(F.lit(1))
    grand = F.max(F.when(F.col("_total"), F.col("edits"))).over(everything)
    ranked = both.withColumn("share", F.col("edits") / grand).filter(~F.col("_total"))
    order = Window.orderBy(F.col("edits").desc(), F.col("opportunity_id").asc())
    return ranked.select(F.row_number().over(order).cast("int").alias("rank"), "opportunity_id",
                         F.col("edits").cast("bigint"), "share")


def monthly_active_deals_approx(spark: SparkSession, data_dir: str, rsd: float = 0.005) -> DataFrame:
    """Approximate distinct deals with any edit per month, and exact distinct rows.

    The deal count is a HyperLogLog++ estimate (``rsd`` relative standard
    deviation), mergeable across partitions at a fixed size per month. It has an
    aggregate of its own: beside an exact distinct count, Spark would keep one
    sketch per history id.
    """
    history = Tables(spark, data_dir).stage_history.withColumns(
        {"year": F.year("edit_ts"), "month": F.month("edit_ts")})
    deals = history.groupBy("year", "month").agg(
        F.approx_count_distinct("opportunity_id", rsd).cast("bigint").alias("approx_deals"))
    rows = history.groupBy("year", "month").agg(F.count_distinct("history_id").alias("rows"))
    return deals.join(rows, ["year", "month"])


# ---- SQL statements of the default jobs (independent references for tests) ----------------
HISTORY_DEDUP_SQL = "SELECT DISTINCT * FROM stage_history"

_FLAGS = """
WITH rows AS (
  SELECT history_id, COUNT(*) AS copies, any_value(opportunity_id) AS opportunity_id,
         any_value(edit_ts) AS edit_ts, any_value(field) AS field, any_value(old_value) AS old_value,
         any_value(new_value) AS new_value, any_value(synced_ts) AS synced_ts
  FROM stage_history GROUP BY history_id),
allowed(v) AS (VALUES ('Prospect'), ('Qualified'), ('Buying Process id.'), ('Short List'),
  ('Chosen Vendor'), ('Negotiation/Review'), ('PO In Progress'), ('Closed Won'), ('Closed Lost'),
  ('Closed Deferred'), ('Qualification'), ('Prospecting')),
flags AS (
  SELECT r.*,
    o.opportunity_id IS NULL AS missing_deal,
    o.opportunity_id IS NOT NULL AND u.user_id IS NULL AS missing_owner,
    r.field = 'StageName' AND (
      (r.old_value IS NOT NULL AND r.old_value NOT IN (SELECT v FROM allowed)) OR
      (r.new_value IS NOT NULL AND r.new_value NOT IN (SELECT v FROM allowed))) AS bad_stage,
    r.field = 'StageName' AND r.new_value IS NULL AS null_stage,
    r.field = 'StageName' AND (r.old_value IN ('Qualification', 'Prospecting')
                               OR r.new_value IN ('Qualification', 'Prospecting')) AS alias_value,
    r.synced_ts > r.edit_ts + INTERVAL 30 DAY AS late_row
  FROM rows r LEFT JOIN opportunities o ON o.opportunity_id = r.opportunity_id
  LEFT JOIN sales_users u ON u.user_id = o.owner_id)"""

HISTORY_QUARANTINE_SQL = _FLAGS + """
SELECT history_id, CAST(copies AS BIGINT) AS copies, missing_deal, bad_stage, null_stage,
       NOT (missing_deal OR bad_stage OR null_stage) AS valid
FROM flags"""

HISTORY_QUALITY_SUMMARY_SQL = _FLAGS + """,
t AS (SELECT COUNT(*) AS n, SUM(copies) - COUNT(*) AS duplicate_rows,
        COUNT(*) FILTER (WHERE missing_deal) AS missing_deal, COUNT(*) FILTER (WHERE bad_stage) AS bad_stage,
        COUNT(*) FILTER (WHERE null_stage) AS null_stage, COUNT(*) FILTER (WHERE missing_owner) AS missing_owner,
        COUNT(*) FILTER (WHERE alias_value) AS alias_value, COUNT(*) FILTER (WHERE late_row) AS late_rows
      FROM flags)
SELECT c AS "check", CAST(v AS BIGINT) AS rows, v / n AS share FROM t,
  (VALUES ('duplicate_rows', duplicate_rows), ('missing_deal', missing_deal), ('bad_stage', bad_stage),
          ('null_stage', null_stage), ('missing_owner', missing_owner), ('alias_value', alias_value),
          ('late_rows', late_rows)) AS x(c, v)"""

EDIT_HOTSPOTS_SQL = """
WITH per AS (SELECT opportunity_id, COUNT(DISTINCT history_id) AS edits FROM stage_history GROUP BY 1),
tot AS (SELECT SUM(edits) AS total FROM per)
SELECT CAST(rank AS INTEGER) AS rank, opportunity_id, CAST(edits AS BIGINT) AS edits, edits / total AS share
FROM (SELECT per.*, row_number() OVER (ORDER BY edits DESC, opportunity_id) AS rank FROM per), tot
WHERE rank <= 20"""

EXPORT_LOG_RECONCILIATION_SQL = f"""
WITH {sql.export_rows_cte(False)},
e AS (SELECT opportunity_id, date_trunc('minute', edit_ts) AS ts, field_event AS field, old_value, new_value, COUNT(*) AS n
      FROM export_rows GROUP BY ALL),
l AS (SELECT opportunity_id, date_trunc('minute', edit_ts) AS ts, field, old_value, new_value,
             COUNT(DISTINCT history_id) AS n
      FROM stage_history WHERE opportunity_id IN (SELECT opportunity_id FROM e) GROUP BY ALL)
SELECT CAST(year(COALESCE(e.ts, l.ts)) AS INTEGER) AS year, CAST(month(COALESCE(e.ts, l.ts)) AS INTEGER) AS month,
       COALESCE(e.field, l.field) AS field, CAST(COALESCE(SUM(e.n), 0) AS BIGINT) AS export_rows,
       CAST(COALESCE(SUM(l.n), 0) AS BIGINT) AS log_rows,
       CAST(SUM(CASE WHEN e.n IS NULL OR l.n IS NULL THEN 0 ELSE least(e.n, l.n) END) AS BIGINT) AS matched
FROM e FULL JOIN l ON e.opportunity_id = l.opportunity_id AND e.ts = l.ts
  AND COALESCE(e.field, chr(1)) = COALESCE(l.field, chr(1)) AND COALESCE(e.old_value, chr(1)) = COALESCE(l.old_value, chr(1))
  AND COALESCE(e.new_value, chr(1)) = COALESCE(l.new_value, chr(1)) GROUP BY ALL"""
