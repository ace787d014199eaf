"""Stored and published rates against the log as it stands now.

History rows reach the backup late, so a report that was right on its day is
not right for ever. These jobs show what late rows changed and bring stored
records in line with the log.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from funnelspark.funnel import DEFAULT_FUNNEL, Funnel
from funnelspark.functions.numeric import safe_ratio, truncate_rate
from funnelspark.operators.rates import by_deal, membership_counts, stage_grid, stage_touches, touch_rows, window_memberships, window_table
from funnelspark.plans import clean_sql as sql
from funnelspark.plans import defaults
from funnelspark.plans.conversion import (cleaned_stage_rows, deal_groups, report_windows, scan_bounds,
                                          weekly_as_of_dates)
from funnelspark.plans.publish import RATE_RECORD_COLUMNS, STORED_KEY
from funnelspark.session import checkpoint_dir, scratch_path
from funnelspark.sources.delivery import deliver
from funnelspark.sources.records import Transport, flatten_record_pages
from funnelspark.sources.tables import Tables


# ---- late rows -----------------------------------------------------------------------
def late_row_restatement(spark: SparkSession, data_dir: str, as_of=defaults.AS_OF, weeks: int = defaults.WEEKS,
                         funnel: Funnel = DEFAULT_FUNNEL) -> DataFrame:
    """Each weekly report as it was first run, on rows synced by its as-of date, and as it is now.

    Both versions come from one pass: for every deal, stage and day the reduced log
    keeps the first date on which the backup knew of a touch and of a move forward. A report
    saw them if that date is not after its own.
    """
    tables, dates = Tables(spark, data_dir), weekly_as_of_dates(as_of, weeks)
    rows = cleaned_stage_rows(tables, funnel, *scan_bounds(dates), carry=("synced_ts",))
    rows = rows.withColumn("known", F.to_date("synced_ts"))
    touches = touch_rows(rows, funnel, carry=("known",)).groupBy("opportunity_id", "rank", "d", "due").agg(
        F.min(F.when(F.col("touch"), F.col("known"))).alias("touched"),
        F.min(F.when(F.col("adv"), F.col("known"))).alias("moved"))
    windows = window_table(spark, report_windows(dates))
    # the windows are as many as the parameters say
    met = by_deal(touches).join(deal_groups(tables, None), "opportunity_id").join(
        F.broadcast(windows), F.col("d").between(F.col("start"), F.col("as_of")))
    in_cohort = F.col("touched").isNotNull() & (F.col("d") <= F.col("cohort_end"))
    in_extract = F.col("moved").isNotNull() & (F.col("due") <= F.col("as_of"))
    flags = met.groupBy("opportunity_id", "rank", "as_of").agg(
        F.bool_or(in_cohort).alias("member"), F.bool_or(in_extract).alias("converted"),
        F.bool_or(in_cohort & (F.col("touched") <= F.col("as_of"))).alias("first_member"),
        F.bool_or(in_extract & (F.col("moved") <= F.col("as_of"))).alias("first_converted"))
    counts = flags.groupBy("as_of", "rank").agg(
        F.count_if(F.col("first_member") & F.col("first_converted")).alias("first_numerator"),
        F.count_if("first_member").alias("first_denominator"),
        F.count_if(F.col("member") & F.col("converted")).alias("numerator"), F.count_if("member").alias("denominator"))
    names = ("first_numerator", "first_denominator", "numerator", "denominator")
    filled = stage_grid(windows.select("as_of"), funnel).join(counts, ["as_of", "rank"], "left").fillna(0, names)
    first_num, first_den, num, den = map(F.col, names)
    return filled.select(
        F.col("as_of").alias("ToDate"), F.col("stage").alias("FromStage"), first_num, first_den,
        safe_ratio(first_num, first_den).alias("first_rate"), num, den, safe_ratio(num, den).alias("rate"),
        ((first_num != num) | (first_den != den)).alias("restated"))


# ---- stored records --------------------------------------------------------------------
def stored_windows(records: DataFrame, funnel: Funnel = DEFAULT_FUNNEL) -> DataFrame:
    """The report window of every date that stored records end on, as the rate kernel takes it."""
    ends = records.where(F.col("from_stage").isin(funnel.reported_stages)).select(F.col("to_date").alias("as_of")).dropna()
    window = F.struct("as_of", F.add_months("as_of", -12).alias("start"), F.add_months("as_of", -3).alias("cohort_end"))
    return ends.distinct().select(F.unix_date("as_of").alias("wid"), window.alias("w")).select("wid", "w", "w.*")


def recomputed_rates(spark: SparkSession, data_dir: str, records: DataFrame, funnel: Funnel = DEFAULT_FUNNEL) -> DataFrame:
    """Counts behind the reports of all stored dates, from one scan of the log.

    The windows are a table like in a backfill, but taken from the records; there is one per
    date at most, so the calendar bounds it. Only its first and last date are read here, for
    the filter that goes to the scan.
    """
    windows = stored_windows(records, funnel)
    first, last = windows.agg(F.min("start"), F.max("as_of")).first()
    midnight = dt.time()
    start, end = (dt.datetime.combine(day or dt.date(1970, 1, 1), midnight) for day in (first, last))
    tables = Tables(spark, data_dir)
    touches = by_deal(stage_touches(cleaned_stage_rows(tables, funnel, start, end, False), funnel))
    members = window_memberships(touches.join(deal_groups(tables, None), "opportunity_id"), windows)
    counts = membership_counts(members, windows)
    return counts.select(F.col("w.as_of").alias("to_date"), funnel.stage_name_of_rank(F.col("rank")).alias("from_stage"),
                         F.col("numerator").alias("new_numerator"), F.col("denominator").alias("new_denominator"))


def resynced_records(spark: SparkSession, data_dir: str, records: DataFrame, funnel: Funnel = DEFAULT_FUNNEL) -> DataFrame:
    """Every stored record with corrected values, its ``status`` and whether it is a ``rerun`` to drop.

    Of records equal in (to_date, report_date, from_stage) the latest stays, on a tie the one with the
    smallest id. Records of other stages keep their values.
    """
    latest = Window.partitionBy(*STORED_KEY).orderBy(F.col("created_ts").desc(), "id")
    reported = F.col("from_stage").isin(funnel.reported_stages) & F.col("to_date").isNotNull()
    rows = (records.withColumn("rerun", F.row_number().over(latest) > 1)
            .join(recomputed_rates(spark, data_dir, records, funnel), ["to_date", "from_stage"], "left"))
    num, den = (F.coalesce(c, F.lit(0)) for c in ("new_numerator", "new_denominator"))
    new = {"from_date": F.add_months("to_date", -12), "numerator": num, "denominator": den,
           "conversion_rate": truncate_rate(safe_ratio(num, den))}
    same = F.lit(True)
    for name, value in new.items():
        same = same & F.col(name).eqNullSafe(value)
    return rows.select(
        *(F.when(reported, new[c]).otherwise(F.col(c)).alias(c) if c in new else F.col(c) for c in RATE_RECORD_COLUMNS),
        F.when(reported & ~same, "corrected").otherwise("unchanged").alias("status"), "rerun")


def stored_rates_resync(spark: SparkSession, data_dir: str, records: DataFrame | None = None,
                        path: str | None = None) -> DataFrame:
    """Bring every stored rate record in line with the log and return the kept ones with their status.

    Writes the new version of the records to ``path``/records and the dropped reruns to
    ``path``/reruns. ``records`` are the stored ones unless given; run on its own output, the job
    drops and corrects nothing.
    """
    path = path or scratch_path(spark, "resynced-rates")
    checkpoint_dir(spark)
    records = Tables(spark, data_dir).rate_records if records is None else records
    rows = resynced_records(spark, data_dir, records).checkpoint()
    rows.where("rerun").select(*RATE_RECORD_COLUMNS).write.parquet(f"{path}/reruns")
    kept = rows.where("not rerun").drop("rerun")
    kept.select(*RATE_RECORD_COLUMNS).write.parquet(f"{path}/records")
    return kept


# ---- record service --------------------------------------------------------------------
def rate_changes(target: DataFrame, service: DataFrame) -> DataFrame:
    """What to send so that a service's records equal the target: ``id, action, rate``.

    ``target`` has ``id, rate``; ``service`` has ``id, rate`` with repeated ids where it lists a
    record twice. A record that equals the target in every listing is left alone.
    """
    listed = service.where("id is not null").groupBy("id").agg(
        F.min("rate").alias("least"), F.max("rate").alias("most"), F.bool_or(F.col("rate").isNull()).alias("has_null"),
        F.lit(True).alias("listed"))
    both = target.withColumn("wanted", F.lit(True)).join(listed, "id", "full")
    same = F.when(F.col("rate").isNull(), F.col("most").isNull()).otherwise(
        ~F.col("has_null") & (F.col("least") == F.col("rate")) & (F.col("most") == F.col("rate")))
    action = F.when(F.col("listed").isNull(), "create").when(F.col("wanted").isNull(), "delete").when(~same, "update")
    return both.select("id", action.alias("action"), "rate").where("action is not null")


def service_rates_sync(spark: SparkSession, data_dir: str, transport: Transport, attempts: int = 3,
                       service: DataFrame | None = None, journal: str | None = None,
                       path: str | None = None) -> DataFrame:
    """Bring the record service in line with the corrected stored rates; one row per record sent.

    Refused records are sent again until ``attempts`` are used up. ``service`` holds its records as
    :func:`flatten_record_pages` gives them, by default those of all stored pages. Writes
    the statuses and the service's new records below ``path``. Started again with the ``journal``
    of a run that broke off, the job goes on without resending what was accepted.
    """
    checkpoint_dir(spark)
    path = path or scratch_path(spark, "service-sync")
    journal = journal or f"{path}/journal"
    if service is None:
        service = flatten_record_pages(Tables(spark, data_dir).rate_record_pages)
    target = stored_rates_resync(spark, data_dir, path=f"{path}/stored").select("id", F.col("conversion_rate").alias("rate"))
    changes = rate_changes(target, service.select(F.col("Id").alias("id"), F.col("ConversionRate__c").alias("rate"))).checkpoint()
    sent, left = None, changes
    for attempt in range(1, attempts + 1):
        deliver(left, transport, journal, attempt).write.parquet(f"{path}/attempts/{attempt}")
        answers = spark.read.parquet(f"{path}/attempts/{attempt}")
        sent = answers if sent is None else sent.unionAll(answers)
        left = changes.join(answers.where("status != 'success'"), "id", "left_semi")
        if left.isEmpty():
            break
    last = sent.groupBy("id").agg(F.max(F.struct("attempt", "status")).alias("last"))
    changes.join(last, "id").select("id", "action", "rate", F.col("last.attempt").alias("attempts"), "last.status") \
           .write.parquet(f"{path}/statuses")
    statuses = spark.read.parquet(f"{path}/statuses")
    accepted = statuses.where("status = 'success'")
    untouched = service.join(accepted.select(F.col("id").alias("Id")), "Id", "left_anti").select("Id", "ConversionRate__c")
    now = accepted.where("action != 'delete'").select(F.col("id").alias("Id"), F.col("rate").alias("ConversionRate__c"))
    untouched.unionAll(now).write.parquet(f"{path}/service")
    return statuses


# ---- SQL statements of the default jobs (independent references for tests) ----------------
LATE_ROW_RESTATEMENT_SQL = f"""
WITH {sql.clean_cte()},
known AS (SELECT history_id, min(synced_ts) AS synced_ts FROM stage_history GROUP BY history_id),
weeks AS ({sql.weekly_as_of(defaults.AS_OF.isoformat(), defaults.WEEKS)}),
seen AS (SELECT w.as_of, r.*, k.synced_ts < CAST(w.as_of AS TIMESTAMP) + INTERVAL 1 DAY AS early,
                r.edit_date <= w.as_of - INTERVAL 3 MONTH AS mature
         FROM weeks w JOIN ranked r ON r.edit_ts BETWEEN w.as_of - INTERVAL 12 MONTH AND CAST(w.as_of AS TIMESTAMP)
         JOIN known k USING (history_id)),
stages AS (SELECT stage FROM funnel WHERE rnk BETWEEN 1 AND 6),
deals AS (SELECT e.as_of, s.stage, e.opportunity_id, bool_or(e.mature) AS member, bool_or(e.mature AND e.early) AS first_member,
                 bool_or(e.old_value = s.stage AND e.new_rank > e.old_rank) IS TRUE AS moved,
                 bool_or(e.old_value = s.stage AND e.new_rank > e.old_rank AND e.early) IS TRUE AS first_moved
          FROM seen e JOIN stages s ON s.stage IN (e.old_value, e.new_value) GROUP BY ALL),
counts AS (SELECT w.as_of, s.stage, COUNT(*) FILTER (WHERE first_member AND first_moved) AS fn,
                  COUNT(*) FILTER (WHERE first_member) AS fd, COUNT(*) FILTER (WHERE member AND moved) AS n,
                  COUNT(*) FILTER (WHERE member) AS d
           FROM weeks w JOIN stages s ON TRUE LEFT JOIN deals USING (as_of, stage) GROUP BY ALL)
SELECT as_of AS ToDate, stage AS FromStage, fn AS first_numerator, fd AS first_denominator,
       CASE WHEN fd = 0 THEN 0.0 ELSE fn / fd END AS first_rate, n AS numerator, d AS denominator,
       CASE WHEN d = 0 THEN 0.0 ELSE n / d END AS rate, fn <> n OR fd <> d AS restated FROM counts"""

STORED_RATES_RESYNC_SQL = sql.rate_sql("SELECT DISTINCT to_date AS as_of FROM rate_records", """
SELECT r.id, CAST(COALESCE(x.start, r.from_date) AS DATE) AS from_date, r.to_date, r.report_date, r.from_stage, r.to_stage,
       CASE WHEN x.stage IS NULL THEN r.conversion_rate WHEN x.den = 0 THEN 0.0
            ELSE (10000 * x.num // x.den) / 10000 END AS conversion_rate,
       COALESCE(x.num, r.numerator) AS numerator, COALESCE(x.den, r.denominator) AS denominator, r.created_ts,
       CASE WHEN x.stage IS NULL OR (x.start IS NOT DISTINCT FROM r.from_date AND x.num IS NOT DISTINCT FROM r.numerator
                 AND x.den IS NOT DISTINCT FROM r.denominator AND r.conversion_rate IS NOT DISTINCT FROM
                 (CASE WHEN x.den = 0 THEN 0.0 ELSE (10000 * x.num // x.den) / 10000 END)) THEN 'unchanged'
            ELSE 'corrected' END AS status
FROM (SELECT * FROM rate_records QUALIFY row_number() OVER (
        PARTITION BY to_date, report_date, from_stage ORDER BY created_ts DESC, id) = 1) r
LEFT JOIN result x ON x.as_of = r.to_date AND x.stage = r.from_stage""")
