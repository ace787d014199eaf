"""Structured Streaming jobs over the arriving history log.

The backup log lands as Parquet files in a folder, in load (``synced_ts``)
order. Each job keeps its progress and state under a checkpoint folder, so a
restart resumes exactly where the last committed batch ended.

Results are published per micro-batch into ``<out>/batch_id=<n>`` folders:
rewriting the folder of a replayed batch replaces it, so a batch that is run
again after a failure never double-counts. Readers take the newest batch
(:func:`read_latest_batch`) or, for keyed upserts, the newest row per key
across batches (:func:`read_upserted`).

State stays in Spark's state store; at cluster scale the RocksDB provider keeps
it on local disk instead of the JVM heap (:func:`use_rocksdb_state`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from funnelspark.funnel import DEFAULT_FUNNEL, Funnel
from funnelspark.operators.clean import apply_clean_rules, filter_history
from funnelspark.operators.sequence import first_per_key
from funnelspark.plans import defaults
from funnelspark.plans.clean_sql import report_sql
from funnelspark.functions.dates import shift_months
from funnelspark.operators.rates import touch_rows
from funnelspark.plans.conversion import _grid, deal_groups, report_rows, report_windows, scan_bounds
from funnelspark.session import checkpoint_dir
from funnelspark.sources.tables import STAGE_HISTORY, Tables

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Use the RocksDB state store unless the session already names a provider."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB_PROVIDER)


def history_stream(spark: SparkSession, landing_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """The landing folder as a stream with the declared history schema.

    Files are taken oldest first, as many per micro-batch as Spark takes by itself
    unless ``files_per_batch`` says otherwise.
    """
    reader = spark.readStream.schema(STAGE_HISTORY).option("latestFirst", "false")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_dir)


def _batch_path(out_dir: str, batch_id: int) -> str:
    return f"{out_dir.rstrip('/')}/batch_id={batch_id}"


def publish_batch(df: DataFrame, out_dir: str, batch_id: int) -> None:
    """Write one micro-batch's output to its own folder (replays overwrite it)."""
    df.write.mode("overwrite").parquet(_batch_path(out_dir, batch_id))


def read_latest_batch(spark: SparkSession, out_dir: str) -> DataFrame:
    """The newest published batch of a job that republishes its whole result."""
    all_batches = spark.read.parquet(out_dir)
    newest = all_batches.agg(F.max("batch_id").alias("batch_id"))
    return all_batches.join(newest, "batch_id").drop("batch_id")


def read_upserted(spark: SparkSession, out_dir: str, key: str, order: tuple[str, ...],
                  values: tuple[str, ...]) -> DataFrame:
    """The newest row per key over all upsert batches (merge on read)."""
    rows = spark.read.parquet(out_dir)
    return first_per_key(rows, values, key=key, order=order, last=True)


def _start(writer, checkpoint: str, available_now: bool, trigger_seconds: int) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else \
        writer.trigger(processingTime=f"{trigger_seconds} seconds")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


# ---- jobs --------------------------------------------------------------------------------
def history_dedup_stream(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint: str,
                         available_now: bool = True, trigger_seconds: int = 60) -> StreamingQuery:
    """Emit each history id once, on first arrival, appending to a Parquet table.

    The de-duplication state holds every id seen, so a copy is dropped however
    late it arrives; the file sink commits each batch exactly once.
    """
    use_rocksdb_state(spark)
    rows = history_stream(spark, landing_dir).dropDuplicates(["history_id"])
    writer = rows.writeStream.format("parquet").option("path", out_dir).outputMode("append")
    return _start(writer, checkpoint, available_now, trigger_seconds)


def monthly_stage_counts_stream(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint: str,
                                funnel: Funnel = DEFAULT_FUNNEL, available_now: bool = True,
                                trigger_seconds: int = 60) -> StreamingQuery:
    """Running distinct-row counts per edit month and new value.

    Rows are bucketed by their edit time, so a row synced months late is added
    to its own month; repeated ids are dropped before counting.
    """
    use_rocksdb_state(spark)
    rows = (history_stream(spark, landing_dir)
            .filter((F.col("field") == funnel.stage_field) & F.col("new_value").isNotNull())
            .dropDuplicates(["history_id"]))
    counts = rows.groupBy(F.year("edit_ts").alias("year"), F.month("edit_ts").alias("month"),
                          "new_value").agg(F.count(F.lit(1)).alias("count"))
    writer = counts.writeStream.outputMode("complete").foreachBatch(
        lambda df, batch_id: publish_batch(df, out_dir, batch_id))
    return _start(writer, checkpoint, available_now, trigger_seconds)


def weekly_stage_entries_stream(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint: str,
                                funnel: Funnel = DEFAULT_FUNNEL, available_now: bool = True,
                                trigger_seconds: int = 60) -> StreamingQuery:
    """Distinct deals entering each (canonical) stage per Monday-based edit week."""
    use_rocksdb_state(spark)
    rows = (history_stream(spark, landing_dir)
            .filter((F.col("field") == funnel.stage_field) & F.col("new_value").isNotNull())
            .select(F.to_date(F.date_trunc("week", F.col("edit_ts"))).alias("week_start"),
                    funnel.canonical(F.col("new_value")).alias("stage"), "opportunity_id")
            .dropDuplicates(["week_start", "stage", "opportunity_id"]))
    counts = rows.groupBy("week_start", "stage").agg(F.count(F.lit(1)).alias("entries"))
    writer = counts.writeStream.outputMode("complete").foreachBatch(
        lambda df, batch_id: publish_batch(df, out_dir, batch_id))
    return _start(writer, checkpoint, available_now, trigger_seconds)


def deal_latest_stage_stream(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint: str,
                             funnel: Funnel = DEFAULT_FUNNEL, available_now: bool = True,
                             trigger_seconds: int = 60) -> StreamingQuery:
    """Upsert each deal's latest logged stage (by edit time, then id).

    The streaming aggregate keeps the newest row per deal; each batch writes
    only the deals it changed, and readers merge batches with
    :func:`read_upserted`. A late row older than the stored one leaves the
    aggregate unchanged.
    """
    use_rocksdb_state(spark)
    latest = (history_stream(spark, landing_dir)
              .filter(F.col("field") == funnel.stage_field)
              .groupBy("opportunity_id")
              .agg(F.max(F.struct("edit_ts", "history_id", "new_value")).alias("l")))
    rows = latest.select("opportunity_id", F.col("l.new_value").alias("stage"), "l.edit_ts",
                         "l.history_id")
    writer = rows.writeStream.outputMode("update").foreachBatch(
        lambda df, batch_id: publish_batch(df, out_dir, batch_id))
    return _start(writer, checkpoint, available_now, trigger_seconds)


def read_deal_latest_stage(spark: SparkSession, out_dir: str) -> DataFrame:
    """The keyed table of latest stages: the newest upsert per deal over all batches."""
    rows = read_upserted(spark, out_dir, "opportunity_id", ("edit_ts", "history_id"), ("stage",))
    return rows.select("opportunity_id", "stage", "edit_ts", "history_id")


def compact_deal_latest_stage(spark: SparkSession, out_dir: str, target: str) -> DataFrame:
    """Merge all upsert batches into one keyed table written as a new version at ``target``.

    Readers of the compacted table no longer scan every batch; the merge is one
    map-side-combined aggregation per deal. ``target`` must be a new path.
    """
    merged = read_deal_latest_stage(spark, out_dir)
    merged.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


def conversion_report_stream(spark: SparkSession, landing_dir: str, data_dir: str, out_dir: str,
                             checkpoint: str, as_of=defaults.AS_OF, report_date=defaults.REPORT_DATE,
                             funnel: Funnel = DEFAULT_FUNNEL, available_now: bool = True,
                             trigger_seconds: int = 60) -> StreamingQuery:
    """Keep the six-row report for a fixed as-of date current as history arrives.

    Every arriving edit of the extract (deals and users are static tables
    under ``data_dir``) becomes stage touches, each already known to fall in
    the fixed cohort period or to be a forward move. The streaming state lets
    each (deal, stage) through once as a cohort member, once as converted and once as
    either of them, so deals that are both number members + converted - either.
    Each micro-batch adds what is new in it to the previous counts and publishes the six rows under
    ``<out>/batch_id=<n>``; a replayed batch recomputes the same changes from
    the committed state, so nothing is lost or counted twice. Late rows count
    when they arrive and repeated ids change nothing. Work per batch grows with
    the batch, not with the history.
    """
    use_rocksdb_state(spark)
    tables = Tables(spark, data_dir)
    start_ts, end_ts, excl = scan_bounds([as_of])
    start, cohort_end = start_ts.date(), shift_months(as_of, -3)
    rows = filter_history(history_stream(spark, landing_dir), funnel.history_fields, start_ts, end_ts, excl)
    rows = apply_clean_rules(rows.select("opportunity_id", "edit_ts", "field", "old_value", "new_value"),
                             tables.sales_users, funnel)
    rows = rows.join(deal_groups(tables, None), "opportunity_id", "left_semi")
    touches = touch_rows(rows, funnel).select(
        "opportunity_id", "rank",
        (F.col("touch") & F.col("d").between(F.lit(start), F.lit(cohort_end))).alias("member"),
        F.col("adv").alias("converted"))
    flags = F.array(F.when(F.col("member"), "member"), F.when(F.col("converted"), "converted"),
                    F.when(F.col("member") | F.col("converted"), "either"))
    changes = (touches.select("opportunity_id", "rank", F.explode(F.array_compact(flags)).alias("flag"))
               .dropDuplicates(["opportunity_id", "rank", "flag"]))
    grid = _grid(spark, report_windows([as_of]), funnel).select("w", "rank", "stage", "label")
    checkpoint_dir(spark)

    counts_dir = f"{checkpoint.rstrip('/')}/counts"

    def process(batch: DataFrame, batch_id: int) -> None:
        members, converted, either = (F.count_if(F.col("flag") == f) for f in ("member", "converted", "either"))
        delta = batch.groupBy("rank").agg(members.alias("d_den"), (members + converted - either).alias("d_num"))
        try:
            earlier = spark.read.parquet(counts_dir).filter(F.col("batch_id") < batch_id)
            newest = earlier.agg(F.max("batch_id").alias("batch_id"))
            prev = earlier.join(newest, "batch_id").select("rank", "denominator", "numerator")
        except Exception as exc:
            if "PATH_NOT_FOUND" not in str(exc) and "UNABLE_TO_INFER_SCHEMA" not in str(exc):
                raise
            prev = spark.createDataFrame([], "rank int, denominator long, numerator long")
        counts = (grid.join(prev, "rank", "left").join(delta, "rank", "left")
                  .select("w", "rank", "stage", "label",
                          (F.coalesce("denominator", F.lit(0)) + F.coalesce("d_den", F.lit(0)))
                          .cast("bigint").alias("denominator"),
                          (F.coalesce("numerator", F.lit(0)) + F.coalesce("d_num", F.lit(0)))
                          .cast("bigint").alias("numerator")))
        counts = counts.checkpoint(eager=True)
        publish_batch(counts.select("rank", "denominator", "numerator"), counts_dir, batch_id)
        publish_batch(report_rows(counts, report_date), out_dir, batch_id)

    writer = changes.writeStream.outputMode("append").foreachBatch(process)
    return _start(writer, checkpoint, available_now, trigger_seconds)


# ---- SQL statements of the final results (independent references for tests) --------------
HISTORY_DEDUP_STREAM_SQL = "SELECT DISTINCT * FROM stage_history"

MONTHLY_STAGE_COUNTS_STREAM_SQL = """
SELECT CAST(year(edit_ts) AS INTEGER) AS year, CAST(month(edit_ts) AS INTEGER) AS month, new_value,
       CAST(COUNT(DISTINCT history_id) AS BIGINT) AS count
FROM stage_history WHERE field = 'StageName' AND new_value IS NOT NULL GROUP BY ALL"""

WEEKLY_STAGE_ENTRIES_STREAM_SQL = """
SELECT CAST(date_trunc('week', edit_ts) AS DATE) AS week_start,
       CASE new_value WHEN 'Qualification' THEN 'Qualified' WHEN 'Prospecting' THEN 'Prospect'
            ELSE new_value END AS stage,
       CAST(COUNT(DISTINCT opportunity_id) AS BIGINT) AS entries
FROM stage_history WHERE field = 'StageName' AND new_value IS NOT NULL GROUP BY ALL"""

DEAL_LATEST_STAGE_STREAM_SQL = """
SELECT opportunity_id, first(new_value ORDER BY edit_ts DESC, history_id DESC) AS stage,
       max(edit_ts) AS edit_ts, max_by(history_id, (edit_ts, history_id)) AS history_id
FROM stage_history WHERE field = 'StageName' GROUP BY opportunity_id"""

CONVERSION_REPORT_STREAM_SQL = report_sql(defaults.AS_OF.isoformat(), defaults.REPORT_DATE.isoformat())
