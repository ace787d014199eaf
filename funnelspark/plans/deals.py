"""Deal-level jobs over the whole cleaned history: paths, snapshots, closes,
regressions, reopenings, time in stage and stage transitions.

Jobs with a result per deal, stage or period reduce the log first and join the deals to
what is left. A deal's first, last or previous row is an algebraic aggregate (``min``/``max`` of
an ordered struct, combined map-side), so the deal that floods the log never lands whole
in one task. Jobs that return every edit join it to the deals by
:func:`funnelspark.operators.joins.spread_join`.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from funnelspark.funnel import DEFAULT_FUNNEL, Funnel
from funnelspark.functions.dates import as_date, fiscal_quarter_label, fiscal_year, ts_lit
from funnelspark.functions.numeric import safe_ratio
from funnelspark.operators.chain import absorbing_chain, move_counts
from funnelspark.operators.clean import (clean_edits, clean_history, clean_history_columns, filter_history,
                                         is_midnight)
from funnelspark.operators.joins import owned_deals
from funnelspark.operators.rates import by_deal, membership_counts, stage_touches, window_memberships
from funnelspark.operators.sequence import (daily_moves, days_before_edits, first_per_key, ordered_rows,
                                            weighted_quantiles)
from funnelspark.operators.transitions import expand_skipped_stages
from funnelspark.plans import clean_sql as sql
from funnelspark.plans import defaults
from funnelspark.session import checkpoint_dir
from funnelspark.sources.tables import Tables


# ---- inputs -------------------------------------------------------------------------
def clean_history_job(spark: SparkSession, data_dir: str, as_of=defaults.AS_OF,
                      funnel: Funnel = DEFAULT_FUNNEL) -> DataFrame:
    """The cleaned 12-month stage-transition extract for one as-of date."""
    t = Tables(spark, data_dir)
    return clean_history_columns(clean_history(t.stage_history, t.opportunities, t.sales_users,
                                               funnel, as_of=as_of))


def logged_changes(spark: SparkSession, data_dir: str, funnel: Funnel = DEFAULT_FUNNEL, **options) -> DataFrame:
    """Cleaned rows of the stage field for all deals; see :func:`clean_edits` for the options."""
    t = Tables(spark, data_dir)
    return clean_edits(t.stage_history, t.sales_users, funnel, (funnel.stage_field,), **options)


def of_known_deals(spark: SparkSession, data_dir: str, rows: DataFrame, columns: tuple[str, ...] = ()) -> DataFrame:
    """Rows of New Business deals with a known owner, and the named deal columns."""
    t = Tables(spark, data_dir)
    deals = owned_deals(t.opportunities, t.sales_users, extra=columns).select("opportunity_id", *columns)
    return rows.join(deals, "opportunity_id")


def stage_changes(spark: SparkSession, data_dir: str, funnel: Funnel = DEFAULT_FUNNEL,
                  deal_columns: tuple[str, ...] = ()) -> DataFrame:
    """Cleaned rows of the stage field over all edits."""
    t = Tables(spark, data_dir)
    return clean_history(t.stage_history, t.opportunities, t.sales_users, funnel,
                         fields=(funnel.stage_field,), deal_columns=deal_columns)


def with_ranks(df: DataFrame, funnel: Funnel = DEFAULT_FUNNEL) -> DataFrame:
    return df.withColumns({"old_rank": funnel.rank(F.col("old_value")).cast("int"),
                           "new_rank": funnel.rank(F.col("new_value")).cast("int")})


# ---- time in stage ----------------------------------------------------------------------
def days_in_stage(spark: SparkSession, data_dir: str, funnel: Funnel = DEFAULT_FUNNEL) -> DataFrame:
    """Every cleaned history row with the days charged to the stage it left."""
    t = Tables(spark, data_dir)
    days = days_before_edits(filter_history(t.stage_history, funnel.history_fields))
    rows = clean_history(t.stage_history, t.opportunities, t.sales_users, funnel, by_edit=days)
    return rows.select("history_id", "opportunity_id", "field", "old_value", "new_value", "edit_ts",
                       F.coalesce("days", F.lit(0)).cast("int").alias("days_in_stage"))


def deal_moves(spark: SparkSession, data_dir: str, funnel: Funnel = DEFAULT_FUNNEL, until=None) -> DataFrame:
    """Each deal's moves per date and pair of values, with the days spent before them."""
    t = Tables(spark, data_dir)
    edits = clean_edits(t.stage_history, t.sales_users, funnel, end_ts=until, dedup=True)
    edits = edits.withColumn("at_midnight", is_midnight(F.col("edit_ts")))
    moves = daily_moves(edits, ("old_value", "new_value", "at_midnight"), ("edit_ts", "history_id"))
    return of_known_deals(spark, data_dir, moves)


def duration_stats(moves: DataFrame, funnel: Funnel = DEFAULT_FUNNEL) -> DataFrame:
    """rows, floor(mean) and floor(sample stdev) of days per reported stage left."""
    n, total, squares = (F.col(c).cast("double") for c in ("rows", "_sum", "_squares"))
    stats = (moves.groupBy(F.col("old_value").alias("stage"))
             .agg(F.sum("rows").alias("rows"), F.sum("days").alias("_sum"),
                  F.sum(F.col("days") * F.col("days")).alias("_squares")))
    grid = (moves.sparkSession.range(1)
            .select(F.explode(funnel.reported_array()).alias("s")).select("s.rank", "s.stage"))
    deviation = F.sqrt(F.greatest((squares - total * total / n) / (n - 1), F.lit(0.0)))
    return grid.join(stats, "stage", "left").select(
        "rank", "stage", F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
        F.floor(F.try_divide(F.col("_sum"), F.col("rows"))).cast("int").alias("avg_days"),
        F.when(F.col("rows") >= 2, F.floor(F.round(deviation, 6))).cast("int").alias("stdev_days"))


def stage_duration_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and standard deviation of whole days in each reported stage."""
    return duration_stats(deal_moves(spark, data_dir)).select("stage", "rows", "avg_days", "stdev_days")


def _duration_quantiles(moves: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Median and 90th percentile of days: of the rows behind a move, all but the first took 0."""
    taken = F.array(F.struct("days", F.lit(1).alias("n")), F.struct(F.lit(0).alias("days"), (F.col("rows") - 1).alias("n")))
    rows = moves.select(*keys, F.explode(taken).alias("t")).select(*keys, "t.*")
    return weighted_quantiles(rows, keys, "days", "n", (0.5, 0.9)).select(
        *keys, "rows", F.col("q0").cast("int").alias("p50"), F.col("q1").cast("int").alias("p90"))


def stage_duration_quantiles(spark: SparkSession, data_dir: str, funnel: Funnel = DEFAULT_FUNNEL) -> DataFrame:
    """Median and 90th percentile of days in each reported stage."""
    q = _duration_quantiles(deal_moves(spark, data_dir, funnel).withColumnRenamed("old_value", "stage"), ("stage",))
    grid = spark.range(1).select(F.explode(funnel.reported_array()).alias("s")).select("s.stage")
    return grid.join(q, "stage", "left").select(
        "stage", F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"), "p50", "p90")


def stage_velocity_by_quarter(spark: SparkSession, data_dir: str, funnel: Funnel = DEFAULT_FUNNEL) -> DataFrame:
    """Median and 90th percentile of days in each reported stage, per fiscal quarter of
    the move out of it, to see whether deals speed up or slow down."""
    moves = deal_moves(spark, data_dir, funnel).where(F.col("old_value").isin(funnel.reported_stages))
    moves = moves.withColumn("fiscal_quarter", fiscal_quarter_label(F.col("edit_date")))
    return _duration_quantiles(moves.withColumnRenamed("old_value", "stage"), ("fiscal_quarter", "stage"))


# ---- paths, entries, snapshots -------------------------------------------------------------
def deal_stage_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each deal's ordered path of stage values, with its first value and time span."""
    paths = ordered_rows(logged_changes(spark, data_dir, dedup=True), ("old_value", "new_value"))
    return of_known_deals(spark, data_dir, paths).select(
        "opportunity_id", F.col("path")[0]["old_value"].alias("first_value"), F.col("path.new_value").alias("path"),
        F.size("path").cast("bigint").alias("transitions"), F.col("path")[0]["edit_ts"].alias("first_ts"),
        F.element_at("path", -1)["edit_ts"].alias("last_ts"))


def deal_stage_path_chunks(spark: SparkSession, data_dir: str, chunk_size: int = 1000) -> DataFrame:
    """Each deal's whole path, one row for at most ``chunk_size`` moves of one day.

    A deal's paths joined in (edit_date, chunk) order are its path. The order is found within
    a deal's day, so a busy deal is spread over its days, and deals are joined to the chunks.
    """
    order = Window.partitionBy("opportunity_id", "edit_date").orderBy("edit_ts", "history_id")
    rows = logged_changes(spark, data_dir, dedup=True).withColumn(
        "chunk", F.floor((F.row_number().over(order) - 1) / chunk_size).cast("int"))
    chunks = rows.groupBy("opportunity_id", "edit_date", "chunk").agg(
        F.sort_array(F.collect_list(F.struct("edit_ts", "history_id", "old_value", "new_value"))).alias("moves"))
    return of_known_deals(spark, data_dir, chunks).select(
        "opportunity_id", "edit_date", "chunk", F.col("moves")[0]["old_value"].alias("first_value"),
        F.col("moves.new_value").alias("path"), F.size("moves").cast("bigint").alias("transitions"),
        F.col("moves")[0]["edit_ts"].alias("first_ts"), F.element_at("moves", -1)["edit_ts"].alias("last_ts"))


def first_funnel_entry(spark: SparkSession, data_dir: str, funnel: Funnel = DEFAULT_FUNNEL) -> DataFrame:
    """When and in which stage each deal first entered the measured funnel (rank >= 1)."""
    rows = logged_changes(spark, data_dir, funnel).filter(
        funnel.rank(F.col("new_value")).between(1, funnel.last_rank))
    first = of_known_deals(spark, data_dir, first_per_key(rows, ("new_value",)))
    return first.select("opportunity_id", F.col("new_value").alias("entry_stage"),
                        F.col("edit_ts").alias("entry_ts"), "history_id")


def stage_as_of_snapshot(spark: SparkSession, data_dir: str, at=defaults.SNAPSHOT_TS) -> DataFrame:
    """Each deal's stage at moment ``at``, rebuilt from the change log."""
    last = first_per_key(logged_changes(spark, data_dir, end_ts=at), ("new_value",), last=True)
    return of_known_deals(spark, data_dir, last).select(
        "opportunity_id", F.col("new_value").alias("stage"), F.col("edit_ts").alias("since_ts"))


def weekly_stage_inventory(spark: SparkSession, data_dir: str, as_of=defaults.AS_OF,
                           weeks: int = defaults.WEEKS) -> DataFrame:
    """Deals per stage on each of ``weeks`` weekly dates (snapshots at 00:00).

    Instead of one snapshot per date, each deal's last row per week interval
    is found with one aggregation; a deal then adds +1 to its stage from that
    interval until its next non-empty interval (-1 there), and a running sum
    over the intervals gives every snapshot. Work grows with deals, not with
    deals x weeks.
    """
    t = as_date(as_of)
    dates = [t - dt.timedelta(days=7 * i) for i in range(weeks)][::-1]   # oldest first
    rows = logged_changes(spark, data_dir, end_ts=dt.datetime.combine(t, dt.time()))
    # interval i holds edits in (date_{i-1} 00:00, date_i 00:00]; interval 0 all earlier
    # edits. The dates are 7 days apart, so i = ceil(seconds after date_0 / one week),
    # clamped to [0, weeks): plain arithmetic inside generated code.
    # (days and time of day, so no time zone enters the arithmetic)
    ts = F.col("edit_ts")
    seconds = (F.datediff(F.to_date(ts), F.lit(dates[0])).cast("long") * 86400
               + F.hour(ts) * 3600 + F.minute(ts) * 60 + F.extract(F.lit("SECOND"), ts).cast("double"))
    idx = F.least(F.greatest(F.ceil(seconds / F.lit(7 * 86400)), F.lit(0)), F.lit(weeks - 1)).cast("int")
    last = of_known_deals(spark, data_dir, rows.groupBy("opportunity_id", idx.alias("i"))
                          .agg(F.max(F.struct("edit_ts", "history_id", "new_value")).alias("_l")))
    w = Window.partitionBy("opportunity_id").orderBy("i")
    spans = last.select("opportunity_id", "i", F.col("_l.new_value").alias("stage"),
                        F.coalesce(F.lead("i").over(w), F.lit(weeks)).alias("j"))
    deltas = spans.select("stage", F.explode(F.array(
        F.struct(F.col("i").alias("k"), F.lit(1).alias("d")),
        F.struct(F.col("j").alias("k"), F.lit(-1).alias("d")))).alias("e")) \
        .select("stage", "e.k", "e.d").filter(F.col("k") < weeks)
    per = deltas.groupBy("stage", "k").agg(F.sum("d").alias("d"))
    run = Window.partitionBy("stage").orderBy("k").rowsBetween(Window.unboundedPreceding, 0)
    counts = per.select("stage", "k", F.sum("d").over(run).alias("deals"))
    # expand each stage's counts to all later weeks up to its next change point
    nxt = Window.partitionBy("stage").orderBy("k")
    filled = counts.withColumn("k_end", F.coalesce(F.lead("k").over(nxt), F.lit(weeks)))
    date_arr = F.array(*[F.lit(d) for d in dates])
    out = filled.select("stage", "deals", F.explode(F.sequence(F.col("k"), F.col("k_end") - 1)).alias("k"))
    return (out.filter(F.col("deals") > 0)
            .select(F.element_at(date_arr, F.col("k") + 1).alias("as_of"), "stage",
                    F.col("deals").cast("bigint")))


def quarterly_stage_migration(spark: SparkSession, data_dir: str, first: str = defaults.FISCAL_QUARTERS[0],
                              last: str = defaults.FISCAL_QUARTERS[1]) -> DataFrame:
    """Where the deals of each stage at the start of a fiscal quarter stood at its end.

    Deals that never moved count too; ``from_stage`` is null for those without a stage at the
    start. One aggregation finds each deal's last row per quarter. Between two such rows
    the deal stays where it is, so deals are counted by pair of stages and span of quarters
    first, and only those counts are repeated for every quarter of the span.
    """
    start, end = (int(label[:4]) * 4 + int(label[5:]) - 1 for label in (first, last))
    # fiscal quarter q ends at the start of calendar quarter q, counted in quarters since year 0
    bound = dt.datetime(end // 4, 3 * (end % 4) + 1, 1)
    ts = F.col("edit_ts")
    # a snapshot at a quarter's first midnight still includes the edits of that moment
    day = F.add_months(F.date_sub(F.to_date(ts), F.when(is_midnight(ts), 1).otherwise(0)), 3)
    quarter = F.greatest(F.year(day) * 4 + F.quarter(day) - 1, F.lit(start - 1))
    rows = logged_changes(spark, data_dir, end_ts=bound)
    per_quarter = of_known_deals(spark, data_dir, rows.groupBy("opportunity_id", quarter.alias("q"))
                                 .agg(F.max(F.struct("edit_ts", "history_id", "new_value")).alias("last")))
    order = Window.partitionBy("opportunity_id").orderBy("q")
    spans = per_quarter.select(
        "q", F.coalesce(F.lead("q").over(order), F.lit(end + 1)).alias("until"),
        F.lag("last.new_value").over(order).alias("from_stage"), F.col("last.new_value").alias("to_stage"))
    counts = spans.groupBy("q", "until", "from_stage", "to_stage").agg(F.count(F.lit(1)).alias("n"))
    each = counts.select("*", F.explode(F.sequence("q", F.col("until") - 1)).alias("at")).where(F.col("at") >= start)
    period = F.concat(F.floor(F.col("at") / 4).cast("string"), F.lit("Q"), (F.col("at") % 4 + 1).cast("string"))
    came_from = F.when(F.col("at") == F.col("q"), F.col("from_stage")).otherwise(F.col("to_stage"))
    return (each.groupBy(period.alias("period"), came_from.alias("from_stage"), "to_stage")
            .agg(F.sum("n").alias("deals")))


# ---- closes, setbacks ----------------------------------------------------------------------
def close_rows(spark: SparkSession, data_dir: str, funnel: Funnel = DEFAULT_FUNNEL) -> DataFrame:
    rows = logged_changes(spark, data_dir, funnel).filter(
        F.col("new_value").isin(list(funnel.closed_stages)))
    first = of_known_deals(spark, data_dir, first_per_key(rows, ("new_value",)), ("created_ts", "owner_id"))
    return first.select(
        "opportunity_id", "owner_id", F.col("new_value").alias("outcome"), F.col("edit_ts").alias("closed_ts"),
        F.datediff(F.to_date("edit_ts"), F.to_date("created_ts")).cast("int").alias("days_to_close"),
        fiscal_quarter_label(F.to_date("edit_ts")).alias("fiscal_quarter"))


def time_to_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome and days from creation to the first close of each closed deal."""
    return close_rows(spark, data_dir).drop("owner_id")


def win_loss_by_fiscal_quarter(spark: SparkSession, data_dir: str,
                               funnel: Funnel = DEFAULT_FUNNEL) -> DataFrame:
    """Won, lost and deferred deals per fiscal quarter and owner, with the win rate."""
    won, lost, deferred = funnel.won_stage, funnel.lost_stages[0], funnel.lost_stages[1]
    out = (close_rows(spark, data_dir, funnel).groupBy("fiscal_quarter", "owner_id")
           .agg(F.count_if(F.col("outcome") == won).alias("won"),
                F.count_if(F.col("outcome") == lost).alias("lost"),
                F.count_if(F.col("outcome") == deferred).alias("deferred")))
    return out.withColumn("win_rate", safe_ratio(F.col("won"),
                                                 F.col("won") + F.col("lost") + F.col("deferred")))


def regressed_deals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deals with moves back to an earlier funnel stage: how often, first and last."""
    rows = with_ranks(logged_changes(spark, data_dir, dedup=True)).filter(F.col("new_rank") < F.col("old_rank"))
    return of_known_deals(spark, data_dir, rows.groupBy("opportunity_id").agg(
        F.count(F.lit(1)).alias("regressions"), F.min("edit_ts").alias("first_ts"),
        F.max("edit_ts").alias("last_ts")))


def reopened_deals(spark: SparkSession, data_dir: str, funnel: Funnel = DEFAULT_FUNNEL) -> DataFrame:
    """Deals that left a closed stage again, with the count and where they went first."""
    rows = logged_changes(spark, data_dir, funnel, dedup=True).filter(
        F.col("old_value").isin(list(funnel.closed_stages)))
    per_deal = rows.groupBy("opportunity_id").agg(
        F.count(F.lit(1)).alias("reopens"), F.min(F.struct("edit_ts", "history_id", "new_value")).alias("_first"))
    return of_known_deals(spark, data_dir, per_deal).select(
        "opportunity_id", "reopens", F.col("_first.edit_ts").alias("first_reopen_ts"),
        F.col("_first.new_value").alias("reopened_to"))


def transition_kinds(spark: SparkSession, data_dir: str, funnel: Funnel = DEFAULT_FUNNEL) -> DataFrame:
    """Every cleaned stage change classified as advance, skip, regress, same, lost or other."""
    rows = with_ranks(stage_changes(spark, data_dir, funnel), funnel)
    return rows.select("history_id", "opportunity_id", "old_value", "new_value", "old_rank",
                       "new_rank", funnel.transition_kind(F.col("old_value"), F.col("new_value")).alias("kind"),
                       funnel.probability(F.col("new_value")).cast("int").alias("new_probability"),
                       funnel.label(F.col("old_value")).alias("label"))


def stage_transition_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moves between each pair of values per fiscal year: rows and distinct deals."""
    move = ["fiscal_year", "old_value", "new_value"]
    rows = logged_changes(spark, data_dir, dedup=True).withColumn("fiscal_year", fiscal_year(F.col("edit_date")))
    per_deal = rows.groupBy("opportunity_id", *move).agg(F.count(F.lit(1)).alias("n"))
    return (of_known_deals(spark, data_dir, per_deal).groupBy(*move)
            .agg(F.sum("n").alias("transitions"), F.count(F.lit(1)).alias("deals")))


def stage_skip_expansion(spark: SparkSession, data_dir: str, as_of=defaults.AS_OF,
                         funnel: Funnel = DEFAULT_FUNNEL) -> DataFrame:
    """Cleaned rows plus one added row per adjacent step of every forward skip.

    A move from rank ``i >= 1`` to rank ``j >= i + 2`` adds the steps
    ``m -> m + 1`` for ``m = i .. j - 1`` (event ``skipped``, no time, zero days),
    each carrying its deal's account country. The expansion is a generator on
    each row: no shuffle.
    """
    t = Tables(spark, data_dir)
    rows = clean_history(t.stage_history, t.opportunities, t.sales_users, funnel, as_of=as_of,
                         deal_columns=("account_country",))
    cols = ["opportunity_id", "history_id", "event", "field", "old_value", "new_value", "edit_ts",
            "account_country"]
    out = expand_skipped_stages(rows.select(*cols), funnel, carry=("account_country",))
    return out.select(*cols, "days_in_stage", "added")


# ---- open deals --------------------------------------------------------------------------
def open_deals(deals: DataFrame, funnel: Funnel = DEFAULT_FUNNEL, deal_type: str = "New Business",
               max_rank: int | None = None) -> DataFrame:
    """Deals of one type whose canonical current stage is an open funnel stage."""
    max_rank = funnel.last_rank - 1 if max_rank is None else max_rank
    stage = funnel.canonical(F.col("stage_name"))
    return (deals.filter(F.col("type") == F.lit(deal_type))
            .withColumn("stage", stage)
            .filter(funnel.rank(F.col("stage")).between(0, max_rank)))


def weighted_open_forecast(spark: SparkSession, data_dir: str, funnel: Funnel = DEFAULT_FUNNEL) -> DataFrame:
    """Open New Business deals and probability-weighted expected wins per owner."""
    t = Tables(spark, data_dir)
    deals = open_deals(t.opportunities, funnel)
    per_owner = deals.groupBy("owner_id").agg(
        F.count(F.lit(1)).alias("open_deals"),
        (F.sum(funnel.probability(F.col("stage"))) / F.lit(100.0)).alias("expected_wins"))
    users = t.sales_users.select(F.col("user_id").alias("owner_id"), F.col("name").alias("owner_name"))
    return per_owner.join(users, "owner_id", "left").select("owner_id", "owner_name", "open_deals",
                                                            "expected_wins")


def stalled_open_deals(spark: SparkSession, data_dir: str, at=defaults.STALL_DATE,
                       idle_days: int = defaults.STALL_DAYS, funnel: Funnel = DEFAULT_FUNNEL) -> DataFrame:
    """Open New Business deals whose stage has not changed for more than ``idle_days``."""
    t = Tables(spark, data_dir)
    cut = dt.datetime.combine(as_date(at), dt.time())
    deals = open_deals(t.opportunities, funnel).filter(F.col("created_ts") < ts_lit(cut))
    last = (t.stage_history.filter((F.col("field") == funnel.stage_field) & (F.col("edit_ts") < ts_lit(cut)))
            .groupBy("opportunity_id").agg(F.max("edit_ts").alias("last_edit")))
    j = deals.join(last, "opportunity_id", "left").withColumn(
        "last_change", F.coalesce(F.col("last_edit"), F.col("created_ts")))
    j = j.withColumn("idle_days", F.datediff(F.lit(as_date(at)), F.to_date("last_change")).cast("int"))
    return j.filter(F.col("idle_days") > idle_days).select("opportunity_id", "owner_id", "stage",
                                                           "last_change", "idle_days")


def current_stage_reconciliation(spark: SparkSession, data_dir: str,
                                 funnel: Funnel = DEFAULT_FUNNEL) -> DataFrame:
    """Deals whose stored current stage differs from the last logged stage change."""
    t = Tables(spark, data_dir)
    rows = t.stage_history.filter(F.col("field") == funnel.stage_field)
    last = first_per_key(rows, ("new_value",), last=True)
    j = t.opportunities.select("opportunity_id", "stage_name").join(last, "opportunity_id")
    stored, logged = funnel.canonical(F.col("stage_name")), funnel.canonical(F.col("new_value"))
    return (j.select("opportunity_id", stored.alias("stage_name"), logged.alias("last_logged"),
                     F.col("edit_ts").alias("last_edit_ts"))
            .filter(F.col("last_logged").isNull() | (F.col("stage_name") != F.col("last_logged"))))


def probability_calibration(spark: SparkSession, data_dir: str, funnel: Funnel = DEFAULT_FUNNEL) -> DataFrame:
    """Each open stage's configured win probability against the observed win share."""
    per_stage = (logged_changes(spark, data_dir, funnel)
                 .filter(funnel.rank(F.col("new_value")).isNotNull())
                 .groupBy("opportunity_id", F.col("new_value").alias("stage"))
                 .agg(F.min("edit_ts").alias("entered"), F.max("edit_ts").alias("last")))
    last_win = F.max(F.when(F.col("stage") == funnel.won_stage, F.col("last"))).over(Window.partitionBy("opportunity_id"))
    j = of_known_deals(spark, data_dir, per_stage).withColumn("last_win", last_win)
    per = j.filter(F.col("stage") != funnel.won_stage).groupBy("stage").agg(F.count(F.lit(1)).alias("deals"),
                                 F.count_if(F.col("last_win") >= F.col("entered")).alias("won"))
    grid = spark.range(1).select(F.explode(F.array(*[
        F.struct(F.lit(s).alias("stage"), F.lit(funnel.probability_of(s)).alias("configured"))
        for s in funnel.stages[:-1]])).alias("g")).select("g.*")
    out = grid.join(per, "stage", "left").select(
        "stage", F.col("configured").cast("int"),
        F.coalesce(F.col("deals"), F.lit(0)).cast("bigint").alias("deals"),
        F.coalesce(F.col("won"), F.lit(0)).cast("bigint").alias("won"))
    return out.withColumn("observed", safe_ratio(F.col("won"), F.col("deals")))


# ---- sweep ---------------------------------------------------------------------------------
def conversion_sweep(spark: SparkSession, data_dir: str, as_of=defaults.SWEEP_AS_OF,
                     lengths=defaults.SWEEP_LENGTHS, ks=defaults.SWEEP_KS,
                     funnel: Funnel = DEFAULT_FUNNEL) -> DataFrame:
    """Conversion rates over a grid of cohort lengths and grace multipliers.

    Each reported stage's grace is ``avg + k * stdev`` of its days in stage
    (whole days, over edits through ``as_of`` 00:00): ``mid_date = as_of - grace``
    closes the cohort and ``end_date = mid_date - length`` opens it. The
    per-stage window table (stages x lengths x multipliers rows) joins the
    reduced touches on the stage, so the rate kernel evaluates all windows in
    one pass over one scan.
    """
    checkpoint_dir(spark)
    # both the durations and the rates come from these moves, so the log is read once
    moves = deal_moves(spark, data_dir, funnel, dt.datetime.combine(as_date(as_of), dt.time())).checkpoint()
    stats = duration_stats(moves, funnel).select("rank", "stage", F.col("avg_days").alias("avg"),
                                               F.col("stdev_days").alias("stdev"))
    a = F.lit(as_date(as_of))
    grid = F.array(*[F.struct(F.lit(n).alias("length"), F.lit(k).alias("k"))
                     for n in lengths for k in ks])

    def window(g):
        mid = F.date_sub(a, (F.col("avg") + g["k"] * F.col("stdev")).cast("int"))
        end = F.date_sub(mid, g["length"])
        return F.struct(a.alias("as_of"), end.alias("start"), mid.alias("cohort_end"),
                        g["length"].alias("length"), g["k"].alias("k"))

    # One row per (stage, length, k): tiny, but it depends on a pass over the whole
    # history, and both the kernel and the output grid use it, so it is
    # materialised once in the checkpoint folder.
    table = (stats.select("rank", "stage", "avg", "stdev", F.posexplode(F.transform(grid, window)).alias("wid", "w"))
             .select("rank", "stage", "avg", "stdev", F.col("wid").cast("int"), "w", "w.*")
             .checkpoint(eager=True))
    touches = by_deal(stage_touches(moves, funnel))
    counts = membership_counts(window_memberships(touches, table.drop("stage", "avg", "stdev")),
                               table.select("rank", "wid", "w"))
    out = table.select("rank", "stage", "avg", "stdev", "w").join(counts, ["w", "rank"], "left")
    num = F.coalesce(F.col("numerator"), F.lit(0)).cast("bigint")
    den = F.coalesce(F.col("denominator"), F.lit(0)).cast("bigint")
    return out.select("stage", F.col("w.length").cast("int").alias("length"),
                      F.col("w.k").cast("int").alias("k"), safe_ratio(num, den).alias("conv_rate"),
                      num.alias("nominator"), den.alias("denominator"), F.col("avg").cast("int"),
                      F.col("stdev").cast("int"), F.col("w.cohort_end").alias("mid_date"),
                      F.col("w.start").alias("end_date"))


# ---- absorbing chain ---------------------------------------------------------------------
def _chain(spark: SparkSession, data_dir: str, funnel: Funnel, trim: bool = False,
           dead_ends_close: bool = False) -> DataFrame:
    rows = logged_changes(spark, data_dir, funnel, dedup=True, trim=trim)
    per_deal = rows.groupBy("opportunity_id", "old_value", "new_value").agg(F.count(F.lit(1)).alias("n"))
    return absorbing_chain(move_counts(of_known_deals(spark, data_dir, per_deal), "n"), funnel.won_stage,
                           funnel.lost_stages, dead_ends_close)


def stage_absorption_probabilities(spark: SparkSession, data_dir: str,
                                   funnel: Funnel = DEFAULT_FUNNEL) -> DataFrame:
    """Each stage's probability of eventually reaching Closed Won, from observed moves."""
    return _chain(spark, data_dir, funnel).select("state", "exits", "win_probability")


def expected_steps_to_close(spark: SparkSession, data_dir: str, funnel: Funnel = DEFAULT_FUNNEL) -> DataFrame:
    """Expected further stage changes before a deal's path ends, from each stage.

    A path ends in a close or in a value that no deal was seen to leave. Values that differ only
    in outer spaces are one stage.
    """
    return _chain(spark, data_dir, funnel, trim=True, dead_ends_close=True).select("state", "steps")


# ---- SQL statements of the default jobs (independent references for tests) ----------------
_T = defaults.AS_OF.isoformat()
_STAGE = "('StageName')"
_CANON = ("CASE {c} WHEN 'Qualification' THEN 'Qualified' WHEN 'Prospecting' THEN 'Prospect' "
          "ELSE {c} END")
_FQ = "CAST(year({d} + INTERVAL 3 MONTH) AS VARCHAR) || 'Q' || CAST(quarter({d} + INTERVAL 3 MONTH) AS VARCHAR)"
_DAYS = ("CAST(COALESCE(datediff('day', lag(edit_date) OVER (PARTITION BY opportunity_id "
         "ORDER BY edit_ts, history_id), edit_date), 0) AS INTEGER)")

CLEAN_HISTORY_SQL = f"""
WITH {sql.clean_cte(f"h.edit_ts >= CAST(DATE '{_T}' - INTERVAL 12 MONTH AS TIMESTAMP) AND h.edit_ts <= CAST(DATE '{_T}' AS TIMESTAMP)")}
SELECT history_id, opportunity_id, event, field, old_value, new_value, stage_name, created_ts, edit_ts,
       edit_date, CAST(year(edit_ts) AS INTEGER) AS edit_year, CAST(month(edit_ts) AS INTEGER) AS edit_month,
       owner_name, CAST(DATE '{_T}' - INTERVAL 12 MONTH AS DATE) AS start_date, DATE '{_T}' AS end_date,
       struct_pack(old := old_value, new := new_value) AS pair
FROM ranked"""

DAYS_IN_STAGE_SQL = f"""
WITH {sql.clean_cte()}
SELECT history_id, opportunity_id, field, old_value, new_value, edit_ts, {_DAYS} AS days_in_stage
FROM ranked"""

STAGE_DURATION_STATS_SQL = f"""
WITH {sql.clean_cte()},
d AS (SELECT old_value, {_DAYS} AS days FROM ranked),
agg AS (SELECT old_value AS stage, COUNT(*) AS n, SUM(days) AS s, stddev_samp(days) AS sd
        FROM d GROUP BY 1)
SELECT f.stage, CAST(COALESCE(a.n, 0) AS BIGINT) AS rows, CAST(floor(a.s / a.n) AS INTEGER) AS avg_days,
       CASE WHEN a.n >= 2 THEN CAST(floor(round(a.sd, 6)) AS INTEGER) END AS stdev_days
FROM funnel f LEFT JOIN agg a ON a.stage = f.stage WHERE f.rnk BETWEEN 1 AND 6"""

DEAL_STAGE_PATHS_SQL = f"""
WITH {sql.clean_cte(fields=_STAGE)}
SELECT opportunity_id, first(old_value ORDER BY edit_ts, history_id) AS first_value,
       list(new_value ORDER BY edit_ts, history_id) AS path, CAST(COUNT(*) AS BIGINT) AS transitions,
       min(edit_ts) AS first_ts, max(edit_ts) AS last_ts
FROM ranked GROUP BY opportunity_id"""

DEAL_STAGE_PATH_CHUNKS_SQL = f"""
WITH {sql.clean_cte(fields=_STAGE)},
numbered AS (SELECT *, CAST(edit_ts AS DATE) AS day, row_number() OVER (
  PARTITION BY opportunity_id, CAST(edit_ts AS DATE) ORDER BY edit_ts, history_id) - 1 AS place FROM ranked)
SELECT opportunity_id, day AS edit_date, CAST(place // 1000 AS INTEGER) AS chunk,
       first(old_value ORDER BY edit_ts, history_id) AS first_value,
       list(new_value ORDER BY edit_ts, history_id) AS path, CAST(COUNT(*) AS BIGINT) AS transitions,
       min(edit_ts) AS first_ts, max(edit_ts) AS last_ts
FROM numbered GROUP BY opportunity_id, day, place // 1000"""

FIRST_FUNNEL_ENTRY_SQL = f"""
WITH {sql.clean_cte(fields=_STAGE)}
SELECT opportunity_id, first(new_value ORDER BY edit_ts, history_id) AS entry_stage,
       min(edit_ts) AS entry_ts, first(history_id ORDER BY edit_ts, history_id) AS history_id
FROM ranked WHERE new_rank BETWEEN 1 AND 7 GROUP BY opportunity_id"""

STAGE_AS_OF_SNAPSHOT_SQL = f"""
WITH {sql.clean_cte(fields=_STAGE)}
SELECT opportunity_id, first(new_value ORDER BY edit_ts DESC, history_id DESC) AS stage,
       max(edit_ts) AS since_ts
FROM ranked WHERE edit_ts <= TIMESTAMP '{defaults.SNAPSHOT_TS.isoformat(sep=' ')}' GROUP BY opportunity_id"""

QUARTERLY_STAGE_MIGRATION_SQL = f"""
WITH {sql.clean_cte(fields=_STAGE)},
quarters AS (SELECT DATE '2013-10-01' + to_months(CAST(3 * i AS INTEGER)) AS start,
                    DATE '2013-10-01' + to_months(CAST(3 * i + 3 AS INTEGER)) AS finish,
                    (2014 + i // 4) || 'Q' || (i % 4 + 1) AS period FROM range(12) t(i)),
state AS (SELECT q.period, r.opportunity_id,
                 first(r.new_value ORDER BY r.edit_ts DESC, r.history_id DESC) AS to_stage,
                 first(r.new_value ORDER BY r.edit_ts DESC, r.history_id DESC)
                   FILTER (WHERE r.edit_ts <= q.start) AS from_stage
          FROM quarters q JOIN ranked r ON r.edit_ts <= q.finish GROUP BY ALL)
SELECT period, from_stage, to_stage, COUNT(*) AS deals FROM state GROUP BY ALL"""

WEEKLY_STAGE_INVENTORY_SQL = f"""
WITH {sql.clean_cte(fields=_STAGE)},
weeks AS ({sql.weekly_as_of(_T, defaults.WEEKS)}),
snap AS (SELECT w.as_of, r.opportunity_id, first(r.new_value ORDER BY r.edit_ts DESC, r.history_id DESC) AS stage
         FROM weeks w JOIN ranked r ON r.edit_ts <= CAST(w.as_of AS TIMESTAMP)
         GROUP BY w.as_of, r.opportunity_id)
SELECT as_of, stage, CAST(COUNT(*) AS BIGINT) AS deals FROM snap GROUP BY as_of, stage"""

_CLOSES = f"""
WITH {sql.clean_cte(fields=_STAGE)},
closes AS (
  SELECT opportunity_id, first(new_value ORDER BY edit_ts, history_id) AS outcome,
         min(edit_ts) AS closed_ts, first(created_ts) AS created_ts
  FROM ranked WHERE new_value IN ('Closed Won', 'Closed Lost', 'Closed Deferred')
  GROUP BY opportunity_id),
ttc AS (
  SELECT opportunity_id, outcome, closed_ts,
         CAST(datediff('day', CAST(created_ts AS DATE), CAST(closed_ts AS DATE)) AS INTEGER) AS days_to_close,
         {_FQ.format(d="CAST(closed_ts AS DATE)")} AS fiscal_quarter
  FROM closes)"""

TIME_TO_CLOSE_SQL = _CLOSES + "\nSELECT * FROM ttc"

WIN_LOSS_BY_FISCAL_QUARTER_SQL = _CLOSES + """
SELECT t.fiscal_quarter, o.owner_id,
       COUNT(*) FILTER (WHERE outcome = 'Closed Won') AS won,
       COUNT(*) FILTER (WHERE outcome = 'Closed Lost') AS lost,
       COUNT(*) FILTER (WHERE outcome = 'Closed Deferred') AS deferred,
       COUNT(*) FILTER (WHERE outcome = 'Closed Won') / COUNT(*) AS win_rate
FROM ttc t JOIN opportunities o ON o.opportunity_id = t.opportunity_id
GROUP BY t.fiscal_quarter, o.owner_id"""

REGRESSED_DEALS_SQL = f"""
WITH {sql.clean_cte(fields=_STAGE)}
SELECT opportunity_id, CAST(COUNT(*) AS BIGINT) AS regressions, min(edit_ts) AS first_ts,
       max(edit_ts) AS last_ts
FROM ranked WHERE new_rank < old_rank GROUP BY opportunity_id"""

REOPENED_DEALS_SQL = f"""
WITH {sql.clean_cte(fields=_STAGE)}
SELECT opportunity_id, CAST(COUNT(*) AS BIGINT) AS reopens, min(edit_ts) AS first_reopen_ts,
       first(new_value ORDER BY edit_ts, history_id) AS reopened_to
FROM ranked WHERE old_value IN ('Closed Won', 'Closed Lost', 'Closed Deferred') GROUP BY opportunity_id"""

WEIGHTED_OPEN_FORECAST_SQL = f"""
WITH {sql.FUNNEL_VALUES_SQL.strip()},
o AS (SELECT owner_id, {_CANON.format(c='stage_name')} AS stage FROM opportunities
      WHERE type = 'New Business'),
open_deals AS (SELECT o.owner_id, f.prob FROM o JOIN funnel f ON f.stage = o.stage
               WHERE f.rnk BETWEEN 0 AND 6)
SELECT d.owner_id, u.name AS owner_name, CAST(COUNT(*) AS BIGINT) AS open_deals,
       SUM(d.prob) / 100.0 AS expected_wins
FROM open_deals d LEFT JOIN sales_users u ON u.user_id = d.owner_id GROUP BY d.owner_id, u.name"""

_STALL = f"TIMESTAMP '{defaults.STALL_DATE.isoformat()} 00:00:00'"
STALLED_OPEN_DEALS_SQL = f"""
WITH {sql.FUNNEL_VALUES_SQL.strip()},
cand AS (
  SELECT o.opportunity_id, o.owner_id, f.stage, o.created_ts
  FROM opportunities o JOIN funnel f ON f.stage = {_CANON.format(c='o.stage_name')}
  WHERE o.type = 'New Business' AND o.created_ts < {_STALL} AND f.rnk BETWEEN 0 AND 6),
last AS (SELECT opportunity_id, max(edit_ts) AS m FROM stage_history
         WHERE field = 'StageName' AND edit_ts < {_STALL} GROUP BY 1),
j AS (SELECT c.opportunity_id, c.owner_id, c.stage, COALESCE(l.m, c.created_ts) AS last_change
      FROM cand c LEFT JOIN last l ON l.opportunity_id = c.opportunity_id)
SELECT * FROM (
  SELECT *, CAST(datediff('day', CAST(last_change AS DATE), DATE '{defaults.STALL_DATE.isoformat()}') AS INTEGER)
         AS idle_days FROM j) WHERE idle_days > {defaults.STALL_DAYS}"""

CURRENT_STAGE_RECONCILIATION_SQL = f"""
WITH last AS (
  SELECT opportunity_id, first(new_value ORDER BY edit_ts DESC, history_id DESC) AS v, max(edit_ts) AS ts
  FROM stage_history WHERE field = 'StageName' GROUP BY opportunity_id),
j AS (SELECT o.opportunity_id, {_CANON.format(c='o.stage_name')} AS stage_name,
             {_CANON.format(c='l.v')} AS last_logged, l.ts AS last_edit_ts
      FROM opportunities o JOIN last l ON l.opportunity_id = o.opportunity_id)
SELECT * FROM j WHERE last_logged IS NULL OR stage_name <> last_logged"""

PROBABILITY_CALIBRATION_SQL = f"""
WITH {sql.clean_cte(fields=_STAGE)},
entries AS (SELECT opportunity_id, new_value AS stage, min(edit_ts) AS entered FROM ranked
            WHERE new_rank BETWEEN 0 AND 6 GROUP BY opportunity_id, new_value),
wins AS (SELECT opportunity_id, max(edit_ts) AS last_win FROM ranked WHERE new_value = 'Closed Won'
         GROUP BY opportunity_id),
agg AS (SELECT e.stage, COUNT(*) AS deals, COUNT(*) FILTER (WHERE w.last_win >= e.entered) AS won
        FROM entries e LEFT JOIN wins w ON w.opportunity_id = e.opportunity_id GROUP BY e.stage)
SELECT f.stage, CAST(f.prob AS INTEGER) AS configured, CAST(COALESCE(a.deals, 0) AS BIGINT) AS deals,
       CAST(COALESCE(a.won, 0) AS BIGINT) AS won,
       CASE WHEN COALESCE(a.deals, 0) = 0 THEN 0.0 ELSE a.won / a.deals END AS observed
FROM funnel f LEFT JOIN agg a ON a.stage = f.stage WHERE f.rnk BETWEEN 0 AND 6"""

TRANSITION_KINDS_SQL = f"""
WITH {sql.clean_cte(fields=_STAGE)}
SELECT r.history_id, r.opportunity_id, r.old_value, r.new_value, CAST(r.old_rank AS INTEGER) AS old_rank,
       CAST(r.new_rank AS INTEGER) AS new_rank,
       CASE WHEN r.new_value IN ('Closed Lost', 'Closed Deferred') THEN 'lost'
            WHEN r.old_rank IS NULL OR r.new_rank IS NULL THEN 'other'
            WHEN r.new_rank = r.old_rank + 1 THEN 'advance' WHEN r.new_rank > r.old_rank + 1 THEN 'skip'
            WHEN r.new_rank < r.old_rank THEN 'regress' ELSE 'same' END AS kind,
       CAST(p.prob AS INTEGER) AS new_probability, fl.label AS label
FROM ranked r LEFT JOIN probs p ON p.stage = r.new_value
LEFT JOIN funnel fl ON fl.stage = r.old_value AND fl.rnk BETWEEN 1 AND 6"""

STAGE_SKIP_EXPANSION_SQL = f"""
WITH {sql.clean_cte(f"h.edit_ts >= CAST(DATE '{_T}' - INTERVAL 12 MONTH AS TIMESTAMP) AND h.edit_ts <= CAST(DATE '{_T}' AS TIMESTAMP)")},
sk AS (SELECT r.*, unnest(range(r.old_rank, r.new_rank)) AS m FROM ranked r
       WHERE r.old_rank >= 1 AND r.new_rank >= r.old_rank + 2)
SELECT opportunity_id, history_id, event, field, old_value, new_value, edit_ts, account_country,
       CAST(NULL AS INTEGER) AS days_in_stage, false AS added FROM ranked
UNION ALL
SELECT sk.opportunity_id, CAST(NULL AS BIGINT), 'skipped', 'stage_skipped', f1.stage, f2.stage,
       CAST(NULL AS TIMESTAMP), sk.account_country, 0, true
FROM sk JOIN funnel f1 ON f1.rnk = sk.m JOIN funnel f2 ON f2.rnk = sk.m + 1"""

STAGE_TRANSITION_MATRIX_SQL = f"""
WITH {sql.clean_cte(fields=_STAGE)}
SELECT CAST(year(edit_date + INTERVAL 3 MONTH) AS INTEGER) AS fiscal_year, old_value, new_value,
       CAST(COUNT(*) AS BIGINT) AS transitions, CAST(COUNT(DISTINCT opportunity_id) AS BIGINT) AS deals
FROM ranked GROUP BY ALL"""

_A = defaults.SWEEP_AS_OF.isoformat()
CONVERSION_SWEEP_SQL = f"""
WITH {sql.clean_cte()},
d AS (SELECT *, {_DAYS} AS days FROM ranked),
inp AS (SELECT * FROM d WHERE edit_ts <= CAST(DATE '{_A}' AS TIMESTAMP)),
stats AS (
  SELECT f.stage, f.rnk, CAST(floor(a.s / a.n) AS INTEGER) AS avg,
         CASE WHEN a.n >= 2 THEN CAST(floor(round(a.sd, 6)) AS INTEGER) END AS stdev
  FROM funnel f LEFT JOIN (SELECT old_value, COUNT(*) AS n, SUM(days) AS s, stddev_samp(days) AS sd
                           FROM inp GROUP BY 1) a ON a.old_value = f.stage
  WHERE f.rnk BETWEEN 1 AND 6),
grid AS (SELECT * FROM (VALUES {", ".join(f"({n})" for n in defaults.SWEEP_LENGTHS)}) l(length)
         JOIN (VALUES {", ".join(f"({k})" for k in defaults.SWEEP_KS)}) k(k) ON TRUE),
win AS (
  SELECT s.*, g.length, g.k,
         CAST(DATE '{_A}' - to_days(CAST(s.avg + g.k * s.stdev AS INTEGER)) AS DATE) AS mid_date,
         CAST(DATE '{_A}' - to_days(CAST(s.avg + g.k * s.stdev AS INTEGER)) - to_days(g.length) AS DATE)
           AS end_date
  FROM stats s JOIN grid g ON TRUE),
den AS (SELECT DISTINCT w.stage, w.length, w.k, i.opportunity_id FROM win w JOIN inp i
        ON (i.old_value = w.stage OR i.new_value = w.stage) AND i.edit_date BETWEEN w.end_date AND w.mid_date),
num AS (SELECT DISTINCT w.stage, w.length, w.k, i.opportunity_id FROM win w JOIN inp i
        ON i.old_value = w.stage AND i.new_rank > i.old_rank
        AND i.edit_ts >= CAST(w.end_date AS TIMESTAMP)),
c AS (SELECT d.stage, d.length, d.k, COUNT(*) AS den, COUNT(n.opportunity_id) AS num FROM den d
      LEFT JOIN num n ON n.stage = d.stage AND n.length = d.length AND n.k = d.k
                     AND n.opportunity_id = d.opportunity_id
      GROUP BY ALL)
SELECT w.stage, CAST(w.length AS INTEGER) AS length, CAST(w.k AS INTEGER) AS k,
       CASE WHEN COALESCE(c.den, 0) = 0 THEN 0.0 ELSE c.num / c.den END AS conv_rate,
       CAST(COALESCE(c.num, 0) AS BIGINT) AS nominator, CAST(COALESCE(c.den, 0) AS BIGINT) AS denominator,
       w.avg, w.stdev, w.mid_date, w.end_date
FROM win w LEFT JOIN c ON c.stage = w.stage AND c.length = w.length AND c.k = w.k"""
