"""The conversion-rate kernel: cohorts and conversions for many windows at once.

For a window ``(start, cohort_end, as_of)`` and a reported stage ``s``:

* a deal is in the cohort when it has an edit dated in ``[start, cohort_end]``
  whose old or new value is ``s``;
* it converted when it has an edit in the window's extract
  (``start 00:00 <= edit_ts <= as_of 00:00``) from ``s`` to a later stage;
* it won directly when such an edit goes from ``s`` straight to the won stage;
* it reached the win when any edit of the extract enters the won stage.

Plan shape (one scan for any number of windows):

1. each edit becomes up to two stage *touches* (the stage left, the stage
   entered) plus, for edits into the won stage, one *reach* touch per
   reported stage; the time of day only matters against the midnight bound, so
   each touch keeps its date ``d`` and the first as-of date ``due`` whose
   extract holds it;
2. touches are reduced to distinct ``(deal, stage, d, due)`` with OR-ed flags.
   This bounds every group by the calendar (at most two entries per day), so a
   deal that floods the log is no longer a hot key;
3. the reduced rows are joined to the deal attributes;
4. a range join against the broadcast window table (its size is set by the
   parameters, never by the data) pairs each touch with the windows whose
   extract holds its date, and an aggregation per ``(deal, stage, window)``
   keeps the cohort memberships with their flags; its keys start with the
   deal, so it reuses the deal join's partitioning;
5. a partial aggregation reduces memberships to one row per
   ``(group, window, stage)`` before the final, tiny shuffle.

The large shuffle (step 2) does not grow with the number of windows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelspark.funnel import DEFAULT_FUNNEL, Funnel
from funnelspark.operators.clean import is_midnight

def touch_rows(rows: DataFrame, funnel: Funnel = DEFAULT_FUNNEL, end_of_day: bool = False,
               keep_markers: bool = False, carry: tuple[str, ...] = ()) -> DataFrame:
    """Explode cleaned edits into stage touches, one output row per touch (no reduction).

    ``rows`` needs ``opportunity_id, old_value, new_value, edit_ts`` with cleaned
    values. Returns the ``carry`` columns and ``opportunity_id, d, due, rank, touch, adv,
    direct, reach``.
    With ``keep_markers`` touches outside the reported stages become marker
    rows with a null rank, so that callers can tell which deals had any row.
    """
    old_rank = funnel.rank(F.col("old_value"))
    new_rank = funnel.rank(F.col("new_value"))
    d = F.to_date(F.col("edit_ts"))
    due = d if end_of_day else F.when(is_midnight(F.col("edit_ts")), d).otherwise(F.date_add(d, 1))
    won = F.coalesce(F.col("new_value") == F.lit(funnel.won_stage), F.lit(False))
    reported = list(funnel.reported_ranks)

    def touch(rank, touch_flag, adv, direct, reach):
        return F.struct(rank.cast("int").alias("rank"), touch_flag.alias("touch"),
                        adv.alias("adv"), direct.alias("direct"), reach.alias("reach"))

    f, t = F.lit(False), F.lit(True)
    base = [touch(old_rank, t, F.coalesce(new_rank > old_rank, f), won, f),
            touch(new_rank, t, f, f, f)]
    reach = F.when(won, F.array(*[touch(F.lit(r), f, f, f, t) for r in reported])) \
             .otherwise(F.array().cast("array<struct<rank:int,touch:boolean,adv:boolean,"
                                        "direct:boolean,reach:boolean>>"))
    exploded = (rows
                .select("opportunity_id", *carry, d.alias("d"), due.alias("due"),
                        F.explode(F.concat(F.array(*base), reach)).alias("x"))
                .select("opportunity_id", *carry, "d", "due", "x.*"))
    in_report = F.col("rank").isin(reported)
    if keep_markers:
        exploded = exploded.select(
            "opportunity_id", *carry,
            F.when(in_report, F.col("rank")).alias("rank"),
            *[F.when(in_report, F.col(c)).alias(c) for c in ("d", "due")],
            *[F.when(in_report, F.col(c)).otherwise(F.lit(False)).alias(c)
              for c in ("touch", "adv", "direct", "reach")])
    else:
        exploded = exploded.filter(in_report)
    return exploded


def stage_touches(rows: DataFrame, funnel: Funnel = DEFAULT_FUNNEL, end_of_day: bool = False,
                  keep_markers: bool = False) -> DataFrame:
    """Stage touches reduced to distinct ``(deal, stage, d, due)`` with OR-ed flags.

    See :func:`touch_rows` for the columns. The aggregation combines map-side
    and hashes on the whole key, so a deal that floods the log is spread over
    the tasks and leaves at most two rows per stage and day.
    """
    exploded = touch_rows(rows, funnel, end_of_day, keep_markers)
    return (exploded.groupBy("opportunity_id", "rank", "d", "due")
            .agg(*[F.bool_or(c).alias(c) for c in ("touch", "adv", "direct", "reach")]))


def window_table(spark, windows: Column) -> DataFrame:
    """One row per window of a window array: ``wid``, ``w`` (the struct) and its fields."""
    return (spark.range(1).select(F.posexplode(windows).alias("wid", "w"))
            .select(F.col("wid").cast("int"), "w", "w.*"))


def by_deal(touches: DataFrame) -> DataFrame:
    """Reduced touches hash-partitioned by deal with the configured parallelism.

    The range join after it multiplies rows by the windows per touch, so the
    partition count is fixed from ``spark.sql.shuffle.partitions`` rather than
    left to adaptive coalescing (which only sees the smaller input). A shuffle
    join to the deals then reuses this partitioning, and so does the
    aggregation keyed by deal in :func:`window_memberships`. Reduced touches are
    bounded per deal by the calendar, so the busiest deal stays a bounded partition.
    """
    parts = int(touches.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return touches.repartition(parts, "opportunity_id")


def window_memberships(touched: DataFrame, windows: DataFrame,
                       group_cols: tuple[str, ...] = ()) -> DataFrame:
    """Cohort memberships per ``(group, deal, stage, window)`` with their flags.

    ``touched`` holds reduced touches (see :func:`stage_touches`) with the group
    columns; ``windows`` has ``wid`` (an integer id), ``w``, ``as_of``,
    ``start``, ``cohort_end`` and optionally ``rank`` (windows that apply to one
    stage only). Memberships are keyed by the integer id; the window struct is
    attached again only to the (small) counts. The window
    table is bounded by its parameters (a few hundred rows at most) and is
    broadcast; each touch meets only the windows whose extract holds its date.
    The aggregation keys start with the deal, so on touches partitioned by
    :func:`by_deal` it needs no further shuffle.
    """
    cond = (F.col("d") >= F.col("start")) & (F.col("d") <= F.col("as_of"))
    keys = ["rank"] if "rank" in windows.columns else []
    touched = touched.filter(F.col("rank").isNotNull())
    joined = touched.join(
        F.broadcast(windows.withColumnsRenamed({k: f"_w_{k}" for k in keys})),
        cond if not keys else cond & (F.col("rank") == F.col("_w_rank")))
    in_extract = F.col("due") <= F.col("as_of")
    flags = joined.select(
        *group_cols, "opportunity_id", "rank", "wid",
        (F.col("touch") & (F.col("d") <= F.col("cohort_end"))).alias("member"),
        (F.col("adv") & in_extract).alias("converted"),
        (F.col("direct") & in_extract).alias("won_direct"),
        (F.col("reach") & in_extract).alias("won_reached"))
    per = (flags.groupBy("opportunity_id", "rank", "wid", *group_cols)
           .agg(*[F.bool_or(c).alias(c) for c in ("member", "converted", "won_direct", "won_reached")]))
    return per.filter("member").drop("member")


def membership_counts(members: DataFrame, windows: DataFrame,
                      group_cols: tuple[str, ...] = ()) -> DataFrame:
    """Cohort size and converted counts per ``(group, window, stage)``, with the window struct."""
    counts = (members.groupBy(*group_cols, "wid", "rank")
              .agg(F.count(F.lit(1)).alias("denominator"),
                   F.count_if(F.col("converted")).alias("numerator"),
                   F.count_if(F.col("won_direct")).alias("won_direct"),
                   F.count_if(F.col("won_reached")).alias("won_reached")))
    keys = ["wid", "rank"] if "rank" in windows.columns else ["wid"]
    return counts.join(F.broadcast(windows.select(*keys, "w")), keys).drop("wid")


def stage_grid(base: DataFrame, funnel: Funnel = DEFAULT_FUNNEL) -> DataFrame:
    """Every row of ``base`` repeated once per reported stage (rank, stage, label)."""
    return base.select("*", F.explode(funnel.reported_array()).alias("_s")) \
               .select(*[c for c in base.columns], "_s.rank", "_s.stage", "_s.label")
