"""Ordered operations within a deal that stay balanced when one deal floods the log.

A deal edited by an integration can hold a large share of all rows, so no
operator here puts a whole deal into one window partition. Ordered look-backs
work in two levels: inside ``(deal, day)`` partitions, and across days on a
per-day summary whose size is bounded by the calendar.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def with_previous(df: DataFrame, carry: tuple[str, ...], key: str = "opportunity_id",
                  ts: str = "edit_ts", tiebreak: str = "history_id",
                  prefix: str = "prev_") -> DataFrame:
    """Add ``prev_<c>``: the value of ``c`` on the preceding row of the same key.

    Rows are ordered by ``(ts, tiebreak)``. The first row of a key gets nulls.
    Inside ``(key, day)`` partitions a window gives the previous row of the
    same day and marks each day's first and last rows; the last rows (one per
    key and day, bounded by the calendar) are then ordered across days per
    key, and the first row of each day takes the previous day's last row.
    """
    day = "_seq_day"
    df = df.withColumn(day, F.to_date(F.col(ts)))
    within = Window.partitionBy(key, day).orderBy(ts, tiebreak)
    backwards = Window.partitionBy(key, day).orderBy(F.col(ts).desc(), F.col(tiebreak).desc())
    df = df.withColumns({
        "_seq_first": F.row_number().over(within) == 1,
        "_seq_last": F.row_number().over(backwards) == 1,
        **{f"_seq_lag_{c}": F.lag(c).over(within) for c in carry}})
    last_of_day = df.filter("_seq_last").select(key, day, F.struct(*carry).alias("_seq_row"))
    across = Window.partitionBy(key).orderBy(day)
    prev_day = last_of_day.select(key, day, F.lag("_seq_row").over(across).alias("_seq_prev"))
    out = df.join(prev_day, [key, day], "left")
    out = out.withColumns({
        f"{prefix}{c}": F.when(F.col("_seq_first"), F.col("_seq_prev")[c])
                         .otherwise(F.col(f"_seq_lag_{c}"))
        for c in carry})
    return out.drop(day, "_seq_first", "_seq_last", "_seq_prev", *[f"_seq_lag_{c}" for c in carry])


def daily_moves(rows: DataFrame, by: tuple[str, ...], order: tuple, key: str = "opportunity_id") -> DataFrame:
    """Rows of a key reduced to one per date and combination of ``by``, with the days before them.

    ``rows`` is their number and ``edit_ts`` the earliest time. ``days`` counts from the key's
    previous row to the first row of the combination; all its other rows follow one of the same
    date, after 0 days. ``order`` tells which row of a date comes first. The reduction combines
    map-side and leaves a key at most one row for each date and combination, however many it had.
    """
    reduced = rows.groupBy(key, "edit_date", *by).agg(
        F.count(F.lit(1)).alias("rows"), F.min("edit_ts").alias("edit_ts"), F.min(F.struct(*order)).alias("_first"))
    before = F.lag("edit_date").over(Window.partitionBy(key).orderBy("edit_date", "_first"))
    days = F.coalesce(F.datediff("edit_date", before), F.lit(0)).cast("long")
    return reduced.withColumn("days", days).drop("_first")


def days_before_edits(rows: DataFrame, key: str = "opportunity_id", ts: str = "edit_ts",
                      tiebreak: str = "history_id") -> DataFrame:
    """Days since the key's previous row, for the first row of each key and date: ``(tiebreak, days)``.

    Every other row has a previous one of the same date, and a key's very first row has none, so
    rows that are missing here come after 0 days. A date that holds most of the log costs one row
    for each task.
    """
    firsts = rows.groupBy(key, F.to_date(ts).alias("_date")).agg(F.min(F.struct(ts, tiebreak)).alias("_first"))
    before = F.lag("_date").over(Window.partitionBy(key).orderBy("_date"))
    return (firsts.withColumn("days", F.datediff("_date", before)).where("days is not null")
            .select(F.col("_first")[tiebreak].alias(tiebreak), "days"))


def weighted_quantiles(rows: DataFrame, keys: tuple[str, ...], value: str, weight: str,
                       quantiles: tuple[float, ...]) -> DataFrame:
    """Exact quantiles of whole numbers per group: ``rows`` and one column ``q0, q1, ..`` for each.

    Values are counted first, so the running sums go over distinct values only. A quantile is
    the least value with at least that share of the rows at or below it.
    """
    counted = rows.groupBy(*keys, value).agg(F.sum(weight).alias("_n")).where("_n > 0")
    group = Window.partitionBy(*keys)
    counted = counted.withColumns({"_below": F.sum("_n").over(group.orderBy(value)), "_all": F.sum("_n").over(group)})
    return counted.groupBy(*keys).agg(
        F.first("_all").alias("rows"),
        *(F.min(F.when(F.col("_below") >= q * F.col("_all"), F.col(value))).alias(f"q{i}") for i, q in enumerate(quantiles)))


def first_per_key(df: DataFrame, value_cols: tuple[str, ...], key: str = "opportunity_id",
                  order: tuple[str, ...] = ("edit_ts", "history_id"), last: bool = False) -> DataFrame:
    """The first (or last) row of each key in ``order``, as one aggregation.

    ``min``/``max`` over a struct whose leading fields are the order columns is
    algebraic, so Spark combines map-side and a hot key costs one row per task.
    """
    packed = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)],
                      *[F.col(c).alias(c) for c in value_cols if c not in order])
    agg = F.max(packed) if last else F.min(packed)
    out = df.groupBy(key).agg(agg.alias("_pick"))
    return out.select(key, *[F.col("_pick")[f"_o{i}"].alias(c) for i, c in enumerate(order)],
                      *[F.col("_pick")[c].alias(c) for c in value_cols if c not in order])


def ordered_rows(df: DataFrame, values: tuple[str, ...], key: str = "opportunity_id",
                 ts: str = "edit_ts", tiebreak: str = "history_id") -> DataFrame:
    """One row per key with ``path``: its rows as structs of the order columns and ``values``, in order.

    Rows are first gathered per ``(key, day)`` (bounded by one day of edits),
    then the day chunks are ordered and concatenated, so the sort of a busy
    key is spread over many tasks.
    """
    day = F.to_date(F.col(ts))
    chunks = (df.groupBy(key, day.alias("_day"))
              .agg(F.sort_array(F.collect_list(F.struct(ts, tiebreak, *values))).alias("_c")))
    whole = (chunks.groupBy(key)
             .agg(F.sort_array(F.collect_list(F.struct("_day", "_c"))).alias("_days")))
    return whole.select(key, F.flatten(F.transform("_days", lambda d: d["_c"])).alias("path"))
