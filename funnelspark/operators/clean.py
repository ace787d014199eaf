"""Cleaning of the field-history log into stage transitions.

The steps run in a fixed order and, being row-local, collapse into one
projection after the joins:

1. keep the stage and creation field kinds inside a time range (pushed to the scan),
2. join each edit to its deal (of one type) and to the deal's owner,
3. null the old value when either value is a person's name (SDR users),
4. fill null values with ``Created``,
5. map old stage spellings onto current names,
6. label creation events,
7. add edit date parts and the (old, new) pair.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelspark.funnel import DEFAULT_FUNNEL, Funnel
from funnelspark.functions.dates import as_date, date_lit, midnight, shift_months, ts_lit
from funnelspark.operators.joins import frequent_keys, owned_deals, spread_join


def normalize_columns(df: DataFrame, names: list[str] | None = None) -> DataFrame:
    """Rename columns by position, or strip spaces and slashes from headers.

    ``Field / Event`` becomes ``FieldEvent``; other punctuation stays
    (``Probability (%)`` becomes ``Probability(%)``). Raises when two headers
    collapse onto the same name.
    """
    if names is None:
        names = [re.sub(r"[ /\\]", "", c) for c in df.columns]
    if len(set(names)) != len(names):
        raise ValueError(f"column names collide after normalisation: {names}")
    return df.toDF(*names)


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Drop rows with any null cell (this removes report footers and blank rows)."""
    return df.na.drop("any")


def filter_history(history: DataFrame, fields, start_ts=None, end_ts=None,
                   end_exclusive: bool = False) -> DataFrame:
    """Keep listed field kinds within ``[start_ts, end_ts]`` (or ``< end_ts``).

    Bounds are compared on the raw timestamp column so Parquet can skip row
    groups by their statistics. When the log is stored partitioned by
    ``edit_month`` (``yyyy-MM``, see :func:`funnelspark.sources.tables.write_history`)
    the same bounds also prune whole partitions.
    """
    cond = F.col("field").isin(list(fields))
    if "edit_month" in history.columns:
        if start_ts is not None:
            cond = cond & (F.col("edit_month") >= F.lit(start_ts.strftime("%Y-%m")))
        if end_ts is not None:
            cond = cond & (F.col("edit_month") <= F.lit(end_ts.strftime("%Y-%m")))
    if start_ts is not None:
        cond = cond & (F.col("edit_ts") >= ts_lit(start_ts))
    if end_ts is not None:
        cond = cond & ((F.col("edit_ts") < ts_lit(end_ts)) if end_exclusive
                       else (F.col("edit_ts") <= ts_lit(end_ts)))
    return history.filter(cond)


def drop_fields(df: DataFrame, fields, col: str = "field") -> DataFrame:
    """Remove rows of the listed field kinds; rows with a null field stay."""
    return df.filter(F.col(col).isNull() | ~F.col(col).isin(list(fields)))


def enrich_history(history: DataFrame, deals: DataFrame, users: DataFrame,
                   deal_type: str | None = "New Business", deal_columns: tuple[str, ...] = (),
                   frequent: DataFrame | None = None) -> DataFrame:
    """Join edits to their deal (of one type) and the deal's owner; rows lacking either drop.

    The edits of a deal that floods the log are joined in many tasks. ``frequent`` names such
    deals; by default they are counted in ``history``.
    """
    if frequent is None:
        frequent = frequent_keys(history, "opportunity_id")
    owned = owned_deals(deals, users, deal_type, extra=deal_columns)
    return spread_join(history, owned, "opportunity_id", "history_id", frequent)


def person_names(users: DataFrame, role: str = "SDR") -> DataFrame:
    """Distinct names of users with one role, the values scrubbed from history."""
    return users.filter(F.col("role") == F.lit(role)).select("name").distinct()


def scrub_values(df: DataFrame, names: DataFrame, old: str = "old_value",
                 new: str = "new_value", scrub_new: bool = False) -> DataFrame:
    """Null the old value when the old or the new value is a listed name.

    The name in the new value stays unless ``scrub_new``. Two equi-joins
    against the name list, which Spark broadcasts by its size (the list is a
    few user names), so the skewed stage values are never shuffled.
    """
    hit = F.coalesce(F.col("_old_hit"), F.lit(False)) | F.coalesce(F.col("_new_hit"), F.lit(False))
    return _scrubbed(df, names, old, new, {old: F.when(hit, F.lit(None).cast("string")).otherwise(F.col(old)),
                                          **({new: F.when(hit, F.lit(None).cast("string"))
                                                   .otherwise(F.col(new))} if scrub_new else {})})


def _scrubbed(df: DataFrame, names: DataFrame, old: str, new: str, replace: dict) -> DataFrame:
    """Join the name flags and project ``replace`` over the original columns in one step."""
    names = names.select(F.col("name").alias("_scrub_name")).distinct()
    flagged = (df.join(names.select("_scrub_name", F.lit(True).alias("_old_hit")),
                       F.col(old) == F.col("_scrub_name"), "left").drop("_scrub_name")
                 .join(names.select("_scrub_name", F.lit(True).alias("_new_hit")),
                       F.col(new) == F.col("_scrub_name"), "left"))
    return flagged.select(*[replace.get(c, F.col(c)).alias(c) if c in replace else F.col(c)
                            for c in df.columns],
                          *[v.alias(k) for k, v in replace.items() if k not in df.columns])


def fill_missing_stage(df: DataFrame, fill: str = "Created",
                       cols=("old_value", "new_value")) -> DataFrame:
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(fill)) for c in cols})


def canonicalize_stages(df: DataFrame, funnel: Funnel = DEFAULT_FUNNEL,
                        cols=("old_value", "new_value")) -> DataFrame:
    return df.withColumns({c: funnel.canonical(F.col(c)) for c in cols})


def classify_event(df: DataFrame, funnel: Funnel = DEFAULT_FUNNEL) -> DataFrame:
    return df.withColumn("event", F.when(F.col("field").isin(list(funnel.opp_created_events)),
                                         F.lit("opp_created")).otherwise(F.lit("stage_change")))


def date_parts(df: DataFrame, ts: str = "edit_ts") -> DataFrame:
    return df.withColumns({"edit_date": F.to_date(F.col(ts)),
                           "edit_year": F.year(F.col(ts)),
                           "edit_month": F.month(F.col(ts))})


def transition_pair(df: DataFrame) -> DataFrame:
    return df.withColumn("pair", F.struct(F.col("old_value").alias("old"),
                                          F.col("new_value").alias("new")))


def apply_clean_rules(df: DataFrame, users: DataFrame, funnel: Funnel = DEFAULT_FUNNEL,
                      scrub_new: bool = False, old: str = "old_value", new: str = "new_value") -> DataFrame:
    """Scrub, fill, canonicalise and classify, in that order, as one projection."""
    hit = F.coalesce(F.col("_old_hit"), F.lit(False)) | F.coalesce(F.col("_new_hit"), F.lit(False))
    old_v = F.when(hit, F.lit(None).cast("string")).otherwise(F.col(old))
    new_v = F.when(hit, F.lit(None).cast("string")).otherwise(F.col(new)) if scrub_new else F.col(new)
    replace = {
        old: funnel.canonical(F.coalesce(old_v, F.lit(funnel.fill_value))),
        new: funnel.canonical(F.coalesce(new_v, F.lit(funnel.fill_value))),
        "event": F.when(F.col("field").isin(list(funnel.opp_created_events)), F.lit("opp_created"))
                  .otherwise(F.lit("stage_change")),
    }
    return _scrubbed(df, person_names(users), old, new, replace)


def extract_bounds(as_of, lookback_months: int = 12, end_of_day: bool = False):
    """Timestamps ``(start, end, end_exclusive)`` of the extract for one as-of date.

    By default edits are kept through ``as_of`` 00:00 inclusive; with
    ``end_of_day`` the whole day ``as_of`` is kept (``< as_of + 1 day``).
    """
    t = as_date(as_of)
    start = shift_months(t, -lookback_months)
    if end_of_day:
        return dt.datetime.combine(start, dt.time()), dt.datetime.combine(t + dt.timedelta(days=1), dt.time()), True
    return dt.datetime.combine(start, dt.time()), dt.datetime.combine(t, dt.time()), False


def clean_history(history: DataFrame, deals: DataFrame, users: DataFrame,
                  funnel: Funnel = DEFAULT_FUNNEL, as_of=None, lookback_months: int = 12,
                  end_of_day: bool = False, deal_type: str | None = "New Business",
                  fields=None, dedup: bool = True, deal_columns: tuple[str, ...] = (),
                  scrub_new: bool = False, by_edit: DataFrame | None = None) -> DataFrame:
    """The cleaned stage-transition extract.

    With ``as_of`` the extract covers ``[as_of - lookback, as_of 00:00]``; without
    it, all edits. Copies of one history row are removed before the deal join
    (a shuffle on the uniform ``history_id``), so the skewed join on the deal id
    carries each edit once. ``by_edit`` adds columns to the edits it names by
    ``history_id``, in the same shuffle.
    """
    fields = funnel.history_fields if fields is None else fields
    start_ts = end_ts = None
    end_exclusive = False
    if as_of is not None:
        start_ts, end_ts, end_exclusive = extract_bounds(as_of, lookback_months, end_of_day)
    log = filter_history(history, fields, start_ts, end_ts, end_exclusive)
    rows = log.select("history_id", "opportunity_id", "edit_ts", "field", "old_value", "new_value")
    if dedup:
        rows = rows.dropDuplicates(["history_id"])
    if by_edit is not None:
        rows = rows.join(by_edit, "history_id", "left")
    df = enrich_history(rows, deals, users, deal_type, deal_columns, frequent_keys(log, "opportunity_id"))
    df = apply_clean_rules(df, users, funnel, scrub_new=scrub_new)
    df = transition_pair(date_parts(df))
    if as_of is not None:
        df = df.withColumns({"start_date": F.lit(start_ts.date()), "end_date": date_lit(as_of)})
    else:
        df = df.withColumns({"start_date": F.lit(None).cast("date"), "end_date": F.lit(None).cast("date")})
    return df


def clean_edits(history: DataFrame, users: DataFrame, funnel: Funnel = DEFAULT_FUNNEL, fields=None,
                end_ts=None, dedup: bool = False, trim: bool = False) -> DataFrame:
    """Edits of all deals with cleaned values and ``edit_date``, before any deal is looked up.

    For jobs that reduce the log per deal first and join the deals to the result. Copies of an
    edit matter only where edits are counted; ``dedup`` then removes them. ``trim`` takes spaces
    around the values away before they are cleaned.
    """
    rows = filter_history(history, funnel.history_fields if fields is None else fields, None, end_ts)
    rows = rows.select("history_id", "opportunity_id", "edit_ts", "field", "old_value", "new_value")
    if dedup:
        rows = rows.dropDuplicates(["history_id"])
    if trim:
        rows = rows.withColumns({c: F.trim(c) for c in ("old_value", "new_value")})
    return apply_clean_rules(rows, users, funnel).withColumn("edit_date", F.to_date("edit_ts"))


CLEAN_HISTORY_COLUMNS = ["history_id", "opportunity_id", "event", "field", "old_value", "new_value",
                         "stage_name", "created_ts", "edit_ts", "edit_date", "edit_year", "edit_month",
                         "owner_name", "start_date", "end_date", "pair"]


def clean_history_columns(df: DataFrame) -> DataFrame:
    return df.select(*CLEAN_HISTORY_COLUMNS)


def is_midnight(ts: Column) -> Column:
    return ts == midnight(F.to_date(ts))
