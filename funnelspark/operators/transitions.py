"""Stage transitions: filling in the stages a forward jump skipped."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelspark.funnel import DEFAULT_FUNNEL, Funnel


def expand_skipped_stages(df: DataFrame, funnel: Funnel = DEFAULT_FUNNEL, keep_original: bool = True,
                          carry: tuple[str, ...] = ()) -> DataFrame:
    """Rows plus one added row for each adjacent step of every forward skip from a measured stage.

    A move from rank ``i >= 1`` to rank ``j >= i + 2`` adds the steps ``m -> m + 1`` for
    ``m = i .. j - 1`` (a generator on each row, no shuffle and no second scan). Moves from the first
    stage, into values off the funnel and backwards add nothing. Added rows have ``added``
    true, event ``skipped``, field ``stage_skipped``, zero days, their deal and the ``carry``
    columns; all other columns are null.
    """
    old, new = funnel.rank(F.col("old_value")), funnel.rank(F.col("new_value"))
    steps = F.when((old >= 1) & (new >= old + 2), F.sequence(old, new - 1)).otherwise(F.array().cast("array<int>"))
    if keep_original:
        steps = F.concat(F.array(F.lit(None).cast("int")), steps)
    step = F.col("_step")
    added = {"old_value": funnel.stage_name_of_rank(step), "new_value": funnel.stage_name_of_rank(step + 1),
             "event": F.lit("skipped"), "field": F.lit("stage_skipped"),
             **{c: F.col(c) for c in ("opportunity_id", *carry)}}
    return df.withColumn("_step", F.explode(steps)).select(
        *(F.when(step.isNull(), F.col(c)).otherwise(added.get(c)).alias(c) for c in df.columns),
        F.when(step.isNotNull(), 0).alias("days_in_stage"), step.isNotNull().alias("added"))
