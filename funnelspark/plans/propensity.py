"""Win propensity: a model that scores open deals' chance of reaching Closed Won.

Features come from each deal's cleaned stage history, for a closed deal cut off
before the day of its first close, so that it is described as it looked while
still open: moves, forward skips, regressions, highest and latest funnel rank,
days in the funnel, plus its owner, type and account country. Closed deals train a logistic
regression (Spark ML, distributed); a deterministic hash of the deal id holds
out a share of them for evaluating the method; the published model is fitted on
every closed deal and scores the open ones.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelspark.funnel import DEFAULT_FUNNEL, Funnel
from funnelspark.operators.clean import apply_clean_rules, date_parts, filter_history
from funnelspark.operators.sequence import first_per_key
from funnelspark.plans.deals import with_ranks
from funnelspark.session import checkpoint_dir
from funnelspark.sources.tables import Tables

NUMERIC_FEATURES = ["moves", "skips", "regressions", "max_rank", "last_rank", "funnel_days",
                    "stages_seen"]


def deal_features(spark: SparkSession, data_dir: str, funnel: Funnel = DEFAULT_FUNNEL) -> DataFrame:
    """One row per deal: features, ``closed`` and (for closed deals) ``label``.

    A deal is closed if its current stage is; a reopened deal is open and keeps its whole
    history. The log is reduced to each deal's different moves per day before it meets the deals.
    """
    t = Tables(spark, data_dir)
    log = filter_history(t.stage_history, (funnel.stage_field,)).select(
        "history_id", "opportunity_id", "edit_ts", "field", "old_value", "new_value").dropDuplicates(["history_id"])
    rows = with_ranks(date_parts(apply_clean_rules(log, t.sales_users, funnel)), funnel)
    days = rows.groupBy("opportunity_id", "edit_date", "old_rank", "new_rank", "new_value").agg(
        F.count(F.lit(1)).alias("n"), F.min("edit_ts").alias("first_ts"), F.max("edit_ts").alias("last_ts"))
    closes = first_per_key(days.filter(F.col("new_value").isin(list(funnel.closed_stages))), ("new_value", "edit_date"),
                           order=("first_ts", "new_value")).select(
        "opportunity_id", F.col("new_value").alias("outcome"), F.col("edit_date").alias("closed_date"))
    closed = F.coalesce(F.col("stage_name").isin(list(funnel.closed_stages)), F.lit(False))
    deals = t.opportunities.join(closes, "opportunity_id", "left").select(
        "opportunity_id", "owner_id", "account_country", "type", closed.alias("closed"),
        F.when(closed, F.col("closed_date")).alias("closed_date"),
        F.when(closed, (F.coalesce("outcome", "stage_name") == funnel.won_stage).cast("double")).alias("label"))
    before = F.col("closed_date").isNull() | (F.col("edit_date") < F.col("closed_date"))
    seen = deals.join(days.withColumnRenamed("opportunity_id", "deal"), (F.col("opportunity_id") == F.col("deal")) & before, "left")

    def total(condition):
        return F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0))

    out = seen.groupBy("opportunity_id", "owner_id", "account_country", "type", "closed", "label").agg(
        total(F.lit(True)).alias("moves"),
        total(F.col("new_rank") > F.col("old_rank") + 1).alias("skips"),
        total(F.col("new_rank") < F.col("old_rank")).alias("regressions"),
        F.coalesce(F.max("new_rank"), F.lit(-1)).alias("max_rank"),
        F.coalesce(F.max_by("new_rank", F.struct("last_ts", "new_rank")), F.lit(-1)).alias("last_rank"),
        F.coalesce(F.datediff(F.max("edit_date"), F.min("edit_date")), F.lit(0)).alias("funnel_days"),
        F.size(F.collect_set("new_value")).alias("stages_seen"))
    return out.withColumns({
        "owner_key": F.coalesce(F.col("owner_id").cast("string"), F.lit("(none)")),
        "country_key": F.coalesce(F.col("account_country"), F.lit("(none)")),
        "type_key": F.coalesce(F.col("type"), F.lit("(none)")),
        **{c: F.col(c).cast("double") for c in NUMERIC_FEATURES}})


def propensity_pipeline() -> Pipeline:
    owner = StringIndexer(inputCol="owner_key", outputCol="owner_ix", handleInvalid="keep")
    country = StringIndexer(inputCol="country_key", outputCol="country_ix", handleInvalid="keep")
    kind = StringIndexer(inputCol="type_key", outputCol="type_ix", handleInvalid="keep")
    onehot = OneHotEncoder(inputCols=["owner_ix", "country_ix", "type_ix"],
                           outputCols=["owner_vec", "country_vec", "type_vec"],
                           handleInvalid="keep")
    assemble = VectorAssembler(inputCols=[*NUMERIC_FEATURES, "owner_vec", "country_vec", "type_vec"],
                               outputCol="features")
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01)
    return Pipeline(stages=[owner, country, kind, onehot, assemble, model])


def held_out(df: DataFrame, share: float = 0.2) -> F.Column:
    """Deterministic evaluation flag from the deal id (stable across runs and data order)."""
    return (F.abs(F.xxhash64("opportunity_id")) % 1000) < int(share * 1000)


def held_out_auc(spark: SparkSession, data_dir: str, share: float = 0.2,
                 funnel: Funnel = DEFAULT_FUNNEL) -> float:
    """Area under the ROC curve on a held-out share of closed deals, fitting on the rest.

    An evaluation of the method only; the published scores come from a model
    fitted on every closed deal (:func:`win_propensity_model`).
    """
    closed = deal_features(spark, data_dir, funnel).filter("closed")
    model = propensity_pipeline().fit(closed.filter(~held_out(closed, share)))
    return BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction",
                                         metricName="areaUnderROC").evaluate(
        model.transform(closed.filter(held_out(closed, share))))


def train_propensity(spark: SparkSession, data_dir: str, funnel: Funnel = DEFAULT_FUNNEL
                     ) -> tuple[PipelineModel, DataFrame]:
    """Fit the pipeline on every closed deal; returns (model, features of all deals).

    The features are checkpointed once: the fit passes over them many times and
    scoring reads them again.
    """
    checkpoint_dir(spark)
    feats = deal_features(spark, data_dir, funnel).checkpoint(eager=True)
    return propensity_pipeline().fit(feats.filter("closed")), feats


def win_propensity_model(spark: SparkSession, data_dir: str, funnel: Funnel = DEFAULT_FUNNEL) -> DataFrame:
    """Scores of every deal whose current stage is open, with or without logged moves: the modelled chance of reaching Closed Won."""
    model, feats = train_propensity(spark, data_dir, funnel)
    scored = model.transform(feats.filter(~F.col("closed")))
    return scored.select("opportunity_id", "owner_id", "account_country",
                         F.col("last_rank").cast("int").alias("last_rank"),
                         vector_to_array("probability")[1].alias("win_probability"))
