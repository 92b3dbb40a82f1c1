"""Decisions drawn from the prediction study: does one method really warn better than another,
and what would its alarms have been worth?"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.operators import evaluation
from tidewatch.plans.study import method_scores
from tidewatch.session import saved


def auc_difference_test(spark: SparkSession, root: str) -> DataFrame:
    """Difference of the AUCs of each pair of methods per split, with its standard error and p-value."""
    scores = saved(method_scores(spark, root), "method_scores")
    return evaluation.auc_differences(scores, ["split"], "method", ["iso", "year"], label="crisis")


def alarm_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Alarms of each method from 1990 on, at the threshold that told the earlier years apart best."""
    scores = saved(method_scores(spark, root), "method_scores")
    chosen = evaluation.best_threshold(scores.where(F.col("split") == "train"), ["method"], label="crisis")
    methods = scores.select("method").distinct().join(chosen, "method", "left")
    alarm, positive = F.col("score") >= F.col("threshold"), F.col("crisis") == 1
    test = scores.where(F.col("split") == "test").join(F.broadcast(methods), "method")
    counts = test.groupBy("method").agg(
        F.count_if(positive & alarm).alias("hits"), F.count_if(positive & ~alarm).alias("misses"),
        F.count_if(~positive & alarm).alias("false_alarms"), F.count_if(~positive & ~alarm).alias("quiet"))
    known = lambda c: F.when(F.col("threshold").isNotNull(), F.coalesce(c, F.lit(0))).alias(c)
    return methods.join(counts, "method", "left").select(
        "method", "threshold", *[known(c) for c in ("hits", "misses", "false_alarms", "quiet")])
