"""ROC curves and AUC per group of scores (per model, split, ...).

Both rest on :func:`tidewatch.functions.ranks.ranked_values`: positives and
negatives are counted per distinct score and accumulated over range-partitioned
chunks, so a split with billions of scores never lands in a single task.

Direction: with ``direction="auto"`` a group's scores are negated first when
the median score of its negatives exceeds that of its positives (medians
average the two middle values). ``direction="higher"`` keeps scores as they
are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.functions.distributions import normal_two_sided_p
from tidewatch.functions.ranks import exact_quantiles, ranked_values
from tidewatch.session import materialise


def _with_direction(scores: DataFrame, by: list[str], score: str, label: str,
                    direction: str, ids: tuple | list = ()) -> DataFrame:
    rows = scores.where(F.col(score).isNotNull() & F.col(label).isin(0, 1)).select(
        *by, *ids, F.col(label).cast("int").alias("_label"), F.col(score).cast("double").alias("_score"))
    if direction != "auto":
        return rows.withColumn("_s", F.col("_score"))
    med = exact_quantiles(rows, [*by, "_label"], "_score", {"_med": 0.5})
    flips = (med.groupBy(*by)
             .agg(F.max(F.when(F.col("_label") == 0, F.col("_med"))).alias("_m0"),
                  F.max(F.when(F.col("_label") == 1, F.col("_med"))).alias("_m1"))
             .select(*by, F.coalesce(F.col("_m0") > F.col("_m1"), F.lit(False)).alias("_flip")))
    # One row per group, that is per method and split, so it is broadcast; without groups the
    # single row is attached on a constant key.
    if by:
        joined = rows.join(F.broadcast(flips), by, "left")
    else:
        joined = (rows.withColumn("_k", F.lit(0))
                  .join(F.broadcast(flips.withColumn("_k", F.lit(0))), "_k", "left").drop("_k"))
    return joined.withColumn(
        "_s", F.when(F.coalesce("_flip", F.lit(False)), -F.col("_score")).otherwise(F.col("_score")))


def _ranked(scores: DataFrame, by: list[str], score: str, label: str, direction: str) -> DataFrame:
    return _class_ranks(_with_direction(scores, by, score, label, direction), by)


def _class_ranks(signed: DataFrame, by: list[str]) -> DataFrame:
    return ranked_values(signed, by, "_s", {
        "pos": F.when(F.col("_label") == 1, 1).otherwise(0),
        "neg": F.when(F.col("_label") == 0, 1).otherwise(0)})


def roc_auc(scores: DataFrame, by: list[str], score: str = "score", label: str = "label",
            direction: str = "auto") -> DataFrame:
    """Per group: positives, negatives and the area under the ROC curve, the
    share of (positive, negative) pairs where the positive scores higher, ties
    counting one half. NULL when either class is empty."""
    ranked = _ranked(scores, by, score, label, direction)
    wins = F.col("pos") * (F.col("neg_before") + F.col("neg") * 0.5)
    agg = ranked.groupBy(*by).agg(F.max("pos_total").alias("positives"),
                                  F.max("neg_total").alias("negatives"),
                                  F.sum(wins).alias("_wins"))
    return agg.select(*by, F.col("positives").cast("bigint"), F.col("negatives").cast("bigint"),
                      F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
                             F.col("_wins") / (F.col("positives") * F.col("negatives")))
                      .alias("auc"))


def roc_curve(scores: DataFrame, by: list[str], score: str = "score", label: str = "label",
              direction: str = "auto") -> DataFrame:
    """Sensitivity and specificity at every threshold: minus infinity, the
    midpoints between consecutive distinct scores, and plus infinity."""
    ranked = _ranked(scores, by, score, label, direction)
    P, N = F.col("pos_total"), F.col("neg_total")
    mids = ranked.where(F.col("next_value").isNotNull()).select(
        *by,
        ((F.col("_s") + F.col("next_value")) / 2).alias("threshold"),
        F.try_divide((P - F.col("pos_before") - F.col("pos")).cast("double"), P).alias("sensitivity"),
        F.try_divide((F.col("neg_before") + F.col("neg")).cast("double"), N).alias("specificity"))
    totals = ranked.groupBy(*by).agg(F.max("pos_total").alias("pos_total"),
                                     F.max("neg_total").alias("neg_total"))
    lo = totals.select(*by, F.lit(float("-inf")).alias("threshold"),
                       F.try_divide(P.cast("double"), P).alias("sensitivity"),
                       F.try_divide(F.lit(0.0), N).alias("specificity"))
    hi = totals.select(*by, F.lit(float("inf")).alias("threshold"),
                       F.try_divide(F.lit(0.0), P).alias("sensitivity"),
                       F.try_divide(N.cast("double"), N).alias("specificity"))
    return lo.unionByName(mids).unionByName(hi)


def placements(scores: DataFrame, by: list[str], ids: list[str], score: str = "score", label: str = "label",
               direction: str = "auto") -> DataFrame:
    """The share of the other class that each row is told apart from: for a positive row the
    negatives that score lower, for a negative one the positives that score higher, ties counting
    one half. Their means over either class are the AUC of the group."""
    signed = materialise(_with_direction(scores, by, score, label, direction, ids))
    p, n = F.col("pos_total"), F.col("neg_total")
    below = F.try_divide(F.col("neg_before") + F.col("neg") * 0.5, n)
    above = F.try_divide(p - F.col("pos_before") - F.col("pos") * 0.5, p)
    shares = _class_ranks(signed, by).select(*by, "_s", below.alias("_below"), above.alias("_above"))
    return signed.join(shares, [*by, "_s"]).select(
        *by, *ids, "_label", F.when(F.col("_label") == 1, F.col("_below")).otherwise(F.col("_above")).alias("share"))


def auc_differences(scores: DataFrame, by: list[str], method: str, ids: list[str], score: str = "score",
                    label: str = "label") -> DataFrame:
    """Test each pair of methods that scored the same rows for a difference between their AUCs.

    The variance of the difference follows from the two methods' shares of each row (see
    :func:`placements`), which takes into account that both erred on the same rows. Rows are only
    ranked and summed up; no pair of rows is ever formed."""
    rows = (placements(scores, [*by, method], ids, score, label).groupBy(*by, *ids, "_label")
            .agg(F.array_sort(F.collect_list(F.struct(F.col(method).alias("m"), "share"))).alias("s")))
    pairs = F.flatten(F.transform("s", lambda a, i: F.transform(
        F.slice("s", i + 2, F.size("s")),
        lambda b: F.struct(a["m"].alias("a"), b["m"].alias("b"), (a["share"] - b["share"]).alias("d")))))
    side = lambda k: F.when(F.col("_label") == k, F.col("p.d"))
    sums = rows.select(*by, "_label", F.explode(pairs).alias("p")).groupBy(
        *by, F.col("p.a").alias(f"{method}_a"), F.col("p.b").alias(f"{method}_b")).agg(
        F.avg(side(1)).alias("difference"),
        F.sqrt(F.var_samp(side(1)) / F.count(side(1)) + F.var_samp(side(0)) / F.count(side(0))).alias("std_error"))
    z = F.when(F.col("std_error") > 0, F.col("difference") / F.col("std_error"))
    return sums.withColumn("p_value", normal_two_sided_p(z))


def best_threshold(scores: DataFrame, by: list[str], score: str = "score", label: str = "label") -> DataFrame:
    """Per group the score from which on alarms give the largest sum of sensitivity and specificity,
    the highest of equals. Groups of one class have none."""
    ranked = _ranked(scores, by, score, label, "higher")
    p, n = F.col("pos_total"), F.col("neg_total")
    # The sum times both class sizes: whole numbers, so that ties are exact.
    gain = (p - F.col("pos_before")) * n + F.col("neg_before") * p
    return (ranked.where((p > 0) & (n > 0)).groupBy(*by)
            .agg(F.max(F.struct(gain.alias("gain"), F.col("_s").alias("threshold"))).alias("b"))
            .select(*by, "b.threshold"))
