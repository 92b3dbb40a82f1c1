"""Scoring design rows with coefficient tables.

Coefficient tables are small (runs x periods x variables, independent of the
number of observations). They are pivoted to one row per run (and period)
with a column per variable and broadcast to the design rows, so a score is a
projection: ``1 / (1 + exp(-(b_0 + sum_j b_j x_j)))``, computed JVM-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.functions.columns import sigmoid

INTERCEPT = "intercept"


def coefficient_column(name: str) -> str:
    return f"b__{name}"


def pivot_coefficients(coefs: DataFrame, keys: list[str], predictors: list[str],
                       value: str = "median") -> DataFrame:
    """Long ``(keys, varname, value)`` to one row per key with ``b__<var>`` columns."""
    names = [INTERCEPT, *predictors]
    wide = (coefs.where(F.col("varname").isin(names))
            .groupBy(*keys).pivot("varname", names).agg(F.first(value)))
    return wide.select(*keys, *[F.col(n).alias(coefficient_column(n)) for n in names])


def linear_predictor(predictors: list[str]) -> Column:
    """Intercept plus coefficient-weighted predictors; a coefficient missing
    from the table counts as 0 (the variable is not in that model)."""
    eta = F.coalesce(F.col(coefficient_column(INTERCEPT)), F.lit(0.0))
    for p in predictors:
        eta = eta + F.coalesce(F.col(coefficient_column(p)), F.lit(0.0)) * F.col(p)
    return eta


def score(design: DataFrame, wide_coefs: DataFrame, on: list[str], predictors: list[str],
          out: str = "probability") -> DataFrame:
    """Attach each design row's coefficients (broadcast, bounded by the model
    grid) and compute its probability."""
    joined = design.join(F.broadcast(wide_coefs), on)
    drop = [coefficient_column(n) for n in [INTERCEPT, *predictors]]
    return joined.withColumn(out, sigmoid(linear_predictor(predictors))).drop(*drop)


def static_coefficients(spark, names: list[str], beta, label: str) -> DataFrame:
    """A fitted static model as a long ``(varname, <label>)`` table."""
    return spark.createDataFrame([(n, float(b)) for n, b in zip(names, beta)],
                                 f"varname string, {label} double")
