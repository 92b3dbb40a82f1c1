"""Jobs that build the modelling sample and evaluate simple crisis signals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.operators import chronology, design, evaluation, features, labels
from tidewatch.plans.panel import SIGNAL_INPUTS, load_bank, load_panel
from tidewatch.plans.sql import DESIGN_CTE
from tidewatch.session import materialise
from tidewatch.sources.schemas import MEASURES


def panel_with_flags(spark: SparkSession, root: str, measures: list[str] | None = None) -> DataFrame:
    """Panel rows with ``measures`` (all by default) plus the ``jst``, ``joint``
    and ``bvx`` flags."""
    panel = load_panel(spark, root, measures)
    return chronology.crisis_flags(panel, load_bank(spark, root), keep=panel.columns)


def credit_slope_columns() -> dict[str, F.Column]:
    """The two signal columns: two-year credit-to-GDP change and yield slope."""
    w = labels.entity_window()
    return {
        "diff_credit": features.lag_diff(features.level_columns()["credit"], 2, 100.0, w),
        "slope": F.col("ltrate") - F.col("stir"),
    }


def staying_rows(spark: SparkSession, root: str, extra: dict[str, F.Column] | None = None,
                 target: str = "joint", measures: list[str] | None = None) -> DataFrame:
    """Design rows, carrying ``extra`` columns computed on the full panel first
    (so lags see every panel row, including ones that do not stay). ``measures``
    are the panel measures the extra columns read."""
    extra = extra or {}
    base = panel_with_flags(spark, root, measures if extra else [])
    if extra:
        base = base.withColumns(extra)
    return design.design_rows(base, target=target, extra=list(extra))


# --- design_rows / design_summary / time_index --------------------------------

def design_rows(spark: SparkSession, root: str) -> DataFrame:
    """Economy-years a crisis-warning model learns from: label and split."""
    return staying_rows(spark, root)


DESIGN_ROWS_SQL = f"""WITH {DESIGN_CTE}
SELECT iso, year, label, split FROM design"""


def design_summary(spark: SparkSession, root: str) -> DataFrame:
    """Rows, positives and distinct periods of the sample, overall and per split."""
    return design.design_summary(staying_rows(spark, root))


DESIGN_SUMMARY_SQL = f"""WITH {DESIGN_CTE}
SELECT 'all' AS split, count(*) AS rows, CAST(coalesce(sum(label), 0) AS BIGINT) AS positives,
       count(DISTINCT year) AS periods FROM design
UNION ALL
SELECT s.split, count(d.year), CAST(coalesce(sum(d.label), 0) AS BIGINT), count(DISTINCT d.year)
FROM (VALUES ('train'), ('test')) AS s(split) LEFT JOIN design d ON d.split = s.split
GROUP BY s.split"""


def time_index(spark: SparkSession, root: str) -> DataFrame:
    """Modelling periods numbered 1..T without gaps."""
    return design.time_index(staying_rows(spark, root))


TIME_INDEX_SQL = f"""WITH {DESIGN_CTE}
SELECT year, CAST(dense_rank() OVER (ORDER BY year) AS INTEGER) AS time_id
FROM (SELECT DISTINCT year FROM design)"""


# --- drop_constant_predictors -------------------------------------------------

def drop_constant_predictors(spark: SparkSession, root: str) -> DataFrame:
    """Distinct non-null values of each candidate measure over the modelling
    rows; a measure with fewer than two is dropped from the design."""
    rows = staying_rows(spark, root, {m: F.col(m) for m in MEASURES}, measures=MEASURES)
    return design.distinct_value_counts(rows, MEASURES)


DROP_CONSTANT_PREDICTORS_SQL = f"""WITH {DESIGN_CTE}
SELECT predictor, CAST(distinct_values AS BIGINT) AS distinct_values, distinct_values >= 2 AS kept FROM (
  {' UNION ALL '.join(f"SELECT '{m}' AS predictor, count(DISTINCT {m}) AS distinct_values FROM design" for m in MEASURES)}
)"""


# --- credit_slope_design ---------------------------------------------------------

def credit_slope_frame(spark: SparkSession, root: str) -> DataFrame:
    """Scaled two-predictor design: pooled z-scores of the credit change and
    the slope over all staying rows, complete rows only, features [1, z, z]."""
    rows = materialise(staying_rows(spark, root, credit_slope_columns(), measures=SIGNAL_INPUTS))
    scaled = design.pooled_zscores(rows, {"diff_credit": "z_credit", "slope": "z_slope"})
    return (scaled.where(F.col("z_credit").isNotNull() & F.col("z_slope").isNotNull())
            .select("iso", "year", "label", "split", "z_credit", "z_slope",
                    F.array(F.lit(1.0), F.col("z_credit"), F.col("z_slope")).alias("features")))


def credit_slope_design(spark: SparkSession, root: str) -> DataFrame:
    return credit_slope_frame(spark, root)


def _div(a: str, b: str) -> str:
    return f"CASE WHEN {b} = 0 THEN NULL ELSE {a} / {b} END"


SIGNALS_CTE = f"""{DESIGN_CTE},
signals AS (
  SELECT iso, year, ltrate - stir AS slope,
         ({_div('tloans', 'gdp')} - lag({_div('tloans', 'gdp')}, 2) OVER w) * 100 AS diff_credit
  FROM panel WINDOW w AS (PARTITION BY iso ORDER BY year)
),
staying AS (
  SELECT d.iso, d.year, d.label, d.split, s.diff_credit, s.slope
  FROM design d JOIN signals s ON d.iso = s.iso AND d.year = s.year
)"""

CREDIT_SLOPE_DESIGN_SQL = f"""WITH {SIGNALS_CTE},
stats AS (SELECT avg(diff_credit) AS mc, stddev_samp(diff_credit) AS sc,
                 avg(slope) AS ms, stddev_samp(slope) AS ss FROM staying),
z AS (
  SELECT iso, year, label, split,
         CASE WHEN sc = 0 THEN NULL ELSE (diff_credit - mc) / sc END AS z_credit,
         CASE WHEN ss = 0 THEN NULL ELSE (slope - ms) / ss END AS z_slope
  FROM staying, stats
)
SELECT iso, year, label, split, z_credit, z_slope, [1.0, z_credit, z_slope] AS features
FROM z WHERE z_credit IS NOT NULL AND z_slope IS NOT NULL"""


# --- credit_signal_auc / credit_signal_roc ----------------------------------------

def credit_signal_scores(spark: SparkSession, root: str) -> DataFrame:
    rows = staying_rows(spark, root, credit_slope_columns(), measures=SIGNAL_INPUTS)
    return rows.where(F.col("diff_credit").isNotNull()).select(
        "iso", "year", "split", "label", F.col("diff_credit").alias("score"))


def _all_splits(spark: SparkSession, df: DataFrame) -> DataFrame:
    splits = spark.createDataFrame([("train",), ("test",)], "split string")
    return F.broadcast(splits).join(df, "split", "left")


def credit_signal_auc(spark: SparkSession, root: str) -> DataFrame:
    """AUC of the two-year credit-to-GDP change as a crisis warning, per split."""
    auc = evaluation.roc_auc(credit_signal_scores(spark, root), ["split"])
    return _all_splits(spark, auc).select(
        "split", F.coalesce("positives", F.lit(0)).cast("bigint").alias("positives"),
        F.coalesce("negatives", F.lit(0)).cast("bigint").alias("negatives"), "auc")


_SIGNED_CTE = f"""{SIGNALS_CTE},
scored AS (SELECT split, label, diff_credit AS s FROM staying WHERE diff_credit IS NOT NULL),
med AS (SELECT split, median(s) FILTER (WHERE label = 0) AS m0,
               median(s) FILTER (WHERE label = 1) AS m1 FROM scored GROUP BY split),
signed AS (SELECT c.split, c.label, CASE WHEN coalesce(m.m0 > m.m1, false) THEN -c.s ELSE c.s END AS s
           FROM scored c JOIN med m ON c.split = m.split)"""

CREDIT_SIGNAL_AUC_SQL = f"""WITH {_SIGNED_CTE},
wins AS (
  SELECT p.split, sum(CASE WHEN p.s > n.s THEN 1.0 WHEN p.s = n.s THEN 0.5 ELSE 0.0 END) AS w
  FROM signed p JOIN signed n ON p.split = n.split AND p.label = 1 AND n.label = 0
  GROUP BY p.split
),
counts AS (SELECT split, CAST(sum(label) AS BIGINT) AS positives,
                  CAST(count(*) - sum(label) AS BIGINT) AS negatives FROM signed GROUP BY split)
SELECT s.split, coalesce(c.positives, 0) AS positives, coalesce(c.negatives, 0) AS negatives,
       CASE WHEN c.positives > 0 AND c.negatives > 0 THEN coalesce(w.w, 0) / (c.positives * c.negatives) END AS auc
FROM (VALUES ('train'), ('test')) AS s(split)
LEFT JOIN counts c ON c.split = s.split LEFT JOIN wins w ON w.split = s.split"""


def credit_signal_roc(spark: SparkSession, root: str) -> DataFrame:
    """ROC curve of the credit-to-GDP change as a crisis warning, per split."""
    return evaluation.roc_curve(credit_signal_scores(spark, root), ["split"])


CREDIT_SIGNAL_ROC_SQL = f"""WITH {_SIGNED_CTE},
d AS (SELECT split, s, sum(label) AS pos, count(*) - sum(label) AS neg FROM signed GROUP BY split, s),
c AS (
  SELECT split, s, lead(s) OVER (PARTITION BY split ORDER BY s) AS nx,
         sum(pos) OVER (PARTITION BY split ORDER BY s) AS cpos,
         sum(neg) OVER (PARTITION BY split ORDER BY s) AS cneg,
         sum(pos) OVER (PARTITION BY split) AS p, sum(neg) OVER (PARTITION BY split) AS n
  FROM d
),
t AS (SELECT DISTINCT split, p, n FROM c)
SELECT split, (s + nx) / 2 AS threshold,
       CASE WHEN p > 0 THEN (p - cpos) / p END AS sensitivity,
       CASE WHEN n > 0 THEN cneg / n END AS specificity
FROM c WHERE nx IS NOT NULL
UNION ALL SELECT split, '-infinity'::DOUBLE, CASE WHEN p > 0 THEN 1.0 END, CASE WHEN n > 0 THEN 0.0 END FROM t
UNION ALL SELECT split, 'infinity'::DOUBLE, CASE WHEN p > 0 THEN 0.0 END, CASE WHEN n > 0 THEN 1.0 END FROM t"""
