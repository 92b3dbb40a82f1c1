"""Jobs over saved posterior draws: coefficient and step-size summaries,
report tables, and the partitioned model store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.operators import posterior
from tidewatch.operators.convergence import convergence
from tidewatch.plans.sql import RUN_YEARS_CTE
from tidewatch.session import work_root
from tidewatch.sources import models as store
from tidewatch.sources.tables import read_table

BANDS = posterior.BAND_COLUMNS


def _beta(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "beta_draws")


def _theta(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "theta_draws")


def _runs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "model_runs")


def _quantile_sql(value: str = "value") -> str:
    return ", ".join(f"quantile_cont({value}, {q}) AS {n}" for n, q in
                     [("p05", 0.05), ("p16", 0.16), ("median", 0.5), ("p84", 0.84), ("p95", 0.95)])


BETA_QUANTILES_CTE = f"""q AS (
  SELECT run_id, varname, time_id, {_quantile_sql()}
  FROM beta_draws GROUP BY run_id, varname, time_id
)"""


# --- coefficient_quantiles ---------------------------------------------------

def coefficient_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Posterior quantiles of every coefficient per run, variable and period."""
    return posterior.coefficient_quantiles(_beta(spark, root))


COEFFICIENT_QUANTILES_SQL = f"""WITH {BETA_QUANTILES_CTE}
SELECT * FROM q"""


def approx_coefficient_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate quantiles per run, variable and period for very large draw sets."""
    return posterior.approx_coefficient_quantiles(_beta(spark, root))


# --- coefficient_table_by_year -------------------------------------------------

def coefficient_table_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Each run's coefficient quantiles keyed by calendar year."""
    q = posterior.coefficient_quantiles(_beta(spark, root))
    return posterior.coefficients_by_year(q, _runs(spark, root)).select(
        "run_id", "run_key", "varname", "year", *BANDS)


COEFFICIENT_TABLE_BY_YEAR_SQL = f"""WITH {BETA_QUANTILES_CTE},
{RUN_YEARS_CTE}
SELECT q.run_id, r.run_key, q.varname, CAST(y.year AS INTEGER) AS year,
       q.p05, q.p16, q.median, q.p84, q.p95
FROM q JOIN model_runs r ON q.run_id = r.run_id
LEFT JOIN run_years y ON y.run_id = q.run_id AND y.time_id = q.time_id"""


# --- latest_coefficients ---------------------------------------------------------

def latest_coefficients(spark: SparkSession, root: str) -> DataFrame:
    """Posterior medians of each run's last period, used to score later years."""
    return posterior.latest_coefficients(_beta(spark, root), _runs(spark, root))


LATEST_COEFFICIENTS_SQL = f"""WITH {RUN_YEARS_CTE},
last AS (SELECT run_id, max(time_id) AS time_id FROM beta_draws GROUP BY run_id),
m AS (
  SELECT b.run_id, b.varname, b.time_id, median(b.value) AS median
  FROM beta_draws b JOIN last l ON b.run_id = l.run_id AND b.time_id = l.time_id
  GROUP BY ALL
)
SELECT m.run_id, m.varname, m.time_id, CAST(y.year AS INTEGER) AS year, m.median
FROM m LEFT JOIN run_years y ON y.run_id = m.run_id AND y.time_id = m.time_id"""


# --- significant_terms ---------------------------------------------------------

def significant_terms(spark: SparkSession, root: str) -> DataFrame:
    """Variables whose 90% band excludes zero in at least one period."""
    return posterior.significant_terms(posterior.coefficient_quantiles(_beta(spark, root)))


SIGNIFICANT_TERMS_SQL = f"""WITH {BETA_QUANTILES_CTE}
SELECT run_id, varname, bool_or(p05 > 0 OR p95 < 0) AS significant
FROM q WHERE varname <> 'intercept' GROUP BY run_id, varname"""


# --- coefficient_heat / credible_bands / extend_horizon ---------------------------

RUN_CALENDAR_CTE = """calendar AS (
  SELECT r.run_id, CAST(y.year AS INTEGER) AS year
  FROM model_runs r
  JOIN range(1874, 2017) AS y(year)
    ON y.year <= CASE WHEN r.sample = 'train1990' THEN 1989 ELSE 2016 END
)"""


def coefficient_heat(spark: SparkSession, root: str) -> DataFrame:
    """Variable-by-year grid of posterior medians, excluded years present but empty."""
    q = posterior.coefficient_quantiles(_beta(spark, root))
    return posterior.coefficient_heat(q, _runs(spark, root))


COEFFICIENT_HEAT_SQL = f"""WITH {BETA_QUANTILES_CTE},
{RUN_YEARS_CTE},
{RUN_CALENDAR_CTE},
vars AS (SELECT DISTINCT run_id, varname FROM beta_draws WHERE varname <> 'intercept')
SELECT v.run_id, v.varname, c.year, q.median
FROM vars v JOIN calendar c ON c.run_id = v.run_id
LEFT JOIN run_years y ON y.run_id = c.run_id AND y.year = c.year
LEFT JOIN q ON q.run_id = v.run_id AND q.varname = v.varname AND q.time_id = y.time_id"""


def credible_bands(spark: SparkSession, root: str) -> DataFrame:
    """Median paths with 68% and 90% bands of each run's significant variables."""
    q = posterior.coefficient_quantiles(_beta(spark, root))
    return posterior.credible_bands(q, _runs(spark, root))


CREDIBLE_BANDS_SQL = f"""WITH {BETA_QUANTILES_CTE},
{RUN_YEARS_CTE},
{RUN_CALENDAR_CTE},
sig AS (SELECT run_id, varname FROM q WHERE varname <> 'intercept'
        GROUP BY run_id, varname HAVING bool_or(p05 > 0 OR p95 < 0))
SELECT s.run_id, s.varname, c.year, q.p05, q.p16, q.median, q.p84, q.p95,
       (c.year BETWEEN 1913 AND 1919 OR c.year BETWEEN 1932 AND 1946) AS shaded
FROM sig s JOIN calendar c ON c.run_id = s.run_id
LEFT JOIN run_years y ON y.run_id = c.run_id AND y.year = c.year
LEFT JOIN q ON q.run_id = s.run_id AND q.varname = s.varname AND q.time_id = y.time_id"""


def extend_horizon(spark: SparkSession, root: str, until: int = 2020) -> DataFrame:
    """Each run's last-year bands carried flat to ``until`` as a naive forecast."""
    q = posterior.coefficient_quantiles(_beta(spark, root))
    return posterior.extend_horizon(q, _runs(spark, root), until)


EXTEND_HORIZON_SQL = f"""WITH {BETA_QUANTILES_CTE},
{RUN_YEARS_CTE},
last AS (
  SELECT q.*, y.year AS y FROM q
  JOIN (SELECT run_id, varname, max(time_id) AS t FROM q GROUP BY ALL) m
    ON m.run_id = q.run_id AND m.varname = q.varname AND m.t = q.time_id
  JOIN run_years y ON y.run_id = q.run_id AND y.time_id = q.time_id
)
SELECT run_id, varname, CAST(yr AS INTEGER) AS year, p05, p16, median, p84, p95, yr > y AS extended
FROM (SELECT *, unnest(range(y, greatest(y, 2020) + 1)) AS yr FROM last)"""


# --- step sizes ------------------------------------------------------------------

def step_size_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Posterior summary of each coefficient's random-walk step size per run."""
    return posterior.step_size_quantiles(_theta(spark, root))


STEP_SIZE_QUANTILES_SQL = f"""SELECT run_id, varname, {_quantile_sql()}, count(*) AS draws
FROM theta_draws GROUP BY run_id, varname"""


def density_by_chain(spark: SparkSession, root: str) -> DataFrame:
    """Kernel density of each step-size posterior per chain, to compare chains."""
    return posterior.density_by_chain(_theta(spark, root))


def assign_chains(spark: SparkSession, root: str) -> DataFrame:
    """Chains assigned by position, for draws saved without a chain id."""
    return posterior.assign_chains(_theta(spark, root))


ASSIGN_CHAINS_SQL = """SELECT run_id, varname, chain, draw,
  CAST(ceil(row_number() OVER w / (count(*) OVER (PARTITION BY run_id, varname) / 4.0)) AS INTEGER) AS position_chain
FROM theta_draws WINDOW w AS (PARTITION BY run_id, varname ORDER BY chain, draw)"""


# --- save_model_summary --------------------------------------------------------------

def save_model_summary(spark: SparkSession, root: str) -> DataFrame:
    """Write each run's coefficient table and step-size draws to the model
    store, partitioned by sample and run key; return the written table."""
    runs = _runs(spark, root)
    q = posterior.coefficient_quantiles(_beta(spark, root))
    coefs = posterior.coefficients_by_year(q, runs).select(
        "sample", "run_key", "varname", "year", *BANDS)
    theta = _theta(spark, root).join(F.broadcast(runs.select("run_id", "run_key", "sample")), "run_id")
    out = work_root(spark, "model_store")
    store.write_model(coefs, theta, out)
    return store.read_coefficients(spark, out).select("sample", "run_key", "varname", "year", *BANDS)


SAVE_MODEL_SUMMARY_SQL = f"""WITH {BETA_QUANTILES_CTE},
{RUN_YEARS_CTE}
SELECT r.sample, r.run_key, q.varname, CAST(y.year AS INTEGER) AS year,
       q.p05, q.p16, q.median, q.p84, q.p95
FROM q JOIN model_runs r ON q.run_id = r.run_id
LEFT JOIN run_years y ON y.run_id = q.run_id AND y.time_id = q.time_id"""


# --- convergence_diagnostics ------------------------------------------------------------

def convergence_diagnostics(spark: SparkSession, root: str) -> DataFrame:
    """R-hat of every saved coefficient path (its worst period) and step size."""
    return convergence(_beta(spark, root), _theta(spark, root))


def _rhat_sql(table: str, keys: str) -> str:
    return f"""(SELECT {keys}, CASE WHEN count(*) >= 2 AND min(n) >= 2 AND avg(v) > 0
      THEN sqrt(((avg(n) - 1) / avg(n) * avg(v) + var_samp(m)) / avg(v)) END AS rhat
    FROM (SELECT {keys}, chain, count(*) AS n, avg(value) AS m, var_samp(value) AS v FROM {table} GROUP BY {keys}, chain)
    GROUP BY {keys})"""


CONVERGENCE_DIAGNOSTICS_SQL = f"""WITH b AS {_rhat_sql("beta_draws", "run_id, varname, time_id")},
t AS {_rhat_sql("theta_draws", "run_id, varname")},
w AS (SELECT run_id, varname, max(rhat) AS beta_rhat FROM b GROUP BY run_id, varname)
SELECT w.run_id, w.varname, w.beta_rhat,
       (SELECT min(b.time_id) FROM b WHERE b.run_id = w.run_id AND b.varname = w.varname AND b.rhat = w.beta_rhat) AS worst_time_id,
       t.rhat AS theta_rhat
FROM w LEFT JOIN t ON t.run_id = w.run_id AND t.varname = w.varname"""
