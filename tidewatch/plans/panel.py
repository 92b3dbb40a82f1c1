"""Jobs over the latest-vintage panel: build it, derive features, label and
profile it. Each job takes the Spark session and the folder holding the input
tables, and returns its result as a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.operators import chronology, features, labels, stats
from tidewatch.operators.panel import build_panel
from tidewatch.plans.sql import BANK_CTE, PANEL_CTE
from tidewatch.session import work_root
from tidewatch.sources.schemas import MEASURES
from tidewatch.sources.tables import read_parquet, read_table, write_table

PANEL_COLUMNS = ["iso", "year", "release_id", "vintage", "crisis_jst", *MEASURES]


def load_panel(spark: SparkSession, root: str, measures: list[str] | None = None) -> DataFrame:
    """The latest-vintage panel built from ``<root>/macro_releases``, carrying
    ``measures`` (all 19 by default)."""
    return build_panel(read_table(spark, root, "macro_releases"), measures)


# Measures each family of features reads.
LEVEL_INPUTS = ["ltrate", "stir", "gdp", "tloans", "thh", "tbus", "money", "ca", "hpnom", "cpi"]
DIFF_INPUTS = ["ltrate", "gdp", "tloans", "thh", "tbus", "money", "ca", "iy", "debtgdp", "lev", "ltd",
               "noncore", "xrusd"]
GROWTH_INPUTS = ["cpi", "rconpc", "hpnom"]
SIGNAL_INPUTS = ["ltrate", "stir", "tloans", "gdp"]


def load_bank(spark: SparkSession, root: str) -> DataFrame:
    return chronology.clean_bank_crises(read_table(spark, root, "bank_crises"))


def load_flags(spark: SparkSession, root: str) -> DataFrame:
    """Panel rows with the three crisis flags ``jst``, ``joint`` and ``bvx``."""
    return chronology.crisis_flags(load_panel(spark, root, []), load_bank(spark, root))


# --- latest_vintage_panel -------------------------------------------------

def latest_vintage_panel(spark: SparkSession, root: str) -> DataFrame:
    """Build the panel and write it as a table; returns the written table."""
    out = f"{work_root(spark, 'latest_vintage_panel')}/panel"
    write_table(load_panel(spark, root).select(*PANEL_COLUMNS), out)
    return read_parquet(spark, out)


LATEST_VINTAGE_PANEL_SQL = f"""WITH {PANEL_CTE}
SELECT {', '.join(PANEL_COLUMNS)} FROM panel"""


# --- derive_levels --------------------------------------------------------

LEVELS = ["slope", "credit", "credit_hh", "credit_bus", "money_gdp", "ca_gdp", "dsr",
          "hpreal", "gdpreal"]


def derive_levels(spark: SparkSession, root: str) -> DataFrame:
    """Yield-curve slope, GDP ratios and deflated prices per economy-year."""
    panel = load_panel(spark, root, LEVEL_INPUTS)
    return features.derive_levels(panel).select("iso", "year", *LEVELS)


def _div(a: str, b: str) -> str:
    return f"CASE WHEN {b} = 0 THEN NULL ELSE {a} / {b} END"


LEVELS_SQL = f"""WITH {PANEL_CTE}
SELECT iso, year, ltrate - stir AS slope, {_div('tloans', 'gdp')} AS credit,
       {_div('thh', 'gdp')} AS credit_hh, {_div('tbus', 'gdp')} AS credit_bus,
       {_div('money', 'gdp')} AS money_gdp, {_div('ca', 'gdp')} AS ca_gdp,
       {_div('tloans * ltrate', 'gdp')} AS dsr, {_div('hpnom', 'cpi')} * 100 AS hpreal,
       {_div('gdp', 'cpi')} * 100 AS gdpreal
FROM panel"""


# --- two_year_differences ---------------------------------------------------

DIFF_COLUMNS = [f"diff_{n}" for n, _ in features.DIFF_SERIES]


def two_year_differences(spark: SparkSession, root: str) -> DataFrame:
    """Two-year changes of ratio and banking indicators per economy-year."""
    return features.two_year_differences(load_panel(spark, root, DIFF_INPUTS))


TWO_YEAR_DIFFERENCES_SQL = f"""WITH {PANEL_CTE},
s AS (
  SELECT iso, year, {_div('tloans', 'gdp')} AS credit, {_div('thh', 'gdp')} AS credit_hh,
         {_div('tbus', 'gdp')} AS credit_bus, {_div('tloans * ltrate', 'gdp')} AS dsr,
         iy, debtgdp AS pdebt, {_div('money', 'gdp')} AS money, {_div('ca', 'gdp')} AS ca,
         lev, ltd, noncore, xrusd
  FROM panel
), d AS (
  SELECT iso, year,
    (credit - lag(credit, 2) OVER w) * 100 AS diff_credit,
    (credit_hh - lag(credit_hh, 2) OVER w) * 100 AS diff_credit_hh,
    (credit_bus - lag(credit_bus, 2) OVER w) * 100 AS diff_credit_bus,
    (dsr - lag(dsr, 2) OVER w) * 100 AS diff_dsr,
    (iy - lag(iy, 2) OVER w) * 100 AS diff_iy,
    (pdebt - lag(pdebt, 2) OVER w) * 100 AS diff_pdebt,
    (money - lag(money, 2) OVER w) * 100 AS diff_money,
    (ca - lag(ca, 2) OVER w) * 100 AS diff_ca,
    lev - lag(lev, 2) OVER w AS diff_lev,
    ltd - lag(ltd, 2) OVER w AS diff_ltd,
    noncore - lag(noncore, 2) OVER w AS diff_noncore,
    xrusd - lag(xrusd, 2) OVER w AS xr
  FROM s WINDOW w AS (PARTITION BY iso ORDER BY year)
)
SELECT * EXCLUDE (xr), CASE WHEN xr < -100 THEN -100.0 WHEN xr > 100 THEN 100.0 ELSE xr END AS diff_xrusd
FROM d"""


# --- two_year_growth ------------------------------------------------------

def two_year_growth(spark: SparkSession, root: str) -> DataFrame:
    """Two-year growth of cpi, real consumption and real house prices,
    winsorised at each economy's own 5% and 95% quantiles."""
    return features.two_year_growth(load_panel(spark, root, GROWTH_INPUTS))


def _winsor_sql(col: str) -> str:
    return (f"CASE WHEN {col} < quantile_cont({col}, 0.05) OVER e THEN quantile_cont({col}, 0.05) OVER e "
            f"WHEN {col} > quantile_cont({col}, 0.95) OVER e THEN quantile_cont({col}, 0.95) OVER e "
            f"ELSE {col} END")


TWO_YEAR_GROWTH_SQL = f"""WITH {PANEL_CTE},
g AS (
  SELECT iso, year,
    {_div('cpi', 'lag(cpi, 2) OVER w')} * 100 - 100 AS growth_cpi,
    {_div('rconpc', 'lag(rconpc, 2) OVER w')} * 100 - 100 AS growth_rcon,
    {_div('hp', 'lag(hp, 2) OVER w')} * 100 - 100 AS growth_hpreal
  FROM (SELECT *, {_div('hpnom', 'cpi')} * 100 AS hp FROM panel)
  WINDOW w AS (PARTITION BY iso ORDER BY year)
)
SELECT iso, year, {_winsor_sql('growth_cpi')} AS growth_cpi,
       {_winsor_sql('growth_rcon')} AS growth_rcon,
       {_winsor_sql('growth_hpreal')} AS growth_hpreal
FROM g WINDOW e AS (PARTITION BY iso)"""


# --- real_equity_growth -----------------------------------------------------

def real_equity_growth(spark: SparkSession, root: str) -> DataFrame:
    """Two-year real equity return, winsorised within each economy."""
    return features.real_equity_growth(load_panel(spark, root, ["eq_tr", "cpi"]))


REAL_EQUITY_GROWTH_SQL = f"""WITH {PANEL_CTE},
g AS (
  SELECT iso, year,
    ((1 + eq_tr) * (1 + lag(eq_tr, 1) OVER w) - 1) * 100
      - ({_div('cpi', 'lag(cpi, 2) OVER w')} * 100 - 100) AS growth_equity
  FROM panel WINDOW w AS (PARTITION BY iso ORDER BY year)
)
SELECT iso, year, {_winsor_sql('growth_equity')} AS growth_equity
FROM g WINDOW e AS (PARTITION BY iso)"""


# --- peer_mean_features -----------------------------------------------------

def peer_mean_features(spark: SparkSession, root: str) -> DataFrame:
    """Global twins of the slope and the credit change: per economy-year, the
    mean over all other economies of the same year."""
    panel = load_panel(spark, root, SIGNAL_INPUTS)
    w = labels.entity_window()
    dom = panel.select(
        "iso", "year",
        (F.col("ltrate") - F.col("stir")).alias("slope"),
        features.lag_diff(features.level_columns()["credit"], 2, 100.0, w).alias("diff_credit"))
    return features.peer_mean(dom, ["slope", "diff_credit"]).select(
        "iso", "year", "slope_glo", "diff_credit_glo")


PEER_MEAN_FEATURES_SQL = f"""WITH {PANEL_CTE},
dom AS (
  SELECT iso, year, ltrate - stir AS slope,
         ({_div('tloans', 'gdp')} - lag({_div('tloans', 'gdp')}, 2) OVER w) * 100 AS diff_credit
  FROM panel WINDOW w AS (PARTITION BY iso ORDER BY year)
)
SELECT a.iso, a.year, avg(b.slope) AS slope_glo, avg(b.diff_credit) AS diff_credit_glo
FROM dom a LEFT JOIN dom b ON a.year = b.year AND a.iso <> b.iso
GROUP BY a.iso, a.year"""


# --- forward_equity_return -------------------------------------------------

def forward_equity_return(spark: SparkSession, root: str) -> DataFrame:
    """Equity return one and two rows ahead, clamped to its pooled 0.5% and
    99.5% quantiles: an alternative, continuous target."""
    return features.forward_return(load_panel(spark, root, ["eq_tr"]))


FORWARD_EQUITY_RETURN_SQL = f"""WITH {PANEL_CTE},
b AS (SELECT quantile_cont(eq_tr, 0.005) AS lo, quantile_cont(eq_tr, 0.995) AS hi FROM panel),
w AS (
  SELECT iso, year, CASE WHEN eq_tr < lo THEN lo WHEN eq_tr > hi THEN hi ELSE eq_tr END AS w
  FROM panel, b
)
SELECT iso, year, lead(w, 1) OVER o AS fwd1, lead(w, 2) OVER o AS fwd2
FROM w WINDOW o AS (PARTITION BY iso ORDER BY year)"""


# --- crisis_chronology ------------------------------------------------------

def crisis_chronology(spark: SparkSession, root: str) -> DataFrame:
    """The three crisis flags of every panel economy-year."""
    return load_flags(spark, root)


CRISIS_CHRONOLOGY_SQL = f"""WITH {PANEL_CTE},
{BANK_CTE}
SELECT p.iso, p.year, p.crisis_jst AS jst,
       CASE WHEN p.crisis_jst IS NULL AND b.jc IS NULL THEN NULL
            ELSE greatest(coalesce(p.crisis_jst, b.jc), coalesce(b.jc, p.crisis_jst)) END AS joint,
       b.c_b30 AS bvx
FROM panel p LEFT JOIN bank b ON p.iso = b.iso AND p.year = b.year"""


def chronology_agreement(spark: SparkSession, root: str) -> DataFrame:
    """How often the two crisis chronologies agree: panel economy-years counted
    by the pair (main flag, second flag), missing flags kept as their own cell."""
    panel = load_panel(spark, root, [])
    bank = load_bank(spark, root).select(F.col("iso3").alias("iso"), "year", "jc")
    return (panel.join(bank, ["iso", "year"], "left")
            .groupBy(F.col("crisis_jst").alias("jst"), "jc")
            .agg(F.count(F.lit(1)).alias("rows")))


CHRONOLOGY_AGREEMENT_SQL = f"""WITH {PANEL_CTE},
{BANK_CTE}
SELECT p.crisis_jst AS jst, b.jc, count(*) AS rows
FROM panel p LEFT JOIN bank b ON p.iso = b.iso AND p.year = b.year
GROUP BY ALL"""


# --- pre_crisis_label / post_crisis_exclusion ---------------------------------

def pre_crisis_label(spark: SparkSession, root: str) -> DataFrame:
    """1 if a crisis (main chronology) starts in either of the next two rows."""
    panel = load_panel(spark, root, [])
    return panel.select("iso", "year", labels.pre_event_label("crisis_jst").alias("label"))


PRE_CRISIS_LABEL_SQL = f"""WITH {PANEL_CTE}
SELECT iso, year,
       CAST((lead(crisis_jst, 1) OVER w = 1) OR (lead(crisis_jst, 2) OVER w = 1) AS INTEGER) AS label
FROM panel WINDOW w AS (PARTITION BY iso ORDER BY year)"""


def post_crisis_exclusion(spark: SparkSession, root: str) -> DataFrame:
    """Rows in or within four rows after a crisis, or with unknown recent history."""
    panel = load_panel(spark, root, [])
    return panel.select("iso", "year", (~labels.clean_history("crisis_jst")).alias("excluded"))


POST_CRISIS_EXCLUSION_SQL = f"""WITH {PANEL_CTE}
SELECT iso, year,
       NOT coalesce(crisis_jst = 0 AND lag(crisis_jst, 1) OVER w = 0 AND lag(crisis_jst, 2) OVER w = 0
                    AND lag(crisis_jst, 3) OVER w = 0 AND lag(crisis_jst, 4) OVER w = 0, false) AS excluded
FROM panel WINDOW w AS (PARTITION BY iso ORDER BY year)"""


# --- profiles and reshapes ----------------------------------------------------

def missing_profile(spark: SparkSession, root: str) -> DataFrame:
    """Missing values per panel column (crisis flag and the 19 measures)."""
    return stats.profile_missing(load_panel(spark, root), ["crisis_jst", *MEASURES])


MISSING_PROFILE_SQL = f"""WITH {PANEL_CTE}
SELECT column_name, CAST(rows AS BIGINT) AS rows, CAST(missing AS BIGINT) AS missing FROM (
  {' UNION ALL '.join(f"SELECT '{c}' AS column_name, count(*) AS rows, count(*) - count({c}) AS missing FROM panel"
                      for c in ['crisis_jst', *MEASURES])}
)"""


def panel_long(spark: SparkSession, root: str) -> DataFrame:
    """The panel's 19 measures in long form, missing values kept."""
    return stats.to_long(load_panel(spark, root), ["iso", "year"], MEASURES)


PANEL_LONG_SQL = f"""WITH {PANEL_CTE}
SELECT iso, year, measure, value FROM panel
UNPIVOT INCLUDE NULLS (value FOR measure IN ({', '.join(MEASURES)}))"""


def complete_periods(spark: SparkSession, root: str) -> DataFrame:
    """Every year between an economy's first and last panel year, with
    ``observed`` false where it did not report."""
    return stats.complete_periods(load_panel(spark, root, ["gdp"]), carry=["crisis_jst", "gdp"])


COMPLETE_PERIODS_SQL = f"""WITH {PANEL_CTE},
spans AS (SELECT iso, min(year) AS lo, max(year) AS hi FROM panel GROUP BY iso),
grid AS (SELECT iso, CAST(unnest(range(lo, hi + 1)) AS INTEGER) AS year FROM spans)
SELECT g.iso, g.year, p.iso IS NOT NULL AS observed, p.crisis_jst, p.gdp
FROM grid g LEFT JOIN panel p ON g.iso = p.iso AND g.year = p.year"""


# --- correlations ---------------------------------------------------------------

def measure_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Pearson correlation of every ordered pair of the 19 measures."""
    return stats.pairwise_corr(load_panel(spark, root), MEASURES)


def _corr_pairs_sql() -> str:
    parts = []
    for a in MEASURES:
        for b in MEASURES:
            parts.append(
                f"SELECT '{a}' AS var_a, '{b}' AS var_b, count({a} + {b}) AS n, "
                f"CASE WHEN count({a} + {b}) >= 2 AND var_pop(CASE WHEN {b} IS NOT NULL THEN {a} END) > 0 "
                f"AND var_pop(CASE WHEN {a} IS NOT NULL THEN {b} END) > 0 THEN corr({b}, {a}) END AS r FROM panel")
    return "\nUNION ALL ".join(parts)


MEASURE_CORRELATION_SQL = f"""WITH {PANEL_CTE}
SELECT var_a, var_b, CAST(n AS BIGINT) AS n, r FROM (
{_corr_pairs_sql()}
)"""


def correlation_significance(spark: SparkSession, root: str, alpha: float = 0.01) -> DataFrame:
    """Two-sided t-test of each pairwise correlation at level ``alpha``."""
    corr = stats.pairwise_corr(load_panel(spark, root), MEASURES)
    return stats.corr_significance(corr, alpha)
