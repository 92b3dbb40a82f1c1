"""Panel features: levels, two-year differences and growth rates, real equity
returns, winsorising, peer (global) means and forward returns.

Row-wise features are plain projections. Lag-based features share one
``Window.partitionBy(iso).orderBy(year)``; the per-economy quantiles used for
winsorising run over ``Window.partitionBy(iso)`` on the same exchange. Pooled
quantiles use the distributed exact quantiles of :mod:`tidewatch.functions.ranks`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.functions.columns import clamp, safe_div
from tidewatch.functions.ranks import exact_quantiles
from tidewatch.operators.labels import entity_window
from tidewatch.session import saved

# Level indicators derived from a release: name -> expression.
def level_columns() -> dict[str, Column]:
    c = F.col
    return {
        "slope": c("ltrate") - c("stir"),
        "credit": safe_div("tloans", "gdp"),
        "credit_hh": safe_div("thh", "gdp"),
        "credit_bus": safe_div("tbus", "gdp"),
        "money_gdp": safe_div("money", "gdp"),
        "ca_gdp": safe_div("ca", "gdp"),
        "dsr": safe_div(c("tloans") * c("ltrate"), "gdp"),
        "hpreal": safe_div("hpnom", "cpi") * 100,
        "gdpreal": safe_div("gdp", "cpi") * 100,
    }


def derive_levels(panel: DataFrame) -> DataFrame:
    """Yield-curve slope, GDP ratios (fractions) and deflated prices."""
    return panel.withColumns(level_columns())


# Series whose two-year change is reported, with the multiplier applied to the
# change: ratios to GDP and fiscal/investment shares in percentage points,
# banking ratios and the exchange rate in their own units.
DIFF_SERIES = [
    ("credit", 100.0), ("credit_hh", 100.0), ("credit_bus", 100.0), ("dsr", 100.0),
    ("iy", 100.0), ("pdebt", 100.0), ("money", 100.0), ("ca", 100.0),
    ("lev", 1.0), ("ltd", 1.0), ("noncore", 1.0), ("xrusd", 1.0),
]
# The exchange-rate change is clamped to these bounds (rare outliers).
XRUSD_BOUNDS = (-100.0, 100.0)


def diff_inputs() -> dict[str, Column]:
    """The series that two-year differences are taken of, by name."""
    c = F.col
    lv = level_columns()
    return {
        "credit": lv["credit"], "credit_hh": lv["credit_hh"], "credit_bus": lv["credit_bus"],
        "dsr": lv["dsr"], "iy": c("iy"), "pdebt": c("debtgdp"), "money": lv["money_gdp"],
        "ca": lv["ca_gdp"], "lev": c("lev"), "ltd": c("ltd"), "noncore": c("noncore"),
        "xrusd": c("xrusd"),
    }


def lag_diff(x: Column, n: int = 2, scale: float = 1.0, w=None) -> Column:
    """(x - x n rows earlier) * scale."""
    w = w or entity_window()
    return (x - F.lag(x, n).over(w)) * F.lit(scale)


def lag_growth(x: Column, n: int = 2, w=None) -> Column:
    """x / (x n rows earlier) * 100 - 100; NULL if the earlier value is 0."""
    w = w or entity_window()
    return F.try_divide(x, F.lag(x, n).over(w)) * 100 - 100


def two_year_differences(panel: DataFrame) -> DataFrame:
    """``diff_<series>`` for the twelve difference series of each economy-year."""
    w = entity_window()
    inputs = diff_inputs()
    cols = {}
    for name, scale in DIFF_SERIES:
        d = lag_diff(inputs[name], 2, scale, w)
        if name == "xrusd":
            d = clamp(d, *XRUSD_BOUNDS)
        cols[f"diff_{name}"] = d
    return panel.select("iso", "year", *[v.alias(k) for k, v in cols.items()])


def winsorize_within(df: DataFrame, cols: list[str], lo: float = 0.05, hi: float = 0.95,
                     by: str | list[str] = "iso") -> DataFrame:
    """Clamp each column to its own group's ``lo`` and ``hi`` quantiles.

    Quantiles are exact (linear interpolation between order statistics). The
    group is one economy, which has at most one row per calendar year, so the
    window partition is bounded.
    """
    w = Window.partitionBy(by)
    out = df
    for c in cols:
        q = F.percentile(F.col(c), F.array(F.lit(lo), F.lit(hi))).over(w)
        out = out.withColumn(f"_q_{c}", q)
    return out.select(
        *[clamp(c, F.col(f"_q_{c}")[0], F.col(f"_q_{c}")[1]).alias(c) if c in cols else F.col(c)
          for c in df.columns])


# Growth series: name -> input expression (consumer prices, real consumption
# per head, real house prices).
def growth_inputs() -> dict[str, Column]:
    return {"cpi": F.col("cpi"), "rcon": F.col("rconpc"), "hpreal": level_columns()["hpreal"]}


def two_year_growth(panel: DataFrame, lo: float = 0.05, hi: float = 0.95) -> DataFrame:
    """Two-year growth of cpi, real consumption and real house prices,
    winsorised at each economy's own quantiles."""
    w = entity_window()
    raw = panel.select("iso", "year", *[lag_growth(x, 2, w).alias(f"growth_{n}")
                                       for n, x in growth_inputs().items()])
    return winsorize_within(raw, [f"growth_{n}" for n in growth_inputs()], lo, hi)


def real_compound_return(ret: Column, inflation_index: Column, w=None) -> Column:
    """Two-year compounded return in percent minus two-year inflation."""
    w = w or entity_window()
    compounded = ((1 + ret) * (1 + F.lag(ret, 1).over(w)) - 1) * 100
    return compounded - lag_growth(inflation_index, 2, w)


def real_equity_growth(panel: DataFrame, lo: float = 0.05, hi: float = 0.95) -> DataFrame:
    """Two-year real equity return, winsorised within each economy."""
    raw = panel.select("iso", "year",
                       real_compound_return(F.col("eq_tr"), F.col("cpi")).alias("growth_equity"))
    return winsorize_within(raw, ["growth_equity"], lo, hi)


def peer_mean(df: DataFrame, cols: list[str], time: str | list[str] = "year", suffix: str = "_glo",
              strip: str | None = None) -> DataFrame:
    """For each row, the mean of each column over the **other** rows of the
    same period with a non-null value (NULL if there are none).

    The frame is written once, summed and counted per period by partial
    aggregation, and joined to those totals (one row per calendar year), from
    which the row's own value is taken out. No period is gathered in one task.
    """
    df = saved(df, "peers")
    return with_peer_means(df, period_totals(df, cols, time), cols, time, suffix, strip)


def period_totals(df: DataFrame, cols: list[str], time: str | list[str] = "year") -> DataFrame:
    """Sum ``_s_<col>`` and count ``_n_<col>`` of each column's known values per period."""
    periods = [time] if isinstance(time, str) else time
    return df.groupBy(*periods).agg(*[F.sum(c).alias(f"_s_{c}") for c in cols],
                                    *[F.count(c).alias(f"_n_{c}") for c in cols])


def with_peer_means(df: DataFrame, totals: DataFrame, cols: list[str], time: str | list[str] = "year",
                    suffix: str = "_glo", strip: str | None = None) -> DataFrame:
    """Peer means from the totals of each period, which are broadcast: there are as many as periods."""
    periods = [time] if isinstance(time, str) else time
    named = totals.withColumnsRenamed({t: f"_of_{t}" for t in periods})
    joined = df.join(F.broadcast(named), [F.col(t).eqNullSafe(F.col(f"_of_{t}")) for t in periods])
    out = {}
    for c in cols:
        own = F.col(c)
        s = F.col(f"_s_{c}") - F.coalesce(own, F.lit(0.0))
        n = F.col(f"_n_{c}") - F.when(own.isNotNull(), 1).otherwise(0)
        name = (c[: -len(strip)] if strip and c.endswith(strip) else c) + suffix
        out[name] = F.when(n > 0, s / n)
    return joined.select(*df.columns, *[v.alias(k) for k, v in out.items()])


def pooled_clamp_bounds(df: DataFrame, value: str, lo: float, hi: float) -> DataFrame:
    """One-row table with the pooled ``lo`` and ``hi`` quantiles of ``value``."""
    return exact_quantiles(df, [], value, {"_lo": lo, "_hi": hi}).select("_lo", "_hi")


def forward_return(panel: DataFrame, value: str = "eq_tr", horizons=(1, 2),
                   lo: float = 0.005, hi: float = 0.995) -> DataFrame:
    """``value`` clamped to its pooled ``lo``/``hi`` quantiles, read 1 and 2 rows ahead.

    The bounds come from a one-row aggregate, broadcast (its size is one row
    by construction) and attached on a constant key."""
    bounds = pooled_clamp_bounds(panel, value, lo, hi).withColumn("_k", F.lit(0))
    w = entity_window()
    clamped = (panel.select("iso", "year", value).withColumn("_k", F.lit(0))
               .join(F.broadcast(bounds), "_k", "left")
               .withColumn("_w", clamp(value, F.col("_lo"), F.col("_hi"))))
    return clamped.select("iso", "year",
                          *[F.lead("_w", h).over(w).alias(f"fwd{h}") for h in horizons])
