"""The master panel (three crisis flags, 24 domestic features and their 24
global twins), the core selection and the modelling design built from it.

All domestic features come out of one projection over one
``Window.partitionBy(iso).orderBy(year)`` (plus a ``partitionBy(iso)`` window
for per-economy winsorising on the same exchange). Global twins are
leave-one-out means per year: one aggregate of at most one row per calendar
year, broadcast back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.functions.columns import clamp
from tidewatch.operators import design as design_ops
from tidewatch.operators.features import (
    DIFF_SERIES, XRUSD_BOUNDS, diff_inputs, growth_inputs, lag_diff, lag_growth,
    peer_mean, real_compound_return, winsorize_within,
)
from tidewatch.operators.labels import (
    clean_history, entity_window, in_excluded_era, pre_event_label, split_by_time,
)
from tidewatch.session import materialise

FLAGS = ["jst", "joint", "bvx"]

# Level indicators kept as they are (name -> source column) and the dummy.
LEVEL_SOURCES = {"stir": "stir", "slope": None, "lev": "lev", "noncore": "noncore",
                 "ltd": "ltd", "xrusd": "xrusd", "pdebt": "debtgdp"}
GROWTH_SERIES = ["cpi", "rcon", "hpreal", "equity"]


def domestic_feature_names() -> list[str]:
    return ([f"level_{n}_dom" for n in LEVEL_SOURCES] + ["dummy_peg_dom"]
            + [f"diff_{n}_dom" for n, _ in DIFF_SERIES]
            + [f"growth_{n}_dom" for n in GROWTH_SERIES])


def _domestic_columns(entity: str | list[str]) -> dict[str, Column]:
    w = entity_window(entity)
    cols: dict[str, Column] = {}
    for name, src in LEVEL_SOURCES.items():
        cols[f"level_{name}_dom"] = (F.col("ltrate") - F.col("stir")) if src is None else F.col(src)
    cols["dummy_peg_dom"] = F.col("peg")
    inputs = diff_inputs()
    for name, scale in DIFF_SERIES:
        d = lag_diff(inputs[name], 2, scale, w)
        cols[f"diff_{name}_dom"] = clamp(d, *XRUSD_BOUNDS) if name == "xrusd" else d
    for name, x in growth_inputs().items():
        cols[f"growth_{name}_dom"] = lag_growth(x, 2, w)
    cols["growth_equity_dom"] = real_compound_return(F.col("eq_tr"), F.col("cpi"), w)
    return cols


def global_feature_names() -> list[str]:
    return [n[:-4] + "_glo" for n in domestic_feature_names()]


def domestic_features(panel_flags: DataFrame, versions: tuple | list = (), keep: tuple | list = (),
                      names: list[str] | None = None) -> DataFrame:
    """Panel rows with flags -> ``iso, year, jst, joint, bvx`` and the 24 domestic features
    (``*_dom``). They depend on rows of the same economy only. Where the panel holds several
    versions of an economy's rows, ``versions`` names the columns that tell them apart. ``keep``
    names panel columns that are carried along, and ``names`` the features to make, if not all."""
    entity = [*versions, "iso"]
    made = {k: v for k, v in _domestic_columns(entity).items() if names is None or k in names}
    raw = panel_flags.select(*entity, "year", *FLAGS, *keep, *[v.alias(k) for k, v in made.items()])
    return winsorize_within(raw, [f"growth_{n}_dom" for n in GROWTH_SERIES if f"growth_{n}_dom" in made], by=entity)


def build_master(panel_flags: DataFrame, versions: tuple | list = (), features: list[str] | None = None,
                 keep: tuple | list = ()) -> DataFrame:
    """The domestic features with their 24 global twins (``*_glo``), the means over all other
    economies of the year (and version).

    ``features`` names the columns that are wanted, if not all. Only these are made, from the panel
    columns that they need. ``keep`` names panel columns that are carried along."""
    features = [*domestic_feature_names(), *global_feature_names()] if features is None else features
    twins = [n for n in domestic_feature_names() if f"{n[:-4]}_glo" in features]
    names = [n for n in domestic_feature_names() if n in features or n in twins]
    return peer_mean(domestic_features(panel_flags, versions, keep, names), twins, [*versions, "year"], strip="_dom").select(
        *versions, "iso", "year", *FLAGS, *keep, *features)


# The 16 core indicators, in report order, with their display labels.
CORE_LABELS = [
    ("level_slope_dom", "Slope of Yield Curves"),
    ("level_slope_glo", "Slope of Yield Curves*"),
    ("level_pdebt_dom", "Public Debt to GDP"),
    ("diff_credit_dom", "Credit to GDP Change"),
    ("diff_credit_glo", "Credit to GDP Change*"),
    ("diff_credit_hh_dom", "Household Credit to GDP Change"),
    ("diff_credit_bus_dom", "Business Credit to GDP Change"),
    ("diff_ca_dom", "Current Account Change"),
    ("diff_iy_dom", "Investment to GDP Change"),
    ("diff_xrusd_dom", "Exchange Rates Change"),
    ("diff_lev_dom", "Capital Asset Ratio Change"),
    ("diff_noncore_dom", "Noncore Funding Ratio Change"),
    ("growth_cpi_dom", "Inflation Rate"),
    ("growth_equity_dom", "Equity Growth"),
    ("growth_rcon_dom", "Consumption Growth"),
    ("growth_hpreal_dom", "Real Houseprice Growth"),
]
CORE = [n for n, _ in CORE_LABELS]
#: Panel measures that the core indicators derive from.
CORE_MEASURES = ["ltrate", "stir", "debtgdp", "gdp", "tloans", "thh", "tbus", "ca", "iy", "xrusd", "lev", "noncore",
                 "cpi", "eq_tr", "rconpc", "hpnom"]


def select_core(master: DataFrame) -> DataFrame:
    """Keep the flags and the 16 core indicators."""
    return master.select("iso", "year", *FLAGS, *CORE)


def core_labels(spark) -> DataFrame:
    return spark.createDataFrame(CORE_LABELS, "varname string, label string")


# Crisis definitions and the predictors each specification leaves out.
TARGETS = {"JST": "jst", "joint": "joint", "BVX": "bvx"}
SPLIT_CREDIT = ["diff_credit_hh_dom", "diff_credit_bus_dom"]
PREDICTION_DROPS = ["level_pdebt_dom", "diff_xrusd_dom"]


def spec_predictors(total_credit: bool = True, drop: list[str] | tuple = ()) -> list[str]:
    """Core predictors of a specification: total credit drops the household and
    business split, split credit drops the domestic total (global credit stays)."""
    out = [c for c in CORE if c not in (SPLIT_CREDIT if total_credit else ["diff_credit_dom"])]
    return [c for c in out if c not in drop]


def label_columns(targets: set[str]) -> list[str]:
    return [f"_{mark}_{t}" for t in sorted(targets) for mark in ("label", "clean")]


def with_labels(rows: DataFrame, targets: set[str], versions: tuple | list = ()) -> DataFrame:
    """Rows with the columns :func:`label_columns`: for each target the label, and whether the history is
    clean. ``rows`` are all rows of the panel, which share one pass per economy with its features."""
    entity, marks = [*versions, "iso"], {}
    for target in targets:
        flag = TARGETS.get(target, target)
        marks[f"_label_{target}"] = pre_event_label(flag, entity=entity)
        marks[f"_clean_{target}"] = clean_history(flag, entity=entity)
    return rows.withColumns(marks)


def staying_rows(labelled: DataFrame, target: str, preds: list[str], cutoff: int = 1990,
                 versions: tuple | list = ()) -> DataFrame:
    """The staying rows of a target among those of :func:`with_labels`."""
    label = F.col(f"_label_{target}")
    return (labelled.where(F.col(f"_clean_{target}") & ~in_excluded_era(F.col("year")) & label.isNotNull())
            .select(*versions, "iso", "year", *preds, label.alias("crisis"), split_by_time(F.col("year"), cutoff).alias("split")))


def labelled_rows(core: DataFrame, target: str, preds: list[str], cutoff: int = 1990,
                  versions: tuple | list = ()) -> DataFrame:
    """The staying rows of a target with their label ``crisis``, ``split`` and predictors."""
    return staying_rows(with_labels(core, {target}, versions), target, preds, cutoff, versions)


def build_design(core: DataFrame, target: str = "joint", total_credit: bool = True,
                 drop: list[str] | tuple = (), cutoff: int = 1990,
                 fit_filter: Column | None = None) -> tuple[DataFrame, list[str]]:
    """Core panel to the labelled, pooled-scaled modelling table.

    In order: pick the crisis definition and predictors; label the two rows
    before a crisis; keep rows whose target is known 0 in them and the four
    before; drop the excluded eras and unknown labels; drop predictors that are
    constant on those rows (rows are kept); z-score every predictor with the
    pooled mean and sample sd of the staying rows (or of ``fit_filter`` rows);
    finally drop rows with any missing predictor. Returns the table
    ``iso, year, crisis, split, <predictors>`` and the predictor names."""
    preds = spec_predictors(total_credit, drop)
    # The labelled rows feed the constant-column check, the pooled statistics
    # and the scaled output; written once, none of them rebuilds the panel.
    return scaled_design(materialise(labelled_rows(core, target, preds, cutoff)), preds, fit_filter)


def scaled_design(rows: DataFrame, preds: list[str], fit_filter: Column | None = None) -> tuple[DataFrame, list[str]]:
    """The last steps of :func:`build_design`, from labelled rows, which are read three times."""
    rows, kept = design_ops.drop_constant(rows, preds)
    scaled = design_ops.pooled_zscores(rows, {p: p for p in kept}, fit_filter)
    complete = scaled.na.drop(subset=kept)
    return complete.select("iso", "year", "crisis", "split", *kept), kept
