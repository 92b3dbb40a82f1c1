"""Declared schemas of the input tables.

Reading with a declared schema keeps a job independent of whatever a file
happens to infer, and makes a missing or retyped column fail at the scan.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 19 double-valued measures of a macro release, in file order.
MEASURES = [
    "ltrate", "stir", "gdp", "tloans", "thh", "tbus", "money", "ca", "hpnom",
    "cpi", "rconpc", "iy", "debtgdp", "lev", "ltd", "noncore", "xrusd", "peg",
    "eq_tr",
]

MACRO_RELEASES = T.StructType(
    [
        T.StructField("release_id", T.LongType()),
        T.StructField("iso", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("vintage", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("source", T.StringType()),
        T.StructField("crisis_jst", T.IntegerType()),
    ]
    + [T.StructField(m, T.DoubleType()) for m in MEASURES]
    + [T.StructField("note", T.StringType())]
)

BANK_CRISES = T.StructType([
    T.StructField("iso3", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("jc", T.IntegerType()),
    T.StructField("c_b30", T.IntegerType()),
])

ECONOMIES = T.StructType([
    T.StructField("econ_id", T.LongType()),
    T.StructField("iso", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("bloc", T.StringType()),
    T.StructField("first_year", T.IntegerType()),
])

HYPER = T.StructType([
    T.StructField(n, T.DoubleType())
    for n in ["a_xi", "c_xi", "a_tau", "c_tau", "kappa_b", "lambda_b"]
])

MODEL_RUNS = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("run_key", T.StringType()),
    T.StructField("sample", T.StringType()),
    T.StructField("prior", T.StringType()),
    T.StructField("target", T.StringType()),
    T.StructField("credit", T.StringType()),
    T.StructField("tau0", T.DoubleType()),
    T.StructField("hyper", HYPER),
    T.StructField("cutoff_year", T.IntegerType()),
    T.StructField("seed", T.IntegerType()),
])

BETA_DRAWS = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("varname", T.StringType()),
    T.StructField("time_id", T.IntegerType()),
    T.StructField("chain", T.IntegerType()),
    T.StructField("draw", T.IntegerType()),
    T.StructField("value", T.DoubleType()),
])

THETA_DRAWS = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("varname", T.StringType()),
    T.StructField("chain", T.IntegerType()),
    T.StructField("draw", T.IntegerType()),
    T.StructField("value", T.DoubleType()),
])

SCHEMAS = {
    "macro_releases": MACRO_RELEASES,
    "bank_crises": BANK_CRISES,
    "economies": ECONOMIES,
    "model_runs": MODEL_RUNS,
    "beta_draws": BETA_DRAWS,
    "theta_draws": THETA_DRAWS,
}
