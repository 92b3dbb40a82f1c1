"""Crisis chronologies: cleaning the second chronology and combining flags."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.functions.columns import normalise_code
from tidewatch.operators.panel import FIRST_YEAR, LAST_YEAR


def clean_bank_crises(raw: DataFrame) -> DataFrame:
    """One row per ``(iso3, year)``: codes normalised, repeats collapsed.

    ``jc`` and ``c_b30`` are the largest non-null flags among the rows of the
    economy-year (so exact repeats count once). Rows with a missing or
    out-of-range year, or a blank code, are dropped; codes that match no
    economy are kept.
    """
    return (raw.withColumn("iso3", normalise_code("iso3"))
            .where(F.col("year").isNotNull() & F.col("year").between(FIRST_YEAR, LAST_YEAR)
                   & (F.length("iso3") > 0))
            .groupBy("iso3", "year")
            .agg(F.max("jc").alias("jc"), F.max("c_b30").alias("c_b30")))


def combine_flags(*cols) -> F.Column:
    """Row-wise maximum ignoring NULLs; NULL only if every input is NULL."""
    return F.greatest(*[F.col(c) if isinstance(c, str) else c for c in cols])


def crisis_flags(panel: DataFrame, bank: DataFrame, keep: list[str] | tuple = ()) -> DataFrame:
    """The three crisis flags of every panel economy-year.

    ``jst`` is the panel's own flag, ``joint`` the larger of it and the second
    chronology's ``jc``, and ``bvx`` the bank-equity flag ``c_b30``. Bank rows
    without a panel row are dropped (left join from the panel). The cleaned
    chronology has one row per economy-year, so the join keeps the panel's
    rows one to one and ``keep`` carries further panel columns through it.
    """
    b = bank.select(F.col("iso3").alias("iso"), "year", "jc", "c_b30")
    keep = [c for c in keep if c not in ("iso", "year")]
    return (panel.select("iso", "year", *dict.fromkeys(["crisis_jst", *keep]))
            .join(b, ["iso", "year"], "left")
            .select("iso", "year", *keep,
                    F.col("crisis_jst").alias("jst"),
                    combine_flags("crisis_jst", "jc").alias("joint"),
                    F.col("c_b30").alias("bvx")))
