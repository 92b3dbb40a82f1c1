"""Releases to the country-by-year panel.

Each economy-year can arrive in many releases with revised figures (one
aggregate economy alone sends about a tenth of all rows). The panel keeps, per
``(iso, year)``, the release with the latest vintage, ties going to the largest
release id. That choice is a ``max`` over a struct whose leading fields are the
ordering keys, so Spark reduces it map-side before the shuffle: a hot economy
contributes at most one row per task and year to the exchange, never its whole
history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.functions.columns import nan_to_null, normalise_code
from tidewatch.sources.schemas import MEASURES

FIRST_YEAR = 1870
LAST_YEAR = 2017

PANEL_VALUE_COLUMNS = ["release_id", "vintage", "crisis_jst", *MEASURES]


def valid_release(year: Column | None = None, iso: Column | None = None) -> Column:
    """A release is usable when its year is known and in range and its code is not blank."""
    year = F.col("year") if year is None else year
    iso = F.col("iso") if iso is None else iso
    return (year.isNotNull() & year.between(FIRST_YEAR, LAST_YEAR)
            & (F.length(F.trim(iso)) > 0))


def quarantine_reason(year: Column | None = None, iso: Column | None = None) -> Column:
    """First reason a release is rejected, NULL for a valid one."""
    year = F.col("year") if year is None else year
    iso = F.col("iso") if iso is None else iso
    return (F.when(year.isNull(), F.lit("year_missing"))
            .when(~year.between(FIRST_YEAR, LAST_YEAR), F.lit("year_out_of_range"))
            .when(iso.isNull() | (F.length(F.trim(iso)) == 0), F.lit("iso_blank")))


def clean_releases(raw: DataFrame) -> DataFrame:
    """Valid releases with normalised codes and NaN read as NULL (copies kept)."""
    return (raw.where(valid_release())
            .withColumn("iso", normalise_code("iso"))
            .withColumns({m: nan_to_null(m) for m in MEASURES}))


def latest_vintage(releases: DataFrame, keys=("iso", "year"),
                   order=("vintage", "release_id"),
                   values: list[str] | None = None) -> DataFrame:
    """Per key, the row that is largest in ``order`` (latest vintage, then id).

    ``values`` are carried from the winning row. Exact repeated rows change
    nothing, and rows arriving late with an older vintage never win.
    """
    keys, order = list(keys), list(order)
    values = [c for c in (values or PANEL_VALUE_COLUMNS) if c not in keys]
    carried = [c for c in values if c not in order]
    winner = F.max(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in carried]))
    return (releases.groupBy(*keys).agg(winner.alias("_w"))
            .select(*keys, *[F.col(f"_w.{c}").alias(c) for c in values]))


def build_panel(raw_releases: DataFrame, measures: list[str] | None = None) -> DataFrame:
    """Raw releases to the panel: one row per ``(iso, year)`` with the chosen
    release's id, vintage, crisis flag and measures.

    ``measures`` limits the carried measures (all by default). The winning row
    is picked by one struct aggregate, which Catalyst cannot prune through, so
    a job that needs few measures names them and the scan reads only those."""
    values = PANEL_VALUE_COLUMNS if measures is None else ["release_id", "vintage", "crisis_jst", *measures]
    return latest_vintage(clean_releases(raw_releases), values=values)


def arrival_day(ts: Column) -> Column:
    """UTC calendar day of a timestamp as a day number, whatever the session zone."""
    return F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int")


def panel_history(raw_releases: DataFrame, measures: list[str] | None = None) -> DataFrame:
    """Every release that was ever current at the end of a UTC day, with ``valid_from`` and
    ``valid_to``, the first and last such day (NULL while it still is).

    This applies releases day by day in one job: the best release of each economy-year and arrival
    day replaces the stored one only if it is newer than all before it. Late releases of an older
    vintage and re-delivered ones leave no trace. Where ``valid_to`` is NULL, the rows are the panel.

    ``measures`` limits the carried measures (all by default)."""
    values = PANEL_VALUE_COLUMNS if measures is None else ["release_id", "vintage", "crisis_jst", *measures]
    # Dealt by economy-year at once, the releases need no second exchange for the steps from day to day.
    releases = clean_releases(raw_releases).select("iso", "year", arrival_day(F.col("received_at")).alias("_day"), *values)
    daily = latest_vintage(releases.repartition("iso", "year"), keys=("iso", "year", "_day"), values=values)
    by_day = Window.partitionBy("iso", "year").orderBy("_day")
    order = F.struct("vintage", "release_id")
    before = F.max(order).over(by_day.rowsBetween(Window.unboundedPreceding, -1))
    date = lambda n: F.date_add(F.lit("1970-01-01").cast("date"), n)
    return (daily.withColumn("_before", before).where(F.col("_before").isNull() | (order > F.col("_before")))
            .withColumn("_next", F.lead("_day").over(by_day))
            .select("iso", "year", date(F.col("_day")).alias("valid_from"), date(F.col("_next") - 1).alias("valid_to"),
                    *values))


def panel_as_of(history: DataFrame, day: str) -> DataFrame:
    """The panel as it was known at the end of ``day`` (such as ``2019-12-31``)."""
    then = F.lit(day).cast("date")
    return (history.where((F.col("valid_from") <= then) & (F.col("valid_to").isNull() | (F.col("valid_to") >= then)))
            .drop("valid_from", "valid_to"))
