"""Event labels and exclusions over each economy's rows ordered by year.

Offsets count rows, not calendar years: a gap in an economy's reporting is
skipped over, as in the study this library serves. All leads and lags of one
job share a single ``Window.partitionBy(entity).orderBy(time)`` so Spark plans
one exchange and one window operator for them. An economy has at most one row
per year, so a window partition is bounded by the length of the calendar.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.functions.columns import all_known_zero

# Years removed from modelling samples: the First World War and the
# Depression through the Second World War, bounds included.
EXCLUDED_ERAS = ((1914, 1918), (1933, 1945))


def entity_window(entity: str | list[str] = "iso", time: str = "year"):
    """Each entity's rows by time. Several columns together can name an entity, such as an
    economy as it was known on some day."""
    return Window.partitionBy(entity).orderBy(time)


def pre_event_label(event: str, leads=(1, 2), entity: str | list[str] = "iso", time: str = "year") -> Column:
    """1 if the event is 1 in any of the next ``leads`` rows, 0 if all of them
    exist and are 0, NULL otherwise. The row's own event plays no part."""
    w = entity_window(entity, time)
    cond = None
    for k in leads:
        term = F.lead(F.col(event), k).over(w) == 1
        cond = term if cond is None else (cond | term)
    return cond.cast("int")


def clean_history(event: str, n: int = 4, entity: str | list[str] = "iso", time: str = "year") -> Column:
    """True iff the event is known 0 in the row and each of the ``n`` rows before it.

    A missing row (start of the series) or a NULL flag counts as unknown."""
    w = entity_window(entity, time)
    return all_known_zero([F.col(event)] + [F.lag(F.col(event), k).over(w) for k in range(1, n + 1)])


def in_excluded_era(time: Column, eras=EXCLUDED_ERAS) -> Column:
    cond = None
    for a, b in eras:
        term = time.between(a, b)
        cond = term if cond is None else (cond | term)
    return cond


def label_pre_event(df: DataFrame, event: str, leads=(1, 2), out: str = "label",
                    entity: str = "iso", time: str = "year") -> DataFrame:
    return df.withColumn(out, pre_event_label(event, leads, entity, time))


def exclude_post_event(df: DataFrame, event: str, n: int = 4, entity: str = "iso",
                       time: str = "year") -> DataFrame:
    """Keep only rows whose event is known 0 in the row and the ``n`` rows before."""
    return df.where(clean_history(event, n, entity, time))


def split_by_time(time: Column, cutoff: int = 1990) -> Column:
    """'train' before the cutoff year, 'test' from it on."""
    return F.when(time < cutoff, F.lit("train")).otherwise(F.lit("test"))
