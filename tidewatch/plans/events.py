"""How indicators move around the beginning of a crisis."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewatch.operators import master
from tidewatch.operators.labels import entity_window
from tidewatch.plans.design import panel_with_flags
from tidewatch.plans.panel import (
    CRISIS_CHRONOLOGY_SQL, LEVELS_SQL, REAL_EQUITY_GROWTH_SQL, TWO_YEAR_DIFFERENCES_SQL, TWO_YEAR_GROWTH_SQL,
)

REACH = 5

INDICATORS = {"slope": "level_slope_dom"} | {
    n[:-4]: n for n in master.domestic_feature_names() if n.startswith(("diff_", "growth_"))}


def event_starts(event: str) -> Column:
    """The year of a row in which an event begins: it is 1 there, and not already in the row before."""
    already = F.coalesce(F.lag(event).over(entity_window()) == 1, F.lit(False))
    return F.when((F.col(event) == 1) & ~already, F.col("year"))


def event_study(rows: DataFrame, event: str, indicators: dict[str, str], reach: int = REACH) -> DataFrame:
    """Mean path of each indicator from ``reach`` years before an event begins to as many after.

    ``rows`` has one row per economy and year. A row near several beginnings counts once for each.
    One window finds the beginnings near each row, so the rows are shuffled once and never joined;
    what is left of them after aggregation is one row per offset. Rows that are near none give
    ``normal_mean``."""
    nearby = Window.partitionBy("iso").orderBy("year").rangeBetween(-reach, reach)
    near = (rows.withColumn("_start", event_starts(event))
            .withColumn("_near", F.collect_list("_start").over(nearby)))
    # An offset of null stands for "near no beginning".
    offsets = F.when(F.size("_near") == 0, F.array(F.lit(None).cast("int"))).otherwise(
        F.transform("_near", lambda start: F.col("year") - start))
    means = near.withColumn("offset", F.explode(offsets)).groupBy("offset").agg(*[
        F.struct(F.count(c).alias("n"), F.avg(c).alias("mean"), F.stddev_samp(c).alias("sd")).alias(name)
        for name, c in indicators.items()])
    long = means.select("offset", F.explode(F.array(*[
        F.struct(F.lit(name).alias("indicator"), F.col(name).alias("s")) for name in indicators])).alias("r"))
    found = long.groupBy("r.indicator").agg(
        F.max(F.when(F.col("offset").isNull(), F.col("r.s.mean"))).alias("normal_mean"),
        F.map_from_entries(F.collect_list(F.when(F.col("offset").isNotNull(), F.struct("offset", "r.s")))).alias("at"))
    grid = rows.sparkSession.createDataFrame([(name,) for name in indicators], "indicator string").select(
        "indicator", F.explode(F.sequence(F.lit(-reach), F.lit(reach))).alias("offset"))
    at = F.try_element_at("at", F.col("offset"))
    return grid.join(F.broadcast(found), "indicator", "left").select(
        "indicator", "offset", F.coalesce(at["n"], F.lit(0)).cast("bigint").alias("n"), at["mean"].alias("mean"),
        (at["sd"] / F.sqrt(at["n"])).alias("std_error"), "normal_mean")


def crisis_event_study(spark: SparkSession, root: str) -> DataFrame:
    """Mean path of 17 indicators around the beginning of a crisis by either chronology."""
    return event_study(master.domestic_features(panel_with_flags(spark, root)), "joint", INDICATORS)


CRISIS_EVENT_STUDY_SQL = f"""WITH flags AS ({CRISIS_CHRONOLOGY_SQL}),
starts AS (
  SELECT iso, year FROM (SELECT iso, year, joint, lag(joint) OVER (PARTITION BY iso ORDER BY year) AS before FROM flags)
  WHERE joint = 1 AND before IS DISTINCT FROM 1
),
wide AS (
  SELECT * FROM (SELECT iso, year, slope FROM ({LEVELS_SQL}))
  JOIN ({TWO_YEAR_DIFFERENCES_SQL}) USING (iso, year)
  JOIN ({TWO_YEAR_GROWTH_SQL}) USING (iso, year)
  JOIN ({REAL_EQUITY_GROWTH_SQL}) USING (iso, year)
),
long AS (FROM wide UNPIVOT INCLUDE NULLS (x FOR indicator IN (COLUMNS(* EXCLUDE (iso, year))))),
grid AS (SELECT * FROM (SELECT DISTINCT indicator FROM long), (SELECT CAST(unnest(range(-{REACH}, {REACH + 1})) AS INTEGER) AS k)),
near AS (SELECT l.indicator, l.year - s.year AS k, l.x FROM long l
         JOIN starts s ON s.iso = l.iso AND abs(l.year - s.year) <= {REACH}),
normal AS (SELECT indicator, avg(x) AS m FROM long l WHERE NOT EXISTS (
             SELECT 1 FROM starts s WHERE s.iso = l.iso AND abs(l.year - s.year) <= {REACH}) GROUP BY indicator)
SELECT g.indicator, g.k AS "offset", count(n.x) AS n, avg(n.x) AS mean, stddev_samp(n.x) / sqrt(count(n.x)) AS std_error,
       any_value(o.m) AS normal_mean
FROM grid g LEFT JOIN near n ON n.indicator = g.indicator AND n.k = g.k LEFT JOIN normal o ON o.indicator = g.indicator
GROUP BY g.indicator, g.k"""
