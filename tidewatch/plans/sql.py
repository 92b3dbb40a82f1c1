"""Reference SQL shared by the jobs' own tests.

Each job module keeps, beside its code, a DuckDB statement that states what the
job returns in the plainest relational form. Tests run it over the same input
tables (registered as views under their table names) and compare. This module
holds the pieces several of those statements share.
"""

from __future__ import annotations

from tidewatch.sources.schemas import MEASURES

MEASURE_SELECT = ",\n           ".join(
    f"CASE WHEN isnan({m}) THEN NULL ELSE {m} END AS {m}" for m in MEASURES)

# The latest-vintage panel: valid releases, codes normalised, NaN as NULL, and
# per economy-year the release with the latest vintage (ties: largest id).
PANEL_CTE = f"""panel AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT upper(trim(iso)) AS iso, year, release_id, vintage, crisis_jst,
           {MEASURE_SELECT},
           row_number() OVER (PARTITION BY upper(trim(iso)), year
                              ORDER BY vintage DESC, release_id DESC) AS rn
    FROM macro_releases
    WHERE year BETWEEN 1870 AND 2017 AND length(trim(iso)) > 0
  ) WHERE rn = 1
)"""

# The second chronology per economy-year, codes normalised, flags maximised.
BANK_CTE = """bank AS (
  SELECT upper(trim(iso3)) AS iso, year, max(jc) AS jc, max(c_b30) AS c_b30
  FROM bank_crises
  WHERE year BETWEEN 1870 AND 2017 AND length(trim(iso3)) > 0
  GROUP BY 1, 2
)"""

# Panel rows with the joint crisis flag and, per economy ordered by year, the
# pre-crisis label and the clean-history test.
DESIGN_CTE = f"""{PANEL_CTE},
{BANK_CTE},
flags AS (
  SELECT p.*, CASE WHEN p.crisis_jst IS NULL AND b.jc IS NULL THEN NULL
                   ELSE greatest(coalesce(p.crisis_jst, b.jc), coalesce(b.jc, p.crisis_jst)) END AS joint
  FROM panel p LEFT JOIN bank b ON p.iso = b.iso AND p.year = b.year
),
marked AS (
  SELECT *,
    CAST((lead(joint, 1) OVER w = 1) OR (lead(joint, 2) OVER w = 1) AS INTEGER) AS label,
    coalesce(joint = 0 AND lag(joint, 1) OVER w = 0 AND lag(joint, 2) OVER w = 0
             AND lag(joint, 3) OVER w = 0 AND lag(joint, 4) OVER w = 0, false) AS clean
  FROM flags WINDOW w AS (PARTITION BY iso ORDER BY year)
),
design AS (
  SELECT *, CASE WHEN year < 1990 THEN 'train' ELSE 'test' END AS split
  FROM marked
  WHERE clean AND NOT (year BETWEEN 1914 AND 1918 OR year BETWEEN 1933 AND 1945)
    AND label IS NOT NULL
)"""

# Period index of a posterior run: the k-th year of 1874..L without the
# excluded eras; L is 1989 for runs trained before 1990, else 2016.
RUN_YEARS_CTE = """run_years AS (
  SELECT r.run_id, y.year,
         CAST(row_number() OVER (PARTITION BY r.run_id ORDER BY y.year) AS INTEGER) AS time_id
  FROM model_runs r
  JOIN range(1874, 2017) AS y(year)
    ON y.year <= CASE WHEN r.sample = 'train1990' THEN 1989 ELSE 2016 END
  WHERE NOT (y.year BETWEEN 1914 AND 1918 OR y.year BETWEEN 1933 AND 1945)
)"""
