"""Brute-force DuckDB reference queries for the jobs in :mod:`pulsefold.plans.imbalance` that have exact results."""

from pulsefold.plans.cohorts_sql import LABELLED_STUDY, expand_template
from pulsefold.schema import MAIN_RISK_FACTORS

_CLASSES = f"""{LABELLED_STUDY},
classes AS (
    SELECT label, count(*) FILTER (split = 'train') AS n_before, count(*) FILTER (split = 'test') AS n_test,
           row_number() OVER (ORDER BY count(*) FILTER (split = 'train'), label DESC) = 1 AS rare
    FROM (VALUES (0), (1)) labels (label) LEFT JOIN study USING (label) GROUP BY label)"""

MINORITY_NEIGHBOURS = f"""
WITH {_CLASSES}, minority AS (SELECT * FROM study JOIN classes USING (label) WHERE rare AND split = 'train'),
pairs AS (
    SELECT a.person_id, b.person_id AS neighbour_id,
           sqrt({expand_template("pow(a.{0} - b.{0}, 2)", MAIN_RISK_FACTORS, " + ")}) AS distance
    FROM minority a JOIN minority b USING (label) WHERE a.person_id <> b.person_id)
SELECT person_id, row_number() OVER (PARTITION BY person_id ORDER BY round(distance, 9), neighbour_id)::INT AS place,
       neighbour_id, distance
FROM pairs QUALIFY place <= 5
"""

REBALANCING_COUNTS = f"""
WITH {_CLASSES},
sizes AS (
    SELECT *, min(n_before) OVER () AS small, max(n_before) OVER () AS large,
           if(small >= 2, greatest(small, 4 * large // 5), small) AS grown,
           if(rare, grown, least(large, 5 * grown // 4)) AS n_after
    FROM classes)
SELECT label, n_before, greatest(n_after - n_before, 0) AS n_synthetic, greatest(n_before - n_after, 0) AS n_removed,
       n_after, n_test
FROM sizes
"""
