"""Brute-force DuckDB SQL reference queries for the exact-search jobs in :mod:`pulsefold.plans.similarity`."""

from pulsefold.plans.cohorts_sql import SCALED_EXAMS, expand_template
from pulsefold.schema import EXAM_FEATURES

_NEIGHBOURS = f"""{SCALED_EXAMS},
pairs AS (
    SELECT a.exam_id, site_id, b.exam_id AS neighbour_id, b.label AS neighbour_label,
           sqrt({expand_template("pow(a.{0} - b.{0}, 2)", EXAM_FEATURES, " + ")}) AS distance
    FROM scaled a JOIN scaled b USING (site_id) WHERE a.split = 'test' AND b.split = 'train'),
neighbours AS (
    SELECT exam_id, row_number() OVER (PARTITION BY exam_id ORDER BY round(distance, 9), neighbour_id)::INT AS place,
           site_id, neighbour_id, neighbour_label, distance
    FROM pairs QUALIFY place <= 5)"""

NEAREST_EXAMS = f"WITH {_NEIGHBOURS} SELECT * FROM neighbours"

NEIGHBOUR_VOTES = f"""
WITH {_NEIGHBOURS}
SELECT exam_id, site_id, label, count(neighbour_id)::INT AS n_voters, avg(neighbour_label) AS probability,
       (probability > 0.5)::INT AS prediction
FROM scaled LEFT JOIN neighbours USING (exam_id, site_id) WHERE split = 'test' GROUP BY exam_id, site_id, label
"""
