"""DuckDB reference queries for the jobs in :mod:`pulsefold.plans.curation`."""

from pulsefold.plans.cohorts_sql import LABELLED_EXAMS, cells, expand_template, filled
from pulsefold.schema import (
    CLINICAL_COLUMNS,
    CATEGORICAL_COLUMNS,
    EXAM_FEATURES,
    CLINICAL_FEATURES,
    DENSE_COLUMNS,
)

NORMALIZED_COHORT = f"""
WITH unmarked AS (SELECT exam_id, site_id, {expand_template("nullif({0}, -9) AS {0}", CLINICAL_COLUMNS)} FROM exams)
SELECT unmarked.* REPLACE (
    {expand_template("if(zero_is_missing AND {0} = 0, NULL, {0}) AS {0}", ["trestbps", "chol"])}, (target > 0)::INT AS target)
FROM unmarked LEFT JOIN sites USING (site_id)
"""

COHORT_UNION = f"""
SELECT 'exams' AS table_name, exam_id AS row_id, site_id, {", ".join(CLINICAL_FEATURES)}, (target > 0)::INT AS diseased
FROM exams
UNION ALL
SELECT 'recoded_exams', record_id, NULL, age, sex,
       CASE cp WHEN 0 THEN 4 WHEN 1 THEN 2 WHEN 2 THEN 3 WHEN 3 THEN 1 END, trestbps, chol, fbs,
       CASE restecg WHEN 0 THEN 2 WHEN 1 THEN 0 WHEN 2 THEN 1 END, thalach, exang, oldpeak,
       CASE WHEN slope BETWEEN 0 AND 2 THEN 3 - slope END, CASE WHEN ca BETWEEN 0 AND 3 THEN ca END,
       CASE thal WHEN 1 THEN 6 WHEN 2 THEN 3 WHEN 3 THEN 7 END, (target <= 0)::INT
FROM recoded_exams
"""

DOMAIN_VIOLATIONS = f"""
SELECT exam_id, column_name, site_id, v::INT AS bad_value, 'unknown_code' AS reason
FROM {cells("exams", CATEGORICAL_COLUMNS, "exam_id, site_id")} c
WHERE v IS NOT NULL AND NOT EXISTS (SELECT 1 FROM codebook b WHERE b.column_name = c.column_name AND b.code = c.v)
UNION ALL SELECT exam_id, 'trestbps', site_id, trestbps, 'out_of_range' FROM exams WHERE trestbps < 94 OR trestbps > 200
UNION ALL SELECT exam_id, 'thalach', site_id, thalach, 'out_of_range' FROM exams WHERE thalach < 71 OR thalach > 202
"""

DECODED_EXAMS = f"""
SELECT * RENAME (target AS diagnosis) FROM (
    SELECT exam_id, site_name, age,
           {expand_template("(SELECT meaning FROM codebook WHERE column_name = '{0}' AND code = e.{0}) AS {0}", CATEGORICAL_COLUMNS)}
    FROM exams e LEFT JOIN sites USING (site_id))
"""

SITE_PREVIEW = f"""
SELECT site_id, row_number() OVER (PARTITION BY site_id ORDER BY exam_id)::INT AS row_no, exam_id, {", ".join(CLINICAL_COLUMNS)}
FROM exams QUALIFY row_no <= 5
"""

USABLE_EXAMS = f"SELECT exam_id, site_id, {', '.join(DENSE_COLUMNS)} FROM exams WHERE {filled(DENSE_COLUMNS)} >= 3"

COMPLETE_CASES = f"""
WITH {LABELLED_EXAMS}
SELECT exam_id, site_id, [{expand_template("{0}::DOUBLE", EXAM_FEATURES)}] AS features, label FROM labelled
"""

CLEANING_ATTRITION = f"""
SELECT site_id, CASE WHEN target IS NULL THEN 'unknown' WHEN target > 0 THEN 'diseased' ELSE 'healthy' END AS outcome,
       count(*) AS n_rows,
       count(*) FILTER ({filled(DENSE_COLUMNS)} >= 3) AS n_three_values,
       count({" + ".join(EXAM_FEATURES)} + target) AS n_core_complete,
       count({" + ".join(CLINICAL_COLUMNS)}) AS n_all_complete
FROM exams GROUP BY ALL
"""
