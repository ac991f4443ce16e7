"""DuckDB SQL reference queries for the jobs in :mod:`pulsefold.plans.preparation`."""

from pulsefold.plans.cohorts_sql import LABELLED_EXAMS, SCALED_EXAMS, cells
from pulsefold.schema import EXAM_CATEGORIES, EXAM_FEATURES, CLINICAL_FEATURES

_ACTIVE_INDICATORS = r"""coalesce(list(column_name || '_' || regexp_replace(level::VARCHAR, '\.0$', '') ORDER BY column_no)
                FILTER (v = level), []) AS active"""

ONE_HOT_RECORDS = f"""
WITH measured AS {cells("recoded_exams", CLINICAL_FEATURES, "record_id, target")},
levels AS (
    SELECT * FROM (SELECT DISTINCT column_name, v AS level FROM measured)
    QUALIFY count(*) OVER (PARTITION BY column_name) <= 10),
slots AS (
    SELECT m.*, level FROM measured m LEFT JOIN levels l ON l.column_name = m.column_name
    WHERE l.column_name IS NULL OR level IS NOT NULL)
SELECT record_id,
       list(if(level IS NULL, v, (v IS NOT DISTINCT FROM level)::DOUBLE) ORDER BY level IS NOT NULL, column_no, level)
           AS features,
       {_ACTIVE_INDICATORS}, target
FROM slots GROUP BY record_id, target
"""

DROP_FIRST_INDICATORS = f"""
WITH {LABELLED_EXAMS}, measured AS {cells("labelled", EXAM_CATEGORIES, "exam_id")},
levels AS (
    SELECT * FROM (SELECT DISTINCT column_name, v AS level FROM measured)
    QUALIFY level > min(level) OVER (PARTITION BY column_name)),
encoded AS (
    SELECT exam_id, coalesce(list((v = level)::INT ORDER BY column_no, level) FILTER (level IS NOT NULL), [])
           AS indicators, {_ACTIVE_INDICATORS}
    FROM measured LEFT JOIN levels USING (column_name) GROUP BY exam_id)
SELECT exam_id, {", ".join(EXAM_FEATURES)}, label, indicators, active FROM labelled JOIN encoded USING (exam_id)
"""

STANDARDIZED_EXAMS = f"WITH {SCALED_EXAMS} SELECT * FROM scaled"

TRAIN_TEST_SPLIT = (
    f"WITH {LABELLED_EXAMS} SELECT exam_id, site_id, label, split FROM labelled"
)

CLASS_WEIGHTS = f"""
WITH {LABELLED_EXAMS}
SELECT exam_id, site_id, label,
       count(*) OVER site / (count(DISTINCT label) OVER site * count(*) OVER (PARTITION BY site_id, label)) AS weight
FROM labelled WINDOW site AS (PARTITION BY site_id)
"""
