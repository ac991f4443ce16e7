"""DuckDB SQL for the expected results of the streaming jobs after all records have been processed."""

from pulsefold.plans.cohorts_sql import (
    ACCURACY,
    F1,
    LABELLED_EXAMS,
    OUTCOME_COUNTS,
    SCORECARD_LOGIT,
    SCORED_ASSESSMENTS,
    cells,
    round_ratio_half_even,
    utc_month,
)
from pulsefold.schema import EXAM_CATEGORIES, CLINICAL_FEATURES

_VISITS = "visits AS (SELECT DISTINCT *, coalesce(measured_at, received_at) AS seen_at FROM intake)"

_SCORED_VISITS = f"""{_VISITS},
newest AS (SELECT * FROM scorecards QUALIFY revision = max(revision) OVER (PARTITION BY site_id)),
scored AS (
    SELECT visit_id, patient_id, site_id, seen_at, revision, {SCORECARD_LOGIT} AS logit,
           1 / (1 + exp(-logit)) AS probability
    FROM visits LEFT JOIN newest USING (site_id))"""

VISIT_SCORES = f"""
WITH {_SCORED_VISITS}
SELECT visit_id, site_id, revision,
       CASE WHEN revision IS NULL THEN 'no_model' WHEN logit IS NULL THEN 'incomplete' ELSE 'scored' END AS status,
       probability, (logit > 0)::INT AS prediction
FROM scored
"""

LATEST_RISKS = f"""
WITH {_SCORED_VISITS}
SELECT patient_id, visit_id, site_id, count(*) OVER (PARTITION BY patient_id) AS n_visits, probability
FROM scored WHERE patient_id IS NOT NULL AND logit IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY seen_at DESC, visit_id DESC) = 1
"""

MONTHLY_MISSINGNESS = f"""
WITH {_VISITS}
SELECT site_id, {utc_month("seen_at")} AS visit_month, column_name, count(*) AS n_visits, count(*) - count(v) AS n_null,
       {round_ratio_half_even("100 * n_null", "n_visits")} AS null_pct
FROM {cells("visits", CLINICAL_FEATURES, "site_id, seen_at")} GROUP BY site_id, visit_month, column_name
"""

MONTHLY_CROSSTABS = f"""
WITH {LABELLED_EXAMS}
SELECT {utc_month("coalesce(examined_at, received_at)")} AS exam_month, column_name, v::INT AS code,
       count(*) FILTER (label = 0) AS n_healthy, count(*) FILTER (label = 1) AS n_diseased, avg(label) AS diseased_share
FROM {cells("labelled", EXAM_CATEGORIES, "examined_at, received_at, label")} GROUP BY ALL
"""

MONTHLY_ACCURACY = f"""
WITH {SCORED_ASSESSMENTS}
SELECT calculator, {utc_month("assessed_at")} AS assessed_month, {OUTCOME_COUNTS}, {ACCURACY} AS accuracy, {F1} AS f1
FROM scored GROUP BY calculator, assessed_month
"""
