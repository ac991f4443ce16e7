"""DuckDB reference queries for the jobs in :mod:`pulsefold.plans.exploration`."""

from pulsefold.plans.cohorts_sql import (
    LABELLED_EXAMS,
    LABELLED_EXTRACT,
    LABELLED_STUDY,
    cells,
    expand_template,
    round_ratio_half_even,
    pearson,
)
from pulsefold.plans.exploration import FACTOR_LEVELS
from pulsefold.schema import (
    CLINICAL_COLUMNS,
    CATEGORICAL_COLUMNS,
    EXAM_CATEGORIES,
    EXAM_FEATURES,
    EXAM_MEASUREMENTS,
    CLINICAL_FEATURES,
    MAIN_RISK_FACTORS,
    RISK_FACTORS,
    STUDY_COLUMNS,
)


def _binning_ctes(source: str, group_keys: str, bins: int) -> str:
    return f"""
    ranges AS (
        SELECT {group_keys}, count(*) AS size, min(v) - if(min(v) = max(v), 0.5, 0) AS lo,
               max(v) + if(min(v) = max(v), 0.5, 0) AS hi, (hi - lo) / {bins} AS width
        FROM {source} GROUP BY {group_keys}),
    binned AS (
        SELECT *, least(floor({bins} * (v - lo) / (hi - lo)), {bins - 1})::INT AS bin
        FROM {source} JOIN ranges USING ({group_keys}))"""


def _histogram_sql(source: str, group_keys: str, bins: int) -> str:
    return f"""{_binning_ctes(source, group_keys, bins)},
    grid AS (SELECT *, unnest(range({bins}))::INT AS bin FROM ranges),
    counts AS (SELECT {group_keys}, bin, count(*) AS found FROM binned GROUP BY ALL),
    histograms AS (
        SELECT {group_keys}, bin, lo + bin * width AS left_edge, lo + (bin + 1) * width AS right_edge,
               coalesce(found, 0) AS n, n / size / width AS density
        FROM grid LEFT JOIN counts USING ({group_keys}, bin))"""


CLASS_BALANCE = f"""
WITH {LABELLED_EXAMS},
sizes AS (SELECT site_id, count(*) AS size, count(*) FILTER (label = 0) AS healthy FROM labelled GROUP BY site_id),
classes AS (SELECT *, unnest([0, 1]) AS label, unnest([healthy, size - healthy]) AS n FROM sizes)
SELECT site_id, label, n, {round_ratio_half_even("100 * n", "size", 0)}::INT AS pct, 2 * pi() * n / size AS angle,
       2 * pi() * label * healthy / size AS start_angle, start_angle + angle AS end_angle
FROM classes
"""

SEVERITY_BY_SITE = f"""
SELECT site_id, site_name, {expand_template("count(*) FILTER (target = {0}) AS n_{0}", "01234")},
       count(exam_id) - count(*) FILTER (target BETWEEN 0 AND 4) AS n_other, count(exam_id) AS n_total
FROM sites FULL JOIN exams USING (site_id) GROUP BY ALL
"""

CATEGORY_COUNTS = f"""
SELECT column_name, v::INT AS code, count(*) AS n,
       row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, v)::INT AS place
FROM {cells("recoded_exams", CATEGORICAL_COLUMNS)} WHERE v IS NOT NULL GROUP BY column_name, v
"""

CATEGORY_CROSSTABS = f"""
WITH {LABELLED_EXAMS}
SELECT site_id, column_name, v::INT AS code,
       count(*) FILTER (label = 0) AS n_healthy, count(*) FILTER (label = 1) AS n_diseased
FROM {cells("labelled", EXAM_CATEGORIES, "site_id, label")} GROUP BY ALL
"""

EXTRACT_CROSSTABS = f"""
WITH {LABELLED_EXTRACT}
SELECT column_name, v::INT AS code, count(*) FILTER (label = 1) AS n_healthy, count(*) FILTER (label = 0) AS n_diseased
FROM {cells("records", CATEGORICAL_COLUMNS, "label")} WHERE column_name <> 'target' GROUP BY ALL
"""

AGE_BY_OUTCOME = (
    f"WITH {LABELLED_STUDY} SELECT age, label, count(*) AS n FROM study GROUP BY ALL"
)

_LEVEL_NAMES = ", ".join(
    str((factor, code, name))
    for factor, names in FACTOR_LEVELS.items()
    for code, name in enumerate(names)
)

RISK_FACTOR_SHARES = f"""
WITH {LABELLED_STUDY}, level_names (column_name, v, level_name) AS (VALUES {_LEVEL_NAMES}),
counts AS (
    SELECT column_name AS factor, level_name, count(*) AS size, count(*) FILTER (label = 1) AS ill
    FROM {cells("study", FACTOR_LEVELS, "label")} JOIN level_names USING (column_name, v) GROUP BY ALL),
outcomes AS (SELECT *, unnest(['No Disease', 'Has Disease']) AS outcome, unnest([size - ill, ill]) AS n FROM counts)
SELECT factor, level_name, outcome, n, {round_ratio_half_even("100 * n", "size")} AS pct FROM outcomes
"""

CLASS_DENSITY_HISTOGRAMS = f"""
WITH {LABELLED_EXAMS}, measured AS {cells("labelled", EXAM_MEASUREMENTS, "site_id, label")},
{_histogram_sql("measured", "site_id, label, column_name", 40)}
SELECT * FROM histograms
"""

COLUMN_HISTOGRAMS = f"""
WITH {LABELLED_STUDY}, measured AS {cells("study", STUDY_COLUMNS)}, {_histogram_sql("measured", "column_name", 10)}
SELECT * EXCLUDE (density) FROM histograms
"""

PAIR_BINS = f"""
WITH {LABELLED_STUDY}, measured AS {cells("study", MAIN_RISK_FACTORS, "person_id, label")},
{_binning_ctes("measured", "column_name", 20)}
SELECT x.column_name AS x_feature, y.column_name AS y_feature, x.label, x.bin AS x_bin, y.bin AS y_bin, count(*) AS n
FROM binned x JOIN binned y USING (person_id) WHERE x.column_no < y.column_no GROUP BY ALL
"""

CORRELATION_MATRIX = f"""
WITH measured AS {cells("exams", CLINICAL_COLUMNS, "exam_id, site_id")}
SELECT site_id, x.column_name AS x_column, y.column_name AS y_column, count(x.v + y.v) AS n,
       {pearson("x.v", "y.v")} AS r
FROM measured x JOIN measured y USING (exam_id, site_id) GROUP BY ALL
"""

_LABEL_CORRELATIONS = f"""{LABELLED_EXAMS},
against_label AS (
    SELECT site_id, column_name AS feature, column_no, count(*) AS n, {pearson("v", "label")} AS r
    FROM {cells("labelled", EXAM_FEATURES, "site_id, label")} GROUP BY ALL),
ranked AS (
    SELECT site_id, feature, n, r, CASE WHEN r IS NOT NULL THEN
           row_number() OVER (PARTITION BY site_id ORDER BY round(abs(r), 9) DESC NULLS LAST, column_no)
           END::INT AS place
    FROM against_label)"""

LABEL_CORRELATIONS = f"WITH {_LABEL_CORRELATIONS} SELECT * FROM ranked"

EXTRACT_LABEL_CORRELATIONS = f"""
WITH {LABELLED_EXTRACT},
against_label AS (
    SELECT column_name AS feature, column_no, count(*) AS n, {pearson("v", "label")} AS r
    FROM {cells("records", CLINICAL_FEATURES, "label")} GROUP BY ALL)
SELECT feature, n, r, CASE WHEN r IS NOT NULL THEN
       row_number() OVER (ORDER BY round(abs(r), 9) DESC NULLS LAST, column_no) END::INT AS place
FROM against_label
"""

STUDY_CORRELATIONS = f"""
WITH {LABELLED_STUDY}, measured AS {cells("study", [*RISK_FACTORS, "label"], "person_id")}
SELECT x.column_name AS x_column, y.column_name AS y_column, count(*) AS n, {pearson("x.v", "y.v")} AS r
FROM measured x JOIN measured y USING (person_id) GROUP BY ALL
"""

REDUNDANT_FEATURES = f"""
WITH {LABELLED_STUDY}, measured AS {cells("study", RISK_FACTORS, "person_id, label")}
SELECT x.column_name AS x_feature, y.column_name AS y_feature, {pearson("x.v", "y.v")} AS r,
       {pearson("x.v", "x.label")} AS x_label_r, {pearson("y.v", "x.label")} AS y_label_r
FROM measured x JOIN measured y USING (person_id) WHERE x.column_no < y.column_no
GROUP BY x_feature, y_feature HAVING round(abs(r), 9) > 0.5
"""

SITE_SUMMARY = f"""
WITH {_LABEL_CORRELATIONS},
sizes AS (
    SELECT site_id, count(*) AS n_rows, count(*) - count(DISTINCT [{", ".join(CLINICAL_COLUMNS)}]) AS n_repeats
    FROM exams GROUP BY site_id),
classes AS (SELECT site_id, count(*) AS clean, count(*) FILTER (label = 1) AS diseased FROM labelled GROUP BY site_id)
SELECT site_id, n_rows, n_repeats, coalesce(clean, 0) AS n_clean, coalesce(diseased, 0) AS n_diseased,
       {round_ratio_half_even("100 * diseased", "clean", 0)}::INT AS diseased_pct, feature AS top_feature, r AS top_r
FROM sizes LEFT JOIN classes USING (site_id) LEFT JOIN (SELECT * FROM ranked WHERE place = 1) USING (site_id)
"""
