"""DuckDB SQL reference queries for the jobs in :mod:`pulsefold.plans.profiles`."""

from pulsefold.plans.cohorts_sql import (
    cells,
    expand_template,
    filled,
    round_ratio_half_even,
    utc_month,
)
from pulsefold.schema import (
    CLINICAL_COLUMNS,
    RISK_FACTORS,
    STUDY_COLUMNS,
    TABLE_SCHEMAS,
    DENSE_COLUMNS,
)

_STATISTICS = """avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min_value, quantile_cont(v, 0.25) AS q25,
       quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75, max(v) AS max_value"""

_MEASURES = {
    "exams": CLINICAL_COLUMNS,
    "recoded_exams": CLINICAL_COLUMNS,
    "followups": ("education", *STUDY_COLUMNS),
}
_SOURCE_CELLS = " UNION ALL ".join(
    cells(table, columns, f"'{table}' AS table_name")
    for table, columns in _MEASURES.items()
)


def _table_info(table: str) -> str:
    names, dtypes = zip(
        *(column.split() for column in TABLE_SCHEMAS[table].split(",")), strict=True
    )
    return f"""
    SELECT '{table}' AS table_name, unnest({list(names)}) AS column_name,
           unnest(range(1, {len(names) + 1}))::INT AS column_no, unnest({list(dtypes)}) AS data_type,
           unnest([{expand_template("count({0})", names)}]) AS n_filled, count(*) AS n_rows, {len(names)} AS n_columns
    FROM {table}"""


TABLE_INFO = " UNION ALL ".join(
    map(_table_info, ["exams", "followups", "recoded_exams", "intake"])
)

NULL_MASK = f"""
SELECT exam_id, site_id, {expand_template("{0} IS NULL AS {0}", CLINICAL_COLUMNS)}, 14 - {filled(CLINICAL_COLUMNS)} AS n_missing FROM exams
"""

MISSING_REPORT = f"""
WITH gaps AS (
    SELECT column_name, count(*) AS n, count(*) - count(v) AS n_missing, sum(count(*) - count(v)) OVER () AS overall
    FROM {cells("followups", STUDY_COLUMNS)} GROUP BY column_name)
SELECT column_name, n_missing, 100 * n_missing / n AS missing_pct,
       row_number() OVER (ORDER BY n_missing DESC, column_name)::INT AS place,
       {round_ratio_half_even("100 * overall", "n")} AS overall_pct
FROM gaps WHERE n_missing > 0
"""

MISSINGNESS_BY_SITE = f"""
SELECT site_id, site_name, count(exam_id) AS n_rows,
       {expand_template(round_ratio_half_even("100 * (count(exam_id) - count({0}))", "count(exam_id)") + " AS {0}", CLINICAL_COLUMNS)}
FROM sites LEFT JOIN exams USING (site_id) GROUP BY site_id, site_name
"""

COLUMN_KINDS = f"""
SELECT table_name, column_name, count(DISTINCT v) + bool_or(v IS NULL)::INT AS n_distinct,
       bool_or(v IS NULL) AS has_null, if(n_distinct <= 10, 'categorical', 'continuous') AS kind,
       CASE WHEN n_distinct <= 10 THEN list_sort(list_distinct(list(v))) END AS levels
FROM ({_SOURCE_CELLS}) GROUP BY table_name, column_name
"""

SOURCE_STATISTICS = f"""
SELECT table_name, column_name, count(*) AS n_rows, count(*) - count(v) AS n_null,
       {round_ratio_half_even("100 * n_null", "n_rows")} AS null_pct, {_STATISTICS}
FROM ({_SOURCE_CELLS}) GROUP BY table_name, column_name
"""

SITE_AUDIT = f"""
WITH marked AS (
    SELECT site_id, column_name, v AS raw, usable, column_name NOT IN ('slope', 'ca', 'thal') AS kept,
           CASE WHEN usable AND kept THEN v END AS v
    FROM {cells("exams", CLINICAL_COLUMNS, f"site_id, {filled(DENSE_COLUMNS)} >= 3 AS usable")})
SELECT site_id, column_name, count(*) - count(raw) AS n_null, {round_ratio_half_even("100 * n_null", "count(*)")} AS null_pct,
       kept, count(*) FILTER (usable) AS rows_kept, CASE WHEN kept THEN count(v) END AS n_values, {_STATISTICS}
FROM marked GROUP BY site_id, column_name, kept
"""

STATISTICS_BY_OUTCOME = f"""
SELECT label, column_name AS feature, count(v) AS n_values, {_STATISTICS}
FROM {cells("followups", RISK_FACTORS, "(ten_year_chd > 0)::INT AS label")}
WHERE label IS NOT NULL GROUP BY label, column_name
"""

MONTHLY_SUMMARY = f"""
WITH dated AS (SELECT *, {utc_month("received_at")} AS received_month FROM exams),
batches AS (SELECT DISTINCT site_id, received_month AS batch_month FROM dated)
SELECT site_id, batch_month, column_name, count(*) AS n_rows, count(*) - count(v) AS n_null,
       avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min_value, max(v) AS max_value
FROM batches JOIN {cells("dated", CLINICAL_COLUMNS, "site_id, received_month")} USING (site_id)
WHERE received_month <= batch_month GROUP BY ALL
"""
