"""DuckDB SQL reference queries for the jobs in :mod:`pulsefold.plans.ingest`."""

from pulsefold.plans.cohorts_sql import expand_template, round_ratio_half_even
from pulsefold.schema import (
    CLINICAL_COLUMNS,
    EXAM_FEATURES,
    CLINICAL_FEATURES,
    clinical_type,
)
from pulsefold.sources.archive import POSITIONS
from pulsefold.sources.symbolic import WORD_CODES

_NUMBER_PATTERN = r"'-?[0-9]{1,9}(\.[0-9]+)?'"
_COLUMN_NAMES = str(list(CLINICAL_COLUMNS))


def _is_valid_value(token: str, name: str) -> str:
    integer_check = (
        "true" if name == "oldpeak" else f"try_cast({token} AS DOUBLE) % 1 = 0"
    )
    return f"(regexp_full_match({token}, {_NUMBER_PATTERN}) AND {integer_check})"


def _parse_value(token: str, name: str) -> str:
    return f"nullif(try_cast({token} AS DOUBLE), -9)::{clinical_type(name)} AS {name}"


_CSV_LINES = r"""
unmarked AS (SELECT file_id, site_id, if(starts_with(body, chr(65279)), substr(body, 2), body) AS body FROM files),
pieces AS (SELECT *, string_split(replace(body, chr(13) || chr(10), chr(10)), chr(10)) AS lines FROM unmarked),
headed AS (
    SELECT *, [translate(trim(f, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
               FOR f IN string_split(lines[1], ',')] AS header
    FROM pieces),
numbered AS (
    SELECT file_id, site_id, header, len(lines) AS n_lines, unnest(lines) AS line,
           generate_subscripts(lines, 1)::INT AS line_no
    FROM headed),
later AS (
    SELECT *, [trim(f, ' ') FOR f IN string_split(line, ',')] AS fields
    FROM numbered WHERE line_no > 1 AND NOT (line_no = n_lines AND line = ''))"""

_VALID_FIELDS_PREDICATE = " AND ".join(
    f"(fields[{i}] IN ('', '?') OR {_is_valid_value(f'fields[{i}]', name)})"
    for i, name in enumerate(CLINICAL_COLUMNS, start=1)
)

_LATEST_FILES = """files AS (
    SELECT * FROM site_files
    QUALIFY row_number() OVER (PARTITION BY site_id, file_name ORDER BY delivered_at DESC, file_id DESC) = 1)"""

_CSV_VALIDATION = f"""{_CSV_LINES},
statuses AS (
    SELECT file_id, site_id, CASE WHEN coalesce(body, '') = '' THEN 'empty' WHEN header = {_COLUMN_NAMES} THEN 'ok'
                                  ELSE 'bad_header' END AS status
    FROM headed),
judged AS (
    SELECT file_id, CASE WHEN trim(line, ' ') = '' THEN 'blank' WHEN len(fields) <> 14 THEN 'wrong_width'
                         WHEN {_VALID_FIELDS_PREDICATE} THEN 'valid' ELSE 'bad_value' END AS verdict
    FROM later WHERE header = {_COLUMN_NAMES})"""

SITE_FILES_COHORT = f"""
WITH {_LATEST_FILES}, {_CSV_LINES}
SELECT file_id, line_no, site_id, {", ".join(_parse_value(f"fields[{i + 1}]", name) for i, name in enumerate(CLINICAL_COLUMNS))}
FROM later WHERE header = {_COLUMN_NAMES} AND len(fields) = 14 AND {_VALID_FIELDS_PREDICATE}
"""

SITE_FILES_VALIDATION = f"""
WITH files AS (SELECT DISTINCT * FROM site_files), {_CSV_VALIDATION}
SELECT file_id, site_id, status,
       {expand_template("count(*) FILTER (verdict = '{0}') AS n_{0}", ["blank", "wrong_width", "bad_value", "valid"])}
FROM statuses LEFT JOIN judged USING (file_id) GROUP BY ALL
"""

_CSV_CELLS = f"""files AS (SELECT DISTINCT * FROM site_files), {_CSV_LINES},
texts AS (
    SELECT site_id, unnest(header) AS column_name, unnest(fields) AS cell
    FROM later WHERE list_sort(header) = list_sort({_COLUMN_NAMES}) AND len(fields) = 14)"""

SITE_FILES_MARKERS = f"""
WITH {_CSV_CELLS},
valued AS (SELECT *, if(regexp_full_match(cell, {_NUMBER_PATTERN}), try_cast(cell AS DOUBLE), NULL) AS v FROM texts)
SELECT site_id, column_name, count(*) AS n_cells, count(*) FILTER (cell = '') AS n_empty,
       count(*) FILTER (cell = '?') AS n_question, count(*) FILTER (v = -9) AS n_minus_nine,
       count(*) FILTER (v = 0 AND column_name IN ('trestbps', 'chol')) AS n_zero,
       CASE greatest(n_empty, n_question, n_minus_nine, n_zero) WHEN 0 THEN NULL WHEN n_empty THEN 'empty'
            WHEN n_question THEN '?' WHEN n_minus_nine THEN '-9' ELSE '0' END AS main_marker
FROM valued GROUP BY site_id, column_name
"""

SITE_FILES_SCHEMA = rf"""
WITH {_CSV_CELLS}
SELECT site_id, column_name,
       count(*) FILTER (cell IN ('', '?')) AS n_missing,
       count(*) FILTER (regexp_full_match(cell, '-?[0-9]+')) AS n_integer,
       count(*) FILTER (regexp_full_match(cell, '-?[0-9]+\.[0-9]+')) AS n_decimal,
       count(*) - n_missing - n_integer - n_decimal AS n_text,
       CASE WHEN n_text > 0 THEN 'string' WHEN n_decimal > 0 THEN 'double' WHEN n_integer > 0 THEN 'int' END
           AS inferred_type
FROM texts GROUP BY site_id, column_name
"""


def _is_valid_token(position: int, name: str) -> str:
    value_check = (
        f"t[{position}] IN {tuple(WORD_CODES[name])}"
        if name in WORD_CODES
        else _is_valid_value(f"t[{position}]", name)
    )
    return f"(t[{position}] = '?' OR {value_check})"


def _decode_token(position: int, name: str) -> str:
    if name not in WORD_CODES:
        return f"try_cast(t[{position}] AS DOUBLE)::{clinical_type(name)} AS {name}"
    cases = " ".join(
        f"WHEN {word!r} THEN {code}" for word, code in WORD_CODES[name].items()
    )
    return f"CASE t[{position}] {cases} END AS {name}"


_SYMBOLIC_LINES = rf"""
files AS (SELECT DISTINCT file_id, site_id, regexp_split_to_array(body, '\r?\n') AS lines FROM symbolic_files),
tokenised AS (
    SELECT file_id, site_id, generate_subscripts(lines, 1)::INT AS line_no,
           regexp_extract_all(lower(regexp_replace(unnest(lines), '[^[:ascii:]]', '#', 'g')), '[^ \t]+') AS t
    FROM files),
judged AS (
    SELECT *, len(t) = 15 AND {" AND ".join(_is_valid_token(*column) for column in enumerate(CLINICAL_FEATURES, start=1))}
              AND t[14] || ' ' || t[15] IN ('buff h', 'sick s1', 'sick s2', 'sick s3', 'sick s4', '? ?') AS is_valid
    FROM tokenised)"""

SYMBOLIC_FILES_COHORT = f"""
WITH {_SYMBOLIC_LINES}
SELECT file_id, line_no, site_id, {", ".join(_decode_token(*column) for column in enumerate(CLINICAL_FEATURES, start=1))},
       list_position(['h', 's1', 's2', 's3', 's4'], t[15]) - 1 AS target
FROM judged WHERE is_valid
"""

_ARCHIVE_RECORDS = rf"""
files AS (SELECT DISTINCT file_id, site_id, regexp_extract_all(body, '[^ \t\r\n]+') AS tokens FROM archive_files),
listed AS (SELECT file_id, site_id, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS place FROM files),
numbered AS (
    SELECT *, 1 + count(*) FILTER (token = 'name') OVER (
        PARTITION BY file_id ORDER BY place ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS record_no
    FROM listed),
gathered AS (
    SELECT file_id, record_no::INT AS record_no, site_id, list(token ORDER BY place) AS t,
           count(*) FILTER (regexp_full_match(token, {_NUMBER_PATTERN})) AS n_numbers
    FROM numbered GROUP BY ALL),
records AS (
    SELECT *, CASE WHEN t[-1] <> 'name' THEN 'cut_off' WHEN len(t) <> 76 THEN 'wrong_width'
                   WHEN n_numbers <> 75 THEN 'bad_value'
                   WHEN {" AND ".join(_is_valid_value(f"t[{position}]", name) for name, position in POSITIONS.items())}
                   THEN 'valid' ELSE 'not_whole' END AS verdict
    FROM gathered)"""

ARCHIVE_FILES_COHORT = f"""
WITH {_ARCHIVE_RECORDS}
SELECT file_id, record_no, site_id, {", ".join(_parse_value(f"t[{position}]", name) for name, position in POSITIONS.items())}
FROM records WHERE verdict = 'valid'
"""

DELIVERED_COHORT = f"""
WITH delivered AS (
    SELECT 'archive' AS file_format, * FROM ({ARCHIVE_FILES_COHORT})
    UNION ALL SELECT 'csv', * FROM ({SITE_FILES_COHORT})
    UNION ALL SELECT 'symbolic', * FROM ({SYMBOLIC_FILES_COHORT})),
emptied AS (SELECT * REPLACE ({expand_template("nullif({0}, -9) AS {0}", CLINICAL_COLUMNS)}) FROM delivered),
uniform AS (
    SELECT emptied.* REPLACE (
        {expand_template("if(zero_is_missing AND {0} = 0, NULL, {0}) AS {0}", ["trestbps", "chol"])}, (target > 0)::INT AS target)
    FROM emptied LEFT JOIN sites USING (site_id))
SELECT *, {" AND ".join(f"{name} IS NOT NULL" for name in (*EXAM_FEATURES, "target"))} AS complete FROM uniform
"""

DELIVERY_QUARANTINE = f"""
SELECT site_id, file_format, reason, count(*) AS n_refused, count(DISTINCT file_id) AS n_files
FROM (
    (WITH {_LATEST_FILES}, {_CSV_VALIDATION}
     SELECT site_id, file_id, 'csv' AS file_format, coalesce(verdict, status) AS reason
     FROM statuses LEFT JOIN judged USING (file_id))
    UNION ALL
    (WITH {_SYMBOLIC_LINES}
     SELECT site_id, file_id, 'symbolic', if(len(t) = 15, 'bad_value', 'wrong_width')
     FROM judged WHERE NOT is_valid AND NOT starts_with(t[1], '%'))
    UNION ALL
    (WITH {_ARCHIVE_RECORDS} SELECT site_id, file_id, 'archive', verdict FROM records))
WHERE reason NOT IN ('ok', 'blank', 'valid') GROUP BY ALL
"""

ARCHIVE_PROFILE = f"""
WITH {_ARCHIVE_RECORDS},
attributes AS (
    SELECT site_id, unnest(range(1, 76))::INT AS attribute_no, nullif(unnest(t[:75])::DOUBLE, -9) AS v
    FROM records WHERE verdict IN ('valid', 'not_whole'))
SELECT site_id, attribute_no, count(*) AS n_records, count(*) - count(v) AS n_missing,
       {round_ratio_half_even("100 * n_missing", "n_records")} AS missing_pct,
       count(DISTINCT v) AS n_distinct, min(v) AS min_value, max(v) AS max_value, avg(v) AS mean
FROM attributes GROUP BY site_id, attribute_no
"""
