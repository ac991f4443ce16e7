"""SQL for the cleaned cohorts, and fragments shared by the other ``*_sql`` modules.

These modules are DuckDB SQL reference implementations of the reports, favouring clarity over speed. The
tests compare the Spark results against them; the jobs themselves never run them.
"""

from collections.abc import Iterable

from pulsefold.schema import CLINICAL_COLUMNS, EXAM_FEATURES, STUDY_COLUMNS


def expand_template(template: str, names: Iterable[str], separator: str = ", ") -> str:
    """Format ``template`` for each name and join the results; ``{0}`` is the name and ``{1}`` its 1-based index."""
    return separator.join(
        template.format(name, index) for index, name in enumerate(names, start=1)
    )


def cells(source: str, columns: Iterable[str], id_columns: str = "") -> str:
    """Build a subquery that unpivots ``columns`` into ``column_name``, ``column_no`` and the value ``v``."""
    select_template = f"SELECT '{{0}}' AS column_name, {{1}} AS column_no, {{0}}::DOUBLE AS v, {id_columns} FROM {source}"
    return f"({expand_template(select_template, columns, ' UNION ALL ')})"


def round_ratio_half_even(numerator: str, denominator: str, decimals: int = 2) -> str:
    """Build SQL for a ratio of integers, rounded half-even without floating-point error."""
    scaled = f"({10**decimals} * ({numerator}))"
    divisor = f"nullif({denominator}, 0)"
    quotient = f"({scaled} // {divisor})"
    return f"(({quotient} + (2 * ({scaled} % {divisor}) + {quotient} % 2 > {divisor})::INT) / {10**decimals})"


def pearson(x: str, y: str) -> str:
    """Build SQL for the Pearson correlation over complete pairs, which is null if either column is constant."""
    non_null_filter = f"FILTER ({x} IS NOT NULL AND {y} IS NOT NULL)"
    return f"CASE WHEN min({x}) {non_null_filter} < max({x}) {non_null_filter} AND min({y}) {non_null_filter} < max({y}) {non_null_filter} THEN corr({x}, {y}) END"


def utc_month(timestamp: str) -> str:
    """Build SQL that formats a timestamp as ``YYYY-MM`` in UTC."""
    return f"strftime(make_timestamp(epoch_us({timestamp})), '%Y-%m')"


def filled(columns: Iterable[str]) -> str:
    """Build SQL that counts each row's non-null values in ``columns``."""
    return f"({expand_template('({0} IS NOT NULL)::INT', columns, ' + ')})"


LABELLED_EXAMS = f"""labelled AS (
    SELECT *, (target > 0)::INT AS label, if(md5('0:' || exam_id)[1] IN ('0', '1', '2', '3'), 'test', 'train') AS split
    FROM exams WHERE target IS NOT NULL AND {expand_template("{0} IS NOT NULL", EXAM_FEATURES, " AND ")})"""

SCALED_EXAMS = f"""{LABELLED_EXAMS},
scaling AS (
    SELECT site_id, {expand_template("avg({0}) AS m{1}, if(min({0}) = max({0}), 1, stddev_pop({0})) AS s{1}", EXAM_FEATURES)}
    FROM labelled WHERE split = 'train' GROUP BY site_id),
scaled AS (
    SELECT exam_id, site_id, split, label, {expand_template("({0} - m{1}) / s{1} AS {0}", EXAM_FEATURES)}
    FROM labelled LEFT JOIN scaling USING (site_id))"""

LABELLED_STUDY = f"""study AS (
    SELECT *, (ten_year_chd > 0)::INT AS label, if(md5('42:' || person_id) < '3333', 'test', 'train') AS split
    FROM followups WHERE {expand_template("{0} IS NOT NULL", STUDY_COLUMNS, " AND ")})"""

LABELLED_EXTRACT = f"""records AS (
    SELECT *, (target > 0)::INT AS label FROM recoded_exams WHERE {expand_template("{0} IS NOT NULL", CLINICAL_COLUMNS, " AND ")})"""

SCORED_ASSESSMENTS = """scored AS (
    SELECT a.*, site_id, (target > 0)::INT AS label, (probability > 0.5)::INT AS prediction
    FROM (SELECT DISTINCT * FROM assessments) a JOIN exams USING (exam_id)
    WHERE probability IS NOT NULL AND target IS NOT NULL)"""

OUTCOME_COUNTS = """
    count(*) FILTER (label = 1 AND prediction = 1) AS tp, count(*) FILTER (label = 0 AND prediction = 1) AS fp,
    count(*) FILTER (label = 1 AND prediction = 0) AS fn, count(*) FILTER (label = 0 AND prediction = 0) AS tn"""

ACCURACY = "(tp + tn) / nullif(tp + fp + fn + tn, 0)"
F1 = "coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0)"

SCORECARD_LOGIT = "intercept + " + expand_template(
    "weights[{1}] * ({0} - centers[{1}]) / if(spreads[{1}] = 0, 1, spreads[{1}])",
    EXAM_FEATURES,
    " + ",
)
