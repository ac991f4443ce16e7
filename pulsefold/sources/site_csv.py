"""Parser for site CSV deliveries: a header and the 14 clinical columns, without quoting.

Lines are validated by regex before casting, because Spark's CSV reader would accept ``1e3``,
reject ``63.0`` and lose the line numbers that a site needs to fix its file.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    col,
    count_if,
    from_csv,
    greatest,
    lit,
    lower,
    nullif,
    posexplode,
    regexp_replace,
    size,
    split,
    translate,
    trim,
    when,
)

from pulsefold.functions.arithmetic import count_where
from pulsefold.functions.text import (
    NUMBER_PATTERN,
    matches,
    number_pattern,
    split_lines,
)
from pulsefold.schema import CLINICAL_COLUMNS, MISSING_MARKER, clinical_type
from pulsefold.sources.deliveries import VALID

LINE_STATUSES = ("blank", "wrong_width", "bad_value", VALID)

_HEADER_PATTERN = "(?i)" + ",".join(f" *{name} *" for name in CLINICAL_COLUMNS)
_UNORDERED_HEADER_PATTERN = "(?i)" + ",".join(
    [f" *(?:{'|'.join(CLINICAL_COLUMNS)}) *"] * len(CLINICAL_COLUMNS)
)
_RECORD_PATTERN = ",".join(
    rf" *+(?:\?|{number_pattern(name)})? *+" for name in CLINICAL_COLUMNS
)
_FIELD_COUNT_PATTERN = ",".join(["[^,]*+"] * len(CLINICAL_COLUMNS))


def _split_fields(line: Column) -> Column:
    return split(line, ",")


def _with_lines(deliveries: DataFrame) -> DataFrame:
    without_bom = deliveries.withColumn("body", regexp_replace("body", "\\A\ufeff", ""))
    return without_bom.withColumn(
        "lines", when(col("body") != "", split_lines(col("body")))
    ).drop("body")


def entries(deliveries: DataFrame) -> DataFrame:
    """Validate each line. A rejected file produces a single 'empty' or 'bad_header' entry at line 1."""
    lines, text = col("lines"), col("text")
    header_status = (
        when(lines.isNull(), "empty")
        .when(matches(lines[0], _HEADER_PATTERN), "header")
        .otherwise("bad_header")
    )
    lines_to_validate = when(col("opening") == "header", lines).otherwise(
        array(lines[0])
    )
    status = (
        when(col("index") == 0, col("opening"))
        .when(matches(text, _RECORD_PATTERN), VALID)
        .when(trim(text) == "", "blank")
        .when(matches(text, _FIELD_COUNT_PATTERN), "bad_value")
        .otherwise("wrong_width")
    )
    return (
        _with_lines(deliveries)
        .withColumn("opening", header_status)
        .select("*", posexplode(lines_to_validate).alias("index", "text"))
        .withColumns({"line_no": col("index") + 1, "verdict": status})
        .drop("lines", "opening", "index")
    )


def with_values(judged: DataFrame) -> DataFrame:
    """Add the clinical columns by parsing valid lines as CSV. Empty fields, '?' and -9 become null."""
    numeric_schema = ", ".join(f"{name} double" for name in CLINICAL_COLUMNS)
    parsed = when(
        col("verdict") == VALID, from_csv(translate("text", " ?", ""), numeric_schema)
    )
    marker = lit(MISSING_MARKER)
    values = {
        name: nullif(col("parsed")[name], marker).cast(clinical_type(name))
        for name in CLINICAL_COLUMNS
    }
    return judged.withColumn("parsed", parsed).withColumns(values).drop("parsed")


def select_valid_records(parsed_df: DataFrame) -> DataFrame:
    """Select the valid cohort records from the output of :func:`with_values`."""
    return parsed_df.where(col("verdict") == VALID).select(
        "file_id", "line_no", "site_id", *CLINICAL_COLUMNS
    )


def records(judged: DataFrame) -> DataFrame:
    """Parse valid lines into records with the declared clinical schema."""
    return select_valid_records(with_values(judged))


def build_file_report(judged: DataFrame) -> DataFrame:
    """Return one row per delivery with its file status and line counts by validation status."""
    line_status = col("verdict")
    file_status_index = F.max(
        when(line_status == "empty", 2)
        .when(line_status == "bad_header", 1)
        .otherwise(0)
    )
    return judged.groupBy("file_id", "site_id").agg(
        lit(["ok", "bad_header", "empty"])[file_status_index].alias("status"),
        *(count_if(line_status == name).alias(f"n_{name}") for name in LINE_STATUSES),
    )


def _count_raw_values(deliveries: DataFrame) -> DataFrame:
    """Count occurrences of each raw value per site and column, so that regexes run only once per distinct value.

    Includes any file whose header lists every clinical column exactly once, in any order.
    """
    header = col("lines")[0]
    names = when(
        matches(header, _UNORDERED_HEADER_PATTERN),
        _split_fields(lower(translate(header, " ", ""))),
    )
    usable_lines = when(
        size(array_distinct("names")) == len(CLINICAL_COLUMNS), col("lines")
    )
    return (
        _with_lines(deliveries)
        .withColumn("names", names)
        .select("site_id", "names", posexplode(usable_lines).alias("index", "text"))
        .where((col("index") > 0) & matches(col("text"), _FIELD_COUNT_PATTERN))
        .select(
            "site_id",
            "names",
            posexplode(_split_fields(col("text"))).alias("position", "cell"),
        )
        .groupBy("site_id", col("names")[col("position")].alias("column_name"), "cell")
        .count()
    )


def count_missing_markers(
    deliveries: DataFrame, nonzero_columns: Sequence[str]
) -> DataFrame:
    """Count each missing-value marker per site and column. In ``nonzero_columns``, 0 also counts as missing."""
    value = trim("cell")
    is_number = matches(value, NUMBER_PATTERN)
    conditions = {
        "n_empty": value == "",
        "n_question": value == "?",
        "n_minus_nine": is_number & matches(value, r"-0*9(?:\.0+)?"),
        "n_zero": is_number
        & matches(value, r"-?0+(?:\.0+)?")
        & col("column_name").isin(*nonzero_columns),
    }
    aggs = (
        count_where(condition, "count").alias(name)
        for name, condition in conditions.items()
    )
    counts = (
        _count_raw_values(deliveries)
        .groupBy("site_id", "column_name")
        .agg(F.sum("count").alias("n_cells"), *aggs)
    )
    max_count = greatest(*conditions)
    main_marker = lit(["empty", "?", "-9", "0"])[
        array_position(array(*conditions), max_count) - 1
    ]
    return counts.withColumn("main_marker", when(max_count > 0, main_marker))


def infer_column_types(deliveries: DataFrame) -> DataFrame:
    """Count values by type for each site and column, and infer the narrowest type that fits them all."""
    value_counts = _count_raw_values(deliveries)
    value = trim("cell")
    value_type = (
        when(value.isin("", "?"), "missing")
        .when(matches(value, "-?[0-9]+"), "integer")
        .when(matches(value, r"-?[0-9]+\.[0-9]+"), "decimal")
        .otherwise("text")
    )
    type_counts = value_counts.groupBy("site_id", "column_name").agg(
        *(
            count_where(value_type == name, "count").alias(f"n_{name}")
            for name in ("missing", "integer", "decimal", "text")
        )
    )
    inferred_type = (
        when(col("n_text") > 0, "string")
        .when(col("n_decimal") > 0, "double")
        .when(col("n_integer") > 0, "int")
    )
    return type_counts.withColumn("inferred_type", inferred_type)
