"""Parser for full archive records: 75 numbers terminated by the token ``name``, spanning any number of lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    lit,
    nullif,
    posexplode,
    posexplode_outer,
    regexp_replace,
    size,
    split,
    trim,
    when,
)

from pulsefold.functions.text import NUMBER_PATTERN, matches, number_pattern
from pulsefold.schema import MISSING_MARKER, clinical_type
from pulsefold.sources.deliveries import VALID

N_ATTRIBUTES = 75

# 1-based position of each clinical column within a record.
POSITIONS = {
    "age": 3,
    "sex": 4,
    "cp": 9,
    "trestbps": 10,
    "chol": 12,
    "fbs": 16,
    "restecg": 19,
    "thalach": 32,
    "exang": 38,
    "oldpeak": 40,
    "slope": 41,
    "ca": 44,
    "thal": 51,
    "target": 58,
}

_CLINICAL_PATTERNS = {
    position: number_pattern(name) for name, position in POSITIONS.items()
}
_RECORD_PATTERN = " ".join(
    _CLINICAL_PATTERNS.get(position, NUMBER_PATTERN)
    for position in range(1, N_ATTRIBUTES + 1)
)
_ALL_NUMERIC_PATTERN = " ".join([NUMBER_PATTERN] * N_ATTRIBUTES)
_RECORD_END_PATTERN = "(?<![^ ])name(?![^ ])"


def _parse_number(token: Column) -> Column:
    return nullif(token.cast("double"), lit(MISSING_MARKER))


def entries(deliveries: DataFrame) -> DataFrame:
    """Split files into records and validate each. Tokens after a file's last ``name`` form one 'cut_off' entry."""
    text = col("text")
    is_unterminated = col("record_no") == col("n_pieces")
    status = (
        when(is_unterminated, when(text == "", "blank").otherwise("cut_off"))
        .when(matches(text, _RECORD_PATTERN), VALID)
        .when(matches(text, _ALL_NUMERIC_PATTERN), "not_whole")
        .when(size(split(text, " ")) != N_ATTRIBUTES, "wrong_width")
        .otherwise("bad_value")
    )
    return (
        deliveries.withColumn(
            "pieces",
            split(regexp_replace("body", r"[ \t\r\n]+", " "), _RECORD_END_PATTERN),
        )
        .withColumn("n_pieces", size("pieces"))
        .where(col("body").isNotNull())
        .select("*", posexplode_outer("pieces").alias("index", "piece"))
        .withColumns({"record_no": col("index") + 1, "text": trim("piece")})
        .withColumn("verdict", status)
        .drop("body", "pieces", "n_pieces", "index", "piece")
    )


def records(judged: DataFrame) -> DataFrame:
    """Parse the 14 clinical columns from valid records, converting -9 to null."""
    clinical_columns = (
        _parse_number(col("tokens")[position - 1]).cast(clinical_type(name)).alias(name)
        for name, position in POSITIONS.items()
    )
    valid_df = judged.where(col("verdict") == VALID)
    return valid_df.withColumn("tokens", split("text", " ")).select(
        "file_id", "record_no", "site_id", *clinical_columns
    )


def explode_attributes(judged: DataFrame) -> DataFrame:
    """Explode all-numeric records into one row per attribute: ``site_id``, ``attribute_no`` and ``value``."""
    return (
        judged.where(col("verdict").isin(VALID, "not_whole"))
        .select("site_id", posexplode(split("text", " ")).alias("index", "token"))
        .select(
            "site_id",
            (col("index") + 1).alias("attribute_no"),
            _parse_number(col("token")).alias("value"),
        )
    )
