"""Parser for symbolic text exports: 13 features, a diagnosis class and a severity grade per line."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    btrim,
    col,
    element_at,
    lit,
    lower,
    posexplode,
    size,
    split,
    when,
)

from pulsefold.functions.cells import recode
from pulsefold.functions.text import matches, number_pattern, split_lines
from pulsefold.schema import CLINICAL_FEATURES, clinical_type
from pulsefold.sources.deliveries import VALID

# Maps the export format's category labels to numeric clinical codes.
WORD_CODES = {
    "sex": {"fem": 0, "male": 1},
    "cp": {"angina": 1, "abnang": 2, "notang": 3, "asympt": 4},
    "fbs": {"fal": 0, "true": 1},
    "restecg": {"norm": 0, "abn": 1, "hyp": 2},
    "exang": {"fal": 0, "true": 1},
    "slope": {"up": 1, "flat": 2, "down": 3},
    "thal": {"norm": 3, "fix": 6, "rev": 7},
}
GRADES = {"h": 0, "s1": 1, "s2": 2, "s3": 3, "s4": 4}

_SEPARATOR_PATTERN = r"[ \t]+"
_PADDING_PATTERN = r"[ \t]*"
_DIAGNOSIS_PATTERN = rf"(?:buff{_SEPARATOR_PATTERN}h|sick{_SEPARATOR_PATTERN}s[1-4]|\?{_SEPARATOR_PATTERN}\?)"


def _token_pattern(name: str) -> str:
    return rf"(?:\?|{'|'.join(WORD_CODES[name]) if name in WORD_CODES else number_pattern(name)})"


_RECORD_PATTERN = (
    "(?i)"
    + _PADDING_PATTERN
    + _SEPARATOR_PATTERN.join(
        [*map(_token_pattern, CLINICAL_FEATURES), _DIAGNOSIS_PATTERN]
    )
    + _PADDING_PATTERN
)


def _tokenize(line: Column) -> Column:
    return split(btrim(line, lit(" \t")), _SEPARATOR_PATTERN)


def entries(deliveries: DataFrame) -> DataFrame:
    """Validate each line. An unknown label or a class that contradicts the grade is flagged as 'bad_value'."""
    text = col("text")
    status = (
        when(matches(text, _RECORD_PATTERN), VALID)
        .when(matches(text, _PADDING_PATTERN), "blank")
        .when(text.rlike(rf"\A{_PADDING_PATTERN}%"), "comment")
        .when(size(_tokenize(text)) != len(CLINICAL_FEATURES) + 2, "wrong_width")
        .otherwise("bad_value")
    )
    return (
        deliveries.select(
            "*", posexplode(split_lines(col("body"))).alias("index", "text")
        )
        .withColumns({"line_no": col("index") + 1, "verdict": status})
        .drop("body", "index")
    )


def records(judged: DataFrame) -> DataFrame:
    """Parse valid lines into records with the numeric clinical schema, converting '?' to null."""
    tokens = col("tokens")

    def parse_feature(position: int, name: str) -> Column:
        value = (
            recode(tokens[position], WORD_CODES[name])
            if name in WORD_CODES
            else tokens[position].try_cast("double")
        )
        return value.cast(clinical_type(name)).alias(name)

    return (
        judged.where(col("verdict") == VALID)
        .withColumn("tokens", _tokenize(lower("text")))
        .select(
            "file_id",
            "line_no",
            "site_id",
            *(
                parse_feature(position, name)
                for position, name in enumerate(CLINICAL_FEATURES)
            ),
            recode(element_at(tokens, -1), GRADES).alias("target"),
        )
    )
