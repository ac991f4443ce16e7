"""Expressions for scorecards, the linear risk models supplied by sites."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from pulsefold.schema import EXAM_FEATURES


def scorecard_logit() -> Column:
    """Compute the logit for a row joined to its scorecard; null if a feature or the scorecard is missing.

    A spread of 0 indicates a feature that was constant in the training data and is treated as 1.
    """
    terms = (
        f"weights[{i}] * ({name} - centers[{i}]) / if(spreads[{i}] = 0, 1, spreads[{i}])"
        for i, name in enumerate(EXAM_FEATURES)
    )
    return expr(f"intercept + ({' + '.join(terms)})")
