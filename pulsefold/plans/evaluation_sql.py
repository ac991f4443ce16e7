"""DuckDB reference queries for the jobs in :mod:`pulsefold.plans.evaluation`."""

from pulsefold.plans.cohorts_sql import (
    ACCURACY,
    F1,
    LABELLED_EXAMS,
    OUTCOME_COUNTS,
    SCORECARD_LOGIT,
    SCORED_ASSESSMENTS,
    expand_template,
    round_ratio_half_even,
)

_PHASES = ("train", "test")


def _auc_sql(group_keys: str) -> str:
    """Build a query for the AUC per group, using the Mann-Whitney statistic with mid-ranks."""
    return f"""
    SELECT {group_keys}, count(*) FILTER (label = 1) AS n_positive, count(*) FILTER (label = 0) AS n_negative,
           (sum(label * mid_rank) - n_positive * (n_positive + 1) / 2) / nullif(n_positive * n_negative, 0) AS auc
    FROM (SELECT *, (rank() OVER rising + count(*) OVER rising) / 2 AS mid_rank
          FROM scored WINDOW rising AS (PARTITION BY {group_keys} ORDER BY probability))
    GROUP BY {group_keys}"""


CONFUSION_MATRIX = f"""
WITH {SCORED_ASSESSMENTS}, counts AS (SELECT calculator, site_id, {OUTCOME_COUNTS} FROM scored GROUP BY ALL)
SELECT calculator, site_id, 0 AS actual, tn AS predicted_0, fp AS predicted_1 FROM counts
UNION ALL SELECT calculator, site_id, 1, fn, tp FROM counts
"""

CLASSIFICATION_REPORT = f"""
WITH {SCORED_ASSESSMENTS},
classes AS (
    SELECT calculator, phase, class, count(*) FILTER (label = class) AS support,
           count(*) FILTER (label = class AND prediction = class) AS hits,
           coalesce(hits / nullif(count(*) FILTER (prediction = class), 0), 0) AS p,
           coalesce(hits / nullif(support, 0), 0) AS r, coalesce(2 * p * r / nullif(p + r, 0), 0) AS f
    FROM (SELECT *, unnest([0, 1]) AS class FROM scored) GROUP BY calculator, phase, class)
SELECT calculator, phase, class::VARCHAR AS entry, p AS precision, r AS recall, f AS f1, support FROM classes
UNION ALL
SELECT calculator, phase, 'macro avg', avg(p), avg(r), avg(f), sum(support)::BIGINT FROM classes GROUP BY ALL
UNION ALL
SELECT calculator, phase, 'weighted avg', {expand_template("sum({0} * support) / sum(support)", "prf")}, sum(support)::BIGINT
FROM classes GROUP BY ALL
UNION ALL
SELECT calculator, phase, 'accuracy', {expand_template("sum(hits) / sum(support)", "prf")}, sum(support)::BIGINT
FROM classes GROUP BY ALL
"""

TRAIN_TEST_EVALUATION = f"""
WITH {SCORED_ASSESSMENTS},
measured AS (
    SELECT calculator, phase, count(*) AS n, {OUTCOME_COUNTS}, {round_ratio_half_even("100 * (tp + tn)", "n")} AS accuracy,
           coalesce({round_ratio_half_even("2 * tp", "2 * tp + fp + fn")}, 0) AS f1
    FROM scored GROUP BY calculator, phase)
SELECT calculator, {expand_template("coalesce(max(n) FILTER (phase = '{0}'), 0) AS n_{0}", _PHASES)},
       {expand_template("max(accuracy) FILTER (phase = '{0}') AS {0}_accuracy", _PHASES)},
       {expand_template("max(f1) FILTER (phase = '{0}') AS {0}_f1", _PHASES)}
FROM measured GROUP BY calculator
"""

ROC_CURVE = f"""
WITH {SCORED_ASSESSMENTS}
SELECT DISTINCT calculator, phase, probability AS threshold,
       (sum(label) OVER falling)::BIGINT AS tp, (sum(1 - label) OVER falling)::BIGINT AS fp,
       tp / nullif(sum(label) OVER curve, 0) AS tpr, fp / nullif(sum(1 - label) OVER curve, 0) AS fpr
FROM scored
WINDOW curve AS (PARTITION BY calculator, phase), falling AS (PARTITION BY calculator, phase ORDER BY probability DESC)
"""

ROC_AUC = f"WITH {SCORED_ASSESSMENTS} {_auc_sql('calculator, phase, site_id')}"

CALCULATOR_SCOREBOARD = f"""
WITH {SCORED_ASSESSMENTS}, areas AS ({_auc_sql("calculator, phase")}),
counts AS (SELECT calculator, phase, count(*) AS n_test, {OUTCOME_COUNTS} FROM scored WHERE phase = 'test' GROUP BY ALL)
SELECT calculator, n_test, {ACCURACY} AS accuracy, auc, {F1} AS f1 FROM counts JOIN areas USING (calculator, phase)
"""

MODEL_COMPARISON = f"""
WITH scores AS (
    SELECT calculator, unnest(['accuracy', 'f1', 'auc']) AS metric, unnest([accuracy, f1, auc]) AS score
    FROM ({CALCULATOR_SCOREBOARD}))
SELECT *, CASE WHEN score IS NOT NULL
               THEN rank() OVER (PARTITION BY metric ORDER BY round(score, 9) DESC NULLS LAST) END::INT AS place
FROM scores
"""

SCORECARD_BACKTEST = f"""
WITH {LABELLED_EXAMS},
applied AS (
    SELECT site_id, revision, label, {SCORECARD_LOGIT} AS logit, (logit > 0)::INT AS prediction
    FROM scorecards LEFT JOIN labelled USING (site_id))
SELECT site_id, revision, {OUTCOME_COUNTS}, {ACCURACY} AS accuracy, CASE WHEN count(label) > 0 THEN {F1} END AS f1,
       avg(1 / (1 + exp(-logit))) AS mean_probability
FROM applied GROUP BY site_id, revision
"""
