"""Train the standard classifiers on the exams, save them, and score new visits with the saved models."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, count_if, isnotnull, isnull, lit, when

from pulsefold.execution import (
    broadcast_if_small,
    run_concurrently,
    materialize,
    resolve_output_dir,
    repartition_small_scan,
    union_with_source,
)
from pulsefold.functions.cells import count_non_null
from pulsefold.learning.lineup import MODEL_TRAINERS
from pulsefold.learning.storage import Classifier
from pulsefold.operators import metrics
from pulsefold.operators.scaling import Scaler
from pulsefold.operators.splitting import filter_train_rows
from pulsefold.plans.cohorts import load_exam_examples, standardize_and_materialize
from pulsefold.schema import EXAM_FEATURES
from pulsefold.sources.outputs import publish, publish_reports
from pulsefold.sources.tables import read_table

# The k-NN classifier needs at least this many neighbours.
MIN_TRAINING_ROWS = 5


def train_classifiers(
    examples: DataFrame,
    splits: Sequence[str],
    cohort_column: str | None,
    models_dir: str,
) -> DataFrame:
    """Scale, then fit and save the five classifiers concurrently; return per-site confusion counts on ``splits``."""
    scaler, scaled = standardize_and_materialize(examples)
    eval_df = scaled.where(col("split").isin(*splits))

    def train_and_evaluate(name: str) -> DataFrame:
        model = MODEL_TRAINERS[name](filter_train_rows(scaled))
        Classifier(scaler, model, cohort_column).save(f"{models_dir}/{name}")
        return materialize(
            metrics.count_outcomes(model.score(eval_df), ["site_id", "split"])
        )

    return union_with_source(
        run_concurrently(
            examples.sparkSession,
            {name: partial(train_and_evaluate, name) for name in MODEL_TRAINERS},
        ),
        "model",
    )


def find_ineligible_sites(examples: DataFrame) -> DataFrame:
    """Return the sites whose complete exams are insufficient to train and test a model, with the reason for each."""
    is_train = col("split") == "train"
    training_label = when(is_train, col("label"))
    reason = (
        when(count_if(is_train) < MIN_TRAINING_ROWS, "too few training rows")
        .when(F.min(training_label) == F.max(training_label), "only one training label")
        .when(bool_and(is_train), "no test row")
    )
    return (
        examples.groupBy("site_id")
        .agg(reason.alias("reason"))
        .where(isnotnull("reason"))
    )


def site_train_compare(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """For every site, train five classifiers on its own exams, save them and compare their accuracy."""
    output_dir = resolve_output_dir(spark, output_dir)
    examples = load_exam_examples(spark, data_dir, per_site=True)
    ineligible_sites = broadcast_if_small(find_ineligible_sites(examples))
    counts = train_classifiers(
        examples.join(ineligible_sites, "site_id", "anti"),
        ["train", "test"],
        "site_id",
        f"{output_dir}/models",
    )

    all_sites = read_table(spark, data_dir, "exams").select("site_id").distinct()
    sites_without_examples = all_sites.join(
        examples.select("site_id").distinct(), "site_id", "anti"
    )
    reports = metrics.build_quality_reports(counts, ["site_id", "model", "split"]) | {
        "comparison": metrics.compare_splits(counts, ["site_id", "model"]).drop(
            "train_f1", "test_f1"
        ),
        "skipped_sites": ineligible_sites.unionByName(
            sites_without_examples.withColumn("reason", lit("no complete exam"))
        ),
    }
    return publish_reports(spark, output_dir, reports)["comparison"]


def pooled_train_compare(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train five classifiers on pooled data from all sites, save them and compare their test metrics per site."""
    output_dir = resolve_output_dir(spark, output_dir)
    comparison = train_classifiers(
        load_exam_examples(spark, data_dir), ["test"], None, f"{output_dir}/models"
    ).select(
        "model",
        "site_id",
        metrics.n_cases().alias("n_test"),
        metrics.support().alias("n_positive"),
        "tp",
        "fp",
        metrics.accuracy().alias("accuracy"),
        metrics.f1().alias("f1"),
    )
    return publish(comparison, f"{output_dir}/comparison")


def score_visits(model_path: str, visits: DataFrame) -> DataFrame:
    """Score distinct raw visits using only a saved classifier.

    Visits with a null feature, or from a site without a model, stay in the result with ``scorable`` set to false.
    """
    scored = Classifier.load(visits.sparkSession, model_path).score(visits, "visit_id")
    all_visits = visits.select("visit_id", "site_id").join(scored, "visit_id", "left")
    return all_visits.withColumn("scorable", isnotnull("score"))


def score_with_classifiers(models_dir: str, visits: DataFrame) -> DataFrame:
    """Score distinct raw visits using only their site's five saved classifiers.

    Return one row per visit and model. ``status`` is 'scored', 'incomplete', or 'no_model' if the site has no model.
    """
    spark = visits.sparkSession

    def score_with_model(name: str) -> DataFrame:
        classifier = Classifier.load(spark, f"{models_dir}/{name}")
        model_sites = classifier.scaler.scaling.select(
            col("cohort").alias("site_id"), lit(True).alias("has_model")
        )
        status = (
            when(isnull("has_model"), "no_model")
            .when(
                count_non_null(classifier.scaler.features)
                < len(classifier.scaler.features),
                "incomplete",
            )
            .otherwise("scored")
        )
        visits_with_status = visits.join(model_sites, "site_id", "left").withColumn(
            "status", status
        )
        scored = classifier.score(
            visits_with_status.where("status = 'scored'"),
            "visit_id",
            ["site_id", "status"],
        )
        unscored = visits_with_status.where("status != 'scored'").select(
            "visit_id", "site_id", "status"
        )
        return scored.select(*unscored.columns, "score", "prediction").unionByName(
            unscored, allowMissingColumns=True
        )

    scores = union_with_source(
        run_concurrently(
            spark, {name: partial(score_with_model, name) for name in MODEL_TRAINERS}
        ),
        "model",
    )
    return scores.select(
        "visit_id", "model", "site_id", "status", "score", "prediction"
    )


def _load_distinct_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    visits = read_table(spark, data_dir, "intake").select(
        "visit_id", "site_id", *EXAM_FEATURES
    )
    return repartition_small_scan(materialize(visits.distinct()))


def saved_lineup_scoring(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save five classifiers per site, then score each site's new visits with the reloaded models."""
    output_dir = resolve_output_dir(spark, output_dir)
    examples = load_exam_examples(spark, data_dir, per_site=True)
    ineligible_sites = broadcast_if_small(find_ineligible_sites(examples))
    scaler, train = standardize_and_materialize(
        filter_train_rows(examples.join(ineligible_sites, "site_id", "anti"))
    )

    def train_and_save(name: str) -> None:
        Classifier(scaler, MODEL_TRAINERS[name](train), "site_id").save(
            f"{output_dir}/models/{name}"
        )

    run_concurrently(
        spark, {name: partial(train_and_save, name) for name in MODEL_TRAINERS}
    )
    return publish(
        score_with_classifiers(
            f"{output_dir}/models", _load_distinct_visits(spark, data_dir)
        ),
        f"{output_dir}/scores",
    )


def saved_model_scoring(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train an RBF SVM on all exams, save it, and score the new visits with the reloaded model.

    ``margin_before`` comes from the original in-memory model, to verify that the save/load round trip is lossless.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    exams = load_exam_examples(spark, data_dir)
    scaler = Scaler.fit(exams)
    classifier = Classifier(scaler, MODEL_TRAINERS["svm"](scaler.transform(exams)))
    classifier.save(f"{output_dir}/model")

    visits = _load_distinct_visits(spark, data_dir)
    original_margins = classifier.score(visits, "visit_id").select(
        "visit_id", col("score").alias("margin_before")
    )
    scores = (
        score_visits(f"{output_dir}/model", visits)
        .join(original_margins, "visit_id", "left")
        .select(
            "visit_id",
            "site_id",
            "scorable",
            col("score").alias("margin"),
            "margin_before",
            "prediction",
        )
    )
    return publish(scores, f"{output_dir}/scores")
