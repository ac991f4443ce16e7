"""Hyperparameter tuning by cross-validation (CV). Only the best model is evaluated on the test set."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col

from pulsefold.execution import create_local_df
from pulsefold.learning import search
from pulsefold.operators.splitting import filter_test_rows, filter_train_rows
from pulsefold.plans.cohorts import (
    load_extract_examples,
    standardize_examples,
    load_study_examples,
)

_SQL_TYPES = {bool: "boolean", int: "int", float: "double", str: "string"}


def tune(
    examples: DataFrame,
    search_fn: Callable[..., search.Search],
    grid: Sequence[dict],
    n_folds: int,
) -> DataFrame:
    """Standardise, run a grid search on the training set, and report CV scores and the best model's test accuracy."""
    _, scaled = standardize_examples(examples)
    train = filter_train_rows(scaled)
    result = search_fn(train, grid, n_folds)
    is_correct = (col("label") == col("prediction")).cast("int")
    n_train = train.count()
    test_accuracy = (
        result.model.score(filter_test_rows(scaled)).agg(avg(is_correct)).first()[0]
    )
    grid_scores = zip(grid, result.fold_accuracy, result.mean_accuracy, strict=True)
    rows = (
        (
            i + 1,
            *params.values(),
            n_train,
            scores,
            mean,
            i == result.best,
            test_accuracy if i == result.best else None,
        )
        for i, (params, scores, mean) in enumerate(grid_scores)
    )
    params_ddl = ", ".join(
        f"{name} {_SQL_TYPES[type(value)]}" for name, value in grid[0].items()
    )
    metrics_ddl = "n_train bigint, fold_accuracy array<double>, mean_accuracy double, best boolean, test_accuracy double"
    return create_local_df(
        examples.sparkSession, rows, f"grid_no int, {params_ddl}, {metrics_ddl}"
    )


def logistic_c_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune logistic regression on the encoded extract over 20 regularisation strengths, using 5-fold CV."""
    return tune(
        load_extract_examples(spark, data_dir, encoded=True),
        search.search_logistic,
        search.STRENGTH_GRID,
        5,
    )


def logistic_penalty_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the penalty type, strength and class weighting of logistic regression on the study, using 10-fold CV."""
    return tune(
        load_study_examples(spark, data_dir),
        search.search_logistic,
        search.PENALTY_GRID,
        10,
    ).drop("n_train")


def knn_k_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the number of neighbours (1 to 9) for k-NN on the extract, using 3-fold CV."""
    return tune(
        load_extract_examples(spark, data_dir),
        search.search_neighbours,
        search.NEIGHBOUR_GRID,
        3,
    ).drop("grid_no")


def tree_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune a tree's feature sampling and minimum node sizes on the extract over 462 combinations, using 5-fold CV."""
    return tune(
        load_extract_examples(spark, data_dir), search.search_tree, search.TREE_GRID, 5
    ).drop("n_train")


def svm_search(
    spark: SparkSession, data_dir: str, n_landmarks: int | None = None
) -> DataFrame:
    """Tune the regularisation strength and kernel width of an RBF SVM on the extract, using 10-fold CV.

    The kernel is approximated with ``n_landmarks`` rows; by default, narrower kernels use more landmarks.
    """
    search_fn = partial(search.search_kernel, n_landmarks=n_landmarks)
    return tune(
        load_extract_examples(spark, data_dir), search_fn, search.KERNEL_GRID, 10
    )
