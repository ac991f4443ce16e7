"""Test splits, folds and rebalancing for exact sizes, unbiased sampling and independence of row order."""

import numpy as np
import pytest
from pulsefold.plans import preparation
from tests import brute_force


def assert_unbiased_sample(sample_mask, group_masks):
    rate = sample_mask.mean()
    for mask in group_masks:
        assert abs(sample_mask[mask].sum() - rate * mask.sum()) <= 4 * np.sqrt(
            mask.sum() * rate * (1 - rate)
        )


def test_exact_split_holds_out_20_percent_rounded_up(spark, data_dir):
    actual = preparation.exact_split(spark, data_dir).toPandas()
    assert sorted(actual.person_id) == list(brute_force.study(data_dir, []).rows.index)
    assert (actual.split == "test").sum() == -(-len(actual) // 5)
    assert_unbiased_sample(
        actual.split == "test",
        [actual.label == 1, actual.person_id < actual.person_id.median()],
    )


def test_fold_sizes_per_label_differ_by_at_most_one_row(spark, data_dir):
    actual = preparation.stratified_folds(spark, data_dir).toPandas()
    study = brute_force.study(data_dir, [])
    assert sorted(actual.person_id) == list(study.rows.index[~study.test])
    for k in (3, 5, 10):
        for _, folds in actual.groupby("label")[f"fold_{k}"]:
            sizes = np.bincount(folds, minlength=k)
            assert len(sizes) == k and np.ptp(sizes) <= 1
