"""Classifiers, tuning and feature selection, batching many cohorts and configs into each pass over the data."""
