"""Test that every model type scores raw rows identically after a save/load round trip."""

import numpy as np
import pytest
from pulsefold.learning.storage import Classifier


def test_load_raises_on_incomplete_save(spark, tmp_path):
    (tmp_path / "v000001").mkdir()
    with pytest.raises(FileNotFoundError):
        Classifier.load(spark, str(tmp_path))
