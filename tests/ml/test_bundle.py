import numpy as np
import pytest
from matchframe.ml.linear import LogisticRegression
from matchframe.queries import models
from matchframe.schemas import PROBABILITY_COLUMNS
from tests.support import exact_models as exact

COLUMNS = ("a_odd", "ht_points", "ls_winner_none")


def test_tuned_model_predictions_are_unchanged_after_saving(spark, odd_dir):
    actual = exact.to_pandas_sorted_by_id(models.refit_model_bundle(spark, odd_dir))
    assert list(actual["label"]) == list(exact.model_rows(odd_dir)["label"])
    assert actual["same_as_saved"].all()
    np.testing.assert_allclose(actual[list(PROBABILITY_COLUMNS)].sum(axis=1), 1)
