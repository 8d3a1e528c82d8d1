"""Base classes shared by the four classifiers."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from matchframe.ml.dataset import Dataset, Parts
from matchframe.ml.scaling import Scaler
from matchframe.runtime import run_concurrently, scratch_scope, task_rows


class Fold(NamedTuple):
    """The dataset parts used for training and testing in one cross-validation fold."""

    train: tuple[int, ...]
    test: tuple[int, ...]


@dataclass(frozen=True)
class Model(ABC):
    """A fitted classifier. It includes its own scaler, so it expects unscaled features."""

    scaler: Scaler

    @abstractmethod
    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``prediction`` and, if the model supports them, the three outcome probabilities."""

    def release(self) -> None:
        """Release any broadcast variables. The model cannot be used afterwards."""


class Classifier(ABC):
    """Base estimator that holds the hyperparameters for a model type."""

    @abstractmethod
    def fit(
        self, dataset: Dataset, columns: Sequence[str], parts: Parts = None
    ) -> Model:
        """Fit the scaler and model on the given feature columns and dataset parts."""

    def fold_hits(
        self, dataset: Dataset, columns: Sequence[str], folds: Sequence[Fold]
    ) -> list[int]:
        """Fit a model on each fold's training rows and return the number of correct test predictions per fold."""

        def count_correct(fold: Fold) -> int:
            if not (dataset.count(fold.train) and dataset.count(fold.test)):
                return 0
            with scratch_scope(dataset.spark):
                model = self.fit(dataset, columns, fold.train)
                (correct,) = (
                    model.transform(dataset.subset(fold.test))
                    .selectExpr("count_if(label = prediction)")
                    .first()
                )
            model.release()
            return correct

        if dataset.count() > task_rows(dataset.spark):
            # Each fold stores and shuffles its own rows, so run large folds sequentially to keep only one on disk.
            return list(map(count_correct, folds))
        return run_concurrently(
            dataset.spark, [partial(count_correct, fold) for fold in folds]
        )
