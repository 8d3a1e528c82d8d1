"""Single-node reference implementations used to validate the distributed models."""

from functools import cache

import numpy as np

from matchframe.queries.models import (
    HOLDOUT_SPLIT_SQL,
    MODEL_INPUT_SQL,
    STRATIFIED_FOLDS_SQL,
)
from tests.support.compare import run_sql


@cache
def model_rows(data_dir):
    """Return the model input with season, split and fold columns as a pandas DataFrame sorted by ``match_id``."""
    sql = f"""
    SELECT m.*, season, split, fold_of_5, fold_of_3 FROM ({MODEL_INPUT_SQL}) m
    JOIN match_features USING (match_id) JOIN ({HOLDOUT_SPLIT_SQL}) USING (match_id)
    LEFT JOIN ({STRATIFIED_FOLDS_SQL}) USING (match_id) ORDER BY match_id"""
    return run_sql(data_dir, sql).to_pandas()


def load_train_test_split(data_dir):
    """Return the training and test sets."""
    rows = model_rows(data_dir)
    return rows[rows["split"] == "train"], rows[rows["split"] == "test"]


def split_folds(train, k):
    """Return a (training, validation) pair for each of the ``k`` folds."""
    return [
        (train[train[f"fold_of_{k}"] != fold], train[train[f"fold_of_{k}"] == fold])
        for fold in range(k)
    ]


def scaled(train, rows, columns):
    """Return the feature matrix of ``rows``, with min-max scaling fitted on ``train``."""
    x_train = train[list(columns)]
    return (
        (rows[list(columns)] - x_train.min())
        / (x_train.max() - x_train.min()).replace(0, 1)
    ).to_numpy()


def _softmax(logits):
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def logistic_weights(train, columns, c=1.0, fit_intercept=True, class_weight="none"):
    """Fit multinomial logistic regression and return one weight column per class, with intercepts in the last row."""
    x = np.column_stack(
        [scaled(train, train, columns), np.full(len(train), float(fit_intercept))]
    )
    one_hot = np.eye(3)[train["label"]]
    sample_weight = c * (
        one_hot @ (len(x) / 3 / one_hot.sum(axis=0))
        if class_weight == "balanced"
        else np.ones(len(x))
    )
    l2_mask = np.tile([1.0] * len(columns) + [0.0], 3)
    flat_weights = np.zeros(len(l2_mask))
    for _ in range(100):
        p = _softmax(x @ flat_weights.reshape(3, -1).T)
        gradient = (
            ((p - one_hot).T * sample_weight) @ x
        ).ravel() + l2_mask * flat_weights
        if np.abs(gradient).max() < 1e-7 * c:
            return flat_weights.reshape(3, -1).T
        hessian_blocks = [
            [
                (x.T * (sample_weight * p[:, a] * ((a == b) - p[:, b]))) @ x
                for b in range(3)
            ]
            for a in range(3)
        ]
        step = np.linalg.lstsq(np.block(hessian_blocks) + np.diag(l2_mask), gradient)[0]
        flat_weights -= step / max(1.0, np.abs(x @ step.reshape(3, -1).T).mean())
    raise AssertionError("no convergence")


def logistic_probabilities(train, rows, columns, **setting):
    """Fit logistic regression on ``train`` and return the three class probabilities for each of ``rows``."""
    weights = logistic_weights(train, columns, **setting)
    return _softmax(scaled(train, rows, columns) @ weights[:-1] + weights[-1])


def logistic_picks(train, rows, columns, **setting):
    return logistic_probabilities(train, rows, columns, **setting).argmax(axis=1)


def _solve_svm_dual(x, side, c):
    """Solve the linear SVM dual with SMO, updating the maximal violating pair at each step."""
    lower = np.minimum(0, c * side)
    upper = np.maximum(0, c * side)
    dual = np.zeros(len(x))
    weights = np.zeros(x.shape[1])
    while True:
        gradient = side - x @ weights
        i = np.where(dual < upper, gradient, -np.inf).argmax()
        j = np.where(dual > lower, gradient, np.inf).argmin()
        if gradient[i] - gradient[j] < 1e-3:
            return weights, (gradient[i] + gradient[j]) / 2
        diff = x[i] - x[j]
        step = min(
            upper[i] - dual[i],
            dual[j] - lower[j],
            (gradient[i] - gradient[j]) / max(diff @ diff, 1e-12),
        )
        dual[i], dual[j], weights = (
            dual[i] + step,
            dual[j] - step,
            weights + step * diff,
        )


def svm_picks(train, rows, columns, c=0.02):
    x = scaled(train, train, columns)
    labels = train["label"].to_numpy()
    votes = np.zeros((len(rows), 3))
    for pos_label, neg_label in [(0, 1), (0, 2), (1, 2)]:
        pair_mask = np.isin(labels, [pos_label, neg_label])
        weights, intercept = _solve_svm_dual(
            x[pair_mask], np.where(labels[pair_mask] == pos_label, 1.0, -1.0), c
        )
        votes += np.eye(3)[
            np.where(
                scaled(train, rows, columns) @ weights + intercept >= 0,
                pos_label,
                neg_label,
            )
        ]
    return votes.argmax(axis=1)


def find_nearest_neighbors(train, rows, columns, k):
    """Return the indices and distances of each row's k nearest neighbors in ``train``, which must be sorted by ID."""
    points = scaled(train, train, columns)
    distances = np.array(
        [
            np.linalg.norm(points - point, axis=1)
            for point in scaled(train, rows, columns)
        ]
    )
    indices = np.argsort(distances.round(9), axis=1, kind="stable")[:, :k]
    return indices, np.take_along_axis(distances, indices, axis=1)


def knn_picks(train, rows, columns, k):
    return (
        np.eye(3)[
            train["label"].to_numpy()[
                find_nearest_neighbors(train, rows, columns, k)[0]
            ]
        ]
        .sum(axis=1)
        .argmax(axis=1)
    )


def mean_accuracy(train, k, predict_fn, *args, **setting):
    """Return the mean k-fold cross-validation accuracy of one of the ``*_picks`` functions."""
    return np.mean(
        [
            (
                predict_fn(train_fold, val_fold, *args, **setting) == val_fold["label"]
            ).mean()
            for train_fold, val_fold in split_folds(train, k)
        ]
    )


def log_loss(probabilities, rows):
    return -np.log(probabilities[np.arange(len(rows)), rows["label"]]).mean()


def to_pandas_sorted_by_id(df):
    """Convert a Spark DataFrame to pandas, sorted by ``match_id``."""
    return (
        df.toArrow()
        .to_pandas()
        .sort_values("match_id", kind="stable", ignore_index=True)
    )
