"""NumPy reference implementation of hierarchical minimum covariance determinant (MCD) estimation, group by group."""

import numpy as np

from matchframe.llm.robust import chi_squared_cdf, chi_squared_quantile


def _to_feature_vector(row):
    def log_ratio(count, total):
        return np.log(count / total), np.log1p(1 / count)

    def arcsine_proportion(count, total, step=1):
        value, upper, lower = np.arcsin(
            np.sqrt(
                [count / total, (count + step) / (total + step), count / (total + step)]
            )
        )
        return value, upper - lower

    return [
        log_ratio(row.word_chars, row.n_words),
        log_ratio(row.n_words, row.n_lines),
        arcsine_proportion(row.n_marked_words, row.n_words),
        arcsine_proportion(row.n_symbols, row.word_chars),
        arcsine_proportion(row.n_dup_lines, row.n_lines),
        arcsine_proportion(row.n_repeat_words, row.n_words, 6),
    ]


def _squared_mahalanobis(x, mean, covariance):
    return np.einsum("ij,jk,ik->i", x - mean, np.linalg.inv(covariance), x - mean)


def _pooled(group_estimate, prior, variance_floors):
    count, mean, covariance = group_estimate or (30, *prior)
    if prior:
        weight = count / (count + 30)
        mean_diff = mean - prior[0]
        mean = prior[0] + weight * mean_diff
        count = count + 30
        covariance = (
            weight * covariance
            + (1 - weight) * prior[1]
            + weight * (1 - weight) * np.outer(mean_diff, mean_diff)
        )
    np.fill_diagonal(
        covariance, np.maximum(np.diag(covariance) * (1 + 1 / count), variance_floors)
    )
    return mean, covariance


def _estimate_mean_covariance(x, weights, share):
    if not weights.any():
        return None
    mean = np.average(x, axis=0, weights=weights)
    consistency_factor = share / chi_squared_cdf(chi_squared_quantile(share, 6), 8)
    return (
        weights.sum(),
        mean,
        consistency_factor * ((x - mean).T * weights) @ (x - mean) / weights.sum(),
    )


def _estimate_from_quartiles(x):
    q1, median, q3 = np.quantile(np.floor(1024 * x) / 1024, [0.25, 0.5, 0.75], axis=0)
    return len(x), median, np.diag(((q3 - q1) / 1.349) ** 2)


def _run_concentration_step(x, estimate):
    bins = np.floor(32 * np.log(np.abs(_squared_mahalanobis(x, *estimate)) + 1e-9))
    n_closer = (bins < bins[:, None]).sum(axis=1)
    n_tied = (bins == bins[:, None]).sum(axis=1)
    return _estimate_mean_covariance(
        x, np.clip((0.75 * len(x) - n_closer) / n_tied, 0, 1), 0.75
    )


def reference_distances(rows):
    """Return each row's robust Mahalanobis distance within its (lang, source) group, computed from its count columns."""
    x, resolution = np.array(list(map(_to_feature_vector, rows))).transpose(2, 0, 1)
    keys = [("all", row.lang, row.source) for row in rows]
    group_masks = {
        key[:depth]: [other[:depth] == key[:depth] for other in keys]
        for depth in (1, 2, 3)
        for key in keys
    }

    def shrink_to_parent(group, group_estimate, estimates):
        return _pooled(
            group_estimate,
            estimates.get(group[:-1]),
            (resolution[group_masks[group]] ** 2).mean(axis=0),
        )

    raw_estimates = {
        group: shrink_to_parent(group, _estimate_from_quartiles(x[mask]), {})
        for group, mask in group_masks.items()
    }
    unconverged, reweighted = dict.fromkeys(group_masks, np.inf), {}
    while unconverged:
        raw_estimates |= {
            group: shrink_to_parent(
                group,
                _run_concentration_step(x[group_masks[group]], raw_estimates[group]),
                raw_estimates,
            )
            for group in unconverged
        }
        log_dets = {
            group: np.linalg.slogdet(raw_estimates[group][1])[1]
            for group in unconverged
        }
        unconverged = {
            group: log_det
            for group, log_det in log_dets.items()
            if unconverged[group] - log_det >= 0.05
        }
    for group, mask in group_masks.items():
        inliers = _squared_mahalanobis(
            x[mask], *raw_estimates[group]
        ) <= chi_squared_quantile(0.975, 6)
        reweighted[group] = shrink_to_parent(
            group, _estimate_mean_covariance(x[mask], 1.0 * inliers, 0.975), reweighted
        )
    return np.sqrt(
        [
            _squared_mahalanobis(point[None], *reweighted[key])[0]
            for point, key in zip(x, keys, strict=True)
        ]
    )
