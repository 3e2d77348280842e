"""Reference implementations of the statistics, written for clarity rather than scalability."""

import math
from collections import Counter

import numpy as np
import pandas as pd

from skyreckon import aviation


def chi_square_p_value(statistic: float, dof: int) -> float:
    """Compute the p-value by the integer-dof series (Abramowitz and Stegun 26.4.4 and 26.4.5)."""
    if statistic <= 0:
        return 1.0
    x = statistic / 2
    p = math.erfc(math.sqrt(x)) if dof % 2 else 0.0
    for power in np.arange(dof % 2 / 2, dof / 2):
        p += math.exp(power * math.log(x) - x - math.lgamma(power + 1))
    return p if p >= 1e-300 else 0.0


def t_p_value(statistic: float, dof: int) -> float:
    """Compute the two-sided p-value by Simpson's rule, substituting t = sqrt(dof) * tan(angle)."""
    start = math.atan(abs(statistic) / dof**0.5)
    angles, step = np.linspace(start, math.pi / 2, 400_001, retstep=True)
    log_beta = math.lgamma(dof / 2) + math.lgamma(0.5) - math.lgamma(dof / 2 + 0.5)
    y = np.cos(angles) ** (dof - 1)
    area = step / 3 * (y[0] + 4 * y[1::2].sum() + 2 * y[2:-1:2].sum() + y[-1])
    p = float(2 * area / math.exp(log_beta))
    return p if p >= 1e-300 else 0.0


def t_critical_value(dof: int) -> float:
    """Find the 97.5% quantile of the t distribution with the secant method."""
    previous, current = 1.9, 2.0
    while abs(current - previous) > 1e-11:
        p_prev = t_p_value(previous, dof)
        p_curr = t_p_value(current, dof)
        previous, current = current, current + (0.05 - p_curr) * (
            current - previous
        ) / (p_curr - p_prev)
    return current


def f_p_value(statistic: float, dfn: int, dfd: int) -> float:
    """Compute the p-value by Simpson's rule, substituting F = dfd / dfn * tan(angle) ** 2."""
    start = math.atan((statistic * dfn / dfd) ** 0.5)
    angles, step = np.linspace(start, math.pi / 2, 400_001, retstep=True)
    log_beta = (
        math.lgamma(dfn / 2) + math.lgamma(dfd / 2) - math.lgamma((dfn + dfd) / 2)
    )
    y = np.sin(angles) ** (dfn - 1) * np.cos(angles) ** (dfd - 1)
    area = step / 3 * (y[0] + 4 * y[1::2].sum() + 2 * y[2:-1:2].sum() + y[-1])
    p = float(2 * area / math.exp(log_beta))
    return p if p >= 1e-300 else 0.0


def hypergeometric_p_value(
    observed: int, draws: int, successes: int, total: int
) -> float:
    """Compute the upper-tail p-value by counting combinations with exact integer arithmetic."""
    counts = [
        math.comb(successes, k) * math.comb(total - successes, draws - k)
        for k in range(draws + 1)
    ]
    p = sum(counts[observed:]) / sum(counts)
    return p if p >= 1e-300 else 0.0


def kruskal_wallis(values: pd.Series, groups: pd.Series) -> dict:
    group_sizes = values.groupby(groups).count()
    values = values[groups.notna()].dropna()
    n, k = len(values), len(group_sizes)
    if (group_sizes < 2).any() or k < 2 or values.nunique() < 2:
        status = "too_few" if (group_sizes < 2).any() else "error"
        return {
            "n": n,
            "k": k,
            "status": status,
            "h": np.nan,
            "p_raw": np.nan,
            "eta2": np.nan,
        }
    mean_ranks = values.rank().groupby(groups).mean()
    ties = values.value_counts().astype(float)
    h = 12 / (n * (n + 1)) * (group_sizes * (mean_ranks - (n + 1) / 2) ** 2).sum()
    h /= 1 - (ties**3 - ties).sum() / (n**3 - n)
    p_raw = chi_square_p_value(h, k - 1)
    eta2 = max(0.0, (h - k + 1) / (n - k))
    return {"n": n, "k": k, "status": "ok", "h": h, "p_raw": p_raw, "eta2": eta2}


def apply_holm_correction(tests: pd.DataFrame) -> pd.DataFrame:
    sorted_p = tests.p_raw.dropna().sort_values()
    adjusted_p = (sorted_p * np.arange(len(sorted_p), 0, -1)).cummax().clip(upper=1)
    return tests.assign(
        p_holm=adjusted_p, reject=(adjusted_p <= 0.05).astype("boolean")
    )


def filter_within_caps(records: pd.DataFrame, caps: dict) -> pd.DataFrame:
    return records[(records[list(caps)] <= pd.Series(caps)).all(axis=1)]


def build_design_matrix(records: pd.DataFrame) -> np.ndarray:
    features = records[list(aviation.REGRESSION_FEATURES)].astype(float).fillna(0)
    return np.column_stack([np.ones(len(records)), features])


def target(records: pd.DataFrame) -> np.ndarray:
    return records.inj_total.fillna(0).to_numpy(float)


def compute_residuals(x: np.ndarray, y) -> np.ndarray:
    x = x / np.linalg.norm(x, axis=0)
    y = np.asarray(y)
    return y - x @ np.linalg.lstsq(x, y)[0]


def compute_clustered_standard_errors(
    x: np.ndarray, y, clusters: pd.Series
) -> tuple[np.ndarray, int]:
    """Return the cluster-robust (sandwich) standard errors and the number of clusters."""
    keys = [f"row {row}" if pd.isna(key) else key for row, key in enumerate(clusters)]
    influence = (
        pd.DataFrame((np.linalg.pinv(x) * compute_residuals(x, y)).T)
        .groupby(np.array(keys))
        .sum()
    )
    correction = (
        len(influence) / (len(influence) - 1) * (len(x) - 1) / (len(x) - x.shape[1])
    )
    return np.sqrt(correction * np.square(influence.to_numpy()).sum(axis=0)), len(
        influence
    )


def run_regression_diagnostics(x: np.ndarray, y) -> list[tuple]:
    (n, n_terms), y = x.shape, np.asarray(y)
    residuals = compute_residuals(x, y)
    sse = residuals @ residuals
    fitted = y - residuals
    z = residuals / residuals.std()
    overall_f = (n * y.var() - sse) / (n_terms - 1) / (sse / (n - n_terms))
    augmented_sse = np.square(
        compute_residuals(np.column_stack([x, fitted**2, fitted**3]), y)
    ).sum()
    reset_f = (sse - augmented_sse) / 2 / (augmented_sse / (n - n_terms - 2))
    breusch_pagan = n * (
        1 - compute_residuals(x, residuals**2).var() / np.var(residuals**2)
    )
    jarque_bera = n / 6 * (np.mean(z**3) ** 2 + (np.mean(z**4) - 3) ** 2 / 4)
    return [
        (
            "no_effect",
            float(overall_f),
            n_terms - 1,
            f_p_value(overall_f, n_terms - 1, n - n_terms),
        ),
        ("linearity", float(reset_f), 2, f_p_value(reset_f, 2, n - n_terms - 2)),
        (
            "equal_variance",
            float(breusch_pagan),
            n_terms - 1,
            chi_square_p_value(breusch_pagan, n_terms - 1),
        ),
        ("normal_errors", float(jarque_bera), 2, chi_square_p_value(jarque_bera, 2)),
    ]


def fit_least_squares(records: pd.DataFrame) -> np.ndarray:
    return np.linalg.lstsq(build_design_matrix(records), target(records))[0]


def compute_coefficient_stats(x: np.ndarray, y: np.ndarray) -> list[tuple]:
    """Return the estimate, standard error, t, p-value and 95% CI for each column of ``x``."""
    x_pinv = np.linalg.pinv(x)
    dof = len(x) - x.shape[1]
    estimates = x_pinv @ y
    std_errors = np.sqrt(
        ((y - x @ estimates) ** 2).sum() / dof * (x_pinv**2).sum(axis=1)
    )
    t_critical = t_critical_value(dof)
    return [
        (
            b,
            se,
            b / se,
            t_p_value(b / se, dof),
            b - t_critical * se,
            b + t_critical * se,
        )
        for b, se in zip(estimates, std_errors)
    ]


def encode_categories(
    records: pd.DataFrame, required=aviation.CATEGORICAL_COLUMNS
) -> pd.DataFrame:
    complete = records.dropna(subset=list(required))
    return complete.assign(
        **{
            f"{c}_code": pd.factorize(complete[c])[0]
            for c in aviation.CATEGORICAL_COLUMNS
        }
    )


def with_aircraft_age(records: pd.DataFrame) -> pd.DataFrame:
    age = records.ev_date.dt.year - records.acft_year
    return records.assign(aircraft_age=age.where(age >= 0))


def find_nearest_neighbours(
    queries: pd.DataFrame, train: pd.DataFrame, features, k: int
) -> pd.DataFrame:
    """Run a brute-force k-NN search, excluding self-matches; ``train`` must be in record order."""
    points = train[list(features)].to_numpy(float)
    keys = train.record_no.to_numpy()
    rows = []
    for key, point in zip(queries.record_no, queries[list(features)].to_numpy(float)):
        sq_dists = ((points - point) ** 2).sum(axis=1)
        candidates = np.flatnonzero(sq_dists <= np.partition(sq_dists, k)[k])
        nearest = candidates[np.argsort(sq_dists[candidates], kind="stable")[: k + 1]]
        ranked = [i for i in nearest if keys[i] != key]
        rows += [
            (key, n, keys[i], sq_dists[i] ** 0.5)
            for n, i in enumerate(ranked[:k], start=1)
        ]
    return pd.DataFrame(
        rows, columns=["record_no", "neighbour_rank", "neighbour_no", "distance"]
    )


def predict_by_majority_vote(pairs: pd.DataFrame, train: pd.DataFrame) -> pd.DataFrame:
    """Return each record's majority event type and votes from :func:`find_nearest_neighbours`."""
    event_types = dict(zip(train.record_no, zip(train.ev_type_code, train.ev_type)))
    votes = {}
    for key, neighbour in zip(pairs.record_no, pairs.neighbour_no):
        votes.setdefault(key, Counter())[event_types[neighbour]] += 1
    predictions = [
        (key, max(sorted(counts), key=counts.get)) for key, counts in votes.items()
    ]
    rows = [
        (key, prediction[1], votes[key][prediction]) for key, prediction in predictions
    ]
    return pd.DataFrame(rows, columns=["record_no", "predicted", "votes"])


def build_confusion_matrix(actual: pd.Series, predicted: pd.Series) -> list[tuple]:
    counts = Counter(zip(actual, predicted))
    labels = {*actual, *predicted}
    return [(a, p, counts[a, p]) for a in labels for p in labels]


def class_report(actual: pd.Series, predicted: pd.Series) -> list[tuple]:
    actual = actual.to_numpy()
    predicted = predicted.to_numpy()
    scores = {}
    for label in {*actual, *predicted}:
        tp = ((actual == label) & (predicted == label)).sum()
        support = (actual == label).sum()
        precision = tp / max(1, (predicted == label).sum())
        recall = tp / max(1, support)
        f1 = 2 * precision * recall / (precision + recall) if tp else 0.0
        scores[label] = (precision, recall, f1, int(support))
    per_class = np.array(list(scores.values()))
    accuracy = (actual == predicted).mean()
    return [
        *[("class", label, *metrics, accuracy) for label, metrics in scores.items()],
        ("macro", "", *per_class[:, :3].mean(axis=0), len(actual), accuracy),
        (
            "weighted",
            "",
            *np.average(per_class[:, :3], 0, per_class[:, 3]),
            len(actual),
            accuracy,
        ),
    ]


def compute_squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((points[:, None] - centroids) ** 2).sum(axis=2)


def fit_kmeans(
    points: np.ndarray, labels: np.ndarray, k: int = 4
) -> tuple[np.ndarray, np.ndarray]:
    centroids = np.tile(points.mean(axis=0), (k, 1))
    for _ in range(15):
        for cluster in np.unique(labels):
            centroids[cluster] = points[labels == cluster].mean(axis=0)
        labels = compute_squared_distances(points, centroids).argmin(axis=1)
    return centroids, labels
