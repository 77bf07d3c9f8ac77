"""Brute-force reference implementations used to verify the distributed ones."""

from __future__ import annotations

import statistics
from collections.abc import Iterable, Sequence
from decimal import ROUND_HALF_UP, Decimal, localcontext


def mean_and_std(values: Sequence[Decimal]) -> tuple[Decimal | None, Decimal | None]:
    with localcontext(prec=80):
        stats = (
            statistics.mean(values) if values else None,
            statistics.stdev(values) if len(values) > 1 else None,
        )
        return tuple(
            None if stat is None else stat.quantize(Decimal("0.0001"), ROUND_HALF_UP)
            for stat in stats
        )


def is_outlier(value: Decimal, baseline: Sequence[Decimal]) -> bool:
    mean, std = mean_and_std(baseline)
    return bool(std) and abs(value - mean) > 3 * std


def sigma_clip_stats(values: Sequence[Decimal]) -> tuple:
    """Return (inlier count, outlier count, iterations, mean, standard deviation) after iterative 3-sigma clipping."""
    remaining, iterations = list(values), 0
    while True:
        mean, std = mean_and_std(remaining)
        inliers = [
            value for value in remaining if not std or abs(value - mean) <= 3 * std
        ]
        if len(inliers) == len(remaining):
            return len(remaining), len(values) - len(remaining), iterations, mean, std
        remaining, iterations = inliers, iterations + 1


def components(edges: Iterable[tuple[int, int]]) -> set[frozenset[int]]:
    connected_components: set[frozenset[int]] = set()
    for edge in edges:
        overlapping = {
            component
            for component in connected_components
            if component.intersection(edge)
        }
        connected_components = connected_components - overlapping | {
            frozenset(edge).union(*overlapping)
        }
    return connected_components


def area_under_curve(scores_and_labels: Iterable[tuple[float, bool]]) -> float:
    """Return the ROC AUC: the probability that a positive scores higher than a negative, with ties counting half."""
    counts_by_score: dict[float, list[int]] = {}
    for score, label in scores_and_labels:
        counts_by_score.setdefault(score, [0, 0])[label] += 1
    u_statistic = cumulative_negatives = total_positives = 0
    for _, (negative_count, positive_count) in sorted(counts_by_score.items()):
        u_statistic += positive_count * (cumulative_negatives + negative_count / 2)
        cumulative_negatives = cumulative_negatives + negative_count
        total_positives = total_positives + positive_count
    return u_statistic / (total_positives * cumulative_negatives)
