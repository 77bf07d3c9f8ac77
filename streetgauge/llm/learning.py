"""Shared classifier utilities: bounded sampling of labelled texts and isotonic calibration."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    col,
    count,
    greatest,
    least,
    lit,
    make_valid_utf8,
    row_number,
    xxhash64,
)

from streetgauge.llm.columns import cast_id, let, text_or_empty
from streetgauge.plans.sizes import broadcast_if_small
from streetgauge.plans.staging import materialize

# Weight of the raw score in the calibrated score. This preserves ranking where the calibration curve is flat.
_RAW_SCORE_WEIGHT = 0.001


def sample_examples(
    docs: DataFrame, labels: DataFrame, label_col: str, max_examples: int, folds: int
) -> DataFrame:
    """Sample up to ``max_examples`` distinct texts by id hash, with their ``label`` and a stratified ``fold``.

    Null ids, empty texts, labels other than 0 and 1, and ids with conflicting labels are excluded. Texts are
    deduplicated so that the model does not overfit to a heavily duplicated document.
    """
    valid_labels = materialize(
        labels.select(cast_id(), col(label_col).cast("double").alias("label"))
        .filter("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(avg("label").alias("label"))
        .filter("label IN (0, 1)")
        .join(docs.select(cast_id()), "doc_id", "left_semi")
    )
    # Downsample first to keep the final sort close to the sample size, regardless of the number of labels.
    sample_key = xxhash64("doc_id") / 2.0**64 + 0.5
    candidates = valid_labels.filter(
        sample_key * valid_labels.count() <= 1.1 * max_examples + 100
    )
    fold = (
        row_number().over(Window.partitionBy("label").orderBy(sample_key, "doc_id"))
        % folds
    )
    sampled = materialize(
        candidates.orderBy(sample_key, "doc_id")
        .limit(max_examples)
        .withColumn("fold", fold)
    )

    texts = (
        docs.select(cast_id(), text_or_empty().alias("text"))
        .join(broadcast_if_small(sampled), "doc_id")
        .filter("text != ''")
    )
    return materialize(
        texts.groupBy(make_valid_utf8("text").alias("text"), "label").agg(
            F.min("fold").alias("fold")
        )
    )


@dataclass(frozen=True)
class Calibration:
    """A monotonically increasing, piecewise linear map from raw scores in [0, 1] to the observed positive rate."""

    corners: tuple[tuple[float, float], ...]

    @classmethod
    def fit(cls, scored: DataFrame) -> Calibration:
        """Fit to ``raw`` and ``label``. Endpoints (0, 0) and (1, 1) are added, so empty input yields the identity."""
        endpoints = scored.sparkSession.range(2, numPartitions=1).selectExpr(
            "double(id) AS raw", "double(id) AS label"
        )
        per_score = scored.select("raw", "label").union(endpoints).groupBy("raw")
        points = materialize(
            per_score.agg(
                avg("label").alias("label"), count("*").alias("examples")
            ).coalesce(1)
        )
        model = IsotonicRegression(featuresCol="raw", weightCol="examples").fit(points)
        return cls(tuple(zip(model.boundaries.tolist(), model.predictions.tolist())))

    def __call__(self, raw: Column) -> Column:
        segments = [
            [start, end, high - low]
            for (start, low), (end, high) in pairwise(self.corners)
            if high > low
        ]

        def calibrate(score: Column) -> Column:
            def add_segment(acc: Column, segment: Column) -> Column:
                return acc + segment[2] * _clip_to_unit_interval(
                    (score - segment[0]) / (segment[1] - segment[0])
                )

            interpolated = aggregate(
                lit(segments).cast("array<array<double>>"),
                lit(self.corners[0][1]),
                add_segment,
            )
            return _clip_to_unit_interval(
                (1 - _RAW_SCORE_WEIGHT) * interpolated + _RAW_SCORE_WEIGHT * score
            )

        return let(raw, calibrate)


def _clip_to_unit_interval(value: Column) -> Column:
    return least(greatest(value, lit(0.0)), lit(1.0))
