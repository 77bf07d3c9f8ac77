"""Compression-based quality classifier: good text compresses better with a dictionary trained on good text."""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode_outer,
    lit,
    octet_length,
    regexp_extract_all,
    sort_array,
    struct,
    tanh,
    when,
    xxhash64,
)

from streetgauge.llm.columns import text_or_empty
from streetgauge.llm.learning import Calibration, sample_examples
from streetgauge.llm.udfs import text_udf
from streetgauge.plans.sizes import repartition_if_small
from streetgauge.plans.staging import materialize

# Compress in chunks. Otherwise a long text would mostly back-reference its own content instead of the dictionary.
CHUNK_LENGTH = 1024
# Short texts give noisy estimates, so the gain is smoothed with a prior worth this many bytes of average text.
PRIOR_BYTES = 64

_COMPRESSION_LEVEL = 3


@dataclass(frozen=True)
class QualityModel:
    good_dictionary: bytes
    bad_dictionary: bytes
    typical_gain: float
    calibration: Calibration

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label: str = "quality",
        *,
        max_examples: int = 20_000,
        max_chunks: int = 4096,
        dictionary_bytes: int = 16_384,
    ) -> QualityModel:
        """Fit the model on at most ``max_examples`` of the documents in ``labels``, where 1 is good and 0 is bad.

        Half of the examples are split into chunks, and at most ``max_chunks`` per class are used to train that class's
        Zstandard dictionary in the calling process. The other half is held out to calibrate the score.
        See ``sample_examples`` for which rows are excluded. With no examples, all texts score 0.5.
        """
        examples = sample_examples(docs, labels, label, max_examples, folds=2)
        good_dictionary, bad_dictionary = (
            _train_dictionary(
                examples.filter(f"fold = 1 AND label = {value}"),
                max_chunks,
                dictionary_bytes,
            )
            for value in (1, 0)
        )
        bytes_saved = _bytes_saved(good_dictionary, bad_dictionary, col("text"))
        size = octet_length("text")
        holdout = materialize(
            examples.filter("fold = 0").select(
                "label", bytes_saved.alias("saved"), size.alias("size")
            )
        )
        typical_gain = holdout.agg(F.sum("saved") / F.sum("size")).first()[0] or 0.0
        raw_score = _gain_to_score(
            _smoothed_gain(col("saved"), col("size"), typical_gain)
        )
        return cls(
            good_dictionary,
            bad_dictionary,
            typical_gain,
            Calibration.fit(holdout.withColumn("raw", raw_score)),
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``gain`` and ``score`` columns, replacing any existing columns with those names.

        ``gain`` is the bytes saved per input byte by compressing with the good dictionary instead of the bad one.
        ``score`` is the probability that a text with this gain is good. Null or empty text scores 0. Rows are scored
        independently, so ids and duplicates have no effect and identical texts get the same score. Empty input returns
        an empty DataFrame.
        """
        bytes_saved = _bytes_saved(
            self.good_dictionary, self.bad_dictionary, text_or_empty()
        )
        with_gain = repartition_if_small(docs).withColumn(
            "gain",
            _smoothed_gain(
                bytes_saved, octet_length(text_or_empty()), self.typical_gain
            ),
        )
        score = self.calibration(_gain_to_score(col("gain")))
        return with_gain.withColumn(
            "score", when(text_or_empty() == "", 0.0).otherwise(score)
        )


def _train_dictionary(
    examples: DataFrame, max_chunks: int, dictionary_bytes: int
) -> bytes:
    chunk_array = regexp_extract_all("text", lit(f"(?s).{{1,{CHUNK_LENGTH}}}"), 0)
    chunks = examples.select(explode_outer(chunk_array).alias("piece")).withColumn(
        "draw", xxhash64("piece")
    )
    sample_df = (
        chunks.orderBy("draw")
        .limit(max_chunks)
        .agg(sort_array(collect_list(struct("draw", "piece"))))
    )
    samples = [row.piece.encode() for row in sample_df.first()[0]]
    try:
        return zstandard.train_dictionary(
            dictionary_bytes, samples, k=200, d=6, level=_COMPRESSION_LEVEL
        ).as_bytes()
    except zstandard.ZstdError:
        # Not enough data to train on, so fall back to the raw samples as the dictionary.
        return b"".join(samples)[:dictionary_bytes]


def _bytes_saved(good_dictionary: bytes, bad_dictionary: bytes, text: Column) -> Column:
    @text_udf("bigint")
    def bytes_saved_udf(texts: pa.Array) -> pa.Array:
        compress_good, compress_bad = (
            zstandard.ZstdCompressor(
                _COMPRESSION_LEVEL,
                zstandard.ZstdCompressionDict(dictionary),
                write_dict_id=False,
            ).compress
            for dictionary in (good_dictionary, bad_dictionary)
        )

        def count_bytes_saved(data: memoryview) -> int:
            chunks = (
                data[start : start + CHUNK_LENGTH]
                for start in range(0, len(data), CHUNK_LENGTH)
            )
            return sum(
                len(compress_bad(chunk)) - len(compress_good(chunk)) for chunk in chunks
            )

        return pa.array(
            [count_bytes_saved(memoryview(value.as_buffer())) for value in texts],
            pa.int64(),
        )

    return bytes_saved_udf(text)


def _smoothed_gain(bytes_saved: Column, size: Column, typical_gain: float) -> Column:
    return (bytes_saved + typical_gain * PRIOR_BYTES) / (
        size.cast("bigint") + PRIOR_BYTES
    )


def _gain_to_score(gain: Column) -> Column:
    return (1 + tanh(10 * gain)) / 2
