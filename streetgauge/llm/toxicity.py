"""A toxicity classifier: gradient-boosted trees over dense features, with isotonic calibration."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    count_if,
    desc,
    explode_outer,
    get,
    greatest,
    lit,
    log,
    make_valid_utf8,
    pmod,
    posexplode,
    row_number,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from streetgauge.llm.columns import let, unique_column_name, text_or_empty
from streetgauge.llm.learning import Calibration, sample_examples
from streetgauge.llm.toxicity_features import INSULTS, extract_features, normalize_text
from streetgauge.plans.sizes import broadcast_if_small, repartition_if_small
from streetgauge.plans.staging import materialize

FOLDS = 5
# Learned terms are word prefixes of these lengths. Short prefixes generalize to word forms not seen in training.
TERM_LENGTHS = (4, 5, 6, 7, 32)
# A term must be this many times as common in toxic examples as in clean ones.
MIN_LIFT = 4
# Each example votes for terms from at most this many words. Terms after the top one must meet an absolute evidence
# threshold, to rule out chance, and one relative to the top term, to exclude benign words in toxic near-duplicates.
MAX_TERM_VOTES = 3
STRONG_EVIDENCE_THRESHOLD = 30
MIN_RELATIVE_EVIDENCE = 0.25

_EXAMPLES_PER_TASK = 10_000


@dataclass(frozen=True)
class ToxicityModel:
    given_lexicon: tuple[str, ...]
    learned_lexicon: tuple[str, ...]
    trees: GBTClassificationModel | None
    calibration: Calibration

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label: str = "toxic",
        *,
        lexicon: Sequence[str] = INSULTS,
        max_examples: int = 20_000,
        tree_count: int = 20,
        tree_depth: int = 3,
    ) -> ToxicityModel:
        """Train on at most ``max_examples`` of the documents in ``labels``, where 1 is toxic and 0 is clean.

        ``lexicon``, a list of lowercase words, is first extended with terms learned from the examples. Features use
        out-of-fold lexicons, so match rates in training reflect those on unseen text. One fold is held out from the
        trees for calibration. See ``sample_examples`` for which rows are excluded. If the training data lacks either
        class, the model scores every text 0.
        """
        examples = sample_examples(docs, labels, label, max_examples, FOLDS)
        *fold_lexicons, learned_lexicon = _learn_lexicons(examples)
        features = extract_features(
            col("text"), lexicon, fold_lexicons, col("fold")
        ).alias("features")
        features_df = materialize(
            repartition_if_small(examples).select(
                xxhash64("text").alias("example"), "label", "fold", features
            )
        )

        train_df = features_df.filter("fold != 0")
        row_count, class_count = train_df.agg(
            count("*"), count_distinct("label")
        ).first()
        if class_count < 2:
            return cls(
                tuple(lexicon),
                learned_lexicon,
                None,
                Calibration(((0.0, 0.0), (1.0, 1.0))),
            )
        # Boosting runs a job per tree level, so use few partitions. Sort the rows to make splits deterministic.
        partition_count = 1 + row_count // _EXAMPLES_PER_TASK
        partitioned_df = train_df.repartitionById(
            partition_count, pmod("example", lit(partition_count)).cast("int")
        )
        train_df = partitioned_df.sortWithinPartitions("example", "label")
        classifier = GBTClassifier(
            maxIter=tree_count,
            maxDepth=tree_depth,
            stepSize=0.2,
            minInstancesPerNode=3,
            seed=0,
        )
        trees = classifier.fit(
            train_df.withColumn("features", array_to_vector("features"))
        )
        calibration = Calibration.fit(
            _with_raw_score(
                features_df.filter("fold = 0"), trees, col("features"), "raw"
            )
        )
        return cls(tuple(lexicon), learned_lexicon, trees, calibration)

    def score(self, docs: DataFrame, output_col: str = "score") -> DataFrame:
        """Add each document's toxicity probability as ``output_col``, replacing any existing column of that name.

        Null or empty text scores 0. Rows are scored independently, so ids and duplicates have no effect and identical
        texts get the same score. Long texts are not truncated. Empty input returns an empty DataFrame.
        """
        if self.trees is None:
            return docs.withColumn(output_col, lit(0.0))
        features = extract_features(
            make_valid_utf8(text_or_empty()),
            self.given_lexicon,
            [self.learned_lexicon],
            lit(0),
        )
        scored_df = _with_raw_score(
            repartition_if_small(docs), self.trees, features, output_col
        )
        return scored_df.withColumn(
            output_col,
            when(text_or_empty() == "", 0.0).otherwise(
                self.calibration(col(output_col))
            ),
        )

    def drop_toxic(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return the rows that score below ``threshold``, preserving the input schema."""
        score_col = unique_column_name(docs, "score")
        return (
            self.score(docs, score_col)
            .filter(col(score_col) < threshold)
            .drop(score_col)
        )


def _with_raw_score(
    df: DataFrame, trees: GBTClassificationModel, features: Column, output_col: str
) -> DataFrame:
    vector_col = unique_column_name(df, f"{output_col}_vector")
    prob_col = unique_column_name(df, f"{output_col}_chances")
    model = (
        trees.copy()
        .setFeaturesCol(vector_col)
        .setProbabilityCol(prob_col)
        .setPredictionCol("")
        .setRawPredictionCol("")
    )
    scored_df = model.transform(df.withColumn(vector_col, array_to_vector(features)))
    return scored_df.withColumn(output_col, vector_to_array(col(prob_col))[1]).drop(
        vector_col, prob_col
    )


def _learn_lexicons(examples: DataFrame) -> list[tuple[str, ...]]:
    """Return one out-of-fold lexicon per fold, followed by the lexicon learned from all examples.

    A term's evidence is the number of toxic examples containing it, times its log lift. Each toxic example votes for
    its top-ranked terms, and terms with at least two votes are kept. A benign word that appears in a few toxic texts is
    therefore outranked by the abusive terms in them, and lexicon size is bounded by the number of examples.
    """
    example_terms = repartition_if_small(examples).select(
        xxhash64("text").alias("example"),
        "label",
        "fold",
        explode_outer(_extract_terms(col("text"))).alias("term"),
    )

    def count_out_of_fold(label: int, fold: int) -> Column:
        return count_if((col("label") == label) & (col("fold") != fold))

    count_exprs = [
        struct(
            count_out_of_fold(1, fold).alias("toxic"),
            count_out_of_fold(0, fold).alias("clean"),
        )
        for fold in range(FOLDS + 1)
    ]
    class_totals = examples.agg(array(*count_exprs)).first()[0]
    clean_per_toxic = get(
        lit([(row.clean + 1) / (row.toxic + 1) for row in class_totals]),
        col("left_out"),
    )
    toxic_count = col("seen.toxic")
    lift = toxic_count / (col("seen.clean") + 1) * clean_per_toxic
    candidate_terms = materialize(
        example_terms.groupBy("term")
        .agg(array(*count_exprs).alias("counts"))
        .filter(f"counts[{FOLDS}].toxic > 1")
        .select("term", posexplode("counts").alias("left_out", "seen"))
        .filter((toxic_count > 1) & (lift >= MIN_LIFT))
        .select("term", "left_out", (toxic_count * log(lift)).alias("evidence"))
    )
    rank_window = Window.partitionBy("left_out", "example").orderBy(desc("best"))
    min_evidence = greatest(
        MIN_RELATIVE_EVIDENCE * F.max("best.evidence").over(rank_window),
        lit(STRONG_EVIDENCE_THRESHOLD),
    )
    selected_terms = (
        example_terms.filter("label = 1")
        .join(broadcast_if_small(candidate_terms, row_bytes=128), "term")
        .filter("fold != left_out")
        .groupBy("left_out", "example", substring("term", 1, min(TERM_LENGTHS)))
        .agg(F.max(struct("evidence", F.length("term"), "term")).alias("best"))
        .withColumns({"choice": row_number().over(rank_window), "enough": min_evidence})
        .filter(
            f"choice = 1 OR (choice <= {MAX_TERM_VOTES} AND best.evidence >= enough)"
        )
        .groupBy("left_out", "best.term")
        .count()
        .filter("count > 1")
        .groupBy("left_out")
        .agg(sort_array(collect_list("term")))
    )
    lexicons = dict(selected_terms.collect())
    return [tuple(lexicons.get(fold, ())) for fold in range(FOLDS + 1)]


def _extract_terms(text: Column) -> Column:
    def extract_prefixes(words: Column, length: int) -> Column:
        return transform(
            words, lambda word: substring(concat(word, lit(" ")), 1, length)
        )

    words = array_remove(array_distinct(split(normalize_text(text), " ")), "")
    return let(
        words,
        lambda tokens: array_distinct(
            concat(*[extract_prefixes(tokens, length) for length in TERM_LENGTHS])
        ),
    )
