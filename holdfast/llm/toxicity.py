"""A toxicity classifier: gradient-boosted trees over dense features, with isotonic calibration.

Training learns a lexicon from the labelled texts, fits the trees on the resulting features, and
calibrates them on a held-out fold. Training features come from out-of-fold lexicons, so they
resemble those of unseen text. Scoring requires no shuffle.
"""

import json
from collections.abc import Iterator, Sequence
from math import ceil, log
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.llm.batches import batch_by_weight, iter_utf8_bytes
from holdfast.llm.documents import unnest_rows, text_or_empty, nest_rows
from holdfast.llm.toxicity_features import (
    FEATURES,
    SEED_WORDS,
    STEM_LENGTHS,
    Lexicon,
    dense_features,
    split_words,
)
from holdfast.operators.sizing import repartition_if_small
from holdfast.operators.staging import stage
from holdfast.sources.storage import require_input
from holdfast.sources.tables import create_local_table

THRESHOLD = 0.5

_FOLDS = 5
_CALIBRATION_FOLD = 0
_BYTES_PER_BATCH = 1 << 21
_EXAMPLES_PER_TASK = 50_000

# A term's evidence is how much it raises the log-odds of toxicity, smoothed with this many
# pseudo-counts at the base rate. Terms below the minimum are excluded from the lexicon.
_PRIOR_COUNT = 2.0
_MIN_EVIDENCE = 3.0

# Weight of the uncalibrated probability in the score, which breaks ties within an isotonic step.
_TIE_BREAK = 0.001


class ToxicityModel(NamedTuple):
    """A fitted classifier. Holds only a base rate unless it was trained on both classes."""

    base_rate: float
    lexicon: Lexicon | None = None
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    max_terms: int = 20_000,
    trees: int = 20,
    depth: int = 3,
    seed_words: Sequence[str] = SEED_WORDS,
) -> ToxicityModel:
    """Train on the full text of the documents whose ``toxic`` value in ``labels`` is 0 or 1.

    At most ``max_examples`` labelled ids are sampled by hash, and the lexicon holds the top
    ``max_terms`` words and stems. Null ids and other label values are ignored. Identical texts are
    deduplicated into one example, which is toxic if any of them is labelled toxic.
    """
    examples = stage(_sample_examples(docs, labels, max_examples))
    counts = (
        examples.groupBy("label", F.col("fold") != _CALIBRATION_FOLD).count().collect()
    )
    total = sum(count for _, _, count in counts)
    base_rate = sum(label * count for label, _, count in counts) / max(total, 1)
    if sum(is_training for _, is_training, _ in counts) < 2:
        return ToxicityModel(base_rate)

    *out_of_fold_lexicons, lexicon = _learn_lexicons(
        examples, max_terms, tuple(seed_words)
    )
    features = _feature_vector(
        F.col("text"), F.col("fold"), out_of_fold_lexicons
    ).alias("features")
    dataset = stage(examples.select("key", "fold", "label", features))
    # A fixed row order makes the trees' split points deterministic.
    dataset = dataset.coalesce(ceil(total / _EXAMPLES_PER_TASK)).sortWithinPartitions(
        "key"
    )

    gbt = GBTClassifier(
        maxIter=trees, maxDepth=depth, maxBins=128, stepSize=0.2, seed=0
    )
    gbt.setMinInstancesPerNode(2).setCheckpointInterval(-1)
    gbt_model = gbt.fit(dataset.where(F.col("fold") != _CALIBRATION_FOLD))
    holdout = _with_raw_score(
        dataset.where(F.col("fold") == _CALIBRATION_FOLD), gbt_model
    )
    # Two fixed endpoints keep the calibration curve rising from 0 to 1 even with very few rows.
    endpoints = docs.sparkSession.range(0, 2, 1, 1).selectExpr("double(id)", "int(id)")
    calibration_points = holdout.select("raw", "label").union(endpoints)
    isotonic = IsotonicRegression(featuresCol="raw", predictionCol="calibrated")
    return ToxicityModel(
        base_rate, lexicon, gbt_model, isotonic.fit(calibration_points)
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the probability that a row is toxic, based only on its full text.

    Null text is scored as an empty string, and identical texts get the same score. Empty input
    returns no rows. An existing ``score`` column is overwritten.
    """
    if model.trees is None:
        return unnest_rows(
            nest_rows(docs, F.lit(float(model.base_rate)).alias("score")), "score"
        )
    features = _feature_vector(F.col("text"), F.lit(0), [model.lexicon]).alias(
        "features"
    )
    scored = _with_raw_score(
        nest_rows(repartition_if_small(docs), features), model.trees
    )
    score = (1 - _TIE_BREAK) * F.col("calibrated") + _TIE_BREAK * F.col("raw")
    return unnest_rows(
        model.calibration.transform(scored).withColumn("score", score), "score"
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the rows that score below ``threshold``, preserving all columns."""
    scored = score_toxicity(nest_rows(docs, F.col("text")), model)
    return unnest_rows(scored.where(F.col("score") < threshold))


def save_toxicity_model(spark: SparkSession, model: ToxicityModel, folder: str) -> None:
    """Save a model to a new folder so that it can be reused to score later corpora."""
    metadata = {"base_rate": model.base_rate, "lexicon": json.dumps(model.lexicon)}
    if model.trees is not None:
        model.trees.save(f"{folder}/trees")
        model.calibration.save(f"{folder}/calibration")
    df = create_local_table(spark, [metadata], "base_rate double, lexicon string")
    df.write.parquet(f"{folder}/description")


def load_toxicity_model(spark: SparkSession, folder: str) -> ToxicityModel:
    """Load a model written by ``save_toxicity_model``."""
    base_rate, lexicon_json = spark.read.parquet(
        require_input(spark, f"{folder}/description")
    ).first()
    if (lexicon := json.loads(lexicon_json)) is None:
        return ToxicityModel(base_rate)
    trees = GBTClassificationModel.load(f"{folder}/trees")
    calibration = IsotonicRegressionModel.load(f"{folder}/calibration")
    return ToxicityModel(base_rate, Lexicon(*lexicon), trees, calibration)


def _sample_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    toxic = F.col("toxic").cast("int")
    labelled = (
        labels.where(toxic.isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max(toxic).alias("label"))
    )
    matched = labelled.join(docs.select("doc_id").distinct(), "doc_id")
    sampled = matched.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples)
    texts = docs.select("doc_id", text_or_empty().alias("text")).join(
        F.broadcast(sampled), "doc_id"
    )
    distinct = texts.groupBy("text").agg(F.max("label").alias("label"))
    key = F.xxhash64("text")
    return distinct.withColumns(
        {"key": key, "fold": F.pmod(key, F.lit(_FOLDS)).cast("int")}
    )


def _learn_lexicons(
    examples: DataFrame, max_terms: int, seed_words: tuple[str, ...]
) -> list[Lexicon]:
    """Return one out-of-fold lexicon per fold, followed by a lexicon learned from all folds."""
    count_cols = [f"n_{fold}_{label}" for fold in range(_FOLDS) for label in (0, 1)]
    sums = [F.sum(name).alias(name) for name in count_cols]
    schema = ", ".join(["word string", *(f"{name} long" for name in count_cols)])
    texts = examples.select("text", (2 * F.col("fold") + F.col("label")).alias("cell"))
    words = stage(
        texts.mapInArrow(_count_document_frequencies, schema).groupBy("word").agg(*sums)
    )
    totals = words.agg(*sums).na.fill(0).first()

    def compute_evidence(folds: list[int]) -> Column:
        clean_cols, toxic_cols = (
            [f"n_{fold}_{label}" for fold in folds] for label in (0, 1)
        )
        base_odds = (sum(totals[name] for name in toxic_cols) + 1) / (
            sum(totals[name] for name in clean_cols) + 1
        )
        prior = _PRIOR_COUNT / (1 + base_odds)
        term_odds = (F.expr(" + ".join(toxic_cols)) + prior * base_odds) / (
            F.expr(" + ".join(clean_cols)) + prior
        )
        return F.log(term_odds) - log(base_odds)

    lengths = F.filter(
        F.lit(list(STEM_LENGTHS)), lambda length: length < F.length("word")
    )
    stems = words.withColumn("length", F.explode(lengths))
    stems = stems.groupBy(F.left("word", "length").alias("word")).agg(*sums)
    terms = words.selectExpr("*", "false AS is_stem").union(
        stems.selectExpr("*", "true")
    )
    fold_sets = [
        [f for f in range(_FOLDS) if f != excluded] for excluded in range(_FOLDS + 1)
    ]
    scored = terms.select(
        "word", "is_stem", F.array(*map(compute_evidence, fold_sets)).alias("evidence")
    )
    top_terms = (
        scored.where(F.array_max("evidence") >= _MIN_EVIDENCE)
        .orderBy(F.array_max("evidence").desc(), "word", "is_stem")
        .take(max_terms)
    )

    def select_terms(lexicon_idx: int, is_stem: bool) -> dict[str, float]:
        rows = (row for row in top_terms if row.is_stem == is_stem)
        return {
            r.word: r.evidence[lexicon_idx]
            for r in rows
            if r.evidence[lexicon_idx] >= _MIN_EVIDENCE
        }

    return [
        Lexicon(seed_words, select_terms(idx, False), select_terms(idx, True))
        for idx in range(len(fold_sets))
    ]


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count the texts that contain each word, by fold and label."""
    num_groups = 2 * _FOLDS
    names = ["word", *(f"n_{group // 2}_{group % 2}" for group in range(num_groups))]
    rows = (
        row
        for batch in batches
        for row in zip(iter_utf8_bytes(batch["text"]), batch["cell"].to_pylist())
    )
    for row_batch in batch_by_weight(rows, lambda row: len(row[0]), _BYTES_PER_BATCH):
        texts, group_indices = zip(*row_batch)
        words = split_words(texts)
        encoded = pc.dictionary_encode(words.plain)
        word_indices = encoded.indices.to_numpy().astype(np.int64)[words.spelling_no]
        word_text_pairs, _ = np.unique(
            word_indices * len(texts) + words.text_no, return_counts=True
        )
        word_indices, text_indices = np.divmod(word_text_pairs, len(texts))
        bins = word_indices * num_groups + np.array(group_indices)[text_indices]
        counts = np.bincount(
            bins, minlength=len(encoded.dictionary) * num_groups
        ).reshape(-1, num_groups)
        batch = pa.record_batch(
            [encoded.dictionary.cast(pa.string()), *counts.T], names
        )
        yield batch.filter(pc.not_equal(batch["word"], ""))


def _feature_vector(
    text: Column, lexicon_idx: Column, lexicons: Sequence[Lexicon]
) -> Column:
    @F.arrow_udf("array<double>")
    def extract_features(texts: pa.Array, lexicon_indices: pa.Array) -> pa.Array:
        features = np.zeros((len(texts), len(FEATURES)))
        for idx, lexicon in enumerate(lexicons):
            row_indices = np.flatnonzero(lexicon_indices.to_numpy() == idx)
            indexed_texts = zip(
                row_indices, iter_utf8_bytes(texts[row_idx] for row_idx in row_indices)
            )
            for batch in batch_by_weight(
                indexed_texts, lambda row: len(row[1]), _BYTES_PER_BATCH
            ):
                batch_indices, batch_texts = zip(*batch)
                features[list(batch_indices)] = dense_features(batch_texts, lexicon)
        offsets = np.arange(len(texts) + 1, dtype=np.int32) * len(FEATURES)
        return pa.ListArray.from_arrays(offsets, features.ravel())

    return array_to_vector(extract_features(text, lexicon_idx))


def _with_raw_score(df: DataFrame, trees: GBTClassificationModel) -> DataFrame:
    return trees.transform(df).withColumn("raw", vector_to_array("probability")[1])
