"""Tests for the toxicity classifier. The insults are synthetic test data."""

import zlib
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from holdfast.llm import jobs
from holdfast.llm.toxicity import (
    ToxicityModel,
    drop_toxic,
    load_toxicity_model,
    save_toxicity_model,
    score_toxicity,
    train_toxicity,
)
from holdfast.llm.toxicity_features import FEATURES, Lexicon, dense_features
from tests.llm.support import (
    LABELS_SCHEMA,
    edge_case_documents,
    write_test_table,
    read_fixture_rows,
    make_df,
)
from tests.support import collect_sorted_rows

SYLLABLES = "ka lo mi nu pe ra si to".split()


def generate_synthetic_text(rng: Random, toxic: bool) -> str:
    """Generate text in a synthetic language where every toxic word starts with "grok"."""
    words = ["".join(rng.choices(SYLLABLES, k=2)) for _ in range(rng.randint(20, 80))]
    words += ["grok" + "".join(rng.choices(SYLLABLES, k=4)) for _ in range(2 * toxic)]
    rng.shuffle(words)
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(0)
    docs = make_df(
        spark, [(n, generate_synthetic_text(rng, n % 5 == 0)) for n in range(400)]
    )
    labels = [(n, int(n % 5 == 0)) for n in range(400)] + [
        (None, 1),
        (1, None),
        (2, 7),
        (5, 0),
    ]
    return train_toxicity(docs, make_df(spark, labels, LABELS_SCHEMA), trees=10)


def test_holdout_f1_meets_threshold_without_label_leakage(spark, small, tmp_path):
    rows = {row.doc_id: row for row in jobs.toxicity_scores(spark, small).collect()}
    documents = read_fixture_rows(small, "documents")
    labels = read_fixture_rows(small, "labels")
    assert rows.keys() == {row["doc_id"] for row in documents}
    for doc_id, row in rows.items():
        assert row.held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
    labelled = [(rows[label["doc_id"]], label["toxic"]) for label in labels]
    holdout = [(row.predicted, toxic) for row, toxic in labelled if row.held_out]
    true_positives = holdout.count((1, 1))
    misclassified = holdout.count((1, 0)) + holdout.count((0, 1))
    assert 2 * true_positives / (2 * true_positives + misclassified) >= 0.8

    write_test_table(
        tmp_path, "documents", [(r["doc_id"], r["text"]) for r in reversed(documents)]
    )
    flipped_labels = [
        (r["doc_id"], r["toxic"] ^ rows[r["doc_id"]].held_out) for r in labels
    ]
    rerun_df = jobs.toxicity_scores(
        spark, write_test_table(tmp_path, "labels", flipped_labels, LABELS_SCHEMA)
    )
    assert {row.doc_id: row for row in rerun_df.collect()} == rows


def test_drops_texts_with_unseen_variants_of_learned_stem_and_keeps_clean_texts(
    spark, model
):
    rng = Random(1)
    docs = make_df(
        spark, [(n, generate_synthetic_text(rng, n % 2 == 1)) for n in range(100)]
    )
    assert "grok" in model.lexicon.stems
    assert collect_sorted_rows(drop_toxic(docs, model).select("doc_id")) == [
        (n,) for n in range(0, 100, 2)
    ]


def test_model_save_and_load_preserves_scores(spark, model, tmp_path):
    docs = make_df(
        spark, [(n, generate_synthetic_text(Random(n), n % 2 == 1)) for n in range(10)]
    )
    for name, original in (("fitted", model), ("constant", ToxicityModel(0.25))):
        save_toxicity_model(spark, original, f"{tmp_path}/{name}")
        loaded = load_toxicity_model(spark, f"{tmp_path}/{name}")
        assert collect_sorted_rows(score_toxicity(docs, loaded)) == collect_sorted_rows(
            score_toxicity(docs, original)
        )


def test_calibration_is_monotonic_from_zero_to_one(model):
    probabilities = model.calibration.predictions.toArray()
    assert (probabilities[0], probabilities[-1]) == (0, 1) and (
        np.diff(probabilities) >= 0
    ).all()


def test_dense_features_match_hand_computed_values():
    lexicon = Lexicon(("idiot",), {"dolt": 4.0}, {"grok": 5.0})
    text = b"YOU 1d10t!! a b c d dolt,grok Grokka i.d.i.o.t"
    _, features, blank_features = dense_features([b"you", text, b" "], lexicon)
    assert dict(zip(FEATURES, features)) == pytest.approx(
        {
            "lexicon_density": 0.4,
            "lexicon_hits": 4,
            "seed_density": 0.2,
            "learned_word_density": 0.1,
            "learned_stem_density": 0.1,
            "evidence_density": 0.9,
            "strongest_evidence": 5,
            "second_person_rate": 0.1,
            "addressed_density": 0.1,
            "capitals_rate": 0.1,
            "exclamation_rate": 0.1,
            "punctuation_rate": 0.2,
            "obfuscation_rate": 0.2,
            "obfuscated_hits": 2,
            "words": 10,
        }
    )
    assert not blank_features.any()


def test_dense_features_are_independent_of_batching():
    texts = [b"you", b"idiot", b"", b"you idiot", b"?"]
    lexicon = Lexicon(("idiot",), {}, {})
    unbatched_features = np.vstack([dense_features([text], lexicon) for text in texts])
    assert (dense_features(texts, lexicon) == unbatched_features).all()


def test_edge_case_rows_are_scored_and_retained(odd, model):
    scores = dict(
        collect_sorted_rows(score_toxicity(odd, model).select("doc_id", "score"))
    )
    assert scores[2] == scores[3] == scores[4] < 0.5
    filtered_df = drop_toxic(odd, model)
    assert filtered_df.dtypes == odd.dtypes and filtered_df.count() == len(
        edge_case_documents()
    )


def test_detects_toxicity_at_end_of_long_text(spark, model):
    text = F.concat(
        F.repeat(F.lit("kalo "), 300_000), F.repeat(F.lit("grokmi "), 12_000)
    )
    assert drop_toxic(spark.range(1).select(text.alias("text")), model).count() == 0


def test_falls_back_to_base_rate_when_a_class_is_missing(spark, odd, nothing, model):
    for labels, base_rate in (([], 0.0), ([(1, 1), (7, 1)], 1.0)):
        constant_model = train_toxicity(odd, make_df(spark, labels, LABELS_SCHEMA))
        assert collect_sorted_rows(
            score_toxicity(odd, constant_model).select("score").distinct()
        ) == [(base_rate,)]
    assert (
        train_toxicity(nothing, make_df(spark, [(1, 1)], LABELS_SCHEMA)).trees is None
    )
    assert score_toxicity(nothing, model).collect() == []
