"""The quality classifier generalizes to held-out documents and trains without data leakage."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from tests.builders import create_df
from tests.comparison import assert_same_rows, collect_rows
from tests.llm.builders import (
    LABELS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    junk,
    prose,
    add_placeholder_columns,
)
from tillworks.llm.network import fit_temperature, train
from tillworks.llm.quality_classifier import (
    fit_quality_model,
    filter_by_quality,
    score_quality,
)
from tillworks.llm.random_indexing import SLOTS, compute_context_vectors
from tillworks.llm.words import hash_words

QUALITY_LABELS = [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(240)]
TEXTS = [prose(doc_id) if label else junk(doc_id) for doc_id, label in QUALITY_LABELS]


@pytest.fixture(scope="module")
def model(spark):
    return fit_quality_model(
        documents(spark, TEXTS), create_df(spark, QUALITY_LABELS, LABELS_SCHEMA)
    )


def test_context_vectors_depend_only_on_neighbors_in_same_document(spark):
    contexts = compute_context_vectors(
        documents(spark, ["red cat sat", "red dog sat", "alone", "a bird"])
    )
    cat, dog, alone, bird = contexts[
        hash_words(pa.array(["cat dog alone bird"]), SLOTS)[0]
    ]
    assert cat.any() and (cat == dog).all() and (cat != bird).any()
    assert not alone.any()


def test_network_learns_nonlinear_decision_boundary():
    points = np.random.default_rng(0).normal(size=(1000, 2))
    labels = (points.prod(axis=1) > 0).astype(int)
    predicted = train(points[:700], labels[:700]).probabilities(points[700:]) > 0.5
    assert (predicted == labels[700:]).mean() > 0.95


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(scale=2, size=5000)
    labels = rng.random(5000) < 1 / (1 + np.exp(-logits))
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.1)


def test_filter_drops_unseen_junk_and_keeps_unseen_prose(spark, model):
    good_texts = [*map(prose, range(1000, 1040)), prose(7, 50_000)]
    docs = add_placeholder_columns(
        documents(spark, [*good_texts, *map(junk, range(2000, 2040))]), "score"
    )
    assert_same_rows(
        filter_by_quality(docs, model), docs.filter(f"doc_id < {len(good_texts)}")
    )


def test_held_out_labels_and_partitioning_do_not_affect_scores(spark, model):
    flipped_labels = [
        (i, label ^ (zlib.crc32(str(i).encode()) % 5 == 0))
        for i, label in QUALITY_LABELS
    ]
    ignored_labels = [(None, 1), (1, None), (2, 7), (10_000, 0), QUALITY_LABELS[1]]
    docs = documents(spark, TEXTS).repartition(3)
    refit_model = fit_quality_model(
        docs, create_df(spark, flipped_labels + ignored_labels, LABELS_SCHEMA)
    )
    assert refit_model.scores(pa.array(TEXTS)) == model.scores(pa.array(TEXTS))


def test_score_depends_only_on_text(spark, model):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, TEXTS[0]),
        (None, TEXTS[0]),
        (99, TEXTS[0]),
    ]
    docs = add_placeholder_columns(documents(spark, rows), "score", "label")
    scored = collect_rows(score_quality(docs, model).select("text", "score"))
    assert len(scored) == len(rows)
    for text, score in scored:
        assert 0 <= score <= 1
        assert score == model.scores(pa.array([text or ""]))[0].as_py()


@pytest.mark.parametrize("labelled, score", [(0, 1 / 2), (240, 9 / 10)])
def test_score_is_constant_when_capped_sample_lacks_a_class(spark, labelled, score):
    labels = create_df(
        spark, [(doc_id, 1) for doc_id in range(labelled)], LABELS_SCHEMA
    )
    model = fit_quality_model(documents(spark, TEXTS), labels, max_examples=8)
    assert model.scores(pa.array(TEXTS[:2])).to_pylist() == pytest.approx([score] * 2)
