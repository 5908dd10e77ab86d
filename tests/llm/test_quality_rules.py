"""Metrics match reference counts, and the likelihood ratio separates junk from trusted prose."""

import math
import random
import re
from collections import Counter

import pytest

from tests.builders import create_df
from tests.comparison import assert_same_rows, collect_rows
from tests.llm.builders import (
    EDGE_CASE_TEXTS,
    documents,
    junk,
    prose,
    add_placeholder_columns,
)
from tillworks.llm import corpus
from tillworks.llm.quality_rules import BUCKETS, apply_quality_rules, fit_log_ratios

METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
NEUTRAL_LOG_RATIOS = [0] * BUCKETS
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def reference_metrics(text: str) -> tuple[int, ...]:
    words = re.findall(WORD_PATTERN, text)
    lines = [line for line in text.split("\n") if re.search(WORD_PATTERN, line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        i + j
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for j in range(3)
    }
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def make_numeric_text(start: int, count: int) -> str:
    return " ".join(map(str, range(start, start + count))) + " "


def test_metrics_match_reference(spark):
    rng = random.Random(0)
    random_texts = ["".join(rng.choices("aab#|  \n\r", k=size)) for size in range(150)]
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, *random_texts, prose(0, 200_000)]),
        *[(None, junk(2))] * 2,
    ]
    docs = add_placeholder_columns(
        documents(spark, rows), "n_words", "kept", "words", "_fields"
    )
    assert_same_rows(
        apply_quality_rules(docs, NEUTRAL_LOG_RATIOS).select(
            "doc_id", "_fields", *METRIC_COLUMNS
        ),
        [(doc_id, "_fields", *reference_metrics(text or "")) for doc_id, text in rows],
    )


def test_thresholds_are_inclusive(spark):
    repeated = make_numeric_text(0, 15) * 2
    texts = [
        make_numeric_text(0, 49),
        make_numeric_text(0, 50),
        repeated + make_numeric_text(50, 29),
        repeated + make_numeric_text(50, 30),
    ]
    for ratio, passes in ((-60, True), (-61, False)):
        result = apply_quality_rules(documents(spark, texts), [ratio] * BUCKETS)
        assert (
            collect_rows(result.select("base_failed", "kept"))
            == [(True, False), (False, passes)] * 2
        )


def test_log_ratio_adjusts_counts_for_sampling_noise(spark):
    docs = documents(spark, [*["a"] * 99, *["b c"] * 99, "rare", None])
    trusted_ids = create_df(spark, zip([*range(99), 0, None]), "doc_id long")
    result = apply_quality_rules(docs, fit_log_ratios(docs, trusted_ids))
    # Trusted text has 99 of the 397 unigrams and bigrams. The sampling noise adjustment
    # lowers a count of 99 by 20 and raises a count of 0 by 2.
    expected_count = 99 * 99 / 397
    assert dict(collect_rows(result.select("text", "log_ratio"))) == pytest.approx(
        {
            "a": math.log(79 / expected_count),
            "b c": math.log(2 / expected_count),
            "rare": 0,
            None: 0,
        },
        abs=1e-3,
    )


def test_log_ratio_rejects_junk_missed_by_base_rules_and_keeps_prose(spark):
    texts = [*map(prose, range(200)), *map(junk, range(200, 260))]
    docs = add_placeholder_columns(documents(spark, texts), "trusted", "word", "bucket")
    ratios = fit_log_ratios(docs, spark.range(80).toDF("doc_id"))
    result = apply_quality_rules(docs, ratios).collect()
    assert [row.doc_id for row in result if row.kept] == list(range(200))
    assert sum(row.base_failed for row in result) == 20


def test_log_ratios_are_neutral_without_trusted_documents(spark):
    assert (
        fit_log_ratios(documents(spark, [junk(0)]), spark.range(0).toDF("doc_id"))
        == NEUTRAL_LOG_RATIOS
    )


def test_keeps_good_documents_outside_small_trusted_set(spark, shop):
    docs = corpus.documents(spark, shop)
    labels = corpus.labels(spark, shop)
    ratios = fit_log_ratios(docs, labels.filter("quality = 1 AND doc_id % 4 > 0"))
    held_out_docs = docs.join(labels.filter("doc_id % 4 = 0"), "doc_id")
    evaluated = [
        row
        for row in apply_quality_rules(held_out_docs, ratios).collect()
        if not row.base_failed
    ]
    assert {(row.quality, row.kept) for row in evaluated} == {(0, False), (1, True)}
