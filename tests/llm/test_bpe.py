"""Tests that byte-pair encoding and decoding exactly match the `tokenizers` library."""

import json
import random
import sys

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.builders import create_df
from tests.comparison import assert_same_rows, collect_rows
from tests.llm.builders import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    add_placeholder_columns,
)
from tillworks.llm import bpe
from tillworks.llm.bpe import BytePairCodec
from tillworks.llm.merges import MergeTable
from tillworks.llm.queries import VOCABULARY

TRICKY_PIECES = [
    *"'' \n\tstlremvdSA1é!.",
    "'ll",
    "'re",
    "\N{NO-BREAK SPACE}",
    "<|endoftext|>",
]


@pytest.fixture(scope="module", params=[VOCABULARY, "byte_bpe_50k.json"])
def assert_agrees(request, vocabularies):
    codec = BytePairCodec.load(request.param, str(vocabularies))
    reference = Tokenizer.from_file(str(vocabularies / request.param))

    def assert_matches_reference(texts: list[str | None]) -> None:
        expected = [
            reference.encode(text or "", add_special_tokens=False).ids for text in texts
        ]
        ids = codec.encode(pa.array(texts, pa.string()))
        assert ids.to_pylist() == expected
        assert codec.decode(ids).to_pylist() == [
            reference.decode(seq, False) for seq in expected
        ]

    return assert_matches_reference


def test_matches_reference_on_typical_and_edge_case_texts(assert_agrees):
    assert_agrees(
        [*EDGE_CASE_TEXTS, prose(0), "<|startoftext|><|endoftext|>", "<|ENDOFTEXT|>"]
    )


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from(TRICKY_PIECES)).map("".join) | st.text(), max_size=4
    )
)
def test_matches_reference_on_contractions_whitespace_and_added_tokens(
    assert_agrees, texts
):
    assert_agrees(texts)


def test_matches_reference_across_unicode_range(assert_agrees):
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x20000),
        *range(0x20000, sys.maxunicode, 97),
    ]
    assert_agrees(
        [
            "a".join(map(chr, code_points[i : i + 500]))
            for i in range(0, len(code_points), 500)
        ]
    )


def test_matches_reference_on_very_long_words(assert_agrees):
    letters = "".join(random.Random(0).choices("aaeehilnst", k=30_000))
    assert_agrees(
        [letters, "a" * 1001, "t" + "e" * 700 + "r", "!" * 777 + "?" * 50, "ha" * 300]
    )


def test_word_cache_eviction_does_not_change_token_ids(assert_agrees, monkeypatch):
    monkeypatch.setattr(bpe, "_REMEMBERED_WORDS", 50)
    for seed in range(4):
        assert_agrees([prose(seed)])


def test_overlapping_pairs_merge_left_to_right_within_word_boundaries():
    table = MergeTable([(0, 0, 2), (2, 1, 3)], longest_token=3)
    ids, lengths = table.apply(np.array([0, 0, 0, 1, 0, 0, 0, 1]), np.array([4, 1, 3]))
    assert (ids.tolist(), lengths.tolist()) == ([2, 0, 1, 0, 3], [3, 1, 1])


@pytest.mark.parametrize(
    "change",
    [
        {"normalizer": {"type": "NFKC"}},
        {"pre_tokenizer": {"type": "Whitespace"}},
        {"decoder": {"type": "BPEDecoder"}},
    ],
)
def test_rejects_unsupported_tokenizer_config(vocabularies, change):
    with pytest.raises(ValueError, match="unsupported"):
        BytePairCodec(json.loads((vocabularies / VOCABULARY).read_bytes()) | change)


def test_documents_are_encoded_and_decoded_row_by_row(spark, codec, tokenizer):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "twice"),
        (None, "twice"),
        (50, prose(1, 500_000)),
    ]
    docs_df = add_placeholder_columns(
        documents(spark, rows), "ids", "decoded", "_fields"
    )
    ids = [
        tokenizer.encode(text or "", add_special_tokens=False).ids for _, text in rows
    ]
    expected = [
        (row[0], seq, tokenizer.decode(seq, False), "_fields")
        for row, seq in zip(rows, ids)
    ]
    decoded_df = bpe.decode_documents(bpe.encode_documents(docs_df, codec), codec)
    for result in (decoded_df, bpe.round_trip(docs_df, codec)):
        assert_same_rows(result.select("doc_id", "ids", "decoded", "_fields"), expected)


def test_byte_level_vocabulary_round_trip_is_lossless(spark, vocabularies):
    codec = BytePairCodec.load("byte_bpe_50k.json", str(vocabularies))
    result = bpe.round_trip(documents(spark, EDGE_CASE_TEXTS), codec)
    assert_same_rows(
        result.select("decoded"), [(text or "",) for text in EDGE_CASE_TEXTS]
    )


def test_null_and_unknown_ids_are_skipped(spark, codec):
    df = create_df(
        spark, [(None,), ([],), ([0, None, -1, 10**6, 1],)], "ids array<int>"
    )
    assert collect_rows(bpe.decode_documents(df, codec).select("decoded")) == [
        ("",),
        ("",),
        ('! "',),
    ]
