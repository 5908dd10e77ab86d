"""Sequence packing preserves every token and uses best-fit decreasing to limit padding."""

import json
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.comparison import assert_same_rows
from tests.llm.builders import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    add_placeholder_columns,
)
from tillworks.llm.batches import SLICE_SIZE
from tillworks.llm.bpe import BytePairCodec
from tillworks.llm.packing import (
    OpenSequences,
    assemble_sequences,
    chunk_documents,
    has_hot_id,
    pack_documents,
    place_pieces,
)
from tillworks.llm.queries import VOCABULARY

END = 1


def unpack_token_ids(tokens: bytes) -> list[int]:
    return np.frombuffer(tokens, "<u4").tolist()


@pytest.mark.parametrize("window", [1, 7, 64, 100])
def test_tree_search_matches_brute_force_best_fit(window):
    sequences, free_space = OpenSequences(window), {}
    for length in random.Random(window).choices(range(1, window + 1), k=500):
        best_fit = min(
            (space for space in free_space.values() if space >= length), default=window
        )
        sequence_id, offset = sequences.place(length)
        assert free_space.get(sequence_id, window) == best_fit == window - offset
        free_space[sequence_id] = best_fit - length


def test_rejects_piece_longer_than_window():
    with pytest.raises(ValueError, match="does not fit"):
        OpenSequences(8).place(9)


def test_packs_by_descending_length_then_doc_id(spark, codec):
    docs = documents(
        spark, ["a " * (n_tokens - 1) for n_tokens in (3, 6, 23, 7, 4, 10)]
    )
    pieces = pack_documents(docs, codec, END, window=10)
    assert_same_rows(
        pieces.select("sequence_id", "offset", "doc_id", "start", "length"),
        [
            (0, 0, 2, 0, 10),
            (1, 0, 2, 10, 10),
            (2, 0, 5, 0, 10),
            (3, 0, 3, 0, 7),
            (3, 7, 0, 0, 3),
            (4, 0, 1, 0, 6),
            (4, 6, 4, 0, 4),
            (5, 0, 2, 20, 3),
        ],
    )


def test_documents_round_trip_through_packed_sequences(spark, codec, tokenizer):
    texts = [
        *EDGE_CASE_TEXTS,
        *(prose(seed, seed * 7) for seed in range(60)),
        prose(0, 20_000),
    ]
    docs = add_placeholder_columns(
        documents(spark, texts), "length", "offset", "sequence_id", "tokens"
    )
    chunks_by_doc = defaultdict(dict)
    for sequence in assemble_sequences(
        pack_documents(docs, codec, END, 100), 9, 100
    ).collect():
        token_ids = unpack_token_ids(sequence.tokens)
        offset = 0
        for piece in sequence.pieces:
            assert piece.offset == offset
            offset += piece.length
            chunks_by_doc[piece.doc_id][piece.start] = token_ids[piece.offset : offset]
        assert offset == sequence.length
        assert token_ids[offset:] == (
            [] if offset.bit_count() == 1 else [9] * (100 - offset)
        )
    for doc_id, text in enumerate(texts):
        rebuilt = [
            token
            for _, chunk in sorted(chunks_by_doc[doc_id].items())
            for token in chunk
        ]
        assert rebuilt == [
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            END,
        ]


def test_packs_duplicate_rows_and_null_ids(spark, codec):
    docs = documents(spark, [(1, "a a"), (1, "a a"), (None, "a"), (None, None)])
    pieces = pack_documents(docs, codec, END).select("doc_id", "length", "offset")
    assert_same_rows(pieces, [(1, 3, 0), (1, 3, 3), (None, 2, 6), (None, 1, 8)])


def test_tokens_are_shuffled_as_smallints(spark, codec):
    pieces = pack_documents(documents(spark, ["a"]), codec, END)
    node = pieces._jdf.queryExecution().sparkPlan()
    while node.nodeName() != "Exchange":
        node = node.child()
    assert node.schema().apply("tokens").dataType().simpleString() == "array<smallint>"


@pytest.mark.parametrize("end_id", [-1, 32_767, 32_768, 65_535, 65_536])
def test_smallint_encoding_does_not_change_pieces(spark, codec, end_id):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (1, "a a"),
        (1, "a a"),
        (None, prose(0, 300)),
        (None, None),
    ]
    docs = documents(spark, rows)
    packed = pack_documents(docs, codec, end_id, 64)
    expected = place_pieces(chunk_documents(docs, codec, end_id, 64), 1, 64)
    assert packed.schema == expected.schema
    assert_same_rows(packed, expected)


def test_smallint_tokens_are_restored_across_slices(spark, codec):
    docs = documents(spark, [prose(seed, 100) * 300 for seed in range(40)])
    packed = pack_documents(docs, codec, END)
    assert packed.groupBy().sum("length").first()[0] > SLICE_SIZE
    assert_same_rows(packed, place_pieces(chunk_documents(docs, codec, END), 1))


def test_preserves_token_ids_too_large_for_smallint(spark, vocabularies):
    spec = json.loads((vocabularies / VOCABULARY).read_text(encoding="utf-8"))
    spec["added_tokens"].append(
        {**spec["added_tokens"][0], "content": "<far>", "id": 65_536}
    )
    docs = documents(spark, ["<far>"])
    codec = BytePairCodec(spec)
    assert unpack_token_ids(pack_documents(docs, codec, END).first().tokens) == [
        65_536,
        END,
    ]
    with pytest.raises(ValueError, match="narrow tokens"):
        chunk_documents(docs, codec, END, narrow=True)


def test_each_group_matches_brute_force_packing_regardless_of_partitioning(
    spark, codec
):
    docs = documents(spark, [prose(seed, seed % 150) for seed in range(1500)])
    pieces = add_placeholder_columns(
        chunk_documents(docs, codec, END, 256), "_group", "offset"
    )
    placed = place_pieces(pieces, 4, 256)
    assert_same_rows(placed, place_pieces(pieces.repartition(3), 4, 256))
    groups = defaultdict(list)
    for piece in placed.collect():
        groups[piece.sequence_id >> 32].append(piece)
    assert len(groups) == 4
    for group in groups.values():
        free_space = []
        for length in sorted((piece.length for piece in group), reverse=True):
            best_fit = min(
                (space for space in free_space if space >= length), default=256
            )
            if best_fit < 256:
                free_space.remove(best_fit)
            free_space.append(best_fit - length)
        assert len({piece.sequence_id for piece in group}) == len(free_space)


@pytest.mark.parametrize("hot_id", ["-1", "NULL"])
def test_skewed_doc_id_is_distributed_across_groups(spark, hot_id):
    pieces = spark.range(6_000, numPartitions=16).selectExpr(
        f"IF(id % 3 = 0, {hot_id}, id) AS doc_id",
        "0L AS start",
        "8L AS length",
        "8L AS doc_tokens",
    )
    placed = place_pieces(pieces, 30, 64, has_hot_id(pieces, 200)).collect()
    assert (
        len({(piece.sequence_id, piece.offset) for piece in placed})
        == len(placed)
        == 6_000
    )
    assert max(Counter(piece.sequence_id >> 32 for piece in placed).values()) < 700
