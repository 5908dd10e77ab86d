"""Test SimHash grouping against a brute-force comparison of all fingerprint pairs."""

import random
import re
from itertools import combinations

import pytest
import xxhash

from tests.builders import create_df
from tests.comparison import assert_same_rows, collect_rows
from tests.llm.builders import (
    EDGE_CASE_TEXTS,
    documents,
    brute_force_components,
    prose,
    add_placeholder_columns,
    replace_word,
)
from tillworks.llm.simhash import (
    block_masks,
    drop_near_duplicates,
    group_fingerprints,
    near_duplicate_groups,
)


def to_signed_int64(value: int) -> int:
    return (value + 2**63) % 2**64 - 2**63


def hamming_distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def plain_fingerprint(text: str | None) -> int:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [words[i : i + 4] for i in range(max(len(words) - 3, bool(words)))]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), seed=42)
        for shingle in shingles
    ]
    bit_counts = [sum(h >> bit & 1 for h in hashes) for bit in range(64)]
    return to_signed_int64(
        sum(1 << bit for bit, count in enumerate(bit_counts) if 2 * count > len(hashes))
    )


@pytest.mark.parametrize("fingerprints, masks", [(10, 15), (10**9, 35), (10**11, 70)])
def test_any_four_bit_flips_leave_at_least_one_mask_unaffected(fingerprints, masks):
    actual_masks = block_masks(4, fingerprints)
    assert len(actual_masks) == masks
    for flipped_bits in combinations([*range(0, 64, 4), 63], 4):
        assert any(
            not mask & sum(1 << bit for bit in flipped_bits) for mask in actual_masks
        )


def test_near_duplicate_groups_match_brute_force(strict_spark):
    original = prose(0, 600)
    near_duplicates = [
        replace_word(original, position, "other") for position in range(0, 500, 20)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *near_duplicates,
        original.upper(),
        *map(prose, range(20)),
        prose(1, 40_000),
    ]
    fingerprints = list(map(plain_fingerprint, texts))
    groups = brute_force_components(
        range(len(texts)),
        lambda a, b: hamming_distance(fingerprints[a], fingerprints[b]) <= 4,
    )
    assert len(set(groups.values())) < len(set(fingerprints))

    docs_df = add_placeholder_columns(
        documents(strict_spark, texts), "fingerprint", "component_id", "node"
    )
    assert_same_rows(
        near_duplicate_groups(docs_df),
        [(n, fingerprints[n], groups[n]) for n in groups],
    )


@pytest.mark.parametrize("tile_rows", [64, 8192])
def test_dense_fingerprint_clusters_match_brute_force(spark, tile_rows):
    rng = random.Random(0)
    centre = rng.getrandbits(64)
    fingerprints = [
        to_signed_int64(
            centre ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(2, 5)))
        )
        for _ in range(300)
    ]
    fingerprints += [to_signed_int64((1 << 4 * steps) - 1) for steps in range(17)]
    expected = brute_force_components(
        range(len(fingerprints)),
        lambda a, b: hamming_distance(fingerprints[a], fingerprints[b]) <= 4,
    )
    fingerprints_df = create_df(
        spark, enumerate(fingerprints), "id long, fingerprint long"
    )
    groups_df = group_fingerprints(fingerprints_df, "id", tile_rows=tile_rows)
    assert dict(collect_rows(groups_df.select("id", "leader"))) == expected


def test_deduplication_keeps_one_row_per_group_with_null_and_duplicate_ids(spark):
    a, b, c, d = map(prose, range(4))
    rows = [(5, a), (3, a.upper()), (None, a), (7, b), (7, b), (7, c), (None, d)]
    rows += [(9, None), (8, "")]
    docs_df = add_placeholder_columns(documents(spark, rows), "_doc", "leader")
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(
        deduplicated_df.select("doc_id", "text"),
        [(3, a.upper()), (7, b), (7, c), (None, d), (8, "")],
    )
    assert_same_rows(
        near_duplicate_groups(docs_df).select("doc_id", "component_id"),
        [(5, 3), (3, 3), (None, 3), *[(7, 7)] * 3, (None, None), (9, 8), (8, 8)],
    )


def test_deduplication_shuffles_documents_once(strict_spark, capsys):
    drop_near_duplicates(documents(strict_spark, ["one", "two"])).explain()
    assert (
        len(re.findall(r"Exchange hashpartitioning\(_doc", capsys.readouterr().out))
        == 1
    )
