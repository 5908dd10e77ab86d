"""Line deduplication keeps the first of each group of similar lines and leaves the rest intact."""

import math
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparison import assert_same_rows, collect_rows
from tests.llm.builders import (
    EDGE_CASE_TEXTS,
    documents,
    brute_force_components,
    prose,
    add_placeholder_columns,
    replace_word,
)
from tillworks.llm import line_dedup, linking
from tillworks.llm.edit_distance import are_similar, edit_distance, similarity_screen
from tillworks.llm.line_dedup import (
    LineMatchSettings,
    drop_repeated_lines,
    normalize_lines,
)
from tillworks.llm.words import hash_char_ngrams


def reference_edit_distance(first: str, second: str) -> int:
    row = list(range(len(second) + 1))
    for i, char_a in enumerate(first, 1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(second):
            row.append(
                min(prev_row[j] + (char_a != char_b), prev_row[j + 1] + 1, row[j] + 1)
            )
    return row[-1]


def line(seed: int, words: int = 40) -> str:
    return prose(seed, words, words)


def deduplicate_texts(spark, texts, match_settings=LineMatchSettings()) -> list[str]:
    result = drop_repeated_lines(documents(spark, texts), match_settings)
    return [text for _, text in sorted(collect_rows(result.select("doc_id", "text")))]


def removed_fraction(spark, originals: list[str], duplicates: list[str]) -> float:
    deduplicated = deduplicate_texts(spark, originals + duplicates)
    assert deduplicated[: len(originals)] == originals
    return deduplicated.count("") / len(duplicates)


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(st.text("abé ", max_size=30), st.text("abé ", max_size=30), st.integers(0, 10))
def test_edit_distance_and_similarity_match_reference(first, second, tenths):
    distance = reference_edit_distance(first, second)
    max_len = max(len(first), len(second))
    assert edit_distance(first, second) == distance
    assert are_similar(first, second, tenths / 10) == (
        10 * distance <= (10 - tenths) * max_len
    )


@pytest.mark.parametrize("seed", range(20))
def test_edit_distance_exits_early_only_above_limit(seed):
    rng = random.Random(seed)
    first = line(seed, 70)
    second = "".join(
        rng.choices([c, "", "x", f"{c}y"], [60, 1, seed, 1])[0] for c in first
    )
    distance = reference_edit_distance(first, second)
    max_len = max(len(first), len(second))
    assert edit_distance(first, second, distance) == distance
    assert all(
        limit < edit_distance(first, second, limit) <= distance
        for limit in range(distance)
    )
    assert are_similar(first, second, 1 - distance / max_len)
    assert not are_similar(first, second, 1 - (distance - 1) / max_len)


@pytest.mark.parametrize("length", [3, 20, 55, 64, 70, 200, 600])
def test_similarity_screen_has_no_false_negatives(length):
    rng = random.Random(length)
    original = line(length, 200)[:length]
    # Inject synthetic typos.
    lines = [
        "".join(
            rng.choices([c, "", "é", f"{c}日"], [30, 1, 1, 1])[0]
            for c in original[start:]
        )
        for start in [0, length // 8] * 15
    ]
    left, right = np.triu_indices(len(lines), 1)
    similar = [are_similar(lines[a], lines[b], 0.85) for a, b in zip(left, right)]
    assert any(similar) and similarity_screen(lines, 0.85)(left, right)[similar].all()


def test_similarity_screen_rejects_lines_sharing_only_a_phrase():
    lines = [f"as is well known {line(seed, 8)}" for seed in range(300)]
    assert (
        similarity_screen(lines, 0.85)(*np.triu_indices(len(lines), 1)).mean() < 0.001
    )


@pytest.mark.parametrize("words", [12, 40, 100, 250])
def test_similarity_screen_is_exact_for_long_overlapping_lines(words):
    rng = random.Random(words)
    original = line(0, words)
    # Apply synthetic truncations and typos.
    substrings = [
        original[rng.randrange(words) : -1 - rng.randrange(words)] for _ in range(40)
    ]
    lines = [
        "".join(rng.choices([c, "", "x"], [60, 1, 1])[0] for c in text)
        for text in substrings
    ]
    left, right = np.tile(np.triu_indices(len(lines), 1), 4)
    similar = [
        are_similar(lines[a], lines[b], 0.85) for a, b in zip(left[:780], right[:780])
    ]
    assert any(similar) and not all(similar)
    assert similarity_screen(lines, 0.85)(left, right).tolist() == similar * 4


@pytest.mark.parametrize("letters", ["ab ", "aš日", "aš\U00020061"])
@pytest.mark.parametrize("percent", [0, 50, 85, 100])
def test_similarity_screen_is_exact_across_batch_sizes_and_alphabets(letters, percent):
    rng, lines = random.Random(percent), []
    # Generate synthetic lines and typos.
    for length in [*range(1, 70), *range(70, 700, 9)]:
        original, weights = rng.choices(letters, k=length), [
            rng.randint(3, 25),
            1,
            1,
            1,
        ]
        edited = [
            rng.choices([c, "", rng.choice(letters), c * 2], weights)[0]
            for c in original
        ]
        lines += ["".join(original), "".join(edited[rng.randint(0, length // 8) :])]
    similar = [
        100 * edit_distance(a, b) <= (100 - percent) * max(len(a), len(b))
        for a, b in zip(lines[::2], lines[1::2])
    ]
    screen = similarity_screen(lines, percent / 100)
    pairs = np.arange(len(lines)).reshape(-1, 2)
    assert screen(*np.tile(pairs.T, 3)).tolist() == similar * 3
    assert [screen(pair[:1], pair[1:])[0] for pair in pairs] == similar


def test_normalizes_case_punctuation_and_whitespace():
    lines = normalize_lines("  Héllo,\t“WORLD” 42!\r\n--\n日本。ｘ")
    assert [encoded.decode() for encoded in lines] == ["héllo world 42", "", "日 本 x"]


def test_removes_only_exact_reformatted_and_near_duplicate_lines(spark):
    shared = line(0)
    unique = list(map(line, range(1, 5)))
    reordered = " ".join(reversed(shared.split()))
    texts = [
        [unique[0], "", shared, "", shared],
        [shared.upper().replace(" ", ",  "), unique[1], "***"],
        [unique[2], replace_word(shared, 20, "changed"), "***"],
        [shared],
        [reordered, unique[3]],
    ]
    expected = [
        [unique[0], "", shared, ""],
        [unique[1], "***"],
        [unique[2], "***"],
        [],
        texts[4],
    ]
    assert deduplicate_texts(spark, map("\n".join, texts)) == list(
        map("\n".join, expected)
    )


def test_groups_near_duplicates_transitively(spark):
    chain = [line(0, 80)]
    for position in range(40):
        chain.append(replace_word(chain[-1], position, f"new{position}"))
    assert not are_similar(chain[0], chain[-1], 0.85)
    assert deduplicate_texts(spark, chain) == [chain[0], *[""] * 40]


@pytest.mark.parametrize("tile_rows", [128, 16384])
def test_has_high_recall_and_no_false_positives_against_brute_force(
    strict_spark, tile_rows
):
    rng = random.Random(0)
    originals = [line(seed, rng.randint(20, 40)) for seed in range(60)]
    edited = [
        replace_word(original, rng.randrange(20), f"w{i}")
        for i, original in enumerate([*originals, *[originals[0]] * 150])
    ]
    lines = rng.sample(originals + edited, len(originals) + len(edited))
    normalized = [normalize_lines(text)[0].decode() for text in lines]
    indices = range(len(lines))
    components = brute_force_components(
        indices, lambda a, b: are_similar(normalized[a], normalized[b], 0.85)
    )
    duplicates = {i for i, root in components.items() if i != root}

    deduplicated = deduplicate_texts(
        strict_spark, lines, LineMatchSettings(tile_rows=tile_rows)
    )
    removed = {i for i, text in enumerate(deduplicated) if not text}
    assert removed <= duplicates
    assert len(removed) >= 0.97 * len(duplicates)


def test_deduplicates_short_lines_with_one_typo(spark):
    originals = [line(seed, 8) for seed in range(300)]
    # Inject one synthetic typo per line.
    with_typos = [f"{text[:20]}q{text[21:]}" for text in originals]
    assert removed_fraction(spark, originals, with_typos) >= 0.99


def test_deduplicates_reworded_lines_near_similarity_threshold(spark):
    rng = random.Random(0)
    originals = [
        line(seed, rng.randint(20, 100)).lower().rstrip(".") for seed in range(150)
    ]

    # Simulate rewording with random word substitutions.
    def reword(original: str) -> str:
        min_similarity = rng.uniform(0.85, 0.92)
        edited = original
        n_words = len(original.split())
        for position in rng.sample(range(n_words), n_words):
            candidate = replace_word(
                edited, position, rng.choice(rng.choice(originals).split())
            )
            edited = (
                candidate
                if are_similar(original, candidate, min_similarity)
                else edited
            )
        return edited

    lines = originals + list(map(reword, originals))
    components = brute_force_components(
        range(len(lines)), lambda a, b: are_similar(lines[a], lines[b], 0.85)
    )
    duplicates = {i for i, root in components.items() if i != root}
    removed = {i for i, text in enumerate(deduplicate_texts(spark, lines)) if not text}
    assert len(duplicates) == len(originals)
    assert removed == duplicates


@pytest.mark.parametrize("share", [0.1, 0.2])
def test_deduplicates_long_lines_with_scattered_typos(spark, share):
    rng = random.Random(0)
    originals = [
        line(seed, rng.choice([40, 60, 100, 400, 1500])) for seed in range(200)
    ]

    # Inject synthetic typos.
    def add_typos(original: str) -> str:
        words = original.split()
        for position in rng.sample(range(len(words)), round(share * len(words))):
            offset = rng.randrange(len(words[position]))
            words[position] = (
                f"{words[position][:offset]}q{words[position][offset + 1 :]}"
            )
        return " ".join(words)

    assert min(map(len, originals)) > 128
    assert removed_fraction(spark, originals, list(map(add_typos, originals))) >= 0.99


def test_deduplicates_lines_with_appended_suffix_at_any_length(spark):
    lengths = [int(20 * 1.1**step) for step in range(68)]
    originals = [
        line(seed, size).replace(" ", "")[:size] for seed, size in enumerate(lengths)
    ]
    extended = [text + "x" * (len(text) // 6) for text in originals]
    assert removed_fraction(spark, originals, extended) == 1


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.text(max_size=6), max_size=6), st.integers(3, 8))
def test_ngrams_do_not_cross_line_boundaries(lines, size):
    def hash_ngrams(*texts: str) -> list[int]:
        return hash_char_ngrams(list(texts), size)[0].tolist()

    assert hash_ngrams(*lines) == [
        ngram_hash for text in lines for ngram_hash in hash_ngrams(text)
    ]


def test_handles_edge_case_rows(spark):
    a = line(1)
    b = line(2)
    long_line = line(3, 30_000)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, a),
        (20, a),
        (None, f"{a}\n{b}"),
        (21, long_line),
    ]
    rows.append((22, replace_word(long_line, 29_000, "two words")))
    docs = add_placeholder_columns(
        documents(spark, rows), "n_lines", "_doc", "_kept", "first"
    )
    result = drop_repeated_lines(docs)
    assert set(result.columns) == {*docs.columns, "n_removed_lines"}

    expected = [(doc_id, text, 0) for doc_id, text in rows]
    expected[5] = (5, "a a a a a a\n\n--\n--\n", 1)
    expected[-3], expected[-1] = (None, b, 1), (22, "", 1)
    assert_same_rows(
        result.filter("_doc = '_doc'").select("doc_id", "text", "n_removed_lines"),
        expected,
    )


def test_corpus_without_words_is_unchanged(spark):
    texts = ["", "--\n--", "\n\n", "--"]
    assert deduplicate_texts(spark, texts) == texts


def test_identical_lines_are_sketched_once(spark, monkeypatch):
    sketch_count = spark.sparkContext.accumulator(0)
    original_fn = line_dedup.line_sketches

    def line_sketches_spy(lines, matching):
        sketch_count.add(len(lines))
        return original_fn(lines, matching)

    monkeypatch.setattr(line_dedup, "line_sketches", line_sketches_spy)
    originals = list(map(line, range(20)))
    assert removed_fraction(spark, originals, originals * 10) == 1
    assert sketch_count.value == len(originals)


def test_band_keys_are_batched_before_shuffle(spark, monkeypatch):
    shuffle_row_counts = []
    original_fn = linking.compare_in_tiles

    def compare_in_tiles_spy(df, *args, **kwargs):
        shuffle_row_counts.append(df.count())
        return original_fn(df, *args, **kwargs)

    monkeypatch.setattr(linking, "compare_in_tiles", compare_in_tiles_spy)
    originals = list(map(line, range(400)))
    assert (
        removed_fraction(spark, originals, [replace_word(originals[0], 3, "other")])
        == 1
    )
    assert sum(shuffle_row_counts) < len(originals)


def test_pairs_sharing_multiple_bands_are_compared_about_once(spark, monkeypatch):
    comparison_count = spark.sparkContext.accumulator(0)

    def similarity_screen_spy(lines, min_similarity):
        screen = similarity_screen(lines, min_similarity)
        return lambda left, right: comparison_count.add(len(left)) or screen(
            left, right
        )

    monkeypatch.setattr(line_dedup, "similarity_screen", similarity_screen_spy)
    rng = random.Random(0)
    passage = line(0, 100)[:300]
    # Prefix the shared passage with synthetic hex codes.
    lines = [f"{rng.randbytes(45).hex()} {passage}" for _ in range(300)]
    assert (
        removed_fraction(
            spark, lines, [replace_word(text, 9, "other") for text in lines[:20]]
        )
        == 1
    )
    assert comparison_count.value < 2 * math.comb(320, 2)


@pytest.mark.parametrize("batch_rows", [1, 7])
def test_keeps_first_occurrence_across_arrow_batch_boundaries(spark, batch_rows):
    session = spark.newSession()
    rng = random.Random(batch_rows)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
    rows, expected, seen = [], [], set()
    for doc_id in range(40):
        doc_lines = rng.choices([*map(line, range(30)), "--"], k=6)
        kept_lines = []
        for text in doc_lines:
            if text == "--" or text not in seen:
                kept_lines.append(text)
            seen.add(text)
        n_copies = rng.randint(1, 3)
        rows += [(doc_id, "\n".join(doc_lines))] * n_copies
        expected += [
            (doc_id, "\n".join(kept_lines), len(doc_lines) - len(kept_lines))
        ] * n_copies
    result = drop_repeated_lines(documents(session, rng.sample(rows, len(rows))))
    assert_same_rows(result.select("doc_id", "text", "n_removed_lines"), expected)


@pytest.mark.parametrize("letters", ["ab", "abcdefgh日 "])
def test_similarity_screen_is_exact_with_common_prefix_and_suffix(letters):
    rng, lines = random.Random(0), []

    # Generate synthetic lines.
    def make_random_text(length_limit: int) -> str:
        return "".join(rng.choices(letters, k=rng.randrange(length_limit)))

    for _ in range(1000):
        prefix = make_random_text(rng.choice([2, 200]))
        suffix = make_random_text(rng.choice([2, 200]))
        lines += [
            prefix + make_random_text(70) + suffix,
            prefix + make_random_text(70) + suffix,
        ]
    similar = [
        100 * edit_distance(a, b) <= 15 * max(len(a), len(b))
        for a, b in zip(lines[::2], lines[1::2])
    ]
    assert any(similar) and not all(similar)
    pairs = np.arange(len(lines)).reshape(-1, 2).T
    assert similarity_screen(lines, 0.85)(*pairs).tolist() == similar
