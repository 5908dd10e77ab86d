"""Rule-based quality filtering using only built-in Spark functions.

A document must pass length and repetition checks. It must also resemble trusted text: its unigrams
and bigrams are hashed into buckets, and the mean log-likelihood ratio between the trusted and
corpus-wide bucket frequencies must meet a threshold (the importance weights of Xie et al., "Data
Selection for Language Models via Importance Resampling", 2023).

Only bucket counts are shuffled. Everything else is computed per row.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    broadcast,
    col,
    concat_ws,
    explode,
    flatten,
    get,
    greatest,
    length,
    lit,
    posexplode_outer,
    regexp_count,
    regexp_extract_all,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tillworks.llm.columns import (
    int_array_literal,
    let,
    text_or_empty,
    with_struct_fields,
)

BUCKETS = 1 << 16

# Java regexes treat only the six ASCII whitespace characters as whitespace.
_WORD_PATTERN = r"\S+"
_SYMBOL_PATTERN = r"[#*$%&|<>]"
_START_BITS = 32
# Log ratios are stored as fixed-point integers (thousandths), so their sums are exact.
_UNITS_PER_NAT = 1000
# Deviations in a trusted count of up to this many standard errors are treated as sampling noise.
_SHRINKAGE_STD_ERRORS = 2.0
# Broadcast up to this many trusted ids to avoid shuffling the texts.
_MAX_BROADCAST_IDS = 1_000_000


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for keeping a document. `min_log_ratio` is in nats per unigram or bigram."""

    min_words: int = 50
    max_repeat_percent: int = 50
    min_log_ratio: float = -0.06


def _words() -> Column:
    return regexp_extract_all(text_or_empty(), lit(_WORD_PATTERN), 0)


def _word_bucket(word_hash: Column) -> Column:
    return word_hash.bitwiseAND(BUCKETS - 1)


def _bigram_bucket(first_hash: Column, second_hash: Column) -> Column:
    return _word_bucket(
        shiftright(first_hash, 20).bitwiseXOR(shiftright(second_hash, 40))
    )


def _map_adjacent_pairs(
    items: Column, func: Callable[[Column, Column], Column]
) -> Column:
    """Apply `func` to each pair of adjacent items."""
    n_pairs = greatest(size(items) - 1, lit(0))
    return zip_with(F.slice(items, 1, n_pairs), F.slice(items, 2, n_pairs), func)


def fit_log_ratios(docs: DataFrame, trusted_ids: DataFrame) -> list[int]:
    """Return each bucket's log ratio of trusted to overall frequency, in thousandths of a nat.

    Both frequencies are counted in one pass over `docs`; `trusted_ids` holds the trusted `doc_id`s.
    One row per bucket is collected to the driver. If there are no trusted words, all ratios are 0.
    """
    trusted = trusted_ids.select("doc_id", lit(True).alias("trusted")).distinct()
    if trusted.count() <= _MAX_BROADCAST_IDS:
        trusted = broadcast(trusted)
    words = (
        docs.select("doc_id", "text")
        .join(trusted, "doc_id", "left")
        .select("trusted", _words().alias("words"))
        .select("*", posexplode_outer("words").alias("place", "word"))
        .filter("word IS NOT NULL")
    )
    word_hash = xxhash64("word")
    prev_hash = xxhash64(get("words", col("place") - 1))
    buckets = array(
        _word_bucket(word_hash),
        when(col("place") > 0, _bigram_bucket(prev_hash, word_hash)),
    )
    ngrams = words.select("trusted", explode(buckets).alias("bucket")).filter(
        "bucket IS NOT NULL"
    )
    counts = ngrams.groupBy("bucket").agg(F.count("trusted"), F.count("*")).collect()

    trusted_fraction = sum(row[1] for row in counts) / max(
        1, sum(row[2] for row in counts)
    )
    ratios = [0] * BUCKETS
    for bucket, n_trusted, n_total in counts:
        ratios[bucket] = round(
            _UNITS_PER_NAT * _smoothed_log_ratio(n_trusted, trusted_fraction * n_total)
        )
    return ratios


def _smoothed_log_ratio(count: int, expected: float) -> float:
    """Return the log ratio after shrinking `count` toward `expected` within its margin of error.

    Without shrinkage, a small trusted set would penalize every good text that is not part of it.
    """
    margin = _SHRINKAGE_STD_ERRORS * math.sqrt(count + 1)
    smoothed = min(max(expected, count - margin), count + margin)
    return math.log(smoothed / expected) if expected else 0.0


def _mean_log_ratio(hashes: Column, log_ratios: Sequence[int]) -> Column:
    def sum_log_ratios(lookup: Column) -> Column:
        zero = lit(0).cast("long")
        bigram_buckets = _map_adjacent_pairs(hashes, _bigram_bucket)
        unigram_sum = aggregate(
            hashes, zero, lambda acc, x: acc + lookup[_word_bucket(x)]
        )
        return aggregate(
            bigram_buckets, unigram_sum, lambda acc, bucket: acc + lookup[bucket]
        )

    ngram_count = greatest(2 * size(hashes) - 1, lit(1))
    return (
        let(int_array_literal(log_ratios), sum_log_ratios)
        / ngram_count
        / _UNITS_PER_NAT
    )


def _find_duplicate_items(
    items: Column, is_match: Callable[[Column, Column], Column]
) -> Column:
    """Return the items that match an adjacent item after sorting. An item may be returned twice."""
    duplicate_pairs = let(
        sort_array(items),
        lambda ordered: _map_adjacent_pairs(
            ordered, lambda a, b: when(is_match(a, b), array(a, b))
        ),
    )
    return flatten(array_compact(duplicate_pairs))


def _count_repeated_words(words: Column, hashes: Column) -> Column:
    """Count the words covered by a trigram that occurs more than once.

    Trigrams are first sorted as packed integers, with a hash in the high bits and the start index
    in the low bits. Only those with matching hashes are then sorted by text, which is slower but
    exact.
    """

    def pack_trigram(first_hash: Column, start: Column) -> Column:
        suffix_hash = shiftright(hashes[start + 1], 16).bitwiseXOR(
            shiftright(hashes[start + 2], 32)
        )
        return shiftleft(first_hash.bitwiseXOR(suffix_hash), _START_BITS) + start

    def build_trigram(start: Column) -> Column:
        text = concat_ws(" ", words[start], words[start + 1], words[start + 2])
        return struct(text.alias("text"), start.alias("at"))

    keys = transform(
        F.slice(hashes, 1, greatest(size(hashes) - 2, lit(0))), pack_trigram
    )
    candidates = _find_duplicate_items(
        keys, lambda a, b: shiftright(a.bitwiseXOR(b), _START_BITS) == 0
    )
    starts = transform(
        candidates, lambda key: key.bitwiseAND(2**_START_BITS - 1).cast("int")
    )
    trigrams = transform(array_distinct(starts), build_trigram)
    duplicate_starts = _find_duplicate_items(
        trigrams, lambda a, b: a["text"] == b["text"]
    )["at"]
    positions = transform(
        duplicate_starts, lambda start: array(start, start + 1, start + 2)
    )
    return size(array_distinct(flatten(positions)))


def _count_duplicate_lines() -> Column:
    lines = F.filter(
        split(text_or_empty(), "\n"), lambda line: line.rlike(_WORD_PATTERN)
    )
    return let(lines, lambda x: size(x) - size(array_distinct(x)))


def apply_quality_rules(
    docs: DataFrame,
    log_ratios: Sequence[int],
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Add quality metrics and filter flags to each document, replacing columns of the same names.

    - `n_words`: number of words, split on ASCII whitespace
    - `word_chars`: number of characters in those words
    - `n_symbols`: number of characters from `#*$%&|<>`
    - `n_dup_lines`: number of non-blank lines that duplicate an earlier line
    - `n_repeat_words`: number of words covered by a trigram that occurs more than once
    - `log_ratio`: mean of `log_ratios` over all unigrams and bigrams
    - `base_failed`: the document is too short or too repetitive
    - `kept`: not `base_failed`, and `log_ratio` meets its threshold; all thresholds are inclusive

    Metrics cover the full text. Null or empty text gets all-zero metrics and is not kept. Other
    columns pass through unchanged. Duplicate rows are preserved, and empty input returns no rows.
    """

    def compute_metrics(words: Column, hashes: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text_or_empty(), lit(_SYMBOL_PATTERN)),
            "n_dup_lines": _count_duplicate_lines(),
            "n_repeat_words": _count_repeated_words(words, hashes),
        }
        fields = [count.cast("long").alias(name) for name, count in counts.items()]
        return struct(*fields, _mean_log_ratio(hashes, log_ratios).alias("log_ratio"))

    def hash_and_compute_metrics(words: Column) -> Column:
        return let(
            transform(words, lambda word: xxhash64(word)),
            partial(compute_metrics, words),
        )

    n_words = col("n_words")
    is_repetitive = (
        100 * col("n_repeat_words") > thresholds.max_repeat_percent * n_words
    )
    failed = (n_words < thresholds.min_words) | is_repetitive
    return with_struct_fields(
        docs, let(_words(), hash_and_compute_metrics)
    ).withColumns(
        {
            "base_failed": failed,
            "kept": ~failed & (col("log_ratio") >= thresholds.min_log_ratio),
        }
    )
