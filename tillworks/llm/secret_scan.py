"""Detect and redact secrets using regex patterns and statistical randomness tests.

Every long token is scored with the tests in `randomness`. A large corpus has so many tokens that
some ordinary ones look random by chance. The first pass therefore builds a corpus-wide histogram
of scores for each encoding and length band, and calibrates a cutoff for each to control the false
discovery rate. The second pass reports the findings. Neither pass shuffles any text.
"""

import re
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping
from functools import partial
from typing import Any, NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, inline
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tillworks.llm.batches import as_strings, sliced_udf
from tillworks.llm.columns import text_or_empty
from tillworks.llm.randomness import evidence, infer_encoding, benjamini_hochberg_cutoff

FALSE_DISCOVERY_RATE = 0.05
PLACEHOLDER = "[REDACTED]"
RANDOM_KIND = "random"
# Minimum token length of each band. Below the first, the tests cannot tell random data from text.
LENGTH_BANDS = (20, 24, 32, 48, 64, 128)


class SecretPattern(NamedTuple):
    """A regex for one kind of secret. `group` captures the value, which must meet `min_length`."""

    expression: str
    group: int
    min_length: int


SECRET_PATTERNS = {
    "assign": SecretPattern(
        r"""(?i:(password|passwd|secret|token|api_?key))["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    "access": SecretPattern(r"AKIA[A-Z0-9]{16,}", group=0, min_length=20),
    "hex": SecretPattern(r"[0-9a-f]{24,}", group=0, min_length=24),
}

_TOKEN_REGEX = rf"[A-Za-z0-9+/_-]{{{LENGTH_BANDS[0]},}}"
_TOKEN_PART_REGEX = rf"[A-Za-z0-9]{{{LENGTH_BANDS[0]},}}"
_PREFILTER_REGEX = "|".join(
    [_TOKEN_REGEX, *(pattern.expression for pattern in SECRET_PATTERNS.values())]
)

# Minimum evidence score to flag a token as a secret, keyed by (encoding, length band).
CutOffs = Mapping[tuple[str, int], int]


class Finding(NamedTuple):
    """A detected secret's kind and span in code points, with `end` exclusive.

    For an assignment, `start` is the offset of the keyword and `value_start` that of the value.
    """

    kind: str
    start: int
    end: int
    value_start: int


class Candidate(NamedTuple):
    """A token scored by the randomness tests."""

    start: int
    end: int
    encoding: str
    band: int
    evidence: int


def extract_candidates(text: str) -> Iterator[Candidate]:
    """Score each long token and then its long parts, since a key may follow a prefix or a path."""
    for token in re.finditer(_TOKEN_REGEX, text):
        parts = re.compile(_TOKEN_PART_REGEX).finditer(text, *token.span())
        for match in (token, *(part for part in parts if part.span() != token.span())):
            if encoding := infer_encoding(match[0]):
                band = LENGTH_BANDS[bisect_right(LENGTH_BANDS, len(match[0])) - 1]
                yield Candidate(
                    *match.span(), encoding, band, evidence(match[0], encoding)
                )


def findings(text: str, cut_offs: CutOffs) -> list[Finding]:
    """Return all secrets in `text`, ordered by start and then kind. Different kinds may overlap."""
    results = [
        Finding(kind, *match.span(), match.start(pattern.group))
        for kind, pattern in SECRET_PATTERNS.items()
        for match in re.finditer(pattern.expression, text, re.ASCII)
        if len(match[pattern.group]) >= pattern.min_length
    ]
    last_end = 0
    for candidate in extract_candidates(text):
        if (
            candidate.start >= last_end
            and candidate.evidence >= cut_offs[candidate.encoding, candidate.band]
        ):
            results.append(
                Finding(RANDOM_KIND, candidate.start, candidate.end, candidate.start)
            )
            last_end = candidate.end
    return sorted(results, key=lambda finding: finding.start)


def redact(text: str, cut_offs: CutOffs, placeholder: str = PLACEHOLDER) -> str:
    """Replace secret values with `placeholder`, merging overlaps and preserving keywords."""
    segments, position = [], 0
    for finding in sorted(findings(text, cut_offs), key=lambda f: f.value_start):
        if finding.value_start >= position:
            segments.append(text[position : finding.value_start])
        position = max(position, finding.end)
    return placeholder.join([*segments, text[position:]])


def _apply_with_prefilter(func: Callable[[str], Any], result_type: str) -> Column:
    """Apply `func` to texts containing a long token or a pattern match; return null otherwise."""
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    def process_batch(texts: pa.Array) -> pa.Array:
        scanned = zip(
            as_strings(texts),
            pc.match_substring_regex(texts, _PREFILTER_REGEX).to_pylist(),
        )
        return pa.array(
            [func(text) if matched else None for text, matched in scanned], arrow_type
        )

    return sliced_udf(process_batch, result_type)(text_or_empty())


def calibrate_cutoffs(
    docs: DataFrame, false_discovery_rate: float = FALSE_DISCOVERY_RATE
) -> CutOffs:
    """Compute the cutoff for each encoding and length band from all candidates in `docs`.

    Only counts are collected: at most one for each encoding, band and step of the p-value grid.
    """
    candidates = _apply_with_prefilter(
        lambda text: list(extract_candidates(text)),
        "array<struct<start int, end int, encoding string, band int, evidence int>>",
    )
    counts = (
        docs.select(inline(candidates)).groupBy("encoding", "band", "evidence").count()
    )
    histograms = defaultdict(dict)
    for encoding, band, score, count in counts.collect():
        histograms[encoding, band][score] = count
    return {
        key: benjamini_hochberg_cutoff(hist, false_discovery_rate)
        for key, hist in histograms.items()
    }


def find_secrets(
    docs: DataFrame, false_discovery_rate: float = FALSE_DISCOVERY_RATE
) -> DataFrame:
    """Add or replace the `secrets` column, an array of `Finding` structs.

    The kinds are those of `SECRET_PATTERNS`, then `random`; findings with the same start follow
    that order. Texts are scanned in full, and null or empty texts have no findings. Other columns
    pass through unchanged. Duplicate rows are preserved, and each counts toward the cutoffs. Empty
    input returns no rows.
    """
    scan = partial(findings, cut_offs=calibrate_cutoffs(docs, false_discovery_rate))
    fields = "kind string, start int, end int, value_start int"
    secrets = _apply_with_prefilter(scan, f"array<struct<{fields}>>")
    return docs.withColumn("secrets", coalesce(secrets, array()))


def redact_secrets(
    docs: DataFrame,
    false_discovery_rate: float = FALSE_DISCOVERY_RATE,
    placeholder: str = PLACEHOLDER,
) -> DataFrame:
    """Redact the values that `find_secrets` detects, keeping all rows. Null texts stay null."""
    cut_offs = calibrate_cutoffs(docs, false_discovery_rate)
    redacted = _apply_with_prefilter(
        partial(redact, cut_offs=cut_offs, placeholder=placeholder), "string"
    )
    return docs.withColumn("text", coalesce(redacted, "text"))
