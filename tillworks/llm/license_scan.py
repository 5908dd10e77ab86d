"""Licence detection by sentence matching, using only built-in Spark functions.

Text is split into sentences, each is normalised and mapped to the identifiers of the known licence
sentences in it, and ordered rules are matched against the resulting sequence (German, Manabe and
Inoue, "A Sentence-Matching Method for Automatic License Identification", 2010). A licence's clauses
therefore match only together and in order. Rows are processed independently, with no shuffle.
"""

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    coalesce,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
)

from tillworks.llm.columns import let, text_or_empty, with_struct_fields
from tillworks.llm.license_catalog import (
    CATEGORIES,
    RULES,
    SENTENCE_KEYWORDS,
    SENTENCE_PATTERNS,
)

NO_LICENSE = "none"

# A single line break does not end a sentence, since notices are often wrapped. Nor does "v. 2.0".
_SENTENCE_END = r"[.!?](?<!\b[vV]\.)[\"')]*\s|\n[^\p{L}\p{N}\n]*+\n"


def _apply_replacements(
    text: Column, replacements: Iterable[tuple[str, str]]
) -> Column:
    return reduce(lambda acc, pair: regexp_replace(acc, *pair), replacements, text)


def _has_any(text: Column, keywords: Iterable[str]) -> Column:
    return let(text, lambda col: reduce(or_, map(col.contains, keywords)))


def _normalize_sentence(sentence: Column) -> Column:
    """Standardise spelling in a lower-case sentence and replace punctuation with single spaces."""
    replacements = [
        ("©", " copyright "),
        ("licenc", "licens"),
        (r"\+(?<=\d\+)(?!\d)", " or later "),
        (r"[^\p{L}\p{N}]+", " "),
    ]
    return trim(_apply_replacements(sentence, replacements))


def _match_identifiers(sentence: Column) -> Column:
    """Return an `<IDENTIFIER>` tag for each pattern match in a normalised sentence, in order."""
    tagged = _apply_replacements(
        sentence,
        ((rf"\b(?:{pattern})\b", f"<{name}>") for name, pattern in SENTENCE_PATTERNS),
    )
    identifiers = array_join(regexp_extract_all(tagged, lit("<[^>]+>"), 0), "")
    return when(_has_any(sentence, SENTENCE_KEYWORDS), identifiers).otherwise("")


def _parse_sentences(text: Column) -> Column:
    """Split lower-case text into (`sentence`, `identifiers`) structs, dropping list numbering."""
    sentences = transform(split(text, _SENTENCE_END), lambda s: _normalize_sentence(s))
    return transform(
        F.filter(sentences, lambda s: s.rlike(r"\p{L}{2}")),
        lambda s: struct(
            s.alias("sentence"), _match_identifiers(s).alias("identifiers")
        ),
    )


def _match_licenses(sentences: Column) -> Column:
    """Apply the rules to the identifier sequence and return the distinct licences, sorted."""
    identifiers = transform(
        sentences["identifiers"], lambda tags: when(tags != "", tags)
    )
    replacements = (
        (rule.sequence, f"[{rule.license}]" if rule.license else "") for rule in RULES
    )
    matched = _apply_replacements(array_join(identifiers, "", "<OTHER>"), replacements)
    return sort_array(array_distinct(regexp_extract_all(matched, lit(r"\[([^]]+)]"))))


def _categorize_licenses(licenses: Column) -> Column:
    names = array_join(licenses, " ")
    matches = (
        when(names.rlike(pattern), category) for category, pattern in CATEGORIES.items()
    )
    return coalesce(*matches, lit(NO_LICENSE))


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Scan each row's full `text` and add licence columns, replacing any with the same names.

    - `licenses`: the distinct licences found, sorted, using SPDX identifiers where available. An
      unrecognised grant is reported as `Unknown`.
    - `license_category`: the most restrictive matching category in `CATEGORIES`, or `none`.
    - `license_sentences`: the matched sentences, each a normalised `sentence` with `identifiers`.

    Null or empty text has no licence. Other columns pass through unchanged. Duplicate rows are
    preserved, and empty input returns no rows.
    """

    def build_result(sentences: Column) -> Column:
        matched_sentences = F.filter(sentences, lambda s: s["identifiers"] != "")
        return let(
            _match_licenses(sentences),
            lambda licenses: struct(
                licenses.alias("licenses"),
                _categorize_licenses(licenses).alias("license_category"),
                matched_sentences.alias("license_sentences"),
            ),
        )

    return with_struct_fields(
        docs, let(_parse_sentences(lower(text_or_empty())), build_result)
    )
