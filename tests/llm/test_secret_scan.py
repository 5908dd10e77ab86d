"""Secrets are found by form and by randomness. Every credential here is made up for the tests."""

import random
import string

import pytest

from tests.comparison import assert_same_rows, collect_rows
from tests.llm.builders import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    add_placeholder_columns,
)
from tillworks.llm.randomness import (
    ENCODINGS,
    infer_encoding,
    benjamini_hochberg_cutoff,
    run_randomness_tests,
)
from tillworks.llm.secret_scan import find_secrets, redact_secrets

WORDS = "Get Set User Account Http Response Factory Manager Builder Stream Config Value".split()


def key(seed: int, encoding: str = "base62", length: int = 40) -> str:
    return "".join(random.Random(seed).choices("".join(ENCODINGS[encoding]), k=length))


def collect_secrets(spark, texts) -> list[list[tuple]]:
    rows = find_secrets(documents(spark, texts)).orderBy("doc_id").collect()
    return [
        [(span.kind, row.text[span.start : span.end]) for span in row.secrets]
        for row in rows
    ]


def test_patterns_require_minimum_length(spark):
    access_key, digest = "AKIA" + "A" * 16, "ab" * 12
    cases = {
        "😀 PassWord = 'hunter2'": [("assign", "PassWord = 'hunter2")],
        '"apiKey":"abcdef"': [("assign", 'apiKey":"abcdef')],
        "token=short secret:\tabcdefgh": [],
        "token=token=abc": [("assign", "token=token=abc")],
        "secret:token : abcdefgh": [],
        "to\N{KELVIN SIGN}en=abcdefgh": [],
        f"x{access_key} {access_key[:-1]}": [("access", access_key)],
        f"g{digest}g {digest[:-1]} {digest.upper()}": [("hex", digest)],
        f"passwd={digest}": [("assign", f"passwd={digest}"), ("hex", digest)],
    }
    assert collect_secrets(spark, cases) == list(cases.values())


def test_assignment_span_starts_at_keyword_and_only_value_is_redacted(spark):
    docs = documents(spark, ["é my_token : 'abcdefgh' end"])
    assert find_secrets(docs).first().secrets == [("assign", 5, 22, 14)]
    assert redact_secrets(docs).first().text == "é my_token : '[REDACTED]' end"


@pytest.mark.parametrize("encoding", ENCODINGS)
def test_infers_encoding_with_smallest_alphabet(encoding):
    assert infer_encoding(key(0, encoding, 500)) == encoding


@pytest.mark.parametrize(
    "token, test",
    [
        ("dbfaecfbdaecbdfa" * 2 + "1", "classes"),
        ("33c3cc33c333cc3c333c3c33cc333c33", "symbols"),
        ("7869786a5879687b7869587a68796878", "runs"),
        ("0123456789abcdeffedcba9876543210", "serial"),
    ],
)
def test_each_randomness_test_detects_its_target_pattern(token, test):
    assert getattr(run_randomness_tests(token, "hex"), test) > 20
    assert getattr(run_randomness_tests(key(0, "hex", 32), "hex"), test) < 6


def test_benjamini_hochberg_cutoff_is_stricter_with_many_nonsignificant_results():
    assert benjamini_hochberg_cutoff({24: 1}, 0.05) == 24
    assert benjamini_hochberg_cutoff({24: 1, 0: 100}, 0.05) > 24
    assert benjamini_hochberg_cutoff({24: 1, 80: 60, 0: 100}, 0.05) == 24


def test_detects_standalone_keys_among_identifiers_with_few_false_positives(spark):
    rng = random.Random(0)
    encodings = ["upper_hex", "base32", "base62", "base64", "base64url"] * 40
    keys = [
        key(seed, encoding, rng.randint(32, 64))
        for seed, encoding in enumerate(encodings)
    ]
    identifiers = [
        separator.join(rng.choices(WORDS, k=rng.randint(4, 9))) + suffix
        for separator in ("", "_", "/")
        for suffix in ("", "2", "V10") * 150
    ]
    identifiers += [
        string.ascii_letters,
        "4" * 30,
        "123e4567-e89b-12d3-a456-426614174000",
    ]
    findings = collect_secrets(
        spark, [f"see {token} here" for token in keys + identifiers]
    )
    true_positives = sum(
        ("random", token) in spans for token, spans in zip(keys, findings)
    )
    false_positives = sum(map(bool, findings[len(keys) :]))
    assert true_positives >= 0.9 * len(keys)
    assert false_positives <= 0.05 * (true_positives + false_positives)


def test_redaction_merges_overlapping_findings_and_leaves_no_secrets(spark):
    prefix = prose(0, 100_000)
    docs = documents(spark, [f'{prefix} token = "{key(1, "hex")}", {key(2)}.', prefix])
    redacted = redact_secrets(docs)
    expected = [(f'{prefix} token = "[REDACTED]", [REDACTED].',), (prefix,)]
    assert collect_rows(redacted.select("text")) == expected
    assert collect_rows(find_secrets(redacted).select("secrets")) == [([],), ([],)]


def test_edge_case_rows_pass_through_unchanged(spark):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "twice"), (None, "twice")]
    docs = add_placeholder_columns(
        documents(spark, rows), "secrets", "encoding", "count"
    )
    assert_same_rows(redact_secrets(docs), docs)
    assert_same_rows(
        find_secrets(docs).select("doc_id", "secrets"),
        [(doc_id, []) for doc_id, _ in rows],
    )
