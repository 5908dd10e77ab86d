"""End-to-end tests of the corpus queries on typical, edge-case and empty tables."""

import hashlib
import re
import zlib
from concurrent.futures import ThreadPoolExecutor

import duckdb
import pytest
from pyspark.sql.functions import substring

from tests.comparison import assert_same_rows, collect_rows
from tests.llm.builders import EDGE_CASE_TEXTS, documents, prose, write_corpus
from tillworks.llm import corpus, packing, queries, sharding
from tillworks.registry import equivalent_sql

NATIVE_QUERIES = [
    queries.document_licenses,
    queries.shard_assignments,
    queries.quality_verdicts,
]
SHUFFLE_FREE_QUERIES = [
    queries.document_licenses,
    queries.quality_verdicts,
    queries.token_round_trip,
    queries.secret_findings,
    queries.quality_scores,
]
ALL_QUERIES = [
    *SHUFFLE_FREE_QUERIES,
    queries.shard_assignments,
    queries.embedding_duplicates,
    queries.deduplicated_lines,
    queries.packed_pieces,
    queries.simhash_groups,
]
# The credential below is fake test data.
TEXTS = [*EDGE_CASE_TEXTS, prose(0), prose(0), f"é token={'ab' * 12}"]


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def run_all(spark, data_dir: str) -> dict:
    with ThreadPoolExecutor(4) as pool:
        return dict(
            zip(
                ALL_QUERIES, pool.map(lambda query: query(spark, data_dir), ALL_QUERIES)
            )
        )


@pytest.fixture(scope="module")
def odd_corpus(spark, tmp_path_factory) -> str:
    vectors = [
        None,
        [0.0, 0.0],
        [1.0, None],
        *([1.0, step / 7] for step in range(len(TEXTS) - 3)),
    ]
    embeddings = [(i, vector, i // 9) for i, vector in enumerate(vectors)]
    labels = [(doc_id, (0, 1, None)[doc_id % 3]) for doc_id in range(len(TEXTS))]
    return write_corpus(
        tmp_path_factory.mktemp("odd"), documents(spark, TEXTS), labels, embeddings
    )


@pytest.fixture(scope="module")
def odd(strict_spark, odd_corpus) -> dict:
    return run_all(strict_spark, odd_corpus)


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory) -> dict:
    return run_all(
        spark, write_corpus(tmp_path_factory.mktemp("empty"), documents(spark, []))
    )


@pytest.mark.parametrize("query", ALL_QUERIES)
def test_returns_one_row_per_input_row(odd, empty, query):
    assert sorted(row[0] for row in odd[query].collect()) == list(range(len(TEXTS)))
    assert (empty[query].dtypes, empty[query].collect()) == (odd[query].dtypes, [])


@pytest.mark.parametrize("query", NATIVE_QUERIES)
def test_native_queries_use_no_python_udfs(odd, query, capsys):
    odd[query].explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)


@pytest.mark.parametrize("query", SHUFFLE_FREE_QUERIES)
def test_scoring_plans_have_no_shuffle_and_at_most_one_arrow_eval(odd, query, capsys):
    odd[query].explain()
    plan = capsys.readouterr().out
    assert "Exchange" not in plan
    assert plan.count("ArrowEvalPython") <= 1


def test_embedding_duplicates_match_equivalent_sql(odd, odd_corpus):
    with duckdb.connect() as connection:
        vectors = connection.read_parquet(f"{odd_corpus}/embeddings.parquet/*.parquet")
        vectors.create_view("embeddings")
        expected = connection.sql(
            equivalent_sql(queries.embedding_duplicates)
        ).fetchall()
    assert_same_rows(odd[queries.embedding_duplicates], expected)
    assert not all(is_kept for *_, is_kept in expected)


def test_token_digests_match_reference_tokenizer(odd, tokenizer):
    encoded = [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in TEXTS
    ]
    assert_same_rows(
        odd[queries.token_round_trip],
        [
            (
                doc_id,
                len(ids),
                sha256(" ".join(map(str, ids))),
                sha256(tokenizer.decode(ids, False)),
            )
            for doc_id, ids in enumerate(encoded)
        ],
    )
    packed = [
        b"".join(token.to_bytes(4, "little") for token in [*ids, 1]) for ids in encoded
    ]
    assert_same_rows(
        odd[queries.packed_pieces].select("doc_id", "ids_crc32"),
        enumerate(map(zlib.crc32, packed)),
    )


@pytest.mark.parametrize(
    "query, module, step, payload, digest",
    [
        (queries.packed_pieces, packing, "place_pieces", "tokens", "ids_crc32"),
        (queries.shard_assignments, sharding, "assign_shards", "text", "text_crc32"),
    ],
)
def test_digests_detect_payload_loss_during_placement(
    spark, odd_corpus, monkeypatch, query, module, step, payload, digest
):
    original_fn = getattr(module, step)

    def place_and_clear_payload(df, *args, **kwargs):
        assert payload in df.columns
        return original_fn(df, *args, **kwargs).withColumn(
            payload, substring(payload, 1, 0)
        )

    monkeypatch.setattr(module, step, place_and_clear_payload)
    assert collect_rows(query(spark, odd_corpus).select(digest)) == [
        (zlib.crc32(b""),)
    ] * len(TEXTS)


def test_spans_fingerprints_and_sizes_match_expected_values(odd):
    spans = "assign:2:32,hex:8:32"
    assert max(collect_rows(odd[queries.secret_findings])) == (
        11,
        1,
        0,
        1,
        sha256(spans),
        spans,
        0,
    )
    assert sorted(collect_rows(odd[queries.simhash_groups]))[2] == (2, "0" * 16, 0)
    encoded = [(text or "").encode() for text in TEXTS]
    assert_same_rows(
        odd[queries.shard_assignments].select("size", "text_crc32"),
        [(len(text) + 1, zlib.crc32(text)) for text in encoded],
    )


def test_both_quality_filters_match_labels_on_full_corpus(spark, shop):
    labels = corpus.labels(spark, shop)
    scored = (
        queries.quality_scores(spark, shop)
        .where("held_out")
        .join(labels, "doc_id")
        .collect()
    )
    assert sum(row.predicted == row.quality for row in scored) >= 0.97 * len(scored) > 0
    evaluated = queries.quality_verdicts(spark, shop).join(labels, "doc_id").collect()
    assert all(
        row.kept == bool(row.quality) for row in evaluated if not row.base_failed
    )
