"""Operators return the same results when failed tasks are retried, as after executor loss."""

import pytest

from tests.comparison import assert_same_rows
from tests.llm.builders import documents, prose, replace_word
from tests.test_lost_tasks import fail_first_attempt
from tillworks.llm.line_dedup import drop_repeated_lines
from tillworks.llm.packing import chunk_documents, place_pieces
from tillworks.llm.random_indexing import compute_context_vectors
from tillworks.llm.simhash import near_duplicate_groups


@pytest.fixture(scope="module")
def docs(spark):
    texts = [replace_word(prose(i % 10), i, "other") for i in range(40)]
    return documents(spark, texts).coalesce(2)


@pytest.mark.parametrize("operator", [drop_repeated_lines, near_duplicate_groups])
def test_task_retries_do_not_change_deduplication(docs, operator):
    assert_same_rows(operator(fail_first_attempt(docs)), operator(docs))


def test_task_retries_do_not_change_piece_placement(docs, codec):
    pieces = chunk_documents(docs, codec, end_id=1)
    assert_same_rows(
        place_pieces(fail_first_attempt(pieces), 3), place_pieces(pieces, 3)
    )


def test_task_retries_do_not_double_count_words(docs):
    assert (
        compute_context_vectors(fail_first_attempt(docs))
        == compute_context_vectors(docs)
    ).all()
