"""Tests that IDs and row numbers stay consistent when shuffle output is lost, as on executor failure."""

import pytest

from gridhaul.llm import queries
from tests.support import assert_same_rows
from tests.test_lost_work import losing_shuffle_output

QUERIES = [
    queries.packed_pieces,
    queries.token_alignments,
    queries.exact_duplicates,
    queries.balanced_shards,
    queries.near_duplicates,
    queries.deduplicated_lines,
    queries.similar_documents,
    queries.language_model_scores,
]


@pytest.mark.parametrize("query", QUERIES)
def test_lost_shuffle_output_is_recomputed_to_the_same_result(
    shuffling_spark, sample_dir, query
):
    with losing_shuffle_output(shuffling_spark) as shuffle_losses:
        actual = query(shuffling_spark, sample_dir).toArrow()
    assert len(shuffle_losses) > 2
    assert_same_rows(actual, query(shuffling_spark, sample_dir))
