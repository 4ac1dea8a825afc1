"""Tests that results are unchanged when shuffle output is lost mid-job, as on executor failure."""

import pytest

from humpyard.llm import queries
from tests.helpers import assert_same_rows


@pytest.mark.parametrize(
    "run",
    [queries.embedding_duplicates, queries.simhash_duplicates, queries.packed_pieces],
)
def test_results_are_unchanged_after_shuffle_loss(
    spark, data_dir, losing_shuffles, run
):
    with losing_shuffles():
        rows = run(spark, data_dir).toArrow()
    assert_same_rows(rows, run(spark, data_dir))
