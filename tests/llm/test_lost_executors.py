"""Tests that the most shuffle-heavy operators stay correct after repeated shuffle output loss."""

import pytest

from stallwatch.llm.jaccard_join import near_duplicate_classes
from stallwatch.llm.substring_dedup import repeated_substring_report
from tests.llm.support import assert_matches_sql
from tests.test_resilience import losing_shuffle_output


@pytest.mark.parametrize("job", [near_duplicate_classes, repeated_substring_report])
def test_results_match_sql_after_shuffle_output_loss(spark, sample_dir, job):
    input_dir = sample_dir.replace("sf0.01", "sf0.001")
    with losing_shuffle_output(spark):
        assert_matches_sql(job(spark, input_dir), job.__name__, input_dir)
