"""Test that each job's output matches its SQL definition, where one exists."""

import pytest

from careloom.definitions import has_sql_definition
from careloom.jobs import JOBS
from tests.support import assert_matches_definition, settings, collect_tuples

JOBS_WITH_DEFINITIONS = [name for name in JOBS if has_sql_definition(name)]


@pytest.mark.parametrize("name", JOBS_WITH_DEFINITIONS)
def test_matches_definition_on_sample_data(spark, small_dir, name):
    assert_matches_definition(JOBS[name](spark, small_dir), name, small_dir)


@pytest.mark.parametrize("name", JOBS_WITH_DEFINITIONS)
def test_matches_definition_on_edge_cases_with_auto_broadcast_disabled(
    spark, awkward_dir, name
):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert_matches_definition(JOBS[name](spark, awkward_dir), name, awkward_dir)


@pytest.mark.parametrize("name", JOBS)
def test_handles_empty_tables(spark, empty_dir, name):
    result_df = JOBS[name](spark, empty_dir)
    if has_sql_definition(name):
        assert_matches_definition(result_df, name, empty_dir)
    elif name == "approx_channel_overlap":
        assert {row[2:] for row in collect_tuples(result_df)} == {(0, 0)}
    elif name == "dashboard_extracts":
        assert {row[2:] for row in collect_tuples(result_df)} == {
            (0, 0, 0, 0),
            (0, 0, 0, None),
        }
    else:
        assert collect_tuples(result_df) == []
