"""Test that estimates stay within error bounds and sampling is unbiased and deterministic."""

import math
from collections import Counter
from itertools import combinations

import pytest

from careloom.definitions import load_sql_definition
from careloom.sketches.distinct_orders import (
    CHANNELS,
    approx_channel_overlap,
    approx_order_totals,
)
from careloom.sketches.heavy_partners import approx_heavy_failing_partners
from careloom.sketches.queue_times import approx_queue_quantiles
from careloom.sketches.review_sample import contact_review_sample
from careloom.sources import CONTACTS
from tests.support import assert_rows_equal, query, collect_tuples


@pytest.fixture(params=["awkward_dir", "large_dir"])
def source_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_order_totals(spark, source_dir):
    exact = query(
        source_dir,
        """SELECT grain, date_trunc(grain, registered_at)::DATE, scope,
            if(scope = 'all', NULL, country.country_code), count(DISTINCT order_id)
        FROM fact_orders, unnest(['day', 'week', 'month']) AS grains(grain),
            unnest(['all', 'country']) AS scopes(scope)
        GROUP BY ALL""",
    )
    estimates = collect_tuples(approx_order_totals(spark, source_dir))
    assert len(estimates) == len(exact)
    assert {row[:-1]: row[-1] for row in estimates} == pytest.approx(
        {row[:-1]: row[-1] for row in exact}, rel=0.02
    )


def test_channel_overlap(spark, source_dir):
    order_ids = {}
    for channel, (source, column) in CHANNELS.items():
        is_integer = f"regexp_full_match({column}, ' *[+-]?[0-9]+ *')"
        sql = (
            f"SELECT try_cast({column} AS BIGINT) FROM {source.name} WHERE {is_integer}"
        )
        order_ids[channel] = {
            order_id for (order_id,) in query(source_dir, sql) if order_id
        }
    rows = collect_tuples(approx_channel_overlap(spark, source_dir))
    assert [row[:2] for row in rows] == list(combinations(sorted(order_ids), 2))
    for a, b, intersection_size, union_size in rows:
        exact = (len(order_ids[a] & order_ids[b]), len(order_ids[a] | order_ids[b]))
        assert (intersection_size, union_size) == pytest.approx(
            exact, abs=0.02 * exact[1]
        )


def test_queue_quantiles(spark, source_dir):
    groups = query(
        source_dir,
        """SELECT date_trunc('month', created_date_mvd)::DATE, scope, if(scope = 'all', NULL, lob),
            list(queue_time)
        FROM ops_contacts, unnest(['all', 'lob']) AS scopes(scope)
        WHERE service = 'Customer' AND queue_time >= 0
        GROUP BY ALL""",
    )
    actual = {
        row[:3]: row[3:]
        for row in collect_tuples(approx_queue_quantiles(spark, source_dir))
    }
    assert len(actual) == len(groups)
    for *group_key, values in groups:
        n, *estimates = actual[tuple(group_key)]
        assert n == len(values)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert estimate in values
            assert (
                sum(value < estimate for value in values) <= (quantile + 0.002) * n + 1
            )
            assert (
                sum(value <= estimate for value in values) >= (quantile - 0.002) * n - 1
            )


@pytest.mark.parametrize("min_share", [0.001, 0.07])
def test_heavy_partners(spark, source_dir, min_share):
    exact = query(
        source_dir,
        f"""SELECT restaurant_id, count(*) AS failed, (sum(count(*)) OVER ())::BIGINT AS total
        FROM fact_orders
        WHERE order_status = 'REJECTED' AND restaurant_id IS NOT NULL
        GROUP BY 1
        QUALIFY failed / total >= {min_share}""",
    )
    assert_rows_equal(
        approx_heavy_failing_partners(spark, source_dir, min_share), exact
    )


def test_review_sample_fills_each_stratum_without_position_bias(spark, source_dir):
    population = query(
        source_dir,
        f"""SELECT contact_id, (row_number() OVER (stratum ORDER BY contact_id) - 0.5)::DOUBLE,
            month, country_name, contact_reason_l1, count(*) OVER stratum
        FROM (
            SELECT *, date_trunc('month', created_date)::DATE AS month
            FROM ({load_sql_definition("care_contacts")})
        )
        WINDOW stratum AS (PARTITION BY month, country_name, contact_reason_l1)""",
    )
    rank_by_id, stratum_by_id = (
        {row[0]: row[index] for row in population} for index in (1, slice(2, None))
    )
    sample = collect_tuples(contact_review_sample(spark, source_dir))
    assert all(row[1:5] == stratum_by_id[row[0]] for row in sample)
    sample_counts = Counter(
        stratum_by_id[contact_id] for contact_id in {row[0] for row in sample}
    )
    assert sample_counts == {
        stratum: min(5, stratum[-1]) for stratum in stratum_by_id.values()
    }
    assert sum(row[5] for row in sample) == pytest.approx(len(population))
    relative_ranks = [rank_by_id[row[0]] / row[4] for row in sample]
    assert abs(sum(relative_ranks) / len(relative_ranks) - 0.5) < 1 / math.sqrt(
        len(relative_ranks)
    )


def test_review_sample_depends_on_seed_not_file_layout(spark, medium_dir, tmp_path):
    contacts_df = CONTACTS.read(spark, medium_dir)
    contacts_df.union(contacts_df).repartition(5).write.parquet(CONTACTS.path(tmp_path))
    sample = collect_tuples(contact_review_sample(spark, medium_dir))
    assert_rows_equal(contact_review_sample(spark, str(tmp_path)), sample)
    assert set(collect_tuples(contact_review_sample(spark, medium_dir, seed=1))) != set(
        sample
    )
