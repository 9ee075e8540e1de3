"""Tests comparing estimates from sketches, sampling and fitted models with exact results."""

import numpy as np
import pytest

from tests.support import on_all_data, rows, run_sql
from vulnscope import read_warehouse
from vulnscope.analytics import queries as analytics
from vulnscope.plans import queries as plans


def assert_estimates_close(estimates, exact, share, slack):
    estimates, exact = rows(estimates), rows(exact)
    assert [row[:2] for row in estimates] == [row[:2] for row in exact]
    for estimated_row, exact_row in zip(estimates, exact):
        assert estimated_row[2:] == pytest.approx(exact_row[2:], rel=share, abs=slack)


@on_all_data
def test_reach_per_vulnerability_is_within_ten_percent(spark, data_dir):
    exact_sql = """
        SELECT vulnerability_name, count(*), count(DISTINCT image_id), count(DISTINCT publisher)
        FROM image_vulnerabilities
        JOIN images USING (image_id) JOIN vulnerabilities USING (vulnerability_id)
        GROUP BY ALL
    """
    estimates_df = analytics.approx_vulnerability_reach(spark, data_dir)
    assert_estimates_close(
        estimates_df, run_sql(data_dir, exact_sql), share=0.1, slack=3
    )


@on_all_data
def test_reach_per_period_is_within_five_percent(spark, data_dir):
    exact_sql = """
        SELECT period, count(*), count(DISTINCT vulnerability_id), count(DISTINCT publisher)
        FROM image_vulnerabilities JOIN (
            SELECT *, unnest([strftime(created_at, '%Y-%m'), strftime(created_at, '%Y'), 'all'])
                AS period
            FROM images WHERE created_at IS NOT NULL
        ) USING (image_id)
        GROUP BY ALL
    """
    estimates_df = plans.approx_reach_rollup(spark, data_dir)
    assert_estimates_close(
        estimates_df, run_sql(data_dir, exact_sql), share=0.05, slack=2
    )
