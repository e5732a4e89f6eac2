"""Figures summed where ladders are projected are those of a rollup of projected rows."""

import math

import pytest
from shelfcut.plans import common, jobs


@pytest.fixture(scope="module")
def items(spark, small):
    return common.saved_items(spark, small)


def assert_same(found, expected):
    assert found.keys() == expected.keys()
    for group, figures in expected.items():
        for name, value in figures.items():
            same = found[group][name] is None if value is None else math.isclose(found[group][name], value, rel_tol=1e-9, abs_tol=1e-6)
            assert same, (group, name)


@pytest.mark.parametrize("job", [jobs.weekly_metrics, jobs.markdown_metrics, jobs.unpivot_stages, jobs.weekly_report, jobs.markdown_report])
def test_figures_are_not_copied_to_every_grouping_set_before_a_shuffle(spark, small, job):
    assert "Expand" not in job(spark, small)._jdf.queryExecution().executedPlan().toString()
