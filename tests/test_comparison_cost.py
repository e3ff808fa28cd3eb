"""Tests for the shuffle cost of comparing two loads."""

from callmetrics.plans.transfer import compare_loads
from tests.support.compare import assert_same_rows
from tests.support.costs import task_costs
from tests.support.exports import make_user_rows


def test_added_and_updated_rows_are_not_shuffled_per_cell(spark, export):
    earlier_dir = export(users=make_user_rows(*range(1000)))
    later_dir = export(
        users=[{**row, "name": "renamed"} for row in make_user_rows(*range(2000))]
    )
    with task_costs(spark) as metrics:
        actual = compare_loads(spark, earlier_dir, later_dir).collect()
    expected = [("users", str(n), "changed", 1, 1, "name") for n in range(1000)]
    expected += [("users", str(n), "added", 0, 1, None) for n in range(1000, 2000)]
    assert_same_rows(actual, expected)
    assert 0 < metrics["shuffleRecordsWritten"] < 3 * 3000
