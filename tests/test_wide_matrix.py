"""Test pivoting the planned vs. actual time matrix to one column per day."""

from datetime import date

from stopwise.delays.punctuality import MATRIX_KEY, pivot_days
from stopwise.sources.literal import create_literal_df
from tests.support import get_physical_plan

SCHEMA = """trip_id string, bpuic bigint, sequence int, evt_type string, planned_sec bigint,
    days array<date>, actual_sec array<bigint>"""


def test_pivot_days_avoids_aggregation(spark):
    day1, day2, day3 = (date(2024, 3, day) for day in (1, 2, 3))
    rows = [
        ("a", 1, 1, "arr", None, [day2, day3], [5, None]),
        ("b", 1, 1, "dep", 60, [day1], [7]),
    ]
    matrix_df = create_literal_df(spark, rows, SCHEMA)
    wide_df = pivot_days(matrix_df)
    base_columns = [*MATRIX_KEY, "planned_sec"]
    assert wide_df.columns == [*base_columns, "2024-03-01", "2024-03-02", "2024-03-03"]
    assert sorted(wide_df.collect()) == [
        (*rows[0][:5], None, 5, None),
        (*rows[1][:5], 7, None, None),
    ]
    assert "Aggregate" not in get_physical_plan(wide_df)
    assert pivot_days(matrix_df.limit(0)).columns == base_columns
