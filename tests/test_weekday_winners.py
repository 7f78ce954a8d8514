"""Test selecting the minimum value per key and weekday."""

from stopwise.network.weekdays import min_per_day
from stopwise.sources.literal import create_literal_df
from tests.support import get_physical_plan


def test_min_per_day_uses_single_sort_for_all_weekdays(spark):
    rows = [
        (1, "a", 0b1),
        (1, "a", 0b100),
        (1, "b", 0b111),
        (1, "c", 0b10),
        (1, "d", 0b1001000),
    ]
    rows += [
        (1, None, 0b11111),
        (1, "0", None),
        (None, "z", 0b11),
        (None, "z", 0b11),
        (2, "a", 0b100000),
    ]
    result_df = min_per_day(
        create_literal_df(spark, rows, "key int, trip string, weekdays int"),
        ["key"],
        "trip",
        5,
    )
    assert get_physical_plan(result_df).count(") Sort") == 1
    assert sorted(result_df.collect(), key=lambda row: row.trip) == [
        (1, "a", 0b101),
        (1, "b", 0b10),
        (1, "d", 0b1000),
        (None, "z", 0b11),
    ]
