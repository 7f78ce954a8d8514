"""Test timetable gap detection on a synthetic route whose trips run on several weekdays."""

from stopwise.network.service import find_timetable_gaps
from stopwise.sources.literal import create_literal_df
from tests.support import capture_join_row_counts

RIDES_SCHEMA = """route_id string, dow int, from_stop string, to_stop string, arrival_sec int,
    trip_id string, instance int"""


def test_rides_are_joined_once_and_evaluated_per_weekday(spark):
    daily_rides = [
        ("a", "b", 100, "early"),
        ("b", "c", 200, "early"),
        ("a", "b", 7300, "late"),
    ]
    rides = [("line", dow, *ride, 1) for dow in range(1, 6) for ride in daily_rides]
    rides.append(("line", 5, "b", "c", 7300, "late", 1))
    with capture_join_row_counts(spark) as join_row_counts:
        actual = find_timetable_gaps(
            create_literal_df(spark, rides, RIDES_SCHEMA)
        ).collect()
    expected = [
        ("line", dow, "a", "b", 2, 0, 1, 1, 7200, 1, ["late"]) for dow in range(1, 5)
    ]
    expected += [
        ("line", dow, "b", "c", 1, 1, 1, 0, None, 1, []) for dow in range(1, 5)
    ]
    expected += [("line", 5, "a", "b", 2, 0, 1, 1, 7200, 0, [])]
    expected += [("line", 5, "b", "c", 2, 0, 1, 1, 7100, 2, [])]
    assert sorted(map(tuple, actual)) == sorted(expected)
    assert sum(join_row_counts) == 4
