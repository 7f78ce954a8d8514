"""Tests for how often search rows are shuffled when joined to partitioned links."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from stopwise.operators.links import BROADCAST_THRESHOLD_CONF, Links
from stopwise.operators.search import Lookup, Step, get_valid_moves, propagate_labels
from stopwise.session import with_settings
from stopwise.sources.literal import create_literal_df
from tests.support import capture_shuffle_row_counts


@pytest.fixture
def star(spark):
    """Return seeds and a step for a star graph with 40 spokes.

    Each of the three searches has two seed rows at the hub; the step expands only the lower-cost row.
    """
    spark = with_settings(
        spark,
        {BROADCAST_THRESHOLD_CONF: "0", "spark.sql.autoBroadcastJoinThreshold": "-1"},
    )
    edges = [
        *((0, spoke) for spoke in range(1, 41)),
        *((node, node + 1) for node in range(100, 120)),
    ]
    links = Links(create_literal_df(spark, edges, "from_place int, to_place int"))
    cost = col("cost")
    lookup = Lookup(
        links,
        {"from_place": col("place")},
        needed=lambda window: cost == F.min(cost).over(window),
    )
    step = Step(
        [lookup],
        col("to_place").isNotNull(),
        {"place": col("to_place"), "cost": cost + 1},
    )
    seeds = [
        (search_id, 0, search_id + extra_cost)
        for search_id in range(3)
        for extra_cost in (0, 5)
    ]
    return create_literal_df(spark, seeds, "search int, place int, cost int"), step


def test_pruning_dominated_rows_reuses_join_shuffle(spark, star):
    with capture_shuffle_row_counts(spark) as shuffle_row_counts:
        assert len(get_valid_moves(*star).collect()) == 3 * 40
    assert sorted(shuffle_row_counts) == [6, 60]


def test_pruning_is_correct_when_hub_links_are_replicated(star):
    expected = [
        (search_id, node, search_id + (node > 0))
        for search_id in range(3)
        for node in range(41)
    ]
    assert sorted(propagate_labels(*star, {"cost": F.min}).collect()) == expected
