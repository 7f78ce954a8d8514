"""Tests for the resource usage of iterative searches: retained links, shuffle files and join sizes."""

import re
import time
from itertools import product

from pyspark.sql import functions as F
from pyspark.sql.functions import col

from stopwise.operators import search
from stopwise.operators.links import BROADCAST_THRESHOLD_CONF, Links
from stopwise.routing import paths
from stopwise.routing.graph import Network
from stopwise.session import with_settings
from stopwise.sources.literal import create_literal_df
from stopwise.sources.scratch import LoopState
from tests.support import capture_join_row_counts
from tests.town import NOON, Town


def traverse_chains(spark, lengths: list[int]) -> int:
    """Run one search per chain over partitioned links and return the total number of nodes reached."""
    spark = with_settings(spark, {BROADCAST_THRESHOLD_CONF: "0"})
    link_rows = [
        (search_id, node)
        for search_id, length in enumerate(lengths)
        for node in range(length)
    ]
    links = Links(create_literal_df(spark, link_rows, "for_search int, from_place int"))
    node = col("place")
    lookup = search.Lookup(links, {"for_search": col("search"), "from_place": node})
    step = search.Step([lookup], col("from_place").isNotNull(), {"place": node + 1})
    seeds = spark.range(len(lengths)).selectExpr(
        "int(id) AS search", "0 AS place", "0 AS cost"
    )
    return search.propagate_labels(seeds, step, {"cost": F.min}).count()


def test_links_of_finished_searches_are_pruned(spark, monkeypatch):
    link_counts = []
    original_keyed_by = Links.keyed_by

    def keyed_by_spy(links, keys):
        link_counts.append(links.rows.count())
        return original_keyed_by(links, keys)

    monkeypatch.setattr(Links, "keyed_by", keyed_by_spy)
    assert traverse_chains(spark, [2] * 9 + [6]) == 3 * 9 + 7
    assert link_counts == [2 * 9 + 6, 6]


def test_search_cleans_up_shuffle_files_after_each_step(spark, monkeypatch):
    disk_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    retained_shuffles = []

    def advance_spy(*args, original_advance=LoopState.advance, **kwargs):
        before = set(re.findall(r"shuffle_\d+_", disk_manager.getAllFiles().mkString()))
        original_advance(*args, **kwargs)
        time.sleep(0.5)
        retained_shuffles.append(
            set(re.findall(r"shuffle_\d+_", disk_manager.getAllFiles().mkString()))
            - before
        )

    monkeypatch.setattr(LoopState, "advance", advance_spy)
    assert traverse_chains(spark, [3]) == 4
    # The first step also partitions the links, and those shuffle files are retained.
    assert len(retained_shuffles) == 4 and not any(retained_shuffles[1:])


def test_second_shortest_path_is_found_without_exploring_entire_network(spark):
    town, walks = Town(spark, seed=1), []
    for x, y, (dx, dy) in product(range(9), range(9), [(1, 0), (0, 1)]):
        endpoints = (f"{x}{y}", f"{x + dx}{y + dy}")
        seconds = 100 if y == dy == 0 else 150
        walks += [(*endpoints, 1.0, seconds), (*endpoints[::-1], 1.0, seconds)]
    network = Network(
        town.rides.limit(0),
        create_literal_df(spark, walks, town.walks.schema),
        town.network.risk,
    )
    request = create_literal_df(
        spark, [(1, "00", "80", 1, 0, NOON, None, None)], town.requests.schema
    )
    with capture_join_row_counts(spark) as join_row_counts:
        result = paths.find_k_shortest_paths(request, network, 2).collect()
    assert sorted(path.total_sec for path in result) == [800, 1150]
    assert max(join_row_counts) < 400
