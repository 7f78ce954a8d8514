"""Tests that bucketed windows match standard windows and distribute a skewed key across tasks."""

import random
import statistics

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, floor, row_number

from stopwise.operators import ordered, picking
from stopwise.operators.joins import join_splittable
from stopwise.session import rebind_to_session, with_settings
from stopwise.sources import scratch
from stopwise.sources.literal import create_literal_df
from tests.support import (
    assert_same_rows,
    largest_task_share,
    get_physical_plan,
    collect_rows,
)


def reference_window():
    return Window.partitionBy("key").orderBy("tick")


@pytest.fixture(scope="module")
def ticks(spark):
    """Return a skewed DataFrame (about half the rows share a key) with gaps, negative ticks and null amounts."""
    rng = random.Random(1)
    rows = [
        (
            rng.choice(["hot", f"key {rng.randrange(40)}"]),
            tick,
            rng.choice([None, *range(9)]),
        )
        for tick in rng.sample(range(-500, 2500), 1500)
    ]
    return create_literal_df(spark, rows, "key string, tick bigint, amount bigint")


def test_row_number_matches_reference_window(ticks):
    numbered_df = ordered.with_row_number(
        ticks, ["key"], ["tick"], floor(col("tick") / 100)
    )
    assert_same_rows(
        numbered_df,
        collect_rows(
            ticks.withColumn("position", row_number().over(reference_window()))
        ),
    )
    assert largest_task_share(numbered_df) < 0.3


def test_running_totals_without_partition_key(ticks):
    non_null_df = ticks.dropna()
    bucket = floor(col("tick") / 64)
    totals = ordered.with_running_totals(
        non_null_df, [], ["tick"], bucket, {"sum": col("amount")}
    )
    assert_same_rows(
        totals,
        collect_rows(
            non_null_df.withColumn("sum", F.sum("amount").over(Window.orderBy("tick")))
        ),
    )


@pytest.mark.parametrize("span", [30, 31, 100])
def test_lookback_crosses_bucket_boundaries(ticks, span):
    def rolling_sum(window):
        return {"recent": F.sum("amount").over(window.rangeBetween(-30, -1))}

    result = ordered.with_lookback_columns(
        ticks, ["key"], "tick", 30, rolling_sum, span
    )
    assert_same_rows(
        result, collect_rows(ticks.withColumns(rolling_sum(reference_window())))
    )
    assert largest_task_share(result) < 0.3


def test_rejects_lookback_longer_than_bucket_span(ticks):
    with pytest.raises(ValueError):
        ordered.with_lookback_columns(
            ticks, ["key"], "tick", 31, lambda window: {}, span=30
        )


def test_expanded_duplicates_are_numbered_and_distributed_across_tasks(spark):
    df = create_literal_df(
        spark, [("many",)] * 1003 + [("few",)] * 10 + [(None,)] * 2, "name string"
    )
    expanded_df = ordered.expand_duplicates(
        ordered.collapse_duplicates(df), ["name"], batch=10
    )
    counts = {"many": 1003, "few": 10, None: 2}
    expected = [
        {"name": name, "copy": i + 1}
        for name, count in counts.items()
        for i in range(count)
    ]
    assert_same_rows(expanded_df, expected)
    assert largest_task_share(expanded_df) < 0.7


def test_exact_median_for_odd_even_and_tied_groups(ticks):
    amounts_by_key = {}
    for row in ticks.dropna().collect():
        amounts_by_key.setdefault(row.key, []).append(row.amount)
    expected = [
        {"key": key, "n_values": len(values), "median": statistics.median(values)}
        for key, values in amounts_by_key.items()
    ]
    assert_same_rows(ordered.exact_median(ticks, ["key"], "amount", step=2), expected)


def test_top_n_ranks_ties_equally_and_limits_before_shuffle(spark):
    df = create_literal_df(
        spark, [(1, temp) for temp in (14, 16, 14, 9)], "hour int, temp int"
    )
    top_df = picking.top_n_per_group(
        df, ["hour"], [desc("temp")], 2, "place", with_ties=True
    )
    assert sorted((row.place, row.temp) for row in top_df.collect()) == [
        (1, 16),
        (2, 14),
        (2, 14),
    ]
    assert "WindowGroupLimit" in get_physical_plan(top_df)


def test_sampling_is_deterministic_across_file_splits_and_respects_cap(spark):
    df = scratch.materialize(spark.range(50_000), "numbers")
    sample = set(picking.sample_rows(df, 0.01, seed=42).collect())
    assert len(sample) == pytest.approx(500, abs=100)
    single_task_session = with_settings(spark, {"spark.sql.files.minPartitionNum": "1"})
    assert (
        set(
            rebind_to_session(
                single_task_session, picking.sample_rows(df, 0.01, seed=42)
            ).collect()
        )
        == sample
    )
    capped = set(picking.sample_rows(df, 0.01, seed=42, cap=50).collect())
    assert len(capped) == 50 and capped < sample and max(capped).id > 25_000


def test_join_to_aggregate_splits_skewed_key(spark):
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    }
    df = (
        with_settings(spark, skew_join_conf)
        .range(100_000)
        .selectExpr("id", "if(id < 90000, 0, id) AS key")
    )
    joined_df = join_splittable(df, df.groupBy("key").count(), ["key"], "left")
    assert len(joined_df.collect()) == 100_000
    assert "skew=true" in get_physical_plan(joined_df)
