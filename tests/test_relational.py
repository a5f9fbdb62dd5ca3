"""Test the skew-safe relational operators against naive reference implementations."""

import random
from collections import Counter
from datetime import datetime, timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from slotwise.relational import lookup as lookups
from slotwise.relational.components import connected_components
from slotwise.relational.latest import earliest_per_key, latest_per_key
from slotwise.relational.lookup import (
    find_hot_keys,
    lookup_join,
    measure_size_bytes,
    bloom_prefilter,
)
from slotwise.relational.ranges import (
    BLOCK,
    explode_position_blocks,
    explode_range_blocks,
)
from slotwise.relational.timeline import running_sums, with_next_value
from tests.comparison import assert_same_rows, get_physical_plan
from tests.tables import make_df


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame: a third of the keys are 0, a sixth are null, and the rest are unique."""
    id_col = F.col("id")
    return spark.range(12_000).withColumn(
        "key", F.when(id_col % 3 == 0, 0).when(id_col % 6 != 1, id_col)
    )


@pytest.fixture
def table(spark):
    return spark.range(0, 12_000, 2).select(
        F.col("id").alias("key"), F.col("id").cast("string").alias("label")
    )


@pytest.fixture
def events(spark, configure):
    """Return a small events DataFrame, with AQE coalescing disabled so it still spans several partitions."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(0)
    start = datetime(2024, 2, 28)
    rows = [
        (
            rng.choice([1, 1, 2, 3]),
            start + timedelta(seconds=rng.randrange(0, span, 15)),
            rng.randint(-5, 5),
        )
        for span in (60, 900, 10**7)
        for _ in range(100)
    ]
    return make_df(
        spark, "key int, at timestamp_ntz, amount bigint", rows + [(4, start, None)]
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("selective", [False, True])
def test_salted_lookup_matches_plain_join(
    skewed, table, without_broadcasts, how, selective
):
    joined_df = lookup_join(
        skewed, table, ["key"], spread_by=["id"], how=how, selective=selective
    )
    assert_same_rows(joined_df, skewed.join(table, "key", how))


@pytest.mark.parametrize(("words", "most_passed"), [(1, 50_000), (256, 2_500)])
def test_bloom_prefilter_has_no_false_negatives_at_any_size(
    spark, monkeypatch, words, most_passed
):
    monkeypatch.setattr(lookups, "_SIEVE_WORDS", words)
    df = spark.range(50_000).select(F.col("id").cast("int"))
    lookup_ids = range(0, 50_000, 50)
    passed_ids = [
        row.id
        for row in bloom_prefilter(
            df, spark.range(lookup_ids.start, lookup_ids.stop, lookup_ids.step), ["id"]
        ).collect()
    ]
    assert set(lookup_ids) <= set(passed_ids)
    assert len(set(passed_ids)) == len(passed_ids) <= most_passed


def test_salted_lookup_distributes_hot_and_null_keys(
    skewed, table, without_broadcasts, configure
):
    configure(
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "32"}
    )
    joined_df = lookup_join(skewed, table, ["key"], spread_by=["id"], how="left")
    rows_per_partition = Counter(
        row[0] for row in joined_df.select(F.spark_partition_id(), "label").collect()
    )
    assert max(rows_per_partition.values()) < 3 * 12_000 / 32


def test_find_hot_keys_returns_only_skewed_keys(skewed):
    assert dict(find_hot_keys(skewed, ["key"]).collect()) == {0: 11, None: 6}


def test_join_strategy_depends_on_measured_table_size(skewed, table, monkeypatch):
    monkeypatch.setattr(lookups, "BROADCAST_BYTES", measure_size_bytes(table))
    assert "hashpartitioning" not in get_physical_plan(
        lookup_join(skewed, table, ["key"], spread_by=["id"])
    )
    larger_df = table.withColumn("label", F.concat("label", F.lit("x")))
    assert "ShuffledHashJoin" in get_physical_plan(
        lookup_join(skewed, larger_df, ["key"], spread_by=["id"])
    )
    monkeypatch.setattr(lookups, "BROADCAST_BYTES", measure_size_bytes(table) // 8)
    assert "SortMergeJoin" in get_physical_plan(
        lookup_join(skewed, larger_df, ["key"], spread_by=["id"])
    )


@pytest.mark.parametrize(("all_keys", "is_sifted"), [(12_000, False), (12_001, True)])
def test_bloom_prefilter_applies_only_when_lookup_has_under_half_of_keys(
    skewed, table, without_broadcasts, all_keys, is_sifted
):
    joined_df = lookup_join(
        skewed,
        table,
        ["key"],
        spread_by=["id"],
        all_keys=table.sparkSession.range(all_keys),
    )
    assert ("bit_or" in get_physical_plan(joined_df)) == is_sifted


def test_latest_and_earliest_per_key_take_all_values_from_same_row(spark):
    df = make_df(
        spark,
        "key int, at int, tie int, text string",
        [(1, 5, 1, "z"), (1, 5, 2, None), (1, None, 9, "y")],
    )
    assert_same_rows(
        latest_per_key(df, ["key"], ["at", "tie"], F.count("*")), [(1, 3, 5, 2, None)]
    )
    assert_same_rows(earliest_per_key(df, ["key"], ["at", "tie"]), [(1, None, 9, "y")])


def test_running_sums_match_window_sum(events):
    key_window = Window.partitionBy("key")
    sums = (
        F.zeroifnull(F.sum("amount").over(window))
        for window in (key_window.orderBy("at"), key_window)
    )
    expected = events.select("key", "at", *sums).distinct()
    assert_same_rows(
        running_sums(events, ["key"], "at", ["amount"]).drop("amount"), expected
    )


def test_with_next_value_matches_window_lead(events):
    df = events.groupBy("key", "at").agg(
        F.nullif(F.sum("amount"), F.lit(0)).alias("amount")
    )
    expected = df.withColumn(
        "following", F.lead("amount").over(Window.partitionBy("key").orderBy("at"))
    )
    assert_same_rows(
        with_next_value(df, ["key"], "at", "amount", "following"), expected
    )


def test_running_sums_split_hot_key_across_tasks(spark, configure):
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "32",
        }
    )
    hot_key_df = spark.range(12_000).select(
        F.lit(1).alias("key"), F.timestamp_micros("id").alias("at"), "id"
    )
    rows = (
        running_sums(hot_key_df, ["key"], "at", ["id"])
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    assert all(row.running_id == row.id * (row.id + 1) // 2 for row in rows)
    assert max(Counter(row.task for row in rows).values()) < 12_000 / 5


@pytest.mark.parametrize("size", [1, 2, 16, 21])
def test_range_join_matches_each_position_exactly_once(spark, size):
    ranges = [
        (start, stop) for start in range(size + 1) for stop in range(start, size + 1)
    ]
    positions_df = make_df(
        spark,
        "position bigint, size bigint",
        [(position, size) for position in range(size)],
    )
    joined_df = explode_range_blocks(
        make_df(spark, "start bigint, stop bigint", ranges), "start", "stop"
    ).join(explode_position_blocks(positions_df, "position", "size"), list(BLOCK))
    expected = [
        (start, stop, position)
        for start, stop in ranges
        for position in range(start, stop)
    ]
    assert_same_rows(joined_df.select("start", "stop", "position"), expected)


def test_connected_components_of_chain_star_and_ring(spark):
    nodes = random.Random(0).sample(range(-5_000, 5_000), 900)
    chain = nodes[:500]
    star = nodes[500:800]
    ring = nodes[800:]
    edges = [
        *zip(chain, chain[1:]),
        *((leaf, star[0]) for leaf in star),
        *zip(ring, ring[1:] + ring[:1]),
    ]
    labelled_df = connected_components(
        make_df(spark, "a bigint, b bigint", edges + edges[:9] + [(9_999, 9_999)])
    )
    components = (
        labelled_df.groupBy("component")
        .agg(F.sort_array(F.collect_list("node")))
        .collect()
    )
    assert sorted(members for _, members in components) == sorted(
        map(sorted, (chain, star, ring))
    )
    assert all(label in members for label, members in components)
