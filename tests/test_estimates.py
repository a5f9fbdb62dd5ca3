"""Tests that estimates and samples stay within their stated error bounds."""

import math
from bisect import bisect_left, bisect_right

from pyspark.sql import functions as F

from slotwise.operators.estimates import PERCENTS
from slotwise.operators.rows import sample_per_feed
from slotwise.plans.metrics import update_station_sketches
from slotwise.queries.formats import sampled_feed_preview
from slotwise.queries.metrics import (
    approx_distinct_stations,
    approx_elevation_quantiles,
)
from slotwise.queries.terms import STATION_COLUMNS, with_ctes
from slotwise.sources.drop import open_drop
from tests.comparison import assert_same_rows, connect, rows_of
from tests.tables import slot_filename


def run_reference_query(folder, query):
    with connect(folder) as connection:
        return connection.execute(with_ctes(query)).fetchall()


def test_approx_distinct_counts_are_within_tolerance(spark, any_folder):
    counts_sql = "count(*), count(DISTINCT id) FROM archive WHERE id IS NOT NULL AND slot IS NOT NULL"
    query = f"SELECT strftime(slot, '%Y%m%d'), {counts_sql} GROUP BY 1 UNION ALL SELECT 'all', {counts_sql}"
    exact = run_reference_query(any_folder, query)
    estimated = sorted(approx_distinct_stations(spark, any_folder).collect())
    assert [row[:2] for row in estimated] == [row[:2] for row in sorted(exact)]
    for estimate, (_, _, exact_count) in zip(estimated, sorted(exact)):
        assert abs(estimate.station_estimate - exact_count) <= 0.05 * exact_count


def test_overall_count_merges_stored_sketches(spark, tmp_path):
    def make_daily_df(day, first_id):
        return spark.range(first_id, first_id + 200_000).withColumn(
            "file_name", F.lit(slot_filename(0, day=day))
        )

    update_station_sketches(make_daily_df(1, 0), str(tmp_path))
    overall = (
        update_station_sketches(make_daily_df(2, 100_000), str(tmp_path))
        .where("period = 'all'")
        .first()
    )
    assert overall.row_count == 400_000
    assert math.isclose(overall.station_estimate, 300_000, rel_tol=0.03)
    assert (
        spark.read.parquet(str(tmp_path)).agg(F.max(F.length("sketch"))).first()[0]
        < 20_000
    )


def test_approx_percentiles_are_within_rank_tolerance(spark, any_folder):
    non_null_sql = "FROM csv_rows WHERE slot IS NOT NULL AND elevation IS NOT NULL"
    values_by_day = dict(
        run_reference_query(
            any_folder,
            f"SELECT slot::DATE, list(elevation ORDER BY elevation) {non_null_sql} GROUP BY 1",
        )
    )
    estimated = sorted(approx_elevation_quantiles(spark, any_folder).collect())
    assert [row[:2] for row in estimated] == [
        (day, percent) for day in sorted(values_by_day) for percent in PERCENTS
    ]
    assert estimated == sorted(
        estimated, key=lambda row: (row.slot_date, row.elevation)
    )
    for day, percent, count, elevation in estimated:
        values = values_by_day[day]
        rank = count * percent / 100
        tolerance = count / 1000 + 1
        assert count == len(values) and elevation in values
        assert (
            bisect_left(values, elevation) <= rank + tolerance
            and bisect_right(values, elevation) >= rank - tolerance
        )


def test_sample_draws_up_to_fifty_source_rows_per_feed_without_bias(spark, any_folder):
    rank_sql = "row_number() OVER (PARTITION BY feed_id ORDER BY file_name, line_no)"
    query = f"SELECT feed_id, file_name, line_no, {STATION_COLUMNS}, count(*) OVER (PARTITION BY feed_id), {rank_sql} FROM csv_rows"
    population = {row[:3]: row for row in run_reference_query(any_folder, query)}
    sample_df = sampled_feed_preview(spark, any_folder)
    sampled_rows = [population[key] for key in {row[:3] for row in rows_of(sample_df)}]
    assert_same_rows(sample_df, [row[:-1] for row in sampled_rows])
    expected_sizes = {row[0]: min(50, row[-2]) for row in population.values()}
    assert dict(sample_df.groupBy("feed_id").count().collect()) == expected_sizes
    assert abs(
        sum((row[-1] - 0.5) / row[-2] - 0.5 for row in sampled_rows)
    ) <= 1.5 * math.sqrt(len(sampled_rows))


def test_sample_depends_on_seed_not_partitioning(spark, sample_folder, configure):
    drop = open_drop(spark, sample_folder)
    seed_1_rows, seed_2_rows = (
        rows_of(sample_per_feed(drop, seed=seed).select("file_name", "line_no"))
        for seed in (1, 2)
    )
    configure(
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    assert (
        rows_of(sample_per_feed(drop, seed=1).select("file_name", "line_no"))
        == seed_1_rows
        != seed_2_rows
    )
