"""Tests for physical plan properties that determine job performance at scale."""

import re

import pytest

from slotwise.functions.fields import has_required_fields
from slotwise.operators.metrics import compute_drop_metrics
from slotwise.queries import catalog
from slotwise.sources.drop import open_drop
from tests.comparison import get_physical_plan


@pytest.fixture
def plan(spark, sample_folder):
    return lambda name: get_physical_plan(catalog()[name](spark, sample_folder))


def shuffled_columns(plan: str) -> set[str]:
    exchange_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", plan)
    return {
        name for columns in exchange_inputs for name in re.findall(r"(\w+)#", columns)
    }


def test_column_metrics_uses_single_pruned_scan(plan):
    assert re.findall(r"ReadSchema: (.*)", plan("column_metrics")) == [
        "struct<lon:double,lat:double,elevation:int>"
    ]


def test_metrics_shuffle_aggregates_not_raw_lines(
    spark, sample_folder, without_broadcasts
):
    shuffled = shuffled_columns(
        get_physical_plan(compute_drop_metrics(open_drop(spark, sample_folder)))
    )
    assert "file_id" in shuffled
    assert not shuffled & {"line", "elevation"}


def test_csv_line_is_parsed_once_when_filtering_on_multiple_fields(
    spark, sample_folder
):
    assert (
        get_physical_plan(
            open_drop(spark, sample_folder).csv_rows().where(has_required_fields())
        ).count("from_csv(")
        == 1
    )


def test_json_payload_is_parsed_once(plan):
    assert plan("dedup_replay").count("from_json(") == 1


def test_filters_are_pushed_down_to_scan(plan):
    assert "EqualTo(line_no,1)" in plan("header_drift_report")
    assert "StringStartsWith(object_key,data/)" in plan("store_manifest")
    range_read_plan = plan("archive_range_read")
    assert re.search(r"PartitionFilters: .*slot_date#\d+ >=", range_read_plan)
    assert "GreaterThanOrEqual(slot," in range_read_plan


def test_sample_limit_is_applied_before_shuffle(plan):
    assert re.search(r"row_number\(\), 50, Partial", plan("sampled_feed_preview"))


@pytest.mark.parametrize(
    "name",
    [
        "missing_slots",
        "dedup_replay",
        "extreme_stations",
        "file_quality_report",
        "csv_stream_reconciliation",
    ],
)
def test_reports_avoid_python_udfs_and_keyless_joins(plan, name):
    assert not re.search("EvalPython|InPandas|InArrow|Cartesian|NestedLoop", plan(name))
