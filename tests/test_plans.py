"""Test the physical plan properties that the jobs rely on at scale."""

import re

import pytest
from pyspark.sql.functions import col

from loadstone.operators.joins import SpreadRows
from loadstone.plans.basics.rows import sort_rows
from loadstone.plans.documents.collections import TICKETS
from loadstone.plans.documents.queries import documents
from loadstone.plans.documents.replication import SUPPORT_TICKETS
from loadstone.plans.files import queries as files
from loadstone.plans.sensors import queries as sensors
from loadstone.plans.shop import queries as shop
from loadstone.plans.support import queries as support
from loadstone.plans.support.tickets import build_status_history
from tests.support import sample_dir, settings


@pytest.fixture
def explain(spark, capsys):
    def capture_plan(df):
        df.explain()
        return capsys.readouterr().out

    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        yield capture_plan


@pytest.fixture
def plan_of(spark, explain):
    return lambda query: explain(query(spark, sample_dir("sf0.001")))


def test_partial_deduplication_runs_before_single_shuffle(spark, explain):
    plan = explain(
        SUPPORT_TICKETS.first_rows(documents(spark, sample_dir("sf0.001"), TICKETS))
    )
    after_shuffle, before_shuffle = plan.split("Exchange")
    assert re.search("WindowGroupLimit.*Partial", before_shuffle)
    assert "messages#" not in after_shuffle


def test_percentile_filters_are_pushed_down(plan_of):
    plan = plan_of(sensors.cleaned_readings)
    assert re.search(
        r"PushedFilters: .*GreaterThan\w*\(temp,.*LessThan\w*\(temp,", plan
    )
    assert "Join" not in plan


def test_scans_prune_unused_nested_fields(plan_of):
    assert "details:struct<code:int>>" in plan_of(shop.error_spikes)
    assert "messages" not in plan_of(support.support_backlog)


@pytest.mark.parametrize(
    ("query", "costly"),
    [
        (files.food_daily_value_shares, "ArrowEvalPython"),
        (files.maker_nutrition_summary, "ArrowEvalPython"),
        (files.pet_favourite_foods, "parseJson"),
        (sensors.resample_readings_hourly, "regexp_replace"),
        (sensors.indoor_outdoor_gap, "regexp_replace"),
        (sensors.room_normal_ranges, "ArrowEvalPython"),
        (shop.active_users, "RLIKE"),
    ],
    ids=lambda value: getattr(value, "__name__", value),
)
def test_expensive_expressions_are_evaluated_once(plan_of, query, costly):
    assert plan_of(query).count(costly) == 1


@pytest.mark.parametrize(
    "query",
    [
        sensors.trim_readings_per_room,
        shop.merge_sessions_into_visits,
        shop.recommendation_hit_rate,
        shop.co_viewed_products,
        support.session_before_ticket,
    ],
    ids=lambda query: query.__name__,
)
def test_plans_use_equi_joins_and_no_python_udfs(plan_of, query):
    assert not re.search("CartesianProduct|NestedLoop|Python", plan_of(query))


def test_pinned_rows_are_not_reshuffled(spark, explain):
    df = spark.range(100).select((col("id") % 7).alias("key"))
    with SpreadRows(df, ["key"]).pinned() as pinned:
        plan = explain(pinned.join(spark.range(7).toDF("key")))
    assert plan.count("ENSURE_REQUIREMENTS") == 1


def test_unskewed_keys_need_one_window_shuffle_and_no_checkpoint(
    spark, explain, plan_of
):
    history_plan = explain(
        build_status_history(documents(spark, sample_dir("sf0.001"), TICKETS))
    )
    # Visits need an extra shuffle to select the first document for each session.
    for plan, shuffle_count in [
        (history_plan, 1),
        (plan_of(shop.merge_sessions_into_visits), 2),
    ]:
        assert plan.count("Exchange") == shuffle_count
        assert plan.count("Scan ") == plan.count("FileScan ") == 1


def test_per_room_outlier_trimming_does_not_shuffle_readings(plan_of):
    plan = plan_of(sensors.trim_readings_per_room)
    assert plan.count("FileScan") == 1 and "partitioning" not in plan


def test_sort_rows_orders_ascending_with_nulls_last(spark, odd_dir):
    keys = [row[:2] for row in sort_rows(spark, odd_dir).collect()]
    assert keys == sorted(
        keys, key=lambda key: [(part is None, part or "") for part in key]
    )
    assert len(keys) > 5 and keys[-1][0] is None
