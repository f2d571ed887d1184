"""Test sensor job outputs and reports, load idempotency and failure recovery."""

from datetime import date, datetime
from functools import partial
from pathlib import Path
from unittest import mock
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from loadstone.operators.percentiles import Bounds
from loadstone.plans.sensors import cleaning, loading, queries
from loadstone.plans.sensors.loading import LoadRun, RangeLoadResult
from loadstone.sources.warehouse import PartitionedTable, Table
from tests.support import (
    Stopped,
    assert_rows,
    with_failing_column,
    frame,
    reopen_warehouse,
    stop_at,
)


def make_reading(reading_id, day, temp=20):
    timestamp = day and datetime(2024, 1, day, 12)
    return reading_id, "Hall", timestamp, temp, "In", day and timestamp.date()


STORED = [
    make_reading("undated", None),
    *(make_reading(f"old{day}", day) for day in (5, 6, 7, 8, 12)),
]
SOURCE = [
    make_reading("no date", None),
    *(make_reading(f"new{day}", day) for day in (6, 7, 10, 10)),
]
AFTER_TRAILING_LOAD = STORED[:3] + SOURCE[2:]
TRAILING_LOAD = LoadRun(1, date(2024, 1, 10), date(2024, 1, 7), 6, 3, 3, 6)


@pytest.fixture
def source(spark):
    return frame(spark, "stored_readings", SOURCE)


@pytest.fixture
def table(spark, warehouse):
    loading.load_full(frame(spark, "stored_readings", STORED), warehouse)
    return loading.get_or_create_readings_table(warehouse)


def get_file_mtimes(table, *days):
    paths = (
        table.read()
        .where(F.day("date").isin(*days))
        .select("_metadata.file_path")
        .collect()
    )
    return {path: Path(urlparse(path).path).stat().st_mtime_ns for (path,) in paths}


def read_csv_lines(directory):
    return [
        line
        for part in sorted(directory.glob("*.csv"))
        for line in part.read_text().splitlines()
    ]


def test_cleaning_counts_invalid_timestamps_only_in_retained_rows(spark, tmp_path):
    retained_rows = [("r", "Hall", "8-12-2018 9:30", 20, " in")] * 30 + [
        ("r", "Hall", "soon", 20, "IN")
    ]
    dropped_rows = [
        ("r", "Hall", "never", 999, "In"),
        ("r", "Hall", "never", 20, "Out"),
    ]
    readings_df = frame(
        spark, "sensor_readings", retained_rows + dropped_rows
    ).coalesce(1)
    day = date(2018, 12, 8)
    report = cleaning.write_cleaned_csv(readings_df, str(tmp_path))
    assert report == cleaning.CleaningReport(Bounds(20, 20), 31, 1, day, day)
    assert read_csv_lines(tmp_path)[:2] == [
        "id,room_id/id,noted_date,temp,out/in,date",
        "r,Hall,2018-12-08 09:30:00,20, in,2018-12-08",
    ]


@pytest.mark.parametrize(
    ("query", "files"),
    [
        (queries.clean_readings, []),
        (queries.load_readings_full, ["sensor_readings.parquet"]),
    ],
    ids=["csv", "parquet"],
)
def test_bounds_and_output_rescan_parquet_source_but_not_csv(
    spark, odd_dir, query, files
):
    with (
        mock.patch.object(
            cleaning, "percentile_bounds", wraps=cleaning.percentile_bounds
        ) as bounds_spy,
        mock.patch.object(cleaning, "write_csv", wraps=cleaning.write_csv) as write_spy,
    ):
        query(spark, odd_dir)
    for spy in (bounds_spy, write_spy):
        assert [Path(path).name for path in spy.call_args.args[0].inputFiles()] == files


@pytest.mark.parametrize("parse_once", [False, True])
def test_cleaning_edge_cases_is_independent_of_parse_once(spark, tmp_path, parse_once):
    # Synthetic test data: duplicate, incomplete and intentionally malformed lines.
    retained_lines = ["r,Hall,8-12-2018 9:30,20,In", ',"",,20.5, in'] * 20
    dropped_lines = [
        "a,Hall,,,In",
        "b,Hall,,20,",
        "c,Hall,,99,In",
        "d,Hall,,warm,In",
        "e,,,20,In,extra",
    ]
    input_path = tmp_path / "export.csv"
    output_dir = tmp_path / "cleaned"

    def run_cleaning(lines):
        input_path.write_text(
            "\n".join(["id,room_id/id,noted_date,temp,out/in", *lines])
        )
        readings_df = cleaning.read_sensor_csv(spark, str(input_path))
        report = cleaning.write_cleaned_csv(
            readings_df, str(output_dir), parse_once=parse_once
        )
        return report, sorted(
            line for line in read_csv_lines(output_dir) if not line.startswith("id,")
        )

    day = date(2018, 12, 8)
    assert run_cleaning(retained_lines + dropped_lines) == (
        cleaning.CleaningReport(Bounds(20, 20.5), 40, 20, day, day),
        [',"",,20.5, in,'] * 20 + ["r,Hall,2018-12-08 09:30:00,20,In,2018-12-08"] * 20,
    )
    assert run_cleaning([]) == (
        cleaning.CleaningReport(Bounds(None, None), 0, 0, None, None),
        [],
    )


def test_extreme_days_are_written_in_rank_order_with_ties_broken_by_earliest_date(
    spark, tmp_path
):
    temps = {3: 25, 1: 25, 2: 20, 4: 22}
    rows = [
        ("r", "Hall", f"{day}-1-2024 0:0", temp, "In") for day, temp in temps.items()
    ] * 10
    cleaning.write_extreme_days(
        frame(spark, "sensor_readings", rows), str(tmp_path), days=2
    )
    header = "date,avg_temp"
    assert read_csv_lines(tmp_path / "hottest_days") == [
        header,
        "2024-01-01,25.0",
        "2024-01-03,25.0",
    ]
    assert read_csv_lines(tmp_path / "coldest_days") == [
        header,
        "2024-01-02,20.0",
        "2024-01-04,22.0",
    ]


def test_full_load_overwrites_all_existing_rows(source, warehouse, table):
    for _ in range(2):
        assert loading.load_full(source, warehouse) == len(SOURCE)
        assert_rows(table.read(), SOURCE)
    assert loading.load_full(source.limit(0), warehouse) == 0
    assert_rows(
        loading.get_or_create_readings_table(reopen_warehouse(warehouse)).read(), []
    )


def test_trailing_load_reloads_four_days_without_rewriting_older_files(
    source, warehouse, table
):
    mtimes_before = get_file_mtimes(table, 5, 6)
    assert loading.load_trailing_days(source, warehouse, audit=True) == TRAILING_LOAD
    assert loading.load_trailing_days(source, warehouse).run_no == 2
    assert_rows(table.read(), AFTER_TRAILING_LOAD)
    assert get_file_mtimes(table, 5, 6) == mtimes_before


def test_trailing_load_does_not_open_older_files(source, warehouse, table):
    for path in get_file_mtimes(table, 5, 6):
        Path(urlparse(path).path).write_text("made unreadable for the test")
    run = loading.load_trailing_days(source, warehouse)
    assert (run.rows_deleted, run.rows_loaded) == (3, 3)


def test_trailing_load_is_noop_when_all_source_dates_are_null(source, warehouse, table):
    null_date_df = source.where(col("date").isNull())
    run = loading.load_trailing_days(null_date_df, warehouse, audit=True)
    assert run == LoadRun(1, None, None, 6, 0, 0, 6)
    assert_rows(table.read(), STORED)


@pytest.mark.parametrize(
    ("owner", "step"),
    [
        (loading, "begin_trailing_load"),
        (PartitionedTable, "overwrite_partitions"),
        (PartitionedTable, "replace_where"),
    ],
)
def test_interrupted_trailing_load_resumes_with_correct_counts(
    source, warehouse, table, owner, step
):
    with stop_at(owner, step), pytest.raises(Stopped):
        loading.load_trailing_days(source, warehouse, audit=True)
    assert (
        loading.load_trailing_days(source, reopen_warehouse(warehouse), audit=True)
        == TRAILING_LOAD
    )
    assert_rows(table.read(), AFTER_TRAILING_LOAD)


def test_backfill_clears_partitions_missing_from_source(source, warehouse, table):
    mtimes_before = get_file_mtimes(table, 7, 8, 12)
    result = loading.backfill(source, warehouse, date(2024, 1, 5), date(2024, 1, 6))
    assert result == RangeLoadResult(rows_deleted=2, rows_loaded=1)
    assert_rows(table.read(), [STORED[0], SOURCE[1], *STORED[3:]])
    assert get_file_mtimes(table, 7, 8, 12) == mtimes_before


def test_merge_moves_updated_rows_and_rewrites_only_affected_partitions(
    spark, warehouse, table
):
    updated_rows = [
        make_reading("old5", 6, 21),
        make_reading("old5", 6, 22),
        make_reading("undated", 6),
    ]
    unmatched_rows = [make_reading("new", 9), make_reading(None, 7)]
    updates_df = frame(spark, "stored_readings", updated_rows * 2 + unmatched_rows)
    mtimes_before = get_file_mtimes(table, 7, 8, 12)
    result = loading.merge(updates_df, warehouse)
    assert (result.kept, result.replaced, result.inserted) == (4, 3, 1)
    loading.merge(updates_df, warehouse)
    assert_rows(table.read(), [*STORED[2:], *updated_rows, make_reading("new", 9)])
    assert get_file_mtimes(table, 7, 8, 12) == mtimes_before


def test_failed_write_preserves_existing_rows(source, warehouse, table):
    with pytest.raises(Exception, match="simulated failure"):
        table.overwrite_partitions(with_failing_column(source, "temp"))
    with pytest.raises(Exception, match="simulated failure"):
        loading.merge(with_failing_column(source, "temp"), warehouse)
    assert_rows(
        loading.get_or_create_readings_table(reopen_warehouse(warehouse)).read(), STORED
    )


def test_merge_recovers_all_rows_after_crash_during_partition_swap(
    spark, warehouse, table
):
    def delete_then_crash(target, df, predicate):
        target.delete_where(predicate)
        raise Stopped

    updates_df = frame(spark, "stored_readings", [make_reading("new", 5)])
    with mock.patch.object(PartitionedTable, "replace_where", delete_then_crash):
        with pytest.raises(Stopped):
            loading.merge(updates_df, warehouse)
    loading.merge(updates_df, reopen_warehouse(warehouse))
    assert_rows(table.read(), [*STORED, make_reading("new", 5)])


@pytest.mark.parametrize(
    "load",
    [
        loading.load_full,
        partial(loading.load_trailing_days, days=9),
        partial(loading.backfill, first=date(2024, 1, 1), last=date(2024, 1, 31)),
    ],
    ids=["full", "trailing", "backfill"],
)
def test_interrupted_merge_is_not_replayed_over_later_load(
    spark, warehouse, table, load
):
    updates_df, reload_df = (
        frame(spark, "stored_readings", [make_reading(x, 5)]) for x in ("new", "fresh")
    )
    with stop_at(Table, "replace"), pytest.raises(Stopped):
        loading.merge(updates_df, warehouse)
    load(reload_df, warehouse)
    loading.merge(updates_df, warehouse)
    assert_rows(
        table.read().dropna(), [make_reading("fresh", 5), make_reading("new", 5)]
    )


def test_merge_recovery_clears_old_partition_of_moved_row(spark, warehouse, table):
    with stop_at(Table, "replace"), pytest.raises(Stopped):
        loading.merge(
            frame(spark, "stored_readings", [make_reading("undated", 9)]), warehouse
        )
    recovered_table = loading.open_for_load(reopen_warehouse(warehouse))
    assert_rows(recovered_table.read(), [*STORED[1:], make_reading("undated", 9)])


def test_interrupted_trailing_load_does_not_override_next_window(
    source, warehouse, table
):
    with stop_at(loading, "begin_trailing_load"), pytest.raises(Stopped):
        loading.load_trailing_days(source, warehouse, days=3)
    run = loading.load_trailing_days(source, warehouse, days=15)
    assert (run.run_no, run.cutoff) == (2, date(2023, 12, 26))
    assert_rows(table.read(), [STORED[0], *SOURCE[1:]])
