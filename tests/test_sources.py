"""Sources and sinks preserve values exactly, and tables survive failures and restarts."""

import uuid
from datetime import date
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql.functions import col, lit
from pyspark.sql.datasource import DataSource, DataSourceReader

from loadstone.operators.checks import PrimaryKeyViolation
from loadstone.operators.filters import prefilter_by_ranges
from loadstone.session import run_concurrently, create_scratch_dir, get_shared_dir
from loadstone.sources.batches import BatchTable, UpsertTable
from loadstone.sources.csv_files import read_csv, write_csv
from loadstone.sources.datasets import read_dataset
from loadstone.sources.documents import FileStore, MongoStore
from loadstone.sources.folders import Folder
from loadstone.sources.raw_files import read_lines, read_whole_files
from loadstone.sources.warehouse import TableSpec, Warehouse
from tests.odd_data import EDGE_CASE_TEXTS
from tests.support import (
    Stopped,
    assert_rows,
    with_failing_column,
    frame,
    reopen_warehouse,
    settings,
    stop_at,
)

PEOPLE = TableSpec("people", "id string, age int", key="id")
DAILY = TableSpec("daily", "value int, day date")


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_csv_round_trip_is_lossless(spark, tmp_path, line_end):
    texts = [
        *EDGE_CASE_TEXTS,
        '"',
        '""',
        "\r",
        "#comment",
        "\x00",
        "\ufeff",
        "\\N",
        "null",
        "x" * 10**5,
    ]
    df = frame(spark, "a string, n int, `b/c` string", [(t, None, t) for t in texts])
    assert write_csv(df, str(tmp_path), line_end=line_end) == {"rows": len(texts)}
    assert_rows(read_csv(spark, str(tmp_path), df.schema), df.collect())


def test_read_csv_matches_columns_by_header_or_infers_schema(spark, tmp_path):
    (tmp_path / "a.csv").write_text("temp,extra,room_id/id\n21,1.5,Hall\n")
    renames = {"room_id/id": "room_id"}
    schema = "room_id string, temp int, gone date"
    explicit_schema_df = read_csv(spark, str(tmp_path), schema, renames=renames)
    assert_rows(explicit_schema_df, [("Hall", 21, None)])
    inferred_schema_df = read_csv(spark, str(tmp_path), renames=renames)
    assert inferred_schema_df.dtypes == [
        ("temp", "int"),
        ("extra", "double"),
        ("room_id", "string"),
    ]


def test_read_csv_fails_on_mismatched_headers(spark, tmp_path):
    (tmp_path / "a.csv").write_text("id,room\nr1,Hall\n")
    (tmp_path / "b.csv").write_text("room,id\nLab,r2\n")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_csv(spark, str(tmp_path), "id string, room string").collect()


def test_write_csv_refuses_to_overwrite_unrelated_files(spark, tmp_path):
    notes_path = tmp_path / "[2024]" / "notes.txt"
    notes_path.parent.mkdir()
    notes_path.write_text("keep")
    for wrong_path in (tmp_path, notes_path.parent, notes_path):
        with pytest.raises(FileExistsError):
            write_csv(spark.range(1), str(wrong_path))
    assert notes_path.read_text() == "keep"


def test_reads_whole_files_and_ordered_lines(spark, tmp_path):
    bodies = {
        name: "".join(f"{name} строка {n}\n" for n in range(20)) for name in ("b", "a")
    }
    for name, body in bodies.items():
        (tmp_path / name).write_text(body)
    assert_rows(
        read_whole_files(spark, str(tmp_path)).select("body"), zip(bodies.values())
    )
    lines = (bodies["a"] + bodies["b"]).splitlines()
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "64"}):
        assert_rows(read_lines(spark, str(tmp_path)), enumerate(lines, 1))


@pytest.mark.parametrize("name", ["session_docs", "event_docs", "ticket_docs"])
def test_document_round_trip_is_lossless(spark, odd_dir, tmp_path, name):
    documents_df = read_dataset(spark, odd_dir, name)
    store = FileStore(spark, str(tmp_path))
    for _ in range(2):
        assert store.replace(name, documents_df) == documents_df.count()
    assert sorted(map(repr, store.read(name).collect())) == sorted(
        map(repr, documents_df.collect())
    )


def test_export_without_doc_seq_is_numbered_in_file_order(spark, tmp_path):
    (tmp_path / "recommendation_docs.json").write_text(
        '{"user_id": "z"}\n{"user_id": "a"}\n'
    )
    documents_df = FileStore(spark, str(tmp_path), numbered=False).read(
        "recommendation_docs"
    )
    assert_rows(documents_df.select("doc_seq", "user_id"), [(1, "z"), (2, "a")])


def test_mongo_documents_are_numbered_in_object_id_order(spark):
    class FakeMongoReader(DataSourceReader):
        def read(self, partition):
            for user, object_id in [("later", "65a2"), ("earlier", "65a1")]:
                yield None, user, None, None, object_id

    class FakeMongoDataSource(DataSource):
        @classmethod
        def name(cls):
            return "mongodb"

        def reader(self, schema):
            address = self.options["connection.uri"], self.options["collection"]
            return {("mongodb://db.invalid/shop", "Offers"): FakeMongoReader()}[address]

    # The URI is a placeholder; the test never opens a connection.
    spark.dataSource.register(FakeMongoDataSource)
    store = MongoStore(
        spark, "mongodb://db.invalid/shop", {"recommendation_docs": "Offers"}
    )
    expected = [(1, "earlier", None, None), (2, "later", None, None)]
    assert_rows(store.read("recommendation_docs"), expected)


def test_replace_preserves_schema_and_matches_columns_by_name(spark, warehouse):
    table = warehouse.table(PEOPLE)
    table.append(frame(spark, "id string", [("old",)]))
    for _ in range(3):
        write_metrics = table.replace(
            frame(spark, "x int, age bigint, id string", [(0, 7, "a")])
        )
        assert write_metrics["rows"] == 1
    table.append(frame(spark, "id string", [("b",)]))
    assert table.read().dtypes == [("id", "string"), ("age", "int")]
    assert_rows(spark.sql(f"SELECT * FROM {table.name}"), [("a", 7), ("b", None)])
    assert_rows(
        reopen_warehouse(warehouse).table(PEOPLE).read(), [("a", 7), ("b", None)]
    )


def test_key_violations_and_failed_writes_leave_table_unchanged(spark, warehouse):
    table = warehouse.table(PEOPLE)
    df = frame(spark, PEOPLE.columns, [("a", 1)])
    table.replace(df)
    with pytest.raises(PrimaryKeyViolation):
        table.replace(df.union(df))
    with pytest.raises(Exception, match="simulated failure"):
        table.replace(with_failing_column(df, "age"))
    assert_rows(table.read(), [("a", 1)])
    assert_rows(reopen_warehouse(warehouse).read(PEOPLE.name), [("a", 1)])


def test_rebuild_replaces_schema_and_preserves_table_on_failure(spark, warehouse):
    warehouse.rebuild("mart", spark.range(1))
    renamed_df = spark.range(2).toDF("n")
    with pytest.raises(Exception, match="simulated failure"):
        warehouse.rebuild("mart", with_failing_column(renamed_df, "n"))
    assert warehouse.read("mart").collect() == spark.range(1).collect()
    assert warehouse.rebuild("mart", renamed_df).read().columns == ["n"]
    assert_rows(reopen_warehouse(warehouse).read("mart"), [(0,), (1,)])


def test_warehouse_supports_special_characters_in_path_and_named_database(
    spark, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path / "Anna's склад"), database="sales")
    warehouse.rebuild("mart", spark.range(2))
    daily_table = warehouse.partitioned_table(DAILY, by="day")
    daily_table.replace_where(
        frame(spark, DAILY.columns, [(1, date(2024, 1, 1))]), lit(True)
    )
    assert (spark.table("sales.mart").count(), spark.table("sales.daily").count()) == (
        2,
        1,
    )
    with pytest.raises(ValueError, match="another location"):
        Warehouse(spark, str(tmp_path / "elsewhere"), database="sales")


def test_partition_deletes_persist_after_restart(spark, warehouse):
    table = warehouse.partitioned_table(DAILY, by="day")
    rows = [(0, None), *((day, date(2024, 1, day)) for day in (1, 2, 3))]
    table.replace_where(frame(spark, DAILY.columns, rows), lit(True))
    assert table.delete_where(col("day") >= date(2024, 1, 3)) == 1
    table.replace_where(frame(spark, DAILY.columns, rows[1:2]), lit(True))
    assert_rows(
        reopen_warehouse(warehouse).partitioned_table(DAILY, by="day").read(), rows[1:2]
    )


def test_upserts_support_batch_retries_and_compaction(spark, warehouse):
    table = UpsertTable(warehouse, PEOPLE, ["id"])

    def write_batch(batch_id, *rows):
        table.write(
            batch_id, frame(spark, f"{PEOPLE.columns}, is_removed boolean", rows)
        )

    write_batch(0, ("a", 1), ("b", 1), (None, 1))
    write_batch(1, ("a", 2), ("b", None, True))
    write_batch(2, (None, 3), ("abandoned", 3))
    table.compact()
    write_batch(2, (None, 4))
    assert_rows(table.read(), [("a", 2), (None, 4)])
    assert_rows(table.read(before=2), [("a", 2), (None, 1)])
    assert_rows(
        table.lookup(frame(spark, "id string", [(None,), ("b",)]), before=2),
        [(None, 1)],
    )
    assert (table.table.read().count(), table.next_batch_id()) == (3, 3)


def test_compaction_bounds_partition_count_and_recovers_from_interruption(
    spark, warehouse
):
    table = BatchTable(warehouse, TableSpec("seen", "id bigint"))
    for batch_id in range(12):
        table.write(batch_id, spark.range(batch_id, batch_id + 1, numPartitions=1))
        if batch_id == 5:
            with stop_at(BatchTable, "write"), pytest.raises(Stopped):
                table.compact()
            assert_rows(table.read(), zip(range(6)))
        elif batch_id % 3 == 2:
            table.compact()
            assert table.table.partitions().count() <= 3
    assert_rows(table.read(), zip(range(12)))
    assert_rows(table.unseen(spark.range(9, 13), "id", before=11), [(11,), (12,)])


def test_small_batch_prefilter_skips_most_of_compacted_table(
    spark, warehouse, as_if_large
):
    table = BatchTable(warehouse, TableSpec("seen", "id bigint"))
    for batch_id in range(3):
        table.write(batch_id, spark.range(batch_id, 30_000, 3))
    table.compact()
    filtered_df = prefilter_by_ranges(
        table.read(before=2), spark.range(7, 30_000, 25_000), "id"
    )
    assert_rows(filtered_df, [(7,)])
    scan = filtered_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() < 20_000 / 3


def test_scratch_dirs_are_newly_created_under_shared_dir(spark, tmp_path):
    assert create_scratch_dir(spark).startswith(get_shared_dir(spark))
    with pytest.raises(FileExistsError):
        Folder(spark, str(tmp_path)).create_temporary()


def test_failed_job_does_not_cancel_concurrent_jobs(spark, tmp_path):
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: spark.range(1).write.csv(f"{tmp_path}/done")]
        )
    assert Path(tmp_path, "done", "_SUCCESS").exists()


@mock.patch("loadstone.sources.warehouse.SPARE_FILES", 5)
def test_small_appends_keep_file_count_bounded(spark, warehouse):
    people = [(f"p{i}", i) for i in range(10)]
    table = warehouse.table(PEOPLE)
    for end in range(1, len(people) + 1):
        cumulative_df = frame(spark, PEOPLE.columns, people[:end]).coalesce(1)
        assert table.append_new(cumulative_df, "id")["rows"] == 1
        assert len(table.read().inputFiles()) <= 5
    assert_rows(reopen_warehouse(warehouse).table(PEOPLE).read(), people)


@pytest.mark.parametrize("step", ["stage", "publish"])
def test_interrupted_compaction_does_not_lose_or_duplicate_rows(spark, warehouse, step):
    people = [("c", 1), ("a", None), ("b", 3)]
    table = warehouse.table(PEOPLE)
    people_df = frame(spark, PEOPLE.columns, people)
    for person in people[:2]:
        table.append(frame(spark, PEOPLE.columns, [person]))
    with mock.patch("loadstone.sources.warehouse.SPARE_FILES", 2):
        with stop_at(table._slots, step), pytest.raises(Stopped):
            table.append_new(people_df, "id")
        table = reopen_warehouse(warehouse).table(PEOPLE)
        assert_rows(table.read(), people[:2])
        assert table.append_new(people_df, "id")["rows"] == 1
    assert_rows(table.read(), people)


def test_compaction_preserves_columns_added_in_previous_session(spark, warehouse):
    evolved_df = frame(spark, f"{PEOPLE.columns}, town string", [("b", 2, "Oslo")])
    table = warehouse.table(PEOPLE)
    table.append(frame(spark, PEOPLE.columns, [("a", 1)]))
    table.add_columns(evolved_df.schema)
    table.append(evolved_df)
    table = reopen_warehouse(warehouse).table(PEOPLE)
    with mock.patch("loadstone.sources.warehouse.SPARE_FILES", 1):
        table.append_new(frame(spark, PEOPLE.columns, [("c", 3)]), "id")
    table.add_columns(evolved_df.schema)
    assert_rows(table.read(), [("a", 1, None), ("b", 2, "Oslo"), ("c", 3, None)])
