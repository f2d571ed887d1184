"""End-to-end tests that run CLI jobs against real files."""

import json
import uuid

import pytest

from loadstone.cli import main
from loadstone.plans.documents.collections import COLLECTIONS
from loadstone.plans.documents.replication import EmptySourceError
from loadstone.plans.sensors import loading
from loadstone.sources.warehouse import Warehouse
from loadstone.streaming.job import Inbox
from tests.support import assert_rows, frame, sample_dir

SENSOR_CSV = "out/in,id,room_id/id,noted_date,temp\n" + "".join(
    f"In,r{day},Hall,{day}-1-2024 9:30,{20 + day % 2}\n" for day in range(1, 11)
)


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that expands ``~`` to the test's temporary directory."""
    return lambda command: main(command.replace("~", str(tmp_path)).split())


@pytest.fixture
def jdbc_url():
    return f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"


def test_files_are_flattened_and_ingested(spark, tmp_path, run):
    (tmp_path / "foods.xml").write_text(
        "<nutrition>\n<food><name>Oats</name></food>\n</nutrition>"
    )
    (tmp_path / "pets.json").write_text(
        '{\n"pets": [{"name": "Rex", "favFoods": ["a", "b"]}]\n}'
    )
    (tmp_path / "upload.csv").write_text(SENSOR_CSV)
    (tmp_path / "events.jsonl").write_text('{"event_id": "e1"}\n[]\n')
    run("flatten-nutrition ~/foods.xml ~/foods")
    run("flatten-pets ~/pets.json ~/pets")
    run("ingest-uploads ~/upload.csv ~/tables")
    run("ingest-events ~/events.jsonl ~/tables")

    foods_df, pets_df = (
        spark.read.csv(f"{tmp_path}/{name}/rows", header=True)
        for name in ("foods", "pets")
    )
    assert_rows(foods_df.select("name"), [("Oats",)])
    assert_rows(pets_df.select("name", "favFoods"), [("Rex", "a;b")])
    warehouse = Warehouse(spark, f"{tmp_path}/tables")
    assert warehouse.read("sensor_uploads").count() == 10
    assert_rows(warehouse.read("exported_events_quarantine"), [(2, "malformed", "[]")])


def test_parses_multiline_and_decimal_values_and_quarantines_bad_rows(
    spark, tmp_path, run, capsys
):
    valid_csv = (
        'In,a,"Hall\nEast",1-1-2024 9:30,21.5\nIn,b,Hall,1-1-2024 9:30,22.0\n' * 10
    )
    malformed_csv = (
        "In,c,Hall,1-1-2024 9:30,warm\nIn,d,Hall,1-1-2024 9:30,22,one too many\n"
    )
    (tmp_path / "export.csv").write_text(
        SENSOR_CSV.splitlines(True)[0] + valid_csv + malformed_csv
    )
    run("extreme-days ~/export.csv ~/days")
    assert "|2024-01-01|   21.75|" in capsys.readouterr().out

    for _ in range(2):
        run("clean-readings ~/export.csv ~/cleaned")
    run("load-full ~/cleaned ~/tables")
    stored_df = loading.get_or_create_readings_table(
        Warehouse(spark, f"{tmp_path}/tables")
    ).read()
    assert_rows(
        stored_df.select("room_id", "temp"), [("Hall\nEast", 22), ("Hall", 22)] * 10
    )
    rejected_csv = "".join(
        part.read_text() for part in tmp_path.glob("cleaned/_rejected/*.csv")
    )
    assert (
        "warm" in rejected_csv
        and "one too many" in rejected_csv
        and "East" not in rejected_csv
    )


def test_renamed_export_without_sequence_numbers_is_read_in_file_order(
    spark, tmp_path, run
):
    offers_dir = tmp_path / "store" / "Offers.json"
    offers_dir.mkdir(parents=True)
    for collection in COLLECTIONS:
        (offers_dir.parent / f"{collection.name}.json").touch()
    for name, product in [("1.json", "first"), ("2.json", "a later and longer copy")]:
        (offers_dir / name).write_text(
            json.dumps({"user_id": "u", "recommended_products": [product]})
        )
    run("refresh-warehouse ~/store ~/tables --collections recommendation_docs=Offers")
    with pytest.raises(EmptySourceError):
        run("refresh-warehouse ~/store ~/tables")
    warehouse = Warehouse(spark, f"{tmp_path}/tables")
    assert (
        warehouse.read("user_recommendations").first().recommended_products_list
        == "first"
    )
    run("refresh-warehouse ~/store ~/tables --allow-empty")
    assert warehouse.read("user_recommendations").isEmpty()


def test_stream_processes_landing_zone_and_terminates(spark, tmp_path, run, capsys):
    readings_df = frame(spark, "sensor_readings", [("r1", "Hall", None, 20, "In")])
    Inbox(spark, f"{tmp_path}/inbox").deliver("sensor_readings", readings_df)
    run("stream reading_alerts ~/inbox ~/tables")
    assert "no_history" in capsys.readouterr().out


def test_queries_run_by_name(spark, tmp_path, run):
    run(f"query extreme_days {sample_dir('sf0.001')} --output ~/result")
    assert spark.read.parquet(f"{tmp_path}/result").count() == 10
    with pytest.raises(SystemExit):
        run("query no_such_query ~")
