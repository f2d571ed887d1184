"""Test that file jobs match Python's XML, JSON and CSV parsers and quarantine rejected input."""

import csv
import json
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from pathlib import Path
from statistics import fmean
from xml.etree import ElementTree

import pytest

from loadstone.plans.basics import rows as row_basics
from loadstone.plans.basics import storage, values
from loadstone.plans.files import event_export, nutrition, pets, queries, sensor_uploads
from loadstone.plans.files.evolving_events import EvolvingEventsTable, Field
from loadstone.plans.files.flat_output import FlatteningReport, write_flattened
from loadstone.plans.files.sensor_uploads import IngestReport
from tests.support import assert_rows, frame, reopen_warehouse, read_stored_rows

# The inline files and lines below are synthetic test data; some are intentionally malformed.

INVALID = object()
NUTRIENTS = [
    "total-fat",
    "saturated-fat",
    "cholesterol",
    "sodium",
    "carb",
    "fiber",
    "protein",
]
JSON_TYPES = {
    str: "string",
    int: "integer",
    float: "number",
    bool: "boolean",
    type(None): "null",
    dict: "object",
    list: "array",
}


def read_xml_roots(data_dir: str) -> Iterator[tuple[int, ElementTree.Element | None]]:
    for row in read_stored_rows(data_dir, "nutrition_files"):
        try:
            yield row["file_id"], ElementTree.fromstring(row["body"] or "")
        except ElementTree.ParseError:
            yield row["file_id"], None


def read_xml_foods(data_dir: str) -> list[tuple[int, ElementTree.Element]]:
    roots = [
        (file_id, root)
        for file_id, root in read_xml_roots(data_dir)
        if root is not None
    ]
    return [
        (file_id, child)
        for file_id, root in roots
        for child in root
        if child.tag == "food"
    ]


def text(element: ElementTree.Element, path: str) -> str:
    return element.findtext(path, "").strip()


def get_attribute(element: ElementTree.Element, tag: str, name: str) -> str:
    return next(
        (child.get(name, "") for child in element if child.tag == tag), ""
    ).strip()


def get_number(element: ElementTree.Element, path: str) -> float | None:
    return parse_quantity(text(element, path))


def parse_quantity(raw_value: str) -> float | None:
    return float(raw_value) if re.fullmatch(r"[0-9]+(\.[0-9]+)?", raw_value) else None


def parse_strict_json(body: str | None) -> object:
    try:
        return json.loads(body or "", parse_constant=int)
    except ValueError:
        return INVALID


def parse_pet_items(body: str | None) -> list | None:
    document = parse_strict_json(body)
    items = document.get("pets") if isinstance(document, dict) else None
    return items if isinstance(items, list) else None


def read_pet_objects(data_dir: str) -> list[tuple[int, dict]]:
    return [
        (row["file_id"], pet)
        for row in read_stored_rows(data_dir, "pet_files")
        for pet in parse_pet_items(row["body"]) or []
        if isinstance(pet, dict)
    ]


def get_pet_text(pet: dict, key: str) -> str:
    return "" if pet.get(key) is None else str(pet[key])


def get_pet_foods(pet: dict) -> list[str]:
    foods = pet.get("favFoods")
    return (
        [food for food in foods if isinstance(food, str)]
        if isinstance(foods, list)
        else []
    )


def parse_csv_fields(line: str) -> list[str] | None:
    first, *rest = csv.reader([line, "end"])
    return first if rest else None


def read_csv_files(data_dir: str) -> Iterator[tuple[int, str, list[tuple[int, str]]]]:
    for row in read_stored_rows(data_dir, "sensor_files"):
        lines = [
            pair
            for pair in enumerate(re.split("\r?\n", row["body"] or ""), 1)
            if pair[1]
        ]
        if lines:
            yield row["file_id"], lines[0][1], lines[1:]


def parse_csv_record(header_line: str, line: str) -> dict[str, str] | None:
    header = parse_csv_fields(header_line)
    fields = parse_csv_fields(line)
    return (
        dict(zip(header, fields))
        if header and fields and len(header) == len(fields)
        else None
    )


def walk_json_fields(
    document: dict, parents: tuple = ()
) -> Iterator[tuple[tuple[str, ...], object]]:
    for key, value in document.items():
        yield (*parents, key), value
        if isinstance(value, dict):
            yield from walk_json_fields(value, (*parents, key))


def read_exported_events(data_dir: str) -> dict[int, dict]:
    lines = read_stored_rows(data_dir, "event_lines")
    parsed = {row["line_id"]: parse_strict_json(row["line"]) for row in lines}
    return {
        line_id: event for line_id, event in parsed.items() if isinstance(event, dict)
    }


def test_flatten_nutrition(spark, data_dir):
    expected = [
        (
            *(text(food, tag) for tag in ("name", "mfr", "serving")),
            get_attribute(food, "serving", "units"),
            get_attribute(food, "calories", "total"),
            get_attribute(food, "calories", "fat"),
            *(text(food, tag) for tag in NUTRIENTS),
            *(text(food, f"vitamins[1]/{tag}") for tag in ("a", "c")),
            *(text(food, f"minerals[1]/{tag}") for tag in ("ca", "fe")),
        )
        for _, food in read_xml_foods(data_dir)
    ]
    assert_rows(queries.flatten_nutrition(spark, data_dir), expected)


def test_xml_scan_and_field_extraction(spark, data_dir):
    foods = read_xml_foods(data_dir)
    counts = Counter(file_id for file_id, _ in foods)
    assert_rows(
        storage.scan_xml(spark, data_dir),
        [
            (file_id, False, None) if root is None else (file_id, True, counts[file_id])
            for file_id, root in read_xml_roots(data_dir)
        ],
    )
    assert_rows(
        values.xml_text(spark, data_dir),
        [
            (file_id, text(food, "name"), text(food, "vitamins[1]/a"))
            for file_id, food in foods
        ],
    )
    assert_rows(
        values.xml_attribute(spark, data_dir),
        [
            (
                file_id,
                get_attribute(food, "serving", "units"),
                get_attribute(food, "calories", "fat"),
            )
            for file_id, food in foods
        ],
    )


def test_food_daily_value_shares(spark, data_dir):
    expected = []
    for file_id, root in read_xml_roots(data_dir):
        for food_no, food in enumerate([] if root is None else root.findall("food"), 1):
            for tag in NUTRIENTS:
                amount = get_number(food, tag)
                daily = get_number(root, f"daily-values[1]/{tag}")
                percent = 100 * amount / daily if amount is not None and daily else None
                expected.append(
                    (file_id, food_no, tag, text(food, "name"), amount, daily, percent)
                )
    assert_rows(queries.food_daily_value_shares(spark, data_dir), expected)


def test_maker_nutrition_summary(spark, data_dir):
    def mean(numbers):
        non_null = [value for value in numbers if value is not None]
        return fmean(non_null) if non_null else None

    foods_by_maker = defaultdict(list)
    for _, food in read_xml_foods(data_dir):
        foods_by_maker[text(food, "mfr")].append(food)
    expected = []
    for maker, foods in foods_by_maker.items():
        calories = [
            parse_quantity(get_attribute(food, "calories", "total")) for food in foods
        ]
        max_calories = max(
            (value for value in calories if value is not None), default=None
        )
        top_foods = [
            text(f, "name")
            for f, value in zip(foods, calories)
            if value == max_calories
        ]
        means = [
            mean(get_number(food, tag) for food in foods)
            for tag in ("sodium", "protein")
        ]
        top_food = None if max_calories is None else min(top_foods)
        expected.append(
            (maker, len(foods), mean(calories), max_calories, *means, top_food)
        )
    assert_rows(queries.maker_nutrition_summary(spark, data_dir), expected)


def test_flatten_pets(spark, data_dir):
    keys = ["name", "species", "birthYear", "photo"]
    expected = [
        (*(get_pet_text(pet, key) for key in keys), ";".join(get_pet_foods(pet)))
        for _, pet in read_pet_objects(data_dir)
    ]
    assert_rows(queries.flatten_pets(spark, data_dir), expected)


def test_json_scan_explode_and_field_defaults(spark, data_dir):
    expected_files, expected_items = [], []
    for file_id, body in (
        row.values() for row in read_stored_rows(data_dir, "pet_files")
    ):
        pet_items = parse_pet_items(body)
        item_count = None if pet_items is None else len(pet_items)
        expected_files.append(
            (file_id, JSON_TYPES.get(type(parse_strict_json(body))), item_count)
        )
        for position, pet in enumerate(pet_items or []):
            name = pet.get("name") if isinstance(pet, dict) else None
            expected_items.append(
                (file_id, position, name if isinstance(name, str) else None)
            )
    assert_rows(storage.scan_json(spark, data_dir), expected_files)
    assert_rows(row_basics.explode_records(spark, data_dir), expected_items)
    assert_rows(
        values.json_field_default(spark, data_dir),
        [
            (file_id, get_pet_text(pet, "birthYear"), get_pet_text(pet, "photo"))
            for file_id, pet in read_pet_objects(data_dir)
        ],
    )


def test_pet_favourite_foods(spark, data_dir):
    counts_by_species = defaultdict(Counter)
    for _, pet in read_pet_objects(data_dir):
        if isinstance(pet.get("species"), str) and pet["species"].strip():
            foods = {food.strip().lower() for food in get_pet_foods(pet)} - {""}
            counts_by_species[pet["species"].strip().lower()].update(foods)
    expected = [
        (species, rank, food, counts[food])
        for species, counts in counts_by_species.items()
        for rank, food in enumerate(
            sorted(sorted(counts), key=counts.get, reverse=True)[:5], 1
        )
    ]
    assert_rows(queries.pet_favourite_foods(spark, data_dir), expected)


def test_ingest_sensor_csv(spark, data_dir):
    def validate_record(record):
        if record is None:
            return "bad_shape", *[None] * 5
        temp = record.get("temp")
        if temp and not (
            re.fullmatch("[+-]?[0-9]+", temp) and -(2**31) <= int(temp) < 2**31
        ):
            return "bad_temp", *[None] * 5
        strings = [
            record.get(name) or None for name in ("id", "room_id/id", "noted_date")
        ]
        return "ok", *strings, int(temp) if temp else None, record.get("out/in") or None

    expected = [
        (file_id, line_no, *validate_record(parse_csv_record(header, line)))
        for file_id, header, lines in read_csv_files(data_dir)
        for line_no, line in lines
    ]
    assert_rows(queries.ingest_sensor_csv(spark, data_dir), expected)


def test_infer_csv_types(spark, data_dir):
    patterns = {
        "empty": "",
        "integer": "[+-]?[0-9]{1,18}",
        "decimal": r"[+-]?[0-9]+\.[0-9]+",
        "text": ".*",
    }
    counts = defaultdict(Counter)
    for _, header, lines in read_csv_files(data_dir):
        for name in set(parse_csv_fields(header) or []):
            counts[name]["files"] += 1
        for record in (
            parse_csv_record(header, line) or {} for _, line in lines if line != header
        ):
            for name, value in record.items():
                counts[name][
                    next(
                        k for k, regex in patterns.items() if re.fullmatch(regex, value)
                    )
                ] += 1

    def infer_type(type_counts):
        if type_counts["text"] or not type_counts["integer"] + type_counts["decimal"]:
            return "string"
        return "double" if type_counts["decimal"] else "bigint"

    expected = [
        (
            name,
            *(type_counts[key] for key in ("files", *patterns)),
            infer_type(type_counts),
        )
        for name, type_counts in counts.items()
    ]
    assert_rows(queries.infer_csv_types(spark, data_dir), expected)


def test_ingest_event_export(spark, data_dir):
    def validate_event(event):
        if not isinstance(event, dict):
            return "malformed", *[None] * 9
        details = {} if event.get("details") is None else event["details"]
        if not isinstance(details, dict):
            return "bad_type", *[None] * 9
        strings = [event.get(key) for key in ("event_id", "timestamp", "event_type")]
        strings += [
            details.get(key) for key in ("page", "element", "product_id", "query")
        ]
        amount = details.get("amount")
        code = details.get("code")
        if (
            any(type(value) not in (str, type(None)) for value in strings)
            or type(amount) not in (int, float, type(None))
            or not (code is None or (type(code) is int and -(2**31) <= code < 2**31))
        ):
            return "bad_type", *[None] * 9
        return (
            "ok",
            *strings[:6],
            None if amount is None else float(amount),
            strings[6],
            code,
        )

    lines = read_stored_rows(data_dir, "event_lines")
    expected = [
        (row["line_id"], *validate_event(parse_strict_json(row["line"])))
        for row in lines
    ]
    assert_rows(queries.ingest_event_export(spark, data_dir), expected)


def test_export_field_census(spark, data_dir):
    events = read_exported_events(data_dir)
    line_ids = defaultdict(set)
    for line_id, event in events.items():
        for keys, value in walk_json_fields(event):
            line_ids[".".join(keys), JSON_TYPES[type(value)]].add(line_id)
    expected = [
        (*key, len(ids), len(ids) / len(events), min(ids))
        for key, ids in line_ids.items()
    ]
    assert_rows(queries.export_field_census(spark, data_dir), expected)


def test_schema_evolution_preserves_all_json_object_values(spark, data_dir):
    events = read_exported_events(data_dir)
    stored_rows = queries.evolve_event_table(spark, data_dir).collect()
    assert sorted(row.line_id for row in stored_rows) == sorted(events)
    for row in stored_rows:
        expected = {
            Field(keys, "string").name: value
            for keys, value in walk_json_fields(events[row.line_id])
            if value is not None and not isinstance(value, dict)
        }
        non_null = {
            name: value for name, value in row.asDict().items() if value is not None
        }
        assert set(non_null) == {"line_id", *expected}
        for name, value in expected.items():
            is_json_encoded = isinstance(row[name], str) and not isinstance(value, str)
            actual = json.loads(row[name]) if is_json_encoded else row[name]
            assert actual == (
                pytest.approx(value) if type(value) in (int, float) else value
            )


def test_schema_evolution_adds_columns_and_widens_types_across_restarts(
    spark, warehouse
):
    def append(line_id, line):
        events = EvolvingEventsTable(reopen_warehouse(warehouse))
        events.append(frame(spark, "event_lines", [(line_id, line)]))
        return events

    assert append(1, '{"n": 1}').read().dtypes == [
        ("line_id", "bigint"),
        ("n", "bigint"),
    ]
    widened_df = append(2, '{"n": 2.5, "app": {"beta": true}}').read()
    assert widened_df.dtypes[1:] == [("app__beta", "boolean"), ("n", "double")]
    append(3, "not json")
    append(4, '{"n": "many"}')
    events = append(4, '{"n": "many"}')
    assert_rows(events.read(), [(1, None, "1"), (2, True, "2.5"), (4, None, "many")])
    assert_rows(events.quarantine.read(), [(3, "not json")])


def test_wide_record_stores_new_keys_in_overflow_map(spark, warehouse):
    wide_record = {"n": 2} | {f"key{number}": number for number in range(5000)}
    lines = enumerate(['{"n": 1, "none": {}}', json.dumps(wide_record), '{"n": 3}'], 1)
    events = EvolvingEventsTable(warehouse)
    events.append(frame(spark, "event_lines", lines))
    assert events.read().columns == ["line_id", "n", "none", "_other_values"]
    first, second, third = events.read().orderBy("line_id").collect()
    assert (first[:], second.n, third.n) == ((1, 1, None, {}), 2, 3)
    overflow = {
        json.loads(x)["keys"][0]: int(value)
        for x, value in second._other_values.items()
    }
    assert overflow | {"n": 2} == wide_record


def test_large_json_numbers_keep_precision_and_pass_validation(spark, warehouse):
    digits = "1234567890" * 4
    body = f'{{"pets": [{{"name": "a\\": {digits}, ", "birthYear" : {digits}}}]}}'
    pet_row = pets.flatten_files(frame(spark, "pet_files", [(1, body)])).first().rows[0]
    assert (pet_row.name, pet_row.birthYear) == (f'a": {digits}, ', digits)

    line = f'{{"event_id": "e", "big": -{digits[:25]}, "huge": {digits * 30}}}'
    lines_df = frame(spark, "event_lines", [(1, line)])
    assert event_export.validate_lines(lines_df).first().verdict == "ok"
    events = EvolvingEventsTable(warehouse)
    events.append(lines_df)
    assert_rows(events.read(), [(1, f"-{digits[:25]}", "e", digits * 30)])


def test_write_flattened_uses_minimal_quoting_and_quarantines_malformed_files(
    spark, tmp_path
):
    # The second body is intentionally truncated.
    bodies = [
        (1, '{"pets": [{"name": " Rex, \\"Jr\\"", "species": " Dog "}]}'),
        (2, '{"pets": ['),
    ]
    files_df = frame(spark, "pet_files", bodies)
    for _ in range(2):
        assert write_flattened(
            pets.flatten_files(files_df), str(tmp_path)
        ) == FlatteningReport(1, 1)
    part_files = Path(tmp_path, "rows").glob("*.csv")
    lines = {line for part in part_files for line in part.read_text().splitlines()}
    assert lines == {"name,species,birthYear,photo,favFoods", '" Rex, ""Jr""", Dog ,,,'}
    assert_rows(spark.read.parquet(f"{tmp_path}/rejected"), bodies[1:])


def test_xml_never_reads_external_entities(spark, tmp_path):
    secret_file = tmp_path / "private.txt"
    secret_file.write_text("made up for the test")
    entity = f'<!DOCTYPE n [<!ENTITY e SYSTEM "{secret_file.as_uri()}">]>'
    body = f"{entity}<n><food><name>&e;</name></food></n>"
    assert_rows(
        nutrition.extract_foods(frame(spark, "nutrition_files", [(1, body)])), []
    )


def test_sensor_upload_ingestion_is_idempotent(spark, warehouse):
    first = (1, "id,temp\na,20\nb,warm\n")
    second = (2, "temp,id\n21,c\n")
    first_file_df = frame(spark, "sensor_files", [first])
    assert sensor_uploads.ingest(first_file_df, warehouse) == IngestReport(1, 1)
    all_files_df = frame(spark, "sensor_files", [first, second])
    assert sensor_uploads.ingest(
        all_files_df, reopen_warehouse(warehouse)
    ) == IngestReport(1, 0)
    assert sensor_uploads.ingest(all_files_df, warehouse) == IngestReport(0, 0)
    assert_rows(
        warehouse.read("sensor_uploads").select("id", "temp"), [("a", 20), ("c", 21)]
    )
    assert_rows(
        warehouse.read("sensor_uploads_quarantine"), [(1, 3, "bad_temp", "b,warm")]
    )


def test_event_quarantine_stores_raw_line_and_rejection_reason(spark, warehouse):
    lines_df = frame(
        spark, "event_lines", [(1, "{}"), (2, '{"event_id": 2}'), (3, "{")]
    )
    assert event_export.ingest(lines_df, warehouse) == IngestReport(1, 2)
    assert_rows(
        warehouse.read("exported_events_quarantine"),
        [(2, "bad_type", '{"event_id": 2}'), (3, "malformed", "{")],
    )
