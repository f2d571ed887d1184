"""A JSON Lines export of events: loading it against its declared schema, and taking stock of it."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_distinct,
    array_join,
    col,
    count,
    inline,
    is_variant_null,
    lit,
    octet_length,
    replace,
    size,
    struct,
    transform,
    when,
    zip_with,
)

from loadstone.functions.json_values import (
    json_members,
    json_paths,
    json_type,
    shorten_numbers,
    with_parsed_json,
)
from loadstone.plans.files.sensor_uploads import IngestReport
from loadstone.session import cached, ensure_min_parallelism, materialize_with_metrics
from loadstone.sources.warehouse import TableSpec, Warehouse

log = logging.getLogger(__name__)

# Each declared column with the object and key that it comes from, and its type.
DECLARED_FIELDS = {
    "event_id": ("event", "event_id", "string"),
    "timestamp": ("event", "timestamp", "string"),
    "event_type": ("event", "event_type", "string"),
    "page": ("details", "page", "string"),
    "element": ("details", "element", "string"),
    "product_id": ("details", "product_id", "string"),
    "amount": ("details", "amount", "double"),
    "query": ("details", "query", "string"),
    "error_code": ("details", "code", "int"),
}
# The JSON types that each declared type accepts, besides null.
ACCEPTED_JSON_TYPES = {
    "string": ["string"],
    "double": ["integer", "number"],
    "int": ["integer"],
}
# The parser refuses numbers of over 1,000 digits. No double depends on more than these.
DOUBLE_DIGITS = 330

EXPORTED_EVENTS = TableSpec(
    "exported_events",
    ", ".join(
        [
            "line_id bigint",
            *(f"{name} {to}" for name, (*_, to) in DECLARED_FIELDS.items()),
        ]
    ),
)
QUARANTINE = TableSpec(
    "exported_events_quarantine", "line_id bigint, verdict string, line string"
)


def validate_lines(lines: DataFrame) -> DataFrame:
    """Every line with its ``verdict``, and for an ``ok`` line its declared fields.

    A ``malformed`` line is not exactly one JSON object. ``bad_type`` means that a known key holds
    the wrong JSON type, such as a quoted number. Unknown keys are ignored.
    """
    members = array(*(col(parent)[key] for parent, key, _ in DECLARED_FIELDS.values()))
    accepted = lit([ACCEPTED_JSON_TYPES[to] for *_, to in DECLARED_FIELDS.values()])
    fitting = zip_with(
        "members",
        accepted,
        lambda member, types: when(_has_json_type(member, types), member),
    )
    values = {
        name: col("fitting")[place].try_cast(to)
        for place, (name, (*_, to)) in enumerate(DECLARED_FIELDS.items())
    }
    given = size(
        F.filter(array_append("members", col("event")["details"]), _is_non_null)
    )
    taken = sum(col(name).isNotNull().cast("int") for name in (*values, "details"))
    verdict = when(col("event").isNull(), "malformed").when(taken < given, "bad_type")
    if_ok = (when(col("verdict") == "ok", col(name)).alias(name) for name in values)
    readable = ensure_min_parallelism(lines).withColumn(
        "document", shorten_numbers("line", DOUBLE_DIGITS)
    )
    return (
        with_parsed_json(readable, "document", "document")
        .withColumn("event", json_members("document"))
        .withColumn("details", json_members(col("event")["details"]))
        .withColumn("members", members)
        .withColumn("fitting", fitting)
        .withColumns(values)
        .withColumn("verdict", verdict.otherwise("ok"))
        .select("line_id", "verdict", *if_ok, "line")
    )


def ingest(lines: DataFrame, warehouse: Warehouse) -> IngestReport:
    """Replace ``exported_events`` by the good lines and its quarantine by the others, as text."""
    is_ok = col("verdict") == "ok"
    with cached(
        validate_lines(lines).withColumn("line", when(~is_ok, col("line")))
    ) as checked:
        report = IngestReport(
            warehouse.table(EXPORTED_EVENTS).replace(checked.where(is_ok))["rows"],
            warehouse.table(QUARANTINE).replace(checked.where(~is_ok))["rows"],
        )
    log.info("ingested the event export: %s", report)
    return report


def with_json_members(lines: DataFrame, text: Column) -> DataFrame:
    """Add ``members``: the keys and values at any depth of each line that is one JSON object."""
    braces = octet_length("line") - octet_length(replace("line", lit("{"), lit("")))
    is_object = json_members("document").isNotNull()
    parsed = with_parsed_json(ensure_min_parallelism(lines), text, "document")
    return parsed.withColumn("members", when(is_object, json_paths("document", braces)))


def profile_fields(lines: DataFrame) -> DataFrame:
    """Every path and JSON type in the export, with the lines that have it and the first of them."""

    def sighting(path: Column, of_type: Column) -> Column:
        return struct(path.alias("path"), of_type.alias("json_type"))

    sightings = transform(
        "members",
        lambda each: sighting(array_join(each["keys"], "."), json_type(each["value"])),
    )
    # Every object line is also seen under a null path, which counts the lines in the same pass.
    whole_line = sighting(lit(None).cast("string"), lit("object"))
    census, counted = materialize_with_metrics(
        with_json_members(lines, shorten_numbers("line"))
        .select("line_id", inline(array_append(array_distinct(sightings), whole_line)))
        .groupBy("path", "json_type")
        .agg(count("*").alias("line_count"), F.min("line_id").alias("first_line_id")),
        lines=F.max("line_count"),
    )
    share = (col("line_count") / lit(counted["lines"])).alias("share")
    paths = census.where(col("path").isNotNull())
    return paths.select("path", "json_type", "line_count", share, "first_line_id")


def _is_non_null(member: Column) -> Column:
    return member.isNotNull() & ~is_variant_null(member)


def _has_json_type(member: Column, types: Column) -> Column:
    return array_contains(types, json_type(member))
