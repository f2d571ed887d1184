"""Load cleaned readings into the date-partitioned table ``temperature_readings``.

All loads are idempotent: they can be interrupted at any point and rerun with the same result.
"""

import logging
from dataclasses import asdict, dataclass, replace
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_set,
    count,
    date_sub,
    desc,
    greatest,
    isnull,
    lit,
    when,
)

from loadstone.functions.numbers import sum_or_zero
from loadstone.operators.filters import TrailingWindow, trailing_window
from loadstone.operators.joins import salted_join
from loadstone.operators.reshape import union_by_name
from loadstone.plans.sensors.cleaning import CLEANED_SCHEMA
from loadstone.session import materialize, materialize_with_metrics
from loadstone.sources.jdbc import Database
from loadstone.sources.warehouse import PartitionedTable, Table, TableSpec, Warehouse

log = logging.getLogger(__name__)

RELOAD_DAYS = 3

READINGS = TableSpec("temperature_readings", CLEANED_SCHEMA)
# Merge staging table: the new contents of each affected date partition, plus a marker row per date.
PENDING_MERGE = TableSpec(
    "temperature_readings_pending_merge", f"{CLEANED_SCHEMA}, marker boolean"
)
LOAD_RUNS = TableSpec(
    "temperature_load_runs",
    "run_no bigint, max_date date, cutoff date, rows_before bigint, rows_deleted bigint, "
    "rows_loaded bigint, rows_after bigint",
)


@dataclass(frozen=True)
class LoadRun:
    """Run record for a trailing-window load. ``rows_loaded`` is None until the load completes."""

    run_no: int
    max_date: date | None
    cutoff: date | None
    rows_before: int | None
    rows_deleted: int
    rows_loaded: int | None = None
    rows_after: int | None = None

    def window(self) -> Column:
        """Return a predicate for the dates to reload; matches nothing if the source had no dates."""
        return col("date") >= lit(self.cutoff)


@dataclass(frozen=True)
class RangeLoadResult:
    """Counts of rows deleted and loaded by a date-range reload."""

    rows_deleted: int
    rows_loaded: int


@dataclass(frozen=True)
class MergeResult:
    """Row counts by merge outcome, and the ``outcome`` of each source ``id``."""

    kept: int
    replaced: int
    inserted: int
    outcomes: DataFrame


def get_or_create_readings_table(warehouse: Warehouse) -> PartitionedTable:
    """Return the readings table, creating it if it does not exist."""
    return warehouse.partitioned_table(READINGS, by="date")


def open_for_load(warehouse: Warehouse) -> PartitionedTable:
    """Return the readings table after completing any interrupted merge.

    Every load calls this first, so a pending merge cannot lose rows or overwrite a later load.
    """
    table = get_or_create_readings_table(warehouse)
    if warehouse.holds(PENDING_MERGE.name):
        _apply_pending_merge(table, warehouse.table(PENDING_MERGE))
    return table


def load_full(cleaned: DataFrame, warehouse: Warehouse) -> int:
    """Overwrite all rows, preserving the table definition, and return the loaded row count."""
    rows_loaded = open_for_load(warehouse).replace_where(cleaned, lit(True))
    log.info("full load of %s: %d rows", READINGS.name, rows_loaded)
    return rows_loaded


def begin_trailing_load(
    window: TrailingWindow, warehouse: Warehouse, audit: bool = False
) -> LoadRun:
    """Record a new run's cutoff and counts before modifying the table, or return an unfinished run.

    After an interruption, the run record is the only way to tell what was deleted.
    """
    runs = warehouse.table(LOAD_RUNS).read()
    last_run = runs.orderBy(desc("run_no"), desc("rows_loaded")).first()
    if last_run and last_run.rows_loaded is None:
        log.info(
            "resuming load %d from its stored cutoff %s",
            last_run.run_no,
            last_run.cutoff,
        )
        return LoadRun(**last_run.asDict())
    target = open_for_load(warehouse).read()
    run = LoadRun(
        last_run.run_no + 1 if last_run else 1,
        *window,
        rows_before=target.count() if audit else None,
        rows_deleted=target.where(col("date") >= lit(window.cutoff)).count(),
    )
    return _record_run(warehouse, run)


def load_trailing_days(
    cleaned: DataFrame,
    warehouse: Warehouse,
    days: int = RELOAD_DAYS,
    audit: bool = False,
) -> LoadRun:
    """Reload the table starting ``days`` before the source's latest date.

    All target rows on or after the cutoff are deleted, even those newer than the source's latest
    date. Older rows and rows with a null date are not scanned unless ``audit`` is set, which counts
    the whole table before and after the load.
    """
    return load_window(
        cleaned, warehouse, trailing_window(cleaned, "date", days), audit
    )


def load_window(
    cleaned: DataFrame,
    warehouse: Warehouse,
    window: TrailingWindow,
    audit: bool = False,
) -> LoadRun:
    """Reload a precomputed window, as in :func:`load_trailing_days`.

    An interrupted load is first resumed from its recorded cutoff. If that matches this window's
    cutoff, no further load runs.
    """
    table = open_for_load(warehouse)
    while True:
        run = begin_trailing_load(window, warehouse, audit)
        rows_loaded = table.replace_where(cleaned, run.window())
        rows_after = table.read().count() if audit else None
        completed_run = _record_run(
            warehouse, replace(run, rows_loaded=rows_loaded, rows_after=rows_after)
        )
        log.info("trailing load of %s: %s", READINGS.name, completed_run)
        if run.cutoff == window.cutoff:
            return completed_run


def load_trailing_days_to_database(
    cleaned: DataFrame, database: Database, days: int = RELOAD_DAYS
) -> RangeLoadResult:
    """Reload the readings table of a relational database, as in :func:`load_trailing_days`."""
    table = database.table(READINGS)
    cutoff = trailing_window(cleaned, "date", days).cutoff
    result = (
        RangeLoadResult(*table.replace_from(cleaned, "date", cutoff))
        if cutoff
        else RangeLoadResult(0, 0)
    )
    log.info("trailing load of %s from %s: %s", READINGS.name, cutoff, result)
    return result


def backfill(
    cleaned: DataFrame, warehouse: Warehouse, first: date, last: date
) -> RangeLoadResult:
    """Reload dates ``first`` to ``last`` inclusive, clearing any that are not in the source."""
    if first > last:
        raise ValueError(f"the first day {first} is after the last day {last}")
    table = open_for_load(warehouse)
    in_range = col("date").between(first, last)
    result = RangeLoadResult(
        table.read().where(in_range).count(), table.replace_where(cleaned, in_range)
    )
    log.info("backfill of %s from %s to %s: %s", READINGS.name, first, last, result)
    return result


def merge(cleaned: DataFrame, warehouse: Warehouse) -> MergeResult:
    """Upsert readings by id, rewriting only the affected date partitions.

    Source rows with a null id are skipped and exact duplicates are removed. Distinct rows that
    share an id are all retained, because the export has no ordering to deduplicate by.

    The affected partitions contain rows that exist only in the target, so their new contents are
    staged before any is overwritten. If interrupted, the next load of any kind completes the merge.
    """
    table = open_for_load(warehouse)
    staging_table = warehouse.table(PENDING_MERGE)
    target = table.read()
    source = materialize(cleaned.where(col("id").isNotNull()).distinct())
    classified_ids, metrics = materialize_with_metrics(
        _classify_incoming_ids(source, target),
        days=collect_set("date"),
        undated=bool_or(col("date").isNull()),
        superseded=sum_or_zero("stored"),
        replaced=sum_or_zero(when(col("outcome") == "replaced", col("arriving"))),
        inserted=sum_or_zero(when(col("outcome") == "inserted", col("arriving"))),
    )
    is_affected = _date_in(
        [*metrics["days"], None] if metrics["undated"] else metrics["days"]
    )
    outcomes = classified_ids.select("id", "outcome").distinct()
    counts = (
        target.count() - metrics["superseded"],
        metrics["replaced"],
        metrics["inserted"],
    )

    unchanged = salted_join(
        target.where(is_affected), classified_ids.select("id"), ["id"], "left_anti"
    )
    markers = classified_ids.select("date", lit(True).alias("marker")).distinct()
    staging_table.replace(union_by_name([unchanged, source, markers]))
    _apply_pending_merge(table, staging_table)
    log.info("merge into %s: %d kept, %d replaced, %d inserted", READINGS.name, *counts)
    return MergeResult(*counts, outcomes)


def compute_drift(
    cleaned: DataFrame, target: DataFrame, days: int = RELOAD_DAYS
) -> DataFrame:
    """Compare source and target by date. Differences outside ``in_window`` need a backfill.

    Rows match when all columns are equal, and duplicates are matched one-to-one.
    """
    combined = union_by_name(
        [cleaned.withColumn("source", lit(1)), target.withColumn("target", lit(1))]
    )
    row_counts = combined.groupBy(*target.columns).agg(
        count("source").alias("source"), count("target").alias("target")
    )
    count_diff = col("source") - col("target")
    daily, metrics = materialize_with_metrics(
        row_counts.groupBy("date").agg(
            F.sum("source").alias("source_rows"),
            F.sum("target").alias("target_rows"),
            F.sum(greatest(count_diff, lit(0))).alias("missing_rows"),
            F.sum(greatest(-count_diff, lit(0))).alias("surplus_rows"),
        ),
        max_date=F.max(when(col("source_rows") > 0, col("date"))),
    )
    in_window = col("date") >= date_sub(lit(metrics["max_date"]), days)
    return daily.withColumn("in_window", in_window.eqNullSafe(True))


def _apply_pending_merge(table: PartitionedTable, staging_table: Table) -> None:
    staged = staging_table.read()
    if days := [day for (day,) in staged.where("marker").select("date").collect()]:
        table.replace_where(staged.where(isnull("marker")), _date_in(days))
        staging_table.replace(staged.limit(0))


def _date_in(days: list[date | None]) -> Column:
    return col("date").isin(days) | (isnull("date") & lit(None in days))


def _classify_incoming_ids(source: DataFrame, target: DataFrame) -> DataFrame:
    """Count ``arriving`` and ``stored`` rows per source id and date, and add the id's ``outcome``."""
    tagged_dfs = source.withColumn("arriving", lit(1)), target.withColumn(
        "stored", lit(1)
    )

    def id_exists_in(side: str) -> Column:
        return F.max(side).over(Window.partitionBy("id")) > 0

    outcome = when(id_exists_in("stored"), "replaced").otherwise("inserted")
    return (
        union_by_name(tagged_dfs)
        .groupBy("id", "date")
        .agg(count("arriving").alias("arriving"), count("stored").alias("stored"))
        .withColumn("outcome", when(id_exists_in("arriving"), outcome))
        .where(col("outcome").isNotNull())
    )


def _record_run(warehouse: Warehouse, run: LoadRun) -> LoadRun:
    values = (lit(value).alias(name) for name, value in asdict(run).items())
    warehouse.table(LOAD_RUNS).append(
        warehouse.spark.range(1, numPartitions=1).select(*values)
    )
    return run
