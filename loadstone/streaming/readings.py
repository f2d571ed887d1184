"""Streaming jobs for sensor readings. Batches may arrive in any order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, when, window

from loadstone.operators.joins import salted_join
from loadstone.operators.percentiles import TRIM_FRACTIONS, group_percentiles
from loadstone.plans.sensors.cleaning import (
    extreme_days_from_counts,
    filter_indoor,
    temperature_counts,
)
from loadstone.plans.sensors.rooms import get_readings_with_location
from loadstone.sources.batches import BatchTable, UpsertTable
from loadstone.sources.warehouse import TableSpec, Warehouse
from loadstone.streaming.job import ROCKSDB_STATE_SETTINGS, Inbox, StreamJob

READINGS = "sensor_readings"

RANKING = TableSpec(
    "live_extreme_days", "kind string, rank int, date date, avg_temp double"
)
ROOM_WINDOWS = TableSpec(
    "live_room_temperature",
    "room_id string, place string, window_start timestamp_ntz, readings bigint, min_temp int, "
    "max_temp int, mean_temp double",
)
ROOM_RANGES = TableSpec("room_ranges", "room_id string, p5 double, p95 double")
ALERTS = TableSpec(
    "reading_alerts",
    "id string, room_id string, noted_date string, temp int, alert string, p5 double, p95 double",
)


class ExtremeDays(StreamJob):
    """Rank the hottest and coldest days as new readings shift the percentile bounds.

    The state holds a count per day and temperature, so updated bounds can be applied to earlier
    readings without rescanning their files.
    """

    name = "extreme_days"
    output_mode = "complete"

    def stream(self) -> DataFrame:
        return temperature_counts(self.inbox.stream(READINGS))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.warehouse.table(RANKING).replace(extreme_days_from_counts(batch_df))

    def result(self) -> DataFrame:
        return self.warehouse.table(RANKING).read()


class RoomTemperature(StreamJob):
    """Aggregate temperatures per room and place over 24-hour windows sliding every six hours.

    Late data may arrive for any window, so there is no watermark and the state grows by four
    windows per room, place and day. It is therefore kept on disk in RocksDB.
    """

    name = "room_temperature"
    output_mode = "update"
    settings = ROCKSDB_STATE_SETTINGS

    def __init__(self, landing_zone: Inbox, warehouse: Warehouse) -> None:
        super().__init__(landing_zone, warehouse)
        self._windows = UpsertTable(
            warehouse, ROOM_WINDOWS, ["room_id", "place", "window_start"]
        )

    def stream(self) -> DataFrame:
        return (
            get_readings_with_location(self.inbox.stream(READINGS))
            .groupBy("room_id", "place", window("time", "24 hours", "6 hours"))
            .agg(
                count("*").alias("readings"),
                F.min("temp").alias("min_temp"),
                F.max("temp").alias("max_temp"),
                avg("temp").alias("mean_temp"),
            )
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._windows.write(
            batch_id, batch_df.withColumn("window_start", col("window.start"))
        )

    def result(self) -> DataFrame:
        return self._windows.read()

    def batch_tables(self) -> list[BatchTable]:
        return [self._windows]


class ReadingAlerts(StreamJob):
    """Alert on indoor readings outside their room's normal range or from rooms with no history."""

    name = "reading_alerts"

    def __init__(self, landing_zone: Inbox, warehouse: Warehouse) -> None:
        super().__init__(landing_zone, warehouse)
        self._ranges = warehouse.table(ROOM_RANGES)
        self._alerts = BatchTable(warehouse, ALERTS)

    def learn_ranges(self, history_df: DataFrame) -> None:
        """Store each room's historical 5th and 95th percentiles as its normal range."""
        self._ranges.replace(
            group_percentiles(
                history_df, ["room_id"], "temp", TRIM_FRACTIONS, few_values=True
            )
        )

    def stream(self) -> DataFrame:
        return filter_indoor(self.inbox.stream(READINGS)).where(col("temp").isNotNull())

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        alert = (
            when(col("p5").isNull(), "no_history")
            .when(col("temp") < col("p5"), "low")
            .when(col("temp") > col("p95"), "high")
        )
        joined_df = salted_join(batch_df, self._ranges.read(), ["room_id"], "left")
        self._alerts.write(
            batch_id, joined_df.withColumn("alert", alert).dropna(subset="alert")
        )

    def result(self) -> DataFrame:
        return self._alerts.read()

    def batch_tables(self) -> list[BatchTable]:
        return [self._alerts]
