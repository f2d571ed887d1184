"""Incremental appends and upserts for replicated tables."""

import logging
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, struct

from loadstone.plans.documents.collections import TICKETS
from loadstone.plans.documents.replication import SUPPORT_TICKETS, Replica
from loadstone.session import materialize, run_concurrently
from loadstone.sources.batches import BATCHES_PER_COMPACTION, UpsertTable
from loadstone.sources.warehouse import TableSpec, Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class UpsertResult:
    """Result of one batch. ``changes`` holds each upserted row and its ``previous`` version."""

    inserted: int
    updated: int
    changes: DataFrame


def get_append_table_spec(replica: Replica) -> TableSpec:
    """Return the target spec for :func:`append_new_documents`: replica columns plus ``doc_seq``."""
    spec = replica.table
    return replace(
        spec, name=f"{spec.name}_appended", columns=f"{spec.columns}, doc_seq bigint"
    )


def append_new_documents(
    replica: Replica, documents: DataFrame, warehouse: Warehouse
) -> int:
    """Append documents above the high-water mark whose keys are new, and return the row count.

    The watermark is the highest ``doc_seq`` processed and advances only after the append. If the
    job stops in between, the next run rereads the same documents and skips the existing keys.
    """
    spec = get_append_table_spec(replica)
    watermark_table = warehouse.table(TableSpec(f"{spec.name}_mark", "doc_seq bigint"))
    last_watermark = watermark_table.read().first()
    batch_df = (
        documents.where(col("doc_seq") > last_watermark.doc_seq)
        if last_watermark
        else documents
    )
    watermark = batch_df.agg(F.max("doc_seq")).first()[0]
    if watermark is None:
        return 0

    batch_df = batch_df.where(col("doc_seq") <= watermark)
    metrics, _ = run_concurrently(
        warehouse.spark,
        [
            lambda: warehouse.table(spec).append_new(
                replica.first_rows(batch_df), spec.key
            ),
            lambda: _quarantine_null_keys(replica, batch_df, warehouse, spec.name),
        ],
    )
    watermark_table.replace(
        warehouse.spark.range(1, numPartitions=1).select(
            lit(watermark).alias("doc_seq")
        )
    )
    log.info(
        "appended %d rows to %s, up to doc_seq %d",
        metrics["rows"],
        spec.name,
        watermark,
    )
    return metrics["rows"]


class LatestTicketsTable:
    """A table of each ticket's latest state. Batches can be upserted in any order."""

    def __init__(
        self, warehouse: Warehouse, name: str = "support_tickets_latest"
    ) -> None:
        spec = TableSpec(name, f"{SUPPORT_TICKETS.table.columns}, doc_seq bigint")
        self._warehouse = warehouse
        self._name = name
        self.table = UpsertTable(warehouse, spec, [TICKETS.key])

    def upsert(self, documents: DataFrame, batch_id: int | None = None) -> UpsertResult:
        """Insert new tickets and update those for which the batch has a newer version.

        An older version never overwrites a newer one, so replaying a batch is idempotent.
        """
        if batch_id is None:
            batch_id = self.table.next_batch_id()
            if (batch_id + 1) % BATCHES_PER_COMPACTION == 0:
                self.table.compact()
        incoming_df = materialize(
            TICKETS.keep_latest(SUPPORT_TICKETS.flat_versions(documents))
        )
        existing_df = self.table.lookup(
            incoming_df.select(TICKETS.key), before=batch_id
        )
        previous_df = existing_df.select(
            TICKETS.key, struct(*existing_df.columns).alias("previous")
        )

        is_new = col("previous").isNull()
        is_newer = struct("updated_at", "doc_seq") > struct(
            "previous.updated_at", "previous.doc_seq"
        )
        changes_df = materialize(
            incoming_df.join(previous_df, TICKETS.key, "left").where(is_new | is_newer)
        )
        metrics, _ = run_concurrently(
            self._warehouse.spark,
            [
                lambda: self.table.write(
                    batch_id, changes_df, inserted=count_if(is_new)
                ),
                lambda: _quarantine_null_keys(
                    SUPPORT_TICKETS, documents, self._warehouse, self._name
                ),
            ],
        )
        result = UpsertResult(
            metrics["inserted"], metrics["rows"] - metrics["inserted"], changes_df
        )
        log.info(
            "%s: %d inserted, %d updated", self._name, result.inserted, result.updated
        )
        return result


def _quarantine_null_keys(
    replica: Replica, documents: DataFrame, warehouse: Warehouse, table_name: str
) -> None:
    quarantine_table = warehouse.table(replica.collection.unkeyed_table(table_name))
    quarantine_table.append_new(replica.collection.unkeyed(documents), "doc_seq")
