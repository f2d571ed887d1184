"""Full warehouse refresh, table previews and database export."""

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, lit, posexplode, struct, to_json

from loadstone.operators.checks import row_counts
from loadstone.plans.documents.marts import MARTS, Mart
from loadstone.plans.documents.replication import REPLICAS, Replica
from loadstone.session import run_concurrently
from loadstone.sources.documents import DocumentStore
from loadstone.sources.jdbc import Database
from loadstone.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def refresh(
    store: DocumentStore,
    warehouse: Warehouse,
    replicas: Sequence[Replica] = REPLICAS,
    marts: Sequence[Mart] = MARTS,
    allow_empty: bool = False,
) -> DataFrame:
    """Replicate the collections concurrently, build each mart once its source table is loaded,
    and return the row count of each table written.

    A failure in one collection does not stop the others. Every table is replaced atomically, so
    an interrupted or failed refresh is safe to rerun.
    """

    def refresh_replica(replica: Replica) -> list[str]:
        replica.replicate(store.read(replica.collection.name), warehouse, allow_empty)
        downstream_marts = [mart for mart in marts if mart.source is replica]
        for mart in downstream_marts:
            mart.rebuild(warehouse)
        return [replica.table.name, *(mart.name for mart in downstream_marts)]

    refreshed_tables = run_concurrently(
        warehouse.spark, [partial(refresh_replica, replica) for replica in replicas]
    )
    return row_counts(
        {name: warehouse.read(name) for names in refreshed_tables for name in names}
    )


def preview(
    warehouse: Warehouse, table_name: str, key: str, num_rows: int
) -> DataFrame:
    """Return up to ``num_rows`` arbitrary rows as JSON, numbered from 1, to spot-check a run."""
    df = warehouse.read(table_name)
    row_json = to_json(struct(*df.columns), {"ignoreNullFields": "false"})
    preview_rows = collect_list(
        struct(col(key).alias("row_key"), row_json.alias("row_json"))
    )
    return (
        df.limit(num_rows)
        .agg(preview_rows.alias("shown"))
        .select(posexplode("shown"))
        .select(
            lit(table_name).alias("table_name"),
            (col("pos") + 1).alias("row_no"),
            "col.*",
        )
    )


def export(warehouse: Warehouse, database: Database) -> dict[str, int]:
    """Reload the replicated tables in a relational database and swap in the marts.

    Returns the row count per table. A failure never leaves a mart partially written.
    """
    exported_counts = {
        spec.name: database.table(spec).replace(warehouse.read(spec.name))
        for spec in (replica.table for replica in REPLICAS)
    }
    exported_counts |= {
        mart.name: database.rebuild(mart.name, warehouse.read(mart.name))
        for mart in MARTS
    }
    log.info("exported the warehouse: %s", exported_counts)
    return exported_counts
