"""Track the changes applied to each key, so that a stale change never overwrites a newer one."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewmart.operators.changes import latest_changes
from reviewmart.sources.scratch import ScratchSpace
from reviewmart.sources.table import SINGLE_PARTITION, Table
from reviewmart.sources.warehouse import Warehouse


def get_ledger_table(table: Table, key: str) -> Table:
    """Return the ledger of changes applied to a table, including those that deleted their key.

    The ledger is stored in a hidden folder under the first layer that received the changes, so
    rebuilding that layer resets it.
    """
    columns = {key: "string", "changed_at": "timestamp_ntz", "change_id": "bigint"}
    return Table(
        table.layer, f"{table.name}/_ledger/applied", columns, SINGLE_PARTITION
    )


@contextmanager
def pending_changes(
    warehouse: Warehouse, table: Table, key: str, feed: DataFrame
) -> Iterator[DataFrame]:
    """Yield the latest change per key, unless it or a newer one has already been applied.

    Changes are recorded in the ledger only after the ``with`` block succeeds. If it fails, the
    next run receives the same changes, so the block must be idempotent.
    """
    ledger = get_ledger_table(table, key)
    changes = latest_changes(feed.filter(F.isnotnull(key)), [key])
    if warehouse.has(ledger):
        version = F.struct("changed_at", "change_id")
        applied_versions = (
            warehouse.read(ledger).select(key, version).toDF("seen_key", "seen")
        )
        is_stale = (F.col(key) == F.col("seen_key")) & (version <= F.col("seen"))
        changes = changes.join(applied_versions, is_stale, "left_anti")

    with ScratchSpace(warehouse.spark, "changes") as scratch:
        pending = scratch.save(changes).rows
        yield pending
        write_ledger = warehouse.append if warehouse.has(ledger) else warehouse.replace
        write_ledger(ledger, pending.select(*ledger.columns))
