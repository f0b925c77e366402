"""Incremental aggregates stored in tables instead of streaming state. Each batch rewrites only the affected keys."""

from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleettrail.functions import geo, speeds
from fleettrail.jobs import loading
from fleettrail.jobs.warehouse import Warehouse
from fleettrail.operators.spreading import lookup
from fleettrail.operators.validation import DEFAULT_LIMITS, PingLimits
from fleettrail.session import cached
from fleettrail.sinks.tables import Table
from fleettrail.streaming import runner, subscribers

EXACT_SUM_TYPE = "decimal(38, 16)"
"""Decimal sums are exact, so retracting a value leaves no rounding error."""


def merge_into(
    table: Table,
    deltas: DataFrame,
    aggregate: Callable[[DataFrame], DataFrame],
    label: str,
) -> None:
    """Merge ``deltas`` with the table's matching rows and upsert them. ``aggregate`` must return one row per key."""
    if not table.labels():
        table.upsert(aggregate(deltas), label)
        return
    with cached(aggregate(deltas)) as updates:
        partitions = (
            table.partition_by
            and updates.selectExpr(
                f"collect_set(string({table.partition_by}))"
            ).first()[0]
        )
        existing = lookup(
            table.read(partitions), updates.select(*table.key), table.key, "left_semi"
        )
        table.upsert(aggregate(updates.unionByName(existing)), label)


class FactRollup(ABC):
    """Incremental sums over facts with plausible speeds.

    When late pings revise a trip, its superseded facts are subtracted and its new facts are added.
    """

    def __init__(self, warehouse: Warehouse, name: str, table: Table):
        self.warehouse = warehouse
        self.name = name
        self.table = table

    def follow(
        self,
        stream: DataFrame,
        roster: DataFrame,
        limits: PingLimits = DEFAULT_LIMITS,
        every: str | None = None,
    ) -> StreamingQuery:
        """Start a query that updates the facts and this rollup from the ping topic, without a trip table."""

        def update_rollup(label: str) -> None:
            self.apply(label)
            self.table.compact(runner.BATCHES_BETWEEN_COMPACTIONS)

        return subscribers.subscribe_to_facts(
            self.warehouse, stream, roster, limits, every, update_rollup, self.name
        )

    def apply(self, label: str) -> None:
        """Update the sums affected by the load with the given label."""
        superseded, written = loading.get_revised_facts(self.warehouse, label)
        signed = superseded.withColumn("sign", F.lit(-1)).union(
            written.withColumn("sign", F.lit(1))
        )
        changes = signed.filter(speeds.is_plausible()).withColumns(geo.cell_columns())
        merge_into(self.table, self._terms(changes), self._add_up, label)

    @abstractmethod
    def _terms(self, facts: DataFrame) -> DataFrame:
        """Compute the deltas to each key's sums from facts that have cell columns and a ``sign``."""

    @abstractmethod
    def _add_up(self, partial_sums: DataFrame) -> DataFrame:
        """Aggregate partial sums into one table row per key."""
