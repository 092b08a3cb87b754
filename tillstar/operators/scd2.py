"""Maintain Type 2 slowly changing dimensions (SCD).

A version is effective over ``[valid_from, valid_to)`` and is open while ``valid_to`` is null.
Attributes are compared with exact, null-safe equality. A key may have several open versions;
each is compared independently. Closed versions are never shuffled for a join.

Missing keys are handled by load type. A full snapshot expires every missing key, and a partial
load expires none. A load with a ``scope`` column is complete for the scope values it contains,
so it expires only the missing keys that have one of those values.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    expr,
    lag,
    lead,
    least,
    lit,
    when,
)

from tillstar.operators.dedupe import packed
from tillstar.operators.skew import (
    HotKeyDetector,
    fits_broadcast,
    lookup,
    stage_for_broadcast,
)
from tillstar.schema import VALIDITY
from tillstar.sources.scratch import stage
from tillstar.sources.table import Step, Table

# Adds ``_retired_at`` to existing versions: when they expire unless their key is loaded by then.
_ExpiryRule = Callable[[DataFrame], DataFrame]


def open_valid_to() -> Column:
    """Return the null ``valid_to`` that marks an open version."""
    return expr("CAST(NULL AS TIMESTAMP_NTZ)")


@dataclass(frozen=True)
class ChangeSet:
    """Incoming changes to a dimension, computed without reading the dimension.

    Create one with ``snapshot_changes`` or ``load_changes``.
    """

    key: str
    versions: DataFrame
    retire: _ExpiryRule

    def merged_into(self, history: DataFrame) -> DataFrame:
        """Return the full dimension history with the changes applied."""
        decisions = self._decisions(history)
        return self._closed(history, decisions).unionByName(self._added(decisions))

    def write_to(
        self,
        table: Table,
        step: Step | None = None,
        probe: HotKeyDetector | None = None,
    ) -> None:
        """Merge into a table, rewriting only the partitions where a version is closed or added.

        Pass a detector for the open versions' keys as ``probe`` to avoid rescanning for hot keys.
        """
        if table.is_new():
            table.append(self.versions, step)
            return
        decisions = self._decisions(table.read(), table.partition_by, probe=probe)
        new_versions = self._added(decisions)
        affected_partitions = table.partitions_of(
            decisions.filter("_ended_at IS NOT NULL"), new_versions
        )
        existing = self._closed(table.read(affected_partitions), decisions)
        table.replace_partitions(
            affected_partitions, existing.unionByName(new_versions), step
        )

    def _decisions(
        self, history: DataFrame, *extra_cols: str, probe: HotKeyDetector | None = None
    ) -> DataFrame:
        """Return the open versions that are closed or continued by a load, staged for reuse."""
        decisions = self._decide(history, probe).filter(
            "_continues OR valid_to IS NOT NULL"
        )
        output_cols = [
            self.key,
            "valid_from",
            *extra_cols,
            "_continues",
            "valid_to AS _ended_at",
        ]
        return stage(decisions.selectExpr(*output_cols))

    def _closed(self, existing: DataFrame, decisions: DataFrame) -> DataFrame:
        """Return the existing versions with ``valid_to`` updated.

        One scan is enough if the expirations can be broadcast. Otherwise a second scan lets
        already closed versions bypass the join's shuffle.
        """
        expirations = decisions.filter("_ended_at IS NOT NULL").selectExpr(
            f"{self.key} AS _key", "valid_from AS _began_at", "_ended_at"
        )
        join_condition = expr(
            f"valid_to IS NULL AND {self.key} = _key AND valid_from = _began_at"
        )

        def close_versions(versions: DataFrame) -> DataFrame:
            joined = versions.join(expirations, join_condition, "left")
            valid_to = coalesce("valid_to", "_ended_at")
            return joined.withColumn("valid_to", valid_to).select(existing.columns)

        if fits_broadcast(expirations):
            return close_versions(existing)
        return existing.filter("valid_to IS NOT NULL").union(
            close_versions(existing.filter("valid_to IS NULL"))
        )

    def _added(self, decisions: DataFrame) -> DataFrame:
        """Return the versions to insert, skipping a key's first if it continues an existing one."""
        continued_keys = (
            decisions.filter("_continues")
            .selectExpr(f"{self.key} AS _continued")
            .distinct()
        )
        already_exists = expr(f"_first AND {self.key} = _continued")
        return self.versions.join(continued_keys, already_exists, "anti").drop("_first")

    def _decide(self, history: DataFrame, probe: HotKeyDetector | None) -> DataFrame:
        """Compute the new ``valid_to`` of each open version."""
        state = _state(history, self.key)
        incoming = self.versions.filter("_first").select(
            self.key, state.alias("_state"), packed(VALIDITY).alias("_change")
        )
        open_versions = history.filter("valid_to IS NULL")
        joined = lookup(
            self.retire(open_versions),
            incoming,
            [self.key],
            keys_from=probe or open_versions,
        )
        effective_at = least("_retired_at", "_change.valid_from")
        is_continued = (effective_at == col("_change.valid_from")) & (
            state == col("_state")
        )
        valid_to = when(is_continued, col("_change.valid_to")).otherwise(effective_at)
        return joined.withColumns({"_continues": is_continued, "valid_to": valid_to})


def snapshot_changes(
    snapshot: DataFrame, key: str, as_of: Column, scope: str | None = None
) -> ChangeSet:
    """Build changes from a snapshot at ``as_of``: one row per key, complete overall or in scope."""
    version_cols = {
        "valid_from": as_of,
        "valid_to": open_valid_to(),
        "_first": lit(True),
    }
    versions = stage(snapshot.withColumns(version_cols))
    return ChangeSet(
        key,
        versions,
        _expire_within_scope(versions, scope) if scope else _expire_all(as_of),
    )


def load_changes(updates: DataFrame, key: str, scope: str | None = None) -> ChangeSet:
    """Build changes from any number of loads, each partial or complete within ``scope``.

    ``updates`` has one row per key and load, with the load time as ``valid_from``, so the
    number of loads bounds each window. The result is equivalent to merging the loads in
    sequence, but the dimension is rewritten only once.
    """
    columns = updates.columns
    state = _state(updates, key)
    if scope:
        observation = Observation()
        single_load_sql = "min(valid_from) = max(valid_from) AND every(valid_from IS NOT NULL) AS single"
        updates = stage(updates.observe(observation, expr(single_load_sql)))
        expiry_rule = _expire_within_scope(updates, scope)
        if observation.get["single"]:
            # A single load has one row per key, so the staged rows can be used as versions.
            version_cols = {"valid_to": open_valid_to(), "_first": lit(True)}
            return ChangeSet(key, updates.withColumns(version_cols), expiry_rule)
        next_load_sql = f"lead(valid_from) OVER (PARTITION BY {scope} ORDER BY valid_from) _retired_at"
        scope_loads = (
            updates.select(scope, "valid_from")
            .distinct()
            .selectExpr("*", next_load_sql)
        )
        updates = lookup(
            updates, stage_for_broadcast(scope_loads), [scope, "valid_from"]
        )
    else:
        expiry_rule = _expire_all(open_valid_to())
        updates = expiry_rule(updates)

    window = Window.partitionBy(key).orderBy("valid_from")
    is_contiguous = lag("valid_to").over(window).eqNullSafe(col("valid_from"))
    runs = (
        updates.withColumn(
            "valid_to", least("_retired_at", lead("valid_from").over(window))
        )
        .withColumn(
            "_begins", ~(is_contiguous & state.eqNullSafe(lag(state).over(window)))
        )
        .withColumns(
            {
                "_ends": lead("_begins", default=True).over(window),
                "_first": count_if("_begins").over(window) == 1,
                "valid_from": F.max(expr("if(_begins, valid_from, NULL)")).over(window),
            }
        )
    )
    versions = runs.filter("_ends").selectExpr(*columns, "valid_to", "_first")
    return ChangeSet(key, stage(versions), expiry_rule)


def _state(df: DataFrame, key: str) -> Column:
    return packed([column for column in df.columns if column not in (key, *VALIDITY)])


def _expire_all(expires_at: Column) -> _ExpiryRule:
    return lambda df: df.withColumn("_retired_at", expires_at)


def _expire_within_scope(updates: DataFrame, scope: str) -> _ExpiryRule:
    first_loads = stage_for_broadcast(
        updates.groupBy(scope).agg(F.min("valid_from").alias("_retired_at"))
    )
    return lambda df: lookup(df, first_loads, [scope])
