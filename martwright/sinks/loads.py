"""Full and incremental table loads."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.columns import Expression, Names, all_of, to_names
from martwright.operators.managed import (
    ManagedColumn,
    add_managed_columns,
    has_identity,
)
from martwright.operators.merge import (
    IS_NEW,
    MergeOptions,
    MergeResult,
    find_ambiguous_keys,
    delete_insert,
    get_merge_changes,
    insert_overwrite,
    profile_keys,
    merge,
)
from martwright.operators.ordering import ascending, cluster, sorts_after
from martwright.operators.schema import (
    SCHEMA_CHANGE_MODES,
    conform_to_schema,
    evolve_schema,
)
from martwright.operators.skew import semi_join
from martwright.session import is_broadcastable
from martwright.sinks.warehouse import DEFAULT_LABEL, FILE_GROUP, Warehouse
from martwright.storage import pin, pinned, temporarily_materialize_if_large

STRATEGIES = ("merge", "delete+insert")

# The number of source keys used to probe the target before running the full join.
INITIAL_PROBE_ROWS = 10_000

COMPACTED_FILE_BYTES = 256 << 20


@dataclass(frozen=True, kw_only=True)
class TableSpec:
    """A table's storage and load options. Invalid choices are rejected before anything is written.

    Attributes:
        cluster_by: The columns by which rows are sorted across and within files.
        managed: Columns added to the model's output, such as an identity column.
        unique_key: The join key between source and target rows. If empty, the source is appended.
        strategy: ``merge`` or ``delete+insert``.
        on_schema_change: ``ignore`` or ``append_new_columns``.
        merge: Options for the ``merge`` strategy.
    """

    cluster_by: Names = ()
    managed: Sequence[ManagedColumn] = ()
    unique_key: Names = ()
    strategy: str = "merge"
    on_schema_change: str = "ignore"
    merge: MergeOptions = MergeOptions()

    def __post_init__(self) -> None:
        if self.strategy not in STRATEGIES:
            raise ValueError(
                f"the strategy must be one of {STRATEGIES}, not {self.strategy!r}"
            )
        if self.on_schema_change not in SCHEMA_CHANGE_MODES:
            raise ValueError(f"on_schema_change must be one of {SCHEMA_CHANGE_MODES}")

    @property
    def id_order(self) -> Names:
        """The sort columns used to assign identity values to inserted rows."""
        return self.cluster_by or self.unique_key


class AmbiguousMerge(ValueError):
    """Raised when multiple source rows match one target row. ``keys`` holds the affected keys."""

    def __init__(self, table: str, keys: DataFrame):
        super().__init__(
            f"several delivered rows match one row of {table}; it was left as it is"
        )
        self.keys = keys


def write_table(
    warehouse: Warehouse,
    name: str,
    rows: DataFrame,
    spec: TableSpec = TableSpec(),
    label: str = DEFAULT_LABEL,
) -> None:
    """Write the rows, clustered and with managed columns, replacing any existing table or view."""
    warehouse.replace_table(name, _prepare_for_insert(rows, spec), label)


def write_temporary_table(
    name: str, rows: DataFrame, spec: TableSpec = TableSpec()
) -> DataFrame:
    """Materialize the rows with their managed columns as a session-scoped temporary table.

    The table belongs to no schema and is not clustered.
    """
    pin(add_managed_columns(rows, spec.managed, spec.id_order)).createOrReplaceTempView(
        name
    )
    return rows.sparkSession.table(name)


def compact_table(
    warehouse: Warehouse,
    name: str,
    cluster_by: Names = (),
    file_bytes: int = COMPACTED_FILE_BYTES,
) -> None:
    """Compact a table into files of about ``file_bytes``, or recluster it, without changing data.

    The old files remain until :meth:`Warehouse.remove_superseded` is called. The latest load's
    label is preserved, so a restarted stream still recognizes that batch when it is replayed.
    """
    df = warehouse.read(name)
    loads = warehouse.loads(name)
    if not loads:
        raise ValueError(f"{name} is not a table that is stored in this warehouse")
    if cluster_by:
        df = cluster(df, cluster_by)
    else:
        df = df.coalesce(
            math.ceil(sum(load.usage().bytes for load in loads) / file_bytes)
        )
    warehouse.replace_table(name, df, warehouse.last_label(name))


def load_incremental(
    warehouse: Warehouse,
    name: str,
    rows: DataFrame,
    spec: TableSpec = TableSpec(),
    *,
    full_refresh: bool = False,
    label: str = DEFAULT_LABEL,
) -> None:
    """Atomically apply a batch of source rows to a table.

    If the target is missing or a view, or ``full_refresh`` is set, it is built from the source.
    Otherwise columns are widened and added as the source requires, and the strategy is applied.
    Existing rows keep their managed column values and inserted rows get new ones.

    A load writes as little as Parquet allows, by the same rules at any data size. A no-op load
    writes nothing. An insert-only load is appended, unless that would break the table's
    clustering. Any other load writes a new table version. The source is read more than once,
    so materialize it with :func:`martwright.storage.pin` first if it is non-deterministic.

    Raises:
        AmbiguousMerge: Multiple source rows would be merged into one target row.
        LossyTypeChange: A column cannot hold both its target and its source values.
    """
    if full_refresh or not warehouse.is_table(name):
        write_table(warehouse, name, rows, spec, label)
        return
    load = _Load.plan(warehouse, name, rows, spec, label)
    if not spec.unique_key:
        load.insert(load.source)
    elif spec.strategy == "merge":
        load.merge()
    else:
        with temporarily_materialize_if_large(load.source) as source:
            replace(load, source=source).delete_insert()


def overwrite_where(
    warehouse: Warehouse,
    name: str,
    rows: DataFrame,
    predicates: Sequence[Expression] = (),
    spec: TableSpec = TableSpec(),
) -> None:
    """Atomically delete the target rows that match all predicates and insert the source rows."""
    if not warehouse.is_table(name):
        write_table(warehouse, name, rows, spec)
        return
    load = _Load.plan(warehouse, name, rows, spec, DEFAULT_LABEL)
    if load.target.alias("target").where(all_of(predicates)).isEmpty():
        load.insert(load.source)
    else:
        load.rewrite(insert_overwrite(load.target, load.source, predicates))


@dataclass(frozen=True)
class _Load:
    """A target table and a source batch, both conformed to the table's evolved schema."""

    warehouse: Warehouse
    name: str
    target: DataFrame
    source: DataFrame
    spec: TableSpec
    label: str

    @classmethod
    def plan(
        cls,
        warehouse: Warehouse,
        name: str,
        rows: DataFrame,
        spec: TableSpec,
        label: str,
    ) -> _Load:
        existing_df = warehouse.read(name)
        existing_cols = {column.lower() for column in existing_df.columns}
        missing = [
            column.name
            for column in spec.managed
            if column.name.lower() not in existing_cols
        ]
        if missing:
            raise ValueError(
                f"adding the managed columns {missing} takes a full refresh"
            )
        schema = evolve_schema(existing_df.schema, rows.schema, spec.on_schema_change)
        target = conform_to_schema(existing_df, schema)
        source = conform_to_schema(rows, schema, fill_missing=False)
        return cls(warehouse, name, target, source, spec, label)

    def merge(self) -> None:
        """Upsert the source by computing the new and changed rows once and applying only those."""
        key_cols = to_names(self.spec.unique_key)
        options = self.spec.merge
        profile = profile_keys(self.target, self.source, key_cols)
        if profile.repeats:
            ambiguous_df = pin(
                find_ambiguous_keys(
                    self.target, self.source, key_cols, options.predicates
                )
            )
            if not ambiguous_df.isEmpty():
                raise AmbiguousMerge(self.name, ambiguous_df)
        changes_df = get_merge_changes(
            self.target, self.source, key_cols, options, is_skewed=profile.is_skewed
        )
        with pinned(changes_df) as staged_df:
            inserts = staged_df.where(F.col(IS_NEW)).drop(IS_NEW)
            updates = staged_df.where(~F.col(IS_NEW)).drop(IS_NEW)
            if options.action_column:
                inserts = inserts.withColumn(options.action_column, F.lit("inserted"))
            if options.action_column or not updates.isEmpty():
                self.update(updates.dropDuplicates(key_cols), inserts)
            elif (
                not inserts.isEmpty()
                or self.target.dtypes != self.warehouse.read(self.name).dtypes
            ):
                self.insert(inserts)

    def delete_insert(self) -> None:
        """Delete any target rows that match a source key, then insert the source rows."""
        # Probing with a few source keys usually finds a match and avoids the full semi join.
        key_cols = to_names(self.spec.unique_key)
        probe_df = self.target.join(
            F.broadcast(self.source.limit(INITIAL_PROBE_ROWS)), key_cols, "left_semi"
        )
        if (
            probe_df.isEmpty()
            and semi_join(self.target, self.source, key_cols).isEmpty()
        ):
            self.insert(self.source)
        else:
            self.rewrite(delete_insert(self.target, self.source, key_cols))

    def insert(self, rows: DataFrame) -> None:
        """Append the rows, or rewrite the table if appending would break its clustering."""
        if self.spec.cluster_by and not sorts_after(
            rows, self.target, self.spec.cluster_by
        ):
            self.rewrite(MergeResult(self.target, rows))
            return
        prepared_df = _prepare_for_insert(rows, self.spec, self.target)
        self.warehouse.append(
            self.name, conform_to_schema(prepared_df, self.target.schema), self.label
        )

    def update(self, updates: DataFrame, inserts: DataFrame) -> None:
        """Rewrite the table with the updates and inserts applied.

        If no row changes position in the cluster order and the updates can be broadcast, each
        existing file is copied to a new one without a shuffle.
        """
        key_cols = self.spec.unique_key
        cluster_cols = to_names(self.spec.cluster_by)
        can_update_by_file = (
            cluster_cols
            and set(cluster_cols) <= set(to_names(key_cols))
            and is_broadcastable(updates)
        )
        if not (can_update_by_file and sorts_after(inserts, self.target, cluster_cols)):
            self.rewrite(
                MergeResult(
                    merge(self.target, updates, key_cols, self.spec.merge).kept, inserts
                )
            )
            return
        target_by_file = self.target.withColumn(
            FILE_GROUP, F.xxhash64("_metadata.file_path")
        )
        updated_df = merge(
            target_by_file, F.broadcast(updates), key_cols, self.spec.merge
        ).kept
        inserted_df = _prepare_for_insert(inserts, self.spec, self.target).withColumn(
            FILE_GROUP, F.lit(0)
        )
        output_df = (
            MergeResult(updated_df, inserted_df)
            .rows()
            .sortWithinPartitions(FILE_GROUP, *ascending(cluster_cols))
        )
        self.warehouse.replace_table(self.name, output_df, self.label)

    def rewrite(self, result: MergeResult) -> None:
        """Replace the table with the result of a load strategy, reclustering it if configured."""
        spec = self.spec
        inserted_df = add_managed_columns(
            result.inserted, spec.managed, spec.id_order, self.target
        )
        output_df = replace(result, inserted=inserted_df).rows()
        if spec.cluster_by:
            unmerged_df = MergeResult(self.target, result.inserted).rows()
            output_df = cluster(output_df, spec.cluster_by, like=unmerged_df)
        self.warehouse.replace_table(self.name, output_df, self.label)


def _prepare_for_insert(
    rows: DataFrame, spec: TableSpec, target: DataFrame | None = None
) -> DataFrame:
    rows = add_managed_columns(rows, spec.managed, spec.id_order, target)
    # Assigning identity values already clusters the rows.
    if spec.cluster_by and not has_identity(spec.managed):
        return cluster(rows, spec.cluster_by)
    return rows
