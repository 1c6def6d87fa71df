"""Versioned Parquet target tables whose writes are staged and then committed.

Each load is written to its own directory. It becomes visible once it is listed in a small,
versioned JSON manifest, which also stores the table's constraints::

    <root>/customer/_versions/0000000004.json
    <root>/customer/load-5f1c.../part-....parquet

As a result, readers never see a partial load, a failed job leaves the table unchanged, and a table
can be overwritten by a query that reads it. New rows are validated by ``operators.loading``, not
here, but a commit is rejected if it would orphan rows in another table.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager, suppress
from dataclasses import asdict, dataclass, field
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from dimkeep.operators.skew import lookup_join
from dimkeep.operators.verdicts import Audit
from dimkeep.plans.spec import ForeignKey, TableSpec
from dimkeep.settings import MAX_UNCOMPACTED_LOADS
from dimkeep.sources.files import (
    HadoopFileSystem,
    enable_timestamp_statistics,
    parquet_writer,
)
from dimkeep.sources.scratch import new_scratch_path

# Inclusive (min, max) bounds per timestamp column, in epoch microseconds.
TimeRanges = Mapping[str, Sequence[int]]

# Per session, the view name prefix for each warehouse root whose tables are registered as views.
_view_prefixes: WeakKeyDictionary[SparkSession, dict[str, str]] = WeakKeyDictionary()


class ConcurrentModificationError(RuntimeError):
    """Another writer modified the table after it was opened, so any validation since then is stale."""


@dataclass(frozen=True)
class Load:
    """A committed load. ``path`` is a table subdirectory, an external data path, or None if empty.

    ``spans`` holds min/max bounds for timestamp columns. Other columns have no statistics.
    """

    label: str
    path: str | None
    spans: TimeRanges = field(default_factory=dict)

    def may_overlap(self, time_ranges: TimeRanges) -> bool:
        range_pairs = (
            (self.spans[name], query)
            for name, query in time_ranges.items()
            if name in self.spans
        )
        return all(
            stored[0] <= query[1] and query[0] <= stored[1]
            for stored, query in range_pairs
        )


def generate_load_label() -> str:
    """Return a unique label for a load that will never be replayed."""
    return uuid.uuid4().hex


class Table:
    """A snapshot of a target table at the time it was opened, plus changes made through this instance.

    A load may have a label. Writing with a label that the table already has is a no-op, which
    makes job restarts and micro-batch replays idempotent.

    A write may also include ``notes``: metadata columns, such as each row's merge action. They are
    stored in that write's files, are not part of the table schema, and are read only on request.
    """

    def __init__(
        self, warehouse: Warehouse, spec: TableSpec, loads: Sequence[Load], version: int
    ) -> None:
        self.warehouse = warehouse
        self.spec = spec
        self.loads = tuple(loads)
        self.version = version
        self.folder = f"{warehouse.root}/{spec.name}"

    def has_load(self, label: str | None) -> bool:
        return any(load.label == label for load in self.loads)

    def read(
        self,
        *,
        without: str | None = None,
        within: TimeRanges | None = None,
        notes: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Read a snapshot of the committed rows, optionally excluding the load labelled ``without``.

        ``within`` filters rows to the given time ranges and prunes loads known to fall outside them.
        """
        loads = [
            load
            for load in self.loads
            if load.label != without and load.may_overlap(within or {})
        ]
        df = self._read(loads, **notes or {})
        for name, (start, end) in (within or {}).items():
            df = df.filter(
                f"{name} BETWEEN timestamp_micros({start}L) AND timestamp_micros({end}L)"
            )
        return df

    def read_load(self, label: str) -> DataFrame:
        """Read the rows added by the load with the given label."""
        return self._read([load for load in self.loads if load.label == label])

    def size(self) -> int:
        """Return the size of the committed data in bytes."""
        return self._size(self.loads)

    def stage(self, df: DataFrame, notes: Sequence[str] = ()) -> str:
        """Write the DataFrame to a new, uncommitted directory and return the directory name."""
        name = _new_folder_name()
        columns = _select_list(
            _build_cast_expressions(self.spec.types, dict(df.dtypes))
        )
        parquet_writer(df.selectExpr(*columns, *notes)).save(f"{self.folder}/{name}")
        return name

    def staging_path(self) -> str:
        """Return a path for data that :meth:`take_over` can then stage without rewriting it.

        The path is in scratch space if a rename from there is possible, else in the table directory.
        """
        spark = self.warehouse.spark
        path = new_scratch_path(spark, "staged")
        return (
            path
            if self.warehouse.files.can_rename_from(HadoopFileSystem(spark, path))
            else self._path(_new_folder_name())
        )

    def take_over(self, folder: str) -> str:
        """Like :meth:`stage`, for data already written with the table's types at or under a :meth:`staging_path`."""
        if folder.startswith(
            f"{self.warehouse.root}/"
        ) and "/load-" in folder.removeprefix(self.warehouse.root):
            return self.warehouse.files.resolve(folder)
        name = _new_folder_name()
        self.warehouse.files.make_folder(self.folder)
        self.warehouse.files.move(folder, self._path(name))
        return name

    def publish(
        self,
        staged_dir: str | None,
        label: str | None = None,
        replace: bool = False,
        spans: TimeRanges | None = None,
    ) -> None:
        """Commit a staged directory, appending to the table or, with ``replace``, overwriting it."""
        retained_loads = () if replace else self.loads
        self._save(
            self.spec,
            [
                *retained_loads,
                Load(label or generate_load_label(), staged_dir, spans or {}),
            ],
        )

    def append(
        self, df: DataFrame, label: str | None = None, spans: TimeRanges | None = None
    ) -> None:
        if not self.has_load(label):
            self.publish(self.stage(df), label, spans=spans)

    def replace(
        self, df: DataFrame, label: str | None = None, notes: Sequence[str] = ()
    ) -> None:
        """Overwrite the table, or raise ``RulesBroken`` if that would orphan rows in another table."""
        if not self.has_load(label):
            self.publish(self.stage(df, notes), label, replace=True)

    def clear(self) -> None:
        """Truncate the table, or raise ``RulesBroken`` if another table references any of its rows."""
        self._save(self.spec, [])

    def compact(self, cluster_by: str) -> None:
        """Compact all loads into one, except the latest, which a restarted job may still look up.

        Files are range-partitioned by ``cluster_by`` to enable data skipping on that column.
        """
        self._merge(self.loads[:-1], generate_load_label(), cluster_by)

    def compact_series(self, prefix: str, cluster_by: str) -> None:
        """Like :meth:`compact` for loads labelled ``<prefix>-...``, but cheap enough to run after every load.

        Does nothing until their count exceeds ``spark.dimkeep.looseLoads``. Leading loads larger than all later
        ones combined are skipped, so the directory count and write amplification grow only logarithmically.
        """
        loads = [load for load in self.loads if load.label.startswith(f"{prefix}-")][
            :-1
        ]
        if len(loads) > MAX_UNCOMPACTED_LOADS.read(self.warehouse.spark):
            sizes = [self._size([load]) for load in loads]
            start = next(
                (
                    index
                    for index, size in enumerate(sizes)
                    if size <= sum(sizes[index + 1 :])
                ),
                len(loads),
            )
            self._merge(loads[start:], f"{prefix}-{generate_load_label()}", cluster_by)

    def save_spec(self, spec: TableSpec) -> None:
        """Commit an updated table spec without rewriting any data."""
        if spec.name != self.spec.name:
            raise ValueError(f"{spec.name} does not describe table {self.spec.name}")
        self._save(spec, self.loads)

    def _merge(self, loads: Sequence[Load], label: str, cluster_by: str) -> None:
        paths = self._paths(loads)
        if len(paths) > 1:
            df = (
                enable_timestamp_statistics(self.warehouse.spark.newSession())
                .read.schema(self.spec.schema)
                .parquet(*paths)
            )
            compacted = Load(
                label,
                self.stage(df.repartitionByRange(cluster_by)),
                _merge_time_ranges(loads),
            )
            removed_ids = {id(load) for load in loads[1:]}
            retained_loads = (
                load for load in self.loads if id(load) not in removed_ids
            )
            self._save(
                self.spec,
                [compacted if load is loads[0] else load for load in retained_loads],
            )

    def _size(self, loads: Sequence[Load]) -> int:
        return sum(
            HadoopFileSystem(self.warehouse.spark, path).size(path)
            for path in self._paths(loads)
        )

    def _paths(self, loads: Sequence[Load]) -> list[str]:
        return [self._path(load.path) for load in loads if load.path]

    def _path(self, load_path: str) -> str:
        return load_path if "/" in load_path else f"{self.folder}/{load_path}"

    def _read(self, loads: Sequence[Load], /, **notes: str) -> DataFrame:
        spark = self.warehouse.spark
        paths = self._paths(loads)
        spec = self.spec.add_columns(**notes)
        if not paths:
            null_exprs = _select_list(_build_cast_expressions(spec.types, given={}))
            return spark.sql(f"SELECT {', '.join(null_exprs)} WHERE false")
        return spark.read.schema(spec.schema).parquet(*paths)

    def _save(self, spec: TableSpec, loads: Sequence[Load]) -> None:
        previous = Table(self.warehouse, self.spec, self.loads, self.version)
        self.spec, self.loads = spec, tuple(loads)
        self.warehouse._changed(self, previous)


class Warehouse:
    """A directory of target tables. Supports one writer per table at a time."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = str(root).rstrip("/")
        if set(self.root) & set("*?[]{}\\"):
            raise ValueError(
                f"Spark would read {self.root} as a pattern, not as a folder"
            )
        self.files = HadoopFileSystem(spark, self.root)
        self._opened: dict[str, Table] = {}
        self._held_back: dict[Table, Table] | None = None
        self._finish_stopped_changes()

    def tables(self) -> list[Table]:
        """Return all tables, sorted by name."""
        names = sorted({*self.files.names_in(self.root), *self._opened})
        return [
            table for table in map(self.find, filter(str.isidentifier, names)) if table
        ]

    def children_of(self, name: str) -> list[tuple[Table, ForeignKey]]:
        """Return a (child table, foreign key) pair for each saved foreign key that references the table."""
        return [
            (table, fk)
            for table in self.tables()
            for fk in table.spec.foreign_keys
            if fk.parent == name
        ]

    def create_views(self, prefix: str = "") -> None:
        """Register every table as a temporary view named ``<prefix><name>``.

        Views are refreshed on each commit this session makes to the warehouse, including new tables.
        Call this again to pick up commits from other sessions.
        """
        _view_prefixes.setdefault(self.spark, {})[self.root] = prefix
        for table in Warehouse(self.spark, self.root).tables():
            self._refresh_view(table)

    @contextmanager
    def all_or_none(self) -> Iterator[None]:
        """Run the block as a transaction: commit all its changes on exit, or roll them back on failure."""
        if self._held_back is not None:
            yield
            return
        self._held_back = changes = {}
        try:
            yield
        except BaseException:
            self._take_back(changes)
            raise
        finally:
            self._held_back = None
        self._publish(changes)

    def find(self, name: str) -> Table | None:
        """Open a table with its saved spec, or return None if it does not exist."""
        if name not in self._opened:
            versions_dir = f"{self.root}/{name}/_versions"
            version_files = [
                file
                for file in self.files.names_in(versions_dir)
                if file.endswith(".json")
            ]
            if not version_files:
                return None
            manifest = json.loads(
                self.files.read_text(f"{versions_dir}/{version_files[-1]}")
            )
            self._opened[name] = Table(
                self,
                TableSpec.from_dict(manifest["spec"]),
                [Load(**load) for load in manifest["loads"]],
                int(version_files[-1].removesuffix(".json")),
            )
        return self._opened[name]

    def table(self, name: str) -> Table:
        """Open a table, or raise ``KeyError`` if it does not exist."""
        table = self.find(name)
        if table is None:
            raise KeyError(f"there is no table {name} in {self.root}")
        return table

    def create(self, spec: TableSpec, copy_of: DataFrame | str | None = None) -> Table:
        """Create a table, either empty or from a DataFrame or Parquet path. Fails if it already exists.

        Data at a path is referenced rather than copied: the table never modifies it, and it must
        remain in place.
        """
        if self.find(spec.name) is not None:
            raise FileExistsError(
                f"there is already a table {spec.name} in {self.root}"
            )
        table = Table(self, spec, loads=[], version=0)
        if copy_of is None:
            table.save_spec(spec)
        elif isinstance(copy_of, str):
            table.publish(HadoopFileSystem(self.spark, copy_of).resolve(copy_of))
        else:
            table.publish(table.stage(copy_of))
        self._opened[spec.name] = table
        return table

    def ensure(self, spec: TableSpec) -> Table:
        """Open the table, creating an empty one if it does not exist."""
        return self.find(spec.name) or self.create(spec)

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Create or overwrite an unconstrained table with a derived result, and read it back."""
        table = self.find(name)
        spec = TableSpec.of_types(name, **dict(df.dtypes))
        if table is None:
            return self.create(spec, copy_of=df).read()
        if table.spec != spec:
            raise FileExistsError(f"there is a different table {name} in {self.root}")
        table.replace(df)
        return table.read()

    def route(
        self,
        df: DataFrame,
        routes: Mapping[Table, str],
        label: str,
        spans: TimeRanges | None = None,
    ) -> None:
        """Atomically append each row to the first table whose condition it matches, in a single pass.

        ``df`` should have the columns of all target tables, and every row must match a condition.
        """
        if any(table.has_load(label) for table in routes):
            return
        staging_dir = next(iter(routes)).staging_path()
        fs = HadoopFileSystem(self.spark, staging_dir)
        parquet_writer(_apply_routes(df, routes)).partitionBy("routed_to").save(
            staging_dir
        )
        with self.all_or_none():
            for index, table in enumerate(routes):
                partition_dir = f"{staging_dir}/routed_to={index}"
                table.publish(
                    (
                        table.take_over(partition_dir)
                        if fs.exists(partition_dir)
                        else None
                    ),
                    label,
                    spans=spans,
                )

    def _changed(self, table: Table, previous: Table) -> None:
        if self._held_back is None:
            self._publish({table: previous})
        else:
            self._held_back.setdefault(table, previous)

    def _publish(self, changes: Mapping[Table, Table]) -> None:
        """Commit the next version of each changed table. ``changes`` maps tables to their previous state."""
        manifests = {
            f"{table.spec.name}/_versions/{table.version + 1:010d}.json": json.dumps(
                {
                    "spec": table.spec.to_dict(),
                    "loads": [asdict(load) for load in table.loads],
                }
            )
            for table in changes
        }
        try:
            for table, previous in changes.items():
                if table.loads[: len(previous.loads)] != previous.loads:
                    self._refuse_lost_parents(table, previous)
            self._write_versions(manifests)
        except BaseException:
            self._take_back(changes)
            raise
        for table in changes:
            table.version += 1
            self._refresh_view(table)

    def _write_versions(self, manifests: Mapping[str, str]) -> None:
        """Write the manifests. Multi-table commits use a write-ahead log, replayed on the next open after a crash."""
        try:
            if len(manifests) <= 1:
                for path, manifest in manifests.items():
                    self.files.write_new_text(f"{self.root}/{path}", manifest)
                return
            for path in manifests:
                if self.files.exists(f"{self.root}/{path}"):
                    raise FileExistsError(path)
            with self.files.kept_until_done(
                f"{self.root}/_pending", json.dumps(manifests)
            ):
                self._write_missing(manifests)
        except FileExistsError as error:
            raise ConcurrentModificationError(
                f"another writer has made {error}"
            ) from error

    def _finish_stopped_changes(self) -> None:
        for name in self.files.names_in(f"{self.root}/_pending"):
            if name.endswith(".json"):
                self._write_missing(
                    json.loads(
                        self.files.read_text(
                            f"{self.root}/_pending/{name}", if_gone="{}"
                        )
                    )
                )

    def _write_missing(self, manifests: Mapping[str, str]) -> None:
        for path, manifest in manifests.items():
            if not self.files.exists(f"{self.root}/{path}"):
                with suppress(FileExistsError):
                    self.files.write_new_text(f"{self.root}/{path}", manifest)

    def _take_back(self, changes: Mapping[Table, Table]) -> None:
        for table, previous in changes.items():
            table.spec, table.loads = previous.spec, previous.loads
            if not table.version:
                self._opened.pop(table.spec.name, None)

    def _refuse_lost_parents(self, parent: Table, previous: Table) -> None:
        for child, fk in self.children_of(parent.spec.name):
            old_keys, new_keys = (
                table.read().selectExpr(f"{fk.parent_column} AS key")
                for table in (previous, parent)
            )
            deleted_keys = old_keys.join(new_keys, "key", "left_anti")
            child_keys = child.read().selectExpr(f"{fk.column} AS key")
            n_orphans = lookup_join(
                child_keys, deleted_keys, ["key"], "left_semi"
            ).count()
            if n_orphans:
                Audit(
                    child.spec.name, child_keys.count(), n_orphans, {fk.name: n_orphans}
                ).require_accepted()

    def _refresh_view(self, table: Table) -> None:
        prefix = _view_prefixes.get(self.spark, {}).get(self.root)
        if prefix is not None:
            table.read().createOrReplaceTempView(prefix + table.spec.name)


def _merge_time_ranges(loads: Sequence[Load]) -> TimeRanges:
    ranges = [load.spans for load in loads if load.path]
    columns = [name for name in ranges[0] if all(name in spans for spans in ranges)]
    return {
        name: (
            min(spans[name][0] for spans in ranges),
            max(spans[name][1] for spans in ranges),
        )
        for name in columns
    }


def _build_cast_expressions(
    target_types: Mapping[str, str], given: Mapping[str, str]
) -> dict[str, str]:
    """Build SQL that casts each column from its ``given`` type to its target type. Missing columns become NULL."""
    return {
        name: (
            name
            if given.get(name) == data_type
            else f"CAST({name if name in given else 'NULL'} AS {data_type})"
        )
        for name, data_type in target_types.items()
    }


def _select_list(exprs: Mapping[str, str]) -> list[str]:
    return [
        name if expr == name else f"{expr} AS {name}" for name, expr in exprs.items()
    ]


def _apply_routes(df: DataFrame, routes: Mapping[Table, str]) -> DataFrame:
    """Add ``routed_to`` and null out the columns that are not in each row's target table."""
    cases = (
        f"WHEN {condition} THEN {index}"
        for index, condition in enumerate(routes.values())
    )
    route_expr = f"CASE {' '.join(cases)} ELSE raise_error('a row has no route') END"
    target_types = {
        name: data_type
        for table in routes
        for name, data_type in table.spec.types.items()
    }
    exprs = _build_cast_expressions(target_types, dict(df.dtypes))
    for name, expr in exprs.items():
        route_ids = [
            str(index) for index, table in enumerate(routes) if name in table.spec.types
        ]
        if len(route_ids) < len(routes):
            exprs[name] = f"IF(routed_to IN ({', '.join(route_ids)}), {expr}, NULL)"
    return df.selectExpr("*", f"{route_expr} AS routed_to").selectExpr(
        *_select_list(exprs), "routed_to"
    )


def _new_folder_name() -> str:
    return f"load-{uuid.uuid4().hex}"
