"""Parquet tables with atomic commits and idempotent writes.

Spark writes each change to new folders. A small commit file then lists the folders that make up
the table, so readers see a consistent snapshot and a failed write has no effect. The same file
records each writer's progress, which lets a retry skip batches that are already committed.

A table supports one writer at a time; a writer with a stale snapshot fails instead of committing.
Superseded folders are retained for readers still using them; see `Table.superseded_paths`.
"""

import json
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, rank
from pyspark.sql.types import StructType

from myolake.operators.ordering import max_row_per_key
from myolake.operators.skew import cluster_by, null_safe_join, bloom_filter_rows
from myolake.schemas import INT, TEXT, schema
from myolake.session import materialize
from myolake.sources.filesystem import Folder, write_parquet

# A partition, or an unpartitioned table, is compacted when it has more folders than this.
MAX_FOLDERS = 16

# Lookups that scan more bytes than this apply a Bloom filter before shuffling.
SIFT_ABOVE_BYTES = 64 * 2**20

# Number of hash slots. Rows are sorted by slot so Parquet statistics can be used for data skipping.
_SLOTS = 1024

# Spark's partition value for rows with a null date.
_NULL_DATE_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class TableSpec:
    """The schema and physical layout of a table.

    Attributes:
        order_by: Columns used to cluster rows across files and sort them within each file.
        key: Columns that `KeyedTable.upsert` matches on to replace rows.
        date_column: Date column to partition by. In a keyed table it is part of the key.
        found_by: Columns hashed for lookups. Defaults to the key without the date column.
        buckets: Number of hash buckets for a table without a date column. 0 disables hashing,
            which avoids a shuffle for tables that are only ever read in full.
    """

    name: str
    schema: StructType
    order_by: tuple[str, ...] = ()
    key: tuple[str, ...] = ()
    date_column: str | None = None
    found_by: tuple[str, ...] = ()
    buckets: int = 8

    @property
    def hashed(self) -> tuple[str, ...]:
        """The columns that determine a row's hash slot."""
        non_date_key = tuple(name for name in self.key if name != self.date_column)
        return (self.found_by or non_date_key) if self.buckets else ()

    @property
    def divided_by(self) -> str | None:
        """The partition column, or None if the table is unpartitioned."""
        return self.date_column or ("bucket" if self.hashed else None)

    def helper_columns(self) -> dict[str, str]:
        """Return the SQL expressions for the internal layout columns, keyed by column name."""
        if not self.hashed:
            return {}
        casts = (
            f"CAST({c} AS {self.schema[c].dataType.simpleString()})"
            for c in self.hashed
        )
        slot = f"int(pmod(xxhash64({', '.join(casts)}), {_SLOTS}))"
        bucket = {} if self.date_column else {"bucket": f"{slot} % {self.buckets}"}
        return {"slot": slot} | bucket


@dataclass(frozen=True)
class Progress:
    """A writer's position, such as a micro-batch ID, used to make writes idempotent."""

    writer: str
    position: int


@dataclass(frozen=True)
class _Commit:
    """A commit log entry.

    `folders` maps names to sizes in bytes, oldest first. `appended` is None if rows were replaced.
    """

    number: int = 0
    folders: dict[str, int] = field(default_factory=dict)
    appended: list[str] | None = None
    positions: dict[str, int] = field(default_factory=dict)
    spec: dict = field(default_factory=dict)

    def includes(self, progress: Progress | None) -> bool:
        last_position = self.positions.get(progress.writer) if progress else None
        return last_position is not None and last_position >= progress.position


class Table:
    """A table that supports appends and full overwrites."""

    def __init__(self, spark: SparkSession, path: str, spec: TableSpec):
        self.spark = spark
        self.path = path
        self.spec = spec
        self._root = Folder(spark, path)
        self._log = Folder(spark, f"{path}/_commits")
        self._last_seen = _Commit()

    def exists(self) -> bool:
        """Return whether the table has been created, even if it is empty."""
        return self._head().number > 0

    def create(self) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists():
            self._commit(_Commit(), {}, appended=[])

    def read(self) -> DataFrame:
        """Read the current snapshot. Later commits do not affect the returned DataFrame."""
        return self._rows(self.folders())

    def read_near(self, keys: DataFrame) -> DataFrame:
        """Read a superset of the rows that match `keys` on the date and `found_by` columns.

        Other partitions are pruned, and other hash slots are skipped within the files.
        """
        head = self._head()
        return self._near(head, keys, self._touched(head, keys)).drop("commit")

    def read_after(self, commit_number: int) -> tuple[DataFrame, int]:
        """Return the rows written or rewritten after a commit, and the latest commit number."""
        head = self._head()
        min_prefix = _folder_prefix(commit_number + 1)
        return (
            self._rows([name for name in head.folders if name > min_prefix]),
            head.number,
        )

    def appended_after(self, commit_number: int) -> tuple[list[str] | None, int]:
        """Return the folders appended after a commit, and the latest commit number.

        Compaction does not count as an append. The folder list is None if rows were replaced in
        the meantime or the commits have expired.
        """
        head, folders = self._head(), []
        if commit_number == 0:
            return list(head.folders), head.number
        for name in map(_commit_file, range(commit_number + 1, head.number + 1)):
            appended = _read_commit(
                self._log, name if self._log.has(name) else None
            ).appended
            if appended is None:
                return None, head.number
            folders += appended
        return folders, head.number

    def append(self, df: DataFrame, progress: Progress | None = None) -> None:
        """Append `df` without rewriting existing rows, unless `progress` is already committed."""
        head = self._head()
        if not head.includes(progress):
            written = self._write(self._arranged(df), head)
            self._commit(head, head.folders | written, progress, appended=list(written))
            self.compact(above=MAX_FOLDERS)

    def replace(self, df: DataFrame, progress: Progress | None = None) -> None:
        """Overwrite the table with `df`, unless `progress` is already committed."""
        head = self._head()
        if not head.includes(progress):
            self._commit(head, self._write(self._clustered(df), head), progress)

    def compact(self, above: int = 1) -> None:
        """Compact the newest folders of each partition that has more than `above` into one.

        An older folder is rewritten only once the newer ones total a quarter of its size, so the
        cost of compaction scales with the data added rather than with the table size.
        """
        head, to_compact = self._head(), []
        for names in _group_by_partition(head.folders):
            sizes = [head.folders[name] for name in names]
            eligible = [
                i
                for i, size in enumerate(sizes[:-1])
                if size <= 4 * sum(sizes[i + 1 :])
            ]
            if eligible and len(names) > above:
                to_compact += names[eligible[0] :]
        if to_compact:
            retained = {
                name: head.folders[name]
                for name in sorted(head.folders.keys() - to_compact)
            }
            written = self._write(self._clustered(self._rows(to_compact)), head)
            self._commit(head, retained | written, appended=[])

    def position(self, writer: str) -> int | None:
        """Return the last position that `writer` committed, if any."""
        return self._head().positions.get(writer)

    def has_reached(self, progress: Progress | None) -> bool:
        """Return whether the write identified by `progress` is already committed."""
        return self._head().includes(progress)

    def folders(self) -> list[str]:
        """Return the names of the active data folders, oldest first."""
        head = self._head()
        if head.number == 0:
            raise FileNotFoundError(f"There is no table at {self.path}.")
        return list(head.folders)

    def superseded_paths(self) -> list[str]:
        """Return obsolete paths from earlier commits and failed writes, in deletion order."""
        head, unused = self._head(), []
        in_use = {name.partition("/")[0] for name in head.folders}
        for commit_dir in self._root.names("commit=*"):
            if commit_dir in in_use:
                unused += [
                    name
                    for name in self._folders_in(commit_dir)
                    if name not in head.folders
                ]
            elif commit_dir < _folder_prefix(head.number + 1):
                unused.append(commit_dir)
        commits = [
            name
            for name in self._log.names("*.json")
            if name < _commit_file(head.number)
        ]
        return [
            f"{self.path}/{name}"
            for name in unused + [f"_commits/{c}" for c in commits]
        ]

    def _head(self) -> _Commit:
        """Return the latest commit.

        Streaming writes make the log long, so it is listed only if the cached commit is stale.
        """
        number = self._last_seen.number
        if self._log.has(_commit_file(number + 1)) or not self._log.has(
            _commit_file(number)
        ):
            self._last_seen = _read_commit(self._log, self._log.last_name("*.json"))
        if self._last_seen.spec.get("buckets", self.spec.buckets) != self.spec.buckets:
            raise ValueError(f"{self.path} was written with another number of buckets.")
        return self._last_seen

    def _commit(
        self,
        head: _Commit,
        folders: dict[str, int],
        progress: Progress | None = None,
        appended: list[str] | None = None,
    ) -> None:
        new_positions = {progress.writer: progress.position} if progress else {}
        spec = vars(self.spec) | {"schema": self.spec.schema.jsonValue()}
        commit = _Commit(
            head.number + 1, folders, appended, head.positions | new_positions, spec
        )
        self._log.create_text(_commit_file(commit.number), json.dumps(asdict(commit)))
        self._last_seen = commit

    def _rows(self, folders: list[str]) -> DataFrame:
        return self._scan(folders).drop("commit")

    def _scan(self, folders: list[str], predicate: str = "true") -> DataFrame:
        helpers = dict.fromkeys(self.spec.helper_columns(), INT)
        reader = self.spark.read.schema(
            schema(self.spec.schema, commit=TEXT, **helpers)
        )
        if folders:
            reader.option("basePath", self.path)
        df = reader.parquet(*(f"{self.path}/{name}" for name in folders))
        df = df.filter(predicate if folders else "false")
        return df.selectExpr(*self.spec.schema.names, "commit")

    def _touched(self, head: _Commit, keys: DataFrame) -> tuple[set[str], list[int]]:
        """Collect the partitions and hash slots of `keys`.

        The number of partitions is bounded by the number of calendar days or buckets.
        """
        column = self.spec.divided_by
        helpers = self.spec.helper_columns()
        if not (head.folders and column):
            return {""}, []
        partitions, slots = keys.selectExpr(
            f"collect_set(coalesce(string({helpers.get(column, column)}), '{_NULL_DATE_PARTITION}'))",
            f"collect_set({helpers.get('slot', 'NULL')})",
        ).first()
        return {f"{column}={value}" for value in partitions}, slots

    def _near(self, head: _Commit, keys: DataFrame, scan_scope: tuple) -> DataFrame:
        partitions, slots = scan_scope
        folders = [
            name for name in head.folders if name.partition("/")[2] in partitions
        ]
        is_selective = 0 < len(slots) <= _SLOTS // 2
        df = self._scan(
            folders, f"slot IN ({str(slots)[1:-1]})" if is_selective else "true"
        )
        if self.spec.hashed and sum(map(head.folders.get, folders)) > SIFT_ABOVE_BYTES:
            return bloom_filter_rows(
                df, keys, [*filter(None, [self.spec.date_column]), *self.spec.hashed]
            )
        return df

    def _stored_form(self, df: DataFrame) -> tuple[DataFrame, list[str]]:
        """Return `df` conformed to the schema with helper columns added, and its sort columns."""
        helpers = self.spec.helper_columns()
        conformed = df.selectExpr(*self.spec.schema.names).to(self.spec.schema)
        sort_cols = filter(
            None, dict.fromkeys([self.spec.divided_by, *helpers, *self.spec.order_by])
        )
        helper_exprs = (f"{sql} AS {name}" for name, sql in helpers.items())
        return conformed.selectExpr("*", *helper_exprs), list(sort_cols)

    def _clustered(self, df: DataFrame) -> DataFrame:
        df, sort_cols = self._stored_form(df)
        return cluster_by(df, sort_cols) if sort_cols else df

    def _arranged(self, df: DataFrame) -> DataFrame:
        """Lay out rows like `_clustered`, but avoid the sampling pass for partitioned tables."""
        if not self.spec.divided_by:
            return self._clustered(df)
        df, sort_cols = self._stored_form(df)
        return df.hint("rebalance", self.spec.divided_by).sortWithinPartitions(
            *sort_cols
        )

    def _write(self, df: DataFrame, head: _Commit) -> dict[str, int]:
        commit_dir = f"{_folder_prefix(head.number + 1)}-{uuid.uuid4().hex[:12]}"
        write_parquet(df, f"{self.path}/{commit_dir}", self.spec.divided_by)
        return {name: self._root.size(name) for name in self._folders_in(commit_dir)}

    def _folders_in(self, commit_dir: str) -> list[str]:
        if not self.spec.divided_by:
            return [commit_dir]
        return [
            f"{commit_dir}/{name}" for name in self._root.names(f"{commit_dir}/*=*")
        ]


class KeyedTable(Table):
    """A table that also supports upserts: the latest write of a key replaces all of its rows.

    An upsert writes only the changed keys, and a merge reads only their partitions.
    """

    def lookup(self, keys: DataFrame, by: Sequence[str] = ()) -> DataFrame:
        """Return the current rows whose key occurs in `keys`.

        Pass `by` to join on a subset of the key, which must include the date and `found_by`.
        """
        head = self._head()
        return self._lookup(head, keys, by or self.spec.key, self._touched(head, keys))

    def upsert(self, df: DataFrame, progress: Progress | None = None) -> None:
        """Insert or replace all rows for the keys in `df`, unless `progress` is already committed."""
        head = self._head()
        if not head.includes(progress):
            self._upsert(head, df, progress)

    def merge(
        self,
        changes: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        progress: Progress | None = None,
    ) -> None:
        """Upsert `merge_fn(existing rows for the changed keys, changes)`, once per `progress`."""
        head = self._head()
        if head.includes(progress):
            return
        if head.folders:
            changes = materialize(changes)
        scan_scope = self._touched(head, changes)
        if any(scan_scope):
            existing = self._lookup(head, changes, self.spec.key, scan_scope)
            self._upsert(head, merge_fn(existing, changes), progress)

    def keep_greatest(
        self, df: DataFrame, order_by: Sequence[str], progress: Progress
    ) -> None:
        """Upsert each key's maximum row by `order_by`, if it ranks above the existing row.

        This needs one shuffle where `merge` needs three. Use it only on tables that are updated
        in no other way, so that a superseded row can never rank highest again.
        """
        head = self._head()
        if not head.includes(progress):
            cols = self.spec.schema.names
            existing = self._near(head, df, self._touched(head, df))
            combined = existing.selectExpr(*cols, "true AS _held").union(
                df.selectExpr(*cols, "false")
            )
            max_rows = max_row_per_key(combined, self.spec.key, order_by)
            self._upsert(head, max_rows.filter("NOT _held"), progress)

    def _lookup(
        self, head: _Commit, keys: DataFrame, by: Sequence[str], scan_scope: tuple
    ) -> DataFrame:
        matched = null_safe_join(
            self._near(head, keys, scan_scope), keys.select(*by), by, "semi"
        )
        has_upserts = any(names[1:] for names in _group_by_partition(head.folders))
        return self._newest(matched) if has_upserts else matched.drop("commit")

    def _upsert(self, head: _Commit, df: DataFrame, progress: Progress | None) -> None:
        self._commit(
            head, head.folders | self._write(self._arranged(df), head), progress
        )
        self.compact(above=MAX_FOLDERS)

    def _rows(self, folders: list[str]) -> DataFrame:
        """Merge on read, ranking only upserted rows and anti-joining the large base folders."""
        partitions = _group_by_partition(folders)
        base = super()._rows([names[0] for names in partitions])
        if len(folders) == len(partitions):
            return base
        upserts = self._scan([name for names in partitions for name in names[1:]])
        unchanged = null_safe_join(
            base, upserts.select(*self.spec.key), self.spec.key, "anti"
        )
        return unchanged.unionByName(self._newest(upserts))

    def _newest(self, df: DataFrame) -> DataFrame:
        latest_first = Window.partitionBy(*self.spec.key).orderBy(desc("commit"))
        ranked = df.withColumn("_age", rank().over(latest_first))
        return ranked.filter(col("_age") == 1).drop("_age", "commit")


def open_table(spark: SparkSession, path: str, spec: TableSpec) -> Table:
    """Open the table described by `spec`, as a `KeyedTable` if it has a key."""
    return (KeyedTable if spec.key else Table)(spark, path, spec)


def discover_table(spark: SparkSession, path: str) -> Table | None:
    """Open the table at `path` using its latest commit's spec, or return None if there is none."""
    commit_log = Folder(spark, f"{path}/_commits")
    if not (spec := _read_commit(commit_log, commit_log.last_name("*.json")).spec):
        return None
    table_schema = StructType.fromJson(spec["schema"])
    return open_table(spark, path, TableSpec(**spec | {"schema": table_schema}))


def _group_by_partition(folders: Iterable[str]) -> list[list[str]]:
    """Group folders by partition, preserving their order."""
    partitions = defaultdict(list)
    for name in folders:
        partitions[name.partition("/")[2]].append(name)
    return list(partitions.values())


def _read_commit(commit_log: Folder, name: str | None) -> _Commit:
    return _Commit(**json.loads(commit_log.read_text(name))) if name else _Commit()


def _folder_prefix(commit_number: int) -> str:
    return f"commit={commit_number:010d}"


def _commit_file(commit_number: int) -> str:
    return f"{commit_number:010d}.json"
