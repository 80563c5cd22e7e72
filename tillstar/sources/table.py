"""Parquet tables with atomic commits.

A table `name` in a folder consists of an optional plain `name.parquet`, as written by other tools, and
the commits in `name/`. Each write goes to a new folder and becomes visible once its empty marker file exists:

    name/commit=00000007-add-<attempt>-<label>/part-*.parquet
    name/_committed.00000007-add-<attempt>-<label>.<rows>

An `add` commit appends rows, an `all` commit overwrites the table, a `fold<n>` commit compacts all but the
first n folders, and a `copy` commit lists another table's folders. Data files are never renamed, modified
or deleted, so this works on object stores and gives each DataFrame snapshot isolation.
A label is committed at most once, which makes retries idempotent. A table supports one writer at a time.
"""

import re
import uuid
from collections.abc import Callable, Collection
from functools import reduce
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.literals import is_in
from tillstar.operators.joins import anti_join_null_safe
from tillstar.schemas import TableSpec
from tillstar.sources.folders import Folder
from tillstar.sources.frames import create_empty_df

COMMIT_MARKER_PATTERN = re.compile(
    r"_committed\.(\d{8}-(add|all|copy|fold\d+)-[0-9a-f]+-([\w-]+))\.(\d+)"
)
COPIED_PATHS = "_paths"

# Folder count that triggers compaction for tables that gain a folder with every micro-batch.
COMPACTION_THRESHOLD = 8


class Commit(NamedTuple):
    name: str
    kind: str
    label: str
    rows: int

    @property
    def keeps(self) -> int | None:
        """The number of existing folders this commit retains, or None if it retains all of them."""
        return None if self.kind == "add" else int(self.kind.partition("fold")[2] or 0)


def new_commit_label() -> str:
    return uuid.uuid4().hex


class Table:
    """A table in `folder`. If `spec` is only a name, the schema is inferred from the written data."""

    def __init__(self, spark: SparkSession, folder: str, spec: TableSpec | str):
        self.spark = spark
        self.spec = TableSpec(spec, {}) if isinstance(spec, str) else spec
        self.path = f"{str(folder).rstrip('/')}/{self.spec.name}"
        self._folder = Folder(spark, self.path)
        self._plain = Folder(spark, f"{self.path}.parquet")

    def exists(self) -> bool:
        return self._plain.exists() or self._folder.exists()

    def create(self) -> "Table":
        """Create an empty table if it does not exist."""
        self._folder.make()
        return self

    def branch_from(self, source: "Table") -> "Table":
        """Initialise the table as a shallow clone of `source`, unless it has already been written to.

        The clone references the source's files, so no data is copied. Later commits to either table are
        not visible in the other.
        """
        if not self.commits() and not self._plain.exists() and source.paths():
            name = _new_commit_name(1, "copy", "branch")
            paths = [Folder(self.spark, path).absolute for path in source.paths()]
            self._folder.write_text(f"commit={name}/{COPIED_PATHS}", "\n".join(paths))
            self._folder.write_text(_format_marker_name(name, 0))
        return self

    def commits(self) -> list[Commit]:
        markers = filter(
            None, map(COMMIT_MARKER_PATTERN.fullmatch, self._folder.names())
        )
        return [
            Commit(marker[1], marker[2], marker[3], int(marker[4]))
            for marker in markers
        ]

    def has(self, label: str) -> bool:
        return any(commit.label == label for commit in self.commits())

    def paths(self, before: str | None = None) -> list[str]:
        """Return the active Parquet paths, oldest first, optionally as of just before the commit labelled `before`."""
        paths = [self._plain.path] if self._plain.exists() else []
        for commit in self.commits():
            if commit.label == before:
                break
            paths = [*paths[: commit.keeps], *self._paths_of(commit)]
        return paths

    def unused_paths(self) -> list[str]:
        """Return the folders of superseded and incomplete commits, for the storage retention policy to delete."""
        in_use = {
            *self.paths(),
            *(
                self._folder_of(commit)
                for commit in self.commits()
                if commit.kind == "copy"
            ),
        }
        commit_paths = [
            f"{self.path}/{name}"
            for name in self._folder.names()
            if name.startswith("commit=")
        ]
        return [path for path in commit_paths if path not in in_use]

    def read(
        self, before: str | None = None, parts: Collection[str] | None = None
    ) -> DataFrame:
        """Read the table, or only the partitions in `parts`, as it was before the commit labelled `before`, if any."""
        return self.read_paths(self.paths(before), parts)

    def count(self, before: str | None = None) -> int:
        """Return the row count of `read` from commit markers, scanning only folders this table did not write."""
        paths = self.paths(before)
        row_counts = {self._folder_of(commit): commit.rows for commit in self.commits()}
        external = [path for path in paths if path not in row_counts]
        return sum(row_counts.get(path, 0) for path in paths) + (
            self.read_paths(external).count() if external else 0
        )

    def stored_types(self) -> dict[str, str]:
        """Return the column types in the files. Externally written files may use narrower types than declared."""
        paths = self.paths()
        file_types = (
            {}
            if not paths or any(map(_get_table_root, paths))
            else dict(self.spark.read.parquet(*paths).dtypes)
        )
        return {
            column: file_types.get(column, declared)
            for column, declared in self.spec.columns.items()
        }

    def parts_of(self, df: DataFrame) -> list[str]:
        """Return the distinct partition values of the rows in `df`."""
        return df.selectExpr(f"collect_set({self.spec.part})").first()[0]

    def read_commit(self, label: str) -> DataFrame:
        """Read the rows committed under `label`."""
        matching_commits = [
            commit for commit in self.commits() if commit.label == label
        ]
        return self.read_paths(
            [path for commit in matching_commits for path in self._paths_of(commit)]
        )

    def read_paths(
        self, paths: list[str], parts: Collection[str] | None = None
    ) -> DataFrame:
        """Read a subset of the table's `paths`."""
        if not paths:
            if not (self.spec.columns and self.exists()):
                raise FileNotFoundError(
                    f"no table at {self.path} or {self._plain.path}"
                )
            return create_empty_df(self.spark, self.spec.ddl)
        scans = [
            self._scan(root, list(group), parts)
            for root, group in groupby(paths, _get_table_root)
        ]
        return reduce(lambda left, right: left.unionByName(right), scans)

    def append(self, df: DataFrame, label: str | None = None) -> int:
        """Append `df`, unless `label` is already committed. Returns the number of rows committed under the label."""
        return self._commit(df, "add", label or new_commit_label())

    def replace(self, df: DataFrame, label: str | None = None) -> int:
        """Overwrite the table with `df`, which may be derived from the table itself."""
        return self._commit(df, "all", label or new_commit_label())

    def insert_absent(self, df: DataFrame, label: str | None = None) -> int:
        """Insert rows whose key is not in the table, reading only their partitions. Expects one row per key in `df`."""
        if self.paths():
            df = anti_join_null_safe(
                df,
                self.read(parts=self.parts_of(df) if self.spec.part else None),
                self.spec.key,
            )
        return self.append(
            rebalance_by_partition(df, self.spec) if self.spec.part else df, label
        )

    def compact(self) -> int:
        """Compact the table's accumulated small commits into a single commit with well-sized files."""
        return self.replace(rebalance_by_partition(self.read(), self.spec))

    def fold(
        self,
        transform: Callable[
            [DataFrame, bool], DataFrame
        ] = lambda df, is_full_table: df,
    ) -> "Table":
        """Compact the newest folders into one once the table has `COMPACTION_THRESHOLD` folders.

        An older folder is included only if it is no larger than the newer ones combined, so each row is rewritten
        O(log n) times. `transform` is applied before writing; its second argument is True for a full compaction.
        """
        paths = self.paths()
        if len(paths) >= COMPACTION_THRESHOLD:
            sizes = [Folder(self.spark, path).size() for path in paths]
            num_retained = COMPACTION_THRESHOLD // 2
            while num_retained and sizes[num_retained - 1] <= sum(sizes[num_retained:]):
                num_retained -= 1
            df = transform(self.read_paths(paths[num_retained:]), not num_retained)
            self._commit(
                rebalance_by_partition(df, self.spec),
                f"fold{num_retained}" if num_retained else "all",
                new_commit_label(),
            )
        return self

    def _folder_of(self, commit: Commit) -> str:
        return f"{self.path}/commit={commit.name}"

    def _paths_of(self, commit: Commit) -> list[str]:
        if commit.kind == "copy":
            return self._folder.read_text(
                f"commit={commit.name}/{COPIED_PATHS}"
            ).splitlines()
        return [self._folder_of(commit)]

    def _scan(
        self, root: str | None, paths: list[str], parts: Collection[str] | None
    ) -> DataFrame:
        """Scan `paths`, using partition pruning for commits under `root` and a row filter for a plain table."""
        reader = self.spark.read
        if root and parts is not None:
            partition_col = self.spec.part_name
            df = (
                reader.schema(f"{self.spec.ddl}, {partition_col} string")
                .option("basePath", root)
                .parquet(*paths)
            )
            return df.filter(is_in(partition_col, parts)).drop("commit", partition_col)
        if self.spec.columns:
            reader = reader.schema(self.spec.ddl)
        df = reader.parquet(*paths, recursiveFileLookup=bool(root))
        return df if parts is None else df.filter(is_in(self.spec.part, parts))

    def _commit(self, df: DataFrame, kind: str, label: str) -> int:
        commits = self.commits()
        for commit in commits:
            if commit.label == label:
                return commit.rows
        name = _new_commit_name(len(commits) + 1, kind, label)
        columns = [
            f"CAST(`{column}` AS {sql_type}) AS `{column}`"
            for column, sql_type in self.spec.columns.items()
        ]
        if self.spec.part:
            columns.append(
                f"{'_folder' if '_folder' in df.columns else self.spec.part} AS {self.spec.part_name}"
            )
        observation = Observation()
        writer = (
            df.selectExpr(columns or ["*"])
            .observe(observation, F.expr("count(*) AS rows"))
            .write
        )
        writer.parquet(
            f"{self.path}/commit={name}",
            partitionBy=self.spec.part_name if self.spec.part else None,
        )
        row_count = observation.get["rows"]
        if self.commits() != commits:
            raise RuntimeError(
                f"another writer changed {self.path} meanwhile, so nothing was committed"
            )
        self._folder.write_text(_format_marker_name(name, row_count))
        return row_count


def rebalance_by_partition(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Rebalance `df` by table partition to avoid writing many small files. Spark splits oversized partitions."""
    if not spec.part:
        return df.hint("rebalance")
    return df.selectExpr("*", f"{spec.part} AS _folder").hint("rebalance", "_folder")


def _new_commit_name(version: int, kind: str, label: str) -> str:
    name = f"{version:08d}-{kind}-{uuid.uuid4().hex[:8]}-{label}"
    if not COMMIT_MARKER_PATTERN.fullmatch(_format_marker_name(name, 0)):
        raise ValueError(
            f"a label may hold only letters, digits, '_' and '-': {label!r}"
        )
    return name


def _format_marker_name(commit_name: str, row_count: int) -> str:
    return f"_committed.{commit_name}.{row_count}"


def _get_table_root(path: str) -> str | None:
    """Return the table folder containing a commit folder, or None for a plain table."""
    root, _, name = path.rpartition("/")
    return root if name.startswith("commit=") else None
