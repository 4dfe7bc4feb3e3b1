"""Parquet tables with atomic, idempotent writes.

Each write goes to a new `commit=<id>` directory and becomes visible only once a new manifest in
`_commits/` lists it. A job that fails midway leaves an orphaned directory that readers ignore.

A write can carry an idempotency label, `<series>-<step>`. The manifest records the last label of
each series, and a write with that label is skipped, which makes retries safe.

Small commits are compacted as they accumulate, so the manifest stays small for long-running
streams. A table supports one writer at a time. Files are never overwritten or deleted, so a running
query keeps its snapshot; `Table.unused_folders` lists what a retention policy may delete.
"""

import datetime
import json
import uuid
from collections.abc import Sequence
from dataclasses import dataclass, field
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickloom.schemas import TEXT, columns
from tickloom.sources.catalog import register_in_catalog
from tickloom.sources.files import NO_SUCCESS_FILE, Location

APPEND = "append"
UPSERT = "upsert"
REPLACE = "replace"
REPLACE_DATES = "dates"

# Compact the latest commits once there are MERGE_COMMITS of them and their total size is at least
# MERGE_GROWTH times the largest. This limits write amplification: a row is rewritten only when its
# commit grows by that factor.
MERGE_COMMITS, MERGE_GROWTH = 16, 4

_MANIFESTS_PER_FOLDER = 1000
_ORIGIN = "coalesce(origin, commit)"


class Commit(NamedTuple):
    """A completed write and its size in bytes. IDs sort in write order."""

    id: str
    kind: str
    label: str
    size: int


class Manifest(NamedTuple):
    """Table metadata: active commits, the last commit of each label series, and the SQL name."""

    version: int
    commits: list[Commit]
    last_labelled: dict[str, Commit]
    sql_name: str | None


@dataclass(frozen=True)
class Table:
    """A Parquet table backed by a commit log.

    `key` lists the columns that upserts match on. A write may omit the `optional` columns, which
    default to null. `extras` are optional internal columns that jobs store with each row; they are
    hidden from readers unless requested.
    """

    location: Location
    schema: StructType
    partition_by: str | None = None
    sort_by: tuple[str, ...] = ()
    key: tuple[str, ...] = ()
    optional: tuple[str, ...] = ()
    extras: StructType = field(default_factory=StructType)

    def create(self) -> None:
        """Create the table if it does not exist."""
        self._log.make_folder()

    def register(self, sql_name: str) -> None:
        """Register the table in the SQL catalog as `namespace.name`. Every write refreshes it."""
        manifest = self.manifest()
        if manifest.sql_name == sql_name:
            self._show(manifest)
        else:
            self._save(manifest._replace(sql_name=sql_name))

    def manifest(self) -> Manifest:
        """Return the latest manifest, or an empty one if none exists."""
        for folder in reversed(self._log.children()):
            for name in (self._log / folder).children()[-1:]:
                version, commits, last, sql_name = json.loads(
                    (self._log / folder / name).text()
                )
                last = {series: Commit(*commit) for series, commit in last.items()}
                return Manifest(
                    version, [Commit(*commit) for commit in commits], last, sql_name
                )
        return Manifest(0, [], {}, None)

    def commits(self) -> list[Commit]:
        """Return the active commits, oldest first."""
        return self.manifest().commits

    def last_label(self, series: str) -> str:
        """Return the last committed label in `series`, or an empty string if there is none."""
        commit = self.manifest().last_labelled.get(series)
        return commit.label if commit else ""

    def has_label(self, label: str) -> bool:
        """Return whether `label` is the last committed label in its series."""
        return bool(label) and self.last_label(_get_label_series(label)) == label

    def read(
        self,
        before: str | None = None,
        partitions: Sequence | None = None,
        extras: bool = False,
    ) -> DataFrame:
        """Read the current snapshot, or the previous one if the last write is labelled `before`.

        If `partitions` is given, only those partitions are read. A missing table reads as empty.
        Later writes don't affect the returned DataFrame.
        """
        commits = list(takewhile(lambda commit: commit.label != before, self.commits()))
        return self._rows(commits, partitions).select(*self._names(extras))

    def read_label(self, label: str) -> DataFrame:
        """Read only the rows written under `label`, which must be the last in its series."""
        commits = [
            c for c in self.manifest().last_labelled.values() if c.label == label
        ]
        return self._scan(commits).select(*self._names(extras=True))

    def read_since(self, commit_id: str) -> DataFrame:
        """Read the current rows first written after `commit_id`, even if compacted since."""
        df = self._rows([commit for commit in self.commits() if commit.id > commit_id])
        return df.filter(F.expr(_ORIGIN) > commit_id).select(*self._names(extras=True))

    def append(self, df: DataFrame, label: str = "") -> None:
        """Append `df`, unless `label` is already committed."""
        self._add(df, APPEND, label)

    def append_missing(self, df: DataFrame) -> None:
        """Append the rows not yet in the table (`EXCEPT ALL`), so reruns are idempotent."""
        df = df.select(*self.schema.names)
        self.append(df.exceptAll(self.read()) if self.commits() else df)

    def upsert(self, df: DataFrame, label: str = "") -> None:
        """Upsert `df`, replacing all rows with matching keys. Only `df` is written (merge-on-read).

        Does nothing if `label` is already committed.
        """
        if not self.key:
            raise ValueError(f"{self.location.path} has no key")
        self._add(df, UPSERT, label)

    def replace(
        self, df: DataFrame, label: str = "", expected_rows: int | None = None
    ) -> None:
        """Overwrite the table with `df`, which may be derived from the table itself.

        Does nothing if `label` is already committed. If the written row count differs from
        `expected_rows`, raises `ValueError` and leaves the table unchanged.
        """
        if self.has_label(label):
            return
        commit = self._write(df, REPLACE, label)
        if (
            expected_rows is not None
            and (actual := self._scan([commit]).count()) != expected_rows
        ):
            raise ValueError(
                f"{self.location.path}: expected {expected_rows} rows, got {actual}"
            )
        self._publish(commit)

    def replace_dates(
        self, df: DataFrame, first: datetime.date, last: datetime.date
    ) -> None:
        """Overwrite date partitions `first` through `last`, even those with no rows in `df`."""
        in_range = df.filter(F.col(self.partition_by).between(str(first), str(last)))
        self._publish(
            self._write(in_range, REPLACE_DATES, f"{REPLACE_DATES}-{first}_{last}")
        )

    def compact(self) -> None:
        """Compact all commits into one."""
        self._merge(self.commits(), REPLACE)

    def unused_folders(self) -> list[str]:
        """List directories no reader or restarted job needs. Call only when no writer is active."""
        _, commits, last, _ = self.manifest()
        replaced_at = max(
            (commit.id for commit in commits if commit.kind == REPLACE), default=""
        )
        referenced = {
            f"commit={c.id}" for c in (*commits, *last.values()) if c.id >= replaced_at
        }
        folders = (
            name for name in self.location.children() if name.startswith("commit=")
        )
        unused = [self.location / name for name in folders if name not in referenced]
        return [
            loc.path
            for loc in unused + [self._log / n for n in self._log.children()[:-2]]
        ]

    @property
    def _log(self) -> Location:
        return self.location / "_commits"

    @property
    def _stored(self) -> StructType:
        """The file schema. `origin`, the commit that added a row, is set only by compaction."""
        return columns(self.schema, self.extras, origin=TEXT)

    def _names(self, extras: bool) -> list[str]:
        return self.schema.names + (self.extras.names if extras else [])

    def _folder(self, commit_id: str) -> Location:
        return self.location / f"commit={commit_id}"

    def _scan(self, commits: list[Commit]) -> DataFrame:
        spark = self.location.spark
        schema = columns(self._stored, commit=TEXT)
        if not commits:
            nulls = (
                f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`"
                for f in schema
            )
            return spark.range(1).selectExpr(*nulls).limit(0)
        reader = spark.read.schema(schema).option("basePath", self.location.path)
        return reader.parquet(*(self._folder(commit.id).path for commit in commits))

    def _rows(
        self, commits: list[Commit], partitions: Sequence | None = None
    ) -> DataFrame:
        df = self._scan(commits)
        if partitions is not None:
            df = df.filter(F.col(self.partition_by).isin(list(partitions)))
        if all(commit.kind == APPEND for commit in commits[1:]):
            return df
        return self.location.spark.sql(
            f"SELECT * {self._in_force(commits)}", written=df
        )

    def _in_force(self, commits: list[Commit]) -> str:
        """Build SQL clauses that exclude the rows of `{written}` superseded by a later commit."""
        clauses = ["FROM {written} AS old"]
        conditions = [_build_commit_filter(commits)]
        if upserts := [commit for commit in commits[1:] if commit.kind == UPSERT]:
            key_match = " AND ".join(f"old.{name} <=> new.{name}" for name in self.key)
            latest_sql = f"""SELECT {", ".join(self.key)}, max(commit) AS commit
                FROM {{written}} WHERE {_build_commit_filter(upserts)} GROUP BY ALL"""
            clauses.append(
                f"LEFT ANTI JOIN ({latest_sql}) AS new ON {key_match} AND old.commit < new.commit"
            )
        for commit in commits[1:]:
            if commit.kind == REPLACE_DATES:
                first, last = commit.label.removeprefix(f"{REPLACE_DATES}-").split("_")
                in_range = f"{self.partition_by} BETWEEN '{first}' AND '{last}'"
                conditions.append(f"NOT ({in_range} AND commit < '{commit.id}')")
        return f"{' '.join(clauses)} WHERE {' AND '.join(conditions)}"

    def _add(self, df: DataFrame, kind: str, label: str) -> None:
        if self.has_label(label):
            return
        recent = list(
            takewhile(lambda commit: commit.kind == kind, reversed(self.commits()))
        )[::-1]
        for start in range(len(recent) - MERGE_COMMITS + 1):
            sizes = [commit.size for commit in recent[start:]]
            if sum(sizes) >= MERGE_GROWTH * max(sizes):
                self._merge(recent[start:], kind)
                break
        self._publish(self._write(df, kind, label))

    def _merge(self, commits: list[Commit], kind: str) -> None:
        df = self._rows(commits).hint("rebalance", *filter(None, [self.partition_by]))
        self._publish(self._write(df, kind, origin=_ORIGIN), merged=commits)

    def _write(
        self, df: DataFrame, kind: str, label: str = "", origin: str = "NULL"
    ) -> Commit:
        commit_id = f"{self.manifest().version + 1:09d}-{uuid.uuid4().hex[:8]}"
        partition_cols = [self.partition_by] if self.partition_by else []
        missing_cols = {*self.optional, *self.extras.names} - set(df.columns)
        exprs = (
            f"NULL AS {name}" if name in missing_cols else name
            for name in self._names(True)
        )
        df = df.selectExpr(*exprs, f"{origin} AS origin").to(self._stored)
        if self.sort_by:
            # Rebalance to write few files per day while still splitting skewed days across tasks.
            sort_cols = [*partition_cols, *self.sort_by]
            df = df.hint("rebalance", sort_cols[0]).sortWithinPartitions(*sort_cols)
        folder = self._folder(commit_id)
        df.write.options(**NO_SUCCESS_FILE).parquet(
            folder.path, partitionBy=partition_cols
        )
        return Commit(commit_id, kind, label, folder.size())

    def _publish(self, commit: Commit, merged: Sequence[Commit] = ()) -> None:
        manifest = self.manifest()
        active = (
            []
            if commit.kind == REPLACE
            else [c for c in manifest.commits if c not in merged]
        )
        last = manifest.last_labelled | (
            {_get_label_series(commit.label): commit} if commit.label else {}
        )
        self._save(manifest._replace(commits=[*active, commit], last_labelled=last))

    def _save(self, manifest: Manifest) -> None:
        version = manifest.version + 1
        temp_file = self.location / f"_manifest-{uuid.uuid4().hex[:8]}"
        temp_file.create(json.dumps(manifest._replace(version=version)))
        folder = self._log / f"{version // _MANIFESTS_PER_FOLDER:06d}"
        folder.make_folder()
        temp_file.move_to(folder / f"{version:09d}.json")
        if manifest.sql_name:
            self._show(manifest)

    def _show(self, manifest: Manifest) -> None:
        folders = [f"commit={commit.id}" for commit in manifest.commits]
        if self.partition_by:
            folders = [
                f"{folder}/{name}"
                for folder in folders
                for name in (self.location / folder).children()
                if name.startswith(f"{self.partition_by}=")
            ]
        register_in_catalog(
            manifest.sql_name,
            f"SELECT {', '.join(self.schema.names)} {self._in_force(manifest.commits)}",
            self.location,
            columns(self._stored, commit=TEXT),
            partitioning=["commit", *filter(None, [self.partition_by])],
            folders=folders,
        )


def _get_label_series(label: str) -> str:
    return label.partition("-")[0]


def _build_commit_filter(commits: list[Commit]) -> str:
    return (
        f"commit IN ({', '.join(repr(commit.id) for commit in commits)})"
        if commits
        else "false"
    )
