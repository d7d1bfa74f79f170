"""Incremental tables with atomic commits, so a failed job never leaves a partial update.

A table is a folder of numbered commit subfolders, one per Spark write, such as ``000003-add-2025-03``.
A commit becomes visible once Spark writes its ``_SUCCESS`` marker. The table consists of the latest complete
``all`` commit plus the complete ``add`` commits after it. A compacted commit such as ``from7`` supersedes
the preceding commits from number 7 on. Concurrent writers are not supported.
"""

import logging
import re
from collections.abc import Collection, Sequence
from typing import NamedTuple
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight import schemas
from tillsight.sources.files import Folder, ManagedFolder

log = logging.getLogger(__name__)

COMPACT_AFTER = 24


class Commit(NamedTuple):
    """A table subfolder containing the rows of commits ``since`` through ``number``."""

    number: int
    since: int
    name: str
    folder: Folder


class Table:
    """A Parquet table with atomic overwrites and appends.

    ``partition`` is a partition column name and the SQL expression that computes its value.
    :meth:`read` can prune on it, but the column is not added to the table's schema.
    """

    compact_after = COMPACT_AFTER

    def __init__(
        self,
        folder: Folder,
        schema: str | None = None,
        partition: tuple[str, str] | None = None,
    ):
        self.folder = folder
        self.schema = schema
        self.partition = partition
        self._own_writes: list[ManagedFolder] = []

    def exists(self) -> bool:
        return bool(self._current())

    def has_rows(self) -> bool:
        return self.exists() and not self.read().isEmpty()

    def count(self) -> int:
        """Return the row count, or 0 if the table does not exist."""
        return self.read().count() if self.exists() else 0

    def has(self, commit_name: str) -> bool:
        """Return whether an active commit has this name, without inspecting unrelated appends."""
        candidates = [
            commit
            for commit in self._writes()
            if commit.name == commit_name or commit.since < commit.number
        ]
        return any(commit.name == commit_name for commit in self._current(candidates))

    def version(self) -> str:
        """Return a version string that changes whenever the data changes."""
        return f"{self.folder.name}-{self._required()[-1].number}"

    def last_write(self) -> Commit | None:
        return next(reversed(self._current()), None)

    def obsolete_folders(self) -> list[str]:
        """List superseded and incomplete commits from earlier runs. They are never read and are safe to delete."""
        active_numbers = [commit.number for commit in self._current()]
        older_commits = (
            commit
            for commit in self._writes()
            if commit.number < max(active_numbers, default=0)
        )
        return [
            commit.folder.path
            for commit in older_commits
            if commit.number not in active_numbers
        ]

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the current snapshot, optionally only the given partitions. Raise if the table does not exist."""
        folders = [commit.folder for commit in self._required()]
        if partitions is not None:
            partition_names = {f"{self.partition[0]}={value}" for value in partitions}
            folders = [
                child
                for folder in folders
                for child in folder.children()
                if unquote(child.name) in partition_names
            ]
        return self._load(folders)

    def read_or_empty(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Like :meth:`read`, but return an empty DataFrame if the table does not exist."""
        return self.read(partitions) if self.exists() else self._load([])

    def read_write(self, commit_name: str) -> DataFrame:
        """Read the rows added by the named commit."""
        return self._load(
            [commit.folder for commit in self._required() if commit.name == commit_name]
        )

    def read_except(self, commit_name: str) -> DataFrame:
        """Read all active commits except the named one."""
        return self._load(
            [commit.folder for commit in self._current() if commit.name != commit_name]
        )

    def create(self) -> "Table":
        """Create an empty table with the configured schema if it does not exist."""
        return self if self.exists() else self.replace(self._load([]), "empty")

    def replace(self, df: DataFrame, commit_name: str = "rows") -> "Table":
        """Overwrite the table with ``df``. Readers see the previous snapshot until the commit completes.

        Superseded commits are deleted only if this instance wrote them.
        """
        self._write(df, "all", commit_name)
        self._remove_superseded()
        return self

    def compact(self) -> None:
        """Compact recent commits once the table has more than ``compact_after``, keeping only the last name.

        The first commit is excluded, as are older compactions that span more commits than all later ones
        combined. A row is therefore rewritten only about once each time the number of appends doubles.
        """
        _, *commits = self._current() or [None]
        if len(commits) >= self.compact_after:
            latest = commits[-1]
            while (
                len(commits) > 2
                and commits[0].number - commits[0].since
                > latest.number - commits[0].number
            ):
                del commits[0]
            self._write(
                self._load([commit.folder for commit in commits]),
                f"from{commits[0].since}",
                latest.name,
            )
            self._remove_superseded()

    def append(self, df: DataFrame, commit_name: str) -> bool:
        """Append ``df`` unless a commit with this name already exists. Return whether it was appended."""
        if self.has(commit_name):
            log.info("%s holds %s already", self.folder.name, commit_name)
            return False
        self._write(df, "add", commit_name)
        return True

    def load_once(self, df: DataFrame) -> bool:
        """Append ``df`` only if the table is missing or empty. Return whether it was appended."""
        if self.has_rows():
            log.info("%s has rows already", self.folder.name)
            return False
        self._write(df, "add", "load")
        return True

    def _writes(self) -> list[Commit]:
        commits = []
        for child in self.folder.children():
            match child.name.split("-", 2):
                case [number, commit_type, commit_name] if re.fullmatch(
                    r"\d+ (all|add|from\d+)", f"{number} {commit_type}"
                ):
                    since = {"all": 0, "add": number}.get(
                        commit_type, commit_type.removeprefix("from")
                    )
                    commits.append(
                        Commit(int(number), int(since), unquote(commit_name), child)
                    )
        return sorted(commits, key=lambda commit: commit.number)

    def _current(self, commits: Sequence[Commit] | None = None) -> list[Commit]:
        active_commits = []
        for commit in reversed(self._writes() if commits is None else commits):
            if (
                not active_commits or commit.number < active_commits[-1].since
            ) and commit.folder.is_complete():
                active_commits.append(commit)
        return active_commits[::-1]

    def _remove_superseded(self) -> None:
        active_paths = {commit.folder.path for commit in self._current()}
        for folder in [
            folder for folder in self._own_writes if folder.path not in active_paths
        ]:
            folder.remove()
            self._own_writes.remove(folder)

    def _required(self) -> list[Commit]:
        if active_commits := self._current():
            return active_commits
        raise FileNotFoundError(
            f"Nothing complete is stored at {self.folder.path}. Run the job that builds it."
        )

    def _write(self, df: DataFrame, commit_type: str, commit_name: str) -> None:
        commit_number = max((commit.number for commit in self._writes()), default=0) + 1
        output_df = self._conform(df, commit_number)
        if self.partition:
            partition_col, partition_expr = self.partition
            writer = self._arrange(
                output_df.withColumn(partition_col, F.expr(partition_expr))
            ).write.partitionBy(partition_col)
        else:
            writer = output_df.write
        target = (
            self.folder
            / f"{commit_number:06d}-{commit_type}-{quote(commit_name, safe='')}"
        )
        self._own_writes.append(ManagedFolder(target, writer.format("parquet")))

    def _arrange(self, df: DataFrame) -> DataFrame:
        return df

    def _conform(self, df: DataFrame, commit_number: int) -> DataFrame:
        return schemas.enforce_schema(df, self.schema, self.folder.path)

    def _load(self, folders: Sequence[Folder]) -> DataFrame:
        reader = self.folder.spark.read.option("recursiveFileLookup", True)
        return reader.load(
            [folder.pattern for folder in folders], "parquet", self.schema
        )


class PartitionedTable(Table):
    """A table with many partitions. Rows are rebalanced first to avoid every task writing to every partition."""

    def _arrange(self, df: DataFrame) -> DataFrame:
        return df.hint("rebalance", self.partition[0])


class UpsertTable(Table):
    """A merge-on-read table. Upserts write only the changed rows, and reads keep the latest row per key.

    The table is fully compacted once it exceeds ``compact_after`` commits, to keep reads cheap.
    """

    def __init__(
        self,
        folder: Folder,
        schema: str,
        key: Sequence[str],
        compact_after: int = COMPACT_AFTER,
    ):
        super().__init__(folder, f"{schema}, write_number int")
        self.key = key
        self.compact_after = compact_after

    def upsert(self, changes_df: DataFrame, commit_name: str = "changes") -> None:
        """Insert or update one row per key. This operation is idempotent."""
        self._write(changes_df, "add", commit_name)
        if len(self._current()) > self.compact_after:
            self.replace(self.read(), commit_name)

    def versions(self) -> DataFrame:
        """Return current rows and any uncompacted older versions. Unlike :meth:`read`, this needs no shuffle."""
        return (
            super()
            ._load([commit.folder for commit in self._current()])
            .drop("write_number")
        )

    def _conform(self, df: DataFrame, commit_number: int) -> DataFrame:
        return super()._conform(
            df.withColumn("write_number", F.lit(commit_number)), commit_number
        )

    def _load(self, folders: Sequence[Folder]) -> DataFrame:
        df = super()._load(folders)
        if len(folders) > 1:
            version_rank = f"row_number() OVER (PARTITION BY {', '.join(self.key)} ORDER BY write_number DESC)"
            df = df.selectExpr("*", f"{version_rank} AS _age").filter("_age = 1")
        return df.drop("_age", "write_number")


class MonthlyTable(Table):
    """A table partitioned by its ``month`` column, where each month can be overwritten independently."""

    def __init__(self, folder: Folder, schema: str):
        super().__init__(folder, schema, ("of_month", "string(month)"))

    def replace_months(self, df: DataFrame) -> "MonthlyTable":
        """Overwrite only the month partitions present in ``df``."""
        self._write(df, "add", "months")
        return self

    def months(self) -> list[str]:
        """Return the stored months in ascending order, formatted like ``2024-03-01``."""
        return sorted(self._newest())

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        latest_folders = self._newest()
        return self._load(
            [
                latest_folders[month]
                for month in latest_folders
                if partitions is None or month in partitions
            ]
        )

    def _newest(self) -> dict[str, Folder]:
        partition_folders = (
            folder for commit in self._required() for folder in commit.folder.children()
        )
        return {folder.name.partition("=")[2]: folder for folder in partition_folders}
