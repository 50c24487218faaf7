"""Versioned outputs with atomic commits, so that an interrupted job never exposes partial results.

Each write goes to a new numbered directory under the output path and is committed by creating an empty marker
file next to it. Readers therefore see either the old or the new content, never a mix, and writes never delete
data. Each output supports one writer at a time; cleanup of superseded versions is left to the storage retention policy.

    scores/000001-full/   scores/000001-full.done
    scores/000002-added/  scores/000002-added.done
    scores/000003-added/  (no marker: uncommitted write, ignored)
"""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from holdfast.sources import files

_VERSION_ENTRY_PATTERN = re.compile(
    r"(?P<folder>(?P<number>\d+)-(?P<kind>full|added))(?P<done>\.done)?"
)

# Match the CSV dialect of spreadsheets and pandas: escape quotes by doubling them and preserve whitespace.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


@dataclass(frozen=True)
class VersionedOutput:
    """An output path that stores successive versions of one result."""

    spark: SparkSession
    path: str

    def _entries(self) -> list[re.Match]:
        matches = filter(
            None,
            map(
                _VERSION_ENTRY_PATTERN.fullmatch,
                files.list_names(self.spark, self.path),
            ),
        )
        return sorted(matches, key=lambda entry: int(entry["number"]))

    def _finished(self) -> list[re.Match]:
        return [entry for entry in self._entries() if entry["done"]]

    def exists(self) -> bool:
        return bool(self._finished())

    def current_folders(self) -> list[str]:
        """Return the directories of the current snapshot: the latest full version and all later appends."""
        committed = self._finished()
        if not committed:
            raise FileNotFoundError(f"nothing has been published at {self.path}")
        start = max(
            (i for i, entry in enumerate(committed) if entry["kind"] == "full"),
            default=0,
        )
        return [f"{self.path}/{entry['folder']}" for entry in committed[start:]]

    @contextmanager
    def new_version(self, kind: str = "full") -> Iterator[str]:
        """Yield the directory for a new version and commit it if the block exits without an error."""
        version = (
            max((int(entry["number"]) for entry in self._entries()), default=0) + 1
        )
        version_dir = f"{self.path}/{version:06d}-{kind}"
        yield version_dir
        files.create_file(self.spark, f"{version_dir}.done")


class Table(VersionedOutput):
    """A Parquet table with atomic overwrites and appends."""

    def read(self) -> DataFrame:
        return self.spark.read.parquet(*self.current_folders())

    def replace(self, df: DataFrame, partition_by: str | None = None) -> DataFrame:
        """Overwrite the table with ``df``, optionally partitioned by ``partition_by``, and return the written rows."""
        return self._write(df, "full", partition_by)

    def append(self, df: DataFrame) -> DataFrame:
        """Atomically append ``df`` and return the appended rows, read back from storage."""
        return self._write(df, "added")

    def _write(
        self, df: DataFrame, kind: str, partition_by: str | None = None
    ) -> DataFrame:
        with self.new_version(kind) as version_dir:
            df.write.parquet(version_dir, partitionBy=partition_by)
        written_df = self.spark.read.schema(df.schema).parquet(version_dir)
        return written_df.select(*df.columns) if partition_by else written_df


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """Read the versioned table at ``path``, falling back to plain Parquet if it has no committed version."""
    table = Table(spark, path)
    return table.read() if table.exists() else spark.read.parquet(path)


class CsvReport(VersionedOutput):
    """Versioned CSV files with a header, for consumers outside Spark."""

    def replace(self, df: DataFrame) -> None:
        with self.new_version() as version_dir:
            df.write.csv(version_dir, **CSV_OPTIONS)

    def read(self, schema=None) -> DataFrame:
        return self.spark.read.csv(
            self.current_folders(), schema=schema, multiLine=True, **CSV_OPTIONS
        )


class Document(VersionedOutput):
    """A small versioned JSON document, such as fitted imputation values or the best hyperparameters."""

    def replace(self, content: Any) -> None:
        with self.new_version() as version_dir:
            files.write_json(self.spark, f"{version_dir}/document.json", content)

    def read(self) -> Any:
        return files.read_json(
            self.spark, f"{self.current_folders()[-1]}/document.json"
        )
