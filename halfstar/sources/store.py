"""Versioned storage of job outputs as plain Parquet tables.

Overwriting a table in place corrupts it if the job fails midway, so each run writes its tables
to a new folder and commits by adding a manifest last. Readers use the latest folder that has a
manifest, so a run's tables become visible atomically. This module never deletes data: retention
of old versions is up to the owner of the folder.
"""

import json
import uuid
from collections import deque
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from halfstar.session import run_concurrently
from halfstar.sources.files import (
    create_text_atomically,
    path_exists,
    matches_descending,
    read_text,
)
from halfstar.sources.scratch import scratch_path

MANIFEST_FILE = "manifest.json"


class OutputValidationError(RuntimeError):
    """Raised when a job's output fails validation and is not published."""


@dataclass
class Version:
    """The tables written by one job run, with JSON-serializable metadata in `notes`."""

    spark: SparkSession
    folder: str
    number: int
    schemas: dict[str, dict] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)

    @property
    def name(self) -> str:
        """The version's folder name within its store."""
        return self.folder.rpartition("/")[2]

    def write(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Write a table and read it back."""
        df.write.parquet(f"{self.folder}/{name}", partitionBy=partition_by)
        self.schemas[name] = df.schema.jsonValue()
        return self.read(name)

    def write_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Write independent tables concurrently."""
        run_concurrently(
            self.spark, *(partial(self.write, *table) for table in tables.items())
        )

    def read(self, name: str) -> DataFrame:
        """Read a table from this version, preserving its original column order."""
        schema = StructType.fromJson(self.schemas[name])
        return (
            self.spark.read.schema(schema)
            .parquet(f"{self.folder}/{name}")
            .select(schema.names)
        )


@dataclass(frozen=True)
class Store:
    """A job's versioned output folder. Assumes one writer at a time."""

    spark: SparkSession
    folder: str

    def latest(self) -> Version | None:
        """Return the latest published version, or None if there is none."""
        for folder in matches_descending(self.spark, f"{self.folder}/version-*"):
            if path_exists(self.spark, f"{folder}/{MANIFEST_FILE}"):
                manifest = json.loads(
                    read_text(self.spark, f"{folder}/{MANIFEST_FILE}")
                )
                return Version(self.spark, folder, **manifest)
        return None

    def current(self) -> Version:
        """Return the latest published version, or raise `FileNotFoundError` if there is none."""
        version = self.latest()
        if version is None:
            raise FileNotFoundError(f"Nothing has been published in {self.folder}")
        return version

    @contextmanager
    def new_version(self) -> Iterator[Version]:
        """Yield an empty version and publish it if the block exits without an error."""
        previous = self.latest()
        number = previous.number + 1 if previous else 0
        # The random suffix prevents a retry from reusing the folder of a failed attempt.
        folder = f"{self.folder}/version-{number:010d}-{uuid.uuid4().hex[:8]}"
        version = Version(self.spark, folder, number)
        yield version
        manifest = {
            "number": number,
            "schemas": version.schemas,
            "notes": version.notes,
        }
        create_text_atomically(
            self.spark, f"{folder}/{MANIFEST_FILE}", json.dumps(manifest)
        )

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Publish a single-table version and return the stored table."""
        with self.new_version() as version:
            return version.write(name, df)


@dataclass(frozen=True)
class SingleWriterStore(Store):
    """A store for a sole writer that caches its last published version to avoid file listings."""

    _newest: deque[Version] = field(default_factory=partial(deque, maxlen=1))

    def latest(self) -> Version | None:
        return self._newest[0] if self._newest else super().latest()

    @contextmanager
    def new_version(self) -> Iterator[Version]:
        with super().new_version() as version:
            # Invalidate the cache: if publishing fails, only storage shows whether it committed.
            self._newest.clear()
            yield version
        self._newest.append(version)


def get_job_folder(spark: SparkSession, output_dir: str | None, name: str) -> str:
    """Return `<output_dir>/<name>`, or a new scratch path if no `output_dir` is given."""
    return f"{output_dir}/{name}" if output_dir else scratch_path(spark, name)


def get_job_store(spark: SparkSession, output_dir: str | None, name: str) -> Store:
    """Return the versioned store at the path given by `get_job_folder`."""
    return Store(spark, get_job_folder(spark, output_dir, name))
