"""Tables stored as directories of plain Parquet or JSON files.

Spark cannot overwrite files that it is reading, and a failed overwrite loses the existing data. Each
write therefore goes to a new numbered subdirectory, a *part*, which becomes visible only once its empty
commit marker exists. Nothing is modified or deleted in place. Concurrent writers are not supported.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, struct
from pyspark.sql.types import StructType

from ticketlake import storage
from ticketlake.partitioning import skew_join
from ticketlake.session import create_local_df

_LABEL_PATTERN = r"[\w-]*"
PART_DIR_PATTERN = rf"/((\d+)\.(append|replace)\.({_LABEL_PATTERN})\.\w+)/"
_COMMIT_MARKER_PATTERN = re.compile(rf"{PART_DIR_PATTERN}_ROWS-(\d+)$")


class SchemaMismatchError(ValueError):
    """Raised when a DataFrame's column names or types do not match the table schema."""


@dataclass(frozen=True)
class Part:
    """Metadata for one committed write."""

    path: str
    number: int
    replaces: bool
    label: str
    rows: int


class Table:
    """A file-backed table that supports appends and full overwrites.

    An optional ``label`` identifies a write's source batch and makes the write idempotent. If ``schema``
    is set, a table that was never written reads as empty. ``options`` are passed to the DataFrameWriter.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | None = None,
        file_format: str = "parquet",
        options: Mapping[str, str] | None = None,
    ) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self.file_format = file_format
        self._schema = schema
        self._options = {**storage.WRITE_OPTIONS, **(options or {})}
        self._written_types: list[tuple[str, str]] = []

    def parts(self) -> list[Part]:
        """List all committed parts, oldest first, including superseded ones."""
        matches = map(
            _COMMIT_MARKER_PATTERN.search,
            storage.find(self.spark, self.path, "*/_ROWS-*"),
        )
        return [
            Part(
                f"{self.path}/{part_dir}",
                int(number),
                mode == "replace",
                label,
                int(row_count),
            )
            for part_dir, number, mode, label, row_count in (
                match.groups() for match in matches if match
            )
        ]

    def exists(self) -> bool:
        return bool(self.parts())

    def last_label(self) -> str:
        """Return the latest part's label, or an empty string if it is unlabelled or there are no parts."""
        parts = self.parts()
        return parts[-1].label if parts else ""

    def count(self) -> int:
        """Return the row count from the commit markers, without scanning the data."""
        return sum(part.rows for part in _get_active_parts(self.parts()))

    def superseded(self) -> list[str]:
        """List the part directories that a retention job can safely delete.

        Excludes parts needed to read the table or retry the latest write, and each source's latest part.
        """
        parts = self.parts()
        latest = {part.label.rpartition("-")[0]: part for part in parts}
        retained = {
            *_get_active_parts(parts),
            *_get_active_parts(parts, before=self.last_label()),
            *latest.values(),
        }
        return [part.path for part in parts if part not in retained]

    def unread_by(self, consumer: Table, source_name: str) -> tuple[list[Part], str]:
        """Return the parts that ``consumer`` has not processed, and the label that marks them as processed.

        The label combines ``source_name``, which identifies this table, with its latest part number.
        """
        labels = (part.label.rpartition("-") for part in consumer.parts())
        high_water_mark = max(
            (int(number) for source, _, number in labels if source == source_name),
            default=0,
        )
        unread_parts = [part for part in self.parts() if part.number > high_water_mark]
        return (
            unread_parts,
            f"{source_name}-{unread_parts[-1].number if unread_parts else high_water_mark}",
        )

    def read(self, before: str = "") -> DataFrame:
        """Return a snapshot of the table that is unaffected by later writes.

        Trailing parts whose label equals ``before`` are excluded, so that a retried step reads the same
        input as its first attempt.
        """
        return self.read_parts(_get_active_parts(self.parts(), before))

    def read_parts(self, parts: Sequence[Part]) -> DataFrame:
        """Read the table as if it contained only ``parts``."""
        if not parts:
            if not self._schema:
                raise FileNotFoundError(f"no table has been written at {self.path}")
            return create_local_df(self.spark, [], self._schema)
        reader = self.spark.read.format(self.file_format)
        return reader.load([part.path for part in parts], schema=self._schema)

    def append(self, df: DataFrame, label: str = "") -> int:
        """Append ``df`` and return the part's row count. The write is skipped if ``label`` is already committed."""
        parts = self.parts()
        for part in parts:
            if label and part.label == label:
                return part.rows
        if parts and self.file_format == "parquet":
            df = _conform_to_schema(
                df,
                self._written_types or self.spark.read.parquet(parts[-1].path).dtypes,
            )
        return self._write(df, parts, "append", label)

    def replace(self, df: DataFrame, label: str = "") -> int:
        """Overwrite the table with ``df`` and return its row count. ``df`` may be derived from this table."""
        return self._write(df, self.parts(), "replace", label)

    def _write(
        self, df: DataFrame, existing_parts: Sequence[Part], mode: str, label: str
    ) -> int:
        if not re.fullmatch(_LABEL_PATTERN, label):
            raise ValueError(
                f"a label may hold only letters, digits, '_' and '-': {label!r}"
            )
        if self._schema:
            fields = StructType.fromDDL(self._schema)
            df = _conform_to_schema(
                df, [(field.name, field.dataType.simpleString()) for field in fields]
            )
        part_number = existing_parts[-1].number + 1 if existing_parts else 1
        part_path = (
            f"{self.path}/{part_number:010d}.{mode}.{label}.{uuid.uuid4().hex[:8]}"
        )
        observation = Observation()
        writer = df.observe(observation, expr("count(*) AS rows")).write
        writer.options(**self._options).save(part_path, self.file_format)
        row_count = observation.get["rows"]
        storage.touch(self.spark, f"{part_path}/_ROWS-{row_count}")
        self._written_types = df.dtypes
        return row_count


class VersionedTable(Table):
    """A merge-on-read table: batches are appended, and reads return only the highest ``version`` per ``key``.

    Batches can therefore arrive in any order. Compact with ``table.replace(table.read())`` to drop older versions.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        version: str,
    ) -> None:
        super().__init__(spark, path, schema)
        self.key = list(key)
        self.version = version

    def count(self) -> int:
        return self.read().count()

    def read_parts(self, parts: Sequence[Part]) -> DataFrame:
        df = super().read_parts(parts)
        if not parts:
            return df
        # Part directories sort in write order, so the later part breaks ties between equal versions.
        sort_key = struct(
            self.version, expr("split_part(_metadata.file_path, '/', -2) AS part")
        )
        keyed_df = df.withColumns({"_key": struct(*self.key), "_stamp": sort_key})
        latest_versions_df = keyed_df.groupBy("_key").agg(
            F.max("_stamp").alias("_newest")
        )
        return (
            skew_join(keyed_df, latest_versions_df, "_key")
            .where("_stamp = _newest")
            .select(df.columns)
        )


def _get_active_parts(parts: Sequence[Part], before: str = "") -> Sequence[Part]:
    while before and parts and parts[-1].label == before:
        parts = parts[:-1]
    start = max((index for index, part in enumerate(parts) if part.replaces), default=0)
    return parts[start:]


def _conform_to_schema(
    df: DataFrame, expected_dtypes: list[tuple[str, str]]
) -> DataFrame:
    if sorted(df.dtypes) != sorted(expected_dtypes):
        raise SchemaMismatchError(
            f"the table has columns {expected_dtypes}, but the rows have {df.dtypes}"
        )
    return (
        df
        if df.dtypes == expected_dtypes
        else df.select([name for name, _ in expected_dtypes])
    )
