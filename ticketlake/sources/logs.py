"""Append-only job logs, stored as one small JSON file per record."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import UTC, datetime
from pathlib import PurePosixPath
from typing import Any

from pyspark.sql import DataFrame, Row, SparkSession

from ticketlake import schema, storage
from ticketlake.session import create_local_df
from ticketlake.sources.files import read_json_lines


@dataclass(frozen=True)
class RecordLog:
    """A log of records keyed by name. Writes launch no Spark job, so they work even on an unhealthy cluster."""

    spark: SparkSession
    path: str
    record_schema: str

    def add(self, name: str, record: Mapping[str, Any]) -> None:
        storage.write_text(
            self.spark, self.path, f"{name}.json", json.dumps(record) + "\n"
        )

    def get(self, name: str) -> Row:
        return read_json_lines(
            self.spark, f"{self.path}/{name}.json", self.record_schema
        ).first()

    def names(self) -> set[str]:
        return {
            PurePosixPath(path).stem
            for path in storage.find(self.spark, self.path, "*.json")
        }

    def read(self) -> DataFrame:
        if not storage.exists(self.spark, self.path):
            return create_local_df(self.spark, [], self.record_schema)
        return read_json_lines(self.spark, self.path, self.record_schema)


class StageLog:
    """A log of START, COMPLETE and FAIL events for the deployment identified by ``namespace``."""

    def __init__(
        self, spark: SparkSession, path: str, namespace: str = "default"
    ) -> None:
        self.namespace = namespace
        self._records = RecordLog(spark, path, schema.STAGE_EVENT_SCHEMA)

    @contextmanager
    def run(self, stage: str) -> Iterator[str]:
        """Log the enclosed block as one run of ``stage`` and yield its run ID. Exceptions are re-raised."""
        run_id = str(uuid.uuid4())
        self.emit(stage, "START", run_id)
        try:
            yield run_id
        except BaseException:
            self.emit(stage, "FAIL", run_id)
            raise
        self.emit(stage, "COMPLETE", run_id)

    def emit(self, stage: str, event_type: str, run_id: str) -> None:
        event = {
            "run_id": run_id,
            "event_type": event_type,
            "event_time": datetime.now(UTC).isoformat(timespec="microseconds"),
            "job_namespace": self.namespace,
            "job_name": stage,
            "producer": "urn:ticketlake",
        }
        self._records.add(f"{run_id}-{event_type}", event)

    def read(self) -> DataFrame:
        """Return all events in the schema expected by :mod:`ticketlake.operators.runs`."""
        return self._records.read()
