"""The periodic refresh: ingest, merge subject to the quality gate, export gold and rebuild the index.

Bronze and silver each record their landing zone high-water mark in their write labels.
A stage that reruns, in a retry or in the next refresh, therefore processes only data it has not yet committed.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from time import sleep
from typing import NamedTuple

from ticketlake import schema
from ticketlake.models.inference import EmbeddingModel
from ticketlake.operators import quality, zones
from ticketlake.plans import lakehouse
from ticketlake.plans.intake import REPLAY_LABEL
from ticketlake.plans.lake import Lake
from ticketlake.session import scratch
from ticketlake.sources.tables import Table
from ticketlake.sources.topics import KafkaTopic, Topic
from ticketlake.streaming.ingest import ingest
from ticketlake.streaming.runner import StreamRun

log = logging.getLogger(__name__)

ATTEMPT_SCHEMA = (
    "stage string, attempt int, status string, rows_before bigint, rows_after bigint"
)


class StageAttempt(NamedTuple):
    """One attempt at a stage, with the row count of its output table before and after."""

    stage: str
    attempt: int
    status: str
    rows_before: int
    rows_after: int


class RefreshFailed(RuntimeError):
    """A task exhausted its retries. ``attempts`` ends with the stages that were ``SKIPPED``."""

    def __init__(self, cause: Exception, attempts: Sequence[StageAttempt]) -> None:
        super().__init__(f"the refresh stopped: {cause}")
        self.attempts = list(attempts)


class _Stage(NamedTuple):
    name: str
    run: Callable[[], object]
    store: Table


def load_landed_bronze(lake: Lake) -> None:
    """Append to bronze the tickets that have landed since its last load."""
    pending, label = lake.landing.unread_by(lake.bronze, lakehouse.LANDING_LABEL)
    if pending:
        lakehouse.append_bronze(lake.bronze, lake.landing.read_parts(pending), label)


def merge_landed_silver(lake: Lake) -> None:
    """Merge into silver the tickets that have landed since its last merge.

    A replayed dead letter is dropped if it is older than the ticket's current version.
    """
    pending, label = lake.landing.unread_by(lake.silver, lakehouse.LANDING_LABEL)
    if not pending:
        return
    replayed = [part for part in pending if part.label.startswith(REPLAY_LABEL)]
    tickets = lake.landing.read_parts(
        [part for part in pending if part not in replayed]
    )
    if replayed:
        tickets = tickets.unionByName(
            zones.drop_stale_versions(
                lake.landing.read_parts(replayed), lake.landing.read()
            )
        )
    lakehouse.merge_silver(lake.silver, tickets, "msg_offset", label)


@dataclass(frozen=True)
class Refresh:
    """One refresh of ``lake`` from ``topic``. A failed task is retried up to ``retries`` times.

    With ``reuse_vectors`` only new texts are embedded, so the model must be the one that built the index. With
    ``store_postings`` later searches avoid scanning the text. Rejected messages go to ``dead_letters``, which
    defaults to the lake's dead-letter table.
    """

    lake: Lake
    topic: Topic
    load_model: Callable[[], EmbeddingModel]
    retries: int = 2
    retry_delay_seconds: float = 120
    batch_limit: int | None = None
    reuse_vectors: bool = False
    store_postings: bool = False
    dead_letters: Table | KafkaTopic | None = None

    def run(self) -> list[StageAttempt]:
        """Run all stages and return their attempts, or raise :class:`RefreshFailed`."""
        lake = self.lake
        tasks = [
            [_Stage(schema.INGEST_STAGE, self._ingest, lake.landing)],
            [
                _Stage(
                    schema.BRONZE_STAGE, lambda: load_landed_bronze(lake), lake.bronze
                ),
                _Stage(schema.SILVER_STAGE, self._merge_and_check_silver, lake.silver),
                _Stage(schema.GOLD_STAGE, self._merge_and_export_gold, lake.gold),
            ],
            [_Stage(schema.INDEX_STAGE, self._rebuild_index, lake.index.chunks)],
        ]
        attempts: list[StageAttempt] = []
        try:
            with scratch(lake.spark):
                for task in tasks:
                    self._run_task(task, attempts)
        except Exception as error:
            attempted = {attempt.stage for attempt in attempts}
            row_counts = {
                stage.name: stage.store.count()
                for task in tasks
                for stage in task
                if stage.name not in attempted
            }
            skipped = [
                StageAttempt(stage, 0, "SKIPPED", count, count)
                for stage, count in row_counts.items()
            ]
            raise RefreshFailed(error, attempts + skipped) from error
        return attempts

    def _run_task(self, task: Sequence[_Stage], attempts: list[StageAttempt]) -> None:
        for attempt_no in range(1, self.retries + 2):
            try:
                for stage in task:
                    self._run_stage(stage, attempt_no, attempts)
                return
            except Exception as error:
                if attempt_no > self.retries:
                    raise
                log.warning(
                    "%s failed (%s); trying again in %g s",
                    stage.name,
                    error,
                    self.retry_delay_seconds,
                )
                sleep(self.retry_delay_seconds)

    def _run_stage(
        self, stage: _Stage, attempt_no: int, attempts: list[StageAttempt]
    ) -> None:
        rows_before, status = stage.store.count(), "FAIL"
        try:
            with self.lake.events.run(stage.name):
                stage.run()
            status = "COMPLETE"
        finally:
            attempts.append(
                StageAttempt(
                    stage.name, attempt_no, status, rows_before, stage.store.count()
                )
            )

    def _ingest(self) -> None:
        config = StreamRun(self.lake.checkpoint("ingest"))
        dead_letters = self.dead_letters or self.lake.dead_letters
        ingest(
            self.topic.stream(self.batch_limit), self.lake.landing, dead_letters, config
        )

    def _merge_and_check_silver(self) -> None:
        """Merge silver, then run the quality gate. It protects gold and the index but does not roll back the merge."""
        merge_landed_silver(self.lake)
        quality.enforce_expectations(self.lake.silver.read())

    def _merge_and_export_gold(self) -> None:
        lakehouse.promote_silver(self.lake)
        lakehouse.export_gold(self.lake.gold, self.lake.gold_export)

    def _rebuild_index(self) -> None:
        if self.reuse_vectors:
            self.lake.index.update(self.lake.gold.read(), self.load_model)
        else:
            self.lake.index.rebuild_from_export(self.lake.gold_export, self.load_model)
        if self.store_postings:
            self.lake.index.add_postings()
