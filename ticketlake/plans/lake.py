"""The tables, logs and search index of one deployment."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

from ticketlake import schema
from ticketlake.plans.indexing import StoredIndex
from ticketlake.sources.logs import RecordLog, StageLog
from ticketlake.sources.tables import Table

LOAD_RECORD_SCHEMA = (
    "batch_no int, appended bigint, inserted bigint, updated bigint, unchanged bigint, "
    "bronze_rows bigint, gold_rows bigint"
)
STORES = (
    *(
        "landing",
        "dead_letters",
        "bronze",
        "silver",
        "quarantine",
        "gold",
        "gold_export",
        "index",
    ),
    *("stage_events", "loads", "erasures"),
)


class Lake:
    """A deployment's stores, each created on first write. ``namespace`` identifies the deployment in stage events.

    Each store is located at ``<root>/<name>`` unless ``locations`` overrides its path.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        namespace: str = "default",
        locations: Mapping[str, str] | None = None,
    ) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        paths = {name: f"{self.root}/{name}" for name in STORES} | dict(locations or {})
        if unknown := paths.keys() - STORES:
            raise ValueError(f"a lake has no store named {', '.join(sorted(unknown))}")
        self.landing = landing_table(spark, paths["landing"])
        self.dead_letters = dead_letter_table(spark, paths["dead_letters"])
        self.bronze = Table(spark, paths["bronze"], schema.TICKET_SCHEMA)
        self.silver = Table(spark, paths["silver"], schema.TICKET_SCHEMA)
        self.quarantine = Table(
            spark, paths["quarantine"], f"{schema.TICKET_SCHEMA}, reasons array<string>"
        )
        self.gold = Table(spark, paths["gold"], schema.GOLD_SCHEMA)
        self.gold_export = paths["gold_export"]
        self.index = StoredIndex(spark, paths["index"])
        self.events = StageLog(spark, paths["stage_events"], namespace)
        self.loads = RecordLog(spark, paths["loads"], LOAD_RECORD_SCHEMA)
        self.erasures = Table(
            spark, paths["erasures"], "customer string, ticket_id string"
        )

    def checkpoint(self, job: str) -> str:
        """Return the streaming checkpoint location for ``job``."""
        return f"{self.root}/checkpoints/{job}"

    def superseded(self) -> list[str]:
        """Return the directories of superseded versions. Jobs never delete them, so a retention job must."""
        index_tables = (
            self.index.chunks,
            self.index.keywords.terms,
            self.index.keywords.postings,
        )
        tables = (
            self.dead_letters,
            self.bronze,
            self.silver,
            self.gold,
            self.erasures,
            *index_tables,
        )
        return [path for table in tables for path in table.superseded()]


def landing_table(spark: SparkSession, path: str) -> Table:
    """Return the JSON-lines table of valid tickets, with one numbered directory per delivery."""
    return Table(spark, path, schema.LANDED_TICKET_SCHEMA, "json")


def dead_letter_table(spark: SparkSession, path: str) -> Table:
    """Return the JSON-lines table of rejected messages, with their full payloads and errors."""
    return Table(spark, path, schema.DEAD_LETTER_SCHEMA, "json")
