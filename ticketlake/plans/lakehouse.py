"""Load the landing zone into bronze and merge it into silver and gold."""

from __future__ import annotations

import logging
import math
import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import expr, struct
from pyspark.sql.streaming import StreamingQuery

from ticketlake import storage
from ticketlake.operators import message_reports, quality, zone_reports, zones
from ticketlake.operators.validation import parse_landing_tickets
from ticketlake.plans.lake import Lake, landing_table
from ticketlake.schema import TICKET_FIELDS
from ticketlake.session import cached, materialize, materialize_if_expensive
from ticketlake.sources import files
from ticketlake.sources.tables import PART_DIR_PATTERN, Part, Table
from ticketlake.streaming.runner import StreamRun

log = logging.getLogger(__name__)

# Prefix of the write labels in which bronze and silver record their landing zone high-water mark.
LANDING_LABEL = "landing"
_FILE_LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


@dataclass(frozen=True)
class SilverMergeMetrics:
    """Row counts for a silver merge, excluding rows with a null id."""

    inserted: int
    updated: int
    unchanged: int


@dataclass(frozen=True)
class LoadMetrics:
    """Bronze and silver row counts for one batch, and the number of ambiguous silver rows excluded from gold."""

    appended: int
    silver: SilverMergeMetrics
    ambiguous_rows: int


def append_bronze(bronze: Table, tickets: DataFrame, label: str = "") -> int:
    """Append tickets unchanged and return the row count. Fails if the table schema does not match."""
    appended = bronze.append(tickets.select(*TICKET_FIELDS), label)
    log.info("appended %d rows to %s", appended, bronze.path)
    return appended


def merge_silver(
    silver: Table, tickets: DataFrame, order_col: str, label: str = ""
) -> SilverMergeMetrics:
    """Upsert the cleaned latest version of each ticket, by ``order_col``, creating the table if needed."""
    merged = zones.upsert(
        silver.read(before=label),
        materialize_if_expensive(zones.build_silver_rows(tickets, order_col)),
    )
    observation = Observation()
    counts = [
        expr(f"count_if(action = '{action}' AND ticket_id IS NOT NULL) AS {action}")
        for action in ("inserted", "updated", "unchanged")
    ]
    silver.replace(merged.observe(observation, *counts).drop("action"), label)
    metrics = SilverMergeMetrics(**observation.get)
    log.info("merged into %s: %s", silver.path, metrics)
    return metrics


def merge_gold(gold: Table, silver: DataFrame) -> int:
    """Upsert a document for each ``silver`` ticket, creating the table if needed.

    Rows with a null or duplicate id are excluded as ambiguous; their count is returned.
    """
    observation = Observation()
    gold.replace(zones.upsert_gold_rows(gold.read(), silver, observation))
    ambiguous_count = observation.get["rows"]
    if ambiguous_count:
        log.warning(
            "left %d silver rows with a null or repeated id out of %s",
            ambiguous_count,
            gold.path,
        )
    return ambiguous_count


def promote_silver(lake: Lake) -> int:
    """Merge all of silver into gold, including unchanged rows."""
    return merge_gold(lake.gold, lake.silver.read())


def export_gold(gold: Table, output_dir: str) -> None:
    """Export gold for downstream use as JSON-lines files directly in ``output_dir``, overwriting the last export."""
    files.write_json_lines(gold.read(), output_dir)


def load_lines(lake: Lake, lines: DataFrame, label: str = "") -> LoadMetrics:
    """Load landing lines into bronze, silver and gold, with no quality gate. Merges keep each ticket's last line."""
    with cached(
        parse_landing_tickets(lines).select(*TICKET_FIELDS, "position")
    ) as tickets:
        appended = append_bronze(lake.bronze, tickets, label)
        silver_metrics = merge_silver(lake.silver, tickets, "position", label)
    return LoadMetrics(appended, silver_metrics, promote_silver(lake))


def load_landing(lake: Lake, landing_path: str) -> LoadMetrics:
    """Load the landing zone at ``landing_path`` into bronze, silver and gold, with no quality gate.

    If it holds numbered deliveries from the ingest job, each committed delivery is loaded once. Any other
    directory of JSON-lines files is loaded in full, in file name order.
    """
    deliveries = landing_table(lake.spark, landing_path)
    if deliveries.exists():
        return load_deliveries(lake, deliveries)
    return load_lines(lake, files.read_landing_lines(lake.spark, landing_path))


def load_deliveries(lake: Lake, landing: Table, up_to: float = math.inf) -> LoadMetrics:
    """Incrementally load committed deliveries, up to and including delivery number ``up_to``.

    The version with the highest ``msg_offset`` is kept for each ticket, across loads. Lines without an offset are
    ordered by delivery, then by line. The result is the same whether deliveries are loaded separately or together.
    """

    def get_pending_parts(zone: Table) -> list[Part]:
        return [
            part
            for part in landing.unread_by(zone, LANDING_LABEL)[0]
            if part.number <= up_to
        ]

    appended = 0
    silver_metrics = SilverMergeMetrics(0, 0, 0)
    if pending := get_pending_parts(lake.bronze):
        appended = append_bronze(
            lake.bronze,
            _read_deliveries(lake, pending),
            f"{LANDING_LABEL}-{pending[-1].number}",
        )
    if pending := get_pending_parts(lake.silver):
        tickets = _read_deliveries(lake, pending)
        if earlier_parts := [
            part for part in landing.parts() if part.number < pending[0].number
        ]:
            tickets = zones.drop_stale_versions(
                tickets, landing.read_parts(earlier_parts)
            )
        silver_metrics = merge_silver(
            lake.silver, tickets, "version", f"{LANDING_LABEL}-{pending[-1].number}"
        )
    return LoadMetrics(appended, silver_metrics, promote_silver(lake))


def stream_landing(
    lake: Lake, landing_path: str, config: StreamRun, files_per_batch: int = 1_000
) -> StreamingQuery:
    """Load each new file at ``landing_path`` once, in micro-batches of ``files_per_batch``.

    Numbered deliveries are never split: each is loaded in full, in order, by the first batch to see one of its files.
    Standalone files have no explicit order, so they are ordered by modification time, then by name.
    """

    def process_batch(batch_df: DataFrame, label: str) -> None:
        part_matches = {
            path: re.search(PART_DIR_PATTERN, path) for (path,) in batch_df.collect()
        }
        if part_numbers := [int(match[2]) for match in part_matches.values() if match]:
            load_deliveries(
                lake, landing_table(lake.spark, landing_path), up_to=max(part_numbers)
            )
        if standalone_paths := [
            storage.escape_glob(path)
            for path, match in part_matches.items()
            if not match
        ]:
            sort_key = struct("_metadata.file_modification_time", "position")
            load_lines(
                lake,
                files.read_landing_lines(lake.spark, standalone_paths).withColumn(
                    "position", sort_key
                ),
                label,
            )

    reader = lake.spark.readStream.format("binaryFile").schema(_FILE_LISTING_SCHEMA)
    file_stream = reader.load(
        landing_path, recursiveFileLookup=True, maxFilesPerTrigger=files_per_batch
    )
    return config.start(file_stream.select("path"), process_batch)


def _read_deliveries(lake: Lake, deliveries: Sequence[Part]) -> DataFrame:
    lines = files.read_landing_lines(lake.spark, [part.path for part in deliveries])
    offset_expr = (
        "try_cast(get_json_object(line_text, '$.msg_offset') AS bigint) AS msg_offset"
    )
    tickets = parse_landing_tickets(lines).selectExpr(
        *TICKET_FIELDS, offset_expr, "position"
    )
    return tickets.withColumn("version", struct("msg_offset", "position"))


def load_new_batches(lake: Lake, landing_path: str) -> DataFrame:
    """Load the unprocessed ``batch_no=N`` partitions of ``landing_path``, one at a time in order.

    Returns the full load history. An interrupted batch is resumed without duplicating rows.
    """
    batch_dirs = {
        int(path.rpartition("=")[2]): path
        for path in storage.find(lake.spark, landing_path, "batch_no=*")
    }
    loaded_labels = lake.loads.names()
    for batch_no, batch_dir in sorted(batch_dirs.items()):
        label = f"batch-{batch_no}"
        if label in loaded_labels:
            continue
        metrics = load_lines(
            lake, files.read_landing_lines(lake.spark, batch_dir), label
        )
        row_counts = {
            "bronze_rows": lake.bronze.count(),
            "gold_rows": lake.gold.count(),
        }
        lake.loads.add(
            label,
            {
                "batch_no": batch_no,
                "appended": metrics.appended,
                **vars(metrics.silver),
                **row_counts,
            },
        )
    return lake.loads.read()


def load_bronze(bronze: Table, landing_path: str) -> int:
    """Append every JSON-lines file at ``landing_path`` to bronze and return the row count."""
    return append_bronze(
        bronze,
        parse_landing_tickets(files.read_landing_lines(bronze.spark, landing_path)),
    )


def load_bronze_strictly(bronze: Table, lines: DataFrame) -> DataFrame:
    """Append the batches of ``(batch_no, line_text)`` in which every line matches the ticket schema.

    Returns one row per batch with its schema violation counts, whether it was accepted and the number of rows loaded.
    """
    report = materialize(
        lines.select("batch_no")
        .distinct()
        .join(
            message_reports.schema_drift(parse_landing_tickets(lines)),
            "batch_no",
            "left",
        )
        .fillna(0)
        .withColumn(
            "accepted", expr("broken + with_missing + with_extra + with_wrong_type = 0")
        )
        .withColumn("loaded", expr("IF(accepted, line_count, 0)"))
    )
    accepted = lines.join(report.where("accepted"), "batch_no", "left_semi")
    append_bronze(bronze, parse_landing_tickets(accepted))
    return report


def deduplicate_bronze(bronze: DataFrame, target: Table) -> int:
    """Write bronze to ``target`` without exact duplicates. Existing rows stay readable until the write commits."""
    return target.replace(zone_reports.deduplicate_versions(bronze))


def quarantine(
    silver: DataFrame, quarantine_table: Table, valid_table: Table, label: str = ""
) -> int:
    """Append rows that fail an expectation to ``quarantine_table``, with their ``reasons``, and return their count.

    The remaining rows overwrite ``valid_table`` only afterwards, so it can safely be the silver table itself.
    """
    validated = materialize_if_expensive(quality.with_failure_reasons(silver))
    quarantined_count = quarantine_table.append(
        validated.where("size(reasons) > 0"), label
    )
    valid_table.replace(validated.where("size(reasons) = 0").drop("reasons"))
    log.info("set %d rows aside in %s", quarantined_count, quarantine_table.path)
    return quarantined_count


def quarantine_silver(lake: Lake) -> int:
    """Quarantine the silver rows that fail the quality gate, so that the next refresh can pass."""
    _, label = lake.silver.unread_by(lake.quarantine, "silver")
    return quarantine(lake.silver.read(), lake.quarantine, lake.silver, label)
