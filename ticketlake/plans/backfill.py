"""Backfill a lake from a full CSV export, using the same ingestion path as live tickets."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from ticketlake.models.inference import EmbeddingModel
from ticketlake.operators import preparation
from ticketlake.partitioning import repartition_small_input
from ticketlake.plans import intake, lakehouse
from ticketlake.plans.lake import Lake
from ticketlake.session import run_concurrently, create_local_df
from ticketlake.sources import files
from ticketlake.sources.topics import Topic
from ticketlake.streaming.ingest import ingest
from ticketlake.streaming.runner import StreamRun


def backfill_gold(
    lake: Lake, export_path: str, prepared_path: str, topic: Topic
) -> None:
    """Prepare the CSV files at ``export_path`` into ``prepared_path``, then publish, validate, land and merge them."""
    intake.prepare_export(lake.spark, export_path, prepared_path)
    _load_prepared_to_gold(lake, prepared_path, topic)


def backfill_and_count_stages(
    lake: Lake,
    export_df: DataFrame,
    prepared_path: str,
    topic: Topic,
    load_model: Callable[[], EmbeddingModel],
) -> DataFrame:
    """Backfill an empty lake and its index from ``export_df``, and return the row count at each stage."""
    files.write_json_lines(
        preparation.prepare_tickets(repartition_small_input(export_df)), prepared_path
    )
    _load_prepared_to_gold(lake, prepared_path, topic)
    lakehouse.export_gold(lake.gold, lake.gold_export)
    lake.index.rebuild_from_export(lake.gold_export, load_model)
    stages = {
        "exported": export_df,
        "prepared": intake.read_prepared(lake.spark, prepared_path),
        "dead_letter": lake.dead_letters.read(),
        "landing": lake.landing.read(),
        "bronze": lake.bronze.read(),
        "silver": lake.silver.read(),
        "gold": lake.gold.read(),
        "indexed": lake.index.chunks.read(),
    }
    counts = run_concurrently(lake.spark, *(df.count for df in stages.values()))
    rows = [
        (stage_no, *stage)
        for stage_no, stage in enumerate(zip(stages, counts, strict=True), 1)
    ]
    return create_local_df(
        lake.spark, rows, "stage_no int, stage string, row_count bigint"
    )


def _load_prepared_to_gold(lake: Lake, prepared_path: str, topic: Topic) -> None:
    intake.publish_files(prepared_path, topic)
    ingest(
        topic.stream(),
        lake.landing,
        lake.dead_letters,
        StreamRun(lake.checkpoint("ingest")),
    )
    lakehouse.load_deliveries(lake, lake.landing)
