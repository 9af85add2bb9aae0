"""Queries on the raw ticket export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ticketlake.learning import category
from ticketlake.models.offline import HashingEmbedder
from ticketlake.operators import preparation
from ticketlake.partitioning import MEDIUM_BYTES_PER_TASK, repartition_small_input
from ticketlake.plans import backfill
from ticketlake.queries.inputs import create_working_lake
from ticketlake.session import create_work_dir
from ticketlake.sources.datasets import read_dataset
from ticketlake.sources.tables import Table
from ticketlake.sources.topics import FolderTopic


def normalize_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's creation date as an ISO-8601 string, and whether it fell back to the default."""
    return preparation.timestamp_report(
        repartition_small_input(
            read_dataset(spark, data_dir, "ticket_export"), MEDIUM_BYTES_PER_TASK
        )
    )


def category_mapping_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each free-text category and its mapped value, to help find missing synonyms."""
    return preparation.category_report(read_dataset(spark, data_dir, "ticket_export"))


def first_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 2,000 records that have a description, using the ticket column names."""
    return preparation.working_set(
        read_dataset(spark, data_dir, "ticket_export"), limit=2000
    )


def export_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate ticket ids and the number of distinct records a merge would overwrite."""
    return preparation.id_conflicts(read_dataset(spark, data_dir, "ticket_export"))


def stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count at each pipeline stage, from the export to the search index."""
    export_df = read_dataset(spark, data_dir, "ticket_export")
    topic = FolderTopic(spark, create_work_dir(spark, "topic"))
    return backfill.backfill_and_count_stages(
        create_working_lake(spark, data_dir),
        export_df,
        create_work_dir(spark, "prepared"),
        topic,
        HashingEmbedder,
    )


def learn_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and store a category model, and predict each row with its description held out from training."""
    examples = category.build_examples(read_dataset(spark, data_dir, "ticket_export"))
    model_table = Table(spark, create_work_dir(spark, "category-model"))
    model_table.replace(category.train(examples))
    return category.predict(examples, model_table.read())
