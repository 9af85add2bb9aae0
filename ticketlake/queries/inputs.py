"""Input helpers shared by the query modules."""

from __future__ import annotations

from functools import partial

from pyspark.sql import SparkSession

from ticketlake.operators.search import SearchIndex
from ticketlake.partitioning import LIGHT_BYTES_PER_TASK, repartition_small_input
from ticketlake.plans.lake import Lake
from ticketlake.session import run_concurrently, create_work_dir
from ticketlake.sources.datasets import read_dataset

# Dimension of the embeddings in the passages and questions datasets.
EMBEDDING_WIDTH = 64


def passage_index(spark: SparkSession, data_dir: str) -> SearchIndex:
    """Load the ``passages`` dataset as a search index."""
    return SearchIndex(read_dataset(spark, data_dir, "passages"), EMBEDDING_WIDTH)


def create_working_lake(
    spark: SparkSession, data_dir: str, *dataset_names: str
) -> Lake:
    """Create a lake in the work directory, seeded with copies of only the named datasets."""
    lake = Lake(spark, create_work_dir(spark, "lake"))
    target_tables = {
        "bronze_tickets": lake.bronze,
        "silver_tickets": lake.silver,
        "gold_tickets": lake.gold,
        "passages": lake.index.chunks,
    }

    def copy_dataset(name: str) -> None:
        source_df = read_dataset(spark, data_dir, name).drop("arrival_no", "load_no")
        target_tables[name].replace(
            repartition_small_input(source_df, LIGHT_BYTES_PER_TASK)
        )

    run_concurrently(spark, *(partial(copy_dataset, name) for name in dataset_names))
    return lake
