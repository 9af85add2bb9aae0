"""Monitoring queries over the refresh pipeline's stage events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ticketlake.operators import runs
from ticketlake.sources.datasets import read_dataset


def stage_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start time, end time, status and duration of each stage run."""
    return runs.summarize_runs(read_dataset(spark, data_dir, "stage_events"))


def stage_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily failure rates and durations per stage, across all deployments."""
    return runs.daily_health(read_dataset(spark, data_dir, "stage_events"))


def stage_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive failed runs into outages and report the time to recovery."""
    return runs.outages(read_dataset(spark, data_dir, "stage_events"))


def gate_bypass_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gold merges and index builds whose preceding quality gate failed or is missing."""
    return runs.gate_bypasses(read_dataset(spark, data_dir, "stage_events"))


def index_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each deployment's latest index build time and longest gap between builds."""
    return runs.index_freshness(read_dataset(spark, data_dir, "stage_events"))


def lineage_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert stage events to keyed OpenLineage documents for ingestion by a lineage catalog."""
    return runs.as_open_lineage(read_dataset(spark, data_dir, "stage_events"))
