"""Bronze, silver and gold as catalog tables, for clusters whose table format supports ``MERGE INTO``.

Delta Lake and Iceberg rewrite only the files that a merge touches and handle cleanup of old versions. The
load rules match :mod:`ticketlake.plans.lakehouse`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from ticketlake.operators import zones
from ticketlake.operators.validation import parse_landing_tickets
from ticketlake.schema import TICKET_FIELDS
from ticketlake.session import materialize, scratch
from ticketlake.sources import files


def merge_into(
    table: str, source: DataFrame, provider: str, key: str = "ticket_id"
) -> None:
    """Upsert ``source`` (one row per ``key``) into ``table``, creating the table with ``provider`` if needed."""
    if not source.sparkSession.catalog.tableExists(table):
        source.write.format(provider).saveAsTable(table)
        return
    merge = source.alias("source").mergeInto(
        table, expr(f"{table}.{key} = source.{key}")
    )
    merge.whenMatched().updateAll().whenNotMatched().insertAll().merge()


def load_landing(
    spark: SparkSession, landing_path: str, database: str, provider: str = "delta"
) -> None:
    """Load the JSON-lines files at ``landing_path`` into the bronze, silver and gold tables of ``database``."""
    with scratch(spark):
        # Materialize because a merge reads its source twice and line positions must be stable across reads.
        lines = files.read_landing_lines(spark, landing_path)
        tickets = materialize(
            parse_landing_tickets(lines).select(*TICKET_FIELDS, "position")
        )
        tickets.drop("position").write.format(provider).saveAsTable(
            f"{database}.bronze", mode="append"
        )
        merge_into(
            f"{database}.silver", zones.build_silver_rows(tickets, "position"), provider
        )
    merge_into(
        f"{database}.gold", zones.gold_rows(spark.table(f"{database}.silver")), provider
    )
