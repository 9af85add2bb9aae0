"""Reports on zone contents: ticket versions, pending changes, cross-zone reconciliation and volumes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    lit,
    max_by,
    struct,
    substring_index,
)

from ticketlake.functions.timestamps import rfc3339_instant, utc_date
from ticketlake.operators import zones
from ticketlake.operators.ordered import (
    ROWS_PER_TASK,
    NearestNonNull,
    OrderedGroups,
    RunningSum,
)
from ticketlake.partitioning import skew_join
from ticketlake.schema import TICKET_FIELDS

_CONTENT_FIELDS = [name for name in TICKET_FIELDS if name != "ticket_id"]


def get_latest_versions(bronze: DataFrame) -> DataFrame:
    """Return the cleaned latest record for each ticket, with its arrival and load counts."""
    latest = bronze.groupBy("ticket_id").agg(
        F.max("arrival_no").alias("arrival_no"),
        max_by(struct(*_CONTENT_FIELDS), "arrival_no").alias("content"),
        count("*").alias("arrivals"),
        count_distinct("load_no").alias("loads"),
    )
    return zones.clean_tickets(
        latest.select("arrival_no", "ticket_id", "content.*", "arrivals", "loads")
    )


def deduplicate_versions(bronze: DataFrame) -> DataFrame:
    """Deduplicate bronze on all ticket fields, adding each version's row count, arrival range and first load."""
    return bronze.groupBy(*TICKET_FIELDS).agg(
        count("*").alias("copies"),
        F.min("arrival_no").alias("first_arrival"),
        F.max("arrival_no").alias("last_arrival"),
        F.min("load_no").alias("first_load"),
    )


def version_history(bronze: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Build an SCD Type 2 history of cleaned tickets, with the arrival range in which each version was current."""
    arrivals = zones.clean_tickets(bronze.where("ticket_id IS NOT NULL")).select(
        "ticket_id", "arrival_no", struct(*_CONTENT_FIELDS).alias("content")
    )
    ticket_groups = OrderedGroups.of(
        arrivals, ["ticket_id"], ["arrival_no"], rows_per_task
    )
    flagged = ticket_groups.scan(
        arrivals, previous=NearestNonNull("content")
    ).selectExpr(
        *arrivals.columns,
        "IF(content <=> previous, 0, 1) AS opens",
        "IF(content <=> previous, NULL, arrival_no) AS opened_at",
    )
    return (
        ticket_groups.scan(
            flagged,
            version_no=RunningSum("opens"),
            to_arrival=NearestNonNull("opened_at", after=True),
        )
        .groupBy("ticket_id", "version_no", "content", "to_arrival")
        .agg(F.min("arrival_no").alias("from_arrival"), count("*").alias("arrivals"))
        .selectExpr(
            "ticket_id",
            "int(version_no) AS version_no",
            "content.*",
            "from_arrival",
            "to_arrival",
            "arrivals",
        )
    )


def change_feed(source: DataFrame, silver: DataFrame) -> DataFrame:
    """Preview merging ``source`` (one row per id) into silver, returning each ticket's action and changed fields."""
    incoming = source.where("ticket_id IS NOT NULL").select(
        "ticket_id", struct(*_CONTENT_FIELDS).alias("incoming")
    )
    # Pre-aggregate duplicate ids to one row: a field equals the incoming value in all existing rows if and
    # only if its min and max do. Wrapping it in a struct stops min and max from ignoring nulls.
    existing = silver.groupBy("ticket_id").agg(
        expr("count(*) AS copies"),
        *(
            expr(f"array(min(struct({name})), max(struct({name}))).{name} AS {name}")
            for name in _CONTENT_FIELDS
        ),
    )
    diff_sql = ", ".join(
        f"IF({name} != array_repeat(incoming.{name}, 2), '{name}', '')"
        for name in _CONTENT_FIELDS
    )
    return (
        incoming.join(existing, "ticket_id", "left")
        .selectExpr(
            "ticket_id",
            "copies",
            f"array_remove(array({diff_sql}), '') AS changed_fields",
        )
        .selectExpr(
            "ticket_id",
            "CASE WHEN copies IS NULL THEN 'insert' WHEN size(changed_fields) > 0 THEN 'update'"
            " ELSE 'unchanged' END AS action",
            "coalesce(copies, 0) AS target_rows",
            "changed_fields",
        )
    )


def reconcile(
    bronze: DataFrame, silver: DataFrame, gold: DataFrame, passages: DataFrame
) -> DataFrame:
    """Report each ticket id's rows in each zone and whether its gold text matches the current silver text."""
    text_comparison = skew_join(
        silver.select("ticket_id", zones.document_text()),
        gold.selectExpr("ticket_id", "document_text AS gold_text"),
        "ticket_id",
        "left",
    )
    zone_dfs = [
        bronze.selectExpr("ticket_id", "'bronze' AS zone", "NULL AS same_text"),
        text_comparison.selectExpr(
            "ticket_id", "'silver'", "document_text = gold_text"
        ),
        gold.selectExpr("ticket_id", "'gold'", "NULL"),
        passages.selectExpr("ticket_id", "'index'", "NULL"),
    ]
    return (
        reduce(DataFrame.union, zone_dfs)
        .where("ticket_id IS NOT NULL")
        .groupBy("ticket_id")
        .agg(
            expr("count_if(zone = 'bronze') AS bronze_rows"),
            expr("count_if(zone = 'silver') AS silver_rows"),
            expr("bool_or(zone = 'gold') AS in_gold"),
            expr("count_if(zone = 'index') AS chunks"),
            expr("bool_or(same_text) AS gold_current"),
        )
    )


def monthly_volume(gold: DataFrame) -> DataFrame:
    """Return ticket and customer counts per UTC month and category, with the top customer by ticket count."""
    day = utc_date(rfc3339_instant("created_at")).cast("string")
    month = coalesce(substring_index(day, "-", 2), lit("unknown")).alias("month")
    return (
        gold.groupBy(
            month, expr("coalesce(category, 'unknown') AS category"), "customer"
        )
        .agg(expr("count(*) AS filed"))
        .groupBy("month", "category")
        .agg(
            expr("sum(filed) AS tickets"),
            expr("count(customer) AS customers"),
            expr(
                "min_by(customer, (-filed, customer)) FILTER (WHERE customer IS NOT NULL) AS top_customer"
            ),
            expr("max(IF(customer IS NULL, 0, filed)) AS top_customer_tickets"),
        )
    )


def with_date_checks(tickets: DataFrame) -> DataFrame:
    """Add ``created_ts`` and ``is_date_time``, which flags whether ``created_at`` is a full RFC 3339 date-time."""
    return tickets.withColumn("created_ts", rfc3339_instant("created_at")).withColumn(
        "is_date_time", col("created_ts").isNotNull()
    )
