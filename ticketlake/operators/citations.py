"""Compare the citations in logged replies with the tickets retrieved for each request."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr, isnull, lit

from ticketlake.functions.prompts import citations
from ticketlake.operators.components import component_labels
from ticketlake.partitioning import skew_join
from ticketlake.session import materialize


def cited_tickets(requests: DataFrame) -> DataFrame:
    """Return one row per request and distinct ticket cited in its reply."""
    return requests.select(
        "request_id", explode(citations("model_reply")).alias("ticket_id")
    )


def retrieved_tickets(hits: DataFrame, passages: DataFrame) -> DataFrame:
    """Return one row per request and distinct ticket among its hits."""
    ticket_hits = skew_join(
        hits.select("request_id", "chunk_id"),
        passages.select("chunk_id", "ticket_id"),
        "chunk_id",
    )
    return ticket_hits.select("request_id", "ticket_id").distinct()


def audit_citations(
    requests: DataFrame, hits: DataFrame, passages: DataFrame
) -> DataFrame:
    """Return each request's ``cited`` tickets, the subset that was not retrieved, and a ``verdict``."""
    unsupported = (
        cited_tickets(requests)
        .join(
            retrieved_tickets(hits, passages), ["request_id", "ticket_id"], "left_anti"
        )
        .groupBy("request_id")
        .agg(expr("sort_array(collect_list(ticket_id)) AS unsupported"))
    )
    return (
        requests.select(
            "request_id",
            isnull("model_reply").alias("silent"),
            citations("model_reply").alias("cited"),
        )
        .join(unsupported, "request_id", "left")
        .selectExpr(
            "request_id",
            "cited",
            "coalesce(unsupported, array()) AS unsupported",
            "CASE WHEN silent THEN 'no_reply' WHEN size(cited) = 0 THEN 'uncited'"
            " WHEN unsupported IS NOT NULL THEN 'unsupported' ELSE 'grounded' END AS verdict",
        )
    )


def count_ticket_usage(
    requests: DataFrame, hits: DataFrame, passages: DataFrame
) -> DataFrame:
    """For each indexed ticket, count the requests that retrieved it, cited it or did both."""
    retrievals = skew_join(
        retrieved_tickets(hits, passages),
        requests.select("request_id", "asked_at"),
        "request_id",
    )
    usage_per_request = (
        retrievals.unionByName(
            cited_tickets(requests).withColumn("cites", lit(True)),
            allowMissingColumns=True,
        )
        .groupBy("ticket_id", "request_id")
        .agg(expr("max(asked_at) AS retrieved_at"), expr("bool_or(cites) AS cites"))
    )
    return (
        usage_per_request.unionByName(
            passages.selectExpr("ticket_id", "1 AS chunk"), allowMissingColumns=True
        )
        .groupBy("ticket_id")
        .agg(
            expr("count(chunk) AS chunks"),
            expr("count(retrieved_at) AS retrieved"),
            expr("count(cites) AS cited"),
            expr("count_if(cites AND retrieved_at IS NOT NULL) AS retrieved_and_cited"),
            expr("max(retrieved_at) AS last_retrieved_at"),
        )
        .where("chunks > 0")
    )


def co_citation_groups(requests: DataFrame) -> DataFrame:
    """Group tickets into connected components of the co-citation graph, keyed by the smallest ticket id.

    Each ticket in a reply is linked to the reply's first citation, so only one edge per citation is needed.
    """
    edges = (
        requests.select(citations("model_reply").alias("cited"))
        .selectExpr("get(cited, 0) AS hub", "cited")
        .selectExpr("hub", "explode_outer(cited) AS node")
        .where("node IS NOT NULL")
    )
    # A reply's citations all fall in one group, so counting it at its hub node counts it once for that group.
    reply_counts = edges.groupBy("node").agg(expr("count_if(node = hub) AS replies"))
    labelled = materialize(
        reply_counts.join(component_labels(edges), "node", "left").selectExpr(
            "node AS ticket_id", "replies", "coalesce(label, node) AS label"
        )
    )
    groups = labelled.groupBy("label").agg(
        expr("min(ticket_id) AS group_id"),
        expr("count(*) AS group_size"),
        expr("sum(replies) AS group_requests"),
    )
    return skew_join(labelled, groups, "label").select(
        "ticket_id", "group_id", "group_size", "group_requests"
    )
