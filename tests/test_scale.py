"""Tests for query plans and for the large-table and skew code paths, triggered here by small thresholds."""

import random
import re
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.support.compare import assert_matches_sql, collect_sorted_tuples
from ticketlake import session
from ticketlake.operators import (
    citations,
    components,
    fusion,
    message_reports,
    runs,
    validation,
    zone_reports,
    zones,
)
from ticketlake.operators.ordered import OrderedGroups
from ticketlake.partitioning import skew_join, repartition_small_input
from ticketlake.queries import (
    indexing,
    messages_sql,
    request_log,
    request_log_sql,
    retrieval,
    runs_sql,
    zones_sql,
)
from ticketlake.queries.messages import WATERMARK_DELAYS_SECONDS


@pytest.fixture
def plan(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def max_partition_rows(df):
    return max(
        count
        for _, count in collect_sorted_tuples(df.groupBy(spark_partition_id()).count())
    )


@pytest.mark.parametrize(
    ("operator", "tables", "sql"),
    [
        (zone_reports.version_history, ["bronze_tickets"], zones_sql.VERSION_HISTORY),
        (runs.daily_health, ["stage_events"], runs_sql.DAILY_HEALTH),
        (runs.outages, ["stage_events"], runs_sql.OUTAGES),
        (runs.gate_bypasses, ["stage_events"], runs_sql.GATE_BYPASSES),
        (runs.index_freshness, ["stage_events"], runs_sql.INDEX_FRESHNESS),
        (
            fusion.rank_whole_lists,
            ["search_hits", "passages"],
            request_log_sql.RANKED_HITS,
        ),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_range_partitioned_groups_match_sql(odd, odd_dir, operator, tables, sql):
    assert_matches_sql(operator(*map(odd, tables), rows_per_task=5), sql, odd_dir)


def test_late_message_counts_match_sql_across_ranges(odd, odd_dir):
    late_counts_df = message_reports.count_late_messages(
        odd("ticket_messages"), WATERMARK_DELAYS_SECONDS, rows_per_task=5
    )
    assert_matches_sql(late_counts_df, messages_sql.LATE_MESSAGES, odd_dir)


def test_only_oversized_groups_are_split_into_ranges(spark):
    df = spark.range(9000).selectExpr(
        "id", "IF(id % 3 = 0, 0, id) AS hot", "id % 100 AS even"
    )
    assert [
        OrderedGroups.of(df, [key], ["id"], 1000).ranges for key in ("hot", "even")
    ] == [9, 1]


def test_skew_join_splits_hot_key_across_tasks(spark):
    skew_session = spark.newSession()
    skew_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    skew_session.conf.set("spark.sql.shuffle.partitions", "32")
    for size_setting in (
        "advisoryPartitionSizeInBytes",
        "coalescePartitions.minPartitionSize",
        "skewJoin.skewedPartitionThresholdInBytes",
    ):
        skew_session.conf.set(f"spark.sql.adaptive.{size_setting}", "20k")
    skewed_df = skew_session.range(0, 90_000, numPartitions=10).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "md5(string(id))"
    )
    joined_df = skew_join(skewed_df, skewed_df.groupBy("key").count(), "key", "left")
    rows_per_task = (
        joined_df.withColumn("task", spark_partition_id())
        .toArrow()["task"]
        .value_counts()
        .field("counts")
    )
    assert (
        sum(rows_per_task.to_pylist()) == 90_000
        and max(rows_per_task.to_pylist()) < 10_000
    )


def test_latest_tickets_applies_window_group_limit_before_shuffle(odd, plan):
    plan_nodes = re.findall(
        r"^\(\d+\) (\w+)",
        plan(zones.get_latest_tickets(odd("bronze_tickets"), "arrival_no")),
        re.MULTILINE,
    )
    assert plan_nodes.index("WindowGroupLimit") < plan_nodes.index("Exchange")


def test_only_small_inputs_are_repartitioned(spark):
    small_df = spark.range(0, 1 << 20, numPartitions=1)
    large_df = spark.range(1 << 40)
    assert (
        max_partition_rows(repartition_small_input(small_df))
        <= (1 << 20) // spark.sparkContext.defaultParallelism + 1
    )
    assert repartition_small_input(large_df) is large_df


def test_connected_components_converge_on_long_chains_and_hubs(spark):
    chain = random.Random(0).sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((1000, spoke) for spoke in range(1001, 1200)),
        (2000, 2001),
    ]
    labels = collect_sorted_tuples(
        components.component_labels(
            session.create_local_df(spark, edges, "a int, b int")
        )
    )
    assert len(labels) == 502
    assert (
        len({label for _, label in labels})
        == len({(node // 1000, label) for node, label in labels})
        == 3
    )


def test_co_citation_groups_match_sql_after_graph_contraction(odd, odd_dir):
    groups_df = citations.co_citation_groups(odd("agent_requests"))
    assert_matches_sql(groups_df, request_log_sql.CO_CITATION_GROUPS, odd_dir)


def test_validation_and_chunking_use_no_shuffle_or_python_udfs(
    spark, odd, odd_dir, plan
):
    for df in (
        validation.validate(odd("ticket_messages")),
        indexing.chunk_tickets(spark, odd_dir),
    ):
        assert not re.search("Exchange|Python|Arrow", plan(df))


@pytest.mark.parametrize(
    "query",
    [
        retrieval.retrieve_passages,
        retrieval.score_judged_pairs,
        request_log.source_usage,
        request_log.rank_hits,
    ],
)
def test_no_cross_joins_or_row_wise_python_udfs(spark, odd_dir, plan, query):
    assert not re.search(
        "CartesianProduct|NestedLoop|BatchEvalPython", plan(query(spark, odd_dir))
    )


def test_searches_prune_unused_columns(spark, odd_dir, plan):
    assert "embedding" not in plan(retrieval.bm25_search(spark, odd_dir))
    assert "text:string" not in plan(retrieval.similarity_join(spark, odd_dir))


def test_intermediate_results_are_written_to_shared_dir(spark):
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    assert (
        session.get_shared_dir(
            SimpleNamespace(
                sparkContext=cluster_context, conf={"spark.checkpoint.dir": "s"}
            )
        )
        == "s"
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        session.get_shared_dir(SimpleNamespace(sparkContext=cluster_context, conf={}))
    (materialized_path,) = session.materialize(
        spark.range(0, 1, numPartitions=1)
    ).inputFiles()
    assert session.get_shared_dir(spark).removeprefix("file:") in materialized_path


def test_scratch_context_deletes_only_dirs_created_inside_it(spark):
    def materialize_file():
        (path,) = session.materialize(spark.range(0, 1, numPartitions=1)).inputFiles()
        return Path(path.removeprefix("file:"))

    existing_path = materialize_file()
    with session.scratch(spark):
        scratch_paths = [
            materialize_file(),
            *session.run_concurrently(spark, materialize_file),
        ]
        assert all(path.exists() for path in scratch_paths)
    assert [
        path.exists() for path in (existing_path, *scratch_paths, materialize_file())
    ] == [True, False, False, True]
