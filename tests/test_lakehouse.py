"""Tests for bronze loads, silver and gold merges, and silver data quality checks."""

import json
import os
import time
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from tests.support.builders import make_ticket_arrivals, fail_once, send, write_jsonl
from tests.support.compare import collect_sorted_tuples
from tests.support.odd_tables import make_ticket
from ticketlake.models.offline import HashingEmbedder
from ticketlake.operators import quality, zones
from ticketlake.plans import catalog, erasure, lakehouse
from ticketlake.plans.lake import Lake
from ticketlake.plans.lakehouse import SilverMergeMetrics
from ticketlake.session import create_local_df
from ticketlake.sources.logs import RecordLog
from ticketlake.sources.tables import SchemaMismatchError, Table
from ticketlake.streaming.ingest import ingest
from ticketlake.streaming.runner import StreamRun


def read_ticket_bodies(table):
    return collect_sorted_tuples(table.read().select("ticket_id", "body"))


def test_merge_silver_upserts_latest_record_and_is_idempotent(spark, lake):
    silver = lake.silver
    first_df = make_ticket_arrivals(
        spark, make_ticket(1, body="a"), make_ticket(2, body="b")
    )
    second_df = make_ticket_arrivals(
        spark,
        make_ticket(2, body="c"),
        make_ticket(2, body=" d "),
        make_ticket(3, body="e"),
    )
    metrics = [
        lakehouse.merge_silver(silver, batch_df, "arrival_no")
        for batch_df in (first_df, second_df, second_df)
    ]
    assert metrics == [
        SilverMergeMetrics(2, 0, 0),
        SilverMergeMetrics(1, 1, 0),
        SilverMergeMetrics(0, 0, 2),
    ]
    assert read_ticket_bodies(silver) == [("T-1", "a"), ("T-2", "d"), ("T-3", "e")]


def test_promote_silver_always_reports_ambiguous_rows_and_restores_missing_gold_rows(
    spark, lake
):
    lake.silver.replace(
        make_ticket_arrivals(
            spark, make_ticket(1), make_ticket(2), make_ticket(3), make_ticket(3)
        ).drop("arrival_no")
    )
    assert lakehouse.promote_silver(lake) == 2
    lake.gold.replace(lake.gold.read().where("ticket_id != 'T-1'"))
    assert lakehouse.promote_silver(lake) == 2
    assert collect_sorted_tuples(lake.gold.read().select("ticket_id")) == [
        ("T-1",),
        ("T-2",),
    ]


def test_gold_merge_scans_each_table_once(odd):
    plan = (
        zones.upsert_gold_rows(odd("gold_tickets"), odd("silver_tickets"))
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert (plan.count("FileScan"), plan.count("Exchange")) == (2, 2)


def test_load_landing_reads_committed_files_once_and_keeps_highest_offset(
    spark, topic, tmp_path
):
    lake = Lake(
        spark,
        str(tmp_path / "lake"),
        locations={zone: str(tmp_path / zone) for zone in ("silver", "gold")},
    )
    write_jsonl(
        Path(lake.landing.path, "0000000009.append..unfinished", "part-0.json"),
        make_ticket(9),
    )
    for messages in (
        {5: make_ticket(1, body="new"), 6: "junk"},
        {3: make_ticket(1, body="late"), 4: make_ticket(2, body="b")},
        {},
    ):
        send(topic, messages)
        ingest(
            topic.stream(),
            lake.landing,
            lake.dead_letters,
            StreamRun(lake.checkpoint("ingest")),
        )
        lakehouse.load_landing(lake, lake.landing.path)
    assert (lake.bronze.count(), read_ticket_bodies(lake.silver)) == (
        3,
        [("T-1", "new"), ("T-2", "b")],
    )
    assert Table(spark, str(tmp_path / "gold")).count() == 2
    assert (
        lakehouse.load_bronze(Table(spark, str(tmp_path / "copy")), lake.landing.path)
        == 3
    )
    with pytest.raises(ValueError, match="platinum"):
        Lake(spark, lake.root, locations={"platinum": "elsewhere"})


@pytest.mark.parametrize(("files_per_batch", "loads"), [(1, 2), (100, 1)])
def test_stream_landing_produces_same_silver_regardless_of_batch_size(
    spark, lake, files_per_batch, loads
):
    landing = Table(spark, f"{lake.root}/drop box", file_format="text")
    for batch in ([(2, "a"), (1, "old"), (2, "b")], [(1, "new"), (3, "c"), (3, "d")]):
        landing.append(
            create_local_df(
                spark,
                [(json.dumps(make_ticket(n, body=body)),) for n, body in batch],
                "line string",
            )
        )
    lakehouse.stream_landing(
        lake, landing.path, StreamRun(lake.checkpoint("load")), files_per_batch
    )
    assert read_ticket_bodies(lake.silver) == [
        ("T-1", "new"),
        ("T-2", "b"),
        ("T-3", "d"),
    ]
    assert (lake.bronze.count(), len(lake.bronze.parts())) == (6, loads)


def test_stream_landing_processes_plain_files_in_modification_time_order(
    lake, tmp_path
):
    for age_minutes, (filename, body) in enumerate(
        [("a [2].json", "new"), ("b.json", "old")]
    ):
        write_jsonl(tmp_path / "landing" / filename, make_ticket(1, body=body))
        os.utime(tmp_path / "landing" / filename, (time.time() - 60 * age_minutes,) * 2)
    lakehouse.stream_landing(
        lake, str(tmp_path / "landing"), StreamRun(lake.checkpoint("load"))
    )
    assert read_ticket_bodies(lake.silver) == [("T-1", "new")]


def test_interrupted_erasure_completes_on_retry(spark, lake, monkeypatch):
    versions_df = make_ticket_arrivals(
        spark,
        make_ticket(1, customer="Kim"),
        make_ticket(1, customer="Lee"),
        make_ticket(2, customer="kim"),
    )
    lakehouse.append_bronze(lake.bronze, versions_df)
    lakehouse.merge_silver(lake.silver, versions_df, "arrival_no")
    lakehouse.promote_silver(lake)
    lake.index.rebuild(lake.gold.read(), HashingEmbedder)
    lake.index.add_postings()
    fail_once(monkeypatch, lake.index, "save")
    with pytest.raises(OSError):
        erasure.erase_customer(lake, "Kim")
    unchanged_zones = [(zone, 1, 1, 0) for zone in ("bronze", "gold", "silver")]
    assert collect_sorted_tuples(erasure.erase_customer(lake, "Kim")) == sorted(
        [*unchanged_zones, ("index", 2, 1, 1)]
    )
    assert collect_sorted_tuples(
        lake.index.load().stored_postings.select("chunk_id").distinct()
    ) == [("T-2-c0",)]


def test_merge_gold_skips_null_text_fields_and_reports_ambiguous_rows(spark, lake):
    subjects = {1: "s", 2: "", 3: None, 4: "twice"}
    silver_rows = [
        make_ticket(number, subject=subject, body="b")
        for number, subject in subjects.items()
    ]
    assert (
        lakehouse.merge_gold(
            lake.gold,
            make_ticket_arrivals(
                spark, *silver_rows, make_ticket(4), make_ticket(ticket_id=None)
            ),
        )
        == 3
    )
    documents = dict(
        collect_sorted_tuples(lake.gold.read().select("ticket_id", "document_text"))
    )
    assert documents == {"T-1": "s. b", "T-2": ". b", "T-3": "b"}


def test_load_bronze_ingests_all_non_blank_lines_without_validation(lake, tmp_path):
    # The truncated JSON line is synthetic test data.
    write_jsonl(
        tmp_path / "landing" / "a.jsonl",
        make_ticket(1, body=[1, "é"], zone=2),
        "",
        " \t",
        '{"torn',
        {"body": 5},
    )
    assert lakehouse.load_bronze(lake.bronze, str(tmp_path / "landing")) == 3
    assert read_ticket_bodies(lake.bronze) == [
        (None, None),
        (None, "5"),
        ("T-1", '[1,"é"]'),
    ]


def test_bronze_schema_mismatch_fails_load_before_writing_silver(spark, lake, tmp_path):
    Table(spark, lake.bronze.path).append(make_ticket_arrivals(spark, make_ticket()))
    write_jsonl(tmp_path / "landing" / "a.jsonl", make_ticket())
    with pytest.raises(SchemaMismatchError):
        lakehouse.load_landing(lake, str(tmp_path / "landing"))
    assert not lake.silver.exists()


def test_interrupted_load_resumes_with_correct_metrics_and_no_duplicates(
    lake, tmp_path, monkeypatch
):
    landing_dir = tmp_path / "landing"
    write_jsonl(
        landing_dir / "batch_no=2" / "a.jsonl",
        make_ticket(1, body="a"),
        make_ticket(2, body="b"),
    )
    lakehouse.load_new_batches(lake, str(landing_dir))
    write_jsonl(
        landing_dir / "batch_no=10" / "a.jsonl",
        make_ticket(1, body="a"),
        make_ticket(2, body="old"),
    )
    write_jsonl(
        landing_dir / "batch_no=10" / "b.jsonl",
        make_ticket(2, body="c"),
        make_ticket(3, body="d"),
    )
    fail_once(monkeypatch, RecordLog, "add")
    with pytest.raises(OSError):
        lakehouse.load_new_batches(lake, str(landing_dir))
    assert collect_sorted_tuples(
        lakehouse.load_new_batches(lake, str(landing_dir))
    ) == [(2, 2, 2, 0, 0, 2, 2), (10, 4, 1, 1, 1, 6, 3)]
    assert read_ticket_bodies(lake.silver) == [("T-1", "a"), ("T-2", "c"), ("T-3", "d")]


def test_catalog_load_creates_tables_then_delegates_merge_to_table_format(
    spark, tmp_path
):
    write_jsonl(
        tmp_path / "landing" / "a.jsonl",
        make_ticket(1),
        make_ticket(1, subject="s", body="b"),
        make_ticket(ticket_id=None),
    )
    spark.sql(f"CREATE DATABASE help_desk LOCATION '{tmp_path / 'database'}'")
    catalog.load_landing(
        spark, str(tmp_path / "landing"), "help_desk", provider="parquet"
    )
    assert [
        spark.table(f"help_desk.{zone}").count() for zone in ("bronze", "silver")
    ] == [3, 2]
    assert collect_sorted_tuples(
        spark.table("help_desk.gold").select("ticket_id", "document_text")
    ) == [("T-1", "s. b")]
    # Plain Parquet does not support MERGE INTO, but Spark raises this error only after resolving the statement.
    with pytest.raises(
        PySparkException,
        match="does not support MERGE INTO|MERGE INTO TABLE is not supported",
    ):
        catalog.load_landing(
            spark, str(tmp_path / "landing"), "help_desk", provider="parquet"
        )


def test_strict_load_rejects_entire_batch_on_schema_drift(odd, lake):
    report_df = lakehouse.load_bronze_strictly(lake.bronze, odd("landing_lines"))
    assert collect_sorted_tuples(report_df.select("batch_no", "loaded")) == [
        (2, 6),
        (3, 0),
        (4, 0),
        (10, 6),
    ]
    assert lake.bronze.read().count() == 12


def test_quality_gate_reports_all_failed_expectations(spark):
    silver_df = make_ticket_arrivals(
        spark,
        make_ticket(1),
        make_ticket(1, body=None, category="spam"),
        make_ticket(ticket_id=None, category=None),
    )
    with pytest.raises(
        quality.QualityGateError,
        match=r"0 of 4 expectations met.*ticket_id_unique \(2 rows\)",
    ):
        quality.enforce_expectations(silver_df)
    quality.enforce_expectations(
        silver_df,
        [quality.Unique("arrival_no"), quality.InSet("customer", ["Sam Ito"])],
    )


def test_non_quarantined_rows_pass_quality_gate(spark, odd, tmp_path):
    quarantine_table = Table(spark, str(tmp_path / "failing"))
    valid_table = Table(spark, str(tmp_path / "passing"))
    lakehouse.quarantine(odd("silver_tickets"), quarantine_table, valid_table)
    quality.enforce_expectations(valid_table.read())
    assert collect_sorted_tuples(
        quarantine_table.read().drop("reasons").union(valid_table.read())
    ) == collect_sorted_tuples(odd("silver_tickets"))


def test_interrupted_quarantine_resumes_without_data_loss_or_duplicates(
    spark, lake, monkeypatch
):
    lake.silver.replace(
        make_ticket_arrivals(spark, make_ticket(1), make_ticket(2, body=None)).drop(
            "arrival_no"
        )
    )
    fail_once(monkeypatch, lake.silver, "replace")
    with pytest.raises(OSError):
        lakehouse.quarantine_silver(lake)
    assert [lakehouse.quarantine_silver(lake) for _ in range(2)] == [1, 0]
    assert collect_sorted_tuples(
        lake.quarantine.read().select("ticket_id", "reasons")
    ) == [("T-2", ["body_not_null"])]
    assert read_ticket_bodies(lake.silver) == [("T-1", "It drops at noon.")]
