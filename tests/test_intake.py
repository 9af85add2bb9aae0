"""Tests for converting CSV exports to JSON files and publishing them to a topic, using synthetic exports."""

import csv
import json
import re
from itertools import product

import pytest
from pyspark.errors import PySparkException

from tests.support.builders import make_ticket_arrivals
from tests.support.compare import collect_dicts, collect_sorted_tuples
from tests.support.odd_tables import june_timestamp, make_ticket
from ticketlake.operators import preparation
from ticketlake.plans import intake
from ticketlake.schema import TICKET_FIELDS
from ticketlake.session import create_local_df
from ticketlake.sources import files, topics

EXPORT_CSV = """ticket_id,customer_name,product,category,issue_description,ticket_created_date,region
17," Lee, ""Kim"" ",Router, Billing Inquiry ,"Charged twice.
Why? \\ 🙏 ",03/05/2024,north
18,Sam,Router,Bug,,2024-03-05,north
19,NA,,Refund Request,NA,junk,
20,,-,-," ",2024-03-05 10:20:30+02:00,
"""


@pytest.fixture
def prepare(spark, tmp_path):
    source = tmp_path / "export.csv"
    destination = str(tmp_path / "out")

    def run_prepare(csv_text, as_arrays=False, **options):
        source.write_text(csv_text, encoding="utf-8")
        intake.prepare_export(
            spark, str(source), destination, as_arrays=as_arrays, **options
        )
        tickets_df = intake.read_prepared(spark, destination, as_arrays)
        return [
            row[1:]
            for row in collect_sorted_tuples(
                tickets_df.select("row_no", *TICKET_FIELDS)
            )
        ]

    return run_prepare


@pytest.mark.parametrize("as_arrays", [False, True])
def test_prepare_converts_export_to_tickets_in_file_order(prepare, as_arrays):
    assert prepare(EXPORT_CSV, as_arrays) == [
        (
            *(
                "T-17",
                'Lee, "Kim"',
                "Router -  Billing Inquiry",
                "Charged twice.\nWhy? \\ 🙏",
            ),
            *("billing", "2024-03-05T00:00:00+00:00"),
        ),
        ("T-19", "NA", "Refund Request", "NA", "other", "2026-01-01T00:00:00+00:00"),
        ("T-20", "Unknown", "Support Ticket", "", "other", "2024-03-05T10:20:30+02:00"),
    ]


def test_max_rows_counts_rows_with_descriptions_and_rerun_overwrites_output(prepare):
    prepare(EXPORT_CSV)
    assert [row[0] for row in prepare(EXPORT_CSV, max_rows=2)] == ["T-17", "T-19"]


def test_prepare_preserves_unrelated_files_in_destination(prepare, tmp_path):
    (tmp_path / "out").mkdir()
    (tmp_path / "out" / "notes.txt").write_text("keep")
    assert len(prepare(EXPORT_CSV)) == 3
    assert (tmp_path / "out" / "notes.txt").read_text() == "keep"


def test_missing_columns_use_defaults_and_duplicates_get_unique_deterministic_ids(
    prepare,
):
    first, second = prepare("issue_description\nHelp\nHelp\n")
    assert (
        first[1:]
        == second[1:]
        == ("Unknown", "other", "Help", "other", "2026-01-01T00:00:00+00:00")
    )
    assert first[0] != second[0] and re.fullmatch("T-[0-9A-F]{32}", first[0])
    assert prepare("issue_description\nHelp\nHelp\n") == [first, second]


def test_prepare_rejects_export_without_description_column(spark):
    with pytest.raises(ValueError, match="issue_description"):
        preparation.prepare_tickets(spark.range(1).toDF("row_no"))


@pytest.mark.parametrize("line_end", ["\n", "\r\n"], ids=["LF", "CRLF"])
def test_quoted_csv_fields_round_trip(spark, tmp_path, line_end):
    values = ["".join(chars) for chars in product('\0"a\r\n\\,', repeat=3)]
    with open(tmp_path / "export.csv", "w", newline="") as file:
        csv.writer(file, lineterminator=line_end).writerows(
            [("row_no", "body"), *enumerate(values)]
        )
    assert collect_sorted_tuples(files.read_export(spark, str(tmp_path))) == list(
        enumerate(values)
    )


def test_rows_are_numbered_across_files_in_filename_order(spark, tmp_path):
    for filename, row_count in (("b #2.csv", 300), ("a.csv", 2), ("c.csv", 5)):
        (tmp_path / filename).write_text(
            "body\n" + "".join(f"{filename} {row:03d}\n" for row in range(row_count))
        )
    row_numbers, bodies = zip(
        *collect_sorted_tuples(
            files.read_export(spark, str(tmp_path)).select("row_no", "body")
        ),
        strict=True,
    )
    assert len(set(row_numbers)) == 307 and list(bodies) == sorted(bodies)


def test_array_files_respect_row_limit_and_publish_all_tickets_unchanged(
    spark, odd, topic, tmp_path
):
    bronze_df = odd("bronze_tickets").withColumnRenamed("arrival_no", "row_no")
    files.write_ticket_arrays(bronze_df, str(tmp_path), rows_per_file=110)
    output_paths = sorted(tmp_path.glob("*.json"))
    assert max(len(json.loads(path.read_bytes())) for path in output_paths) == 10

    intake.publish_files(str(tmp_path), topic, as_arrays=True)
    expected = collect_dicts(bronze_df.orderBy("row_no").select(*TICKET_FIELDS))
    published = collect_dicts(topic.read().orderBy("msg_offset"))
    assert [json.loads(message["msg_value"]) for message in published] == expected
    assert [message["msg_key"] for message in published] == [
        row["ticket_id"] or None for row in expected
    ]


def test_array_files_are_split_by_byte_size(spark, tmp_path):
    tickets_df = make_ticket_arrivals(
        spark, *(make_ticket(n, body="x" * 1_000) for n in range(50))
    ).toDF("row_no", *TICKET_FIELDS)
    files.write_ticket_arrays(tickets_df, str(tmp_path), bytes_per_file=5_000)
    assert max(path.stat().st_size for path in tmp_path.glob("*.json")) < 6_300
    files.write_ticket_arrays(tickets_df.limit(2), str(tmp_path))
    assert files.read_ticket_arrays(spark, str(tmp_path)).count() == 2


def test_readers_see_only_last_successful_write(spark, tmp_path):
    files.write_json_lines(spark.range(0, 9, numPartitions=3), str(tmp_path))
    files.write_json_lines(spark.range(20, 22, numPartitions=1), str(tmp_path))
    with pytest.raises(PySparkException):
        files.write_json_lines(
            spark.range(3).selectExpr("1 DIV id AS id"), str(tmp_path)
        )
    assert collect_sorted_tuples(spark.read.json(str(tmp_path))) == [(20,), (21,)]
    assert (
        "".join(path.read_text() for path in tmp_path.rglob("*.json"))
        == '{"id":20}\n{"id":21}\n'
    )


def test_offsets_increase_across_publish_calls(topic, tmp_path):
    for ticket_numbers in ((1, 2), (3,)):
        (tmp_path / "tickets.json").write_text(
            json.dumps([make_ticket(number) for number in ticket_numbers], indent=2)
        )
        intake.publish_files(str(tmp_path / "tickets.json"), topic, as_arrays=True)
    assert collect_sorted_tuples(topic.read().select("msg_offset", "msg_key")) == [
        (0, "T-1"),
        (1, "T-2"),
        (2, "T-3"),
    ]


def test_kafka_records_get_unique_offsets_preserving_partition_order(spark):
    rows = [
        (b"T-1", b"a", 0, 5, june_timestamp(1)),
        (None, b"b", 1, 5, june_timestamp(1)),
        (b"\xff", b"c", 0, 6, june_timestamp(1)),
    ]
    kafka_df = create_local_df(
        spark,
        rows,
        "key binary, value binary, partition int, offset bigint, timestamp timestamp",
    )
    offsets, _, keys, values = zip(
        *collect_sorted_tuples(topics.messages_from_kafka(kafka_df)), strict=True
    )
    assert len(set(offsets)) == 3
    assert (keys, values) == (
        ("T-1", None, "\N{REPLACEMENT CHARACTER}"),
        (b"a", b"b", b"c"),
    )


def test_open_topic_resolves_kafka_uri_or_folder_path(spark):
    assert topics.open_topic(spark, "kafka://a:1,b:2/raw") == topics.KafkaTopic(
        spark, "a:1,b:2", "raw"
    )
    assert topics.open_topic(spark, "/lake/raw") == topics.FolderTopic(
        spark, "/lake/raw"
    )
    with pytest.raises(ValueError, match="kafka://host:port/name"):
        topics.open_topic(spark, "kafka://a:1")
