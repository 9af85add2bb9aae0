"""End-to-end CLI tests, from CSV export to answers, using synthetic tickets."""

import pytest

from tests.support.builders import append_parquet_file, write_jsonl
from tests.support.compare import collect_sorted_tuples
from tests.support.odd_tables import make_ticket
from ticketlake import cli
from ticketlake.plans.answering import answer_table

EXPORT_CSV = """ticket_id,customer_name,product,category,issue_description
1,Sam,Router,bug,The signal drops at noon.
2,Kim,Books,refund,My card was charged twice.
3,Lee,Books,login,I forgot my password.
4.0,Eve,Books,login,This id breaks the schema.
"""


@pytest.fixture
def run(spark, capsys):
    def run_cli(*args, status=0):
        assert cli.main([str(arg) for arg in args]) == status
        return capsys.readouterr().out

    return run_cli


def test_pipeline_runs_from_csv_export_to_answers(spark, run, lake, topic, tmp_path):
    (tmp_path / "export.csv").write_text(EXPORT_CSV)
    run("prepare", tmp_path / "export.csv", tmp_path / "tickets")
    run("publish", tmp_path / "tickets", topic.path)
    run("ingest", topic.path, lake.root)
    assert "pattern" in run("replay", lake.root)
    run("refresh", topic.path, lake.root)
    assert run("runs", lake.root).count("COMPLETE") == 5
    assert "[T-2] Books - refund. My card was charged twice." in run(
        "ask", lake.root, "card was charged twice."
    )

    append_parquet_file(
        tmp_path / "questions",
        [(7, "the signal drops")],
        "query_id bigint, question string",
    )
    run(
        "answer",
        lake.root,
        tmp_path / "questions",
        tmp_path / "answers",
        "--rerank",
        "rating",
    )
    answers_df = answer_table(spark, str(tmp_path / "answers")).read()
    assert collect_sorted_tuples(answers_df.selectExpr("query_id", "sources[0]")) == [
        (7, "T-1")
    ]


def test_load_skips_quality_gate_but_check_exits_nonzero(run, lake, tmp_path):
    write_jsonl(tmp_path / "landing" / "a.jsonl", make_ticket(body=None))
    run("load", tmp_path / "landing", lake.root)
    run("check", lake.root, status=1)
    run("quarantine", lake.root)
    run("check", lake.root)
    run("ask", lake.root, "Is there an index?", status=1)
    for options in ([], ["--update"], ["--postings"]):
        run("index", lake.root, *options)
    assert (lake.index.chunks.count(), lake.index.keywords.postings.count()) == (1, 3)
    assert (
        lake.index.chunks.parts()[0].path in run("superseded", lake.root).splitlines()
    )
    assert "1. T-1-c0" in run("ask", lake.root, "router", "--evidence")
    run(
        "export",
        tmp_path / "no lake",
        tmp_path / "export",
        "--store",
        f"gold={lake.gold.path}",
    )
    assert "Sam Ito" in "".join(
        path.read_text() for path in (tmp_path / "export").glob("*.json")
    )
    run("erase", lake.root, "Sam Ito")
    assert (lake.gold.count(), lake.index.chunks.count()) == (0, 0)


def test_builtin_queries_are_listed_and_run_by_name(spark, run, odd_dir, tmp_path):
    assert "quality_gate: Silver's four expectations" in run("queries")
    assert "body_not_null" in run("query", "quality_gate", odd_dir)
    run("query", "quality_gate", odd_dir, "--output", tmp_path / "report")
    assert spark.read.parquet(str(tmp_path / "report")).count() == 4
