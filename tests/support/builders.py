"""Builders for small, hand-written test inputs. All tickets and messages are synthetic."""

import json
import uuid
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.support.compare import collect_sorted_tuples
from tests.support.odd_tables import june_timestamp
from ticketlake import schema
from ticketlake.session import create_local_df


def evaluate_column_function(spark, function, values, data_type="string"):
    """Apply a column ``function`` to ``values`` and return the results in input order."""
    df = create_local_df(
        spark, list(enumerate(values)), f"place int, value {data_type}"
    )
    return [
        result
        for _, result in collect_sorted_tuples(
            df.select("place", function("value").alias("result"))
        )
    ]


def make_ticket_arrivals(spark, *tickets):
    """Create a tickets DataFrame with ``arrival_no`` assigned in argument order."""
    rows = [(arrival_no, *ticket.values()) for arrival_no, ticket in enumerate(tickets)]
    return create_local_df(spark, rows, f"arrival_no bigint, {schema.TICKET_SCHEMA}")


def make_documents(spark, texts):
    """Create a documents DataFrame with ticket IDs T-0, T-1 and so on."""
    rows = [(f"T-{index}", text) for index, text in enumerate(texts)]
    return create_local_df(spark, rows, "ticket_id string, document_text string")


def append_parquet_file(directory, rows, ddl):
    """Atomically add one Parquet file of ``rows`` to a directory that a stream may be reading."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(ddl))
    table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )
    Path(directory).mkdir(exist_ok=True)
    temp_path = Path(directory, f"_{uuid.uuid4().hex}")
    pq.write_table(table, temp_path)
    temp_path.rename(Path(directory, f"{uuid.uuid4().hex}.parquet"))


def send(topic, payloads, at=None):
    """Write one file of messages to ``topic``. ``payloads`` maps each offset to a ticket or raw text."""
    texts = {
        offset: value if isinstance(value, str) else json.dumps(value)
        for offset, value in payloads.items()
    }
    rows = [
        (offset, at or june_timestamp(1), None, text.encode())
        for offset, text in texts.items()
    ]
    append_parquet_file(topic.path, rows, schema.MESSAGE_SCHEMA)


def write_jsonl(path, *lines):
    """Write a JSON-lines file of tickets or raw text."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(
        "".join(
            f"{line if isinstance(line, str) else json.dumps(line)}\n" for line in lines
        )
    )


def fail_once(monkeypatch, target, method_name, after_the_work=False):
    """Patch a method of ``target`` to raise on its next call, before or after the original method runs."""
    original = getattr(target, method_name)

    def inject_fault(*args, **kwargs):
        monkeypatch.setattr(target, method_name, original)
        if after_the_work:
            original(*args, **kwargs)
        raise OSError("injected fault")

    monkeypatch.setattr(target, method_name, inject_fault)


def make_recording_loader(load_model, log_path):
    """Return a loader that logs each model load and input to ``log_path``, from any process."""

    def log_entry(entry):
        with open(log_path, "a") as file:
            file.write(json.dumps(entry) + "\n")

    def load():
        log_entry({"loaded": True})
        model = load_model()

        def call_model(inputs, *limits):
            log_entry({"given": inputs, "limits": limits})
            return model(inputs, *limits)

        return call_model

    return load


def read_recorded_field(log_path, field):
    """Return the ``field`` values logged by :func:`make_recording_loader`, skipping entries without one."""
    entries = (
        map(json.loads, log_path.read_text().splitlines()) if log_path.exists() else ()
    )
    return [entry[field] for entry in entries if field in entry]
