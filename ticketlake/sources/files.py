"""Readers and writers for the lake's external file formats: CSV exports, JSON arrays and JSON Lines.

Output files are placed directly in the caller's target directory so that external tools can read them.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Sequence
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import (
    col,
    expr,
    input_file_name,
    min_by,
    monotonically_increasing_id,
    struct,
    to_json,
)

from ticketlake import schema, storage
from ticketlake.session import create_local_df
from ticketlake.sources.tables import Table

# Number of low bits that monotonically_increasing_id() uses for the row number within a partition.
_ROW_BITS = 33
_KEEP_NULLS_OPTIONS = {"ignoreNullFields": "false"}
_OUTPUT_NAME_TEMPLATE = "tickets-{}.json"
# Spark part file names contain the task's partition ID and a per-task file counter.
_PART_FILE_PATTERN = re.compile(r"part-(\d+)-[^/]*-c(\d+)\.[^/]*$")


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files with a common header as string columns plus ``row_no``. Empty fields become null.

    Quoted fields may contain commas, quotes and line breaks, so files are not splittable: deliver large
    exports as multiple files. If the export has no ``row_no`` column, rows are numbered in file order.
    """
    # The default charToEscapeQuoteEscaping would drop NUL characters in quoted fields.
    options = {
        "escape": '"',
        "charToEscapeQuoteEscaping": '"',
        "header": True,
        "multiLine": True,
    }
    groups = _group_by_line_ending(spark, path).items()
    dfs = (
        spark.read.csv(paths, lineSep=line_sep, enforceSchema=False, **options)
        for line_sep, paths in groups
    )
    export_df = reduce(DataFrame.unionByName, dfs)
    if "row_no" in export_df.columns:
        return export_df.withColumn("row_no", col("row_no").cast("bigint"))
    return _with_row_no(export_df)


def _group_by_line_ending(
    spark: SparkSession, path: str
) -> dict[str | None, list[str]]:
    """Group the files at ``path`` by whether their header ends in CRLF.

    Unless CRLF is set explicitly as ``lineSep``, Spark's parser normalizes it to LF even inside quoted fields.
    """
    lines_df = spark.read.text(path, lineSep="\n").where(
        "_metadata.file_block_start = 0 AND value != ''"
    )
    line_endings_df = lines_df.selectExpr(
        "_metadata.file_path",
        "monotonically_increasing_id() AS at",
        r"instr(value, '\r') = length(value) AS crlf",
    )
    groups = defaultdict(list)
    for file_path, is_crlf in (
        line_endings_df.groupBy("file_path").agg(min_by("crlf", "at")).collect()
    ):
        groups["\r\n" if is_crlf else None].append(
            storage.escape_glob(unquote(file_path))
        )
    return groups or {None: [path]}


def read_ticket_arrays(spark: SparkSession, path: str) -> DataFrame:
    """Read files that each contain one JSON array of tickets, adding ``row_no`` in file order."""
    tickets_df = spark.read.json(
        path, schema.TICKET_SCHEMA, multiLine=True, encoding="UTF-8", mode="FAILFAST"
    )
    return _with_row_no(tickets_df)


def write_ticket_arrays(
    tickets_df: DataFrame,
    path: str,
    rows_per_file: int = 50_000,
    bytes_per_file: int = 32 << 20,
) -> None:
    """Overwrite the output at ``path`` with one JSON array per file, ordered by ``row_no``, which must be unique.

    A file may exceed ``bytes_per_file`` by at most one ticket.
    """
    json_df = tickets_df.select(
        expr(f"row_no DIV {rows_per_file:d} AS run"),
        "row_no",
        to_json(struct(*schema.TICKET_FIELDS), _KEEP_NULLS_OPTIONS).alias("ticket"),
    )
    cumulative_bytes = (
        "sum(octet_length(ticket) + 1) OVER (PARTITION BY run ORDER BY row_no)"
    )
    arrays_df = (
        json_df.repartitionByRange("run")
        .withColumn("file_no", expr(f"{cumulative_bytes} DIV {bytes_per_file:d}"))
        .groupBy("run", "file_no")
        .agg(expr("sort_array(collect_list(struct(row_no, ticket))).ticket AS tickets"))
        .sortWithinPartitions("run", "file_no")
        .selectExpr("'[' || array_join(tickets, ',') || ']'")
    )
    _replace_output(
        tickets_df.sparkSession,
        arrays_df.write.format("text").option("maxRecordsPerFile", 1),
        path,
        "[]",
    )


def write_json_lines(df: DataFrame, path: str, with_nulls: bool = False) -> None:
    """Overwrite the output at ``path`` with UTF-8 JSON Lines files, omitting null fields unless ``with_nulls``."""
    _replace_output(
        df.sparkSession,
        df.write.format("json").option("ignoreNullFields", not with_nulls),
        path,
        "",
    )


def read_json_lines(spark: SparkSession, path: str, row_schema: str) -> DataFrame:
    """Read all ``.json`` files in a directory, skipping blank lines and failing on malformed records."""
    return spark.read.json(path, row_schema, pathGlobFilter="*.json", mode="FAILFAST")


def _replace_output(
    spark: SparkSession, writer: DataFrameWriter, path: str, empty_content: str
) -> None:
    """Stage and replace the numbered files in ``path``, overwriting any leftover ones with ``empty_content``.

    Spark's overwrite mode would delete the whole directory first. Staging preserves the previous output if the job
    fails and leaves unrelated files untouched.
    """
    with storage.temporary_folder(spark, path, "_draft") as staging_dir:
        writer.save(f"{staging_dir}/rows")
        staged_files = storage.find(spark, f"{staging_dir}/rows", "part-*")
        staged_files.sort(
            key=lambda name: [
                int(number) for number in _PART_FILE_PATTERN.search(name).groups()
            ]
        )
        for idx in range(
            len(staged_files),
            len(storage.find(spark, path, _OUTPUT_NAME_TEMPLATE.format("[0-9]" * 8))),
        ):
            storage.write_text(spark, staging_dir, str(idx), empty_content)
            staged_files.append(f"{staging_dir}/{idx}")
        for file_no, staged_file in enumerate(staged_files):
            storage.publish(
                spark,
                staged_file,
                f"{path}/{_OUTPUT_NAME_TEMPLATE.format(f'{file_no:08d}')}",
            )


def read_landing_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read landing files as ``line_text``, with a ``position`` that sorts by file path and then line order.

    For a directory of numbered parts, only completed parts are read. ``batch_no=N`` directories add a partition column.
    """
    if isinstance(paths, str):
        paths = [part.path for part in Table(spark, paths).parts()] or [paths]
    position = "struct(_metadata.file_path, _metadata.file_block_start, monotonically_increasing_id())"
    return (
        spark.read.text(list(paths))
        .withColumn("position", expr(position))
        .withColumnRenamed("value", "line_text")
    )


def _with_row_no(df: DataFrame) -> DataFrame:
    """Add a unique, monotonically increasing ``row_no`` (with gaps). Each input file must be read by a single task."""
    files_df = create_local_df(
        df.sparkSession,
        list(enumerate(sorted(df.inputFiles()))),
        "_file_no bigint, _file string",
    )
    indexed_df = df.withColumns(
        {"_file": input_file_name(), "_id": monotonically_increasing_id()}
    )
    row_no = expr(f"shiftleft(_file_no, {_ROW_BITS}) + _id % {1 << _ROW_BITS}")
    return (
        indexed_df.join(files_df, "_file", "left")
        .withColumn("row_no", row_no)
        .drop("_file", "_file_no", "_id")
    )
