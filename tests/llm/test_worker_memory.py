"""Tests for the memory a Python worker retains after its task ends."""

import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from tests.llm.corpus import make_documents, random_text
from ticketlake.llm import batches


def test_task_releases_memory_freed_by_kernel(spark, monkeypatch):
    docs = make_documents(spark, [random_text(5, 0)]).coalesce(1)
    retained_arrays = []
    map_in_arrow = type(docs).mapInArrow
    rss_growth = spark.sparkContext.accumulator(0)

    def get_rss_bytes():
        return (
            int(
                re.search(r"RssAnon:\s+(\d+)", Path("/proc/self/status").read_text())[1]
            )
            << 10
        )

    def kernel(texts):
        arrays = [np.ones(64 << 10, np.uint8) for _ in range(4096)]
        # Retain a few arrays so the allocator cannot trim the heap automatically.
        retained_arrays.extend(arrays[255::256])
        return {"bytes": [sum(array.nbytes for array in arrays)]}

    def instrumented_map_in_arrow(df, task, schema):
        def measure_task(input_batches):
            rss_before = get_rss_bytes()
            yield from task(input_batches)
            rss_growth.add(get_rss_bytes() - rss_before)

        return map_in_arrow(df, measure_task, schema)

    monkeypatch.setattr(type(docs), "mapInArrow", instrumented_map_in_arrow)
    assert batches.map_column(
        docs, col("text"), "bytes bigint", lambda: kernel
    ).collect() == [(256 << 20,)]
    assert rss_growth.value < 96 << 20


def test_failed_task_restores_default_memory_pool():
    original_backend = pa.default_memory_pool().backend_name
    with pytest.raises(ValueError), batches.short_lived_memory():
        raise ValueError
    assert pa.default_memory_pool().backend_name == original_backend
