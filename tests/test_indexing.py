"""Tests for document chunking and for building and updating the stored index."""

import os
import random
import zlib
from collections import defaultdict
from itertools import count

import numpy as np
import pytest
from pyspark import TaskContext

from tests.support.builders import (
    make_documents,
    fail_once,
    read_recorded_field,
    make_recording_loader,
    write_jsonl,
)
from tests.support.compare import (
    assert_matches_sql,
    assert_same_rows,
    collect_dicts,
    table,
    collect_sorted_tuples,
)
from tests.support.exact import normalize_vector
from ticketlake.models.offline import HashingEmbedder
from ticketlake.operators import chunking
from ticketlake.plans.indexing import ModelMismatch, StoredIndex
from ticketlake.queries import indexing, indexing_sql


@pytest.mark.parametrize(
    ("text", "overlap", "chunks"),
    [
        ("Aaaa. Bbbb. Cccc.", 1, ["Aaaa. Bbbb.", "Bbbb. Cccc."]),
        ("Aaaa. Bbbb. Cccc.", 0, ["Aaaa. Bbbb.", "Cccc."]),
        (
            "Aaaa. Bbbb. Cccc. Dd.",
            5,
            ["Aaaa. Bbbb.", "Aaaa. Bbbb. Cccc.", "Aaaa. Bbbb. Cccc. Dd."],
        ),
        (
            "Aaaaaaaaaaaaaa. Bb. Cc.",
            1,
            ["Aaaaaaaaaaaaaa.", "Aaaaaaaaaaaaaa. Bb.", "Bb. Cc."],
        ),
        ("🙏🙏🙏🙏.\n\n🙏🙏🙏🙏!", 1, ["🙏🙏🙏🙏. 🙏🙏🙏🙏!"]),
        ("   ", 1, []),
    ],
)
def test_chunking_with_ten_character_chunk_size(spark, text, overlap, chunks):
    actual_df = chunking.chunk_documents(
        make_documents(spark, [text]), 10, overlap
    ).select("chunk_id", "text")
    assert collect_sorted_tuples(actual_df) == [
        (f"T-0-c{i}", chunk) for i, chunk in enumerate(chunks)
    ]


@pytest.mark.parametrize("overlap", [0, 1, 3])
def test_chunks_cover_all_sentences_and_split_at_size_limit(spark, overlap):
    rng = random.Random(overlap)
    documents = [
        ["x" * rng.randrange(45) + "." for _ in range(length)]
        for length in [*range(1, 30), 3000]
    ]
    chunks_by_ticket = defaultdict(list)
    for chunk in collect_dicts(
        chunking.chunk_documents(
            make_documents(spark, map(" ".join, documents)), 40, overlap
        )
    ):
        chunks_by_ticket[chunk["ticket_id"]].append(chunk)
    for i, sentences in enumerate(documents):
        prev_end = 0
        for chunk in sorted(
            chunks_by_ticket[f"T-{i}"], key=lambda chunk: chunk["chunk_index"]
        ):
            start = chunk["first_sentence"]
            end = chunk["last_sentence"] + 1
            assert start == max(prev_end - overlap, 0) and end > prev_end
            assert chunk["text"] == " ".join(sentences[start:end])
            assert end == prev_end + 1 or len("".join(sentences[start:end])) <= 40
            assert (
                end == len(sentences) or len("".join(sentences[start : end + 1])) > 40
            )
            prev_end = end
        assert prev_end == len(sentences)


def test_chunking_rejects_negative_overlap(spark):
    with pytest.raises(ValueError, match="overlap"):
        chunking.chunk_documents(make_documents(spark, []), overlap=-1)


def test_passage_embeddings_are_normalized_hashed_token_counts(spark, any_dir):
    embeddings = dict(collect_sorted_tuples(indexing.embed_texts(spark, any_dir)))
    for passage in table(any_dir, "passages"):
        buckets = [
            zlib.crc32(token.encode()) % 64 for token in passage["text"].lower().split()
        ]
        assert np.allclose(
            embeddings.pop(passage["chunk_id"]),
            normalize_vector([buckets.count(bucket) for bucket in range(64)]),
        )
    assert not embeddings


def test_index_contains_gold_chunks(spark, odd_dir):
    chunks_df = indexing.index_gold_neural(spark, odd_dir).drop("embedding", "model")
    assert_matches_sql(chunks_df, indexing_sql.GOLD_CHUNKS, odd_dir)


def test_rebuild_from_export_reads_only_json_files_and_overwrites_index(
    spark, lake, tmp_path
):
    lake.index.rebuild(make_documents(spark, ["Gone soon."]), HashingEmbedder)
    write_jsonl(
        tmp_path / "export" / "a.json",
        "",
        {"ticket_id": "T-7", "document_text": "Kept."},
        " ",
    )
    write_jsonl(tmp_path / "export" / "notes.txt", "not a document")
    assert (
        lake.index.rebuild_from_export(
            str(tmp_path / "export"), lambda: HashingEmbedder(width=5)
        )
        == 1
    )
    index = lake.index.load()
    assert (index.width, collect_sorted_tuples(index.passages.select("chunk_id"))) == (
        5,
        [("T-7-c0",)],
    )
    assert (
        index.statistics.passages,
        collect_sorted_tuples(index.statistics.terms.select("term")),
    ) == (1, [("kept.",)])


def test_incremental_update_matches_rebuild_and_embeds_each_new_text_once(
    spark, lake, tmp_path
):
    lake.index.rebuild(
        make_documents(spark, ["Same.", "Moves.", "Changes.", "Goes."]), HashingEmbedder
    )
    gold_df = make_documents(spark, ["Same.", "Fresh.", "Moves.", "", "Fresh."])
    lake.index.update(
        gold_df, make_recording_loader(HashingEmbedder, tmp_path / "journal")
    )
    rebuilt = StoredIndex(spark, str(tmp_path / "rebuilt"))
    rebuilt.rebuild(gold_df, HashingEmbedder)
    assert read_recorded_field(tmp_path / "journal", "given") == [["Fresh."]]
    assert collect_sorted_tuples(lake.index.chunks.read()) == collect_sorted_tuples(
        rebuilt.chunks.read()
    )
    assert_same_rows(
        collect_sorted_tuples(lake.index.keywords.terms.read()),
        collect_sorted_tuples(rebuilt.keywords.terms.read()),
    )


def test_load_ignores_stale_statistics_after_failed_rebuild(spark, lake, monkeypatch):
    with pytest.raises(FileNotFoundError):
        lake.index.load()
    lake.index.rebuild(make_documents(spark, ["Old."]), HashingEmbedder)
    fail_once(monkeypatch, lake.index.keywords.terms, "replace")
    with pytest.raises(OSError):
        lake.index.rebuild(make_documents(spark, ["New."]), HashingEmbedder)
    assert collect_sorted_tuples(lake.index.load().statistics.terms.select("term")) == [
        ("new.",)
    ]


def test_detects_embedding_model_mismatch(spark, lake):
    lake.index.check_model(HashingEmbedder)
    lake.index.rebuild(
        make_documents(spark, ["The card was declined."]), HashingEmbedder
    )
    lake.index.check_model(HashingEmbedder)
    for mismatched_loader in (
        lambda: HashingEmbedder(width=8),
        lambda: lambda texts: np.ones((len(texts), 64)),
    ):
        with pytest.raises(ModelMismatch):
            lake.index.check_model(mismatched_loader)


def test_task_retries_do_not_duplicate_rows(spark, lake):
    def load_flaky_model():
        batch_counter = count()

        def embed(texts):
            if next(batch_counter) and TaskContext.get().attemptNumber() == 0:
                os._exit(1)
            return HashingEmbedder(width=2)(texts)

        return embed

    gold_df = spark.range(0, 30_000, numPartitions=2).selectExpr(
        "'T-' || id AS ticket_id", "'Help.' AS document_text"
    )
    assert (
        lake.index.rebuild(gold_df, load_flaky_model)
        == lake.index.chunks.read().count()
        == 30_000
    )
