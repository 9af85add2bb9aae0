"""Tests for models trained by the library: held-out accuracy, reproducibility and persistence."""

import numpy as np
import pytest
from pyspark.sql.functions import expr

from tests.support.compare import (
    assert_matches_sql,
    assert_same_rows,
    collect_dicts,
    table,
    collect_sorted_tuples,
)
from tests.support.exact import load_unit_vectors, normalize_vector
from ticketlake.learning import category, relevance, word_vectors
from ticketlake.operators import evaluation, kmeans, rerank
from ticketlake.operators.search import SearchIndex
from ticketlake.queries import exports, indexing, retrieval, retrieval_sql
from ticketlake.session import materialize, create_local_df
from ticketlake.sources.datasets import read_dataset
from ticketlake.sources.tables import Table

# Accuracy metrics are unreliable below this row count.
MIN_TRAINING_ROWS = 500


def test_predicts_category_for_every_row_with_description(spark, any_dir):
    rows = collect_dicts(exports.learn_category(spark, any_dir))
    expected_row_nos = [
        row["row_no"]
        for row in table(any_dir, "ticket_export")
        if row["issue_description"]
    ]
    assert sorted(row["row_no"] for row in rows) == sorted(expected_row_nos)
    assert all(
        row["predicted"] in category.LABELS and 0 <= row["confidence"] <= 1
        for row in rows
    )
    is_correct = [row["predicted"] == row["label"] for row in rows if row["label"]]
    assert len(is_correct) < MIN_TRAINING_ROWS or np.mean(is_correct) >= 0.85


def test_duplicate_descriptions_do_not_leak_labels_into_held_out_predictions(spark):
    rows = [(row_no, "only this wording", "account") for row_no in range(50)] + [
        (50, "this wording", None)
    ]
    examples_df = create_local_df(
        spark, rows, "row_no bigint, body string, label string"
    )
    predictions = collect_sorted_tuples(
        category.predict(examples_df, category.train(examples_df))
    )
    assert predictions[0][3] == pytest.approx(1 / 3)
    assert predictions[50][2] == "account"


def test_relevant_pairs_score_higher_than_irrelevant_pairs(spark, any_dir):
    scored_df = retrieval.learn_reranker(spark, any_dir)
    graded_sql = (
        f"{retrieval_sql.WITH_SEARCHES} SELECT * FROM judged WHERE grade IS NOT NULL"
    )
    assert_matches_sql(scored_df.drop("score"), graded_sql, any_dir)
    rows = collect_dicts(scored_df)
    assert all(0 <= row["score"] <= 1 for row in rows)
    if len(rows) >= MIN_TRAINING_ROWS:
        irrelevant_scores, relevant_scores = (
            [row["score"] for row in rows if (row["grade"] > 0) == is_relevant]
            for is_relevant in (False, True)
        )
        assert (
            np.sign(np.subtract.outer(relevant_scores, irrelevant_scores)).mean() + 1
        ) / 2 >= 0.85


def test_relevance_model_avoids_label_leakage_and_reranks_after_reload(
    spark, odd, tmp_path
):
    questions_df = odd("questions")
    index = SearchIndex(odd("passages"), 64)
    pairs_df = evaluation.score_query_chunk_pairs(
        evaluation.deduplicate_judgments(odd("judgments")), questions_df, index
    )
    examples_df = materialize(relevance.build_examples(pairs_df))
    relabeled_df = examples_df.withColumn(
        "grade", expr("IF(query_id = 4, int(grade = 0), grade)")
    ).repartition(5)
    training_results = [relevance.train(df) for df in (examples_df, relabeled_df)]
    original_scores, relabeled_scores = (
        collect_sorted_tuples(
            examples_df.where("query_id = 4").select(result.held_out_score())
        )
        for result in training_results
    )
    assert (
        original_scores == relabeled_scores
        and training_results[0].model != training_results[1].model
    )

    model_table = Table(spark, str(tmp_path))
    model_table.replace(training_results[0].model.to_frame(spark))
    model = relevance.RelevanceModel.from_frame(model_table.read())
    assert model == training_results[0].model
    reranked_df = rerank.retrieve(questions_df, index, model)
    assert (
        reranked_df.where("rerank_score BETWEEN 0 AND 1").count()
        == 5 * questions_df.count()
    )


def test_learned_nearest_neighbors_are_similar_in_reference_embeddings(spark, any_dir):
    learned_vectors = dict(
        collect_sorted_tuples(indexing.learn_text_embeddings(spark, any_dir))
    )
    texts = {
        passage["chunk_id"]: passage["text"] for passage in table(any_dir, "passages")
    }
    assert learned_vectors.keys() == texts.keys()
    vector_by_text = {}
    for chunk_id, vector in learned_vectors.items():
        assert len(vector) == 64 and round(np.linalg.norm(vector), 5) in (0, 1)
        assert vector_by_text.setdefault(texts[chunk_id].lower(), vector) == vector
    reference_vectors = load_unit_vectors(any_dir, "passages", "chunk_id")
    if len(reference_vectors) >= MIN_TRAINING_ROWS:
        learned_matrix, reference_matrix, text_array = (
            np.array([by_id[key] for key in reference_vectors])
            for by_id in (learned_vectors, reference_vectors, texts)
        )
        nearest_indices = np.where(
            text_array[:, None] == text_array,
            -np.inf,
            learned_matrix @ learned_matrix.T,
        ).argmax(axis=1)
        assert (
            np.mean(
                (reference_matrix * reference_matrix[nearest_indices]).sum(axis=1)
                >= 0.4
            )
            >= 0.7
        )


def test_reloaded_word_vectors_embed_unseen_texts(spark, odd, tmp_path):
    model = word_vectors.train(odd("passages"), width=4)
    model_table = Table(spark, str(tmp_path))
    model_table.replace(model.to_frame(spark))
    in_vocab_vector, oov_vector = word_vectors.WordVectors.from_frame(
        model_table.read(), 4
    )(["(Refund) CARD?", "unheard"])
    assert (
        in_vocab_vector.any()
        and np.allclose(in_vocab_vector, model(["card refund"])[0])
        and not oov_vector.any()
    )


def test_vocabulary_includes_rare_and_long_words(spark):
    texts_df = spark.range(40_000).selectExpr(
        "concat(repeat('w', IF(id = 0, 500, 1)), id) AS text"
    )
    model = word_vectors.train(texts_df, width=4)
    assert model(texts_df.toArrow()["text"].to_pylist()).any(axis=1).all()


def test_kmeans_raises_when_not_converged(odd):
    with pytest.raises(RuntimeError, match="still moving"):
        kmeans.cluster(odd("passages"), 64, tolerance=-1, max_iterations=1)


def test_kmeans_converges(spark, any_dir):
    vectors = load_unit_vectors(any_dir, "passages", "chunk_id")
    rows = collect_sorted_tuples(indexing.cluster_passages(spark, any_dir))
    assert [row[0] for row in rows] == sorted(vectors)
    centroids = {
        cluster_id: normalize_vector(
            sum(vectors[row[0]] for row in rows if row[1] == cluster_id)
        )
        for cluster_id in {row[1] for row in rows}
    }
    cluster_by_vector = {}
    for chunk_id, cluster_id, similarity in rows:
        assert similarity == pytest.approx(
            vectors[chunk_id] @ centroids[cluster_id], abs=1e-4
        )
        assert (
            max(vectors[chunk_id] @ centroid for centroid in centroids.values())
            <= similarity + 0.02
        )
        assert (
            cluster_by_vector.setdefault(vectors[chunk_id].tobytes(), cluster_id)
            == cluster_id
        )
    if len(cluster_by_vector) >= MIN_TRAINING_ROWS:
        assert (
            centroids.keys() == set(range(16))
            and np.mean([row[2] for row in rows]) >= 0.65
        )


def test_clusters_do_not_depend_on_partitioning(spark, sample_dir):
    passages_df = read_dataset(spark, sample_dir, "passages")
    assert_same_rows(
        *(
            collect_sorted_tuples(kmeans.cluster(df, 64, clusters=2))
            for df in (passages_df, passages_df.repartition(5))
        )
    )
