"""An embedding model trained on the indexed texts with latent semantic analysis.

The leading singular vectors of the passage-term matrix are computed by subspace iteration (Halko,
Martinsson and Tropp, SIAM Review 2011). The matrix is never materialised: each iteration is one scan in which
every task multiplies its partition by the current basis, and Spark sums the results by word.
"""

from __future__ import annotations

import string
import zlib
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from ticketlake.matrices import as_list_array, as_matrix
from ticketlake.partitioning import MEDIUM_BYTES_PER_TASK, repartition_small_input

# Feature hashing bounds the size of the model sent to each task.
NUM_FEATURES = 1 << 16


@dataclass(frozen=True)
class WordVectors:
    """A model that embeds a text by summing the vectors of its distinct hashed word features.

    A word is a lowercased token with leading and trailing punctuation removed. ``features`` holds the feature IDs
    seen in training, in ascending order, and ``vectors`` has one row for each.
    """

    features: np.ndarray
    vectors: np.ndarray

    def __call__(self, texts: Sequence[str]) -> np.ndarray:
        text_idx, word_idx = self.occurrences(texts)
        return _scatter_add(self.vectors, word_idx, text_idx, len(texts))

    def load(self) -> WordVectors:
        """Return this model. Pass the bound method to jobs that expect a model loader."""
        return self

    def occurrences(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of text and feature indices, with one entry per known feature in each text."""
        text_idx, feature_ids = _extract_features(texts)
        is_known = np.isin(feature_ids, self.features)
        return text_idx[is_known], np.searchsorted(self.features, feature_ids[is_known])

    def to_frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(
            pa.table({"feature": self.features, "vector": as_list_array(self.vectors)})
        )

    @classmethod
    def from_frame(cls, df: DataFrame, width: int) -> WordVectors:
        table = df.toArrow().sort_by("feature")
        return cls(np.array(table["feature"]), as_matrix(table["vector"], width)[0])


def train(passages_df: DataFrame, width: int = 64, iterations: int = 2) -> WordVectors:
    """Train word vectors on the full text of every passage."""

    def partial_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            feature_ids, doc_counts = np.unique(
                _extract_features(batch["text"].to_pylist())[1], return_counts=True
            )
            yield pa.record_batch({"feature": feature_ids, "holders": doc_counts})

    texts = repartition_small_input(passages_df.select("text"), MEDIUM_BYTES_PER_TASK)
    by_feature = texts.mapInArrow(
        partial_counts, "feature bigint, holders bigint"
    ).groupBy("feature")
    vocab = (
        by_feature.agg(F.sum("holders").alias("holders")).toArrow().sort_by("feature")
    )
    idf = np.log1p(passages_df.count() / np.array(vocab["holders"]))[:, None]
    model = WordVectors(
        np.array(vocab["feature"]),
        idf * np.random.default_rng(0).standard_normal((len(idf), width)),
    )
    for _ in range(iterations if len(idf) else 0):
        basis, _ = np.linalg.qr(idf * _power_iteration_step(texts, model, idf))
        model = WordVectors(
            model.features, idf * np.pad(basis, ((0, 0), (0, width - basis.shape[1])))
        )
    return model


def _extract_features(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hash each text's words and return the distinct (text index, feature ID) pairs as parallel arrays."""
    tokens = pc.utf8_split_whitespace(
        pa.array([(text or "").lower() for text in texts], pa.string())
    )
    words = pc.utf8_trim(
        pc.list_flatten(tokens), string.punctuation
    ).dictionary_encode()
    hashes = [
        zlib.crc32(word.encode()) % NUM_FEATURES if word else -1
        for word in words.dictionary.to_pylist()
    ]
    feature_ids = np.array(hashes, np.int64)[np.array(words.indices)]
    pair_keys = np.array(pc.list_parent_indices(tokens)) * NUM_FEATURES + feature_ids
    return np.divmod(np.unique(pair_keys[feature_ids >= 0]), NUM_FEATURES)


def _power_iteration_step(
    texts: DataFrame, model: WordVectors, idf: np.ndarray
) -> np.ndarray:
    """Sum the embeddings of the texts containing each word, normalised so that all texts have equal weight."""
    num_words, width = model.vectors.shape

    def partial_sums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((num_words, width))
        for batch in batches:
            text_idx, word_idx = model.occurrences(batch["text"].to_pylist())
            sq_norms = np.maximum(
                _scatter_add(idf**2, word_idx, text_idx, batch.num_rows), 1e-12
            )
            total += _scatter_add(
                _scatter_add(model.vectors, word_idx, text_idx, batch.num_rows)
                / sq_norms,
                text_idx,
                word_idx,
                num_words,
            )
        nonzero_idx = np.flatnonzero(total.any(axis=1))
        yield pa.record_batch(
            {
                "word": nonzero_idx,
                "total": as_list_array(total[nonzero_idx].astype(np.float32)),
            }
        )

    word_sums = (
        texts.mapInArrow(partial_sums, "word bigint, total array<float>")
        .groupBy("word")
        .agg(
            expr(
                f"array({', '.join(f'sum(total[{dim}])' for dim in range(width))}) AS total"
            )
        )
        .toArrow()
    )
    result = np.zeros((num_words, width))
    result[np.array(word_sums["word"])] = as_matrix(word_sums["total"], width)[0]
    return result


def _scatter_add(
    matrix: np.ndarray, sources: np.ndarray, targets: np.ndarray, num_rows: int
) -> np.ndarray:
    """Add each ``matrix[sources[i]]`` to row ``targets[i]`` of a new zero matrix with ``num_rows`` rows."""
    columns = [
        np.bincount(targets, values[sources], num_rows)
        for values in np.ascontiguousarray(matrix.T)
    ]
    return np.column_stack(columns)
