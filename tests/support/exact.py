"""Brute-force vector helpers for validating search results, clusters and learned embeddings."""

import numpy as np

from tests.support.compare import table


def is_valid_nonzero_vector(vector):
    return (
        vector is not None
        and len(vector) == 64
        and None not in vector
        and np.isfinite(vector).all()
        and any(vector)
    )


def normalize_vector(vector):
    return np.array(vector, dtype=float) / (np.linalg.norm(vector) or 1)


def load_unit_vectors(data_dir, table_name, key_col):
    """Load a source table's valid, nonzero embeddings as unit vectors keyed by ``key_col``."""
    return {
        row[key_col]: normalize_vector(row["embedding"])
        for row in table(data_dir, table_name)
        if is_valid_nonzero_vector(row["embedding"])
    }


def group_ranked_rows(rows, key_col, score_col):
    """Group rows by ``key_col``, asserting that ranks are consecutive from 1 in descending ``score_col`` order."""
    hits_by_key = {}
    for row in sorted(rows, key=lambda row: row["rank"]):
        hits_by_key.setdefault(row[key_col], []).append(row)
    for hits in hits_by_key.values():
        assert [hit["rank"] for hit in hits] == list(range(1, len(hits) + 1))
        assert (np.diff([hit[score_col] for hit in hits]) <= 1e-6).all()
    return hits_by_key
