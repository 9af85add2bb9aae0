"""Helpers for building and checking small test corpora. All texts are synthetic."""

import random

import duckdb
from pyspark.sql.functions import lit

from ticketlake.llm.queries import DOCUMENTS
from ticketlake.session import create_local_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "\n\n",
    "one",
    "Straße İ ǅ 😀 漢字 x y",
    "a\x00b \x01 c",
    "-- ** --",
]
# Column names that collide with the operators' intermediate columns.
CONFLICTING_COLUMNS = (
    "node label hub bucket text_hash count row item key position numbers lines blocks digest directory origin "
    "weight score axis0 host secrets removed_lines _value a.b"
).split()


def random_text(num_words, seed):
    """Generate random words that rarely repeat within a text or across seeds."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("ghijklmnopqrstuvwxyz", k=rng.randint(3, 9)))
        for _ in range(num_words)
    )


def replace_random_words(text, num_edits, seed):
    """Return ``text`` with ``num_edits`` randomly chosen words replaced."""
    words = text.split(" ")
    for i in random.Random(seed).sample(range(len(words)), num_edits):
        words[i] = random_text(1, f"{seed}/{i}")
    return " ".join(words)


def make_documents(spark, texts, ids=None, sources=None):
    ids = range(len(texts)) if ids is None else ids
    rows = zip(ids, texts, sources or ["site"] * len(texts), strict=True)
    return create_local_df(
        spark,
        [
            (doc_id, text, "en", source, len(text or ""))
            for doc_id, text, source in rows
        ],
        DOCUMENTS,
    )


def with_conflicting_columns(df):
    return df.select("*", *(lit("mine").alias(name) for name in CONFLICTING_COLUMNS))


def conflicting_columns_preserved(rows, *ignored_columns):
    return bool(rows) and all(
        row[name] == "mine"
        for row in rows
        for name in CONFLICTING_COLUMNS
        if name not in ignored_columns
    )


def brute_force_components(num_nodes, is_linked):
    """Return the smallest node in each node's connected component by checking all pairs."""
    roots = list(range(num_nodes))
    for j in range(num_nodes):
        for i in range(j):
            if roots[i] != roots[j] and is_linked(i, j):
                low, high = sorted((roots[i], roots[j]))
                roots = [low if root == high else root for root in roots]
    return roots


def run_duckdb_query(sql, data_dir):
    """Run ``sql`` in DuckDB against the documents table in ``data_dir`` and return all rows."""
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        return connection.execute(sql).fetchall()


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def uses_python_udf(df):
    return any(marker in physical_plan(df) for marker in ("Python", "Pandas", "Arrow"))
