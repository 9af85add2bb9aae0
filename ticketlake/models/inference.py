"""Run a user-supplied Python model over a column in Arrow batches.

A model is passed as a *loader*: a picklable, zero-argument function that returns it. Each task
calls the loader once, so weights and connections are never serialised with the query plan.
"""

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import Iterator

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, struct
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from ticketlake.matrices import as_list_array, normalize_rows

# Model interfaces: texts -> one vector each; (question, passage) pairs -> one score each; prompt, max tokens -> reply.
EmbeddingModel = Callable[[Sequence[str]], ArrayLike]
PairModel = Callable[[Sequence[tuple[str, str]]], ArrayLike]
LanguageModel = Callable[[str, int], str]

# Default token limit for a completion.
MAX_TOKENS = 400


def repartition_across_cores(df: DataFrame) -> DataFrame:
    """Repartition rows evenly before slow inference. Spark sizes partitions by bytes, and prompts are small."""
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism)


def embed_text(text: Column | str, load_model: Callable[[], EmbeddingModel]) -> Column:
    """Embed each text as a unit-length float32 vector. Nulls are treated as empty strings."""

    @arrow_udf("array<float>")
    def embed_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = load_model()
        for batch in batches:
            texts = batch.fill_null("").dictionary_encode()
            vectors = np.asarray(model(texts.dictionary.to_pylist()), dtype=np.float64)
            if vectors.ndim != 2 or len(vectors) != len(texts.dictionary):
                raise ValueError(
                    f"the model gave shape {vectors.shape} for {len(texts.dictionary)} texts"
                )
            yield as_list_array(normalize_rows(vectors).astype(np.float32)).take(
                texts.indices
            )

    return embed_texts(text)


def score_pair(
    question: Column | str, passage: Column | str, load_model: Callable[[], PairModel]
) -> Column:
    """Score each question-passage pair. Null inputs are treated as empty strings, and NaN scores become null."""

    @arrow_udf("double")
    def score_pairs(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = load_model()
        for batch in batches:
            pairs = list(
                zip(
                    *(texts.fill_null("").to_pylist() for texts in batch.flatten()),
                    strict=True,
                )
            )
            scores = np.asarray(model(pairs), dtype=np.float64)
            yield pa.array(scores, mask=np.isnan(scores))

    return score_pairs(struct(question, passage))


def complete_prompt(
    prompt: Column | str,
    load_model: Callable[[], LanguageModel],
    max_tokens: int = MAX_TOKENS,
    concurrency: int = 1,
) -> Column:
    """Complete each prompt, with up to ``concurrency`` concurrent calls per task. A failed call fails the job."""
    return _call_per_prompt(
        prompt,
        load_model,
        lambda model, text: model(text, max_tokens) or "",
        "string",
        concurrency,
    )


def try_complete_prompt(
    prompt: Column | str,
    load_model: Callable[[], LanguageModel],
    max_tokens: int = MAX_TOKENS,
    concurrency: int = 1,
) -> Column:
    """Like :func:`complete_prompt`, but return a struct with either the ``completion`` or a failed call's ``error``."""

    def try_complete(model: LanguageModel, text: str) -> dict[str, str | None]:
        try:
            return {"completion": model(text, max_tokens) or "", "error": None}
        except Exception as error:
            return {"completion": None, "error": f"{type(error).__name__}: {error}"}

    return _call_per_prompt(
        prompt,
        load_model,
        try_complete,
        "struct<completion: string, error: string>",
        concurrency,
    )


def _call_per_prompt(
    prompt: Column | str,
    load_model: Callable[[], LanguageModel],
    call_model: Callable[[LanguageModel, str], object],
    result_type: str,
    concurrency: int,
) -> Column:
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    @arrow_udf(result_type)
    def complete_prompts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        complete = partial(call_model, load_model())
        with ThreadPoolExecutor(concurrency) as pool:
            map_fn = pool.map if concurrency > 1 else map
            for batch in batches:
                yield pa.array(list(map_fn(complete, batch.to_pylist())), arrow_type)

    # Mark the UDF nondeterministic so that the optimiser never duplicates a billable call.
    return complete_prompts.asNondeterministic()(prompt)
