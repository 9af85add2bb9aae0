"""Persist language model replies to avoid paying for the same call twice."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count, lit, pmod, sha2, struct, to_json, xxhash64

from ticketlake.models import inference
from ticketlake.partitioning import skew_join
from ticketlake.session import materialize, materialize_with_metrics
from ticketlake.sources.tables import Table

CALLS_PER_COMMIT = 10_000


class CallsFailed(RuntimeError):
    """Some language model calls failed. Successful replies are persisted, so a rerun retries only the failures."""


class ReplyLog:
    """A persistent log of the result of every call to one model. Use a separate log for each model."""

    def __init__(
        self, spark: SparkSession, path: str, calls_per_commit: int = CALLS_PER_COMMIT
    ) -> None:
        self.outcomes = Table(
            spark, path, "call string, completion string, error string"
        )
        self.calls_per_commit = calls_per_commit

    def with_replies(
        self,
        df: DataFrame,
        prompt: Column,
        load_model: Callable[[], inference.LanguageModel],
        max_tokens: int,
        concurrency: int,
        scope_col: str | None = None,
    ) -> DataFrame:
        """Add a ``reply`` for each row's ``prompt``, calling the model only for prompts with no stored reply.

        Identical prompts are deduplicated into one call, unless their ``scope_col`` values differ. If any call fails,
        the remaining calls are still made and persisted before :class:`CallsFailed` is raised.
        """
        call_key = sha2(
            to_json(struct("_prompt", lit(max_tokens), *filter(None, [scope_col]))), 256
        )
        prompts_df = materialize(
            df.withColumn("_prompt", prompt).withColumn("call", call_key)
        )
        pending_df = (
            prompts_df.select("call", "_prompt")
            .distinct()
            .join(self._replies(), "call", "left_anti")
        )
        outcome = inference.try_complete_prompt(
            "_prompt", load_model, max_tokens, concurrency
        ).alias("outcome")
        num_existing_parts = len(self.outcomes.parts())
        for batch_df in split_into_commit_batches(
            pending_df, "call", self.calls_per_commit
        ):
            self.outcomes.append(
                batch_df.select("call", outcome).select("call", "outcome.*")
            )
        new_outcomes_df = self.outcomes.read_parts(
            self.outcomes.parts()[num_existing_parts:]
        )
        num_failed, sample_error = new_outcomes_df.selectExpr(
            "count(error)", "min(error)"
        ).first()
        if num_failed:
            raise CallsFailed(
                f"{num_failed} model calls failed, such as with {sample_error}; run again to send only those"
            )
        return skew_join(prompts_df, self._replies(), "call").drop("call", "_prompt")

    def _replies(self) -> DataFrame:
        return (
            self.outcomes.read()
            .where("error IS NULL")
            .selectExpr("call", "completion AS reply")
        )


def with_replies(
    df: DataFrame,
    prompt: Column,
    load_model: Callable[[], inference.LanguageModel],
    max_tokens: int,
    concurrency: int,
    log: ReplyLog | None,
    scope_col: str | None = None,
) -> DataFrame:
    """Add a ``reply`` column, cached in ``log``. Without a log, every evaluation of the result calls the model."""
    if log:
        return log.with_replies(
            df, prompt, load_model, max_tokens, concurrency, scope_col
        )
    reply = inference.complete_prompt(prompt, load_model, max_tokens, concurrency)
    return inference.repartition_across_cores(df).withColumn("reply", reply)


def split_into_commit_batches(
    pending_df: DataFrame, key: str, calls_per_commit: int
) -> Iterator[DataFrame]:
    """Yield batches of about ``calls_per_commit`` rows, so that a failed run loses at most one batch."""
    materialized_df, metrics = materialize_with_metrics(pending_df, rows=count("*"))
    num_batches = math.ceil(metrics["rows"] / calls_per_commit)
    for i in range(num_batches):
        yield inference.repartition_across_cores(
            materialized_df.where(pmod(xxhash64(key), num_batches) == i)
        )
