"""Data quality expectations, the quality gate that enforces them, and row-level failure reasons."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    expr,
    isnotnull,
    isnull,
    when,
)

from ticketlake.partitioning import skew_join
from ticketlake.schema import CATEGORIES

log = logging.getLogger(__name__)


class QualityGateError(ValueError):
    """A table did not meet all of its expectations."""


@dataclass(frozen=True)
class NotNull:
    """Expect ``column`` to contain no nulls."""

    column: str

    @property
    def name(self) -> str:
        return f"{self.column}_not_null"

    def broken(self) -> Column:
        return isnull(self.column)


@dataclass(frozen=True)
class InSet:
    """Expect ``column`` to be null or to exactly match one of ``values``."""

    column: str
    values: Sequence[object]

    @property
    def name(self) -> str:
        return f"{self.column}_in_set"

    def broken(self) -> Column:
        return ~col(self.column).isin(*self.values)


@dataclass(frozen=True)
class Unique:
    """Expect the non-null values of ``column`` to be unique. Every row with a duplicated value is a violation."""

    column: str

    @property
    def name(self) -> str:
        return f"{self.column}_unique"

    def repeated(self, df: DataFrame) -> DataFrame:
        """Return the duplicated values, each with its ``count``."""
        return (
            df.where(isnotnull(self.column))
            .groupBy(self.column)
            .count()
            .where("count > 1")
        )


Expectation = NotNull | InSet | Unique

SILVER_EXPECTATIONS = (
    NotNull("ticket_id"),
    Unique("ticket_id"),
    NotNull("body"),
    InSet("category", CATEGORIES),
)


def evaluate_expectations(
    df: DataFrame, expectations: Sequence[Expectation] = SILVER_EXPECTATIONS
) -> DataFrame:
    """Return one row per expectation with its violation count and the overall quality gate result."""
    violation_counts = [
        count_if(rule.broken()).alias(rule.name)
        for rule in expectations
        if not isinstance(rule, Unique)
    ]
    duplicate_counts = {
        rule.name: rule.repeated(df).agg(expr("coalesce(sum(count), 0)")).scalar()
        for rule in expectations
        if isinstance(rule, Unique)
    }
    names = [rule.name for rule in expectations]
    return (
        df.agg(count("*").alias("row_count"), *violation_counts)
        .withColumns(duplicate_counts)
        .withColumn("passed", expr(" + ".join(f"int(`{name}` = 0)" for name in names)))
        .unpivot(["row_count", "passed"], names, "expectation", "unexpected")
        .selectExpr(
            "expectation",
            "row_count",
            "unexpected",
            "unexpected = 0 AS success",
            "passed",
            f"passed = {len(names)} AS gate_passed",
        )
    )


def enforce_expectations(
    df: DataFrame, expectations: Sequence[Expectation] = SILVER_EXPECTATIONS
) -> None:
    """Raise :class:`QualityGateError` unless ``df`` meets every expectation."""
    results = evaluate_expectations(df, expectations).collect()
    summary = f"{results[0].passed} of {len(results)} expectations met"
    failures = [
        f"{result.expectation} ({result.unexpected} rows)"
        for result in results
        if not result.success
    ]
    if failures:
        raise QualityGateError(f"{summary}; failed: {', '.join(failures)}")
    log.info("quality gate passed: %s", summary)


def with_failure_reasons(
    df: DataFrame, expectations: Sequence[Expectation] = SILVER_EXPECTATIONS
) -> DataFrame:
    """Add ``reasons``, the names of the expectations that each row violates, in the order given."""
    flagged, reasons = df, []
    for rule in expectations:
        if isinstance(rule, Unique):
            duplicates = rule.repeated(df).withColumnRenamed("count", rule.name)
            flagged = skew_join(flagged, duplicates, rule.column, "left")
            reasons.append(when(isnotnull(rule.name), rule.name))
        else:
            reasons.append(when(rule.broken(), rule.name))
    return flagged.select(*df.columns, array_compact(array(*reasons)).alias("reasons"))
