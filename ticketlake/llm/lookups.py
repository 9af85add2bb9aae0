"""Join a narrow lookup table to a much larger table in which only some rows match.

The lookup is broadcast if its measured size fits. Otherwise a Bloom filter of bounded size prefilters the large table,
so only rows that may match are shuffled. The filter stores all bits for a key in one word (Putze, Sanders and
Singler, "Cache-, Hash- and Space-Efficient Bloom Filters", 2007). If the filter would be saturated, both sides are
shuffled. All three strategies return the same rows.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass, replace
from functools import reduce
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    col,
    expr,
    lit,
    shiftrightunsigned,
    xxhash64,
)

from ticketlake.llm.frames import unique_column_name
from ticketlake.session import materialize, materialize_with_metrics

BROADCAST_BYTES = 32 << 20
FILTER_BYTES = 32 << 20
# Minimum and maximum bits per key. A filter uses as many as fit; at the minimum, the false positive rate is about 50%.
_FEWEST_BITS, _MOST_BITS = 2, 16
_NUM_HASHES = 3
# Six hash bits select a bit within a word, or a word within a page.
_INDEX_BITS = 6
_PAGE_WORDS = 1 << _INDEX_BITS
_PAGE_BITS = 64 * _PAGE_WORDS

JoinType = Literal["inner", "left", "left_semi", "left_anti"]


def document_keys() -> dict[str, Column]:
    """Return the join keys that identify a ``(doc_id, text)`` row in a lookup. See :func:`frames.text_hash`."""
    return {"text_hash": xxhash64("text"), "doc_id": col("doc_id")}


@dataclass(frozen=True)
class Lookup:
    """A table of up to ``count`` narrow, uniquely keyed rows, ``stored`` in the shared folder.

    ``size`` is its in-memory size in bytes.
    """

    stored: DataFrame
    count: int
    size: int

    @classmethod
    def of(cls, df: DataFrame, row_bytes: Column | int = 64) -> Lookup:
        stored, metrics = materialize_with_metrics(
            df, count=F.count("*"), size=F.sum(lit(row_bytes))
        )
        return cls(stored, metrics["count"], metrics["size"] or 0)

    def where(self, condition: Column | str) -> Lookup:
        return replace(self, stored=self.stored.where(condition))

    def join_to(
        self, rows: DataFrame, keys: str | Mapping[str, Column], how: JoinType = "inner"
    ) -> DataFrame:
        """Join ``rows`` to this lookup, returning their columns followed by the lookup's non-key columns.

        ``keys`` is a shared column name, or maps each lookup key to an expression over ``rows``. The first key must be
        a non-null bigint; the rest use null-safe equality. ``rows`` may be read twice, but are never sorted.
        """
        keys = {keys: col(keys)} if isinstance(keys, str) else keys
        aliases = {name: unique_column_name(rows, name) for name in keys}
        (lookup_key, row_key), *other_keys = (
            (col(aliases[name]), value) for name, value in keys.items()
        )
        conditions = [lookup_key == row_key, *(a.eqNullSafe(b) for a, b in other_keys)]
        lookup_df = self.stored.withColumnsRenamed(aliases)

        def join_with_hint(df: DataFrame, strategy: str) -> DataFrame:
            return df.join(lookup_df.hint(strategy), conditions, how).drop(
                *aliases.values()
            )

        if self.size <= BROADCAST_BYTES:
            return join_with_hint(rows, "broadcast")
        if not (num_bits := self._filter_bits()):
            return join_with_hint(rows, "shuffle_hash")
        candidates, unmatched = BloomFilter.of(lookup_df, lookup_key, num_bits).split(
            rows, row_key
        )
        joined = join_with_hint(candidates, "shuffle_hash")
        if how in ("inner", "left_semi"):
            return joined
        return joined.union(
            unmatched.select(
                "*", *(lit(None) for _ in joined.columns[len(rows.columns) :])
            )
        )

    def screen(self, rows: DataFrame, key: str) -> DataFrame:
        """Bloom-filter ``rows`` on the bigint ``key``, allowing false positives. Meant for rows shuffled anyway."""
        num_bits = self._filter_bits()
        return (
            BloomFilter.of(self.stored, col(key), num_bits).split(rows, col(key))[0]
            if num_bits
            else rows
        )

    def _filter_bits(self) -> int:
        """Return the Bloom filter size in bits for these keys, or 0 if the filter would be saturated."""
        num_bits = min(max(self.count, 1) * _MOST_BITS, 8 * FILTER_BYTES)
        return num_bits if num_bits >= self.count * _FEWEST_BITS else 0


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter materialized as ``table(page, words)`` with at most ``pages`` rows. Empty pages are omitted."""

    table: DataFrame
    pages: int

    @classmethod
    def of(cls, df: DataFrame, key: Column, num_bits: int) -> BloomFilter:
        """Build a filter containing every ``key`` in ``df``, with ``num_bits`` rounded up to whole pages."""
        num_pages = math.ceil(num_bits / _PAGE_BITS)
        page, word, mask = _bloom_address(key, num_pages)
        words = df.groupBy(page.alias("page"), word.alias("word")).agg(
            bit_or(mask).alias("bits")
        )
        sparse_pages = words.groupBy("page").agg(
            expr("map_from_entries(collect_list(struct(word, bits))) AS bits")
        )
        dense_expr = f"transform(sequence(0, {_PAGE_WORDS - 1}), word -> coalesce(bits[word], 0L)) AS words"
        return cls(materialize(sparse_pages.selectExpr("page", dense_expr)), num_pages)

    def split(self, rows: DataFrame, key: Column) -> tuple[DataFrame, DataFrame]:
        """Split ``rows`` into possible matches and definite non-matches on ``key``, without a shuffle."""
        page, word, mask = _bloom_address(key, self.pages)
        might_contain = [
            self.table["page"] == page,
            mask.bitwiseAND(bitwise_not(self.table["words"][word])) == 0,
        ]
        table = broadcast(self.table)
        return rows.join(table, might_contain, "left_semi"), rows.join(
            table, might_contain, "left_anti"
        )


def _bloom_address(key: Column, num_pages: int) -> tuple[Column, Column, Column]:
    """Return a key's page, its word index within that page, and its bit mask within that word."""
    hashed = xxhash64(key)
    one = lit(1).cast("bigint")
    *low_parts, high_part = (
        shiftrightunsigned(hashed, _INDEX_BITS * i) for i in range(_NUM_HASHES + 2)
    )
    word, *probes = (part.bitwiseAND(_PAGE_WORDS - 1).cast("int") for part in low_parts)
    mask = reduce(
        lambda acc, bit: acc.bitwiseOR(bit),
        (call_function("shiftleft", one, probe) for probe in probes),
    )
    return high_part % num_pages, word, mask
