"""DataFrame helpers shared by the corpus operators: document hashes, temporary column names and global ordering."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    row_number,
    shiftleft,
    shiftrightunsigned,
    xxhash64,
)

from ticketlake.llm.arrays import count_below, long_array

_RANGES_PER_PARTITION = 4


def text_hash() -> Column:
    """Hash ``text`` to distinguish rows sharing a ``doc_id``, so a result for one text is not applied to another."""
    return xxhash64("text").alias("text_hash")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


@dataclass(frozen=True)
class KeyRanges:
    """Sorted, roughly balanced ranges of a bigint key, with their minimum keys (``least``) and row counts (``sizes``).

    There are a few ranges per shuffle partition, regardless of row count. Unlike ``repartitionByRange``, range
    assignment is a pure function of the key, so it is consistent across jobs and task retries.
    """

    least: Sequence[int]
    sizes: Sequence[int]

    @classmethod
    def of(cls, df: DataFrame, key: Column) -> KeyRanges:
        """Compute the ranges over all rows of ``df``. ``key`` must be deterministic and non-null."""
        keys = df.select(key.alias("key"))
        num_ranges = _RANGES_PER_PARTITION * int(
            df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        quantiles = ", ".join(f"{step / num_ranges}D" for step in range(1, num_ranges))
        boundaries = (
            keys.selectExpr(
                f"percentile_approx(key, array({quantiles}), {10 * num_ranges})"
            ).first()[0]
            or []
        )
        by_range = keys.groupBy(
            count_below(long_array(sorted(set(boundaries))), col("key")).alias("cut")
        )
        ranges = sorted(
            by_range.agg(
                F.min("key").alias("least"), count("*").alias("size")
            ).collect()
        )
        return cls([row.least for row in ranges], [row.size for row in ranges])

    def index(self, key: Column) -> Column:
        """Return the zero-based index of the range containing ``key``."""
        return count_below(long_array([min_key - 1 for min_key in self.least[1:]]), key)

    def position(self, key: Column, *tiebreakers: Column | str) -> Column:
        """Return the zero-based global row number by ``key``, then ``tiebreakers``. Each task sorts only its ranges."""
        index = self.index(key)
        offset = long_array([0, *accumulate(self.sizes)])[index]
        return (
            offset
            + row_number().over(Window.partitionBy(index).orderBy(key, *tiebreakers))
            - 1
        )


def salted_rank_key(rank: Column, rank_bits: int, *salt_cols: Column | str) -> Column:
    """Build a sort key ordered by ``rank`` and salted with a hash, so rows of equal rank can be split across ranges."""
    return shiftleft(rank.cast("bigint"), 63 - rank_bits) + shiftrightunsigned(
        xxhash64(*salt_cols), rank_bits + 1
    )
