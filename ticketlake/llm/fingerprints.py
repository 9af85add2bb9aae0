"""Order MinHash: text fingerprints that reflect edit distance as well as vocabulary overlap.

See Marçais, DeBlasio, Pandey and Kingsford, "Locality-sensitive hashing for the edit distance" (2019). Each k-mer is
hashed with its occurrence number, so the signature is sensitive to repetition. Each slot selects the smallest k-mers
under its own random permutation and hashes them in text order, so the signature is also sensitive to reordering.

The implementation uses only column expressions. To avoid scanning the text once per slot, each k-mer is assigned to a
slot by hash, and each slot ranks its assigned k-mers first. The permutation is still uniformly random, and a single
sort finds the smallest k-mers for every slot, unless the text is so short that a slot has too few.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    coalesce,
    col,
    get,
    greatest,
    lit,
    lower,
    lpad,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    transform,
    when,
    xxhash64,
    zip_with,
)

from ticketlake.functions.binding import bind
from ticketlake.llm.arrays import count_below, long_array

# A token is a run of non-whitespace characters, or a single character in scripts written without spaces.
WORD_PATTERN = r"[^\s\x{E00}-\x{EFF}\x{3000}-\x{9FFF}]++|\S"
CHARACTER_PATTERN = r"(?s)."

# To avoid sorting structs, each k-mer is packed into a non-negative bigint: hash in the high bits, position in the low.
_POSITION_BITS = 28
_HASH_BITS = 63 - _POSITION_BITS
_DIGITS = 8


@dataclass(frozen=True)
class OrderMinHash:
    """Builds signatures of ``2 ** slot_bits`` slots, each hashing ``tuple_size`` k-mers of ``k`` ``token`` matches."""

    k: int = 2
    tuple_size: int = 2
    slot_bits: int = 6
    token: str = WORD_PATTERN

    def __post_init__(self) -> None:
        if min(self.k, self.tuple_size) < 1 or not 0 <= self.slot_bits <= 12:
            raise ValueError(
                f"k and tuple_size must be positive and slot_bits at most 12, not {self}"
            )

    def fingerprint(self, text: Column) -> Column:
        """Return the fingerprint of the full text, as eight hex digits per slot.

        A text with fewer than ``k`` tokens is a single k-mer. If there are fewer than ``tuple_size`` k-mers, all are
        used. Null, empty and blank texts have the same fingerprint.
        """
        tokens = regexp_extract_all(coalesce(text, lit("")), lit(self.token), 0)
        kmers = bind(tokens, self._kmers)
        return bind(
            sort_array(bind(sort_array(kmers), _hash_with_occurrence)), self._signature
        )

    def _kmers(self, tokens: Column) -> Column:
        def build_kmer(position: Column) -> Column:
            return _pack_entry(
                xxhash64(*(get(tokens, position + offset) for offset in range(self.k))),
                position,
            )

        return transform(
            sequence(lit(0), greatest(size(tokens) - self.k, lit(0))), build_kmer
        )

    def _signature(self, ascending: Column) -> Column:
        def hash_slot(slot: Column) -> Column:
            sort_keys = transform(self._least(ascending, slot), _position_sort_key)
            in_text_order = transform(
                sort_array(sort_keys), lambda kmer: kmer % (1 << _HASH_BITS)
            )
            return lpad(
                F.hex(
                    shiftrightunsigned(xxhash64(in_text_order, slot), 64 - 4 * _DIGITS)
                ),
                _DIGITS,
                "0",
            )

        return lower(
            array_join(transform(long_array(range(1 << self.slot_bits)), hash_slot), "")
        )

    def _least(self, ascending: Column, slot: Column) -> Column:
        """Return the smallest k-mers in a slot's contiguous range, filling any shortfall by rehashing the others."""
        slot_shift = 63 - self.slot_bits

        def is_in_slot(kmer: Column) -> Column:
            return shiftright(kmer, slot_shift) == slot

        def rank_kmer(kmer: Column, index: Column) -> Column:
            return when(is_in_slot(kmer), index).otherwise(
                _pack_entry(xxhash64(_entry_hash(kmer), slot), index)
            )

        def select_kmers(start: Column) -> Column:
            lowest_ranks = F.slice(
                sort_array(transform(ascending, rank_kmer)), 1, self.tuple_size
            )
            fallback_kmers = transform(
                lowest_ranks, lambda rank: ascending[_entry_position(rank).cast("int")]
            )
            has_full_tuple = is_in_slot(get(ascending, start + self.tuple_size - 1))
            slot_kmers = array(
                *(ascending[start + offset] for offset in range(self.tuple_size))
            )
            return when(has_full_tuple, slot_kmers).otherwise(fallback_kmers)

        return bind(count_below(ascending, shiftleft(slot, slot_shift)), select_kmers)


def with_fingerprints(
    docs: DataFrame,
    text_col: str = "text",
    output_col: str = "fingerprint",
    sketch: OrderMinHash = OrderMinHash(),
) -> DataFrame:
    """Add the fingerprint of ``text_col`` as ``output_col``. Rows are processed independently, without a shuffle."""
    return docs.withColumn(output_col, sketch.fingerprint(col(text_col)))


def fingerprint_similarity(fingerprint: Column, other: Column) -> Column:
    """Return the fraction of matching slots: 1 for identical texts, 0 for unrelated ones.

    Both fingerprints must use the same ``OrderMinHash`` settings.
    """
    slots = (
        regexp_extract_all(column, lit(f".{{{_DIGITS}}}"), 0)
        for column in (fingerprint, other)
    )
    slot_matches = zip_with(*slots, lambda a, b: a.eqNullSafe(b))
    return bind(
        slot_matches, lambda matches: size(array_remove(matches, False)) / size(matches)
    )


def _hash_with_occurrence(ascending: Column) -> Column:
    """Rehash each k-mer with its occurrence number. The input must be sorted, so repeats are adjacent and in order."""

    def rehash(kmer: Column, index: Column) -> Column:
        is_repeat = _entry_hash(get(ascending, index - 1)) == _entry_hash(kmer)
        occurrence = when(
            is_repeat, index - count_below(ascending, kmer - _entry_position(kmer))
        ).otherwise(0)
        return _pack_entry(
            xxhash64(_entry_hash(kmer), occurrence), _entry_position(kmer)
        )

    return transform(ascending, rehash)


def _pack_entry(hash_value: Column, position: Column) -> Column:
    return shiftleft(
        shiftrightunsigned(hash_value, 64 - _HASH_BITS), _POSITION_BITS
    ).bitwiseOR(position.cast("bigint"))


def _entry_hash(entry: Column) -> Column:
    return shiftright(entry, _POSITION_BITS)


def _entry_position(entry: Column) -> Column:
    return entry.bitwiseAND(lit((1 << _POSITION_BITS) - 1).cast("bigint"))


def _position_sort_key(entry: Column) -> Column:
    return shiftleft(_entry_position(entry), _HASH_BITS).bitwiseOR(_entry_hash(entry))
