"""Corpus-wide removal of exact and near-duplicate lines.

Each normalised line gets a SimHash (Charikar, STOC 2002), which is split into blocks that serve as join keys (Manku,
Jain and Das Sarma, WWW 2007). Candidate pairs are then verified by edit distance.

The pigeonhole principle applies twice. Fingerprints that differ in fewer bits than there are blocks share a block.
However, changing one word flips a tenth of a short line's bits, so the vocabulary is also hashed into classes, and each
block is computed from one pair of classes. Replacing a word affects at most two classes, leaving a pair unchanged.

Similar lines can differ in many more positions, so lines are also joined on the keys from :mod:`line_keys`.
Both kinds of key are matched in :mod:`line_buckets`.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import cache, partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    collect_set,
    count,
    expr,
    isnull,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from ticketlake.functions.binding import bind
from ticketlake.llm import line_buckets, linking
from ticketlake.llm.batches import (
    ORIGIN_COLUMN,
    TokenizedTexts,
    hash_strings,
    map_column,
    mix64,
    counts_to_offsets,
    columns_except,
    positions_in_runs,
    arrow_to_numpy,
    run_start_mask,
    run_sums,
    generate_salts,
    limit_arrow_batch_size,
)
from ticketlake.llm.edit_distance import pairs_within_edits
from ticketlake.llm.frames import text_hash, unique_column_name
from ticketlake.llm.line_keys import LineCodePoints, generate_edit_keys
from ticketlake.llm.line_sketches import LineSketches
from ticketlake.llm.lookups import Lookup, document_keys
from ticketlake.partitioning import skew_join
from ticketlake.session import (
    suspend_scratch,
    materialize,
    scratch,
    eager_shuffle_cleanup,
)

# Columns that identify a line occurrence and define the order of occurrences.
_LINE_KEY_COLUMNS = ("doc_id", "text_hash", "line_no")
# Words are weighted by length, up to this cap, so that common short words contribute little.
_MAX_WORD_WEIGHT = 8
# A block whose total word weight is below this falls back to all words in the line. Otherwise unrelated lines would
# collide on one or two shared words.
_MIN_SIMHASH_WORDS = 16
# Bit weights are summed in batches that fit in the CPU cache.
_VOTE_BATCH_SIZE = 4096
# Bytes of text compared per batch. Each edit distance step costs little extra for additional pairs.
_COMPARISON_BLOCK_BYTES = 5 << 20
# Sentinels for non-alphanumeric characters during normalisation. They sort below every letter and digit.
_DROPPED = 0
_LINE_END = ord("\n")
_SPACE = ord(" ")
# A byte that never occurs in valid UTF-8.
_SEPARATOR = 0xFF
# Code points are classified lazily in pages of this size. The first page is ASCII.
_UNICODE_PAGE_SIZE = 128


@dataclass(frozen=True)
class LineSimilarity:
    """Settings that determine when two lines are linked as duplicates.

    Before comparison, lines are lowercased, punctuation and symbols are removed, whitespace is collapsed and, with
    ``fold_digits``, every digit is replaced by 0. Two lines are linked if ``1 - edit distance / longer length`` is at
    least ``threshold`` and they share a key from :mod:`line_keys` or a fingerprint block of ``block_bits`` bits. More
    word ``classes`` give more blocks. Chance collisions between unrelated lines cost time but never create links.
    """

    threshold: float = 0.85
    classes: int = 4
    block_bits: int = 40
    fold_digits: bool = True

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold <= 1
            and self.classes >= 4
            and self.block_bits in range(8, 65, 8)
        ):
            raise ValueError(
                f"need a threshold in (0, 1], four classes or more and blocks of whole bytes: {self}"
            )

    @property
    def blocks(self) -> int:
        return math.comb(self.classes, 2)

    @property
    def ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator()


def dedup_lines(
    docs: DataFrame,
    similarity: LineSimilarity = LineSimilarity(),
    output: str = "removed_lines",
    block_bytes: int = linking.BLOCK_BYTES,
) -> DataFrame:
    """Deduplicate lines across ``docs(doc_id, text)``.

    Only the first line of each connected component is kept, ordered by ``doc_id`` (nulls first) and line number.
    Every row is returned with its other columns, plus an ``output`` column of the zero-based numbers of its removed
    lines. Lines are split on line feeds. Lines without a letter or digit, such as blank lines and horizontal rules,
    are always kept, and null text stays null. Different texts with the same id are separate documents; rows with the
    same id and text count as one document and all get the same result.
    """
    spark = docs.sparkSession
    with scratch(spark), eager_shuffle_cleanup(spark), limit_arrow_batch_size(spark):
        duplicates = _find_duplicate_lines(docs, similarity, block_bytes)
        with suspend_scratch(spark):
            return _remove_lines(docs, duplicates, output)


def _find_duplicate_lines(
    docs: DataFrame, similarity: LineSimilarity, block_bytes: int
) -> DataFrame:
    """Return ``(doc_id, text_hash, numbers)`` for each document with duplicate lines to remove."""
    lines, bucket_tags = _build_lines_and_buckets(docs, similarity)
    distinct_lines = materialize(
        lines.groupBy("node").agg(
            F.min(_line_address()).alias("address"), count("*").alias("copies")
        )
    )

    nodes = _build_candidates(distinct_lines, bucket_tags)
    join_texts = partial(_join_line_texts, docs.select("doc_id", "text"))
    make_comparator = partial(_LineComparator, similarity)
    labels = linking.find_linked_components(
        nodes, join_texts, make_comparator, block_bytes, None, _COMPARISON_BLOCK_BYTES
    )

    exact_duplicates = distinct_lines.where("copies > 1").select("node", lit(None))
    components = (
        labels.union(exact_duplicates)
        .groupBy("node")
        .agg(expr("coalesce(max(label), node) AS label"))
    )
    labelled_lines = materialize(
        Lookup.of(components).join_to(lines, "node").drop("node")
    )
    line_key = struct(*_LINE_KEY_COLUMNS)
    first_occurrences = Lookup.of(
        labelled_lines.groupBy("label").agg(F.min(line_key).alias("keeper")),
        row_bytes=96,
    )
    duplicates = first_occurrences.join_to(labelled_lines, "label").where(
        line_key != col("keeper")
    )
    return duplicates.groupBy("doc_id", "text_hash").agg(
        sort_array(collect_set("line_no")).alias("numbers")
    )


def _build_lines_and_buckets(
    docs: DataFrame, similarity: LineSimilarity
) -> tuple[DataFrame, DataFrame]:
    """Return ``(doc_id, text_hash, line_no, node)`` for lines with words, and ``(bucket, tag)`` for candidates."""
    num_parts = line_buckets.estimate_part_count(docs)
    compute_features = partial(_compute_line_features, similarity, num_parts)
    schema = "line_no int, node bigint, part bigint, entries binary"
    features = map_column(
        docs, col("text"), schema, lambda: compute_features, "doc_id", text_hash()
    )
    with_parts = features.withColumn(
        "part", coalesce("part", pmod(xxhash64("doc_id", "text_hash"), lit(num_parts)))
    )
    bucketed = materialize(
        line_buckets.assign_candidate_buckets(with_parts, similarity.ratio)
    )
    return bucketed.where("node IS NOT NULL").drop("bucket", "tag"), bucketed.where(
        "tag IS NOT NULL"
    ).select("bucket", "tag")


def _build_candidates(distinct_lines: DataFrame, bucket_tags: DataFrame) -> DataFrame:
    """Return the neighbourhood memberships and ``address`` of each candidate line.

    Buckets identified by their minimum tag are already neighbourhoods.
    """
    buckets = bucket_tags.toDF("bucket", "node")
    has_tag_id = col("bucket").between(-(1 << 31), (1 << 31) - 1)
    members = linking.build_neighbourhoods(buckets.where(~has_tag_id).distinct()).union(
        buckets.where(has_tag_id)
    )
    lines = distinct_lines.select(
        "node", line_buckets.node_tag(col("node")).alias("tag"), "address"
    )
    return lines.join(
        linking.collect_memberships(members).withColumnRenamed("node", "tag"), "tag"
    ).drop("tag")


def _line_address() -> Column:
    return xxhash64(*_LINE_KEY_COLUMNS).alias("address")


def _join_line_texts(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Join ``nodes`` to their line text on ``address``.

    Documents are split and filtered before the shuffle, and each required line is shuffled once.
    """
    node_lookup = Lookup.of(nodes)
    lines = docs.select("*", text_hash()).select(
        "*", posexplode(split("text", "\n")).alias("line_no", "line")
    )
    prefiltered = node_lookup.screen(
        lines.select(_line_address(), col("line").alias("text")), "address"
    )
    return (
        prefiltered.dropDuplicates(["address"])
        .join(node_lookup.stored, "address")
        .drop("address")
    )


def _remove_lines(docs: DataFrame, duplicates: DataFrame, output: str) -> DataFrame:
    numbers_col = unique_column_name(docs, "numbers")
    text = col("text")

    def rebuild_text(lines: Column) -> Column:
        retained_indices = array_except(
            sequence(lit(0), F.size(lines) - 1), numbers_col
        )
        return array_join(transform(retained_indices, lambda i: lines[i]), "\n")

    lookup = Lookup.of(
        duplicates.withColumnRenamed("numbers", numbers_col),
        80 + 4 * F.size(numbers_col),
    )
    joined = lookup.join_to(docs, document_keys(), "left")
    # If the split lines were a column, a downstream filter on the text would inline it and repeat the split per line.
    cleaned = joined.withColumn(
        "text",
        when(isnull(numbers_col), text).otherwise(
            bind(split(text, "\n"), rebuild_text)
        ),
    )
    return cleaned.select(
        *columns_except(docs, output), coalesce(numbers_col, array()).alias(output)
    )


def normalise_lines(lines: pa.Array, fold_digits: bool = True) -> LineCodePoints:
    """Lowercase each line and keep only its letters and digits, with single spaces between words."""
    joined = bytes([_SEPARATOR]).join(
        [*arrow_to_numpy(lines.cast(pa.large_binary())), b""]
    )
    utf8_bytes = np.frombuffer(joined, np.uint8)
    non_ascii = (
        utf8_bytes[(utf8_bytes >= _UNICODE_PAGE_SIZE) & (utf8_bytes != _SEPARATOR)]
        .tobytes()
        .decode()
    )
    replacements = _normalise_code_points(
        np.frombuffer(non_ascii.encode("utf-32-le"), "<u4"), fold_digits
    )
    code_points = np.frombuffer(
        joined.translate(*_byte_translation_table(fold_digits)), np.uint8
    )
    code_points = code_points.astype(np.min_scalar_type(replacements.max(initial=0)))
    code_points[code_points >= _UNICODE_PAGE_SIZE] = replacements
    code_points = code_points[code_points != _DROPPED]
    code_points = code_points[
        (code_points != _SPACE) | np.roll(code_points > _SPACE, 1)
    ]
    code_points = code_points[
        (code_points != _SPACE) | np.roll(code_points > _SPACE, -1)
    ]
    ends = np.flatnonzero(code_points == _LINE_END)
    code_points[ends] = _SPACE
    lengths = np.diff(ends, prepend=-1) - 1
    return LineCodePoints(code_points, ends - lengths, lengths)


@cache
def _byte_translation_table(fold_digits: bool) -> tuple[bytes, bytes]:
    """Return ``bytes.translate`` arguments that normalise ASCII and reduce other characters to their lead byte."""
    replacements = _normalise_unicode_page(0, fold_digits).tolist()
    dropped = [
        code_point
        for code_point, replacement in enumerate(replacements)
        if replacement == _DROPPED
    ]
    return bytes(
        [*replacements, *range(_UNICODE_PAGE_SIZE, _SEPARATOR), _LINE_END]
    ), bytes([*dropped, *range(0x80, 0xC0)])


def _normalise_code_points(code_points: np.ndarray, fold_digits: bool) -> np.ndarray:
    """Map each code point to its normalised form."""
    page_counts = np.bincount(code_points // _UNICODE_PAGE_SIZE)
    table = np.zeros((len(page_counts), _UNICODE_PAGE_SIZE), np.uint32)
    for page in np.flatnonzero(page_counts).tolist():
        table[page] = _normalise_unicode_page(page, fold_digits)
    return table.take(code_points)


@cache
def _normalise_unicode_page(page: int, fold_digits: bool) -> np.ndarray:
    lower = pc.utf8_lower(
        pa.array(
            [chr(page * _UNICODE_PAGE_SIZE + i) for i in range(_UNICODE_PAGE_SIZE)]
        )
    )
    is_word_char = pc.or_(
        pc.utf8_is_alpha(lower), pc.match_substring_regex(lower, r"[\pL\pM\pN]")
    )
    sentinels = pc.if_else(pc.utf8_is_space(lower), chr(_SPACE), chr(_DROPPED))
    normalised = LineCodePoints.of(pc.if_else(is_word_char, lower, sentinels))
    replacements = normalised.points[normalised.starts]
    if fold_digits and not page:
        replacements[ord("1") : ord("9") + 1] = ord("0")
    return replacements


def tokenize_lines(lines: pa.Array, fold_digits: bool = True) -> TokenizedTexts:
    """Apply :func:`normalise_lines` and split each line into words for :func:`compute_simhashes`."""
    return _split_words(normalise_lines(lines, fold_digits))


def _split_words(lines: LineCodePoints) -> TokenizedTexts:
    """Split lines into words. Every word ends in one space, so the encoded bytes back the word array directly."""
    encoded = lines.joined().encode()
    spaces = np.flatnonzero(np.frombuffer(encoded, np.uint8) == _SPACE)
    buffers = [None, pa.py_buffer(np.append(0, spaces + 1)), pa.py_buffer(encoded)]
    tokens = pa.Array.from_buffers(
        pa.large_string(), len(spaces), buffers
    ).dictionary_encode()
    is_empty = lines.lengths == 0
    offsets = counts_to_offsets(
        np.add.reduceat(lines.points == _SPACE, lines.starts, dtype=np.int32)
    )
    codes = np.delete(tokens.indices.to_numpy(), offsets[:-1][is_empty]).astype(np.intp)
    return TokenizedTexts(
        pc.ascii_rtrim(tokens.dictionary, " "),
        codes,
        offsets - counts_to_offsets(is_empty),
    )


def compute_simhashes(
    words: TokenizedTexts, hashes: np.ndarray, similarity: LineSimilarity
) -> np.ndarray:
    """Compute each line's SimHash as a row of bytes from the vocabulary ``hashes``. Words count once per line."""
    num_lines = len(words.counts)
    classes = similarity.classes
    bytes_per_block = similarity.block_bits // 8
    weights = np.minimum(
        pc.utf8_length(words.vocabulary).to_numpy(), _MAX_WORD_WEIGHT
    ).astype(np.uint8)
    word_classes = (hashes % classes).astype(np.min_scalar_type(classes))
    # Renumber words in class order, since each class only needs the hash bits of the blocks it contributes to.
    order = np.argsort(word_classes, kind="stable")
    ranks = np.empty(len(hashes), np.int64)
    ranks[order] = np.arange(len(order))
    hashes, weights = hashes[order], weights[order]
    hash_bytes = np.column_stack(
        [
            mix64(hashes + salt)
            for salt in generate_salts(-(-similarity.blocks * bytes_per_block // 8))
        ]
    )
    hash_bytes = hash_bytes.astype("<u8", copy=False).view(np.uint8)
    class_pairs = list(combinations(range(classes), 2))
    class_blocks = [
        [block for block, pair in enumerate(class_pairs) if item in pair]
        for item in range(classes)
    ]
    by_class = np.split(
        hash_bytes, np.cumsum(np.bincount(word_classes, minlength=classes))[:-1]
    )
    columns = (
        np.array(class_blocks)[..., None] * bytes_per_block + np.arange(bytes_per_block)
    ).reshape(classes, -1)
    class_hash_bytes = np.vstack(
        [rows.take(item, axis=1) for rows, item in zip(by_class, columns, strict=True)]
    )

    codes, sizes = _distinct_word_ranks(words, word_classes, ranks, classes)
    class_weights = run_sums(weights[codes], counts_to_offsets(sizes)).reshape(
        num_lines, classes
    )
    bit_weights = _sum_bit_weights(class_hash_bytes, weights, codes, sizes).reshape(
        num_lines, classes, classes - 1, -1
    )
    block_weights = class_weights[:, class_pairs].sum(axis=2)
    bits = np.empty((num_lines, len(class_pairs), similarity.block_bits), bool)
    for block, (left, right) in enumerate(class_pairs):
        pair_bit_weights = (
            bit_weights[:, left, class_blocks[left].index(block)]
            + bit_weights[:, right, class_blocks[right].index(block)]
        )
        bits[:, block] = pair_bit_weights > (block_weights[:, block, None] // 2).astype(
            bit_weights.dtype
        )

    needs_fallback = (block_weights < _MIN_SIMHASH_WORDS).any(axis=1)
    counts = sizes.reshape(num_lines, classes).sum(axis=1)
    fallback_weights = _sum_bit_weights(
        hash_bytes,
        weights,
        codes[np.repeat(needs_fallback, counts)],
        counts[needs_fallback],
    )[:, : bits[0].size]
    fallback_bits = (
        fallback_weights > class_weights[needs_fallback].sum(axis=1, keepdims=True) // 2
    ).reshape(-1, *bits.shape[1:])
    bits[needs_fallback] = np.where(
        block_weights[needs_fallback, :, None] < _MIN_SIMHASH_WORDS,
        fallback_bits,
        bits[needs_fallback],
    )
    return np.packbits(bits).reshape(num_lines, -1)


def _distinct_word_ranks(
    words: TokenizedTexts, word_classes: np.ndarray, ranks: np.ndarray, classes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``ranks`` of each line's distinct words, ordered by class, and the count per line and class."""
    shift = len(ranks).bit_length()
    num_runs = len(words.counts) * classes
    bounds = (np.arange(num_runs + 1) << shift).astype(
        np.min_scalar_type(num_runs << shift)
    )
    word_keys = (word_classes.astype(np.int64) << shift | ranks).astype(bounds.dtype)
    sort_keys = np.repeat(bounds[:-1:classes], words.counts) + word_keys[words.codes]
    sort_keys.sort()
    sort_keys = sort_keys.compress(run_start_mask(sort_keys))
    return (sort_keys & ((1 << shift) - 1)).astype(np.intp), np.diff(
        sort_keys.searchsorted(bounds)
    )


def _sum_bit_weights(
    hash_bytes: np.ndarray, weights: np.ndarray, codes: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Sum the weights of the words that set each bit, per run of ``codes``. Equal-sized runs are batched together."""
    total_dtype = np.min_scalar_type(2 * _MAX_WORD_WEIGHT * sizes.max(initial=0))
    totals = np.zeros((len(sizes), 8 * hash_bytes.shape[1]), total_dtype)
    starts = counts_to_offsets(sizes)
    order = np.argsort(sizes)
    batch_boundaries = np.diff(sizes[order]) | np.diff(
        np.cumsum(sizes[order]) // _VOTE_BATCH_SIZE
    )
    for runs in np.split(order, np.flatnonzero(batch_boundaries) + 1):
        if len(runs) and (size := sizes[runs[0]]):
            batch_codes = codes[np.arange(size)[:, None] + starts[runs]]
            bit_weights = np.unpackbits(hash_bytes.take(batch_codes, axis=0)).reshape(
                size, len(runs), -1
            )
            bit_weights *= weights[batch_codes][..., None]
            totals[runs] = bit_weights.sum(
                axis=0, dtype=np.min_scalar_type(_MAX_WORD_WEIGHT * size)
            )
    return totals


def _build_bucket_entries(
    lines: LineCodePoints,
    words: TokenizedTexts,
    hashes: np.ndarray,
    nodes: np.ndarray,
    similarity: LineSimilarity,
    parts: int,
) -> tuple[np.ndarray, pa.Array]:
    """Build each line's SimHash block keys and edit keys, packed by part."""
    num_lines = len(nodes)
    if not num_lines:
        return np.empty(0, np.int64), pa.array([], pa.binary())
    byte_multipliers = np.uint64(256) ** np.arange(
        similarity.block_bits // 8, dtype=np.uint64
    )
    blocks = (
        compute_simhashes(words, hashes, similarity).reshape(
            num_lines, similarity.blocks, -1
        )
        @ byte_multipliers
    )
    keys = mix64(blocks + generate_salts(similarity.blocks)).ravel()
    simhash_batch = (
        np.repeat(np.arange(num_lines), similarity.blocks),
        keys,
        np.zeros(len(keys)),
    )
    columns = map(
        np.concatenate,
        zip(simhash_batch, *generate_edit_keys(lines, similarity.ratio), strict=True),
    )
    return line_buckets.pack_entries(nodes, lines.lengths, *columns, parts)


def _compute_line_features(
    similarity: LineSimilarity, parts: int, texts: pa.Array
) -> dict:
    """Return one row per line that contains a word, followed by one row of packed keys per non-empty part."""
    split_texts = pc.split_pattern(texts, "\n")
    line_counts = split_texts.value_lengths().to_numpy()
    normalised = normalise_lines(split_texts.flatten(), similarity.fold_digits)
    words = _split_words(normalised)
    hashes = hash_strings(words.vocabulary)
    nonempty_lines = np.flatnonzero(words.counts)
    nodes = words.digests(hashes[words.codes]).view(np.int64)

    is_first = np.zeros(len(nodes), bool)
    is_first[nonempty_lines[np.unique(nodes[nonempty_lines], return_index=True)[1]]] = (
        True
    )
    distinct_line_words = TokenizedTexts(
        words.vocabulary,
        words.codes[np.repeat(is_first, words.counts)],
        counts_to_offsets(words.counts[is_first]),
    )
    distinct_lines = LineCodePoints(
        normalised.points, normalised.starts[is_first], normalised.lengths[is_first]
    )
    part_ids, entries = _build_bucket_entries(
        distinct_lines, distinct_line_words, hashes, nodes[is_first], similarity, parts
    )

    origins = np.repeat(np.arange(len(texts)), line_counts)
    line_numbers = positions_in_runs(line_counts).astype(np.int32)
    line_rows = pa.table(
        {ORIGIN_COLUMN: origins, "line_no": line_numbers, "node": nodes}
    ).take(nonempty_lines)
    key_rows = pa.table(
        {ORIGIN_COLUMN: np.zeros_like(part_ids), "part": part_ids, "entries": entries}
    )
    rows = pa.concat_tables([line_rows, key_rows], promote_options="default")
    return {name: rows[name].combine_chunks() for name in rows.column_names}


class _LineComparator:
    """Prunes candidate pairs using edit distance lower bounds, then verifies the rest with the exact distance."""

    def __init__(self, similarity: LineSimilarity, lines: pa.Array) -> None:
        self.characters = normalise_lines(lines, similarity.fold_digits)
        self.sketches = LineSketches(self.characters, similarity.ratio)

    def links(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        is_linked = np.zeros(len(left), bool)
        candidates = self.sketches.shortlist(left, right)
        left = left[candidates]
        right = right[candidates]
        max_edits = self.sketches.edits
        is_linked[candidates] = pairs_within_edits(
            self.characters, left, right, np.maximum(max_edits[left], max_edits[right])
        )
        return is_linked
