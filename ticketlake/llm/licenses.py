"""Detect each file's licence from a notice in the file, or inherit it from the nearest licence file up the tree."""

from __future__ import annotations

import json
import math
import re
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_join,
    array_max,
    array_remove,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    exists,
    explode,
    expr,
    flatten,
    from_json,
    get,
    inline,
    lit,
    log,
    lower,
    md5,
    regexp_extract_all,
    sequence,
    size,
    split,
    struct,
    substring_index,
    transform,
    unhex,
    when,
    xxhash64,
)

from ticketlake.functions.binding import bind
from ticketlake.llm.arrays import long_array
from ticketlake.llm.batches import columns_except
from ticketlake.llm.license_templates import TEMPLATES
from ticketlake.partitioning import skew_join, repartition_small_input
from ticketlake.session import materialize, create_local_df

MATCH_THRESHOLD = 0.8
LICENSE_FILE_PATTERN = r"(?i)(^|[-_.])((un)?licen[cs]es?|copying|copyright)([-_.]|$)"
STOP_WORDS = (
    "a an and are as at be for from in is it of on or that the this to was with".split()
)
# A word or a dotted version number.
_TERM_PATTERN = r"[a-z\u00df-\u024f]+[0-9]*|[0-9]+(?:\.[0-9]+)?"
# A line that is blank or contains only comment markers.
_PARAGRAPH_BREAK = r"\n[ \t\r#*/;%!<>=-]*+\n"
_SENTENCE_BREAK = r"\n|[.!?][ \t]"
# The maximum of (1 + ln n)^2 / n: an upper bound on a term's squared TF weight per occurrence.
_MAX_GAIN = 4 / math.e
_COMPETING_MATCH_COSINE = 0.5
# Sentinel width for passages that are not sliding windows.
_FULL_PASSAGE_WIDTH = 0


class TemplateIndex:
    """An inverted index of unit TF-IDF vectors for ``(license, text)`` templates. Its size is corpus-independent.

    Term frequencies are scaled to ``1 + ln n``, and IDF is based on the number of licences that use a term.
    Out-of-vocabulary terms get the maximum IDF, so unrelated words around a notice lower its score.
    """

    def __init__(self, templates: Sequence[tuple[str, str]] = TEMPLATES) -> None:
        term_counts = [(name, _count_terms(text)) for name, text in templates]
        doc_freq = Counter(
            term
            for _, term in {
                (name, term) for name, counts in term_counts for term in counts
            }
        )
        num_licenses = len({name for name, _ in templates})
        self.idf = {
            term: math.log(1 + num_licenses / count)
            for term, count in sorted(doc_freq.items())
        }
        self.unknown_idf = math.log(1 + num_licenses)
        self.wordings = [text for _, text in templates]
        self.lengths = [counts.total() for _, counts in term_counts]
        self.postings = []
        for template_id, (name, counts) in enumerate(term_counts):
            weights = {
                term: (1 + math.log(count)) * self.idf[term]
                for term, count in counts.items()
            }
            norm = math.hypot(*weights.values())
            self.postings += [
                (term, template_id, name, len(weights), weight / norm)
                for term, weight in weights.items()
            ]

    def rivals(self) -> list[list[int]]:
        """Return, for each template, the IDs of other licences' templates similar enough to match the same notice."""
        names, vectors = {}, [{} for _ in self.lengths]
        for term, template_id, name, _, weight in self.postings:
            names[template_id], vectors[template_id][term] = name, weight

        def is_competing(i: int, j: int) -> bool:
            cosine = sum(
                weight * vectors[j].get(term, 0) for term, weight in vectors[i].items()
            )
            # If template i contains template j, j matches every copy of i, so that match is not evidence against i.
            return (
                cosine >= _COMPETING_MATCH_COSINE
                and self.wordings[j] not in self.wordings[i]
            )

        return [
            [j for j in names if names[j] != names.get(i) and is_competing(i, j)]
            for i in range(len(vectors))
        ]

    def frames(self, spark: SparkSession) -> tuple[DataFrame, DataFrame]:
        postings_schema = "term string, template int, license string, terms int, template_weight double"
        idf = create_local_df(spark, list(self.idf.items()), "term string, idf double")
        return idf, create_local_df(spark, self.postings, postings_schema)


def _count_terms(text: str) -> Counter[str]:
    return Counter(
        term
        for term in re.findall(_TERM_PATTERN, text.lower())
        if term not in STOP_WORDS
    )


def scan_licenses(
    files: DataFrame,
    index: TemplateIndex | None = None,
    threshold: float = MATCH_THRESHOLD,
) -> DataFrame:
    """Return ``files(path, text)`` with ``text`` replaced by ``license, license_origin, license_score, license_path``.

    The origin is ``file`` if the text contains a notice, or ``directory`` if the licence is inherited from the nearest
    ancestor directory with recognised licence files. Multiple licences in that directory are joined with ``AND``.
    ``license_path`` is the source file or directory. All four columns are null if no licence is found. A null text has
    no notice, a null path inherits nothing, and duplicate rows or paths are each matched on their own text.
    """
    output_cols = ("license", "license_origin", "license_score", "license_path")
    path_parts = F.filter(split("path", "/"), lambda part: ~part.isin("", "."))
    directory = bind(
        path_parts,
        lambda parts: array_join(
            F.filter(parts, lambda _, i: i < size(parts) - 1), "/"
        ),
    )
    file_metadata = files.select(
        struct(*columns_except(files, "text", *output_cols)).alias("row"),
        "path",
        _text_digest().alias("digest"),
        directory.alias("directory"),
        substring_index("path", "/", -1)
        .rlike(LICENSE_FILE_PATTERN)
        .alias("is_license_file"),
    )
    file_licenses = materialize(
        skew_join(
            file_metadata,
            match_templates(files, index or TemplateIndex(), threshold),
            "digest",
            "left",
        )
    )
    return skew_join(
        file_licenses, _resolve_inherited_licenses(file_licenses), "directory", "left"
    ).selectExpr(
        "row.*",
        "coalesce(license, above.license) AS license",
        "CASE WHEN license IS NOT NULL THEN 'file' WHEN above IS NOT NULL THEN 'directory' END AS license_origin",
        "coalesce(score, above.score) AS license_score",
        "IF(license IS NOT NULL, path, above.ancestor) AS license_path",
    )


def match_templates(
    files: DataFrame, index: TemplateIndex, threshold: float = MATCH_THRESHOLD
) -> DataFrame:
    """Return ``digest, license, score`` for each distinct text with a passage that meets the cosine ``threshold``.

    Candidate passages are the full text, each paragraph, each sentence within a line, and template-length sliding
    windows that start at any term of that template. A passage is matched to the most similar template, and must
    contain at least half of its terms so that a single rare word cannot match. A window counts only if its width
    equals that template's length. Across passages, the longest template is selected unless a competing template scores
    higher, so a licence grant takes precedence over the "All rights reserved" above it.
    """
    idf, postings = index.frames(files.sparkSession)
    passages = materialize(_find_candidate_passages(files, index, threshold))
    terms = (
        passages.drop("digest")
        .distinct()
        .select("passage", "width", explode("terms").alias("term"))
    )
    counts = terms.groupBy("passage", "width", "term").count()
    weight = (1 + log("count")) * coalesce("idf", lit(index.unknown_idf))
    weights = counts.join(broadcast(idf), "term", "left").withColumn("weight", weight)
    norms = weights.groupBy("passage").agg(expr("sqrt(sum(weight * weight)) AS norm"))
    pairs = weights.join(broadcast(postings), "term")
    grouped_pairs = pairs.groupBy("passage", "width", "template", "license", "terms")
    dot_products = grouped_pairs.agg(
        expr("sum(weight * template_weight) AS product"), expr("count(*) AS shared")
    )
    candidates = dot_products.where("2 * shared >= terms").join(norms, "passage")
    similar = candidates.withColumn("score", expr("round(product / norm, 9)")).where(
        col("score") >= threshold
    )
    top_matches = similar.groupBy("passage", "width").agg(
        expr("max(struct(score, terms, license, template)) AS best")
    )
    valid_matches = top_matches.where(
        col("width").isin(
            _FULL_PASSAGE_WIDTH, long_array(index.lengths)[col("best.template")]
        )
    )
    by_template = skew_join(
        passages.select("digest", "passage"), valid_matches, "passage"
    ).groupBy("digest", "best.template")
    matches = (
        by_template.agg(F.max("best").alias("best"))
        .groupBy("digest")
        .agg(collect_list("best").alias("matches"))
    )
    competing_ids = from_json(lit(json.dumps(index.rivals())), "array<array<int>>")

    def has_no_better_match(match: Column) -> Column:
        def is_better_match(other: Column) -> Column:
            return array_contains(competing_ids[match.template], other.template) & (
                other.score > match.score
            )

        return ~exists("matches", is_better_match)

    ranked = transform(
        F.filter("matches", has_no_better_match),
        lambda m: struct(m.terms, m.score, m.license),
    )
    longest = (
        array_max(ranked)
        .cast("struct<terms: int, score: double, license: string>")
        .alias("best")
    )
    return matches.select("digest", longest).select(
        "digest", "best.license", "best.score"
    )


def _text_digest() -> Column:
    return unhex(md5("text"))


def _find_candidate_passages(
    files: DataFrame, index: TemplateIndex, threshold: float
) -> DataFrame:
    """Return ``digest, passage, width, terms``, pruning passages with too many unknown terms to reach ``threshold``."""

    def tokenize(passage: Column) -> Column:
        return F.filter(
            regexp_extract_all(passage, lit(_TERM_PATTERN), 0),
            lambda term: ~term.isin(STOP_WORDS),
        )

    def can_reach_threshold(terms: Column) -> Column:
        def check_upper_bound(unknown_terms: Column) -> Column:
            known_bound = _MAX_GAIN * (size(terms) - size(unknown_terms))
            return (known_bound > 0) & (
                known_bound * (1 - threshold**2)
                >= threshold**2 * size(array_distinct(unknown_terms))
            )

        return bind(
            F.filter(terms, lambda term: ~term.isin(*index.idf)), check_upper_bound
        )

    def build_candidate(width: Column, terms: Column) -> Column:
        return when(
            can_reach_threshold(terms),
            struct(width.alias("width"), terms.alias("terms")),
        )

    def build_windows(terms: Column) -> Column:
        def build_windows_at(positions: Column, start: Column, rank: Column) -> Column:
            def has_enough_known_terms(spec: Column) -> Column:
                return get(positions, rank + spec.needed - 1) < start + spec.width

            def slice_window(spec: Column) -> Column:
                window = transform(
                    sequence(start, start + spec.width - 1), lambda i: get(terms, i)
                )
                return bind(
                    array_compact(window),
                    lambda window_terms: build_candidate(spec.width, window_terms),
                )

            return transform(
                F.filter(specs_by_term[terms[start]], has_enough_known_terms),
                slice_window,
            )

        known_positions = array_compact(
            transform(terms, lambda term, i: when(term.isin(*index.idf), i))
        )
        return bind(
            known_positions,
            lambda positions: flatten(
                transform(
                    positions,
                    lambda start, rank: build_windows_at(positions, start, rank),
                )
            ),
        )

    def extract_passages(text: Column) -> Column:
        def build_all_candidates(terms: Column) -> Column:
            full_passages = concat(
                array(terms), transform(array_remove(parts, text), tokenize)
            )
            return concat(
                transform(
                    full_passages,
                    lambda part: build_candidate(lit(_FULL_PASSAGE_WIDTH), part),
                ),
                build_windows(terms),
            )

        parts = array_distinct(
            concat(split(text, _PARAGRAPH_BREAK), split(text, _SENTENCE_BREAK))
        )
        return array_compact(bind(tokenize(text), build_all_candidates))

    specs_by_term = _window_requirements(index)
    texts = repartition_small_input(files.select("text")).select(
        _text_digest().alias("digest"), "text"
    )
    candidates = texts.select("digest", inline(bind(lower("text"), extract_passages)))
    return candidates.withColumn("passage", xxhash64("width", "terms"))


def _window_requirements(index: TemplateIndex) -> Column:
    """Map each term to the ``width`` of every window it can start and the number of known terms ``needed`` to match."""
    min_terms: dict[str, dict[int, int]] = {term: {} for term in index.idf}
    for term, template_id, _, num_terms, _ in index.postings:
        width = index.lengths[template_id]
        min_terms[term][width] = min(
            min_terms[term].get(width, width), math.ceil(num_terms / 2)
        )
    specs = {
        term: [{"width": width, "needed": n} for width, n in by_width.items()]
        for term, by_width in min_terms.items()
    }
    return from_json(
        lit(json.dumps(specs)), "map<string, array<struct<width: int, needed: int>>>"
    )


def _resolve_inherited_licenses(file_licenses: DataFrame) -> DataFrame:
    """Return each directory's nearest licensed ``ancestor`` (possibly itself) and its licence in the ``above`` struct.

    Directories without a licensed ancestor are omitted.
    """
    directory_licenses = (
        file_licenses.where("is_license_file AND license IS NOT NULL")
        .groupBy(col("directory").alias("ancestor"))
        .agg(
            expr("array_join(sort_array(collect_set(license)), ' AND ') AS license"),
            F.min("score").alias("score"),
        )
    )
    path_parts = array_remove(split("directory", "/"), "")
    directories = (
        file_licenses.select("directory")
        .dropna()
        .distinct()
        .withColumn("names", path_parts)
    )
    prefixes = "transform(sequence(0, size(names)), depth -> array_join(slice(names, 1, depth), '/'))"
    ancestors = directories.selectExpr(
        "directory", f"posexplode({prefixes}) AS (depth, ancestor)"
    )
    nearest = expr("max(struct(depth, ancestor, license, score)) AS above")
    return (
        skew_join(ancestors, directory_licenses, "ancestor")
        .groupBy("directory")
        .agg(nearest)
    )
