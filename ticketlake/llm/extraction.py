"""Extract the main text of web pages with a decision tree over the features of each text block and its neighbours.

See Kohlschütter, Fankhauser and Nejdl, "Boilerplate Detection using Shallow Text Features" (WSDM 2010). In addition
to word counts and link densities, the features include markup hints and the relative size of the block's container.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    get,
    inline,
    lit,
    regexp_replace,
    struct,
    transform,
    when,
    xxhash64,
)

from ticketlake.llm.batches import map_column, columns_except, arrow_to_numpy
from ticketlake.llm.frames import unique_column_name
from ticketlake.llm.html_blocks import BLOCK_SCHEMA, Region, extract_text_blocks
from ticketlake.session import materialize, run_concurrently

# (field, offset) pairs, where the offset selects the previous (-1), current (0) or next (1) block.
FEATURES = (
    *((field, offset) for offset in (0, -1, 1) for field in ("words", "link_density")),
    *((field, 0) for field in ("region", "group_share", "with_title", "prose")),
)
MAX_TRAINING_PAGES = 10_000


@dataclass(frozen=True)
class SplitNode:
    """An internal tree node: follow ``low`` if ``FEATURES[feature]`` is at most ``threshold``, otherwise ``high``."""

    feature: int
    threshold: float
    low: Tree
    high: Tree


Tree = SplitNode | bool


def train_tree(
    labelled_df: DataFrame,
    max_pages: int = MAX_TRAINING_PAGES,
    max_depth: int = 6,
    min_leaf_size: int = 8,
) -> Tree:
    """Train a decision tree on at most ``max_pages`` rows of ``labelled_df(html, main_text)``, sampled by hash.

    A block is labelled positive if ``main_text`` contains its text. Rows with a null in either column are ignored.
    The tree splits on region first, so rules learned on unmarked pages do not apply inside a marked article or menu.
    Blocks are weighted by word count, since dropping a paragraph is worse than keeping a caption.
    """
    pages = (
        labelled_df.select("html", "main_text")
        .dropna()
        .orderBy(xxhash64("html"))
        .limit(max_pages)
    )
    target_text = concat(
        lit(" "), regexp_replace("main_text", r"(?U)\s+", " "), lit(" ")
    ).alias("wanted")
    blocks = col("blocks")

    def build_example(block: Column, index: Column) -> Column:
        features = array(
            *(
                _get_feature(blocks, index, feature_index)
                for feature_index in range(len(FEATURES))
            )
        )
        is_main = col("wanted").contains(concat(lit(" "), block.text, lit(" ")))
        metadata_cols = (block[name].alias(name) for name in ("region", "words"))
        return struct(
            features.alias("features"),
            is_main.cast("double").alias("label"),
            *metadata_cols,
        )

    examples = materialize(
        _with_blocks(pages, "blocks", target_text).select(
            inline(transform(blocks, build_example))
        )
    )
    positive_rates = dict(examples.groupBy("region").avg("label").collect())
    if not positive_rates:
        raise ValueError("the labelled pages hold no text")

    def train_subtree(region: Region) -> Tree:
        positive_rate = positive_rates.get(region, region >= Region.UNLABELLED)
        if positive_rate in (0, 1):
            return bool(positive_rate)
        train_df = examples.where(f"region = {region:d}").withColumn(
            "features", array_to_vector("features")
        )
        classifier = DecisionTreeClassifier(
            maxDepth=max_depth, minInstancesPerNode=min_leaf_size, maxBins=64, seed=0
        )
        model = classifier.setWeightCol("words").fit(train_df)
        return _convert_mllib_tree(model._java_obj.rootNode())

    *subtrees, tree = run_concurrently(
        labelled_df.sparkSession, *(partial(train_subtree, region) for region in Region)
    )
    for region, subtree in reversed([*enumerate(subtrees)]):
        tree = SplitNode(FEATURES.index(("region", 0)), region, subtree, tree)
    return tree


def extract_main_text(pages: DataFrame, tree: Tree) -> DataFrame:
    """Replace ``html`` with ``text``: the blocks that ``tree`` classifies as main text, joined by single spaces.

    A null or empty page, or one without main text, yields an empty string. Malformed HTML is parsed leniently. Pages
    are processed independently, without a shuffle.
    """
    blocks_col = unique_column_name(pages, "blocks")
    other_cols = columns_except(pages, "html", "text")
    main_blocks = F.filter(
        blocks_col, lambda _, i: _evaluate_tree(tree, col(blocks_col), i)
    )
    return _with_blocks(pages, blocks_col, *other_cols).select(
        *other_cols, array_join(main_blocks["text"], " ").alias("text")
    )


def _with_blocks(pages: DataFrame, output_col: str, *keep_cols: Column) -> DataFrame:
    def parse_batch(html_batch: pa.Array) -> dict:
        return {
            output_col: [
                extract_text_blocks(html) for html in arrow_to_numpy(html_batch)
            ]
        }

    return map_column(
        pages,
        col("html"),
        f"{output_col} array<struct<{BLOCK_SCHEMA}>>",
        lambda: parse_batch,
        *keep_cols,
    )


def _get_feature(blocks: Column, index: Column, feature_index: int) -> Column:
    field, offset = FEATURES[feature_index]
    return coalesce(get(blocks, index + offset)[field].cast("double"), lit(0.0))


def _evaluate_tree(tree: Tree, blocks: Column, index: Column) -> Column:
    if isinstance(tree, bool):
        return lit(tree)
    is_low = _get_feature(blocks, index, tree.feature) <= tree.threshold
    return when(is_low, _evaluate_tree(tree.low, blocks, index)).otherwise(
        _evaluate_tree(tree.high, blocks, index)
    )


def _convert_mllib_tree(node) -> Tree:
    """Convert an MLlib tree, which can only score rows, to a ``Tree`` that can score a page's array of blocks."""
    if not node.numDescendants():
        return bool(node.prediction())
    split = node.split()
    return SplitNode(
        split.featureIndex(),
        split.threshold(),
        _convert_mllib_tree(node.leftChild()),
        _convert_mllib_tree(node.rightChild()),
    )
