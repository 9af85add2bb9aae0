"""Test the join on packed keys against a brute-force comparison of all line pairs."""

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest

from ticketlake.llm import line_buckets
from ticketlake.session import create_local_df


@pytest.mark.parametrize("threshold", [Fraction(17, 20), Fraction(3, 5)])
@pytest.mark.parametrize(
    ("held", "crowd"),
    [(10_000, 10_000), (10_000, 20), (50, 20)],
    ids=["plain", "cut", "full"],
)
def test_lines_share_bucket_when_key_offsets_are_within_edit_limit(
    spark, monkeypatch, threshold, held, crowd
):
    monkeypatch.setattr(line_buckets, "HELD_ENTRIES", held)
    monkeypatch.setattr(line_buckets, "CROWD", crowd)
    rng = np.random.default_rng(0)
    line_ids = np.arange(1500)
    keys = rng.zipf(1.5, len(line_ids)).astype(np.uint64)
    lengths = rng.integers(20, 400, len(line_ids))
    key_offsets = rng.integers(0, lengths)
    partition_ids, entries = line_buckets.pack_entries(
        (line_ids - 700) << 32,
        lengths,
        line_ids,
        keys,
        2 * key_offsets / lengths - 1,
        3,
    )
    entries_df = create_local_df(
        spark,
        list(zip(partition_ids, entries.to_pylist(), strict=True)) * 2,
        "part bigint, entries binary",
    )

    buckets = line_buckets.assign_candidate_buckets(entries_df, threshold).toArrow()
    same_bucket = np.eye(len(line_ids), dtype=bool)
    for tags in (
        pa.TableGroupBy(buckets, "bucket")
        .aggregate([("tag", "list")])["tag_list"]
        .to_numpy()
    ):
        same_bucket[np.ix_(tags + 700, tags + 700)] = True
    min_edits = sum(
        abs(side_lengths[:, None] - side_lengths)
        for side_lengths in (key_offsets, lengths - key_offsets)
    )
    edit_limits = (
        np.maximum(lengths[:, None], lengths)
        * (1 - threshold).numerator
        // (1 - threshold).denominator
    )
    same_key = keys[:, None] == keys
    assert (
        same_bucket[same_key & (min_edits <= edit_limits)].all()
        and not same_bucket[~same_key].any()
        and not same_bucket[same_key].all()
    )
