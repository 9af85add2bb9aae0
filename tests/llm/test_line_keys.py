"""Test near-duplicate line matching for scripts written without spaces."""

import random

from tests.llm.corpus import make_documents
from tests.support.compare import collect_sorted_tuples
from ticketlake.llm import line_dedup


def test_removes_near_duplicate_lines_in_unspaced_scripts(spark):
    # Generate synthetic lines from random Chinese, Japanese and Thai characters.
    rng, lines, copies = random.Random(0), [], []
    for alphabet in (
        range(0x4E00, 0x5600),
        range(0x3041, 0x3094),
        range(0x0E01, 0x0E2F),
    ):
        for num_edits in (1, 2, 3, 4) * 20:
            chars = [chr(code_point) for code_point in rng.choices(alphabet, k=80)]
            lines.append("".join(chars))
            for pos in rng.sample(range(80), num_edits):
                chars[pos] = chr(rng.choice(alphabet))
            copies.append("".join(chars))
    deduplicated_df = line_dedup.dedup_lines(
        make_documents(spark, ["\n".join(lines), "\n".join(copies)])
    )
    assert collect_sorted_tuples(deduplicated_df.select("doc_id", "text")) == [
        (0, "\n".join(lines)),
        (1, ""),
    ]
