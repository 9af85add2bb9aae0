"""Stub models that need no weights or network access. Each class is its own loader.

They let every job run in any environment, but their output is not representative of real model quality.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Sequence

import numpy as np


class HashingEmbedder:
    """A feature-hashing embedding model that counts lowercased tokens, bucketed by CRC-32 modulo ``width``."""

    def __init__(self, width: int = 64) -> None:
        self.width = width

    def __call__(self, texts: Sequence[str]) -> np.ndarray:
        flat_indices = [
            row * self.width + zlib.crc32(token.encode()) % self.width
            for row, text in enumerate(texts)
            for token in text.lower().split()
        ]
        counts = np.bincount(
            np.array(flat_indices, dtype=np.int64), minlength=len(texts) * self.width
        )
        return counts.reshape(-1, self.width)


class EchoModel:
    """A language model that echoes the words of its prompt and raises an error if the prompt is blank."""

    def __call__(self, prompt: str | None, max_tokens: int) -> str:
        words = (prompt or "").split()
        if not words:
            raise ValueError("the prompt is empty")
        return " ".join(words[:max_tokens])


class QuotingModel:
    """A language model that answers a grounded prompt by citing and quoting its top-ranked passage."""

    _BEST_PASSAGE = re.compile(r"(\[.*?\]) (.*?)\n\n(?:\[|Question: )", re.DOTALL)

    def __call__(self, prompt: str, max_tokens: int) -> str:
        match = self._BEST_PASSAGE.match(prompt.partition("\n\nContext:\n")[2])
        if not match:
            return "No ticket in the index speaks to this question."
        return " ".join([match[1], *match[2].split()][:max_tokens])


class OverlapRater:
    """A language model that answers a rating prompt with the fraction of query terms in the passage, scaled to 0-10."""

    def __call__(self, prompt: str, max_tokens: int) -> str:
        query, _, passage = (
            prompt.partition("\n\nQuery: ")[2].lower().partition("\npassage: ")
        )
        query_terms = set(query.split())
        return f"{10 * len(query_terms.intersection(passage.split())) / max(len(query_terms), 1):.1f}"
