"""Loaders for transformer models exported to ONNX, which need only ``onnxruntime`` and ``tokenizers``.

``path`` must point to the ``.onnx`` file on every executor, with ``tokenizer.json`` in the same directory. Texts
longer than the model's context window are split into multiple windows rather than truncated.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from pathlib import Path

import numpy as np

from ticketlake.models.inference import EmbeddingModel, PairModel

_WINDOWS_PER_RUN = 32


@dataclass(frozen=True)
class OnnxEncoder:
    """Loads a sentence encoder. Token hidden states are summed, which gives the same direction as mean pooling."""

    path: str
    window_tokens: int = 256

    def __call__(self) -> EmbeddingModel:
        model = _OnnxModel(self.path, self.window_tokens)

        def encode(texts: Sequence[str]) -> list[np.ndarray]:
            sums = [0.0] * len(texts)
            for text_index, length, hidden_states in model.run(texts):
                sums[text_index] += hidden_states[:length].sum(axis=0)
            return sums

        return encode


@dataclass(frozen=True)
class OnnxCrossEncoder:
    """Loads a cross-encoder. A question-passage pair gets the maximum score across its windows."""

    path: str
    window_tokens: int = 512

    def __call__(self) -> PairModel:
        model = _OnnxModel(self.path, self.window_tokens)

        def score(pairs: Sequence[tuple[str, str]]) -> np.ndarray:
            max_scores = np.full(len(pairs), -np.inf)
            for pair_index, _, logit in model.run(pairs):
                max_scores[pair_index] = max(max_scores[pair_index], logit.item())
            return max_scores

        return score


class _OnnxModel:
    def __init__(self, path: str, window_tokens: int) -> None:
        import onnxruntime
        import tokenizers

        self._tokenizer = tokenizers.Tokenizer.from_file(
            str(Path(path).with_name("tokenizer.json"))
        )
        self._tokenizer.no_padding()
        self._tokenizer.enable_truncation(window_tokens)
        # Use a single thread, since Spark already runs one task per core.
        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = 1
        self._session = onnxruntime.InferenceSession(path, options)

    def run(
        self, inputs: Sequence[str | tuple[str, str]]
    ) -> Iterator[tuple[int, int, np.ndarray]]:
        """Yield the input index, token count and first model output for each window."""
        encodings = enumerate(self._tokenizer.encode_batch(inputs))
        windows = [
            (i, window)
            for i, encoding in encodings
            for window in (encoding, *encoding.overflowing)
        ]
        # Batch windows of similar length together to minimise padding.
        windows.sort(key=lambda entry: len(entry[1]))
        for start in range(0, len(windows), _WINDOWS_PER_RUN):
            input_indices, batch = zip(
                *windows[start : start + _WINDOWS_PER_RUN], strict=True
            )
            padded = np.zeros((3, len(batch), max(len(batch[-1]), 1)), dtype=np.int64)
            for row, window in enumerate(batch):
                padded[:, row, : len(window)] = (
                    window.ids,
                    window.attention_mask,
                    window.type_ids,
                )
            tensors = dict(
                zip(
                    ("input_ids", "attention_mask", "token_type_ids"),
                    padded,
                    strict=True,
                )
            )
            outputs = self._session.run(
                None,
                {node.name: tensors[node.name] for node in self._session.get_inputs()},
            )
            yield from zip(input_indices, map(len, batch), outputs[0], strict=True)
