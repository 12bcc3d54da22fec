"""Token counting with a tokenizer file, and boundary detection for merging the encodings of overlapping chunks.

A tokenizer pre-tokenizes text into words from left to right, without lookbehind, then encodes each word independently.
Two encodings that share a word boundary are therefore identical from that position until one of them is truncated.
"""

from __future__ import annotations

import os
import re
from bisect import bisect_left

import numpy as np
import pyarrow as pa

from phrasemill.llm.kernels.words import iter_batch_slices, utf8_buffers

# Maximum pre-tokenizer lookahead in characters, e.g. for "'ll" or whitespace before a word.
_LOOKAHEAD = 4

# SentencePiece's whitespace marker.
_SPACE_MARK = "\u2581"

_BOUNDARIES_TYPE = pa.list_(pa.struct({"mark": pa.int64(), "n_before": pa.int64()}))
_CHUNK_TYPE = pa.struct(
    {"n_tokens": pa.int64(), "head": _BOUNDARIES_TYPE, "tail": _BOUNDARIES_TYPE}
)


class HuggingFaceEncoder:
    """Encoder loaded from a Hugging Face tokenizer ``.json`` file. Does not truncate, pad or add special tokens."""

    def __init__(self, content: bytes):
        # Disable parallelism because Spark allocates one core per task.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer, pre_tokenizers

        self._tokenizer = Tokenizer.from_buffer(content)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        pre_tokenizer = self._tokenizer.pre_tokenizer
        self._unsafe_chars = _LOOKAHEAD + max(
            (len(token.content) for token in added_tokens), default=0
        )
        self._spaces_start_words = (
            self._tokenizer.normalizer is None
            and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not any(" " in token.content or token.rstrip for token in added_tokens)
        )

    def count(self, texts: pa.Array) -> pa.Array:
        """Return the token count of each text. Texts must not be null."""
        count_fn = self._counts_by_word if self._spaces_start_words else self._counts
        return pa.array(
            np.concatenate(
                [count_fn(texts[part]) for part in iter_batch_slices(texts, 8 << 20)]
            )
        )

    def encode_chunks(self, chunks: pa.Array, stride: int, overlap: int) -> pa.Array:
        """Return each chunk's token count and the word boundaries in its overlaps with the previous and next chunks.

        A ``mark`` packs the offset within the overlap and the ID of the token starting there. Boundaries near either
        end of the overlap are skipped, as chunking may have split a special token or truncated the lookahead context.
        """

        def encode_chunk(chunk: str) -> tuple:
            encoding = self._tokenizer.encode(chunk, add_special_tokens=False)
            return (
                len(encoding),
                find_boundaries(encoding, 0),
                find_boundaries(encoding, stride),
            )

        def find_boundaries(encoding, overlap_start: int) -> list[tuple[int, int]]:
            def get_offset(i: int) -> int:
                return encoding.token_to_chars(i)[0] - overlap_start

            indices = range(1, len(encoding))
            ids = encoding.ids
            margin = self._unsafe_chars
            start, end = (
                bisect_left(indices, offset, key=get_offset)
                for offset in (margin, overlap - margin)
            )
            word_starts = [
                i
                for i in indices[start:end]
                if encoding.token_to_word(i) != encoding.token_to_word(i - 1)
            ]
            return [(get_offset(i) << 32 | ids[i], i) for i in word_starts]

        return pa.array([encode_chunk(chunk.as_py()) for chunk in chunks], _CHUNK_TYPE)

    def _counts(self, texts: pa.Array) -> np.ndarray:
        batches = (
            texts[part].to_pylist() for part in iter_batch_slices(texts, 1 << 15)
        )
        encoded = (
            self._tokenizer.encode_batch_fast(batch, add_special_tokens=False)
            for batch in batches
        )
        return np.fromiter(
            (len(encoding) for batch in encoded for encoding in batch),
            np.int64,
            len(texts),
        )

    def _counts_by_word(self, texts: pa.Array) -> np.ndarray:
        """Count tokens by encoding each distinct word once. A space after a visible character must start a word."""
        offsets, content = utf8_buffers(texts)
        data = np.frombuffer(content, np.uint8)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = (
            (data[1:] == ord(" ")) & (data[:-1] >= ord("!")) & (data[:-1] <= ord("~"))
        )
        is_boundary[offsets] = True
        bounds = np.flatnonzero(is_boundary)
        words = pa.LargeStringArray.from_buffers(
            len(bounds) - 1, pa.py_buffer(bounds), content
        ).dictionary_encode()
        prefix_sums = np.cumulative_sum(
            self._counts(words.dictionary)[words.indices.to_numpy()],
            include_initial=True,
        )
        return np.diff(prefix_sums[np.searchsorted(bounds, offsets)])


class SentencePieceEncoder:
    """Encoder loaded from a SentencePiece ``.model`` file, with the same interface as ``HuggingFaceEncoder``.

    SentencePiece has no pre-tokenizer, but if no piece contains a space after a non-space character, tokens cannot span
    such positions and they act as word boundaries. Otherwise chunks never align and texts are encoded whole.
    """

    def __init__(self, content: bytes):
        from sentencepiece import SentencePieceProcessor

        self._model = SentencePieceProcessor(model_proto=bytes(content))
        pieces = map(self._model.id_to_piece, range(len(self._model)))
        self._spaces_start_words = not any(
            map(re.compile(f"[^{_SPACE_MARK}]{_SPACE_MARK}").search, pieces)
        )

    def count(self, texts: pa.Array) -> pa.Array:
        """Return the token count of each text. Texts must not be null."""
        return pa.array(
            [len(self._model.encode(text.as_py())) for text in texts], pa.int64()
        )

    def encode_chunks(self, chunks: pa.Array, stride: int, overlap: int) -> pa.Array:
        """Return each chunk's token count and the word boundaries in its overlaps with the previous and next chunks."""

        def encode_chunk(chunk: str) -> tuple:
            encoding = self._model.encode(chunk, return_type="offset_mapping")
            return (
                len(encoding["ids"]),
                find_boundaries(encoding, 0),
                find_boundaries(encoding, stride),
            )

        def find_boundaries(
            encoding: dict, overlap_start: int
        ) -> list[tuple[int, int]]:
            def get_offset(i: int) -> int:
                return encoding["offsets"][i][0] - overlap_start

            def is_word_start(i: int) -> bool:
                prev, current = encoding["pieces"][i - 1 : i + 1]
                return (
                    self._spaces_start_words
                    and current.startswith(_SPACE_MARK)
                    and not prev.endswith(_SPACE_MARK)
                )

            indices = range(1, len(encoding["ids"]))
            start, end = (
                bisect_left(indices, offset, key=get_offset)
                for offset in (_LOOKAHEAD, overlap - _LOOKAHEAD)
            )
            return [
                (get_offset(i) << 32 | encoding["ids"][i], i)
                for i in filter(is_word_start, indices[start:end])
            ]

        return pa.array([encode_chunk(chunk.as_py()) for chunk in chunks], _CHUNK_TYPE)
