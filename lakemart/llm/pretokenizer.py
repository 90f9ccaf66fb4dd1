"""Vectorized pre-tokenization of text batches for byte-level BPE.

Pre-tokens are the matches of ``SPLIT_PATTERN``, the regex used by the GPT-2 family of vocabularies.
BPE merges never cross a pre-token boundary.
"""

from __future__ import annotations

import os
import sys

import numpy as np
import pyarrow as pa
from tokenizers import Regex, normalizers

from lakemart.llm.arrays import to_binary_array

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Contraction suffixes that the pattern matches after an apostrophe.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
_OTHER, _LETTER, _NUMBER, _SPACE = range(4)


def resolve_vocabulary_path(path: str) -> str:
    """Resolve ``path`` against the ``TOKENIZER_DIR`` environment variable. Absolute paths are returned unchanged."""
    return os.path.join(os.environ.get("TOKENIZER_DIR", ""), path)


def _character_classes() -> np.ndarray:
    """Build a character class lookup table. Classes vary by Unicode version, so derive them from ``tokenizers``."""
    characters = (
        np.r_[:0xD800, 0xE000 : sys.maxunicode + 1]
        .astype("<u4")
        .tobytes()
        .decode("utf-32-le")
    )
    table = np.full(sys.maxunicode + 1, _OTHER, np.uint8)
    for char_class, negated_pattern in (
        (_LETTER, r"\P{L}+"),
        (_NUMBER, r"\P{N}+"),
        (_SPACE, r"\S+"),
    ):
        class_chars = normalizers.Replace(Regex(negated_pattern), "").normalize_str(
            characters
        )
        table[np.frombuffer(class_chars.encode("utf-32-le"), "<u4")] = char_class
    return table[: np.flatnonzero(table)[-1] + 2]


class Pretokenizer:
    """Finds ``SPLIT_PATTERN`` matches by comparing the classes of adjacent characters."""

    def __init__(self):
        self._classes = _character_classes()

    def split(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Split the UTF-8 texts delimited by ``offsets``. Return the pre-tokens and each text's offset into them."""
        code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
        byte_offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
        text_starts = np.zeros(len(code_points) + 1, bool)
        text_starts[np.searchsorted(byte_offsets, offsets)] = True
        boundaries = byte_offsets.compress(self._piece_starts(code_points, text_starts))
        return to_binary_array(data, boundaries).dictionary_encode(), np.searchsorted(
            boundaries, offsets
        )

    def _piece_starts(
        self, code_points: np.ndarray, text_starts: np.ndarray
    ) -> np.ndarray:
        char_classes = self._classes.take(code_points, mode="clip")
        starts = text_starts.copy()
        starts[1:-1] |= char_classes[1:] != char_classes[:-1]
        # Split off the last whitespace character before non-whitespace. A plain space prefixes the next pre-token.
        is_last_space = (
            (char_classes[:-1] == _SPACE)
            & (char_classes[1:] != _SPACE)
            & ~text_starts[1:-1]
        )
        starts[:-2] |= is_last_space
        starts[1:-1] &= ~(is_last_space & (code_points[:-1] == ord(" ")))
        apostrophes = np.flatnonzero((code_points == ord("'")) & starts[:-1])
        for suffix in CONTRACTIONS:
            matches = apostrophes
            for offset, letter in enumerate(suffix, 1):
                matches = matches[~text_starts[matches + offset]]
                matches = matches[code_points[matches + offset] == ord(letter)]
            starts[matches + 1] = False
            starts[matches + 1 + len(suffix)] = True
        return starts
