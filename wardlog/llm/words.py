"""Tokenize a batch of texts into words without allocating a Python object per word."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words, in order. Word ``i`` is ``vocabulary[codes[i]]`` from text ``owners[i]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    owners: np.ndarray
    per_text: np.ndarray


def to_utf8(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of ``strings`` and the offsets that delimit each string."""
    binary = strings.cast(pa.large_binary())
    _, offsets_buffer, data = binary.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_utf8(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a string array from UTF-8 ``data`` and the ``offsets`` that delimit each string."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def split_words(texts: pa.Array, translation_table: bytes) -> TokenizedTexts:
    """Apply a ``bytes.translate`` table, which must only change ASCII, then split on ASCII whitespace."""
    data, offsets = to_utf8(texts)
    token_lists = pc.ascii_split_whitespace(
        from_utf8(data.tobytes().translate(translation_table), offsets)
    )
    is_word = pc.greater(pc.binary_length(token_lists.flatten()), 0)
    words = token_lists.flatten().filter(is_word).dictionary_encode()
    text_indices = pc.list_parent_indices(token_lists).filter(is_word).to_numpy()
    return TokenizedTexts(
        words.dictionary,
        words.indices.to_numpy(),
        text_indices,
        np.bincount(text_indices, minlength=len(texts)),
    )
