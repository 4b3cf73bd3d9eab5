"""Tokenize texts with a word-level cache, so each distinct word is encoded only once."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from wardlog.llm.corpus import chunk_by_size
from wardlog.llm.words import from_utf8, to_utf8

# Enough for nearly a million words and their token ids.
CACHE_BYTES = 32 << 20

_CACHE_SCHEMA = pa.schema({"piece": pa.string(), "ids": pa.list_(pa.int32())})
_CACHE_BLOCK_BYTES = 1 << 20
# The tokenizers library holds about 100 bytes per token during a call, so keep batches small.
_BYTES_PER_CALL = 1 << 17
_PIECES_PER_STRING = 200


class PieceEncoder:
    """Caching encoder whose ids exactly match ``Tokenizer.encode(text, add_special_tokens=False)``, untruncated.

    A plain byte-level tokenizer always starts a new token at a space that follows a visible
    character. Texts are split into pieces at those boundaries, and only cache misses are tokenized. The
    earliest distinct pieces, which include the frequent ones, are cached with their ids across calls, up to
    ``memo_bytes``. Other tokenizer types bypass the cache and encode whole texts.
    """

    def __init__(self, tokenizer: Tokenizer, memo_bytes: int = CACHE_BYTES):
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer
        self._token_bytes = (
            _token_bytes(tokenizer) if _is_plain_byte_level(tokenizer) else None
        )
        self._room = memo_bytes
        self._memo: list[pa.RecordBatch] = []

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of ``texts`` and the offsets that delimit each text."""
        if self._token_bytes is None:
            ids = self._encode_each(texts)
            return ids.values.to_numpy(), ids.offsets.to_numpy().astype(np.int64)
        data, text_offsets = to_utf8(texts)
        is_boundary = _token_start_mask(data)
        is_boundary[text_offsets] = True
        piece_offsets = np.flatnonzero(is_boundary)
        ids = self._look_up(from_utf8(data, piece_offsets))
        return ids.values.to_numpy(), ids.offsets.to_numpy()[
            np.searchsorted(piece_offsets, text_offsets)
        ].astype(np.int64)

    def _look_up(self, pieces: pa.Array) -> pa.ListArray:
        """Return each piece's ids. Cache entries are probed against the input, so the cache needs no hash table."""
        dict_encoded = pieces.dictionary_encode()
        distinct_pieces = dict_encoded.dictionary.cast(pa.string())
        cache = pa.Table.from_batches(self._memo, _CACHE_SCHEMA)
        match_indices = pc.index_in(cache["piece"], distinct_pieces)
        hit_indices = match_indices.drop_null().to_numpy()
        row_indices = np.full(len(distinct_pieces), -1, np.int32)
        row_indices[hit_indices] = np.arange(len(hit_indices))
        miss_indices = np.flatnonzero(row_indices < 0)
        row_indices[miss_indices] = len(hit_indices) + np.arange(len(miss_indices))
        new_pieces = distinct_pieces.take(miss_indices)
        new_ids = self._encode_joined(new_pieces)
        self._remember(new_pieces, new_ids)
        ids = pa.concat_arrays(
            [*cache["ids"].filter(match_indices.is_valid()).chunks, new_ids]
        )
        return ids.take(row_indices[dict_encoded.indices.to_numpy()])

    def _remember(self, pieces: pa.Array, ids: pa.ListArray) -> None:
        """Copy as many pieces into the cache as capacity allows. Full blocks are never copied again."""
        # Each token id takes four bytes, as does each of an entry's two offsets.
        entry_bytes = pc.binary_length(pieces).to_numpy() + 4 * (
            ids.value_lengths().to_numpy().astype(np.int64) + 2
        )
        admitted_indices = np.flatnonzero(np.cumsum(entry_bytes) <= self._room)
        if not len(admitted_indices):
            return
        self._room -= entry_bytes[admitted_indices].sum()
        batches = [
            pa.record_batch([pieces, ids], schema=_CACHE_SCHEMA)[
                : len(admitted_indices)
            ]
        ]
        if self._memo and self._memo[-1].nbytes < _CACHE_BLOCK_BYTES:
            batches.append(self._memo.pop())
        self._memo.append(pa.concat_batches(batches))

    def _encode_joined(self, pieces: pa.Array) -> pa.ListArray:
        """Encode pieces concatenated at guaranteed token boundaries, as the tokenizer is faster on long strings."""
        data, offsets = to_utf8(pieces)
        is_break = ~_token_start_mask(data)[offsets]
        is_break[::_PIECES_PER_STRING] = True
        ids = self._encode_each(from_utf8(data, offsets[is_break])).values
        token_ends = np.cumsum(self._token_bytes[ids.to_numpy()])
        return pa.ListArray.from_arrays(
            np.searchsorted(token_ends, offsets, side="right"), ids
        )

    def _encode_each(self, strings: pa.Array) -> pa.ListArray:
        id_chunks = []
        for chunk in chunk_by_size(
            pc.binary_length(strings).to_numpy(), _BYTES_PER_CALL
        ):
            encodings = self._tokenizer.encode_batch_fast(
                strings[chunk].to_pylist(), add_special_tokens=False
            )
            id_chunks.append(
                pa.array([encoding.ids for encoding in encodings], pa.list_(pa.int32()))
            )
        return pa.chunked_array(id_chunks, pa.list_(pa.int32())).combine_chunks()


def _is_plain_byte_level(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and all(
            tokenizer.token_to_id(byte) is not None for byte in ByteLevel.alphabet()
        )
        and not any(
            token.lstrip or token.rstrip or " " in token.content
            for token in added_tokens
        )
    )


def _token_bytes(tokenizer: Tokenizer) -> np.ndarray:
    """Return each token's length in bytes, indexed by id. A byte-level token has one character per byte."""
    byte_lengths = {
        token_id: len(token) for token, token_id in tokenizer.get_vocab().items()
    }
    byte_lengths |= {
        token_id: len(token.content.encode())
        for token_id, token in tokenizer.get_added_tokens_decoder().items()
    }
    return np.array(
        [byte_lengths.get(token_id, 0) for token_id in range(max(byte_lengths) + 1)]
    )


def _token_start_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask over UTF-8 offsets (end included) marking spaces after visible ASCII or U+00C0 to U+07FF."""
    lead_byte = data[:-2]
    prev_byte = data[1:-1]
    mask = np.zeros(len(data) + 1, bool)
    mask[2:-1] = (data[2:] == ord(" ")) & (
        ((prev_byte > 0x20) & (prev_byte < 0x7F))
        | ((lead_byte >= 0xC3) & (lead_byte <= 0xDF))
    )
    return mask
