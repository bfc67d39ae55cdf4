"""Byte-level BPE encoding and decoding, vectorized over matrices of pre-tokenized pieces of similar length."""

import base64
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from pagelift.llm.batches import (
    SLICE_SIZE,
    to_list_array,
    flat_bytes,
    lengths,
    start_offsets,
    with_arrow_columns,
)
from pagelift.llm.documents import text_or_empty

#: Pre-tokenization pattern used to build the 50k rank files. Each matched piece is encoded separately.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Letters and numbers added after Unicode 16. The ``regex`` package recognizes them but tiktoken does not.
_NEWER_CODE_POINTS = """
    0558 058B-058C 088F 0C5C 0CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF
    10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F 12550-12686
    16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2
    1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5
    1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""

_BUCKET_WIDTHS = (4, 6, 8, 10, 12, 16, 24, 32, 64, 128, 256, 512, 1024)
# Larger slices have a higher share of duplicate pieces, which are only encoded once.
_SLICE_SIZE = 4 * SLICE_SIZE
# Sentinel used for row padding and as the rank of a pair that cannot merge.
_NO_RANK = np.iinfo(np.int32).max


def encode(df: DataFrame, ranks_path: str, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Encode ``text`` into ``token_ids``, matching tiktoken with these ranks and no special tokens. Does not shuffle.

    Null and empty texts produce no ids, long texts are not truncated, and duplicate rows are kept. An existing
    ``token_ids`` column is replaced, and empty input produces empty output.
    """
    encoder = Encoder(read_tokens(ranks_path), pattern)
    schema = "token_ids array<int>"
    return with_arrow_columns(
        df,
        [text_or_empty()],
        schema,
        lambda texts: [encoder.encode(texts)],
        _SLICE_SIZE,
    )


def decode(df: DataFrame, ranks_path: str) -> DataFrame:
    """Decode ``token_ids`` into a binary ``decoded`` column. Null if the array is null or any id is null or unknown."""
    tokens = pa.array(read_tokens(ranks_path))
    return with_arrow_columns(
        df,
        [col("token_ids")],
        "decoded binary",
        lambda ids: [_join_tokens(ids, tokens)],
    )


def round_trip(
    df: DataFrame, ranks_path: str, pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Combine :func:`encode` and :func:`decode` in one pass, adding ``packed_ids`` and ``decoded``.

    ``packed_ids`` holds the ids as little-endian unsigned 32-bit integers, the format that training jobs load.
    """
    encoder = Encoder(read_tokens(ranks_path), pattern)

    def encode_and_decode(texts: pa.Array) -> list:
        id_lists = encoder.encode(texts)
        packed = [ids.values.to_numpy().astype("<u4").tobytes() for ids in id_lists]
        return [packed, _join_tokens(id_lists, encoder.tokens)]

    return with_arrow_columns(
        df,
        [text_or_empty()],
        "packed_ids binary, decoded binary",
        encode_and_decode,
        _SLICE_SIZE,
    )


def _join_tokens(id_lists: pa.Array, tokens: pa.Array) -> pa.Array:
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    token_bytes = tokens.take(pa.array(ids, mask=(ids < 0) | (ids >= len(tokens))))
    return pc.if_else(
        id_lists.is_valid(),
        pc.binary_join(to_list_array(token_bytes, lengths(id_lists)), b""),
        None,
    )


def read_tokens(ranks_path: str) -> list[bytes]:
    """Read the tokens from a ``.tiktoken`` file in rank order. A token's rank is also its id."""
    lines = (
        line.split() for line in Path(ranks_path).read_bytes().splitlines() if line
    )
    tokens = {int(rank): base64.b64decode(token) for token, rank in lines}
    return [tokens[rank] for rank in range(len(tokens))]


class PreTokenizer:
    """Splits text as tiktoken does, using the slower exact pattern only for texts with newer Unicode code points."""

    def __init__(self, pattern: str):
        self.newer = regex.sub(
            r"\s*(\w+)\s*",
            lambda match: chr(int(match[1], 16)),
            f"[{_NEWER_CODE_POINTS}]",
        )
        self.plain = regex.compile(pattern)
        self.exact = regex.compile(
            regex.sub(r"\\p\{[LN]\}", rf"[\g<0>--{self.newer}]", pattern),
            regex.VERSION1,
        )

    def split(self, texts: pa.Array) -> Iterator[list[str]]:
        for text, has_newer in zip(
            texts.to_pylist(), pc.match_substring_regex(texts, self.newer).to_pylist()
        ):
            yield (self.exact if has_newer else self.plain).findall(
                text, concurrent=False
            )


class PairTable:
    """Open-addressing hash table mapping adjacent token pairs to merged tokens, with vectorized linear probing."""

    def __init__(self, ranks: dict[bytes, int]):
        merges = [
            (ranks[token[:split_at]] << 32 | ranks[token[split_at:]], rank)
            for token, rank in ranks.items()
            for split_at in range(1, len(token))
            if token[:split_at] in ranks and token[split_at:] in ranks
        ]
        keys, merged = np.array(merges, np.int64).reshape(-1, 2).T
        self.bits = (4 * len(keys) + 1).bit_length()
        self.keys = np.full(2**self.bits, -1, np.int64)
        self.merged = np.full(2**self.bits, _NO_RANK, np.int32)
        slots = self._home(keys)
        while len(keys):
            is_empty = self.keys[slots] < 0
            self.keys[slots[is_empty]] = keys[is_empty]
            inserted = self.keys[slots] == keys
            self.merged[slots[inserted]] = merged[inserted]
            keys = keys[~inserted]
            merged = merged[~inserted]
            slots = (slots[~inserted] + 1) % len(self.keys)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Look up the merge rank of each (left, right) pair. Both arrays must have the same shape."""
        keys = (left.astype(np.int64) << 32 | right).ravel()
        pair_ranks = np.empty(len(keys), np.int32)
        pending = np.arange(len(keys))
        slots = self._home(keys)
        while len(pending):
            pair_ranks[pending] = self.merged[slots]
            stored_keys = self.keys[slots]
            is_collision = (stored_keys != keys[pending]) & (stored_keys >= 0)
            pending = pending[is_collision]
            slots = (slots[is_collision] + 1) % len(self.keys)
        return pair_ranks.reshape(left.shape)

    def _home(self, keys: np.ndarray) -> np.ndarray:
        return (
            keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> 64 - self.bits
        ).astype(np.int64)


class Encoder:
    """Batch BPE encoder that deduplicates pieces so each is encoded once per batch."""

    def __init__(self, tokens: list[bytes], pattern: str = SPLIT_PATTERN):
        ranks = {token: rank for rank, token in enumerate(tokens)}
        self.splitter = PreTokenizer(pattern)
        self.tokens = pa.array(tokens)
        self.byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self.pairs = PairTable(ranks)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        pieces_by_text = [
            pa.array(pieces, pa.binary()) for pieces in self.splitter.split(texts)
        ]
        pieces = pa.concat_arrays(pieces_by_text).dictionary_encode()
        ids = self._encode_pieces(pieces.dictionary).take(pieces.indices)
        piece_offsets = np.append(
            0, np.cumsum([len(pieces) for pieces in pieces_by_text])
        )
        return pa.ListArray.from_arrays(ids.offsets.take(piece_offsets), ids.values)

    def _encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        """Encode pieces into a buffer with one slot per byte, writing each piece's ids at the start of its range."""
        sizes = lengths(pieces)
        starts = start_offsets(sizes)
        symbols = self.byte_ids[flat_bytes(pieces)]
        buffer = np.full(len(symbols), _NO_RANK, np.int32)

        vocab_ids = pc.index_in(pieces, self.tokens).fill_null(-1).to_numpy()
        buffer[starts[vocab_ids >= 0]] = vocab_ids[vocab_ids >= 0]
        buckets = np.where(vocab_ids >= 0, -1, np.searchsorted(_BUCKET_WIDTHS, sizes))
        for bucket, width in enumerate(_BUCKET_WIDTHS):
            piece_indices = np.flatnonzero(buckets == bucket)
            in_bounds = np.arange(width) < sizes[piece_indices, None]
            positions = (starts[piece_indices, None] + np.arange(width))[in_bounds]
            matrix = np.full(in_bounds.shape, _NO_RANK, np.int32)
            matrix[in_bounds] = symbols[positions]
            buffer[positions] = self._merge_matrix(matrix)[in_bounds]
        for piece_index in np.flatnonzero(buckets == len(_BUCKET_WIDTHS)):
            merged = self._merge_long_row(
                symbols[starts[piece_index] : starts[piece_index] + sizes[piece_index]]
            )
            buffer[starts[piece_index] : starts[piece_index] + len(merged)] = merged

        filled = np.flatnonzero(buffer != _NO_RANK)
        return to_list_array(
            buffer[filled],
            np.searchsorted(filled, starts + sizes) - np.searchsorted(filled, starts),
        )

    def _merge_matrix(self, ids: np.ndarray) -> np.ndarray:
        """Apply BPE merges to all rows. Each pass merges every row's leftmost lowest-rank pair and drops one column.

        ``ranks[r, c]`` is the rank of the pair at columns ``c`` and ``c + 1``. Padding both sides gives every merge two
        neighbours, and only those two pairs are looked up again. Rows with no merges left are removed from the matrix.
        """
        result = np.full_like(ids, _NO_RANK)
        active_rows = np.arange(len(ids))
        ids = np.pad(ids, ((0, 0), (1, 1)), constant_values=_NO_RANK)
        ranks = self.pairs.ranks(ids[:, :-1], ids[:, 1:])
        while len(active_rows):
            pos = ranks.argmin(axis=1)
            min_rank = ranks[np.arange(len(pos)), pos]
            can_merge = min_rank != _NO_RANK
            result[active_rows[~can_merge], : ids.shape[1] - 2] = ids[~can_merge, 1:-1]
            active_rows, ids, ranks, pos, min_rank = (
                arr[can_merge] for arr in (active_rows, ids, ranks, pos, min_rank)
            )

            is_prefix = np.arange(ids.shape[1] - 1) < pos[:, None]
            ids = np.where(is_prefix, ids[:, :-1], ids[:, 1:])
            ranks = np.where(is_prefix[:, :-1], ranks[:, :-1], ranks[:, 1:])
            rows = np.arange(len(pos))
            ids[rows, pos] = min_rank
            ranks[rows, pos - 1] = self.pairs.ranks(ids[rows, pos - 1], min_rank)
            ranks[rows, pos] = self.pairs.ranks(min_rank, ids[rows, pos + 1])
        return result

    def _merge_long_row(self, symbols: np.ndarray) -> np.ndarray:
        """Apply BPE merges to a piece too long for any bucket, where one merge per pass would take quadratic time.

        Each pass merges the lowest-rank pairs from left to right, stopping after the first merge that creates a pair
        with an even lower rank. This gives the same result as merging one pair per pass.
        """
        ids = np.pad(symbols, 1, constant_values=_NO_RANK)
        ranks = self.pairs.ranks(ids[:-1], ids[1:])
        while (min_rank := ranks.min()) != _NO_RANK:
            pos = np.flatnonzero(ranks == min_rank)
            overlap_starts = np.maximum.accumulate(
                np.where(np.diff(pos, prepend=-1) > 1, pos, 0)
            )
            pos = pos[(pos - overlap_starts) % 2 == 0]
            merged = np.full(len(pos), min_rank)
            left_ranks = self.pairs.ranks(
                np.where(np.diff(pos, prepend=-2) == 2, min_rank, ids[pos - 1]), merged
            )
            right_ranks = self.pairs.ranks(merged, ids[pos + 2])
            n_merges = (
                np.append(np.minimum(left_ranks, right_ranks) < min_rank, True).argmax()
                + 1
            )
            pos = pos[:n_merges]
            ids[pos] = min_rank
            ranks[pos + 1] = right_ranks[:n_merges]
            ranks[pos - 1] = left_ranks[:n_merges]
            ids = np.delete(ids, pos + 1)
            ranks = np.delete(ranks, pos)
        return ids[1:-1]
