"""Word hashing and batched Smith-Waterman alignment of word sequence pairs."""

import unicodedata
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from pagelift.llm.batches import lengths, start_offsets

MATCH, MISMATCH, GAP = 2, -1, -1
#: Sentinel for an item word that never matches.
BLANK = 0
_CELLS_PER_BATCH = 2**16
_CHARACTERS_AT_ONCE = 2**18
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Words(NamedTuple):
    """Flat arrays of the words in a batch of texts: row index, hash, and character offsets within the source text.

    A word is a run of letters, digits and marks, compared after case folding and compatibility normalization. In
    scripts written without spaces, each character is a separate word.
    """

    rows: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Tokenize texts in bounded chunks. A word that crosses a chunk boundary starts the next chunk."""
        strings = texts.to_pylist()
        text_starts = start_offsets(
            np.array([len(string) + 1 for string in strings], np.int64)
        )
        joined, chunk_results = " ".join(strings), []
        offset, chunk_size = 0, _CHARACTERS_AT_ONCE
        while not chunk_results or offset < len(joined):
            hashes, starts, ends = _tokenize_words(joined[offset : offset + chunk_size])
            is_complete = ends < chunk_size
            chunk_results.append(
                (
                    hashes[is_complete],
                    offset + starts[is_complete],
                    offset + ends[is_complete],
                )
            )
            step = chunk_size if is_complete.all() else int(starts[-1])
            offset = offset + step
            chunk_size = _CHARACTERS_AT_ONCE if step else 2 * chunk_size
        hashes, starts, ends = map(np.concatenate, zip(*chunk_results))
        rows = np.repeat(
            np.arange(len(strings)),
            np.diff(np.searchsorted(starts, text_starts), append=len(starts)),
        )
        return cls(rows, hashes, starts - text_starts[rows], ends - text_starts[rows])

    def grams(self, offsets: Sequence[int]) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and hash of each n-gram with the given word ``offsets`` that lies within one text."""
        hashes = hash_ngrams(self.hashes, offsets)
        indices = np.flatnonzero(self.rows[: len(hashes)] == self.rows[offsets[-1] :])
        return indices, hashes[indices]


class Sequences(NamedTuple):
    """Possibly overlapping slices of a shared array of word ``hashes``."""

    hashes: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, hash_lists: pa.ListArray) -> "Sequences":
        return cls(
            hash_lists.flatten().to_numpy(),
            start_offsets(lengths(hash_lists)),
            lengths(hash_lists),
        )

    def padded(self, indices: np.ndarray, pad_value: int) -> np.ndarray:
        columns = np.arange(self.sizes[indices].max())
        values = self.hashes.take(self.starts[indices, None] + columns, mode="clip")
        return np.where(columns < self.sizes[indices, None], values, pad_value)


def hash_ngrams(words: np.ndarray, offsets: Sequence[int]) -> np.ndarray:
    """Hash every complete n-gram formed by the words at the relative ``offsets``. The first offset must be 0."""
    count = max(0, len(words) - offsets[-1])
    hashes = words[:count]
    for shift in offsets[1:]:
        hashes = _mix_hashes(
            hashes.view(np.uint64) * _HASH_MULTIPLIER
            + words[shift : shift + count].view(np.uint64)
        )
    return hashes


def align(
    items: Sequences, passages: Sequences
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the best local alignment score and its passage word range for each item-passage pair."""
    scores, starts, stops = np.zeros((3, len(items.sizes)), np.int64)
    for pair_indices in _batch_pairs_by_size(items.sizes, passages.sizes):
        alignments = _smith_waterman(
            items.padded(pair_indices, BLANK), passages.padded(pair_indices, ~BLANK)
        )
        scores[pair_indices], starts[pair_indices], stops[pair_indices] = alignments
    return scores, starts, stops


def _tokenize_words(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the hash, start offset and end offset of each word."""
    code_points = np.frombuffer(f" {text} ".encode("utf-32-le"), "<u4").astype(np.intp)
    unique_points = np.flatnonzero(np.bincount(code_points))
    normalized = np.zeros(unique_points[-1] + 1, np.uint64)
    is_standalone = np.zeros(unique_points[-1] + 1, bool)
    normalized[unique_points], is_standalone[unique_points] = zip(
        *map(_classify, map(chr, unique_points))
    )

    is_word_char = (normalized > 0)[code_points]
    is_joinable = ((normalized > 0) & ~is_standalone)[code_points]
    same_word = is_joinable[1:] & is_joinable[:-1]
    starts = np.flatnonzero(is_word_char[1:] & ~same_word)
    ends = np.flatnonzero(is_word_char[:-1] & ~same_word)

    # Compute polynomial prefix hashes over the whole text, then rescale each word's hash to position zero.
    powers = np.cumprod(np.full(len(code_points), _HASH_MULTIPLIER))
    prefix_hashes = np.cumsum(normalized[code_points] * powers)
    hashes = (prefix_hashes[ends] - prefix_hashes[starts]) * powers[::-1][starts + 1]
    hashes *= np.uint64(pow(int(_HASH_MULTIPLIER), -len(code_points), 2**64))
    return _mix_hashes(hashes), starts, ends


def _classify(character: str) -> tuple[int, bool]:
    """Return a character's normalized code point (0 for a separator) and whether it is a standalone word."""
    if unicodedata.category(character)[0] not in "LMN":
        return 0, False
    return (
        ord(unicodedata.normalize("NFKC", character).casefold()[0]),
        unicodedata.east_asian_width(character) == "W",
    )


def _mix_hashes(hashes: np.ndarray) -> np.ndarray:
    return ((hashes ^ hashes >> 32) * _HASH_MULTIPLIER).view(np.int64)


def _batch_pairs_by_size(
    item_sizes: np.ndarray, passage_sizes: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield indices of non-empty pairs, batched by size to limit padding and keep score matrix rows in CPU cache."""
    buckets = np.frexp(passage_sizes)[1] * (item_sizes > 0)
    for bucket in np.unique(buckets[buckets > 0]).tolist():
        indices = np.flatnonzero(buckets == bucket)
        indices, batch_size = indices[np.argsort(item_sizes[indices])], max(
            1, _CELLS_PER_BATCH >> bucket
        )
        yield from (
            indices[start : start + batch_size]
            for start in range(0, len(indices), batch_size)
        )


def _smith_waterman(
    items: np.ndarray, passages: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fill all pairs' score matrices one item word at a time, and return each best score and its passage word range.

    Each cell packs its score into the high 32 bits and the alignment's start index in the passage into the low 32 bits.
    Gap scores along a row depend on each other, so they are computed with a single running maximum.
    """
    match = MATCH << 32
    mismatch = MISMATCH << 32
    gap = GAP << 32
    initial_row = np.arange(passages.shape[1] + 1)
    cells = np.tile(initial_row, (len(passages), 1))
    column_max = cells.copy()
    gap_penalties = initial_row * gap
    for word in items.T:
        diagonal = cells[:, :-1] + np.where(passages == word[:, None], match, mismatch)
        cells[:, 1:] = np.maximum(
            np.maximum(diagonal, cells[:, 1:] + gap), initial_row[1:]
        )
        cells = np.maximum.accumulate(cells - gap_penalties, axis=1) + gap_penalties
        np.maximum(column_max, cells, out=column_max)
    stops = (column_max >> 32).argmax(axis=1)
    best_cells = column_max[np.arange(len(column_max)), stops]
    return best_cells >> 32, best_cells & 2**32 - 1, stops
