"""Content-defined chunking with a rolling hash, and re-encoding of tokens at chunk boundaries."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from pagelift.llm.batches import flat_bytes, lengths, start_offsets
from pagelift.llm.word_bpe import WordBpe

#: Below this size, looking up a chunk and re-encoding its boundaries costs more than encoding it directly.
MIN_CHUNK_BYTES = 64

# Gear hash: each byte shifts the hash left and adds its table value, so only the last 32 bytes affect the result.
_WINDOW = 32
_GEAR = np.array(
    [xxhash.xxh32_intdigest(bytes([byte])) for byte in range(256)], np.uint32
)
_HASH_BATCH_SIZE = 2**16
# Truncating a text can change only its last two pieces, e.g. a truncated ``'re`` splits into ``'`` and ``r``.
_UNSTABLE_PIECES = 2


class Chunks(NamedTuple):
    """Each chunk's row, its byte offset in that row's text, and its size."""

    rows: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray


def split_into_chunks(texts: pa.Array, mean_bytes: int) -> Chunks:
    """Return the chunks of at least :data:`MIN_CHUNK_BYTES` bytes. Texts may be split at any character boundary.

    Each boundary depends only on the 96 bytes up to it, so a passage is chunked the same way wherever it occurs.
    """
    data = flat_bytes(texts)
    text_starts = start_offsets(lengths(texts))
    candidates = _find_candidate_boundaries(data, mean_bytes)
    candidates = candidates[
        candidates - text_starts[np.searchsorted(text_starts, candidates, "right") - 1]
        >= _WINDOW
    ]
    candidates = np.union1d(candidates[data[candidates] >> 6 != 2], text_starts)
    boundaries = np.union1d(
        candidates[np.diff(candidates, prepend=0) >= MIN_CHUNK_BYTES], text_starts
    )
    sizes = np.diff(boundaries, append=len(data))
    boundaries = boundaries[sizes >= MIN_CHUNK_BYTES]
    sizes = sizes[sizes >= MIN_CHUNK_BYTES]
    rows = np.searchsorted(text_starts, boundaries, "right") - 1
    return Chunks(rows, boundaries - text_starts[rows], sizes)


def reencode_boundaries(
    model: WordBpe, text: np.ndarray, draft_ids: np.ndarray, boundaries: np.ndarray
) -> np.ndarray:
    """Return the token ids of ``text`` by correcting ``draft_ids`` at segment boundaries.

    ``draft_ids`` concatenates separately encoded segments, which start at the token indices in ``boundaries``. A window
    around each boundary is re-encoded, starting from the last position the split cannot have affected. The window grows
    until its last two pieces, past the boundary, match the draft. Both encodings then start a piece at the same offset,
    and since no piece depends on the preceding text, the draft is correct from there to the next window.
    """
    piece_offsets = np.append(0, np.flatnonzero(model.ends_piece[draft_ids]) + 1)
    n_pieces = len(piece_offsets) - 1
    cumulative_bytes = np.append(0, np.cumsum(model.token_bytes[draft_ids]))
    # Tokens cover every byte except spaces, so locate each space by the number of non-space bytes before it.
    space_offsets = np.flatnonzero(text == ord(" "))
    space_offsets -= np.arange(len(space_offsets))

    def to_byte_offsets(pieces: np.ndarray) -> np.ndarray:
        return cumulative_bytes[piece_offsets[pieces]] + np.searchsorted(
            space_offsets, cumulative_bytes[piece_offsets[pieces]]
        )

    def tail_matches_draft(ids: np.ndarray, stop: int) -> bool:
        tail = draft_ids[piece_offsets[stop - _UNSTABLE_PIECES] : piece_offsets[stop]]
        return (
            np.array_equal(ids[-len(tail) :], tail)
            and model.ends_piece[ids[-len(tail) - 1]]
        )

    boundary_pieces = np.unique(np.searchsorted(piece_offsets, boundaries))
    first_pieces = np.maximum(boundary_pieces - _UNSTABLE_PIECES, 0)
    lookahead = np.full(len(boundary_pieces), _UNSTABLE_PIECES + 1)
    while True:
        ends = np.maximum.accumulate(np.minimum(boundary_pieces + lookahead, n_pieces))
        is_window_start = np.append(True, first_pieces[1:] > ends[:-1])
        starts, stops = (
            first_pieces[is_window_start],
            ends[np.append(is_window_start[1:], True)],
        )
        windows = [
            text[start:stop].tobytes()
            for start, stop in zip(to_byte_offsets(starts), to_byte_offsets(stops))
        ]
        reencoded = model.encode(pa.array(windows, pa.large_string())).to_numpy(
            zero_copy_only=False
        )
        has_converged = np.array(
            [
                stop == n_pieces or tail_matches_draft(ids, stop)
                for ids, stop in zip(reencoded, stops)
            ]
        )
        if has_converged.all():
            break
        lookahead[~has_converged[np.cumsum(is_window_start) - 1]] *= 2

    segments = np.split(
        draft_ids, piece_offsets[np.column_stack([starts, stops]).ravel()]
    )
    segments[1::2] = reencoded
    return np.concatenate(segments)


def _find_candidate_boundaries(data: np.ndarray, mean_bytes: int) -> np.ndarray:
    """Return the offsets where the rolling hash is at or below a threshold, one per ``mean_bytes`` on average.

    The hash is computed by repeatedly doubling its window width.
    """
    candidates = [np.zeros(0, np.int64)]
    for start in range(_WINDOW, len(data), _HASH_BATCH_SIZE):
        hashes = _GEAR[data[start - _WINDOW : start + _HASH_BATCH_SIZE]]
        for width in (1, 2, 4, 8, 16):
            hashes[width:] += hashes[:-width] << width
        candidates.append(
            start + np.flatnonzero(hashes[_WINDOW:] <= (2**32 - 1) // mean_bytes)
        )
    return np.concatenate(candidates)
