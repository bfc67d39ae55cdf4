"""Task-level logic for :mod:`suffix_dedup`: sort suffixes into runs, and merge runs to find repeats.

A **window** is a substring of the minimum repeat length. Sorting one suffix per window would shuffle the corpus size
times the window length, so each window selects an **anchor** (a minimizer): the position among its first ``stride``
whose next eight bytes have the lowest hash. The anchor depends only on the window's content, so equal windows have it
at the same offset, and adjacent windows usually share it. Only suffixes starting at anchors are sorted. Each is
truncated at the end of its last window and stored with its **lead**, the bytes from the start of its first window up
to the anchor. The lead and the suffix together form a **segment**.

Two windows that start ``shift`` bytes before their anchors are equal if and only if their leads end in the same
``shift`` bytes and their suffixes match on the rest. The suffixes therefore share a prefix of at least
``window - stride + 1`` bytes, the **core**, and sort together. To handle skew, segments whose core is too frequent for
one task are split again with a shorter stride, which gives longer, more selective cores.
"""

from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import chain, compress, pairwise
from zlib import crc32

import numpy as np
import zstandard

from pagelift.llm.batches import slice_by_size, start_offsets
from pagelift.llm.sorted_runs import compute_lcps, front_code, front_decode, merge_runs

#: A range of bytes in a document.
SPAN_DTYPE = np.dtype(
    [("id_key", "<i8"), ("text_key", "<i8"), ("start", "<i4"), ("end", "<i4")]
)
# Metadata shuffled with each suffix. ``size`` and ``lcp`` include the leading level byte.
_ENTRY_DTYPE = np.dtype(
    [
        ("id_key", "<i8"),
        ("text_key", "<i8"),
        ("anchor", "<i4"),
        ("lead", "<u2"),
        ("size", "<u2"),
        ("lcp", "<u2"),
    ]
)
MAX_WINDOW = 2**12
#: Approximate maximum size of the text chunks that callers should add to a run.
PIECE_BYTES = 2**16
_GRAM_BYTES = 8
_MIN_HOT_SAMPLES = 8


@dataclass(frozen=True)
class SortPlan:
    """Partitioning plan shared by all tasks. ``hot_cores`` and ``splitters`` affect load balance but not the result.

    Suffixes, cores and splitters are prefixed with a level byte, the index of their stride in :attr:`strides`.
    Splitters are cores, so suffixes with the same core always fall in the same range. Ranges too large for a single
    merge are split into ``shares`` sub-partitions.
    """

    window: int
    hot_cores: frozenset[bytes] = frozenset()
    splitters: tuple[bytes, ...] = ()
    shares: int = 1

    @classmethod
    def fit(
        cls, window: int, samples: Sequence[bytes], num_ranges: int, shares: int = 1
    ) -> "SortPlan":
        """Fit a plan with up to ``num_ranges`` equal-sized ranges from uniform samples at least one window long."""
        plan = cls(window, shares=shares)
        cores = plan._sorted_cores(samples)
        for level in range(len(plan.strides) - 1):
            hot_threshold = max(
                _MIN_HOT_SAMPLES, len(cores) // (2 * num_ranges * shares)
            )
            if hot_cores := {
                core
                for core, count in Counter(cores).items()
                if count > hot_threshold and core[0] == level
            }:
                plan = replace(plan, hot_cores=plan.hot_cores | hot_cores)
                cores = plan._sorted_cores(samples)
        quantiles = {
            cores[len(cores) * range_id // num_ranges]
            for range_id in range(1, num_ranges)
            if cores
        }
        return replace(plan, splitters=tuple(sorted(quantiles)))

    @property
    def strides(self) -> list[int]:
        max_stride = min(self.window * 2 // 3, self.window - _GRAM_BYTES + 1)
        return sorted({max(1, max_stride), max(1, max_stride // 8), 1}, reverse=True)

    @property
    def core_sizes(self) -> list[int]:
        """The core size at each level, including the level byte."""
        return [self.window - stride + 2 for stride in self.strides]

    def _sorted_cores(self, samples: Sequence[bytes]) -> list[bytes]:
        run, core_sizes = RunBuffer(self), self.core_sizes
        for sample_slice in slice_by_size(
            np.array([len(sample) for sample in samples], np.int64), PIECE_BYTES
        ):
            run.add(
                samples[sample_slice], np.zeros(len(samples[sample_slice]), SPAN_DTYPE)
            )
        return sorted(suffix[: core_sizes[suffix[0]]] for suffix in run.suffixes)


class RunBuffer:
    """Buffers suffixes to be sorted and shuffled as a single run.

    The merge needs only two copies of a segment to detect a repeat. Further copies are resolved locally, so
    duplicate documents and periodic texts add almost nothing to the shuffle.
    """

    def __init__(self, plan: SortPlan):
        self.plan = plan
        self.suffixes: list[bytes] = []
        self._leads: list[bytes] = []
        self._spans = [np.empty(0, SPAN_DTYPE)]
        self._settled = [np.empty(0, SPAN_DTYPE)]
        self._copies: list[dict[bytes, int]] = [{} for _ in plan.strides]

    def __len__(self) -> int:
        """Return the number of distinct buffered segments, which determines memory usage."""
        return sum(map(len, self._copies))

    def add(self, texts: Sequence[bytes], spans: np.ndarray, level: int = 0) -> None:
        """Add every window of ``texts``, located at ``spans``. Each text must be at least one window long."""
        segments, spans, lead_sizes = _split_segments(
            texts, spans, self.plan.window, self.plan.strides[level]
        )
        segment_counts = self._copies[level]
        hot_cores = self.plan.hot_cores
        level_byte = bytes([level])
        core_size = self.plan.core_sizes[level]
        is_resolved, is_hot = np.zeros((2, len(segments)), bool)
        for i, (segment, lead_size) in enumerate(zip(segments, lead_sizes)):
            segment_counts[segment] = count = segment_counts.get(segment, 0) + 1
            if count > 2:
                is_resolved[i] = True
            elif (suffix := level_byte + segment[lead_size:])[:core_size] in hot_cores:
                is_hot[i] = True
            else:
                self.suffixes.append(suffix)
                self._leads.append(segment[:lead_size])
        self._spans.append(spans[~is_resolved & ~is_hot])
        self._settled.append(_merge_adjacent_spans(spans[is_resolved]))
        if is_hot.any():
            self.add(list(compress(segments, is_hot)), spans[is_hot], level + 1)

    def settled(self) -> np.ndarray:
        """Return the spans already resolved as repeats."""
        return np.unique(np.concatenate(self._settled))

    def blocks(self) -> Iterator[tuple[int, bytes]]:
        """Sort the run, partition it on the splitters and yield (range ID, front-coded and compressed block) pairs."""
        order = sorted(range(len(self.suffixes)), key=self.suffixes.__getitem__)
        suffixes = [self.suffixes[i] for i in order]
        leads = [self._leads[i] for i in order]
        spans = np.concatenate(self._spans)[order]
        bounds = [
            0,
            *(bisect_left(suffixes, splitter) for splitter in self.plan.splitters),
            len(suffixes),
        ]
        for range_id, range_slice in enumerate(map(slice, bounds, bounds[1:])):
            if range_slice.start < range_slice.stop:
                yield range_id, _pack_block(
                    suffixes[range_slice], leads[range_slice], spans[range_slice]
                )


def repartition_blocks(
    blocks: Sequence[bytes], window: int, shares: int
) -> tuple[list[tuple[int, bytes]], np.ndarray]:
    """Merge a subset of a range's blocks and hash-partition the result by core into (sub-partition, block) pairs.

    Also returns the spans of each segment's third and later copies, which are resolved locally as in :class:`RunBuffer`.
    """
    entries, suffixes, leads, _ = _merge(blocks)
    core_sizes = SortPlan(window).core_sizes
    segment_counts = Counter()
    subpartitions = defaultdict(list)
    for i, (lead, suffix) in enumerate(zip(leads, suffixes)):
        segment_counts[lead, suffix] += 1
        subpartitions[
            (
                crc32(suffix[: core_sizes[suffix[0]]]) % shares
                if segment_counts[lead, suffix] <= 2
                else None
            )
        ].append(i)
    spans = _spans(
        entries,
        entries["anchor"] - entries["lead"],
        entries["anchor"] + entries["size"] - 1,
    )
    resolved_spans = spans[subpartitions.pop(None, [])]
    return [
        (
            subpartition,
            _pack_block(
                [suffixes[i] for i in indices],
                [leads[i] for i in indices],
                spans[indices],
            ),
        )
        for subpartition, indices in subpartitions.items()
    ], resolved_spans


def find_repeats_in_range(blocks: Sequence[bytes], window: int) -> np.ndarray:
    """Merge all blocks of a range or sub-partition and return one span per segment that has repeated windows."""
    entries, suffixes, leads, lcps = _merge(blocks)
    matches_prev_core = (
        lcps
        >= np.array(SortPlan(window).core_sizes)[[suffix[0] for suffix in suffixes]]
    )
    is_candidate = matches_prev_core | np.append(matches_prev_core[1:], False)
    reversed_leads = [lead[::-1] for lead in compress(leads, is_candidate.tolist())]
    min_shifts, max_shifts = _find_repeated_shifts(
        np.where(matches_prev_core, lcps - 1, 0)[is_candidate], reversed_leads, window
    )
    candidates = entries[is_candidate]
    return _spans(
        candidates,
        candidates["anchor"] - max_shifts,
        candidates["anchor"] - min_shifts + window,
    )[max_shifts >= 0]


def _merge(
    blocks: Sequence[bytes],
) -> tuple[np.ndarray, list[bytes], list[bytes], np.ndarray]:
    """Merge blocks into sorted entries, suffixes, leads and LCPs. The result is independent of the block order."""
    entries, suffixes, leads = zip(*map(_unpack_block, sorted(blocks)))
    run_sizes = [len(run) for run in entries]
    entries, suffixes, leads = (
        np.concatenate(entries),
        list(chain(*suffixes)),
        list(chain(*leads)),
    )
    order, lcps = merge_runs(suffixes, entries["lcp"].tolist(), run_sizes)
    return (
        entries[order],
        [suffixes[i] for i in order],
        [leads[i] for i in order],
        np.array(lcps),
    )


def _spans(entries: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return np.asarray(
        np.rec.fromarrays(
            [entries["id_key"], entries["text_key"], starts, ends], SPAN_DTYPE
        )
    )


def _find_repeated_shifts(
    lcps: np.ndarray, reversed_leads: list[bytes], window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimum and maximum shift at which each sorted suffix has a repeated window, or -1 if it has none.

    At each shift, the LCPs partition the sorted suffixes into equivalence classes that match on the part of the window
    after the anchor, and the sorted ``reversed_leads`` into classes that match on the part before it.
    """
    count = len(reversed_leads)
    lead_order = sorted(range(count), key=reversed_leads.__getitem__)
    lead_lcps = compute_lcps([reversed_leads[i] for i in lead_order])
    lead_ranks = np.argsort(lead_order)
    min_shifts, max_shifts = np.full((2, count), -1)
    for shift in range(lead_lcps.max(initial=0) + 1):
        class_ids = (
            np.cumsum(lcps < window - shift) * (count + 1)
            + np.cumsum(lead_lcps < shift)[lead_ranks]
        )
        order = np.argsort(class_ids, kind="stable")
        duplicate_positions = np.flatnonzero(np.diff(class_ids[order]) == 0)
        repeated = order[np.append(duplicate_positions, duplicate_positions + 1)]
        min_shifts[repeated[max_shifts[repeated] < 0]] = shift
        max_shifts[repeated] = shift
    return min_shifts, max_shifts


def _split_segments(
    texts: Sequence[bytes], spans: np.ndarray, window: int, stride: int
) -> tuple[list[bytes], np.ndarray, list[int]]:
    """Group consecutive windows that share an anchor into segments and return their bytes, spans and lead sizes."""
    sizes = np.array([len(text) for text in texts], np.int64)
    text_starts = start_offsets(sizes)
    total_bytes = sizes.sum()
    data = b"".join([*texts, bytes(_GRAM_BYTES)])

    # Pack the hash into the high 32 bits and the position into the low 32, so a sliding minimum breaks ties to the left.
    anchors = np.ndarray(total_bytes, "<u8", data, strides=(1,)) * np.uint64(
        0x9E3779B97F4A7C15
    )
    anchors.view("<u4")[::2] = np.arange(total_bytes)
    width = 1
    while step := min(width, stride - width):
        anchors = np.minimum(anchors[:-step], anchors[step:])
        width += step

    starts = np.union1d(np.flatnonzero(anchors[1:] != anchors[:-1]) + 1, text_starts)
    text_indices = np.searchsorted(text_starts, starts, "right") - 1
    ends = np.minimum(
        np.append(starts[1:], total_bytes) + window - 1,
        (text_starts + sizes)[text_indices],
    )
    starts, ends, text_indices = (
        array[ends - starts >= window] for array in (starts, ends, text_indices)
    )

    segment_spans = spans[text_indices]
    segment_spans["start"] += starts - text_starts[text_indices]
    segment_spans["end"] = segment_spans["start"] + ends - starts
    segments = [data[start:end] for start, end in zip(starts.tolist(), ends.tolist())]
    return (
        segments,
        segment_spans,
        (anchors[starts].astype(np.uint32) - starts).tolist(),
    )


def _merge_adjacent_spans(spans: np.ndarray) -> np.ndarray:
    """Merge each span into the previous one if it extends it without a gap in the same document."""
    previous, current = spans[:-1], spans[1:]
    is_boundary = np.ones(len(spans) + 1, bool)
    is_boundary[1:-1] = ~(
        (previous["id_key"] == current["id_key"])
        & (previous["text_key"] == current["text_key"])
        & (previous["start"] <= current["start"])
        & (current["start"] <= previous["end"])
        & (previous["end"] <= current["end"])
    )
    merged = spans[is_boundary[:-1]]
    merged["end"] = spans["end"][is_boundary[1:]]
    return merged


def _pack_block(suffixes: list[bytes], leads: list[bytes], spans: np.ndarray) -> bytes:
    """Serialize and compress a block: the entry count, entries split into byte planes, leads and front-coded suffixes."""
    entries = np.empty(len(suffixes), _ENTRY_DTYPE)
    entries["id_key"], entries["text_key"] = spans["id_key"], spans["text_key"]
    entries["lead"], entries["size"] = list(map(len, leads)), list(map(len, suffixes))
    entries["anchor"], entries["lcp"] = spans["start"] + entries["lead"], compute_lcps(
        suffixes
    )
    byte_planes = entries.view(np.uint8).reshape(len(entries), -1).T.tobytes()
    encoded_suffixes = front_code(suffixes, entries["lcp"].tolist())
    return zstandard.compress(
        b"".join(
            [len(entries).to_bytes(4, "little"), byte_planes, *leads, encoded_suffixes]
        ),
        1,
    )


def _unpack_block(block: bytes) -> tuple[np.ndarray, list[bytes], list[bytes]]:
    """Decompress and deserialize a block into its entries, suffixes and leads."""
    data = zstandard.decompress(block)
    count = int.from_bytes(data[:4], "little")
    byte_planes = np.frombuffer(data, np.uint8, count * _ENTRY_DTYPE.itemsize, 4)
    entries = byte_planes.reshape(-1, count).T.copy().view(_ENTRY_DTYPE).ravel()
    lead_offsets = np.cumsum(np.append(4 + len(byte_planes), entries["lead"])).tolist()
    suffixes = front_decode(
        data[lead_offsets[-1] :], entries["lcp"].tolist(), entries["size"].tolist()
    )
    return entries, suffixes, [data[start:end] for start, end in pairwise(lead_offsets)]
