"""Compress vectors to one byte per subvector, using product quantisation in exact integer arithmetic.

Each task sorts its own subvectors into blocks, which are staged once. Each k-means iteration reads the blocks and emits
only per-centroid counts and sums, so vectors are never shuffled and the result is independent of partitioning.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, expr, forall

from pagelift.llm.batches import (
    ddl_to_arrow_schema,
    to_list_array,
    flat_bytes,
    lengths,
    slice_by_size,
    with_arrow_columns,
)
from pagelift.llm.hilbert_blocks import MAX_COMPONENT, Block, split_into_blocks
from pagelift.storage import stage

#: Total number of vector components that a task sorts at a time. Larger runs give blocks tighter bounding boxes.
RUN_SIZE = 2**22

_BLOCK_SCHEMA = "part int, size int, points array<long>, low array<long>, high array<long>, sums array<long>"
_TOTALS_SCHEMA = "place int, high long, low long"


@dataclass(frozen=True)
class Codebooks:
    """Product quantisation codebooks, with ``entries`` indexed by (subvector, centroid, dimension).

    A component ``x`` is represented as the integer ``floor(scale * x)``.
    """

    entries: np.ndarray
    scale: int

    def spelt(self) -> str:
        """Serialise all centroid components, in order, as comma-separated decimal integers."""
        return ",".join(map(str, self.entries.ravel().tolist()))

    def parts_of(self, vectors: pa.ListArray) -> np.ndarray:
        """Split vectors into scaled integer subvectors, indexed by (subvector, vector, dimension)."""
        return _split_subvectors(
            vectors, len(self.entries), self.entries.shape[2], self.scale
        )


def train(
    vectors: DataFrame,
    parts: int = 4,
    entries: int = 256,
    iterations: int = 4,
    scale: int = 1024,
) -> Codebooks:
    """Fit a k-means codebook to each of ``parts`` equal-length subvectors of ``embedding``, using all rows.

    Centroids are initialised from the ``entries`` rows with the smallest ``vec_id``, or all rows if there are fewer.
    Null ids sort last, and ties are broken by vector. Each iteration assigns every subvector to its nearest centroid
    (lowest index on ties), then moves the centroid of each non-empty cluster to the floor of the cluster's mean.

    Vectors that are null or have a null or non-finite component are excluded. The rest are zero-padded to the maximum
    length, rounded up to a multiple of ``parts``. Duplicate rows each count, other columns are ignored, and empty input
    gives empty codebooks. The job fails if a scaled component exceeds ``2**55`` in magnitude.
    """
    if parts < 1 or not 1 <= entries <= 256:
        raise ValueError("parts must be positive, and entries between 1 and 256.")
    valid_vectors = _filter_finite_vectors(vectors.select("vec_id", "embedding"))
    observation = Observation()
    observed_vectors = valid_vectors.observe(
        observation, F.max(F.size("embedding")).alias("longest")
    )
    seeds = (
        observed_vectors.orderBy(asc_nulls_last("vec_id"), "embedding")
        .limit(entries)
        .toArrow()
    )
    if not len(seeds):
        return Codebooks(np.zeros((parts, 0, 0), np.int64), scale)

    sub_dim = -(-observation.get["longest"] // parts)
    codebooks = Codebooks(
        _split_subvectors(seeds["embedding"].combine_chunks(), parts, sub_dim, scale),
        scale,
    )
    blocks = stage(_build_blocks(valid_vectors.select("embedding"), codebooks))
    for _ in range(iterations):
        codebooks = Codebooks(_update_centroids(blocks, codebooks.entries), scale)
    return codebooks


def encode(vectors: DataFrame, codebooks: Codebooks) -> DataFrame:
    """Quantise ``embedding``, adding ``code`` and the squared reconstruction ``error``. No shuffle.

    The code has one byte per subvector: the index of its nearest centroid (lowest index on ties). Rows that
    :func:`train` excludes are dropped, and duplicate rows are kept. Existing columns with the output names are
    overwritten, and empty input gives empty output. The job fails if a vector has more dimensions than the codebooks
    cover, or if its error overflows a long.
    """

    def quantise(batch: pa.ListArray) -> list:
        codes = np.empty((len(batch), len(codebooks.entries)), np.uint8)
        errors = np.zeros(len(batch), object)
        for part, (points, entries) in enumerate(
            zip(codebooks.parts_of(batch), codebooks.entries)
        ):
            order, blocks = split_into_blocks(points)
            centroid_ids, distances = map(
                np.concatenate, zip(*(block.nearest(entries) for block in blocks))
            )
            codes[order, part] = centroid_ids
            errors[order] += distances.astype(object)
        return [list(map(bytes, codes)), errors.tolist()]

    return with_arrow_columns(
        _filter_finite_vectors(vectors),
        [col("embedding")],
        "code binary, error long",
        quantise,
        RUN_SIZE,
    )


def decode(rows: DataFrame, codebooks: Codebooks) -> DataFrame:
    """Add ``decoded``, the vector reconstructed from ``code``, or null if it is null or invalid for these codebooks."""
    parts, entries, sub_dim = codebooks.entries.shape

    def reconstruct(codes: pa.Array) -> list:
        is_valid = lengths(codes) == parts
        centroid_ids = flat_bytes(codes.filter(is_valid)).reshape(-1, parts)
        is_valid[is_valid] = in_range = (centroid_ids < entries).all(axis=1)
        components = (
            codebooks.entries[np.arange(parts), centroid_ids[in_range]].ravel()
            / codebooks.scale
        )
        return [
            pc.if_else(
                is_valid, to_list_array(components, is_valid * parts * sub_dim), None
            )
        ]

    return with_arrow_columns(rows, [col("code")], "decoded array<double>", reconstruct)


def _filter_finite_vectors(vectors: DataFrame) -> DataFrame:
    # Spark orders NaN above infinity, so this comparison also rejects NaN.
    return vectors.where(
        forall("embedding", lambda component: F.abs(component) < float("inf"))
    )


def _split_subvectors(
    vectors: pa.ListArray, parts: int, sub_dim: int, scale: int
) -> np.ndarray:
    sizes = lengths(vectors)
    scaled = np.floor(vectors.flatten().to_numpy().astype(float) * scale)
    if sizes.max() > parts * sub_dim:
        raise ValueError(
            f"A vector has {sizes.max()} components, but the codebooks cover {parts * sub_dim}."
        )
    if np.abs(scaled).max(initial=0) > MAX_COMPONENT:
        raise ValueError(
            f"A component is too large for exact sums at the scale {scale}."
        )
    padded = np.zeros((len(vectors), parts * sub_dim), np.int64)
    padded[np.arange(parts * sub_dim) < sizes[:, None]] = scaled
    return padded.reshape(len(vectors), parts, sub_dim).swapaxes(0, 1)


def _build_blocks(vectors: DataFrame, codebooks: Codebooks) -> DataFrame:
    """Group subvectors into blocks and return one row per :class:`Block`, with its ``part`` and ``size``."""
    arrow_schema = ddl_to_arrow_schema(_BLOCK_SCHEMA)

    def split_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in _runs(batch["embedding"] for batch in batches):
            for part, points in enumerate(codebooks.parts_of(run)):
                _, blocks = split_into_blocks(points)
                rows = [
                    (part, len(block.points), *(array.ravel() for array in block))
                    for block in blocks
                ]
                yield pa.record_batch(list(map(list, zip(*rows))), arrow_schema)

    return vectors.mapInArrow(split_partition, _BLOCK_SCHEMA)


def _runs(batches: Iterator[pa.ListArray]) -> Iterator[pa.ListArray]:
    """Rebatch vectors into runs of about :data:`RUN_SIZE` components, regardless of Spark's batch size."""
    buffer, buffer_size = [], 0
    for chunk in (
        batch[span]
        for batch in batches
        for span in slice_by_size(lengths(batch), RUN_SIZE // 4)
    ):
        buffer.append(chunk)
        buffer_size += lengths(chunk).sum() + len(chunk)
        if buffer_size >= RUN_SIZE:
            yield pa.concat_arrays(buffer)
            buffer, buffer_size = [], 0
    if buffer:
        yield pa.concat_arrays(buffer)


def _update_centroids(blocks: DataFrame, entries: np.ndarray) -> np.ndarray:
    """Run one k-means iteration and return the updated centroids.

    Totals are accumulated in separate high and low halves, so they stay exact for any number of vectors. Each task's
    output and the collected result have at most one row per centroid count and one per centroid component.
    """
    sub_dim = entries.shape[2]
    arrow_schema = ddl_to_arrow_schema(_TOTALS_SCHEMA)
    shape = (*entries.shape[:2], 1 + sub_dim)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        high, low = np.zeros((2, *shape), np.int64)
        for batch in batches:
            for part, size, points, *stats in zip(
                *(column.to_numpy(zero_copy_only=False) for column in batch.columns)
            ):
                centroid_ids, totals = Block(
                    points.reshape(size, sub_dim), *stats
                ).totals(entries[part])
                high[part, centroid_ids] += totals >> 32
                low[part, centroid_ids] += totals & 2**32 - 1
        flat_indices = np.flatnonzero(high | low)
        yield pa.record_batch(
            [flat_indices, high.take(flat_indices), low.take(flat_indices)],
            arrow_schema,
        )

    total = expr(f"sum(CAST(high AS decimal(20)) * {2**32} + low)")
    flat_indices, sums = (
        blocks.mapInArrow(sum_partition, _TOTALS_SCHEMA)
        .groupBy("place")
        .agg(total)
        .toArrow()
        .columns
    )
    totals = np.zeros(shape, object)
    totals.put(
        flat_indices.to_numpy(),
        np.array([int(value) for value in sums.to_pylist()], object),
    )
    counts = totals[..., :1]
    return np.where(
        counts > 0, totals[..., 1:] // np.maximum(counts, 1), entries
    ).astype(np.int64)
