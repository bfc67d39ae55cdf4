"""Minimal perfect hashing of strings using hash-and-displace, with vectorized construction and lookup.

A shard of ``n`` keys has ``n`` slots and ``n`` buckets. Each bucket stores one integer: a displacement that maps all
its keys to slots without collisions or, for a singleton bucket, the bitwise complement of its key's slot. A perfect
hash also maps unknown strings to slots, so the keys are stored in slot order and every lookup is verified against them.
"""

from itertools import count, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import pmod, xxhash64

from pagelift.llm.batches import lengths, start_offsets

# Matches the seed of Spark's ``xxhash64``, so that Spark and Python workers assign a key to the same shard.
_SPARK_SEED = 42
# SplitMix64 generator constants.
_STEP, _FIRST_MIX, _SECOND_MIX = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)


class Shard(NamedTuple):
    """Perfect hash for one shard. ``order`` holds the key indices in slot order.

    Keys whose hash collides with an earlier key's go in overflow slots at the end and have no bucket.
    """

    displacements: np.ndarray
    order: np.ndarray


def get_shard_id(key: Column, n_shards: Column) -> Column:
    """Return the ID of the shard in which :class:`ShardedHash` looks up ``key``."""
    return pmod(xxhash64(key), n_shards).cast("int")


def build_shard(keys: pa.Array) -> Shard:
    """Build a minimal perfect hash over distinct ``keys``, placing the largest buckets first while slots are free."""
    hashes, key_indices = np.unique(_hash_texts(keys), return_index=True)
    size = len(hashes)
    buckets = _hash_to_slots(hashes, 0, size)
    bucket_sizes = np.bincount(buckets, minlength=size)[buckets]
    displacements = np.zeros(size, np.int32)
    order = np.full(size, -1)
    for bucket_size in range(bucket_sizes.max(initial=0), 1, -1):
        members = np.flatnonzero(bucket_sizes == bucket_size)
        pending = members[np.argsort(buckets[members], kind="stable")].reshape(
            -1, bucket_size
        )
        for displacement in count(1):
            if not len(pending):
                break
            slots = _hash_to_slots(hashes[pending], displacement, size)
            is_first_occurrence = np.zeros(slots.shape, bool)
            is_first_occurrence.flat[np.unique(slots, return_index=True)[1]] = True
            collision_free = (is_first_occurrence & (order[slots] < 0)).all(axis=1)
            order[slots[collision_free]] = key_indices[pending[collision_free]]
            displacements[buckets[pending[collision_free, 0]]] = displacement
            pending = pending[~collision_free]

    free_slots = np.flatnonzero(order < 0)
    order[free_slots], displacements[buckets[bucket_sizes == 1]] = (
        key_indices[bucket_sizes == 1],
        ~free_slots,
    )
    return Shard(
        displacements, np.append(order, np.setdiff1d(np.arange(len(keys)), key_indices))
    )


class ShardedHash:
    """Concatenated shards that are all searched in one lookup. ``first_slots`` holds each shard's start offset.

    ``shards`` has one row for each of the ``n_shards`` that is non-empty, with columns ``shard``, ``displacements``
    and ``keys`` (in slot order).
    """

    def __init__(self, shards: pa.Table, n_shards: int):
        shards = shards.sort_by("shard")
        shard_ids = shards["shard"].to_numpy()
        displacements, keys = (
            shards[name].combine_chunks() for name in ("displacements", "keys")
        )
        self._buckets, slot_counts = np.zeros((2, n_shards), np.int64)
        self._buckets[shard_ids], slot_counts[shard_ids] = lengths(
            displacements
        ), lengths(keys)
        self._first_buckets = start_offsets(self._buckets)
        self.first_slots = start_offsets(slot_counts)
        self._displacements = displacements.flatten().to_numpy()
        self._keys = keys.flatten()
        overflow_ranges = map(
            range, self.first_slots + self._buckets, self.first_slots + slot_counts
        )
        self._unhashed = pa.array(
            [slot for slot_range in overflow_ranges for slot in slot_range], pa.int64()
        )

    def __len__(self) -> int:
        return len(self._keys)

    def find(self, texts: pa.Array) -> np.ndarray:
        """Return the slot of each text, or -1 if it is not a key."""
        hashes = _hash_texts(texts)
        shards = hashes.view(np.int64) % len(self._buckets)
        sizes = np.maximum(self._buckets[shards], 1)
        entries = self._displacements.take(
            self._first_buckets[shards] + _hash_to_slots(hashes, 0, sizes), mode="clip"
        )
        slots = self.first_slots[shards] + np.where(
            entries < 0, ~entries, _hash_to_slots(hashes, entries, sizes)
        )
        slots = np.minimum(slots, len(self) - 1)
        fallback_slots = self._unhashed.take(
            pc.index_in(texts, self._keys.take(self._unhashed))
        ).fill_null(-1)
        return pc.if_else(
            pc.equal(self._keys.take(slots), texts), slots, fallback_slots
        ).to_numpy()


def _hash_texts(texts: pa.Array) -> np.ndarray:
    encoded = texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh64_intdigest, encoded, repeat(_SPARK_SEED)), np.uint64, len(texts)
    )


def _hash_to_slots(
    hashes: np.ndarray, displacement: int | np.ndarray, size: int | np.ndarray
) -> np.ndarray:
    """Map each hash to an index in ``[0, size)``. Each displacement gives an independent mapping."""
    mixed = hashes + np.atleast_1d(displacement).astype(np.uint64) * _STEP
    mixed = (mixed ^ mixed >> 30) * _FIRST_MIX
    mixed = (mixed ^ mixed >> 27) * _SECOND_MIX
    return (mixed >> 32).astype(np.int64) * size >> 32
