"""Join sparse results back onto a corpus without shuffling the texts of all the unmatched rows."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    count,
    isnotnull,
    lit,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from pagelift.operators import joins
from pagelift.storage import checkpoint, stage

#: Maximum number of (word index, bitmask) rows in the Bloom filter, regardless of the size of ``findings``.
SIEVE_WORDS = 2**19
#: Above this load, the Bloom filter's false positive rate is too high to justify a second scan.
KEYS_PER_WORD = 16
_BITS_PER_KEY = 3


def attach_sparse(
    rows: DataFrame, findings: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Return the same rows as :func:`joins.attach`, optimized for when few ``rows`` have a match in ``findings``.

    If ``findings`` is too large to broadcast, its join keys are added to a bounded-size Bloom filter, stored as a
    table of 64-bit words. Only rows that pass the filter are shuffled, since the rest cannot match. ``keys`` must
    have the same types on both sides.
    """
    lookup = joins.Lookup.of(findings, stage, findings=count("*"))
    if (
        lookup.size_bytes <= joins.BROADCAST_BYTES
        or lookup.observed["findings"] > SIEVE_WORDS * KEYS_PER_WORD
    ):
        return joins.attach(rows, lookup, keys, how)

    word_index, mask = _bloom_filter_position(keys)
    joinable = reduce(lambda df, key: df.where(isnotnull(key)), keys, lookup.rows)
    bloom_filter = checkpoint(
        joinable.groupBy(word_index.alias("sieve_word")).agg(
            bit_or(mask).alias("sieve_bits")
        )
    )
    may_match = (word_index == col("sieve_word")) & (
        mask.bitwiseAND(col("sieve_bits")) == mask
    )
    joined = joins.attach(
        checkpoint(rows.join(broadcast(bloom_filter), may_match, "left_semi")),
        lookup,
        keys,
        how,
    )
    if how in ("inner", "left_semi"):
        return joined
    return joined.unionByName(
        rows.join(broadcast(bloom_filter), may_match, "left_anti"),
        allowMissingColumns=True,
    )


def _bloom_filter_position(keys: Sequence[str]) -> tuple[Column, Column]:
    """Return a join key's word index and bitmask. The index and each bit come from different parts of its hash."""
    key_hash = xxhash64(*keys)
    positions = (
        shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(_BITS_PER_KEY)
    )
    bits = (
        call_function("shiftleft", lit(1).cast("long"), position)
        for position in positions
    )
    word_index = shiftrightunsigned(key_hash, 6 * _BITS_PER_KEY) % SIEVE_WORDS
    return word_index, reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)
