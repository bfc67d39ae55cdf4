"""Text statistics and hashed n-gram features per batch, for :mod:`quality`. Words are split on ASCII whitespace."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from pagelift.llm.batches import flat_bytes, lengths

SYMBOLS = b"#*$%&|<>"
REPEAT_NGRAM_SIZE = 3
WORD_NGRAM_SIZES = (1, 2)
CHAR_NGRAM_SIZES = (3, 5)
#: Each n-gram kind above is hashed into its own range of buckets, indexed by this many bits.
NGRAM_HASH_BITS = 20
NUM_BUCKETS = len(WORD_NGRAM_SIZES + CHAR_NGRAM_SIZES) << NGRAM_HASH_BITS
_CHARACTERS_AT_ONCE = 2**19
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class TextBatch:
    """A batch of tokenized texts, with flat arrays of each word's row index and its index in ``vocabulary``."""

    texts: pa.Array
    word_rows: np.ndarray
    word_numbers: np.ndarray
    vocabulary: pa.Array

    @classmethod
    def of(cls, texts: pa.Array) -> "TextBatch":
        tokens = pc.ascii_split_whitespace(texts)
        is_word = lengths(tokens.flatten()) > 0
        words = tokens.flatten().filter(is_word).dictionary_encode()
        return cls(
            texts,
            pc.list_parent_indices(tokens).to_numpy()[is_word],
            words.indices.to_numpy(),
            words.dictionary,
        )

    def n_words(self) -> np.ndarray:
        return self._per_text(self.word_rows)

    def word_chars(self) -> np.ndarray:
        """Count the code points in each text's words."""
        return self._per_text(
            self.word_rows,
            pc.utf8_length(self.vocabulary).to_numpy()[self.word_numbers],
        )

    def n_symbols(self) -> np.ndarray:
        """Count the occurrences of :data:`SYMBOLS` characters in each text."""
        symbol_offsets = np.flatnonzero(
            np.isin(np.arange(256), list(SYMBOLS))[flat_bytes(self.texts)]
        )
        return np.diff(
            np.searchsorted(symbol_offsets, np.cumsum(lengths(self.texts))), prepend=0
        )

    def n_dup_lines(self) -> np.ndarray:
        """Count the non-blank lines that duplicate an earlier line in the same text."""
        lines = pc.split_pattern(self.texts, "\n")
        is_non_blank = lengths(pc.ascii_trim_whitespace(lines.flatten())) > 0
        rows = pc.list_parent_indices(lines).to_numpy()[is_non_blank]
        distinct_keys = np.unique(
            rows << 32 | _factorize(lines.flatten())[is_non_blank]
        )
        return self._per_text(rows) - self._per_text(distinct_keys >> 32)

    def n_repeat_words(self) -> np.ndarray:
        """Count the words covered by n-grams of :data:`REPEAT_NGRAM_SIZE` words that repeat within the same text."""
        ngram_starts = np.flatnonzero(
            self.word_rows[: 1 - REPEAT_NGRAM_SIZE]
            == self.word_rows[REPEAT_NGRAM_SIZE - 1 :]
        )
        ngram_ids = self.word_rows[ngram_starts]
        for offset in range(REPEAT_NGRAM_SIZE):
            ngram_ids = _factorize(
                pa.array(ngram_ids << 32 | self.word_numbers[ngram_starts + offset])
            )
        repeated_starts = ngram_starts[np.bincount(ngram_ids)[ngram_ids] > 1]
        is_covered = np.zeros(len(self.word_rows), bool)
        for offset in range(REPEAT_NGRAM_SIZE):
            is_covered[repeated_starts + offset] = True
        return self._per_text(self.word_rows[is_covered])

    def hashed_grams(self) -> Iterator[Iterable[tuple[np.ndarray, np.ndarray]]]:
        """For each n-gram kind, yield the row index and hash bucket of every occurrence, in one or more chunks.

        Words are lowercased. Characters are processed in bounded-size chunks regardless of text length.
        """
        normalized_words = (
            pc.utf8_lower(pc.ascii_trim(self.vocabulary, ".,;:?\"'()"))
            .cast(pa.binary())
            .to_pylist()
        )
        word_hashes = np.fromiter(
            map(xxhash.xxh32_intdigest, normalized_words),
            np.uint32,
            len(normalized_words),
        )[self.word_numbers]
        for kind, size in enumerate(WORD_NGRAM_SIZES):
            yield [_hash_ngrams(self.word_rows, word_hashes, size, kind)]
        text = str(flat_bytes(self.texts), "utf-8")
        row_offsets = np.append(0, np.cumsum(pc.utf8_length(self.texts)))
        for kind, size in enumerate(CHAR_NGRAM_SIZES, start=len(WORD_NGRAM_SIZES)):
            yield _hash_char_ngrams(text, row_offsets, size, kind)

    def _per_text(
        self, rows: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(rows, weights, len(self.texts)).astype(np.int64)


def _factorize(values: pa.Array) -> np.ndarray:
    """Encode values as dense integer codes, one per distinct value."""
    return values.dictionary_encode().indices.to_numpy().astype(np.int64)


def _hash_char_ngrams(
    text: str, row_offsets: np.ndarray, size: int, kind: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hash character n-grams in chunks that overlap so that each n-gram lies in exactly one chunk.

    ``row_offsets`` gives the row boundaries in ``text``.
    """
    for start in range(0, len(text) or 1, _CHARACTERS_AT_ONCE):
        code_points = np.frombuffer(
            text[start : start + _CHARACTERS_AT_ONCE + size - 1].encode("utf-32-le"),
            "<u4",
        )
        chars_per_row = np.diff(np.clip(row_offsets - start, 0, len(code_points)))
        yield _hash_ngrams(
            np.repeat(np.arange(len(chars_per_row), dtype=np.int32), chars_per_row),
            code_points,
            size,
            kind,
        )


def _hash_ngrams(
    rows: np.ndarray, tokens: np.ndarray, size: int, kind: int
) -> tuple[np.ndarray, np.ndarray]:
    num_ngrams = max(0, len(tokens) - size + 1)
    hashes = np.full(num_ngrams, size, np.uint32)
    for offset in range(size):
        hashes ^= hashes >> 15
        hashes += tokens[offset : offset + num_ngrams]
        hashes *= _HASH_MULTIPLIER
    within_text = rows[:num_ngrams] == rows[size - 1 :]
    return (
        rows[:num_ngrams][within_text],
        hashes[within_text] >> 32 - NGRAM_HASH_BITS | kind << NGRAM_HASH_BITS,
    )
