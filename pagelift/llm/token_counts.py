"""Count SentencePiece BPE tokens without producing token ids, using a heap and a linked list to apply merges."""

from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from pagelift.llm.batches import to_list_array, flat_bytes, lengths, with_arrow_columns
from pagelift.llm.documents import text_or_empty

# SentencePiece's whitespace marker, which it treats as identical to a space.
_SPACE_MARK = "▁"
_OTHER, _LETTER, _SPACE = range(3)
_CACHED_WORDS = 2**19
_MAX_CACHED_WORD_CHARS = 64


def count_tokens(docs: DataFrame, model_path: str, limit: int = 4096) -> DataFrame:
    """Add ``n_bytes``, ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens) for each ``text``. No shuffle.

    Counts match SentencePiece without BOS and EOS tokens, so a literal ``<s>`` is treated as ordinary text. Null and
    empty texts have 0 tokens, texts are never truncated, and duplicate rows are kept. Existing columns with the output
    names are overwritten, and empty input gives empty output.
    """
    model = PieceModel.load(model_path)
    # Python workers reuse their copy of a broadcast value across tasks, so it serves as a per-worker cache.
    worker_cache = docs.sparkSession.sparkContext.broadcast({})

    def count_batch(texts: pa.Array) -> tuple:
        return lengths(texts), worker_cache.value.setdefault(
            "words", _WordCountCache(model)
        ).of_texts(texts)

    counted = with_arrow_columns(
        docs, [text_or_empty()], "n_bytes long, n_tokens long", count_batch
    )
    return counted.withColumn("over_limit", col("n_tokens") > limit)


@dataclass(frozen=True)
class PieceModel:
    """A BPE vocabulary with merge ranks. Lower ranks merge first, and no piece crosses a :meth:`words` boundary."""

    ranks: dict[str, float]
    letters: str

    @classmethod
    def load(cls, path: str) -> "PieceModel":
        """Load a BPE ``.model`` file. It must have byte fallback, no normalisation and no pieces that span words."""
        ranks = _read_ranks(path)
        if any(" " in piece.lstrip(" ") for piece in ranks):
            raise ValueError(f"{path} has pieces that span words.")
        return cls(ranks, _find_main_alphabet(ranks))

    def words(self, texts: pa.Array) -> pa.ListArray:
        """Split texts into runs of letters or non-letters, each with its leading spaces, to maximise cache hits."""
        prefixed = pc.utf8_replace_slice(
            pc.replace_substring(texts, _SPACE_MARK, " "), 0, 0, " "
        )
        prefixed = pc.if_else(lengths(texts) > 0, prefixed, texts)
        data = flat_bytes(prefixed)
        text_offsets = np.append(0, np.cumsum(lengths(prefixed)))
        char_classes = self._kinds[
            np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
        ]
        transitions = (
            np.flatnonzero(
                (char_classes[1:] != char_classes[:-1]) & (char_classes[:-1] != _SPACE)
            )
            + 1
        )
        char_offsets = np.flatnonzero(data >> 6 != 2)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_offsets] = is_boundary[char_offsets[transitions]] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = pa.LargeStringArray.from_buffers(
            len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(data)
        )
        return to_list_array(
            words, np.diff(np.searchsorted(word_offsets, text_offsets))
        )

    def count(self, word: str) -> int:
        """Return the word's token count: the number of initial symbols minus the number of merges.

        Symbols are identified by start index. ``next_pos`` and ``prev_pos`` form a doubly linked list of the remaining
        symbols. Each heap entry records where its pair ended when it was pushed, so stale entries can be detected.
        """
        ranks, size = self.ranks, len(word)
        next_pos = [*range(1, size + 1), -1]
        prev_pos = list(range(-1, size))
        heap = [
            (ranks[pair], left, left + 2)
            for left in range(size - 1)
            if (pair := word[left : left + 2]) in ranks
        ]
        heapify(heap)
        merges = 0
        while heap:
            _, left, end = heappop(heap)
            right = next_pos[left]
            if next_pos[right] != end:
                continue
            next_pos[left], next_pos[right], prev_pos[end] = end, size, left
            merges += 1
            if left and (pair := word[prev_pos[left] : end]) in ranks:
                heappush(heap, (ranks[pair], prev_pos[left], end))
            if end < size and (pair := word[left : next_pos[end]]) in ranks:
                heappush(heap, (ranks[pair], left, next_pos[end]))
        if self._characters.issuperset(word):
            return size - merges
        # Out-of-vocabulary characters fall back to byte tokens, which never merge.
        return (
            sum(
                1 if character in ranks else len(character.encode())
                for character in word
            )
            - merges
        )

    @cached_property
    def _characters(self) -> frozenset[str]:
        return frozenset(piece for piece in self.ranks if len(piece) == 1)

    @cached_property
    def _kinds(self) -> np.ndarray:
        """Lookup table of character classes, indexed by code point."""
        char_classes = np.full(0x110000, _OTHER, np.uint8)
        char_classes[list(map(ord, self.letters))], char_classes[ord(" ")] = (
            _LETTER,
            _SPACE,
        )
        return char_classes


class _WordCountCache(dict):
    """A bounded, two-generation cache of token counts per word. Words unused for a full generation are evicted."""

    def __init__(self, model: PieceModel):
        self.model, self.older = model, {}

    def of_texts(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text. Only the batch's distinct words are converted to Python objects."""
        words = self.model.words(texts)
        encoded = words.values.dictionary_encode()
        counts = np.fromiter(
            map(self.__getitem__, encoded.dictionary.to_numpy(zero_copy_only=False)),
            np.int64,
        )
        prefix_sums = np.append(0, np.cumsum(counts[encoded.indices.to_numpy()]))
        return np.diff(prefix_sums[words.offsets.to_numpy()])

    def __missing__(self, word: str) -> int:
        count = self.older.get(word) or self.model.count(word)
        if len(self) >= _CACHED_WORDS:
            self.older = dict(self)
            self.clear()
        if len(word) <= _MAX_CACHED_WORD_CHARS:
            self[word] = count
        return count


def _find_main_alphabet(pieces: Iterable[str]) -> str:
    """Return the most common character and all characters transitively connected to it by sharing a piece.

    No piece mixes these with any other character except a space.
    """
    char_sets = [set(piece) - {" "} for piece in pieces]
    [(most_common_char, _)] = Counter(
        character for char_set in char_sets for character in char_set
    ).most_common(1)
    alphabet = {most_common_char}
    while (
        expanded := alphabet.union(
            *(char_set for char_set in char_sets if char_set & alphabet)
        )
    ) != alphabet:
        alphabet = expanded
    return "".join(sorted(alphabet))


def _read_ranks(path: str) -> dict[str, float]:
    processor = sentencepiece.SentencePieceProcessor(model_file=str(path))
    ids = range(processor.get_piece_size())
    probe = " A  ﬁ\n"
    if not any(map(processor.is_byte, ids)) or processor.normalize(
        probe
    ) != f" {probe}".replace(" ", _SPACE_MARK):
        raise ValueError(f"{path} normalises its texts or has no byte fallback.")
    special_token_checks = (
        processor.is_byte,
        processor.is_control,
        processor.is_unknown,
        processor.is_unused,
    )
    regular_ids = (
        i for i in ids if not any(check(i) for check in special_token_checks)
    )
    return {
        processor.id_to_piece(i).replace(_SPACE_MARK, " "): -processor.get_score(i)
        for i in regular_ids
    }
