"""A BPE tokenizer with end-of-word suffixes that lowercases text and discards whitespace."""

import json
import re
from heapq import heapify, heappop, heappush
from pathlib import Path
from string import ascii_uppercase

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from pagelift.llm.batches import (
    to_list_array,
    to_string_array,
    flat_bytes,
    lengths,
    start_offsets,
)
from pagelift.llm.byte_bpe import PreTokenizer

# The pipeline configuration that a supported tokenizer file must have.
_PRETOKENIZE_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_EXPECTED_PIPELINE = {
    "normalizer": {
        "normalizers": [
            {"type": "NFC"},
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
            {"type": "Lowercase"},
        ]
    },
    "pre_tokenizer": {
        "pretokenizers": [
            {
                "type": "Split",
                "pattern": {"Regex": _PRETOKENIZE_PATTERN},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ]
    },
    "model": {
        "type": "BPE",
        "dropout": None,
        "continuing_subword_prefix": None,
        "ignore_merges": False,
    },
    "decoder": None,
}
_EXPECTED_ADDED_TOKEN = {"normalized": False, "single_word": False}

# Characters below U+0300 never compose with each other, and lowercase the same way in every Unicode version.
_NON_LATIN_PATTERN = re.compile("([^\x00-\u02ff]+)")
_ASCII_SPACES = bytes.maketrans(b"\t\n\v\f\r", b"     ")
# Longer pieces are merged with a heap, since one merge per pass would take quadratic time.
_LONG_PIECE = 64
_DECODED_AT_ONCE = 2**20


class WordBpe:
    """A BPE model loaded from a ``tokenizers`` file. Files with an unsupported pipeline are rejected.

    Text is pre-tokenized into pieces, such as words and single digits, that are merged independently. Indexed by token
    id, ``token_bytes`` is the number of bytes a token covers, and ``ends_piece`` is whether it ends a piece.
    """

    def __init__(self, path: str):
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        model = config["model"]
        added = {token["content"]: token["id"] for token in config["added_tokens"]}
        expected = _EXPECTED_PIPELINE | {
            "added_tokens": [_EXPECTED_ADDED_TOKEN] * len(added)
        }
        suffix = model.get("end_of_word_suffix")
        if (
            not suffix
            or not _matches_config(config, expected)
            or len(added) > len(ascii_uppercase)
        ):
            raise ValueError(
                f"{path} is no lower-casing byte-level BPE with word ends."
            )
        if re.search(r"\s", "".join(added), re.ASCII):
            raise ValueError(
                f"{path} has an added token with white space, at which long texts are cut."
            )

        vocab = model["vocab"] | added
        tokens = sorted(vocab, key=vocab.get)
        self.tokens = pa.array(tokens)
        self.ends_piece = np.array(
            [token in added or token.endswith(suffix) for token in tokens]
        )
        self.token_bytes = np.array(
            [1 if t in added else len(t.removesuffix(suffix)) for t in tokens], np.int32
        )
        self._byte_ids = np.array(
            [
                [vocab[char + ending] for char in _byte_level_alphabet()]
                for ending in ("", suffix)
            ],
            np.int32,
        )

        # Normalized text has no uppercase letters, so each added token uses one, padded with spaces, as a placeholder.
        self._stand_ins = {
            token: f" {placeholder} "
            for token, placeholder in zip(added, ascii_uppercase)
        }
        self._byte_ids[1, ord("A") : ord("A") + len(added)] = list(added.values())
        self._added = re.compile(
            "("
            + ("|".join(map(re.escape, sorted(added, key=len, reverse=True))) or "(?!)")
            + ")"
        )
        self._normalizer = Tokenizer.from_file(str(path)).normalizer
        self._splitter = PreTokenizer(_PRETOKENIZE_PATTERN)

        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        self._pairs = pd.Index(
            [vocab[left] * len(tokens) + vocab[right] for left, right in merges],
            np.int64,
        )
        self._merged = np.array(
            [vocab[left + right] for left, right in merges], np.int32
        )

    def normalize(self, texts: pa.Array) -> pa.Array:
        """Convert each text to lowercase NFC, replace whitespace with spaces and append a trailing space."""
        split_texts = map(self._added.split, texts.to_pylist())
        normalized = (
            "".join(
                self._stand_ins[part] if i % 2 else self._lowered(part)
                for i, part in enumerate(parts)
            )
            + " "
            for parts in split_texts
        )
        encoded = [text.encode().translate(_ASCII_SPACES) for text in normalized]
        return to_string_array(b"".join(encoded), list(map(len, encoded)))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode normalized texts, or any slices of them, as token ids. Words and pieces are deduplicated first."""
        words_by_text = pc.ascii_split_whitespace(texts)
        words = words_by_text.values.dictionary_encode()
        joined_words = pc.binary_join(
            to_list_array(words.dictionary.cast(pa.string()), [len(words.dictionary)]),
            " ",
        )
        pieces = pa.array(next(self._splitter.split(joined_words)), pa.binary())
        distinct = pieces.dictionary_encode()
        # A word's pieces cover all its bytes, so cumulative lengths line up at word boundaries.
        word_ends = np.searchsorted(
            np.cumsum(lengths(pieces)), np.cumsum(lengths(words.dictionary)), "right"
        )
        ids_by_word = _concat_lists(
            self._merge(distinct.dictionary).take(distinct.indices),
            np.append(0, word_ends),
        )
        return _concat_lists(ids_by_word.take(words.indices), words_by_text.offsets)

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Convert token ids to their raw vocabulary strings, joined by spaces. Unknown and null ids are skipped."""
        all_ids = id_lists.flatten()
        ends = np.cumsum(lengths(id_lists))
        data = bytearray()
        sizes = np.zeros(len(id_lists), np.int64)
        for start in range(0, len(all_ids), _DECODED_AT_ONCE):
            ids = all_ids[start : start + _DECODED_AT_ONCE].fill_null(-1).to_numpy()
            valid_idx = np.flatnonzero((ids >= 0) & (ids < len(self.tokens)))
            counts = np.diff(np.searchsorted(valid_idx, ends - start), prepend=0)
            parts = pc.binary_join(
                to_list_array(self.tokens.take(ids[valid_idx]), counts), " "
            )
            # Only the first list with tokens in this batch can continue an earlier batch, and it needs a separator.
            needs_separator = (counts > 0) & (sizes > 0)
            data += b" " * needs_separator.sum() + flat_bytes(parts).tobytes()
            sizes += needs_separator + lengths(parts)
        texts = to_string_array(data, sizes).cast(pa.string())
        return (
            pc.if_else(id_lists.is_valid(), texts, None)
            if id_lists.null_count
            else texts
        )

    def _lowered(self, text: str) -> str:
        """Lowercase text, normalizing non-Latin runs with the Unicode tables of ``tokenizers``.

        Each run is normalized together with the preceding character, since the two may compose.
        """
        if not text.isascii():
            runs = _NON_LATIN_PATTERN.split(text)
            for i in range(1, len(runs), 2):
                runs[i - 1], runs[i] = runs[i - 1][:-1], self._normalizer.normalize_str(
                    runs[i - 1][-1:] + runs[i]
                )
            text = "".join(runs).replace("\x85", " ").replace("\xa0", " ")
        return text.lower()

    def _merge(self, pieces: pa.Array) -> pa.ListArray:
        """Apply BPE merges to each piece, starting from one symbol per byte.

        A merge replaces the left symbol with the merged token id and the right symbol with -1.
        """
        sizes, data = lengths(pieces), flat_bytes(pieces)
        ends = np.cumsum(sizes)
        symbols = self._byte_ids[0, data]
        symbols[ends - 1] = self._byte_ids[1, data[ends - 1]]
        is_short = sizes <= _LONG_PIECE
        self._merge_together(
            symbols, np.flatnonzero(np.repeat(is_short, sizes)), sizes[is_short]
        )
        for start, end in zip((ends - sizes)[~is_short], ends[~is_short]):
            symbols[start:end] = self._merge_with_heap(symbols[start:end].tolist())
        token_idx = np.flatnonzero(symbols >= 0)
        return to_list_array(
            symbols[token_idx], np.diff(np.searchsorted(token_idx, ends), prepend=0)
        )

    def _merge_together(
        self, symbols: np.ndarray, active: np.ndarray, sizes: np.ndarray
    ) -> None:
        """Apply vectorized BPE merges in place. Each pass merges the leftmost lowest-ranked pair of every piece.

        ``active`` holds the indices of the symbols remaining in unfinished pieces.
        """
        ranks = self._ranks(symbols[active], symbols.take(active + 1, mode="clip"))
        while len(active):
            best = np.minimum.reduceat(
                ranks << 32 | np.arange(len(active)), start_offsets(sizes)
            )
            has_merge = best >> 32 < len(self._merged)
            idx = best[has_merge] & 2**32 - 1
            symbols[active[idx]], symbols[active[idx + 1]] = (
                self._merged[ranks[idx]],
                -1,
            )
            ranks[idx - 1] = self._ranks(symbols[active[idx - 1]], symbols[active[idx]])
            ranks[idx] = self._ranks(
                symbols[active[idx]], symbols[active.take(idx + 2, mode="clip")]
            )
            keep_mask = np.repeat(has_merge, sizes)
            keep_mask[idx + 1] = False
            active = active[keep_mask]
            ranks = ranks[keep_mask]
            sizes = sizes[has_merge] - 1

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each pair's merge rank, or the number of merges if it has none (e.g. across a piece boundary)."""
        found = self._pairs.get_indexer(
            left.astype(np.int64) * len(self.tokens) + right
        )
        return np.where(found < 0, len(self._merged), found)

    def _merge_with_heap(self, symbols: list[int]) -> list[int]:
        size, vocab_size = len(symbols), len(self.tokens)
        prev_idx = list(range(-1, size))
        next_idx = list(range(1, size + 1))

        def get_rank(left: int) -> int | None:
            pair = (
                symbols[left] * vocab_size + symbols[next_idx[left]]
                if left >= 0 and next_idx[left] < size
                else -1
            )
            return self._pairs.get_loc(pair) if pair in self._pairs else None

        heap = [
            (rank, left) for left in range(size) if (rank := get_rank(left)) is not None
        ]
        heapify(heap)
        while heap:
            rank, left = heappop(heap)
            if get_rank(left) == rank:
                right = next_idx[left]
                symbols[left], symbols[right] = int(self._merged[rank]), -1
                next_idx[left], prev_idx[next_idx[right]] = next_idx[right], left
                for changed_idx in (prev_idx[left], left):
                    if (rank := get_rank(changed_idx)) is not None:
                        heappush(heap, (rank, changed_idx))
        return symbols


def _concat_lists(lists: pa.ListArray, bounds: pa.Array | np.ndarray) -> pa.ListArray:
    """Concatenate the lists between each pair of consecutive ``bounds``."""
    return pa.ListArray.from_arrays(lists.offsets.take(bounds), lists.values)


def _byte_level_alphabet() -> list[str]:
    """Map each byte to its vocabulary character: visible Latin-1 to itself, and the rest in order from U+0100."""
    invisible = [
        byte for byte in range(256) if not chr(byte).isprintable() or chr(byte) == " "
    ]
    return [
        chr(256 + invisible.index(byte) if byte in invisible else byte)
        for byte in range(256)
    ]


def _matches_config(found, expected) -> bool:
    """Check that a JSON value contains everything in ``expected``. Missing, null, false and empty are equivalent."""
    if isinstance(expected, dict):
        return isinstance(found, dict) and all(
            _matches_config(found.get(key), value) for key, value in expected.items()
        )
    if isinstance(expected, list):
        return (
            isinstance(found, list)
            and len(found) == len(expected)
            and all(map(_matches_config, found, expected))
        )
    return (found or None) == (expected or None)
