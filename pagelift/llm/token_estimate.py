"""Compute a close upper estimate of SentencePiece token counts as a native Spark expression, with no Python UDF."""

from collections.abc import Iterable
from string import ascii_lowercase

from pyspark.sql import Column
from pyspark.sql.functions import ceil, length, octet_length, regexp_replace, translate

from pagelift.functions.binding import let
from pagelift.llm.token_counts import PieceModel


def estimate_tokens(text: Column, model_path: str, margin: float = 0.05) -> Column:
    """Estimate the token count by greedy longest-match tokenisation, plus a relative safety ``margin``.

    The vocabulary is compiled into a single trie-structured regex. BPE merges by rank and does not always produce the
    longest pieces, so the two counts differ by a few percent over a few hundred tokens. An out-of-vocabulary character
    counts as one token per byte.
    """
    pieces = PieceModel.load(model_path).ranks
    piece_pattern = _build_longest_match_regex(
        piece for piece in pieces if len(piece) > 1
    )
    vocab_chars = "".join(piece for piece in pieces if len(piece) == 1)
    # Strip runs of ASCII and in-vocabulary Latin-1 text in bulk, before the per-character lookup.
    latin_chars = "".join(
        _escape_regex_char(chr(code))
        for code in range(256)
        if code < 128 or chr(code) in pieces
    )

    def estimate(value: Column) -> Column:
        greedy_count = octet_length(
            regexp_replace(value, f"(?s){piece_pattern}|.", ".")
        )
        oov_chars = translate(
            regexp_replace(value, f"[{latin_chars}]+", ""), vocab_chars, ""
        )
        return ceil(greedy_count * (1 + margin)) + let(
            oov_chars, lambda oov: octet_length(oov) - length(oov)
        )

    return let(text, estimate)


def _build_longest_match_regex(strings: Iterable[str]) -> str:
    """Build a regex that finds the longest match among ``strings``.

    Alternatives are tried sequentially, so they keep the vocabulary order (most frequent first). The many branches that
    start with neither a lowercase letter nor a space are guarded by a single lookahead.
    """
    suffixes_by_char: dict[str, list[str]] = {}
    for string in strings:
        suffixes_by_char.setdefault(string[:1], []).append(string[1:])
    empty_branches = [""] * len(suffixes_by_char.pop("", []))
    common, rare = [], []
    for char, suffixes in suffixes_by_char.items():
        (common if char in f"{ascii_lowercase} " else rare).append(
            _escape_regex_char(char) + _build_longest_match_regex(suffixes)
        )
    branches = (
        common
        + ([f"(?![a-z ])(?:{'|'.join(rare)})"] if len(rare) > 4 else rare)
        + empty_branches
    )
    return branches[0] if len(branches) == 1 else f"(?:{'|'.join(branches)})"


def _escape_regex_char(character: str) -> str:
    return character if character.isalnum() else rf"\x{{{ord(character):x}}}"
