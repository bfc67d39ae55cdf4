"""Allow or block URLs by glob rules, all of which are matched at once by a bit-parallel Shift-And automaton."""

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat, lit, regexp_extract, translate

from pagelift.llm.batches import flat_bytes, lengths, start_offsets, with_arrow_columns

# Separates host and path in a canonical URL. Neither can contain it, and no wildcard matches it.
_HOST_PATH_SEPARATOR = "#"
_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
# Transition masks take 64 bytes per state. Larger rule sets are split into several automata that run sequentially.
MAX_STATES = 2**20
_STATE_WORDS_PER_BATCH = 2**18


@dataclass(frozen=True)
class UrlRule:
    """A rule matching URLs on ``host`` or its subdomains whose path starts with ``path``.

    In both patterns, ``*`` matches any sequence of characters and ``?`` matches exactly one. A trailing ``$`` anchors
    ``path`` to the end of the URL's path.
    """

    verdict: str
    host: str
    path: str = ""

    def __post_init__(self) -> None:
        if self.verdict not in ("allow", "block"):
            raise ValueError(f"A verdict is 'allow' or 'block', not {self.verdict!r}.")

    @property
    def name(self) -> str:
        return self.host + self.path

    @property
    def glob(self) -> str:
        """The glob pattern to match against a full canonical URL."""
        path = self.path[:-1] if self.path.endswith("$") else f"{self.path}*"
        return f"*.{self.host.encode().lower().decode()}{_HOST_PATH_SEPARATOR}{path}"


#: Heuristic blocklist for gambling, adult and pharmacy spam sites, and for pages without prose content.
SUSPECT_URLS = (
    UrlRule("block", "*casino*"),
    UrlRule("block", "*porn*"),
    UrlRule("block", "*xxx*"),
    UrlRule("block", "*viagra*"),
    UrlRule("block", "*cheap*pills*"),
    UrlRule("block", "*", "*/wp-admin/"),
    UrlRule("block", "*", "*/login$"),
    UrlRule("block", "*", "*.exe$"),
    UrlRule("block", "*", "*.zip$"),
)


def filter_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    fallback: Sequence[UrlRule] = SUSPECT_URLS,
    default: str = "allow",
) -> DataFrame:
    """Classify each row's ``url``, adding ``host``, ``path``, ``rule``, ``verdict`` and ``fallback_rule``. No shuffle.

    The host extends from the first ``://`` to ``/``, ``?``, ``#`` or the end, with A-Z lowercased. The path extends
    from there to ``?``, ``#`` or the end. Both are empty if the URL is null or has no ``://``.

    The longest matching rule takes precedence, with ties broken in favour of block rules and then by name. If none of
    ``rules`` matches, ``fallback`` is evaluated the same way, and finally ``default`` applies. Duplicate rows get the
    same verdict and URLs are never truncated. Existing columns with the output names are overwritten, and empty input
    gives empty output.
    """
    ranked_rules = [*sorted(rules, key=_precedence), *sorted(fallback, key=_precedence)]
    matcher = GlobMatcher([rule.glob for rule in ranked_rules], MAX_STATES)
    names = [rule.name for rule in ranked_rules]
    output_lookups = [
        pa.array(names[: len(rules)] + [None] * (len(fallback) + 1), pa.string()),
        pa.array([rule.verdict for rule in ranked_rules] + [default]),
        pa.array([None] * len(rules) + names[len(rules) :] + [None], pa.string()),
    ]

    def classify_batch(urls: pa.Array) -> list[pa.Array]:
        match_indices = matcher.first_matches(urls)
        return [lookup.take(match_indices) for lookup in output_lookups]

    parsed = pages.withColumns(
        {"host": extract_host(col("url")), "path": _extract_url_part(col("url"), 2)}
    )
    # The leading dot lets one pattern match both a host and its subdomains.
    canonical = concat(lit("."), "host", lit(_HOST_PATH_SEPARATOR), "path")
    return with_arrow_columns(
        parsed,
        [canonical],
        "rule string, verdict string, fallback_rule string",
        classify_batch,
    )


def extract_host(url: Column) -> Column:
    """Extract a URL's host as defined in :func:`filter_urls`."""
    return translate(_extract_url_part(url, 1), ascii_uppercase, ascii_lowercase)


def _extract_url_part(url: Column, group: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH, group)


def _precedence(rule: UrlRule) -> tuple:
    return -len(rule.name), rule.verdict != "block", rule.name


class GlobMatcher:
    """Match any number of globs using automata of about ``most_states`` states each.

    All automata except the first are built on demand.
    """

    def __init__(self, globs: Sequence[str], most_states: int):
        state_counts = np.array([_count_states(glob) for glob in globs], np.int64)
        bounds = [
            *np.flatnonzero(np.diff(start_offsets(state_counts) // most_states)) + 1,
            len(globs),
        ]
        self._first = GlobAutomaton(globs[: bounds[0]])
        self._others = {
            start: globs[start:stop] for start, stop in zip(bounds, bounds[1:])
        }

    def first_matches(self, texts: pa.Array) -> np.ndarray:
        """Same as :meth:`GlobAutomaton.first_matches`. Each automaton only processes texts that are still unmatched."""
        match_indices = self._first.first_matches(texts)
        for start, globs in self._others.items():
            unmatched = np.flatnonzero(match_indices == start)
            match_indices[unmatched] += GlobAutomaton(globs).first_matches(
                texts.take(unmatched)
            )
        return match_indices


class GlobAutomaton:
    """A multi-pattern Shift-And automaton over UTF-8 bytes, whose state is a bit vector of 64-bit words.

    Each glob has a start bit and one bit per literal byte or ``?``. For each input byte, set bits shift left by one
    where the ``enter`` mask allows and remain set where the ``stay`` mask allows, which implements the ``*`` self-loop.
    Start bits have no incoming transitions, so state cannot leak between adjacent globs.
    """

    def __init__(self, globs: Sequence[str]):
        self.words = sum(map(_count_states, globs)) // 64 + 1
        self.enter, self.stay = np.zeros((2, 256, self.words), np.uint64)
        self.start = np.zeros(self.words, np.uint64)

        byte_values = np.arange(256)
        matches_wildcard = byte_values != ord(_HOST_PATH_SEPARATOR)
        is_continuation = byte_values >> 6 == 2
        state, final_states = -1, []
        for glob in globs:
            state += 1
            self.start[state // 64] |= _state_bitmask(state)
            for byte in glob.encode():
                if byte == ord("*"):
                    self.stay[matches_wildcard, state // 64] |= _state_bitmask(state)
                    continue
                state += 1
                if byte == ord("?"):
                    self.enter[
                        matches_wildcard & ~is_continuation, state // 64
                    ] |= _state_bitmask(state)
                    self.stay[is_continuation, state // 64] |= _state_bitmask(state)
                else:
                    self.enter[byte, state // 64] |= _state_bitmask(state)
            final_states.append(state)
        self.final_words = np.array(final_states, np.int64) // 64
        self.final_bits = np.array(
            [_state_bitmask(final_state) for final_state in final_states], np.uint64
        )

    def first_matches(self, texts: pa.Array) -> np.ndarray:
        """Return the index of the first glob that fully matches each text, or the number of globs if none does."""
        data, sizes = flat_bytes(texts), lengths(texts)
        starts = start_offsets(sizes)
        longest_first = np.argsort(-sizes)
        match_indices = np.empty(len(texts), np.int64)
        batch_size = max(1, _STATE_WORDS_PER_BATCH // self.words)
        for batch_start in range(0, len(texts), batch_size):
            rows = longest_first[batch_start : batch_start + batch_size]
            matched = (
                self._run(data, starts[rows], sizes[rows])[:, self.final_words]
                & self.final_bits
                != 0
            )
            match_indices[rows] = np.column_stack(
                [matched, np.ones(len(rows), bool)]
            ).argmax(axis=1)
        return match_indices

    def _run(
        self, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray
    ) -> np.ndarray:
        """Return each text's last state. ``sizes`` must be in descending order so that active texts form a prefix."""
        states = np.tile(self.start, (len(starts), 1))
        for position, num_active in enumerate(
            np.searchsorted(-sizes, -np.arange(sizes[0]))
        ):
            active = states[:num_active]
            input_bytes = data[starts[:num_active] + position]
            shifted = active << 1
            shifted[:, 1:] |= active[:, :-1] >> 63
            active[:] = (
                shifted & self.enter[input_bytes] | active & self.stay[input_bytes]
            )
        return states


def _count_states(glob: str) -> int:
    return 1 + len(glob.replace("*", "").encode())


def _state_bitmask(state: int) -> np.uint64:
    return np.uint64(1 << state % 64)
