"""Front coding and LCP loser tree merging for sorted runs of byte strings.

Based on Bingmann, Sanders and Schimek, "Communication-Efficient String Sorting" (2020). A string's ``lcp`` is the
length of its longest common prefix (LCP) with the preceding string.
"""

from collections.abc import Sequence

import numpy as np

# Sentinel LCP for an exhausted run, which loses every tournament match without a string comparison.
_EXHAUSTED = -1


def compute_lcps(strings: Sequence[bytes]) -> np.ndarray:
    """Return the LCP array of ``strings``, with 0 for the first. Intended for short strings."""
    lengths = np.fromiter(map(len, strings), np.int64, len(strings))
    width = lengths.max(initial=0) + 1
    padded = np.array(strings, f"S{width}").view(np.uint8).reshape(-1, width)
    mismatches = padded[1:] != padded[:-1]
    mismatches[:, -1] = True
    lcps = np.zeros(len(strings), np.int64)
    lcps[1:] = np.minimum(
        mismatches.argmax(axis=1), np.minimum(lengths[1:], lengths[:-1])
    )
    return lcps


def front_code(strings: Sequence[bytes], lcps: Sequence[int]) -> bytes:
    """Strip the prefix that each string shares with its predecessor and concatenate the suffixes."""
    return b"".join([string[lcp:] for string, lcp in zip(strings, lcps)])


def front_decode(
    encoded: bytes, lcps: Sequence[int], lengths: Sequence[int]
) -> list[bytes]:
    """Reconstruct the strings encoded by :func:`front_code`."""
    strings, string, end = [], b"", 0
    for lcp, length in zip(lcps, lengths):
        start, end = end, end + length - lcp
        strings.append(string := string[:lcp] + encoded[start:end])
    return strings


def merge_runs(
    strings: Sequence[bytes], lcps: Sequence[int], run_sizes: Sequence[int]
) -> tuple[list[int], list[int]]:
    """Merge concatenated, non-empty sorted runs, returning the string indices in sorted order and their new LCPs.

    Each tree node stores the loser of its last match and that loser's LCP with the winner. After a string is emitted,
    its successor replays the path to the root, along which all LCPs are relative to the emitted string. A longer LCP
    therefore wins without a string comparison, and strings with equal LCPs are compared only from that offset.
    """
    n_runs = len(run_sizes)
    run_ends = np.cumsum(run_sizes, dtype=np.int64).tolist()
    leaf_parents = np.repeat((n_runs + np.arange(n_runs)) // 2, run_sizes).tolist()
    successor_lcps = [*lcps[1:], _EXHAUSTED]
    for end in run_ends:
        successor_lcps[end - 1] = _EXHAUSTED

    winners = [0] * n_runs + [0, *run_ends[:-1]]
    losers, loser_lcps = [0] * n_runs, [0] * n_runs
    for node in range(n_runs - 1, 0, -1):
        winners[node], losers[node], loser_lcps[node] = _play(
            strings, winners[2 * node], winners[2 * node + 1], 0
        )

    order, merged_lcps = [], []
    winner, lcp = (winners[1], 0) if n_runs else (0, _EXHAUSTED)
    while lcp != _EXHAUSTED:
        order.append(winner)
        merged_lcps.append(lcp)
        node = leaf_parents[winner]
        lcp = successor_lcps[winner]
        winner = winner + 1
        while node:
            stored_lcp = loser_lcps[node]
            if stored_lcp > lcp:
                winner, losers[node] = losers[node], winner
                lcp, loser_lcps[node] = stored_lcp, lcp
            elif stored_lcp == lcp != _EXHAUSTED:
                winner, losers[node], loser_lcps[node] = _play(
                    strings, winner, losers[node], lcp
                )
            node >>= 1
    return order, merged_lcps


def _play(
    strings: Sequence[bytes], one: int, other: int, lcp: int
) -> tuple[int, int, int]:
    """Compare two strings known to share their first ``lcp`` bytes.

    Return the index of the smaller string, the index of the larger one, and their LCP.
    """
    a, b = strings[one], strings[other]
    try:
        while a[lcp] == b[lcp]:
            lcp += 1
        return (one, other, lcp) if a[lcp] < b[lcp] else (other, one, lcp)
    except IndexError:
        return (one, other, lcp) if len(a) <= len(b) else (other, one, lcp)
