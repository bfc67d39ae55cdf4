"""Brute-force reference implementations of the corpus operators in plain Python."""

import math
import re
from collections import Counter
from itertools import combinations, groupby

import numpy as np
import xxhash

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def ascii_lower(text: str) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text)


def match_url_rule(url: str | None, rules) -> tuple[str, str, str | None, str | None]:
    """Return the host, path, and the name and verdict of the longest matching rule. Wildcards are not supported."""
    remainder = (url or "").partition("://")[2]
    host = re.match("[^/?#]*", remainder)[0]
    path, host = re.match("[^?#]*", remainder[len(host) :])[0], ascii_lower(host)
    matches = [
        r
        for r in rules
        if (host == r.host or host.endswith(f".{r.host}")) and path.startswith(r.path)
    ]
    best = max(matches, key=lambda rule: len(rule.name), default=None)
    return host, path, best and best.name, best and best.verdict


def text_counts(text: str | None) -> tuple[int, int, int, int, int]:
    """Count words, word characters, symbols, duplicate lines, and words in repeated trigrams."""
    text = text or ""
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    trigrams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    counts = Counter(trigrams)
    covered = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(covered),
    )


def simhash(text: str | None) -> int:
    words = WORD_PATTERN.findall(ascii_lower(text or ""))
    shingles = (
        [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def groups(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return {node: min(component) for node, component in components.items()}


def find_near_duplicate_pairs(fingerprints, radius: int) -> list[tuple[int, int]]:
    return [
        (a, b)
        for a, b in combinations(set(fingerprints), 2)
        if ((a ^ b) % 2**64).bit_count() <= radius
    ]


def remove_duplicate_spans(
    texts: list[str | None], window_size: int
) -> list[tuple[list[tuple[int, int]], bytes]]:
    """Return the maximal duplicate spans and the remaining bytes for each text."""
    corpus = [(text or "").encode() for text in texts]
    counts = Counter(
        data[i : i + window_size]
        for data in corpus
        for i in range(len(data) - window_size + 1)
    )
    results = []
    for data in corpus:
        mask = bytearray(len(data))
        for i in range(len(data) - window_size + 1):
            if counts[data[i : i + window_size]] > 1:
                mask[i : i + window_size] = b"\1" * window_size
        spans = [
            list(span)
            for is_removed, span in groupby(range(len(data)), mask.__getitem__)
            if is_removed
        ]
        remaining = bytes(
            byte for byte, is_removed in zip(data, mask) if not is_removed
        )
        results.append(([(span[0], span[-1] + 1) for span in spans], remaining))
    return results


def alignment_score(item: list[str], passage: list[str]) -> int:
    """Return the Smith-Waterman score, using 2 for a match and -1 for a mismatch or gap."""
    best, prev_row = 0, [0] * (len(passage) + 1)
    for word in item:
        row = [0]
        for j, passage_word in enumerate(passage):
            row.append(
                max(
                    0,
                    prev_row[j] + (2 if word == passage_word else -1),
                    prev_row[j + 1] - 1,
                    row[-1] - 1,
                )
            )
        best, prev_row = max(best, *row), row
    return best


def source_divergence(
    rows: list[tuple], min_documents: int = 3, top_terms: int = 200
) -> list[tuple]:
    """Rank source pairs and terms by divergence, given (language, source, text) rows."""
    documents = [
        (
            lang or "",
            source or "",
            re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", ascii_lower(text or "")),
        )
        for lang, source, text in rows
    ]

    def smooth_distribution(counts: Counter, vocab: list[str]) -> dict[str, int]:
        total = sum(counts[term] + 1 for term in vocab)
        return {term: 1 + 10**9 * (counts[term] + 1) // total for term in vocab}

    def rank_by_score(scores: dict[str, int]) -> list[tuple]:
        ordered = sorted(scores, key=lambda item: (-scores[item], item.encode()))
        return [
            (item, scores[item], rank) for rank, item in enumerate(ordered, start=1)
        ]

    results = []
    for lang in {document[0] for document in documents}:
        lang_docs = [
            (source, terms) for doc_lang, source, terms in documents if doc_lang == lang
        ]
        doc_freq = Counter(term for _, terms in lang_docs for term in set(terms))
        vocab = [term for term in doc_freq if doc_freq[term] >= min_documents]
        counts = {source: Counter() for source, _ in lang_docs}
        for source, terms in lang_docs:
            counts[source].update(terms)
        by_source = {
            source: smooth_distribution(counts[source], vocab) for source in counts
        }
        pooled = smooth_distribution(sum(counts.values(), Counter()), vocab)
        for source, p in by_source.items():
            pairs = {
                item: sum((p[t] - q[t]) ** 2 // q[t] for t in vocab)
                for item, q in by_source.items()
                if q is not p
            }
            terms = {
                t: (p[t] - pooled[t]) ** 2 // pooled[t]
                for t in vocab
                if counts[source][t] and p[t] > pooled[t]
            }
            results += [(lang, source, "pair", *row) for row in rank_by_score(pairs)]
            results += [
                (lang, source, "term", *row) for row in rank_by_score(terms)[:top_terms]
            ]
    return results


def product_quantize(
    vectors: list[list[float]],
    n_subspaces: int = 4,
    entries: int = 256,
    iterations: int = 4,
    kind=object,
):
    """Return the codes, quantization errors and codebooks. Vectors must have equal length and be sorted by ID."""
    scaled = np.array(
        [[math.floor(1024 * component) for component in vector] for vector in vectors],
        kind,
    )
    codes, errors, codebooks = [], 0, []
    for subvectors in np.split(scaled, n_subspaces, axis=1):
        codebook = subvectors[:entries].copy()
        for _ in range(iterations):
            assignments = (
                ((subvectors[:, None] - codebook) ** 2).sum(axis=2).argmin(axis=1)
            )
            for cluster in set(assignments):
                codebook[cluster] = subvectors[assignments == cluster].sum(
                    axis=0
                ) // int((assignments == cluster).sum())
        distances = ((subvectors[:, None] - codebook) ** 2).sum(axis=2)
        codes.append(distances.argmin(axis=1).tolist())
        errors += distances.min(axis=1)
        codebooks.append(codebook.tolist())
    return list(map(bytes, zip(*codes))), errors.tolist(), codebooks
