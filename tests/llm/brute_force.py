"""Brute-force reference implementations of the operators in plain Python."""

import math
import re
import string
from collections import Counter, defaultdict
from itertools import combinations, groupby

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(text, lower=True, pattern=r"[^\x20\x09-\x0D]+"):
    return re.findall(pattern, (text or "").translate(_LOWER if lower else {}))


def plain_words(text):
    return words(text, pattern=r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def windows(items, width):
    """Return all sliding windows of ``width`` items. A shorter, non-empty input is one window."""
    return [
        tuple(items[i : i + width])
        for i in range(max(len(items) - width + 1, bool(items)))
    ]


def remove_repeated_spans(texts, length):
    """Return the removed spans and the remaining bytes of each text."""
    texts = [(text or "").encode() for text in texts]
    counts = Counter(
        data[i : i + length] for data in texts for i in range(len(data) - length + 1)
    )
    results = []
    for data in texts:
        mask = bytearray(len(data))
        for i in range(len(data) - length + 1):
            if counts[data[i : i + length]] > 1:
                mask[i : i + length] = b"\1" * length
        spans = [match.span() for match in re.finditer(b"\1+", mask)]
        results.append(
            (spans, bytes(byte for byte, removed in zip(data, mask) if not removed))
        )
    return results


def components(docs, width, percent):
    """Return, per (doc_id, text), its shingle count and its connected component's smallest id."""
    shingle_sets = [set(windows(words(text), width)) for _, text in docs]
    rows_by_shingle = defaultdict(list)
    for row, shingles in enumerate(shingle_sets):
        for shingle in shingles:
            rows_by_shingle[shingle].append(row)
    groups = [{row} for row in range(len(docs))]
    candidate_pairs = {
        pair
        for rows in set(map(tuple, rows_by_shingle.values()))
        for pair in combinations(rows, 2)
    }
    for a, b in candidate_pairs:
        if b not in groups[a] and 100 * len(
            shingle_sets[a] & shingle_sets[b]
        ) >= percent * len(shingle_sets[a] | shingle_sets[b]):
            merged = groups[a] | groups[b]
            for row in merged:
                groups[row] = merged
    member_ids = [
        [docs[row][0] for row in group if docs[row][0] is not None] for group in groups
    ]
    return [
        (len(shingles), min(ids, default=None))
        for shingles, ids in zip(shingle_sets, member_ids)
    ]


def contamination(texts, items, window_size):
    """Return each text's word count, matched word positions and matching benchmark item ids."""
    ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        for ngram in windows(plain_words(text), window_size):
            ids_by_ngram[ngram].add(item_id)
    lengths = {len(ngram) for ngram in ids_by_ngram}
    results = []
    for tokens in map(plain_words, texts):
        matched_positions, matched_ids = set(), set()
        for length in lengths:
            for i in range(len(tokens) - length + 1):
                if (ngram := tuple(tokens[i : i + length])) in ids_by_ngram:
                    matched_positions.update(range(i, i + length))
                    matched_ids |= ids_by_ngram[ngram]
        results.append(
            (len(tokens), sorted(matched_positions), sorted(matched_ids - {None}))
        )
    return results


def unigram_scores(training_texts, texts):
    """Return each text's token count, in-vocabulary token count and unigram log10 probability."""
    counts = Counter(token for text in training_texts for token in [*words(text), None])
    total = counts.total() + 0.1 * (len(counts) + 1)
    counts_per_text = [
        [counts[token] for token in [*words(text), None]] for text in texts
    ]
    return [
        (
            len(row),
            sum(map(bool, row)),
            sum(math.log10((count + 0.1) / total) for count in row),
        )
        for row in counts_per_text
    ]


def basic_counts(text):
    """Count words, characters in words, symbols, duplicate lines and words in repeated trigrams."""
    tokens = words(text, lower=False)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = [tuple(tokens[i : i + 3]) for i in range(len(tokens) - 2)]
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(tokens),
        len("".join(tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def find_split_groups(pairs):
    """Return the groups that span more than one shard, given (group, shard) pairs."""
    by_group = groupby(sorted(set(pairs)), key=lambda pair: pair[0])
    return [group for group, shards in by_group if len(list(shards)) > 1]
