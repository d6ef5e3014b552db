"""Brute-force reference implementations of the corpus operators."""

import hashlib
import math
import re
import string
from collections import Counter, defaultdict
from itertools import batched, combinations

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def extract_terms(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_LOWER)
    )


def base_quality_metrics(text):
    """Return a text's quality counts and whether it fails the base quality filter.

    The counts are words, characters in words, symbols, duplicate lines, and words in repeated trigrams.
    """
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    fails_filter = len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        fails_filter,
    )


def shingles(text, width=5):
    words = split_words((text or "").translate(_LOWER))
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, 1))
    } - {()}


def jaccard_classes(documents, threshold=0.8):
    """Return (ID, cluster ID, degree) for each document, using all-pairs Jaccard similarity."""

    def is_similar(left, right):
        return left and len(left & right) / len(left | right) >= threshold

    return _connected_components(
        [(doc_id, shingles(text)) for doc_id, text in documents], is_similar
    )


def cosine_classes(embeddings, threshold=0.9):
    """Return (ID, cluster ID, degree) for each (ID, vector) row, using all-pairs cosine similarity."""

    def is_similar(left, right):
        if not (
            is_finite(left)
            and is_finite(right)
            and any(left)
            and any(right)
            and len(left) == len(right)
        ):
            return False
        return (
            math.sumprod(left, right) / (math.hypot(*left) * math.hypot(*right))
            >= threshold
        )

    return _connected_components(embeddings, is_similar)


def _connected_components(rows, has_edge):
    degrees = Counter()
    components = [{i} for i in range(len(rows))]
    for left, right in combinations(range(len(rows)), 2):
        if has_edge(rows[left][1], rows[right][1]):
            degrees.update([left, right])
            if components[left] is not components[right]:
                merged = components[left] | components[right]
                for i in merged:
                    components[i] = merged
    ids = [row_id for row_id, _ in rows]
    component_ids = [
        min((ids[i] for i in members if ids[i] is not None), default=None)
        for members in components
    ]
    return [(row_id, component_ids[i], degrees[i]) for i, row_id in enumerate(ids)]


def phrase_spans(text, phrase, slop):
    """Return the minimal term spans that contain the phrase in order, with at most ``slop`` other terms."""
    terms = extract_terms(text)

    def contains_phrase(start, stop):
        remaining = iter(terms[start:stop])
        return all(term in remaining for term in phrase)

    return [
        (start, stop)
        for start in range(len(terms))
        for stop in range(
            start + len(phrase), min(start + len(phrase) + slop, len(terms)) + 1
        )
        if contains_phrase(start, stop)
        and not contains_phrase(start + 1, stop)
        and not contains_phrase(start, stop - 1)
    ]


def benchmark_overlap(text, items, width=10):
    """Measure a text's n-gram overlap with benchmark items given as (ID, text) rows.

    Return the term count, the number of terms covered by a matching n-gram, and the IDs of the matched items.
    """
    terms = extract_terms(text)
    matched_positions = set()
    matched_ids = set()
    term_positions = defaultdict(list)
    for position, term in enumerate(terms):
        term_positions[term].append(position)
    for item_id, item in ((item_id, extract_terms(item)) for item_id, item in items):
        for ngram in filter(
            None,
            (
                item[start : start + width]
                for start in range(max(len(item) - width + 1, 1))
            ),
        ):
            for start in (
                start
                for start in term_positions[ngram[0]]
                if terms[start : start + len(ngram)] == ngram
            ):
                matched_positions.update(range(start, start + len(ngram)))
                matched_ids.add(item_id)
    return len(terms), len(matched_positions), sorted(map(str, matched_ids - {None}))


def remove_repeated_runs(texts, min_lines, min_words):
    """Scan texts in order, removing previously seen line runs that reach ``min_lines`` lines or ``min_words`` words."""
    run_ids, cleaned_texts = {}, []
    for text in texts:
        lines, deleted_indices = (text or "").split("\n"), set()
        nonblank_lines = [
            (i, line, len(split_words(line)))
            for i, line in enumerate(lines)
            if split_words(line)
        ]
        for start, (first_index, _, _) in enumerate(nonblank_lines):
            run_id, run_words = None, 0
            for run_lines, (last_index, line, line_words) in enumerate(
                nonblank_lines[start:], 1
            ):
                run_words += line_words
                if (run_id, line) in run_ids and (
                    run_lines >= min_lines or run_words >= min_words
                ):
                    deleted_indices.update(range(first_index, last_index + 1))
                run_id = run_ids.setdefault((run_id, line), len(run_ids))
        cleaned_texts.append(
            text
            and "\n".join(
                line for i, line in enumerate(lines) if i not in deleted_indices
            )
        )
    return cleaned_texts


def source_targets(documents, weights=(5, 2, 1), ratio=1.5, epochs=2):
    """Compute the target word count per source from (text, source) rows."""
    word_counts = defaultdict(int)
    for text, source in documents:
        word_counts[source] += len(split_words(text))
    sorted_sources = sorted(word_counts, key=lambda source: (source is None, source))
    uncapped_weights = {
        source: weights[i % len(weights)] for i, source in enumerate(sorted_sources)
    }
    targets, unallocated = dict.fromkeys(word_counts, 0.0), ratio * sum(
        word_counts.values()
    )
    while unallocated and uncapped_weights:
        shares = {
            source: unallocated * weight / sum(uncapped_weights.values())
            for source, weight in uncapped_weights.items()
        }
        unallocated = 0
        for source, share in shares.items():
            targets[source] += share
            if targets[source] > epochs * word_counts[source]:
                unallocated += targets[source] - epochs * word_counts[source]
                targets[source] = float(epochs * word_counts[source])
                del uncapped_weights[source]
    return targets


def is_finite(vector):
    return bool(vector) and None not in vector and all(map(math.isfinite, vector))


def hard_negatives(embeddings, is_anchor, positives=5, negatives=3, percents=(50, 95)):
    """Mine hard-negative triplets from (ID, vector, label) rows by scoring every row against every anchor."""
    rows = [
        (vec_id, [math.floor(256 * component) for component in vector], label)
        for vec_id, vector, label in embeddings
        if vec_id is not None and label is not None and is_finite(vector)
    ]
    triplets = []
    for anchor in (row for row in rows if is_anchor(row[0])):
        candidates = [
            row for row in rows if row is not anchor and len(row[1]) == len(anchor[1])
        ]
        scored = [
            (math.sumprod(anchor[1], codes), vec_id, label == anchor[2])
            for vec_id, codes, label in candidates
        ]
        scored.sort(key=lambda row: (-row[0], row[1]))
        for pos_score, pos_id, _ in [row for row in scored if row[2]][:positives]:
            eligible = [
                row
                for row in scored
                if not row[2]
                and percents[0] * pos_score <= 100 * row[0] <= percents[1] * pos_score
            ]
            for rank, (neg_score, neg_id, _) in enumerate(eligible[:negatives], 1):
                triplets.append((anchor[0], pos_id, rank, neg_id, pos_score, neg_score))
    return triplets


def sha256(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def leaf_digest(doc_id, text, lang, source, n_chars):
    values = (doc_id, source, lang, n_chars, text)
    return sha256(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in values
        )
    )


def merkle_tree(digests, fan_out):
    """Return the Merkle root and each leaf's inclusion proof, as (left siblings, right siblings) per level."""
    proofs, positions = [[] for _ in digests], range(len(digests))
    while len(digests) > 1:
        groups = [list(group) for group in batched(digests, fan_out)]
        for proof, (group, position) in zip(
            proofs, (divmod(position, fan_out) for position in positions)
        ):
            proof.append((groups[group][:position], groups[group][position + 1 :]))
        digests, positions = [sha256(*group) for group in groups], [
            position // fan_out for position in positions
        ]
    return digests[0], proofs


def manifest_proofs(documents, fan_out=8):
    """Return (ID, leaf, subroot, proof, root) for each (ID, text, language, source, length) row."""
    groups = defaultdict(list)
    for row in sorted(
        documents, key=lambda row: (row[0] is None, row[0], leaf_digest(*row))
    ):
        groups[row[2]].append((row[0], leaf_digest(*row)))
    sorted_groups = [
        groups[lang]
        for lang in sorted(
            groups, key=lambda lang: (lang is not None, (lang or "").encode())
        )
    ]
    subtrees = [
        merkle_tree([leaf for _, leaf in members], fan_out) for members in sorted_groups
    ]
    root, subroot_proofs = merkle_tree([subroot for subroot, _ in subtrees], fan_out)
    return [
        (doc_id, leaf, subroot, proof + subroot_proof, root)
        for members, (subroot, proofs), subroot_proof in zip(
            sorted_groups, subtrees, subroot_proofs
        )
        for (doc_id, leaf), proof in zip(members, proofs)
    ]


def folded_root(digest, proof):
    for left, right in proof:
        digest = sha256(*left, digest, *right)
    return digest
