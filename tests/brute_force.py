"""Brute-force reference implementations for results that cannot be expressed in SQL."""

import math
from collections import Counter, defaultdict
from difflib import SequenceMatcher
from functools import cache
from itertools import combinations

THRESHOLDS = {2: 0.605, 3: 0.705}


def similarity_if_above(text, phrase, threshold):
    """Return the similarity if it exceeds the threshold, otherwise None."""
    if not text or 2 * min(len(text), len(phrase)) <= threshold * (
        len(text) + len(phrase)
    ):
        return None
    ratio = _ratio(text, phrase)
    return ratio if ratio > threshold else None


@cache
def _ratio(text, phrase):
    return SequenceMatcher(None, text, phrase, autojunk=False).ratio()


def find_matches(text, ranking):
    """Return the ranked phrases that fuzzy-match the text, in tag order, with their similarity scores."""
    return [
        {"phrase": row["phrase"], "n_words": row["n_words"], "similarity": ratio}
        for row in sorted(ranking, key=lambda row: (row["n_words"], row["place"]))
        if (
            ratio := similarity_if_above(
                text, row["phrase"], THRESHOLDS[row["n_words"]]
            )
        )
    ]


def expected_tags(text, ranking):
    if text is None or {row["n_words"] for row in ranking} != {2, 3}:
        return None
    return [match["phrase"] for match in find_matches(text, ranking)]


def similar_pairs(ranking):
    sorted_phrases = sorted((row["phrase"], row["n_words"]) for row in ranking)
    return [
        {"earlier": earlier, "later": later, "n_words": size, "similarity": ratio}
        for (earlier, size), (later, later_size) in combinations(sorted_phrases, 2)
        if size == later_size and (ratio := similarity_if_above(later, earlier, 0.605))
    ]


def groups(ranking):
    """Greedily group similar phrases in a single sorted pass and return the leader/member rows."""
    variants = defaultdict(list)
    for pair in similar_pairs(ranking):
        variants[pair["earlier"]].append(pair["later"])
    rows, assigned_phrases = [], set()
    for phrase, size in sorted((row["phrase"], row["n_words"]) for row in ranking):
        if phrase not in assigned_phrases:
            assigned_phrases.update(variants[phrase])
            rows += [
                {"leader": phrase, "member": member, "n_words": size}
                for member in [phrase, *variants[phrase]]
            ]
    return rows


def cohesion(term_sets, cluster_ids):
    """Return the ratio of mean pairwise term overlap within clusters to that across all documents."""

    def count_overlap_and_pairs(docs):
        doc_freqs = Counter(term for terms in docs for term in terms)
        return sum(math.comb(n, 2) for n in doc_freqs.values()), math.comb(len(docs), 2)

    docs_by_cluster = defaultdict(list)
    for terms, cluster_id in zip(term_sets, cluster_ids):
        docs_by_cluster[cluster_id].append(terms)
    overlap_within, pairs_within = map(
        sum, zip(*map(count_overlap_and_pairs, docs_by_cluster.values()))
    )
    total_overlap, total_pairs = count_overlap_and_pairs(term_sets)
    return (overlap_within / pairs_within) / (total_overlap / total_pairs)


def lift(term_lists, docs_by_term, n_docs):
    """Return the ratio of observed co-occurrences of terms in the same list to those expected under independence."""
    pairs = [
        (docs_by_term[a], docs_by_term[b])
        for terms in term_lists
        for a, b in combinations(terms, 2)
    ]
    return sum(len(a & b) for a, b in pairs) / sum(
        len(a) * len(b) / n_docs for a, b in pairs
    )
