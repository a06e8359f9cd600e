"""Brute-force reference implementations that compute the operators' expected results."""

import itertools
import re
from collections import Counter, defaultdict
from fractions import Fraction


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def rank(doc_id):
    return float("inf") if doc_id is None else doc_id


def runs(items, length):
    return [tuple(items[i : i + length]) for i in range(len(items) - length + 1)]


def word_shingles(text):
    tokens = words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    return set(runs(tokens, min(5, len(tokens)))) if tokens else set()


def char_shingles(line):
    normalized = " ".join(words(line.lower()))
    return set(runs(normalized, min(8, len(normalized))))


def connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    parents = {node: node for node in nodes}

    def find(node):
        while parents[node] != node:
            node = parents[node]
        return node

    for src, dst in edges:
        low, high = sorted((find(src), find(dst)))
        parents[high] = low
    return {node: find(node) for node in nodes}


def similar_groups(sets, threshold_pct):
    """Cluster ``sets`` by Jaccard similarity and map each index to the smallest in its cluster."""
    postings = defaultdict(list)
    for index, elements in enumerate(sets):
        for element in elements:
            postings[element].append(index)
    overlaps = Counter(
        pair for ids in postings.values() for pair in itertools.combinations(ids, 2)
    )
    edges = [
        (a, b)
        for (a, b), overlap in overlaps.items()
        if 100 * overlap >= threshold_pct * (len(sets[a]) + len(sets[b]) - overlap)
    ]
    return connected_components(range(len(sets)), edges)


def near_duplicates(rows):
    rows = sorted(rows, key=lambda row: rank(row[0]))
    sets = [word_shingles(row[1]) for row in rows]
    root_ids = [rows[root][0] for root in similar_groups(sets, 75).values()]
    return [
        (r[0], len(s), root_id, r[0] == root_id)
        for r, s, root_id in zip(rows, sets, root_ids)
    ]


def remove_duplicate_lines(rows):
    """Remove near-duplicate lines and return ``{(doc_id, text): cleaned text}``."""
    docs = sorted({tuple(row[:2]) for row in rows}, key=lambda doc: rank(doc[0]))
    lines = {doc: list(enumerate((doc[1] or "").split("\n"))) for doc in docs}
    occurrences = [
        (doc, line_no, line)
        for doc in docs
        for line_no, line in lines[doc]
        if words(line)
    ]
    roots = similar_groups([char_shingles(line) for _, _, line in occurrences], 80)
    duplicates = {
        occurrences[index][:2] for index, root in roots.items() if index != root
    }
    return {
        doc: doc[1]
        and "\n".join(
            line for line_no, line in lines[doc] if (doc, line_no) not in duplicates
        )
        for doc in docs
    }


def repeated_positions(rows, length):
    """Return each row's word positions covered by n-grams shared with a row with a smaller ID."""
    min_ranks = {}
    for row in sorted(rows, key=lambda row: rank(row[0])):
        for ngram in runs(words(row[1]), length):
            min_ranks.setdefault(ngram, rank(row[0]))
    return [
        {
            position
            for start, ngram in enumerate(runs(words(row[1]), length))
            if min_ranks[ngram] < rank(row[0])
            for position in range(start, start + length)
        }
        for row in rows
    ]


def measures(text):
    tokens = words(text)
    nonblank_lines = [line for line in (text or "").split("\n") if words(line)]
    counts = Counter(runs(tokens, 3))
    repeated = {
        i + j
        for i, ngram in enumerate(runs(tokens, 3))
        if counts[ngram] > 1
        for j in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(nonblank_lines) - len(set(nonblank_lines)),
        len(repeated),
    )


def top_k(queries, candidates, k):
    result = []
    for query_id, query in queries:
        scores = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        ]
        ranked = enumerate(sorted(scores)[:k], 1)
        result += [
            (query_id, position, vec_id, -score) for position, (score, vec_id) in ranked
        ]
    return result


def mix_targets(sizes, weights, budget, max_passes):
    """Allocate the budget by weight, capping sources at their limit and redistributing the rest."""
    targets, remaining = {}, Fraction(budget) * sum(sizes.values())
    while uncapped := [source for source in sizes if source not in targets]:
        rate = remaining / sum(weights[source] for source in uncapped)
        limits = {source: max_passes * sizes[source] for source in uncapped}
        capped = {
            source: limit
            for source, limit in limits.items()
            if rate * weights[source] > limit
        }
        targets |= capped or {source: rate * weights[source] for source in uncapped}
        remaining -= sum(capped.values())
    return {source: float(target) for source, target in targets.items()}
