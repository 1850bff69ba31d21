"""Reference implementations of the scoring and graph algorithms, using exact arithmetic."""

from fractions import Fraction
from itertools import combinations


def lcs_length(a, b):
    prev_row = [0] * (len(b) + 1)
    for x in a:
        row = [0]
        for j, y in enumerate(b):
            row.append(prev_row[j] + 1 if x == y else max(prev_row[j + 1], row[j]))
        prev_row = row
    return prev_row[-1]


def levenshtein(a, b):
    prev_row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row = [i]
        for j, y in enumerate(b):
            row.append(min(prev_row[j] + (x != y), prev_row[j + 1] + 1, row[j] + 1))
        prev_row = row
    return prev_row[-1]


def ratio(a, b):
    return Fraction(200 * lcs_length(a, b), len(a) + len(b)) if a and b else 0


def partial_ratio(a, b):
    best = 0
    for short, long in ((a, b), (b, a)):
        if len(short) <= len(long):
            windows = [long[i : i + len(short)] for i in range(len(long))]
            windows += [long[:n] for n in range(len(short))]
            best = max([best, *(ratio(short, window) for window in windows)])
    return best


def name_score(a, b):
    if not a or not b:
        return 0.0
    token_lists = a.split(), b.split()
    token_sorted = [" ".join(sorted(tokens)) for tokens in token_lists]
    common = sorted(set(token_lists[0]) & set(token_lists[1]))
    length_ratio = Fraction(max(len(a), len(b)), min(len(a), len(b)))
    if length_ratio < Fraction(3, 2):
        token_sets = [
            " ".join(common + sorted(set(tokens) - set(common)))
            for tokens in ([], *token_lists)
        ]
        token_score = max(
            ratio(*token_sorted), *(ratio(x, y) for x, y in combinations(token_sets, 2))
        )
        return float(max(ratio(a, b), Fraction(95, 100) * token_score))
    scale = Fraction(9, 10) if length_ratio <= 8 else Fraction(6, 10)
    partial_token_score = 100 if common else partial_ratio(*token_sorted)
    return float(
        max(
            ratio(a, b),
            scale * partial_ratio(a, b),
            Fraction(95, 100) * scale * partial_token_score,
        )
    )


def connected_components(nodes, edges):
    """Map each node to its connected component, as a frozenset."""
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    return components


def nearest_origins(origins, edges):
    best_routes = {origin: (0, origin) for origin in origins}
    frontier = dict(best_routes)
    while frontier:
        candidates = sorted(
            ((frontier[src][0] + 1, frontier[src][1]), dst)
            for src, dst in edges
            if src in frontier and dst is not None and dst not in best_routes
        )
        frontier = {dst: route for route, dst in reversed(candidates)}
        best_routes |= frontier
    return [(node, *route) for node, route in best_routes.items()]


def area_under_curve(labels, scores):
    positives = [score for label, score in zip(labels, scores) if label]
    negatives = [score for label, score in zip(labels, scores) if not label]
    u_statistic = sum((p > n) + (p == n) / 2 for p in positives for n in negatives)
    return u_statistic / (len(positives) * len(negatives))
