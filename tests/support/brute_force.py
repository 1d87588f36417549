"""Brute-force reference implementations of operators that cannot be expressed in SQL."""

from functools import cache


def components(edges):
    component_by_node = {}
    for a, b in edges:
        merged = component_by_node.get(a, frozenset([a])) | component_by_node.get(
            b, frozenset([b])
        )
        component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


@cache
def edit_distance(a, b):
    if not a or not b:
        return len(a) + len(b)
    substitution_cost = edit_distance(a[1:], b[1:]) + (a[0] != b[0])
    return min(
        substitution_cost, edit_distance(a[1:], b) + 1, edit_distance(a, b[1:]) + 1
    )


@cache
def trigrams(text):
    return frozenset(text[start : start + 3] for start in range(len(text) - 2))


def jaccard(a, b):
    return len(trigrams(a) & trigrams(b)) / (len(trigrams(a) | trigrams(b)) or 1)


def greedy_pairs(earlier, later, max_days):
    """Return greedy one-to-one (gap, earlier id, later id) matches of two (id, key, day) lists."""
    candidates = [
        ((end - start).days, earlier_id, later_id)
        for earlier_id, earlier_key, start in earlier
        for later_id, later_key, end in later
        if earlier_key == later_key and 0 <= (end - start).days <= max_days
    ]
    matches = []
    for pair in sorted(candidates):
        if all(pair[1] != match[1] and pair[2] != match[2] for match in matches):
            matches.append(pair)
    return matches
