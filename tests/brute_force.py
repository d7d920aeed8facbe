"""Brute-force reference implementations in plain Python, used to compute expected test results."""

import math
from collections import Counter, defaultdict


def vectors(entries) -> dict:
    """Build ``{id: {feature: value}}`` from ``(id, feature, value)`` entries, dropping all-zero vectors."""
    vectors_by_id = defaultdict(dict)
    for key, feature, value in entries:
        vectors_by_id[key][feature] = value
    return {
        key: vector for key, vector in vectors_by_id.items() if any(vector.values())
    }


def compute_cosines(entries) -> dict:
    """Return ``{(id, other): (n_common, dot, cosine)}`` for all ordered pairs with a common feature."""
    pairs = {}
    all_vectors = vectors(entries)
    for a, left in all_vectors.items():
        for b, right in all_vectors.items():
            if a != b and (common := left.keys() & right.keys()):
                dot = float(sum(left[feature] * right[feature] for feature in common))
                pairs[a, b] = (
                    len(common),
                    dot,
                    dot / (math.hypot(*left.values()) * math.hypot(*right.values())),
                )
    return pairs


def rank_top_k(scores: dict, k: int) -> list[tuple]:
    """Return ``(id, other, score, rank)`` for the top ``k`` scores per id in ``{(id, other): score}``."""
    ranks, rows = Counter(), []
    for (a, b), score in sorted(
        scores.items(), key=lambda entry: (-round(entry[1], 9), entry[0][1])
    ):
        ranks[a] += 1
        if ranks[a] <= k:
            rows.append((a, b, score, ranks[a]))
    return rows


def neighbours(entries, k: int) -> list[tuple]:
    return rank_top_k(
        {pair: cosine for pair, (_, _, cosine) in compute_cosines(entries).items()}, k
    )


def to_item_entries(ratings) -> list[tuple]:
    return [(item, user, rating) for user, item, rating in ratings]


def to_user_entries(ratings) -> list[tuple]:
    return [(user, item, math.trunc(rating)) for user, item, rating in ratings]


def compute_recommendations(ratings, item_based: bool, k: int, n: int) -> list[tuple]:
    scores = defaultdict(float)
    for source, neighbour, cosine, _ in neighbours(
        to_item_entries(ratings) if item_based else to_user_entries(ratings), k
    ):
        for user, item, rating in ratings:
            if item_based and item == source:
                scores[user, neighbour] += cosine * rating
            if not item_based and user == neighbour:
                scores[source, item] += cosine * rating
    rated_pairs = {(user, item) for user, item, _ in ratings}
    return rank_top_k(
        {pair: score for pair, score in scores.items() if pair not in rated_pairs}, n
    )


def simulate_expiring_counter(
    batches: dict[int, list[str]], idle: int
) -> dict[str, list[tuple]]:
    """Process ``{batch: words}`` in batch order and return each report's rows, with times as batch numbers."""
    reports, state = defaultdict(list), {}
    for batch in range(min(batches), max(batches) + 1):
        prev_words = set(state)
        for word, n in Counter(batches.get(batch, [])).items():
            total, first_seen, _ = state.get(word, (0, batch, batch))
            state[word] = (total + n, first_seen, batch)
            reports["updates"].append((batch, word, n, total + n))
        for word in [
            word
            for word, (_, _, last_seen) in state.items()
            if batch - last_seen == idle
        ]:
            reports["expiries"].append((batch + 1, word, state.pop(word)[0]))
        reports["snapshots"] += [
            (batch, word, total, len(state)) for word, (total, _, _) in state.items()
        ]
        if state or prev_words:
            reports["live_counts"].append(
                (
                    batch,
                    len(state),
                    len(state.keys() - prev_words),
                    len(prev_words - state.keys()),
                )
            )
    reports["live_words"] = [(word, *stats) for word, stats in state.items()]
    return reports
