"""Brute-force reference implementations of the distributed algorithms."""

from __future__ import annotations

from collections import defaultdict
from statistics import fmean


def neighbours(pairs) -> dict[object, set]:
    adjacency = defaultdict(set)
    for src, dst in pairs:
        adjacency[src].add(dst)
    return adjacency


def build_undirected_adjacency(edges) -> dict[object, set]:
    return neighbours([*edges, *((dst, src) for src, dst in edges)])


def edit_distance(left: str, right: str) -> int:
    costs = list(range(len(right) + 1))
    for i, left_char in enumerate(left, start=1):
        prev_costs, costs = costs, [i]
        for j, right_char in enumerate(right):
            costs.append(
                min(
                    prev_costs[j] + (left_char != right_char),
                    prev_costs[j + 1] + 1,
                    costs[-1] + 1,
                )
            )
    return costs[-1]


def components(edges) -> list[set]:
    graph = build_undirected_adjacency(edges)
    result = []
    while graph:
        component, stack = set(), [next(iter(graph))]
        while stack:
            node = stack.pop()
            component.add(node)
            stack.extend(graph.pop(node, ()))
        result.append(component)
    return result


def page_rank(edges, iterations: int) -> dict:
    graph = build_undirected_adjacency(edges)
    scores = dict.fromkeys(graph, 1.0)
    for _ in range(iterations):
        scores = {
            node: 0.15
            + 0.85 * sum(scores[src] / len(graph[src]) for src in graph[node])
            for node in graph
        }
    return scores


def film_scores(ratings: dict[tuple[int, int], float], iterations: int) -> dict:
    """Return each film's score, adjusted for user bias. ``ratings`` maps (user, film) to a rating."""
    global_mean = fmean(ratings.values())
    films_by_user = neighbours(ratings)
    users_by_film = neighbours((film, user) for user, film in ratings)

    def damped_mean(residuals: list[float]) -> float:
        return sum(residuals) / (len(residuals) + 5)

    user_bias = dict.fromkeys(films_by_user, 0.0)
    for _ in range(iterations):
        film_bias = {
            f: damped_mean([ratings[u, f] - global_mean - user_bias[u] for u in users])
            for f, users in users_by_film.items()
        }
        user_bias = {
            u: damped_mean([ratings[u, f] - global_mean - film_bias[f] for f in films])
            for u, films in films_by_user.items()
        }
    return {film: global_mean + bias for film, bias in film_bias.items()}


def top_overlaps(memberships, k: int) -> list[tuple]:
    members_by_item = neighbours(pair for pair in memberships if None not in pair)
    result = []
    for item, members in members_by_item.items():
        candidates = [
            (
                -len(members & other_members) / len(members | other_members),
                other,
                len(members & other_members),
            )
            for other, other_members in members_by_item.items()
        ]
        top_k = sorted(
            candidate
            for candidate in candidates
            if candidate[1] != item and candidate[2]
        )[:k]
        result += [
            (item, rank, other, n_shared, -neg_jaccard)
            for rank, (neg_jaccard, other, n_shared) in enumerate(top_k, start=1)
        ]
    return sorted(result)
