"""Credit of pages for purchases, from a first-order Markov chain over page types.

Spark counts how often one page follows another. What is left is one number per pair of page types,
however many hits there are, and a linear system over the pages gives all results exactly.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
from pyspark.sql import DataFrame

#: A page type is a kind of page, not an address; more than this many are a mistake in the input.
MOST_PAGES = 5000


def _index(pairs: dict[tuple, float], goal: str) -> list:
    """Pages from which the goal can be reached, without the goal itself."""
    before = defaultdict(set)
    for a, b in pairs:
        before[b].add(a)
    found, new = {goal}, [goal]
    while new:
        for page in before[new.pop()] - found:
            found.add(page)
            new.append(page)
    return sorted(found - {goal}, key=lambda page: (page is None, page))


def page_credit(steps: DataFrame, starts: DataFrame, goal: str, end: str) -> list[tuple[str | None, float, float | None]]:
    """For each page, but the goal and the end: the probability that a journey on it reaches the goal, and
    the share of goals that would be lost if every journey ended on this page. ``steps`` holds
    ``from_page, to_page, views`` and ``starts`` ``page, sessions``, each pair and page once; NULL is a
    page. A journey ends at ``end`` or on a page that nothing leaves. The share is NULL if no journey
    reaches the goal."""
    rows = steps.limit(MOST_PAGES ** 2 + 1).collect()
    began = {r[0]: r[1] for r in starts.limit(MOST_PAGES + 1).collect()}
    pages = {page for r in rows for page in r[:2]} | began.keys()
    if len(pages) > MOST_PAGES:
        raise ValueError(f"more than {MOST_PAGES} page types")
    leaving: dict = defaultdict(int)
    for a, _, views in rows:
        leaving[a] += views
    chance = {(a, b): views / leaving[a] for a, b, views in rows if a not in (goal, end)}

    # Only pages from which the goal can be reached matter; among them the system has one solution.
    names = _index(chance, goal)
    place = {page: k for k, page in enumerate(names)}
    moves, bought = np.zeros((len(names), len(names))), np.zeros(len(names))
    for (a, b), p in chance.items():
        if a in place and b == goal:
            bought[place[a]] = p
        elif a in place and b in place:
            moves[place[a], place[b]] = p
    visits = np.linalg.inv(np.eye(len(names)) - moves)
    reach = visits @ bought
    first = np.array([began.get(page, 0) for page in names], float) / max(sum(began.values()), 1)
    total = first @ reach + began.get(goal, 0) / max(sum(began.values()), 1)
    # The chance of ever coming to a page is its expected number of visits by that of its returns.
    lost = (first @ visits) / np.diag(visits) * reach / total if total else reach
    return [(page, float(reach[place[page]]) if page in place else 0.0,
             None if not total else float(lost[place[page]]) if page in place else 0.0)
            for page in sorted(pages - {goal, end}, key=lambda page: (page is None, page))]
