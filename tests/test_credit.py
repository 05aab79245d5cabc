"""Page credit against following the chain step by step."""

import random

import pytest

from pathwright.operators.credit import page_credit


def followed(steps, starts, removed=()):
    """Chance of the goal from each page, and from the starts, by many single steps."""
    leaving = {}
    for a, _, n in steps:
        leaving[a] = leaving.get(a, 0) + n
    pages = {p for a, b, _ in steps for p in (a, b)} | {p for p, _ in starts}
    chance = {p: float(p == "buy") for p in pages}
    for _ in range(3000):
        new = {p: float(p == "buy") for p in pages}
        for a, b, n in steps:
            if a not in ("buy", "0", *removed):
                new[a] += n / leaving[a] * chance[b]
        chance = new
    return chance, sum(n * chance[p] for p, n in starts) / sum(n for _, n in starts)


@pytest.mark.parametrize("seed", range(4))
def test_matches_single_steps(spark, seed):
    rng = random.Random(seed)
    pages = ["home", "listing", "product", "bag", None, "help", "stuck"]
    steps = {(rng.choice(pages[:6]), rng.choice([*pages, "buy", "0", "leaf"])): rng.randrange(1, 9) for _ in range(25)}
    steps |= {("stuck", "stuck"): 3, ("buy", "home"): 2, ("home", "0"): 1, (None, "0"): 1}
    steps = [(a, b, n) for (a, b), n in steps.items()]
    starts = [("home", 5), (None, 2), ("buy", 1), ("alone", 1), ("product", 3)]
    got = page_credit(spark.createDataFrame(steps, "a string, b string, n long"), spark.createDataFrame(starts, "p string, n long"), "buy", "0")
    chance, total = followed(steps, starts)
    assert {r[0] for r in got} == chance.keys() - {"buy", "0"}
    for page, probability, lost in got:
        assert probability == pytest.approx(chance[page], abs=1e-6)
        assert lost == pytest.approx(1 - followed(steps, starts, (page,))[1] / total, abs=1e-6)


def test_without_purchases(spark):
    steps = spark.createDataFrame([("home", "0", 3)], "a string, b string, n long")
    starts = spark.createDataFrame([("home", 3)], "p string, n long")
    assert page_credit(steps, starts, "buy", "0") == [("home", 0.0, None)]
    assert page_credit(steps.limit(0), starts.limit(0), "buy", "0") == []
