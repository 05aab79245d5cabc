"""Near duplicates and repeated passages against brute force."""

import random

import pytest
from pyspark.sql import functions as F

from pathwright.llm import near
from pathwright.llm.components import components


def runs(text):
    words = (text or "").split()
    return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def similarity(a, b):
    return len(a & b) / len(a | b) if a | b else 1.0


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: families of edited copies, exact copies, short, empty and missing ones."""
    chance = random.Random(5)
    word = lambda: f"w{chance.randrange(3000)}"
    out = []
    for family in range(25):
        base = [word() for _ in range(chance.choice([4, 30, 120, 400]))]
        for _ in range(chance.choice([1, 2, 12])):
            copy = [w if chance.random() > 0.01 * (family % 4) else word() for w in base]
            out.append(" ".join(copy))
    return out + [None, "", " \n", "one", "one", "two three", "three two", "a a a a a a a a", "a a a a a a", out[3], out[3]]


@pytest.mark.parametrize("block", [near.BLOCK, 3])
def test_links_equal_brute_force(spark, texts, monkeypatch, block):
    monkeypatch.setattr(near, "BLOCK", block)
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("branch", F.lit("clash"))
    done = {r["doc_id"]: r for r in near.near_duplicates(rows, recall=0.9999).collect()}
    sets = list(map(runs, texts))
    linked = {k: {j for j in range(len(sets)) if j != k and similarity(sets[k], sets[j]) >= 0.8} for k in range(len(sets))}
    assert set(done) == set(linked)
    for k, others in linked.items():
        group, ahead = {k}, [k]
        while ahead:
            new = linked[ahead.pop()] - group
            group |= new
            ahead += new
        assert (done[k]["n_links"], done[k]["class_id"]) == (len(others), min(group)), texts[k]


def test_prefixes_shorten_until_the_recall_is_met():
    length = near.prefix_length(0.8, 0.99)
    found = lambda n: 1 - (1 - 0.8 ** n) ** near.TREES
    assert found(length) >= 0.99 > found(length + 1)
    assert near.prefix_length(0.8, 0.5) > length


def test_components_of_paths_stars_and_rings(spark):
    edges = [(k, k + 1) for k in range(100, 160)] + [(7, k) for k in range(200, 260)] + [(300, 301), (301, 302), (302, 300), (5, 5)]
    found = dict(components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert found == {**{k: 100 for k in range(101, 161)}, **{k: 7 for k in range(200, 260)}, 301: 300, 302: 300}


def test_no_texts(spark):
    assert near.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
