"""Lines that hosts repeat, against plain Python, for hosts of any size. All texts are made up."""

import random
from collections import defaultdict

import pyarrow as pa

from pathwright.llm import quality


def removed_words(rows, max_share=0.02, least=5):
    """Words in furniture lines of each row, by going through all texts of a host for each line."""
    texts = defaultdict(set)
    for _, text, host in rows:
        texts[host or ""].add(text or "")
    sketch = {t: int(quality.sketches(pa.array([t.encode()], pa.binary()))[0]) for some in texts.values() for t in some}
    own = 1 - (1.6 / 1.8) ** 4
    normal = lambda line: " ".join(line.lower().split())
    gone = {}
    for host, some in texts.items():
        holders = defaultdict(set)
        for text in some:
            for line in text.split("\n"):
                holders[normal(line)].add(text)
        for line, found in holders.items():
            kinds = len({sketch[t] for t in found})
            gone[host, line] = bool(line) and len(found) > max_share * len(some) and kinds >= max(least, own * len(found))
    return [sum(len(line.split()) for line in (text or "").split("\n") if gone[host or "", normal(line)]) for _, text, host in rows]


def test_hosts_of_any_size(spark):
    chance = random.Random(5)
    some = lambda n: " ".join(f"w{chance.randrange(20_000)}" for _ in range(n))
    footer, rare = "Read  more of this on our front page today", "a line that only a few texts have"
    rows = []
    for host, size in (("five", 5), ("fifty", 50), ("many", 2000), (None, 19)):
        rows += [(None if k % 3 == 0 else k % 7, "\n".join([some(60), footer.upper() if k % 2 else footer, *([rare] if k < 4 else [])]), host)
                 for k in range(size)]
    # A third of a host are near copies: the same lines, and one of their own.
    notice = "\n".join(some(40) for _ in range(10))
    copies = [(9000 + k, f"{notice}\n{some(4)}", "copies") for k in range(60)]
    rows += copies + copies[:5] + [(9500 + k, some(80), "copies") for k in range(120)] + [(1, None, "five"), (None, "", None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    done = sorted(((r["doc_id"] is None, r["doc_id"] or 0, r["n_words"], r["n_removed_words"]) for r in quality.judge(table).collect()))
    expected = removed_words(rows)
    assert done == sorted((k is None, k or 0, len((t or "").split()), n) for (k, t, _), n in zip(rows, expected))
    for (key, text, host), n in zip(rows, expected):
        assert n == (9 if host != "copies" and text else 0)
