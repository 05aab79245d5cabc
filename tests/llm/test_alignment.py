"""Token alignment against a version that looks at every byte."""

import os
from collections import Counter, defaultdict
from hashlib import sha256
from random import Random

import sentencepiece
from tokenizers import Tokenizer

from pathwright.llm import alignment, tokens

FOLDER = os.environ["TOKENIZER_DIR"]
FILES = tuple(os.path.join(FOLDER, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))


def brute(texts):
    """Expected row of each text."""
    first, second = Tokenizer.from_file(FILES[0]), sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    first.encode_special_tokens = True
    pieces = tokens.vocabulary(FILES[0]).pieces.to_pylist()
    content = lambda i: bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode()
    out, pairs = [], []
    for text in texts:
        a = first.encode(" " + text, add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        ends = []
        for ids, piece in ((a, pieces.__getitem__), (b, content)):
            ends.append([0])
            for i in ids:
                ends[-1].append(ends[-1][-1] + len(piece(i)))
        whole = (" " + (text or "")).encode()
        if not text or b"".join(map(pieces.__getitem__, a)) != whole or b"".join(map(content, b)) != whole:
            out.append((0, 0, 0, 0, ""))
            pairs.append([])
            continue
        cuts = sorted(set(ends[0]) & set(ends[1]))
        part = lambda ids, at, lo, hi: ",".join(str(i) for i, end in zip(ids, at[1:]) if lo < end <= hi)
        groups = [part(a, ends[0], *c) + "|" + part(b, ends[1], *c) for c in zip(cuts, cuts[1:])]
        covered = [set(), set()]
        for k, at in enumerate(ends):
            covered[k] = [n for n, (lo, hi) in enumerate(zip(at, at[1:])) for _ in range(lo, hi)]
        links = sorted(set(zip(*covered)))
        pairs.append([(a[i], b[j]) for i, j in links])
        out.append((len(a), len(b), len(groups), len(links), sha256(";".join(groups).encode()).hexdigest()))
    count = Counter(p for some in pairs for p in some)
    most = defaultdict(int)
    for (_, b), n in count.items():
        most[b] = max(most[b], n)
    return [(*row, sum(count[p] == most[p[1]] for p in some), sum(count[p] for p in some)) for row, some in zip(out, pairs)]


def test_matches_brute_force(spark):
    rng = Random(3)
    odd = [None, "", " ", "  ", "\n", "a", " a", "a ", "two  spaces\n\n  and lines \t\n", "<|endoftext|> </s> <s> <0x41>", "a▁b", "\x00\x1c x\x1c y",
           "naïve café — ¿qué? 漢字かな交じり文 🙂🙃 é", "don't we'll it's", "x" * 3000, "漢字" * 500, "a b 　 c", "{\r\n  return;\r\n}"]
    parts = ["the ", "token", "ization ", "é", "ß ", "\n", " ", "42", ".", "'s", "字", "🙂", "_", "\t", "Wort "]
    texts = odd + ["".join(rng.choices(parts, k=rng.randrange(60))) for _ in range(150)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    names = ["n_a", "n_b", "n_groups", "n_links", "groups_sha256", "n_best", "count_sum"]
    got = {r["doc_id"]: tuple(r[n] for n in names) for r in alignment.align_tokens(rows, FILES).collect()}
    assert [k for k, want in enumerate(brute(texts)) if got[k][:5] != want[:5]] == []
    for k, want in enumerate(brute(texts)):
        assert got[k] == want, (k, texts[k])


def test_repeated_and_missing_keys(spark):
    rows = spark.createDataFrame([(None, "one text"), (1, "one text"), (1, "one text"), (1, None)], "doc_id long, text string")
    got = alignment.align_tokens(rows, FILES)
    assert sorted(r.n_a for r in got.collect()) == [0, 2, 2, 2]
    assert alignment.align_tokens(rows.limit(0), FILES).isEmpty()
