"""Shared lines against a brute-force version."""

from collections import defaultdict

from pathwright.llm import lines

SPACE = " \t\n\v\f\r"
UPPER = {a: a + 32 for a in range(65, 91)}


def brute(rows):
    """Texts without shared lines, by plain dictionaries."""
    holders = defaultdict(list)
    keys = lambda text: [line.strip(SPACE).translate(UPPER) for line in (text or "").split("\n")]
    rank = lambda doc: -1 if doc is None else doc
    for doc, text in rows:
        for k in set(keys(text)):
            if len(k) >= 20:
                holders[k].append(rank(doc))
    out = []
    for doc, text in rows:
        body = (text or "").split("\n")
        kept = [line for line, k in zip(body, keys(text))
                if len(holders.get(k, ())) < 3 or rank(doc) == max(holders[k])]
        out.append((doc, "\n".join(kept), len(body), len(body) - len(kept)))
    return sorted(out, key=str)


def found(spark, rows, schema="doc_id long, text string"):
    left = lines.drop_shared_lines(spark.createDataFrame(rows, schema))
    return sorted((tuple(r) for r in left.select("doc_id", "text", "n_lines", "n_dropped").collect()), key=str)


def test_matches_brute_force(spark):
    note, short, accents = "All rights reserved by the owner.", "nineteen characters", "ÄÖÜäöüéèêçñåæøœßðþÿž"
    rows = [(k, "\n".join([f"Only document {k} says this line.", note if k % 2 else f"\t{note.upper()} \r", short,
                           accents if k < 9 else accents.lower(), note if k % 5 == 0 else ""])) for k in range(40)]
    rows += [(100, None), (101, ""), (102, "\n\n"), (103, note), (None, f"{note}\nno key at all, but a long line"),
             (50, "twice in two documents only, so it stays"), (51, "twice in two documents only, so it stays"),
             (-7, f"x\n{note}\ny"), (60, note + "\n" + "a long text " * 20_000)]
    assert found(spark, rows) == brute(rows)


def test_repeated_rows_and_empty_table(spark):
    rows = [(1, "this line is in a repeated row"), (1, "this line is in a repeated row"),
            (2, "this line is in a repeated row\nand more"), (2, "this line is in a repeated row\nand more")]
    assert found(spark, rows) == brute(rows)
    assert found(spark, []) == []


def test_later_batches_leave_out_settled_lines(spark):
    from pathwright.sources.storage import Workspace

    batch = lambda *rows: spark.createDataFrame([(bytes([line]), doc) for line, doc in rows], "line binary, document long")
    with Workspace(spark) as space:
        runs = lines.Runs(space)
        runs.add(batch((1, 9), (1, 8), (1, 7), (2, 9)))
        runs.add(batch((1, 6), (2, 6), (3, 6)))
        runs.add(batch((2, 5), (3, 5)))
        assert [len(level) for level in runs.levels] == [1, 1]
        assert sorted(map(tuple, runs.lines().collect())) == [(b"\x01", 3, 9), (b"\x02", 3, 9), (b"\x03", 2, 6)]
        runs.close()
    assert not [t for t in spark.catalog.listTables() if t.name.startswith("line_run_")]
