"""Passage removal against a brute-force form on small, made-up documents."""

import random

from cadence.llm.repeats import remove_repeats, repeated_windows


def brute_force(docs, width):
    split = {i: (t or "").encode().split() for i, t in docs}
    first = {}
    for i in sorted(split):
        for k in range(len(split[i]) - width + 1):
            first.setdefault(tuple(split[i][k : k + width]), i)
    out = {}
    for i, w in split.items():
        gone = set()
        for k in range(len(w) - width + 1):
            if first[tuple(w[k : k + width])] < i:
                gone |= set(range(k, k + width))
        out[i] = (len(w), len(gone), b" ".join(x for k, x in enumerate(w) if k not in gone).decode())
    return out


def check(spark, docs, width):
    frame = spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id long, text string, repeats string")
    got = {r.doc_id: tuple(r.repeats) for r in remove_repeats(frame.repartition(3), width).collect()}
    assert got == brute_force(docs, width)


def test_matches_brute_force(spark):
    rng = random.Random(5)
    passages = [" ".join(rng.choice("abcdefgh") * 3 for _ in range(rng.randint(3, 30))) for _ in range(8)]
    docs = [(i, rng.choice(" \n\t").join(rng.choices([*passages, "lone", f"own{i}"], k=rng.randint(0, 9)))) for i in range(120)]
    docs += [(500 + i, docs[7][1]) for i in range(40)]
    docs += [(900, None), (901, ""), (902, "a b"), (903, "  é  x " * 20), (904, "  é  x " * 30), (-4, docs[7][1])]
    check(spark, docs, 4)
    check(spark, docs, 13)


def test_empty_table_and_null_ids(spark):
    schema = "doc_id long, text string"
    assert remove_repeats(spark.createDataFrame([], schema)).count() == 0
    text = " ".join(map(str, range(20)))
    rows = remove_repeats(spark.createDataFrame([(None, text), (None, text), (3, text), (3, text)], schema)).collect()
    assert [r.repeats.n_removed for r in rows] == [0] * 4


def test_windows_with_nearly_equal_hashes_differ(spark):
    # Made-up words: the hashes of the two texts agree in the low 48 bits and the top three.
    check(spark, [(1, "w3498 w8505"), (2, "w6391 w7431")], 2)


def test_one_row_per_document_however_many_tasks_compare(spark):
    passage = " ".join(f"word{i}" for i in range(200))
    docs = spark.createDataFrame([(i, f"{passage} own{i}") for i in range(30)], "doc_id long, text string").repartition(3)
    rows = repeated_windows(docs, 13, 16, "doc_id", "text").collect()
    assert {r.doc: len(set(r.codes[i : i + 8] for i in range(0, len(r.codes), 8))) for r in rows} == dict.fromkeys(range(1, 30), 188)
    assert len(rows) == 29
