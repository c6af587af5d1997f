"""Rules, sharding and dialogue rotation on rows made up for the tests."""

from cadence.llm import chat_rotation, quality_model, quality_rules, sharding


def test_rule_measures(spark):
    docs = [(1, None), (2, " \n "), (3, "a a a a b"), (4, "x # y\nx # y\n\nz"), (5, "the cat saw it\tand " * 20)]
    rows = {r.doc_id: r for r in quality_rules.judge(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    measured = {i: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for i, r in rows.items()}
    assert measured[1] == measured[2] == (0, 0, 0, 0, 0)
    assert measured[3] == (5, 5, 0, 0, 4)
    assert measured[4] == (7, 7, 2, 1, 6)
    assert measured[5][4] == 100 and rows[5].base_failed and not rows[5].kept


def test_shards(spark):
    docs = spark.createDataFrame([(i, "é", 9) for i in range(400)] + [(None, None, 9), (7, "é", 9), (7, "é", 9)], "doc_id long, text string, shard int")
    rows = sharding.assign_shards(docs, [1, 1, 2], [1, 1, 2, 1]).collect()
    assert len(rows) == 403 and all(r.grown_shard in (r.shard, 3) for r in rows)
    for shard in range(3):
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots))) and len(slots) > 50 * (1 + (shard == 2))
    assert {(r["size"], r.text_crc32) for r in rows if r.doc_id is None} == {(1, 0)}
    assert sharding.assign_shards(docs.limit(0), [1], [1, 1]).count() == 0


def test_rotation(spark):
    turns = [(1, 0, "system", "s"), (1, 1, "ann", "hi <|x"), (1, 2, "bob", None), (1, 2, "bob", None), (1, 3, None, "yo"), (2, 0, "system", "s")]
    rows = chat_rotation.rotate(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"), part_turns=3).collect()
    assert {(r.conv_id, r.assistant, r.part) for r in rows} == {(1, a, p) for a in ("ann", "bob", "unknown") for p in (0, 1)}
    ann = next(r for r in rows if r.assistant == "ann" and r.part == 0)
    assert ann.text == "<|system|>\ns<|end|>\n<|assistant|>\nhi < |x<|end|>\n<|user bob|>\n<|end|>\n"
    trained, at = "", 0
    for run in ann.mask:
        trained += ann.text[at : at + run.length] * run.trained
        at += run.length
    assert trained == "hi < |x<|end|>\n" and at == len(ann.text)


def test_quality_model_learns_without_labels(spark):
    good = [(i, f"The cat of the {chr(97 + i % 26)}house was in the garden, and it saw a bird. " * 3) for i in range(60)]
    junk = [(100 + i, f"CAT{chr(65 + i)}!! HOUSE!! GARDEN!! BIRD!! TREE!! " * 6) for i in range(12)] + [(200, None), (201, "")]
    docs = spark.createDataFrame(good + junk, "doc_id long, text string")
    scored = docs.select("doc_id", quality_model.score(docs.text, quality_model.fit(docs)).alias("s")).collect()
    assert all((r.s >= 0.5) == (r.doc_id < 100) for r in scored)
    assert len(quality_model.fit(docs.limit(0))) > 0


def test_quality_sample_is_bounded_without_distinct_ids(spark, monkeypatch):
    sizes, fit_linear = [], quality_model.fit_linear
    monkeypatch.setattr(quality_model, "fit_linear", lambda rows, labels: sizes.append(len(rows)) or fit_linear(rows, labels))
    for doc_id in ("CAST(NULL AS long)", "7L"):
        docs = spark.range(2000).selectExpr(f"{doc_id} AS doc_id", "'The cat of the house was in the garden.' AS text")
        quality_model.fit(docs, train_documents=50)
    assert all(20 < n <= 50 for n in sizes) and len(sizes) == 2
