"""Conversation repair against a search over all edits, on small conversations made up for the test."""

import heapq
import random
import re

from cadence.llm.turn_repair import repair

SOUND = re.compile("(s?(ua)+)?")


def search(turns):
    """Cheapest repair by uniform-cost search over audits: (cost, audit, resulting turns)."""
    heap = [(0, "", 0, "", ())]
    while heap:
        cost, audit, at, roles, kept = heapq.heappop(heap)
        if at == len(turns) and SOUND.fullmatch(roles):
            return cost, audit, list(kept)
        options = [("I", 2, at, r, (r, "")) for r in ("user", "assistant")]
        if at < len(turns):
            role, text, fault = turns[at]
            options.append(("D", 3, at + 1, "", None))
            if fault not in ("blank", "duplicate"):
                extra = fault == "truncated"
                options.append(("K", extra, at + 1, role, (role, text)))
                options += [("R", 2 + extra, at + 1, r, (r, text)) for r in ("user", "assistant")]
        for edit, more, place, role, turn in options:
            new = roles + (role[:1] or "?") if turn else roles
            if re.fullmatch("s?(ua)*u?", new):
                heapq.heappush(heap, (cost + more, audit + edit, place, new, kept + ((turn,) if turn else ())))


def expected(rows):
    rows = sorted(((t, r or "", x or "") for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1:]))
    turns, seen = [], set()
    for _, role, text in rows:
        visible = text.strip(" \t\n\x0b\f\r")
        fault = "blank" if not visible else "duplicate" if (role, text) in seen else "truncated" if visible[-1] not in ".!?" else None
        seen.add((role, text))
        turns.append((role, text, fault))
    numbers = {t for t, _, _ in rows if t is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    initials = [role[:1] for role, _, _ in turns]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    counts = tuple(sum(f == name for _, _, f in turns) for name in ("blank", "duplicate", "truncated"))
    cost, audit, kept = search(turns)
    return (gaps, *counts, illegal, cost, audit), kept


def test_matches_a_search_over_all_edits(spark):
    rng = random.Random(11)
    texts = ["Yes.", "No!", "Well", "", " \t", None, "Why? ", "é…", "Fine.\n", "So it goes on"]
    convs = {
        conv: [
            (rng.choice([None, *range(k + 2)]), rng.choice(["system", "user", "user", "assistant", "assistant", "tool", None]), rng.choice(texts))
            for k in range(rng.randint(1, 6))
        ]
        for conv in range(150)
    }
    rows = [(conv, *row, 7) for conv, found in convs.items() for row in found]
    frame = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, place int").repartition(3)
    found = repair(frame)
    conversations = {r.conv_id: tuple(r)[1:] for r in found.conversations.collect()}
    turns = {conv: [] for conv in convs}
    for r in sorted(found.turns.collect()):
        turns[r.conv_id].append((r.role, r.text))
    assert {conv: (conversations[conv], turns[conv]) for conv in convs} == {conv: expected(rows) for conv, rows in convs.items()}


def test_one_long_conversation_and_an_empty_table(spark):
    rows = [(None, n, "assistant" if n % 2 else "user", f"Turn {n}.") for n in range(10_001)]
    found = repair(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    row = found.conversations.first()
    assert (row.cost, row.audit) == (2, "K" * 10_001 + "I")
    assert found.turns.count() == 10_002
    assert repair(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).turns.count() == 0
