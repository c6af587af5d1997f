"""Repair of conversations whose turns are blank, repeated, cut off or out of order.

A sound conversation is empty, or an optional system turn followed by pairs of a user's and an
assistant's turn.  Every turn gets one letter for its role and fault, so a conversation becomes a
short signature.  Many conversations share the end of their signatures.  The distinct ones are
sorted from the end and each different ending is a node of one automaton: what it costs to repair
the turns from there on, and the first edit of the best way, are found once per node and state of
the grammar, for all conversations that end like this.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadence.sources.storage import materialize

SPACES = " \t\n\x0b\f\r"
#: Turns whose letters are joined at a time.
STRETCH = 4096

# States of the grammar: nothing yet, after a system turn, after a user's, after an assistant's.
START, DONE = 0, 3
NEXT = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
#: The role that a new or changed turn gets in each state.
WANTED = ("u", "u", "a", "u")
ROLES = {"u": "user", "a": "assistant"}
REROLE, INSERT, DELETE = 2, 2, 3
#: The letter of a turn that has to go; others have their role's, in upper case where the text is cut off.
LOST = "x"
NEVER = 1 << 40


@dataclass(frozen=True)
class Node:
    """Repairing the turns from here on: costs by state, above the least of them, and the first edits."""

    costs: tuple[int, ...]
    edits: tuple[str, ...]


def _node(options: list[list[tuple[int, str]]]) -> tuple[int, Node]:
    """The node that offers these (cost, edit) per state or an insertion, and its least cost."""
    costs = [min(found)[0] for found in options]
    for _ in NEXT:
        costs = [min(cost, INSERT + costs[NEXT[state][WANTED[state]]]) for state, cost in enumerate(costs)]
    edits = []
    for state, found in enumerate(options):
        inserted = (INSERT + costs[NEXT[state][WANTED[state]]], "I")
        edits.append(min(edit for cost, edit in [*found, inserted] if cost == costs[state]))
    least = min(costs)
    return least, Node(tuple(cost - least for cost in costs), tuple(edits))


#: No turn is left: the conversation may end at the start or after an assistant's turn.
END = _node([[(0 if state in (START, DONE) else NEVER, "")] for state in range(len(NEXT))])[1]


@functools.cache
def before(letter: str, after: Node) -> tuple[int, Node]:
    """The node of a turn followed by ``after``, and what it costs more at least."""
    role, cut = letter.lower(), int(letter.isupper())
    options = []
    for state, following in enumerate(NEXT):
        found = [(DELETE + after.costs[state], "D")]
        if letter != LOST:
            found.append((REROLE + cut + after.costs[following[WANTED[state]]], "R"))
            if role in following:
                found.append((cut + after.costs[following[role]], "K"))
        options.append(found)
    return _node(options)


def read_edits(signature: str, nodes: list[Node]) -> tuple[str, list[tuple[int | None, str | None]]]:
    """The edits of the cheapest repair, and its turns: each one's number and new role, where it has them.

    ``nodes`` are those of the signature's endings, the shortest first.
    """
    audit, turns, state, at = [], [], START, 0
    while edit := nodes[len(signature) - at].edits[state]:
        audit.append(edit)
        if edit != "D":
            role = signature[at].lower() if edit == "K" else WANTED[state]
            turns.append((None if edit == "I" else at + 1, None if edit == "K" else ROLES[role]))
            state = NEXT[state][role]
        at += edit != "I"
    return "".join(audit), turns


def _repairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """For signatures sorted from the end: the nodes that one shares with the last are kept."""
    last, nodes, costs = "", [END], [0]
    for batch in batches:
        rows = []
        for signature in batch["signature"]:
            ending = signature[::-1]
            shared = len(os.path.commonprefix([last, ending]))
            del nodes[shared + 1 :], costs[shared + 1 :]
            for letter in ending[shared:]:
                more, node = before(letter, nodes[-1])
                nodes.append(node)
                costs.append(costs[-1] + more)
            audit, turns = read_edits(signature, nodes)
            rows.append((signature, costs[-1] + nodes[-1].costs[START], audit, [{"number": n, "new_role": r} for n, r in turns]))
            last = ending
        yield pd.DataFrame(rows, columns=["signature", "cost", "audit", "turns"])


def cheapest_repairs(signatures: DataFrame) -> DataFrame:
    """Distinct signatures with the cost, the audit and the remaining turns of their cheapest repair."""
    ending = F.reverse("signature")
    return (
        signatures.select("signature").distinct().repartitionByRange(ending).sortWithinPartitions(ending)
        .mapInPandas(_repairs, "signature string, cost long, audit string, turns array<struct<number: int, new_role: string>>")
    )


def _joined(letters: str, order: str) -> Column:
    ordered = F.array_sort(F.collect_list(F.struct(order, letters)))
    return F.array_join(F.transform(ordered, lambda x: x[letters]), "")


@dataclass
class Repaired:
    """``conversations`` has a row per conversation, ``turns`` one per turn after the repair."""

    conversations: DataFrame
    turns: DataFrame


def repair(
    turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> Repaired:
    """Find the faults of every conversation and the cheapest edits that make it sound.

    Turns are taken by number, those without one first; equal numbers by role and text.  A turn is
    ``blank``, else ``duplicate`` if its role and text came before, else ``truncated`` if its last
    visible character is none of ``.!?``.  Keeping a turn costs nothing, a new role 2, an empty new
    turn 2 and deleting 3, which blank and duplicate turns must be; a truncated turn that stays costs
    1 more.  ``audit`` has an initial per edit (Keep, Rerole, Delete, Insert); of equally cheap
    audits it is the one that sorts first.

    ``conversations``: the id, ``gaps`` (numbers missing between the first and the last), the three
    faults' counts, ``illegal`` (neighbours whose roles do not follow each other), ``cost``, ``audit``.
    ``turns``: the id, ``place``, ``role`` and ``text``; a conversation of which nothing is left has none.

    Null roles and texts count as empty, rows with a null id as one conversation.  Roles are told
    apart by their first letter.  Other columns are left out.
    """
    rows = turns.select(
        F.col(id_col).alias("conv"), F.col(turn_col).cast("long").alias("turn"),
        F.coalesce(F.col(role_col), F.lit("")).alias("role"), F.coalesce(F.col(text_col), F.lit("")).alias("text"),
    )
    in_order = Window.partitionBy("conv").orderBy("turn", "role", "text")
    alike = Window.partitionBy("conv", "role", "text").orderBy("number")
    initial, seen = F.left("role", F.lit(1)), F.rtrim(F.col("text"), F.lit(SPACES))
    before_turn, before_role = F.lag("turn").over(in_order), F.lag(initial).over(in_order)
    numbered = rows.select(
        "*", F.row_number().over(in_order).alias("number"),
        (F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(before_turn)).alias("new_turn"),
        (~F.concat(before_role, initial).isin("su", "ua", "au")).alias("illegal"),
    )
    fault = (
        F.when(seen == "", "blank").when(F.row_number().over(alike) > 1, "duplicate")
        .when(~F.right(seen, F.lit(1)).isin(".", "!", "?"), "truncated")
    )
    letter = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    marked = materialize(numbered.withColumn("fault", fault).withColumn(
        "letter",
        F.when(F.col("fault").isin("blank", "duplicate"), LOST).when(F.col("fault") == "truncated", F.upper(letter)).otherwise(letter),
    ))
    faults = ("blank", "duplicate", "truncated")
    stretches = marked.groupBy("conv", F.floor(F.col("number") / STRETCH).alias("stretch")).agg(
        F.min("turn").alias("low"), F.max("turn").alias("high"), F.count_if("new_turn").alias("turns"),
        *(F.count_if(F.col("fault") == name).alias(name) for name in faults),
        F.count_if("illegal").alias("illegal"), _joined("letter", "number").alias("letters"),
    )
    signed = materialize(stretches.groupBy("conv").agg(
        F.coalesce(F.max("high") - F.min("low") + 1 - F.sum("turns"), F.lit(0)).alias("gaps"),
        *(F.sum(name).alias(name) for name in (*faults, "illegal")), _joined("letters", "stretch").alias("signature"),
    ))
    planned = materialize(signed.join(cheapest_repairs(signed), "signature"))
    left = planned.select("conv", F.posexplode("turns").alias("place", "turn")).select(
        "conv", (F.col("place") + 1).alias("place"), "turn.number", "turn.new_role"
    )
    old = marked.select(F.col("conv").alias("old_conv"), F.col("number").alias("old_number"), "role", "text")
    same = F.col("conv").eqNullSafe(F.col("old_conv")) & (F.col("number") == F.col("old_number"))
    return Repaired(
        planned.select(F.col("conv").alias(id_col), "gaps", *faults, "illegal", "cost", "audit"),
        left.join(old, same, "left").select(
            F.col("conv").alias(id_col), "place", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text")
        ),
    )
