"""Repair the structure of chat conversations with the fewest changes.

A sound conversation is empty, or has an optional system turn and then user and
assistant turns in alternation, ending with an assistant turn.  Rows can be kept,
given the other role, deleted, or joined by new turns without text; every change
has a cost, and the cheapest repair is found by dynamic programming.

A conversation's rows are brought together and sorted by turn.  One pass streams
them from the last to the first and carries, across Arrow batches, only the least
cost of repairing what it has seen for each role that may come before.  For every
row it leaves a few letters that say what to do in each case.  A second pass
streams the rows in order and follows these letters.  Neither pass holds more than
a batch, and Spark's sorter spills the rows, so a conversation may be of any length.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: What each edit costs, by its letter: delete, insert, keep, and give the role that fits.
COST = {"D": 3, "I": 2, "K": 0, "R": 2}
#: For keeping a row whose text breaks off.
TRUNCATED_COST = 1
ROLES = {"s": "system", "u": "user", "a": "assistant"}
#: After nothing (" "), a system, a user or an assistant turn: what may follow, and what a new or changed turn becomes.
FOLLOWS = {" ": "su", "s": "u", "u": "a", "a": "u"}
NEW = {" ": "u", "s": "u", "u": "a", "a": "u"}
STATES = " sua"
#: Least cost after the last row: turns that are still missing are inserted.
END = (0, 4, 2, 0)

BLANK, DUPLICATE, INCOMPLETE = "blank", "duplicate", "truncated"
FACTS = "conv_id string, place long, last boolean, role string, text string, fault string, gap long, illegal int"
EDITS = "conv_id string, place long, edit string, role string, text string, fault string, gap long, illegal int"


def _facts(rows: DataFrame) -> DataFrame:
    """Rows of one conversation together, each with its place in it, its first fault, the turns
    missing before it, and whether its role may not follow the one before."""
    rows = rows.select(
        F.col("conv_id").cast("string").alias("conv_id"),
        F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", F.lit(" ")).alias("role"),
        F.coalesce("text", F.lit(" ")).alias("text"),
    ).repartition("conv_id")
    order = [F.asc_nulls_first("turn"), "role", "text"]
    same = Window.partitionBy("conv_id", "role", F.sha2("text", 256)).orderBy(F.asc_nulls_first("turn"))
    rows = rows.withColumn("nth", F.row_number().over(same))
    whole = Window.partitionBy("conv_id").orderBy(*order, "nth")
    spaces = r"[\x20\x09-\x0D]"
    fault = (
        F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), BLANK)
        .when(F.col("nth") > 1, DUPLICATE)
        .when(~F.col("text").rlike(rf"[.!?]{spaces}*\z"), INCOMPLETE)
    )
    before, pair = F.lag("turn").over(whole), F.concat(F.lag(F.substring("role", 1, 1)).over(whole), F.substring("role", 1, 1))
    return rows.select(
        "conv_id",
        F.row_number().over(whole).cast("long").alias("place"),
        F.lead(F.lit(False), 1, True).over(whole).alias("last"),
        "role",
        "text",
        F.coalesce(fault, F.lit("")).alias("fault"),
        F.greatest(F.coalesce(F.col("turn") - before - 1, F.lit(0)), F.lit(0)).cast("long").alias("gap"),
        F.coalesce(~pair.isin("su", "ua", "au"), F.lit(False)).cast("int").alias("illegal"),
    )


@cache
def step(after: tuple[int, ...], role: str, fault: str) -> tuple[tuple[int, ...], str]:
    """Least costs from each state on, before a row, given those after it; and the edits that reach them.

    Of equally cheap edits the first in the alphabet is taken.  The edits for the four
    states are separated by spaces; each ends with what becomes of the row itself.
    """
    kept = TRUNCATED_COST * (fault == INCOMPLETE)
    found = {}
    for state in STATES:
        options = [(COST["D"] + after[STATES.index(state)], "D")]
        if fault not in (BLANK, DUPLICATE):
            if role[:1] and role[0] in FOLLOWS[state]:
                options.append((COST["K"] + kept + after[STATES.index(role[0])], "K"))
            options.append((COST["R"] + kept + after[STATES.index(NEW[state])], "R"))
        found[state] = min(options)
    # Turns inserted before the row lead from one state to the next; more than two never pay.
    for _ in range(2):
        found = {s: min(found[s], (COST["I"] + found[NEW[s]][0], "I" + found[NEW[s]][1])) for s in STATES}
    return tuple(found[s][0] for s in STATES), " ".join(found[s][1] for s in STATES)


def _look_back(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """From the last row of each conversation to its first: note in ``edits`` what to do in each state."""
    after = END
    for batch in batches:
        edits = []
        for last, role, fault in zip(batch["last"], batch["role"], batch["fault"], strict=True):
            after, letters = step(END if last else after, role[:1], fault)
            # Only differences matter: without the common part, few tuples ever occur.
            least = min(after)
            after = tuple(x - least for x in after)
            edits.append(letters)
        yield batch.assign(edits=edits)


def _follow(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """From the first row of each conversation to its last: apply the edits, new turns included."""
    state = " "
    for batch in batches:
        out = []
        for conv, place, last, role, text, fault, gap, illegal, edits in batch.itertuples(index=False, name=None):
            state = " " if place == 1 else state
            for edit in edits.split(" ")[STATES.index(state)]:
                if edit == "I":
                    state = NEW[state]
                    out.append((conv, place, "I", ROLES[state], "", "", 0, 0))
                    continue
                if edit == "R":
                    state = NEW[state]
                    role = ROLES[state]
                elif edit == "K":
                    state = role[0]
                out.append((conv, place, edit, role, text, fault, gap, illegal))
            while last and state in "su":
                state = NEW[state]
                out.append((conv, place, "I", ROLES[state], "", "", 0, 0))
        yield pd.DataFrame(out, columns=[c.split()[0] for c in EDITS.split(", ")])


def edited_turns(rows: DataFrame) -> DataFrame:
    """Every turn of ``rows`` (conv_id, turn, role, text) and every new one, with its ``edit``.

    ``edit`` is K for kept, R for given another role, D for deleted and I for inserted;
    ``role`` is the repaired one.  Without the deleted ones, the turns in their order form a sound
    conversation.  Null roles and texts count as one space; turns without a number come
    first, those with equal numbers are ordered by role and text.  Rows without
    a conv_id form one conversation.  A role counts by its first letter.

    ``fault`` is the row's first of: ``blank`` text, ``duplicate`` of an earlier turn,
    ``truncated`` before a closing mark; blank and duplicate rows are always deleted.
    ``gap`` counts the turn numbers missing before a row; ``illegal`` marks a role that
    may not follow the one before.  ``place`` is the row's place among the given ones.
    A conversation's turns lie in one partition, in their order; conv_id comes as text.
    """
    found = _facts(rows)
    found = found.sortWithinPartitions("conv_id", F.desc("place")).mapInPandas(_look_back, f"{FACTS}, edits string")
    return found.sortWithinPartitions("conv_id", "place").mapInPandas(_follow, EDITS)


def _summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row for each conversation; only its edits and running sums are held."""
    names = ["conv_id", "gaps", BLANK, DUPLICATE, INCOMPLETE, "illegal", "cost", "audit", "repaired_sha256"]
    conv, sums, audit, digest = None, None, None, None

    def summary() -> tuple:
        return conv, *(sums[n] for n in names[1:7]), audit.decode(), digest.hexdigest()

    for batch in batches:
        done = []
        for name, place, edit, role, text, fault, gap, illegal in batch.itertuples(index=False, name=None):
            if sums is None or name != conv:
                if sums is not None:
                    done.append(summary())
                conv, sums, audit, digest = name, dict.fromkeys(names[1:7], 0), bytearray(), hashlib.sha256()
                empty = True
            if fault:
                sums[fault] += 1
            sums["gaps"] += gap
            sums["illegal"] += illegal
            sums["cost"] += COST[edit] + TRUNCATED_COST * (fault == INCOMPLETE and edit != "D")
            audit += edit.encode()
            if edit != "D":
                digest.update(f"{'' if empty else chr(10)}{role}:{text}".encode())
                empty = False
        yield pd.DataFrame(done, columns=names)
    if sums is not None:
        yield pd.DataFrame([summary()], columns=names)


def repair_summaries(rows: DataFrame) -> DataFrame:
    """For each conversation of ``rows``: its faults, the cost and the letters of its cheapest repair, and a digest.

    The digest is the SHA-256 of the repaired turns as ``role:text``, joined by line breaks.
    See :func:`edited_turns` for odd rows.
    """
    counts = ", ".join(f"{n} long" for n in ("gaps", BLANK, DUPLICATE, INCOMPLETE, "illegal", "cost"))
    found = edited_turns(rows).mapInPandas(_summarise, f"conv_id string, {counts}, audit string, repaired_sha256 string")
    return found.withColumn("conv_id", F.col("conv_id").cast(rows.schema["conv_id"].dataType))
