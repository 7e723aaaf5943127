"""Repair of conversations whose turns are missing, repeated, cut or mislabelled.

A sound conversation has at most one opening system turn and then user and
assistant turns in strict alternation, the assistant last.  Each turn is kept,
given another role or deleted, and empty turns may be inserted; every edit has
a price.  The cheapest sequence of edits is a shortest path: a node says how far
the turns are read and which role came last.

Costs and ties are settled by one integer per path.  Its high digits are the
cost; below them stands one digit per edit, in order, with zeros behind the last
edit.  The smallest integer is therefore the cheapest path and, among equally
cheap ones, the one whose edit letters come first in ASCII order.

Conversations of any length are split into blocks.  A block is solved once for
every role that may precede it, blocks are solved side by side, and a second
shortest path over whole blocks joins them; no task holds a conversation's texts.
"""

from __future__ import annotations

from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumlens.llm.staging import stage_table

BLANKS = " \t\n\x0b\x0c\r"
SENTENCE_ENDS = ".!?"
BLOCK_ROWS = 4096      # stored rows in a block; a power of two
DIGIT_BITS = 3
LETTERS = "DIKR"       # delete, insert, keep, change the role; digits 1 to 4

DELETE, INSERT, RELABEL, CUT = 4, 3, 3, 3   # CUT: keeping a turn that breaks off

# What has been said so far: nothing, or a turn of this role last.
START, SYSTEM, USER, ASSISTANT = "", "s", "u", "a"
SAID = (START, SYSTEM, USER, ASSISTANT)
COMPLETE = (START, ASSISTANT)

#: (from, to, cost, edit letters)
Edge = tuple[str, str, int, str]


class Repair(NamedTuple):
    """``findings``: one row per conversation; ``turns``: the repaired turns."""

    findings: DataFrame
    turns: DataFrame


def _due(said: str) -> str:
    """The role of a turn that is inserted or relabelled after ``said``."""
    return ASSISTANT if said == USER else USER


def _insertions() -> list[Edge]:
    return [(said, said, 0, "") for said in SAID] + [
        (said, _due(said), INSERT, "I") for said in SAID]


def _edits(initial: str, fault: str) -> list[Edge]:
    """The ways to treat one turn, by the initial of its role and its fault."""
    edges = [(said, said, DELETE, "D") for said in SAID]
    if fault not in "bd":
        cut = CUT * (fault == "t")
        edges += [(said, _due(said), RELABEL + cut, "R") for said in SAID]
        edges += [(said, initial, cut, "K") for said in SAID
                  if initial == _due(said) or (initial == SYSTEM and said == START)]
    return edges


def cheapest_edits(layers: list[list[Edge]], start: str) -> dict[str, tuple[int, str]]:
    """{last role: (cost, edit letters)} over one edge from each layer."""
    digits = sum(max(len(letters) for *_, letters in layer) for layer in layers)
    reached = {start: (0, 0)}   # node: (weight, digits used)
    for layer in layers:
        ahead: dict[str, tuple[int, int]] = {}
        for source, target, cost, letters in layer:
            if source in reached:
                weight, used = reached[source]
                own = 0
                for letter in letters:
                    own = own << DIGIT_BITS | LETTERS.index(letter) + 1
                used += len(letters)
                weight += (cost << DIGIT_BITS * digits) + (own << DIGIT_BITS * (digits - used))
                if target not in ahead or weight < ahead[target][0]:
                    ahead[target] = weight, used
        reached = ahead
    return {said: (weight >> DIGIT_BITS * digits, _letters(weight, digits, used))
            for said, (weight, used) in reached.items()}


def _letters(weight: int, digits: int, used: int) -> str:
    low = weight & (1 << DIGIT_BITS * digits) - 1
    octal = f"{low:0{digits}o}" if digits else ""   # a digit is three bits
    return octal[:used].translate(str.maketrans("1234", LETTERS))


def solve_block(initials: str, faults: str) -> list[Edge]:
    """One edge per pair of roles before and after a block of turns."""
    layers = []
    for initial, fault in zip(initials, faults):
        layers += [_insertions(), _edits(initial, fault)]
    return [(said, last, cost, letters) for said in SAID
            for last, (cost, letters) in cheapest_edits(layers, said).items()]


def join_blocks(blocks: list[list[Edge]]) -> tuple[int, str]:
    """Cost and edit letters of a whole conversation."""
    if len(blocks) == 1:   # nearly every conversation
        ends = {last: (cost, letters) for said, last, cost, letters in blocks[0] if said == START}
        closed = [ends[said] for said in COMPLETE if said in ends]
        if USER in ends:
            closed.append((ends[USER][0] + INSERT, ends[USER][1] + "I"))
        return min(closed)
    ends = cheapest_edits([*blocks, _insertions()], START)
    return min(ends[said] for said in COMPLETE if said in ends)


def follow(audit: str, initials: str, said: str) -> tuple[list[tuple[int, str, str]], str]:
    """(turn read or -1, edit, role initial) of the turns that stay, and the last role."""
    kept, at = [], 0
    for letter in audit:
        if letter != "D":
            said = initials[at] if letter == "K" else _due(said)
            kept.append((-1 if letter == "I" else at, letter, said))
        at += letter != "I"
    return kept, said


def _ordered(turns: DataFrame) -> DataFrame:
    """The turns with ``row``, a number that follows the conversations' order.

    Ranges of rows are sorted side by side, so a long conversation is spread over
    tasks; equal rows lie next to each other.
    """
    order = [F.col("conv_id").asc_nulls_first(), F.col("turn").asc_nulls_first(),
             F.col("role").asc_nulls_first()]
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"),
                        F.coalesce("role", F.lit(" ")).alias("role"),
                        F.coalesce("text", F.lit(" ")).alias("text"))
    return stage_table(
        rows.repartitionByRange(*order, F.substring("text", 1, 64))
        .sortWithinPartitions(*order, "text")
        .withColumn("row", F.monotonically_increasing_id()), "turns")


def _fault(first: Column) -> Column:
    written = F.rtrim(F.col("text"), F.lit(BLANKS))
    return (F.when(written == "", "b").when(~first, "d")
            .when(~F.right(written, F.lit(1)).isin(*SENTENCE_ENDS), "t")
            .otherwise("-"))


SOLVED = "array<struct<said:string,last:string,cost:long,letters:string>>"
JOINED = ("cost long, audit string, illegal long, "
          "blocks array<struct<block:long,said:string,audit:string>>")
FOLLOWED = "array<struct<at:int,edit:string,role:string>>"


def _solved(initials: pd.Series, faults: pd.Series) -> pd.Series:
    return pd.Series([solve_block(*block) for block in zip(initials, faults)])


def _joined(blocks: pd.Series) -> pd.DataFrame:
    out = []
    for parts in blocks:
        cost, audit = join_blocks(
            [[(e["said"], e["last"], e["cost"], e["letters"]) for e in part["edges"]]
             for part in parts])
        whole = "".join(part["initials"] for part in parts)
        illegal = sum(pair not in ("su", "ua", "au") for pair in map("".join, zip(whole, whole[1:])))
        said, at, cuts = START, 0, []
        for part in parts:
            end, rows = at, 0
            while end < len(audit) and (rows < len(part["initials"]) or part is parts[-1]):
                rows += audit[end] != "I"
                end += 1
            cuts.append((part["block"], said, audit[at:end]))
            said, at = follow(audit[at:end], part["initials"], said)[1], end
        out.append((cost, audit, illegal, cuts))
    return pd.DataFrame(out, columns=["cost", "audit", "illegal", "blocks"])


def _followed(audit: pd.Series, initials: pd.Series, said: pd.Series) -> pd.Series:
    return pd.Series([follow(*block)[0] for block in zip(audit, initials, said)])


def repair_conversations(turns: DataFrame) -> Repair:
    """The cheapest repair of every conversation.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored.  A null role or text counts as one space.  Turns are read by ``turn``,
    nulls first, then by role and text.  A turn's first fault counts: blank (no
    text), duplicate (role and text occurred earlier) or truncated (the text
    doesn't end a sentence).

    ``findings``: conv_id, gaps (turn numbers missing between the lowest and the
    highest), blank, duplicate, truncated, illegal (neighbours whose roles can't
    follow each other), cost and audit, one letter per edit.
    ``turns``: conv_id, position (a struct to sort by), role, text and edit.  An
    inserted turn has an empty text.  Empty tables give empty results.
    """
    ordered = _ordered(turns)
    first = ordered.groupBy("conv_id", "role", F.md5("text")).agg(F.min("row").alias("row"))
    initial = F.left("role", F.lit(1))
    rows = (ordered.join(first.select("row", F.lit(True).alias("first")), "row", "left")
            .select("conv_id", "turn", "row",
                    F.when(initial.isin(SYSTEM, USER, ASSISTANT), initial).otherwise(".")
                    .alias("initial"),
                    _fault(F.col("first").isNotNull()).alias("fault")))
    listed = F.array_sort(F.collect_list(F.struct("row", "initial", "fault")))
    blocks = stage_table(
        rows.groupBy("conv_id", F.shiftright("row", BLOCK_ROWS.bit_length() - 1).alias("block"))
        .agg(listed.alias("rows"), F.count_if(F.col("fault") == "b").alias("blank"),
             F.count_if(F.col("fault") == "d").alias("duplicate"),
             F.count_if(F.col("fault") == "t").alias("truncated"))
        .withColumns({"initials": F.array_join("rows.initial", ""), "first_row": F.col("rows")[0]["row"]})
        .withColumn("edges", F.pandas_udf(_solved, SOLVED)("initials", F.array_join("rows.fault", ""))).drop("rows"),
        "blocks")
    joined = stage_table(
        blocks.groupBy("conv_id").agg(
            *(F.sum(c).alias(c) for c in ("blank", "duplicate", "truncated")),
            F.array_sort(F.collect_list(F.struct("block", "initials", "edges"))).alias("parts"))
        .withColumn("done", F.pandas_udf(_joined, JOINED)("parts")).drop("parts"), "repairs")
    numbers = (ordered.groupBy("conv_id", "turn").agg(F.lit(1).alias("one"))
               .groupBy("conv_id").agg(F.coalesce(
                   F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).alias("gaps")))
    findings = (joined.join(numbers.withColumnRenamed("conv_id", "id"),
                            F.col("conv_id").eqNullSafe(F.col("id")))
                .select("conv_id", "gaps", "blank", "duplicate", "truncated", "done.illegal",
                        "done.cost", "done.audit"))
    chosen = joined.select(F.col("conv_id").alias("id"), F.inline("done.blocks"))
    followed = F.pandas_udf(_followed, FOLLOWED)
    kept = (blocks.select("conv_id", "block", "initials", "first_row")
            .join(chosen.withColumnRenamed("block", "own"),
                  F.col("conv_id").eqNullSafe(F.col("id")) & (F.col("block") == F.col("own")))
            .select("conv_id", "first_row", F.posexplode(followed("audit", "initials", "said"))
                    .alias("place", "e")))
    # Edits before a row sort by its block and their place there.
    kept = kept.select(
        "conv_id", F.struct("first_row", "place").alias("position"), "e.edit",
        F.when(F.col("e.role") == USER, "user").otherwise("assistant").alias("new_role"),
        F.when(F.col("e.at") >= 0, F.col("first_row") + F.col("e.at")).alias("row"))
    repaired = (kept.join(ordered.select("row", "role", "text"), "row", "left")
                .select("conv_id", "position",
                        F.when(F.col("edit") == "K", F.col("role")).otherwise(F.col("new_role"))
                        .alias("role"), F.coalesce("text", F.lit("")).alias("text"), "edit"))
    return Repair(findings, repaired)
