"""Conversation repair against every possible sequence of edits."""

import hashlib
import itertools
import re

import pytest

from forumlens.llm import conversations
from forumlens.llm.queries import conversation_repairs

SOUND = re.compile(r"(s?(ua)+)?")


def all_edits(initials, faults):
    """(cost, audit) of the best of all edits with up to one turn inserted anywhere."""
    best = None
    for inserted in itertools.product((0, 1), repeat=len(initials) + 1):
        for edits in itertools.product("KRD", repeat=len(initials)):
            if any(f in "bd" and e != "D" for e, f in zip(edits, faults)):
                continue
            audit = "".join("I" * i + e for i, e in zip(inserted, edits)) + "I" * inserted[-1]
            cost = 3 * audit.count("I") + 4 * audit.count("D") + 3 * audit.count("R") + sum(
                3 for e, f in zip(edits, faults) if f == "t" and e != "D")
            if best and (cost, audit) >= best:
                continue
            kept = iter(initials)
            slots = []
            for letter in audit:
                own = next(kept) if letter != "I" else ""
                if letter != "D":
                    slots.append(own if letter == "K" else "ua")
            if any(SOUND.fullmatch("".join(roles)) for roles in itertools.product(*slots)):
                best = cost, audit
    return best


@pytest.mark.parametrize("length", [0, 1, 2, 3, 4])
def test_every_short_conversation(length):
    for initials in itertools.product("sua.", repeat=length):
        for faults in itertools.product("-bt", repeat=length) if length < 4 else [("-",) * 4, tuple("-t-b")]:
            edges = conversations.solve_block("".join(initials), "".join(faults))
            assert conversations.join_blocks([edges]) == all_edits(initials, faults), (initials, faults)


def test_blocks_join_to_the_same_repair():
    initials, faults = "suaauu.aasuauaaus", "--t-b---d--t----t"
    whole = conversations.join_blocks([conversations.solve_block(initials, faults)])
    for cut in range(1, len(initials)):
        parts = [conversations.solve_block(initials[i:j], faults[i:j])
                 for i, j in ((0, cut), (cut, len(initials)))]
        assert conversations.join_blocks(parts) == whole


def digest(*lines):
    return hashlib.sha256("\n".join(lines).encode()).hexdigest()


def test_faults_and_repaired_turns(spark):
    # Invented chat turns.
    rows = [
        (1, 0, "user", "Hi there."), (1, 1, "assistant", "Hello!"),
        (2, 0, "user", "Where?"), (2, 2, "user", "Where?"), (2, 5, "assistant", "There"),
        (3, None, None, None), (3, None, "assistant", "Yes. \n"),
        (None, 1, "user", "Lost."),
    ]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    turns = turns.selectExpr("*", "1 as position", "'x' as audit")   # clashing names
    found = {r["conv_id"]: r.asDict() for r in conversation_repairs(turns).collect()}
    assert found[1] == {
        "conv_id": 1, "gaps": 0, "blank": 0, "duplicate": 0, "truncated": 0, "illegal": 0,
        "cost": 0, "audit": "KK", "repaired_sha256": digest("user:Hi there.", "assistant:Hello!")}
    assert found[2] == {
        "conv_id": 2, "gaps": 3, "blank": 0, "duplicate": 1, "truncated": 1, "illegal": 1,
        "cost": 7, "audit": "KDK",
        "repaired_sha256": digest("user:Where?", "assistant:There")}
    assert found[3]["blank"] == 1 and found[3]["gaps"] == 0 and found[3]["illegal"] == 1
    assert found[3]["audit"] == "DIK"
    assert found[3]["repaired_sha256"] == digest("user:", "assistant:Yes. \n")
    assert found[None]["audit"] == "KI"


def test_long_conversation_over_many_blocks(spark, monkeypatch):
    monkeypatch.setattr(conversations, "BLOCK_ROWS", 8)
    roles = ["user", "assistant", "assistant", "system", "user"] * 60
    rows = [(7, n, role, f"Turn {n}{'.' * (n % 7 > 0)}") for n, role in enumerate(roles)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    row = conversation_repairs(turns.repartition(5)).collect()[0]
    initials = "".join(role[0] for role in roles)
    faults = "".join("-" if n % 7 else "t" for n in range(len(roles)))
    cost, audit = conversations.join_blocks([conversations.solve_block(initials, faults)])
    assert (row["cost"], row["audit"]) == (cost, audit)
    kept, lines = conversations.follow(audit, initials, "")[0], []
    for at, edit, role in kept:
        name = roles[at] if edit == "K" else {"u": "user", "a": "assistant"}[role]
        lines.append(f"{name}:{rows[at][3] if at >= 0 else ''}")
    assert row["repaired_sha256"] == digest(*lines)


def test_empty_table(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert conversation_repairs(turns).collect() == []
