"""Conversation repair against a search through all edits.  The turns are made up for the test."""

import hashlib
import heapq
import random
import re

from sewercast.llm.conversations import repair_conversations, repair_totals

SOUND = re.compile(r"(s?(ua)+)?")


def plain_faults(turns):
    """First fault of each ``(role, text)``."""
    faults, seen = [], set()
    for role, text in turns:
        shown = (text or "").strip(" \t\n\v\f\r")
        faults.append("blank" if not shown else "duplicate" if (role, text) in seen else
                      "truncated" if shown[-1] not in ".!?" else None)
        seen.add((role, text))
    return faults


def plain_repair(turns):
    """Cheapest edits by best-first search over (cost, edits), without states or halves."""
    faults, queue = plain_faults(turns), [(0, "", 0, "", ())]
    done = set()
    while queue:
        cost, audit, at, roles, lines = heapq.heappop(queue)
        if at == len(turns) and SOUND.fullmatch(roles):
            return cost, audit, "\n".join(lines)
        if (at, roles[-2:], len(roles) > 0) in done or not re.fullmatch(r"s?(ua)*u?", roles):
            continue
        done.add((at, roles[-2:], len(roles) > 0))
        for new in ("user", "assistant"):
            heapq.heappush(queue, (cost + 3, audit + "I", at, roles + new[0], (*lines, f"{new}:")))
        if at == len(turns):
            continue
        (role, text), fault = turns[at], faults[at]
        heapq.heappush(queue, (cost + 4, audit + "D", at + 1, roles, lines))
        if fault in ("blank", "duplicate"):
            continue
        more = 3 if fault else 0
        if role:
            heapq.heappush(queue, (cost + more, audit + "K", at + 1, roles + role[0], (*lines, f"{role}:{text}")))
        for new in ("user", "assistant"):
            heapq.heappush(queue, (cost + more + 3, audit + "R", at + 1, roles + new[0], (*lines, f"{new}:{text}")))
    raise AssertionError("no repair found")


def test_cheapest_and_first_edits(spark):
    rng = random.Random(3)
    roles, texts = ["user", "assistant", "system", "tool", None], ["Yes.", "No", "Why?\n", " \t", "", None, "Go!", "Ah.", "Well,"]
    talks = {i: [(rng.choices(roles, [6, 6, 2, 1, 1])[0], rng.choice(texts) if rng.random() < 0.5 else f"Text {i} {t}.")
                 for t in range(rng.randint(1, 12))] for i in range(400)}
    rows = [(i, t, role, text, "x") for i, talk in talks.items() for t, (role, text) in enumerate(talk)]
    rng.shuffle(rows)
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, edit string")
    edits = repair_conversations(table)
    got = {r.conv_id: r for r in repair_totals(edits).collect()}
    assert len(got) == len(talks)
    for i, talk in talks.items():
        cost, audit, text = plain_repair(talk)
        assert (got[i].cost, got[i].audit) == (cost, audit), talk
        assert got[i].repaired_sha256 == hashlib.sha256(text.encode()).hexdigest()
        faults = plain_faults(talk)
        assert [got[i].blank, got[i].duplicate, got[i].truncated] == [faults.count(f) for f in ("blank", "duplicate", "truncated")]
    assert set(edits.columns) == {"conv_id", "turn", "fault", "old_role", "edit", "role", "text"}


def test_missing_turn_numbers_and_ids(spark):
    rows = [(None, None, "user", "Hi."), (None, 4, "assistant", "Hello."), (None, 7, "user", "And?"), (None, 7, "user", "And?"),
            (1, 0, "assistant", "Long " * 300_000 + "text.")]
    got = {r.conv_id: r for r in repair_totals(repair_conversations(
        spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))).collect()}
    assert (got[None].gaps, got[None].duplicate, got[None].illegal, got[None].audit) == (2, 1, 1, "KKKDI")
    assert (got[1].gaps, got[1].cost, got[1].audit) == (0, 3, "IK")


def test_one_long_conversation(spark):
    turns = spark.range(20_001).selectExpr("7L as conv_id", "id as turn", "if(id % 2 = 0, 'user', 'assistant') as role",
                                           "concat('Turn ', id, '.') as text")
    row = repair_totals(repair_conversations(turns)).first()
    assert (row.cost, row.illegal, row.audit) == (3, 0, "K" * 20_001 + "I")


def test_no_turns(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert repair_totals(repair_conversations(turns)).isEmpty()
