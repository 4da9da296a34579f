"""Repair of conversation structure with the fewest and mildest edits.

A sound conversation has an optional system turn and then user and assistant
turns in alternation, ending with the assistant, or no turns at all.  Every
row is kept, given another role or deleted, and missing turns are inserted.

The cheapest edits are found by Hirschberg's divide and conquer over four
states (nothing yet, after system, after user, after assistant): a vector of
costs runs forward from the start and another backward from the end until they
meet in the middle of the conversation.  The best crossing there splits it in
two halves, which are solved alike.  Only one byte per turn is held, however
long the texts are.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
EDITS = {"K": "Keep", "R": "Rerole", "D": "Delete", "I": "Insert"}
ROLES = {2: "user", 3: "assistant"}
FAULTS = (None, "blank", "duplicate", "truncated")
# The states: 0 nothing yet, 1 after system, 2 after user, 3 after assistant.
FOLLOWS = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
# The state after an inserted or rerole'd turn, whose role the state before decides.
FILLED = (2, 2, 3, 2)
# What the turns missing at the end cost.
END = (0, 2 * INSERT, INSERT, 0)
NEVER = float("inf")
# Bytes of text gathered before an Arrow batch is handed on.
BATCH_BYTES = 8 << 20

SPACE = r"\x20\x09-\x0D"


def own_fault(text: Column) -> Column:
    """Number in ``FAULTS`` of the fault that a turn's text shows by itself: nothing but white space,
    or an ending other than a full stop, question or exclamation mark."""
    filled = F.coalesce(text.rlike(f"[^{SPACE}]"), F.lit(False))
    return F.when(~filled, 1).when(~text.rlike(rf"[.!?][{SPACE}]*\z"), 3).otherwise(0)


@lru_cache
def steps(initial: str, fault: int) -> tuple[tuple[int, int, float, str], ...]:
    """All useful ways past a turn, as (state before, state after, cost, edits): the cheapest
    per pair of states and, of equals, the one whose edits come first in ASCII order."""
    best: dict[tuple[int, int], tuple[float, str]] = {}
    for before in range(4):
        state = before
        for inserted in range(3):
            ways = [(state, DELETE, "D")]
            if FAULTS[fault] not in ("blank", "duplicate"):
                extra = TRUNCATED if fault else 0
                ways.append((FILLED[state], REROLE + extra, "R"))
                if initial in FOLLOWS[state]:
                    ways.append((FOLLOWS[state][initial], extra, "K"))
            for after, cost, edit in ways:
                way = (inserted * INSERT + cost, "I" * inserted + edit)
                best[before, after] = min(way, best.get((before, after), (NEVER, "")))
            state = FILLED[state]
    return tuple((before, after, cost, edits) for (before, after), (cost, edits) in best.items())


def _meet(turns: bytes, kinds: list[tuple], low: int, middle: int, high: int, start: int, end: tuple) -> int:
    """The state after turn ``middle - 1`` on the cheapest way from ``start`` to the costs ``end``.

    Of equally cheap ways, the one whose edits come first in ASCII order counts.  Edits up to a turn
    end with that turn's own, so none is the beginning of another's and their ranks decide."""
    costs, ranks = [NEVER] * 4, [0] * 4
    costs[start] = 0
    for code in turns[low:middle]:
        found = [(NEVER, 0, "")] * 4
        for before, after, cost, edits in kinds[code]:
            way = (costs[before] + cost, ranks[before], edits)
            if way < found[after]:
                found[after] = way
        order = sorted(range(4), key=lambda s: found[s][1:])
        for rank, state in enumerate(order):
            ranks[state] = rank
        costs = [way[0] for way in found]
    left = end
    for code in reversed(turns[middle:high]):
        costs_left = [NEVER] * 4
        for before, after, cost, _ in kinds[code]:
            costs_left[before] = min(costs_left[before], cost + left[after])
        left = costs_left
    return min(range(4), key=lambda s: (costs[s] + left[s], ranks[s]))


def cheapest_edits(turns: bytes, kinds: list[tuple]) -> Iterator[tuple[int, str]]:
    """For each turn the state before it and its edits, inserted turns first; then the last state and
    the turns inserted at the end.  ``turns`` holds each turn's index in ``kinds``, a list of ``steps``."""
    state, parts = 0, [(0, len(turns), END)]
    while parts:
        low, high, end = parts.pop()
        if high - low > 1:
            middle = (low + high) // 2
            crossing = _meet(turns, kinds, low, middle, high, state, end)
            parts.append((middle, high, end))
            parts.append((low, middle, tuple(0 if s == crossing else NEVER for s in range(4))))
        elif high > low:
            ways = [(cost + end[after], edits, after) for before, after, cost, edits in kinds[turns[low]] if before == state]
            _, edits, after = min(ways)
            yield state, edits
            state = after
    yield state, "I" * (END[state] // INSERT)


class _Script:
    """Edited rows of one conversation after another, handed on in Arrow batches."""

    def __init__(self, schema: pa.Schema):
        self.schema, self.rows, self.held = schema, [], 0

    def add(self, *row) -> None:
        self.rows.append(row)
        self.held += len(row[-1] or "") + 100

    def insert(self, conversation, state: int, turns: int) -> int:
        """The state after inserting so many empty turns from ``state`` on."""
        for _ in range(turns):
            state = FILLED[state]
            self.add(conversation, None, None, None, "Insert", ROLES[state], "")
        return state

    def batch(self) -> pa.RecordBatch:
        columns = zip(*self.rows) if self.rows else [()] * len(self.schema)
        found = pa.record_batch([pa.array(values, field.type) for values, field in zip(columns, self.schema)], self.schema)
        self.rows, self.held = [], 0
        return found


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Edits of conversations whose turns come twice: first without their texts, then with them."""
    codes: dict[tuple[str, int], int] = {}
    kinds: list[tuple] = []
    faults: list[str | None] = []
    script = shape = turns = conversation = edits = None
    for batch in batches:
        fields = batch.schema
        script = script or _Script(pa.schema([
            ("conv_id", fields.field("conv_id").type), ("turn", fields.field("turn").type), ("fault", pa.string()),
            ("old_role", pa.string()), ("edit", pa.string()), ("role", pa.string()), ("text", pa.string())]))
        for conv_id, with_text, turn, role, fault, text in zip(*(column.to_pylist() for column in batch.columns)):
            if not with_text:
                if edits:
                    state, more = next(edits)
                    script.insert(conversation, state, len(more))
                    edits = None
                turns = turns or bytearray()
                initial = (role or "")[:1]
                key = (initial if initial in ("s", "u", "a") else "", fault)
                if key not in codes:
                    codes[key] = len(kinds)
                    kinds.append(steps(*key))
                    faults.append(FAULTS[fault])
                turns.append(codes[key])
                continue
            if not edits:
                conversation, edits, shape, turns = conv_id, cheapest_edits(bytes(turns), kinds), iter(turns), None
            state, edit = next(edits)
            state = script.insert(conv_id, state, len(edit) - 1)
            new_role = {"K": role, "R": ROLES[FILLED[state]], "D": None}[edit[-1]]
            script.add(conv_id, turn, faults[next(shape)], role, EDITS[edit[-1]], new_role, None if edit[-1] == "D" else text)
            if script.held > BATCH_BYTES:
                yield script.batch()
    if edits:
        state, more = next(edits)
        script.insert(conversation, state, len(more))
    if script:
        yield script.batch()


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Edits that give every conversation in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``) a sound structure.

    One row per old or inserted turn: ``conv_id``, ``turn``, ``fault`` (blank, duplicate, truncated or null),
    ``old_role``, ``edit`` (Keep, Rerole, Delete or Insert), and the new ``role`` and ``text``, both null for a
    deleted turn.  The rows that aren't deleted are the repaired conversation.

    Blank and duplicate turns are always deleted.  Deleting costs 4, a new role or an inserted empty turn 3, and
    keeping a truncated turn 3.  Of equally cheap repairs, the one whose edits' initials come first in ASCII order
    is taken.  Roles count by their first letter; any but s, u and a need a new one, as does a missing role.

    Turns are taken in the order of ``turn``, those without one first, equal ones by role and text.  Rows without a
    ``conv_id`` form one conversation.  Other columns are ignored.  A conversation's rows lie together and in order
    in one partition, through which they stream; a task holds one byte per turn of its longest conversation.
    """
    text_key = F.unhex(F.md5(F.col("text").cast("binary")))
    rows = turns.select("conv_id", "turn", "role", text_key.alias("text_key"), "text")
    same = Window.partitionBy("conv_id", "role", "text_key").orderBy(F.col("turn").asc_nulls_first())
    shape = rows.select("conv_id", F.lit(False).alias("with_text"), "turn", "role", "text_key",
                        own_fault(F.col("text")).alias("fault"))
    # Only hashes of the texts are shuffled to find those seen earlier.
    repeated = (F.col("fault") != 1) & (F.row_number().over(same) > 1)
    shape = shape.withColumn("fault", F.when(repeated, 2).otherwise(F.col("fault")))
    texts = rows.select("conv_id", F.lit(True).alias("with_text"), "turn", "role", "text_key", F.lit(0).alias("fault"), "text")
    both = shape.unionByName(texts, allowMissingColumns=True).repartition("conv_id").sortWithinPartitions(
        "conv_id", "with_text", F.col("turn").asc_nulls_first(), "role", "text_key")
    kinds = dict(rows.dtypes)
    return both.select("conv_id", "with_text", "turn", "role", "fault", "text").mapInArrow(
        _repaired, f"conv_id {kinds['conv_id']}, turn {kinds['turn']}, fault string, old_role string, edit string, role string, text string")


def _totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per conversation from its edits, which come together and in order."""
    names = ("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256")
    sound = {"su", "ua", "au"}
    rows, ids, now = [], None, None

    def close() -> None:
        gaps = now["last"] - now["first"] + 1 - now["turns"] if now["turns"] else 0
        rows.append((now["id"], gaps, now["blank"], now["duplicate"], now["truncated"], now["illegal"], now["cost"],
                     now["audit"].decode(), now["text"].hexdigest()))

    def batch() -> pa.RecordBatch:
        columns = list(zip(*rows)) if rows else [()] * len(names)
        kinds = [ids, *[pa.int64()] * 6, pa.string(), pa.string()]
        found = pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(columns, kinds)], names)
        rows.clear()
        return found

    for part in batches:
        ids = part.schema.field("conv_id").type
        for conv_id, turn, fault, old_role, edit, role, text in zip(*(column.to_pylist() for column in part.columns)):
            if now is None or now["id"] != conv_id:
                if now:
                    close()
                now = {"id": conv_id, "first": None, "last": None, "turns": 0, "blank": 0, "duplicate": 0, "truncated": 0,
                       "illegal": 0, "cost": 0, "audit": bytearray(), "text": hashlib.sha256(), "before": None, "lines": 0}
            now["audit"] += edit[0].encode()
            now["cost"] += {"K": 0, "R": REROLE, "D": DELETE, "I": INSERT}[edit[0]]
            if edit != "Insert":
                if turn is not None and turn != now["last"]:
                    now["first"] = turn if now["first"] is None else now["first"]
                    now["last"], now["turns"] = turn, now["turns"] + 1
                initial = (old_role or "")[:1]
                now["illegal"] += now["before"] is not None and now["before"] + initial not in sound
                now["before"] = initial
                if fault:
                    now[fault] += 1
                    now["cost"] += TRUNCATED if fault == "truncated" and edit != "Delete" else 0
            if edit != "Delete":
                now["text"].update(f"{chr(10) if now['lines'] else ''}{role}:{text}".encode())
                now["lines"] += 1
        if rows:
            yield batch()
    if now:
        close()
    if ids:
        yield batch()


def repair_totals(edits: DataFrame) -> DataFrame:
    """What was wrong with each conversation and what its repair changed, from ``repair_conversations``.

    Per ``conv_id``: ``gaps`` (turn numbers missing between the first and last), turns by fault, ``illegal``
    (neighbouring turns whose roles can't follow each other), the ``cost`` of the edits, their initials in order
    (``audit``), and the SHA-256 of the repaired turns as lines ``role:text``.

    The edits must still lie as they were returned, each conversation together and in order."""
    kind = dict(edits.dtypes)["conv_id"]
    counts = ", ".join(f"{name} long" for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost"))
    return edits.mapInArrow(_totals, f"conv_id {kind}, {counts}, audit string, repaired_sha256 string")
