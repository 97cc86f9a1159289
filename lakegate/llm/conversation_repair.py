"""Repair of conversations whose turns were lost, repeated, emptied or given the wrong role.

A good conversation has an optional system turn and then pairs of a user and
an assistant turn.  The cheapest edits that give this order are found for
every conversation: keep a turn, give it the role of user or assistant (2),
delete it (3; blank and repeated turns must go), or insert an empty turn (2).
A truncated turn that stays costs 1 more.  Of equally cheap ways the one
whose edits, written as letters (K, R, D, I), come first in the alphabet counts.

The edits are found by divide and conquer (Hirschberg): the cheapest costs of
reaching the middle in each of four states from the front meet those of
leaving it from the back, the best crossing splits the problem in two, and
each half is solved alike, so memory grows with the turns and not with the
choices among them.  Edits of equally many turns never begin one another,
which is why comparing the front parts alone settles ties.

Turns travel as one letter each (what they are) until the edits are known.
Long conversations are cut into stretches of ``STRETCH`` turn numbers, solved
in separate tasks once the crossings between stretches are chosen.  Texts are
shuffled once, to the tasks that hash the repaired conversations turn by turn.

Defined results: null roles and texts count as one space; turns are taken by
number, nulls first, and those of one number by a hash of role and text;
repeated rows count as repeated turns; rows without a conversation id are one
conversation; no rows give no conversations.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STRETCH = 1024

#: States between turns: nothing yet, or the last turn's role (system, user, assistant).
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
_FAR = 1 << 40
_RULES = {"K": 0, "R": 2, "D": 3, "I": 2}

_REPORT = (
    "conversation {id}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"
)


def _next(state: int) -> int:
    """The state after a turn whose role the repair may choose."""
    return _ASSISTANT if state == _USER else _USER


def _kept(state: int, initial: str) -> int | None:
    """The state after keeping a turn as it is, or None where its role may not follow."""
    if initial == "s":
        return _SYSTEM if state == _START else None
    chosen = _next(state)
    return chosen if initial == {_USER: "u", _ASSISTANT: "a"}[chosen] else None


@lru_cache(maxsize=None)
def _steps(kind: str) -> dict[tuple[int, int], tuple[int, str]]:
    """For one kind of turn, the best cost and edits from each state to each other one.

    Kinds are letters: a role's initial (s, u, a, or o for others), in upper
    case if truncated; b and d are blank and repeated turns, which must go.
    """
    found: dict[tuple[int, int], tuple[int, str]] = {}
    for start in range(4):
        state, edits = start, ""
        for _ in range(4):
            ways = [("D", state)]
            if kind not in "bd":
                ways += [("K", _kept(state, kind.lower())), ("R", _next(state))]
            for letter, after in ways:
                if after is not None:
                    cost = 2 * len(edits) + _RULES[letter] + (letter != "D" and kind.isupper())
                    found[start, after] = min(found.get((start, after), (_FAR, "")), (cost, edits + letter))
            state, edits = _next(state), edits + "I"
    return found


#: Cost and edits that end a conversation from each state.
_ENDING = {_START: (0, ""), _SYSTEM: (4, "II"), _USER: (2, "I"), _ASSISTANT: (0, "")}


def _forward(kinds: str, start: int) -> tuple[list[int], list[int]]:
    """Least costs of reaching each state after all turns, and how the states' best edits rank in the alphabet."""
    costs, ranks = [_FAR] * 4, [0] * 4
    costs[start] = 0
    for kind in kinds:
        best = [(_FAR, 0, "")] * 4
        for (a, b), (cost, edits) in _steps(kind).items():
            best[b] = min(best[b], (costs[a] + cost, ranks[a], edits))
        costs = [min(b[0], _FAR) for b in best]
        order = sorted(range(4), key=lambda s: best[s][1:])
        for rank, state in enumerate(order):
            ranks[state] = rank
    return costs, ranks


def _backward(kinds: str, end: int) -> list[int]:
    """Least costs of getting from each state over all turns to ``end``."""
    costs = [_FAR] * 4
    costs[end] = 0
    for kind in reversed(kinds):
        before = [_FAR] * 4
        for (a, b), (cost, _) in _steps(kind).items():
            before[a] = min(before[a], costs[b] + cost)
        costs = before
    return costs


@lru_cache(maxsize=1 << 16)
def _short(kinds: str, start: int, end: int) -> str:
    if len(kinds) < 2:
        return _steps(kinds)[start, end][1] if kinds else ""
    half = len(kinds) // 2
    costs, ranks = _forward(kinds[:half], start)
    rest = _backward(kinds[half:], end)
    middle = min(range(4), key=lambda s: (costs[s] + rest[s], ranks[s]))
    return edits(kinds[:half], start, middle) + edits(kinds[half:], middle, end)


def edits(kinds: str, start: int, end: int) -> str:
    """The best edits of some turns between two states; those of short stretches are remembered."""
    return _short(kinds, start, end) if len(kinds) <= 16 else _short.__wrapped__(kinds, start, end)


@lru_cache(maxsize=1 << 12)
def crossing(kinds: str) -> list[int]:
    """Costs and ranks of one stretch from each state to each other one, end to end."""
    return [x for start in range(4) for part in _forward(kinds, start) for x in part]


def crossings(stretches: list[list[int]]) -> list[int]:
    """The states between consecutive stretches of a conversation, its first and last state included."""
    if not stretches:
        return [_START]
    costs, ranks = [0, _FAR, _FAR, _FAR], [0] * 4
    came: list[list[int]] = []
    for ways in stretches:
        best = [
            min((min(costs[a] + ways[8 * a + b], _FAR), ranks[a], ways[8 * a + 4 + b], a) for a in range(4)) for b in range(4)
        ]
        came.append([b[3] for b in best])
        costs = [b[0] for b in best]
        for rank, state in enumerate(sorted(range(4), key=lambda s: best[s][1:3])):
            ranks[state] = rank
    state = min(range(4), key=lambda s: (costs[s] + _ENDING[s][0], ranks[s]))
    states = [state]
    for before in reversed(came):
        state = before[state]
        states.append(state)
    return states[::-1]


def repair(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per conversation: its faults as found, the cheapest edits, and a hash of the repaired turns.

    ``gaps`` counts missing turn numbers; ``blank``, ``duplicate`` and
    ``truncated`` the turns by their first fault; ``illegal`` neighbouring
    turns whose roles may not follow each other.  ``repaired_sha256`` is the
    hash of the repaired turns as lines of role, colon and text.
    """
    role, text = F.coalesce(role_col, F.lit(" ")), F.coalesce(text_col, F.lit(" "))
    rows = turns.select(F.col(id_col).alias("conversation"), F.col(turn_col).cast("long").alias("turn"), role.alias("role"), text.alias("text"))
    # Null turns form a stretch of their own before all others.
    stretch = F.coalesce(F.floor(F.col("turn") / STRETCH), F.lit(-(1 << 62)))
    said = F.unhex(F.md5(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text").cast("binary")))
    rows = rows.select("conversation", stretch.alias("stretch"), "turn", said.alias("said"), "role", "text")

    pieces = _edited_stretches(rows)
    both = rows.withColumn("edits", F.lit(None).cast("string")).unionByName(pieces, allowMissingColumns=True)
    in_order = both.repartition("conversation").sortWithinPartitions("conversation", "stretch", F.col("edits").isNull(), "turn", "said")
    id_type = rows.schema["conversation"].dataType.simpleString()
    return in_order.mapInArrow(_reports, _REPORT.format(id=id_type))


def _edited_stretches(rows: DataFrame) -> DataFrame:
    """The edits of every stretch, with the kinds of its turns: (conversation, stretch, kinds, edits)."""
    last = F.regexp_extract("text", r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*$", 1)
    initial = F.substring("role", 1, 1)
    initial = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    kind = F.when(last == "", "b").when(last.isin(".", "!", "?"), initial).otherwise(F.upper(initial))
    # Rows equal in everything are one row with a count, so that however often one is repeated costs nothing.
    keys = ["conversation", "stretch", "turn", "said"]
    light = rows.select(*keys, kind.alias("kind")).groupBy(*keys).agg(F.min("kind").alias("kind"), F.count("*").alias("times"))
    first = light.groupBy("conversation", "said").agg(F.min(F.struct("stretch", "turn")).alias("first"))
    light = light.alias("l").join(
        first.alias("f"), F.col("l.conversation").eqNullSafe(F.col("f.conversation")) & (F.col("l.said") == F.col("f.said"))
    )
    repeated = F.when(F.col("kind") == "b", "b").otherwise("d")
    head = F.when(F.struct("stretch", "turn").eqNullSafe(F.col("first")), F.col("kind")).otherwise(repeated)
    letters = F.concat(head, F.repeat(repeated, (F.col("times") - 1).cast("int")))
    turns = light.select("l.conversation", "stretch", F.struct("turn", "l.said", letters.alias("letters")).alias("at"))
    stretches = turns.groupBy("conversation", "stretch").agg(
        F.array_join(F.sort_array(F.collect_list("at"))["letters"], "").alias("kinds")
    )

    @F.arrow_udf("array<long>")
    def ways(kinds: pa.Array) -> pa.Array:
        return pa.array([crossing(k) for k in kinds.to_pylist()], pa.list_(pa.int64()))

    @F.arrow_udf("array<int>")
    def between(found: pa.Array) -> pa.Array:
        return pa.array([crossings(s) for s in found.to_pylist()], pa.list_(pa.int32()))

    @F.arrow_udf("string")
    def edited(kinds: pa.Array, start: pa.Array, end: pa.Array, last: pa.Array) -> pa.Array:
        rows = zip(kinds.to_pylist(), start.to_pylist(), end.to_pylist(), last.to_pylist(), strict=True)
        return pa.array([edits(k, a, b) + (_ENDING[b][1] if end else "") for k, a, b, end in rows], pa.string())

    whole = stretches.groupBy("conversation").agg(F.sort_array(F.collect_list(F.struct("stretch", ways("kinds").alias("ways")))).alias("all"))
    whole = whole.select("conversation", F.col("all.stretch").alias("stretches"), between("all.ways").alias("states"))
    chosen = whole.select("conversation", "states", F.posexplode("stretches").alias("at", "stretch")).select(
        "conversation", "stretch", F.col("states")[F.col("at")].alias("start"), F.col("states")[F.col("at") + 1].alias("end"),
        (F.col("at") + 2 == F.size("states")).alias("last"),
    )
    same = F.col("s.conversation").eqNullSafe(F.col("c.conversation")) & (F.col("s.stretch") == F.col("c.stretch"))
    return stretches.alias("s").join(chosen.alias("c"), same).select(
        "s.conversation", "s.stretch", "kinds", edited("kinds", "start", "end", "last").alias("edits")
    )


class _Report:
    """What is known of one conversation while its turns pass by in order."""

    def __init__(self, conversation: object):
        self.conversation = conversation
        self.low = self.high = self.turn = None
        self.turns = self.illegal = self.cost = 0
        self.faults = {"b": 0, "d": 0, "t": 0}
        self.initial = None
        self.state = _START
        self.audit: list[str] = []
        self.kinds = self.waiting = ""
        self.at = self.edit = 0
        self.hash, self.begun = hashlib.sha256(), False

    def stretch(self, kinds: str, found: str) -> None:
        """Begin a stretch, whose edits are known."""
        self.audit.append(found)
        self.kinds, self.waiting, self.at, self.edit = kinds, found, 0, 0
        self.cost += sum(_RULES[e] for e in found)

    def line(self, role: str, text: str) -> None:
        self.hash.update((("\n" if self.begun else "") + f"{role}:{text}").encode())
        self.begun = True

    def inserted(self) -> None:
        while self.waiting[self.edit : self.edit + 1] == "I":
            self.state = _next(self.state)
            self.line("user" if self.state == _USER else "assistant", "")
            self.edit += 1

    def add(self, turn: int | None, role: str, text: str) -> None:
        if turn is not None:
            self.low = turn if self.low is None else self.low
            self.turns += turn != self.high
            self.high = turn
        if self.initial is not None and self.initial + role[:1] not in ("su", "ua", "au"):
            self.illegal += 1
        self.initial = role[:1]
        kind = self.kinds[self.at]
        self.at += 1
        fault = kind if kind in "bd" else "t" if kind.isupper() else ""
        if fault:
            self.faults[fault] += 1
        self.inserted()
        edit = self.waiting[self.edit]
        self.edit += 1
        if edit != "D":
            self.cost += fault == "t"
            self.state = _SYSTEM if edit == "K" and role[:1] == "s" else _next(self.state)
            self.line(role if edit == "K" else "user" if self.state == _USER else "assistant", text)
        if self.at == len(self.kinds):
            self.inserted()

    def row(self) -> list:
        gaps = self.high - self.low + 1 - self.turns if self.turns else 0
        faults = self.faults
        return [
            self.conversation, gaps, faults["b"], faults["d"], faults["t"], self.illegal, self.cost, "".join(self.audit), self.hash.hexdigest()
        ]


def _reports(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per conversation of sorted turns, each stretch led by the row with its edits."""
    names = [c.split()[0] for c in _REPORT.split(", ")]
    report, done, id_type = None, [], None

    def written() -> pa.RecordBatch:
        columns = [pa.array(c, id_type if i == 0 else None) for i, c in enumerate(zip(*done, strict=True))]
        return pa.RecordBatch.from_arrays(columns, names)

    for batch in batches:
        id_type = batch.column("conversation").type
        columns = [batch.column(c).to_pylist() for c in ("conversation", "turn", "role", "text", "kinds", "edits")]
        for conversation, turn, role, text, kinds, found in zip(*columns, strict=True):
            if report is None or conversation != report.conversation:
                if report:
                    done.append(report.row())
                report = _Report(conversation)
            if found is not None:
                report.stretch(kinds, found)
            else:
                report.add(turn, role, text)
        if len(done) > 1000:
            yield written()
            done = []
    if report:
        done.append(report.row())
        yield written()
