"""Repair of broken chat transcripts with the fewest edits, by a Viterbi search that runs as a stream."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendspark.llm.text import SLICE_BYTES

# What has been said so far: nothing, a system turn only, a user turn last, an assistant turn last.
OPEN, INSTRUCTED, ASKED, ANSWERED = range(4)
COMPLETE = (OPEN, ANSWERED)
NEXT_ROLE = {OPEN: "user", INSTRUCTED: "user", ASKED: "assistant", ANSWERED: "user"}
NEXT_STATE = {OPEN: ASKED, INSTRUCTED: ASKED, ASKED: ANSWERED, ANSWERED: ASKED}

REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 1, 2, 5, 5
# Two added turns and one deleted turn let any state go on like any other, so a survivor
# that is behind by more than their cost can't win.
HOPELESS = 2 * INSERT_COST + DELETE_COST

REPAIRED = "place long, edit string, fault string, turn long, old_role string, role string, text string"
SUMMARY = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"


class Edit:
    """One edit in the tree of all edit sequences that may still turn out cheapest."""

    __slots__ = ("parent", "name", "role", "row", "depth", "uses")

    def __init__(self, parent: Edit | None, name: str, role: str | None, row: tuple | None):
        self.parent, self.name, self.role, self.row = parent, name, role, row
        self.depth = parent.depth + 1 if parent else 0
        self.uses = 0  # edits that follow this one, and states whose best sequence ends here


def sorts_before(one: Edit, other: Edit) -> bool:
    """Whether the sequence ending in ``one`` is alphabetically first.

    Both end in one state at equal cost, so neither is the beginning of the
    other, and the first edits after their fork decide.
    """
    while one.depth > other.depth:
        one = one.parent
    while other.depth > one.depth:
        other = other.parent
    while one.parent is not other.parent:
        one, other = one.parent, other.parent
    return one.name < other.name


class Repair:
    """Cheapest edits for one conversation whose turns are added one by one.

    For each state of the conversation only the best edit sequence survives.
    As soon as all survivors share their first edits, ``settled`` hands these
    out and forgets them, so memory holds only what is still undecided.
    """

    def __init__(self):
        self.root = Edit(None, "", None, None)
        self.root.uses = 1
        self.best: dict[int, tuple[int, Edit]] = {OPEN: (0, self.root)}

    def add(self, row: tuple, role: str, fault: str | None) -> None:
        """Take in the next turn; ``fault`` is blank, duplicate, truncated or None."""
        self._insert()
        extra = TRUNCATED_COST if fault == "truncated" else 0
        steps = []
        for state, (cost, last) in self.best.items():
            steps.append((state, cost + DELETE_COST, last, "Delete", None))
            if fault == "blank" or fault == "duplicate":
                continue
            wanted = NEXT_ROLE[state]
            if role[:1] == wanted[0]:
                steps.append((NEXT_STATE[state], cost + extra, last, "Keep", role))
            else:
                steps.append((NEXT_STATE[state], cost + extra + REROLE_COST, last, "Rerole", wanted))
                if state == OPEN and role[:1] == "s":
                    steps.append((INSTRUCTED, cost + extra, last, "Keep", role))
        self._choose(steps, row, {})

    def finish(self) -> Iterator[Edit]:
        """The edits not yet handed out, after the last turn."""
        self._insert()
        cost, last = min((self.best[state] for state in COMPLETE if state in self.best), key=lambda found: found[0])
        for state in COMPLETE:
            if state in self.best and self.best[state][0] == cost and self.best[state][1] is not last:
                other = self.best[state][1]
                last = other if sorts_before(other, last) else last
        for state, (_, other) in self.best.items():
            if other is not last:
                self._release(other)
        self.best = {}
        rest = []
        while last is not self.root:
            rest.append(last)
            last = last.parent
        yield from reversed(rest)

    def settled(self) -> Iterator[Edit]:
        """The edits that every survivor begins with."""
        if self.root.uses > 1:
            return
        path, seen = [], next(iter(self.best.values()))[1]
        while seen is not self.root:
            path.append(seen)
            seen = seen.parent
        while path and self.root.uses == 1:
            self.root = path.pop()
            self.root.parent = None
            yield self.root

    def _insert(self) -> None:
        """Let an empty turn come next.  Two in a row never pay: dropping a lone system turn costs less."""
        steps = [(NEXT_STATE[state], cost + INSERT_COST, last, "Insert", NEXT_ROLE[state]) for state, (cost, last) in self.best.items()]
        self._choose(steps, None, dict(self.best))

    def _choose(self, steps: list[tuple], row: tuple | None, best: dict[int, tuple[int, Edit]]) -> None:
        chosen = dict(best)
        for state, cost, last, name, role in steps:
            have = chosen.get(state)
            if have is None or cost < have[0]:
                chosen[state] = (cost, Edit(last, name, role, row))
            elif cost == have[0]:
                edit = Edit(last, name, role, row)
                if sorts_before(edit, have[1]):
                    chosen[state] = (cost, edit)
        least = min(cost for cost, _ in chosen.values())
        chosen = {state: found for state, found in chosen.items() if found[0] <= least + HOPELESS}
        before, self.best = self.best, chosen
        for _, edit in chosen.values():
            edit.uses += 1
            if edit.uses == 1:
                edit.parent.uses += 1
        for _, edit in before.values():
            self._release(edit)

    def _release(self, edit: Edit) -> None:
        edit.uses -= 1
        while edit.uses == 0 and edit is not self.root:
            edit = edit.parent
            edit.uses -= 1


def repaired_turns(
    turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """Every turn with the edit that mends its conversation, and the turns that had to be added.

    A sound conversation may open with one system turn, and then user and
    assistant take turns, the assistant last.  Keeping a turn costs nothing,
    giving it the role of user or assistant 1, deleting it 2, adding an empty
    one 5.  A turn's first fault counts: ``blank`` ones and ``duplicate`` ones
    (role and text were there before) are deleted, and a ``truncated`` one, whose
    text doesn't end in ``.``, ``!`` or ``?``, costs 5 unless it is deleted.
    Of equally cheap repairs, the alphabetically first list of edits is taken.

    One row for each turn and each added turn, in columns named after the
    conversation column and ``place`` (order within the conversation), ``edit``
    (Keep, Rerole, Delete, Insert), ``fault``, ``turn``, ``old_role``, ``role``
    and ``text``.  The repaired conversation is all rows but the deleted ones.
    Rows of a conversation follow each other in one partition.

    Turns are ordered by number, missing numbers first, then by role and text.
    A null role or text counts as one space, and rows without a conversation
    id form one conversation.  Repeated rows are duplicates.  Other columns
    are ignored, and an empty table gives an empty result.  A conversation
    passes through one task as a stream: sorting spills to disk, and only
    undecided edits stay in memory, whatever its length.
    """
    rows = turns.select(
        turns[conversation].alias("conversation"),
        turns[turn].cast("long").alias("turn"),
        F.coalesce(turns[role], F.lit(" ")).alias("role"),
        F.coalesce(turns[text], F.lit(" ")).alias("text"),
    ).repartition("conversation")
    # The window keeps the partitioning by conversation, so the texts are shuffled once.
    copies = F.row_number().over(Window.partitionBy("conversation", "role", "text").orderBy("turn"))
    rows = rows.withColumn("copy", copies).select("conversation", "turn", "role", "text", first_fault(F.col("text"), F.col("copy")).alias("fault"))
    kind = turns.schema[conversation].dataType.simpleString()
    repaired = rows.sortWithinPartitions("conversation", "turn", "role", "text", F.col("fault").eqNullSafe("duplicate")).mapInArrow(
        _repair, f"conversation {kind}, {REPAIRED}"
    )
    return repaired.withColumnRenamed("conversation", conversation)


def first_fault(text: Column, copy: Column) -> Column:
    """What is wrong with a turn that is the ``copy``-th with its role and text; null if nothing is."""
    return (
        F.when(~text.rlike(r"[^\x20\x09-\x0D]"), "blank")
        .when(copy > 1, "duplicate")
        .when(~text.rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated")
    )


def _repair(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema: pa.Schema | None = None
    out: list[tuple] = []
    held, place, current, repair = 0, 0, None, None

    def take(edits: Iterable[Edit]) -> None:
        nonlocal held, place
        for edit in edits:
            place += 1
            turn, role, text, fault = edit.row or (None, None, "", None)
            out.append((current[0], place, edit.name, fault, turn, role, edit.role, text))
            held += len(text) + 64

    def flush() -> pa.RecordBatch:
        nonlocal held
        columns = [pa.array(column, field.type) for column, field in zip(zip(*out), schema, strict=True)]
        out.clear()
        held = 0
        return pa.RecordBatch.from_arrays(columns, schema=schema)

    for batch in batches:
        if schema is None:
            schema = pa.schema(
                [("conversation", batch.schema.field(0).type), ("place", pa.int64()), ("edit", pa.string()), ("fault", pa.string())]
                + [("turn", pa.int64()), ("old_role", pa.string()), ("role", pa.string()), ("text", pa.string())]
            )
        for key, turn, role, text, fault in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            if current is None or key != current[0]:
                if repair:
                    take(repair.finish())
                current, place, repair = (key,), 0, Repair()
            repair.add((turn, role, text, fault), role, fault)
            take(repair.settled())
            if held > SLICE_BYTES:
                yield flush()
    if repair:
        take(repair.finish())
    if out:
        yield flush()


def repair_summaries(repaired: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """One row for each conversation in the direct result of ``repaired_turns``.

    ``gaps``: turn numbers missing between the first and the last; ``blank``,
    ``duplicate`` and ``truncated``: turns with that fault; ``illegal``:
    neighbouring turns whose roles don't follow each other; ``cost`` of the
    repair; ``audit``: initials of its edits; ``repaired_sha256``: digest of the
    repaired turns, written as ``role:text`` and joined by line ends.  Texts are
    hashed as they stream by.
    """
    kind = repaired.schema[conversation].dataType.simpleString()
    rows = repaired.select(F.col(conversation).alias("conversation"), "edit", "fault", "turn", "old_role", "role", "text")
    return rows.mapInArrow(_summarise, f"conversation {kind}, {SUMMARY}").withColumnRenamed("conversation", conversation)


class Summary:
    """Running figures of one conversation."""

    def __init__(self, key: object):
        self.key = key
        self.first = self.last = self.role = None
        self.turns = self.illegal = self.cost = 0
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.audit = bytearray()
        self.digest, self.joint = hashlib.sha256(), ""

    def add(self, edit: str, fault: str | None, turn: int | None, old_role: str | None, role: str | None, text: str) -> None:
        self.audit += edit[0].encode()
        self.cost += {"Keep": 0, "Rerole": REROLE_COST, "Delete": DELETE_COST, "Insert": INSERT_COST}[edit]
        if edit != "Insert":
            if fault:
                self.faults[fault] += 1
                self.cost += TRUNCATED_COST if fault == "truncated" and edit != "Delete" else 0
            if self.role is not None:
                self.illegal += self.role[:1] + old_role[:1] not in ("su", "ua", "au")
            self.role = old_role
            if turn is not None and turn != self.last:
                self.first = turn if self.first is None else self.first
                self.last = turn
                self.turns += 1
        if edit != "Delete":
            self.digest.update(f"{self.joint}{role}:{text}".encode())
            self.joint = "\n"

    def row(self) -> tuple:
        gaps = self.last - self.first + 1 - self.turns if self.turns else 0
        return (self.key, gaps, *self.faults.values(), self.illegal, self.cost, self.audit.decode(), self.digest.hexdigest())


def _summarise(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    summary, schema = None, None
    for batch in batches:
        done = []
        if schema is None:
            numbers = [(name, pa.int64()) for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
            schema = pa.schema([("conversation", batch.schema.field(0).type), *numbers, ("audit", pa.string()), ("repaired_sha256", pa.string())])
        for key, *row in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            if summary is None or key != summary.key:
                if summary:
                    done.append(summary.row())
                summary = Summary(key)
            summary.add(*row)
        if done:
            yield _rows(done, schema)
    if summary:
        yield _rows([summary.row()], schema)


def _rows(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(zip(*rows), schema, strict=True)], schema=schema)
