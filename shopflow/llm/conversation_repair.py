"""Repair of a conversation's structure with the cheapest edits.

A well-formed conversation is empty, or an optional system message and then pairs of a user's and an
assistant's message.  Every message is kept, given another role or deleted, and empty messages can be
inserted; blank messages and repeats have to go.  The edits, one letter each, are the audit of a
conversation.  Of the cheapest audits the alphabetically first is taken.

The messages are read in order.  For each role that can come last, the cheapest audit so far is held as
its last edit, linked with the edit before, so audits share their common beginnings.  Each edit also links
to the edits 2, 4, 8, ... places before it and carries a rolling hash of its whole audit.  Two audits of
equal cost are compared at the first edit in which they differ, found by a binary search over these
links.  Equal hashes are not taken as proof: the edits behind them are compared up to a shared one.

A conversation is one training example: it comes back as one row and is repaired in one task.  Messages
are ordered by turn, those without one first, then by role and text.  A null text is an empty one and a
null role is none, so it needs another role or goes.  Rows without a conversation id form one conversation.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5

#: The role initials that may follow each initial; "" is the start.
FOLLOWERS = {"": "su", "s": "u", "u": "a", "a": "u"}
LAST = ("", "a")
ROLES = {"u": "user", "a": "assistant"}

SPACE = "\x20\x09-\x0D"
LAST_CHARACTER = re.compile(rf"[^{SPACE}](?=[{SPACE}]*\Z)")

HASH_BASE, HASH_PRIME = 1_000_003, (1 << 61) - 1


class Message(NamedTuple):
    """What the edits of a message depend on: the initial of its role and its first fault ("" if none)."""

    initial: str
    fault: str


class Edit:
    """An edit and, through ``before``, the whole audit that ends with it; ``before[k]`` lies 2**k edits back."""

    __slots__ = ("letter", "role", "length", "hash", "before")

    def __init__(self, previous: Edit | None, letter: str, role: str) -> None:
        self.letter, self.role = letter, role
        self.length = previous.length + 1 if previous else 1
        self.hash = ((previous.hash if previous else 0) * HASH_BASE + ord(letter)) % HASH_PRIME
        self.before: list[Edit] = []
        while previous:
            self.before.append(previous)
            step = len(self.before) - 1
            previous = previous.before[step] if step < len(previous.before) else None

    def first(self, length: int) -> Edit:
        """The last of the first ``length`` edits."""
        edit = self
        while edit.length > length:
            edit = edit.before[(edit.length - length).bit_length() - 1]
        return edit

    def audit(self) -> list[Edit]:
        edits = [self]
        while edits[-1].before:
            edits.append(edits[-1].before[0])
        return edits[::-1]


def precedes(one: Edit | None, other: Edit | None) -> bool:
    """Whether the audit of ``one`` comes before that of ``other`` in the alphabet."""
    if not one or not other:
        return other is not None and one is None
    shared = min(one.length, other.length)
    x, y = one.first(shared), other.first(shared)
    difference = None
    if x.hash != y.hash:
        for step in reversed(range(len(x.before))):
            if step < len(x.before) and x.before[step].hash != y.before[step].hash:
                x, y = x.before[step], y.before[step]
        difference = x.letter, y.letter
        x, y = (edit.before[0] if edit.before else None for edit in (x, y))
    while x is not y:  # only audits that were built twice, or whose hashes collide, get here
        if x.letter != y.letter:
            difference = x.letter, y.letter
        x, y = (edit.before[0] if edit.before else None for edit in (x, y))
    return difference[0] < difference[1] if difference else one.length < other.length


Audits = dict[str, tuple[int, Edit | None]]


def _offer(audits: Audits, cost: int, previous: Edit | None, letter: str, role: str, last: str) -> bool:
    """Hold the audit for the initial ``last`` if it beats the one held; tell whether it does."""
    held = audits.get(last)
    if held and held[0] < cost:
        return False
    edit = Edit(previous, letter, role)
    if held and held[0] == cost and not precedes(edit, held[1]):
        return False
    audits[last] = cost, edit
    return True


def _insert(audits: Audits) -> Audits:
    """The audits with messages inserted at their end where that is cheaper."""
    waiting = list(audits)
    while waiting:
        last = waiting.pop()
        cost, edit = audits[last]
        waiting += [role for role in FOLLOWERS[last]
                    if role in ROLES and _offer(audits, cost + INSERT, edit, "I", role, role)]
    return audits


def cheapest_audit(messages: Sequence[Message]) -> tuple[int, list[Edit]]:
    """The cost and edits of the cheapest repair: K(eep), R(erole), D(elete) for each message, I(nsert) between."""
    audits: Audits = {"": (0, None)}
    for initial, fault in messages:
        found: Audits = {}
        for last, (cost, edit) in _insert(audits).items():
            _offer(found, cost + DELETE, edit, "D", "", last)
            if fault in ("blank", "duplicate"):
                continue
            kept = cost + TRUNCATED * (fault == "truncated")
            for role in FOLLOWERS[last]:
                if role == initial:
                    _offer(found, kept, edit, "K", role, role)
                elif role in ROLES:
                    _offer(found, kept + REROLE, edit, "R", role, role)
        audits = found
    ends = [_insert(audits)[last] for last in LAST if last in audits]
    cost, edit = ends[0]
    for other_cost, other in ends[1:]:
        if other_cost < cost or other_cost == cost and precedes(other, edit):
            cost, edit = other_cost, other
    return cost, edit.audit() if edit else []


def find_faults(turns: Sequence[tuple[str, str]]) -> list[str]:
    """The first fault of each (role, text): ``blank``, ``duplicate`` of an earlier one, ``truncated``, or none."""
    seen, faults = set(), []
    for turn in turns:
        end = LAST_CHARACTER.search(turn[1])
        faults.append("blank" if not end else "duplicate" if turn in seen else "" if end[0] in ".!?" else "truncated")
        seen.add(turn)
    return faults


def _repair(turns: list[dict]) -> dict:
    given = [(turn["role"] or "", turn["text"] or "") for turn in turns]
    numbers = {turn["turn"] for turn in turns} - {None}
    faults = find_faults(given)
    initials = [role[:1] for role, _ in given]
    cost, edits = cheapest_audit(list(map(Message, initials, faults)))
    messages, left = [], iter(given)
    for edit in edits:
        role, text = ("", "") if edit.letter == "I" else next(left)
        if edit.letter != "D":
            messages.append({"role": role if edit.letter == "K" else ROLES[edit.role], "text": text})
    return {
        "gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
        **{fault: faults.count(fault) for fault in ("blank", "duplicate", "truncated")},
        "illegal": sum(x + y not in ("su", "ua", "au") for x, y in zip(initials, initials[1:])),
        "cost": cost, "audit": "".join(edit.letter for edit in edits), "messages": messages}


REPAIRED = T.StructType([
    *[T.StructField(name, T.LongType()) for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")],
    T.StructField("audit", T.StringType()),
    T.StructField("messages", T.ArrayType(T.StructType([
        T.StructField("role", T.StringType()), T.StructField("text", T.StringType())])))])

_COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
_MESSAGES = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))


def repair_conversations(turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role",
                         text: str = "text") -> DataFrame:
    """One row per conversation: its faults, the ``cost`` and ``audit`` of the repair, and the repaired ``messages``.

    ``gaps`` counts the missing turn numbers between the first and the last, ``illegal`` the neighbours
    whose roles cannot follow each other; ``blank``, ``duplicate`` and ``truncated`` count messages by
    their first fault.
    """
    plain = turns.select(F.col(conv_id).alias("conv_id"), F.struct(
        F.col(turn).cast("long").alias("turn"), F.col(role).alias("role"), F.col(text).alias("text")).alias("turn"))
    conversations = plain.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [_repair(conversation.as_py()) for conversation in batch["turns"]]
            columns = {name: pa.array([row[name] for row in rows], kind) for name, kind in (
                *((name, pa.int64()) for name in _COUNTS), ("audit", pa.string()), ("messages", _MESSAGES))}
            yield pa.RecordBatch.from_arrays([batch["conv_id"], *columns.values()], ["conv_id", *columns])

    return conversations.mapInArrow(repair, T.StructType([conversations.schema["conv_id"], *REPAIRED]))
