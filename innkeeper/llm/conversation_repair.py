"""Repair of damaged conversations by weighted edits over a role grammar.

A whole conversation is an optional system turn and then pairs of a user and
an assistant turn.  A generalised LR parser reads the turns and tries every
edit at each: keep, rerole, delete, or insert turns before it.  What can follow
depends only on the top of a parse stack, so stacks with equal tops are merged
and each top keeps its cheapest edits; of equally cheap ones, those whose
letters come first.

Conversations stream through their tasks twice: once to find the edits, from
one letter per turn, and once to apply them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innkeeper.session import written

# Tops of the parse stack, and where shifting a role's initial leads from each.
# A user turn and its assistant turn are reduced to a pair at once.
START, SYSTEM, USER, PAIRS = range(4)
SHIFT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): PAIRS, (PAIRS, "u"): USER}
ACCEPTED = (START, PAIRS)
NEXT_ROLE = {START: "u", SYSTEM: "u", USER: "a", PAIRS: "u"}  # that a reroled or inserted turn gets
ROLE_NAMES = {"u": "user", "a": "assistant"}

REROLE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1

BLANK, DUPLICATE, CUT = "blank", "duplicate", "truncated"
WHITE = " \t\n\x0b\x0c\r"
NEIGHBOURS = {"su", "ua", "au"}

Stacks = dict[int, tuple[int, str]]


def _add(stacks: Stacks, top: int, cost: int, audit: str) -> None:
    if top not in stacks or (cost, audit) < stacks[top]:
        stacks[top] = cost, audit


def _with_inserts(stacks: Stacks) -> Stacks:
    """Stacks reached by inserting turns; a third insert in a row gains nothing."""
    out, latest = dict(stacks), stacks
    for _ in range(2):
        new: Stacks = {}
        for top, (cost, audit) in latest.items():
            _add(new, SHIFT[top, NEXT_ROLE[top]], cost + INSERT, audit + "I")
        for top, (cost, audit) in new.items():
            _add(out, top, cost, audit)
        latest = new
    return out


class Repair:
    """Finds the cheapest edits of one conversation, a turn at a time."""

    def __init__(self):
        self.stacks: Stacks = {START: (0, "")}
        self.settled: list[str] = []  # edits that all stacks share, taken off them

    def read(self, initial: str, fault: str | None) -> None:
        stacks: Stacks = {}
        for top, (cost, audit) in _with_inserts(self.stacks).items():
            _add(stacks, top, cost + DELETE, audit + "D")
            if fault in (BLANK, DUPLICATE):
                continue
            stays = cost + (TRUNCATED if fault == CUT else 0)
            if (top, initial) in SHIFT:
                _add(stacks, SHIFT[top, initial], stays, audit + "K")
            _add(stacks, SHIFT[top, NEXT_ROLE[top]], stays + REROLE, audit + "R")
        self.stacks = stacks
        if len(next(iter(stacks.values()))[1]) > 64:
            self._settle()

    def _settle(self) -> None:
        audits = [audit for _, audit in self.stacks.values()]
        low, high = min(audits), max(audits)
        same = next((i for i, (a, b) in enumerate(zip(low, high)) if a != b), min(len(low), len(high)))
        self.settled.append(low[:same])
        self.stacks = {top: (cost, audit[same:]) for top, (cost, audit) in self.stacks.items()}

    def finish(self) -> tuple[int, str]:
        """Least cost and its edits."""
        cost, audit = min(entry for top, entry in _with_inserts(self.stacks).items() if top in ACCEPTED)
        return cost, "".join(self.settled) + audit


def find_fault(role: str, text: str, seen: set[bytes]) -> str | None:
    """The first fault of a turn; ``seen`` holds digests of the turns before it."""
    key = hashlib.blake2b(f"{len(role)}:{role}{text}".encode(), digest_size=16).digest()
    known = key in seen
    seen.add(key)
    stripped = text.rstrip(WHITE)
    return BLANK if not stripped else DUPLICATE if known else None if stripped[-1] in ".!?" else CUT


def _in_order(turns: DataFrame, *first: str) -> DataFrame:
    order = ["conv_id", *first, "turn", "role", "text"]
    return turns.repartition("conv_id").sortWithinPartitions(*order)


def find_repairs(turns: DataFrame) -> DataFrame:
    """Faults and cheapest edits of each conversation; see :func:`repair_conversations`."""
    names = ["conv_id", "gaps", BLANK, DUPLICATE, CUT, "illegal", "cost", "audit"]
    kinds = [pa.int64()] * 7 + [pa.string()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, None

        def row() -> tuple:
            conv, places, counts, illegal, _, _, repair = state
            gaps = places[1] - places[0] + 1 - places[2] if places else 0
            return conv, gaps, counts[BLANK], counts[DUPLICATE], counts[CUT], illegal, *repair.finish()

        def table(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)

        for batch in batches:
            done = []
            for conv, turn, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if state is None or conv != current:
                    if state is not None:
                        done.append(row())
                    current, state = conv, [conv, None, {BLANK: 0, DUPLICATE: 0, CUT: 0}, 0, None, set(), Repair()]
                if turn is not None:
                    first, last, distinct = state[1] or (turn, None, 0)
                    state[1] = first, turn, distinct + (turn != last)
                fault = find_fault(role, text, state[5])
                if fault:
                    state[2][fault] += 1
                state[3] += state[4] is not None and state[4] + role[:1] not in NEIGHBOURS
                state[4] = role[:1]
                state[6].read(role[:1], fault)
            if done:
                yield table(done)
        if state is not None:
            yield table([row()])

    return _in_order(turns).select("conv_id", "turn", "role", "text").mapInArrow(
        run, f"conv_id long, gaps long, {BLANK} long, {DUPLICATE} long, {CUT} long, illegal long, cost long, audit string")


def apply_repairs(turns: DataFrame, repairs: DataFrame) -> DataFrame:
    """The repaired turns: ``conv_id``, ``place`` (from 0), ``edit``, ``role`` and ``text``,
    each conversation in order and within one partition."""
    edits = repairs.select("conv_id", F.lit(0).alias("kind"), F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"), F.col("audit").alias("text"))
    both = edits.unionByName(turns.select("conv_id", F.lit(1).alias("kind"), "turn", "role", "text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, audit, at, top, place = None, "", 0, START, 0
        for batch in batches:
            out = []

            def emit(edit: str, role: str, text: str) -> None:
                nonlocal top, place
                top = SHIFT[top, role[:1]]
                out.append((conv, place, edit, role, text))
                place += 1

            def insert() -> None:
                nonlocal at
                while at < len(audit) and audit[at] == "I":
                    emit("insert", ROLE_NAMES[NEXT_ROLE[top]], "")
                    at += 1

            for key, kind, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "kind", "role", "text"))):
                if kind == 0:
                    conv, audit, at, top, place = key, text, 0, START, 0
                else:
                    edit, at = audit[at], at + 1
                    if edit == "K":
                        emit("keep", role, text)
                    elif edit == "R":
                        emit("rerole", ROLE_NAMES[NEXT_ROLE[top]], text)
                insert()
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), [pa.int64(), pa.int64(), *[pa.string()] * 3])],
                                                 names=["conv_id", "place", "edit", "role", "text"])

    return _in_order(both, "kind").select("conv_id", "kind", "role", "text").mapInArrow(run, "conv_id long, place long, edit string, role string, text string")


def clean_turns(turns: DataFrame) -> DataFrame:
    """The columns that repairs need; null roles and texts become one space."""
    space = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c)
    return turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), space("role"), space("text"))


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Faults and edits per conversation, and the repaired turns.

    ``turns`` needs ``conv_id``, ``turn``, ``role`` and ``text``; other columns
    are ignored.  Turns are read by ``turn``, null ones first, then by role and
    text.  A turn is blank (no word), a duplicate (role and text seen earlier
    in the conversation) or truncated (does not end a sentence); the first of
    these counts.  Keeping a turn is free, a new role costs 2, deletion 3,
    which blank and duplicate turns must suffer, and an empty inserted turn 2;
    a truncated turn that stays adds 1.

    The first table has ``conv_id``, ``gaps`` (turn numbers missing), the
    numbers of ``blank``, ``duplicate`` and ``truncated`` turns, ``illegal``
    (neighbours whose roles may not follow each other), ``cost`` and ``audit``
    (initials of the edits in order).  The second has ``conv_id``, ``place``,
    ``edit``, ``role`` and ``text``.  Rows with a null ``conv_id`` form one
    conversation; an empty table gives two empty ones.  Texts are streamed, so
    very long ones and long conversations are safe: what is held of a
    conversation is about a hundred bytes per turn.
    """
    turns = clean_turns(turns)
    repairs = written(find_repairs(turns), "repairs")
    return repairs, apply_repairs(turns, repairs)


def repair_digests(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per ``conv_id`` of ``conversations``: its faults and edits, and the
    SHA-256 of its repaired turns, ``role:text`` joined by line feeds.  Those
    without any turn get zeros and the digest of nothing."""
    repairs, repaired = repair_conversations(turns)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, digest = None, None
        for batch in batches:
            done = []
            for key, place, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "place", "role", "text"))):
                if place == 0:
                    if digest is not None:
                        done.append((conv, digest.hexdigest()))
                    conv, digest = key, hashlib.sha256()
                else:
                    digest.update(b"\n")
                digest.update(f"{role}:{text}".encode())
            if done:
                yield pa.RecordBatch.from_arrays([pa.array([c for c, _ in done], pa.int64()), pa.array([d for _, d in done])], names=["conv_id", "repaired_sha256"])
        if digest is not None:
            yield pa.RecordBatch.from_arrays([pa.array([conv], pa.int64()), pa.array([digest.hexdigest()])], names=["conv_id", "repaired_sha256"])

    digests = repaired.mapInArrow(run, "conv_id long, repaired_sha256 string")
    same = lambda a, b: a["conv_id"].eqNullSafe(b["conv_id"])
    wanted = conversations.select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
    known = wanted.join(repairs, same(wanted, repairs), "left").drop(repairs["conv_id"])
    out = known.join(digests, same(known, digests), "left").drop(digests["conv_id"])
    counts = ["gaps", BLANK, DUPLICATE, CUT, "illegal", "cost"]
    return out.select("conv_id", *[F.coalesce(c, F.lit(0)).alias(c) for c in counts], F.coalesce("audit", F.lit("")).alias("audit"),
                      F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
