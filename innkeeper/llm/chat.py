"""Chat formatting through any template, with the span of every turn.

The template is a black box: a function from a list of turns to one string.
Turns are rendered as growing prefixes of their conversation; what a prefix
adds to the one before it is the last turn's span.  Only where a template is
declared independent of earlier turns is each turn rendered alone.  A template whose output
for more turns does not begin with its output for fewer rewrites history, and
is reported.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Turn = tuple[str, str]

_CONTROL = re.compile(r"\\|<(?=/?turn\b)")
_ROLE_CONTROL = re.compile(r"[\\>]")
_ESCAPED = re.compile(r"\\(.)", re.S)
_TURN = re.compile(r"<turn ((?:[^\\>]|\\.)*+)>(.*)</turn>\n", re.S)


class RewritesHistory(ValueError):
    """The template changes the text of earlier turns when a turn is added."""


def render_turns(turns: list[Turn]) -> str:
    """The default template: marked turns, control strings inside texts escaped."""
    return "".join(f"<turn {_ROLE_CONTROL.sub(r'\\\g<0>', role)}>{_CONTROL.sub(r'\\\g<0>', text)}</turn>\n" for role, text in turns)


def read_turn(piece: str) -> tuple[str, str, int, int]:
    """Role and text of one rendered turn, and where its (escaped) text lies."""
    found = _TURN.fullmatch(piece)
    return _ESCAPED.sub(r"\1", found[1]), _ESCAPED.sub(r"\1", found[2]), *found.span(2)


def turn_pieces(turns: Iterable[Turn], render: Callable[[list[Turn]], str], independent: bool = False) -> Iterator[str]:
    """What each turn adds to the rendered conversation.

    ``independent`` declares that the template renders every turn alike
    whatever comes before it; turns are then rendered alone.  For any other
    template the whole conversation so far is rendered at each turn.
    """
    prefix: list[Turn] = []
    before = ""
    for turn in turns:
        if independent:
            yield render([turn])
            continue
        now = render([*prefix, turn])
        if not now.startswith(before):
            raise RewritesHistory(f"adding turn {len(prefix) + 1} changes the text before it")
        yield now[len(before) :]
        prefix.append(turn)
        before = now


def format_conversations(turns: DataFrame, render: Callable[[list[Turn]], str] = render_turns,
                         independent: bool = False) -> DataFrame:
    """Render every conversation, turn by turn.

    ``turns`` needs ``conv_id``, ``turn``, ``role`` and ``text``; other columns
    are ignored.  Returns ``conv_id``, ``place`` (from 0, by ``turn``, then
    role and text) and ``piece``, the turn's part of the output, in order
    within each partition; the pieces joined are the formatted conversation.
    Null roles and texts are empty; rows with a null ``conv_id`` form one
    conversation; null turns come first; repeated rows are repeated turns.
    Every template's output for a turn is compared with that for the turns
    before it, the default one's too, and :class:`RewritesHistory` is raised for
    a template that changes it.  So time grows with the square of a
    conversation's length, and a task holds one conversation at a time, unless
    the caller declares the template ``independent``, as for :func:`turn_pieces`.
    """
    source = (turns.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
                           F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
              .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text").select("conv_id", "role", "text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, place, feed, pieces = object(), 0, [], iter(())
        for batch in batches:
            for low in range(0, batch.num_rows, 512):
                part = batch.slice(low, 512)
                places, out = [], []
                for conv, role, text in zip(*(c.to_pylist() for c in part.columns)):
                    if conv != current:
                        current, place, feed = conv, 0, []
                        pieces = turn_pieces(iter(feed.pop, None), render, independent)
                    feed.append((role, text))
                    out.append(next(pieces))
                    places.append(place)
                    place += 1
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(places, pa.int64()), pa.array(out, pa.string())],
                                                 names=["conv_id", "place", "piece"])

    return source.mapInArrow(run, "conv_id long, place long, piece string")


def conversation_digests(formatted: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """Read formatted conversations back: one row each, with digests.

    Takes what :func:`format_conversations` returns for the default template.
    ``turns_sha256`` covers role and text of every turn, each followed by a
    line feed; ``loss_chars`` and ``loss_sha256`` cover the texts under the
    loss mask, those of ``trained_role``; ``formatted_chars`` counts the
    output.  Digests are taken as the turns stream by.
    """
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state, done = None, []

        def table() -> pa.RecordBatch:
            rows = [(c, n, a.hexdigest(), k, b.hexdigest(), f) for c, n, a, k, b, f in done]
            done.clear()
            return pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*rows), kinds)], names=names)

        for batch in batches:
            for conv, place, piece in zip(*(c.to_pylist() for c in batch.columns)):
                if place == 0:
                    state = [conv, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                    done.append(state)
                role, text, _, _ = read_turn(piece)
                state[1] += 1
                state[2].update(f"{role}\n{text}\n".encode())
                if role == trained_role:
                    state[3] += len(text)
                    state[4].update(text.encode())
                state[5] += len(piece)
            if len(done) > 1:
                last = done.pop()
                yield table()
                done.append(last)
        if done:
            yield table()

    return formatted.mapInArrow(run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
