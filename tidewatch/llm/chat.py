"""Chat transcripts for training, rebuilt from a log of events.

A chat service logs what happens, not what a conversation looks like in the end: an
answer arrives in pieces, a user corrects a message, an answer is thrown away and
written anew. Events of one message are folded in the order of their sequence number:

* ``delta`` adds its text to the message,
* ``edit`` replaces the message's text by its own,
* ``regenerate`` discards what was there, and what follows is the new answer.

Messages are then rendered by a template with a mark before and after each turn::

    ### assistant: Hello.</turn>

Strings in a text or role that look like a mark are escaped with backslashes, so a
transcript can be read back exactly. The part of a turn that a model should learn
(the text of the assistant's messages) is given as a range of characters.

Messages are folded and rendered each on its own, so neither a conversation of
millions of turns nor one of its messages' neighbours has to fit in memory. Null texts
and roles are empty; events of an unknown kind or with a null kind count as ``delta``.
Events with equal sequence numbers follow each other by kind and text.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TURN, TURN_END = "### ", "</turn>\n"
LEARNED_ROLE = "assistant"

_ESCAPED = re.compile(r"\\(.)", re.DOTALL)
_ROLE_END = re.compile(r"(?<!\\)(?:\\\\)*: ")


def escape(text: str) -> str:
    """Make a text safe to stand between marks."""
    return text.replace("\\", "\\\\").replace("#", "\\#").replace("</turn>", "<\\/turn>")


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


def render(role: str, text: str) -> tuple[str, int, int]:
    """A turn, and the range of its characters that is learned (empty for other roles)."""
    head = TURN + escape(role).replace(":", "\\:") + ": "
    body = escape(text)
    end = len(head) + len(body)
    return head + body + TURN_END, len(head) if role == LEARNED_ROLE else end, end


def parse(turn: str) -> tuple[str, str]:
    """Role and text of a rendered turn."""
    role = _ROLE_END.search(turn)
    return unescape(turn[len(TURN):role.end() - 2]), unescape(turn[role.end():-len(TURN_END)])


def format_chats(events: DataFrame) -> DataFrame:
    """``conv_id, message, turn, loss_start, loss_end`` for every message of a log with the columns
    ``conv_id, message, seq, kind, role, text``. A conversation's transcript is its turns in the
    order of ``message``; ``loss_start`` and ``loss_end`` count characters of the turn."""
    names = ["conv_id", "message", "turn", "loss_start", "loss_end"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, role, parts, done = None, "", [], []

        def flush() -> pa.RecordBatch:
            rows = [(*key, *render(role, text)) for key, role, text in done]
            done.clear()
            return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(
                [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64()])], names)

        for batch in batches:
            for conv_id, message, kind, event_role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if (conv_id, message) != current:
                    if current:
                        done.append((current, role, "".join(parts)))
                    current, role, parts = (conv_id, message), "", []
                role = event_role or role
                if kind in ("edit", "regenerate"):
                    parts.clear()
                parts.append(text or "")
            yield flush()
        if current:
            done.append((current, role, "".join(parts)))
            yield flush()

    return (events.select(F.col("conv_id").cast("bigint"), F.col("message").cast("bigint"), "kind", "role", "text", "seq")
            .repartition("conv_id", "message").sortWithinPartitions("conv_id", "message", "seq", "kind", "text")
            .drop("seq").mapInArrow(run, "conv_id bigint, message bigint, turn string, loss_start bigint, loss_end bigint"))


def transcript_digests(turns: DataFrame) -> DataFrame:
    """Read rendered turns back: per conversation their number and digest, the number and digest
    of the characters to learn, and the transcript's length. Turns pass through one at a time."""
    kinds = {"conv_id": pa.int64(), "n_turns": pa.int64(), "turns_sha256": pa.string(), "loss_chars": pa.int64(),
             "loss_sha256": pa.string(), "formatted_chars": pa.int64()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, n, learned, length, turns_hash, loss_hash, done = None, 0, 0, 0, None, None, []

        def flush() -> pa.RecordBatch:
            columns = [pa.array([r[i] for r in done], t) for i, t in enumerate(kinds.values())]
            done.clear()
            return pa.RecordBatch.from_arrays(columns, list(kinds))

        for batch in batches:
            for conv_id, turn, start, end in zip(*(c.to_pylist() for c in batch.columns)):
                if turns_hash is None or conv_id != current:
                    if turns_hash is not None:
                        done.append((current, n, turns_hash.hexdigest(), learned, loss_hash.hexdigest(), length))
                    current, n, learned, length = conv_id, 0, 0, 0
                    turns_hash, loss_hash = hashlib.sha256(), hashlib.sha256()
                role, text = parse(turn)
                turns_hash.update(f"{role}\n{text}\n".encode())
                loss = unescape(turn[start:end])
                loss_hash.update(loss.encode())
                n, learned, length = n + 1, learned + len(loss), length + len(turn)
            yield flush()
        if turns_hash is not None:
            done.append((current, n, turns_hash.hexdigest(), learned, loss_hash.hexdigest(), length))
            yield flush()

    ddl = ", ".join(f"{name} {'string' if kind == pa.string() else 'bigint'}" for name, kind in kinds.items())
    return (turns.repartition("conv_id").sortWithinPartitions("conv_id", "message")
            .select("conv_id", "turn", "loss_start", "loss_end").mapInArrow(run, ddl))
