"""Formatting of conversations for training.

A template declares the markers, the order of roles and the roles to learn from.
A finite-state machine over the roles checks the turn order; each turn becomes
text segments with a flag that says whether the loss counts them.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: State before the first turn.
START = ""


@dataclass(frozen=True)
class Template:
    """Markers and role order of a chat format.

    A turn is ``open`` + role + newline + text + ``close``.  Control strings in
    roles and texts get a backslash after their first character, which must not
    recur inside any control string; :meth:`unescape` takes it out again.
    """

    open: str = "<|im_start|>"
    close: str = "<|im_end|>\n"
    learned: frozenset[str] = frozenset({"assistant"})
    #: Roles that may follow each state; a state is the role of the last turn.
    order: dict[str, tuple[str, ...]] = field(
        default_factory=lambda: {
            START: ("system", "user"),
            "system": ("user",),
            "user": ("assistant",),
            "assistant": ("user",),
        }
    )
    control: tuple[str, ...] = (
        "<|im_start|>", "<|im_end|>", "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]",
    )

    def __post_init__(self) -> None:
        firsts = {c[0] for c in self.control}
        if any(f in c[1:] for f in firsts for c in self.control):
            raise ValueError("a control string may hold no first character of one after its own first")
        if self.open.strip() not in self.control or self.close.strip() not in self.control:
            raise ValueError("the turn markers must be control strings")

    def _pattern(self, added: str) -> re.Pattern:
        options = "|".join(f"{re.escape(c[0])}{added}(?=\\\\*{re.escape(c[1:])})" for c in self.control)
        return re.compile(options)

    def escape(self, text: str) -> str:
        return self._pattern("").sub(lambda m: m[0] + "\\", text)

    def unescape(self, text: str) -> str:
        return self._pattern(r"\\").sub(lambda m: m[0][:-1], text)

    def segments(self, role: str, text: str) -> list[tuple[str, bool]]:
        """The segments of a turn with their loss flags."""
        name = role.replace("\\", "\\\\").replace("\n", "\\n")
        body = [(self.escape(text), role in self.learned)]
        return [(f"{self.open}{self.escape(name)}\n", False), *body, (self.close, False)]

    def read_turn(self, formatted: str) -> tuple[str, str]:
        """Role and text of one formatted turn."""
        end = formatted.index(self.close.strip(), len(self.open))
        name, text = formatted[len(self.open) : end].split("\n", 1)
        role = re.sub(r"\\(\\|n)", lambda m: "\n" if m[1] == "n" else "\\", self.unescape(name))
        return role, self.unescape(text)


_FORMATTED = "conv_id long, position long, in_order boolean, segments array<struct<text string, loss boolean>>"


def format_conversations(turns: DataFrame, template: Template = Template()) -> DataFrame:
    """One row per turn: its ``position`` in the conversation, ``in_order``, and its ``segments``.

    Takes ``conv_id``, ``turn``, ``role`` and ``text``.  Turns are ordered by
    ``turn``, then role and text; repeated rows stay turns of their own.  Null roles
    and texts count as empty; rows without conv_id form one conversation.
    ``in_order`` stays false from the first turn that breaks the order of roles.
    Rows leave in order, a conversation within one partition, and pass through
    memory a batch at a time, however long a conversation is.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, position, state, valid = object(), 0, START, True
        for batch in batches:
            positions, flags, segments = [], [], []
            for conv_id, role, text in zip(*(batch[c].to_pylist() for c in ("conv_id", "role", "text"))):
                if conv_id != current:
                    current, position, state, valid = conv_id, 0, START, True
                valid = valid and role in template.order.get(state, ())
                positions.append(position)
                flags.append(valid)
                segments.append([{"text": t, "loss": loss} for t, loss in template.segments(role, text)])
                position, state = position + 1, role
            kind = pa.list_(pa.struct([("text", pa.string()), ("loss", pa.bool_())]))
            yield pa.RecordBatch.from_arrays(
                [batch["conv_id"], pa.array(positions, pa.int64()), pa.array(flags, pa.bool_()), pa.array(segments, kind)],
                ["conv_id", "position", "in_order", "segments"],
            )

    whole = turns.select(
        F.col("conv_id").cast("long"), "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")]
    )
    ordered = whole.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.mapInArrow(run, _FORMATTED)


_DIGESTS = (
    "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
    "formatted_chars long, in_order boolean"
)


def conversation_digests(turns: DataFrame, template: Template = Template()) -> DataFrame:
    """Format conversations, read each back from its formatted text, and summarise what was read.

    ``turns_sha256`` covers role, newline, text, newline of every turn;
    ``loss_chars`` and ``loss_sha256`` the texts that the loss counts;
    ``formatted_chars`` the formatted text; ``in_order`` tells if all turns came in order.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = None
        for batch in batches:
            done = []
            for conv_id, position, in_order, segments in zip(*(c.to_pylist() for c in batch.columns)):
                if position == 0:
                    if row:
                        done.append(row)
                    row = [conv_id, 0, hashlib.sha256(), 0, hashlib.sha256(), 0, True]
                formatted = "".join(s["text"] for s in segments)
                role, text = template.read_turn(formatted)
                learned = "".join(template.unescape(s["text"]) for s in segments if s["loss"])
                row[1] += 1
                row[2].update(f"{role}\n{text}\n".encode())
                row[3] += len(learned)
                row[4].update(learned.encode())
                row[5] += len(formatted)
                row[6] = in_order
            yield rows(done)
        yield rows([row] if row else [])

    def rows(done: list) -> pa.RecordBatch:
        table = [[a, b, c.hexdigest(), d, e.hexdigest(), f, g] for a, b, c, d, e, f, g in done]
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.bool_()]
        names = [part.split()[0] for part in _DIGESTS.split(", ")]
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in table], k) for i, k in enumerate(kinds)], names)

    return format_conversations(turns, template).mapInArrow(read, _DIGESTS)
