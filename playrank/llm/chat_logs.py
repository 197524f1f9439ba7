"""Chat transcripts for training, rebuilt from the event logs that chat services write.

A log holds no finished messages but what happened to them: a message begins, streamed pieces are
added, its text is edited, an answer is generated again. The log is partitioned by conversation and
sorted by message and sequence number, so that one pass folds it into the messages that were left in
the end and renders them at once. No more than one message and one part of a transcript is held in memory.

Kinds of events, each for the message at its place in the conversation:

* ``message`` begins a message with a role and its first text, instead of what stood there
* ``delta`` adds streamed text
* ``edit`` replaces the text so far
* ``retry`` discards the text so far, and all later messages, which had answered it
* other kinds change nothing
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

#: Characters after which a transcript goes on in a further row, between two messages.
PART_CHARS = 16_000_000
#: Characters that a task hands on at once.
BATCH_CHARS = 4_000_000


@dataclass(frozen=True)
class Template:
    """Marks of a turn, and the control strings that must not stand in a text as they are.

    A turn is ``begin role newline text end newline``. A control string within a text gets a backslash
    after its first character, and one that has backslashes there already gets one more, so every text
    can be restored. The first characters must not occur further on in any control string.
    """

    begin: str = "<|im_start|>"
    end: str = "<|im_end|>"
    others: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]", "<|endoftext|>")

    @cached_property
    def _places(self) -> tuple[str, str]:
        controls = self.begin, self.end, *self.others
        firsts, rests = {c[0] for c in controls}, {c[1:] for c in controls}
        if any(not rest or firsts & set(rest) or "\\" in rest for rest in rests):
            raise ValueError("a control string holds the first character of another one, or a backslash")
        return "[" + "".join(map(re.escape, sorted(firsts))) + "]", "(?=" + "|".join(map(re.escape, sorted(rests))) + ")"

    @cached_property
    def _raw(self) -> re.Pattern:
        first, rest = self._places
        return re.compile(first + r"\\*" + rest)

    @cached_property
    def _escaped(self) -> re.Pattern:
        first, rest = self._places
        return re.compile(first + r"\\+" + rest)

    @cached_property
    def _turn(self) -> re.Pattern:
        return re.compile(f"{re.escape(self.begin)}([^\n]*)\n(.*?){re.escape(self.end)}\n", re.DOTALL)

    def escape(self, text: str) -> str:
        return self._raw.sub(lambda m: m[0] + "\\", text)

    def restore(self, text: str) -> str:
        return self._escaped.sub(lambda m: m[0][:-1], text)

    def head(self, role: str) -> str:
        """What stands before a text."""
        return self.begin + self.escape(role.replace("\\", "\\\\").replace("\n", "\\n")) + "\n"

    def turns(self, transcript: str) -> Iterator[tuple[str, str]]:
        """Roles and texts of a transcript, as they were before it was rendered."""
        for role, text in self._turn.findall(transcript):
            role = re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], self.restore(role))
            yield role, self.restore(text)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _batches(rows: Iterator[tuple], schema: pa.Schema, text: int) -> Iterator[pa.RecordBatch]:
    """Gather rows into batches of a bounded number of characters in column ``text``."""
    held, chars = [], 0
    for row in rows:
        held.append(row)
        chars += len(row[text]) + 100
        if chars >= BATCH_CHARS:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held, chars = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def fold(events: Iterator[tuple]) -> Iterator[tuple[str, str]]:
    """Roles and texts of the messages left of one conversation.

    ``events`` are (conversation, place, sequence, kind, role, text), sorted by place and sequence.
    """
    discarded = None  # events before this one belong to messages that a retry threw away
    for _, of_message in groupby(events, key=itemgetter(1)):
        role, parts, retried = None, [], discarded
        for _, _, sequence, kind, by, text in of_message:
            if discarded is not None and sequence < discarded:
                continue
            if kind == "message":
                role, parts = by or "", [text or ""]
            elif kind == "delta":
                role = by or "" if role is None else role
                parts.append(text or "")
            elif kind == "edit" and role is not None:
                parts = [text or ""]
            elif kind == "retry":
                parts = []
                retried = sequence if retried is None else max(retried, sequence)
        discarded = retried
        if role is not None:
            yield role, "".join(parts)


def format_conversations(events: DataFrame, template: Template = Template(), trained: tuple[str, ...] = ("assistant",),
                         conversation: str = "conv_id", place: str = "place", sequence: str = "seq",
                         part_chars: int = PART_CHARS) -> DataFrame:
    """Transcripts of all conversations in a log with the columns ``kind``, ``role`` and ``text``.

    Returns ``part``, from 0, ``text`` and ``loss``: the spans of ``text`` (in characters) that a model
    should learn to write, the messages of ``trained`` roles. Only transcripts of more than
    ``part_chars`` characters have several parts. The parts of a conversation follow each other
    in one partition.

    Null texts and roles count as empty. Events without a sequence number come first. Equal events apply one
    after the other, so a repeated ``message`` or ``edit`` does no harm. An edit or retry of a message that
    never began leaves none. A conversation of which nothing is left has one part with an empty text. Events
    without a conversation form one of their own, with a null id.
    """
    kind = events.schema[conversation].dataType.simpleString()
    schema = f"`{conversation}` {kind}, part int, text string, loss array<struct<start: bigint, end: bigint>>"
    target = to_arrow_schema(StructType.fromDDL(schema))
    log = events.select(F.col(conversation).alias("_of"), F.col(place).alias("_at"),
                        F.coalesce(F.col(sequence).cast("bigint"), F.lit(-(1 << 63))).alias("_seq"), "kind", "role", "text")

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for of, logged in groupby(_rows(batches), key=itemgetter(0)):
            part, pieces, size, loss = 0, [], 0, []
            for role, text in fold(logged):
                if size > part_chars:
                    yield of, part, "".join(pieces), loss
                    part, pieces, size, loss = part + 1, [], 0, []
                head, text = template.head(role), template.escape(text)
                if role in trained:
                    loss.append({"start": size + len(head), "end": size + len(head) + len(text)})
                pieces += head, text, template.end, "\n"
                size += len(head) + len(text) + len(template.end) + 1
            yield of, part, "".join(pieces), loss

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _batches(render(batches), target, 2)

    return log.repartition("_of").sortWithinPartitions("_of", "_at", "_seq").mapInArrow(run, schema)


def transcript_digests(transcripts: DataFrame, template: Template = Template(), conversation: str = "conv_id") -> DataFrame:
    """What can be read back from the transcripts of :func:`format_conversations`, for comparison with a source.

    Per conversation: ``n_turns``; ``turns_sha256`` over role, newline, text and newline of each turn;
    ``loss_chars`` and ``loss_sha256`` over all texts to be learned, restored, without anything
    between them; ``formatted_chars``. The parts must still follow each other.
    """
    kind = transcripts.schema[conversation].dataType.simpleString()
    schema = (f"`{conversation}` {kind}, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
              "formatted_chars bigint")
    target = to_arrow_schema(StructType.fromDDL(schema))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for of, parts in groupby(_rows(batches), key=itemgetter(0)):
            n_turns, turns, learned, loss, chars = 0, hashlib.sha256(), 0, hashlib.sha256(), 0
            for _, transcript, spans in parts:
                for role, text in template.turns(transcript):
                    n_turns += 1
                    turns.update(f"{role}\n{text}\n".encode())
                for span in spans:
                    text = template.restore(transcript[span["start"] : span["end"]])
                    learned += len(text)
                    loss.update(text.encode())
                chars += len(transcript)
            yield of, n_turns, turns.hexdigest(), learned, loss.hexdigest(), chars

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _batches(digest(batches), target, 2)

    return transcripts.select(conversation, "text", "loss").mapInArrow(run, schema)
