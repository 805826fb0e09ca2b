"""Formatting conversations as token ids with a loss mask, and reading them back.

Each turn is written as ``<|turn|>`` role ``<|text|>`` text ``<|end|>``. Roles and
texts are encoded on their own, and the three control tokens are put in as
reserved ids behind those of the vocabulary, so no content can produce one. As
a second guard, control strings of this and other common templates are escaped
where a text has them, reversibly. The loss covers exactly the texts of the
assistant: the mask is the running sum of marks at their beginnings and ends.

Turns are encoded where they lie. Then each conversation is put together in
order, turn by turn; a long one comes in several parts, so its length is not
bound by memory.

Defined results: turns go by ``turn``, a null one first, and equal ones by role
and text; null roles and texts are empty; rows that repeat are turns of their
own; columns besides ``conv_id, turn, role, text`` are left out.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from optmargin.llm.bpe import pieces_of, tokenizer_of

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
# Control strings of common chat templates.
FOREIGN = ("<|endoftext|>", "<|im_start|>", "<|im_end|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
ESCAPE = "\\"
LEARNED_ROLE = "assistant"
PART_TOKENS = 32_768  # a part of a conversation ends with the turn that reaches this length

_CONTROL = re.compile("|".join(map(re.escape, (ESCAPE, TURN, TEXT, END, *FOREIGN))))
_ESCAPED = re.compile(re.escape(ESCAPE) + "([0:])")

PARTS = "conv_id long, part int, first_token long, ids array<int>, loss array<boolean>"
DIGESTS = (
    "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
)


def escape(text: str) -> str:
    """Break up every control string by ``\\\\:`` after its first character; a backslash becomes ``\\\\0``."""
    return _CONTROL.sub(lambda found: f"{ESCAPE}0" if found[0] == ESCAPE else f"{found[0][0]}{ESCAPE}:{found[0][1:]}", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(lambda found: ESCAPE if found[1] == "0" else "", text)


def format_conversations(turns: DataFrame, vocabulary: str) -> DataFrame:
    """Conversations as parts in order: ``conv_id, part, first_token, ids, loss``.

    ``first_token`` is the place of a part's first token in its conversation.
    """
    turn_id = len(pieces_of(vocabulary))
    text_id, end_id = turn_id + 1, turn_id + 2
    rows = turns.select(
        F.col("conv_id").cast("long").alias("conv_id"),
        "turn",
        *(F.coalesce(F.col(name), F.lit("")).alias(name) for name in ("role", "text")),
    )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = tokenizer_of(vocabulary)
        for batch in batches:
            roles, texts = batch.column(2).to_pylist(), batch.column(3).to_pylist()
            coded = tokenizer.encode_batch_fast([escape(x) for x in (*roles, *texts)], add_special_tokens=False)
            ids, loss = [], []
            for role, name, text in zip(roles, coded[: len(roles)], coded[len(roles) :], strict=True):
                ids.append([turn_id, *name.ids, text_id, *text.ids, end_id])
                marks = np.zeros(len(ids[-1]), np.int8)
                if role == LEARNED_ROLE and text.ids:
                    marks[len(name.ids) + 2], marks[-1] = 1, -1
                loss.append(np.cumsum(marks).astype(bool))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(ids, pa.list_(pa.int32())), pa.array(loss, pa.list_(pa.bool_()))],
                [*batch.schema.names, "ids", "loss"],
            )

    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, part, first, ids, loss, size = None, 0, 0, [], [], 0
        started = False

        def finished() -> pa.RecordBatch:
            columns = [[now], [part], [first], [np.concatenate(ids)], [np.concatenate(loss)]]
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.list_(pa.int32()), pa.list_(pa.bool_()))
            return pa.RecordBatch.from_arrays(
                [pa.array(x, kind) for x, kind in zip(columns, kinds, strict=True)],
                ["conv_id", "part", "first_token", "ids", "loss"],
            )

        for batch in batches:
            done = []
            own_ids, own_loss = batch.column(1), batch.column(2)
            for k, conversation in enumerate(batch.column(0).to_pylist()):
                if started and (conversation != now or size >= PART_TOKENS):
                    done.append(finished())
                    same = conversation == now
                    part, first, ids, loss, size = (part + 1 if same else 0), (first + size if same else 0), [], [], 0
                now, started = conversation, True
                ids.append(own_ids[k].values.to_numpy())
                loss.append(own_loss[k].values.to_numpy(zero_copy_only=False))
                size += len(ids[-1])
            if done:
                yield from pa.Table.from_batches(done).combine_chunks().to_batches()
        if started:
            yield finished()

    return (
        rows.mapInArrow(
            encode, f"{rows.select('conv_id', 'turn').schema.simpleString()[7:-1].replace(':', ' ')}, role string, "
            "text string, ids array<int>, loss array<boolean>",
        )
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "turn", "role", "text")
        .select("conv_id", "ids", "loss")
        .mapInArrow(assemble, PARTS)
    )


def read_back(parts: DataFrame, vocabulary: str) -> DataFrame:
    """Decode formatted conversations and report what they hold, one row per conversation.

    ``turns_sha256`` is the digest of role, line feed, text, line feed of each
    turn; ``loss_chars`` and ``loss_sha256`` describe the text under the loss
    mask; ``formatted_chars`` is the length of the whole as a string.
    """
    pieces = pieces_of(vocabulary)
    turn_id = len(pieces)
    controls = pa.array([*pieces.to_pylist(), TURN.encode(), TEXT.encode(), END.encode()], pa.binary())

    def text_of(ids: np.ndarray) -> str:
        return b"".join(controls.take(pa.array(ids)).to_pylist()).decode()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, started = None, False
        turns = loss_chars = chars = 0
        all_turns, all_loss = hashlib.sha256(), hashlib.sha256()

        def finished() -> tuple:
            return now, turns, all_turns.hexdigest(), loss_chars, all_loss.hexdigest(), chars

        def rows(done: list[tuple]) -> pa.RecordBatch:
            kinds = (pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())
            names = [field.split()[0] for field in DIGESTS.split(", ")]
            columns = zip(*done, strict=True) if done else [[]] * len(kinds)
            return pa.RecordBatch.from_arrays(
                [pa.array(list(x), kind) for x, kind in zip(columns, kinds, strict=True)], names
            )

        for batch in batches:
            done = []
            for k, conversation in enumerate(batch.column(0).to_pylist()):
                if started and conversation != now:
                    done.append(finished())
                    turns = loss_chars = chars = 0
                    all_turns, all_loss = hashlib.sha256(), hashlib.sha256()
                now, started = conversation, True
                ids = batch.column(1)[k].values.to_numpy()
                mask = batch.column(2)[k].values.to_numpy(zero_copy_only=False)
                chars += len(text_of(ids))
                borders = np.flatnonzero(ids >= turn_id).reshape(-1, 3)
                for start, middle, end in borders:
                    role, text = unescape(text_of(ids[start + 1 : middle])), unescape(text_of(ids[middle + 1 : end]))
                    all_turns.update(f"{role}\n{text}\n".encode())
                turns += len(borders)
                edges = np.flatnonzero(np.diff(np.r_[False, mask, False].astype(np.int8)))
                for start, end in edges.reshape(-1, 2):
                    learned = unescape(text_of(ids[start:end]))
                    loss_chars += len(learned)
                    all_loss.update(learned.encode())
            yield rows(done)
        if started:
            yield rows([finished()])

    return (
        parts.repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
        .select("conv_id", "ids", "loss")
        .mapInArrow(read, DIGESTS)
    )
