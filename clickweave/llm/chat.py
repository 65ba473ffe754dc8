"""Conversations as token sequences with a loss mask.

A turn is written ``<|im_start|>role\\ntext<|im_end|>\\n``.  Role and text are
encoded on their own, and the two control tokens are spliced in as reserved ids
that no text can produce.  A control string that occurs inside a text is also
escaped, so that the sequence stays unambiguous when it is stored as text.  The
loss mask covers the texts of the assistant: +1 where such a text starts, -1
where it ends, summed up along the tokens.

A conversation is written in parts of bounded size, so one of any length can be
formatted and read back without being held in memory.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
VOCABULARY_FILE = "byte_bpe_50k.tiktoken"
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LEARNT_ROLE = "assistant"
#: Tokens in one part of a conversation.
PART_TOKENS = 65_536


def escape(text: str) -> str:
    r"""No ``<|`` is left: it becomes ``<\|``, and ``<\|`` one backslash more."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def escape_role(role: str) -> str:
    """A role ends at the first line end, so it must not hold one itself."""
    return escape(role).replace("\\", "\\\\").replace("\n", "\\n")


def unescape_role(role: str) -> str:
    return unescape(re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], role))


class TurnCodec:
    """Token ids of turns; the two ids after the vocabulary are reserved."""

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.coding = tiktoken.Encoding("turns", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.start, self.end = max(ranks.values()) + 1, max(ranks.values()) + 2

    def turn(self, role: str, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Ids of a turn and its loss mask."""
        head, body, tail = (self.coding.encode_ordinary(x) for x in (escape_role(role) + "\n", escape(text), "\n"))
        ids = np.array([self.start, *head, *body, self.end, *tail], np.int32)
        steps = np.zeros(len(ids) + 1, np.int8)
        if role == LEARNT_ROLE:
            steps[1 + len(head)] += 1
            steps[1 + len(head) + len(body)] -= 1
        return ids, np.cumsum(steps[:-1], dtype=np.int8)

    def bytes_of(self, ids: np.ndarray) -> bytes:
        return self.coding.decode_bytes(ids.tolist())


def format_conversations(turns: DataFrame, vocabulary: str, key: str = "conv_id") -> DataFrame:
    """``key``, ``part``, ``token_ids`` and ``loss_mask`` of the conversations in
    ``turns`` (key, turn, role, text).

    Turns are ordered by their number, nulls first, and equal numbers by role
    and text.  A null role or text is an empty one; repeated turns stay.  Other
    columns are not read.
    """
    kind = turns.schema[key].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec, at, part, ids, mask, held = TurnCodec(vocabulary), None, 0, [], [], 0

        def flush() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array([at[0]], key_type), pa.array([part], pa.int64()), pa.array([np.concatenate(ids)], pa.list_(pa.int32())),
                 pa.array([np.concatenate(mask)], pa.list_(pa.int8()))], names=[key, "part", "token_ids", "loss_mask"])

        for batch in batches:
            key_type = batch.column(0).type
            for own, role, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if held and at != (own,):
                    yield flush()
                    part, ids, mask, held = 0, [], [], 0
                at = (own,)
                for i, m in [codec.turn(role, text)]:
                    while len(i):  # a part may end inside a turn
                        room = PART_TOKENS - held
                        ids.append(i[:room])
                        mask.append(m[:room])
                        held, i, m = held + len(i[:room]), i[room:], m[room:]
                        if held == PART_TOKENS:
                            yield flush()
                            part, ids, mask, held = part + 1, [], [], 0
        if held:
            yield flush()

    ordered = (turns.select(key, F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"), "turn")
               .repartition(key).sortWithinPartitions(key, "turn", "role", "text").select(key, "role", "text"))
    return ordered.mapInArrow(run, f"`{key}` {kind}, part long, token_ids array<int>, loss_mask array<tinyint>")


class _Reader:
    """Reads one conversation back from its tokens, part by part."""

    def __init__(self, codec: TurnCodec):
        self.codec, self.turns, self.learnt = codec, hashlib.sha256(), hashlib.sha256()
        self.n_turns = self.loss_chars = self.chars = 0
        self.body: list[np.ndarray] = []
        self.mask: list[np.ndarray] = []

    def add(self, ids: np.ndarray, mask: np.ndarray) -> None:
        ends = np.flatnonzero(ids == self.codec.end)
        at = 0
        for end in [*ends.tolist(), None]:
            self.body.append(ids[at:end])
            self.mask.append(mask[at:end])
            if end is not None:
                self.close()
                at = end + 1

    def close(self) -> None:
        """A whole turn is there: from its start token, after the line end of
        the turn before, up to its end token."""
        ids, mask = np.concatenate(self.body), np.concatenate(self.mask)
        start = int(np.flatnonzero(ids == self.codec.start)[0])
        before = self.codec.bytes_of(ids[:start]).decode("utf-8")
        turn = self.codec.bytes_of(ids[start + 1:]).decode("utf-8")
        role, text = turn.split("\n", 1)
        learnt = unescape(self.codec.bytes_of(ids[mask == 1]).decode("utf-8"))
        self.turns.update(f"{unescape_role(role)}\n{unescape(text)}\n".encode())
        self.learnt.update(learnt.encode())
        self.n_turns, self.loss_chars = self.n_turns + 1, self.loss_chars + len(learnt)
        self.chars += len(before) + len(START) + len(turn) + len(END)
        self.body, self.mask = [], []

    def result(self) -> tuple:
        rest = self.codec.bytes_of(np.concatenate(self.body)).decode("utf-8")
        return (self.n_turns, self.turns.hexdigest(), self.loss_chars, self.learnt.hexdigest(), self.chars + len(rest))


def read_back(formatted: DataFrame, vocabulary: str, key: str = "conv_id") -> DataFrame:
    """What the token sequences say, one row per conversation: the number of
    turns, a digest of roles and texts, the characters under the loss mask and
    their digest, and the length of the sequence written as text."""
    kind = formatted.schema[key].dataType.simpleString()
    names = [key, "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec, at, reader = TurnCodec(vocabulary), None, None
        for batch in batches:
            done, key_type = [], batch.column(0).type
            for i, own in enumerate(batch.column(0).to_pylist()):
                if reader and at != own:
                    done.append((at, *reader.result()))
                if not reader or at != own:
                    at, reader = own, _Reader(codec)
                reader.add(batch.column(1)[i].values.to_numpy(), batch.column(2)[i].values.to_numpy())
            yield rows(done, key_type)
        if reader:
            yield rows([(at, *reader.result())], key_type)

    def rows(done: list[tuple], key_type: pa.DataType) -> pa.RecordBatch:
        types = [key_type, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in done], t) for i, t in enumerate(types)], names=names)

    ordered = formatted.repartition(key).sortWithinPartitions(key, "part").select(key, "token_ids", "loss_mask")
    return ordered.mapInArrow(run, f"`{key}` {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")


def conversation_digests(turns: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Format ``turns`` and read the result back.  ``vocabulary`` defaults to
    the byte-level ranks in the folder TOKENIZER_DIR names."""
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    return read_back(format_conversations(turns, vocabulary), vocabulary)
