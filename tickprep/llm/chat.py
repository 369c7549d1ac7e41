"""Conversations as token ids with a loss mask, and back.

Every role and text is encoded on its own and put between reserved ids, which no text can
produce.  Control strings that occur in a text are escaped too, so that the formatted text is
safe for tools that only see its characters.  The loss mask marks where learnt texts begin and
end and sums these marks up.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickprep.llm.vocabulary import load_tokenizer

# A turn is <|im_start|> role <|im_sep|> text <|im_end|>; the ids follow the tokenizer's own.
CONTROLS = ("<|im_start|>", "<|im_sep|>", "<|im_end|>")
LEARNT_ROLES = ("assistant",)
SLICE = 256  # turns encoded or read at once

_CONTROL = re.compile(r"<\|(\\*(?:im_start|im_sep|im_end|endoftext))\|>")
_ESCAPED = re.compile(r"<\|\\(\\*(?:im_start|im_sep|im_end|endoftext))\|>")

_FORMATTED = "conv_id long, turn long, ids binary, loss binary"
_READ = "conv_id long, turn long, role string, text string, learnt string, chars long"
_DIGESTS = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def escape(text: str) -> str:
    """Put a backslash into each control string, one more where there are some already."""
    return _CONTROL.sub(r"<|\\\1|>", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"<|\1|>", text)


def _tokenizer(path: str):
    tokenizer = load_tokenizer(path)
    tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
    return tokenizer


def assemble(segments: list[np.ndarray], learnt: list[bool], reserved: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids of turns, their loss mask, and where each turn ends.

    ``segments`` holds role and text of each turn in turn; ``reserved`` is the first control id.
    """
    sizes = np.array([len(s) for s in segments], np.int64).reshape(-1, 2)
    ends = np.cumsum(sizes.sum(axis=1) + 3)
    starts = np.append(0, ends[:-1])[: len(ends)]
    ids = np.empty(ends[-1] if len(ends) else 0, np.uint32)
    own = np.ones(len(ids), bool)
    for i, at in enumerate((starts, starts + sizes[:, 0] + 1, ends - 1)):
        ids[at], own[at] = reserved + i, False
    ids[own] = np.concatenate(segments) if segments else []
    marks = np.zeros(len(ids) + 1, np.int64)
    marks[starts[learnt] + sizes[learnt, 0] + 2] += 1
    marks[ends[learnt] - 1] -= 1
    return ids, np.cumsum(marks[:-1]), ends


def _formatted(path: str, learnt_roles: tuple[str, ...]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(path)
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE):
                turns = batch.slice(at, SLICE)
                roles, texts = turns["role"].to_pylist(), turns["text"].to_pylist()
                strings = [escape(s) for turn in zip(roles, texts, strict=True) for s in turn]
                segments = [np.array(e.ids, np.uint32) for e in tokenizer.encode_batch_fast(strings, add_special_tokens=False)]
                ids, loss, ends = assemble(segments, np.array([r in learnt_roles for r in roles]), tokenizer.get_vocab_size())
                spans = list(zip(np.append(0, ends[:-1]), ends, strict=True))
                yield pa.RecordBatch.from_arrays([
                    turns["conv_id"], turns["turn"], pa.array([ids[a:b].astype("<u4").tobytes() for a, b in spans], pa.binary()),
                    pa.array([loss[a:b].astype("u1").tobytes() for a, b in spans], pa.binary())], ["conv_id", "turn", "ids", "loss"])
    return run


def format_turns(conversations: DataFrame, tokenizer_path: str, learnt_roles: tuple[str, ...] = LEARNT_ROLES) -> DataFrame:
    """Each turn as token ids: ``conv_id, turn, ids, loss``.

    A conversation's sequence is its turns' ids, joined by ``turn``.  ``ids`` are little-endian
    unsigned 32-bit integers; ``loss`` has one byte per id, 1 for the texts of ``learnt_roles``.
    Nothing is shuffled, so conversations of any length are formatted turn by turn.  NULL roles
    and texts are empty; repeated turns are turns of their own; an empty table gives an empty
    result.  ``tokenizer_path`` names a byte-level tokenizer that every executor can read.
    """
    turns = conversations.select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
        *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")])
    return turns.mapInArrow(_formatted(tokenizer_path, learnt_roles), _FORMATTED)


def _read(path: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(path)
        reserved = tokenizer.get_vocab_size()
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE):
                turns = batch.slice(at, SLICE)
                parts = []
                for ids, loss in zip(turns["ids"], turns["loss"], strict=True):
                    ids, loss = np.frombuffer(ids.as_buffer(), "<u4"), np.frombuffer(loss.as_buffer(), "u1")
                    first, middle, last = np.flatnonzero(ids >= reserved)
                    parts += [ids[first + 1 : middle], ids[middle + 1 : last], ids[loss == 1]]
                texts = tokenizer.decode_batch([p.tolist() for p in parts], skip_special_tokens=False)
                controls = sum(map(len, CONTROLS))
                chars = [len(r) + len(t) + controls for r, t in zip(texts[::3], texts[1::3], strict=True)]
                texts = [unescape(t) for t in texts]
                yield pa.RecordBatch.from_arrays(
                    [turns["conv_id"], turns["turn"], *[pa.array(texts[i::3], pa.string()) for i in range(3)], pa.array(chars, pa.int64())],
                    ["conv_id", "turn", "role", "text", "learnt", "chars"])
    return run


def read_turns(formatted: DataFrame, tokenizer_path: str) -> DataFrame:
    """Formatted turns back as text: ``conv_id, turn, role, text, learnt, chars``.

    ``learnt`` is the text under the loss mask and ``chars`` the length of the formatted turn.
    """
    return formatted.mapInArrow(_read(tokenizer_path), _READ)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digest conversations whose turns follow each other; only one is open at a time."""
    names = [f.split()[0] for f in _DIGESTS.split(", ")]
    conv, done = None, []

    def closed() -> list[tuple]:
        return [] if conv is None else [(conv, n, turns.hexdigest(), learnt_chars, loss.hexdigest(), chars)]

    for batch in batches:
        for own, role, text, learnt, size in zip(*[batch[c].to_pylist() for c in ("conv_id", "role", "text", "learnt", "chars")], strict=True):
            if conv != own:
                done += closed()
                conv, n, learnt_chars, chars, turns, loss = own, 0, 0, 0, hashlib.sha256(), hashlib.sha256()
            n, learnt_chars, chars = n + 1, learnt_chars + len(learnt), chars + size
            turns.update(f"{role}\n{text}\n".encode())
            loss.update(learnt.encode())
        yield pa.RecordBatch.from_pylist([dict(zip(names, d, strict=True)) for d in done], _digest_schema())
        done = []
    yield pa.RecordBatch.from_pylist([dict(zip(names, d, strict=True)) for d in closed()], _digest_schema())


def _digest_schema() -> pa.Schema:
    kinds = {"long": pa.int64(), "string": pa.string()}
    return pa.schema([(name, kinds[kind]) for name, kind in (f.split() for f in _DIGESTS.split(", "))])


def conversation_report(conversations: DataFrame, tokenizer_path: str) -> DataFrame:
    """Format all conversations and say what reading them back gives, one row per conversation.

    The turns are read where they were formatted; then each conversation's turns stream past in
    order of turn (ties by role and text), so a long one takes time but no memory.
    """
    read = read_turns(format_turns(conversations, tokenizer_path), tokenizer_path)
    return (read.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
            .mapInArrow(_digests, _DIGESTS))
