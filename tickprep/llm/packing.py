"""Packing tokenised documents into training sequences.

First-fit decreasing, run on its own in each of many randomised groups of documents: the
longest piece first, each into the first sequence with room.  A tournament tree over the
room left finds that sequence in logarithmic time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickprep.llm.vocabulary import load_tokenizer
from tickprep.session import bound_arrow_batches

END_ID = 1  # closes every document
GROUP_BYTES = 8_000_000  # text of the documents packed together, about
GATHERED_BYTES = 24_000_000  # of documents encoded together
ENCODED_AT_ONCE = 500
SLICE = 1000  # documents that are split, or whose ids are put together, at once

_TOKENS = "doc_id long, doc_tokens long, ids binary"
_PIECES = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


def _joined(ends: np.ndarray, items: np.ndarray, item_ends: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Token ends and ids of rows that list ``items``, whose own ids lie between ``item_ends``."""
    lengths = np.diff(item_ends)[items]
    stops = np.append(0, np.cumsum(lengths))
    place = np.repeat(item_ends[:-1][items] - stops[:-1], lengths)
    place += np.arange(stops[-1])
    return stops[ends], ids[place]


def _release() -> None:
    """Give back memory that Arrow keeps after a step is done with it."""
    pa.default_memory_pool().release_unused()


def _split(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Per text the end of its runs of non-white characters, their codes, and the coded runs."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    lists = pc.ascii_split_whitespace(texts)
    coded = lists.flatten().dictionary_encode()
    ends = lists.offsets.to_numpy().astype(np.int64)
    return ends - ends[0], coded.indices.to_numpy(), coded.dictionary


def encode_runs(runs: pa.Array, tokenizer) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct runs as ends and codes of their parts, then ends and token ids of the parts.

    Closing punctuation after a Latin letter or digit is a token of its own for the tokenizer
    too, so it is parted first: the words left are fewer, and each is encoded once.  Other runs
    are left alone, since lower case can change how their marks compose, as are upper-case runs
    that would turn into a special token.
    """
    plain = pc.and_not(pc.string_is_ascii(runs), pc.match_substring(runs, "<|"))
    lowered = pc.if_else(plain, pc.ascii_lower(runs), runs)
    parted = pc.replace_substring_regex(lowered, r"([A-Za-z0-9À-ÖØ-öø-ÿ])([.,;:!?]+)$", r"\1 \2")
    _release()
    ends, parts, known = _split(parted)
    del plain, lowered, parted
    _release()
    ids, lengths = [np.empty(0, np.uint32)], [np.zeros(1, np.int64)]
    for at in range(0, len(known), ENCODED_AT_ONCE):
        encoded = [e.ids for e in tokenizer.encode_batch_fast(known.slice(at, ENCODED_AT_ONCE).to_pylist(), add_special_tokens=False)]
        lengths.append(np.fromiter(map(len, encoded), np.int64, len(encoded)))
        ids.append(np.fromiter(chain.from_iterable(encoded), np.uint32, lengths[-1].sum()))
    return ends, parts, np.cumsum(np.concatenate(lengths)), np.concatenate(ids)


def encode(texts: pa.Array | pa.ChunkedArray, tokenizer) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Token ids of all texts, for tokenizers that ignore case and drop white space.

    Tokens then never span white space, so each distinct run of other characters is encoded
    once.  Texts are split a slice at a time, first for their distinct runs and again for their
    ids, so memory is taken by distinct runs only.  Yields, for slices of the texts, where the
    slice starts, ends and ids.
    """
    starts = range(0, len(texts), SLICE)
    if not starts:
        return
    known = []
    for at in starts:
        known.append(_split(texts.slice(at, SLICE))[2])
        _release()
    coded = pa.chunked_array([pa.DictionaryArray.from_arrays(pa.array(np.arange(len(k), dtype=np.int32)), k)
                              for k in known]).unify_dictionaries()
    run_ends, run_parts, part_ends, ids = encode_runs(coded.chunk(0).dictionary, tokenizer)
    _release()
    for at, part in zip(starts, coded.chunks, strict=True):
        ends, runs, _ = _split(texts.slice(at, SLICE))
        ends, parts = _joined(ends, part.indices.to_numpy()[runs], run_ends, run_parts)
        yield at, *_joined(ends, parts, part_ends, ids)
        _release()


def _gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Batches put together, since runs that many documents share are encoded once for all of them."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.nbytes
        if size >= GATHERED_BYTES:
            yield pa.Table.from_batches(held)
            held, size = [], 0
    if held:
        yield pa.Table.from_batches(held)


def _tokenised(tokenizer_path: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(tokenizer_path)
        end = np.array([END_ID], "<u4").tobytes()
        for docs in _gathered(batches):
            for at, ends, ids in encode(docs["text"].fill_null(""), tokenizer):
                raw = ids.astype("<u4").tobytes()
                yield pa.RecordBatch.from_arrays([
                    docs["doc_id"].slice(at, SLICE).combine_chunks(), pa.array(np.diff(ends) + 1),
                    pa.array([raw[4 * a : 4 * b] + end for a, b in zip(ends[:-1], ends[1:], strict=True)], pa.binary()),
                ], ["doc_id", "doc_tokens", "ids"])
    return run


def first_fit(sizes: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """The bin and the offset in it of each item, taken in the order given.

    The tree's leaves hold each bin's room and every inner node the larger room below it,
    so walking down, left where there is room, ends at the first bin that fits.
    """
    leaves = 1 << max(len(sizes) - 1, 0).bit_length()
    room = [capacity] * (2 * leaves)
    bins, offsets = [], []
    for size in sizes:
        node = 1
        while node < leaves:
            node = 2 * node + (room[2 * node] < size)
        bins.append(node - leaves)
        offsets.append(capacity - room[node])
        room[node] -= size
        while node > 1:
            node //= 2
            room[node] = max(room[2 * node], room[2 * node + 1])
    return bins, offsets


def _packed(capacity: int):
    def run(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        table = table.sort_by([("doc_id", "ascending"), ("doc_tokens", "ascending")])
        tokens = table["doc_tokens"].to_numpy()
        pieces = -(-tokens // capacity)
        doc = np.repeat(np.arange(len(tokens)), pieces)
        start = (np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * capacity
        length = np.minimum(capacity, tokens[doc] - start)
        order = np.argsort(-length, kind="stable")
        doc, start, length = doc[order], start[order], length[order]
        bins, offsets = first_fit(length.tolist(), capacity)
        texts = table["ids"].combine_chunks()
        ids = [texts[d].as_buffer().slice(4 * s, 4 * n).to_pybytes()
               for d, s, n in zip(doc.tolist(), start.tolist(), length.tolist(), strict=True)]
        return pa.table({
            "doc_id": table["doc_id"].take(pa.array(doc)), "start": start, "length": length, "doc_tokens": tokens[doc],
            "sequence_id": (key[0].as_py() << 32) + np.array(bins, np.int64), "offset": np.array(offsets, np.int64),
            "ids": pa.array(ids, pa.binary())})
    return run


def pack_documents(documents: DataFrame, tokenizer_path: str, capacity: int = 2048) -> DataFrame:
    """Sequences of at most ``capacity`` tokens, as one row per piece of a document.

    A piece says where it starts in its document (``start``), how many tokens it holds
    (``length``), and where it lies (``sequence_id``, ``offset``); ``ids`` are its token ids as
    little-endian unsigned 32-bit integers.  Each document ends with id 1.  Documents longer
    than a sequence are cut into full sequences and a rest.

    ``tokenizer_path`` must be readable by every executor and name a tokenizer that ignores
    case and drops white space.  Empty and NULL texts are the closing id alone; repeated rows are packed one
    by one; an empty table gives an empty result.
    """
    bound_arrow_batches(documents.sparkSession)
    docs = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    size = docs.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 100)).first()[0] or 0
    groups = max(1, -(-size // GROUP_BYTES))
    tokens = docs.mapInArrow(_tokenised(tokenizer_path), _TOKENS)
    group = F.pmod(F.xxhash64("doc_id", "doc_tokens"), F.lit(groups)).alias("group")
    return tokens.select(group, "*").groupBy("group").applyInArrow(_packed(capacity), _PIECES)


def packing_manifest(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """Where each piece of each document lies, with a checksum of its ids instead of them."""
    return pack_documents(documents, tokenizer_path).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
