"""Words of text batches as arrays: splitting, hashing and shingling without row loops."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

_MULTIPLIERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93,
                         0xFF51AFD7ED558CCD, 0xC4CEB9FE1A85EC53, 0x2545F4914F6CDD1D], dtype=np.uint64)


def split_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Words of all texts: the offsets of each text, a code per word, and the coded words.

    A-Z is lower-cased; words are runs of anything but ASCII white space; NULL has none.
    """
    lists = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    words = lists.values.slice(lists.offsets[0].as_py(), lists.offsets[-1].as_py() - lists.offsets[0].as_py())
    offsets = lists.offsets.to_numpy().astype(np.int64)
    offsets -= offsets[0]
    coded = words.dictionary_encode()
    codes, known = coded.indices.to_numpy(), coded.dictionary
    blank = np.flatnonzero(pc.equal(pc.binary_length(known), 0).to_numpy(zero_copy_only=False))
    if len(blank):  # from white space at the ends of a text
        full = codes != blank[0]
        offsets = np.concatenate([[0], np.cumsum(full)])[offsets]
        codes = codes[full]
    return offsets, codes, known


def hash_words(words: pa.Array) -> np.ndarray:
    """A 64-bit hash per word."""
    return np.fromiter(map(xxhash.xxh64_intdigest, words.to_pylist()), np.uint64, len(words))


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    x = (x ^ (x >> np.uint64(33))) * _MULTIPLIERS[4]
    x = (x ^ (x >> np.uint64(33))) * _MULTIPLIERS[5]
    return x ^ (x >> np.uint64(33))


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Offsets and sorted distinct hashes of the ``size``-word shingles of each text.

    A text with fewer words is one shingle; one without words has none.
    """
    offsets, codes, known = split_words(texts)
    hashes = hash_words(known)[codes] if len(codes) else np.empty(0, np.uint64)
    rolled = np.zeros(len(hashes), np.uint64)
    for i in range(size):
        rolled[: len(hashes) - i] += hashes[i:] * _MULTIPLIERS[i]
    rolled = mixed(rolled)
    sets, ends = [], np.zeros(len(offsets), np.int64)
    for i, (a, b) in enumerate(zip(offsets[:-1], offsets[1:], strict=True)):
        if b - a >= size:
            own = np.sort(rolled[a : b - size + 1])
            own = own[np.concatenate([[True], own[1:] != own[:-1]])]
        elif b > a:
            own = mixed(np.array([(hashes[a:b] * _MULTIPLIERS[: b - a]).sum() + np.uint64(b - a)], np.uint64))
        else:
            own = np.empty(0, np.uint64)
        sets.append(own)
        ends[i + 1] = ends[i] + len(own)
    return ends, np.concatenate(sets) if sets else np.empty(0, np.uint64)
