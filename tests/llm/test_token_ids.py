"""Encoding each distinct run of characters once gives the ids that the tokenizer gives for whole texts."""

from __future__ import annotations

import os
import random

import pyarrow as pa
import pytest

from tickprep.llm.packing import SLICE, encode
from tickprep.llm.vocabulary import load_tokenizer

PARTS = ["ALİ", "İ", "J̌", "H̱", "W̊", "É", "É", "Ẹ́", "ß", "ẞ", "Σ", "ΟΔΟΣ", "word", "WORD", "it's", "'S", "'ll", "12", "3", "½", ".", ",", ";", "!?",
         "...", "<|endoftext|>", "<|ENDOFTEXT|>", "<|", "|>", "</w>", "漢字", "。", "ا", "́", "‍", " ", " ", "\x1c", "\x85", "🙂", "_", "-"]


@pytest.fixture(scope="module")
def tokenizer():
    return load_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def encoded(texts: list[str], tokenizer) -> list[list[int]]:
    out = []
    for _, ends, ids in encode(pa.array(texts, pa.string()), tokenizer):
        out += [ids[a:b].tolist() for a, b in zip(ends[:-1], ends[1:], strict=True)]
    return out


def test_mixed_runs(tokenizer):
    rng = random.Random(4)
    texts = ["ALİ, geldi", "J̌ H̱.", "<|ENDOFTEXT|> <|endoftext|>.", ""]
    texts += ["".join(rng.choice(["", "", " ", "\n"]) + p for p in rng.choices(PARTS, k=rng.randint(1, 12))) for _ in range(4000)]
    assert encoded(texts, tokenizer) == [tokenizer.encode(t, add_special_tokens=False).ids for t in texts]


def test_random_characters(tokenizer):
    rng = random.Random(9)
    blocks = [(32, 127), (160, 591), (768, 880), (880, 1424), (0x1E00, 0x2100), (0x3040, 0x30FF), (0x1F300, 0x1F600)]

    def character() -> str:
        return " " if rng.random() < 0.2 else chr(rng.randrange(*rng.choice(blocks)))

    texts = ["".join(character() for _ in range(rng.randint(1, 40))) for _ in range(4000)]
    assert encoded(texts, tokenizer) == [tokenizer.encode(t, add_special_tokens=False).ids for t in texts]


def test_encoding_holds_distinct_runs_not_all_runs(tokenizer):
    texts, words = pa.array(["one two " * 100] * (8 * SLICE)), 200 * 8 * SLICE
    before = pa.total_allocated_bytes()
    held = max(pa.total_allocated_bytes() - before for _ in encode(texts, tokenizer))
    assert held < words  # a four-byte code per run would take more
