"""Tokenizer files inside Spark's tasks."""

from __future__ import annotations

import os


def load_tokenizer(path: str):
    """The tokenizer at ``path``, encoding in the calling thread.

    Spark already keeps every core busy; further threads would only add memory and contention.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)
