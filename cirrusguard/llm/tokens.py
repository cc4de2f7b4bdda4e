"""Byte-level BPE token ids of texts, from a tokenizer file in the ``tokenizers`` JSON format."""

from __future__ import annotations

import json
import os

import numpy as np
import tiktoken

# The split pattern of byte-level BPE vocabularies, written with possessive repeats so that very long runs of one
# kind of character need no backtracking.
SPLIT = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""


def default_tokenizer() -> str:
    """The 50k byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _byte_of_symbol() -> dict[str, int]:
    """Byte-level vocabularies write printable bytes as themselves and the others as characters from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(rest)}


def read_tokenizer(path: str) -> str:
    """The file's content, to be sent along with tasks: executors need not see the path."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def build_encoding(definition: str) -> tiktoken.Encoding:
    """The encoder of a tokenizer definition; tasks build it once each, which takes a fraction of a second."""
    parsed = json.loads(definition)
    byte_of = _byte_of_symbol()
    special = {token["content"]: token["id"] for token in parsed["added_tokens"]}
    ranks = {bytes(byte_of[c] for c in token): rank for token, rank in parsed["model"]["vocab"].items()
             if token not in special}
    return tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


def document_ids(encoding: tiktoken.Encoding, text: str | None, end_id: int = 0) -> np.ndarray:
    """Ids of the whole text followed by ``end_id``; a null text counts as empty.  Special tokens written in the text
    become their ids."""
    ids = encoding.encode(text, allowed_special="all") if text else []
    ids.append(end_id)
    return np.array(ids, dtype="<u4")
