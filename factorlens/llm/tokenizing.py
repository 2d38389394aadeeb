"""Tokenizer files, read once by the caller and rebuilt in each Python worker.

A file is a few megabytes at most, so its bytes travel with the task and no
executor needs the file itself.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np

MAX_FILE_BYTES = 64 << 20

#: The split pattern of byte-level BPE, as its published vocabulary files state it.
BYTE_LEVEL_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

Encode = Callable[[Sequence[str]], list[np.ndarray]]


class TokenizerFile(NamedTuple):
    name: str
    content: bytes

    @property
    def version(self) -> str:
        """Digest of the file, so that counts of another vocabulary are never mixed in."""
        return hashlib.sha256(self.content).hexdigest()


def read_tokenizer(path: str) -> TokenizerFile:
    if os.path.getsize(path) > MAX_FILE_BYTES:
        raise ValueError(f"{path} is larger than {MAX_FILE_BYTES} bytes")
    with open(path, "rb") as file:
        return TokenizerFile(os.path.basename(path), file.read())


def _byte_alphabet() -> dict[str, int]:
    """Printable stand-in of each byte: itself where it is visible, else the next free code point from 256."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


def _byte_level(spec: dict) -> Encode | None:
    """The faster tiktoken encoder, where the file is plain byte-level BPE with ids in merge order."""
    model, splitter = spec["model"], spec.get("pre_tokenizer") or {}
    merges = [m if isinstance(m, list) else m.split(" ") for m in model.get("merges", [])]
    ids = [model["vocab"].get("".join(m), -1) for m in merges]
    special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
    plain = (
        model.get("type", "BPE") == "BPE"
        and not spec.get("normalizer")
        and not any(model.get(k) for k in ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"))
        and splitter.get("type") == "ByteLevel"
        and not splitter.get("add_prefix_space")
        and splitter.get("use_regex", True)
        and not any(t.get(k) for t in spec.get("added_tokens", []) for k in ("lstrip", "rstrip", "single_word"))
        and all(a < b for a, b in zip(ids, ids[1:]))
        and min(ids, default=-1) >= 256
    )
    if not plain:
        return None
    import tiktoken

    to_byte = _byte_alphabet()
    ranks = {bytes(to_byte[c] for c in t): i for t, i in model["vocab"].items() if t not in special}
    encoding = tiktoken.Encoding("file", pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=ranks, special_tokens=special)
    return lambda texts: [encoding.encode_to_numpy(t, allowed_special="all") for t in texts]


def load_encoder(file: TokenizerFile) -> Encode:
    """A function from texts to their ids, with no added tokens, truncation or padding."""
    if file.name.endswith(".model"):
        import sentencepiece

        pieces = sentencepiece.SentencePieceProcessor(model_proto=file.content)
        return lambda texts: [np.asarray(x, "uint32") for x in pieces.encode(list(texts), num_threads=1)]
    if fast := _byte_level(json.loads(file.content)):
        return fast
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(file.content.decode())
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda texts: [np.asarray(tokenizer.encode(t, add_special_tokens=False).ids, "uint32") for t in texts]
