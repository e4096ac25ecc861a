"""Byte-pair encoding of whole documents from a public rank file."""

from __future__ import annotations

import base64
import os
import re
from functools import lru_cache

import tiktoken

#: Rank file in the tokenizer folder, and the split pattern that belongs to it.
RANKS = "byte_bpe_50k.tiktoken"
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LONE_SPACE = re.compile(r"(?<=\S) (?=\S)")
OTHER_SPACES = [chr(c) for c in range(0x3001) if chr(c).isspace() and chr(c) not in " \n"]
#: The split pattern looks ahead at white space, which fails on very long runs. They are encoded apart.
LONG_SPACE = re.compile(r"(?<!\s)[^\S\x1c-\x1f]{1000,}")
#: Text that stands for one id wherever it occurs.
END_OF_TEXT, END_OF_TEXT_ID = "<|endoftext|>", 50_256
#: Pieces remembered per process. A longer memory only saves time.
REMEMBERED = 400_000


class Encoder:
    """Encodes texts to little-endian unsigned 32-bit ids, and remembers pieces between single spaces.

    The split pattern never joins text across a lone space: the space starts the next token.
    So every piece can be encoded by itself, and frequent ones are looked up.
    """

    def __init__(self, folder: str):
        with open(os.path.join(folder, RANKS), "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.model = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.whole = tiktoken.Encoding("pieces", pat_str=r"(?s:.+)", mergeable_ranks=ranks, special_tokens={})
        self.known: dict[str, bytes] = {}

    def _direct(self, text: str) -> bytes:
        return self.model.encode_to_numpy(text).astype("<u4").tobytes()

    def encode(self, text: str) -> bytes:
        if END_OF_TEXT in text:
            return END_OF_TEXT_ID.to_bytes(4, "little").join(map(self.encode, text.split(END_OF_TEXT)))
        out, at = [], 0
        for run in LONG_SPACE.finditer(text):
            # the last white space belongs to what follows it, the others form one piece
            end = run.end() - (run.end() < len(text))
            out += [self._between(text[at : run.start()]), self.whole.encode_to_numpy(text[run.start() : end]).astype("<u4").tobytes()]
            at = end
        return b"".join(out) + self._between(text[at:])

    def _between(self, text: str) -> bytes:
        first, *rest = text.split(" ")
        if not first or "" in rest or "\n " in text or " \n" in text or any(map(text.__contains__, OTHER_SPACES)):
            first, *rest = LONE_SPACE.split(text)
        known = self.known
        if len(known) > REMEMBERED:
            known.clear()
        for piece in set(rest).difference(known):
            known[piece] = self._direct(" " + piece)
        return self._direct(first) + b"".join(map(known.__getitem__, rest))


@lru_cache(maxsize=1)
def encoder(folder: str) -> Encoder:
    """This process's encoder for the tokenizer files in `folder`."""
    return Encoder(folder)
