"""Token ids of whole texts, encoding each distinct word once for as long as it is remembered."""

from __future__ import annotations

import re
from array import array
from base64 import b64decode
from functools import lru_cache

import tiktoken

from streamtally.llm.files import opened

#: How byte-level BPE splits a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: White space as the byte-level split pattern has it. No token goes on from another character
#: into white space, so a text may be cut there and its parts encoded one by one.
_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_PART = re.compile(f"[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+")
#: Words that a worker remembers.
REMEMBERED = 250_000


class TokenIds:
    """Encodes by a rank file: a line for each token, its bytes in base 64 and its id.

    The ids are those of the byte-level BPE file of the tokenizers library with the same
    vocabulary, which takes three times as long for a word. Special tokens in a text are plain text.
    """

    def __init__(self, path: str):
        with opened(path) as source:
            ranks = {b64decode(token): int(rank) for token, rank in map(bytes.split, source.read().splitlines())}
        self.encoding = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit numbers."""
        parts = [_PART.findall(text) for text in texts]
        new = list(set().union(*parts).difference(self.known)) if parts else []
        if len(self.known) + len(new) > REMEMBERED:
            self.known = {}
            new = list(set().union(*parts))
        for word in new:
            self.known[word] = array("I", self.encoding.encode_ordinary(word)).tobytes()
        return [b"".join(map(self.known.__getitem__, words)) for words in parts]


@lru_cache(maxsize=1)
def token_ids(path: str) -> TokenIds:
    """One encoder for each worker process."""
    return TokenIds(path)
