"""Token ids of whole texts, with repeated words encoded once per worker.

Byte-level BPE splits a text into pieces and encodes each by itself, and a
single space between two other characters always starts a piece. So a text can
be cut at such spaces, and each part's ids can be looked up when the part has
been seen before. Ids are little-endian unsigned 32-bit numbers in bytes, which
join, hash and slice without a Python object per token.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable
from itertools import islice

#: How a byte-level BPE vocabulary splits text before merging bytes.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                 r"|\s+(?!\S)|\s+")
CACHED_PARTS = 400_000

Encode = Callable[[list[str]], list[bytes]]


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ids from a rank file: base64 and a number on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def tokenizer_file(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def forget_oldest(cache: dict, limit: int) -> None:
    """Drop the older half of a cache that has outgrown ``limit``."""
    if len(cache) > limit:
        for key in list(islice(cache, len(cache) // 2)):
            del cache[key]


class PartCache:
    """Ids of the parts of texts, computed once for each part and worker.

    ``encode_texts`` encodes whole texts; ``encode_parts``, if given, does the same for many
    short ones. A part that borders on other white space depends on its neighbours; it is
    stored as None, and its text is encoded whole.
    """

    def __init__(self, encode_texts: Encode, encode_parts: Encode | None = None,
                 limit: int = CACHED_PARTS):
        self.encode_texts, self.encode_parts = encode_texts, encode_parts or encode_texts
        self.limit = limit
        self.ids: dict[str, bytes | None] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        forget_oldest(self.ids, self.limit)
        ids, split = self.ids, [text.split(" ") for text in texts]
        new = list(set().union(*split).difference(ids))
        regular = [p for p in new if p and not p[0].isspace() and not p[-1].isspace()]
        ids.update(dict.fromkeys(new))
        ids.update(zip(regular, self.encode_parts([" " + part for part in regular])))
        firsts = self.encode_texts([parts[0] for parts in split])
        out = []
        for text, parts, first in zip(texts, split, firsts):
            found = [ids[part] for part in parts[1:]]
            if not parts[0] or parts[0][-1].isspace() or None in found:
                out += self.encode_texts([text])
            else:
                out.append(first + b"".join(found))
        return out
