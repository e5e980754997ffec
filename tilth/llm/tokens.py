"""Token ids of whole texts by a byte-level BPE vocabulary file."""

from __future__ import annotations

import json
import os
from functools import lru_cache

import tiktoken

DEFAULT_FILE = "byte_bpe_50k.json"
#: How byte-level BPE cuts a text before merging: contractions, words, numbers, signs, white space.
_PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def tokenizer_file(path: str | None) -> str:
    """``path``, or the default vocabulary in the folder named by ``TOKENIZER_DIR``."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)


def _byte_of_letter() -> dict[str, int]:
    """Vocabulary files write printable bytes as themselves and the rest from U+0100 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


@lru_cache(maxsize=2)
def load_tokenizer(path: str) -> tiktoken.Encoding:
    """The vocabulary as a fast encoder; once per Python process.

    The file's added tokens are special: encode with ``allowed_special="all"`` to read
    their names in a text as single ids, as the file means them.
    """
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    special = {x["content"]: x["id"] for x in content.get("added_tokens", [])}
    letters = _byte_of_letter()
    ranks = {bytes(letters[c] for c in token): i for token, i in content["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding(os.path.basename(path), pat_str=_PIECES, mergeable_ranks=ranks, special_tokens=special)
