"""Token ids of whole texts by a byte-level BPE tokenizer file.

The file is the JSON format of the ``tokenizers`` library. Where token ids
follow the order of the merges, as in the common 50,257-token vocabulary, the
same ids come several times faster from ``tiktoken`` over the same file.
Texts with very long runs of white space, which its pattern engine cannot
hold, go through ``tokenizers``, and so does every text of any other file.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable

import numpy as np

WORDS = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
LONG_SPACE = re.compile(r"\s{5000}")
# Byte-level files write these bytes as themselves and all others from U+0100 on.
PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]

_encoders: dict[str, Callable[[str], np.ndarray]] = {}


def encoder(tokenizer_json: str) -> Callable[[str], np.ndarray]:
    """A function from a text to its ids (uint32). Strings of special tokens
    inside a text are ordinary text. Kept for later tasks of the process."""
    if tokenizer_json not in _encoders:
        _encoders.clear()
        _encoders[tokenizer_json] = _encoder(tokenizer_json)
    return _encoders[tokenizer_json]


def _encoder(tokenizer_json: str) -> Callable[[str], np.ndarray]:
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.encode_special_tokens = True

    def encode(text: str) -> np.ndarray:
        return np.array(tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)

    ranks = merge_ranks(json.loads(tokenizer_json))
    if ranks is None:
        return encode
    import tiktoken

    fast = tiktoken.Encoding("file", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
    return lambda text: (encode(text) if LONG_SPACE.search(text)
                         else fast.encode_to_numpy(text, disallowed_special=()))


def merge_ranks(spec: dict) -> dict[bytes, int] | None:
    """Bytes of every token with its id, if the ids are the order of merging
    and nothing but the byte-level pattern shapes the text; else None."""
    level = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
    model, before = spec["model"], spec.get("pre_tokenizer") or {}
    if (model["type"] != "BPE" or spec.get("normalizer") or model.get("ignore_merges")
            or any(before.get(k) != v for k, v in level.items())):
        return None
    vocabulary = model["vocab"]
    merged = ["".join(m if isinstance(m, list) else m.split(" ")) for m in model["merges"]]
    places = [vocabulary[m] for m in merged]
    if places != sorted(places) or len(vocabulary) != len(merged) + 256 or min(places) != 256:
        return None
    others = [b for b in range(256) if b not in PRINTABLE]
    byte_of = {chr(b): b for b in PRINTABLE} | {chr(256 + i): b for i, b in enumerate(others)}
    return {bytes(map(byte_of.__getitem__, token)): i for token, i in vocabulary.items()}
