"""Token ids of whole texts from a byte-level BPE tokenizer file."""

from __future__ import annotations

import json

import tiktoken

# How byte-level BPE splits a text before merging bytes.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def _byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in the tokenizer file."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [byte for byte in range(256) if byte not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class TokenIds:
    """Token ids as little-endian unsigned 32-bit integers.

    The ids equal those of the ``tokenizers`` library without added special
    tokens; special tokens written out in a text keep their own id there too.
    Each text is encoded in one call. Looking its words up one by one takes
    longer than merging them again.
    """

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        symbols = _byte_symbols()
        special = {token["content"]: token["id"] for token in spec["added_tokens"]}
        ranks = {bytes(symbols[c] for c in word): i for word, i in spec["model"]["vocab"].items() if word not in special}
        self.bpe = tiktoken.Encoding("file", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens=special)

    def encode(self, text: str) -> bytes:
        return self.bpe.encode_to_numpy(text, allowed_special="all").astype("<u4", copy=False).tobytes()
