"""Token ids of whole texts with a public byte-level BPE vocabulary."""

from __future__ import annotations

import base64
import os

# How the vocabulary's texts are split before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_encoders: dict[str, ByteEncoder] = {}


class ByteEncoder:
    """Encodes whole texts; ``tokens`` has the bytes of each id.  Names of special tokens are plain text."""

    def __init__(self, ranks_path: str):
        import tiktoken

        with open(ranks_path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.tokens = sorted(ranks, key=ranks.get)
        self.encode = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary


def encoder(ranks_path: str) -> ByteEncoder:
    """The encoder of a rank file (token in base64 and its id on each line), loaded once per process."""
    if ranks_path not in _encoders:
        _encoders[ranks_path] = ByteEncoder(ranks_path)
    return _encoders[ranks_path]


def default_ranks_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
