"""Byte-level BPE token ids of whole texts."""

from __future__ import annotations

import base64
from collections.abc import Callable

#: The split pattern and the end-of-text token of the vocabulary.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"


def load_encoding(path: str):
    """Read a vocabulary file of base64 tokens and ranks."""
    import tiktoken

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte_bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                             special_tokens={END_OF_TEXT: len(ranks)})


def text_encoder(path: str) -> Callable[[str], bytes]:
    """A function from a text to its ids as little-endian unsigned 32-bit
    integers."""
    encoding = load_encoding(path)

    def encode(text: str) -> bytes:
        return encoding.encode_to_numpy(text, allowed_special="all").astype("<u4", copy=False).tobytes()

    return encode
