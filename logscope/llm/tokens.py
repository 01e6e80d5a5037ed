"""Byte-level vocabularies of public tokenizers, read from a folder that every executor has."""

from __future__ import annotations

import base64
import os
import re
from functools import lru_cache

import numpy as np
import sentencepiece
import tiktoken

#: Rank file of the default vocabulary: byte-level BPE with 50,256 ids.
BYTE_VOCABULARY = "byte_bpe_50k.tiktoken"

#: Model file of a vocabulary of 32,000 pieces that falls back to bytes.
PIECE_VOCABULARY = "piece_bpe_32k.model"

#: How the byte-level vocabularies cut a text into words before merging; published with them.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def read_ranks(folder: str | None, name: str) -> dict[bytes, int]:
    """The rank of every token in a rank file; ``folder`` defaults to the environment's TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as lines:
        return {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}


@lru_cache(maxsize=4)
def encoder(folder: str | None = None, name: str = BYTE_VOCABULARY) -> tiktoken.Encoding:
    """The vocabulary as an encoder; ``folder`` defaults to the environment's TOKENIZER_DIR.

    Special tokens' strings in a text are ordinary text.
    """
    return tiktoken.Encoding(name, pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(folder, name), special_tokens={})


@lru_cache(maxsize=4)
def unknown_characters(folder: str | None = None, name: str = PIECE_VOCABULARY) -> re.Pattern:
    """Matches runs of characters, other than white space, that a vocabulary with byte fallback writes as bytes.

    Such a vocabulary does so with exactly the characters that are no piece of their own.
    """
    pieces = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder or os.environ["TOKENIZER_DIR"], name))
    known = "".join(piece for piece in map(pieces.id_to_piece, range(pieces.get_piece_size())) if len(piece) == 1)
    return re.compile(rf"[^\s{re.escape(known)}]+")


@lru_cache(maxsize=4)
def fragment_ids(folder: str | None = None, name: str = BYTE_VOCABULARY) -> np.ndarray:
    """For each id, whether it is a fragment of a character: bytes the vocabulary fell back to."""
    ranks = read_ranks(folder, name)
    found = np.zeros(max(ranks.values()) + 1, dtype=bool)
    for piece, rank in ranks.items():
        try:
            piece.decode()
        except UnicodeDecodeError:
            found[rank] = True
    return found
