"""Subword ids of whole texts with the ``tokenizers`` library, piece by piece.

Both tokenizers used here never form a token across a break between two
pieces of text, so a text's ids are its pieces' ids in a row. Natural text
repeats its words, which makes remembering the ids of pieces several times
faster than encoding every text from scratch. The memory is bounded: once it
holds ``max_pieces`` pieces, new ones are forgotten again, as long ones always
are; frequent pieces come early.
"""

from __future__ import annotations

import os
import re
import sys
from array import array
from collections.abc import Callable
from functools import lru_cache

from tokenizers import Tokenizer

LONG_PIECE = 64


class PieceEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids, remembering the ids of pieces.

    ``plain`` may be the same tokenizer without its normalizer; it is faster,
    and takes the pieces that are lower-case Latin-1 already.
    """

    def __init__(self, tokenizer: Tokenizer, split: Callable[[str], list[str]], plain: Tokenizer | None = None,
                 max_pieces: int = 600_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
        self._tokenizer, self._plain, self._split, self._max = tokenizer, plain, split, max_pieces
        self._known: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        known, pieces = self._known, [self._split(text) for text in texts]
        new = {piece for one in pieces for piece in one if piece not in known}
        normal = {piece for piece in new if _is_normal(piece)} if self._plain else set()
        for tokenizer, group in ((self._plain, normal), (self._tokenizer, new - normal)):
            group = list(group)
            for start in range(0, len(group), 10_000):
                part = group[start : start + 10_000]
                for piece, coded in zip(part, tokenizer.encode_batch_fast(part, add_special_tokens=False)):
                    known[piece] = _bytes(coded.ids)
        result = [b"".join(map(known.__getitem__, one)) for one in pieces]
        full = len(known) > self._max
        for piece in new:
            if full or len(piece) > LONG_PIECE:
                del known[piece]
        return result


def _bytes(ids: list[int]) -> bytes:
    """Little-endian unsigned 32-bit."""
    coded = array("I", ids)
    if sys.byteorder == "big":
        coded.byteswap()
    return coded.tobytes()


def _is_normal(piece: str) -> bool:
    return (piece.isascii() or max(piece) < "\u0100") and piece == piece.lower()


# A full stop or comma that isn't alone between a letter or digit and white space.
_JOINED_SIGN = re.compile(r"(?<![^\W_])[.,]|[.,](?!\s|$)")


def _split_words(text: str) -> list[str]:
    """Pieces of a text for a tokenizer that lower-cases, drops white space and parts words from signs.

    In Latin-1 texts lower-casing is the same everywhere, and a sign that ends
    a word can be parted from it here: fewer different pieces remain.
    """
    text = text.replace("\n", " ")
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return text.split(" ")
    text = text.lower()
    if not _JOINED_SIGN.search(text):
        text = text.replace(".", " .").replace(",", " ,")
    return text.split(" ")


@lru_cache(maxsize=2)
def word_encoder(path: str) -> PieceEncoder:
    """Encoder for a tokenizer file that drops white space, once per Python worker."""
    plain = Tokenizer.from_file(path)
    plain.normalizer = None
    return PieceEncoder(Tokenizer.from_file(path), _split_words, plain)
