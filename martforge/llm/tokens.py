"""Fast exact use of a ``tokenizers`` vocabulary file: every distinct piece is encoded once.

A byte-pair tokenizer never merges across the borders of its pre-tokenizer, so a
text can be cut at places that are always such borders, and the tokens of the
pieces joined.  Running text repeats its words, so most pieces are found in a
bounded memory of earlier ones.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Callable
from functools import lru_cache

# A single space between two non-blank characters: tokenizers that keep blanks
# attach it to the word that follows.
SPACE_BEFORE_WORD = re.compile(r"(?<=\S) (?=\S)")
# Only what every library takes for a blank; rarer ones stay inside their piece.
BLANKS = re.compile(r"[\x20\x09-\x0D]+")
# Words, marks with what follows them, each with the blanks before it: byte-level tokenizers
# never join a letter or digit with a later mark or blank, nor a mark with a later blank.
WORD_OR_MARKS = re.compile(r"\s*(?:[^\W_]+|(?:[^\w\s]|_)+[^\W_]*)|\s+")
# Characters that libraries may class differently as letters or blanks.
UNSURE = re.compile(r"[^\x00-\x1B\x20-\u052F]")
# Byte-level vocabularies write each byte as a character: printable ones as themselves, the others from U+0100 on.
BYTE_CHARACTERS = {b: 256 + i for i, b in enumerate(
    b for b in range(256) if not (0x21 <= b <= 0x7E or 0xA1 <= b <= 0xAC or b >= 0xAE))}
#: Longer pieces (text without spaces) hardly come again and would fill the memory.
LONGEST_KEPT = 50


def drops_blanks(path: str) -> bool:
    """Whether the tokenizer ignores white space: its pre-tokenizer keeps matches that hold none."""
    with open(path, encoding="utf-8") as f:
        steps = (json.load(f).get("pre_tokenizer") or {}).get("pretokenizers", [])
    return any(s["type"] == "Split" and s["behavior"] == "Removed" and s["invert"]
               and r"[^\s\p{L}\p{N}]" in s["pattern"].get("Regex", "") for s in steps)


def byte_level_tokens(path: str) -> list[str] | None:
    """The added tokens of a byte-level tokenizer that cuts texts by its usual pattern; None for others."""
    with open(path, encoding="utf-8") as f:
        known = json.load(f)
    first = known.get("pre_tokenizer") or {}
    if first.get("type") == "ByteLevel" and first.get("use_regex", True) and not known.get("normalizer") and not first.get("add_prefix_space"):
        return [t["content"] for t in known.get("added_tokens") or []]
    return None


class Memory(dict):
    """Ids of pieces, found when first asked for and then kept, unless the piece is long."""

    def __init__(self, find: Callable[[str], bytes]):
        self.find = find

    def __missing__(self, piece: str) -> bytes:
        ids = self.find(piece)
        if len(piece) <= LONGEST_KEPT:
            self[piece] = ids
        return ids


class PieceEncoder:
    """Token ids of whole texts, equal to the library's own encoding.

    Ids are kept as little-endian unsigned 32-bit numbers, so a text's ids are its
    pieces' ids end to end.  Pieces are remembered in two generations of at most
    about ``most``: when the newer one is full, the older one goes, so pieces in use stay.
    """

    def __init__(self, path: str, most: int = 250_000):
        # Spark gives each task one core; the library's threads would fight over it.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model = self.tokenizer.model
        self.cut, self.lead = (BLANKS, "") if drops_blanks(path) else (SPACE_BEFORE_WORD, " ")
        self.added = byte_level_tokens(path)
        self.most = most
        self.new = Memory(self._recall)
        self.old: dict[str, bytes] = {}

    def pieces(self, text: str) -> list[str]:
        """The text in pieces that the tokenizer encodes alone as it does within the text."""
        if self.added is not None and not UNSURE.search(text) and not any(t in text for t in self.added):
            return WORD_OR_MARKS.findall(text)
        parts = self.cut.split(text)
        if self.lead:
            parts[1:] = map(self.lead.__add__, parts[1:])
        return parts

    def encode(self, text: str | None) -> bytes:
        """The ids of a text; none for null and empty texts."""
        ids = b"".join(map(self.new.__getitem__, self.pieces(text or "")))
        if len(self.new) > self.most:
            self.old, self.new = self.new, Memory(self._recall)
        return ids

    def _recall(self, piece: str) -> bytes:
        return self.old[piece] if piece in self.old else self._ids(piece)

    def _ids(self, piece: str) -> bytes:
        if self.added is not None and piece.removeprefix(" ").isalpha() and not UNSURE.search(piece) and not any(t in piece for t in self.added):
            # One word is one unit of the tokenizer, so its model alone gives the ids, in a third of the time.
            units = self.model.tokenize(piece.encode().decode("latin-1").translate(BYTE_CHARACTERS))
            return array("I", [u.id for u in units]).tobytes()
        return array("I", self.tokenizer.encode_batch_fast([piece], add_special_tokens=False)[0].ids).tobytes()


@lru_cache(maxsize=1)
def piece_encoder(path: str) -> PieceEncoder:
    """The encoder that all tasks of a worker process share, with the pieces they have met."""
    return PieceEncoder(path)
