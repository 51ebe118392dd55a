"""Token ids of whole texts, with every distinct word encoded once per worker.

A byte-pair model never merges across the word boundaries of its
pre-tokenizer, so a text's ids are the ids of its words in a row.  Words are cut
only where white space or the end of a plain word makes a boundary certain; the
tokenizer's own normalizer, pre-tokenizer and model then encode each piece.
Special tokens written out in a text hold no white space, so they stay whole.
"""

from __future__ import annotations

import os
import re
import sys
from array import array
from functools import lru_cache

from tokenizers import Tokenizer

END_OF_DOCUMENT = bytes(4)

_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: A word with its leading space, other characters up to white space, or white space.  A word counts as one piece only
#: before plain punctuation: a mark after it could merge with it, as the mark of a lower-cased U+0130 would.
_PIECES = re.compile(rf" ?[^\W\d_İ]++(?![\w\x80-\U0010ffff])| ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]").findall


def _byte_letters() -> str:
    """The character that byte-level models use for each byte: itself if printable, else one from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return "".join(chr(byte if byte in printable else next(others)) for byte in range(0x100))


class TextEncoder(dict):
    """Maps pieces of text to their ids as little-endian unsigned 32-bit bytes.

    Most distinct pieces of a corpus are seen once, so a piece waits in a table
    of new ones until it comes again.  ``max_pieces`` bounds each of the two
    tables; a full one starts anew.
    """

    def __init__(self, path: str, max_pieces: int = 500_000):
        super().__init__()
        self._whole = tokenizer = Tokenizer.from_file(path)
        self.n_ids = tokenizer.get_vocab_size()
        self._normalizer, self._pre, self._model = tokenizer.normalizer, tokenizer.pre_tokenizer, tokenizer.model
        self._lowers = bool(self._normalizer) and self._normalizer.normalize_str(" Az") == " az"
        self._letters = _byte_letters()
        self._lead = self._pre.pre_tokenize_str(" a")[0][0][:-1]  # what a leading space becomes
        special = [re.escape(t.content) for t in tokenizer.get_added_tokens_decoder().values()]
        self._special = re.compile("|".join(special) or "(?!)").search
        self._new: dict[str, bytes] = {}
        self._max = max_pieces

    def __missing__(self, piece: str) -> bytes:
        found = self._new.pop(piece, None)
        table = self._new if found is None else self
        if found is None:
            found = self._encoded(piece)
        if len(table) >= self._max:
            table.clear()
        if len(piece) <= 64:
            table[piece] = found
        return found

    def _encoded(self, piece: str) -> bytes:
        text = piece
        if self._normalizer:
            plain = self._lowers and piece.isascii() and piece[1:].isalpha()
            text = piece.lower() if plain else self._normalizer.normalize_str(piece)
        body = text[1:] if text[:1] == " " else text
        if body.isalpha():  # one word: only its bytes need mapping
            word = body if body.isascii() else body.encode().decode("latin-1").translate(self._letters)
            ids = [t.id for t in self._model.tokenize(self._lead + word if body is not text else word)]
        elif self._special(piece):
            ids = self._whole.encode(piece, add_special_tokens=False).ids
        else:
            ids = [t.id for word, _ in self._pre.pre_tokenize_str(text) for t in self._model.tokenize(word)]
        packed = array("I", ids)
        if sys.byteorder != "little":
            packed.byteswap()
        return packed.tobytes()

    def encode(self, text: str, end: bytes = END_OF_DOCUMENT) -> bytes:
        """All ids of ``text`` and the end-of-document id, four bytes each."""
        return b"".join(map(self.__getitem__, _PIECES(text))) + end


@lru_cache(maxsize=2)
def text_encoder(path: str, max_pieces: int = 500_000) -> TextEncoder:
    """The worker process's encoder for a tokenizer file, kept from task to task."""
    return TextEncoder(path, max_pieces)


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A tokenizer file in ``folder``, or in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
