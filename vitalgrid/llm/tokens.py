"""Token ids of whole texts, word by word.

The tokenizer file used here drops white space and never joins characters
across it, so the ids of a text are the ids of its space-separated words in a
row. Most words of a corpus repeat, and a worker keeps the ids of those it has
met. Words made of Latin letters with closing punctuation go straight to the
merge model; anything else takes the tokenizer's full path.
"""

from __future__ import annotations

import os
import re
import zlib

from tokenizers import Tokenizer

#: Words whose ids one worker keeps before it starts over; about 100 MB.
CACHED_WORDS = 400_000

_PLAIN_WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]*)([!\"#$%&()*+,\-./:;=?@\[\]^_{}~]*)")


def byte_symbols() -> dict[int, str]:
    """The character that stands for each UTF-8 byte in a byte-level vocabulary:
    printable Latin-1 characters for themselves, the others from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return {byte: chr(byte if byte in printable else next(others)) for byte in range(256)}


class WordIds(dict):
    """Ids of a word as unsigned little-endian 32-bit integers, found when first asked for."""

    def __init__(self, tokenizer_json: str, limit: int = CACHED_WORDS):
        super().__init__()
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.model = self.tokenizer.model
        self.limit = limit
        self.parts: dict[str, bytes] = {"": b""}
        self.symbols = byte_symbols()

    def __missing__(self, word: str) -> bytes:
        if len(self) >= self.limit:
            self.clear()
        plain = _PLAIN_WORD.fullmatch(word)
        if plain:
            ids = self.part(plain[1].lower()) + self.part(plain[2])
        else:
            ids = packed(self.tokenizer.encode(word, add_special_tokens=False).ids)
        self[word] = ids
        return ids

    def part(self, letters: str) -> bytes:
        """Ids of one run of letters or of punctuation."""
        ids = self.parts.get(letters)
        if ids is None:
            if len(self.parts) >= self.limit:
                self.parts = {"": b""}
            symbols = letters if letters.isascii() else "".join(map(self.symbols.__getitem__, letters.encode()))
            ids = self.parts[letters] = packed([token.id for token in self.model.tokenize(symbols)])
        return ids

    def encode(self, text: str | None) -> bytes:
        """Ids of a whole text; none for NULL."""
        return b"".join(map(self.__getitem__, (text or "").replace("\n", " ").split(" "))) if text else b""


def packed(ids: list[int]) -> bytes:
    return b"".join(i.to_bytes(4, "little") for i in ids)


_workers: dict[int, WordIds] = {}


def word_ids(tokenizer_json: str) -> WordIds:
    """This worker's encoder for a tokenizer; tasks of the same worker share it."""
    key = zlib.crc32(tokenizer_json.encode())
    if key not in _workers:
        _workers[key] = WordIds(tokenizer_json)
    return _workers[key]


def read_tokenizer(path: str | None = None) -> str:
    """Contents of a tokenizer file, by default the word tokenizer in TOKENIZER_DIR.

    The file is read once, where the job starts, and travels with the tasks."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        return file.read()
