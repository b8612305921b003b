"""Token ids and counts from a ``tokenizers`` JSON file, through a per-worker cache of words.

Text repeats its words far more often than its documents, and both supported
tokenizer families never let a token cross certain spaces.  So a text is cut
at those spaces, each distinct chunk is encoded once per Python worker, and
the results are joined.  The ids equal those of encoding the whole text.

* ``spaces dropped``: the split pattern matches no white space, so every
  space is a boundary.
* ``space leads``: byte-level splitting where one space belongs to the word
  after it, so a single space between two other characters is a boundary.

Any other tokenizer gets its texts whole.  The caches are emptied when they
reach ``CACHE_LIMIT`` chunks and when the worker turns to another step's words,
which bounds its memory.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
import struct
from functools import lru_cache

import regex
from tokenizers import Tokenizer

from dabba.llm.word_caches import only

CACHE_LIMIT = 600_000

# How each family splits a text into the words that its model sees.
WORDS = {
    "dropped": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+",
    "leads": r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+",
}

_SINGLE_SPACE = re.compile(r"(?<=[^\s\u180e]) (?=[^\s\u180e])")


def _latin_table(kind) -> bytes:
    """A translation table over Latin-1 bytes."""
    return bytes(ord(kind(chr(i))) for i in range(256))


# What stands where: letters and digits a, commas and full stops ".", white space " ", anything else s.
_KINDS = _latin_table(lambda c: "." if c in ",." else " " if c.isspace() else "a" if c.isalnum() and c not in "²³¹¼½¾" else "s")
_LOWER = _latin_table(lambda c: " " if c == "\n" else c.lower())
# The byte alphabet: printable bytes stand for themselves, the others for the characters from 256 on.
_HIDDEN = [i for i in range(256) if not (33 <= i <= 126 or 161 <= i <= 172 or i >= 174)]
_ALPHABET = {byte: 256 + n for n, byte in enumerate(_HIDDEN)}


def tokenizer_json(path: str) -> str:
    """The tokenizer file's content, which the jobs ship to the workers (its size is the vocabulary's)."""
    with open(path, encoding="utf-8") as f:
        return f.read()


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """The file ``name`` in ``folder``, by default the folder in ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _family(config: dict) -> str:
    """``dropped``, ``leads`` or ``whole``: where texts may be cut before encoding."""
    if any(t["lstrip"] or t["rstrip"] or t["single_word"] or " " in t["content"] or "<" not in t["content"]
           for t in config["added_tokens"]):
        return "whole"
    pre = config["pre_tokenizer"] or {}
    if pre.get("type") == "ByteLevel" and pre["use_regex"] and not pre["add_prefix_space"] and not config["normalizer"]:
        return "leads"
    steps = pre.get("pretokenizers", [])
    split = steps[0] if steps else {}
    drops = (
        split.get("type") == "Split" and split["behavior"] == "Removed" and split["invert"]
        and split["pattern"].get("Regex") == WORDS["dropped"]
        and [(s["type"], s["add_prefix_space"], s["use_regex"]) for s in steps[1:]] == [("ByteLevel", False, False)]
    )
    local = {"NFC", "Replace", "Lowercase"}
    normal = config["normalizer"] or {}
    parts = normal.get("normalizers", [normal] if normal else [])
    return "dropped" if drops and all(p["type"] in local for p in parts) else "whole"


class _Chunks(dict):
    """Chunk -> its ids as little-endian unsigned 32-bit bytes, encoded when first asked for.

    Chunks given as Latin-1 bytes are already normalised.
    """

    def __init__(self, tokenizer: Tokenizer, family: str):
        super().__init__()
        self.encode = tokenizer.encode
        self.tokenize = tokenizer.model.tokenize
        self.normal = tokenizer.normalizer.normalize_str if family == "dropped" else str
        self.split = None if family == "whole" else regex.compile(WORDS[family]).findall

    def ids(self, chunk: str | bytes) -> list[int]:
        if isinstance(chunk, bytes):
            text = chunk.decode("latin-1")
            words = [text] if text.isalpha() else self.split(text)
        elif self.split is None or "<" in chunk:  # may hold a special token's text
            return self.encode(chunk, add_special_tokens=False).ids
        else:
            words = self.split(self.normal(chunk))
        return [t.id for w in words for t in self.tokenize(w.encode().decode("latin-1").translate(_ALPHABET))]

    def __missing__(self, chunk: str | bytes) -> bytes:
        if len(self) >= CACHE_LIMIT:
            self.clear()
        ids = self.ids(chunk)
        self[chunk] = out = struct.pack(f"<{len(ids)}I", *ids)
        return out


class _Counts(dict):
    """Chunk -> its number of ids."""

    def __init__(self, chunks: _Chunks):
        super().__init__()
        self.ids = chunks.ids

    def __missing__(self, chunk: str | bytes) -> int:
        if len(self) >= CACHE_LIMIT:
            self.clear()
        self[chunk] = n = len(self.ids(chunk))
        return n


class TextEncoder:
    """Encodes whole texts without special tokens added, padding or truncation."""

    def __init__(self, config: str):
        self.tokenizer = Tokenizer.from_str(config)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.family = _family(json.loads(config))
        self.ids = _Chunks(self.tokenizer, self.family)
        self.counts = _Counts(self.ids)

    def _cut(self, text: str) -> list[str] | list[bytes]:
        """Chunks that no token crosses.

        In Latin-1 prose, commas and full stops are cut off as well, so that a
        word is the same chunk with and without them.
        """
        if self.family == "whole":
            return [text]
        try:
            latin = text.encode("latin-1")
            kinds = latin.translate(_KINDS)
            plain = not (b"s." in kinds or b".." in kinds or b" ." in kinds or "<" in text)
        except UnicodeEncodeError:
            plain = False
        if self.family == "dropped":
            if plain:
                return latin.translate(_LOWER).replace(b",", b" ,").replace(b".", b" .").split(b" ")
            return text.split(" ")
        if not plain or b"  " in kinds or kinds[:1] in b" " or kinds[-1:] == b" " or b"\x1f" in latin:
            first, *rest = _SINGLE_SPACE.split(text)
            return [first] + [" " + p for p in rest]
        for mark in (b" ", b",", b"."):
            latin = latin.replace(mark, b"\x1f" + mark)
        return latin.replace(b"\n", b"\x1f\n\x1f").split(b"\x1f")

    def id_bytes(self, text: str) -> bytes:
        """The ids of ``text`` as little-endian unsigned 32-bit integers."""
        return b"".join(map(only(self.ids).__getitem__, self._cut(text)))

    def count(self, text: str) -> int:
        return sum(map(only(self.counts).__getitem__, self._cut(text)))


@lru_cache(maxsize=2)
def encoder(config: str) -> TextEncoder:
    """One encoder, with its caches, per worker process and tokenizer."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return TextEncoder(config)


def version_digest(config: str) -> str:
    """Identifies a tokenizer by its content."""
    return hashlib.sha256(config.encode()).hexdigest()[:32]
