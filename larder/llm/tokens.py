"""Token ids of texts by a public tokenizer, with words encoded once and remembered.

Byte-pair encoding works word by word: the ids of a text are those of its words
in turn. Most words of a corpus are frequent, so looking them up is several
times quicker than encoding texts. A word ("pre-token") is what the tokenizer's
own split pattern yields. Texts for which that shortcut might not hold go to the
tokenizer whole: those with its special strings, or with characters whose class
or lower case may differ between Unicode versions.
"""

from __future__ import annotations

import functools
import json
import re
import struct
from collections.abc import Callable

import regex
from tokenizers import Tokenizer

#: How byte-level tokenizers split, unless their file says otherwise.
BYTE_LEVEL = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Latin, Greek, Cyrillic, general punctuation, currency, kana, Han and Hangul characters
#: that normal forms leave alone; without two whose lower case depends on their surroundings.
PLAIN = regex.compile(
    r"[\x00-\u012f\u0131-\u02ff\u0384-\u0386\u0388-\u038a\u038c-\u038c\u038e-\u03a1\u03a4-\u0482\u048a-\u052f"
    r"\u2010-\u2027\u2030-\u205e\u20a0-\u20bf\u3041-\u3096\u30a1-\u30fa\u4e00-\u9fa5\uac00-\ud7a3]*+"
)
#: Words a worker remembers, about 50 MB, and the longest of them.
REMEMBERED, LONGEST = 200_000, 64
#: Byte-level vocabularies write printable bytes as themselves and the others from U+0100 on.
PRINTABLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
WRITTEN = {b: 0x100 + i for i, b in enumerate(b for b in range(0x100) if b not in PRINTABLE)}
SPACE = chr(WRITTEN[0x20])


class Words(dict):
    """Word -> ``encode(word)``, filled as words come up.

    When half of ``remembered`` words are in, they are set aside, and those that come up again are taken back.
    """

    def __init__(self, encode: Callable, known: dict | None = None, remembered: int = REMEMBERED):
        super().__init__(known or {})
        self.encode, self.known, self.aside, self.most = encode, known or {}, {}, remembered // 2

    def __missing__(self, word: str):
        value = self.aside.get(word)
        if value is None:
            value = self.encode(word)
        if len(word) <= LONGEST:
            if len(self) >= self.most + len(self.known):
                self.aside = dict(self)
                self.clear()
                self.update(self.known)
            self[word] = value
        return value


class WordEncoder:
    """Splits texts as the tokenizer of a ``tokenizers`` JSON definition does."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.model = self.tokenizer.model
        parts = json.loads(definition)
        self.special = [t["content"] for t in parts["added_tokens"]]
        self.lower, pattern = False, None
        split = parts["pre_tokenizer"] or {}
        if split.get("type") == "ByteLevel" and split["use_regex"] and not split["add_prefix_space"] and not parts["normalizer"]:
            pattern = BYTE_LEVEL
        elif split.get("type") == "Sequence" and parts["normalizer"]:
            first, *others = split["pretokenizers"]
            steps = [n["type"] for n in parts["normalizer"].get("normalizers", [])]
            if (
                first["type"] == "Split" and first["behavior"] == "Removed" and first["invert"]
                and [o["type"] for o in others] == ["ByteLevel"] and not others[0]["use_regex"]
                and not others[0]["add_prefix_space"] and steps == ["NFC", "Replace", "Lowercase"]
            ):
                self.lower, pattern = True, first["pattern"]["Regex"]
        self.ascii_pattern = self.plain_pattern = None
        if pattern:
            self.ascii_pattern = re.compile(_spelled_out(pattern, "".join(map(chr, range(128)))))
            plain = "".join(filter(PLAIN.fullmatch, map(chr, range(0xD800))))
            self.plain_pattern = re.compile(_spelled_out(pattern, "".join({*plain, *plain.lower()})))

    def split(self, text: str) -> list[str] | None:
        """The text's words, or None if the tokenizer must see it whole."""
        if self.plain_pattern is None or any(s in text for s in self.special):
            return None
        plain = text.lower() if self.lower else text
        if text.isascii():
            return self.ascii_pattern.findall(plain)
        return self.plain_pattern.findall(plain) if PLAIN.fullmatch(text) else None

    def word(self, word: str) -> list[int]:
        """The ids of one word from ``split``, by the tokenizer's model alone."""
        if word.isascii() and word.isprintable():
            written = word.replace(" ", SPACE)
        else:
            written = word.encode("utf-8").decode("latin-1").translate(WRITTEN)
        return [token.id for token in self.model.tokenize(written)]

    def whole(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids


def _spelled_out(pattern: str, characters: str) -> str:
    """The same split for texts of ``characters`` alone, for ``re``: it knows no Unicode properties but is much faster."""
    for name in (r"\p{L}", r"\p{N}", r"\s"):
        members = re.escape("".join(regex.findall(name, characters)))
        pattern = re.sub(r"\[[^]]*\]", lambda m: m[0].replace(name, members), pattern).replace(name, f"[{members}]")
        if name == r"\s":
            pattern = pattern.replace(r"\S", f"[^{members}]")
    return pattern


@functools.lru_cache(maxsize=4)
def word_encoder(definition: str) -> WordEncoder:
    """One encoder per worker process and definition."""
    return WordEncoder(definition)


@functools.lru_cache(maxsize=4)
def id_encoder(definition: str, remembered: int = REMEMBERED) -> Callable[[str | None], bytes]:
    """A function from a text to its ids, as little-endian unsigned 32-bit integers."""
    encoder = word_encoder(definition)

    words = Words(lambda word: _packed(encoder.word(word)), remembered=remembered)

    def ids(text: str | None) -> bytes:
        split = encoder.split(text or "")
        return _packed(encoder.whole(text)) if split is None else b"".join(map(words.__getitem__, split))

    return ids


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)
