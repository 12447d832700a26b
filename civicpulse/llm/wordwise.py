"""Encoding whole texts piece by piece, with a bounded memory of pieces already encoded.

A tokenizer's split pattern cuts a text into pieces that are encoded independently of each other. Most
pieces of a corpus recur, so each process encodes a piece once and looks it up afterwards.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Callable
from itertools import compress

import numpy as np
import regex

#: Latin letters and numbers up to 0xFF and two ligatures: composed characters with simple lower case.
_LETTERS, _NUMBERS = "a-zªµºß-öø-ÿœ", "0-9²³¹¼½¾"
_PLAIN = re.compile("[^\x00-\x1b\x20-\x7e\xa1-\xffŒœ\u2010-\u2027\u20ac]")


class Splitter:
    """The pieces of a text under a tokenizer that composes characters and lower-cases them.

    Texts with other characters than common Latin ones go through Unicode normalization and classes;
    the others take a faster pattern with the same result.
    """

    def __init__(self, tokenizer_json: str):
        settings = json.loads(tokenizer_json)
        kinds = [n["type"] for n in settings["normalizer"]["normalizers"]]
        split = settings["pre_tokenizer"]["pretokenizers"][0]
        if kinds != ["NFC", "Replace", "Lowercase"] or split["type"] != "Split" or not split["invert"]:
            raise ValueError("the tokenizer has to compose, lower-case and split texts by a pattern of pieces")
        pattern = split["pattern"]["Regex"]
        # for speed: white space, which no piece has, goes with the next piece; contractions, which start with
        # an apostrophe and so with no letter or number, are tried late
        choices = sorted(pattern.split("|"), key=lambda x: 1 if x.startswith("'") else 2 if x.startswith("[^") else 0)
        latin = rf"\s*({'|'.join(choices)})".replace(r"[\p{L}]", f"[{_LETTERS}]").replace(r"[\p{N}]", f"[{_NUMBERS}]")
        latin = latin.replace(r"\p{L}", _LETTERS).replace(r"\p{N}", _NUMBERS)
        self._latin, self._any = re.compile(latin).findall, regex.compile(pattern, regex.V0).findall

    @staticmethod
    def is_plain(text: str) -> bool:
        return not _PLAIN.search(text)

    def __call__(self, text: str) -> list[str]:
        if self.is_plain(text):
            return self._latin(text.lower())
        return self._any(unicodedata.normalize("NFC", text).replace("Σ", "σ").lower())


#: What encoders give for a list of strings: all their ids in one array, and how many each string has.
Encoded = tuple[np.ndarray, np.ndarray]


class Memory:
    """Ids of strings that recur. `encode` gives them for a list of new strings.

    When more than `bound` strings are known, those that have not come up again since they were learned are
    forgotten: most strings of a corpus are rare. If too many are left, all are learned anew.
    """

    def __init__(self, encode: Callable[[list[str]], Encoded], bound: int):
        self._encode, self._bound = encode, bound
        self._clear()

    def _clear(self) -> None:
        self._known: dict[str, int] = {}
        self._ids = np.zeros(1 << 16, dtype=np.uint32)
        self._starts = np.zeros(1 << 16, dtype=np.int64)
        self._again = np.zeros(1 << 16, dtype=bool)

    def _forget_rare(self) -> None:
        again = self._again[: len(self._known)]
        strings = list(compress(self._known, again.tolist()))
        ids, lengths = self._look_up(np.flatnonzero(again))
        self._clear()
        if len(strings) <= self._bound // 2:
            self._add(strings, ids, lengths)

    def _look_up(self, numbers: np.ndarray) -> Encoded:
        begin, length = self._starts[numbers], self._starts[numbers + 1] - self._starts[numbers]
        ends = np.append(0, np.cumsum(length))
        return self._ids[np.repeat(begin - ends[:-1], length) + np.arange(ends[-1])], length

    def _add(self, strings: list[str], ids: np.ndarray, lengths: np.ndarray) -> None:
        count = len(self._known)
        used = int(self._starts[count])
        while count + len(strings) + 1 > len(self._starts):
            self._starts = np.append(self._starts, np.zeros_like(self._starts))
            self._again = np.append(self._again, np.zeros_like(self._again))
        while used + len(ids) > len(self._ids):
            self._ids = np.append(self._ids, np.zeros_like(self._ids))
        self._ids[used : used + len(ids)] = ids
        self._starts[count + 1 : count + 1 + len(strings)] = used + np.cumsum(lengths)
        self._known.update(zip(strings, range(count, count + len(strings))))

    def __call__(self, lists: list[list[str]]) -> Encoded:
        """The ids of each list of strings, joined."""
        if len(self._known) > self._bound:
            self._forget_rare()
        flat = [s for strings in lists for s in strings]
        before, new = len(self._known), list(set(flat).difference(self._known))
        if new:
            self._add(new, *self._encode(new))
        numbers = np.fromiter(map(self._known.__getitem__, flat), dtype=np.int64, count=len(flat))
        self._again[numbers] = True
        self._again[before : before + len(new)] = False
        ids, length = self._look_up(numbers)
        return ids, np.diff(np.append(0, np.cumsum(length))[np.cumsum([0, *map(len, lists)])])


class TextEncoder:
    """Encodes whole texts through a memory of their pieces.

    `encode` gives the ids of new pieces. Strings of special tokens become their ids wherever they stand.
    """

    def __init__(self, tokenizer_json: str, encode: Callable[[list[str]], Encoded], remembered: int = 450_000):
        self._split, self._pieces = Splitter(tokenizer_json), Memory(encode, remembered)
        self._special = {t["content"]: t["id"] for t in json.loads(tokenizer_json)["added_tokens"]}
        self._marks = re.compile("(" + "|".join(map(re.escape, self._special)) + ")") if self._special else None

    def __call__(self, texts: list[str]) -> list[np.ndarray]:
        marked = {i for i, t in enumerate(texts) if self._marks and self._marks.search(t)}
        ids, lengths = self._pieces([[] if i in marked else self._split(t) for i, t in enumerate(texts)])
        found = np.split(ids, np.cumsum(lengths)[:-1]) if texts else []
        for i in marked:
            parts = self._marks.split(texts[i])
            found[i] = np.concatenate([np.array([self._special[p]], dtype=np.uint32) if k % 2 else self._pieces([self._split(p)])[0] for k, p in enumerate(parts)])
        return found
