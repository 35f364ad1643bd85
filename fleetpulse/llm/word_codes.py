"""Encodes texts word by word, each distinct word once.

This works for tokenizer files that lower-case texts and find words by a pattern,
as no token then spans two words.  A worker remembers the words it has seen, with
their ids in flat arrays, so a text costs one dictionary lookup per word.
"""

from __future__ import annotations

import re
import unicodedata
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import lru_cache
from itertools import chain, count, islice

import numpy as np
from tokenizers import Regex, normalizers, pre_tokenizers

# Words that a worker remembers between batches, and how long they may be on average.
KNOWN_WORDS = 600_000
AVERAGE_WORD = 24
# Words that are longer are the first to be forgotten.
LONG_WORD = 64
# Characters from here on are no Latin letters.
LATIN_END = 0x250


def _latin(kind: str) -> str:
    """Characters before ``LATIN_END`` of a Unicode category, for use in a class of a pattern."""
    return "".join(re.escape(chr(c)) for c in range(LATIN_END) if unicodedata.category(chr(c)).startswith(kind))


def word_splitter(spec: dict) -> Callable[[str], list[str]]:
    """What finds the normalized words of a text for a tokenizer file.

    In Latin text they are found by the file's pattern, with the classes of
    characters written out.  Elsewhere, which characters are letters depends on the
    Unicode version, so the tokenizers library splits what stands between blanks.
    """
    pattern = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
    latin = pattern.replace(r"\p{L}", _latin("L")).replace(r"\p{N}", _latin("N")).replace(r"\s", r"\t-\r \x85\xa0")
    find = re.compile(latin).findall
    beyond_latin = re.compile(f"[^\\x00-{chr(LATIN_END - 1)}]").search
    split = pre_tokenizers.Split(Regex(pattern), "removed", invert=True).pre_tokenize_str
    normalize = normalizers.Sequence([normalizers.NFC(), normalizers.Lowercase()]).normalize_str

    def by_library(chunk: str) -> list[str]:
        return [word for word, _ in split(normalize(chunk))]

    remembered = lru_cache(maxsize=100_000)(by_library)

    def words(text: str) -> list[str]:
        lowered = text.lower()
        if text.isascii() or not beyond_latin(lowered):
            return find(lowered)
        found = []
        for chunk in text.replace("\n", " ").split(" "):
            lowered = chunk.lower()
            if not beyond_latin(lowered):
                found += find(lowered)
            else:
                found += remembered(chunk) if len(chunk) <= LONG_WORD else by_library(chunk)
        return found

    return words


class TextCodes:
    """Token ids of whole texts for a tokenizer file (see ``word_splitter``).

    ``encode_words`` gives the ids of distinct words.  Every occurrence of a
    special token's string is that token, whatever surrounds it.  Once more than
    ``known`` words are remembered, or their characters are too many, long words
    and those used least are forgotten.
    """

    def __init__(
        self, spec: dict, encode_words: Callable[[list[str]], Sequence[Sequence[int]]], known: int = KNOWN_WORDS
    ):
        self.special = {token["content"]: token["id"] for token in spec["added_tokens"]}
        self.split_special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")").split
        self.split_words = word_splitter(spec)
        self.encode_words = encode_words
        self.known = known
        self.places: dict[str, int] = defaultdict(count().__next__)
        self.characters = 0
        self.ids = np.zeros(0, dtype=np.int32)
        self.starts = np.zeros(1, dtype=np.int64)
        self.uses = np.zeros(0, dtype=np.int64)

    def _words(self, text: str) -> list[str]:
        if not any(token in text for token in self.special):
            return self.split_words(text)
        parts = self.split_special(text)
        return list(chain.from_iterable([part] if part in self.special else self.split_words(part) for part in parts))

    def _ids_at(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the words at the given places, and how many each has."""
        sizes = self.starts[at + 1] - self.starts[at]
        ends = np.cumsum(sizes)
        return self.ids[np.repeat(self.starts[at] - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)], sizes

    def _forget(self) -> None:
        words = list(self.places)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        short = np.flatnonzero(lengths <= LONG_WORD)
        kept = np.sort(short[np.argsort(-self.uses[short], kind="stable")[: self.known // 2]])
        self.ids, sizes = self._ids_at(kept)
        self.starts = np.concatenate([[0], np.cumsum(sizes)])
        self.uses = self.uses[kept] // 2
        self.places = defaultdict(count(len(kept)).__next__, {words[i]: place for place, i in enumerate(kept.tolist())})
        self.characters = int(lengths[kept].sum())

    def _learn(self, words: list[str]) -> None:
        """Add the ids of new words, in the order of their places."""
        plain = [word for word in words if word not in self.special]
        encoded = iter(self.encode_words(plain) if plain else [])
        found = [(self.special[word],) if word in self.special else next(encoded) for word in words]
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(found), np.int32, sizes.sum())])
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(sizes)])
        self.uses = np.concatenate([self.uses, np.zeros(len(words), dtype=np.int64)])
        self.characters += sum(map(len, words))

    def encode(self, texts: Iterable[str | None]) -> list[np.ndarray]:
        """Token ids of each text; null counts as empty."""
        ids, ends = self.encode_together(texts)
        return np.split(ids, ends[:-1])

    def encode_together(self, texts: Iterable[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts, one after the other, and where each text's end."""
        if len(self.places) > self.known or self.characters > AVERAGE_WORD * self.known:
            self._forget()
        split = [self._words(text or "") for text in texts]
        counts = np.fromiter(map(len, split), np.int64, len(split))
        before = len(self.places)
        # Looking up a new word gives it the next place.
        at = np.fromiter(map(self.places.__getitem__, chain.from_iterable(split)), np.int64, counts.sum())
        if new := list(islice(reversed(self.places), len(self.places) - before)):
            self._learn(new[::-1])
        self.uses += np.bincount(at, minlength=len(self.uses))
        ids, sizes = self._ids_at(at)
        return ids, np.concatenate([[0], np.cumsum(sizes)])[np.cumsum(counts)]


def in_portions(texts: Iterable[str | None], max_characters: int = 1 << 21) -> Iterator[list[str | None]]:
    """Consecutive texts in lists of bounded total length (or one text)."""
    portion, size = [], 0
    for text in texts:
        portion.append(text)
        size += len(text or "")
        if size >= max_characters:
            yield portion
            portion, size = [], 0
    if portion:
        yield portion
