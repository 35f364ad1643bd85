"""Finds complete license texts, however long, in the words of a document.

Runs of words that a document shares with a license form blocks.  The best
chain of blocks in the order of the license is the place of its text: gaps cost
by their length, so a chain neither takes in distant words nor breaks at a
changed name or an added sentence.
"""

from __future__ import annotations

from importlib import resources

import numpy as np

from fleetpulse.llm.words import run_hashes

# What a word between two blocks costs, in matched words.
GAP_COST = 0.5


def license_texts() -> dict[str, str]:
    """The complete texts of common licenses by SPDX identifier, without title
    and copyright line if these are the licensee's own."""
    files = (resources.files("fleetpulse.llm") / "licenses").iterdir()
    return {file.name.removesuffix(".txt"): file.read_text("utf-8") for file in sorted(files, key=lambda x: x.name)}


class TextIndex:
    """Inverted index of all runs of ``size`` words of some texts."""

    def __init__(self, texts: list[np.ndarray], size: int):
        self.size = size
        self.lengths = np.array([len(words) for words in texts], dtype=np.int64)
        runs = [run_hashes(words, size) for words in texts]
        self.once = []
        for of_text in runs:
            _, codes, counts = np.unique(of_text, return_inverse=True, return_counts=True)
            self.once.append(counts[codes] == 1)
        every = np.concatenate([*runs, np.zeros(0, dtype=np.uint64)])
        order = np.argsort(every, kind="stable")
        self.runs = every[order]
        self.number = np.repeat(np.arange(len(runs)), [len(x) for x in runs])[order]
        self.place = np.concatenate([*[np.arange(len(x)) for x in runs], np.zeros(0, dtype=np.int64)])[order]

    def _shared(self, runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each run of a document that texts hold: its place, and its entry here."""
        low, high = np.searchsorted(self.runs, runs, "left"), np.searchsorted(self.runs, runs, "right")
        counts = high - low
        before = np.cumsum(counts) - counts
        return np.repeat(np.arange(len(runs)), counts), np.arange(counts.sum()) + np.repeat(low - before, counts)

    def find(self, runs: np.ndarray, prints: np.ndarray, least: float) -> list[tuple[int, int, int, int]]:
        """Texts of which at least the share ``least`` of the words is there:
        words matched, number of the text, and its first and last-but-one word
        in the document.  ``prints`` are the places of the document's fingerprints."""
        _, entries = self._shared(runs[prints])
        hits = np.bincount(self.number[entries], minlength=len(self.lengths))
        # With every fifth word changed, a text still shares a fingerprint for every ten words.
        likely = np.flatnonzero(hits >= np.maximum(1, self.lengths // 10 - 2))
        if not len(likely):
            return []
        at, entries = self._shared(runs)
        found = []
        for number in likely.tolist():
            mine = self.number[entries] == number
            for matched, first, last in self._chains(number, at[mine], self.place[entries[mine]]):
                if matched >= least * self.lengths[number]:
                    found.append((matched, number, first, last))
        return found

    def _chains(self, number: int, at: np.ndarray, place: np.ndarray) -> list[tuple[int, int, int]]:
        """The best chain from each first block: words matched, first and
        last-but-one word."""
        order = np.lexsort((at, at - place))
        at, place = at[order], place[order]
        new = np.ones(len(at), dtype=bool)
        new[1:] = (np.diff(at) != 1) | (np.diff(place) != 1)
        first = np.flatnonzero(new)
        runs = np.diff(np.append(first, len(at)))
        # A phrase that the text repeats says little about the place.
        telling = (runs > 1) | self.once[number][place[first]]
        first, runs = first[telling], runs[telling]
        by_start = np.lexsort((place[first], at[first]))
        start, begin, size = at[first][by_start], place[first][by_start], runs[by_start] + self.size - 1
        score, matched, root = size.astype(float), size.copy(), np.arange(len(size))
        best: dict[int, int] = {}
        # A chain matches no more words than the text has, so a longer gap costs
        # more than any chain before it is worth.
        reach = self.lengths[number] * (1 + 1 / GAP_COST)
        nearest = np.searchsorted(start, start - reach)
        for i in range(len(size)):
            near = slice(int(nearest[i]), i)
            in_text = start[i] - start[near] - size[near]
            in_license = begin[i] - begin[near] - size[near]
            overlap = np.maximum(0, -np.minimum(in_text, in_license))
            gained = score[near] - overlap - GAP_COST * np.maximum(0, np.maximum(in_text, in_license))
            gained[(begin[near] >= begin[i]) | (start[near] >= start[i]) | (overlap >= size[i])] = 0
            if len(gained) and gained.max() > 0:
                k = int(gained.argmax())
                score[i] += gained[k]
                matched[i] += matched[near][k] - overlap[k]
                root[i] = root[near][k]
            if score[i] > score[best.setdefault(int(root[i]), i)]:
                best[int(root[i])] = i
        return [(int(matched[i]), int(start[k]), int(start[i] + size[i])) for k, i in best.items()]
