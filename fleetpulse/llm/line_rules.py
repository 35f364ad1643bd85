"""Quality rules that label each line of a text as content or boilerplate.

A linear-chain conditional random field scores a line by measures of its form
and by the labels of its neighbours; Viterbi decoding finds the best labels of
a whole text.  A document stays if enough of its words stand in content lines.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.llm.labelled import quality_labels, training_texts
from fleetpulse.llm.tables import documents
from fleetpulse.llm.words import shingle_places, word_hashes, word_spans

# Labelled documents that the field is fitted on, at most.
TRAINING_ROWS = 2000
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MIN_CONTENT_SHARE = 0.5

SYMBOLS = b"#*$%&|<>"
# Bytes of a line are counted by kind: capitals, small letters (with the first
# bytes of longer characters), symbols, exclamation marks, digits.
_KINDS = np.zeros((5, 256), dtype=np.uint8)
for _row, _members in enumerate((range(0x41, 0x5B), [*range(0x61, 0x7B), *range(0xC0, 0x100)], SYMBOLS, b"!", range(0x30, 0x3A))):
    _KINDS[_row, list(_members)] = 1
_WORD_CHARACTER = np.ones(256, dtype=np.int64)
_WORD_CHARACTER[[0x20, *range(0x09, 0x0E), *range(0x80, 0xC0)]] = 0
_LEVELS = np.array([0.001, 0.05, 0.2, 0.4, 0.6, 0.8, 0.95])
N_MEASURES, N_LEVELS = 8, len(_LEVELS) + 1


@dataclass
class TextForm:
    """Counts of a text, and for each line with a word its words and measures."""

    n_words: int
    word_chars: int
    n_symbols: int
    n_dup_lines: int
    n_repeat_words: int
    line_words: np.ndarray
    measures: np.ndarray  # lines x N_MEASURES, each a level

    @property
    def base_failed(self) -> bool:
        return self.n_words < MIN_WORDS or 100 * self.n_repeat_words > MAX_REPEATED_PERCENT * self.n_words


def text_form(text: str | None) -> TextForm:
    """Measure a text; null counts as empty."""
    data = (text or "").encode()
    raw = np.frombuffer(data, dtype=np.uint8)
    spans = word_spans(data)
    words = word_hashes(data, spans)
    n = len(words)
    bytes_seen = np.bincount(raw, minlength=256)
    if not n:
        empty = np.zeros((0, N_MEASURES), dtype=np.uint8)
        return TextForm(0, 0, int(bytes_seen[list(SYMBOLS)].sum()), 0, 0, np.zeros(0, dtype=np.int64), empty)

    repeated = np.zeros(n + 1, dtype=np.int64)
    if n >= 3:
        codes, counts = shingle_places(words, 3)
        again = np.flatnonzero(counts[codes] > 1)
        np.add.at(repeated, again, 1)
        np.add.at(repeated, np.minimum(again + 3, n), -1)

    line_starts = np.concatenate([[0], np.flatnonzero(raw == 0x0A) + 1])
    line_of = np.searchsorted(line_starts, spans[0], side="right") - 1
    all_words = np.bincount(line_of, minlength=len(line_starts))
    full = np.flatnonzero(all_words)
    line_words = all_words[full]
    seen: set[bytes] = set()
    doubled = np.zeros(len(full), dtype=bool)
    lines = data.split(b"\n")
    for i, number in enumerate(full.tolist()):
        if lines[number] in seen:
            doubled[i] = True
        seen.add(lines[number])

    # A last start past the text would not be an index of it.
    inside = line_starts < len(raw)
    kinds = np.zeros((len(_KINDS), len(line_starts)))
    for row, table in enumerate(_KINDS):
        kinds[row, inside] = np.add.reduceat(table[raw], line_starts[inside], dtype=np.int64)
    upper, lower, symbols, shouts, digits = kinds[:, full]
    distinct = np.bincount(_distinct(line_of, words), minlength=len(line_starts))[full]
    length = np.bincount(line_of, weights=spans[1] - spans[0], minlength=len(line_starts))[full]
    letters = np.maximum(1, upper + lower)
    shares = [
        upper / letters,
        symbols / line_words / 2,
        shouts / line_words / 2,
        digits / length,
        1 - distinct / line_words,
        np.minimum(1, length / line_words / 20),
        np.minimum(1, line_words / 40),
        doubled.astype(float),
    ]
    measures = np.stack([np.searchsorted(_LEVELS, share) for share in shares], axis=1).astype(np.uint8)
    return TextForm(
        n,
        int(bytes_seen @ _WORD_CHARACTER),
        int(bytes_seen[list(SYMBOLS)].sum()),
        int(doubled.sum()),
        int((np.cumsum(repeated[:-1]) > 0).sum()),
        line_words,
        measures,
    )


def _distinct(line_of: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Line of each distinct word of a line."""
    order = np.lexsort((words, line_of))
    lines, sorted_words = line_of[order], words[order]
    first = np.ones(len(order), dtype=bool)
    first[1:] = (lines[1:] != lines[:-1]) | (sorted_words[1:] != sorted_words[:-1])
    return lines[first]


@dataclass
class LineField:
    """A field over two labels, boilerplate (0) and content (1)."""

    weights: np.ndarray  # N_MEASURES x N_LEVELS: for content, against boilerplate
    moves: np.ndarray  # 2 x 2: from a line's label to the next one's

    def scores(self, measures: np.ndarray) -> np.ndarray:
        return self.weights[np.arange(N_MEASURES), measures].sum(axis=-1)

    def content(self, measures: np.ndarray) -> np.ndarray:
        """The most likely labels of a text's lines; ties go to content."""
        (stay0, up), (down, stay1) = self.moves.tolist()
        zero = one = 0.0
        came_from = []
        for k, score in enumerate(self.scores(measures).tolist()):
            if k == 0:
                one = score
                continue
            from0, from1 = one + down < zero + stay0, one + stay1 < zero + up
            came_from.append((from0, from1))
            zero, one = (zero + stay0 if from0 else one + down), (zero + up if from1 else one + stay1) + score
        labels = np.zeros(len(measures), dtype=bool)
        label = one >= zero
        for k in range(len(measures) - 1, -1, -1):
            labels[k] = label
            if k:
                label = not came_from[k - 1][int(label)]
        return labels


def fit_lines(texts: list[np.ndarray], labels: np.ndarray, steps: int = 150, window: int = 32) -> LineField:
    """Fit the field by likelihood.  A text's label stands for all its lines;
    long texts are cut into windows of lines.  Without texts, every line is content."""
    parts = [(text[i : i + window], label) for text, label in zip(texts, labels) for i in range(0, len(text), window)]
    weights, moves = np.zeros((N_MEASURES, N_LEVELS)), np.zeros((2, 2))
    if not parts:
        return LineField(weights, moves)
    lengths = np.array([len(part) for part, _ in parts])
    truth = np.array([label for _, label in parts], dtype=np.int64)
    lines = np.zeros((len(parts), window, N_MEASURES), dtype=np.int64)
    for i, (part, _) in enumerate(parts):
        lines[i, : len(part)] = part
    there = np.arange(window) < lengths[:, None]
    flat = lines + np.arange(N_MEASURES) * N_LEVELS
    total = there.sum()
    seen_weights, seen_moves = np.full(weights.shape, 1e-8), np.full((2, 2), 1e-8)
    for _ in range(steps):
        field = LineField(weights, moves)
        emit = np.stack([np.zeros(there.shape), field.scores(lines)], axis=2)
        ahead, behind = np.zeros_like(emit), np.zeros_like(emit)
        ahead[:, 0] = emit[:, 0]
        for t in range(1, window):
            ahead[:, t] = emit[:, t] + np.logaddexp.reduce(ahead[:, t - 1, :, None] + moves, axis=1)
        for t in range(window - 2, -1, -1):
            onward = np.logaddexp.reduce(moves + (emit[:, t + 1] + behind[:, t + 1])[:, None, :], axis=2)
            behind[:, t] = np.where(there[:, t + 1, None], onward, 0.0)
        everything = np.logaddexp.reduce(ahead[np.arange(len(parts)), lengths - 1], axis=1)
        chance = np.exp(ahead + behind - everything[:, None, None])[:, :, 1]
        pairs = np.exp(
            ahead[:, :-1, :, None] + moves + (emit + behind)[:, 1:, None, :] - everything[:, None, None, None]
        ) * there[:, 1:, None, None]
        error = np.where(there, truth[:, None] - chance, 0.0)
        step = np.bincount(flat.ravel(), np.repeat(error.ravel(), N_MEASURES), weights.size).reshape(weights.shape) / total
        known = np.zeros((2, 2))
        np.add.at(known, (truth, truth), lengths - 1)
        move_step = (known - pairs.sum(axis=(0, 1))) / total
        step -= 1e-3 * weights
        move_step -= 1e-2 * moves
        seen_weights += step**2
        seen_moves += move_step**2
        weights = weights + 0.3 * step / np.sqrt(seen_weights)
        moves = moves + 0.1 * move_step / np.sqrt(seen_moves)
    return LineField(weights, moves)


def fit_quality_lines(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> LineField:
    """Fit on at most ``rows`` labelled documents outside the held-out fold."""

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [text_form(text).measures.tobytes() for text in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "quality": batch["quality"], "lines": found})

    sample = training_texts(docs, labels, rows).mapInPandas(measure, "doc_id long, quality int, lines binary").toArrow().to_pandas()
    sample = sample.sort_values("doc_id", kind="stable")
    texts = [np.frombuffer(lines, dtype=np.uint8).reshape(-1, N_MEASURES) for lines in sample["lines"]]
    return fit_lines(texts, sample["quality"].to_numpy(dtype=np.int64))


def line_verdict(field: LineField):
    """A column function with the counts of each text, the share of its words
    in content lines, and whether base rules or the share reject it."""

    def judge(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            form = text_form(text)
            words = form.line_words[field.content(form.measures)].sum() if form.n_words else 0
            share = float(words / form.n_words) if form.n_words else 0.0
            counts = (form.n_words, form.word_chars, form.n_symbols, form.n_dup_lines, form.n_repeat_words)
            rows.append((*counts, form.base_failed, share, not form.base_failed and share >= MIN_CONTENT_SHARE))
        return pd.DataFrame(rows, columns=[name.split()[0] for name in _VERDICT.split(", ")])

    return F.pandas_udf(judge, _VERDICT)


_VERDICT = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, content_share double, kept boolean"
)


def keep_content(docs: DataFrame, labels: DataFrame, examples: DataFrame | None = None) -> DataFrame:
    """Documents that pass the rules, unchanged, with all columns.  Null, empty
    and very short texts fail; an empty table stays empty.

    The field is fitted on the labelled documents among ``examples`` (without
    it, ``docs``).  Pass the unfiltered corpus if ``docs`` was filtered before.
    """
    verdict = line_verdict(fit_quality_lines(docs if examples is None else examples, labels))
    return docs.select(F.struct("*").alias("row"), verdict("text").alias("found")).where("found.kept").select("row.*")


def judge_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    docs = documents(spark, tables_dir)
    verdict = line_verdict(fit_quality_lines(docs, quality_labels(spark, tables_dir)))
    return docs.select("doc_id", verdict("text").alias("found")).select("doc_id", "found.*")
