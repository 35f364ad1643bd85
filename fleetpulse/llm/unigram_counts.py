"""Counts the tokens that a unigram tokenizer would make, without making them.

An Aho-Corasick automaton lists every vocabulary piece that ends at each
character of a word.  Dynamic programming then carries only the best score and
the number of pieces so far.  Ties are decided as the tokenizers library does:
of equally good pieces with one end, the longest wins.  A character that no
piece covers becomes its UTF-8 bytes, if the vocabulary has pieces for them.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import ahocorasick
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.llm.word_codes import in_portions
from fleetpulse.llm.tables import documents

WORD_START = "▁"
UNKNOWN_PENALTY = 10.0
KNOWN_WORDS = 150_000


def has_byte_pieces(path: str) -> bool:
    """Whether a sentencepiece file has a piece for each of the 256 bytes."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    return sum(map(model.is_byte, range(model.get_piece_size()))) == 256


def ranked_vocabulary(path: str) -> list[tuple[str, float]]:
    """Pieces of a sentencepiece file with log probabilities by Zipf's law: the
    piece of rank r is as likely as 1 / r.  Byte pieces have no rank, as they never
    match text themselves."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = [
        model.id_to_piece(i)
        for i in range(model.get_piece_size())
        if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))
    ]
    total = math.log(sum(1 / rank for rank in range(1, len(pieces) + 1)))
    return [(piece, -math.log(rank) - total) for rank, piece in enumerate(pieces, start=1)]


class UnigramCounter:
    """Token counts under a vocabulary of (piece, log probability).  With
    ``byte_fallback``, an unknown character counts as its UTF-8 bytes; without
    it, a run of them is one piece."""

    def __init__(self, vocabulary: list[tuple[str, float]], byte_fallback: bool = False):
        self.byte_fallback = byte_fallback
        self.automaton = ahocorasick.Automaton()
        for piece, score in vocabulary:
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.characters = {piece for piece, _ in vocabulary if len(piece) == 1}
        self.unknown = min(score for _, score in vocabulary) - UNKNOWN_PENALTY
        self.known: dict[str, tuple[int, float]] = {}

    def word(self, word: str) -> tuple[int, float]:
        """Number of pieces and best score of a word that starts with its mark.
        Characters that no piece covers are unknown."""
        size = len(word)
        if self.characters.issuperset(word):
            reached, pieces = [0.0] + [-math.inf] * size, [0] * (size + 1)
            for end, (length, score) in self.automaton.iter(word):  # longest first
                score += reached[end + 1 - length]
                if score > reached[end + 1]:
                    reached[end + 1] = score
                    pieces[end + 1] = pieces[end + 1 - length] + 1
            return pieces[size], reached[size]
        scores: list[float | None] = [0.0] + [None] * size
        counts = [0] * (size + 1)
        unknown_last = [False] * (size + 1)
        matches = self.automaton.iter(word)
        end, found = next(matches, (size, None))
        for at in range(1, size + 1):
            best, single = None, False
            while end == at - 1:
                length, score = found
                single = single or length == 1
                start = at - length
                total = scores[start] + score
                if best is None or total > best:
                    best, counts[at] = total, counts[start] + 1
                end, found = next(matches, (size, None))
            if not single and (best is None or scores[at - 1] + self.unknown > best):
                best = scores[at - 1] + self.unknown
                new = len(word[at - 1].encode()) if self.byte_fallback else not unknown_last[at - 1]
                counts[at] = counts[at - 1] + new
                unknown_last[at] = True
            scores[at] = best
        return counts[size], scores[size]

    def count(self, texts: list[str | None]) -> Iterator[tuple[int, float]]:
        """Number of tokens and total score of each text; null counts as empty.
        A word starts at a blank, which becomes its mark; the first one gets a
        mark if it has none."""
        split = [text.replace(WORD_START, " ").removeprefix(" ").split(" ") if text else [] for text in texts]
        if len(self.known) > KNOWN_WORDS:
            self.known = {}
        for word in set(chain.from_iterable(split)).difference(self.known):
            self.known[word] = self.word(WORD_START + word)
        for words in split:
            found = list(map(self.known.__getitem__, words))
            yield sum([n for n, _ in found]), sum([score for _, score in found])


@lru_cache(maxsize=2)
def _counter(path: str) -> UnigramCounter:
    return UnigramCounter(ranked_vocabulary(path), has_byte_pieces(path))


def count_tokens(docs: DataFrame, path: str) -> DataFrame:
    """doc_id, n_tokens and score (log probability of the best segmentation) of
    every document.  Null and empty texts have no tokens and score 0; rows of
    one id are counted one by one; an empty table gives no rows."""

    def count(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            rows = chain.from_iterable(map(_counter(path).count, in_portions(batch)))
            yield pd.DataFrame(list(rows), columns=["n_tokens", "score"])

    counted = F.pandas_udf(count, "n_tokens long, score double")
    return docs.select("doc_id", counted("text").alias("found")).select("doc_id", "found.*")


def count_document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of all documents under the ranked 32k vocabulary."""
    return count_tokens(documents(spark, tables_dir), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
