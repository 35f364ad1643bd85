"""Byte-pair encoding and decoding of whole texts through a pair occurrence index.

All distinct words of a batch are encoded together.  An index maps each pair of
neighbouring symbols that can merge to its positions in all these words; merges
apply in ascending rank, each to all its positions at once, and update the
lists of the neighbouring pairs.  This equals encoding word by word because in
these vocabularies a merge is always learned after the merges that made its
two parts.
"""

from __future__ import annotations

import gc
import json
import os
from collections.abc import Iterable, Iterator
from hashlib import sha256
from heapq import heapify, heappop, heappush
from threading import Timer

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.llm.word_codes import TextCodes, in_portions
from fleetpulse.llm.tables import documents

TOKENIZER_FILE = "word_bpe_49k.json"
# Seconds after which a worker drops an encoder that it no longer asks for.
IDLE_SECONDS = 10


def default_tokenizer() -> str:
    """Path of the tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def _byte_characters() -> list[str]:
    """The character that stands for each byte: itself if it is printable,
    else the next free one from 256 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    free = iter(range(256, 512))
    return [chr(byte if byte in printable else next(free)) for byte in range(256)]


class PairEncoder:
    """Encoder and decoder of one tokenizer file: lower case, words found by a
    pattern, byte-level symbols and an end-of-word mark."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        vocab: dict[str, int] = model["vocab"]
        special = {token["content"]: token["id"] for token in spec["added_tokens"]}
        names = {number: token for token, number in (vocab | special).items()}
        self.tokens = [names.get(number, "") for number in range(max(names) + 1)]
        self.numerals = list(map(str, range(len(self.tokens))))
        self.merges = []
        for pair in model["merges"]:
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self.merges.append((vocab[left], vocab[right], vocab[left + right]))
        self.ranks = {(left, right): rank for rank, (left, right, _) in enumerate(self.merges)}
        suffix = model["end_of_word_suffix"]
        letters = _byte_characters()
        # A byte's symbol inside a word and, 256 further on, at its end; ranks of
        # the pairs of a byte inside a word and any of these symbols.
        self.symbols = np.array([vocab[letter + end] for end in ("", suffix) for letter in letters])
        self.first_ranks = np.full((256, 512), len(self.merges))
        place = {symbol: i for i, symbol in enumerate(self.symbols.tolist())}
        for rank, (left, right, _) in enumerate(self.merges):
            if place.get(left, 256) < 256 and right in place:
                self.first_ranks[place[left], place[right]] = rank
        self.codes = TextCodes(spec, self.merge_words)

    def merge_words(self, words: list[str]) -> list[tuple[int, ...]]:
        """Token ids of distinct words, by merging all of them together."""
        coded = [word.encode() for word in words]
        stops = np.cumsum([len(word) for word in coded])
        data = np.frombuffer(b"".join(coded), dtype=np.uint8).astype(np.int64)
        size = len(data)
        places = data.copy()
        places[stops - 1] += 256
        ranks_here = np.full(size, len(self.merges))
        ranks_here[:-1] = self.first_ranks[data[:-1], places[1:]]
        ranks_here[stops - 1] = len(self.merges)
        order = np.argsort(ranks_here, kind="stable")
        order = order[: np.searchsorted(ranks_here[order], len(self.merges))]
        found, firsts = np.unique(ranks_here[order], return_index=True)
        index = dict(zip(found.tolist(), map(np.ndarray.tolist, np.split(order, firsts[1:]))))
        following = np.arange(1, size + 1)
        following[stops - 1] = -1
        preceding = np.arange(-1, size - 1)
        preceding[stops[:-1]] = -1
        symbols, following, preceding = self.symbols[places].tolist(), following.tolist(), preceding.tolist()
        ranks = self.ranks
        active = list(index)
        heapify(active)
        while active:
            rank = heappop(active)
            left, right, merged = self.merges[rank]
            places = index.pop(rank)
            for i in sorted(places) if len(places) > 1 else places:
                j = following[i]
                if symbols[i] != left or j < 0 or symbols[j] != right:
                    continue  # an earlier merge took one of the two
                symbols[i], symbols[j] = merged, -1
                after = following[i] = following[j]
                if after >= 0:
                    preceding[after] = i
                for first, second in ((preceding[i], i), (i, after)):
                    if first >= 0 and second >= 0:
                        new = ranks.get((symbols[first], symbols[second]))
                        if new is not None:
                            if new not in index:
                                index[new] = []
                                heappush(active, new)
                            index[new].append(first)
        stops = stops.tolist()
        return [tuple([s for s in symbols[a:b] if s >= 0]) for a, b in zip([0, *stops], stops)]

    def encode(self, texts: Iterable[str | None]) -> list[np.ndarray]:
        """Token ids of each text; null counts as empty."""
        return self.codes.encode(texts)

    def decode(self, ids: Iterable[int]) -> str:
        """The tokens' text, joined by spaces."""
        return " ".join(map(self.tokens.__getitem__, ids))


_encoders: dict[str, PairEncoder] = {}
_drops: dict[str, Timer] = {}


def _drop(path: str) -> None:
    _encoders.pop(path, None)
    gc.collect()  # an encoder's parts refer to each other


def encoder(path: str) -> PairEncoder:
    """The encoder of a tokenizer file, loaded once in each worker.

    Workers outlive a job, and the words that an encoder remembers would take
    memory from the next one.  So ask for it again for each portion of texts: it is
    dropped ``IDLE_SECONDS`` after the last time.
    """
    if path in _drops:
        _drops[path].cancel()
    found = _encoders.get(path) or PairEncoder(path)
    _encoders[path] = found
    _drops[path] = Timer(IDLE_SECONDS, _drop, [path])
    _drops[path].daemon = True
    _drops[path].start()
    return found


def encode_texts(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """doc_id and token_ids (array of int) of every document.

    Null and empty texts give an empty array.  Repeated and null ids are kept
    row by row; columns other than doc_id and text are ignored; an empty table
    gives no rows.
    """
    path = tokenizer or default_tokenizer()

    def encoded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            done = 0
            for portion in in_portions(batch["text"]):
                ids = batch["doc_id"].iloc[done : done + len(portion)]
                done += len(portion)
                yield pd.DataFrame({"doc_id": ids.to_numpy(), "token_ids": list(encoder(path).encode(portion))})

    return docs.select("doc_id", "text").mapInPandas(encoded, "doc_id long, token_ids array<int>")


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of tokens of every document, with digests of its ids and of the
    text decoded from them."""
    path = default_tokenizer()

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digests(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            rows = []
            for portion in in_portions(batch):
                coder = encoder(path)
                for ids in map(np.ndarray.tolist, coder.encode(portion)):
                    listed = " ".join(map(coder.numerals.__getitem__, ids))
                    rows.append((len(ids), sha256(listed.encode()).hexdigest(), sha256(coder.decode(ids).encode()).hexdigest()))
            yield pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return documents(spark, tables_dir).select("doc_id", digests("text").alias("found")).select("doc_id", "found.*")
