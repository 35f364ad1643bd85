"""Token operators against the tokenizers library."""

import os
import time
import weakref
import zlib

import numpy as np
import pandas as pd
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from fleetpulse.llm import bpe
from fleetpulse.llm.bpe import default_tokenizer, encode_texts, encoder
from fleetpulse.llm.token_files import ids_crc32, read_tokens, write_tokens
from fleetpulse.llm.unigram_counts import UnigramCounter, count_tokens, ranked_vocabulary


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(max_size=30), min_size=1, max_size=5))
def test_pair_index_encodes_and_decodes_as_the_library_does(texts):
    library = Tokenizer.from_file(default_tokenizer())
    coder = encoder(default_tokenizer())
    for text, ids in zip(texts, coder.encode(texts)):
        expected = library.encode(text, add_special_tokens=False).ids
        assert ids.tolist() == expected
        assert coder.decode(ids) == library.decode(expected, skip_special_tokens=False)


def test_an_idle_encoder_leaves_the_memory(monkeypatch):
    monkeypatch.setattr(bpe, "IDLE_SECONDS", 0.5)
    used = weakref.ref(encoder(default_tokenizer()))
    assert encoder(default_tokenizer()) is used()
    until = time.monotonic() + 30
    while used() and time.monotonic() < until:
        time.sleep(0.1)
    assert used() is None


def test_token_ids_and_files_of_odd_texts(spark, docs_of, odd_texts, scratch):
    docs = docs_of(odd_texts)
    library = Tokenizer.from_file(default_tokenizer())
    expected = [library.encode(text or "", add_special_tokens=False).ids for text in odd_texts]
    got = {r["doc_id"]: r["token_ids"] for r in encode_texts(docs).collect()}
    assert [got[i] for i in range(len(odd_texts))] == expected

    write_tokens(docs, f"{scratch}/tokens", default_tokenizer())
    start = 0
    for row, ids in zip(read_tokens(spark, f"{scratch}/tokens").orderBy("doc_id").collect(), expected):
        assert (row["start"], row["token_ids"]) == (start, [*ids, 1])
        start += row["n_tokens"]
    data = b"".join(i.to_bytes(4, "little") for i in expected[0] + [1])
    assert ids_crc32(pd.Series([np.array(expected[0] + [1])]))[0] == zlib.crc32(data)

    write_tokens(docs.limit(0), f"{scratch}/none", default_tokenizer())
    assert read_tokens(spark, f"{scratch}/none").count() == encode_texts(docs.limit(0)).count() == 0


def test_unigram_counts_equal_the_library_with_ties(spark, docs_of, odd_texts, tokenizer_dir):
    path = os.path.join(tokenizer_dir, "piece_bpe_32k.model")
    texts = [*odd_texts, "a\n\nb", "ሀለሐ", "xሀ\n 😀ለy\t"]
    got = {r["doc_id"]: r["n_tokens"] for r in count_tokens(docs_of(texts), path).collect()}
    assert [got[i] for i in range(len(texts))] == _library_counts(ranked_vocabulary(path), texts, byte_fallback=True)
    assert got[len(odd_texts) + 1] == 1 + 9  # the mark, and three bytes for each letter
    # All segmentations of this vocabulary are equally good.
    ties = [("▁", -1.0), ("a", -1.0), ("b", -1.0), ("ab", -2.0), ("▁a", -2.0), ("ba", -2.0), ("aba", -3.0)]
    texts = ["abab", "ababa", "bab aba", "axxba", " a"]
    assert [n for n, _ in UnigramCounter(ties).count(texts)] == _library_counts(ties, texts)


def _library_counts(vocabulary, texts, byte_fallback=False):
    in_bytes = [(f"<0x{byte:02X}>", 0.0) for byte in range(256)] if byte_fallback else []
    library = Tokenizer(models.Unigram([("<unk>", 0.0), *vocabulary, *in_bytes], 0, byte_fallback))
    library.pre_tokenizer = pre_tokenizers.Metaspace(prepend_scheme="always")
    return [len(library.encode(text or "").ids) for text in texts]
