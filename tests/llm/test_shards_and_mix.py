"""Sharding and source mixing on small and odd tables."""

import zlib
from collections import Counter

from pyspark.sql import functions as F

from fleetpulse.llm.sharding import record_size, shard_documents, shuffle_into_shards, write_shards
from fleetpulse.llm.source_mix import mix_sources, repeat_documents, words_taken
from fleetpulse.llm.tables import n_words


def test_shards_hold_every_record_once_in_gapless_slots(spark, docs_of, odd_texts, scratch):
    docs = docs_of([*[(i, text, "a") for i, text in enumerate(odd_texts)], (None, None, None), (3, "again", None)])
    shards = shuffle_into_shards(docs, 5, record_size(F.col("text")))
    rows = shards.collect()
    assert Counter(r["record"] for r in rows) == Counter(docs.collect())
    slots = {s: sorted(r["slot"] for r in rows if r["shard"] == s) for s in range(5)}
    assert all(found == list(range(len(found))) for found in slots.values())
    sizes = [len(found) for found in slots.values()]
    assert max(sizes) - min(sizes) <= 1
    assert rows == shards.collect()

    written = write_shards(shards, f"{scratch}/out")
    assert Counter(written.select(*shards.columns).collect()) == Counter(rows)
    assert write_shards(shards.limit(0), f"{scratch}/none").count() == 0


def test_documents_are_described_as_their_shards_hold_them(spark, docs_of, odd_texts, scratch):
    docs_of([*odd_texts, "again", "again"]).write.parquet(f"{scratch}/documents.parquet")
    found = shard_documents(spark, scratch, 3).collect()
    texts = dict(docs_of([*odd_texts, "again", "again"]).select("doc_id", "text").collect())
    data = {i: (text or "").encode() for i, text in texts.items()}
    assert {r["doc_id"]: (r["size"], r["text_crc32"]) for r in found} == {i: (len(x) + 8, zlib.crc32(x)) for i, x in data.items()}
    assert len(found) == len(texts)
    for shard in range(3):
        slots = sorted(r["slot"] for r in found if r["shard"] == shard)
        assert slots == list(range(len(slots))) and len(slots) in (len(texts) // 3, len(texts) // 3 + 1)


def test_shards_are_shuffled_and_an_empty_table_gives_none(spark, docs_of):
    docs = docs_of([str(i) for i in range(500)])
    order = [r["record"]["doc_id"] for r in shuffle_into_shards(docs, 2, F.lit(8)).orderBy("shard", "slot").collect()]
    assert order != sorted(order)
    assert shuffle_into_shards(docs.limit(0), 3, F.lit(8)).count() == 0


def test_targets_follow_weights_up_to_three_times_a_source(spark):
    rows = [(i, "big", 100) for i in range(60)] + [(100 + i, "a", 10) for i in range(10)] + [(200, None, 500), (201, "z", 0)]
    found = mix_sources(spark.createDataFrame(rows, "doc_id long, source string, size long"), block_words=32)
    taken = {r["source"]: r for r in found.groupBy("source").agg(F.sum(words_taken()).alias("n"), F.first("target").alias("t")).collect()}
    # In turn: a weighs 5, big 2, z 1, null 5.  a, z and null reach three times
    # their words, and big gives the rest of all 6,600 words.
    assert {s: r["t"] for s, r in taken.items()} == {"a": 300.0, "big": 4800.0, "z": 0.0, None: 1500.0}
    assert all(abs(r["n"] - r["t"]) <= 1 for r in taken.values())
    assert found.where(words_taken() > 3 * F.col("size")).count() == 0
    slots = [(p["slot"], p["end"] - p["start"]) for r in found.collect() for p in r["pieces"]]
    held = Counter()
    for slot, words in slots:
        held[slot] += words
    assert max(held.values()) <= 32


def test_repeated_documents_keep_their_columns(docs_of, odd_texts):
    docs = docs_of([(i, text, "ab"[i % 2]) for i, text in enumerate(odd_texts)] + [(None, "one two", None)])
    mixed = repeat_documents(docs, n_words("text"))
    assert mixed.columns == docs.columns
    assert max(Counter(mixed.collect()).values()) <= 3
    assert repeat_documents(docs.limit(0), n_words("text")).count() == 0


def test_the_mix_interleaves_its_sources(docs_of):
    docs = docs_of([(i, "word " * 512, "abc"[i % 3]) for i in range(600)])
    order = [r["source"] for r in repeat_documents(docs, n_words("text")).collect()]
    # Every stretch of the mix holds the sources in about their shares.
    whole = Counter(order)
    for start in range(0, len(order) - 100, 100):
        part = Counter(order[start : start + 100])
        assert all(abs(part[source] - 100 * whole[source] / len(order)) <= 16 for source in "abc")
