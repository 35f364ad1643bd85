"""Spelling variants against a comparison of every two words."""

import random
import re
from collections import Counter

from fleetpulse.llm.spelling_variants import group_variants, near_words

# The made-up words share stems, so that many pairs are one or two edits apart.
STEMS = ["abcdef", "banana", "letter", "straße", "écoles", "aaaaaaa", "zzzzzz"]


def _is_near(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def _edited(rng, word):
    at = rng.randrange(len(word))
    return rng.choice([word[:at] + word[at + 1 :], word[:at] + rng.choice("abexyzéÿ") + word[at:],
                       word[:at] + rng.choice("abexyzéÿ") + word[at + 1 :]])


def _expected(texts, min_count, ratio):
    counts = Counter()
    for text in texts:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            counts["".join(c.lower() if c < "\x80" else c for c in run)] += 1
    counts = {word: n for word, n in counts.items() if len(word) >= 6 and n >= min_count}
    rows, form_of = {}, {}
    for word, n in counts.items():
        near = [other for other in counts if _is_near(word, other)]
        best = min(near, key=lambda w: (-counts[w], w), default=None)
        form_of[word] = best if best is not None and counts[best] >= ratio * n else None
        rows[word] = [form_of[word], n, len(near), counts[best] if form_of[word] else None]
    for word, row in rows.items():
        root = word
        while form_of[root]:
            root = form_of[root]
        row.insert(1, root)
    return {word: tuple(row) for word, row in rows.items()}


def test_variants_equal_a_comparison_of_all_words(spark, docs_of):
    rng = random.Random(5)
    words = set(STEMS)
    for _ in range(350):
        words.add(_edited(rng, rng.choice(sorted(words))))
    texts = [None, "", "  \n", "short a b"]
    for word in sorted(words):
        texts.append(rng.choice([" ", "1", "-"]).join([rng.choice([word, word.title()])] * rng.choice([1, 2, 3, 12, 70])))
    # A chain of forms: each is at least twice as frequent as the one before.
    texts += ["chainab " * 3, "chainabc " * 6, "chainabcd " * 12, "chainabcde " * 24, "chainabcdef " * 48]
    texts += texts[-3:]
    got = {r["word"]: tuple(r)[1:] for r in group_variants(docs_of(texts), min_count=2, min_ratio=2).collect()}
    assert got == _expected(texts, 2, 2)
    assert got["chainab"][1] == "chainabcdef"


def test_tables_without_words(spark, docs_of):
    assert group_variants(docs_of([None, "", "abc 123"])).count() == group_variants(docs_of(["x"]).limit(0)).count() == 0


def test_signatures_of_words_are_not_sent_to_every_machine(spark, capsys):
    near_words(spark.createDataFrame([("letter", 9), ("lettre", 5)], "word string, n long").limit(2)).explain()
    assert "BroadcastHashJoin" not in capsys.readouterr().out
