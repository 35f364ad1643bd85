"""Groups words of a corpus with their rarer spellings.

Two words are near if one inserted, deleted or replaced letter separates them.
As sets of letters, repeats included, such words differ in at most two places.
The letters are divided into ``PARTS`` classes; leaving out each two of them in
turn gives signatures, one of which near words must share.  One edit also leaves
the first or the last letters of a word as they are, so these join the signature
and keep words apart that merely use the same letters.  Words with an equal
signature are candidates, which the edit distance confirms.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.llm.tables import stored

# Letters of a word: Latin ones, with and without accents.  Only plain capitals
# are lower-cased.
RUN = r"[A-Za-zÀ-ÿ]+"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
ACCENTED = "".join(map(chr, range(0xC0, 0x100)))
PARTS = 5
MIN_LETTERS = 6
MIN_COUNT = 5
# A word is a form of a near one that is at least this many times as frequent.
MIN_RATIO = 5


def count_words(docs: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """Lower-cased words of all texts and how often they occur: word, n."""
    runs = docs.select(F.explode(F.regexp_extract_all("text", F.lit(RUN), F.lit(0))).alias("run"))
    # Counting before lower-casing leaves far fewer words to lower-case.
    counted = runs.where(F.length("run") >= min_letters).groupBy("run").agg(F.count("*").alias("n"))
    words = counted.groupBy(F.translate("run", CAPITALS, SMALL).alias("word")).agg(F.sum("n").alias("n"))
    return words.where(F.col("n") >= min_count)


def near_words(words: DataFrame, min_letters: int = MIN_LETTERS) -> DataFrame:
    """Pairs of words that one edit separates, each once: word, n, near, near_n.

    ``words`` has distinct words of at least ``min_letters`` letters and their
    counts n.
    """
    letters = SMALL + ACCENTED
    parts = [letters[i::PARTS] for i in range(PARTS)]
    in_order = F.array_join(F.array_sort(F.split("word", "")), "")
    end = min_letters // 2
    signatures = [
        F.xxhash64(F.lit(i), which, kept)
        for i, left_out in enumerate(combinations(parts, 2))
        for kept in [F.translate("in_order", "".join(left_out), "")]
        for which in [F.concat(F.lit("<"), F.left("word", F.lit(end))), F.concat(F.lit(">"), F.right("word", F.lit(end)))]
    ]
    signed = words.withColumn("in_order", in_order).select("word", "n", F.explode(F.array(*signatures)).alias("signature"))
    others = signed.select(F.col("word").alias("near"), F.col("n").alias("near_n"), "signature")
    is_near = (F.col("word") < F.col("near")) & (F.levenshtein("word", "near", 1) == 1)
    # Spark sizes both sides by the words they come from, each of which has twenty
    # signatures, and would send millions of rows to every machine.
    return signed.join(others.hint("merge"), "signature").where(is_near).select("word", "n", "near", "near_n").distinct()


def follow_forms(forms: DataFrame) -> DataFrame:
    """For every word that has a form, the last word reached by going from form
    to form: word, root.  Each step doubles the length of the way known, and
    forms grow more frequent along it, so there are few steps and no circles."""
    roots = stored(forms.select("word", F.col("form").alias("root")), "word_roots")
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        if roots.join(ahead, "root", "left_semi").isEmpty():
            return roots
        roots = stored(
            roots.join(ahead, "root", "left").select("word", F.coalesce("further", "root").alias("root")), "word_roots"
        )


def group_variants(
    docs: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT, min_ratio: int = MIN_RATIO
) -> DataFrame:
    """Words of the column ``text`` with the more frequent word that each is a
    variant of.

    Returns word, form (the most frequent near word, the first in order of code
    points if several are, provided it is ``min_ratio`` times as frequent as the
    word; else null), root (the last form of the form, and so on; the word itself
    without one), n (occurrences), n_near (near words) and form_n.

    Null and empty texts hold no words, and repeated rows count each time.  Texts
    of any length are counted whole.  An empty table gives no rows.
    """
    words = stored(count_words(docs, min_letters, min_count), "word_counts")
    pairs = stored(near_words(words, min_letters), "near_words")
    both = pairs.unionByName(
        pairs.select(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    )
    best = both.groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("order"), "near")).alias("best")
    )
    is_form = -F.col("best.order") >= min_ratio * F.col("n")
    judged = stored(
        words.join(best, "word", "left").select(
            "word",
            F.when(is_form, F.col("best.near")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(is_form, -F.col("best.order")).alias("form_n"),
        ),
        "word_forms",
    )
    roots = follow_forms(judged.where("form IS NOT NULL"))
    return judged.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
