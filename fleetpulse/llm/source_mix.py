"""Mixes sources to target weights with a low-discrepancy schedule.

Each source's documents are shuffled and laid end to end as a stream of words,
cut into blocks of equal length and read for as many passes as its target asks.
A source owns as many cells of a grid as it has blocks to give; the van der
Corput sequence visits the grid, so at every point of the mix each source has
given its share of blocks to within about one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetpulse.llm.tables import documents, n_words, stored

WEIGHTS = (5, 2, 1)
MAX_PASSES = 3
BLOCK_WORDS = 2048
# Documents of a source are put in order in groups of about this many.
GROUP_ROWS = 4096


def source_targets(sources: DataFrame, weights: Sequence[float] = WEIGHTS, max_passes: int = MAX_PASSES) -> DataFrame:
    """Words that the mix takes from each source.

    ``sources`` has one row per source: source, source_size, source_rows.
    Sources take the weights in turn, by code point, null last.  Together they
    give as many words as they hold; a source gives at most ``max_passes``
    times its own, and what it can't give the others share by weight.
    """
    everything = Window.partitionBy()
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighted = sources.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), (turn % len(weights) + 1).cast("int")))
    # Sources reach their caps in order of cap / weight.  With those before it
    # capped, a source's level is what is left for each unit of weight; the
    # level that holds is the highest.
    cap = max_passes * F.col("source_size").cast("double")
    before = Window.orderBy(cap / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    after = Window.orderBy(cap / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(0, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum(cap).over(before), F.lit(0.0))
    return (
        weighted.withColumn("level", left / F.sum("weight").over(after))
        .withColumn("target", F.least(cap, F.max("level").over(everything) * F.col("weight")))
        .drop("level")
    )


def _slot(cell: Column) -> Column:
    """Position in the mix of a grid cell: its bits in reverse."""
    return F.conv(F.reverse(F.lpad(F.bin(cell), F.col("bits"), F.lit("0"))), 2, 10).cast("long")


def mix_sources(
    sizes: DataFrame,
    weights: Sequence[float] = WEIGHTS,
    max_passes: int = MAX_PASSES,
    block_words: int = BLOCK_WORDS,
    seed: int = 29,
) -> DataFrame:
    """Where the mix takes each document's words.

    ``sizes`` has one row per document: doc_id, source, size (words).  Returns
    these with source_size, target (words the mix takes from the source) and
    ``pieces``: an array of structs of slot (the block's position in the mix),
    pass (from 0) and the first and last-but-one word taken, start and end.

    Documents without words have no pieces.  Null ids and sources are values
    like others; rows of one id are placed one by one.  An empty table gives no
    rows.  The result depends on rows and seed alone.
    """
    sizes = stored(sizes.select("doc_id", "source", "size"), "mix_sizes")
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("source_rows"))
    in_turn = Window.orderBy(F.col("source").asc_nulls_last())
    plan = (
        source_targets(sources, weights, max_passes)
        .withColumn("words", F.round("target").cast("long"))
        .withColumn("blocks", F.ceil(F.col("words") / block_words))
        .withColumn("first_cell", F.sum("blocks").over(in_turn) - F.col("blocks"))
        .withColumn("bits", F.length(F.bin(F.sum("blocks").over(Window.partitionBy()))))
        .withColumn("groups", F.ceil(F.col("source_rows") / GROUP_ROWS))
        .drop("source_rows", "weight", "blocks")
        .withColumnRenamed("source", "of_source")
    )
    placed = (
        sizes.join(plan, F.col("source").eqNullSafe(F.col("of_source")))
        .withColumn("mark", F.xxhash64(F.lit(seed), "doc_id"))
        .withColumn("part", F.pmod("mark", "groups"))
    )
    # A running total in two steps: over the groups of a source, then inside each.
    parts = placed.groupBy("source", "part").agg(F.sum("size").alias("part_size"))
    offsets = parts.select(
        F.col("source").alias("at_source"),
        F.col("part").alias("at_part"),
        (F.sum("part_size").over(Window.partitionBy("source").orderBy("part")) - F.col("part_size")).alias("offset"),
    )
    inside = Window.partitionBy("source", "part").orderBy("mark", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    streamed = (
        placed.withColumn("begin", F.sum("size").over(inside) - F.col("size"))
        .join(offsets, F.col("source").eqNullSafe(F.col("at_source")) & (F.col("part") == F.col("at_part")))
        .withColumn("begin", F.col("begin") + F.col("offset"))
    )

    def in_pass(number: Column) -> Column:
        shift = number * F.col("source_size") + F.col("begin")
        end = F.least(shift + F.col("size"), F.col("words"))
        blocks = F.sequence(F.floor(shift / block_words), F.floor((end - 1) / block_words))
        return F.when(
            shift < end,
            F.transform(
                blocks,
                lambda block: F.struct(
                    _slot(F.col("first_cell") + block).alias("slot"),
                    number.alias("pass"),
                    (F.greatest(shift, block * block_words) - shift).alias("start"),
                    (F.least(end, (block + 1) * block_words) - shift).alias("end"),
                ),
            ),
        ).otherwise(F.array())

    passes = F.array(*[F.lit(number).cast("long") for number in range(max_passes)])
    return streamed.select(
        "doc_id", "source", "size", "source_size", "target", F.flatten(F.transform(passes, in_pass)).alias("pieces")
    )


def words_taken() -> Column:
    """Words that the mix takes from a document, repeats counted."""
    return F.aggregate("pieces", F.lit(0).cast("long"), lambda total, piece: total + piece["end"] - piece["start"])


def pass_slots() -> Column:
    """Slots at which the mix begins to read a document, one for each pass."""
    return F.transform(F.filter("pieces", lambda piece: piece["start"] == 0), lambda piece: piece["slot"])


def repeat_documents(docs: DataFrame, size: Column) -> DataFrame:
    """The mix as whole documents, with all columns unchanged: each one stands
    as often as the mix reads most of it, up to the number of passes.  Rows are
    in the order of the mix, each repeat at the slot where its pass begins.

    Documents without words are never taken.  Rows with the same id and source
    count as one document and are repeated together.
    """
    key = ["doc_id", "source"]
    sizes = docs.select(*key, size.alias("size")).groupBy(*key).agg(F.sum("size").alias("size"))
    times = mix_sources(sizes).select(
        F.col("doc_id").alias("mixed_id"),
        F.col("source").alias("mixed_source"),
        F.slice(pass_slots(), 1, F.round(words_taken() / F.nullif("size", F.lit(0))).cast("int")).alias("slots"),
    )
    return (
        docs.select(F.struct("*").alias("row"))
        .join(
            times.where("size(slots) > 0"),
            F.col("row.doc_id").eqNullSafe(F.col("mixed_id")) & F.col("row.source").eqNullSafe(F.col("mixed_source")),
        )
        .select("row", F.explode("slots").alias("slot"))
        .orderBy("slot", "row.doc_id")
        .select("row.*")
    )


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that the mix of all documents takes from each of them, and the slot
    where it first does (null: never)."""
    sizes = documents(spark, tables_dir).select("doc_id", "source", n_words("text").alias("size"))
    return mix_sources(sizes).select(
        "doc_id", "size", "source_size", "target", words_taken().alias("taken"), F.get(pass_slots(), F.lit(0)).alias("slot")
    )
