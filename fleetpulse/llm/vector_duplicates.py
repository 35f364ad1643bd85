"""Near-duplicate vectors by an exact metric range join.

Unit vectors with cosine c lie sqrt(2 - 2c) apart, so similar vectors are those
within a fixed distance.  A few pivots divide the vectors: each one's home is
the cell of its nearest pivot.  By the triangle inequality only vectors close
to the boundary of a cell can reach into it; these visit it.  Every cell then
joins on its own, and a vector finds all its partners in its home cell.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.config import table_path
from fleetpulse.llm.components import connected_components
from fleetpulse.llm.tables import stored

MIN_COSINE = 0.98
# Vectors for each pivot, and the most pivots that are sent to every task.
PIVOT_ROWS = 16_384
MAX_PIVOTS = 1024
# Vectors of one side of a block; larger cells are dealt into chunks.
BLOCK_ROWS = 4096


def unit_vectors(vectors: pd.Series) -> np.ndarray:
    """Vectors of one length scaled to length 1, in double precision."""
    matrix = np.stack(vectors.to_numpy()).astype(np.float64)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def cells_of(unit: np.ndarray, pivots: np.ndarray, reach: float) -> tuple[np.ndarray, np.ndarray]:
    """Home cell of each vector, and a matrix of the cells it must be seen in."""
    squares = np.maximum(0.0, 2.0 - 2.0 * unit @ pivots.T)
    home = squares.argmin(axis=1)
    nearest = squares[np.arange(len(unit)), home][:, None]
    # A partner y at home in cell i has d(y, i) <= d(y, h) for this vector's own
    # pivot h, so d(x, i) <= d(x, h) + 2 * reach.  The plane between the two
    # pivots also lies between x and y, which is the sharper bound.
    apart = np.sqrt(np.maximum(0.0, 2.0 - 2.0 * pivots @ pivots.T))[home]
    slack = 1e-9
    seen = (np.sqrt(squares) <= np.sqrt(nearest) + 2 * reach + slack) & (squares - nearest <= 2 * reach * apart + slack)
    return home, seen


def similar_vectors(block: pd.DataFrame, min_cosine: float) -> pd.DataFrame:
    """Partners of the vectors at home in a block: rows (a, null, n) count those
    of a, and rows (a, b, null) are links enough to hold together all that are
    linked."""
    asking, answering = block[block["asks"]], block[~block["asks"]]
    if asking.empty or answering.empty:
        return pd.DataFrame({"a": [], "b": [], "n": []})
    left, right = unit_vectors(asking["embedding"]), unit_vectors(answering["embedding"])
    ids, others, copies = asking["first_id"].to_numpy(), answering["first_id"].to_numpy(), answering["copies"].to_numpy()
    parts = {number: number for number in {*ids.tolist(), *others.tolist()}}

    def part(number: int) -> int:
        while parts[number] != number:
            parts[number] = parts[parts[number]]
            number = parts[number]
        return number

    counts, links = [], []
    for i, unit in enumerate(left):
        near = np.flatnonzero((right @ unit >= min_cosine) & (others != ids[i]))
        counts.append(int(copies[near].sum()))
        for other in others[near].tolist():
            a, b = part(int(ids[i])), part(other)
            if a != b:
                parts[max(a, b)] = min(a, b)
                links.append((int(ids[i]), other))
    found = pd.DataFrame({"a": ids, "b": None, "n": counts})
    return pd.concat([found[found["n"] > 0], pd.DataFrame(links, columns=["a", "b"])], ignore_index=True)


def link_vectors(vectors: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """Links between vectors of equal label with cosine of at least
    ``min_cosine``, in double precision.

    ``vectors`` has vec_id, label and embedding.  Returns vec_id, n_links
    (vectors linked directly) and component_id (smallest vec_id reachable by
    links, itself included).  Vectors that are null, empty or zero, hold a null
    or non-finite component, or have no label link with nothing, and neither do
    vectors of different lengths.  Equal vectors are compared once, as one.
    vec_id must identify rows; an empty table gives no rows.
    """
    finite = "embedding IS NOT NULL AND forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity'))"
    usable = vectors.where(f"vec_id IS NOT NULL AND label IS NOT NULL AND {finite} AND exists(embedding, x -> x <> 0)")
    classes = stored(
        usable.groupBy("label", "embedding").agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies")),
        "vector_classes",
    )
    n_pivots = min(MAX_PIVOTS, -(-classes.count() // PIVOT_ROWS))
    chosen = classes.orderBy(F.xxhash64("first_id"), "first_id").limit(n_pivots).toPandas()["embedding"]
    chosen = chosen[chosen.map(len) == len(chosen.iloc[0])] if len(chosen) else chosen
    pivots = unit_vectors(chosen) if len(chosen) else np.zeros((0, 0))
    reach = float(np.sqrt(2 - 2 * min_cosine))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for length, rows in batch.groupby(batch["embedding"].map(len)):
                if length != pivots.shape[1]:  # these have a cell of their own
                    yield rows.assign(cell=-length, at_home=True)
                    continue
                home, seen = cells_of(unit_vectors(rows["embedding"]), pivots, reach)
                row, cell = np.nonzero(seen)
                yield rows.iloc[row].assign(cell=cell, at_home=home[row] == cell)

    columns = "label int, embedding array<double>, first_id long, copies long"
    placed = stored(
        classes.select("label", F.col("embedding").cast("array<double>"), "first_id", "copies").mapInPandas(
            place, f"{columns}, cell long, at_home boolean"
        ),
        "vector_cells",
    )
    # A cell of many vectors is dealt into chunks, and those at home in each
    # chunk ask every chunk.
    cells = placed.groupBy("label", "cell").agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("chunks"))
    dealt = placed.join(cells, ["label", "cell"]).withColumn("chunk", F.pmod(F.xxhash64("first_id"), "chunks"))
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.col("chunks") - 1))
    kept = ["label", "cell", "first_id", "copies", "embedding"]
    blocks = (
        dealt.where("at_home").select(*kept, F.col("chunk").alias("i"), every.alias("j"), F.lit(True).alias("asks"))
    ).unionByName(dealt.select(*kept, every.alias("i"), F.col("chunk").alias("j"), F.lit(False).alias("asks")))
    found = stored(
        blocks.groupBy("label", "cell", "i", "j").applyInPandas(
            lambda block: similar_vectors(block, min_cosine), "a long, b long, n long"
        ),
        "vector_links",
    )
    counts = found.groupBy(F.col("a").alias("counted")).agg(F.sum("n").alias("others"))
    linked = connected_components(found.where("b IS NOT NULL").select("a", "b"))
    same = classes.join(counts, F.col("first_id") == F.col("counted"), "left").join(
        linked, F.col("first_id") == F.col("node"), "left"
    )
    known = same.select(
        F.col("label").alias("of_label"),
        F.col("embedding").alias("of_embedding"),
        (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("links"),
        F.coalesce("component", "first_id").alias("first_linked"),
    )
    return vectors.join(
        known, (F.col("label") == F.col("of_label")) & (F.col("embedding") == F.col("of_embedding")), "left"
    ).select(
        "vec_id",
        F.coalesce("links", F.lit(0)).alias("n_links"),
        F.coalesce("first_linked", "vec_id").alias("component_id"),
    )


def vector_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and groups of all embeddings; one vector of each group is kept."""
    vectors = spark.read.parquet(table_path(tables_dir, "embeddings"))
    return link_vectors(vectors).withColumn("kept", F.col("vec_id") == F.col("component_id"))
