"""Near-duplicate vectors: an exact join of all vectors with those within an angle of them.

Some vectors serve as pivots, and every vector belongs to the cell of its nearest one. By the triangle
inequality a vector can only have partners in cells that are hardly farther than its own, so it visits
those, and each cell is joined by itself. Vectors very close to a pivot form its core: all of them are
partners of each other without being compared, which keeps a group of near copies, however large, from
being joined pair by pair.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelflow.llm.arrow import stored
from reelflow.llm.components import connected_components, merge_labels

# Angles that differ by less are not told apart when cells and cores are laid out.
SLACK = 1e-6
# Numbers that one task holds of a cell's vectors, and pairs that it compares in one go.
CELL_NUMBERS = 1 << 25
CHUNK = 1 << 22

USABLE = "embedding is not null and forall(embedding, x -> x is not null and abs(x) < double('infinity')) and exists(embedding, x -> x <> 0)"


def unit_vectors(column: pa.Array | pa.ChunkedArray, dims: int) -> np.ndarray:
    """The column's vectors at length 1, as rows of ``dims`` numbers; shorter ones end in zeros."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    sizes, values = np.diff(column.offsets.to_numpy()), column.flatten().to_numpy(zero_copy_only=False).astype(float)
    out = np.zeros((len(column), dims))
    out[np.arange(dims) < sizes[:, None]] = values
    out /= np.abs(out).max(axis=1, keepdims=True)
    return out / np.linalg.norm(out, axis=1, keepdims=True)


def angles(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(vectors @ pivots.T, -1, 1))


def choose_pivots(found: np.ndarray, count: int, reach: float) -> np.ndarray:
    """The first ``count`` vectors that lie farther than ``reach`` from all chosen before them."""
    chosen: list[int] = []
    for i in range(len(found)):
        if len(chosen) < count and (not chosen or angles(found[i : i + 1], found[chosen]).min() > reach + SLACK):
            chosen.append(i)
    return found[chosen]


def linked_pairs(first: np.ndarray, second: np.ndarray, same: bool, least: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions (a, b) of all pairs with a cosine of ``least`` or more, a bounded number at a time.

    ``same`` says that both sides hold the same vectors, of which each pair is wanted once. Cosines are
    taken in single precision first; those too near the limit to trust are taken again in double.
    """
    margin = 2e-7 * first.shape[1] + 1e-6
    left, right = first.astype(np.float32), second.astype(np.float32)
    step = max(1, CHUNK // max(1, len(right)))
    for start in range(0, len(left), step):
        skip = start if same else 0
        cosines = left[start : start + step] @ right[skip:].T
        a, b = np.nonzero(cosines >= least - margin)
        sure = cosines[a, b] >= least + margin
        a, b = a + start, b + skip
        open_ = np.flatnonzero(~sure)
        sure[open_] = np.einsum("ij,ij->i", first[a[open_]], second[b[open_]]) >= least
        if same:
            sure &= a < b
        yield a[sure], b[sure]


class Layout:
    """Pivots, and what is known of the cell around each."""

    def __init__(self, pivots: np.ndarray, least: float):
        self.pivots, self.dims, self.least, self.reach = pivots, pivots.shape[1], least, math.acos(least)
        cells = len(pivots)
        # The farthest vector of the cell, and the nearest one to the pivot that is not in its core.
        self.radius, self.outside = np.zeros(cells), np.full(cells, np.inf)
        # Vectors in the core, and the class that stands for it.
        self.core_copies, self.core_node = np.zeros(cells, dtype=np.int64), np.full(cells, -1)

    def place(self, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Angles to all pivots, the cell of each vector, and whether it is in the cell's core."""
        away = angles(unit_vectors(batch.column(0), self.dims), self.pivots)
        home = away.argmin(axis=1)
        return away, home, away[np.arange(len(home)), home] <= self.reach / 2 - SLACK

    def survey(self, classes: DataFrame) -> Layout:
        """Measure the cells; the driver gets one row per cell."""
        layout = classes.sparkSession.sparkContext.broadcast(self)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            cells = len(layout.value.pivots)
            radius, outside = np.zeros(cells), np.full(cells, np.inf)
            copies, node = np.zeros(cells, dtype=np.int64), np.full(cells, np.iinfo(np.int64).max)
            for batch in batches:
                away, home, core = layout.value.place(batch)
                rows = np.arange(len(home))
                np.maximum.at(radius, home, away[rows, home])
                np.add.at(copies, home[core], batch.column(2).to_numpy()[core])
                np.minimum.at(node, home[core], batch.column(1).to_numpy()[core])
                away[rows[core], home[core]] = np.inf
                outside = np.minimum(outside, away.min(axis=0, initial=np.inf))
            columns = [np.arange(cells), radius, outside, copies, node]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["cell", "radius", "outside", "copies", "node"])

        found = classes.select("embedding", "class", "copies").mapInArrow(run, "cell bigint, radius double, outside double, copies bigint, node bigint")
        for r in found.groupBy("cell").agg(F.max("radius"), F.min("outside"), F.sum("copies"), F.min("node")).collect():
            self.radius[r[0]], self.outside[r[0]], self.core_copies[r[0]], self.core_node[r[0]] = r[1:]
        return self

    def settle(self, classes: DataFrame) -> DataFrame:
        """Add to each class where it is compared.

        ``node`` stands for the class in links: all of a core are one node. ``links`` counts the partners
        known so far. ``home`` is the cell, NULL if no vector outside its core can be a partner, and
        ``visits`` are the cells before it that may hold partners.
        """
        layout = classes.sparkSession.sparkContext.broadcast(self)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            cells = layout.value
            for batch in batches:
                away, home, core = cells.place(batch)
                own, near = batch.column(1).to_numpy(), away.min(axis=1)
                node = np.where(core, cells.core_node[home], own)
                links = np.where(core, cells.core_copies[home], batch.column(2).to_numpy()) - 1
                done = core & (near + cells.reach + SLACK < cells.outside[home])
                bound = np.minimum(near[:, None] + 2 * cells.reach, cells.radius + cells.reach) + SLACK
                visits = (away <= bound) & (np.arange(away.shape[1]) < home[:, None]) & ~done[:, None]
                at = np.flatnonzero(visits) % away.shape[1]
                offsets = np.concatenate(([0], np.cumsum(visits.sum(axis=1))))
                columns = [pa.array(node), pa.array(np.where(core, home, -1)), pa.array(links), pa.array(home, mask=done)]
                columns.append(pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(at, pa.int64())))
                yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), batch.column(2), batch.column(3), *columns], names)

        names = ["embedding", "class", "copies", "least", "node", "core", "links", "home", "visits"]
        added = "class bigint, copies bigint, least bigint, node bigint, core bigint, links bigint, home bigint, visits array<bigint>"
        kind = classes.schema["embedding"].dataType.simpleString()
        return classes.select("embedding", "class", "copies", "least").mapInArrow(run, f"embedding {kind}, {added}")


def deal(placed: DataFrame, most_rows: int) -> DataFrame:
    """One row per class and task that compares it: (cell, i, j) joins slice i of the cell with slice j.

    Slices from ``own`` on are of visitors. A cell with many vectors has many slices, so that no task
    gets more than about twice ``most_rows``.
    """
    homes = placed.where("home is not null").groupBy(F.col("home").alias("cell")).agg(F.count("*").alias("n"))
    visitors = placed.select(F.explode("visits").alias("cell")).groupBy("cell").agg(F.count("*").alias("n_visits"))
    sizes = homes.join(visitors, "cell", "left").selectExpr(
        "cell", f"cast(ceil(n / {most_rows}) as int) as own", f"cast(ceil(coalesce(n_visits, 0) / {most_rows}) as int) as visiting"
    )
    sizes = F.broadcast(sizes)  # one row per cell
    vector = ["class", "node", "core", "copies", "embedding"]
    at_home = placed.where("home is not null").withColumnRenamed("home", "cell").join(sizes, "cell").withColumn("slice", F.expr("cast(pmod(hash(class), own) as int)"))
    tasks = F.expr("transform(sequence(0, own + visiting - 1), x -> struct(least(slice, x) as i, greatest(slice, x) as j, if(x < slice, 1, 0) as side))")
    visit = placed.select(*vector, F.explode("visits").alias("cell")).join(sizes, "cell").withColumn("slice", F.expr("own + cast(pmod(hash(class), visiting) as int)"))
    visit_tasks = F.expr("transform(sequence(0, own - 1), x -> struct(x as i, slice as j, 1 as side))")
    return at_home.select("cell", *vector, F.inline(tasks)).unionByName(visit.select("cell", *vector, F.inline(visit_tasks)))


def near_vectors(rows: DataFrame, least_cosine: float = 0.9, cells: int | None = None) -> DataFrame:
    """Link all vectors of ``rows`` (vec_id, embedding) whose cosine is at least ``least_cosine`` (above 0).

    Returns vec_id, n_links (other vectors linked directly), component_id (the least vec_id that links
    lead to) and kept (whether that is its own) for every row. ``cells`` is the number of pivots; by
    default it grows with the table so that a cell fits into a task.

    Vectors that are NULL, zero, or hold NULL or non-finite numbers link with nothing. A vector shorter
    than others counts as filled up with zeros. Equal vectors are compared once; repeated rows count as
    vectors of their own. Rows without vec_id never name a component that has another name. Other
    columns are ignored.
    """
    rows = rows.select("vec_id", "embedding")
    classes = rows.where(USABLE).groupBy("embedding").agg(F.count("*").alias("copies"), F.min("vec_id").alias("least"))
    classes = stored(classes.withColumn("class", F.monotonically_increasing_id()), "vectors")
    n, dims = classes.agg(F.count("*"), F.max(F.size("embedding"))).first()
    if not n:
        return rows.select("vec_id", F.lit(0).cast("bigint").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    cells = cells or math.ceil(max(math.sqrt(n) / 40, n * dims / CELL_NUMBERS))
    some = classes.orderBy(F.xxhash64("class"), "class").limit(4 * cells + 64).select("embedding").toArrow()
    pivots = choose_pivots(unit_vectors(some["embedding"], dims), cells, math.acos(least_cosine))
    placed = stored(Layout(pivots, least_cosine).survey(classes).settle(classes), "cells")

    def join(table: pa.Table) -> pa.Table:
        same = table["i"][0].as_py() == table["j"][0].as_py()
        side = table["side"].to_numpy()
        first = np.flatnonzero(side == 0)
        second = first if same else np.flatnonzero(side == 1)
        vectors = unit_vectors(table["embedding"], dims)
        core, copies, links, labels = table["core"].to_numpy(), table["copies"].to_numpy(), np.zeros(len(side), dtype=np.int64), np.arange(len(side))
        for a, b in linked_pairs(vectors[first], vectors[second], same, least_cosine):
            a, b = first[a], second[b]
            new = (core[a] < 0) | (core[a] != core[b])
            a, b = a[new], b[new]
            np.add.at(links, a, copies[b])
            np.add.at(links, b, copies[a])
            merge_labels(labels, a, b)
        found, node = np.flatnonzero(links), table["node"].to_numpy()
        return pa.table({"class": table["class"].to_numpy()[found], "more": links[found], "a": node[found], "b": node[labels[found]]})

    found = deal(placed, math.ceil(2 * n / len(pivots))).groupBy("cell", "i", "j").applyInArrow(join, "class bigint, more bigint, a bigint, b bigint")
    found = stored(found, "links")
    component = connected_components(found.select("a", "b")).withColumnRenamed("node", "n")
    more = found.groupBy(F.col("class").alias("c")).agg(F.sum("more").alias("more"))
    judged = placed.join(more, placed["class"] == more["c"], "left").join(component, placed["node"] == component["n"], "left")
    judged = stored(judged.select("embedding", "least", (F.col("links") + F.coalesce("more", F.lit(0))).alias("links"), F.coalesce("component", "node").alias("component")), "judged")
    names = judged.groupBy("component").agg(F.min("least").alias("name"))
    judged = stored(judged.join(names, "component").select("embedding", "links", "name"), "named")
    return rows.join(judged, "embedding", "left").select(
        "vec_id",
        F.coalesce("links", F.lit(0)).alias("n_links"),
        F.coalesce("name", "vec_id").alias("component_id"),
        F.col("vec_id").eqNullSafe(F.coalesce("name", "vec_id")).alias("kept"),
    )


def near_duplicate_vectors(spark, data_dir: str) -> DataFrame:
    """Link all vectors of ``embeddings`` with a cosine of 0.9 or more."""
    return near_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
