"""Linking all vectors of a label that lie within a distance, exactly.

Pivots cut each label's vectors into cells, every vector going to its
nearest pivot. Two vectors in different cells that are close to each other
are both close to the plane between the pivots, so by the triangle
inequality only vectors within the distance of that plane are copied to the
other cell, and only to the one of the two with the smaller number. Every
cell is then joined by itself, with one matrix product per block.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buslane.llm.grouping import Groups
from buslane.operators.network import connected_components
from buslane.plans.staging import staged

# Vectors per cell aimed at, and the most pivots over all labels: they travel to every task.
CELL_VECTORS = 8192
MOST_PIVOTS = 8192
# Vectors joined in one task; a fuller cell is joined part by part.
TASK_VECTORS = 32768
_BLOCK = 1024


def _usable(vector: str) -> F.Column:
    """Not null or empty, all components finite, and not all of them 0."""
    x = F.col(vector)
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return F.coalesce(finite & F.exists(x, lambda v: v != 0), F.lit(False))


def _units(batch: pa.RecordBatch | pa.Table, dim: int) -> np.ndarray:
    """The batch's embeddings as rows of length 1, in double precision."""
    column = batch["embedding"]
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    rows = np.asarray(column.flatten(), float).reshape(-1, dim)
    # Scaled first, so that squares neither overflow nor vanish.
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _cells(pivots: dict, radius: float):
    """The function that deals vectors to the cells they are joined in."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = [(g["label"], g["dim"]) for g in batch.select(["label", "dim"]).to_pylist()]
            for group in sorted(set(groups)):
                rows = np.array([i for i, g in enumerate(groups) if g == group])
                part = batch.take(pa.array(rows))
                centres = pivots.get(group)
                if centres is None or len(centres) < 2:
                    take, cell, home = np.arange(len(rows)), np.zeros(len(rows), np.int32), np.ones(len(rows), bool)
                else:
                    near = _units(part, group[1]) @ centres.T
                    own = near.argmax(axis=1)
                    gaps = np.sqrt(np.maximum(2 - 2 * centres @ centres.T, 0))
                    lead = near[np.arange(len(rows)), own][:, None] - near
                    sent = (lead <= (radius + 1e-9) * gaps[own] + 1e-12) & (np.arange(len(centres)) < own[:, None])
                    sent[np.arange(len(rows)), own] = True
                    take, cell = np.nonzero(sent)
                    home = cell == own[take]
                out = part.take(pa.array(take))
                yield pa.RecordBatch.from_arrays(
                    [*out.columns, pa.array(cell, pa.int32()), pa.array(home)], names=[*out.schema.names, "cell", "home"])

    return deal


def _link(least: float):
    """The function that joins one task's vectors: per vector its links and one vector of its group."""

    def link(table: pa.Table) -> pa.Table:
        dim = table["dim"][0].as_py()
        units, ids = _units(table, dim), table["rep"].to_numpy()
        weights, home, part = (table[c].to_numpy() for c in ("n", "home", "part"))
        first, second = table["first"][0].as_py(), table["second"][0].as_py()
        groups, links = Groups(np.arange(len(ids))), np.zeros(len(ids), np.int64)
        for lo in range(0, len(ids), _BLOCK):
            here = slice(lo, lo + _BLOCK)
            close = units[here] @ units.T >= least
            # Pairs of copied vectors meet elsewhere; so do pairs within a part when two parts are joined.
            close &= home[here, None] | home[None, :]
            if first != second:
                close &= part[here, None] != part[None, :]
            close[np.arange(close.shape[0]), np.arange(lo, lo + close.shape[0])] = False
            links[here] = close @ weights
            for row in np.flatnonzero(close.any(axis=1)):
                groups.join(np.append(np.flatnonzero(close[row]), lo + row))
        found = links > 0
        return pa.table({"rep": ids[found], "other": ids[groups.of[found]], "links": links[found]})

    return link


def link_vectors(vectors: DataFrame, least_cosine: float = 0.98) -> DataFrame:
    """Per row: vec_id, n_links, component_id (the smallest vec_id reachable by links) and kept.

    Vectors link when their labels are equal and not null and their cosine
    is at least least_cosine. A vector that is null or empty, has a null or
    non-finite component or only zeros links with nothing, nor does one of
    another length. Equal vectors are joined once and counted as often as
    they occur. Rows that repeat a vec_id are returned each; their links
    count like those of any other row.
    """
    usable = F.col("label").isNotNull() & _usable("embedding")
    rows = vectors.select("vec_id", "label", "embedding",
                          F.when(usable, F.xxhash64("label", "embedding")).alias("same"))
    classes = staged(
        rows.where("same IS NOT NULL").groupBy("same").agg(
            F.min("vec_id").alias("rep"), F.count(F.lit(1)).alias("n"), F.first("label").alias("label"),
            F.first("embedding").alias("embedding"),
        ).withColumn("dim", F.size("embedding")), "vector_classes")
    sizes = {(r[0], r[1]): r[2] for r in classes.groupBy("label", "dim").count().collect()}
    per_cell = max(CELL_VECTORS, math.ceil(sum(sizes.values()) / MOST_PIVOTS))
    # Every per_cell-th vector by hash is a pivot; which ones are taken changes the cells, not the links.
    chosen = classes.where(F.pmod(F.xxhash64("rep"), F.lit(per_cell)) == 0).select("label", "dim", "embedding").toArrow()
    pivots: dict = {}
    for group in {(r["label"], r["dim"]) for r in chosen.select(["label", "dim"]).to_pylist()}:
        mask = [(r["label"], r["dim"]) == group for r in chosen.select(["label", "dim"]).to_pylist()]
        pivots[group] = _units(chosen.filter(pa.array(mask)), group[1])
    radius = math.sqrt(2 - 2 * least_cosine)
    kind = classes.schema["embedding"].dataType.simpleString()
    label = classes.schema["label"].dataType.simpleString()
    dealt = classes.select("rep", "n", "label", "dim", "embedding").mapInArrow(
        _cells(pivots, radius),
        f"rep bigint, n bigint, label {label}, dim int, embedding {kind}, cell int, home boolean")
    dealt = staged(dealt, "vector_cells")
    cell = ["label", "dim", "cell"]
    parts = dealt.groupBy(*cell).agg(F.ceil(F.count(F.lit(1)) / (TASK_VECTORS / 2)).cast("int").alias("parts"))
    # A cell that fits one task is one part; of fuller ones, every two parts meet in a task.
    parts = parts.withColumn("parts", F.when(F.col("parts") <= 2, 1).otherwise(F.col("parts")))
    placed = dealt.join(parts, cell).withColumn("part", F.pmod(F.xxhash64("rep"), F.col("parts")).cast("int")).withColumn(
        "with", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    placed = placed.withColumns({"first": F.least("part", "with"), "second": F.greatest("part", "with")})
    linked = staged(placed.groupBy(*cell, "first", "second").applyInArrow(
        _link(least_cosine), "rep bigint, other bigint, links bigint"), "vector_links")
    components = connected_components(
        linked.select(F.col("rep").alias("node")), linked.select(F.col("rep").alias("a"), F.col("other").alias("b")))
    links = linked.groupBy("rep").agg(F.sum("links").alias("links"))
    found = classes.select("same", "rep", "n").join(links, "rep", "left").join(
        components.withColumnRenamed("node", "rep"), "rep", "left")
    result = rows.select("vec_id", "same").join(found, "same", "left")
    return result.select(
        "vec_id",
        F.coalesce(F.coalesce("links", F.lit(0)) + F.col("n") - 1, F.lit(0)).alias("n_links"),
        F.coalesce("component", "rep", "vec_id").alias("component_id"),
    ).withColumn("kept", F.col("vec_id") == F.col("component_id"))
