"""Near-duplicate vectors by an inverted multi-index.

Two codebooks, one for each half of the vectors, form a grid of cells.  Every
vector lies in one cell and visits the cells around it, nearest first over both
sorted lists of codewords, as far as the wanted recall needs.  Where it meets
the vectors of a cell, exact cosines decide.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamelake.llm.components import connected, local_components
from gamelake.llm.tables import identity, stored

#: Vectors in a cell, about; also what one comparison takes at most from either side.
CELL_ROWS, BLOCK_ROWS = 256, 1024


@dataclass(frozen=True)
class MultiIndex:
    """A codebook for each half of the unit vectors, and how far from a vector its partners' cells may lie."""

    books: tuple[np.ndarray, np.ndarray]
    reach: float

    def planes(self, units: np.ndarray) -> list[np.ndarray]:
        """For each half, the squared distance from each vector to the border of each codeword's region; 0 in its own."""
        out, half = [], units.shape[1] // 2
        for book, x in zip(self.books, (units[:, :half], units[:, half:]), strict=True):
            near = (book**2).sum(axis=1) - 2 * x @ book.T
            own = near.argmin(axis=1)
            apart = np.sqrt(((book[own][:, None] - book) ** 2).sum(axis=2)) if len(book) <= 64 else np.stack([np.sqrt(((book[o] - book) ** 2).sum(axis=1)) for o in own])
            gap = (near - near[np.arange(len(x)), own][:, None]) / np.maximum(2 * apart, 1e-12)
            gap[np.arange(len(x)), own] = 0
            out.append(gap**2)
        return out

    def visits(self, units: np.ndarray) -> Iterator[np.ndarray]:
        """For each vector, its own cell and then the others within reach, nearest first."""
        size = len(self.books[1])
        for first, second in zip(*self.planes(units), strict=True):
            rows, columns = np.flatnonzero(first <= self.reach), np.argsort(second, kind="stable")
            upto = np.searchsorted(second[columns], self.reach - first[rows], side="right")
            cells = np.concatenate([r * size + columns[:n] for r, n in zip(rows, upto, strict=True)])
            far = np.concatenate([first[r] + second[columns[:n]] for r, n in zip(rows, upto, strict=True)])
            yield cells[np.argsort(far, kind="stable")]


def _codebook(rows: np.ndarray, size: int, random: np.random.Generator) -> np.ndarray:
    """Codewords by a few rounds of k-means."""
    book = rows[random.choice(len(rows), size, replace=False)]
    for _ in range(10):
        own = ((book**2).sum(axis=1) - 2 * rows @ book.T).argmin(axis=1)
        counts = np.bincount(own, minlength=size)
        sums = np.zeros_like(book)
        np.add.at(sums, own, rows)
        book = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], book)
    return book


def fit_index(units: np.ndarray, codewords: int, min_cosine: float, recall: float) -> MultiIndex:
    """Codebooks for the sample's halves, with the reach that finds the wanted share of partners at ``min_cosine``."""
    random = np.random.default_rng(0)
    half = units.shape[1] // 2
    size = max(1, min(codewords, len(units) // 8))
    index = MultiIndex((_codebook(units[:, :half], size, random), _codebook(units[:, half:], size, random)), 0.0)
    # Partners as far away as allowed, in random directions: how far are their cells?
    aside = random.normal(size=units.shape)
    aside -= (aside * units).sum(axis=1, keepdims=True) * units
    aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-12)
    partners = min_cosine * units + np.sqrt(1 - min_cosine**2) * aside
    needed = np.zeros(len(units))
    for planes, own in zip(index.planes(units), index.planes(partners), strict=True):
        needed += planes[np.arange(len(units)), own.argmin(axis=1)]
    return MultiIndex(index.books, float(np.quantile(needed, recall)))


def _units(vectors: pa.Array, width: int) -> np.ndarray:
    """Vectors of length one in double precision, filled up with zeros to ``width``."""
    counts = np.asarray(vectors.value_lengths())
    out = np.zeros((len(vectors), width))
    out[np.arange(width) < counts[:, None]] = np.asarray(vectors.flatten(), float)
    out /= np.abs(out).max(axis=1, keepdims=True)
    return out / np.linalg.norm(out, axis=1, keepdims=True)


def link_vectors(rows: DataFrame, min_cosine: float = 0.98, recall: float = 0.9999, sample_rows: int = 20_000) -> DataFrame:
    """``n_links`` and ``component_id`` for each row of ``rows`` (vec_id, embedding, label).

    Vectors with the same label link when their cosine is at least ``min_cosine``.
    Those without id or label, and vectors that are null, empty or zero or hold
    null or infinite parts, link with nothing.  Equal vectors are compared once.
    The codebooks are fitted on up to ``sample_rows`` vectors; all are indexed.
    """
    spark, same = rows.sparkSession, identity(F.col("label"), F.col("embedding"))
    fine = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0)
    vectors = (
        rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & fine)
        .groupBy(same.alias("same"))
        .agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"), F.first("label").alias("label"), F.first("embedding").alias("vector"))
    )
    vectors = stored(vectors, "vectors")
    n, width = vectors.agg(F.count("*"), F.max(F.size("vector"))).first()
    if not n:
        return rows.select(F.struct("*").alias("row"), F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    sample = vectors.orderBy(F.xxhash64("id"), "id").limit(sample_rows).select("vector").toArrow()["vector"].combine_chunks()
    index = fit_index(_units(sample, width), int(np.ceil(np.sqrt(n / CELL_ROWS))), min_cosine, recall)

    @F.arrow_udf("array<int>")
    def cells(vector: pa.Array) -> pa.Array:
        parts = [c for at in range(0, len(vector), 512) for c in index.visits(_units(vector.slice(at, 512), width))]
        ends = np.cumsum([0, *map(len, parts)]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(parts).astype(np.int32)))

    place = ["label", "width", "cell"]
    found = stored(vectors.select("id", "copies", "label", "vector", F.size("vector").alias("width"), cells("vector").alias("cells")), "cells")
    home = found.withColumn("cell", F.col("cells")[0]).drop("cells")
    guests = found.withColumn("cell", F.explode("cells")).drop("cells")
    blocks = lambda side, name: side.groupBy(*place).agg(F.ceil(F.count("*") / BLOCK_ROWS).alias(name))
    sizes = blocks(home, "home_blocks").join(blocks(guests, "guest_blocks"), place)
    part = lambda of: F.pmod(F.xxhash64("id"), of)
    every = lambda of: F.explode(F.sequence(F.lit(0).cast("long"), F.col(of) - 1))
    home = home.join(sizes, place).withColumn("h", part("home_blocks")).withColumn("g", every("guest_blocks"))
    guests = guests.join(sizes, place).withColumn("g", part("guest_blocks")).withColumn("h", every("home_blocks"))

    def compare(rows: pa.Table) -> pa.Table:
        left, right = (rows.filter(pc.equal(rows["guest"], side)) for side in (False, True))
        ids = [np.asarray(t["id"]) for t in (left, right)]
        units = [_units(t["vector"].combine_chunks(), width) if len(t) else np.zeros((0, width)) for t in (left, right)]
        link = (units[1] @ units[0].T >= min_cosine) & (ids[1][:, None] != ids[0])
        names, where = np.unique(np.concatenate(ids), return_inverse=True)
        a, b = np.nonzero(link)
        low = names[local_components(len(names), where[len(ids[0]) :][a], where[: len(ids[0])][b])]
        links = np.zeros(len(names), np.int64)
        links[where[len(ids[0]) :]] = link @ np.asarray(left["copies"])
        linked = (links > 0) | (low != names)
        return pa.table({"a": names[linked], "b": low[linked], "links": links[linked]})

    keys = [*place, "h", "g"]
    met = home.withColumn("guest", F.lit(False)).unionByName(guests.withColumn("guest", F.lit(True)))
    met = met.select(*keys, "id", "copies", "vector", "guest")
    links = stored(met.groupBy(*keys).applyInArrow(compare, "a long, b long, links long"), "links")
    totals = links.groupBy(F.col("a").alias("id")).agg(F.sum("links").alias("links"))
    groups = connected(links.select("a", "b")).withColumnRenamed("node", "id")
    known = vectors.select("same", "id", "copies").join(totals, "id", "left").join(groups, "id", "left")
    return (
        rows.select(F.struct("*").alias("row"), F.when(F.col("vec_id").isNotNull() & fine & F.col("label").isNotNull(), same).alias("same"))
        .join(known, "same", "left")
        .select(
            "row",
            F.coalesce(F.col("copies") - 1 + F.coalesce("links", F.lit(0)), F.lit(0)).cast("long").alias("n_links"),
            F.coalesce("component", "id", "row.vec_id").alias("component_id"),
        )
    )
