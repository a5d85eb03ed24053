"""Near-duplicate embeddings by an epsilon grid order join."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.components import connected_components
from tallyhouse.llm.work import send_code, stored

LEADING = 8  # principal dimensions whose bounds are kept for each block


def principal_axes(vectors: DataFrame, sample: int = 4096) -> np.ndarray:
    """The leading principal axes of at most `sample` unit vectors; they steer the sort, not the result."""
    rows = vectors.select("embedding").orderBy(F.xxhash64("embedding")).limit(sample).toPandas()["embedding"]
    sizes = [len(r) for r in rows]
    x = unit(np.array([r for r in rows if len(r) == max(sizes)], float)) if sizes else np.zeros((1, 1))
    return np.linalg.svd(x - x.mean(0), full_matrices=False)[2][:LEADING].T


def unit(x: np.ndarray) -> np.ndarray:
    """Rows of `x` at length one, safe for very large and very small components."""
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.sqrt((x * x).sum(1, keepdims=True))


def close_pairs(x: np.ndarray, y: np.ndarray, px: np.ndarray, py: np.ndarray, cosine: float) -> Iterator[tuple[slice, slice, np.ndarray]]:
    """Index ranges and their matrix of links, skipping ranges whose bounds lie too far apart.

    Both inputs are intervals of the grid order; each is halved until the
    bounds of two intervals on the leading axes prove them distant or they are
    small enough to be compared.
    """
    reach = 2 - 2 * cosine + 1e-9
    work = [(0, len(x), 0, len(y))]
    while work:
        a, b, c, d = work.pop()
        gap = np.maximum(0, np.maximum(px[a:b].min(0) - py[c:d].max(0), py[c:d].min(0) - px[a:b].max(0)))
        if gap @ gap > reach:
            continue
        if max(b - a, d - c) <= 64:
            yield slice(a, b), slice(c, d), x[a:b] @ y[c:d].T >= cosine
        elif b - a >= d - c:
            work += [(a, (a + b) // 2, c, d), ((a + b) // 2, b, c, d)]
        else:
            work += [(a, b, c, (c + d) // 2), (a, b, (c + d) // 2, d)]


def block_links(x: np.ndarray, y: np.ndarray, px: np.ndarray, py: np.ndarray, nx: np.ndarray, ny: np.ndarray, cosine: float, same: bool):
    """How many vectors each row of two blocks links to in the other, and links that keep each group connected.

    `nx` and `ny` say how many equal vectors a row stands for.  The links
    returned are a forest: no more of them than rows.
    """
    cx, cy = np.zeros(len(x), np.int64), np.zeros(len(y), np.int64)
    top = np.arange(len(x) + (0 if same else len(y)))
    shift = 0 if same else len(x)
    found = []
    for a, b, link in close_pairs(x, y, px, py, cosine):
        if same:
            rows, columns = np.ogrid[a, b]
            link &= rows != columns
        if link.any():
            cx[a] += link @ ny[b]
            cy[b] += nx[a] @ link
            found.append((a, b, link))
    changed = bool(found)
    while changed:
        changed = False
        for a, b, link in found:
            left, right = top[a], top[b.start + shift : b.stop + shift]
            low = np.where(link, right[None, :], len(top)).min(1)
            new = np.minimum(left, low)
            changed |= bool((new < left).any())
            top[a] = new
            low = np.where(link, top[a][:, None], len(top)).min(0)
            new = np.minimum(top[b.start + shift : b.stop + shift], low)
            changed |= bool((new < top[b.start + shift : b.stop + shift]).any())
            top[b.start + shift : b.stop + shift] = new
    return cx, cy, top


def near_duplicate_embeddings(
    vectors: DataFrame, key: str = "vec_id", embedding: str = "embedding", label: str = "label", cosine: float = 0.98,
    block: int = 512,
) -> DataFrame:
    """Link vectors of equal label whose cosine similarity is `cosine` or more, in double precision.

    Returns (row_number, vec_id, n_links, component_id, kept), one row for each
    row of `vectors`: how many others it links to directly and the smallest key
    it reaches.  Vectors that are null, empty, zero or hold null or non-finite
    components, and those without a label, link with nothing; vectors of
    different length don't link either.

    Equal vectors count once with their number.  The others are sorted by
    label and by grid cells as wide as the largest linking distance on the
    leading principal axes, and cut into blocks.  Two blocks are compared only
    if their bounds on those axes allow a link.
    """
    send_code(vectors.sparkSession)
    rows = stored(
        vectors.select(F.monotonically_increasing_id().alias("row_number"), F.col(key).alias("vec_id"), F.col(label).alias("label"), F.col(embedding).cast("array<double>").alias("embedding")),
        "vectors",
    )
    bad = F.exists("embedding", lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    fit = rows.where("label is not null and size(embedding) > 0").where(~bad).where(F.exists("embedding", lambda v: v != 0))
    kinds = stored(fit.groupBy("label", "embedding").agg(F.min("row_number").alias("kind"), F.count("*").alias("n")), "distinct-vectors")
    axes, cell = principal_axes(kinds), math.sqrt(2 - 2 * cosine) or 1e-6

    def project(x: np.ndarray) -> np.ndarray:
        return x[:, : len(axes)] @ axes[: x.shape[1]]

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            width, order = batch.column(4).to_numpy(), np.zeros(len(batch), np.int64)
            for w in np.unique(width):
                rows = np.flatnonzero(width == w)
                x = batch.column(0).take(pa.array(rows)).flatten().to_numpy().reshape(-1, w)
                for axis in project(unit(x)).T[:3]:
                    order[rows] = order[rows] << 16 | np.clip(np.floor(axis / cell) + (1 << 15), 0, 65535).astype(np.int64)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(order, pa.int64())], [*batch.schema.names, "place"])

    kind_type = kinds.schema["label"].dataType.simpleString()
    placed = kinds.select("embedding", "label", "kind", "n", F.size("embedding").alias("width")).mapInArrow(
        locate, f"embedding array<double>, label {kind_type}, kind long, n long, width int, place long")
    placed = placed.repartitionByRange("label", "width", "place", "kind").sortWithinPartitions("label", "width", "place", "kind")

    def gather(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None

        def pack(part: pd.DataFrame) -> dict:
            x = unit(np.array(part["embedding"].tolist(), float))
            p = project(x)
            return {
                "block": part["kind"].iloc[0], "label": part["label"].iloc[0], "width": x.shape[1], "low": p.min(0), "high": p.max(0),
                "kinds": part["kind"].to_numpy("<i8").tobytes(), "n": part["n"].to_numpy("<i8").tobytes(), "x": x.tobytes(),
            }

        for batch in batches:
            held = batch if held is None else pd.concat([held, batch])
            groups = [g for _, g in held.groupby(["label", "width"], sort=False)]
            last = groups.pop()
            cut = len(last) // block * block if len(last) > block else 0
            ready = [g[i : i + block] for g in [*groups, last[:cut]] for i in range(0, len(g), block)]
            if ready:
                yield pd.DataFrame([pack(r) for r in ready])
            held = last[cut:]
        if held is not None and len(held):
            yield pd.DataFrame([pack(g) for _, part in held.groupby(["label", "width"], sort=False) for g in [part[i : i + block] for i in range(0, len(part), block)]])

    blocks = stored(
        placed.mapInPandas(gather, f"block long, label {kind_type}, width int, low array<double>, high array<double>, kinds binary, n binary, x binary"), "blocks")

    # Blocks meet through the cells their bounds cover on the first axis, then all bounds are checked.
    edge = lambda side, by: F.floor(F.col(side)[0] / cell) + by
    spans = blocks.select("block", "label", "width", "low", "high", F.explode(F.sequence(edge("low", 0), edge("high", 0))).alias("cell"))
    wide = blocks.select(*[F.col(c).alias(f"{c}2") for c in ("block", "label", "width", "low", "high")], F.explode(F.sequence(edge("low", -1), edge("high", 1))).alias("cell2"))
    gaps = F.zip_with(F.zip_with("low", "high2", lambda a, b: a - b), F.zip_with("low2", "high", lambda a, b: a - b), lambda a, b: F.greatest(a, b, F.lit(0.0)))
    near = F.aggregate(gaps, F.lit(0.0), lambda s, g: s + g * g) <= 2 - 2 * cosine + 1e-9
    met = spans.join(wide, (F.col("label") == F.col("label2")) & (F.col("width") == F.col("width2")) & (F.col("cell") == F.col("cell2")) & (F.col("block") <= F.col("block2")))
    pairs = met.where(near).select("block", "block2").distinct()
    load = blocks.select("block", "width", "kinds", "n", "x")
    both = pairs.join(load, "block").join(load.select(*[F.col(c).alias(f"{c}2") for c in ("block", "kinds", "n", "x")]), "block2")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["block", "block2", "width", "kinds", "n", "x", "kinds2", "n2", "x2"]
        for batch in batches:
            for i in range(len(batch)):
                one, two, width, *raw = (batch.column(names.index(c))[i].as_py() for c in names)
                kx, nx, x, ky, ny, y = (np.frombuffer(r, "<f8" if j % 3 == 2 else "<i8") for j, r in enumerate(raw))
                x, y = x.reshape(-1, width), y.reshape(-1, width)
                cx, cy, top = block_links(x, y, project(x), project(y), nx, ny, cosine, one == two)
                ids = kx if one == two else np.concatenate([kx, ky])
                links = cx if one == two else np.concatenate([cx, cy])
                yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(ids[top]), pa.array(links)], ["a", "b", "links"])

    order = ["block", "block2", "width", "kinds", "n", "x", "kinds2", "n2", "x2"]
    found = stored(both.select(*order).mapInArrow(compare, "a long, b long, links long").where("links > 0"), "vector-links")
    groups = connected_components(found.select("a", "b"))
    counts = found.groupBy("a").agg(F.sum("links").alias("links")).withColumnRenamed("a", "kind")
    totals = kinds.join(counts, "kind", "left").join(groups.withColumnRenamed("node", "kind"), "kind", "left").select(
        F.col("label").alias("l"), F.col("embedding").alias("e"), F.coalesce("component", "kind").alias("root"),
        (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("n_links"))
    same = fit.select("row_number", "label", "embedding").join(totals, (F.col("label") == F.col("l")) & (F.col("embedding") == F.col("e")))
    named = stored(
        rows.select("row_number", "vec_id").join(same.select("row_number", "root", "n_links"), "row_number", "left").select(
            "row_number", "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("root", F.col("row_number")).alias("root")),
        "linked-vectors")
    best = named.groupBy("root").agg(F.min(F.struct(F.col("vec_id").isNull(), "vec_id", "row_number")).alias("best"))
    return named.join(best, "root").select(
        "row_number", "vec_id", "n_links", F.col("best.vec_id").alias("component_id"), (F.col("row_number") == F.col("best.row_number")).alias("kept"))
