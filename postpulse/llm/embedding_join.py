"""Near-duplicate embeddings by cosine, from int8 tile products with proven error bounds.

Vectors are dealt into tiles, and every pair of tiles is one matrix product of
int8 values.  Each vector carries the exact length of what its quantisation
lost, which bounds how far any product can be off; only pairs that could reach
the threshold within that bound are computed again in double precision.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.components import connected_components
from ..session import ensure_checkpoint_dir

#: Vectors in a tile; a task holds two tiles.
TILE = 8192
#: Rows of the left tile multiplied at a time, and pairs computed again at a time.
STRIP = 1024
#: Covers rounding in the bounds themselves.
SLACK = 1e-9


def similar_vectors(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", threshold: float = 0.95
) -> DataFrame:
    """Link vectors whose cosine is at least `threshold`, and group them by links.

    Returns one row per row of `vectors`: (vec_id, n_links, component_id, kept).
    n_links counts the other vectors linked directly, component_id is the
    smallest id reachable by links, and kept marks that smallest one.  Vectors
    that are null, empty, zero, or hold a null, NaN or infinite component link
    with nothing; so do vectors of different lengths.  Rows that repeat an id
    share one result, which counts the links of all of them; rows without an id
    get no component and are not kept.  Other columns are not read.

    The work grows with the square of the number of vectors, spread evenly over
    tile pairs; no pair of vectors leaves a task, only counts and a spanning
    forest do.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    rows = vectors.select(
        F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{vector_col}`").cast("array<double>").alias("v")
    )
    norm = F.expr("aggregate(v, 0D, (s, x) -> s + x * x)")
    usable = rows.where(F.col("id").isNotNull() & (norm > 0) & (norm < math.inf))
    tiles = max(1, math.ceil(usable.count() / TILE))
    dealt = usable.withColumn("tile", F.pmod(F.xxhash64("id"), F.lit(tiles))).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.lit(tiles - 1)))
    )
    found = (
        dealt.groupBy(F.size("v").alias("n"), F.least("tile", "other").alias("i"), F.greatest("tile", "other").alias("j"))
        .applyInPandas(lambda key, rows: _tile_pair(key, rows, threshold), "id long, root long, links long")
        .checkpoint()
    )
    counts = found.groupBy("id").agg(F.sum("links").alias("links"))
    known = connected_components(found.select("id", "root")).withColumnRenamed("node", "id")
    return (
        rows.select("id")
        .join(counts, "id", "left")
        .join(known, "id", "left")
        .select(
            F.col("id").alias("vec_id"),
            F.coalesce("links", F.lit(0)).alias("n_links"),
            F.coalesce("component", "id").alias("component_id"),
            F.coalesce(F.col("id") == F.coalesce("component", "id"), F.lit(False)).alias("kept"),
        )
    )


def quantise(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Int8 values, their scale, and an upper bound of the length of what is lost, for each row."""
    scale = np.abs(unit).max(1) / 127
    values = np.rint(unit / scale[:, None]).astype(np.int8)
    lost = np.linalg.norm(unit - values * scale[:, None], axis=1) + SLACK
    return values, scale, lost


def similar_pairs(a: np.ndarray, b: np.ndarray, threshold: float):
    """Yield (rows of a, rows of b) whose cosine reaches `threshold`, a strip of `a` at a time."""
    norm_a, norm_b = np.linalg.norm(a, axis=1), np.linalg.norm(b, axis=1)
    values_a, scale_a, lost_a = quantise(a / norm_a[:, None])
    values_b, scale_b, lost_b = quantise(b / norm_b[:, None])
    # Sums of products of int8 values are whole numbers, exact in a float of enough digits.
    exact = np.float32 if a.shape[1] * 127 * 127 < 2**24 else np.float64
    right = values_b.astype(exact).T
    for low in range(0, len(a), STRIP):
        rows = slice(low, low + STRIP)
        # |u.v - u'.v'| <= lost_u + lost_v + lost_u * lost_v for unit vectors u, v and their int8 forms.
        least = threshold - lost_a[rows] - lost_b.max() * (1 + lost_a[rows])
        least = np.where(least > 0, least / (scale_a[rows] * scale_b.max()), -np.inf)
        products = values_a[rows].astype(exact) @ right
        i, j = np.nonzero(products >= np.nextafter(least.astype(exact), -np.inf, dtype=exact)[:, None])
        near = products[i, j].astype(np.float64) * scale_a[low + i] * scale_b[j]
        open_ = near + lost_a[low + i] + lost_b[j] * (1 + lost_a[low + i]) >= threshold
        i, j = i[open_] + low, j[open_]
        for k in range(0, len(i), STRIP * 32):
            p, q = i[k : k + STRIP * 32], j[k : k + STRIP * 32]
            cosine = np.einsum("ij,ij->i", a[p], b[q]) / (norm_a[p] * norm_b[q])
            yield p[cosine >= threshold], q[cosine >= threshold]


def _tile_pair(key: tuple, rows: pd.DataFrame, threshold: float) -> pd.DataFrame:
    _, first, second = key
    ids, tile = rows["id"].to_numpy(), rows["tile"].to_numpy()
    v = np.stack(rows["v"].to_numpy())
    left, right = np.flatnonzero(tile == first), np.flatnonzero(tile == second)
    links, label = np.zeros(len(ids), dtype=np.int64), np.arange(len(ids))
    if len(left) and len(right):
        for i, j in similar_pairs(v[left], v[right], threshold):
            i, j = left[i], right[j]
            i, j = (i[i != j], j[i != j]) if first == second else (i, j)
            links += np.bincount(i, minlength=len(ids))
            if first != second:
                links += np.bincount(j, minlength=len(ids))
            edges = np.flatnonzero(np.diff(i, prepend=-1))
            for low, high in zip(edges, [*edges[1:], len(i)]):
                joined = np.unique(label[np.append(j[low:high], i[low])])
                if len(joined) > 1:
                    label[np.isin(label, joined)] = joined[0]
    linked = links > 0
    return pd.DataFrame({"id": ids[linked], "root": ids[label[linked]], "links": links[linked]})
