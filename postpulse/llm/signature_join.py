"""Near-duplicate texts by exact Jaccard similarity of word shingles, found with signature trees.

Texts meet where they can be similar: equal shingle sets are one *class*, and
classes are routed to groups that similar sets share.  Each group becomes a
signature tree: a leaf holds one set's bitmap, a parent the OR of its children's
bitmaps with the range of their sizes.  Two nodes are walked down together only
while the largest overlap that their bitmaps and sizes allow reaches the
threshold; what is left at the leaves is compared exactly, and only if the two
sets are not connected yet.  So a group of thousands of copies costs about one
comparison for each copy, not one for each pair.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.components import connected_components
from ..session import ensure_checkpoint_dir
from .shingles import mix, shingle_sets

#: Minimum values that must agree for two sets to share a group.
ROWS = 3
#: Chance that two sets exactly at the threshold share no group.
MISS = 1e-9
#: Sets that a task holds of one group; larger groups are dealt over tasks in blocks.
BLOCK = 512
#: Children of a tree node.
FANOUT = 8
#: Bits of the widest bitmap.  Larger sets fold into it: bounds get looser, results stay the same.
WIDEST = 1 << 16


def similar_text_classes(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, percent: int = 75
) -> DataFrame:
    """Group texts linked by a shingle Jaccard similarity of at least `percent` / 100.

    Returns one row per row of `docs`: (doc_id, n_shingles, component_id), where
    component_id is the smallest id reachable by links, itself included.  Texts
    of fewer than `words` words are one shingle.  Texts that are null or without
    words have no shingles and link with nothing.  Rows without an id keep a null
    component; rows that repeat an id count as one node.  Other columns of
    `docs` are not read.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    bands = math.ceil(math.log(MISS) / math.log(1 - (percent / 100) ** ROWS))
    texts = docs.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{text_col}`").alias("text"))
    sketches = texts.mapInPandas(
        lambda batches: _sketch(batches, words, bands),
        "id long, n_shingles long, shingles binary, routes array<long>",
    ).checkpoint()

    classes = (
        sketches.where("id is not null and n_shingles > 0")
        .groupBy("shingles")
        .agg(F.min("id").alias("id"), F.any_value("routes").alias("routes"))
    )
    routed = classes.select("id", F.explode("routes").alias("route"))
    shared = routed.groupBy("route").agg(
        F.count(F.lit(1)).alias("members"), F.min("id").alias("hub"), F.expr("bit_xor(xxhash64(id))").alias("who")
    )
    # Copies meet on most of their routes: groups with the same members are joined once.
    shared = shared.where("members > 1").groupBy("members", "hub", "who").agg(
        F.min("route").alias("route"), F.count(F.lit(1)).alias("times")
    )
    members = routed.join(shared.drop("who"), "route").checkpoint()
    sets = (
        texts.join(members.select("id").distinct(), "id", "left_semi")
        .mapInPandas(lambda batches: _sets(batches, words), "id long, hashes binary")
        .checkpoint()
    )

    # First every set meets only the hub that it shares most routes with ...
    near = members.where("id <> hub").groupBy("id", "hub").agg(F.sum("times").alias("times"))
    near = near.groupBy("id").agg(F.max_by("hub", F.struct("times", -F.col("hub"))).alias("hub"))
    hubs = near.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(1 << 20)))
    sizes = near.groupBy("hub").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("blocks"))
    hubs = hubs.join(sizes, "hub").withColumn("part", F.xxhash64("hub", F.expr("block % blocks")))
    first = hubs.select("part", "id").union(hubs.select("part", F.col("hub").alias("id")).distinct())
    links = _joined(first.withColumn("component", F.col("id")), sets, percent).checkpoint()
    known = links.groupBy("id").agg(F.min("component").alias("component"))

    # ... then the groups that are not connected by that are joined in full.
    placed = members.join(known, "id", "left").withColumn("component", F.coalesce("component", "id"))
    rest = _open_parts(placed.select("route", "id", "component"))
    known = connected_components(links.union(_joined(rest, sets, percent)))

    named = classes.select("shingles", F.col("id").alias("node")).join(known, "node", "left")
    named = named.select("shingles", F.coalesce("component", "node").alias("component"))
    return sketches.join(named, "shingles", "left").select(
        F.col("id").alias("doc_id"), "n_shingles", F.coalesce("component", "id").alias("component_id")
    )


def _open_parts(placed: DataFrame) -> DataFrame:
    """(part, id, component): what tasks compare so that every unconnected pair of a route meets.

    Routes with the same main component are one group.  Its members know each
    other, so a block of them only meets blocks of the other sets, which also
    meet among themselves.
    """
    counts = placed.groupBy("route", "component").agg(F.count(F.lit(1)).alias("n"))
    mains = counts.groupBy("route").agg(
        F.max_by("component", F.struct("n", -F.col("component"))).alias("main"),
        F.max("n").alias("most"),
        F.count(F.lit(1)).alias("components"),
    )
    rows = placed.join(mains.where("components > 1"), "route").select(
        F.when(F.col("most") > 1, F.xxhash64("main")).otherwise(F.col("route")).alias("group"),
        "id", "component", (F.col("component") != F.col("main")).alias("loose"),
    ).distinct()
    sizes = rows.groupBy("group").agg(
        F.ceil(F.count_if(~F.col("loose")) / BLOCK).alias("mains"), F.ceil(F.count_if("loose") / BLOCK).alias("others")
    )
    rows = rows.join(sizes, "group").withColumn(
        "own", F.pmod(F.xxhash64("id"), F.when(F.col("loose"), F.col("others")).otherwise(F.col("mains")))
    )
    mains, others = F.expr("sequence(0L, mains - 1)"), F.expr("sequence(0L, others - 1)")
    group, own = F.col("group"), F.col("own")
    with_main = F.transform(mains, lambda block: F.xxhash64(group, own, block))
    with_other = F.transform(
        F.filter(others, lambda block: block != own),
        lambda block: F.xxhash64(group, F.lit("others"), F.least(own, block), F.greatest(own, block)),
    )
    from_main = F.transform(others, lambda block: F.xxhash64(group, block, own))
    parts = F.when(F.col("loose"), F.concat(with_main, with_other)).otherwise(from_main)
    return rows.select(F.explode(parts).alias("part"), "id", "component")


def _sketch(batches: Iterator[pd.DataFrame], words: int, bands: int) -> Iterator[pd.DataFrame]:
    """Size, identity and routes of each text's set; a route is a band of ROWS equal minimum values."""
    from hashlib import blake2b

    factors = np.random.default_rng(11).integers(1, 2**32, (bands * ROWS, 1), dtype=np.uint32) | np.uint32(1)
    band = mix(np.arange(1, bands + 1, dtype=np.uint64))
    for batch in batches:
        rows = []
        for own in shingle_sets(batch["text"], words):
            if not len(own):
                rows.append((0, None, None))
                continue
            high = (own >> np.uint64(32)).astype(np.uint32)
            least = np.min([(factors * high[k : k + 8192]).min(1) for k in range(0, len(high), 8192)], axis=0)
            route = band.copy()
            for row in least.astype(np.uint64).reshape(bands, ROWS).T:
                route = mix(route ^ row)
            rows.append((len(own), blake2b(own, digest_size=16).digest(), route.view(np.int64)))
        out = pd.DataFrame(rows, columns=["n_shingles", "shingles", "routes"])
        out.insert(0, "id", batch["id"].array)
        yield out


def _sets(batches: Iterator[pd.DataFrame], words: int) -> Iterator[pd.DataFrame]:
    for batch in batches:
        hashes = [own.tobytes() for own in shingle_sets(batch["text"], words)]
        yield pd.DataFrame({"id": batch["id"].array, "hashes": hashes})


def _joined(groups: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """(id, component): components that a `part` of (part, id, component) links, each with the smallest it reaches."""
    rows = groups.join(sets, "id").repartition("part").sortWithinPartitions("part")
    return rows.select("part", "component", "hashes").mapInPandas(
        lambda batches: _join_parts(batches, percent), "id long, component long"
    )


def _join_parts(batches: Iterator[pd.DataFrame], percent: int) -> Iterator[pd.DataFrame]:
    held = None
    for batch in batches:
        held = batch if held is None else pd.concat([held, batch], ignore_index=True)
        cut = int(held["part"].searchsorted(held["part"].iloc[-1])) if len(held) else 0
        yield _links(held.iloc[:cut], percent)
        held = held.iloc[cut:]
    if held is not None:
        yield _links(held, percent)


def _links(rows: pd.DataFrame, percent: int) -> pd.DataFrame:
    part, component = rows["part"].to_numpy(), rows["component"].to_numpy()
    edges = np.flatnonzero(np.diff(part)) + 1
    found = [np.zeros((0, 2), dtype=np.int64)]
    hashes = rows["hashes"].array
    for low, high in zip([0, *edges], [*edges, len(part)]):
        if high - low > 1:
            sets = [np.frombuffer(h, dtype=np.uint64) for h in hashes[low:high]]
            found.append(tree_join(sets, component[low:high], percent))
    return pd.DataFrame(np.concatenate(found), columns=["id", "component"])


def similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether two sorted sets reach the Jaccard similarity, exactly."""
    if len(a) > len(b):
        a, b = b, a
    at = np.searchsorted(b, a)
    at[at == len(b)] = 0
    common = int(np.count_nonzero(b[at] == a))
    return 100 * common >= percent * (len(a) + len(b) - common)


def tree_join(sets: list[np.ndarray], component: np.ndarray, percent: int) -> np.ndarray:
    """Rows (component, smaller component) that connect all similar sets.

    `component` names what each set is known to be connected with; sets of one
    component are not compared again.
    """
    order = np.argsort([len(s) for s in sets], kind="stable")
    known, label = np.unique(component, return_inverse=True)
    label = label[order]
    sets = [sets[i] for i in order]
    first, second = _walk(_tree(sets), percent) if len(sets) > 2 else (np.array([0]), np.array([1]))
    by_first = np.argsort(first, kind="stable")
    first, second = first[by_first], second[by_first]
    starts = np.searchsorted(first, np.arange(len(sets) + 1))
    merged = np.arange(len(known))
    for i in range(len(sets)):
        others = second[starts[i] : starts[i + 1]]
        while len(others := others[label[others] != label[i]]):
            j, others = others[0], others[1:]
            if similar(sets[i], sets[j], percent):
                keep, drop = sorted((label[i], label[j]))
                label[label == drop] = keep
                merged[merged == drop] = keep
    # `known` is sorted, so the label kept is the smallest name.
    moved = merged != np.arange(len(known))
    return np.column_stack((known[moved], known[merged[moved]]))


def _tree(sets: list[np.ndarray]) -> list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Levels from the leaves up: bitmaps, smallest size, largest size, most elements that share a bit."""
    size = np.array([len(s) for s in sets])
    width = min(WIDEST, max(64, 1 << int(4 * size.max()).bit_length()))
    bits = np.zeros((len(sets), width // 8), dtype=np.uint8)
    for row, own in zip(bits, sets):
        flags = np.zeros(width, dtype=bool)
        flags[own & np.uint64(width - 1)] = True
        row[:] = np.packbits(flags)
    bits = bits.view(np.uint64)
    levels = [(bits, size, size, size - np.bitwise_count(bits).sum(1, dtype=np.int64))]
    while len(levels[-1][0]) > 1:
        bits, low, high, shared = levels[-1]
        at = np.arange(0, len(bits), FANOUT)
        levels.append(
            (
                np.bitwise_or.reduceat(bits, at),
                np.minimum.reduceat(low, at),
                np.maximum.reduceat(high, at),
                np.maximum.reduceat(shared, at),
            )
        )
    return levels


def _walk(levels: list, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of leaves that may be similar, from the root down.

    Elements common to two sets lie on common bits, and at most `shared` elements
    of a set lie on a bit that another one already holds; similar sets have at
    least percent / (100 + percent) of their summed sizes in common.
    """
    a = b = np.zeros(1, dtype=np.int64)
    for depth in range(len(levels) - 1, -1, -1):
        bits, low, high, shared = levels[depth]
        if depth < len(levels) - 1:
            step = np.arange(FANOUT)
            a, b = np.broadcast_arrays(
                a[:, None, None] * FANOUT + step[:, None], b[:, None, None] * FANOUT + step[None, :]
            )
            a, b = a.ravel(), b.ravel()
            inside = (a <= b if depth else a < b) & (b < len(bits))
            a, b = a[inside], b[inside]
        fits = (100 * high[a] >= percent * low[b]) & (100 * high[b] >= percent * low[a])
        a, b = a[fits], b[fits]
        most = np.zeros(len(a), dtype=np.int64)
        step = max(1, (1 << 21) // bits.shape[1])
        for k in range(0, len(a), step):
            both = bits[a[k : k + step]] & bits[b[k : k + step]]
            most[k : k + step] = np.bitwise_count(both).sum(1, dtype=np.int64)
        most = np.minimum(most + np.minimum(shared[a], shared[b]), np.minimum(high[a], high[b]))
        fits = (100 + percent) * most >= percent * (low[a] + low[b])
        a, b = a[fits], b[fits]
    return a, b
