"""Mix sources to target weights by Sainte-Lague apportionment of equal blocks of words."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir

#: Words in a block, the unit that sources are given.
BLOCK = 64
#: How often the mix may take one word.
REPEATS = 3
#: Parts of a source's line of documents, to add up sizes in many tasks.
STRETCHES = 4096
#: Factors tried at once in the search for quotas, and how often that narrows them down.
STEPS = 64
SEARCHES = 3

_WORD = r"[^\x20\x09-\x0D]+"


def cyclic_weights(docs: DataFrame, weights: Sequence[float], source_col: str = "source") -> DataFrame:
    """(source, weight): the weights in turn for the sources by code point, null last."""
    sources = docs.select(F.col(f"`{source_col}`").alias("source")).distinct()
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    cycle = F.array(*(F.lit(float(w)) for w in weights))
    return sources.withColumn("weight", F.get(cycle, place % len(weights)))


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    shards: int = 16,
    seed: int = 0,
    id_col: str = "doc_id",
    source_col: str = "source",
    text_col: str = "text",
) -> DataFrame:
    """Decide how many words of each document a mix takes; the mix is as large as `docs`.

    `weights` is (source, weight), a null source included.  Returns one row per
    row of `docs`: (doc_id, size, source_size, target, taken, shard).  Sizes are
    in words; a null text has none.  A source's target is its share by weight, at
    most REPEATS times its size, with the rest shared again by weight.

    Targets become whole blocks: quotas for each of the shards, by highest
    quotients.  A source's documents lie on a line in seeded order, which cuts it
    into blocks, and each shard takes the next ones up to its quota, from the
    start again after the end.  So at most one document of a source is taken in
    part, and words repeat only after all others are in.  `shard` is the one that
    a document starts in, null if nothing is taken.  The same rows and seed give
    the same mix, however they are partitioned.  Sources without a weight get
    nothing.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    sized = docs.select(
        F.col(f"`{id_col}`").alias("doc_id"),
        F.col(f"`{source_col}`").alias("source"),
        F.coalesce(F.regexp_count(F.col(f"`{text_col}`"), F.lit(_WORD)), F.lit(0)).cast("long").alias("size"),
    )
    sized = sized.withColumn("place", F.xxhash64("doc_id", F.lit(seed)))
    sized = sized.withColumn("stretch", F.pmod("place", F.lit(STRETCHES))).checkpoint()
    stretches = sized.groupBy("source", "stretch").agg(F.sum("size").alias("words")).checkpoint()
    targets = _targets(stretches.groupBy("source").agg(F.sum("words").alias("source_size")), weights).checkpoint()
    given = targets.join(
        block_quotas(targets, shards), F.expr("source <=> quota_source"), "left"
    ).select("source", "source_size", "target", "ends")

    before = Window.partitionBy("source").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    starts = stretches.select("source", "stretch", F.coalesce(F.sum("words").over(before), F.lit(0)).alias("from"))
    starts = starts.alias("s").join(given.alias("g"), F.expr("s.source <=> g.source")).select("s.*", "source_size", "target", "ends")
    inside = Window.partitionBy("source", "stretch").orderBy("place", "doc_id", "size")
    lined = sized.withColumn("upto", F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, 0)))
    lined = lined.alias("d").join(starts.alias("s"), F.expr("d.source <=> s.source AND d.stretch = s.stretch"))
    lined = lined.select("doc_id", "size", "source_size", "target", "ends", (F.col("from") + F.col("upto") - F.col("size")).alias("at"))

    words = F.coalesce(F.element_at("ends", -1), F.lit(0)) * BLOCK
    taken = sum(
        F.greatest(F.lit(0), F.least("size", words - F.col("source_size") * k - F.col("at"))) for k in range(REPEATS)
    )
    return lined.withColumn("taken", taken.cast("long")).select(
        "doc_id", "size", "source_size", "target", "taken",
        F.when(F.col("taken") > 0, F.size(F.filter("ends", lambda end: end * BLOCK <= F.col("at")))).alias("shard"),
    )


def _targets(sizes: DataFrame, weights: DataFrame) -> DataFrame:
    """Share the total by weight, each source up to REPEATS times its size.

    Sources fill up in order of that limit by weight.  The level is the words for
    a weight of 1 at which those not yet full take exactly what is left.
    """
    rows = sizes.alias("s").join(weights.alias("w"), F.expr("s.source <=> w.source"), "left")
    rows = rows.select("s.*", F.coalesce(F.col("weight").cast("double"), F.lit(0.0)).alias("weight"))
    rows = rows.withColumn("most", (F.col("source_size") * REPEATS).cast("double"))
    rows = rows.withColumn("full_at", F.when(F.col("weight") > 0, F.col("most") / F.col("weight")))
    order = Window.orderBy(F.col("full_at").asc_nulls_last(), F.col("source").asc_nulls_last())
    total = F.sum("source_size").over(Window.partitionBy())
    full = F.coalesce(F.sum("most").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    left = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    level = F.when((F.col("weight") > 0) & (left > 0), (total - full) / F.nullif(left, F.lit(0.0)))
    rows = rows.withColumn("level", level)
    level = F.max(F.when(F.col("level") <= F.col("full_at") * (1 + 1e-12), F.col("level"))).over(Window.partitionBy())
    even = F.least("most", F.col("weight") * F.coalesce(level, F.col("full_at"), F.lit(0.0)))
    return rows.select("source", "source_size", even.alias("target"))


def block_quotas(targets: DataFrame, shards: int) -> DataFrame:
    """(quota_source, ends): blocks of each source up to the end of each shard.

    Seats go to the highest quotients target / (2 k + 1).  Later shards only add
    seats, so differences are shard quotas.

    Seats by highest quotients are a source's exact share times some factor,
    rounded, and the factor is the same for all sources.  It is searched for all
    shards at once, until rounding gives nearly all seats.  Only the sources'
    seats between the last two factors are ranked by quotient.
    """
    total = F.sum("target").over(Window.partitionBy())
    rows = targets.where("target > 0").select("source", (F.col("target") / total).alias("share"), F.round(total / BLOCK).cast("long").alias("all"))
    rows = rows.withColumn("shard", F.explode(F.sequence(F.lit(1), F.lit(shards))))
    rows = rows.withColumn("seats", F.expr(f"`all` * shard div {shards}")).drop("all").checkpoint()

    def given(factor: str) -> Column:
        return F.floor(F.col("seats") * F.col("share") * F.col(factor) + 0.5)

    # Rounding moves each source by half a seat at most, which bounds the factor.
    slack = (F.count(F.lit(1)) / 2 + 1) / F.greatest("seats", F.lit(1))
    factors = rows.groupBy("shard", "seats").agg(F.greatest(F.lit(0.0), 1 - slack).alias("low"), (1 + slack).alias("high"))
    for _ in range(SEARCHES):
        step = F.explode(F.sequence(F.lit(0), F.lit(STEPS))).alias("step")
        tried = factors.select("shard", (F.col("low") + (F.col("high") - F.col("low")) * F.col("step") / STEPS).alias("factor"), step)
        found = rows.join(F.broadcast(tried), "shard").groupBy("shard", "seats", "factor").agg(F.sum(given("factor")).alias("sum"))
        factors = found.groupBy("shard", "seats").agg(
            F.max(F.when(F.col("sum") <= F.col("seats"), F.col("factor"))).alias("low"),
            F.min(F.when(F.col("sum") >= F.col("seats"), F.col("factor"))).alias("high"),
        ).checkpoint()

    rows = rows.join(F.broadcast(factors.drop("seats")), "shard").withColumn("base", given("low")).withColumn("most", given("high"))
    left = rows.groupBy("shard").agg((F.first("seats") - F.sum("base")).alias("open"))
    seat = F.explode(F.sequence(F.col("base"), F.col("most") - 1)).alias("seat")
    near = rows.where("most > base").select("source", "shard", "share", seat)
    ranked = Window.partitionBy("shard").orderBy(F.desc(F.col("share") / (2 * F.col("seat") + 1)), F.col("source").asc_nulls_last())
    won = near.withColumn("place", F.row_number().over(ranked)).join(F.broadcast(left), "shard").where("place <= open")
    seats = rows.select("source", "shard", F.col("base").alias("n")).union(won.select("source", "shard", F.lit(1).cast("long")))
    ends = seats.groupBy("source", "shard").agg(F.sum("n").alias("end"))
    return ends.groupBy(F.col("source").alias("quota_source")).agg(
        F.transform(F.sort_array(F.collect_list(F.struct("shard", "end"))), lambda x: x["end"]).alias("ends")
    )


def take_mixed(docs: DataFrame, mixed: DataFrame, id_col: str = "doc_id", source_col: str = "source") -> DataFrame:
    """The rows of `docs` as often as the mix takes them, whole.

    Where the mix takes part of a document, either other documents of its source
    stand in for that part, or it is taken whole and others go for the rest of it,
    whichever brings the source nearer to its words in the mix.

    `mixed` is the mix of the same `docs`.  Rows that repeat an id are taken
    together, as often as the mix takes all of them on average, rounded up.  Rows
    without an id cannot be told apart and are kept once each.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    # One row per id, so that no join multiplies rows.
    sources = docs.groupBy(F.col(f"`{id_col}`").alias("doc_id")).agg(F.min(f"`{source_col}`").alias("source"))
    mixed = mixed.groupBy("doc_id").agg(
        F.max("size").alias("size"), F.ceil(F.sum("taken") / F.greatest(F.sum("size"), F.lit(1)) * F.max("size")).alias("taken")
    )
    rows = mixed.join(sources, "doc_id").select(
        "doc_id", "source", "size",
        F.floor(F.col("taken") / F.greatest("size", F.lit(1))).alias("copies"),
        (F.col("taken") % F.greatest("size", F.lit(1))).alias("part"),
    ).checkpoint()
    times = rows.join(_exchanged(rows), "doc_id", "left")
    times = times.select(
        F.col("doc_id").alias("_id"), (F.col("copies") + F.coalesce("change", F.lit(0))).cast("int").alias("_copies")
    ).where("_copies > 0")
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("_row"), F.col(f"`{id_col}`").alias("_key"))
    rows = rows.join(times, F.col("_key") == F.col("_id"), "left")
    copies = F.when(F.col("_key").isNull(), 1).otherwise(F.coalesce("_copies", F.lit(0)))
    return rows.select("_row", F.explode(F.array_repeat(F.lit(0), copies.cast("int")))).select("_row.*")


def _exchanged(rows: DataFrame) -> DataFrame:
    """(doc_id, change): documents to take once more or once less, so that none is taken in part.

    `need` is how many words others must add (change 1) or give up (change -1).
    Those that fit are moved in seeded order while they stay within it, and then
    the one that comes nearest to what is left.
    """
    cut = rows.where("part > 0").select(F.col("source").alias("of"), F.col("doc_id").alias("cut_id"), "size", "part", F.col("copies").alias("passes"))
    sides = F.array(
        F.struct(F.lit(1).alias("change"), F.col("part").alias("need")),
        F.struct(F.lit(-1).alias("change"), (F.col("size") - F.col("part")).alias("need")),
    )
    sides = cut.select("of", "cut_id", "passes", F.explode(sides).alias("side")).select("of", "cut_id", "passes", "side.*")
    free = rows.where("part = 0 AND size > 0").join(
        F.broadcast(sides), F.expr("source <=> of AND copies = passes + IF(change = 1, 0, 1)")
    )
    free = free.withColumn("place", F.xxhash64("doc_id")).withColumn("stretch", F.pmod("place", F.lit(STRETCHES)))
    free = free.select("doc_id", "cut_id", "change", "need", "size", "place", "stretch", F.when(F.col("size") <= F.col("need"), F.col("size")).otherwise(0).alias("fits"))

    keys = ["cut_id", "change", "stretch"]
    before = Window.partitionBy("cut_id", "change").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    starts = free.groupBy(*keys).agg(F.sum("fits").alias("words"))
    starts = starts.select(*keys, F.coalesce(F.sum("words").over(before), F.lit(0)).alias("from"))
    inside = Window.partitionBy(*keys).orderBy("place", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    free = free.withColumn("upto", F.sum("fits").over(inside)).join(starts, keys)
    free = free.withColumn("moved", (F.col("fits") > 0) & (F.col("from") + F.col("upto") <= F.col("need"))).checkpoint()

    done = free.where("moved").groupBy("cut_id", "change").agg(F.sum("size").alias("words"))
    sides = sides.join(done, ["cut_id", "change"], "left")
    sides = sides.select("cut_id", "change", (F.col("need") - F.coalesce("words", F.lit(0))).alias("gap"))
    rest = free.where("NOT moved").join(F.broadcast(sides), ["cut_id", "change"])
    rest = rest.select("cut_id", "change", "gap", F.abs(F.col("size") - F.col("gap")).alias("off"), "doc_id").where("off < gap")
    last = rest.groupBy("cut_id", "change").agg(F.min(F.struct("off", "doc_id")).alias("last"))
    sides = sides.join(last, ["cut_id", "change"], "left")
    off = F.coalesce("last.off", "gap")
    best = sides.groupBy("cut_id").agg(F.min(F.struct(off.alias("off"), (-F.col("change")).alias("back"), F.col("last.doc_id").alias("last_id"))).alias("b"))
    best = best.select("cut_id", (-F.col("b.back")).alias("change"), "b.last_id").checkpoint()

    moved = free.where("moved").join(F.broadcast(best), ["cut_id", "change"]).select("doc_id", "change")
    single = best.where("last_id IS NOT NULL").select(F.col("last_id").alias("doc_id"), "change")
    whole = best.where("change = -1").select(F.col("cut_id").alias("doc_id"), F.lit(1).alias("change"))
    return moved.union(single).union(whole)
