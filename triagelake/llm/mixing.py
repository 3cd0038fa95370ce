"""Mix sources to target weights by entropy balancing, in DataFrame operations only.

Every document gets a rate, the copies that the mix takes of it, as close to 1
in relative entropy as the token constraints allow: the rates of a source's
documents, weighted by size, add up to the source's target.  The solution tilts
them exponentially by size, ``rate = min(cap, exp(tilt * size))``, with one tilt
for each source, the root of a convex dual that Newton steps find.  Steps run
over the counts of documents by source and size, not over the documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from triagelake.session import staged

#: Words: runs of characters other than blanks.
WORDS = r"[^\x20\x09-\x0D]+"
#: Documents that are rounded together; a larger source is rounded in several lots.
LOT = 1000
TOLERANCE = 1e-9
MOST_STEPS = 100
#: Single copies by which each source's sum is corrected after rounding.
CORRECTIONS = 2


def sized(documents: DataFrame) -> DataFrame:
    """``doc_id, source, size``: the number of words of each text, 0 for null."""
    return documents.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORDS)), F.lit(0)).cast("long").alias("size"))


def cyclic_weights(sources: DataFrame, cycle: int = 3) -> DataFrame:
    """Add ``weight``: 1 to ``cycle``, repeating over the sources by code point, null last.

    ``sources`` has one row for each source.  Their places come from sorted
    partitions and the partitions' sizes, so no task sees them all.
    """
    ordered = sources.withColumn("absent", F.col("source").isNull())
    ordered = ordered.repartitionByRange("absent", "source").sortWithinPartitions("absent", "source")
    place = staged(ordered.drop("absent").withColumn("place", F.monotonically_increasing_id()), "ordered-sources")
    part = F.shiftright("place", 33)
    parts = place.groupBy(part.alias("part")).agg(F.count(F.lit(1)).alias("n"))
    before = F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = parts.select("part", before.alias("before"))
    number = F.col("before") + F.col("place").bitwiseAND(F.lit((1 << 33) - 1))
    return place.withColumn("part", part).join(F.broadcast(starts), "part").select(
        *sources.columns, (number % cycle + 1).alias("weight")
    )


def capped_targets(sources: DataFrame, cap: float) -> DataFrame:
    """Add ``target`` to ``source, source_size, weight``: shares of the total size by weight.

    No target exceeds ``cap`` times its source's size; what that leaves over is
    shared by weight among the rest, again and again until none is above.
    """
    limit = F.col("source_size") * cap
    share = None
    while True:
        full = F.lit(False) if share is None else limit <= F.col("weight") * share
        sums = sources.agg(
            F.sum("source_size").alias("total"),
            F.sum(F.when(full, limit)).alias("taken"),
            F.sum(F.when(~full, F.col("weight"))).alias("weights"),
        ).first()
        if not sums.weights:
            return sources.withColumn("target", limit.cast("double"))
        last, share = share, ((sums.total or 0) - (sums.taken or 0)) / sums.weights
        if share == last:
            return sources.withColumn("target", F.least(limit, F.col("weight") * share).cast("double"))


def _tilts(counts: DataFrame, sources: DataFrame, cap: float) -> DataFrame:
    """``source_key, tilt`` by Newton steps, kept between bounds that close in on the root.

    The tilt is in units of the source's mean size.  A source at its cap has no
    finite tilt and gets null.
    """
    state = staged(
        sources.where((F.col("source_size") > 0) & (F.col("target") < F.col("source_size") * cap)).select(
            "source_key", "target", "unit", F.lit(0.0).alias("tilt"), F.lit(None).cast("double").alias("low"), F.lit(None).cast("double").alias("high")
        ),
        "tilts",
    )
    for _ in range(MOST_STEPS):
        x = F.col("size") / F.col("unit")
        rate = F.exp(F.least(F.col("tilt") * x, F.lit(700.0)))
        free = rate < cap
        sums = counts.join(state, "source_key").groupBy("source_key").agg(
            F.sum(F.col("n") * F.col("size") * F.least(rate, F.lit(float(cap)))).alias("reached"),
            F.sum(F.when(free, F.col("n") * F.col("size") * x * rate).otherwise(0.0)).alias("slope"),
        )
        gap = F.col("reached") - F.col("target")
        low = F.when(gap < 0, F.col("tilt")).otherwise(F.col("low"))
        high = F.when(gap > 0, F.col("tilt")).otherwise(F.col("high"))
        newton = F.when(F.col("slope") > 0, F.col("tilt") - gap / F.col("slope"))
        # Outside the bounds, halve them; where one is still open, double away from the other.
        inside = newton.isNotNull() & (F.coalesce(newton > F.col("low_"), F.lit(True))) & (F.coalesce(newton < F.col("high_"), F.lit(True)))
        halved = F.when(F.col("low_").isNull(), F.least(F.col("high_") * 2, F.lit(-1.0))).when(
            F.col("high_").isNull(), F.greatest(F.col("low_") * 2, F.lit(1.0))
        ).otherwise((F.col("low_") + F.col("high_")) / 2)
        done = F.abs(gap) <= F.col("target") * TOLERANCE
        state = staged(
            state.join(sums, "source_key")
            .withColumns({"low_": low, "high_": high})
            .withColumn("next", F.when(done, F.col("tilt")).when(inside, newton).otherwise(halved))
            .select("source_key", "target", "unit", F.col("next").alias("tilt"), F.col("low_").alias("low"), F.col("high_").alias("high"), done.alias("done")),
            "tilts",
        )
        if state.where("not done").isEmpty():
            break
        state = state.drop("done")
    return state.select("source_key", "tilt")


def mix(documents: DataFrame, cap: int = 3) -> DataFrame:
    """How many copies of each document the mix takes.

    Returns ``doc_id, size, source_size, target, copies`` for the documents of
    all sources, null being one of them; the mix is as large as the input.
    Rates become whole copies along the documents of a lot in order of size, so
    that a lot misses its sum by about one document at most; a few single
    copies then close most of each source's gap.  Reruns agree:
    lots and order depend on ``doc_id`` alone.  Texts without words take no
    part in the sums and are taken once.
    """
    return _copies(documents, cap).drop("source_key")


def _source_key() -> Column:
    """Null and any text get keys that differ."""
    return F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))


def _copies(documents: DataFrame, cap: int) -> DataFrame:
    rows = staged(sized(documents).withColumn("source_key", _source_key()), "sizes")
    counts = staged(rows.groupBy("source_key", "source", "size").agg(F.count(F.lit(1)).alias("n")), "size-counts")
    sums = counts.groupBy("source_key", "source").agg(F.sum(F.col("n") * F.col("size")).alias("source_size"), F.sum("n").alias("n"))
    targets = staged(capped_targets(staged(cyclic_weights(sums), "weights"), cap), "targets").withColumn("unit", F.col("source_size") / F.col("n"))
    tilts = _tilts(counts, targets, cap)
    plan = staged(
        targets.join(tilts, "source_key", "left").select(
            "source_key", "source_size", "target", "unit", "tilt", F.ceil(F.col("n") / LOT).alias("lots")
        ),
        "mix-plan",
    )
    rate = F.when(F.col("size") == 0, 1.0).otherwise(
        F.coalesce(F.least(F.lit(float(cap)), F.exp(F.least(F.col("tilt") * F.col("size") / F.col("unit"), F.lit(700.0)))), F.lit(float(cap)))
    )
    lot = F.pmod(F.xxhash64("doc_id"), F.col("lots"))
    lots = Window.partitionBy("source_key", "lot").orderBy("size", F.xxhash64("doc_id", F.lit(1)), "doc_id")
    # Each lot starts at a place of its own between two whole numbers, spread evenly over the source's lots.
    upto = F.sum("rate").over(lots.rowsBetween(Window.unboundedPreceding, 0)) + (F.col("lot") + 0.5) / F.col("lots")
    copies = F.floor(F.col("upto") + 1e-9) - F.floor(F.col("upto") - F.col("rate") + 1e-9)
    rounded = (
        rows.join(plan, "source_key")
        .select("doc_id", "size", "source_key", "source_size", "target", rate.alias("rate"), lot.alias("lot"), "lots")
        .withColumn("upto", upto)
        .withColumn("copies", F.least(F.when(F.col("size") == 0, F.lit(1)).otherwise(copies), F.lit(cap)).cast("long"))
        .select("doc_id", "size", "source_key", "source_size", "target", "copies")
    )
    for _ in range(CORRECTIONS):
        rounded = _corrected(staged(rounded, "copies"), cap)
    return rounded


def _corrected(rounded: DataFrame, cap: int) -> DataFrame:
    """Take one copy more or less of the document in each source that best closes its gap."""
    gaps = staged(
        rounded.groupBy("source_key").agg((F.first("target") - F.sum(F.col("copies") * F.col("size"))).alias("gap")), "gaps"
    )
    left = F.abs(F.abs("gap") - F.col("size"))
    movable = F.when(F.col("gap") > 0, F.col("copies") < cap).otherwise(F.col("copies") > 0)
    moves = (
        rounded.join(gaps, "source_key")
        .where(movable & (left < F.abs("gap")))
        .groupBy("source_key")
        .agg(F.min(F.struct(left.alias("left"), "doc_id", F.signum("gap").cast("long").alias("change"))).alias("best"))
        .select("source_key", "best.doc_id", "best.change")
    )
    moved = rounded.join(staged(moves, "moves"), ["source_key", "doc_id"], "left")
    return moved.withColumn("copies", F.col("copies") + F.coalesce("change", F.lit(0))).select(*rounded.columns)


def mixed_documents(documents: DataFrame, cap: int = 3) -> DataFrame:
    """The documents as the mix takes them, each as often as its copies say.

    Columns stay as they are.  Rows without a ``doc_id`` are left out of the mix.
    Rows that share an id are mixed one by one; which of them has which copies is left open
    within a source.
    """
    documents = documents.where("doc_id is not null")
    nth = F.row_number().over(Window.partitionBy("doc_id").orderBy("source_key")).alias("nth")
    copies = staged(_copies(documents, cap).select("doc_id", nth, "copies"), "copies")
    if copies.where("nth > 1").isEmpty():
        # Without shared ids, the texts are shuffled once and need no numbers.
        rows = documents.select(F.struct("*").alias("row"), "doc_id").join(copies.where("copies > 0").hint("merge"), "doc_id")
        return rows.select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")
    taken = copies.where("copies > 0").select("doc_id", "nth", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))
    rows = documents.select(F.struct("*").alias("row"), "doc_id", _source_key().alias("source_key")).select("row", "doc_id", nth)
    return rows.join(taken, ["doc_id", "nth"]).select("row.*")
