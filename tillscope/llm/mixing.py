"""Mixing sources to target weights: whole epochs first, then a weighted sample of documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Quality weights stay between this and 1, which bounds how unevenly keys spread.
LEAST_QUALITY = 0.25
_MOST_BROADCAST = 100_000
#: Columns that :func:`mix_sources` makes on its way.
_OWN = ("mix", "mix_plan", "mix_source", "part", "own", "of", "at", "offset", "number")


def word_count(text: Column) -> Column:
    """Words between white space (space and 0x09-0x0D); 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def prose_likeness(text: Column, size: Column) -> Column:
    """A quality weight from 0 to 1: how near the mean word is to the six bytes usual in prose."""
    mean = (F.octet_length(text) / F.greatest(size, F.lit(1))) / 6
    return F.coalesce(F.least(mean, 1 / F.greatest(mean, F.lit(1e-6))), F.lit(0.0))


def _keyed(docs: DataFrame, doc_id: str, text: str, source: str, seed: int) -> DataFrame:
    """``docs`` with a struct column ``mix``: source, size and the exponential key that orders its source.

    The key is an exponential draw divided by the quality weight, so that
    ascending keys are a weighted sample without replacement.  The draw is a
    hash of id and text, so reruns agree; repeated rows share their key and are
    told apart only where a source's budget runs out among them.
    """
    size = word_count(F.col(text))
    draw = (F.shiftrightunsigned(F.xxhash64(F.col(doc_id), F.col(text), F.lit(seed)), 11) + 0.5) / float(1 << 53)
    sized = docs.withColumn("mix", F.struct(F.col(source).alias("source"), size.alias("size"), draw.alias("draw")))
    quality = F.greatest(prose_likeness(F.col(text), F.col("mix.size")), F.lit(LEAST_QUALITY))
    return sized.withColumn("mix", F.col("mix").withField("key", -F.log("mix.draw") / quality).dropFields("draw"))


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """(source, source_size, target) for a table (source, source_size) with one row per source.

    Sources in code-point order, null last, take the weights in turn.  Together
    they get ``share`` of all sizes; no target exceeds ``most`` times its
    source's size, and what a source can't take goes to the others by weight.

    In ascending order of limit / weight, a source is at its limit exactly if its
    part of what the earlier ones leave would reach the limit.
    """
    every = Window.partitionBy()
    turn = F.array(*[F.lit(float(w)) for w in weights])
    place = F.row_number().over(every.orderBy(F.col("source").asc_nulls_last())) - 1
    rows = sizes.withColumn("weight", F.get(turn, place % len(weights))).withColumn("limit", F.col("source_size") * F.lit(float(most)))
    order = every.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    earlier = F.coalesce(F.sum("limit").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    later = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    goal = F.sum("source_size").over(every) * F.lit(float(share))
    full = (goal - earlier) * F.col("weight") / later >= F.col("limit")
    rows = rows.withColumn("goal", goal).withColumn("full", full)
    left = F.col("goal") - F.coalesce(F.sum(F.when(F.col("full"), F.col("limit"))).over(every), F.lit(0.0))
    level = left / F.sum(F.when(~F.col("full"), F.col("weight"))).over(every)
    return rows.select(
        "source", "source_size", F.when(F.col("full"), F.col("limit")).otherwise(level * F.col("weight")).alias("target")
    )


def _join_sources(rows: DataFrame, sources: DataFrame, how: str = "inner") -> DataFrame:
    """Add the columns of a table with one row per source; it is broadcast only if it is small."""
    other = sources.withColumnRenamed("source", "mix_source")
    if other.limit(_MOST_BROADCAST + 1).count() <= _MOST_BROADCAST:
        other = F.broadcast(other)
    return rows.join(other, F.col("mix.source").eqNullSafe(F.col("mix_source")), how).drop("mix_source")


def _range(ranges: Column) -> Column:
    """The range of the key among ``ranges``, in ascending order and of like sizes."""
    return F.floor((1 - F.exp(-F.col("mix.key") * LEAST_QUALITY)) * ranges)


def _plan(keyed: DataFrame, **targets) -> DataFrame:
    """One row per source: its target, its epochs, and how far its documents are taken once more.

    That is the range and key at which the budget runs out, the number of rows
    with this key, and how many of them are taken.  Sizes are summed by ranges of the
    key, so that no source, however large, is sorted in one task: only the distinct
    keys of the range in which its budget runs out are.
    """
    totals = keyed.groupBy("mix.source").agg(F.sum("mix.size").alias("source_size"), F.count(F.lit(1)).alias("n")).checkpoint()
    goals = source_targets(totals.select("source", "source_size"), **targets)
    epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    rest = F.col("target") - F.col("epochs") * F.col("source_size")
    goals = goals.select(F.struct("source").alias("mix"), "source_size", "target", epochs.alias("epochs")).withColumn("rest", rest)
    counts = totals.select("source", F.ceil(F.sqrt("n")).alias("ranges"))
    plan = _join_sources(goals, counts).select("mix.source", "source_size", "target", "epochs", "rest", "ranges").checkpoint()

    ranged = _join_sources(keyed, plan.select("source", "rest", "ranges")).withColumn("range", _range(F.col("ranges")))
    sums = ranged.groupBy("mix.source", "rest", "range").agg(F.sum("mix.size").alias("size"))
    upto = F.sum("size").over(Window.partitionBy("source").orderBy("range"))
    crossed = (
        sums.withColumn("before", upto - F.col("size"))
        .where("before < rest and rest <= before + size")
        .select("source", F.col("range").alias("last_range"), "before")
        .checkpoint()
    )
    inside = _join_sources(ranged, crossed).where("range = last_range")
    by_key = inside.groupBy("mix.source", "mix.key", "last_range", "before", "rest")
    by_key = by_key.agg(F.sum("mix.size").alias("size"), F.count(F.lit(1)).alias("last_rows")).where("size > 0")
    earlier = Window.partitionBy("source").orderBy("key").rowsBetween(Window.unboundedPreceding, -1)
    left = F.col("rest") - F.col("before") - F.coalesce(F.sum("size").over(earlier), F.lit(0))
    cut = by_key.withColumn("left", left).where("left > 0 and left <= size").select(
        "source",
        "last_range",
        F.col("key").alias("last_key"),
        "last_rows",
        F.round(F.col("left") / F.col("size") * F.col("last_rows")).cast("long").alias("last_taken"),
    )
    with_cut = _join_sources(plan.withColumn("mix", F.struct("source")), cut, "left")
    return with_cut.select(
        "source", "source_size", "target", "epochs", "ranges", "last_range", "last_key", "last_rows", "last_taken"
    ).checkpoint()


def _numbered(rows: DataFrame) -> DataFrame:
    """``rows`` with a column ``number``, from 1 within each source, counted per partition and then over partitions."""
    parts = rows.withColumn("part", F.spark_partition_id()).checkpoint()
    counts = parts.groupBy("mix.source", "part").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(F.col("source").alias("of"), F.col("part").alias("at"), F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset"))
    own = F.row_number().over(Window.partitionBy("mix.source", "part").orderBy("mix.key"))
    joined = parts.withColumn("own", own).join(offsets, (F.col("part") == F.col("at")) & F.col("mix.source").eqNullSafe(F.col("of")))
    return joined.withColumn("number", F.col("own") + F.col("offset")).drop("part", "own", "of", "at", "offset")


def mix_sources(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source", seed: int = 0, **targets
) -> DataFrame:
    """``docs`` with a struct column ``mix``: source, size, key, source_size, target and copies.

    ``copies`` says how often the mix takes the document (0 to 2 by default).
    ``targets`` are the arguments of :func:`source_targets`.  Each source gets as
    many whole epochs as fit in its target; for the rest its documents are
    taken once more in ascending order of their exponential keys, until their
    summed sizes come nearest to the target.  A null source is a source and a null
    text has size 0.  Repeated rows (same id and text) count one by one, so the
    mix may take some of them once more than others.  Input columns named like those that this
    function makes (``_OWN``) are dropped; put rows into a struct to keep all of them.
    """
    keyed = _keyed(docs.drop(*_OWN), doc_id, text, source, seed)
    plan = _plan(keyed.select("mix").checkpoint(), **targets)
    packed = plan.select("source", F.struct(*[c for c in plan.columns if c != "source"]).alias("mix_plan"))
    joined = _join_sources(keyed, packed)
    p, at = F.col("mix_plan"), _range(F.col("mix_plan.ranges"))
    last = F.coalesce((at == p["last_range"]) & (F.col("mix.key") == p["last_key"]), F.lit(False))
    before = (at < p["last_range"]) | ((at == p["last_range"]) & (F.col("mix.key") < p["last_key"]))

    def with_copies(rows: DataFrame, again: Column) -> DataFrame:
        copies = (p["epochs"] + F.coalesce(again, F.lit(False)).cast("int")).cast("int")
        chosen = F.struct("mix.*", p["source_size"].alias("source_size"), p["target"].alias("target"), copies.alias("copies"))
        return rows.withColumn("mix", chosen).drop("mix_plan", "number")

    if plan.where("last_taken > 0 and last_taken < last_rows").isEmpty():
        return with_copies(joined, before | (last & (p["last_taken"] > 0)))
    others = with_copies(joined.where(~last), before)
    return others.unionByName(with_copies(_numbered(joined.where(last)), F.col("number") <= p["last_taken"]))
