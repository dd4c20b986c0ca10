"""Mix documents of many sources towards target weights with a low-discrepancy schedule.

The mix is a sequence of slots. Slot i looks up the golden-ratio point frac((i + 1/2) * phi) in the
cumulative target shares, which spreads each source evenly over the sequence without randomness.
Every slot carries the same number of words, so what a source gives is its number of slots times that.
The slots of a source are ranked; its documents, in hashed order and repeated as often as its slots
ask, are cut into as many blocks; the k-th slot reads the k-th block. The number of slots is fixed, so
blocks grow with the corpus and the schedule does not.

Positions of documents inside a source are running sums in two steps (over hash buckets, then inside
a bucket), so a source that holds most rows is still spread over all tasks.

Targets: each source gets its weight's share of all words, at most ``max_repeats`` times its own
size; what is cut off goes to the other sources by weight.

Defined cases: a null text has size 0; documents of size 0 are never taken; a null source is a
source of its own, sorted last; a source too small for a slot gives its target after the last one; equal rows
are separate documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fadewatch.llm.tables import stored

GOLDEN_RATIO = 0.6180339887498949
SLOTS, BUCKETS = 1 << 17, 1 << 12
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sources: DataFrame, weights: tuple[int, ...], max_repeats: int) -> DataFrame:
    """Targets by water filling: sources are capped in the order in which a rising level per weight reaches them.

    sources has one row per source: source and source_size. Adds source_no, weight and target.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("source_no") % len(weights) + 1).cast("int"))
    known = sources.withColumn("source_no", F.row_number().over(by_name) - 1).withColumn("weight", weight)
    cap = F.col("source_size") * max_repeats
    rising = Window.orderBy((cap / F.col("weight")), "source_no")
    everything = Window.partitionBy()
    levels = known.withColumns({
        "left": F.sum("source_size").over(everything) - F.sum(cap).over(rising) + cap,
        "weights_left": F.sum("weight").over(everything) - F.sum("weight").over(rising) + F.col("weight"),
    })
    level = F.max(F.col("left") / F.col("weights_left")).over(everything)
    target = F.least(cap.cast("double"), F.col("weight") * level)
    return levels.withColumn("target", target).select("source", "source_no", "weight", "source_size", "target")


def slot_schedule(targets: DataFrame, slots: int) -> DataFrame:
    """Per slot: slot, source_no and slot_rank, its rank among the slots of its source."""
    upto = Window.orderBy("source_no")
    share = F.col("target") / F.sum("target").over(Window.partitionBy())
    ends = targets.where("target > 0").withColumn("upper", F.sum(share).over(upto)).withColumn("lower", F.col("upper") - share)
    last = F.when(F.lead("source_no").over(upto).isNull(), 2.0).otherwise(F.col("upper"))

    def cell(at: Column) -> Column:
        return F.least(F.floor(at * slots), F.lit(slots - 1))

    ends = ends.withColumn("lower", F.coalesce(F.lag("upper").over(upto), F.lit(0.0))).withColumn("upper", last)
    cells = ends.withColumn("cell", F.explode(F.sequence(cell(F.col("lower")), cell(F.least("upper", F.lit(1.0))))))
    point = (F.col("id") + 0.5) * GOLDEN_RATIO % 1.0
    points = targets.sparkSession.range(slots).select(F.col("id").alias("slot"), point.alias("point"))
    points = points.withColumn("cell", cell(F.col("point")))
    chosen = points.join(cells, "cell").where("point >= lower and point < upper")
    rank = F.row_number().over(Window.partitionBy("source_no").orderBy("slot")) - 1
    return chosen.select("slot", "source_no", rank.cast("long").alias("slot_rank"))


def _in_order(docs: DataFrame, seed: int) -> DataFrame:
    """Shuffle the documents of each source and add start, the number of words before each one."""
    keyed = docs.withColumn("order", F.xxhash64("doc_id", F.lit(seed)))
    keyed = keyed.withColumn("bucket", F.pmod("order", F.lit(BUCKETS)))
    totals = keyed.groupBy("source_no", "bucket").agg(F.sum("size").alias("bucket_size"))
    before = F.sum("bucket_size").over(Window.partitionBy("source_no").orderBy("bucket")) - F.col("bucket_size")
    inside = Window.partitionBy("source_no", "bucket").orderBy("order", "doc_id", "size")
    rows = inside.rowsBetween(Window.unboundedPreceding, 0)
    return (
        keyed.join(totals.withColumn("before", before), ["source_no", "bucket"])
        .withColumn("start", F.col("before") + F.sum("size").over(rows) - F.col("size"))
        .withColumn("nth", F.row_number().over(inside))
    )


def _words_taken(first: Column, last: Column) -> Column:
    """Words of a document's reading from first to last (exclusive) that lie in block number slot_rank."""

    def edge(k: Column) -> Column:
        return F.ceil(k * F.col("to_take") / F.col("n_slots"))

    words = F.least(last, edge(F.col("slot_rank") + 1)) - F.greatest(first, edge(F.col("slot_rank")))
    return F.when(F.col("slot_rank").isNotNull(), words)


def mix_sources(
    docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), max_repeats: int = 3, slots: int = SLOTS, seed: int = 0
) -> DataFrame:
    """Per document: doc_id, source, size, source_size, target, taken and first_slot.

    docs needs doc_id, text and source. weights repeat over the sources in code-point order.
    taken counts the words the mix reads from the document, repeats included; first_slot is the
    slot in which it is first read, or null.
    """
    sized = stored(docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")), "sizes")
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, max_repeats)
    targets = stored(targets, "targets")
    schedule = stored(slot_schedule(targets, slots), "schedule")
    counts = schedule.groupBy("source_no").agg(F.count("*").alias("n_slots"))
    words_in_slot = F.sum("target").over(Window.partitionBy()) / slots
    given = F.least(F.round(F.col("n_slots") * words_in_slot), F.col("source_size") * max_repeats)
    plan = targets.join(counts, "source_no", "left").withColumns({
        "n_slots": F.coalesce("n_slots", F.lit(1)), "to_take": F.coalesce(given, F.round("target")).cast("long"),
    }).withColumnRenamed("source", "of_source")
    placed = _in_order(sized.join(plan, F.col("source").eqNullSafe(F.col("of_source"))), seed)
    reading = F.explode_outer(F.sequence(F.lit(0), F.lit(max_repeats - 1)))
    first = F.col("start") + F.col("reading") * F.col("source_size")
    last = F.least(first + F.col("size"), F.col("to_take"))

    def block(word: Column) -> Column:
        return F.floor(word * F.col("n_slots") / F.col("to_take"))

    blocks = F.when(F.col("last") > F.col("first"), F.sequence(block(F.col("first")), block(F.col("last") - 1)))
    pieces = (
        placed.withColumn("reading", reading)
        .withColumns({"first": first, "last": last})
        .withColumn("slot_rank", F.explode_outer(blocks))
        .withColumn("words", _words_taken(F.col("first"), F.col("last")))
    )
    read = pieces.join(schedule, ["source_no", "slot_rank"], "left")
    slot = F.when(F.col("words") > 0, F.coalesce("slot", F.lit(slots)))
    return (
        read.groupBy("source_no", "bucket", "nth", "doc_id", "source", "size", "source_size", "target")
        .agg(F.coalesce(F.sum("words"), F.lit(0)).cast("long").alias("taken"), F.min(slot).alias("first_slot"))
        .select("doc_id", "source", "size", "source_size", "target", "taken", "first_slot")
    )
