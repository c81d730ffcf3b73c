"""Mixing sources to target weights along a training curriculum.

Each source has a weight that changes over the training run, from a start to
an end value. The integral of a source's weight is its share of the words that
the whole mix takes; the running integral is its demand up to any moment. The
documents of a source, in an order drawn by hash, fill that demand one after
the other, again from the start once all are used. The moment at which demand
reaches a document is its position in the training run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.llm.aside import brought_back, set_aside
from tripmart.llm.workspace import Workspace
from tripmart.operators.relational import broadcast_if_small

# Weight at the start and at the end of training, dealt to the sources in turn, by name.
SCHEDULE = ((4.0, 2.0), (1.0, 1.0), (1.0, 3.0))
# Words of the whole mix, as a share of all words.
MIX_SHARE = 1.5
# A source gives at most this many times its own words.
MOST_REPEATS = 2
# Documents that are put in order together; a source of any size is cut into such groups.
GROUP_ROWS = 2_000

WORDS = r"[^\x20\x09-\x0D]+"


def word_count(text: Column | str) -> Column:
    """Words of a text, separated by ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORDS)).cast("long"), F.lit(0).cast("long"))


def source_targets(sizes: DataFrame, schedule=SCHEDULE, share=MIX_SHARE, repeats=MOST_REPEATS) -> DataFrame:
    """Add start and end weight and ``target``, the words to take, to (source, source_size).

    A source whose part by weight exceeds ``repeats`` times its size stops
    there, and the excess goes to the others by weight. The sources that stop
    are those with least words for their weight. For each number of them, in
    that order, running totals give the words per weight left to the others;
    the right number is the one that leaves most. One row per source, so one
    task orders them.
    """
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(schedule)
    starts, ends = (F.array(*[F.lit(float(s[k])) for s in schedule]) for k in (0, 1))
    weighted = sizes.withColumn("turn", turn).select(
        "source", "source_size", starts[F.col("turn")].alias("start"), ends[F.col("turn")].alias("end")
    )
    weighted = weighted.withColumn("weight", (F.col("start") + F.col("end")) / 2)
    weighted = weighted.withColumn("most", F.col("source_size") * float(repeats))
    whole = Window.partitionBy()
    order = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    left = F.sum("source_size").over(whole) * share - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    levels = weighted.withColumn("level", left / F.sum("weight").over(after))
    target = F.least(F.col("most"), F.col("weight") * F.max("level").over(whole))
    return levels.select("source", "source_size", "start", "end", target.alias("target"))


def _moment(filled: Column) -> Column:
    """When a source's demand has reached this share of its target: the running integral, inverted."""
    start, end = F.col("start"), F.col("end")
    bent = (F.sqrt(start * start + (end * end - start * start) * filled) - start) / (end - start)
    return F.when(start == end, filled).otherwise(bent)


ADDED = ("size", "source_size", "target", "positions")


def assign_positions(docs: DataFrame, schedule=SCHEDULE, share=MIX_SHARE, repeats=MOST_REPEATS) -> DataFrame:
    """Add size, source_size, target and positions to every row of ``docs``.

    ``positions`` holds the moments (0 to 1) at which the document is trained
    on: none if the mix leaves it out, several if its source repeats. A
    document is taken when the demand reaches its middle, so each source comes
    within half a document of its target, and none is taken more than
    ``repeats`` times. A null source is a source of its own, last in order; a
    null or empty text has size 0. Repeated rows are placed one by one.
    Existing columns with the new names are replaced.
    """
    work = Workspace(docs.sparkSession, "mixing")
    columns, used = [c for c in docs.columns if c not in ADDED], ("doc_id", "text", "source")
    docs = set_aside(docs, *used)
    docs = docs.withColumns({"size": word_count("text"), "draw": F.xxhash64("doc_id", "text")})
    groups = max(1, -(-docs.count() // GROUP_ROWS))
    docs = docs.withColumn("group", F.pmod(F.shiftright("draw", 20), F.lit(groups)))
    sums = work.store(docs.groupBy("source", "group").agg(F.sum("size").alias("words")), "sums")
    targets = source_targets(sums.groupBy("source").agg(F.sum("words").alias("source_size")), schedule, share, repeats)
    targets = targets.withColumnRenamed("source", "of")
    earlier = Window.partitionBy("source").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    places = sums.select("source", "group", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("earlier"))
    places = places.join(targets, F.col("source").eqNullSafe(F.col("of"))).drop("source")
    places = work.store(places.withColumnRenamed("group", "in"), "places")

    placed = docs.join(
        broadcast_if_small(places), F.col("source").eqNullSafe(F.col("of")) & (F.col("group") == F.col("in"))
    )
    within = Window.partitionBy("of", "group").orderBy("draw", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    middle = F.col("earlier") + F.sum("size").over(within) - F.col("size") / 2
    placed = placed.withColumn("middle", middle)
    rounds = F.ceil((F.col("target") - F.col("middle")) / F.col("source_size"))
    rounds = F.when(F.col("size") > 0, F.least(F.greatest(rounds, F.lit(0)), F.lit(repeats))).otherwise(0)
    turns = F.slice(F.array(*[F.lit(k) for k in range(repeats)]), F.lit(1), rounds.cast("int"))
    positions = F.transform(
        turns, lambda k: _moment((F.col("middle") + k * F.col("source_size")) / F.col("target"))
    )
    return placed.withColumn("positions", positions).select(*brought_back(columns, used), *ADDED)


def training_order(docs: DataFrame, **options) -> DataFrame:
    """The mixed documents, one row for each time one is trained on, sorted by position.

    Spark sorts by ranges of the position, so every task writes one stretch
    of the training run. Rows keep the columns of ``docs``.
    """
    used = ("doc_id", "text", "source")
    mixed = assign_positions(set_aside(docs, *used), **options).withColumn("position", F.explode("positions"))
    return mixed.orderBy("position", "doc_id").select(*brought_back(docs.columns, used))


def mix_summary(docs: DataFrame) -> DataFrame:
    """Per document: size, its source's size and target, the words taken and the positions."""
    taken = (F.size("positions") * F.col("size")).cast("long").alias("taken")
    return assign_positions(docs.select("doc_id", "text", "source")).select(
        "doc_id", "size", "source_size", "target", taken, "positions"
    )
