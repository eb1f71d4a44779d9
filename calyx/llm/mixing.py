"""Mixing sources to target weights by capped water-filling.

Every source gets a share of the total in proportion to its weight, but at
most ``max_epochs`` times its own size. What capped sources can't take is
shared again among the others, by weight, until no target is above its cap.
Targets are met by whole repetitions of every document plus one more of some
of them, chosen by a seeded hash of the document, so reruns agree.

Everything is DataFrame operations. Per source only sums leave the rows: its
size, and its size in each of ``SLOTS`` hash slots, from which the slots that
get one repetition more are read off. A source with most of the rows is thus
summed in parts like any other.

A null source is a source of its own. Null and empty texts have size 0 and
take nothing. Texts of any length count whole. Repeated rows fall into the same slot and are treated alike. An
empty table gives an empty mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from calyx.session import write_table
from calyx.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
SLOTS = 4096
FILLS = 4


def word_count(text: Column) -> Column:
    """Number of words in a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def fill_targets(sources: DataFrame, max_epochs: float = 3.0) -> DataFrame:
    """Add ``target`` to ``source, source_size, weight`` (one row a source, weights above 0).

    Each pass settles the sources whose share of what is left exceeds their
    cap. Two numbers a pass reach the driver.
    """
    cap = F.col("source_size") * F.lit(float(max_epochs))
    total = sources.agg(F.sum("source_size").cast("double")).first()[0] or 0.0
    level, settled = 0.0, -1
    while True:
        capped = cap <= F.lit(level) * F.col("weight")
        row = sources.agg(F.count_if(capped), F.sum(F.when(capped, cap)), F.sum(F.when(~capped, F.col("weight")))).first()
        if row[0] == settled or not row[2]:
            break
        settled = row[0]
        level = max(level, (total - (row[1] or 0.0)) / row[2])
    return sources.withColumn("target", F.least(cap, F.lit(level) * F.col("weight")).cast("double"))


def mix_sources(docs: DataFrame, weights: DataFrame, size: Column, max_epochs: float = 3.0, seed: int = 17) -> DataFrame:
    """Add ``size, source_size, target, copies`` to ``docs``, which has ``doc_id`` and ``source``.

    ``weights`` has one row ``source, weight`` for each source. ``copies`` is how often the mix holds the document.
    """
    slot = F.pmod(F.xxhash64(F.lit(seed), F.col("doc_id")), F.lit(SLOTS)).cast("int")
    sized = docs.withColumns({"size": size, "slot": slot})
    slots = write_table(sized.groupBy("source", "slot").agg(F.sum("size").alias("slot_size")), "mix-slots")
    sources = slots.groupBy("source").agg(F.sum("slot_size").alias("source_size"))
    named = weights.select(F.col("source").alias("named"), "weight")
    sources = (sources.join(named, F.col("source").eqNullSafe(F.col("named"))).drop("named"))
    targets = write_table(fill_targets(sources, max_epochs), "mix-targets")

    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    plan = (slots.join(targets.withColumnRenamed("source", "named"), F.col("source").eqNullSafe(F.col("named")))
            .withColumns({"whole": F.floor(rate), "more": F.lit(False)})
            .withColumn("need", (rate - F.col("whole")) * F.col("source_size")))
    # Slots in order until the next would take too much; then later ones that still fit, to fill what is left.
    own, order = Window.partitionBy("named"), Window.partitionBy("named").orderBy("at")
    plan = plan.withColumnRenamed("slot", "at")
    for _ in range(FILLS):
        left = F.col("need") - F.sum(F.when(F.col("more"), F.col("slot_size")).otherwise(0)).over(own)
        fits = ~F.col("more") & F.col("slot_size").between(1, F.col("left"))
        plan = (plan.withColumn("left", left).withColumn("fits", fits)
                .withColumn("sum", F.sum(F.when(F.col("fits"), F.col("slot_size")).otherwise(0)).over(order))
                .withColumn("more", F.col("more") | (F.col("fits") & (F.col("sum") <= F.col("left")))))
    # What is still missing may be less than a slot that is left would bring too much.
    left = F.col("need") - F.sum(F.when(F.col("more"), F.col("slot_size")).otherwise(0)).over(own)
    larger = ~F.col("more") & (F.col("slot_size") > F.col("left"))
    last = F.min(F.when(F.col("larger"), F.struct("slot_size", "at"))).over(own)
    closer = F.col("last.slot_size") - F.col("left") < F.col("left")
    plan = (plan.withColumn("left", left).withColumn("larger", larger).withColumn("last", last)
            .withColumn("more", F.col("more") | F.coalesce(closer & (F.col("at") == F.col("last.at")), F.lit(False))))
    plan = plan.select("named", "at", "source_size", "target", (F.col("whole") + F.col("more").cast("long")).alias("copies"))
    return sized.join(plan, F.col("source").eqNullSafe(F.col("named")) & (F.col("slot") == F.col("at"))).drop("named", "at", "slot")


def cycling_weights(docs: DataFrame, cycle: int = 3) -> DataFrame:
    """Weights 1, 2, .. ``cycle`` in turn over the sources in code point order, null last."""
    order = Window.orderBy(F.col("source").asc_nulls_last())
    return docs.select("source").distinct().select("source", ((F.row_number().over(order) - 1) % cycle + 1).alias("weight"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document the mix takes, with its source's size and target."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    mixed = mix_sources(docs, cycling_weights(docs), word_count(F.col("text")))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source")


def mixed_corpus(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents themselves, each as often as the mix holds it, with the columns they came with."""
    rows = docs.select("doc_id", "source", "text", F.struct("*").alias("row"))
    mixed = mix_sources(rows, cycling_weights(docs), word_count(F.col("text"))).where("copies > 0")
    return mixed.select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")
