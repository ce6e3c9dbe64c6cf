"""Mixing sources to target weights by Efraimidis-Spirakis sampling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from staylens.llm.staging import stage
from staylens.sources.tables import read_source

# Weights of the sources in code point order, repeating.
SOURCE_WEIGHTS = (5, 2, 1)

# No source is repeated more often than this.
MOST_EPOCHS = 3

# Documents of one source that are put in order together.
SLOT_DOCUMENTS = 20_000

# Parts into which the rows of one source are dealt where they meet the plan.
SOURCE_PARTS = 64

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Words between ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def quality_weight(text: Column) -> Column:
    """A sampling weight from 0.1 to 1, in tenths: the less of the text is marks and symbols, the higher."""
    plain = F.length(F.translate(text, "!#$%&*|<>=+~^_@{}[]\\/", ""))
    tenths = F.round(20 * F.try_divide(plain, F.length(text)) - 10)
    return F.coalesce(F.greatest(F.lit(1.0), tenths), F.lit(1.0)) / 10


def source_targets(sources: DataFrame, weights: tuple[float, ...] = SOURCE_WEIGHTS,
                   most_epochs: float = MOST_EPOCHS) -> DataFrame:
    """Share the total size of ``sources`` (source, source_size) among them by weight.

    A target stops at ``most_epochs`` times its source's size and the excess goes to
    the others by weight. In order of that limit per weight, the sources that reach
    it come first; the rest get the same amount per weight, found by running sums.
    There is one row per source, and they are ordered in one task.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          (place % len(weights) + 1).cast("int"))
    ranked = (sources.withColumn("weight", weight)
              .withColumn("limit", F.col("source_size") * float(most_epochs)))
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    left = by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    # What one unit of weight gets if exactly the sources before this one stop at their limit.
    # It rises while that is right for one more source and falls afterwards.
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
             / F.sum("weight").over(left))
    return (ranked.withColumn("level", level)
            .select("source", "source_size",
                    F.least("limit", F.max("level").over(everything) * F.col("weight")).alias("target")))


def _key_order(key: Column, weight_counts: Column, documents: Column) -> Column:
    """The share of a source's documents expected to have smaller keys.

    Keys of documents with equal weight are exponential; this is the mean of their distributions.
    """
    below = [F.element_at(weight_counts, tenths) * (1 - F.exp(-key * tenths / 10)) for tenths in range(1, 11)]
    return sum(below[1:], below[0]) / documents


def sampling_key(seed: int = 17) -> Column:
    """An exponential key divided by the quality weight; the smallest keys are drawn first.

    The random part is a hash of document and seed, so reruns draw the same documents.
    """
    uniform = (F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 12) + F.lit(0.5)) / 2.0**52
    return -F.log(uniform) / quality_weight(F.col("text"))


def _with_plan(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """Join rows, by ``source`` and ``key``, with their source's line of the plan in a column ``plan``.

    The plan is repeated for each part of a source, so that no task gets all rows of a large one.
    """
    part = F.pmod(F.xxhash64("key"), F.lit(SOURCE_PARTS))
    lines = plan.select(F.col("source").alias("plan_source"), F.struct(*plan.columns).alias("plan"),
                        F.explode(F.sequence(F.lit(0), F.lit(SOURCE_PARTS - 1))).alias("plan_part"))
    return (rows.withColumn("part_of_source", part)
            .join(lines, F.expr("source <=> plan_source AND part_of_source = plan_part"))
            .drop("part_of_source", "plan_part", "plan_source"))


def plan_mix(sized: DataFrame, weights: tuple[float, ...] = SOURCE_WEIGHTS,
             most_epochs: float = MOST_EPOCHS, slot_documents: int = SLOT_DOCUMENTS) -> DataFrame:
    """What each source contributes, from its documents' ``size``, ``weight`` and ``key``.

    ``epochs`` copies of every document come first. The rest of the target takes the
    documents with keys below ``cutoff`` once more, and ``part`` words of the one at it.
    Running sums go over slots of the key order first, so no task orders a whole
    source: only the slot in which the target is reached is ordered by document. Slots hold about
    ``slot_documents`` each, whatever the weights.
    """
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"),
                                          F.count("*").alias("documents"), F.array(*[
                                              F.count_if(F.round(F.col("weight") * 10) == tenths)
                                              for tenths in range(1, 11)]).alias("weight_counts"))
    targets = source_targets(sources.select("source", "source_size"), weights, most_epochs)
    words = F.round("target").cast("long")
    epochs = F.when(F.col("source_size") > 0, F.floor(words / F.col("source_size"))).otherwise(0)
    plan = (targets.alias("t").join(sources.alias("s"), F.expr("t.source <=> s.source"))
            .select("t.*", "documents", "weight_counts", F.ceil(F.col("documents") / slot_documents).alias("slots"))
            .withColumn("epochs", epochs)
            .withColumn("budget", words - F.col("epochs") * F.col("source_size")))
    slot = F.floor(_key_order(F.col("key"), F.col("plan.weight_counts"), F.col("plan.documents"))
                   * F.col("plan.slots")).cast("long")
    drawn = _with_plan(sized, plan.where("budget > 0")).select("source", "key", "size", "plan.budget",
                                                               slot.alias("slot"))
    running = Window.partitionBy("source").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    reached = (drawn.groupBy("source", "budget", "slot").agg(F.sum("size").alias("slot_size"))
               .withColumn("end", F.sum("slot_size").over(running.orderBy("slot")))
               .withColumn("start", F.col("end") - F.col("slot_size"))
               .where("start < budget AND budget <= end").select("source", "slot", "start"))
    keys = (drawn.alias("d").join(reached.alias("r"), F.expr("d.source <=> r.source AND d.slot = r.slot"))
            .groupBy("d.source", "budget", "start", "key")
            .agg(F.sum("size").alias("key_size"), F.count("*").alias("rows"))
            .withColumn("end", F.col("start") + F.sum("key_size").over(running.orderBy("key")))
            .withColumn("begin", F.col("end") - F.col("key_size"))
            .where("begin < budget AND budget <= end")
            .select("source", F.col("key").alias("cutoff"),
                    F.floor((F.col("budget") - F.col("begin")) / F.col("rows")).alias("part")))
    return (plan.alias("p").join(keys.alias("k"), F.expr("p.source <=> k.source"), "left")
            .select("p.source", "p.source_size", "p.target", "p.epochs", "k.cutoff",
                    F.coalesce("k.part", F.lit(0)).cast("long").alias("part")))


def _last_part(size: Column, key: Column) -> Column:
    """Words taken beyond the complete epochs."""
    return (F.when(key < F.col("plan.cutoff"), size)
            .when(key == F.col("plan.cutoff"), F.least(size, F.col("plan.part"))).otherwise(F.lit(0)))


def _sized(docs: DataFrame) -> DataFrame:
    return stage(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"),
                             quality_weight(F.col("text")).alias("weight"), sampling_key().alias("key")),
                 "document-sizes")


def mix(docs: DataFrame, weights: tuple[float, ...] = SOURCE_WEIGHTS,
        most_epochs: float = MOST_EPOCHS) -> DataFrame:
    """For each document, the words that the mix takes from it, repeats counted.

    Columns: doc_id, source, size, source_size, target, taken. A NULL text has size 0,
    NULL is a source of its own, and repeated rows count each for themselves.
    """
    sized = _sized(docs)
    plan = plan_mix(sized, weights, most_epochs)
    taken = F.col("plan.epochs") * F.col("size") + _last_part(F.col("size"), F.col("key"))
    return _with_plan(sized, plan).select("doc_id", "source", "size", "plan.source_size", "plan.target",
                                          taken.cast("long").alias("taken"))


def mixed_documents(docs: DataFrame, weights: tuple[float, ...] = SOURCE_WEIGHTS,
                    most_epochs: float = MOST_EPOCHS) -> DataFrame:
    """The mix itself: each document as often as it is taken, with the columns of ``docs``.

    The document at a source's cutoff is cut after the words that fill the target.
    Texts meet only the plan's row of their source, so they are not shuffled while
    the plan is small.
    """
    plan = stage(plan_mix(_sized(docs), weights, most_epochs), "mixing-plan")
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    planned = _with_plan(docs.select(row, "source", "text", word_count(F.col("text")).alias("size"),
                                     sampling_key().alias("key")), plan)
    words = F.regexp_extract_all("text", F.lit(rf"[\x20\x09-\x0D]*{WORD}"), F.lit(0))
    last = _last_part(F.col("size"), F.col("key"))
    cut = (F.when(last <= 0, F.array().cast("array<string>"))
           .when(last == F.col("size"), F.array("text"))
           .otherwise(F.array(F.array_join(F.slice(words, F.lit(1), last.cast("int")), ""))))
    copies = F.concat(F.array_repeat("text", F.col("plan.epochs").cast("int")), cut)
    return (planned.select("row", F.explode(copies).alias("taken_text"))
            .select(*[F.col("taken_text").alias(c) if c == "text" else F.col(f"row.`{c}`")
                      for c in docs.columns]))


def mix_corpus(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mix all ``documents``: per document its size, its source's target and the words taken."""
    return mix(read_source(spark, source_dir, "documents")).drop("source")
