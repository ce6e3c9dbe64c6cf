"""Reply threads rebuilt from quoted passages, with the quotes taken out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from staylens.llm.staging import cut, stage

_MARKS = r"^(?:[ \t]?>)+"
_ATTRIBUTION = r"^(?:On .+ wrote|.+ writes):\s*$"


def quote_level(line: Column) -> Column:
    """How many ">" marks stand before a line."""
    return F.length(F.regexp_replace(F.regexp_extract(line, _MARKS, 0), "[^>]", ""))


def passage_hash(line: Column) -> Column:
    """A hash of a line's letters and digits, without quote marks, case and spacing; NULL if it has none."""
    words = F.trim(F.regexp_replace(F.lower(F.regexp_replace(line, _MARKS, "")), r"[^\p{L}\p{N}]+", " "))
    return F.when(words != "", F.xxhash64(words))


def without_quotes(text: Column) -> Column:
    """A message's own lines: no quoted lines and no lines that announce a quote."""
    own = F.filter(F.split(text, r"\r?\n"), lambda x: (quote_level(x) == 0) & ~x.rlike(_ATTRIBUTION))
    return F.coalesce(F.trim(F.array_join(own, "\n")), F.lit(""))


def with_own_numbers(messages: DataFrame) -> DataFrame:
    """``messages`` (thread, number, author, text) with a number for each that no other of its thread has.

    Numbers that occur once stay unless an earlier message was moved to them. Of messages with
    the same number, ordered by author and text, the later ones move to the next free numbers,
    and messages without a number follow after the last.
    """
    order = Window.partitionBy("thread").orderBy(F.col("number").asc_nulls_last(), "author", "text")
    placed = messages.withColumn("place", F.row_number().over(order).cast("long"))
    ahead = F.max(F.col("number") - F.col("place")).over(
        Window.partitionBy("thread").orderBy("place").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return placed.withColumn("number", (F.col("place") + F.coalesce(ahead, F.lit(0))).cast("long")).drop("place")


def _passages(messages: DataFrame) -> DataFrame:
    """The passages of each message by quote level, in order: (thread, number, level, passages)."""
    line = F.trim(F.regexp_replace("line", _MARKS, ""))
    passage = F.when(~line.rlike(_ATTRIBUTION), F.struct("place", "passage"))
    return (messages.select("thread", "number", F.posexplode(F.split("text", r"\r?\n")).alias("place", "line"))
            .select("thread", "number", "place", "line", quote_level(F.col("line")).alias("level"),
                    passage_hash(F.col("line")).alias("passage"))
            .where("passage IS NOT NULL").groupBy("thread", "number", "level")
            .agg(F.sort_array(F.collect_list(passage))["passage"].alias("passages")))


def reply_links(messages: DataFrame) -> DataFrame:
    """The message that each message answers: (thread, number, parent, quote_levels).

    Quoted lines are matched by hash with the lines that earlier messages of the thread
    wrote themselves. The shallowest quote that is found decides, then the most matching
    lines, then the latest message. So a reply whose parent is missing is linked to the
    parent's parent. Compared are the latest writers of each quoted line and of the whole
    quote, so a line that many wrote is not paired with all of them.
    """
    parts = stage(_passages(messages), "passages")
    whole = F.array(F.xxhash64("passages"))
    earlier = (Window.partitionBy("thread", "passage").orderBy("number")
               .rangeBetween(Window.unboundedPreceding, -1))
    found = (parts.where("size(passages) > 0")
             .select("thread", "number", "level", F.explode(F.concat("passages", whole)).alias("passage"))
             .withColumn("parent", F.max(F.when(F.col("level") == 0, F.col("number"))).over(earlier))
             .where("level > 0 AND parent IS NOT NULL"))
    nearest = (found.groupBy("thread", "number", "level")
               .agg(F.collect_set("parent").alias("parents"), F.collect_set("passage").alias("quoted"))
               .groupBy("thread", "number").agg(F.min_by(F.struct("parents", "quoted"), "level").alias("q"))
               .select("thread", "number", "q.parents", "q.quoted"))
    written = parts.where("level = 0").select("thread", F.col("number").alias("parent"), "passages")
    several = (nearest.where("size(parents) > 1")
               .select("thread", "number", "quoted", F.explode("parents").alias("parent"))
               .join(written, ["thread", "parent"]).groupBy("thread", "number")
               .agg(F.max_by("parent", F.struct(F.size(F.array_intersect("quoted", "passages")), "parent"))
                    .alias("parent")))
    best = several.unionByName(nearest.where("size(parents) = 1").select(
        "thread", "number", F.col("parents")[0].alias("parent")))
    depth = parts.groupBy("thread", "number").agg(F.max("level").alias("quote_levels"))
    return depth.join(best, ["thread", "number"], "left").select("thread", "number", "parent", "quote_levels")


def reply_order(links: DataFrame) -> DataFrame:
    """Each message's first ancestor and its distance from it: (thread, number, root, depth).

    Every round doubles the steps taken towards the root, so long threads take few rounds.
    Only messages that have not reached their root take part in a round.
    """
    first = links.select("thread", "number", F.coalesce("parent", "number").alias("root"),
                         F.col("parent").isNotNull().cast("int").alias("depth"),
                         F.col("parent").isNull().alias("arrived"))
    ahead = cut(first)
    while not ahead.where("NOT arrived").isEmpty():
        above = ahead.select("thread", F.col("number").alias("root"), F.col("root").alias("next_root"),
                             F.col("depth").alias("more"), F.col("arrived").alias("last"))
        moved = ahead.where("NOT arrived").join(above, ["thread", "root"]).select(
            "thread", "number", F.col("next_root").alias("root"), (F.col("depth") + F.col("more")).alias("depth"),
            F.col("last").alias("arrived"))
        ahead = cut(ahead.where("arrived").unionByName(moved))
    return ahead.drop("arrived")


def rebuild_threads(messages: DataFrame) -> DataFrame:
    """Conversations in reply order without quotes.

    ``messages`` has thread, number (the order of sending), author and text. Returns thread,
    root (the message that began the conversation), depth (its place in reply order),
    number, parent, quote_levels, author and the message's own text. Messages that quote
    nothing known begin a conversation. Every message of a thread is returned, repeats too:
    ``with_own_numbers`` tells those with equal numbers or none apart. NULL texts count as
    empty; rows without a thread are left out.
    """
    rows = with_own_numbers(messages.where("thread IS NOT NULL").select(
        "thread", "number", "author", F.coalesce("text", F.lit("")).alias("text")))
    links = cut(reply_links(rows))
    ordered = reply_order(links).join(links, ["thread", "number"])
    return rows.join(ordered, ["thread", "number"], "left").select(
        "thread", F.coalesce("root", "number").alias("root"), F.coalesce("depth", F.lit(0)).alias("depth"),
        "number", "parent", F.coalesce("quote_levels", F.lit(0)).alias("quote_levels"), "author",
        without_quotes(F.col("text")).alias("text"))
