"""Conversations from messages that quote each other.

Mail and forum messages repeat what they answer as quoted lines, one ``>`` per
level. A reply may quote a message in full, only some of its lines, or several
messages, with lines of its own in between or a line that names the author. So
each run of quoted lines, its paragraphs and its lines are hashed separately,
over normalised text and with one level taken off, and joined to the hashes of
the same passages of all messages. A passage that few messages hold tells best
which one was quoted. Replies are then followed up to the message that began it
all, and every message keeps only its own words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermart.llm.text import lower_ascii
from ordermart.sources.storage import work_path

BLOCK_BITS = 16


def _digests(texts: Column) -> Column:
    """Distinct digests of texts in lower case with white space evened out, without empty ones."""
    even = F.transform(texts, lambda text: F.trim(F.regexp_replace(lower_ascii(text), r"\s+", " ")))
    filled = F.array_distinct(F.filter(even, lambda text: text != ""))
    return F.transform(filled, lambda text: F.unhex(F.substring(F.sha2(text, 256), 1, 32)))


def _marks(line: Column) -> Column:
    """The quote level of a line."""
    return F.char_length(F.replace(F.regexp_extract(line, "^(> ?)*+", 0), F.lit(" "), F.lit("")))


def _marked(text: Column) -> Column:
    """The lines of a text with their quote levels."""
    return F.transform(F.split(text, "\n"), lambda line: F.struct(_marks(line).alias("marks"), line.alias("line")))


def _passages(text: Column, marked: Column) -> Column:
    """Digests of what a reply to this text, with its ``marked`` lines, may quote.

    These are the text down to each of its quote levels, as replies may leave out
    the deeper ones, and each run of own lines, paragraph and line.
    """
    down_to = lambda level: F.array_join(F.filter(marked, lambda line: line.marks <= level).line, "\n")
    levels = F.transform(F.array_distinct(marked.marks), down_to)
    own = F.regexp_replace(text, "(?dm)^>.*$", ">")
    split = F.split(own, r"(?:^|\n)>(?:\n>)*+(?:\n|\z)")

    def said(runs: Column) -> Column:
        paragraphs = F.flatten(F.transform(runs, lambda run: F.split(run, r"\n\s*\n")))
        lines = F.flatten(F.transform(runs, lambda run: F.split(run, "\n")))
        return F.concat(F.array(F.array_join(runs, "\n")), runs, paragraphs, lines)

    # As the one element of an array, the runs are split off once for all their uses.
    return _digests(F.concat(levels, F.flatten(F.transform(F.array(split), said))))


def parse_quotes(messages: DataFrame) -> DataFrame:
    """Splits messages by quote level.

    Returns message_id, own_text (the unquoted lines), quote_depth (the deepest
    level) and the digests of passages: said (its own) and answered (those of
    the quotations less one level, together and run by run).
    """
    text = F.regexp_replace(F.coalesce("text", F.lit("")), "\r\n", "\n")
    lines = F.split("text", "\n")
    own = F.filter(lines, lambda line: ~line.startswith(">"))
    less = lambda quotation: F.regexp_replace(quotation, "(?dm)^> ?", "")
    quoted = F.array_join(F.filter(lines, lambda line: line.startswith(">")), "\n")
    runs = F.regexp_extract_all("text", F.lit(r"(?dm)(^>.*(?:\n>.*)*+)"), 1)
    quotations = F.transform(F.array_distinct(F.concat(F.array(quoted), runs)), less)
    # The level of each line is worked out here, once, and only looked up below.
    marked = messages.select("message_id", text.alias("text")).select(
        "message_id",
        "text",
        F.trim(F.array_join(own, "\n")).alias("own_text"),
        _marked(F.col("text")).alias("marked"),
        F.transform(quotations, lambda q: F.struct(q.alias("text"), _marked(q).alias("marked"))).alias("quotations"),
    )
    return marked.select(
        "message_id",
        "own_text",
        F.array_max("marked.marks").alias("quote_depth"),
        _passages(F.col("text"), F.col("marked")).alias("said"),
        F.array_distinct(F.flatten(F.transform("quotations", lambda q: _passages(q.text, q.marked)))).alias("answered"),
    )


def _last_holders(said: DataFrame, answered: DataFrame) -> DataFrame:
    """(message_id, holder, holders) of each answered passage that an earlier message said.

    holder is the last such message, holders the number of messages that say the
    passage. A passage may be in very many messages, so it is sorted in blocks of
    message_id; the last holder of each block is carried on to those after it.
    """
    block = F.shiftright("message_id", BLOCK_BITS).alias("block")
    rows = said.select("passage", block, "message_id", F.col("message_id").alias("says")).unionByName(
        answered.select("passage", block, "message_id"), allowMissingColumns=True
    )
    passage = Window.partitionBy("passage")
    blocks = (
        said.groupBy("passage", block)
        .agg(F.max("message_id").alias("last"), F.count("*").alias("held"))
        .unionByName(answered.select("passage", block).distinct(), allowMissingColumns=True)
        .groupBy("passage", "block")
        .agg(F.max("last").alias("last"), F.sum("held").alias("held"))
        .select(
            "passage",
            "block",
            F.max("last").over(passage.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)).alias("carried"),
            F.sum("held").over(passage).alias("holders"),
        )
    )
    before = Window.partitionBy("passage", "block").orderBy("message_id").rangeBetween(Window.unboundedPreceding, -1)
    found = rows.withColumn("near", F.max("says").over(before)).where("says IS NULL").join(blocks, ["passage", "block"])
    return found.select("message_id", F.coalesce("near", "carried").alias("holder"), "holders").where("holder IS NOT NULL")


def link_quotes(messages: DataFrame) -> DataFrame:
    """Builds reply-ordered conversations from messages (message_id, text).

    message_id grows with time. Returns one row per message, sorted by
    conversation_id (its first message), depth (replies since then) and
    message_id, with parent_id, quote_depth and own_text. Each quoted passage
    stands for the last message before the quotation that holds it. A message answers the one
    whose passage is held by the fewest messages; among equals, the one with the
    most passages, then the latest. Without an earlier one it begins a
    conversation. A null text quotes nothing. Rows that repeat a message_id
    count once. Other columns are ignored.
    """
    spark = messages.sparkSession
    run = work_path(spark, "quotes")

    def written(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{run}/{name}")
        return spark.read.parquet(f"{run}/{name}")

    parsed = written(parse_quotes(messages).dropDuplicates(["message_id"]), "parsed")
    answers = _last_holders(
        parsed.select("message_id", F.explode("said").alias("passage")),
        parsed.select("message_id", F.explode("answered").alias("passage")),
    )
    quoted = answers.groupBy("message_id", "holder").agg(F.min("holders").alias("holders"), F.count("*").alias("passages"))
    best = F.min_by("holder", F.struct("holders", -F.col("passages"), -F.col("holder")))
    parents = quoted.groupBy("message_id").agg(best.alias("parent_id"))
    links = written(parsed.select("message_id").join(parents, "message_id", "left"), "links")
    # Each round doubles the distance to the ancestor that a message knows.
    known = links.select("message_id", F.coalesce("parent_id", "message_id").alias("top"), F.col("parent_id").isNotNull().cast("long").alias("depth"))
    known, turn = written(known, "top0"), 0
    while True:
        further = known.toDF("top", "next", "more")
        step = known.join(further, "top").select("message_id", F.col("next").alias("top"), (F.col("depth") + F.col("more")).alias("depth"), "more")
        turn += 1
        step = written(step, f"top{turn}")
        known = step.drop("more")
        if step.where("more > 0").isEmpty():
            break
    texts = parsed.select("message_id", "quote_depth", "own_text")
    rows = known.join(links, "message_id").join(texts, "message_id").select(
        F.col("top").alias("conversation_id"), "depth", "message_id", "parent_id", "quote_depth", "own_text"
    )
    return rows.repartitionByRange("conversation_id", "depth", "message_id").sortWithinPartitions(
        "conversation_id", "depth", "message_id"
    )
