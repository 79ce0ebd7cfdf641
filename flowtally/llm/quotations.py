"""Links messages to the ones they quote and orders conversations by reply, without the quotes.

A line that begins with `>` is quoted, one level for each sign; quoted lines of one level in a row
are a block. Lines are compared by a hash of their words in lower case. The original of a block is
the latest earlier message of the conversation that says all its lines in a row itself; where there
is none, each line of the block is looked up alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowtally.llm.components import saved

_MARKS = r"^\s*(>[>\s]*)"
# A line such as "On Monday, Ann wrote:" right before a quote.
_ATTRIBUTION = r"(?i)^\s*(on|am|le|el)\s.*(wrote|schrieb.*|a écrit|escribió)\s*:\s*$"
_SPAN = 1024  # turns searched together


def _lines(messages: DataFrame) -> DataFrame:
    """conv_id, turn and the lines with words of each message: their levels and hashes of their words."""

    def read(line: Column) -> Column:
        words = F.trim(F.regexp_replace(F.lower(F.regexp_replace(line, _MARKS, "")), r"\s+", " "))
        level = F.length(F.regexp_replace(F.regexp_extract(line, _MARKS, 1), r"\s", ""))
        return F.struct(level.alias("level"), F.when(words != "", F.xxhash64(words)).alias("words"))

    lines = F.filter(F.transform(F.split("text", "\r?\n"), read), lambda line: line["words"].isNotNull())
    return messages.where("turn is not null and text is not null").select("conv_id", "turn", lines.alias("lines"))


def _quotes(lines: DataFrame) -> DataFrame:
    """Each quoted block as a whole, and each line of a longer one: `passage` is a hash of `size` lines."""
    starts = "filter(sequence(0, size(lines) - 1), i -> i = 0 or lines[i].level <> lines[greatest(i - 1, 0)].level)"
    blocks = (
        lines.where("exists(lines, x -> x.level > 0)").withColumn("starts", F.expr(starts))
        .select("conv_id", "turn", "lines", F.explode(F.expr("transform(starts, (s, i) -> struct(s as start, coalesce(get(starts, i + 1), size(lines)) - s as size))")).alias("b"))
        .select("conv_id", "turn", F.expr("lines[b.start].level").alias("level"), F.expr("slice(lines.words, b.start + 1, b.size)").alias("words")).where("level > 0")
    )
    passages = "concat(array(struct(xxhash64(words) as passage, size(words) as size)), if(size(words) > 1, transform(words, w -> struct(xxhash64(array(w)) as passage, 1 as size)), array()))"
    return blocks.select("conv_id", "turn", "level", F.xxhash64("words").alias("block"), F.size("words").alias("lines"), F.explode(F.expr(passages)).alias("p")).select(
        "conv_id", "turn", "level", "block", "lines", "p.*"
    ).distinct()


def _originals(quotes: DataFrame, lines: DataFrame) -> DataFrame:
    """conv_id, passage, turn and `original`, the latest earlier turn that says the passage itself.

    Turns are searched in spans, so that a passage that is said all the time is not one task's work.
    """
    own = lines.select("conv_id", "turn", F.expr("transform(filter(lines, x -> x.level = 0), x -> x.words)").alias("own"))
    sizes = quotes.select("conv_id", "size").distinct()
    said = own.join(sizes, "conv_id").where("size <= size(own)").select(
        "conv_id", "turn", F.explode(F.expr("array_distinct(transform(sequence(1, size(own) - size + 1), i -> xxhash64(slice(own, i, size))))")).alias("passage")
    )
    turns = said.select("conv_id", "passage", "turn", F.col("turn").alias("said")).union(quotes.select("conv_id", "passage", "turn", F.lit(None)))
    turns = turns.groupBy("conv_id", "passage", "turn").agg(F.max("said").alias("said")).withColumn("span", F.floor(F.col("turn") / _SPAN))
    keys = ["conv_id", "passage"]
    spans = turns.groupBy(*keys, "span").agg(F.max("said").alias("said"))
    before = spans.select(*keys, "span", F.max("said").over(Window.partitionBy(*keys).orderBy("span").rowsBetween(Window.unboundedPreceding, -1)).alias("before"))
    near = F.max("said").over(Window.partitionBy(*keys, "span").orderBy("turn").rowsBetween(Window.unboundedPreceding, -1))
    found = turns.withColumn("near", near).join(before, [*keys, "span"])
    return found.select(*keys, "turn", F.coalesce("near", "before").alias("original")).where("original is not null")


def _without_quotes(text: str) -> Column:
    """The text's own lines; an attribution goes with the quote that follows it."""
    lines = F.split(text, "\r?\n")

    def quoted(line: Column) -> Column:
        return F.coalesce(line, F.lit("")).rlike(_MARKS)

    own = F.filter(lines, lambda line, i: ~quoted(line) & ~(line.rlike(_ATTRIBUTION) & quoted(F.get(lines, i + 1))))
    return F.trim(F.array_join(own, "\n"))


def _reply_chains(replies: DataFrame) -> DataFrame:
    """The replies with `thread`, the turn that the chain of each begins with.

    A message takes over what the one it has reached so far knows, so each round doubles how far it
    sees. A reply is later than what it answers, so every chain ends.
    """
    chains = saved(replies.withColumn("thread", F.col("reply_to")).withColumn("ended", F.lit(False)), "reply-chains")
    while not chains.where("not ended").isEmpty():
        reached = chains.select("conv_id", F.col("turn").alias("thread"), F.col("thread").alias("next"), F.col("ended").alias("next_ended"))
        seen = chains.where("not ended").join(reached, ["conv_id", "thread"], "left").select(
            "conv_id", "turn", "reply_to", F.coalesce("next", "thread").alias("thread"), F.coalesce("next_ended", F.lit(True)).alias("ended")
        )
        chains = saved(chains.where("ended").union(seen), "reply-chains")
    return chains.drop("ended")


def link_quotations(messages: DataFrame) -> DataFrame:
    """Every message with what it replies to; sort by conv_id, thread and turn for the reply order.

    `reply_to` is the turn whose lines the message quotes most at the lowest level found, the later
    one of equals; null where it quotes no earlier message. `thread` is the turn that its chain of
    replies begins with, so within a thread each message follows the one it answers. `body` is the
    text without quotes (null for a null text) and `formatted` the body between the marks of a chat
    turn. Repeated (conv_id, turn) pairs share their links; a null turn replies to nothing.
    """
    messages = messages.select("conv_id", "turn", "role", "text")
    lines = _lines(messages)
    quotes = _quotes(lines)
    found = quotes.join(_originals(quotes, lines), ["conv_id", "passage", "turn"])
    blocks = found.groupBy("conv_id", "turn", "level", "block").agg(F.collect_list(F.struct("original", "size", (F.col("size") == F.col("lines")).alias("whole"))).alias("ways"))
    ways = blocks.select("conv_id", "turn", "level", F.explode(F.expr("if(exists(ways, w -> w.whole), filter(ways, w -> w.whole), ways)")).alias("way"))
    votes = ways.groupBy("conv_id", "turn", "level", F.col("way.original").alias("original")).agg(F.sum("way.size").alias("lines"))
    best = F.max_by("original", F.struct(-F.col("level"), "lines", "original"))
    replies = votes.groupBy("conv_id", "turn").agg(best.alias("reply_to"))
    linked = messages.join(_reply_chains(replies), ["conv_id", "turn"], "left")
    body = _without_quotes("text")
    return linked.select(
        "conv_id", F.coalesce("thread", "turn").alias("thread"), "turn", "reply_to", "role", body.alias("body"),
        F.concat(F.lit("<|im_start|>"), F.coalesce("role", F.lit("user")), F.lit("\n"), F.coalesce(body, F.lit("")), F.lit("<|im_end|>")).alias("formatted"),
    )
