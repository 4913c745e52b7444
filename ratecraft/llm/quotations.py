"""Reply trees from quoted text: each message's quotes lead to the message they were taken from."""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratecraft.llm.storage import stored

#: Letters and digits that a single quoted line needs to identify a message.
LINE_CHARACTERS = 16
#: Messages in a span of ids, in which one task looks for the last original of a passage.
SPAN_MESSAGES = 1_000_000
#: What a passage matches: a text with all that it quotes, with what it answers, one that quotes nothing, any text, or a line.
WHOLE, ANSWER, OPENING, TEXT, LINE = range(5)


def normalised(text: Column) -> Column:
    """Letters and digits only, so that quote marks, wrapping, case, spacing and punctuation do not matter."""
    return F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", "")


def quote_level(line: Column) -> Column:
    """Number of leading quote marks (``>``, each with at most one space after it)."""
    marks = F.regexp_extract(line, r"^(?:>\x20?)*", 0)
    return F.when(line.startswith(">"), F.length(F.replace(marks, F.lit(" "), F.lit("")))).otherwise(0)


def with_passages(messages: DataFrame) -> DataFrame:
    """``message_id``, ``level``, ``kind``, ``key`` and ``size`` of each passage of ``lines`` (``level``, ``text``); level 0 is the message's own text."""
    levels = F.array_sort(F.array_distinct(F.concat(F.array(F.lit(0)), F.col("lines.level"))))
    joined = lambda n: F.array_join(F.transform(F.filter("lines", lambda x: x["level"] == n), lambda x: x["text"]), "")
    texts = messages.withColumn("texts", F.filter(F.transform(levels, lambda n: F.struct(n.alias("level"), joined(n).alias("text"))), lambda t: (t["level"] == 0) | (t["text"] != "")))
    chain = F.aggregate(F.reverse("texts"), F.array().cast("array<bigint>"), lambda a, t: F.array_prepend(a, F.xxhash64(t["text"], F.coalesce(F.get(a, F.lit(0)), F.lit(0).cast("bigint")))))
    texts = texts.withColumn("chains", chain)

    def keys(t: Column, i: Column) -> Column:
        answered = F.get("texts", i + 1)["text"]
        key = lambda kind, value: F.struct(t["level"].alias("level"), F.lit(kind).alias("kind"), value.alias("key"), F.length(t["text"]).alias("size"))
        alone = F.xxhash64(t["text"])
        return F.array(key(WHOLE, F.get("chains", i)), key(ANSWER, F.when(answered.isNotNull(), F.xxhash64(t["text"], answered))),
                       key(OPENING, F.when((i == 0) != answered.isNotNull(), alone)), key(TEXT, alone))

    lines = F.transform("lines", lambda x: F.struct(x["level"].alias("level"), F.lit(LINE).alias("kind"), F.when(F.length(x["text"]) >= LINE_CHARACTERS, F.xxhash64(x["text"])).alias("key"), F.length(x["text"]).alias("size")))
    return texts.select("message_id", F.inline(F.concat(F.flatten(F.transform("texts", keys)), lines))).where("key is not null and size > 0")


def nearest_originals(passages: DataFrame, messages: int) -> DataFrame:
    """Adds ``original`` to each quoted passage: the last earlier message with that passage as its own text.

    A passage may be common to very many messages, so each span of ids is
    searched by itself, and what it leaves open is the last original of the
    spans before it.
    """
    spans = max(2, messages // SPAN_MESSAGES)
    bounds = passages.agg(F.percentile_approx("message_id", [i / spans for i in range(1, spans)], 100 * spans)).first()[0] or [0]
    splits = [-float("inf"), *sorted({float(b) for b in bounds}), float("inf")]
    number = F.col("message_id").cast("double")
    passages = Bucketizer(splits=splits, inputCol="number", outputCol="span").transform(passages.withColumn("number", number)).drop("number")
    own = F.when(F.col("level") == 0, F.col("message_id"))
    before = Window.partitionBy("kind", "key", "span").orderBy("message_id", F.col("level").desc()).rowsBetween(Window.unboundedPreceding, 0)
    near = stored(passages.withColumn("original", F.last(own, ignorenulls=True).over(before)).where("level > 0"), "quoted-passages")
    earlier = Window.partitionBy("kind", "key").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    last = passages.groupBy("kind", "key", "span").agg(F.max(own).alias("last")).withColumn("original", F.max("last").over(earlier)).where("original is not null").drop("last")
    columns = ["message_id", "level", "kind", "size", "original"]
    return near.where("original is not null").select(columns).unionAll(near.where("original is null").drop("original").join(last, ["kind", "key", "span"]).select(columns))


def reply_threads(messages: DataFrame) -> DataFrame:
    """Links quoting messages to their originals and returns all messages without quotes.

    ``messages`` has ``message_id`` (long, later messages have larger ids) and
    ``text``, in which quoted lines begin with one ``>`` for each level. Each
    level is a text of its own, so a message whose direct parent is missing
    still joins the one quoted below it. The original is an earlier message
    whose text is quoted together with what it answers; failing that, one with
    that text, and then the one with most text in single quoted lines. Upper
    levels come first, and of equal originals the last one before the message.

    Returns ``conversation_id`` (id of the first message), ``depth`` (replies
    before the message), ``message_id``, ``parent_id`` (null for a first
    message) and ``text``; ordered by depth and id, a conversation reads in
    reply order. Null texts are empty; rows without an id are left out, and of
    rows with one id the first text in text order stays. Other columns are
    ignored.
    """
    rows = messages.where("message_id is not null").groupBy(F.col("message_id").cast("long").alias("message_id")).agg(F.coalesce(F.min("text"), F.lit("")).alias("text"))
    lines = F.split("text", r"\r?\n")
    own = F.trim(F.array_join(F.filter(lines, lambda x: ~x.startswith(">")), "\n"))
    parsed = stored(rows.select("message_id", own.alias("text"), F.transform(lines, lambda x: F.struct(quote_level(x).alias("level"), normalised(x).alias("text"))).alias("lines")), "parsed-messages")
    passages = stored(with_passages(parsed.select("message_id", "lines")), "passages")
    votes = nearest_originals(passages, parsed.count()).groupBy("message_id", "level", "kind", "original").agg(F.sum("size").alias("size"))
    order = F.struct(F.col("kind") >= TEXT, "level", "kind", -F.col("size"), -F.col("original"))
    parents = votes.groupBy("message_id").agg(F.min_by("original", order).alias("parent_id"))
    parents = stored(parsed.select("message_id").join(parents, "message_id", "left"), "message-parents")

    # Each round doubles the distance to the ancestor that a message knows.
    known = parents.select("message_id", F.coalesce("parent_id", "message_id").alias("up"), F.col("parent_id").isNotNull().cast("int").alias("depth"))
    while True:
        above = known.select(F.col("message_id").alias("up"), F.col("up").alias("further"), F.col("depth").alias("more"))
        step = stored(known.join(above, "up").select("message_id", F.col("further").alias("up"), (F.col("depth") + F.col("more")).alias("depth"), (F.col("more") > 0).alias("moved")), "message-ancestors")
        known = step.drop("moved")
        if step.where("moved").isEmpty():
            break
    texts = parsed.select("message_id", "text")
    return known.join(parents, "message_id").join(texts, "message_id").select(F.col("up").alias("conversation_id"), "depth", "message_id", "parent_id", "text")
