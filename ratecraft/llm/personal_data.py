"""Personal data in texts: fixed patterns find seed entities, whose contexts lead to identifiers that no pattern describes.

A cue is what stands beside a value: the one to three words before it or after
it, whatever punctuation is between them, or the word before a colon, equals or
number sign (``token = "..."``). Cues and values form a graph: a cue is as
reliable as the values it introduces, a value as reliable as its best cue.
Values that the fixed patterns do not know but reliable cues introduce are
identifiers, too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratecraft.llm.quality import let
from ratecraft.llm.storage import stored

#: Kinds in the order in which spans of one start are listed. The lookbehinds keep each search to one start in a run of characters that fits.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){13,18}+(?![\x20-]?[0-9])",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Long mixed strings are of the kind "key" by themselves and seeds; shorter ones need a reliable cue.
KEY_VALUE, KEY_SEED = r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*+[0-9])[A-Za-z0-9_-]{8,}+(?![@.][A-Za-z0-9])", r"^(?=.*[0-9])(?=.*[A-Za-z])[A-Za-z0-9_-]{24,}$"
CUE = r"([\p{L}_][\p{L}\p{N}_-]*)\s*[:=#]\s*[\"'(]?$"
CUE_CHARACTERS, CUE_WORDS = 96, 3
#: Part of the uses of a cue's rarest word that must stand beside values; words used anywhere introduce nothing.
CUE_SHARE = 0.05
WORD_GAP = r"[^\p{L}\p{N}]+"
#: Spans added by cues at most go to every task in this number; more are joined by a shuffle.
BROADCAST_ROWS = 500_000
SPAN = "array<struct<start:int,rank:int,end:int,value:string,before:string,after:string>>"


def valid(kind: str, value: Column) -> Column:
    """Whether a pattern's match is an entity of the kind."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    return {"email": F.lit(True), "key": F.lit(True), "ip": value.rlike(r"^0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(\.0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])){3}$"),
            "card": F.call_function("luhn_check", digits), "phone": F.length(digits).between(10, 15)}[kind]


def matches(text: Column, pattern: str, kind: str, rank: int) -> Column:
    """Valid matches with their places in code points and the characters on both sides.

    The text is split at the matches; a match starts after the lengths of all
    pieces and matches before it.
    """
    def placed(values, gaps):
        step = lambda a, p: F.struct(
            (a["at"] + F.length(p["gap"]) + F.length(p["value"])).alias("at"),
            F.when(valid(kind, p["value"]), F.array_append(a["found"], F.struct(
                (a["at"] + F.length(p["gap"])).alias("start"), F.lit(rank).alias("rank"), (a["at"] + F.length(p["gap"]) + F.length(p["value"])).alias("end"),
                p["value"].alias("value"), F.right(p["gap"], F.lit(CUE_CHARACTERS)).alias("before"), p["after"].alias("after")))).otherwise(a["found"]).alias("found"))
        after = F.transform(F.slice(gaps, 2, F.size(values)), lambda g: F.left(g, F.lit(CUE_CHARACTERS)))
        parts = F.arrays_zip(F.slice(gaps, 1, F.size(values)).alias("gap"), values.alias("value"), after.alias("after"))
        return F.aggregate(parts, F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("found")), step, lambda a: a["found"])

    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    return let(found, lambda values: F.when(F.size(values) == 0, F.array().cast(SPAN)).otherwise(placed(values, F.split(text, pattern, -1))))


def cues_of(before: Column, after: Column) -> Column:
    """Cues of a value, each with its words; a word before a colon, equals or number sign needs no further proof and has none."""
    cue = lambda name, words: F.struct(name.alias("cue"), words.alias("words"))
    words = lambda text: F.array_remove(F.split(F.lower(text), WORD_GAP), "")
    last = lambda w, n: F.slice(w, -n, n)
    first = lambda w, n: F.slice(w, 1, n)
    side = lambda text, cut, form: let(words(text), lambda w: F.filter(F.array(*(
        cue(F.when(F.size(w) >= n, F.format_string(form, F.array_join(cut(w, n), " "))), cut(w, n)) for n in range(1, CUE_WORDS + 1))), lambda c: c["cue"].isNotNull()))
    marked = F.lower(F.regexp_extract(before, CUE, 1))
    return F.concat(side(before, last, "%s _"), side(after, first, "_ %s"), F.when(marked != "", F.array(cue(F.concat(marked, F.lit(" = _")), F.array().cast("array<string>")))).otherwise(F.array().cast("array<struct<cue:string,words:array<string>>>")))


def telling_cues(cued: DataFrame, texts: DataFrame) -> DataFrame:
    """Cues of ``cued`` (``cue``, ``words``, ``value``) that stand beside several values and not just anywhere in ``texts`` (``text``)."""
    used = stored(cued.groupBy("cue").agg(F.count("*").alias("uses"), F.first("words").alias("words"), F.min("value").alias("low"), F.max("value").alias("high")).where("low <> high").drop("low", "high"), "cue-uses")
    wanted = stored(used.select(F.explode("words").alias("word")).distinct(), "cue-words")
    wanted = F.broadcast(wanted) if wanted.count() <= BROADCAST_ROWS else wanted
    spread = texts.select(F.explode(F.split(F.lower("text"), WORD_GAP)).alias("word")).join(wanted, "word", "left_semi").groupBy("word").agg(F.count("*").alias("count"))
    rarest = used.select("cue", "uses", F.explode("words").alias("word")).join(spread, "word").groupBy("cue", "uses").agg(F.min("count").alias("count"))
    return rarest.where(F.col("uses") >= CUE_SHARE * F.col("count")).select("cue").unionAll(used.where(F.size("words") == 0).select("cue"))


def reliable_cues(edges: DataFrame, *, rounds: int = 3, least: float = 0.5) -> DataFrame:
    """Cues (``cue``) whose values are mostly personal data.

    ``edges`` has ``cue``, ``value`` and ``seed``, whether the value is known
    to be personal data. Seeds count 1 and others begin with 0; each round
    scores cues by the mean of their distinct values with one unknown value
    added, and values by their best cue.
    """
    edges = stored(edges.groupBy("cue", "value").agg(F.max("seed").alias("seed")), "cue-values")
    scored = edges.withColumn("score", F.col("seed").cast("double"))
    for i in range(rounds):
        cues = stored(scored.groupBy("cue").agg((F.sum("score") / (F.count("*") + 1)).alias("trust")), "cue-scores")
        if i < rounds - 1:
            values = stored(edges.join(cues, "cue").groupBy("value").agg(F.max("trust").alias("trust")), "value-scores")
            scored = edges.join(values, "value").withColumn("score", F.when(F.col("seed"), 1.0).otherwise(F.col("trust")))
    return cues.where(F.col("trust") >= least).select("cue")


def personal_data(docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Adds ``base`` and ``spans`` to every row: places of personal data in the text.

    Both are arrays of (start, rank, end) by start and rank, in code points
    with the end exclusive; ``rank`` counts the kinds of ``PATTERNS`` from 0,
    followed by ``key``. ``base`` has the patterns' valid matches, ``spans``
    also long keys and what reliable cues introduce, both as ``key``. A null or empty text has none. Rows with
    null or repeated ids are kept, as are all columns but those two.
    """
    docs = docs.drop("base", "spans")
    text = F.coalesce(F.col(text_column), F.lit(""))
    key = F.xxhash64(id_column, text_column)
    kinds = {**PATTERNS, "key": KEY_VALUE}
    found = {kind: matches(text, pattern, kind, rank) for rank, (kind, pattern) in enumerate(kinds.items())}
    held = stored(docs.select(key.alias("_row"), F.concat(*(found[k] for k in PATTERNS)).alias("seeds"), found["key"].alias("others")), "personal-data")
    apart = F.filter("others", lambda s: ~F.exists("seeds", lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"])))
    values = held.select("_row", F.inline(F.concat("seeds", apart))).withColumn("seed", (F.col("rank") < len(PATTERNS)) | F.col("value").rlike(KEY_SEED))
    values = stored(values.select("_row", "start", "rank", "end", F.lower("value").alias("value"), "seed", cues_of(F.col("before"), F.col("after")).alias("cues")), "cued-values")
    cued = values.select("_row", "start", "rank", "end", "value", "seed", F.inline("cues"))
    cued = stored(cued.join(telling_cues(cued, docs.select(text.alias("text"))), "cue", "left_semi").drop("words"), "telling-cues")
    others = F.col("rank") == len(PATTERNS)
    new = cued.where(others).join(reliable_cues(cued.select("cue", "value", "seed")), "cue", "left_semi").select("_row", "start", "rank", "end")
    new = new.unionAll(values.where(others & F.col("seed")).select("_row", "start", "rank", "end"))
    new = stored(new.groupBy("_row").agg(F.collect_set(F.struct("start", "rank", "end")).alias("added")), "discovered-spans")
    new = F.broadcast(new) if new.count() <= BROADCAST_ROWS else new
    bare = lambda spans: F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["rank"].alias("rank"), s["end"].alias("end")))
    base = F.sort_array(bare(F.concat(*(found[k] for k in PATTERNS))))
    joined = docs.select(F.struct("*").alias("document"), key.alias("_row"), base.alias("base")).join(new, "_row", "left")
    added = F.coalesce("added", F.array().cast("array<struct<start:int,rank:int,end:int>>"))
    return joined.select("document.*", "base", F.sort_array(F.concat("base", added)).alias("spans"))


def listed(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    names = F.array(*map(F.lit, [*PATTERNS, "key"]))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["rank"]), s["start"], s["end"])), ",")


def redacted(text: Column, spans: Column) -> Column:
    """The text with ``[kind]`` in place of each span; of overlapping spans the first names the place."""
    names = F.array(*(F.lit(f"[{k}]") for k in [*PATTERNS, "key"]))
    step = lambda a, s: F.struct(
        F.greatest(a["at"], s["end"]).alias("at"),
        F.when(s["start"] < a["at"], a["parts"]).otherwise(F.concat(a["parts"], F.array(F.substring(text, a["at"] + 1, s["start"] - a["at"]), F.get(names, s["rank"])))).alias("parts"))
    built = F.aggregate(spans, F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts")), step,
                        lambda a: F.concat(F.array_join(a["parts"], ""), F.substring(text, a["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, built).otherwise(text)
