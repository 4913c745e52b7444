"""Quality rules: counts of a text's words, and how far its characters and common words are from those of known languages."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratecraft.llm.storage import stored

WORD_BREAK = r"[\x20\x09-\x0D]+"
#: Frequent words of languages written in Latin letters.
COMMON_WORDS = {
    "en": ["the", "of", "and", "to", "in", "a", "is", "that", "for", "it", "was", "on", "with", "as", "by"],
    "de": ["der", "die", "und", "in", "den", "von", "zu", "das", "mit", "sich", "des", "auf", "für", "ist", "im"],
    "fr": ["de", "la", "le", "et", "les", "des", "en", "un", "du", "une", "que", "est", "pour", "qui", "dans"],
    "es": ["de", "la", "que", "el", "en", "y", "a", "los", "se", "del", "las", "un", "por", "con", "no"],
    "it": ["di", "e", "che", "la", "il", "per", "non", "è"],
    "pt": ["de", "que", "e", "o", "do", "da", "em", "não"],
    "nl": ["de", "het", "een", "van", "en", "in", "is", "dat"],
    "pl": ["w", "i", "na", "z", "się", "nie", "do", "że"],
    "cs": ["a", "se", "v", "na", "je", "že", "to", "s"],
    "sk": ["a", "sa", "v", "na", "je", "že", "to", "s"],
    "hr": ["i", "u", "je", "se", "na", "da", "su", "za"],
    "sv": ["och", "i", "att", "det", "som", "en", "på", "är"],
    "da": ["og", "i", "at", "det", "er", "en", "til", "på"],
    "no": ["og", "i", "det", "er", "som", "en", "til", "på"],
    "fi": ["ja", "on", "ei", "että", "se", "oli", "hän", "mutta"],
    "et": ["ja", "on", "ei", "et", "see", "ta", "oli", "kui"],
    "hu": ["a", "az", "és", "hogy", "nem", "is", "egy", "ez"],
    "ro": ["de", "și", "în", "a", "la", "cu", "nu", "să"],
    "tr": ["bir", "ve", "bu", "için", "da", "de", "ile", "çok"],
    "id": ["yang", "dan", "di", "itu", "dengan", "untuk", "tidak", "ini"],
    "vi": ["và", "của", "là", "có", "không", "một", "được", "người"],
}
#: Share of common words that is usual in languages without texts in the table.
USUAL_SHARE = 0.12
#: Bytes per character in UTF-8 up to which a text is written in Latin letters, the only ones with references.
LATIN_BYTES = 1.5
SYMBOLS = "[#*$%&|<>]"
#: Character classes beside symbols and other characters, most of which are small letters.
CLASSES = {"capitals": "[A-ZÀ-ÖØ-Þ]", "digits": "[0-9]", "punctuation": r"[.,;:!?'\"()\-]"}
MADE = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "common", "latin", "classes", "character_distance", "word_distance", "base_failed", "kept", "_words", "_classes"]


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once a row, also where lambdas inside it read the value for each element."""
    return F.transform(F.array(value), body).getItem(0)


def words_of(text: Column) -> Column:
    """Runs of characters other than ASCII white space."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WORD_BREAK), "")


def repeated_words(words: Column) -> Column:
    """Number of words that lie in a run of three words found twice or more.

    Runs are sorted by hash with their positions in the lowest bits, so equal
    runs are neighbours and no run is compared with all others.
    """
    up, down = (lambda x, n, f=f: F.call_function(f, x, n) for f in ("shiftleft", "shiftright"))

    def marked(bits):
        run = lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2))
        runs = F.sort_array(F.transform(F.sequence(F.lit(0), F.size(words) - 3), lambda i: up(down(run(i), bits), bits).bitwiseOR(i.cast("long"))))
        return let(runs, lambda runs: covered(runs, bits))

    def covered(runs, bits):
        same = F.filter(F.sequence(F.lit(1), F.size(runs) - 1), lambda k: down(F.get(runs, k).bitwiseXOR(F.get(runs, k - 1)), bits) == 0)
        place = lambda x: x - up(down(x, bits), bits)
        places = let(same, lambda same: F.array_distinct(F.concat(F.transform(same, lambda k: place(F.get(runs, k - 1))), F.transform(same, lambda k: place(F.get(runs, k))))))
        step = lambda a, x: F.struct(x.alias("last"), (a["total"] + F.least(x - a["last"], F.lit(3).cast("long"))).alias("total"))
        return F.aggregate(F.sort_array(places), F.struct(F.lit(-3).cast("long").alias("last"), F.lit(0).cast("long").alias("total")), step, lambda a: a["total"])

    return F.when(F.size(words) < 4, F.lit(0).cast("long")).otherwise(let(F.ceil(F.log2(F.size(words) + 1)).cast("int"), marked))


def counts(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """The word counts and the two histograms that the rules judge, beside the columns of ``docs``.

    A null text has no words. Columns of ``docs`` with the names of the counts
    are replaced; a missing ``lang`` is added as null.
    """
    docs = docs.drop(*MADE)
    if "lang" not in docs.columns:
        docs = docs.withColumn("lang", F.lit(None).cast("string"))
    text = F.coalesce(F.col(text_column), F.lit(""))
    solid = text
    for space in " \t\n\x0b\f\r":
        solid = F.replace(solid, F.lit(space), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))

    def measured(words):
        every = sorted({w for common in COMMON_WORDS.values() for w in common})
        held = F.filter(words, lambda w: w.isin(every))
        within = lambda held, common: F.size(F.filter(held, lambda w: w.isin(common)))
        histogram = let(held, lambda held: F.array(*(within(held, common) for common in COMMON_WORDS.values())))
        return F.struct(F.size(words).cast("long").alias("n_words"), repeated_words(words).alias("n_repeat_words"), histogram.alias("common"))

    classes = F.array(*(F.regexp_count(text, F.lit(p)) for p in CLASSES.values()))
    return docs.select(
        "*", let(words_of(text), measured).alias("_words"), F.length(solid).cast("long").alias("word_chars"), F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        (F.octet_length(text) <= LATIN_BYTES * F.length(text)).alias("latin"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"), classes.alias("_classes"),
    ).select("*", "_words.*", F.array_append("_classes", F.col("n_symbols").cast("int")).alias("classes")).drop("_words", "_classes")


def shares(histogram: Column, total: Column) -> Column:
    """Parts of the total in each class, with what is in none of them as the last."""
    total = F.greatest(total, F.lit(1))
    rest = 1 - F.aggregate(histogram, F.lit(0.0), lambda a, x: a + x / total)
    return F.concat(F.transform(histogram, lambda x: x / total), F.array(F.greatest(rest, F.lit(0.0))))


def divergence(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance (base 2, from 0 to 1) of two distributions."""
    part = lambda x, m: F.when(x > 0, x * F.log2(x / m)).otherwise(0.0)
    terms = F.zip_with(p, q, lambda x, y: (part(x, (x + y) / 2) + part(y, (x + y) / 2)) / 2)
    return F.sqrt(F.greatest(F.aggregate(terms, F.lit(0.0), lambda a, x: a + x), F.lit(0.0)))


def two_classes(part: Column) -> Column:
    """A share and what is left of the whole."""
    return F.array(part, 1 - part)


def language_references(counted: DataFrame) -> dict[str, tuple[list[float], float]]:
    """Mean character-class shares, and mean share of the language's common words, of the texts of each known language."""
    own = counted.where(F.col("lang").isin(list(COMMON_WORDS)) & (F.col("n_words") > 0))
    place = F.array_position(F.array(*map(F.lit, COMMON_WORDS)), F.col("lang")).cast("int")
    own = own.select("lang", shares(F.col("classes"), F.col("word_chars")).alias("x"), (F.get("common", place - 1) / F.col("n_words")).alias("y"))
    means = own.groupBy("lang").agg(F.array(*(F.avg(F.col("x")[i]) for i in range(len(CLASSES) + 2))).alias("x"), F.avg("y").alias("y"))
    return {r.lang: (r.x, r.y) for r in means.collect()}


def judged(counted: DataFrame, *, min_words: int = 50, most_repeated: int = 50, guard_words: int = 80, most_characters: float = 0.32, most_words: float = 0.2) -> DataFrame:
    """Adds a verdict to every row of ``counts``, which are read twice and so best written first.

    ``base_failed``: the text has fewer than ``min_words`` words, or more than
    ``most_repeated`` per cent of them lie in repeated runs of three words.
    ``kept``: it has not, and the Jensen-Shannon distance to the nearest
    language is at most ``most_characters`` for character classes and
    ``most_words`` for the share of its common words; ordinary texts are within
    0.15 and texts without common words at 0.25 or more. Texts of fewer than ``guard_words`` words
    have too few of either to be judged by distance. Common words are not judged
    in other scripts, nor where ``lang`` names a language without a list of them.

    The languages' references are means over all texts whose ``lang`` is
    known; common words of languages without texts are compared with a usual
    share. Without any such texts no distance is judged.
    """
    references = language_references(counted)
    nearest = lambda distances: F.array_min(F.array(*distances)) if references else F.lit(0.0)
    usual = {lang: references[lang][1] if lang in references else USUAL_SHARE for lang in COMMON_WORDS if references}
    part = lambda lang: F.col("common")[list(COMMON_WORDS).index(lang)] / F.greatest("n_words", F.lit(1))
    listed = F.col("latin") & F.coalesce(F.col("lang").isin(list(COMMON_WORDS)), F.lit(True))
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    distant = (F.col("character_distance") > most_characters) | (listed & (F.col("word_distance") > most_words))
    return (counted.withColumn("character_distance", let(shares(F.col("classes"), F.col("word_chars")), lambda x: nearest(divergence(x, F.lit(r[0])) for r in references.values())))
            .withColumn("word_distance", nearest(divergence(two_classes(part(lang)), F.lit([share, 1 - share])) for lang, share in usual.items()))
            .withColumn("base_failed", failed).withColumn("kept", ~failed & ((F.col("n_words") < guard_words) | ~distant)).drop("common", "latin", "classes"))


def quality_texts(docs: DataFrame) -> DataFrame:
    """Rows of ``docs`` whose text the rules keep, with their own columns, whatever their names."""
    lang = F.col("lang") if "lang" in docs.columns else F.lit(None).cast("string")
    counted = counts(docs.select("text", lang.alias("lang"), F.struct(*docs.columns).alias("document"))).drop("text")
    return judged(stored(counted, "text-counts")).where("kept").select("document.*")
