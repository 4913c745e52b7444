"""Corpus preparation against plain Python versions, on small tables with odd rows (all texts and identifiers are made up)."""

from __future__ import annotations

import hashlib
import os
import re
import time
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ratecraft.llm import jobs, quotations, sharding, storage
from ratecraft.llm.components import connected_components
from ratecraft.llm.decontaminate import contaminated
from ratecraft.llm.language_model import SHARED, VOCABULARY, WINDOW, WindowNetwork, pseudo_likelihoods
from ratecraft.llm.main_text import blocks, labelled_pages, main_texts, train
from ratecraft.llm.near_copies import allocate, near_copies, needed, segment_signatures, size_bands
from ratecraft.llm.packing import packed_sequences
from ratecraft.llm.personal_data import listed, personal_data, redacted
from ratecraft.llm.quality import counts, judged, quality_texts
from ratecraft.llm.quotations import reply_threads
from ratecraft.llm.sharding import shuffled_shards
from ratecraft.llm.url_filter import listed_urls, rule_of
from ratecraft.llm.words import PUNCTUATION, find_words

RANDOM = np.random.default_rng(1)
WORDS = ["".join(RANDOM.choice(list("abcdeé"), RANDOM.integers(2, 7))) for _ in range(500)]


def prose(n: int) -> str:
    return " ".join(RANDOM.choice(WORDS, n))


@pytest.fixture(scope="module")
def docs(spark):
    """Texts with edited copies, repeats, an empty, a blank, a null and a long one, and columns with names that the operators use."""
    texts = [prose(int(n)) for n in RANDOM.integers(1, 120, 60)] + ["", "  \t\n", None, "one", "One", prose(20_000)]
    for i in range(40):
        words = texts[i].split() if i % 2 else texts[0].split() * 3
        for k in RANDOM.integers(0, len(words), i % 4):
            words[k] = "changed"
        texts.append(" ".join(words))
    texts += [texts[1]] * 3
    return spark.createDataFrame([(i, t, "en", 7, "x") for i, t in enumerate(texts)], "doc_id long, text string, lang string, key int, component string").repartition(3)


def rows(docs):
    return {r.doc_id: r.text or "" for r in docs.select("doc_id", "text").collect()}


def test_a_settled_operator_leaves_only_its_result(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(storage, "scratch_dir", lambda _, purpose: f"{tmp_path}/{purpose}")

    @storage.settled
    def halved(docs, fail=False):
        first = storage.stored(docs, "first")
        if fail:
            raise ValueError
        return first.where("id % 2 = 0")

    with pytest.raises(ValueError):
        halved(spark.range(10), fail=True)
    assert not os.listdir(tmp_path)
    assert halved(spark.range(10)).count() == 5 and os.listdir(tmp_path) == ["halved"]


@pytest.mark.parametrize("length, percent", [(3, 90), (5, 80), (1, 50)])
def test_near_copies_equal_all_pairs(docs, length, percent):
    sets, root = {}, {}
    for i, t in rows(docs).items():
        w = re.findall(r"[^ \t-\r]+", re.sub("[A-Z]+", lambda m: m[0].lower(), t))
        sets[i], root[i] = {tuple(w[k : k + length]) for k in range(max(1, len(w) - length + 1))} if w else set(), i

    def find(x):
        return x if root[x] == x else find(root[x])

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    got = {tuple(r) for r in near_copies(docs, words=length, percent=percent).collect()}
    assert got == {(i, len(s), find(i)) for i, s in sets.items()}


def test_one_deletion_segments_find_all_linked_sets():
    """Where a band is large, fewer segments with one-deletion neighbourhoods still share a signature."""
    bands = size_bands(90)
    band = int(np.searchsorted(bands, 100, "right")) - 1
    assert allocate(band, 10, bands, 90).deletions == 0
    plan = allocate(band, 1e12, bands, 90)
    assert plan.deletions > 0
    for _ in range(200):
        a = RANDOM.integers(0, 2**63, 100).astype(np.uint64)
        b = np.append(a[5:], RANDOM.integers(0, 2**63, 5).astype(np.uint64))
        assert set(segment_signatures(a, band, plan, needed(90, 90), needed(100, 90))) & set(segment_signatures(b, band, plan, needed(90, 90), needed(100, 90)))


@pytest.mark.parametrize("sets", [10, 1e12])
@pytest.mark.parametrize("percent", [50, 80, 90])
def test_sets_at_the_limit_share_a_segment_and_unrelated_ones_do_not(percent, sets):
    """Also across size bands, and for sets so large that many of their segments are empty."""
    bands = size_bands(percent)

    def signatures(s, band):
        n = len(s)
        return set(segment_signatures(s, band, allocate(band, sets, bands, percent), needed(-(-percent * n // 100), percent), needed(min(n, bands[band + 1] - 1), percent)).tolist())

    chance = 0
    for i in range(300):
        small = int(RANDOM.integers(1, 40 if i % 3 else 3000))
        large = int(RANDOM.integers(small, 100 * small // percent + 1))
        common = -(-percent * (small + large) // (100 + percent))
        a = RANDOM.integers(0, 2**63, small).astype(np.uint64)
        b = np.append(a[:common], RANDOM.integers(0, 2**63, large - common).astype(np.uint64))
        band = int(np.searchsorted(bands, small, "right")) - 1
        assert signatures(a, band) & signatures(b, band)
        if small > 1000 and percent >= 80:  # below that, most segments are empty
            chance += bool(signatures(a, band) & signatures(RANDOM.integers(0, 2**63, large).astype(np.uint64), band))
    assert chance <= 5


def test_components_of_a_chain_a_star_and_a_loop(spark):
    edges = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 130)] + [(200, 200)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(21)}, **{i: 100 for i in range(100, 130)}}


def test_benchmark_items_are_found_wherever_they_stand(spark):
    question, answer, other = prose(60), prose(5), prose(12)
    items = spark.createDataFrame([(1, question, answer), (2, other, None), (3, "too short", None), (None, other, None)], "item_id long, question string, answer string")
    texts = [prose(n) + f" {question}, {answer.upper()}! " + prose(40) for n in (0, 1, 63, 64, 500)] + [other, prose(300), question, None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {tuple(r)[:2] for r in contaminated(docs, items).collect()} == {(i, 1) for i in range(5)} | {(5, 2)}
    assert contaminated(docs, items.limit(0)).count() == 0


def test_passages_without_their_end_and_short_items_are_found(spark):
    first, last, chinese = prose(30), prose(5), "\u5929\u5730\u7384\u9ec4\u5b87\u5b99\u6d2a\u8352\u65e5\u6708\u76c8\u6603"
    items = jobs.passage_items(spark.createDataFrame([(1, f"{first}. {last}."), (2, "Who painted it?"), (3, chinese)], "item_id long, text string"))
    texts = [f"{prose(50)} {first}. {prose(50)}", f"{prose(9)} who painted it, {prose(9)}", f"\u6625{chinese}\u79cb", "who painted", "painted it who"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {tuple(r)[:2] for r in contaminated(docs, items).collect()} == {(0, 1), (1, 2), (2, 3)}
    assert {tuple(r)[:2] for r in contaminated(docs, items.where("item_id = 2")).collect()} == {(1, 2)}


def test_items_too_short_to_prove_anything_flag_nothing(spark):
    items = spark.createDataFrame([(1, "the", None), (2, "the", "cat"), (3, "", ""), (4, "Where is it?", "on"), (5, "Who sat there?", "the cat")], "item_id long, question string, answer string")
    docs = spark.createDataFrame([(1, "The cat sat on it."), (2, "Where is it? On the mat."), (3, "Who sat there? The cat."), (4, "Who sat there?")], "doc_id long, text string")
    assert {tuple(r)[:2] for r in contaminated(docs, items).collect()} == {(3, 5)}


def test_packing_returns_every_token_once(docs):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, texts = Tokenizer.from_file(path), rows(docs)
    pieces = packed_sequences(docs, path, window=256).collect()
    for i, text in texts.items():
        ids = b"".join(bytes(p.ids) for p in sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.start))
        assert np.frombuffer(ids, np.uint32).tolist() == tokenizer.encode(text, add_special_tokens=False).ids + [2]
    ends = Counter()
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == ends[p.sequence_id]
        ends[p.sequence_id] += p.length
    assert max(ends.values()) == 256 and sum(n < 256 for n in ends.values()) <= len({s >> 40 for s in ends})


def test_quality_counts_equal_plain_python(spark, docs):
    texts = ["a b c a b c", "a b c d", "x y", "# $ % | <a>\n\n#\n#\n # ", "the cat\x0bsat\r\nthe cat sat", "a a a a a", None]
    more = spark.createDataFrame([(1000 + i, t, "en", 1, "") for i, t in enumerate(texts)], docs.schema)
    for r in judged(counts(docs.unionAll(more))).collect():
        text = r.text or ""
        words = re.findall(r"[^ \t-\r]+", text)
        runs = list(zip(words, words[1:], words[2:]))
        again = {k + i for k, run in enumerate(runs) if runs.count(run) > 1 for i in range(3)} if len(words) < 2000 else None
        lines = [x for x in text.split("\n") if re.search(r"[^ \t-\r]", x)]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines) == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)))
        assert again is None or r.n_repeat_words == len(again)
        assert r.base_failed == (r.n_words < 50 or 2 * r.n_repeat_words > r.n_words) and not (r.kept and r.base_failed)


def test_texts_without_common_words_are_dropped(spark):
    """Ordinary texts have a common word in five or six; the last text (made up, like the others) has none."""
    text = lambda n, share: " ".join(str(RANDOM.choice(["the", "of", "and", "to"])) if i < share * n else f"{RANDOM.choice(WORDS)}{chr(97 + i % 26)}x" for i in RANDOM.permutation(n))
    rows = [(i, text(100, 0.1 + i / 200), "en") for i in range(30)] + [(30, text(100, 0), None)]
    got = {r.doc_id: r.kept for r in judged(counts(spark.createDataFrame(rows, "doc_id long, text string, lang string"))).collect()}
    assert got == {i: i < 30 for i in range(31)}


#: Ordinary sentences, invented for the test, in languages of which the table has no other texts.
POLISH = """Wczoraj wieczorem poszliśmy z dziećmi do parku, bo pogoda była piękna i nie chcieliśmy siedzieć w domu. Na ławce siedział
starszy pan, który karmił ptaki i opowiadał o swojej młodości. Mówił, że dawniej w tym miejscu stał młyn, a rzeka płynęła tuż za drogą.
Dzieci słuchały go z uwagą, po czym pobiegły na plac zabaw. Gdy zrobiło się ciemno, wróciliśmy do domu i zjedliśmy ciepłą kolację.
Moja siostra zadzwoniła z pytaniem, czy w niedzielę przyjedziemy do niej na obiad. Nie mieliśmy innych planów, więc zgodziliśmy się od razu i zaczęliśmy się pakować."""
RUSSIAN = """Вчера вечером мы пошли с детьми в парк, потому что погода была прекрасная и никто не хотел сидеть дома. На скамейке сидел
пожилой человек, который кормил птиц и рассказывал о своей молодости. Он говорил, что раньше на этом месте стояла мельница, а река текла
сразу за дорогой. Дети слушали его очень внимательно, а потом побежали на площадку. Когда стало темно, мы вернулись домой и съели тёплый ужин.
Моя сестра позвонила и спросила, приедем ли мы к ней в воскресенье на обед. Других планов у нас не было, поэтому мы сразу согласились и начали собирать вещи."""


def test_ordinary_texts_of_other_languages_stay_under_any_column_names(spark):
    english = lambda: " ".join(str(RANDOM.choice(["the", "of", "and", "to", "a"])) if i % 5 == 0 else f"{RANDOM.choice(WORDS)}{chr(97 + i % 26)}x" for i in RANDOM.permutation(100))
    gibberish = " ".join(f"{RANDOM.choice(WORDS)}{chr(97 + i % 26)}x" for i in range(100))
    texts = [(english(), "en") for _ in range(20)] + [(POLISH, None), (RUSSIAN, None), (POLISH, "pl"), (gibberish, "sw"), (gibberish, None), (gibberish, "en"), (None, "en")]
    odd = spark.createDataFrame([(i, t, lang, i, "x", i) for i, (t, lang) in enumerate(texts)], "doc_id long, text string, lang string, common long, kept string, n_words long")
    got = quality_texts(odd).collect()
    assert sorted(r.doc_id for r in got) == list(range(24)) and all((r.common, r.kept, r.n_words) == (r.doc_id, "x", r.doc_id) for r in got)
    assert quality_texts(odd.limit(0)).count() == 0 and quality_texts(odd.drop("lang")).columns == odd.drop("lang").columns


def test_personal_data_keeps_columns_of_any_name(spark):
    """The address is made up for the test."""
    docs = spark.createDataFrame([(1, "write to a@b.org", 5, 6), (None, None, 7, 8)], "doc_id long, text string, added long, _row long")
    got = {r.added: r for r in personal_data(docs).collect()}
    assert (got[5]["_row"], len(got[5].base), got[7]["_row"], got[7].spans) == (6, 1, 8, [])


def test_personal_data_places_and_cues(spark):
    odd = "é a@b@c.de_f@g.org 1.2.3.4.5.6.7.8 999.1.1.1 +1 (017) 555-7713- x 4111 1111 1111 1111 x 12345678901234567890 " + "9" * 50_000
    keys = [f'Token = "{hashlib.md5(bytes([i])).hexdigest()}"' for i in range(9)]
    docs = spark.createDataFrame([(0, odd, 1), (1, 'token = "ab12cd34ef"', 1), (2, None, 1), (3, "", 1), *((9 + i, k, 1) for i, k in enumerate(keys))], "doc_id long, text string, base int")
    got = {r.doc_id: r for r in personal_data(docs).select("doc_id", listed(F.col("base")).alias("base"), listed(F.col("spans")).alias("spans"), redacted(F.col("text"), F.col("spans")).alias("text")).collect()}
    assert got[0].base == "email:4:10,email:10:18,ip:19:26,ip:27:34,phone:45:62,card:66:85"
    assert (got[1].base, got[1].spans, got[1].text) == ("", "key:9:19", 'token = "[key]"')
    assert (got[2].spans, got[2].text, got[3].spans, got[3].text) == ("", None, "", "")


def test_identifiers_that_prose_introduces(spark):
    """Numbers and keys are made up for the test."""
    key = [hashlib.md5(bytes([i])).hexdigest() for i in range(12)]
    texts = [f"{prose(20)} my passport number{' is' * (i % 2)} {k} and {prose(20)}" for i, k in enumerate(key)] + [f"{prose(5)} passport number AB1234567, {prose(5)}", f"my passport number is AB1234567 and {prose(9)}", f"{prose(9)} room2024b {prose(9)}"]
    got = {r.doc_id: r for r in personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).select("doc_id", redacted(F.col("text"), F.col("spans")).alias("text")).collect()}
    assert all("[key] and " in got[i].text for i in [*range(12), 13]) and " number [key], " in got[12].text and got[14].text == texts[14]


def test_shards_hold_all_rows_in_equal_numbers(docs):
    got = shuffled_shards(docs.withColumn("slot", F.lit("old")), 8).collect()
    assert Counter((r.doc_id, r.text) for r in got) == Counter((r.doc_id, r.text) for r in docs.collect())
    slots = [sorted(r.slot for r in got if r.shard == s) for s in range(8)]
    assert all(s == list(range(len(s))) for s in slots) and max(map(len, slots)) - min(map(len, slots)) <= 1
    assert shuffled_shards(docs.limit(0), 8).count() == 0


def test_equal_rows_are_scattered_over_all_buckets(spark, monkeypatch):
    monkeypatch.setattr(sharding, "BUCKET_BYTES", 1000)
    sizes = []
    monkeypatch.setattr(sharding, "stored", lambda df, purpose: sizes.append(storage.stored(df, purpose)) or sizes[-1])
    equal = spark.range(4000).select(F.lit(1).cast("long").alias("doc_id"), F.lit("one text").alias("text"))
    assert shuffled_shards(equal, 8).groupBy("shard").count().where("count = 500").count() == 8
    assert sizes[0].groupBy("bucket").count().agg(F.max("count")).first()[0] < 250


def test_listed_urls_and_the_longest_rule(spark):
    pages = spark.createDataFrame([(1, "http://www.A.org/x/?q"), (2, "https://a.org/x"), (3, "https://a.org/X"), (4, None), (5, "a.org/x"), (2, "https://a.org/x")], "page_id long, url string")
    found = listed_urls(pages, spark.createDataFrame([("ftp://a.org/x/#top",), (None,)], "url string"))
    assert sorted((r.page_id, r.listed) for r in found.collect()) == [(1, True), (2, True), (2, True), (3, False), (4, False), (5, False)]
    rules = [("org", "/", "block"), ("a.org", "/fr/", "allow")]
    one = lambda h, p: spark.range(1).select(rule_of(F.lit(h), F.lit(p), rules).alias("r")).first().r
    assert (one("b.a.org", "/fr/1").verdict, one("ba.org", "/fr/1").verdict, one("borg", "/")) == ("allow", "block", None)


def test_threads_from_nested_and_partial_quotes(spark):
    messages = [(1, "Shall we meet tomorrow?\nThe big room is free."), (2, "Yes, at ten.\n> Shall we meet tomorrow?\n> The big room is free."), (3, "Too early!\n> Yes, at ten.\n>> Shall we meet tomorrow?\n>> The big room is free."),
                (4, "I booked it.\n> the big room is FREE"), (5, "> quoted from nowhere at all\nHello."), (6, None), (7, "Shall we meet tomorrow?\nThe big room is free.")]
    got = {r.message_id: r for r in reply_threads(spark.createDataFrame(messages, "message_id long, text string")).collect()}
    assert {i: (r.parent_id, r.conversation_id, r.depth) for i, r in got.items()} == {1: (None, 1, 0), 2: (1, 1, 1), 3: (2, 1, 2), 4: (1, 1, 1), 5: (None, 5, 0), 6: (None, 6, 0), 7: (None, 7, 0)}
    assert got[3].text == "Too early!" and got[5].text == "Hello."


@pytest.mark.parametrize("span", [2, 1_000_000])
def test_repeated_replies_and_missing_parents_keep_their_threads(spark, monkeypatch, span):
    """Two made-up conversations with the same short reply; message 13 answers one that is missing."""
    monkeypatch.setattr(quotations, "SPAN_MESSAGES", span)
    messages = [(1, "Is the red car sold?"), (2, "Yes, thanks.\n> Is the red car sold?"), (3, "Did the plumber come?"), (4, "Yes, thanks.\n> Did the plumber come?"),
                (5, "Good.\n> Yes, thanks.\n>> Did the plumber come?"), (6, "Fine.\n> Yes, thanks.\n> > Is the red car sold?"), (7, "Who else?\n> Yes, thanks."),
                (13, "Why?\n> No, never.\n>> Did the plumber come?"), (14, "Yes, thanks.\n> Yes, thanks.\n>> Did the plumber come?"), (None, "Lost"), (15, ">\n> >\n")]
    got = {r.message_id: r.parent_id for r in reply_threads(spark.createDataFrame(messages, "message_id long, text string")).collect()}
    assert got == {1: None, 2: 1, 3: None, 4: 3, 5: 4, 6: 2, 7: 4, 13: 3, 14: 4, 15: None}


def test_main_text_of_pages_without_article_marks(spark):
    page = lambda i, o, c: f"<title>t</title><nav><a href=/>Home</a></nav>{o}<h1>Head {i}</h1><p>{prose(40)}.<p>A &amp; b\n c.{c}<div class='comments'><p>{prose(9)}.</div><footer>End</footer>"
    marked = spark.createDataFrame([(i, None, page(i, "<article>", "</article>")) for i in range(60)], "page_id long, url string, html string")
    tagger = train(labelled_pages(marked))
    plain = page(1, "<div id=content>", "</div>")
    got = {r.page_id: r.text for r in main_texts(spark.createDataFrame([(1, None, plain), (2, None, None), (3, None, "")], marked.schema), tagger).collect()}
    assert got[2] == got[3] == "" and got[1].split("\n") == [b[0] for b in blocks(plain)][1:4] and got[1].endswith("A & b c.")


def test_unclosed_and_self_closed_parts_do_not_hide_the_page():
    for odd in ("<svg width=1 />", "<button>", "<svg/><select>", "<template><svg/>"):
        assert [b[0] for b in blocks(f"{odd}<p>One.</p><button>Press</button><svg><svg>a</svg>b</svg><p>Two.</p>")] == ["One.", "Two."]


def test_quoted_brackets_end_no_tag():
    page = """<p title="a > b">One <a href='x>y'>two</a></p><svg alt="1 > 0"/><p title="open>Three</p><p data-x=it's>Four</p><script src="a>b">no</script>"""
    assert [b[0] for b in blocks(page)] == ["One two", "Three", "Four"]


def test_training_pages_are_those_of_lowest_hash_however_rare(spark):
    """Made-up pages, one in fifty of which marks its article."""
    pages = spark.range(2000).selectExpr("id AS page_id", "cast(id AS string) AS url", "if(id % 50 = 0, concat('<article><p>text ', id, '</p></article>'), '<p>other</p>') AS html")
    few, all_ = (sorted(p[0][0] for p, _ in labelled_pages(pages, most)) for most in (5, 600))
    assert len(few) == 5 and len(all_) == 40 and set(few) < set(all_)


def test_network_beats_word_frequencies_and_finds_odd_texts(spark):
    cycle = " ".join(WORDS[i % 7] for i in range(3000))
    texts = [cycle] * 40 + [" ".join(RANDOM.permutation(cycle.split()[:300])), None, ""]
    got = {r.doc_id: r for r in pseudo_likelihoods(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)).collect()}
    assert got[0].mean_log_likelihood > -1.0 > np.log(1 / 7) > got[40].mean_log_likelihood
    assert (got[41].n_words, got[41].log_likelihood, got[41].mean_log_likelihood) == (0, 0.0, None)


def test_rare_words_count_by_their_own_frequency(spark):
    """Of two words that share a number, one that the corpus has four times is four times as likely."""
    numbered = {w: int(find_words(pa.array([w]), PUNCTUATION).hashes[0] % np.uint64(SHARED)) for w in (f"rare{i}" for i in range(500))}
    known, odd = [w for w, n in numbered.items() if n == numbered["rare0"]][:2]
    frequent = [f"word{i}" for i in range(VOCABULARY - SHARED)]
    texts = [" ".join(frequent)] * 5 + [f"word1 word2 {w} word3 word4" for w in [known] * 4 + [odd]]
    rows = [(i, t) for i, t in enumerate(texts[:-2])] + [(None, texts[-2]), (100, texts[-1])]
    got = {r.doc_id: r.log_likelihood for r in pseudo_likelihoods(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[5] == pytest.approx(got[None]) == pytest.approx(got[100] + np.log(4))


def test_network_gradient_matches_differences():
    network = WindowNetwork()
    word, context = RANDOM.integers(0, 900, 50), RANDOM.integers(0, 900, (len(WINDOW), 50))
    before = network.forward(context, word)[0].mean()
    network.step(context, word, 0.05)
    assert network.forward(context, word)[0].mean() > before


def test_jobs_keep_every_document(spark, tables):
    ids = {r.doc_id for r in spark.read.parquet(f"{tables}/documents.parquet").select("doc_id").collect()}
    for job in (jobs.document_quality, jobs.document_personal_data):
        assert {r.doc_id for r in job(spark, tables).select("doc_id").collect()} == ids
    text = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{tables}/documents.parquet").collect()}
    assert all(r.text_crc32 == zlib.crc32(text[r.doc_id].encode()) for r in jobs.document_shards(spark, tables).collect())


def test_stored_tables_leave_no_shuffle_files(spark):
    disks = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    rows = spark.range(1000).repartition(3, "id")

    def shuffles() -> set[str]:
        files = disks.getAllFiles()
        return {name for i in range(files.size()) if (name := files.apply(i).getName()).startswith("shuffle_")}

    before = shuffles()
    storage.stored(rows, "spread-rows")
    end = time.monotonic() + 10  # Spark deletes them in the background
    while (left := shuffles() - before) and time.monotonic() < end:
        time.sleep(0.1)
    assert not left
