"""Main text of web pages: a linear-chain conditional random field labels each page's text blocks.

A block is the text between two block-level tags. Its features are the tags
and the words in classes and ids above it, and the shape of its text.
"""

from __future__ import annotations

import html
import math
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Pages that train the model at most.
TRAINING_PAGES = 600
#: The rest of a tag: to the first ``>`` outside quoted values, or if quotes are left open, to the first one.
REST = r"""(?:(?:[^<>"']|"[^"<]*"|'[^'<]*')*+>|[^<>]*>)"""
UNSEEN = re.compile(rf"(?is)<!--.*?(?:-->|$)|<(script|style|title|textarea)\b{REST}.*?(?:</\1\s*>|$)")
#: Parts that hold no main text; one that is never closed does not reach over the rest of the page.
ASIDE = re.compile(rf"(?i)<(/?)(noscript|template|svg|select|button)\b{REST}")
TAG = re.compile(rf"(</?[a-zA-Z!?]{REST})")
NAME = re.compile(r"</?([a-zA-Z][a-zA-Z0-9-]*)")
MARKS = re.compile(r"""(?i)\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""")
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr br".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Words in tag names, classes and ids that speak for or against main text; what training starts from.
PRIOR = {
    -3.0: "nav menu header footer aside sidebar form ad ads advert advertisement banner cookie cookies consent notice comment comments reply replies share social related promo newsletter subscribe breadcrumb breadcrumbs pagination widget popup modal login sponsor sponsored copyright toolbar",
    2.0: "article main content post entry story body text",
}


def seen(page: str) -> str:
    """The page without comments, scripts and other parts that hold no main text."""
    page, opened, parts, at = UNSEEN.sub(" ", page), defaultdict(list), [], 0
    closed = []
    for tag in ASIDE.finditer(page):
        name = tag[2].lower()
        if not tag[1]:
            if not tag[0].endswith("/>"):
                opened[name].append(tag.start())
        elif opened[name]:
            closed.append((opened[name].pop(), tag.end()))
    for start, end in sorted(closed):
        if start >= at:
            parts += [page[at:start], " "]
        at = max(at, end)
    return "".join(parts) + page[at:]


def blocks(page: str) -> list[tuple[str, list[str], float]]:
    """(text, words of the tags above it, share of it in links) for each text block of a page, in page order."""
    found, stack, text, linked = [], [], [], 0

    def end_block():
        nonlocal text, linked
        raw = "".join(text)
        plain = " ".join((html.unescape(raw) if "&" in raw else raw).split())
        if plain:
            found.append((plain, [w for _, words in stack for w in words], min(1.0, linked / max(1, len(raw)))))
        text, linked = [], 0

    for i, part in enumerate(TAG.split(seen(page))):
        if not i % 2:
            if part:
                text.append(part)
                linked += len(part) if stack and any(n == "a" for n, _ in stack[-3:]) else 0
            continue
        name = NAME.match(part)
        name = name[1].lower() if name else "!"
        if name not in INLINE:
            end_block()
        elif name == "br":
            text.append(" ")
        if part[1] == "/":
            for k in range(len(stack) - 1, -1, -1):
                if stack[k][0] == name:
                    del stack[k:]
                    break
        elif name not in VOID and name != "!" and part[-2] != "/":
            if name in ("p", "li", "h1", "h2", "h3", "h4", "td", "tr"):  # an open paragraph ends where the next begins
                for k in range(len(stack) - 1, -1, -1):
                    if stack[k][0] == name:
                        del stack[k:]
                    elif stack[k][0] in INLINE:
                        continue
                    break
            marks = [w for m in MARKS.findall(part) for w in re.split(r"[^a-z]+", "".join(m).lower()) if w] if "=" in part else []
            stack.append((name, [name, *marks]))
    end_block()
    return found


def features(block: tuple[str, list[str], float]) -> list[str]:
    """Names of the features that hold for a block."""
    text, above, linked = block
    return ["bias", *{f"in {w}" for w in above}, f"length {min(8, len(text).bit_length())}", f"links {round(linked * 3)}", "sentence" if text[-1] in ".!?\"'" else "no sentence"]


class BlockTagger:
    """Two labels (1: main text), one weight a feature and one for each pair of neighbouring labels."""

    def __init__(self):
        self.weights = defaultdict(float, {f"in {w}": v for v, words in PRIOR.items() for w in words.split()})
        self.follow = [[0.5, -0.5], [-0.5, 0.5]]

    def scores(self, page: list[list[str]]) -> list[float]:
        return [sum(self.weights.get(f, 0.0) for f in block) for block in page]

    def decode(self, page: list[list[str]]) -> list[int]:
        """The most probable labels (Viterbi)."""
        best, back = [0.0, 0.0], []
        for score in self.scores(page):
            came = [0 if best[0] + self.follow[0][y] >= best[1] + self.follow[1][y] else 1 for y in (0, 1)]
            best = [best[came[y]] + self.follow[came[y]][y] + y * score for y in (0, 1)]
            back.append(came)
        label, labels = int(best[1] > best[0]), []
        for came in reversed(back):
            labels.append(label)
            label = came[label]
        return labels[::-1]

    def learn(self, page: list[list[str]], labels: list[int], rate: float) -> None:
        """One gradient step on the page's log-likelihood, with expectations from the forward-backward recursions."""
        add = lambda a, b: max(a, b) + math.log1p(math.exp(-abs(a - b)))
        scores, follow = self.scores(page), self.follow
        ahead = [[0.0, scores[0]]]
        for s in scores[1:]:
            ahead.append([add(ahead[-1][0] + follow[0][y], ahead[-1][1] + follow[1][y]) + y * s for y in (0, 1)])
        behind = [[0.0, 0.0]]
        for s in reversed(scores[1:]):
            behind.append([add(follow[y][0] + behind[-1][0], follow[y][1] + s + behind[-1][1]) for y in (0, 1)])
        behind.reverse()
        total = add(*ahead[-1])
        change = [[0.0, 0.0], [0.0, 0.0]]
        for i in range(1, len(page)):
            for x in (0, 1):
                for y in (0, 1):
                    change[x][y] += (labels[i - 1] == x and labels[i] == y) - math.exp(ahead[i - 1][x] + follow[x][y] + y * scores[i] + behind[i][y] - total)
        for i, block in enumerate(page):
            error = labels[i] - math.exp(ahead[i][1] + behind[i][1] - total)
            for f in block:
                self.weights[f] += rate * error
        self.follow = [[follow[x][y] + rate * change[x][y] / len(page) for y in (0, 1)] for x in (0, 1)]


def train(pages: list[tuple[list[tuple[str, list[str], float]], list[int]]], epochs: int = 4, rate: float = 0.1) -> BlockTagger:
    """A tagger fitted to (blocks, labels) of labelled pages.

    Every other epoch leaves out the words above ``article`` and ``main``, so that
    pages without these tags are told by the rest.
    """
    tagger = BlockTagger()
    for epoch in range(epochs):
        hide = {"article", "main"} if epoch % 2 else set()
        for held, labels in pages:
            if held:
                tagger.learn([features((text, [w for w in above if w not in hide], linked)) for text, above, linked in held], labels, rate / (1 + epoch))
    return tagger


def _extracted(batches: Iterator[pa.RecordBatch], tagger: BlockTagger) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = []
        for page in batch.column("html"):
            held = blocks(page.as_py() or "")
            labels = tagger.decode([features(b) for b in held])
            texts.append("\n".join(b[0] for b, keep in zip(held, labels) if keep))
        yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])


def labelled_pages(pages: DataFrame, most: int = TRAINING_PAGES) -> list[tuple[list[tuple[str, list[str], float]], list[int]]]:
    """Blocks and labels of at most ``most`` pages, chosen by hash, whose authors marked their main text as ``article`` or ``main``.

    What stands in the mark is main text unless it is in a part with a name
    that speaks against it. The share of pages that are looked at grows until
    enough are found, so the driver gets few more than it keeps, however many
    tasks read the pages.
    """
    against = set(PRIOR[-3.0].split())
    place = F.pmod(F.xxhash64("page_id", "url"), F.lit(1 << 40)) / (1 << 40)
    share, chosen = 2 * most / max(1, pages.count()), []
    while len(chosen) < most:
        drawn = pages.where(place < share).where(F.col("html").rlike(r"(?i)<(article|main)\b"))
        chosen = drawn.orderBy(place, "page_id").select("html").limit(most).collect()
        if share >= 1:
            break
        share *= 4
    held = [blocks(r.html) for r in chosen]
    return [(page, [int(bool({"article", "main"} & set(above)) and not against & set(above)) for _, above, _ in page]) for page in held]


def main_texts(pages: DataFrame, tagger: BlockTagger) -> DataFrame:
    """``page_id``, ``url`` and ``text``, the main text, for every row of ``pages`` (``page_id`` long, ``url``, ``html``).

    Character references are decoded, white space inside a block is one space,
    and blocks are joined by line breaks. A null or empty page, or one without
    main text, has an empty text. Repeated and null ids stay; other columns
    are ignored.
    """
    return pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), "html").mapInArrow(
        partial(_extracted, tagger=tagger), "page_id long, url string, text string")
