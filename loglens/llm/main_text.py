"""Main text of web pages by the best-scoring run of words and tags.

Words score positive and tags negative. How much a tag costs is learned from
pages whose authors marked the article. One scan finds the contiguous part of
the page with the highest score, and the element around it is the article.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TRAINING_PAGES = 500
TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)([^>]*)>""", re.DOTALL)
#: Elements whose text a browser doesn't show, up to their end tag.
RAW = ("script", "style", "noscript", "template", "textarea", "title", "svg", "iframe", "select", "button")
#: Elements that are usually not part of an article.
BESIDE = frozenset(("nav", "footer", "aside", "form", "menu", "dialog"))
NAMES = re.compile(r"""(?<![\w-])(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
#: Whole classes, ids and roles of such parts. Names such as has-sidebar or comments-open tell of a page's layout or state instead.
BESIDE_NAME = re.compile(
    r"(?:ads?|advert\w*|banner|promo\w*|sponsor\w*|sidebar|menu|breadcrumbs?|navigation|comments?|respond|replies|cookies?|consent|notice|newsletter|subscribe|share|sharing|social|related|popup|modal|complementary|contentinfo)"
    r"(?:[-_](?:area|banner|bar|body|box|buttons?|form|icons?|items?|links?|list|notice|popup|posts|slot|unit|widget))?"
)
#: Elements that don't end a block.
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())

#: Elements that may hold a whole article.
SECTIONS = frozenset(("article", "main", "section", "div", "td", "body", "html"))
HEADINGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6", "header", "hgroup"))
#: Elements whose start ends an open paragraph.
ENDS_P = frozenset("address article aside blockquote details dialog div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr main menu nav ol p pre section table ul".split())
#: Elements whose start ends an open one of the second group, unless one of the third was opened since.
ENDS = {
    "li": (("li",), ("ul", "ol", "menu")),
    **dict.fromkeys(("dt", "dd"), (("dt", "dd"), ("dl",))),
    **dict.fromkeys(("td", "th"), (("td", "th"), ("table",))),
    "tr": (("tr",), ("table",)),
    **dict.fromkeys(("thead", "tbody", "tfoot"), (("thead", "tbody", "tfoot"), ("table",))),
}


def _named_beside(attributes: str) -> bool:
    return any(BESIDE_NAME.fullmatch(name) for found in NAMES.findall(attributes) for name in "".join(found).lower().split())


def _visible(page: str) -> Iterator[tuple[str, str]]:
    """Tags with their attributes, end tags with a slash, and ``("", text)`` for text that a browser shows."""
    at, last = 0, page.rfind(">") + 1
    # nothing after the last angle bracket can be a tag; without this limit, many unclosed ones would each be read to the end
    while match := TAG.search(page, at, last):
        if match.start() > at:
            yield "", page[at : match.start()]
        at = match.end()
        name = (match[2] or match[5] or "").lower()
        closing = bool(match[1] or match[4])
        if name in RAW and not closing:
            end = re.compile(rf"</{name}\b[^>]*>", re.IGNORECASE).search(page, at)
            at = end.end() if end else len(page)
        elif name:
            yield ("/" if closing else "") + name, match[3] or match[6] or ""
        elif match[0].startswith("<!--") and not match[0].endswith("-->"):
            return
    if rest := page[at:].partition("<!--")[0]:
        yield "", rest


def _element_ends(tags: list[str]) -> dict[int, int]:
    """For the position of each start tag, the one after its element, also where the end tag is left out."""
    ends: dict[int, int] = {}
    stack: list[int] = []
    opened: dict[str, list[int]] = {}

    def last(*names: str) -> int:
        for name in names:
            while opened.get(name) and opened[name][-1] in ends:
                opened[name].pop()
        return max((opened[name][-1] for name in names if opened.get(name)), default=-1)

    def close(start: int, end: int) -> None:
        while stack and stack[-1] >= start:
            ends.setdefault(stack.pop(), end)

    for i, tag in enumerate(tags):
        if tag.startswith("/"):
            start = last(tag[1:])
            if start < 0:
                continue
            ends[start] = i + 1
            if tag[1:] not in INLINE:
                close(start, i)
        elif tag:
            if tag in ENDS_P and (start := last("p")) >= 0:
                close(start, i)
            if tag in ENDS:
                ended, around = ENDS[tag]
                if (start := last(*ended)) > last(*around):
                    close(start, i)
            if tag not in EMPTY:
                stack.append(i)
                opened.setdefault(tag, []).append(i)
    close(0, len(tags))
    return ends


def page_events(page: str) -> Iterator[tuple[str, str]]:
    """The visible page in order: ``(tag name, "")`` for tags, end tags with a slash, and ``("", text)`` for text.

    Parts beside the article are left out, tags included. A part that holds an
    article stays. So does one with most of the page's words, unless it stands
    outside an article that has words of its own.
    """
    events = list(_visible(page))
    ends = _element_ends([tag for tag, _ in events])
    words, articles = [0], [0]
    for tag, text in events:
        words.append(words[-1] + (0 if tag else len(text.split())))
        articles.append(articles[-1] + (tag in ("article", "main") and not _named_beside(text)))
    marked = any(articles[i + 1] > articles[i] and words[ends[i]] > words[i] for i in ends)
    i, article_end = 0, 0
    while i < len(events):
        tag, text = events[i]
        if tag in ("article", "main"):
            article_end = max(article_end, ends[i])
        elif i in ends and tag not in ("html", "body"):
            end, within = ends[i], i < article_end
            if tag in BESIDE or (tag == "header" and not within) or _named_beside(text):
                most = 2 * (words[end] - words[i]) > words[-1]
                if articles[end] == articles[i] and not (most and (within or not marked)):
                    i = end
                    continue
        yield tag, "" if tag else text
        i += 1


def tag_weights(pages: list[str]) -> dict[str, float]:
    """Costs of tags in words, from pages with an article element.

    Tags found more often outside articles than inside cost up to some tens of
    words; tags usual inside cost a fraction of one.
    """
    within, without = Counter(), Counter()
    for page in pages:
        inside = False
        for tag, _ in page_events(page):
            if tag == "article":
                inside = True
            if tag:
                (within if inside and tag != "article" and tag != "/article" else without)[tag] += 1
            if tag == "/article":
                inside = False
    return {t: min(-0.1, 5 * math.log((within[t] + 0.5) / (without[t] + 0.5))) for t in within | without}


def _best_run(events: list[tuple[str, str]], weights: dict[str, float]) -> tuple[int, int]:
    """Start and end of the part with the highest score; of equal parts the first.

    Each word counts one, a tag its weight, or minus one if it has none.
    """
    best, best_from, best_to, score, start = 0.0, 0, 0, 0.0, 0
    for i, (tag, text) in enumerate(events):
        if score <= 0:
            score, start = 0.0, i
        score += weights.get(tag, -1.0) if tag else len(text.split())
        if score > best:
            best, best_from, best_to = score, start, i + 1
    return best_from, best_to


def _article_around(events: list[tuple[str, str]], start: int, end: int) -> tuple[int, int]:
    """The outermost article around a part of the page, or else the innermost section around it and the headings before that.

    The part is found by its score, which short blocks such as captions,
    headings and table cells lower; they belong to the article all the same.
    """
    words = [i for i in range(start, end) if not events[i][0] and events[i][1].strip()]
    if not words:
        return start, end
    ends = _element_ends([tag for tag, _ in events])
    around = [i for i, close in ends.items() if i <= words[0] and close > words[-1] and events[i][0] in SECTIONS]
    marked = [i for i in around if events[i][0] in ("article", "main")]
    if marked:
        return min(marked), ends[min(marked)]
    if not around:
        return 0, len(events)
    start, end = max(around), ends[max(around)]
    opened = {close: i for i, close in sorted(ends.items(), reverse=True) if events[i][0] in HEADINGS}
    before = start
    while before:
        if before in opened:
            start = before = opened[before]
        elif events[before - 1][0] in SECTIONS or not (events[before - 1][0] or events[before - 1][1].strip()):
            before -= 1
        else:
            break
    return start, end


def extract(page: str | None, weights: dict[str, float]) -> str:
    """The blocks of the article, one a line; empty if there are no words.

    The best-scoring part of the page tells where the article is. All of the
    element around it belongs to the text, less the parts beside an article.
    """
    events = list(page_events(page or ""))
    start, end = _article_around(events, *_best_run(events, weights))
    blocks, block = [], []
    for tag, text in [*events[start:end], ("p", "")]:
        if not tag:
            block.append(text)
        elif tag == "br":
            block.append(" ")
        elif tag.lstrip("/") not in INLINE:
            if joined := " ".join(html.unescape("".join(block)).split()):
                blocks.append(joined)
            block = []
    return "\n".join(blocks)


def fit_tag_weights(pages: DataFrame, most: int = TRAINING_PAGES) -> dict[str, float]:
    """Tag weights from at most ``most`` pages with an article element, chosen by a hash of their id."""
    marked = pages.where(F.col("html").contains("<article") & F.col("html").contains("</article>"))
    chosen = marked.select("page_id").orderBy(F.xxhash64("page_id"), "page_id").limit(most)
    texts = pages.select("page_id", "html").join(F.broadcast(chosen), "page_id", "left_semi")
    return tag_weights([r.html for r in texts.collect() if r.html])


def main_texts(pages: DataFrame, weights: dict[str, float]) -> DataFrame:
    """``page_id, url, text, n_chars`` of every page; a null page has an empty text."""

    def compute(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(html=[extract(h, weights) for h in batch.html])

    texts = pages.select("page_id", "url", "html").mapInPandas(compute, "page_id long, url string, html string")
    return texts.select("page_id", "url", F.col("html").alias("text"), F.length("html").cast("long").alias("n_chars"))


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Main text of every page."""
    pages = spark.read.parquet(f"{tables}/pages.parquet")
    return main_texts(pages, fit_tag_weights(pages))
