"""Main text of web pages as the maximum-scoring stretch of the page.

Words score positive and tags negative, and one linear scan finds the stretch
with the highest total.  The weights come from pages that mark their article:
words count as far as text after the same kind of tag belongs to articles there,
and a tag that stands outside articles costs more than the longest text around
an article could earn.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from dataclasses import dataclass
from html import unescape

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hydrorank.llm.common import hash_share, map_rows

# Pages used to learn the weights, about; chosen by a hash of their id.
LABELLED_PAGES = 2000
TAG_COST = 0.01
UNKNOWN_TAG_COST = 1.0

_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)
    |<(?P<raw>script|style|noscript|template|textarea|select|svg|iframe)\b(?:"[^"]*"|'[^']*'|[^>"'])*>.*?(?:</(?P=raw)\s*>|\Z)
    |<[!?][^>]*(?:>|\Z)
    |<(?P<close>/?)(?P<name>[a-zA-Z][^\s/>]*)(?P<rest>(?:"[^"]*"|'[^']*'|[^>"'])*)(?:>|\Z)
    |(?P<text>[^<]+|<)""", re.S | re.I | re.X)
_CLASS = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span "
                   "strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Parts of an article that aren't its text.
ASIDE_TAGS = frozenset("nav aside footer form button menu dialog head title".split())
# Whole names of classes, ids and roles of such parts; names that merely contain them say nothing (``no-sidebar``, ``share-price``).
ASIDE_NAMES = frozenset("ad ads advert advertisement banner sponsor sponsored promo promotion comment comments comment-body "
                        "comment-list comments-area respond replies sidebar menu nav navbar navigation breadcrumb breadcrumbs "
                        "cookie cookies cookie-banner cookie-notice consent notice newsletter subscribe share sharing social "
                        "related related-posts popup modal complementary contentinfo footer".split())
NEVER_ASIDE = frozenset("html body main article".split())
# Elements without an end tag end where another of their kind begins; a paragraph ends at any block.
SELF_ENDING = frozenset("li dt dd tr td th option".split())


def _tokens(html: str):
    """(kind, tag key, value): tags as ('open' or 'close', key, name), text as ('text', key of the tag before, text).

    Comments, scripts and styles give nothing.  A key is the tag's name with its first class or id.
    """
    before = ""
    for found in _TOKEN.finditer(html):
        if found["text"] is not None:
            yield "text", before, found["text"]
        elif found["name"]:
            name = found["name"].lower()
            if found["close"]:
                before = f"/{name}"
                yield "close", before, name
            else:
                marks = " ".join(filter(None, (x for m in _CLASS.findall(found["rest"]) for x in m)))
                before = f"{name}.{marks.split()[0].lower()}" if marks.split() else name
                aside = name in ASIDE_TAGS or name not in NEVER_ASIDE and not ASIDE_NAMES.isdisjoint(marks.lower().split())
                yield ("aside" if aside else "open"), before, name


@dataclass
class ContentWeights:
    words: dict[str, float]     # by the tag before a text: what each of its words scores
    tags: dict[str, float]      # what a tag costs


def _learn(pages: list[str | None]):
    """Counts of one batch of pages with exactly one article: (kind, key, inside, outside), and the longest outside text."""
    counts: dict[tuple[str, str], list[int]] = defaultdict(lambda: [0, 0])
    longest = 0
    for html in pages:
        tokens = list(_tokens(html or ""))
        begins = [i for i, t in enumerate(tokens) if t[0] == "open" and t[2] == "article"]
        ends = [i for i, t in enumerate(tokens) if t[0] == "close" and t[2] == "article"]
        if len(begins) != 1 or len(ends) != 1 or begins > ends:
            continue
        outside = 0
        for i, (kind, key, value) in enumerate(tokens):
            within = begins[0] < i < ends[0]
            size = len(value.split()) if kind == "text" else 1
            counts["word" if kind == "text" else "tag", key][not within] += size
            outside += size if kind == "text" and not within else 0
        longest = max(longest, outside)
    return counts, longest


def fit(pages: DataFrame) -> ContentWeights:
    """Learn from about ``LABELLED_PAGES`` pages of ``pages(page_id, html)`` that hold exactly one <article>."""
    marked = pages.where(F.lower("html").contains("<article"))
    chosen = marked.where(hash_share("page_id") < LABELLED_PAGES / max(1, marked.count()))

    def count(rows):
        counts, longest = _learn(rows["html"])
        rows = [(kind, key, *n) for (kind, key), n in counts.items()] + [("longest", "", 0, longest)]
        return dict(zip(("kind", "key", "inside", "outside"), map(list, zip(*rows))))

    # As many rows as there are different tags in the chosen pages.
    found = map_rows(chosen.select("html"), count, "kind string, key string, inside long, outside long") \
        .groupBy("kind", "key").agg(F.sum("inside").alias("inside"), F.sum("outside").alias("outside"),
                                    F.max("outside").alias("most")).collect()
    barrier = max([r.most for r in found if r.kind == "longest"], default=0) + 1.0
    share = {(r.kind, r.key): r.outside / (r.inside + r.outside) for r in found if r.inside + r.outside}
    return ContentWeights({k: 1 - 2 * s for (kind, k), s in share.items() if kind == "word"},
                          {k: TAG_COST + barrier * s for (kind, k), s in share.items() if kind == "tag"})


def _without_asides(html: str) -> list[tuple]:
    """The page's tokens without those of asides, each of which leaves one closing tag.

    An aside ends with its own end tag, where its parent ends or, without an end tag, where the
    next element of its kind begins.  What holds the main part or the page's only article is no aside.
    """
    tokens, inside = [], []                 # inside: open elements from the aside on
    around: Counter[str] = Counter()        # open elements outside
    only = len(re.findall(r"<article\b", html, re.I)) == 1
    for kind, key, value in _tokens(html):
        if inside:
            if kind == "text":
                continue
            if kind == "close":
                if value in inside:
                    del inside[len(inside) - 1 - inside[::-1].index(value):]
                    continue
                if not around[value]:  # closes nothing
                    continue
                inside = []            # the aside's parent ends here
            elif value == "main" or value == "article" and only:
                inside = []
            else:
                while inside and (inside[-1] == "p" and value not in INLINE or inside[-1] == value and value in SELF_ENDING):
                    inside.pop()
                if inside:
                    inside += [value] if value not in VOID else []
                    continue
        if kind == "aside" and value not in VOID:
            inside = [value]
            tokens.append(("close", key, value))
            continue
        if kind == "close":
            around[value] -= around[value] > 0
        elif kind != "text" and value not in VOID:
            around[value] += 1
        tokens.append((kind, key, value))
    return tokens


def best_stretch(scores: list[float]) -> tuple[int, int]:
    """Begin and end of the stretch with the highest total above zero, the first of several; (0, 0) if there is none."""
    best, total, start, stretch = 0.0, 0.0, 0, (0, 0)
    for at, score in enumerate(scores):
        if total <= 0:
            total, start = 0.0, at
        total += score
        if total > best:
            best, stretch = total, (start, at + 1)
    return stretch


def main_text(html: str | None, weights: ContentWeights) -> str:
    """The text blocks of the page's best stretch, one a line; empty if it has none.

    Character references are decoded and white space within a block becomes one
    space.  Menus, forms, adverts, comments and the like within the stretch are left out.
    """
    tokens = _without_asides(html or "")
    stretch = best_stretch([len(value.split()) * weights.words.get(key, 1.0) if kind == "text"
                            else -weights.tags.get(key, UNKNOWN_TAG_COST) for kind, key, value in tokens])
    blocks, block = [], []
    for kind, _, value in [*tokens[slice(*stretch)], ("close", "", "p")]:
        if kind == "text":
            block.append(value)
        elif value == "br":
            block.append(" ")
        elif value not in INLINE:
            if line := " ".join(unescape("".join(block)).split()):
                blocks.append(line)
            block = []
    return "\n".join(blocks)


def extract(pages: DataFrame, weights: ContentWeights) -> DataFrame:
    """One row per page of ``pages(page_id, url, html)``: page_id, url, text, n_chars.  Null html gives an empty text."""

    def run(rows):
        texts = [main_text(html, weights) for html in rows["html"]]
        return {"page_id": rows["page_id"], "url": rows["url"], "text": texts, "n_chars": list(map(len, texts))}

    return map_rows(pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html"), run,
                    "page_id long, url string, text string, n_chars long")
