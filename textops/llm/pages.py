"""Extract the main text of web pages by agreement among the pages of a host.

Pages of one site share a template, so they are judged together.  Each page
votes for the container that holds most of its running text, named by its
path of tags and classes with numbers removed.  Spark adds up the votes per
host, and a second pass takes every page's text from its host's winning path
and from all that stands around it and is not marked as something else.  A page
that lacks this path, or has much of its text elsewhere, uses its own best container.
"""

from __future__ import annotations

import re
from functools import lru_cache
from hashlib import blake2b
from html import unescape
from itertools import accumulate

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructType

from textops.session import table

#: Comment, element whose content is not markup, tag, or declaration.
TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(script|style|noscript|template|textarea|iframe|svg|title)\b[^>]*+>.*?(?:</\1\s*>|\Z)
      | <(/?)([a-z][^\s/>]*+)((?:"[^"]*"|'[^']*'|[^>"'])*+|[^>]*+)>
      | <[!?][^>]*+>""", re.IGNORECASE | re.DOTALL | re.VERBOSE)
ATTRIBUTE = re.compile(r"""\b(class|id|role|hidden)\b(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""", re.IGNORECASE)
HIDDEN = re.compile(r"""(?:^|\s)hidden(?=[\s=/]|$)""", re.IGNORECASE)

INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s "
                   "samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
DROPPED_TAGS = frozenset("aside button dialog footer form head header menu nav object select".split())
#: Of these, what never has an article inside.
ASIDES = frozenset("aside button footer head menu nav select".split())
#: Classes, ids and roles, or last parts of them, that mark what is not the article.
DROPPED_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies disqus footer gdpr masthead menu modal nav navbar navigation newsletter notice "
    "notices notification popup promo promotion related reply replies respond search share sharing sidebar social "
    "sponsor sponsored subscribe toolbar widget".split())
#: Last parts that say nothing on their own: "comment-list" is named by its first part.
PLAIN_PARTS = frozenset("area bar block box button buttons container form icons inner item items link links list panel posts "
                        "section signup slot wrap wrapper".split())
#: First parts that tell what an element has, not what it is.
STATES = frozenset("has is no with without".split())
ARTICLE_WORDS = frozenset("article content entry post story".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPHS = HEADINGS | frozenset("blockquote dd dl dt figcaption figure li ol p pre ul".split())
#: Elements whose own text is part of an article wherever they stand.
FLOWING = PARAGRAPHS | frozenset("caption td th".split())
#: A start tag closes an open element of these kinds right above it.
CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
             "th": {"td", "th"}, "option": {"option"}}
MOST = 0.7
#: A page's text is elsewhere, or an element holds all of it, when less than this share remains.
LITTLE = 0.1


def _kinds(names: str) -> set[str]:
    """What the names in a class, id or role call the element: each whole name's telling part."""
    kinds = set()
    for name in names.split():
        parts = [p for p in re.split("[^a-z]+", name) if p]
        if len(parts) > 1 and parts[0] in STATES:
            continue
        while len(parts) > 1 and parts[-1] in PLAIN_PARTS:
            parts.pop()
        kinds.update(parts[-1:])
    return kinds


@lru_cache(maxsize=65_536)
def _element(tag: str, attributes: str) -> tuple[str, bool]:
    """Name of an element on a path, and whether its content is left out."""
    values = {k.lower(): (v or "").strip("\"'").lower() for k, v in ATTRIBUTE.findall(attributes)}
    names = " ".join(values.get(k, "") for k in ("class", "id", "role"))
    kinds = _kinds(names)
    dropped = (tag in DROPPED_TAGS or bool(kinds & DROPPED_WORDS) or "hidden" in values
               or "header" in kinds and not ARTICLE_WORDS.intersection(re.split("[^a-z]+", names)))
    name = re.sub(r"\d+", "#", values.get("class", "").partition(" ")[0])
    return (f"{tag}.{name}" if name else tag), dropped and tag not in ("html", "body", "article", "main")


@lru_cache(maxsize=65_536)
def _path(above: str, name: str) -> str:
    """Digest of an element's path, so that deep elements need no more memory than others."""
    return blake2b(f"{above}/{name}".encode("utf-8", "replace"), digest_size=8).hexdigest()


class Page:
    """Text blocks of a page and the containers around them."""

    def __init__(self, html: str):
        kept: set[int] = set()
        while (wrapper := self._read(html, kept)) is not None:
            kept.add(wrapper)

    def _read(self, html: str, kept: set[int]) -> int | None:
        """Collect the blocks outside dropped elements; returns a dropped element that has the page's main text.

        Elements in ``kept`` are not dropped.
        """
        self.parent, self.path, self.tag = [-1], [""], [""]
        left_out: dict[int, list] = {}  # characters, whether there are paragraphs, whether there is an article's mark
        dropper = 0
        self.blocks: list[tuple[int, list[str]]] = []
        self.link_chars: list[int] = []
        stack = [("", 0, False)]
        block: list[str] | None = None
        in_link, at = False, 0

        def add(text: str) -> None:
            nonlocal block
            if block is None:
                if text.isspace():
                    return
                block = []
                self.blocks.append((stack[-1][1], block))
                self.link_chars.append(0)
            block.append(text)
            if in_link:
                self.link_chars[-1] += len(text)

        for token in TOKEN.finditer(html):
            dropped = stack[-1][2]
            if token.start() > at:
                if not dropped:
                    add(html[at:token.start()])
                elif dropper and not in_link:
                    left_out[dropper][0] += token.start() - at
            at = token.end()
            tag = token[3]
            if tag is None:
                continue
            tag = tag.lower()
            closing = bool(token[2])
            if tag == "a":
                in_link = not closing
            if tag == "br":
                if not dropped:
                    add(" ")
                continue
            if tag in VOID:
                if tag == "hr":
                    block = None
                continue
            if closing:
                if tag not in INLINE:
                    block = None
                for depth in range(len(stack) - 1, 0, -1):
                    if stack[depth][0] == tag:
                        del stack[depth:]
                        break
                    if tag in INLINE:
                        break
                continue
            name, drop = _element(tag, token[4])
            if tag in INLINE:
                if drop:
                    dropper = dropper if stack[-1][2] else 0
                    stack.append((tag, stack[-1][1], True))
                continue
            block, in_link = None, False
            if tag == "body":
                del stack[2 if len(stack) > 1 and stack[1][0] == "html" else 1:]
            elif stack[-1][0] == "p" or stack[-1][0] in CLOSED_BY.get(tag, ()):
                stack.pop()
            above, node = stack[-1], len(self.path)
            self.parent.append(above[1])
            self.path.append(_path(self.path[above[1]], name))
            self.tag.append(tag)
            if tag == "header" and any(s[0] == "article" for s in stack):
                drop = _element("div", token[4])[1]  # an article's own header has its title
            drop = drop and node not in kept
            if above[2]:
                if dropper:
                    left_out[dropper][1] |= tag == "p"
                    left_out[dropper][2] |= tag in ("h1", "article", "main")
            elif drop:
                dropper = 0 if tag in ASIDES or HIDDEN.search(token[4]) else node
                if dropper:
                    left_out[node] = [0, False, False]
            stack.append((tag, node, above[2] or drop))
        if at < len(html) and not stack[-1][2]:
            add(html[at:])
        self.sizes = [sum(map(len, parts)) for _, parts in self.blocks]
        self.end = list(range(1, len(self.parent) + 1))  # the elements inside one follow it
        for node in range(len(self.parent) - 1, 0, -1):
            self.end[self.parent[node]] = max(self.end[self.parent[node]], self.end[node])
        own, linked, flowing, titles = ([0] * len(self.parent) for _ in range(4))
        for (node, _), size, links in zip(self.blocks, self.sizes, self.link_chars, strict=True):
            own[node] += size
            linked[node] += 0 if self.tag[node] in HEADINGS else links
            flowing[node] += size if self.tag[node] in FLOWING else 0
            titles[node] += self.tag[node] == "h1"
        self.chars, self.linked, self.flowing, self.titles = (
            [0, *accumulate(x)] for x in (own, linked, flowing, titles))
        if not left_out:
            return None
        node, (size, paragraphs, marked) = max(left_out.items(), key=lambda x: x[1][0])
        rest = sum(n for n, linked in zip(self.sizes, self.link_chars, strict=True) if 2 * linked < n)
        return node if marked and size > rest or paragraphs and rest < LITTLE * size else None

    def vote(self) -> tuple[int, float]:
        """The innermost container with most of the running text, and that text's length."""
        text = [0.0] * len(self.parent)
        for (node, _), size, linked in zip(self.blocks, self.sizes, self.link_chars, strict=True):
            if 2 * linked < size:
                text[self.parent[node] if node else 0] += size  # the block's own element is no container
        for node in range(len(text) - 1, 0, -1):
            text[self.parent[node]] += text[node]
        best = 0
        for node in range(1, len(text)):
            if text[node] >= MOST * text[0] > 0:
                best = node  # containers come after those around them
        return best, text[best]

    def article(self, node: int) -> list[tuple[int, int]]:
        """Ranges of elements that make up the article around the container ``node``.

        An ``article`` element is taken whole, and outside it only a missing
        title.  Otherwise everything around the container belongs to it except
        menus and, right in the page's body, bare text that no title precedes.
        """
        spans, inner, closed = [(node, self.end[node])], node, self.tag[node] in ("article", "main")
        titled = self._within(self.titles, node) > 0
        while inner > 0:
            outer = self.parent[inner]
            if self.tag[outer] == "article":
                spans, closed = [(outer, self.end[outer])], True
                titled = self._within(self.titles, outer) > 0
                inner = outer
                continue
            wrapper = self.tag[outer] not in ("", "html", "body")
            below_title, child = False, outer + 1
            while child < self.end[outer]:
                title = self._within(self.titles, child) > 0
                if child != inner and (title and not titled and child < inner if closed else
                                       self._belongs(child, wrapper or below_title and child < inner)):
                    spans.append((child, self.end[child]))
                below_title |= title
                child = self.end[child]
            if wrapper and not closed:
                spans.append((outer, outer + 1))  # its own bare text
            titled |= below_title
            closed |= self.tag[outer] == "main"
            inner = outer
        return spans

    def _belongs(self, node: int, bare: bool) -> bool:
        """Whether an element beside the article's text is part of it; ``bare`` admits text outside paragraphs."""
        if self.tag[node] in HEADINGS | {"p"}:
            return True
        menu = 2 * self._within(self.linked, node) >= self._within(self.chars, node)
        return not menu and (bare or self._within(self.flowing, node) > 0)

    def text(self, path: str | None) -> str:
        """Blocks inside the containers at ``path`` and the rest of the article around them, one per line."""
        best, most = self.vote()
        roots = [node for node, p in enumerate(self.path) if p == path]
        spans = [(node, self.end[node]) for node in roots]
        if roots:
            spans += self.article(max(roots, key=lambda n: self._within(self.chars, n)))
        inside = self._inside(spans)
        have = sum(size for size, x in zip(self.sizes, inside, strict=True) if x)
        missed = sum(size for (node, _), size, linked, x in zip(self.blocks, self.sizes, self.link_chars, inside, strict=True)
                     if not x and 2 * linked < size and self.tag[node] in PARAGRAPHS)
        if not have or have < LITTLE * most or MOST * missed > (1 - MOST) * have:
            inside = self._inside(self.article(best))
        found = [parts for (_, parts), x in zip(self.blocks, inside, strict=True) if x]
        lines = (" ".join(unescape("".join(parts)).split()) for parts in found)
        return "\n".join(line for line in lines if line)

    def _within(self, before: list[int], node: int) -> int:
        """Sum inside a container, from the sums before each element."""
        return before[self.end[node]] - before[node]

    def _inside(self, spans: list[tuple[int, int]]) -> list[bool]:
        """For each block, whether its element is in one of the ranges."""
        steps = [0] * (len(self.parent) + 1)
        for start, end in spans:
            steps[start] += 1
            steps[end] -= 1
        inside = list(accumulate(steps))
        return [inside[node] > 0 for node, _ in self.blocks]


@F.pandas_udf(StructType().add("path", StringType()).add("chars", DoubleType()))
def _vote(html: pd.Series) -> pd.DataFrame:
    votes = []
    for text in html:
        page = Page(text or "")
        node, chars = page.vote()
        votes.append((page.path[node], chars))
    return pd.DataFrame(votes, columns=["path", "chars"])


@F.pandas_udf(StringType())
def _main_text(html: pd.Series, path: pd.Series) -> pd.Series:
    return pd.Series([Page(h or "").text(p) for h, p in zip(html, path, strict=True)], dtype=object)


def extract_pages(pages: DataFrame, broadcast_hosts: int = 200_000) -> DataFrame:
    """Add ``text`` and ``n_chars`` to pages (``url``, ``html``) and drop ``html``.

    A null page gives an empty text.  Pages without a host in their URL are
    judged together.  Up to ``broadcast_hosts`` winning paths are broadcast;
    beyond that the pages are joined by host.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[^/?#]*//(?:[^/?#@]*@)?([^/?#:]*)", 1)), F.lit(""))
    winners = (pages.select(host.alias("_host"), _vote("html").alias("v")).filter("v.path != ''")
               .groupBy("_host", "v.path").agg(F.count("*").alias("n"), F.sum("v.chars").alias("chars"))
               .groupBy("_host").agg(F.max_by("path", F.struct("n", "chars", "path")).alias("_path")).persist())
    small = winners.count() <= broadcast_hosts
    text = _main_text("html", "_path")
    return (pages.withColumn("_host", host).join(F.broadcast(winners) if small else winners, "_host", "left")
            .withColumn("text", text).drop("_host", "_path", "html")
            .withColumn("n_chars", F.length("text").cast("long")))


def extract_pages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every web page."""
    return extract_pages(table(spark, tables_dir, "pages")).select("page_id", "url", "text", "n_chars")
