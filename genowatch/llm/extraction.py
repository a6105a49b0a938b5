"""Main text of web pages by deducing the template of each host.

Pages of one host come from templates. Elements that lay out a page, told apart
by tag and class, nest into places; each text block stands in one. Places and texts
are a page's tokens. Tokens that stand on the same pages of a host, equally often on each,
share an occurrence vector and form a class: what one part of a template writes, it writes
together. A class is the template's if it nests in places that stand on few other pages.
Pages that are built differently, cut off or empty lack the place, so they don't count for it.

What is left are slots, told apart by what they hold across the pages: those filled
with links, or with texts that come again and again, are menus, teasers and adverts; those
filled anew with prose are the main text. Pages that carry the same article count as one,
so an article that comes again under other menus isn't taken for template text.

Names of tags and classes are a hint: they decide where the contents leave it
open, and never against the element that holds the page's article.

Defined results: a null or empty page has an empty text; repeated rows are each
extracted alike; pages without a host share one template."""

from __future__ import annotations

import re
from dataclasses import dataclass
from hashlib import blake2b
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from genowatch.functions.joins import join_dimension
from genowatch.llm.common import fresh_name, stage

TOKEN = re.compile(
    r"<!--.*?(?:-->|$)|<(script|style|template|noscript|textarea|svg|iframe)\b.*?(?:</\1\s*>|$)"
    r"|<(/?)([a-z][a-z0-9:-]*)((?:\"[^\"]*\"|'[^']*'|[^\"'>])*)>|<[a-z/!?][^<>]*(?:>|$)|[^<]+|<", re.I | re.S)
NAMES = re.compile(r"""(?:^|\s)(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
# Elements that flow within a block of text.
INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
# Elements that are markup of a text and make no place of their own.
MARKUP = INLINE | set("p h1 h2 h3 h4 h5 h6 blockquote pre li dt dd tr td th thead tbody tfoot caption figure figcaption hgroup center".split())
MAIN = {"article", "main"}
# Elements, and whole names in class, id or role, that usually hold no main text.
ASIDE = set("head title nav header footer aside form button select dialog".split())
ASIDE_WORDS = set("ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disclaimer footer "
                  "header menu modal nav navbar navigation newsletter notice notices popup promo related share sidebar sponsor sponsored "
                  "subscribe toolbar widget complementary contentinfo".split())
MIN_PAGES = 5  # that have a place, before its contents tell what it is
PROSE = 80  # characters of a block, on average over characters


@dataclass(eq=False)
class Element:
    tag: str
    place: str  # tag and classes, or nothing for markup
    aside: bool  # by its name
    size: int = 0  # characters in it
    holds_article: bool = False


@dataclass
class Block:
    text: str
    linked: int  # characters in links
    path: tuple[Element, ...]
    places: tuple[int, ...] = ()  # hashes of the place and those around it, outermost first

    @property
    def aside(self) -> bool:
        return any(e.aside and not e.holds_article for e in self.path)

    @property
    def in_article(self) -> bool:
        return any(e.tag in MAIN for e in self.path)


def hashed(text: str) -> int:
    return int.from_bytes(blake2b(text.encode("utf-8", "replace"), digest_size=8).digest(), signed=True)


def element(tag: str, attributes: str) -> Element:
    names = [(kind.lower(), re.sub(r"\d+", "", w)) for kind, found in NAMES.findall(attributes) for w in found.strip("\"'").lower().split()]
    aside = tag in ASIDE or (tag not in ("html", "body") and any(w in ASIDE_WORDS for _, w in names))
    if tag in MARKUP and not aside:
        return Element(tag, "", False)
    # Classes of the whole page or article often name its subject, and ids are often the page's own.
    classes = () if tag in MAIN or tag in ("html", "body") else sorted({w for kind, w in names if kind == "class"})
    return Element(tag, ".".join([tag, *classes]), aside)


def page_blocks(html: str) -> list[Block]:
    """Text blocks in page order, decoded. An end closes all that was opened after its start; ends without a start don't count."""
    path: list[Element] = []
    blocks: list[Block] = []
    parts: list[str] = []
    linked = 0

    def bound() -> None:
        nonlocal linked
        if parts and (text := " ".join(unescape("".join(parts)).split())):
            blocks.append(Block(text, min(linked, len(text)), tuple(e for e in path if e.place)))
            for e in path:
                e.size += len(text)
        parts.clear()
        linked = 0

    for token in TOKEN.finditer(html):
        text, tag = token[0], (token[3] or "").lower()
        if not tag:
            if text[0] != "<" or text == "<":
                parts.append(text)
                linked += len(text) if any(e.tag == "a" for e in path) else 0
            elif token[1]:
                bound()
            continue
        if tag == "br":
            parts.append(" ")
        if token[2]:
            depth = next((i for i in range(len(path) - 1, -1, -1) if path[i].tag == tag), None)
            if tag not in INLINE or (depth is not None and any(e.place for e in path[depth:])):
                bound()
            if depth is not None:
                del path[depth:]
            continue
        new = element(tag, token[4])
        if tag not in INLINE or new.place:
            bound()
        if tag not in EMPTY:
            path.append(new)
    bound()

    articles = {e: b.path for b in blocks for e in b.path if e.tag in MAIN}
    largest = max((e.size for e in articles), default=0)
    for article, around in articles.items():
        if 2 * article.size >= largest:
            for e in around[:around.index(article) + 1]:
                e.holds_article = True
    known: dict[tuple[str, ...], tuple[int, ...]] = {}
    for b in blocks:
        names = tuple(e.place for e in b.path)
        if names not in known:
            known[names] = tuple(hashed(">".join(names[:i])) for i in range(len(names) + 1))
        b.places = known[names]
    return blocks


def main_text(html: str | None, wording: set[int], filler: set[int], prose: set[int]) -> str:
    """The blocks in places of main text: of the article, or else those that hold prose, or else all that are left."""
    article, in_prose, others = [], [], []
    for b in page_blocks(html or ""):
        place = b.places[-1]
        if place in filler or (b.aside and place not in prose) or (wording and hashed(f"{place} {b.text}") in wording):
            continue
        others.append(b.text)
        if b.in_article:
            article.append(b.text)
        if not prose.isdisjoint(b.places):
            in_prose.append(b.text)
    return "\n".join(article or in_prose or others)


def article_of(html: str, blocks: list[Block]) -> int:
    """A hash that pages with the same article share: of its blocks, or else of those long enough for prose, or else of the page."""
    own = [b for b in blocks if not b.aside]
    return hashed("\n".join([b.text for b in own if b.in_article] or [b.text for b in own if len(b.text) >= PROSE] or [html]))


def host_tokens(pages: DataFrame) -> DataFrame:
    """The tokens of each ``host`` of ``pages`` (``host``, ``html``): places (``text`` is null) and texts in them,
    with the number of ``pages`` that have them and a hash of their occurrence ``vector``."""
    @F.pandas_udf("array<struct<page:long,place:long,text:long,times:long,size:long,linked:long,article:boolean,aside:boolean>>")
    def described(pages: pd.Series) -> pd.Series:
        out = []
        for html in pages:
            found: dict[tuple[int, int | None], dict] = {}
            blocks = page_blocks(html or "")
            page = article_of(html or "", blocks)
            for b in blocks:
                place = b.places[-1]
                for text, size, linked in ((None, 0, 0), (hashed(f"{place} {b.text}"), len(b.text), b.linked)):
                    times = found[place, text]["times"] + 1 if (place, text) in found else 1
                    found[place, text] = {"page": page, "place": place, "text": text, "times": 1 if text is None else times, "size": size,
                                          "linked": linked, "article": b.in_article, "aside": b.aside}
            out.append(list(found.values()))
        return pd.Series(out, dtype=object)

    tokens = pages.select("host", F.explode(described.asNondeterministic()("html")).alias("t")).select("host", "t.*")
    kinds = [F.max("size").alias("size"), F.max("linked").alias("linked"), F.max("article").alias("article"), F.min("aside").alias("aside")]
    once = tokens.groupBy("host", "page", "place", "text").agg(F.max("times").alias("times"), *kinds)
    return once.groupBy("host", "place", "text").agg(F.count("*").alias("pages"), F.bit_xor(F.xxhash64("page", "times")).alias("vector"), *kinds)


def template_wording(tokens: DataFrame, places: DataFrame) -> DataFrame:
    """One row per ``host`` with the texts of its template. Texts that share an occurrence vector stay or go together."""
    nests = 5 * F.col("pages") >= 4 * F.col("all_pages")  # odd pages may lack some of the template
    texts = join_dimension(tokens.filter("text is not null and pages > 1"), places.select("host", "place", "all_pages"), ["host", "place"])
    classes = texts.groupBy("host", "vector").agg(F.min(nests).alias("nests"), F.collect_set("text").alias("texts")).filter("nests")
    return classes.groupBy("host").agg(F.flatten(F.collect_list("texts")).alias("wording"))


def host_templates(pages: DataFrame) -> DataFrame:
    """One row per ``host`` of ``pages`` (``host``, ``html``), with hashes: its template's
    ``wording`` (texts in their places), and the places of ``filler`` and of ``prose``."""
    seen = stage(host_tokens(pages), "page-texts")
    chars = F.col("pages") * F.col("size")
    places = seen.groupBy("host", "place").agg(
        F.max(F.when(F.col("text").isNull(), F.col("pages"))).alias("all_pages"), F.sum(chars).alias("chars"), F.sum("size").alias("new"),
        F.sum(F.col("pages") * F.col("linked")).alias("links"), (F.sum(chars * F.col("size")) / F.sum(chars)).alias("length"),
        F.max("article").alias("article"), F.min("aside").alias("aside")).filter(F.col("all_pages") >= MIN_PAGES)
    # Articles may have many copies under different adverts, so theirs must come again more often to count as filler.
    repeated = F.col("new") < F.col("chars") * F.when(F.col("article"), 0.1).otherwise(0.5)
    places = stage(places.withColumn("filler", repeated | (2 * F.col("links") > F.col("chars"))), "page-places")
    fresh = places.groupBy("host").agg(F.sum(F.when(~F.col("filler"), F.col("chars"))).alias("fresh"))
    prose = ~F.col("filler") & (F.col("length") >= PROSE) & (~F.col("aside") | (2 * F.col("chars") > F.col("fresh")))
    kinds = join_dimension(places, fresh, "host").groupBy("host").agg(
        F.collect_set(F.when(F.col("filler"), F.col("place"))).alias("filler"), F.collect_set(F.when(prose, F.col("place"))).alias("prose"))
    return kinds.join(template_wording(seen, places), "host", "left").select("host", "wording", "filler", "prose")


def extract_main_text(pages: DataFrame, name: str = "main_text") -> DataFrame:
    """``pages`` (``url``, ``html``) with all its columns and the main text in a last column ``name``."""
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1)), F.lit(""))
    templates = host_templates(pages.select(host.alias("host"), "html"))
    key, *found = (fresh_name(c, [*pages.columns, name]) for c in ("_host", "_wording", "_filler", "_prose"))
    templates = templates.toDF(key, *found)

    @F.pandas_udf("string")
    def extracted(html: pd.Series, wording: pd.Series, filler: pd.Series, prose: pd.Series) -> pd.Series:
        return pd.Series([main_text(h, *(set(() if t is None else t) for t in template)) for h, *template in zip(html, wording, filler, prose)], dtype=object)
    joined = join_dimension(pages.withColumn(key, host), templates, key, "left")  # a host of few pages has no template
    return joined.select(*[joined[c] for c in pages.columns], extracted("html", *found).alias(name))
