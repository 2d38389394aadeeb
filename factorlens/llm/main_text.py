"""Main text of web pages, found with a style tree of each site.

The pages of one host are merged into a tree.  A node stands for all elements with the same tags and
class names from the root down, and knows how pages lay it out and which texts they put there.
A node is important if its contents differ from page to page, which both entropies measure:

* content: a text on only one of the node's pages counts 1, a text on all of them 0;
* presentation: how evenly the node's pages are spread over its layouts.

Menus, notices and other parts of a site's template say the same on every page, so their nodes have low
importance and are cut from each page.  Adverts and comments can differ as much as articles do.
Parts that their tag, role or class name declares to be no article have no importance from the start.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from functools import lru_cache
from hashlib import blake2b
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorlens.llm.storage import stored

#: Share of the presentation in a node's importance; the content has the rest.
PRESENTATION = 0.1
#: Nodes below this importance are cut.
IMPORTANCE = 0.25
#: A node on fewer pages is judged as if it were on so many, since few pages can agree by chance.
LEAST_PAGES = 10
#: Up to so many cut nodes are sent to every task; more are joined by host, in so many parts.
BROADCAST_NODES = 100_000
PARTS = 32

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol p pre search section summary table tbody td "
    "tfoot th thead tr ul".split()
)
#: Elements whose text is never shown as part of the page's text.
HIDDEN = frozenset(
    "audio button canvas datalist iframe math noframes noscript object option script select style svg template textarea "
    "title video".split()
)
#: Elements that are no part of an article by their definition.
FURNITURE = frozenset("aside dialog footer form menu nav search".split())
ROLES = frozenset("alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search toolbar".split())
#: Nouns in class names and ids that stand for such parts.
NAMES = frozenset(
    "ad ads advert advertisement advertisements advertising adverts banner breadcrumb breadcrumbs comment comments "
    "consent cookie cookies copyright disclaimer disqus footer gdpr header login masthead menu menus modal nav navbar navigation "
    "newsletter notice notices pager pagination paywall popup promo promotion promotions recommendations recommended "
    "related replies reply share sharing shares sidebar sidebars signup skip social sponsor sponsored sponsors subscribe "
    "subscription toolbar widget widgets".split()
)
#: Words that follow such a noun without changing what the part is.
CASINGS = frozenset(
    "area bar block body box center column container content group holder inner item items left link links list main outer "
    "panel right row section slot text thread top unit wrap wrapper zone".split()
)
#: An open element that a following one ends, and the elements that shield it.
ENDED_BY = {
    "li": ("li", ("ul", "ol", "menu")),
    "dt": ("dt dd", ("dl",)),
    "dd": ("dt dd", ("dl",)),
    "tr": ("tr td th", ("table",)),
    "td": ("td th", ("tr", "table")),
    "th": ("td th", ("tr", "table")),
    "body": ("head", ()),
}
_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

Batches = Iterator[pa.RecordBatch]


@lru_cache(maxsize=100_000)
def _is_furniture(tag: str, names: str, role: str, in_article: bool) -> bool:
    if tag in FURNITURE or role in ROLES:
        return True
    if tag == "header" and not in_article:
        return True
    if tag in ("html", "body", "main", "article", "h1"):
        return False
    for name in names.split():
        words = [w.lower() for w in _WORDS.findall(name)]
        if words and words[0] in ("has", "with", "no"):
            continue
        while len(words) > 1 and words[-1] in CASINGS:
            words.pop()
        if words and words[-1] in NAMES and not (in_article and words[-1] == "header"):
            return True
    return False


def _digest(text: str) -> int:
    return int.from_bytes(blake2b(text.encode(errors="replace"), digest_size=8).digest(), "little", signed=True)


@lru_cache(maxsize=100_000)
def _child(parent: int, tag: str, names: str) -> int:
    """The node of an element below its parent's.  Numbers in names tell single elements apart, so they don't count."""
    return _digest(f"{parent} {tag} {re.sub(r'[0-9]+', '', names)}")


class _Reader(HTMLParser):
    """Texts of a page's blocks in page order, with the node of each, but for declared furniture."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[int, str]] = []
        self.open: list[tuple[str, int, bool]] = [("", 0, False)]
        self.places: dict[str, list[int]] = defaultdict(list)
        self.said: list[str] = []

    def end_block(self) -> None:
        text = " ".join("".join(self.said).split())
        if text:
            self.blocks.append((self.open[-1][1], text))
        self.said = []

    def close_from(self, place: int) -> None:
        while len(self.open) > place:
            if self.open[-1][0] in BLOCKS:
                self.end_block()
            self.places[self.open.pop()[0]].pop()

    def place_of(self, tags: str, shields: tuple[str, ...] = ()) -> int:
        """Where the outermost of the open tags is that nothing shields, or 0."""
        shield = max((self.places[t][-1] for t in shields if self.places[t]), default=0)
        return min((p for t in tags.split() if self.places[t] and (p := self.places[t][-1]) > shield), default=0)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            ended, shields = ENDED_BY.get(tag, ("", ()))
            for place in (self.place_of("p"), self.place_of(ended, shields)):
                if place:
                    self.close_from(place)
            self.end_block()
        if tag in VOID:
            if tag == "br":
                self.said.append(" ")
            return
        _, node, dropped = self.open[-1]
        found = dict(attrs) if attrs else {}
        names = f"{found.get('class') or ''} {found.get('id') or ''}".strip()
        if tag in BLOCKS:
            node = _child(node, tag, names)
        if not dropped:
            in_article = bool(self.places["article"] or self.places["main"])
            dropped = tag in HIDDEN or _is_furniture(tag, names, (found.get("role") or "").lower(), in_article)
            dropped = dropped or "hidden" in found
        self.places[tag].append(len(self.open))
        self.open.append((tag, node, dropped))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        # Only void elements end in their own tag; on others the slash means nothing.
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if self.places[tag]:
            self.close_from(self.places[tag][-1])

    def handle_data(self, data: str) -> None:
        if not self.open[-1][2]:
            self.said.append(data)


def read_blocks(html: str | None) -> list[tuple[int, str]]:
    """Node and text of every block of a page that is not declared to be furniture."""
    reader = _Reader()
    reader.feed(html or "")
    reader.close()
    reader.end_block()
    return reader.blocks


def _observe(batches: Batches) -> Batches:
    """What each page adds to its site's tree: the texts of every node, and how many there are."""
    for batch in batches:
        hosts, nodes, layouts, contents, versions = [], [], [], [], []
        for host, html in zip(batch.column("host").to_pylist(), batch.column("html")):
            blocks = read_blocks(html.as_py())
            seen = {(node, _digest(text)) for node, text in blocks}
            version = _digest(" ".join(str(digest) for _, digest in sorted(seen)))
            rows = [(node, None, digest) for node, digest in seen]
            rows += [(node, many, None) for node, many in Counter(node for node, _ in blocks).items()]
            for node, layout, content in rows:
                hosts.append(host)
                nodes.append(node)
                layouts.append(layout)
                contents.append(content)
                versions.append(version)
        columns = [pa.array(hosts, pa.string()), *(pa.array(x, pa.int64()) for x in (nodes, layouts, contents, versions))]
        yield pa.RecordBatch.from_arrays(columns, names=["host", "node", "layout", "content", "version"])


def node_importance(pages: DataFrame) -> DataFrame:
    """``host``, ``node``, ``pages`` and ``importance`` of every node of the sites' trees.

    ``pages`` has ``host`` and ``html``.  Pages with the same texts count once, so copies of an article
    don't make it look like part of the template.
    """
    seen = pages.mapInArrow(_observe, "host string, node long, layout long, content long, version long")
    features = seen.distinct().groupBy("host", "node", "layout", "content").agg(F.count("*").alias("n"))
    is_text, is_layout = F.col("content").isNotNull(), F.col("layout").isNotNull()
    summed = features.groupBy("host", "node").agg(
        F.sum(F.when(is_layout, F.col("n"))).alias("pages"),
        F.avg(F.when(is_text, F.ln("n"))).alias("shared"),
        F.sum(F.when(is_layout, F.col("n") * F.ln("n"))).alias("alike"),
    )
    whole = F.ln(F.greatest("pages", F.lit(LEAST_PAGES)))
    content = 1 - F.col("shared") / whole
    presentation = (F.ln("pages") - F.col("alike") / F.col("pages")) / whole
    return summed.select(
        "host", "node", "pages", (PRESENTATION * presentation + (1 - PRESENTATION) * content).alias("importance")
    )


def _extract(batches: Batches) -> Batches:
    for batch in batches:
        texts = []
        for html, cut in zip(batch.column("html"), batch.column("cut").to_pylist()):
            blocks = read_blocks(html.as_py())
            texts.append(" ".join(text for node, text in blocks if node not in cut) if cut else " ".join(t for _, t in blocks))
        yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(texts, pa.string())], names=["row", "text"])


def extract_main_text(pages: DataFrame, html: str = "html", url: str = "url") -> DataFrame:
    """``pages`` without the html, with the main ``text`` of each page and its length ``n_chars``.

    White space inside a block becomes one space, and blocks are joined by one space.  A null or
    empty page has an empty text.  Pages whose url is null or has no host belong to no site, so only
    what their tags and names declare is cut.  Rows that repeat stay.  Input columns named like a
    result column are replaced.
    """
    host = F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^[A-Za-z][A-Za-z0-9+.\-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    keep = F.struct(*[F.col(f"`{c}`") for c in pages.columns if c not in (html, "text", "n_chars")])
    rows = pages.select(keep.alias("row"), F.col(html).alias("html"), host.alias("host"))
    low = stored(node_importance(rows.where("host != ''").select("host", "html")).where(F.col("importance") < IMPORTANCE), "template-nodes")
    cut = low.groupBy("host").agg(F.collect_set("node").alias("cut"))
    if low.count() <= BROADCAST_NODES:
        told = rows.join(F.broadcast(cut), "host", "left")
    else:
        # A large site is dealt to several tasks.
        part = F.pmod(F.xxhash64("html"), F.lit(PARTS)).cast("int")
        parts = cut.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
        told = rows.withColumn("part", part).join(parts.hint("merge"), ["host", "part"], "left")
    types = pages.select(keep.alias("row")).schema["row"].dataType.simpleString()
    texts = told.select("row", "html", "cut").mapInArrow(_extract, f"row {types}, text string")
    return texts.select("row.*", "text", F.length("text").cast("long").alias("n_chars"))
