"""The main text of web pages, by wrappers inferred from the pages of each host.

Pages of one host come from a few templates. A wrapper is such a template as a regular expression
without alternatives: tags, text slots, optional groups and repeated groups. It is inferred by aligning
pages one after another. Neighbours that repeat inside a page, such as paragraphs or list items, fold
into one repeated group; what only some pages have becomes optional; and text becomes a slot that
knows how much text it holds and whether it ever changes.

The wrapper then tells which slots hold the article, and every page is aligned with it to read them.
Each task first merges its own pages, so a host's final wrapper is made from a few small ones, however
many pages the host has.
"""

from __future__ import annotations

import html
import pickle
import re
from collections import Counter
from collections.abc import Iterator
from difflib import SequenceMatcher
from hashlib import blake2b
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparklift.config import cut_lineage
from sparklift.llm.storage import bounded_batches

TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <svg\b(?:"[^"]*"|'[^']*'|[^'">])*?/>
      | <(?P<part>svg|template)\b.*?</(?P=part)\s*>
      | <(?P<raw>script|style|noscript|iframe|textarea)\b.*?(?:</(?P=raw)\s*>|\Z)
      | <(?P<end>/?)(?P<tag>[a-z][a-z0-9:-]*)(?P<more>(?:"[^"]*"|'[^']*'|[^'">])*+|[^>]*)>
      | <[!?][^>]*>""",
    re.VERBOSE | re.IGNORECASE | re.DOTALL,
)
NAME = re.compile(r"""\b(?:class|id|role)\s*=\s*["']?([^"'>]*)""", re.IGNORECASE)
# Tags that end a block of text; all others, known or not, stand inside a line.
BLOCK = set(
    "address article aside blockquote body button caption center col colgroup dd details dialog dir div dl dt fieldset figcaption figure footer form frameset"
    " h1 h2 h3 h4 h5 h6 head header hgroup hr html label legend li main menu nav ol optgroup option p pre search section select summary table tbody td tfoot"
    " th thead title tr ul".split()
)
VOID = set("col hr".split())
# A new one of these ends an open one of the same kind; any block ends an open paragraph.
SELF_ENDING = set("li dt dd tr td th option p".split())
PAGE_FURNITURE = set("head nav footer aside form button select label menu dialog".split())
FURNITURE_WORD = (
    r"(?:ads?|advert\w*|banner|promo\w*|sponsor\w*|nav|navigation|navbar|menu|breadcrumbs?|sidebar|side|footer|header|masthead|cookies?|consent"
    r"|notices?|alert|popup|modal|newsletter|subscribe|signup|login|search|share|sharing|social|related|recommended|comments?|replies|respond|responses|discussions?|reactions|disqus|widget"
    r"|toolbar|pagination|pager|copyright|complementary|contentinfo)"
)
# A whole class, id or role: 'site-footer' and 'comment-list' are furniture, 'has-sidebar' and 'content-sidebar-wrap' aren't.
FURNITURE_NAME = re.compile(
    r"(?<!\S)(?!(?:post|entry|article)-header)(?:(?:site|page|main|global|top|bottom|left|right|primary|secondary|mobile|sticky|post|entry|article|blog)-)*"
    + FURNITURE_WORD
    + rf"(?:-(?:{FURNITURE_WORD}|left|right|top|bottom|primary|secondary|main|list|items?|links?|bar|box|area|section|block|container|wrap|wrapper|inner"
    r"|content|body|text|title|form|buttons?|icons?|posts?|articles?|stories|media|slot|unit))*(?!\S)"
)
LONGEST_GROUP = 4
HOSTS_AT_ONCE = 2_000
# Wrappers of one host are merged in so many parts, then these.
PARTS = 32
WRAPPERS_TO_BROADCAST = 64 << 20
MAIN_SHARE = 0.6
# Text must be the same in so many different pages to count as constant.
ENOUGH_PAGES = 3


class Node:
    """A tag or a text slot of a wrapper: how much text it has held, and in how many pages."""

    __slots__ = ("tag", "children", "pages", "fills", "chars", "least", "most", "seen", "texts")

    def __init__(self, tag: str):
        self.tag, self.children, self.pages, self.chars = tag, [], 1, 0
        self.fills = 0  # pages of which it holds most of the text
        self.least = self.most = 0  # checksums of a slot's text; they differ if it changes
        self.seen = ((), ())  # addresses and contents of up to ENOUGH_PAGES different pages that have a slot
        self.texts = []  # of the page being read: place and text


def merge(a: Node, b: Node, same_page: bool = False) -> Node:
    """Align ``b`` with ``a``, and add what it holds."""
    left = [(a, b)]
    while left:
        x, y = left.pop()
        x.texts += y.texts
        x.chars += y.chars
        if same_page:
            x.least = x.most = crc32(b"%d %d" % (x.least, y.least))
        else:
            x.pages += y.pages
            x.fills += y.fills
            if x.tag == "#":
                x.seen = tuple(p if len(p) == ENOUGH_PAGES else tuple({*p, *q})[:ENOUGH_PAGES] for p, q in zip(x.seen, y.seen, strict=True))
            x.least, x.most = min(x.least, y.least), max(x.most, y.most)
        pairs = list(aligned(x.children, y.children))
        left += [pair for pair in pairs if all(pair)]
        x.children = [p or q for p, q in pairs]
    return a


def aligned(a: list[Node], b: list[Node]) -> Iterator[tuple[Node | None, Node | None]]:
    """Pairs of nodes with equal tags, in order; a node that only one side has comes with None."""
    tags = [x.tag for x in a], [x.tag for x in b]
    if tags[0] == tags[1]:
        yield from zip(a, b, strict=True)
        return
    for kind, a_low, a_high, b_low, b_high in SequenceMatcher(None, *tags, autojunk=False).get_opcodes():
        if kind == "equal":
            yield from zip(a[a_low:a_high], b[b_low:b_high], strict=True)
        else:
            yield from ((x, None) for x in a[a_low:a_high])
            yield from ((None, y) for y in b[b_low:b_high])


def fold(children: list[Node]) -> None:
    """If the last nodes repeat the ones before them, merge the two groups into one."""
    for size in range(1, LONGEST_GROUP + 1):
        group = children[-size:]
        if [x.tag for x in group] == [x.tag for x in children[-2 * size : -size]]:
            del children[-size:]
            for x, y in zip(children[-size:], group, strict=True):
                merge(x, y, same_page=True)
            return


def class_names(attributes: str) -> str:
    """Classes, id and role in lower case, with hyphens between their words and without numbers."""
    names = re.sub("([a-z])([A-Z])", r"\1-\2", " ".join(NAME.findall(attributes))).lower()
    return " ".join(filter(None, (name.strip("-") for name in re.sub(r"[^a-z\s]+", "-", names).split())))


def sizes(nodes: dict[int, Node]) -> dict[int, int]:
    """How much text each node holds, by identity, if parents come before their children."""
    size = {}
    for key, node in reversed(nodes.items()):
        size[key] = node.chars + sum(size.get(id(x), 0) for x in node.children)
    return size


def hash_of(text: str) -> int:
    return int.from_bytes(blake2b(text.encode("utf-8", "replace"), digest_size=8).digest())


def all_nodes(root: Node) -> dict[int, Node]:
    """A node and all below it by identity, parents before their children."""
    nodes, left = {}, [root]
    while left:
        node = left.pop()
        nodes[id(node)] = node
        left += node.children
    return nodes


def read_page(page: str, url: str | None = None) -> Node:
    """A page as a tree in which repeated neighbours are folded."""
    root = Node("")
    open_nodes, open_tags, parts, at = [root], Counter(), [], 0

    def end_block() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        parts.clear()
        if text:
            slot = Node("#")
            slot.texts, slot.chars = [(at, text)], len(text)
            slot.least = slot.most = crc32(text.encode("utf-8", "replace"))
            open_nodes[-1].children.append(slot)
            fold(open_nodes[-1].children)

    def close(tag: str, within: int | None = None) -> None:
        if not open_tags[tag]:
            return
        for up in range(1, min(len(open_nodes) - 1, within or len(open_nodes)) + 1):
            if open_nodes[-up].tag.partition(".")[0] == tag:
                for _ in range(up):
                    open_tags[open_nodes.pop().tag.partition(".")[0]] -= 1
                    fold(open_nodes[-1].children)
                return

    for token in TOKEN.finditer(page):
        parts.append(page[at : token.start()])
        at = token.end()
        tag = (token["tag"] or "").lower()
        if tag == "br":
            parts.append(" ")
        if tag not in BLOCK:
            continue
        end_block()
        if token["end"]:
            close(tag)
        elif tag not in VOID:
            if tag == "body":
                close("head")
            close("p", 1)
            if tag in SELF_ENDING:
                close(tag, 1)
            node = Node(f"{tag}.{class_names(token['more'])}")
            open_nodes[-1].children.append(node)
            open_nodes.append(node)
            open_tags[tag] += 1
    parts.append(page[at:])
    at = len(page)
    end_block()
    while len(open_nodes) > 1:
        open_nodes.pop()
        fold(open_nodes[-1].children)
    nodes = all_nodes(root)
    size = sizes(nodes)
    content = hash_of("\n".join(text for _, text in sorted(text for node in nodes.values() for text in node.texts)))
    seen = (hash_of(url) if url else content,), (content,)
    for key, node in nodes.items():
        if node.tag == "#":
            node.seen = seen
        node.fills = int(2 * size[key] > size[id(root)])
    return root


def is_furniture(node: Node, in_article: bool) -> bool:
    tag, _, name = node.tag.partition(".")
    return tag in PAGE_FURNITURE or (tag == "header" and not in_article) or (tag not in ("html", "body", "main") and bool(FURNITURE_NAME.search(name)))


def is_article(node: Node) -> bool:
    tag, _, name = node.tag.partition(".")
    return tag in ("article", "main") or " main" in f" {name.replace('-', ' ')}"


def main_nodes(wrapper: Node) -> set[int]:
    """The nodes of a wrapper that belong to the article, by identity.

    Menus, forms and the like are out, unless they hold an ``article`` or ``main`` tag; so are parts named
    like them, unless they hold most of the text. Articles inside another, such as comments, don't count. Of the rest, the article is what an ``article`` or ``main`` tag
    holds; without one, it is the innermost part of the page with most of the text, and text that never
    changes while other text does is out too. Copies of a page, and later versions of it, count as one page there.
    """
    holders = set()  # of an article or main tag that isn't furniture itself
    for key, node in reversed(all_nodes(wrapper).items()):
        tag, _, name = node.tag.partition(".")
        if tag == "main" or (tag == "article" and not FURNITURE_NAME.search(name)) or any(id(x) in holders for x in node.children):
            holders.add(key)
    kept, articles, left = {}, [], [(wrapper, False, False)]  # parents come before their children
    while left:
        node, in_article, in_tag = left.pop()
        tag = node.tag.partition(".")[0]
        holds_article = id(node) in holders and not in_tag
        holds_most = 2 * node.fills > node.pages and (tag == "form" or tag not in PAGE_FURNITURE)
        if holds_article or holds_most or not is_furniture(node, in_article):
            kept[id(node)] = node
            if is_article(node) and not in_article:
                articles.append(node)
                in_article = True
            left += [(x, in_article, in_tag or tag == "article") for x in node.children]
    size = sizes(kept)
    articles = [x for x in articles if size[id(x)]]
    if not articles:
        slots = [x for x in kept.values() if x.tag == "#"]
        if any(x.least != x.most for x in slots):
            for node in slots:
                if node.least == node.most and all(len(x) == ENOUGH_PAGES for x in node.seen):
                    del kept[id(node)]
        size, top = sizes(kept), wrapper
        while inner := [x for x in top.children if x.tag != "#" and size.get(id(x), 0) > MAIN_SHARE * size[id(top)]]:
            if inner[0].tag.partition(".")[0] in SELF_ENDING:
                break
            top = inner[0]
        articles = [top]
    nodes, left = set(), articles
    while left:
        node = left.pop()
        if id(node) in kept:
            nodes.add(id(node))
            left += node.children
    return nodes


def main_text(page: Node, wrapper: Node, nodes: set[int]) -> str:
    """The texts of a page that belong to the article, in page order.

    The wrapper decides for every node that has a partner in it. A tag that the alignment leaves alone
    takes the most common one of its name beside it; what has no partner then belongs where its parent does.
    """
    found, left = [], [(page, wrapper, False)]
    while left:
        x, y, inside = left.pop()
        if y is None:
            inside = is_article(x) or (inside and not is_furniture(x, True))
        elif id(y) in nodes:
            inside = True
        else:  # a text that isn't the constant one of its slot was aligned with the wrong slot
            inside = inside and x.tag == "#" and x.least != y.least == y.most
        if inside:
            found += x.texts
        for child, partner in aligned(x.children, y.children if y else []):
            if child:
                if y and not partner and child.tag != "#":
                    partner = max((z for z in y.children if z.tag == child.tag), key=lambda z: z.pages, default=None)
                left.append((child, partner, inside))
    return "\n".join(text for _, text in sorted(found))


def without_texts(node: Node) -> Node:
    left = [node]
    while left:
        x = left.pop()
        x.texts = []
        left += x.children
    return node


def infer_wrappers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One wrapper for each host among the pages of a task."""
    wrappers: dict[str, Node] = {}

    def packed() -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"host": pa.array(wrappers, pa.string()), "wrapper": pa.array(map(pickled, wrappers.values()), pa.binary())})

    for batch in batches:
        for host, url, page in zip(batch["host"].to_pylist(), batch["url"], batch["html"], strict=True):
            tree = without_texts(read_page(page.as_py(), url.as_py()))
            wrappers[host] = merge(wrappers[host], tree) if host in wrappers else tree
        if len(wrappers) > HOSTS_AT_ONCE:
            yield packed()
            wrappers.clear()
    yield packed()


def pickled(wrapper: Node) -> bytes:
    """A wrapper as a flat list of its nodes, parents before their children."""
    return pickle.dumps([(x.tag, x.pages, x.fills, x.chars, x.least, x.most, x.seen, len(x.children)) for x in all_nodes(wrapper).values()])


def unpickled(packed: bytes) -> Node:
    done = []
    for tag, *values, n_children in reversed(pickle.loads(packed)):
        node = Node(tag)
        node.pages, node.fills, node.chars, node.least, node.most, node.seen = values
        if n_children:
            node.children = done[-n_children:]
            del done[-n_children:]
        done.append(node)
    return done[0]


def merge_wrappers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One wrapper for each host from those that the tasks have made."""
    for batch in batches:
        merged = []
        for made in batch["made"]:
            first, *others = map(unpickled, made.values.to_pylist())
            for other in others:
                first = merge(first, other)
            merged.append(pickled(first))
        yield pa.RecordBatch.from_pydict({"host": batch["host"], "wrapper": pa.array(merged, pa.binary())})


def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    ready: dict[str, tuple[Node, set[int]]] = {}
    for batch in batches:
        texts = []
        for host, packed, page in zip(batch["host"].to_pylist(), batch["wrapper"], batch["html"], strict=True):
            if host not in ready:
                if len(ready) > HOSTS_AT_ONCE:
                    ready.clear()
                wrapper = unpickled(packed.as_py())
                ready[host] = wrapper, main_nodes(wrapper)
            texts.append(main_text(read_page(page.as_py()), *ready[host]))
        yield pa.RecordBatch.from_pydict({"page_id": batch["page_id"], "url": batch["url"], "text": pa.array(texts, pa.string())})


def page_texts(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, the main ``text`` and its length ``n_chars`` for every row of ``pages``.

    Blocks of text are joined by a line break; white space inside a block becomes one space. A null or
    empty page has an empty text. Pages whose address has no host share a wrapper. Repeated rows are
    returned each time. Other columns are ignored; an empty table gives an empty result.
    """
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/@?#]*@)?(?:www\.|m\.)?([^/:?#]*)", 1))
    rows = bounded_batches(pages).select("page_id", "url", host.alias("host"), F.coalesce("html", F.lit("")).alias("html"))
    wrappers = rows.select("host", "url", "html").mapInArrow(infer_wrappers, "host string, wrapper binary")
    for part in (F.pmod(F.xxhash64("wrapper"), F.lit(PARTS)), F.lit(0)):
        made = wrappers.groupBy("host", part.alias("part")).agg(F.collect_list("wrapper").alias("made"))
        wrappers = made.mapInArrow(merge_wrappers, "host string, wrapper binary")
    wrappers = cut_lineage(wrappers)
    if wrappers.agg(F.coalesce(F.sum(F.octet_length("wrapper")), F.lit(0))).first()[0] <= WRAPPERS_TO_BROADCAST:
        wrappers = F.broadcast(wrappers)  # pages then stay where they are
    id_type = rows.schema["page_id"].dataType.simpleString()
    texts = rows.join(wrappers, "host").mapInArrow(extract, f"page_id {id_type}, url string, text string")
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def main_page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of the whole ``pages`` table."""
    return page_texts(spark.read.parquet(f"{tables_dir}/pages.parquet"))
