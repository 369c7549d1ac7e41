"""The main text of web pages, by scoring the tree of elements.

Paragraphs pass points for their length and commas to the elements around them, less the
share of their text that is links.  The element with the most points is the article, or
the article or main element around it.  Without one of these, siblings join if they score well
themselves; paragraphs and lists if they are long and hold few links, headings if they lead
to text that is kept.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<attrs>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+|[^>]*)>"
    r"|<[!?/][^>]*>?|(?P<text>[^<]+|<)", re.S)
_RAW = {t: re.compile(rf"</{t}\s*>", re.I) for t in ("script", "style", "noscript", "textarea", "template", "title", "iframe")}
_NAMES = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)

_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
_INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike "
                    "strong sub sup td th time tt u var wbr img".split())
_CLOSES = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "option": {"option"}}
_CLOSE_P = frozenset("address article aside blockquote div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main "
                     "nav ol p pre section table ul".split())
_SCOPES = frozenset("article aside body div main section table td th ul ol dl blockquote".split())
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Elements that never hold the article, and words in class, id or role that mark them.
_ASIDE = frozenset("nav footer aside head button select dialog menu".split())
_ASIDE_NAMES = frozenset("ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments cookie cookies "
                         "consent disqus footer header masthead menu modal nav navbar navigation newsletter notice pagination "
                         "popup promo related share sharing sidebar social sponsor sponsored subscribe toolbar widget".split())

_PROSE = frozenset("p pre blockquote ul ol dl".split())

SIBLING_SHARE = 0.2
SIBLING_CHARS = 80  # least length of a paragraph or list that joins
SIBLING_LINKS = 0.3  # most of its text that may be links


class _Node:
    __slots__ = ("article", "aside", "chars", "form", "links", "parent", "points", "tag")

    def __init__(self, tag: str, parent: _Node | None, aside: bool):
        self.tag, self.parent, self.aside = tag, parent, aside
        self.article = tag in ("article", "main") or (parent is not None and parent.article)
        self.form: _Node | None = self if tag == "form" else parent and parent.form
        self.points = self.chars = self.links = 0.0


def _is_aside(tag: str, attrs: str, parent: _Node) -> bool:
    if tag in _ASIDE:
        return True
    if tag == "header":  # an article's own header holds its title
        node: _Node | None = parent
        while node is not None and node.article and node.tag != "article":
            node = node.parent
        return node is None or not node.article
    if attrs and tag not in ("html", "body", "article", "main") and tag not in _HEADINGS:
        for found in _NAMES.finditer(attrs):
            words = set(re.findall(r"[a-z]+", (found[2] or found[3] or found[4] or "").lower()))
            # Within an article an id is often its heading's text, such as "related-work".
            if words <= _ASIDE_NAMES if parent.article and found[1].lower() == "id" else words & _ASIDE_NAMES:
                return bool(words)
    return False


def _blocks(page: str) -> list[tuple[_Node, str]]:
    """Text blocks in page order with the element each lies in, asides left out."""
    node = _Node("", None, False)
    nodes = [node]
    blocks: list[tuple[_Node, str]] = []
    parts: list[str] = []
    linked = links = 0

    def close_block() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        parts.clear()
        if text:
            blocks.append((node, text))
            share = min(1.0, linked / len(text))
            points = (1 + text.count(",") + min(len(text) / 100, 3)) * (1 - share)
            up, weight = node, 1.0
            passes_on = up.tag in ("p", "pre", "li", "h1", "h2", "h3", "h4", "h5", "h6") and up.parent is not None
            node.chars += len(text)
            node.links += share * len(text)
            while up is not None and weight >= 0.25:
                if not (passes_on and up is node):
                    up.points += points * weight
                    weight /= 2
                up = up.parent
        linked = 0

    at, size = 0, len(page)
    while at < size:
        token = _TOKEN.match(page, at)
        at = token.end()
        text = token["text"]
        if text is not None:
            if not node.aside:
                parts.append(text)
                linked += len(text) if links else 0
            continue
        tag = (token["tag"] or "").lower()
        if not tag:
            continue
        if token["end"]:
            if tag == "a":
                links = 0
            if tag in _INLINE:
                if tag in ("td", "th"):
                    parts.append(" ")
                continue
            up: _Node | None = node
            while up is not None and up.tag != tag:
                up = up.parent
            if up is not None and up.parent is not None:
                close_block()
                node = up.parent
            continue
        if tag in _RAW:
            end = _RAW[tag].search(page, at)
            at = end.end() if end else size
            continue
        if tag == "br":
            parts.append(" ")
            continue
        if tag in _INLINE:
            links = 1 if tag == "a" else links
            continue
        close_block()
        closes = _CLOSES.get(tag, set()) | ({"p"} if tag in _CLOSE_P else set())
        up = node
        while up is not None and up.tag not in closes and up.tag not in _SCOPES:
            up = up.parent
        if up is not None and up.tag in closes and up.parent is not None:
            node = up.parent
        links = 0
        if tag not in _VOID:
            node = _Node(tag, node, node.aside or _is_aside(tag, token["attrs"], node))
            nodes.append(node)
    close_block()
    for inner in reversed(nodes[1:]):  # parents come before their children
        inner.parent.chars += inner.chars
        inner.parent.links += inner.links
    # A form around most of the page is part of its frame; others are asides.
    return [(n, text) for n, text in blocks if n.form is None or 2 * n.form.chars > nodes[0].chars]


def extract_main_text(page: str) -> str:
    """The article of one page, one line per block; empty if the page has none."""
    blocks = _blocks(page)
    scores: dict[_Node, float] = {}
    for node, _ in blocks:
        up: _Node | None = node
        while up is not None and up not in scores:
            scores[up] = up.points * (1 - up.links / up.chars) if up.chars else 0.0
            up = up.parent
    if not scores:
        return ""
    best = max(scores, key=scores.__getitem__)
    whole: _Node | None = best
    while whole is not None and whole.tag not in ("article", "main"):
        whole = whole.parent
    kept = {whole or best}
    headings = set()
    if whole is None and best.parent is not None:
        for n, score in scores.items():
            if n.parent is best.parent:
                few_links = n.links <= SIBLING_LINKS * n.chars
                if score >= max(SIBLING_SHARE * scores[best], 3) or (n.tag in _PROSE and n.chars >= SIBLING_CHARS and few_links):
                    kept.add(n)
                elif n.tag in _HEADINGS and few_links:
                    headings.add(n)
    within = {None: False} | dict.fromkeys(kept, True)

    def is_kept(node: _Node) -> bool:
        path, up = [], node
        while up not in within:
            path.append(up)
            up = up.parent
        within.update(dict.fromkeys(path, within[up]))
        return within[up]

    lines: list[str] = []
    leads = False  # whether the block after this one is kept
    for node, text in reversed(blocks):
        leads = is_kept(node) or (leads and node in headings)
        if leads:
            lines.append(text)
    return "\n".join(reversed(lines))


def _extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [extract_main_text(page.as_py() or "") for page in batch["html"]]
        yield pa.RecordBatch.from_arrays(
            [batch["page_id"], batch["url"], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
            ["page_id", "url", "text", "n_chars"])


def main_texts(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` for every page, from the whole of its ``html``.

    White space within a block becomes one space and blocks are joined by a line feed.  A
    NULL or empty page, or one without an article, has an empty text.
    """
    return pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                        F.col("html").cast("string").alias("html")).mapInArrow(
        _extracted, "page_id long, url string, text string, n_chars long")
