"""Pages as text blocks with the style path of the elements around them."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape
from zlib import crc32

_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^<>"']|"[^"]*"|'[^']*')*+|[^>]*)>""", re.DOTALL
)
_COMMENT = re.compile(r"<!--.*()()()\Z", re.DOTALL)
_ATTRIBUTE = re.compile(r"""\b(class|id|role|style|hidden|aria-hidden)\b(?:\s*=\s*("[^"]*"|'[^']*'|[^\s>]+))?""", re.IGNORECASE)
_SPACE = re.compile(r"\s+")

_VOID = set("area base br col embed hr img input link meta source track wbr".split())
_INLINE = set(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split()
)
_RAW = set("script style noscript template textarea title iframe svg".split())
# Elements and names that never carry the article of a page.
_NOISE_TAGS = _RAW | set("head nav footer aside form button select dialog menu object".split())
_NOISE_NAMES = set(
    """ad ads adv advert adverts advertisement advertising banner sponsor sponsored promo promotion sidebar menu nav navbar navigation
    breadcrumb breadcrumbs footer header masthead cookie cookies consent gdpr notice alert popup modal overlay newsletter subscribe signup
    share sharing social related recommended comment comments disqus respond replies widget pagination pager toolbar search login complementary
    contentinfo""".split()
)
_ARTICLE_NAMES = set("article main content post entry story body".split())
_LAYOUT = set("with has no without".split())  # as in content-with-sidebar
HEADINGS = ("h1", "h2", "h3", "h4", "h5", "h6")
_TITLES = HEADINGS[:2]  # links in them lead to the page itself, not away from it
_CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}


@dataclass(eq=False)
class Node:
    """One element of a page. `path` is a number for the names on the way to it
    from the top; length, linked and content cover the elements inside it."""

    tag: str
    parent: Node | None
    path: int
    noise: bool
    article: bool
    title: bool
    children: list[str] = field(default_factory=list)
    content: int = 0
    length: int = 0
    linked: int = 0


@dataclass
class Block:
    """Text between two block-level tags, and the innermost such element."""

    text: str
    node: Node


@dataclass
class Page:
    blocks: list[Block]
    nodes: list[Node]


def _is_noise_name(name: str, others: list[str]) -> bool:
    """Whether a class, id or role marks its element as no part of the article.

    The noise word decides in a compound such as post-comments or main-menu.
    Standing alone it gives way to another name that is an article's.
    """
    words = set(re.split(r"[-_]", name))
    noise = words & _NOISE_NAMES
    if not noise or words & _LAYOUT or (noise == {"header"} and words & _ARTICLE_NAMES):
        return False
    return len(words) > 1 or not any(other in _ARTICLE_NAMES for other in others)


def _describe(tag: str, attributes: str, parent: Node) -> Node:
    names, hidden = [], False
    for key, value in _ATTRIBUTE.findall(attributes) if attributes else ():
        key, value = key.lower(), value.strip("\"'").lower()
        if key in ("class", "id", "role"):
            names += value.split()
        else:
            hidden |= key == "hidden" or (key == "aria-hidden" and value == "true") or "display:none" in value.replace(" ", "")
    article = parent.article or tag in ("article", "main")
    named = tag not in ("html", "body", "article", "main") and any(
        _is_noise_name(name, names) for name in names if not (article and name == "header")
    )
    noise = parent.noise or hidden or named or tag in _NOISE_TAGS or (tag == "header" and not article)
    label = ".".join([tag, *sorted(re.sub(r"\d+", "#", name) for name in names[:3])])
    path = (parent.path ^ crc32(label.encode("utf-8", "replace"))) * 0x5851F42D4C957F2D % (1 << 63) + 1
    return Node(tag, parent, path % (1 << 63), noise, article, parent.title or tag in _TITLES)


def parse_page(html: str) -> Page:
    """The blocks of a page in order, without those that element or class names
    mark as noise, and its other elements with sums of what they hold.

    Broken markup is taken as browsers mostly do: a block element ends an open
    paragraph, an end tag ends all elements inside, and what is still open at
    the end of the text ends there.
    """
    stack = [Node("", None, 0, False, False, False)]
    blocks, nodes, text = [], [], []
    links, opened, last = 0, Counter(), html.rfind(">")

    def flush() -> None:
        nonlocal text
        joined = _SPACE.sub(" ", unescape("".join(text))).strip() if text else ""
        text = []
        if joined:
            node = stack[-1]
            while node.tag in _INLINE:
                node = node.parent
            blocks.append(Block(joined, node))
            node.content = crc32(joined.encode("utf-8", "replace"), node.content)
            node.length += len(joined)

    def close(to: int) -> None:
        nonlocal links
        while len(stack) > to:
            node = stack.pop()
            links -= node.tag == "a"
            opened[node.tag] -= 1
            node.parent.linked += node.linked
            node.parent.length += node.length
            if node.content:
                node.parent.content = crc32(b"%d" % node.content, node.parent.content)
            if node.tag not in _INLINE and not node.noise:
                nodes.append(node)

    def read(data: str) -> None:
        if data and not stack[-1].noise:
            text.append(data)
            if links and not stack[-1].title:
                stack[-1].linked += len(data)

    position, token = 0, (_TOKEN if last >= 0 else _COMMENT).search(html)
    while token:  # each element is opened and closed once, so the work grows with the page
        read(html[position : token.start()])
        position = token.end()
        ending, tag, attributes = token.groups()
        tag = (tag or "").lower()
        if not tag:
            pass
        elif tag == "br":
            text.append(" ")
        elif ending:
            if opened[tag]:
                at = next(k for k in range(len(stack) - 1, 0, -1) if stack[k].tag == tag)
                if any(n.tag not in _INLINE for n in stack[at:]):
                    flush()
                close(at)
        elif tag == "svg" and attributes.endswith("/"):
            pass  # empty, as only elements of other vocabularies can close themselves
        elif tag in _RAW:
            end = re.compile(rf"</{re.escape(tag)}\s*>", re.IGNORECASE).search(html, position)
            position = end.end() if end else len(html)
        elif tag in _VOID:
            if tag not in _INLINE:
                flush()
        else:
            if tag not in _INLINE:
                flush()
                ends = _CLOSES.get(tag, set()) | {"p"}
                limit = {"ul", "ol", "dl", "table", "article", "div", "section", "body"}
                for k in range(len(stack) - 1, 0, -1) if any(opened[end] for end in ends) else ():
                    if stack[k].tag in ends:
                        close(k)
                        break
                    if stack[k].tag in limit:
                        break
            elif stack[-1].noise:
                flush()
            node = _describe(tag, attributes, stack[-1])
            if tag not in _INLINE:
                stack[-1].children.append(tag)
            elif node.noise and not stack[-1].noise:
                flush()
            links += tag == "a"
            opened[tag] += 1
            stack.append(node)
        # Without a later end of a tag, only an open comment is left to find.
        token = (_TOKEN if position <= last else _COMMENT).search(html, position)
    read(html[position:])
    flush()
    close(1)
    return Page(blocks, nodes)
