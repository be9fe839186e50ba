"""Main text of web pages by a minimum cut.

A page becomes a row of blocks of text. A linear classifier turns each block's surroundings (the elements it lies in,
their class names, its links and length) into a cost for calling it content and a cost for calling it boilerplate.
Neighbouring blocks, and more so blocks of the same parent element, pay for having different labels. The cheapest
labelling is a minimum cut between two terminals, found by maximum flow; it keeps short paragraphs between long ones
and drops isolated sentences in menus and notices.
"""

from __future__ import annotations

import html
import re
from bisect import bisect
from collections import Counter, deque
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame

MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(/?)([A-Za-z][^\s/>]*)((?:[^<>\"']++|\"[^\"<]*+\"|'[^'<]*+'|[\"'])*+)>", re.DOTALL)
NAMES = re.compile(r"(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.IGNORECASE)
ATTRIBUTE = re.compile(r"([^\s=\"'/>]+)(?:\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+))?")
NOT_SHOWN = re.compile(r"display\s*:\s*none", re.IGNORECASE)
UNREAD = set("script style template noscript iframe svg object canvas select textarea title head form button dialog annotation annotation-xml".split())
RAW = set("script style textarea title noscript iframe template".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup svg time tt u var wbr".split())
# Formulas stand in the sentence; their annotations repeat them in another notation.
INLINE |= set("math mi mn mo ms mtext mspace mrow mfrac msqrt mroot mstyle msub msup msubsup munder mover munderover mmultiscripts mprescripts mtable mtr mtd mpadded mphantom menclose semantics annotation annotation-xml".split())
CLOSES_PARAGRAPH = set("address article aside blockquote details div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr main menu nav ol p pre section table ul".split())
# Evidence of an enclosing element or class name, in units of cost; positive speaks for content.
ELEMENT_WEIGHTS = {"article": 6.0, "main": 4.0, "nav": -12.0, "footer": -12.0, "aside": -12.0, "header": -8.0, "menu": -12.0}
NOISE = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisements?|sponsor(?:ed)?|promo(?:tion)?s?|banner|cookies?|consent|notices?|alert|popup|modal|newsletter|subscri(?:be|ption)"
    r"|share|sharing|social|related|recommend(?:ed|ations)?|sidebar|side|widget|menu|nav(?:bar|igation)?|breadcrumbs?|footer|header|masthead|comments?|commentlist"
    r"|disqus|repl(?:y|ies)|respond|discussion|login|signup|pagination|pager|toolbar|copyright|legal|disclaimer)(?:$|[\s_-])", re.IGNORECASE)
BODY = re.compile(r"(?:^|[\s_-])(?:article|content|post|entry|story|main|body|text)(?:$|[\s_-])", re.IGNORECASE)
# Names of a wrapper around the whole layout, such as "site-content has-sidebar", and the parts of a layout they mention.
WRAPPER = re.compile(r"(?:^|[\s_-])(?:has|with|no|content|main|layout|wrap(?:per)?)(?:$|[\s_-])", re.IGNORECASE)
LAYOUT_PARTS = re.compile(r"\b(?:[a-z]+[_-])?(?:sidebar|side|menu|nav(?:bar|igation)?|header|masthead|footer|banner|breadcrumbs?|toolbar)\b", re.IGNORECASE)
# What a page's furniture is called besides the words of NOISE. An article's section with any other word in its name, such as
# "side-effects" or "legal-news", is named after its subject, and the name is weak evidence.
FURNITURE = re.compile(
    r"[0-9]+|site|page|post|entry|article|story|blog|box|block|list|item|bar|area|section|container|wrap(?:per)?|inner|outer|row|col|panel|slot|unit|zone|card|top|bottom"
    r"|left|right|middle|main|content|text|body|links?|icons?|buttons?|btns?|posts|articles|stories|news|more|read|form|thread|global|local|primary|secondary|user|us|me|by|in|is|has|js|google", re.IGNORECASE)
PART = re.compile(r"[^\s_-]+")
# A form around any of these is the page's frame rather than something to fill in.
FRAMED = re.compile(r"<(?:article|main|nav|footer)[\s/>]", re.IGNORECASE)
FORM_END = re.compile(r"</form[\s>]", re.IGNORECASE)
WEAK_NOISE_WEIGHT, NOISE_WEIGHT, BODY_WEIGHT, LINK_WEIGHT, LENGTH_WEIGHT, BIAS = -2.0, -12.0, 2.0, -5.0, 0.02, 0.1
NEXT_TO, SAME_PARENT = 0.5, 1.0


@dataclass
class Block:
    """A run of text without a block element's boundary in it."""

    parent: int
    evidence: float
    text: str = ""
    linked: int = 0


@dataclass
class Element:
    name: str
    number: int
    evidence: float
    unread: bool
    noise: float = 0.0  # the part of the evidence that comes from noisy class names
    layout: float = 0.0  # the part of that noise that comes from wrappers of the whole layout
    article: bool = False  # whether it is an article or main element or lies in one


def _hidden(attributes: str) -> bool:
    lower = attributes.lower()
    if "hidden" not in lower and "none" not in lower:
        return False
    values = {name: value.strip("\"' ") for name, value in ATTRIBUTE.findall(lower)}
    return "hidden" in values or values.get("aria-hidden") == "true" or bool(NOT_SHOWN.search(values.get("style", "")))


def _names(attributes: str) -> str:
    return " ".join(x.strip("\"'") for x in NAMES.findall(attributes)) if "=" in attributes else ""


def _noise(name: str, named: str, article: bool) -> float:
    """What noisy class names say against an element; articles, main elements and the page itself are named in many ways."""
    if not named or name in ("body", "html", "article", "main") or not NOISE.search(named):
        return 0.0
    if article and not any(NOISE.search(token) and all(NOISE.fullmatch(p) or FURNITURE.fullmatch(p) for p in PART.findall(token)) for token in named.split()):
        return WEAK_NOISE_WEIGHT
    return NOISE_WEIGHT


def _open(name: str, number: int, attributes: str, holder: Element) -> Element:
    """The element inside ``holder``. A main element is free of the noise of classes around it, an article of that of layout wrappers."""
    forgiven = {"main": holder.noise, "article": holder.layout}.get(name, 0.0)
    inside = holder.evidence - forgiven
    named = _names(attributes)
    against = _noise(name, named, holder.article)
    weight = _evidence(name, named, inside, against)
    noise, layout = holder.noise - forgiven, 0.0 if forgiven else holder.layout
    if against:
        noise += against
        if WRAPPER.search(named) and not NOISE.search(LAYOUT_PARTS.sub(" ", named)):
            layout += against
    unread = holder.unread or name in UNREAD or _hidden(attributes)
    return Element(name, number, inside + weight, unread, noise, layout, holder.article or name in ("article", "main"))


def _evidence(name: str, named: str, inside: float, against: float) -> float:
    weight = ELEMENT_WEIGHTS.get(name, 0.0)
    if name == "header" and inside > 0:
        weight = 0.0  # an article's own header holds its headline
    if against:
        weight += against
    elif named and BODY.search(named):
        weight += BODY_WEIGHT
    return weight


def blocks_of(page: str) -> list[Block]:
    """The page's readable blocks in page order, with decoded references and single spaces."""
    blocks: list[Block] = []
    stack = [Element("", 0, 0.0, False)]
    text: list[str] = []
    linked, links, elements, at, end = 0, 0, 0, 0, len(page)
    opened: Counter[str] = Counter()
    frames = [m.start() for m in FRAMED.finditer(page)]
    form_ends = [m.start() for m in FORM_END.finditer(page)]

    def frames_page(form: int) -> bool:
        """Whether the form that starts there holds a part of the page's frame."""
        first, last = bisect(frames, form), bisect(form_ends, form)
        return first < len(frames) and (last == len(form_ends) or frames[first] < form_ends[last])

    def flush() -> None:
        nonlocal linked
        joined = " ".join(html.unescape("".join(text)).split())
        if joined:
            holder = next(e for e in reversed(stack) if e.name not in INLINE)
            blocks.append(Block(holder.number, holder.evidence, joined, linked))
        text.clear()
        linked = 0

    def close(depth: int) -> None:
        nonlocal links
        links -= sum(e.name == "a" for e in stack[depth:])
        opened.subtract(e.name for e in stack[depth:])
        del stack[depth:]

    def innermost(name: str) -> int:
        return next(i for i in range(len(stack) - 1, 0, -1) if stack[i].name == name) if opened[name] else 0

    while at < end:
        tag = MARKUP.search(page, at)
        piece = page[at : tag.start() if tag else end]
        if piece and not stack[-1].unread:
            text.append(piece)
            linked += len(piece) * bool(links)
        if not tag:
            break
        at = tag.end()
        if not tag[2]:
            continue
        name = tag[2].lower()
        drawing = opened["svg"] > opened["foreignobject"]
        if drawing and name in CLOSES_PARAGRAPH and not tag[1]:  # no drawing holds these, so its end is missing
            close(innermost("svg"))
            drawing = False
        if drawing and tag[3].endswith("/"):
            continue
        if name not in INLINE and not drawing:
            flush()
        elif name == "br":
            text.append(" ")
        if tag[1]:
            if depth := innermost(name):
                close(depth)
            continue
        if name in CLOSES_PARAGRAPH:
            if depth := innermost("p"):
                close(depth)
        elif name in ("li", "dt", "dd", "tr", "td", "th", "option") and stack[-1].name == name:
            close(len(stack) - 1)
        if name in VOID or name == "form" and frames_page(tag.start()):
            continue
        elements += 1
        stack.append(_open(name, elements, tag[3], stack[-1]))
        links += name == "a"
        opened[name] += 1
        if name in RAW:
            closing = re.compile(rf"</{re.escape(name)}\s*>", re.IGNORECASE).search(page, at)
            at = closing.end() if closing else end
            close(len(stack) - 1)
        elif name == "body":
            stack[-1].unread = False
    flush()
    return blocks


def content_gain(block: Block) -> float:
    """The classifier: how much cheaper it is to call the block content than boilerplate."""
    size = len(block.text)
    return block.evidence + BIAS + LINK_WEIGHT * min(1.0, block.linked / size) + LENGTH_WEIGHT * min(size, 200)


def cheapest_labels(gains: list[float], ties: list[tuple[int, int, float]]) -> list[bool]:
    """True for every block on the content side of the minimum cut; ``ties`` are (block, block, cost of differing).

    The content terminal feeds every block with a gain, the boilerplate terminal drains those with a loss. Flow goes to the
    nearest block that can still drain it. Blocks from which none can be reached are content and are not searched again, so
    the work on a page of very many blocks grows with their number.
    """
    room: list[dict[int, float]] = [{} for _ in gains]
    for a, b, cost in ties:
        room[a][b] = room[b][a] = room[a].get(b, 0.0) + cost
    drain = [max(0.0, -gain) for gain in gains]
    content = [False] * len(gains)
    for start, supply in enumerate(gains):
        while supply > 1e-9 and not content[start]:
            came, queue, end = {start: start}, deque([start]), None
            while queue and end is None:
                a = queue.popleft()
                for b, left in room[a].items():
                    if left > 1e-9 and b not in came and not content[b]:
                        came[b] = a
                        if drain[b] > 1e-9:
                            end = b
                            break
                        queue.append(b)
            if end is None:
                for a in came:
                    content[a] = True
                break
            path, b = [], end
            while b != start:
                path.append((came[b], b))
                b = came[b]
            flow = min(supply, drain[end], *(room[a][b] for a, b in path))
            supply -= flow
            drain[end] -= flow
            for a, b in path:
                room[a][b] -= flow
                room[b][a] += flow
    return content


def main_text(page: str | None) -> str:
    """The page's content blocks, one a line; empty for a null or empty page."""
    blocks = blocks_of(page or "")
    gains = [content_gain(b) for b in blocks]
    ties, last = [], {}
    for i, block in enumerate(blocks):
        if i:
            ties.append((i - 1, i, NEXT_TO))
        if block.parent in last:
            ties.append((last[block.parent], i, SAME_PARENT))
        last[block.parent] = i
    return "\n".join(b.text for b, content in zip(blocks, cheapest_labels(gains, ties), strict=True) if content)


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(page) for page in batch["html"].to_pylist()]
        sizes = pa.array([len(t) for t in texts], pa.int64())
        yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], pa.array(texts, pa.string()), sizes], ["page_id", "url", "text", "n_chars"])


def extract_pages(pages: DataFrame) -> DataFrame:
    """Per row of ``pages`` (page_id, url, html): page_id, url, text and n_chars, its code points.

    A null, empty or contentless page has an empty text. Repeated rows give repeated results; other columns are ignored.
    """
    kinds = dict(pages.dtypes)
    schema = f"page_id {kinds['page_id']}, url {kinds['url']}, text string, n_chars long"
    return pages.select("page_id", "url", "html").mapInArrow(_extract, schema)
