"""Wrappers: regular expressions without alternatives that describe the pages of a web host.

A page is read as a stream of block tags and texts. Neighbours that repeat are folded into
repeated groups, and each text becomes a slot. Two such expressions are aligned level by
level; what only one of them has becomes optional, and a slot adds up the lengths of its
texts. The wrapper of a host is what remains when all its pages have been aligned.

Everything here works on one page or one wrapper and needs no Spark.
"""

from __future__ import annotations

import html
import re
import zlib
from collections.abc import Iterator

DEEPEST = 60
"""Elements nested deeper count as part of the one around them, with all their text."""

WIDEST_GROUP = 4
"""Neighbours that may repeat together, such as a heading, two paragraphs and a list."""

LONGEST = 64
"""A longer list of neighbours that do not repeat in order is described as one repeated group
in which each kind is optional."""

BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 head header hgroup hr html li main menu nav ol p pre section summary table tbody td tfoot th "
    "thead tr ul".split())
CONTAINERS = frozenset("article body center div html main section table tbody td tr".split())

SIDE_TAGS = frozenset("aside button dialog footer form head header menu nav select".split())
SIDE_WORDS = frozenset(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies footer "
    "header menu modal nav navbar navigation newsletter notice notices popup promo related share sharing sidebar social "
    "sponsor sponsored subscribe".split())
"""Words of a class, id or role that mark an element as no part of the article."""

_NEGATED = re.compile(r"^(?:with|has|no|not|is|without)(?=[-_A-Z])")
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_ATTRIBUTE = re.compile(r"""([^\s=/>"']++)\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|([^\s"'>]++))""")
# Longer quoted values are read up to the next ">", so that broken quotes cannot make reading slow.
_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(?P<raw>script|style|textarea|title|noscript|iframe|template|svg|object|canvas)\b[^>]*+(?<!/)>.*?(?:</(?P=raw)\b[^>]*+(?:>|\Z)|\Z)
      | <(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<rest>(?:[^>"']++|"[^"]{0,2000}+"|'[^']{0,2000}+'){0,99}+)>
      | <(?P<end2>/?)(?P<tag2>[a-z][^\s/>]*+)(?P<rest2>[^>]*+)(?:>|\Z)
      | <[!?/][^>]*+(?:>|\Z)""", re.I | re.S | re.X)

_CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
              "th": {"td", "th"}}
"""Open elements that a start tag ends, up to the list or table around them."""
_SCOPES = frozenset("article body html table ul ol dl div section main".split())


class Part:
    """A tag with the parts inside it, a group of neighbours, or a text slot (named ``#``).

    ``seen`` adds up a slot's pages, letters, letters in links, and the smallest and largest
    hash of its texts. ``texts`` holds (place, text) while the part describes a single page.
    """

    __slots__ = ("name", "parts", "optional", "repeated", "seen", "texts", "rank")

    def __init__(self, name: str, parts: list[Part] | None = None, optional: bool = False, repeated: bool = False,
                 seen: list[int] | None = None):
        self.name, self.parts, self.optional, self.repeated = name, parts or [], optional, repeated
        self.seen, self.texts, self.rank = seen, [], 0

    def layout(self) -> list:
        """The expression without its sums, as nested lists."""
        return [self.name, int(self.optional), int(self.repeated), [p.layout() for p in self.parts]]

    def slots(self) -> Iterator[Part]:
        if self.name == "#":
            yield self
        for part in self.parts:
            yield from part.slots()


def from_layout(layout: list, sums: Iterator[list[int]]) -> Part:
    """The expression of a layout, with the sums of its slots in order."""
    name, optional, repeated, parts = layout
    return Part(name, [from_layout(p, sums) for p in parts], bool(optional), bool(repeated),
                list(next(sums)) if name == "#" else None)


def _is_side(tag: str, marks: list[str], in_article: bool) -> bool:
    """Whether an element is no part of an article; an article's own header is."""
    if tag in SIDE_TAGS and not (tag == "header" and in_article):
        return True
    if tag in ("html", "body", "main"):
        return False
    found = {w.lower() for mark in marks if not _NEGATED.match(mark) for w in _WORD.findall(mark)} & SIDE_WORDS
    return bool(found - {"header"} if in_article else found)


def read_page(page: str) -> Part:
    """The expression of one page, its repeats folded and its texts in their slots.

    Menus, adverts and the like are parts without slots.
    """
    root = Part("page")
    stack: list[tuple[str, Part, bool, bool]] = [("", root, False, False)]
    words: list[str] = []
    linked = links = place = 0

    def end_block() -> None:
        nonlocal linked, place
        if words and not stack[-1][2]:
            text = " ".join(html.unescape("".join(words)).split())
            if text:
                mark = zlib.crc32(text.encode("utf-8", "replace"))
                slot = Part("#", seen=[1, len(text), min(linked, len(text)), mark, mark])
                slot.texts.append((place, text))
                stack[-1][1].parts.append(slot)
                place += 1
        words.clear()
        linked = 0

    def close(depth: int) -> None:
        end_block()
        while len(stack) > depth:
            part = stack.pop()[1]
            if not stack or part is not stack[-1][1]:
                part.parts = fold(part.parts)

    at = 0
    for token in _TOKEN.finditer(page):
        if token.start() > at:
            words.append(page[at:token.start()])
            linked += links and token.start() - at
        at = token.end()
        tag = (token["tag"] or token["tag2"] or "").lower()
        if not tag:
            continue
        if token["end"] or token["end2"]:
            links = 0 if tag == "a" else links
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == tag), 0)
            if depth:
                close(depth)
            elif tag in BLOCKS:
                end_block()
            continue
        if tag == "br":
            words.append(" ")
            continue
        if tag == "a":
            links = 1
        rest = token["rest"] or token["rest2"] or ""
        marks = [m for name, *value in _ATTRIBUTE.findall(rest) if name.lower() in ("class", "id", "role")
                 for m in "".join(value).split()] if "=" in rest else []
        in_article = stack[-1][3]
        side = _is_side(tag, marks, in_article)
        if tag not in BLOCKS and not side:
            continue
        end_block()
        if tag in BLOCKS:
            if stack[-1][0] in ("p", "head"):
                close(len(stack) - 1)
            for i in range(len(stack) - 1, 0, -1) if tag in _CLOSED_BY else ():
                if stack[i][0] in _CLOSED_BY[tag]:
                    close(i)
                elif stack[i][0] in _SCOPES:
                    break
        if tag == "hr":
            continue
        _, outer, hidden, in_article = stack[-1]
        in_article |= tag in ("article", "main")
        if hidden or (len(stack) > DEEPEST and not side):
            stack.append((tag, outer, hidden, in_article))
            continue
        name = ".".join([tag, *sorted({re.sub(r"[0-9]+", "", m) for m in marks})])
        part = Part("!" + name if side else name)
        outer.parts.append(part)
        stack.append((tag, part, side, in_article))
    words.append(page[at:])
    close(1)
    root.parts = fold(root.parts)
    return root


def _loose(parts: list[Part]) -> list[Part]:
    """One repeated group in which each kind of part is optional, in order of their names."""
    kinds: dict[str, Part] = {}
    for part in (q for p in parts for q in (p.parts if p.name == "(*)" else [p])):
        part.optional = True
        if part.name in kinds:
            merge(kinds[part.name], part)
        else:
            kinds[part.name] = part
    return [Part("(*)", [kinds[name] for name in sorted(kinds)], repeated=True)]


def fold(parts: list[Part]) -> list[Part]:
    """The neighbours with every run of equal ones, or of equal groups, as a repeated part."""
    for width in range(1, min(WIDEST_GROUP, len(parts) // 2) + 1):
        names, out, i = [p.name for p in parts], [], 0
        while i < len(parts):
            following = i + width
            while following + width <= len(parts) and names[following:following + width] == names[i:i + width]:
                for first, again in zip(parts[i:i + width], parts[following:following + width]):
                    merge(first, again)
                following += width
            if following == i + width:
                out.append(parts[i])
                i += 1
                continue
            run = parts[i:i + width]
            group = run[0] if width == 1 else Part(f"({' '.join(names[i:i + width])})", run)
            group.repeated = True
            out.append(group)
            i = following
        parts = out
    return _loose(parts) if len(parts) > LONGEST else parts


def _grouped(parts: list[Part], others: list[Part]) -> list[Part]:
    """The parts with neighbours gathered that form a repeated group on the other side."""
    names = {p.name for p in parts}
    for group in others:
        width = len(group.parts)
        if group.name[0] != "(" or group.name in names:
            continue
        for i in range(len(parts) - width + 1):
            if all(p.name == g.name for p, g in zip(parts[i:i + width], group.parts)):
                parts = [*parts[:i], Part(group.name, parts[i:i + width]), *parts[i + width:]]
                break
    return parts


def align(a: list[Part], b: list[Part]) -> list[tuple[Part | None, Part | None]]:
    """Pairs of parts with equal names in the order of both lists, as many as possible; the
    others stand alone."""
    if any(p.name == "(*)" for p in a + b):
        a, b = (_loose(x) if x else [] for x in (a, b))
    else:
        a, b = _grouped(a, b), _grouped(b, a)
    longest = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i in range(len(a) - 1, -1, -1):
        for j in range(len(b) - 1, -1, -1):
            longest[i][j] = (longest[i + 1][j + 1] + 1 if a[i].name == b[j].name
                             else max(longest[i + 1][j], longest[i][j + 1]))
    out: list[tuple[Part | None, Part | None]] = []
    i = j = 0
    while i < len(a) and j < len(b):
        if a[i].name == b[j].name:
            out.append((a[i], b[j]))
            i, j = i + 1, j + 1
        elif longest[i + 1][j] >= longest[i][j + 1]:
            out.append((a[i], None))
            i += 1
        else:
            out.append((None, b[j]))
            j += 1
    return out + [(x, None) for x in a[i:]] + [(None, y) for y in b[j:]]


def merge(into: Part, other: Part) -> Part:
    """Makes ``into`` describe what ``other`` describes as well."""
    into.optional |= other.optional
    into.repeated |= other.repeated
    into.texts.extend(other.texts)
    if into.seen and other.seen:
        pages, size, linked, low, high = other.seen
        mine = into.seen
        into.seen = [mine[0] + pages, mine[1] + size, mine[2] + linked, min(mine[3], low), max(mine[4], high)]
    if into.parts or other.parts:
        parts = []
        for mine, theirs in align(into.parts, other.parts):
            if mine and theirs:
                merge(mine, theirs)
            else:
                (mine or theirs).optional = True
            parts.append(mine or theirs)
        into.parts = _loose(parts) if len(parts) > LONGEST else parts
    return into


def _own_text(part: Part) -> int:
    """Letters outside links and menus, in slots whose text differs between pages."""
    if part.name[0] == "!":
        return 0
    if part.name == "#":
        pages, size, linked, low, high = part.seen
        return size - linked if pages == 1 or low != high else 0
    return sum(map(_own_text, part.parts))


def rank_regions(wrapper: Part) -> None:
    """Numbers the parts that may be the article, the likeliest with 1; others keep 0.

    Articles come first, then main parts, the longest first. Then comes the innermost container
    that holds most of the text that differs between the host's pages, then all of the page.
    """
    marked: dict[str, list[Part]] = {"article": [], "main": []}

    def search(part: Part) -> None:
        kind = part.name.split(".")
        for tag in ("article", "main"):
            if kind[0] == tag or (tag == "main" and "main" in kind):
                marked[tag].append(part)
                break
        for inner in part.parts:
            if inner.name[0] != "!":
                search(inner)

    search(wrapper)
    region = wrapper
    while True:
        inside = [q for p in region.parts for q in (p.parts if p.name[0] == "(" else [p])]
        best = max((p for p in inside if p.name.split(".")[0] in CONTAINERS), key=_own_text, default=None)
        if best is None or 10 * _own_text(best) < 6 * _own_text(region) or not _own_text(best):
            break
        region = best
    order = [*sorted(marked["article"], key=_own_text, reverse=True), *sorted(marked["main"], key=_own_text, reverse=True),
             region, wrapper]
    for number, part in reversed(list(enumerate(order, 1))):
        part.rank = number


def extract(wrapper: Part, page: Part) -> list[str]:
    """The texts of a page in the likeliest region of its host's wrapper, in page order."""
    regions: list[tuple[int, Part]] = []

    def walk(known: Part, own: Part) -> None:
        if known.rank:
            regions.append((known.rank, own))
        for mine, theirs in align(known.parts, own.parts):
            if mine and theirs and theirs.name[0] not in "!#":
                walk(mine, theirs)

    def texts(part: Part) -> list[tuple[int, str]]:
        return part.texts if part.name == "#" else [t for p in part.parts if p.name[0] != "!" for t in texts(p)]

    walk(wrapper, page)
    for _, region in sorted(regions, key=lambda r: r[0]):
        found = texts(region)
        if found:
            return [text for _, text in sorted(found)]
    return []
