"""Leaf blocks of raw HTML: their text, the path of elements around them and
how much of them is links."""

from __future__ import annotations

import re
from html import unescape
from typing import NamedTuple

# Comments, empty drawings, elements whose content is never text, tags, and text
# between them. A longer name, as in <select-menu>, is another element.
_PIECES = re.compile(
    r"<!--.*?(?:-->|\Z)|<svg(?=[\s/])(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+(?<=/)>"
    r"|<(script|style|noscript|template|svg|textarea|select)(?=[\s/>]|\Z).*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>|<[!?/][^>]*+>|([^<]++|<)",
    re.DOTALL | re.IGNORECASE)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)
_NAME_WORDS = re.compile(r"[a-z]+|[A-Z][a-z]*")

# Elements that begin a block of their own.
BLOCKS = frozenset(
    "address article aside blockquote body button caption dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 head header hr html label legend li main menu nav ol option p pre section summary table tbody "
    "td tfoot th thead title tr ul".split())

# Elements that end where the next of their kind, or a larger one, begins.
_CLOSED_BY_NEXT = {"p": BLOCKS, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"},
                   "th": {"td", "th", "tr"}, "option": {"option"}, "head": {"body"}}


class Block(NamedTuple):
    text: str
    path: tuple[str, ...]
    linked: float


def path_names(tag: str, attributes: str) -> list[str]:
    """The tag and the lower-case words of its class, id and role."""
    names = [next(filter(None, found), "") for found in _NAMES.findall(attributes)] if attributes else []
    return [tag, *(f".{word.lower()}" for name in names for word in _NAME_WORDS.findall(name))]


def blocks_of(html: str | None) -> list[Block]:
    """The blocks of a page in page order. References are decoded, white space
    becomes one space, blocks without text are left out. Unclosed and stray tags
    are taken as browsers take them, unfinished markup ends with the page."""
    found: list[Block] = []
    stack: list[tuple[str, list[str]]] = []
    pieces: list[str] = []
    linked, in_link = 0, False

    def end() -> None:
        nonlocal linked
        if pieces:
            text = " ".join(unescape("".join(pieces)).split())
            if text:
                path = tuple(name for _, names in stack for name in names)
                found.append(Block(text, path, min(linked / len(text), 1.0)))
            pieces.clear()
        linked = 0

    for match in _PIECES.finditer(html or ""):
        _, closing, tag, attributes, text = match.groups()
        if text is not None:
            pieces.append(text)
            linked += len(text) * in_link
        elif tag:
            tag = tag.lower()
            if tag == "a":
                in_link = not closing
            elif tag == "br":
                pieces.append(" ")
            elif tag in BLOCKS:
                end()
                in_link = False
                if closing:
                    if any(open_tag == tag for open_tag, _ in stack):
                        while stack.pop()[0] != tag:
                            pass
                elif tag != "hr":
                    while stack and tag in _CLOSED_BY_NEXT.get(stack[-1][0], ()):
                        stack.pop()
                    stack.append((tag, path_names(tag, attributes)))
    end()
    return found
