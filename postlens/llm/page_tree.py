"""Web pages as trees of blocks, without what is never main text."""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

#: Elements that don't end a block of text.
INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q ruby rt rp s samp "
             "small span strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is never main text.
CONTROLS = set("head title button select textarea iframe object canvas audio video map".split())
#: Elements that hold menus, notices and the like.
ASIDE = set("nav footer aside menu dialog".split())
#: Elements that a new one ends if it is of the second kind, unless one of the third kind stands between them.
ENDED_BY_NEXT = {"li": ("li", "ul ol menu"), "dt": ("dt dd", "dl"), "dd": ("dt dd", "dl"), "tr": ("tr", "table"),
                 "td": ("td th", "tr table"), "th": ("td th", "tr table")}
#: Elements deeper than this stand side by side, as in browsers.
MOST_DEPTH = 400

#: Parts of a class, id or role that mark menus, adverts, notices and comments, whatever stands beside them.
MARKS = set("advert advertisement adverts breadcrumb breadcrumbs comment comments contentinfo cookie cookies disqus footer menu nav "
            "navbar navigation newsletter popup promo respond sidebar sponsor sponsored subscribe toolbar".split())
#: Parts that do so alone or before a word for a container: "related-posts", but not "related-work".
WEAK_MARKS = set("ad ads banner complementary notice related reply replies search share sharing social widget".split())
CONTAINERS = set("area banner bar block bottom box buttons container content form icons items left links list module panel posts right row "
                 "section slot top unit widget wrap wrapper".split())
#: Before a mark, these say what the page around it is like: "has-sidebar".
ABOUT = set("has no with without".split())

ATTRIBUTE = r"""[^\s>][^\s=>]*+(?:\s*+=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>]*+))?+"""
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg)\b.*?(?:</\1\s*>|\Z)|<[!?][^>]*(?:>|\Z)"
    rf"|<(/?)([a-z][^\s/>]*+)((?:\s++|{ATTRIBUTE})*+)(?:>|\Z)", re.I | re.S)
NAMES = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)


def is_mark(name: str) -> bool:
    """Whether a class, id or role names something other than main text."""
    parts = re.split(r"[-_]+", name)
    if parts[0] in ABOUT:
        return False
    return any(part in MARKS for part in parts) or parts[0] in WEAK_MARKS and all(part in CONTAINERS for part in parts[1:])


class Element:
    """A block element; ``parts`` are its blocks of text and its elements, in page order."""

    __slots__ = ("tag", "key", "marked", "parts", "size", "articles")

    def __init__(self, tag: str, names: list[str]):
        self.tag = tag
        self.key = ".".join([tag, *sorted(re.sub(r"\d+", "0", name) for name in names)])
        self.marked = tag not in ("html", "body") and any(map(is_mark, names))
        self.parts: list[str | Element] = []
        self.size = self.articles = 0

    def is_aside(self, within_article: bool, alone: bool) -> bool:
        """Whether the element isn't main text.

        A form or marked element may also wrap the page: it then holds the
        article or is ``alone`` on the page.  A block of comments never does.
        """
        if self.tag in CONTROLS or self.tag in ASIDE:
            return True
        if self.tag == "header":
            return not within_article and not self.articles
        return (self.marked or self.tag == "form") and not self.articles and (not alone or "comment" in self.key)


def parse(html: str) -> Element:
    """The page as a tree.  Elements left open end with the one around them, and unknown ends are ignored."""
    stack, text, at, beyond = [Element("", [])], [], 0, 0

    def end_block() -> None:
        words = unescape("".join(text)).split()
        text.clear()
        if words:
            stack[-1].parts.append(" ".join(words))
            stack[-1].size += len(stack[-1].parts[-1])

    def close() -> None:
        done = stack.pop()
        around = stack[-1]
        if done.marked and "comment" in done.key:  # articles in there are comments
            done.articles = 0
        around.parts.append(done)
        around.size += done.size
        around.articles += done.articles + (done.tag in ("article", "main") and not done.marked)

    for found in MARKUP.finditer(html):
        text.append(html[at:found.start()])
        at = found.end()
        tag = (found[3] or "").lower()
        if tag == "br":
            text.append(" ")
        if not tag or tag in INLINE:
            continue
        end_block()
        if found[2]:
            if beyond and tag != "p":
                beyond -= 1
            elif any(element.tag == tag for element in stack):
                while stack[-1].tag != tag:
                    close()
                close()
            continue
        if stack[-1].tag == "p":  # a paragraph holds no blocks
            close()
        ended, borders = ENDED_BY_NEXT.get(tag, ("", ""))
        for i in range(len(stack) - 1, 0, -1) if ended else ():
            if stack[i].tag in ended.split():
                while len(stack) > i:
                    close()
                break
            if stack[i].tag in borders.split():
                break
        if tag not in VOID and len(stack) == MOST_DEPTH:
            beyond += 1
        elif tag not in VOID:
            names = [name for group in NAMES.findall(found[4]) for name in "".join(group).lower().split()] if "=" in found[4] else []
            stack.append(Element(tag, names))
    text.append(html[at:])
    end_block()
    while len(stack) > 1:
        close()
    return stack[0]


def without_asides(element: Element, within_article: bool = False, alone: bool = True) -> None:
    """Take out all elements that aren't main text."""
    within_article = within_article or element.tag == "article"
    alone = alone and sum(isinstance(part, str) or part.tag not in CONTROLS for part in element.parts) == 1
    element.parts = [part for part in element.parts if isinstance(part, str) or not part.is_aside(within_article, alone)]
    for part in element.parts:
        if not isinstance(part, str):
            without_asides(part, within_article, alone)
    element.size = sum(len(part) if isinstance(part, str) else part.size for part in element.parts)


def outermost(element: Element, tag: str) -> Iterator[Element]:
    """The elements with the tag that aren't within another one."""
    for part in element.parts:
        if not isinstance(part, str):
            if part.tag == tag:
                yield part
            else:
                yield from outermost(part, tag)


def main_element(page: Element) -> Element:
    """The article: the longest, as others are teasers; else the main element; else the page."""
    for tag in ("article", "main"):
        found = list(outermost(page, tag))
        if found:
            return max(found, key=lambda element: element.size)
    return page
