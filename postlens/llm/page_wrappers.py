"""Wrappers: what the pages of a host have in common, as a regular expression over their elements without alternatives.

A wrapper is inferred by aligning pages one after the other.  Within an element,
parts align one by one from its start and its end.  Where pages differ between
those, parts that one of them lacks become optional, and parts that come again,
or in another order, become a repeated group.  A part whose whole text is the
same on all pages is fixed; otherwise it is, or holds, a slot for text.

Wrappers align with each other as they do with pages, so each task can infer its
own, in any order.
"""

from __future__ import annotations

import json
import re
from hashlib import blake2b
from itertools import takewhile

from postlens.llm.page_tree import Element

#: Different pages that have to agree on a text before it counts as fixed.
LEAST_PAGES = 3
TEXT = "#"


class Wrapper:
    """The common form of some elements, or of some blocks of text.

    ``start`` and ``end`` are (key, wrapper) of the parts that all have there;
    ``groups`` are those between, each as (repeated, wrappers by key), and only
    a repeated one has several.  ``text`` is the digest of the whole text if all
    agree, else None.  ``pages`` are digests of up to ``LEAST_PAGES`` different
    pages, and ``count`` is the number of all.
    """

    __slots__ = ("start", "groups", "end", "optional", "text", "pages", "count")

    def __init__(self, start: list, groups: list, end: list, optional: bool, text: str | None, pages: list[str], count: int):
        self.start, self.groups, self.end = start, groups, end
        self.optional, self.text, self.pages, self.count = optional, text, pages, count

    def is_fixed(self) -> bool:
        return self.text is not None and len(self.pages) == LEAST_PAGES

    def to_json(self) -> str:
        def plain(w: Wrapper) -> list:
            return [[(key, plain(part)) for key, part in w.start], [(again, {key: plain(part) for key, part in parts.items()}) for again, parts in w.groups],
                    [(key, plain(part)) for key, part in w.end], w.optional, w.text, w.pages, w.count]
        return json.dumps(plain(self))

    @staticmethod
    def from_json(text: str) -> Wrapper:
        def rich(start: list, groups: list, end: list, *rest) -> Wrapper:
            return Wrapper([(key, rich(*part)) for key, part in start], [(again, {key: rich(*part) for key, part in parts.items()}) for again, parts in groups],
                           [(key, rich(*part)) for key, part in end], *rest)
        return rich(*json.loads(text))


def key_of(part: str | Element) -> str:
    return TEXT if isinstance(part, str) else part.key


def whole_text(part: str | Element) -> str:
    return part if isinstance(part, str) else "\n".join(map(whole_text, part.parts))


def digest(text: str) -> str:
    return blake2b(text.encode("utf-8", "surrogatepass"), digest_size=8).hexdigest()


def of_page(page: Element) -> Wrapper:
    """The wrapper of one page."""
    name = digest(whole_text(page))

    def describe(part: str | Element) -> tuple[Wrapper, str]:
        if isinstance(part, str):
            return Wrapper([], [], [], False, digest(part), [name], 1), part
        found = [describe(below) for below in part.parts]
        text = "\n".join(text for _, text in found)
        return Wrapper([(key_of(below), wrapper) for below, (wrapper, _) in zip(part.parts, found)], [], [], False, digest(text), [name], 1), text

    return describe(page)[0]


def align(a: Wrapper, b: Wrapper, within_page: bool = False) -> Wrapper:
    """The wrapper that fits whatever ``a`` or ``b`` fits."""
    def agreeing(left: list, right: list) -> int:
        return sum(1 for _ in takewhile(lambda pair: pair[0][0] == pair[1][0], zip(left, right)))

    def both(left: list, right: list) -> list:
        return [(key, align(x, y, within_page)) for (key, x), (_, y) in zip(left, right)]

    first = agreeing(a.start, b.start)
    rests = []
    for wrapper in (a, b):
        rest = wrapper.start[first:]
        # without parts between, the end of the element is the end of its start
        rests.append((rest, wrapper.groups, wrapper.end) if wrapper.groups or wrapper.end else ([], [], rest))
    last = agreeing(rests[0][2][::-1], rests[1][2][::-1])
    between = [fold([*((False, {key: part}) for key, part in rest), *groups, *((False, {key: part}) for key, part in end[:len(end) - last])])
               for rest, groups, end in rests]
    return Wrapper(both(a.start[:first], b.start[:first]), _align_groups(*between, within_page),
                   both(rests[0][2][len(rests[0][2]) - last:], rests[1][2][len(rests[1][2]) - last:]), a.optional or b.optional,
                   a.text if a.text == b.text else None, sorted({*a.pages, *b.pages})[:LEAST_PAGES],
                   max(a.count, b.count) if within_page else a.count + b.count)


def _joined(groups: list) -> dict[str, Wrapper]:
    parts: dict[str, Wrapper] = {}
    for _, found in groups:
        for key, part in found.items():
            parts[key] = align(parts[key], part, within_page=True) if key in parts else part
    return parts


def fold(groups: list) -> list:
    """Groups of which no two share a key: those from one use of a key to its last become one repeated group."""
    last = {key: i for i, (_, parts) in enumerate(groups) for key in parts}
    folded, first = [], 0
    while first < len(groups):
        i, border = first, first
        while i <= border:
            border = max(border, *(last[key] for key in groups[i][1]))
            i += 1
        folded.append((groups[first][0] or border > first, _joined(groups[first:border + 1])))
        first = border + 1
    return folded


def _align_groups(a: list, b: list, within_page: bool) -> list:
    groups = list(a)
    missing = {key for _, parts in a for key in parts} ^ {key for _, parts in b for key in parts}
    at = 0  # groups before this one are aligned
    for again, parts in b:
        shared = [i for i, (_, known) in enumerate(groups) if not parts.keys().isdisjoint(known)]
        if not shared:
            groups.insert(at, (again, dict(parts)))
            at += 1
            continue
        first, last = shared[0], shared[-1]
        if first < at:  # these parts stand in another order here
            last = max(last, at - 1)
        known = _joined(groups[first:last + 1])
        for key, part in parts.items():
            known[key] = align(known[key], part, within_page) if key in known else part
        groups[first:last + 1] = [(again or groups[first][0] or len(known) > 1, known)]
        at = first + 1
    for _, parts in groups:
        for key in missing & parts.keys():
            part = parts[key]
            parts[key] = Wrapper(part.start, part.groups, part.end, True, part.text, part.pages, part.count)
    return groups


def steps(element: Element, i: int) -> tuple[str, str, str]:
    """How a wrapper may name part ``i`` of an element: from the start, from the end, or by its key."""
    return f"{i}", f"{i - len(element.parts)}", key_of(element.parts[i])


def fixed_parts(wrapper: Wrapper) -> list[str]:
    """``path=digest`` of the outermost parts that are fixed and stand on at least half of the pages."""
    found = []

    def visit(part: Wrapper, path: str) -> None:
        below = [(f"{i}", w) for i, (_, w) in enumerate(part.start)] + [(f"{i - len(part.end)}", w) for i, (_, w) in enumerate(part.end)]
        below += [(key, w) for _, parts in part.groups for key, w in parts.items()]
        for step, w in below:
            if w.is_fixed() and 2 * w.count >= wrapper.count:
                found.append(f"{path}/{step}={w.text}")
            else:
                visit(w, f"{path}/{step}")

    visit(wrapper, "")
    return found


def own_blocks(page: Element, fixed: list[str]) -> list[str]:
    """The page's blocks of text without the parts that ``fixed`` names."""
    template = set(fixed)
    known = {entry[:i] for entry in template for i, letter in enumerate(entry) if letter in "/="}
    blocks: list[str] = []

    def visit(element: Element, paths: list[str]) -> None:
        for i, part in enumerate(element.parts):
            below = [path for above in paths for path in (f"{above}/{step}" for step in steps(element, i)) if path in known]
            if below and not template.isdisjoint(f"{path}={digest(whole_text(part))}" for path in below):
                continue
            if isinstance(part, str):
                blocks.append(part)
            else:
                visit(part, below)

    visit(page, [""])
    return blocks


def pattern(wrapper: Wrapper) -> str:
    """The wrapper as a regular expression for ``tokens``."""
    def part(key: str, below: Wrapper, optional: bool) -> str:
        inner = re.escape(f"<{key}>") + ("" if key == TEXT else pattern(below) + "</>")
        return f"(?:{inner})?" if optional else inner

    between = ("(?:" + "".join(part(key, below, True) for key, below in parts.items()) + ")*" if again
               else "".join(part(key, below, below.optional) for key, below in parts.items()) for again, parts in wrapper.groups)
    return "".join([*(part(*pair, False) for pair in wrapper.start), *between, *(part(*pair, False) for pair in wrapper.end)])


def tokens(element: Element) -> str:
    """The parts of an element in page order, as ``pattern`` describes them."""
    return "".join(f"<{TEXT}>" if isinstance(part, str) else f"<{part.key}>{tokens(part)}</>" for part in element.parts)
