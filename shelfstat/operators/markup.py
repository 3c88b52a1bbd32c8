"""Selects elements from an HTML page. This is the only per-row Python code in listing extraction.

Spark's ``xpath`` needs well-formed XML and a regular expression cannot handle nesting, so start and
end tags are matched here. No DOM tree is built: an element is the range between two tag positions.
"""

import re
from bisect import bisect_left, bisect_right
from collections import defaultdict
from html import unescape
from html.entities import html5

_MARKUP = re.compile(
    r"""(<(?:
        /[^>]*+>?
      | !--(?:-?>|.*?(?:--!?>|\Z))
      | script(?=[\s/>]).*?(?:</script(?=[\s/>])[^>]*+>?|\Z)
      | style(?=[\s/>]).*?(?:</style(?=[\s/>])[^>]*+>?|\Z)
      | [a-z][^>=]*+(?:=\s*+(?:"[^"]*+"|'[^']*+')?[^>=]*+)*+>?
      | [!?][^>]*+>?
    ))""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_NAME = re.compile(r"<(/?)([a-zA-Z][^\s/>]*)", re.ASCII)
_ATTRIBUTE = re.compile(
    r"""([^\s/>=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]*)))?""", re.ASCII
)
_CLASS_NAME = re.compile(r"\S+", re.ASCII)
_SELF_CLOSED = re.compile(r"""(?:\A<\w+|[\s"'])/>\Z""", re.ASCII)
_ENTITY = re.compile(r"&(#\w+;?|\w+[;=]?)", re.ASCII)
_LONG_NUMBER = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")

_VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_LISTS = ("ul", "ol", "menu")
_BLOCKS = ("li", "td", "div", "h1", "h2", "h3", "h4", "h5", "h6")
_ENDED_BY_SIBLING = frozenset(("li", "a", "p", "dd", "td", "tr"))
# Scope boundaries: an element cannot be closed while one of these is open inside it. Unlisted
# elements default to <li>, so that a stray end tag cannot truncate a list item.
_BARRIERS = {
    **dict.fromkeys(_LISTS, ()),
    **dict.fromkeys(("p", "b", "i", "em", "strong", "font"), _BLOCKS),
    "li": _LISTS,
    "dd": ("dl",),
    "td": ("table",),
    "tr": ("table",),
}

SelectorStep = tuple[str, frozenset[str]]
Selector = tuple[SelectorStep, ...]


def compile_selector(selector: str) -> Selector:
    """Parse a selector such as 'h2 a' or 'div.info span.pl' into (tag name, classes) steps."""
    steps = selector.split()
    if not steps or not all(
        re.fullmatch(r"[a-zA-Z][\w-]*(\.[\w-]+)*", step) for step in steps
    ):
        raise ValueError(
            f"Expected steps like 'name' or 'name.class', got {selector!r}."
        )
    step_parts = [step.split(".") for step in steps]
    return tuple((name.lower(), frozenset(classes)) for name, *classes in step_parts)


class Page:
    """A parsed HTML page. Each element is identified by the position of its start tag."""

    def __init__(self, html: str):
        tokens = _MARKUP.split(html)
        self._tags = tokens[1::2]
        self._text_after = tokens[2::2]
        self._starts: dict[str, list[int]] = defaultdict(list)
        self._ends = [len(self._tags)] * len(self._tags)
        self._repairs: list[tuple[int, str]] = []
        self._pair_tags()

    def find_all(self, selector: Selector) -> list[int]:
        """Return all elements matching the selector, in document order."""
        matches = self._matches(selector[0])
        for step in selector[1:]:
            inner = self._matches(step)
            matches = sorted(
                {match for outer in matches for match in self._inside(outer, inner)}
            )
        return matches

    def first_in_each(
        self, selector: Selector, elements: list[int]
    ) -> list[int | None]:
        """Return the first match in each element, or None. Every step must match inside it."""
        # Working outward from the innermost step, map each ancestor to its first match.
        match_by = {match: match for match in self._matches(selector[-1])}
        for ancestors in [*map(self._matches, selector[-2::-1]), elements]:
            inner = [*match_by, len(self._tags)]
            successors = ((pos, inner[bisect_right(inner, pos)]) for pos in ancestors)
            match_by = {
                pos: match_by[succ]
                for pos, succ in successors
                if succ < self._ends[pos]
            }
        return list(map(match_by.get, elements))

    def attributes(self, element: int | None) -> dict[str, str]:
        """Return decoded attribute values by lowercase name, keeping the first of duplicates."""
        return {} if element is None else _parse_attributes(self._tags[element])

    def text_nodes(self, element: int | None) -> list[str]:
        """Return the decoded text nodes inside an element."""
        nodes = (
            () if element is None else self._text_after[element : self._ends[element]]
        )
        return [_decode_entities(text) if "&" in text else text for text in nodes]

    def repairs(self, element: int) -> list[str]:
        """Return the distinct kinds of markup error the parser recovered from in an element."""
        start = bisect_left(self._repairs, (element,))
        end = bisect_left(self._repairs, (self._ends[element],))
        return (
            sorted({kind for _, kind in self._repairs[start:end]})
            if start < end
            else []
        )

    def _inside(self, ancestor: int, nodes: list[int]) -> list[int]:
        return nodes[
            bisect_right(nodes, ancestor) : bisect_left(nodes, self._ends[ancestor])
        ]

    def _matches(self, step: SelectorStep) -> list[int]:
        name, classes = step
        candidates = self._starts[name]
        if not classes:
            return candidates
        tags = {self._tags[element] for element in candidates}
        matching_tags = {tag for tag in tags if classes.issubset(_parse_classes(tag))}
        return [
            element for element in candidates if self._tags[element] in matching_tags
        ]

    def _pair_tags(self) -> None:
        starts, ends, repairs = self._starts, self._ends, self._repairs
        stack: list[str] = []
        open_tags: dict[str, list[int]] = defaultdict(list)

        def close_element(
            name: str, position: int, boundaries: tuple[str, ...]
        ) -> int | None:
            """Close the innermost open ``name`` and its descendants, if it is in scope."""
            if not open_tags[name]:
                return None
            target = open_tags[name][-1]
            if any(
                open_tags[tag] and open_tags[tag][-1] > target for tag in boundaries
            ):
                return None
            while (element := open_tags[stack.pop()].pop()) != target:
                ends[element] = position
                repairs.append((element, "unclosed_element"))
            ends[target] = position
            return target

        tag_info = {tag: _classify_tag(tag) for tag in set(self._tags)}
        for position, (kind, name) in enumerate(map(tag_info.__getitem__, self._tags)):
            if kind == "start":
                open_positions = open_tags[name]
                if open_positions and name in _ENDED_BY_SIBLING:
                    sibling = close_element(
                        name, position, _BARRIERS.get(name, _BLOCKS)
                    )
                    if sibling is not None:
                        repairs.append((sibling, "unclosed_element"))
                starts[name].append(position)
                open_positions.append(position)
                stack.append(name)
            elif kind == "end":
                if stack and stack[-1] == name:
                    ends[open_tags[stack.pop()].pop()] = position
                elif (
                    close_element(name, position, _BARRIERS.get(name, ("li",))) is None
                ):
                    repairs.append((position, "stray_end_tag"))
            elif kind == "empty":
                starts[name].append(position)
                ends[position] = position
        repairs += [(open_tags[name].pop(), "cut_off") for name in stack]
        repairs.sort()


def _classify_tag(tag: str) -> tuple[str, str]:
    match = _NAME.match(tag)
    name = match[2].lower() if match else ""
    if name in ("", "script", "style") or tag[-1] != ">":
        return "other", name
    if match[1]:
        return "end", name
    if name in _VOID or (tag[-2] == "/" and _SELF_CLOSED.search(tag)):
        return "empty", name
    return "start", name


def _parse_attributes(tag: str) -> dict[str, str]:
    attrs = {
        name.lower(): a or b or c for name, a, b, c in _ATTRIBUTE.findall(tag)[:0:-1]
    }
    if "&" not in tag:
        return attrs
    return {
        name: _ENTITY.sub(_decode_in_attribute, value) for name, value in attrs.items()
    }


def _parse_classes(tag: str) -> list[str]:
    return _CLASS_NAME.findall(_parse_attributes(tag).get("class", ""))


def _decode_entities(text: str) -> str:
    """Decode entities once. Very long numbers are truncated first, as ``int`` rejects them."""
    return unescape(_LONG_NUMBER.sub(r"&#\1", text))


def _decode_in_attribute(entity: re.Match) -> str:
    """Decode an entity, preserving query parameters such as '&copy=1' as browsers do."""
    return (
        _decode_entities(entity[0])
        if entity[1][0] == "#" or entity[1] in html5
        else entity[0]
    )
