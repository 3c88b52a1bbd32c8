"""Brute-force Python reference implementations for testing Spark logic that SQL cannot express."""

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from html.parser import HTMLParser
from xml.etree.ElementTree import Element, SubElement

from shelfstat.schemas import RAW_FIELDS

RECORD_COLUMNS = ("page_seq", "item_pos", *RAW_FIELDS)


class _TreeBuilder(HTMLParser):
    """Build a full tree with the standard library's tokenizer. Text nodes are '#text' elements."""

    def __init__(self):
        super().__init__()
        self.path = [Element("#document")]

    def handle_starttag(self, tag, attrs):
        if tag == "li":
            self.handle_endtag("li")
        element = SubElement(
            self.path[-1], tag, {name: value or "" for name, value in attrs[::-1]}
        )
        if tag not in ("br", "img", "meta"):
            self.path.append(element)

    def handle_endtag(self, tag):
        for depth in reversed(range(len(self.path))):
            if self.path[depth].tag == tag:
                del self.path[depth:]
                return
            if tag == "li" and self.path[depth].tag in ("ul", "ol"):
                return

    def handle_data(self, data):
        if self.path[-1].tag not in ("script", "style"):
            SubElement(self.path[-1], "#text").text = data


def _select(root: Element, selector: str) -> Iterator[Element]:
    head, _, rest = selector.partition(" ")
    tag, *classes = head.split(".")
    for element in root.iter(tag):
        if element is not root and set(classes) <= set(
            element.get("class", "").split()
        ):
            yield from _select(element, rest) if rest else [element]


def _text_nodes(root: Element, selector: str) -> list[str]:
    return list(next(_select(root, selector), Element("none")).itertext())


def parse_page_items(
    html: str | None, item: str = "li.subject-item", link: str = "h2 a"
) -> list[dict]:
    """Parse the listing items from one page's HTML."""
    builder = _TreeBuilder()
    builder.feed(html or "")
    builder.close()
    items = []
    for element in _select(builder.path[0], item):
        anchor = next(_select(element, link), None)
        attributes = {} if anchor is None else anchor.attrib
        link_text, pub_line, rating = (
            "".join(node.strip() for node in _text_nodes(element, selector))
            for selector in (link, "div.pub", "span.rating_nums")
        )
        items.append(
            {
                "item_pos": len(items),
                "has_link": anchor is not None,
                "title": (attributes.get("title") or link_text).strip(),
                "url": attributes.get("href", "").strip(),
                "pub_line": pub_line,
                "rating": rating,
                "votes_text": "".join(_text_nodes(element, "span.pl")),
            }
        )
    return items


def with_records(pages: Iterable[dict]) -> list[dict]:
    """Return the pages in ``page_seq`` order, with their ``items`` and nine-field ``records``."""
    parsed_pages = []
    for page in sorted(pages, key=lambda page: page["page_seq"]):
        items = [
            {"page_seq": page["page_seq"], **item}
            for item in parse_page_items(page["html"])
        ]
        records = [
            _build_record(item, page["tag"]) for item in items if item["has_link"]
        ]
        parsed_pages.append({**page, "items": items, "records": records})
    return parsed_pages


def _build_record(item: dict, tag: str) -> dict:
    parts = [part.strip() for part in item["pub_line"].split("/")]
    pub_fields = ["", *parts][-3:] if len(parts) > 1 else [""] * 3
    return {
        **item,
        **dict(zip(("publisher", "pub_date", "price"), pub_fields, strict=True)),
        "tag": tag,
        "author": parts[0],
        "rating_people": "".join(re.findall(r"\d+", item["votes_text"])[:1]),
        "book_key": item["url"] or item["title"],
    }


def deduplicate_records(pages: Iterable[dict]) -> list[dict]:
    """Return the first record for each book, preserving input order."""
    first_by_key = {}
    for page in pages:
        for record in page["records"]:
            first_by_key.setdefault(record["book_key"], record)
    return list(first_by_key.values())


def expected_collection_rows(pages: Iterable[dict]) -> list[tuple]:
    """Return the expected rows of the raw collection."""
    return [
        tuple(None if record[name] == "" else record[name] for name in RECORD_COLUMNS)
        for record in deduplicate_records(pages)
    ]


def fetched_listings(pages: Iterable[dict]) -> dict[tuple, list[dict]]:
    """Return the first successful fetch at each offset, per crawl and tag, sorted by offset."""
    pages_by_position = {}
    for page in pages:
        if page["html"]:
            pages_by_position.setdefault(
                (page["crawl_id"], page["tag"], page["page_start"]), page
            )
    listings = defaultdict(list)
    for position in sorted(pages_by_position):
        listings[position[:2]].append(pages_by_position[position])
    return listings


def find_listing_end(listing: list[dict]) -> tuple[int, int] | None:
    """Return the offsets of a listing's first two consecutive empty pages, if any."""
    index = "".join("x" if page["records"] else "-" for page in listing).find("--")
    return (
        None
        if index < 0
        else (listing[index]["page_start"], listing[index + 1]["page_start"])
    )


def find_components(nodes: Iterable, edges: Iterable[tuple]) -> list[set]:
    """Find the connected components of a graph using breadth-first search."""
    neighbours = defaultdict(set)
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    components, visited = [], set()
    for start in nodes:
        component, frontier = set(), {start} - visited
        while frontier:
            component |= frontier
            frontier = set().union(*(neighbours[node] for node in frontier)) - component
        visited |= component
        components += [component] if component else []
    return components
