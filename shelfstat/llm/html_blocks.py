"""Segment a page into flat text blocks with shallow features (Kohlschütter et al., WSDM 2010)."""

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

import numpy as np

FEATURES = (
    *("words", "link_density", "previous_words", "previous_link_density"),
    *(
        "next_words",
        "next_link_density",
        "heading",
        "in_margin",
        "in_content",
        "beside_content",
    ),
)

# Region bit flags that text inherits from its enclosing elements.
_LINK = 1
_HEADING = 2
_MARGIN = 4
_MAIN = 8
_ARTICLE = 16
_FORM = 32
_UNSEEN = 64

# HTML tags grouped by layout and parsing behavior.
_INLINE_TAGS = frozenset(
    """a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark nobr q rp
    rt ruby s samp small span strike strong sub sup time tt u var wbr""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
_IMPLICITLY_CLOSED_TAGS = frozenset("a dd dt li option p td th tr".split())
_TAG_FLAGS = {
    "a": _LINK,
    "main": _MAIN,
    "article": _ARTICLE,
    "form": _FORM,
    **dict.fromkeys("h1 h2 h3 h4 h5 h6".split(), _HEADING),
    **dict.fromkeys(
        "aside button dialog footer header label menu nav".split(), _MARGIN
    ),
    **dict.fromkeys(
        "audio canvas datalist object select svg template video".split(), _UNSEEN
    ),
}
# Keywords that commonly identify page regions in class, id and role attributes.
_BOILERPLATE_NAMES = frozenset(
    """ad ads advert advertisement advertising adverts alert aside banner breadcrumb breadcrumbs
    byline comment comments complementary consent contentinfo cookie cookies copyright discussion
    foot footer gdpr header masthead menu modal nav navbar navigation newsletter notice pagination
    popup promo related replies reply respond responses share side sidebar signup social sponsor
    sponsored subscribe toolbar topbar widget""".split()
)
_CONTENT_NAMES = frozenset("article content entry main post story".split())
_STATE_NAMES = frozenset("category has layout no tag with without".split())

_MARKUP = re.compile(
    r"""<(?:!--(?:-?>|.*?(?:-->|\Z))
    |(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)
    |[!?/][^>]*+(?:>|\Z))""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE) for tag in _RAW_TEXT_TAGS
}
_LONG_REFERENCE = re.compile(r"&#0*([0-9]{8})[0-9]*")


class Block(NamedTuple):
    """Text between two block-level tags, with its link density and region flags."""

    text: str
    link_density: float
    region: int


def extract_text_blocks(html: str) -> list[Block]:
    """Return visible, non-empty blocks in order, with entities decoded and whitespace collapsed."""
    blocks: list[Block] = []
    fragments: list[tuple[str, int]] = []
    open_elements, position = _OpenElementStack(), 0
    while position < len(html):
        match = _MARKUP.search(html, position)
        text = html[position : match.start() if match else None]
        if text and not open_elements.region & _UNSEEN:
            fragments.append((_decode_entities(text), open_elements.region))
        if not match:
            break
        position, (closing_slash, tag, attributes) = match.end(), match.groups()
        if not tag:
            continue
        tag = tag.lower()
        if tag in _RAW_TEXT_TAGS:
            if not closing_slash:
                position = _RAW_TEXT_END_PATTERNS[tag].search(html, position).start()
            continue
        if tag == "br":
            fragments.append((" ", open_elements.region))
        elif fragments and tag not in _INLINE_TAGS:
            blocks += _build_block(fragments)
            fragments = []
        if closing_slash:
            open_elements.close(tag)
        elif tag not in _VOID_TAGS and not (tag == "svg" and attributes.endswith("/")):
            open_elements.open(tag, attributes)
    return blocks + _build_block(fragments)


def features(blocks: list[Block]) -> np.ndarray:
    """Compute a row of :data:`FEATURES` per block, padding both ends of the page with zeros."""
    regions = np.array([block.region for block in blocks], int)
    block_stats = [(block.text.count(" ") + 1, block.link_density) for block in blocks]
    padded = np.array([(0, 0), *block_stats, (0, 0)], float)
    in_margin = regions & (_MARGIN | _FORM) > 0
    content_flag = _select_content_flag(
        regions[~in_margin], padded[1:-1, 0][~in_margin]
    )
    in_content = regions & content_flag > 0
    region_features = [
        regions & _HEADING > 0,
        in_margin,
        in_content,
        ~in_content & (content_flag > 0),
    ]
    return np.column_stack([padded[1:-1], padded[:-2], padded[2:], *region_features])


def _select_content_flag(regions: np.ndarray, word_counts: np.ndarray) -> int:
    """Choose article or main as the content region, if any. Articles outside main may be teasers."""
    in_article = regions & _ARTICLE > 0
    in_main = regions & _MAIN > 0
    if (in_article & in_main).any() or word_counts[in_article].sum() > word_counts[
        in_main
    ].sum():
        return _ARTICLE
    return _MAIN if in_main.any() else 0


class _OpenElementStack:
    """Tracks open elements. Unmatched end tags are ignored; others also close nested elements."""

    def __init__(self) -> None:
        self.region = 0
        self._stack: list[tuple[str, int]] = []
        self._counts: Counter[str] = Counter()

    def open(self, tag: str, attributes: str) -> None:
        if tag in _IMPLICITLY_CLOSED_TAGS and self._stack and self._stack[-1][0] == tag:
            self.close(tag)
        elif tag not in _INLINE_TAGS:
            self.close("p")
        self._stack.append((tag, self.region))
        self._counts[tag] += 1
        flags = _element_flags(tag, attributes, self.region)
        # Ancestors of the content are page-level wrappers, so clear their boilerplate flags.
        wrapper_flags = _FORM * bool(flags & (_MAIN | _ARTICLE)) | _MARGIN * (
            tag == "main"
        )
        self.region = self.region & ~wrapper_flags | flags

    def close(self, tag: str) -> None:
        closed_tag = None
        while self._counts[tag] and closed_tag != tag:
            closed_tag, self.region = self._stack.pop()
            self._counts[closed_tag] -= 1


def _element_flags(tag: str, attributes: str, parent_flags: int) -> int:
    keywords: set[str] = set()
    for key, value in _ATTRIBUTE.findall(attributes):
        key = key.lower()
        if (
            key == "hidden"
            or key == "style"
            and "display:none" in value.lower().replace(" ", "")
        ):
            return _UNSEEN
        if key in ("class", "id", "role", "itemprop") and tag not in ("html", "body"):
            for name in value.split():
                words = [word.lower() for word in _NAME_WORD.findall(name)]
                keywords.update(words if _STATE_NAMES.isdisjoint(words) else ())
    flags = _TAG_FLAGS.get(tag, 0)
    if parent_flags & (_ARTICLE | _MAIN):
        # A header inside the content holds the article title rather than the site title.
        keywords.discard("header")
        flags = 0 if tag == "header" else flags
    if not keywords.isdisjoint(_BOILERPLATE_NAMES):
        return flags | _MARGIN
    return flags if keywords.isdisjoint(_CONTENT_NAMES) else flags | _MAIN


def _build_block(fragments: list[tuple[str, int]]) -> list[Block]:
    text = " ".join("".join(fragment for fragment, _ in fragments).split())
    link_chars = sum(
        len(fragment.strip()) for fragment, region in fragments if region & _LINK
    )
    common_flags = -1
    for fragment, region in fragments:
        common_flags &= -1 if fragment.isspace() else region
    return [Block(text, min(1, link_chars / len(text)), common_flags)] if text else []


def _decode_entities(text: str) -> str:
    # Truncate numeric references to eight digits, which is already outside the Unicode range,
    # because Python rejects integer strings with thousands of digits.
    return unescape(_LONG_REFERENCE.sub(r"&#\1", text)) if "&" in text else text
