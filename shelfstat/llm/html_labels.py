"""Small labelled training set for the default block classifier.

It is generated from synthetic, hand-labelled templates of common page layouts: ``{+12}`` expands to
about twelve words of article content, and ``{-3}`` to about three words of boilerplate.
"""

import re
from itertools import product

import numpy as np

from shelfstat.llm.html_blocks import features, extract_text_blocks

_LINKS_TEMPLATE = "<ul><li><a>{-1}</a><li><a>{-2}</a><li><a>{-1}</a></ul>"
_TEASERS_TEMPLATE = (
    "<h3>{-2}</h3><ul><li><a>{-7}</a><li><a>{-14}</a> {-2}</ul><h4><a>{-9}</a></h4>"
)
_REPLIES_TEMPLATE = (
    "<h3>{-2}</h3><p><a>{-2}</a> {-2}<p>{-45}<p><a>{-1}</a> {-1}<p>{-6}<p>{-90}"
)

LAYOUTS = (
    f"<header><h1><a>{{-2}}</a></h1>{{-8}}</header><nav>{_LINKS_TEMPLATE}</nav><article>@</article>"
    f"<aside><p>{{-35}}{_TEASERS_TEMPLATE}</aside><footer>{{-14}}</footer>",
    f"<nav>{_LINKS_TEMPLATE}</nav><div class=advert>{{-18}}</div><article>@</article><footer>{{-30}}",
    f"<div class=cookie-notice>{{-30}}<button>{{-1}}</button></div>{_LINKS_TEMPLATE}<main><article>@"
    f"<section id=comments>{_REPLIES_TEMPLATE}</section></article><p>{{-25}}{_TEASERS_TEMPLATE}</main>{{-9}}",
    f"<div>{{-28}}</div>{_LINKS_TEMPLATE}<article>@<footer>{{-6}}{_TEASERS_TEMPLATE}</footer></article>"
    f"<div>{_REPLIES_TEMPLATE}</div><form><label>{{-3}}</label><p>{{-22}}</form>",
    f"{_LINKS_TEMPLATE}<article>@</article>",
    f"<div>{{-4}}</div><div id=menu>{_LINKS_TEMPLATE}</div><div class=post-content>@</div>"
    f"<div><p>{{-40}}{_TEASERS_TEMPLATE}</div><div class=comments>{_REPLIES_TEMPLATE}</div><div>{{-12}}</div>",
    f"<div class=header>{{-5}}</div>{_LINKS_TEMPLATE}<div>@</div><div class=sidebar>{{-30}}{_TEASERS_TEMPLATE}</div>"
    "<div class=footer>{-16}</div>",
    f"<div>{{-3}}</div>{_LINKS_TEMPLATE}<div>@</div>{_TEASERS_TEMPLATE}<div>{{-6}} <a>{{-2}}</a></div>",
    f"<table><tr><td>{{-2}}<td>{_LINKS_TEMPLATE}{{-4}}{_LINKS_TEMPLATE}<td>@</table>{_LINKS_TEMPLATE}<p>{{-10}}",
    f"{_LINKS_TEMPLATE}@",
    "@",
)
ARTICLES = (
    "<h1>{+7}</h1><p>{+55}<p>{+30} <a>{+3}</a> {+20}<h2>{+3}</h2><p>{+80}<p>{+5}<p>{+24}</p>",
    "<h1>{+3}</h1><p>{+22}<ul><li>{+4}<li>{+2}<li>{+9} <a>{+2}</a></ul><p>{+40}</p>"
    "<div class=ad>{-20}</div><blockquote>{+14}</blockquote><p>{+35}</p>",
    "<h1>{+10}</h1><p>{+18}<p>{+120}</p><div class=share><a>{-1}</a> <a>{-1}</a></div>",
    "<h1>{+5}</h1><p>{+14} <a>{+5}</a><p>{+10} <a>{+9}</a> {+3}<p><a>{+8}</a> {+25}</p>",
    "<p>{+60}</p>",
)
# These are indistinguishable from boilerplate without content markup, so only use marked layouts.
BRIEF_ARTICLES = (
    "<h1>{+2}</h1><p>{+2}</p>",
    "<p>{+3}</p>",
    "<h1><a>{+6}</a></h1><p>{+1}<p>{+12}<p>{+3} <a>{+6}</a><p>{+1}<p>{+1}</p>"
    + _LINKS_TEMPLATE,
)
_MARKED_LAYOUT_COUNT = 6


def generate_labelled_blocks() -> tuple[np.ndarray, np.ndarray]:
    """Return block features and labels for each layout and article pair, at three length scales."""
    template_pairs = [
        *product(LAYOUTS, ARTICLES),
        *product(LAYOUTS[:_MARKED_LAYOUT_COUNT], BRIEF_ARTICLES),
    ]
    pages = [
        extract_text_blocks(_render_template(layout.replace("@", article), scale))
        for (layout, article), scale in product(template_pairs, (0.5, 1, 2))
    ]
    labels = [block.text.startswith("+") for page in pages for block in page]
    return np.concatenate(list(map(features, pages))), np.array(labels)


def _render_template(template: str, scale: float) -> str:
    def expand_placeholder(match: re.Match) -> str:
        return " ".join([match[1] * 5] * max(1, round(int(match[2]) * scale)))

    return re.sub(r"\{([+-])(\d+)\}", expand_placeholder, template)
