"""Main text of web pages: the best-scoring contiguous region between words and tags.

Words score positive and tags negative, with weights learned from pages whose authors marked the article.
One linear scan finds the region with the largest sum. How much a word counts depends on the part of the
page it lies in, so that a long advert next to a one-line article is not taken for a part of it. An advert,
notice or form with article text on both sides counts nothing, so that it never cuts the article in two.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape
from math import log

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtally.llm.columns import boxed
from logtally.llm.samples import sampled_keys

#: Content of these elements is never text. An svg element may also close itself.
HIDDEN = "script|style|noscript|template|svg|title"
TOKEN = re.compile(rf"<!--.*?(?:-->|\Z)|<svg\b[^>]*/>|<({HIDDEN})\b[^>]*>.*?(?:</\1\s*>|\Z)|<(/?)([a-zA-Z][\w:-]*)((?:\"[^\"]*\"|'[^']*'|[^>\"'])*)(?:>|\Z)|<[!?/][^>]*(?:>|\Z)", re.S | re.I)
#: These tags run inside a line of text; every other tag ends a block.
INLINE = frozenset("a abbr b bdi bdo cite code data dfn em font i ins kbd mark q s samp small span strong sub sup time tt u var wbr".split())
#: Elements that make up the parts of a page. Words count by the innermost one around them.
PARTS = frozenset("article aside body div footer form header main nav section".split())
#: Elements that hold one article with all that stands in it.
ARTICLES = frozenset(("article", "main"))
#: What parts without learned weights are judged by: their element, or a word of their class, id or role.
FURNITURE = re.compile(r"\b(?:ads?|advert\w*|aside|banner|breadcrumbs?|comments?|cookies?|dialog|disclaimer|footer|form|header|masthead|menu|modal|nav\w*|newsletter|notice|popup|promo\w*|related|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widget)\b", re.I)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
#: Labelled pages that the weights are learned from, at most.
LABELLED_PAGES = 2000


def _events(html: str) -> Iterator[tuple[str, str]]:
    """("text", characters), ("open", part), ("close", element) and ("tag", name), in page order."""
    at = 0
    for m in TOKEN.finditer(html):
        if m.start() > at:
            yield "text", html[at : m.start()]
        at = m.end()
        if name := (m[3] or "").lower():
            if name in PARTS:
                marks = " ".join(filter(None, (x for found in NAMES.findall(m[4]) for x in found))).lower()
                yield ("close", name) if m[2] else ("open", f"{name} {marks}".strip())
            else:
                yield "tag", name
    if at < len(html):
        yield "text", html[at:]


@dataclass(eq=False, slots=True)
class Part:
    """One open part of a page, and the part around it."""

    name: str
    around: Part | None = None


def _tokens(html: str) -> Iterator[tuple[str, str, str, Part]]:
    """("text", part, characters) and ("tag", name, ""), each with the part it belongs to; a closing tag closes the last open part of its element."""
    parts = [Part("body")]
    for kind, value in _events(html):
        part = parts[-1]
        if kind == "text":
            yield "text", part.name, value, part
            continue
        if kind == "open":
            # A div without a name of its own belongs to the part around it.
            part = Part(part.name if value == "div" else value, part)
            parts.append(part)
        elif kind == "close":
            for k in range(len(parts) - 1, 0, -1):
                if parts[k].name.split(" ")[0] == value or value == "div" and parts[k].name == parts[k - 1].name:
                    part = parts[k]
                    del parts[k:]
                    break
        yield "tag", value, "", part


def learn_weights(pages: list[str]) -> dict[str, float]:
    """Weights for words by page part ("text PART") and for tags ("tag NAME"), from pages with one marked article.

    A weight is the logarithm of how much likelier the token is inside articles than outside. Adverts, forms, comments
    and the like don't belong to the article that they stand in; its own header and footer do.
    """
    inside, outside = Counter(), Counter()
    for html in pages:
        start, end = html.find("<article"), html.rfind("</article")
        for region, counts in ((html[:start], outside), (html[start:end], inside), (html[end:], outside)):
            for kind, name, text, _ in _tokens(region):
                foreign = kind == "text" and name not in ("header", "footer") and FURNITURE.search(name)
                (outside if foreign else counts)[f"{kind} {name}"] += len(text.split()) if kind == "text" else 1
    weights = {key: log((inside[key] + 0.5) / (outside[key] + 0.5)) for key in inside | outside}
    return {key: (w if key.startswith("text ") else min(w, -0.1)) for key, w in weights.items()}


def _word_weight(name: str, weights: dict[str, float]) -> float:
    weight = weights.get(f"text {name}")
    if weight is None:
        weight = -5.0 if FURNITURE.search(name) else 1.0
    return weight


def _home(part: Part, weights: dict[str, float]) -> tuple[bool, Part]:
    """Whether a part is furniture, and the part whose text it stands in: the article around it if there is one."""
    furniture = _word_weight(part.name, weights) <= 0
    while part.around and _word_weight(part.name, weights) <= 0:
        part = part.around
    outer = part
    while outer:
        if _word_weight(outer.name, weights) > 0 and (outer.name.split(" ")[0] in ARTICLES or f"text {outer.name}" in weights):
            return furniture, outer
        outer = outer.around
    return furniture, part


def main_text(html: str | None, weights: dict[str, float]) -> str:
    """The main text of one page, blocks in page order joined by one space.

    Words of page furniture inside the region are left out, and furniture between two texts of one article does not
    part them. Null, empty and textless pages give an empty text; of regions with equal sums, the first one counts.
    """
    # Of each block: score of the tags before it, those of furniture with the part it stands in, score of its words, that part, its text.
    blocks: list[tuple[float, list[tuple[Part, float]], float, Part, str]] = []
    tags, fittings, words, run = 0.0, [], 0.0, []
    homes: dict[Part, tuple[bool, Part]] = {}
    home = None

    def close() -> None:
        nonlocal tags, fittings, words, run
        if text := " ".join(unescape("".join(run)).split()):
            blocks.append((tags, fittings, words, home, text))
            tags, fittings = 0.0, []
        words, run = 0.0, []

    for kind, name, text, part in _tokens(html or ""):
        if kind == "tag" and name not in INLINE:
            close()
        if part not in homes:
            homes[part] = _home(part, weights)
        furniture, home = homes[part]
        if kind == "text":
            words += _word_weight(name, weights) * len(text.split())
            run.append(text)
            continue
        weight = weights.get(f"tag {name}", -0.1)
        if name in INLINE:
            weight = max(weight, -0.1)
        if furniture:
            fittings.append((home, weight))
        else:
            tags += weight
    close()
    first, last = {}, {}
    for k, (_, _, own, home, _) in enumerate(blocks):
        if own > 0:
            first.setdefault(home, k)
            last[home] = k

    def within(home: Part, k: int) -> bool:
        """Whether what stands before or in block k has text of this part on both sides."""
        return home in first and first[home] < k <= last[home]

    best, best_range, total, start = 0.0, (0, 0), 0.0, 0
    for k, (before, fittings, own, home, _) in enumerate(blocks):
        before += sum(weight for place, weight in fittings if not within(place, k))
        if total + before <= 0:
            total, start = 0.0, k
        else:
            total += before
        total += own if own > 0 or not within(home, k) else 0.0
        if total > best:
            best, best_range = total, (start, k + 1)
    return " ".join(text for _, _, own, _, text in blocks[slice(*best_range)] if own > 0)


def extract_main_text(pages: DataFrame, html: str = "html", key: str = "page_id", labelled: int = LABELLED_PAGES) -> DataFrame:
    """One row per row of `pages`: the struct `row` with its columns, and `text`, its main text.

    The weights come from at most `labelled` pages that mark one article, chosen by a hash of `key`.
    Without any such page, page parts are judged by their names alone.
    """
    marked = pages.where(F.col(html).rlike("(?s)<article.*</article") & ~F.col(html).rlike("(?s)<article.*<article"))
    chosen = marked.select(key, html).join(F.broadcast(sampled_keys(marked, key, labelled)), key)
    weights = learn_weights([row[0] for row in chosen.select(html).limit(labelled).collect()])

    @F.pandas_udf("string")
    def extracted(texts: pd.Series) -> pd.Series:
        return texts.map(lambda page: main_text(page, weights))

    return boxed(pages).withColumn("text", extracted(f"row.`{html}`"))
