"""Main text of web pages by rules on text blocks, in two passes.

The first pass decides clear blocks by their length, link density and share of
stop words, and by the element they stand in. The second gives each remaining,
mostly short block the label of its nearest decided neighbours.
"""

from __future__ import annotations

import html
import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricebook.llm.arrow import append_columns

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset("""
a about all an and are as at be but by for from had has have he her his i in is it its not of on one or she that the
their there they this to was we were which who will with would you
aber als am auch auf aus bei das dass dem den der des die ein eine einem einen einer er es für haben hat ich im ist mit
nach nicht oder sich sie sind so um und von war werden wie wir zu zum zur
au aux avec ce ces cette dans de des du elle en est et il ils je la le les leur mais ne nous ont ou où par pas plus pour
qu que qui sa se ses son sont sur un une vous
al como con de del el ella en era es esta este fue ha hay la las lo los más me muy no o para pero por que se ser si sin
sobre su sus un una y ya
""".split())

SHORT = 70
LONG = 200
FEW_STOP_WORDS = 0.15
MANY_STOP_WORDS = 0.25
MANY_LINKS = 0.3

# Elements whose content is never text of the page.
_HIDDEN = re.compile(
    r"<(?:!--|(script|style|head|title|noscript|template|svg|iframe|object|select|textarea|button)\b([^>]*)>)", re.I)
# Their content is no markup, so without an end tag it goes on to the end of the page.
_RAW = frozenset("script style textarea iframe".split())
# A new one of these ends an open one.
_NOT_NESTED = frozenset("head title svg select button".split())
_SELF_CLOSED = re.compile(r"""(?:^|[\s"'])/\Z""")
_TAG = re.compile(r"""<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^<>"']|"[^"]*"|'[^']*')*)>|<[!?/][^>]*>""")
_REGIONS = frozenset("article main section div nav header footer aside form menu dialog ul ol dl table figure fieldset".split())
_BREAKS = _REGIONS | frozenset(
    "p h1 h2 h3 h4 h5 h6 li dt dd tr td th blockquote pre address hr body html figcaption details summary center".split())
_BREAK_TAG = re.compile(rf"</?(?:head|{'|'.join(sorted(_BREAKS))})\b", re.I)
_AROUND = frozenset("nav footer aside form menu dialog".split())
_FRAMES = frozenset("nav header footer aside menu dialog".split())
# Words of names in class, id and role that mark menus, notices, adverts, comments and the like.
_LABELS = re.compile(r"""ads?|advert[a-z]*|sponsor[a-z]*|promos?|banner|cookies?|consent|notice|popup|modal|newsletter|subscribe|sidebar|menu|nav|navbar|
    navigation|breadcrumbs?|footer|share|sharing|social|comments?|replies|respond|related|widgets?|login|search|complementary|contentinfo""", re.X)
# Words that may stand beside them; with any other word, as in with-sidebar, a name says nothing about its element.
_BESIDE = frozenset("""area bar bottom box buttons container form global group header inner item items left links list main mobile outer page panel post posts
    primary right secondary section site slot top unit wrap wrapper""".split())
_NAMES = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
# What encloses one of these is no part around the text, save for page headers and the like.
_MAIN_PARTS = frozenset("article main h1".split())

GOOD, BAD, OPEN = 1, 0, None


def is_labelled(attributes: str) -> bool:
    """Whether a whole class, id or role name marks an element as a part around the text."""
    for name in (n for found in _NAMES.findall(attributes) for n in "".join(found).split()):
        words = [w for w in re.split(r"[^a-z]+", re.sub(r"([a-z])([A-Z])", r"\1-\2", name).lower()) if w]
        marks = [w for w in words if _LABELS.fullmatch(w)]
        if marks and all(w in _BESIDE for w in words if w not in marks):
            return True
    return False


class Element:
    """An open element; `around` if its content surrounds the page's text."""

    def __init__(self, name: str, around: bool, article: int):
        self.name, self.around, self.article, self.chars = name, around, article, 0


def without_hidden(page: str) -> str:
    """The page without comments and elements that are never text.

    An element whose end tag is missing ends at the next block, a head at once,
    as the elements in it are hidden themselves. A self-closed tag is empty
    unless an end tag of its own follows.
    """
    nearest: dict[str, tuple[int, int]] = {}

    def following(pattern: str | re.Pattern, start: int) -> tuple[int, int]:
        """Start and end of the next match; both lie behind the page if there is none."""
        if nearest.get(pattern, (-1, -1))[0] < start:
            found = re.compile(pattern, re.I).search(page, start) if isinstance(pattern, str) else pattern.search(page, start)
            nearest[pattern] = found.span() if found else (len(page) + 1, len(page) + 1)
        return nearest[pattern]

    parts, at = [], 0
    while tag := _HIDDEN.search(page, at):
        parts.append(page[at:tag.start()])
        at = tag.end()
        if not tag[1]:
            at = following("-->", at)[1]
            continue
        name = tag[1].lower()
        empty = bool(_SELF_CLOSED.search(tag[2]))
        if empty and name == "svg":
            continue
        close, end = following(rf"</{name}\s*>", at)
        closed = close <= len(page)
        if closed and (empty or name in _NOT_NESTED):
            closed = following(rf"<{name}\b", at)[0] > close
        if closed or name in _RAW and not empty:
            at = end
        elif not empty and name != "head":
            at = following(_BREAK_TAG, at)[0]
    parts.append(page[at:])
    return "".join(parts)


def blocks_of(page: str) -> list[tuple[str, int, bool, int]]:
    """(text, characters in links, inside a part around the text, number of the article or 0) per block."""
    page = without_hidden(page)
    found: list[tuple[str, int, list[Element], int]] = []
    parts: list[str] = []
    stack: list[Element] = []
    linked, in_link, articles, last = 0, False, 0, 0

    def close():
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            found.append((text, linked, [e for e in stack if e.around], stack[-1].article if stack else 0))
            for element in found[-1][2]:
                element.chars += max(0, len(text) - linked)
        parts.clear()
        linked = 0

    for tag in _TAG.finditer(page):
        piece = page[last:tag.start()]
        last = tag.end()
        parts.append(piece)
        if in_link:
            linked += len(piece.strip())
        name = (tag[2] or "").lower()
        if name == "a":
            in_link = not tag[1]
        elif name == "br":
            parts.append(" ")
        elif name in _BREAKS:
            close()
            if name in _MAIN_PARTS and not tag[1]:
                for element in stack:
                    element.around = element.around and element.name in _FRAMES
            if name not in _REGIONS:
                continue
            if tag[1]:
                if any(element.name == name for element in stack):
                    while stack.pop().name != name:
                        pass
            else:
                article = stack[-1].article if stack else 0
                around = name in _AROUND or name == "header" and not article or name not in _MAIN_PARTS and is_labelled(tag[3])
                if name in ("article", "main") and not article:
                    article = articles = articles + 1
                stack.append(Element(name, around, article))
    parts.append(page[last:])
    close()
    # A form that holds most of the page's text encloses the page.
    half = sum(max(0, len(text) - linked) for text, linked, _, _ in found) / 2
    return [(text, linked, any(e.around and not (e.name == "form" and e.chars > half) for e in inside), article)
            for text, linked, inside, article in found]


def stop_share(text: str) -> float:
    words = text.lower().split()
    return sum(w.strip(".,;:!?\"'()") in STOP_WORDS for w in words) / len(words)


def first_label(text: str, linked: int, around: bool, in_article: bool = False) -> int | None:
    if around:
        return BAD
    if linked > MANY_LINKS * len(text):
        # A sentence of an article may be a link as a whole.
        return OPEN if in_article and text[-1] in ".!?" and stop_share(text) >= FEW_STOP_WORDS else BAD
    if len(text) < SHORT:
        return OPEN
    stops = stop_share(text)
    if stops >= MANY_STOP_WORDS or stops >= FEW_STOP_WORDS and len(text) >= LONG:
        return GOOD
    return OPEN


def main_text(page: str | None) -> str:
    """The article's blocks in page order, with an empty line between them; '' if there is none.

    Where articles hold at least half of what is decided as text, blocks outside
    them are not part of it, and open blocks look for neighbours inside them. If
    none of the blocks that count is decided as text, open ones are taken as text.
    """
    blocks = blocks_of(page or "")
    labels = [first_label(text, linked, around, bool(article)) for text, linked, around, article in blocks]
    size = [0, 0]
    for (text, _, _, article), label in zip(blocks, labels):
        size[bool(article)] += len(text) if label else 0
    if any(article and not around for _, _, around, article in blocks) and size[1] >= size[0]:
        blocks, labels = ([x for x, b in zip(own, blocks) if b[3] and not b[2]] for own in (list(blocks), labels))
    decided = [i for i, label in enumerate(labels) if label is not OPEN]
    if not any(labels):
        return "\n\n".join(b[0] for b, label in zip(blocks, labels) if label is OPEN)
    kept, after = [], 0
    for i, label in enumerate(labels):
        while after < len(decided) and decided[after] < i:
            after += 1
        if label is OPEN:
            near = [(abs(i - k), -labels[k]) for k in decided[max(0, after - 1):after + 1]]
            label = -min(near)[1]  # text wins at equal distance
        if label:
            kept.append(blocks[i][0])
    return "\n\n".join(kept)


def extract_text(pages: DataFrame) -> DataFrame:
    """pages with `text`, the main text of `html`, in place of the markup.

    Null and empty pages have an empty text. A column named text is replaced.
    """
    def compute(batch):
        return [pa.array([main_text(page) for page in batch.column("html").to_pylist()], pa.string())]

    return append_columns(pages, [T.StructField("text", T.StringType())], compute, drop=("html",), slice_bytes=8 << 20)


def page_texts(spark, sf_dir: str) -> DataFrame:
    """Main text of every web page and its length."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet").select("page_id", "url", "html")
    return extract_text(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
