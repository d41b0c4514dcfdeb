"""Main text of web pages, by two passes over their blocks.

A page is cut into blocks at block-level tags. Parts that are never article text
(scripts, menus, forms, side columns, adverts, comments) are left out by element
or by the words of their class or id. Forms and such classes don't count where
they surround an article or most of the page's text. The first pass decides each other block by
its length, its share of stop words and the share of its text inside links.
Blocks too short to decide take, in the second pass, the label of the nearest
decided block. Inside an article, and on pages whose language has other stop
words, only lists of links count against a block: it goes if it is one, or is
short and stands in the middle of them.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from html import unescape
from itertools import accumulate

from pyspark.sql import DataFrame

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset(
    "a an and are as at be by for from has he in is it of on or she that the this to was were with you "
    "als auf aus bei das dem den der des die ein eine er es für im ist mit nicht sich sie und von zu "
    "au aux ce dans de du elle en est et il la le les mais ne pas pour que qui sur un une "
    "al con del el ella los las lo más no para por se su sus una y".split())

# Elements whose text is no part of an article, and words of class or id that say the same.
SKIPPED = frozenset("aside button dialog footer menu nav select".split())
COMMENTS = frozenset(("comment", "comments"))
SKIPPED_HINTS = frozenset(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "disclaimer footer menu modal nav navbar navigation newsletter notice pagination popup promo promoted related "
    "share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split())
# What such a word may stand before in a longer name: "share-buttons" are no article text, but a "share-price" is.
PAGE_PARTS = frozenset(
    "area bar block body box btn button buttons card cards container content desktop element form group header icon icons "
    "inline inner item items label left link links list main message mobile module now panel post posts primary right row "
    "secondary section slot small text title top unit up wrap wrapper".split())
SKIPPED_ROLES = frozenset("banner complementary contentinfo dialog form menu navigation search".split())

BLOCKS = frozenset(
    "address article aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hr legend li main menu nav ol option p pre section select summary table tbody "
    "td tfoot th thead tr ul".split())

LONG_CHARS, SHORT_CHARS = 200, 70
STOP_SHARE = 0.15
LINK_SHARE = 0.4
# Inside an article, a sentence may be mostly a link; only what is nothing else counts as a list of links.
WHOLE_LINK_SHARE = 0.9
# A page with a smaller share of stop words is in a language they don't cover.
KNOWN_SHARE = 0.1

_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|svg|math|textarea|iframe|object|head(?!er))\b[^>]*+>.*?(?:</\1\s*>|\Z)"
    r"|<[!?][^>]*+>"
    r"|<(/?)([a-z][^\s/>]*+)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+'){0,400}+)>"
    r"|<(/?)([a-z][^\s/>]*+)([^>]*+)>", re.S | re.I)
_NAMED = re.compile(r"\b(class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
_HINT = re.compile(r"[a-z]+")
_WORD = re.compile(r"[^\W\d_]+")
GOOD, BAD, UNSURE = "good", "bad", "unsure"


def _is_clear(sign: str) -> bool:
    """Whether a class, id or role names a part of the page, and not only something that an article may treat of."""
    parts = [p for p in _HINT.findall(sign) if len(p) > 1]
    return not parts or parts[-1] in SKIPPED_HINTS | SKIPPED_ROLES | PAGE_PARTS


def _signs(name: str, attributes: str) -> tuple[bool, set[str]]:
    """Whether an element is never article text, and the names that say it may be none."""
    if name in SKIPPED:
        return True, set()
    signs = {name} if name in ("form", "header") else set()
    if name in ("html", "body", "main") or not attributes:
        return False, signs
    for key, value in _NAMED.findall(attributes):
        hints = SKIPPED_ROLES if key.lower() == "role" else SKIPPED_HINTS
        found = {x for x in value.strip("\"'").lower().split() if not hints.isdisjoint(_HINT.findall(x))}
        if name == "article" and any("comment" in x for x in found):
            return True, set()
        signs |= found
    return False, set() if name == "article" else signs


def _covered(spans: list[tuple[int, int]], size: int) -> list[int]:
    """How many of the spans each place from 0 to ``size`` lies in."""
    marks = [0] * (size + 1)
    for start, stop in spans:
        marks[start] += 1
        marks[stop] -= 1
    return list(accumulate(marks))


def _weights(tags: list[tuple[bool, str, str]], texts: list[str], skipped: list[int]) -> tuple[list[int], list[int]]:
    """Stop words, or letters if the page has hardly any, and letters of the text after each tag, outside links."""
    words, in_link = [], False
    for (closing, name, _), text, out in zip(tags, texts, skipped):
        in_link = not closing if name == "a" else in_link and name not in BLOCKS
        words.append([] if in_link or out or text.isspace() else _WORD.findall(text.lower()))
    stops = [len([w for w in found if w in STOP_WORDS]) for found in words]
    known = sum(stops) >= KNOWN_SHARE * sum(map(len, words))
    letters = [sum(map(len, found)) for found in words]
    return stops if known else letters, letters


def _regions(tags: list[tuple[bool, str, str]], texts: list[str]) -> tuple[list[int], list[int]]:
    """How many skipped elements, and how many articles, surround the text after each tag."""
    opened: dict[str, list[int]] = {}
    spans = []
    for i, (closing, name, _) in enumerate(tags):
        if not closing:
            opened.setdefault(name, []).append(i)
        elif opened.get(name):
            spans.append((opened[name].pop(), i, name))
    spans += [(i, len(tags), name) for name in ("article", "main") for i in opened.get(name, ())]
    never, articles, doubtful = [], [], []
    for start, stop, name in sorted(spans):
        out, signs = _signs(name, tags[start][2])
        if out:
            never.append((start, stop))
        elif name in ("article", "main"):
            articles.append((start, stop))
        elif signs:
            doubtful.append((start, stop, signs))
    # Comments can be longer than the article, so their length says nothing.
    starts = [start for start, _ in articles]
    never += [(start, stop) for start, stop, signs in doubtful
              if not COMMENTS.isdisjoint(signs) and bisect_left(starts, start) == bisect_left(starts, stop)]
    article = _covered(articles, len(tags))
    held, letters = (list(accumulate(x, initial=0)) for x in _weights(tags, texts, _covered(never, len(tags))))
    # An article with less than a tenth of the largest one's text only points to another page.
    largest = max((held[stop] - held[start] for start, stop in articles), default=0)
    begins = [0] * len(tags)
    for start, stop in articles:
        begins[start] = int(10 * (held[stop] - held[start]) >= largest)
    begun = list(accumulate(begins, initial=0))
    has_article = any(letters[stop] > letters[start] for start, stop in articles)

    small = []
    shares: dict[tuple[str, bool], tuple[int, int, int]] = {}
    for start, stop, signs in doubtful:
        if begun[stop] > begun[start]:
            continue
        inside = article[start] > 0
        # A page's header goes, an article's holds its title.
        small.append((start, stop, {(sign, inside) for sign in signs
                                    if not inside or sign != "header" and _is_clear(sign)}))
        for sign in small[-1][2]:
            weight, size, end = shares.get(sign, (0, 0, 0))
            if start >= end:
                shares[sign] = weight + held[stop] - held[start], size + letters[stop] - letters[start], stop
    # A name says nothing if its elements hold most of the text. Beside a very short article, an advert can do so too.
    common = {sign for sign, (weight, size, _) in shares.items()
              if 2 * weight > held[-1] and (sign[1] or not has_article or size >= LONG_CHARS)}
    return _covered(never + [(start, stop) for start, stop, signs in small if signs - common], len(tags)), article


def page_blocks(html: str) -> list[tuple[str, float, bool]]:
    """(text, share of it inside links, whether in an article) of each block that may be kept."""
    tags, texts, end = [], [], 0
    # Without a ">" nothing after the last one is a tag, however many begin there.
    last = html.rfind(">") + 1
    html = html[:last] + html[last:].partition("<!--")[0]
    for m in _TAG.finditer(html, 0, last):
        texts.append(html[end:m.start()])
        end = m.end()
        name = m[3] or m[6]
        tags.append((bool(m[2] or m[5]), name.lower(), m[4] or m[7] or "") if name else (True, "", ""))
    texts.append(html[end:])
    skipped, article = _regions(tags, texts[1:])
    blocks, parts, linked, in_link = [], [], 0, False

    def close(inside):
        nonlocal linked
        text = " ".join("".join(parts).split())
        if text:
            blocks.append((text, linked / len(text), inside))
        parts.clear()
        linked = 0

    inside = False
    for i, text in enumerate(texts):
        if i:
            closing, name, _ = tags[i - 1]
            if name in BLOCKS:
                close(inside)
                in_link = False
            elif name == "br":
                parts.append(" ")
            elif name == "a":
                in_link = not closing
        if text and not (i and skipped[i - 1]):
            inside = bool(i and article[i - 1])
            decoded = unescape(text)
            parts.append(decoded)
            linked += len(" ".join(decoded.split())) if in_link else 0
    close(inside)
    return blocks


def _stop_words(text: str) -> int:
    return len([w for w in _WORD.findall(text.lower()) if w in STOP_WORDS])


def _first_label(text: str, linked: float, stop_share: float, lenient: bool) -> str:
    is_prose = len(text) >= LONG_CHARS and stop_share >= STOP_SHARE
    if linked > LINK_SHARE and not (lenient and (is_prose or linked <= WHOLE_LINK_SHARE)):
        return BAD
    if len(text) < SHORT_CHARS:
        return UNSURE
    if stop_share >= STOP_SHARE:
        return GOOD
    return UNSURE if lenient or len(text) >= LONG_CHARS else BAD


def main_text(html: str | None) -> str:
    """The page's article: its blocks in order, one a line; empty if it has none."""
    blocks = page_blocks(html or "")
    words = [text.count(" ") + 1 for text, _, _ in blocks]
    stops = [_stop_words(text) for text, _, _ in blocks]
    prose = [i for i, (_, linked, _) in enumerate(blocks) if linked <= LINK_SHARE]
    unknown = sum(stops[i] for i in prose) < KNOWN_SHARE * sum(words[i] for i in prose)
    weights = {i: len(blocks[i][0]) if unknown else stops[i] for i in prose}
    in_articles = [i for i, (_, _, inside) in enumerate(blocks) if inside]
    if in_articles and 2 * sum(weights.get(i, 0) for i in in_articles) >= sum(weights.values()):
        blocks, words, stops = ([x[i] for i in in_articles] for x in (blocks, words, stops))
    lenient = [unknown or inside for _, _, inside in blocks]
    labels = [_first_label(text, linked, stops[i] / words[i], lenient[i]) for i, (text, linked, _) in enumerate(blocks)]
    decided = [i for i, x in enumerate(labels) if x != UNSURE]
    kept, after = [], 0
    for i, (text, _, _) in enumerate(blocks):
        while after < len(decided) and decided[after] < i:
            after += 1
        if lenient[i] and labels[i] == UNSURE:
            around = labels[max(i - 2, 0):i] + labels[i + 1:i + 3]
            if len(text) >= SHORT_CHARS or around != [BAD] * 4:
                kept.append(text)
            continue
        near = [decided[k] for k in (after - 1, after) if 0 <= k < len(decided)]
        nearest = min((abs(k - i) for k in near), default=0)
        labelled = {labels[k] for k in near if abs(k - i) == nearest}
        if GOOD in labelled or not labelled:
            kept.append(text)
    return "\n".join(kept)


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and ``text`` of every page's whole ``html``.

    A null or empty page, or one without article text, has an empty text.
    Character references are decoded and white space inside a block becomes
    one space. Repeated pages each keep their row; other columns are ignored.
    """
    def extract(batches):
        for rows in batches:
            yield rows[["page_id", "url"]].assign(text=[main_text(h) for h in rows["html"]])

    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url", "html").mapInPandas(extract, f"page_id {kind}, url string, text string")
