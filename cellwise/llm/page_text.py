"""The main text of web pages, by wrappers inferred for each host.

Pages of one host come from few templates. A page is read as a tree of elements
and texts; the trees of a host are aligned one after another into a wrapper, a
regular expression without alternatives. Where two pages differ, the
difference becomes a text slot, an optional element or a repeated group. Each text
slot of the wrapper adds up what it holds on all pages: how much text, how much of it
linked, and whether it ever changes. That tells the slots of the article from menus,
notices and the template's own words. Every page is then matched against the wrapper
of its host, and its text is what lies in the article's slots of that match.

Wrappers are first aligned where the pages are read, so only one small wrapper
per host and task is shuffled, however many pages a host has.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from difflib import SequenceMatcher
from functools import lru_cache
from hashlib import blake2b
from html import unescape

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellwise.llm.text import free_name
from cellwise.llm.url_filter import host_of
from cellwise.operators.sizing import written
from cellwise.sources.tables import read_table

# Hosts whose wrappers a task holds before it passes them on.
TASK_HOSTS = 5_000
# Partial wrappers of a host are aligned in so many groups first.
SPREAD = 32
# Siblings that may form one repeated group.
GROUP_SIZES = (1, 2, 3)
# Elements below this depth count as part of the one at it; unclosed tags can nest without end.
MAX_DEPTH = 200
# Siblings of more kinds in turn than this are read as one group in any order.
MAX_SIBLINGS = 100
# A slot with a larger share of its text inside links is a menu.
LINKED_SHARE = 0.6

RAW = "script|style|noscript|template|iframe|object|svg|math|head|select|textarea|button"
TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({RAW})\b(?:[^>\"']|\"[^\"]*\"|'[^']*')*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?/][^>]*>|([^<]+|<)",
    re.S | re.I,
)
NAMED = re.compile(r"\b(class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s\"'>]+)", re.I)

# Elements inside a line of text.
INLINE = set(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark meter output q rp rt ruby s samp "
    "small span strike strong sub sup time tt u var wbr".split()
)
VOID = set("area base col embed hr link meta param source track".split())
# A start tag of these ends an open element of the same kind.
ENDS_OPEN = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
MAIN = {"article", "main"}
# Kinds of elements, classes, ids and roles that hold no article text.
ASIDE = set(
    "nav navigation menu menubar footer sidebar aside complementary form search login signup subscribe newsletter "
    "ad ads advert adverts advertisement advertising banner sponsor sponsored promo promotion cookie cookies consent notice alert "
    "popup modal dialog comment comments reply replies disqus respond related recommended recommendations share sharing social "
    "breadcrumb breadcrumbs pagination pager widget toolbar copyright contentinfo".split()
)
# Words at the end of a name that only say how something is laid out: "comments-list" are comments.
LAYOUT = set(
    "area articles bar block body bottom box buttons col column container content contents frame group holder icons inner item items left "
    "links list message outer page panel posts region right row section slot text top unit wrap wrapper".split()
)
# Elements that never hold an article, however much text they have.
NEVER_MAIN = {"nav", "footer", "aside"}
# These are parts of the page outside an article, and parts of the article inside one.
PAGE_ONLY = {"header"}
# Elements that are told apart by what they start with where they have no names.
BARE = {"div", "section", "td", "center"}
# Elements of running text, which are never an article by themselves.
LINES = set("p h1 h2 h3 h4 h5 h6 li dt dd pre blockquote tr td th".split())
# What a slot holds when its text is not the same on all pages.
VARIES = "~"


def _signature(name: str, attributes: str) -> str:
    names = [name]
    for _, value in NAMED.findall(attributes):
        names += re.sub(r"\d+", "", value.strip("\"'").lower()).split()
    return ".".join(dict.fromkeys(names))


def _tokens(html: str) -> Iterator[tuple]:
    """The groups of every ``TOKEN``. What follows the last ``>`` holds no tag, so unclosed ones are not looked for there."""
    end, last = html.rfind(">") + 1, ""
    for m in TOKEN.finditer(html, 0, end):
        yield m.groups()
        last = m[0]
    rest = html[end:].split("<!--", 1)[0]
    raw = re.match(rf"<({RAW})\b", last, re.I)
    unclosed = last.startswith("<!--") and not last.endswith("-->") or raw and not re.search(rf"</{raw[1]}\s*>\Z", last, re.I)
    if rest and not unclosed:
        yield None, None, None, None, rest


def blocks(html: str) -> Iterator[tuple[tuple[str, ...], str, int]]:
    """Texts of a page in order: the open elements around each, the text, and how much of it is linked."""
    for path, text, linked in _texts(html):
        yield tuple(signature for signature, _ in path), text, linked


def _texts(html: str) -> Iterator[tuple[tuple[tuple[str, int], ...], str, int]]:
    """``blocks``, with a number that tells each open element from others of its kind."""
    path: list[tuple[str, int]] = []
    opened = 0
    text: list[str] = []
    linked = depth = 0

    def ended():
        nonlocal linked, depth
        joined = " ".join(unescape("".join(text)).split()) if text else ""
        found = (tuple(path[:MAX_DEPTH]), joined, min(linked, len(joined))) if joined else None
        text.clear()
        linked = depth = 0
        return found

    def name_at(i: int) -> str:
        return path[i][0].split(".", 1)[0]

    for raw, closing, name, attributes, words in _tokens(html):
        if words is not None:
            text.append(words)
            linked += len(words) if depth else 0
            continue
        name = (name or "").lower()
        if raw or not name:
            continue
        if name in INLINE:
            if name == "a":
                depth = 0 if closing else 1
            elif name == "br":
                text.append("\n")
            continue
        if found := ended():
            yield found
        if name in VOID:
            continue
        if closing:
            for i in reversed(range(len(path))):
                if name_at(i) == name:
                    del path[i:]
                    break
        else:
            if path and name_at(-1) == "p":
                path.pop()
            while path and name_at(-1) in ENDS_OPEN.get(name, ()):
                path.pop()
            opened += 1
            path.append((_signature(name, attributes), opened))
    if found := ended():
        yield found


# ---------------------------------------------------------------- wrappers
#
# A node of a wrapper is [signature, how often, characters, linked characters, children, texts, pages]. "How often" is ""
# for once, "?" for an optional element, "+" for a repeated one and "*" for both. A group of siblings that repeats
# together has an empty signature. "Texts" are the numbers of the node's own texts while a single page is read, later a
# digest of them, or VARIES; "pages" counts the pages that have any.


def _often(a: str, b: str, *more: str) -> str:
    repeated = any(x in ("+", "*") for x in (a, b, *more))
    optional = any(x in ("?", "*") for x in (a, b, *more))
    return "*" if repeated and optional else "+" if repeated else "?" if optional else ""


def _same(a: list | str, b: list | str) -> list | str:
    if isinstance(a, list):
        a += b
        return a
    return a if a == b or not b else b if not a else VARIES


def _merged(a: list, b: list, *more: str) -> list:
    return [a[0], _often(a[1], b[1], *more), a[2] + b[2], a[3] + b[3], align(a[4], b[4]), _same(a[5], b[5]), a[6] + b[6]]


def _key(node: list) -> str:
    return node[0] or "(" + " ".join(map(_key, node[4])) + ")"


def align(a: list[list], b: list[list]) -> list[list]:
    """One sequence of siblings that both given ones match."""
    keys_a, keys_b = list(map(_key, a)), list(map(_key, b))
    if keys_a == keys_b:
        return [_merged(x, y) for x, y in zip(a, b)]
    out = []
    for kind, i, j, k, m in SequenceMatcher(None, keys_a, keys_b, autojunk=False).get_opcodes():
        if kind == "equal":
            out += [_merged(x, y) for x, y in zip(a[i:j], b[k:m])]
        else:
            out += [[x[0], _often(x[1], "?"), *x[2:]] for x in [*a[i:j], *b[k:m]]]
    return _folded(out)


def _folded(nodes: list[list]) -> list[list]:
    """The siblings with neighbours that repeat folded into one repeated element or group."""
    for size in GROUP_SIZES:
        out: list[list] = []
        for node in nodes:
            out.append(node)
            if size == 1:
                if len(out) > 1 and out[-2][0] and out[-2][0] == node[0]:
                    last = out.pop()
                    out[-1] = _merged(out[-1], last, "+")
                continue
            tail = out[-size:]
            keys = list(map(_key, tail))
            if len(out) > size and not out[-size - 1][0] and list(map(_key, out[-size - 1][4])) == keys:
                group = out[-size - 1]
                out[-size - 1 :] = [["", group[1], 0, 0, align(group[4], tail), group[5], 0]]
            elif len(out) >= 2 * size and list(map(_key, out[-2 * size : -size])) == keys:
                out[-2 * size :] = [["", "+", 0, 0, align(out[-2 * size : -size], tail), out[-1][5][:0], 0]]
        nodes = out
    return nodes if len(nodes) <= MAX_SIBLINGS else _shuffled(nodes)


def _shuffled(nodes: list[list]) -> list[list]:
    """A long list of siblings without a pattern as one repeated group, in which each kind is optional."""
    kinds: dict[str, list] = {}
    for n in _flat(nodes):
        kinds[n[0]] = _merged(kinds[n[0]], n, "?") if n[0] in kinds else [n[0], _often(n[1], "?"), *n[2:]]
    return [["", "+", 0, 0, list(kinds.values()), nodes[0][5][:0], 0]] if len(kinds) < len(nodes) else nodes


def _tree(html: str) -> tuple[list, list[str]]:
    """A page as a wrapper whose slots hold the numbers of their texts, and the texts."""
    root = ["", "", 0, 0, [], [], 0]
    open_nodes, open_path, texts = [root], (), []
    for path, text, linked in _texts(html):
        same = 0
        while same < min(len(path), len(open_path)) and path[same] == open_path[same]:
            same += 1
        del open_nodes[same + 1 :]
        for i in range(same, len(path)):
            signature = path[i][0]
            if signature in BARE:
                signature += ">" + (path[i + 1][0].split(".", 1)[0] if i + 1 < len(path) else "#")
            node = [signature, "", 0, 0, [], [], 0]
            open_nodes[-1][4].append(node)
            open_nodes.append(node)
        open_nodes[-1][2] += len(text)
        open_nodes[-1][3] += linked
        open_nodes[-1][5].append(len(texts))
        texts.append(text)
        open_path = path

    def fold(node: list) -> list:
        node[4] = _folded([fold(k) for k in node[4]])
        return node

    return fold(root), texts


def page_wrapper(html: str) -> list:
    """The wrapper of a single page."""
    root, texts = _tree(html)

    def seal(node: list) -> list:
        own = "\n".join(texts[i] for i in node[5])
        node[5:] = [blake2b(own.encode("utf-8", "replace"), digest_size=8).hexdigest(), 1] if own else ["", 0]
        for k in node[4]:
            seal(k)
        return node

    seal(root)[6] = int(bool(texts))
    return root


def expression(node: list) -> str:
    """A wrapper as a regular expression: ``#`` is a text slot, ``?``, ``+`` and ``*`` follow an element or group."""
    inside = " ".join([*(["#"] if node[2] else []), *map(expression, node[4])])
    return f"{node[0]}({inside}){node[1]}"


# ---------------------------------------------------------------- slots of the article


@lru_cache(100_000)
def _kinds(signature: str) -> frozenset[str]:
    """What the names of an element say it is: the last word of each that is not about layout."""
    kinds = set()
    for name in signature.split(">", 1)[0].split("."):
        words = [w for w in re.split(r"[^a-z]+", name) if w] or [""]
        while len(words) > 1 and words[-1] in LAYOUT:
            words.pop()
        kinds.add(words[-1])
    return frozenset(kinds)


def _is_main(signature: str) -> bool:
    return signature.split(".", 1)[0] in MAIN or bool(_kinds(signature) & MAIN and not _kinds(signature) & ASIDE)


def _flat(nodes: list[list]) -> list[list]:
    """Siblings with the members of repeated groups in place of the groups."""
    return [m for n in nodes for m in ([n] if n[0] else _flat(n[4]))]


class _Slot:
    """An element of a wrapper with what decides whether its own text belongs to the article."""

    def __init__(self, node: list, above: _Slot | None = None):
        self.signature, self.chars, self.linked, self.text, self.pages = node[0], node[2], node[3], node[5], node[6]
        self.path: tuple[str, ...] = (*above.path, node[0]) if above else ()
        self.above = above
        self.in_main = bool(above) and (above.in_main or _is_main(node[0]))
        self.children = [_Slot(k, self) for k in _flat(node[4])]
        self.keep = False

    def all(self) -> Iterator[_Slot]:
        """This element and all inside it."""
        left = [self]
        while left:
            yield (one := left.pop())
            left += reversed(one.children)

    def around(self) -> Iterator[_Slot]:
        """This element and all around it, the innermost first."""
        one = self
        while one.above:
            yield one
            one = one.above


def _most(slots: list[_Slot]) -> set[_Slot]:
    """Elements that hold more than half of the text of the given slots."""
    held: dict[_Slot, int] = {}
    for slot in slots:
        for one in slot.around():
            held[one] = held.get(one, 0) + slot.chars
    return {one for one, chars in held.items() if 2 * chars > sum(s.chars for s in slots)}


def _layout(slots: list[_Slot]) -> set[tuple[str, ...]]:
    """Elements around the article, or around most of the text of a page without one.

    Their names describe the layout of the page, as in "with-sidebar", not what they hold.
    """
    found = set()
    for one in _most([s for s in slots if s.in_main] or slots):
        whole = list(one.around())
        if not any(x.signature.split(".", 1)[0] in NEVER_MAIN for x in whole) and not (one.above and one.above.in_main):
            found.add(one.path)
    return found


def _beside(slot: _Slot, layout: set[tuple[str, ...]]) -> bool:
    """Whether an element around the text, other than those of the ``layout``, holds something else than an article."""
    return any(
        one.path not in layout and (_kinds(one.signature) & ASIDE or _kinds(one.signature) & PAGE_ONLY and not one.above.in_main)
        for one in slot.around()
    )


def article_slots(wrapper: list, layout: set[tuple[str, ...]] | None = None) -> list:
    """The wrapper as ``[signature, keep, children]``: whether each element's own text belongs to the article.

    Without children, the same holds for everything inside. Article elements decide where a host has them. Elsewhere, slots
    of links are menus, and slots outside the element with most of the text belong to the template if all pages have the
    same text there. ``layout`` are known elements around the article.
    """
    root = _Slot(wrapper)
    slots = [s for s in root.all() if s.chars]
    layout = _layout(slots) if layout is None else layout
    left = [s for s in slots if not _beside(s, layout) and (s.in_main or s.linked <= LINKED_SHARE * s.chars)]
    if main := [s for s in left if s.in_main]:
        left = main
    elif changing := [s for s in left if s.text == VARIES]:
        holders = [one for one in _most(changing) if one.signature.split(".", 1)[0].split(">", 1)[0] not in LINES]
        article = max(holders, key=lambda one: len(one.path), default=root)
        fixed = lambda s: s.text != VARIES and s.pages >= max(root.pages, 2)
        left = [s for s in left if not fixed(s) or article is root or article in s.around()]
    for s in left:
        s.keep = True

    def packed(slot: _Slot) -> list:
        children = [packed(k) for k in slot.children]
        verdicts = {k[1] if not k[2] else None for k in children} | ({slot.keep} if slot.chars or not children else set())
        return [slot.signature, verdicts.pop(), []] if len(verdicts) == 1 and None not in verdicts else [slot.signature, slot.keep, children]

    return packed(root)


def _numbers(node: list) -> Iterator[int]:
    yield from node[5]
    for k in node[4]:
        yield from _numbers(k)


def _matched(node: list, slot: list) -> Iterator[int]:
    """Numbers of the page's texts that lie in kept slots when the page's element is matched with the wrapper's."""
    if not slot[2]:
        if slot[1]:
            yield from _numbers(node)
        return
    if slot[1]:
        yield from node[5]
    nodes, slots = _flat(node[4]), slot[2]
    keys, known = [n[0] for n in nodes], [s[0] for s in slots]
    partner = dict(enumerate(range(len(nodes)))) if keys == known else {}
    if not partner:
        for i, j, n in SequenceMatcher(None, keys, known, autojunk=False).get_matching_blocks():
            partner |= {i + k: j + k for k in range(n)}
    for i, n in enumerate(nodes):
        # An element that was aligned differently has its slot elsewhere on the level, or goes with its neighbour.
        j = partner.get(i, known.index(n[0]) if n[0] in known else None)
        if j is not None:
            yield from _matched(n, slots[j])
        elif i and (before := partner.get(i - 1)) is not None and slots[before][1] and not slots[before][2]:
            yield from _numbers(n)


def _kept_paths(slot: list, path: tuple[str, ...] = ()) -> Iterator[tuple[str, ...]]:
    """Elements of the wrapper that hold text of the article."""
    inside = [p for k in slot[2] for p in _kept_paths(k, (*path, k[0]))]
    if slot[1] or inside:
        yield path
    yield from inside


def main_text(html: str | None, slots: list) -> str:
    """The page's texts in the article's slots, one line each; a page that has none of them falls back to its own wrapper."""
    page, texts = _tree(html or "")
    kept = sorted(_matched(page, slots))
    if texts and not kept:
        kept = sorted(_matched(page, article_slots(page_wrapper(html), set(_kept_paths(slots)))))
    return "\n".join(texts[i] for i in kept)


# ---------------------------------------------------------------- tables


def wrappers(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """``(host, wrapper, slots)``: the expression inferred for each host, and which of its slots hold the article, as JSON."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: dict[str, list] = {}
        for b in batches:
            for host, page in zip(b["host"], b["html"]):
                one = page_wrapper(page)
                held[host] = _merged(held[host], one) if host in held else one
            if len(held) > TASK_HOSTS:
                yield packed(held)
                held = {}
        yield packed(held)

    def packed(held: dict[str, list]) -> pd.DataFrame:
        return pd.DataFrame({"host": list(held), "wrapper": [json.dumps(w) for w in held.values()]}, dtype=object)

    def joined(part: pd.DataFrame) -> pd.DataFrame:
        whole, *others = map(json.loads, sorted(part["wrapper"]))
        for other in others:
            whole = _merged(whole, other)
        return pd.DataFrame({"host": [part["host"].iloc[0]], "wrapper": [json.dumps(whole)]})

    def finished(part: pd.DataFrame) -> pd.DataFrame:
        one = joined(part)
        whole = json.loads(one["wrapper"][0])
        return one.assign(wrapper=expression(whole), slots=json.dumps(article_slots(whole)))

    given = pages.select(host_of(F.col(url)).alias("host"), F.coalesce(F.col(html), F.lit("")).alias("html"))
    partial = given.mapInPandas(read, "host string, wrapper string")
    fewer = (
        partial.withColumn("part", F.pmod(F.hash("wrapper"), F.lit(SPREAD)))
        .groupBy("host", "part").applyInPandas(joined, "host string, wrapper string")
    )
    return fewer.groupBy("host").applyInPandas(finished, "host string, wrapper string, slots string")


def with_main_text(pages: DataFrame, url: str = "url", html: str = "html", into: str = "main_text") -> DataFrame:
    """``pages`` with the main text as a column ``into``, which replaces one of that name.

    The text is empty for a null or empty page and for one that has nothing but
    menus and notices. Pages without a host share one wrapper. Repeated rows
    give repeated results.
    """
    host, known = free_name(pages, "page_host"), free_name(pages, "page_slots")
    slots = written(wrappers(pages, url, html).select(F.col("host").alias(host), F.col("slots").alias(known)))
    result = pages.withColumn(into, F.lit("")).schema

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parsed = lru_cache(1_000)(json.loads)
        for b in batches:
            found = pa.array(
                [main_text(page.as_py(), parsed(s.as_py())) for page, s in zip(b.column(html), b.column(known))], pa.string()
            )
            yield pa.RecordBatch.from_arrays([found if n == into else b.column(n) for n in result.names], names=result.names)

    return pages.join(slots, host_of(pages[url]) == slots[host], "left").drop(host).mapInArrow(read, result)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page of the folder."""
    pages = with_main_text(read_table(spark, folder, "pages").select("page_id", "url", "html"), into="text")
    return pages.select("page_id", "url", "text", F.char_length("text").cast("bigint").alias("n_chars"))
