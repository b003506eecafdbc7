"""Main text of web pages, through wrappers inferred for each host.

A page is a stream of text blocks, each named by the elements around it (its slot). Pages of one host mostly come
from one template. The streams of a host are aligned one after the other: a run of the same slots becomes a repeated
group, and what only some pages have becomes an optional group. The result is a regular expression without
alternatives, the host's wrapper. Its groups gather what their texts look like on all pages, which tells the
article from menus, adverts and other furniture; then every page is read through the wrapper.
"""

from __future__ import annotations

import html
import json
import re
from difflib import SequenceMatcher
from functools import lru_cache
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import broadcast_if_small, stored

TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^'">])*)>""", re.S)
ATTRIBUTE = re.compile(r"""\b(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)|\b(hidden)\b""", re.I)
#: Elements without an end tag, elements whose content is no markup, and elements that only style a piece of text.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
RAW = {"script", "style", "textarea", "title", "noscript", "iframe", "template", "svg", "math", "select", "object"}
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub "
             "sup time tt u var td th".split())
#: Elements that end an open element of the same kind.
SINGLE = {"p", "li", "dt", "dd", "tr", "option"}
#: Elements, and words in their classes, ids and roles, that hold page furniture.
FURNITURE = {"nav", "footer", "aside", "form", "button", "dialog", "menu", "head"}
SIGNS = set("ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie "
            "cookies copyright dialog discussion disqus footer header hidden login masthead menu modal nav navbar navigation newsletter notice "
            "pager pagination popup promo recommended related replies reply respond search share sharing sidebar signup social sponsor "
            "sponsored subscribe toolbar widget".split())
#: Words that may stand beside such a word in one class or id. With any other word it means something else, as in
#: ``has-sidebar`` or ``market-share``.
PLAIN = set("area bar block body bottom box button buttons container content group inner item items left link links list main module outer "
            "page panel post posts right section site slot top wrap wrapper".split())
#: Longest run of slots that can be one repeated group.
GROUP = 4
#: Different pages that must agree before a text that never changes counts as part of the template.
AGREEING = 5


@lru_cache(10_000)
def signs_of(name: str) -> set[str]:
    """The words of a class, id or role that mark page furniture."""
    words = set(re.findall("[a-z]+", re.sub("([a-z])([A-Z])", r"\1 \2", name).lower()))
    return words & SIGNS if words <= SIGNS | PLAIN else set()


def blocks(page: str) -> list[tuple[str, str, int]]:
    """Text blocks of a page in order: slot, text with single spaces, and how many of its characters are links."""
    found, path, text, links = [], [], [], 0
    at, in_link = 0, False

    def end_block():
        nonlocal text, links
        joined = " ".join(html.unescape("".join(text)).split())
        if joined:
            # Blocks that are mostly links have slots of their own, so menus do not run into text.
            found.append(("/".join(path) + "/a" * (2 * links > len(joined)), joined, links))
        text, links = [], 0

    while at < len(page):
        token = TOKEN.search(page, at)
        piece = page[at:token.start()] if token else page[at:]
        text.append(piece)
        links += len(piece) * in_link
        if not token:
            break
        at = token.end()
        closing, name, attributes = token.group(1), (token.group(2) or "").lower(), token.group(3) or ""
        if not name:
            continue
        if name in INLINE or name == "br":
            in_link = not closing if name == "a" else in_link
            text.append(" " if name in ("br", "td", "th") else "")
        elif name in RAW and not closing:
            close = re.compile(f"</{re.escape(name)}", re.I).search(page, at)
            at = page.find(">", close.end()) + 1 or len(page) if close else len(page)
        elif closing:
            end_block()
            opened = [p.split(".")[0] for p in path]
            if name in opened:
                del path[len(opened) - 1 - opened[::-1].index(name):]
        else:
            end_block()
            in_link = False
            if name in SINGLE and path and path[-1].split(".")[0] == name:
                path.pop()
            if name not in VOID:
                names = (value for a in ATTRIBUTE.findall(attributes) for value in (a[1] or a[2]).split())
                signs = set().union(*(signs_of(value) for value in names))
                path.append(".".join([name, *sorted(signs)]))
    end_block()
    return found


def groups(slots: list[str]) -> list[list]:
    """A stream as [slots, first block, repeats]: runs of the same few slots become one group."""
    result, at = [], 0
    while at < len(slots):
        best = 1, 1
        for size in range(1, GROUP + 1):
            unit, times = slots[at:at + size], 1
            while len(unit) == size and slots[at + times * size:at + (times + 1) * size] == unit:
                times += 1
            if times > 1 and size * times > best[0] * best[1]:
                best = size, times
        result.append([tuple(slots[at:at + best[0]]), at, best[1]])
        at += best[0] * best[1]
    return result


def digest(text: str) -> str:
    return blake2b(text.encode("utf-8", "surrogatepass"), digest_size=8).hexdigest()


def looks(page: str) -> list[dict]:
    """The wrapper of a single page: its groups, with what their texts look like.

    ``pages`` tells different pages apart by their text without furniture, so copies of a page count once.
    """
    found, result = blocks(page), []
    pages = [digest("\n".join(text for slot, text, _ in found if not is_furniture(slot)))]
    for slots, first, repeats in groups([slot for slot, _, _ in found]):
        texts = found[first:first + len(slots) * repeats]
        same = digest(texts[0][1]) if len(texts) == 1 else None
        result.append({"slots": list(slots), "repeated": repeats > 1, "optional": False, "pages": pages, "same": same,
                       "chars": sum(len(t) for _, t, _ in texts), "links": sum(n for _, _, n in texts)})
    return result


def aligned(one: list[dict], other: list[dict]) -> list[tuple[int | None, int | None]]:
    """Pairs of matching groups in order; a group without a partner is paired with None."""
    pairs, a, b = [], 0, 0
    keys = [[tuple(g["slots"]) for g in w] for w in (one, other)]
    for i, j, size in SequenceMatcher(None, *keys, autojunk=False).get_matching_blocks():
        pairs += [(k, None) for k in range(a, i)] + [(None, k) for k in range(b, j)] + [(i + k, j + k) for k in range(size)]
        a, b = i + size, j + size
    return pairs


def merged(one: list[dict], other: list[dict]) -> list[dict]:
    """The wrapper that fits all pages of both."""
    result = []
    for i, j in aligned(one, other):
        if i is None or j is None:
            result.append((one[i] if j is None else other[j]) | {"optional": True})
        else:
            a, b = one[i], other[j]
            result.append(a | {n: a[n] or b[n] for n in ("repeated", "optional")}
                          | {"same": a["same"] if a["same"] == b["same"] else None}
                          | {"pages": sorted({*a["pages"], *b["pages"]})[:AGREEING]}
                          | {n: a[n] + b[n] for n in ("chars", "links")})
    return result


def expression(wrapper: list[dict]) -> str:
    """The wrapper in the usual notation, for people to read."""
    marks = {(True, True): "*", (True, False): "+", (False, True): "?", (False, False): ""}
    return " ".join(f"({' '.join(g['slots'])})" + marks[g["repeated"], g["optional"]] for g in wrapper)


@lru_cache(10_000)
def is_furniture(slot: str) -> bool:
    """Whether an element around the block is page furniture; an article's own header is not."""
    for depth, element in enumerate(parts := slot.split("/")):
        name, *signs = element.split(".")
        if name in FURNITURE or signs and name not in ("html", "body", "main"):
            return True
        if name == "header" and not any(p.split(".")[0] == "article" for p in parts[:depth]):
            return True
    return False


def chosen(page: list[dict], wrapper: list[dict]) -> list[bool]:
    """Which groups of a page hold the article. An article element counts only for the pages that have one."""
    plain = [not any(map(is_furniture, g["slots"])) for g in page]
    inside = [p and any(re.search(r"(^|/)(article|main)(/|$)", s) for s in g["slots"]) for p, g in zip(plain, page)]
    if any(inside):
        return inside
    # Without an article element, lists of links and texts that never change belong to the template.
    partner = {i: wrapper[j] for i, j in aligned(page, wrapper) if i is not None and j is not None}
    fixed = [i in partner and partner[i]["same"] and len(partner[i]["pages"]) >= AGREEING for i in range(len(page))]
    return [p and not any(s.endswith("/a") for s in g["slots"]) and not f for p, g, f in zip(plain, page, fixed)]


def main_text(page: str, wrapper: list[dict]) -> str:
    """The article of one page, read through its host's wrapper; blocks are joined by line feeds."""
    found, texts = blocks(page), []
    for keep, (slots, first, repeats) in zip(chosen(looks(page), wrapper), groups([slot for slot, _, _ in found])):
        if keep:
            texts += [text for _, text, _ in found[first:first + len(slots) * repeats]]
    return "\n".join(texts)


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """``host, wrapper`` (JSON): one wrapper for each host, inferred from all of its pages.

    Each task first merges its own pages, then the wrappers of a host are merged in two steps, so that a host with
    very many pages is no burden to one task.
    """
    schema = "host string, part int, wrapper string"

    def add(wrappers: dict, key, wrapper: list[dict]) -> None:
        wrappers[key] = merged(wrappers[key], wrapper) if key in wrappers else wrapper

    def rows(wrappers: dict) -> pa.Table:
        return pa.table({"host": pa.array([h for h, _ in wrappers], pa.string()),
                         "part": pa.array([p for _, p in wrappers], pa.int32()),
                         "wrapper": pa.array(map(json.dumps, wrappers.values()), pa.string())})

    def read(batches):
        wrappers: dict = {}
        for batch in batches:
            for host, part, page in zip(*(batch.column(c).to_pylist() for c in ("host", "part", "html"))):
                add(wrappers, (host, part), looks(page or ""))
        yield from rows(wrappers).to_batches()

    def merge(table):
        wrappers: dict = {}
        for host, wrapper in sorted(zip(table.column("host").to_pylist(), table.column("wrapper").to_pylist()), key=lambda r: r[1]):
            add(wrappers, (host, 0), json.loads(wrapper))
        return rows(wrappers)

    return (pages.select("host", F.pmod(F.hash("html"), F.lit(16)).alias("part"), "html").mapInArrow(read, schema)
            .groupBy("host", "part").applyInArrow(merge, schema).groupBy("host").applyInArrow(merge, schema).select("host", "wrapper"))


def extract_articles(pages: DataFrame) -> DataFrame:
    """Extract the main text of every page.

    Returns one row per input row: ``page_id``, ``url`` and ``text``. Menus, headers, footers, sidebars, notices,
    adverts, forms, scripts, styles, markup and reader comments are left out. White space inside a block becomes one
    space, and blocks are joined by one line feed. A null or empty page has an empty text; pages without a readable
    host share one wrapper. Repeated rows stay repeated, and other columns are ignored.
    """
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[a-zA-Z][\w+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    hosted = pages.select("page_id", "url", host.alias("host"), "html")
    wrappers = stored(infer_wrappers(hosted), "wrappers")

    def extract(batches):
        known: dict = {}
        for batch in batches:
            texts = []
            for page, wrapper in zip(batch.column("html").to_pylist(), batch.column("wrapper").to_pylist()):
                if wrapper not in known:
                    known.clear() if len(known) > 1000 else None
                    known[wrapper] = json.loads(wrapper)
                texts.append(main_text(page or "", known[wrapper]))
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())],
                                             ["page_id", "url", "text"])

    return (hosted.join(broadcast_if_small(wrappers, F.octet_length("wrapper") + 100), "host")
            .select(F.col("page_id").cast("long"), "url", "html", "wrapper")
            .mapInArrow(extract, "page_id long, url string, text string"))
