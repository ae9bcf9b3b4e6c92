"""The main text of web pages, found with one wrapper for the pages of each host.

A wrapper is the pattern that the pages of a host share: a tree of elements in which each one is
fixed, optional or repeated, and its text fixed or a slot that every page fills anew. It has no
alternatives (it is union-free), so elements align by their path of tags and classes. That makes the
inference a sum: each page adds its paths and texts, and Spark merges them by host, without any task
seeing all pages of a large host. The wrapper tells which part of its pages is the article and which
text in it is fixed; each page is then read by it, without what is marked as something else.
"""

from __future__ import annotations

import hashlib
import html
import re
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitflow.llm.tables import saved, small_side, text_groups

_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"<]*"|'[^'<]*')*+)[^>]*>"""
    r"""|<[!?/][^>]*>|<[!?/a-zA-Z][^>]*\Z""",
    re.S,
)
_ATTRIBUTE = re.compile(r"""([^\s=>"'/]+)\s*(?:=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")
_WORD = re.compile(r"[a-z]+|[A-Z][a-z]*|[A-Z]+")

#: Text is fixed only if this many pages have it.
FIXED_PAGES = 3
#: Elements nested deeper than this count as content of the last one, as in browsers.
DEPTH = 512
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is no markup.
VERBATIM = frozenset("script style noscript template textarea title iframe svg math".split())
#: Elements inside a line of text; all others start a new block.
INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small "
    "span strong sub sup time tt u var wbr".split()
)
#: Elements that an open element of the same kind can't hold.
SIBLINGS = frozenset("li dt dd tr td th option p".split())
#: Elements, and words in class, id and role, of what surrounds an article.
OTHER_ELEMENTS = frozenset(
    "nav footer aside form button select menu dialog script style noscript template textarea iframe "
    "svg math head title".split()
)
OTHER_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments "
    "consent cookie cookies disqus footer gdpr login menu modal nav navbar navigation newsletter "
    "notice notices pager pagination popup promo promotion recommended related replies reply search "
    "share sharing sidebar signup social sponsor sponsored subscribe subscription toolbar widget".split()
)
#: Elements that are text of an article, so none of them, nor what is in them, holds a whole one.
TEXT_BLOCKS = frozenset(
    "p h1 h2 h3 h4 h5 h6 li ul ol dl dt dd blockquote pre table caption thead tbody tfoot tr td th "
    "figure figcaption address details summary".split()
)
HEADINGS = ("h1", "h2", "h3", "h4", "h5", "h6")
#: Text in these belongs to the article's order, even if all pages of a host have it: "Ingredients".
ORDERED = frozenset({*HEADINGS, *"li dt dd td th caption figcaption".split()})
#: Words that go with those above in the names of other parts: related-articles, leave-a-reply.
COMMON = frozenset(
    "a all and article articles at box by form from in latest leave leaving link links list media more "
    "of on our post posts section stories story the this to top us with you your".split()
)
#: Before one of the words above, these tell of a page's layout or state: no-sidebar, has-comments.
STATES = frozenset("no not non with without has have hide show".split())
#: These hold a title inside an article and a site's name outside.
HEADERS = frozenset({"header", "masthead"})


class _Element:
    """An element of a page: its path, and whether its text belongs to something other than the article.

    named: only its name says that it is something other, which doesn't hold for one with most text.
    anchor: the letters of its id, if only that says so and may instead repeat a heading of the article.
    held: the letters in it, without those of elements that are no article by their kind.
    ordered: whether it is, or lies in, one of ORDERED.
    """

    __slots__ = ("tag", "path", "parent", "other", "named", "anchor", "article", "held", "titled", "ordered")

    def __init__(self, tag: str, attributes: str, parent: _Element | None):
        # Of repeated attributes the first counts.
        found = reversed(_ATTRIBUTE.findall(attributes))
        values = {name.lower(): one or two or three for name, one, two, three in found}
        own = values.get("id", "")
        kinds = f"{values.get('class', '')} {values.get('role', '')}"
        names = f"{kinds} {own}"
        words = [word.lower() for word in _WORD.findall(names)]
        self.tag = tag
        self.parent = parent
        self.article = tag in ("article", "main") or bool(parent and parent.article)
        self.ordered = tag in ORDERED or bool(parent and parent.ordered)
        style = "".join(values.get("style", "").lower().split())
        self.other = tag in OTHER_ELEMENTS or "hidden" in values or "display:none" in style
        self.named = tag not in ("html", "body", "main", "article", *HEADINGS) and (
            _names_other(names, words, OTHER_NAMES)
            or (not self.article and (tag in HEADERS or _names_other(names, words, HEADERS)))
        )
        self.anchor = ""
        if self.named and own and not _names_other(kinds, words, OTHER_NAMES):
            if not {word.lower() for word in _WORD.findall(own)} <= OTHER_NAMES | COMMON:
                self.anchor = _letters(own)
        self.held = 0
        self.titled = False
        step = ".".join([tag, *words])
        self.path = f"{parent.path}/{step}" if parent else step


def _letters(text: str) -> str:
    return "".join(filter(str.isalnum, text.lower()))


def _names_other(names: str, words: list[str], listed: frozenset[str]) -> bool:
    """Whether a name has a listed word that doesn't just tell of a state."""
    if listed.isdisjoint(words):
        return False
    for name in names.split():
        parts = [word.lower() for word in _WORD.findall(name)]
        if not listed.isdisjoint(parts) and STATES.isdisjoint(parts):
            return True
    return False


def _settle(elements: list[_Element]) -> None:
    """Set ``other`` for all elements, given in page order, once the text in each is known.

    An element whose name is that of something other is still part of the article if it has most
    of the page's text and its main heading, or nearly all text.
    """
    for one in reversed(elements):
        if one.parent and not one.other:
            one.parent.held += one.held
    total = elements[0].held
    if any(one.named and 2 * one.held > total for one in elements):
        titles = [one for one in elements if one.tag in HEADINGS and one.held and not one.other]
        title = min(titles, key=lambda one: one.tag, default=None)
        while title:
            title.titled = True
            title = title.parent
    for one in elements:
        if one.named and not (2 * one.held > total and (one.titled or 10 * one.held >= 9 * total)):
            one.other = True
        if one.parent and one.parent.other:
            one.other = True


def _keep_anchored(found: list[tuple[_Element, list[tuple[_Element, str]]]]) -> None:
    """An id that repeats a heading in its element is an anchor, not the name of something other."""
    for inner, pieces in found:
        if inner.tag in HEADINGS:
            heading = _letters(html.unescape("".join(text for _, text in pieces)))
            one = inner.parent
            while one:
                if one.anchor and one.anchor == heading:
                    one.named = False
                one = one.parent


def blocks(page: str) -> Iterator[tuple[_Element, str]]:
    """The blocks of text in page order, each with the element that holds it.

    Unclosed and misplaced tags are read as browsers do: a block ends an open paragraph, and an
    end tag closes what is open inside its element. A tag cut off by the end of the page is dropped.
    """
    stack = [_Element("html", "", None)]
    elements = [stack[0]]
    found: list[tuple[_Element, list[tuple[_Element, str]]]] = []
    parts: list[tuple[_Element, str]] = []
    at = 0

    def flush() -> None:
        nonlocal parts
        if parts:
            found.append((next((one for one in reversed(stack) if one.tag not in INLINE), stack[0]), parts))
            parts = []

    while at < len(page):
        token = _TOKEN.search(page, at)
        text = page[at : token.start() if token else len(page)]
        if text:
            parts.append((stack[-1], text))
            stack[-1].held += len(text.strip())
        if not token:
            break
        at = token.end()
        end, tag = token[1], (token[2] or "").lower()
        if not tag:
            continue
        if tag == "br":
            parts.append((stack[0], " "))
        if tag not in INLINE:
            flush()
        if end:
            if any(one.tag == tag for one in stack[1:]):
                while stack.pop().tag != tag:
                    pass
        elif tag in VERBATIM:
            close = re.compile(rf"</{re.escape(tag)}\b[^>]*>?", re.I).search(page, at)
            at = close.end() if close else len(page)
        elif tag not in VOID:
            if tag not in INLINE:
                open_tags = [one.tag for one in stack]
                over = "p" if "p" in open_tags else tag if tag in SIBLINGS else None
                if over in open_tags and not {"ul", "ol", "table", "dl"} & set(
                    open_tags[len(open_tags) - open_tags[::-1].index(over) :]
                ):
                    while stack.pop().tag != over:
                        pass
            if len(stack) < DEPTH:
                stack.append(_Element(tag, token[3], stack[-1]))
                elements.append(stack[-1])
    flush()
    if any(one.anchor for one in elements):
        _keep_anchored(found)
    _settle(elements)
    for inner, pieces in found:
        # Inside a line, something other is left out of the block around it.
        kept = (text for one, text in pieces if not one.other or one.tag not in INLINE or inner.other)
        text = " ".join(html.unescape("".join(kept)).split())
        if text:
            yield inner, text


def _text_key(path: str, text: str) -> int:
    """A hash of a text and its place, the same in every process."""
    digest = hashlib.blake2b(f"{path}\n{text}".encode(errors="replace"), digest_size=8).digest()
    return int.from_bytes(digest, "big", signed=True)


def page_paths(found: list[tuple[_Element, str]]) -> dict[tuple[str, bool], list[int]]:
    """For each path with text, and whether it is in an article: letters of its own, and elements."""
    sums: dict[tuple[str, bool], list[int]] = defaultdict(lambda: [0, 0])
    seen = set()
    for inner, text in found:
        sums[inner.path, inner.article][0] += len(text)
        one: _Element | None = inner
        while one and one not in seen:
            seen.add(one)
            sums[one.path, one.article][1] += 1
            one = one.parent
    return sums


def _path_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The paths and texts of each page outside of other parts, summed over the rows of a group."""
    names = ["host", "path", "article", "text", "chars", "times", "pages"]
    kinds = [pa.string(), pa.string(), pa.bool_(), *[pa.int64()] * 4]
    for batch, pages in text_groups(batches, "html"):
        sums: dict[tuple, list[int]] = defaultdict(lambda: [0, 0, 0])
        for host, page in zip(batch.column("host").to_pylist(), pages, strict=True):
            found = [(one, text) for one, text in blocks(page.decode(errors="replace")) if not one.other]
            for (path, article), (chars, times) in page_paths(found).items():
                held = sums[host, path, article, None]
                held[0] += chars
                held[1] += times
                held[2] += 1
            for path, article, text in {(o.path, o.article, _text_key(o.path, t)) for o, t in found}:
                sums[host, path, article, text][2] += 1
        columns = zip(*((*key, *held) for key, held in sums.items())) if sums else [[]] * len(names)
        arrays = [pa.array(column, kind) for column, kind in zip(columns, kinds, strict=True)]
        yield pa.RecordBatch.from_arrays(arrays, names)


def _tag(step: str) -> str:
    return step.split(".", 1)[0]


def _shared_steps(one: list[str], other: list[str]) -> list[str]:
    return one[: next((k for k, (a, b) in enumerate(zip(one, other)) if a != b), min(len(one), len(other)))]


def main_root(paths: list[dict]) -> str:
    """The path of the element that holds the article, by the text under each path.

    That is the article or main element with most text if there is one. Else it is the innermost
    container that has nine tenths of all text and the headings of the highest level, and that
    pages don't repeat.
    """
    under: dict[str, int] = defaultdict(int)
    marked = any(row["article"] for row in paths)
    headings: dict[str, list[list[str]]] = defaultdict(list)
    for row in paths:
        if row["article"] == marked:
            steps = row["path"].split("/")
            block = next((k for k, step in enumerate(steps) if _tag(step) in TEXT_BLOCKS), len(steps))
            for size in range(1, (len(steps) if marked else block) + 1):
                under["/".join(steps[:size])] += row["chars"]
            if block < len(steps) and _tag(steps[block]) in HEADINGS:
                headings[_tag(steps[block])].append(steps[:block])
    if marked:
        found = {p: c for p, c in under.items() if _tag(p.rsplit("/", 1)[-1]) in ("article", "main")}
        return min(found, key=lambda path: (-found[path], len(path), path))
    most = max(under.values(), default=0)
    root = max((p for p, c in under.items() if 10 * c >= 9 * most), key=lambda p: (p.count("/"), p), default="")
    steps = root.split("/")
    for holder in headings[min(headings)] if headings else []:
        steps = _shared_steps(steps, holder)
    repeated = {row["path"] for row in paths if 10 * row["times"] > 11 * row["pages"]}
    single = next((k for k in range(len(steps)) if "/".join(steps[: k + 1]) in repeated), len(steps))
    return "/".join(steps[:single])


def wrappers(pages: DataFrame) -> DataFrame:
    """``host``, ``paths`` and ``fixed``: the elements that hold text on the pages of each host.

    pages: host and html. Each path tells whether it lies in an article, how much text it holds, how often
    it occurs and on how many pages: more often than pages means repeated, on fewer pages than
    others means optional. A text is fixed if nine tenths of the pages with its path have it there;
    other text fills slots.
    """
    kind = "host string, path string, article boolean, text long, chars long, times long, pages long"
    sums = (F.sum(name).alias(name) for name in ("chars", "times", "pages"))
    place = ["host", "path", "article"]
    found = saved(
        pages.mapInArrow(_path_rows, kind)
        .groupBy(*place, "text")
        .agg(*sums)
        .where((F.col("text").isNull()) | (F.col("pages") >= FIXED_PAGES)),
        "page-paths",
    )
    paths = found.where("text is null")
    everyone = small_side(paths.select(*place, F.col("pages").alias("all_pages")))
    fixed = (
        found.where("text is not null")
        .join(everyone, place)
        .where("10 * pages >= 9 * all_pages")
        .select("host", "text")
    )
    one = F.struct("path", "article", "chars", "times", "pages").alias("one")
    return (
        paths.select("host", one)
        .unionByName(fixed, allowMissingColumns=True)
        .groupBy("host")
        .agg(F.collect_list("one").alias("paths"), F.collect_list("text").alias("fixed"))
    )


def _root_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        roots = [main_root(paths) for paths in batch.column("paths").to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [batch.column("host"), pa.array(roots, pa.string()), batch.column("fixed")],
            ["site", "root", "fixed"],
        )


def main_text(page: str, root: str | None, fixed: frozenset[int] = frozenset()) -> str:
    """The article's blocks, one on each line. A page that lacks ``root`` is its own wrapper.

    ``fixed`` text before the first or after the last paragraph of the page's own is left out, but
    for headings, list items and table cells. If it is half of the article or more, all of it stays:
    then the pages are copies.
    """
    found = [(one, text) for one, text in blocks(page) if not one.other]
    chosen = [(one, text) for one, text in found if root and f"{one.path}/".startswith(f"{root}/")]
    if not chosen and found:
        own = main_root(
            [
                {"path": path, "article": article, "chars": chars, "times": times, "pages": 1}
                for (path, article), (chars, times) in page_paths(found).items()
            ]
        )
        chosen = [(one, text) for one, text in found if f"{one.path}/".startswith(f"{own}/")]
    texts = [text for _, text in chosen]
    if fixed:
        slots = [_text_key(one.path, text) not in fixed for one, text in chosen]
        own = [k for k, (one, _) in enumerate(chosen) if slots[k] and not one.ordered]
        if own and 2 * sum(len(text) for text, slot in zip(texts, slots) if slot) > sum(map(len, texts)):
            texts = [
                text
                for k, (one, text) in enumerate(chosen)
                if slots[k] or one.ordered or own[0] < k < own[-1]
            ]
    return "\n".join(texts)


def _text_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, pages in text_groups(batches, "html"):
        wrapped = zip(pages, batch.column("root").to_pylist(), batch.column("fixed").to_pylist(), strict=True)
        texts = [main_text(p.decode(errors="replace"), r, frozenset(f or ())) for p, r, f in wrapped]
        yield pa.RecordBatch.from_arrays(
            [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())],
            ["page_id", "url", "text"],
        )


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and ``text`` of each page; other columns are ignored.

    The text is that of the article: character references decoded, white space within a
    block as one space, one block on each line. Paragraphs that the pages of a host share before or
    after their own ones are left out. It is empty for a null or empty page and for one without such text. Pages without a
    url, or with one that names no host, share one wrapper.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[a-zA-Z][\w+.-]*://([^/?#]*)", 1)), F.lit(""))
    pages = pages.select("page_id", "url", "html", host.alias("host"))
    roots = saved(
        wrappers(pages.select("host", "html")).mapInArrow(
            _root_rows, "site string, root string, fixed array<long>"
        ),
        "wrappers",
    )
    return (
        pages.join(small_side(roots, "1 + size(fixed)"), F.col("host") == F.col("site"), "left")
        .select("page_id", "url", "html", "root", "fixed")
        .mapInArrow(_text_rows, "page_id long, url string, text string")
    )
