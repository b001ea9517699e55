"""Extract the main text of web pages with site style trees.

The pages of one host are merged into a tree of styles: a branch is a chain of
elements with their classes, such as ``body > div.side > p``. Menus and notices
fill their branch with the same few texts on every page, articles fill theirs
with ever new ones. The entropy of a branch's texts over the pages of the host
is its importance, and branches of low importance are cut out of each page.
Hosts with few pages are judged by the merged tree of all hosts.

A branch also holds texts of both kinds, such as a call to subscribe below the
paragraphs of an article. A text that stands in the same branch on most pages
of its host is therefore cut out by itself.

What elements say about themselves comes first where statistics can't tell.
Adverts and reader comments are ever new, as articles are, so elements named
like them are always cut out. Article and main elements are kept on hosts with
few pages, and judged by the tree like all others elsewhere.
"""

from __future__ import annotations

import html
import re

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.llm.frames import staged

#: Least entropy, as a share of the largest possible, of a branch with content.
LEAST_IMPORTANCE = 0.5
#: Pages that a host needs for a tree of its own.
LEAST_PAGES = 10
#: Share of the pages with a branch from which on a text of it counts as repeated.
REPEATED = 0.5

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|textarea|select|iframe)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*)((?:[^>=]|=\s*(?:\"[^\"]*\"|'[^']*')?)*+)>|<[!?/][^>]*>", re.S | re.I)
_ATTRIBUTE = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that start and end a block of text.
_BLOCK = set("address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
             "footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol p pre section summary table tbody td "
             "tfoot th thead title tr ul".split())
#: Elements, classes, ids and roles that never hold main text.
_NOISE_ELEMENTS = set("head nav aside footer form button dialog menu".split())
_NOISE_NAMES = re.compile(
    r"(?:(?:site|main)-)?(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|side-?bar|nav\w*|menu|breadcrumbs?|footer|comments?|"
    r"notices?|cookies?|consent|newsletter|subscribe|login|popup|modal|share|sharing|social|related|search|"
    r"complementary|contentinfo)(?:-(?:ads?|area|banner|bar|box|buttons?|form|item|links?|list|menu|posts?|share|slot|widget))*",
    re.I)
#: Parts of class names, split at hyphens, underscores and capitals, that tell the same if they come first or last.
_NOISE_PARTS = re.compile(r"ads?|advert\w*|banner|sponsor\w*|promo\w*|sidebar|nav|navbar|navigation|menu|breadcrumbs?|footer|"
                          r"comments?|notices?|cookies?|consent|newsletter|subscribe|signup|login|popup|modal|share|sharing")
#: Parts that make a name one of the layout, as in ``has-sidebar`` or ``comments-open``.
_LAYOUT_PARTS = set("has no not with without open closed enabled disabled content layout".split())
#: Parts that tell the header of a site from that of an article.
_OF_SITE = set("site top global main masthead".split())
#: Elements that such names are judged on; headings and paragraphs may be named after their subject.
_CONTAINERS = set("div section ul ol dl table header span figure fieldset details".split())
_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
#: Elements that hold the article whatever their names say: ``<body class="sidebar">`` tells of a layout.
_NEVER_NOISE = {"html", "body", "main", "article"}
#: Elements that a head can hold; any other one ends it, as ``</head>`` may be left out.
_OF_HEAD = set("head title base link meta script style noscript template".split())
#: Elements closed by the start of another one of the same kind.
_SELF_CLOSING = {"p": {"p"}, "li": {"li"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
                 "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option"}}


def is_noise_class(name: str) -> bool:
    """Whether a class name such as ``reader-comments`` or ``siteHeader`` tells of something other than main text."""
    parts = [part.lower() for part in _PART.findall(name)]
    if len(parts) < 2 or _LAYOUT_PARTS.intersection(parts):
        return False
    return bool(_NOISE_PARTS.fullmatch(parts[0]) or _NOISE_PARTS.fullmatch(parts[-1])
                or "header" in parts and _OF_SITE.intersection(parts))


def page_blocks(page: str | None) -> list[tuple[str, int, str]]:
    """(branch, verdict, text) of the blocks of a page, in order.

    The verdict is 1 inside an article or main element, -1 inside elements
    that never hold main text, and 0 elsewhere.
    """
    page = page or ""
    blocks: list[tuple[str, int, str]] = []
    stack: list[tuple[str, str, int]] = [("", "", 0)]
    pieces: list[str] = []

    def leave_head() -> None:
        depth = next((i for i, (tag, _, _) in enumerate(stack) if tag == "head"), 0)
        if depth:
            flush()
            del stack[depth:]

    def only_a_form() -> bool:
        """Whether nothing but a form around the whole page speaks against the place."""
        top = len(stack) - 1
        while stack[top - 1][2] < 0:
            top -= 1
        return stack[top][0] == "form"

    def flush() -> None:
        text = " ".join("".join(pieces).split())
        pieces.clear()
        if text:
            styles = [style for tag, style, _ in stack if tag in _BLOCK]
            blocks.append((">".join(styles), stack[-1][2], text))

    at = 0
    for token in _TOKEN.finditer(page):
        if token.start() > at:
            if stack[-1][0] == "head" and not page[at:token.start()].isspace():
                leave_head()
            pieces.append(html.unescape(page[at:token.start()]))
        at = token.end()
        tag = (token[3] or "").lower()
        if not tag:
            continue
        if tag in _BLOCK:
            flush()
        elif tag == "br":
            pieces.append(" ")
        if token[2]:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == tag), 0)
            if depth and (tag in _BLOCK or not any(x[0] in _BLOCK for x in stack[depth:])):
                del stack[depth:]
        elif tag not in _VOID and not token[4].endswith("/"):
            if tag not in _OF_HEAD:
                leave_head()
            closed = _SELF_CLOSING.get(tag)
            if closed:
                for i in range(len(stack) - 1, 0, -1):
                    if stack[i][0] in closed:
                        del stack[i:]
                        break
                    if stack[i][0] in _BLOCK:
                        break
            verdict = stack[-1][2]
            attributes = [(a[1].lower(), next(filter(None, a.groups()[1:]), "")) for a in _ATTRIBUTE.finditer(token[4])]
            names = [value for _, value in attributes]
            classes = [name for kind, value in attributes if kind == "class" for name in value.split()]
            if tag == "main" or tag == "article" and (verdict >= 0 or only_a_form()):
                verdict = 1
            elif verdict >= 0 and tag not in _NEVER_NOISE:
                if tag in _NOISE_ELEMENTS or tag == "header" and verdict == 0 or any(
                        _NOISE_NAMES.fullmatch(name) for text in names for name in text.split()) or (
                        tag in _CONTAINERS and any(map(is_noise_class, classes))):
                    verdict = -1
                elif "main" in names:
                    verdict = 1
            # Names with numbers, as in ``postid-7``, belong to one page and not to a style.
            style = sorted(name for name in set(classes) if not any(map(str.isdigit, name)))
            stack.append((tag, ".".join([tag, *style]), verdict))
    if stack[-1][0] == "head" and page[at:].strip():
        leave_head()
    pieces.append(html.unescape(page[at:]))
    flush()
    return blocks


def _number(text: str) -> int:
    """A signed 64-bit number that stands for a text."""
    return int.from_bytes(xxhash.xxh64_digest(text.encode("utf-8", "replace")), "big", signed=True)


def _contents(column: Column) -> Column:
    """The texts of a page by branch: all of a branch as one (``whole``), and each by itself."""
    kind = pa.struct([("page", pa.int64()), ("texts", pa.list_(pa.struct([
        ("branch", pa.string()), ("inside", pa.bool_()), ("whole", pa.bool_()), ("text", pa.int64())])))])

    @F.arrow_udf("struct<page: long, texts: array<struct<branch: string, inside: boolean, whole: boolean, text: long>>>")
    def of(pages: pa.Array) -> pa.Array:
        rows = []
        for page in pages.to_pylist():
            own: dict[str, list[str]] = {}
            inside: dict[str, bool] = {}
            for branch, verdict, text in page_blocks(page):
                if verdict >= 0:
                    own.setdefault(branch, []).append(text)
                    inside[branch] = inside.get(branch, False) or verdict > 0
            texts = [(branch, inside[branch], whole, number) for branch, found in own.items()
                     for whole, numbers in ((True, [_number("\n".join(found))]), (False, sorted(set(map(_number, found)))))
                     for number in numbers]
            rows.append({"page": _number("\n".join(text for found in own.values() for text in found)),
                         "texts": [dict(zip(("branch", "inside", "whole", "text"), text)) for text in texts]})
        return pa.array(rows, kind)

    return of(column)


def unimportant_parts(pages: DataFrame, least_importance: float = LEAST_IMPORTANCE, least_pages: int = LEAST_PAGES,
                      repeated: float = REPEATED) -> DataFrame:
    """What to cut out: one row (host, branches, texts) per host that has any.

    ``pages`` has columns host and html; ``texts`` are numbers of texts with
    their branches. Pages that differ in nothing but adverts and menus are
    copies and say nothing about their branches, so they count once.
    """
    found = pages.select("host", _contents(F.col("html")).alias("c")).select(
        "host", "c.page", F.explode("c.texts").alias("t")).select("host", "page", "t.*").distinct()
    texts = staged(found.groupBy("host", "branch", "whole", "text").agg(
        F.count("*").alias("n"), F.max("inside").alias("inside")), "style-tree")
    whole = texts.filter("whole")

    def importance(rows: DataFrame, *keys: str) -> DataFrame:
        total = rows.groupBy(*keys).agg(F.sum("n").alias("pages"), F.sum(F.col("n") * F.log2("n")).alias("weighted"),
                                        F.max("inside").alias("inside"))
        entropy = F.log2("pages") - F.col("weighted") / F.col("pages")
        return total.select(*keys, "pages", "inside", F.when(F.col("pages") > 1, entropy / F.log2("pages")).otherwise(1.0)
                            .alias("importance"))

    own = staged(importance(whole, "host", "branch"), "style-tree-branches")
    every = importance(whole.filter("not inside").groupBy("branch", "text").agg(
        F.sum("n").alias("n"), F.max("inside").alias("inside")), "branch").select(
        "branch", F.col("importance").alias("everywhere"))
    judged = own.join(every, "branch", "left").withColumn(
        "importance", F.when(F.col("pages") >= least_pages, F.col("importance"))
        .when(F.col("inside"), 1.0).otherwise(F.col("everywhere")))
    branches = judged.filter(F.col("importance") < least_importance).groupBy("host").agg(
        F.collect_set("branch").alias("branches"))
    # Fewer pages than this can't be the share of any branch that is judged.
    often = texts.filter(~F.col("whole") & (F.col("n") >= repeated * least_pages)).select("host", "branch", "text", "n")
    same = often.join(own.filter(F.col("pages") >= least_pages), ["host", "branch"]).filter(
        F.col("n") >= repeated * F.col("pages"))
    return branches.join(same.groupBy("host").agg(F.collect_set(F.struct("branch", "text")).alias("texts")), "host", "full")


def _main_text(column: str, cut_branches: str, cut_texts: str) -> Column:
    @F.arrow_udf("string")
    def of(pages: pa.Array, branches: pa.Array, texts: pa.Array) -> pa.Array:
        rows = []
        for page, cut, same in zip(pages.to_pylist(), branches.to_pylist(), texts.to_pylist()):
            cut, same = set(cut or ()), {(x["branch"], x["text"]) for x in same or ()}
            rows.append("\n".join(text for branch, verdict, text in page_blocks(page) if verdict >= 0 and branch not in cut
                                  and not (same and (branch, _number(text)) in same)))
        return pa.array(rows, pa.string())

    return of(column, cut_branches, cut_texts)


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """The main text of every page: its blocks in page order, joined by line feeds.

    One row per input row: the id, the url and ``text``. White space within a
    block becomes one blank, character references are decoded. Null and empty
    pages give an empty text. Pages with null or odd urls share one host.
    Other columns are ignored.
    """
    host = F.coalesce(F.lower(F.regexp_extract(F.col(url_col), r"^(?:[a-zA-Z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)", 1)),
                      F.lit(""))
    rows = pages.select(F.col(id_col), F.col(url_col), F.col(html_col).alias("html"), host.alias("host"))
    # Mostly small, and then broadcast by its size.
    cut = staged(unimportant_parts(rows.select("host", "html")), "style-tree-cut")
    return rows.join(cut, "host", "left").select(id_col, url_col, _main_text("html", "branches", "texts").alias("text"))
