"""The main text of web pages from the template that pages of a host share.

Pages of one host are filled into the same template, so its tokens occur equally
often on each page. Markup elements, named by their place and class, and blocks of
text are grouped into classes with the same vector of occurrences over the host's
pages; the vector is kept as an exclusive-or of hashes, which pages can be added to
in any order. Text that nearly all pages of a host have in the same place belongs to
the template, too, and a part that holds nothing else is no page's own. The elements
of the class that is on most pages, once each, nest into the template, and text
belongs to the slot of its innermost template element. Over all pages of the host,
each slot's text and the part of it in links tell its role.
"""

from __future__ import annotations

import functools
import html
import re
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtable.llm.tables import stored

TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|svg|iframe)\b.*?(?:</\1\s*>|\Z)|<(/?)([a-zA-Z][a-zA-Z0-9]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?][^>]*>", re.S | re.I)
UNFINISHED = re.compile("<[a-zA-Z/!?]")  # the start of a tag, where no end follows
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "label", "mark", "q", "s",
          "samp", "small", "span", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
# Elements that an opening tag of the same kind closes.
REPEATED = {"p", "li", "dt", "dd", "tr", "td", "th", "option"}
PARAGRAPHS = {"p", "li", "dt", "dd", "tr", "td", "th", "h1", "h2", "h3", "h4", "h5", "h6", "pre", "blockquote"}
ASIDE_ELEMENTS = {"head", "title", "nav", "header", "footer", "aside", "form", "button", "select", "menu", "dialog"}
# Elements whose names describe the page or the article, and not a part beside it.
WHOLE_ELEMENTS = {"html", "body", "main", "article"}
ASIDE_NAMES = re.compile(r"(?:^|[\s_-])(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|menu|nav\w*|navigation|breadcrumbs?|header|masthead|footer|sidebar|"
                         r"comments?|disqus|replies|respond|related|recommended|share|sharing|social|cookies?|consent|notice|popup|modal|newsletter|"
                         r"subscribe|login|search|widget|complementary|contentinfo|pagination|pager|tags?)(?:$|[\s_-])", re.I)


SHARES = 200  # no task gets many more than this part of all pages because they are of one host
Block = tuple[tuple[str, ...], str, int, int]


def blocks(page: str) -> Iterator[Block]:
    """The text blocks of a page in order: path of open elements, text, characters in links, number of the part that holds it.

    A part is what an element holds itself or in plain paragraphs, list items and the like.
    """
    path: list[str] = []
    opened: list[int] = []  # where each element of the path starts
    text, linked, at = [], 0, 0

    def flush() -> Iterator[Block]:
        nonlocal text, linked
        whole = " ".join(html.unescape("".join(text)).split())
        if whole:
            part = next((n for x, n in zip(reversed(path), reversed(opened)) if x not in PARAGRAPHS and x.split(".")[0] not in INLINE), -1)
            yield tuple(x for x in path if x.split(".")[0] not in INLINE), whole, linked, part
        text, linked = [], 0

    for token in TOKEN.finditer(page):
        text.append(page[at:token.start()])
        linked += (token.start() - at) * any(x.split(".")[0] == "a" for x in path[-3:])
        at, name = token.end(), (token[3] or "").lower()
        if not name:
            continue
        if name not in INLINE:
            yield from flush()
        if token[2]:
            for i in range(len(path) - 1, -1, -1):
                if path[i].split(".")[0] == name:
                    del path[i:], opened[i:]
                    break
        elif name not in VOID:
            if name not in INLINE:
                while path and path[-1].split(".")[0] in INLINE:  # inline elements left open end with their block
                    path.pop()
                    opened.pop()
            if name in REPEATED and path and path[-1].split(".")[0] == name:
                path.pop()
                opened.pop()
            named = " ".join(filter(None, (a or b or c for a, b, c in NAMED.findall(token[4])))) if token[4] else ""
            path.append(f"{name}.{named}" if named else name)
            opened.append(token.start())
    cut = UNFINISHED.search(page, max(at, page.rfind(">") + 1))
    text.append(page[at:cut.start() if cut else len(page)])
    yield from flush()


@functools.lru_cache(100_000)
def role(element: str) -> str:
    """"aside" for an element that never holds main text, "named" for one whose name hints at that, else ""."""
    name, _, named = element.partition(".")
    if name in ASIDE_ELEMENTS:
        return "aside"
    return "named" if named and name not in WHOLE_ELEMENTS and ASIDE_NAMES.search(named) else ""


def named_parts(found: list[Block]) -> tuple[dict[str, int], int]:
    """The characters of text in each element whose name hints at a part beside the article, and in the whole page."""
    parts, total = defaultdict(int), 0
    for path, text, *_ in found:
        roles = [role(x) for x in path]
        if "aside" not in roles:
            total += len(text)
            for i, kind in enumerate(roles):
                if kind:
                    parts["/".join(path[:i + 1])] += len(text)
    return parts, total


def text_token(path: tuple[str, ...], text: str) -> str:
    """A block of text in its place, as short as a hash; no element's name starts like it."""
    return "#" + xxhash.xxh64_hexdigest("/".join(path) + "\n" + text)


def own_text(found: list[Block]) -> int:
    """A hash of the text outside parts that elements or names tell apart, equal for copies of an article."""
    plain = [text for path, text, *_ in found if not any(map(role, path))]
    return xxhash.xxh64_intdigest("\n".join(plain or [text for _, text, *_ in found])) >> 1


def occurrences(pages: DataFrame) -> DataFrame:
    """Per host and element or block of text: the hash of its occurrence vector, its pages, and the text and link characters right in it.

    For elements with a telling name also all text in them (``held``), and that of the pages they are on (``beside``).
    ``low`` and ``high`` are equal if all these pages are copies of one article.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total: dict = defaultdict(lambda: [0] * 7 + [2 ** 63 - 1, 0])
            for host, page_id, page in zip(*(c.to_pylist() for c in batch.columns)):
                found: dict = defaultdict(lambda: [0, 0, 0])
                before: tuple[str, ...] = ()
                parsed = list(blocks(page or ""))
                parts, whole = named_parts(parsed)
                own_hash = own_text(parsed)
                for path, text, linked, _ in parsed:
                    found[text_token(path, text)][0] += 1
                    same = next((i for i, (a, b) in enumerate(zip(path, before)) if a != b), min(len(path), len(before)))
                    for i in range(same, len(path)):
                        found["/".join(path[:i + 1])][0] += 1
                    own = found["/".join(path)]
                    own[1] += len(text)
                    own[2] += linked
                    before = path
                for element, (times, size, linked) in found.items():
                    row = total[host, element]
                    row[0] ^= xxhash.xxh64_intdigest(f"{page_id} {times}") >> 1
                    row[1] += 1
                    row[2] += times == 1
                    row[3] += size
                    row[4] += linked
                    if element in parts:
                        row[5] += parts[element]
                        row[6] += whole
                    row[7], row[8] = min(row[7], own_hash), max(row[8], own_hash)
            rows = [(*key, *row) for key, row in total.items()]
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[i] for r in rows], pa.string() if i < 2 else pa.int64()) for i in range(11)],
                ["host", "element", "vector", "pages", "once", "size", "linked", "held", "beside", "low", "high"])

    return (pages.select("host", "page_id", "html").mapInArrow(
        run, "host string, element string, vector long, pages long, once long, size long, linked long, held long, beside long, low long, high long")
        .groupBy("host", "element").agg(F.bit_xor("vector").alias("vector"), F.min("low").alias("low"), F.max("high").alias("high"),
                                        *(F.sum(c).alias(c) for c in ("pages", "once", "size", "linked", "held", "beside"))))


def templates(found: DataFrame) -> DataFrame:
    """Per host the elements and texts of its template, those whose slots are mostly links, and the named ones that hold the smaller part of the text."""
    # A class is valid if its elements are on most of the pages that have any, once each; it needs two pages to show.
    # Text must be on nearly all of at least three pages, so that versions of one article don't take each other away.
    is_text = F.col("element").startswith("#")
    classes = found.filter("pages >= 2").groupBy("host", "vector", is_text.alias("is_text")).agg(F.max("pages").alias("pages"), F.min(F.col("once") / F.col("pages")).alias("once"),
                                                  F.min("low").alias("low"), F.max("high").alias("high"),
                                                  F.collect_list(F.struct("element", "size", "linked", "held", "beside")).alias("elements"))
    most = classes.groupBy("host").agg(F.max("pages").alias("most"))
    valid = (F.col("pages") >= 2) & (2 * F.col("pages") >= F.col("most")) & (F.col("once") > 0.9)
    valid &= ~F.col("is_text") | ((F.col("pages") >= 3) & (10 * F.col("pages") >= 9 * F.col("most")) & (F.col("low") < F.col("high")))
    return (classes.join(most, "host").filter(valid).select("host", F.explode("elements").alias("x"))
            .groupBy("host").agg(F.collect_list("x.element").alias("template"),
                                 F.collect_list(F.when(2 * F.col("x.linked") > F.col("x.size"), F.col("x.element"))).alias("menus"),
                                 F.collect_list(F.when(2 * F.col("x.held") < F.col("x.beside"), F.col("x.element"))).alias("sides")))


def main_text(pages: DataFrame) -> DataFrame:
    """page_id, url and the text of the article, with its length in characters.

    Takes page_id, url and html. Text in menus, headers, footers, adverts,
    forms, comments and the like is left out, by the element that holds it or
    because its slot holds mostly links all over the host, and so are parts whose
    whole text nearly all pages of the host repeat. A class, id or role
    that hints at such a part counts only where the element holds less than half
    of the text, on all pages of the host if it belongs to their template and
    else on its page; "no-sidebar" or "tag-x" may name the article. If a page
    has an article or main element outside these, only text in such elements
    counts. Character references are decoded, white space within a block becomes
    one space, and blocks are joined by one space. A page without html has an
    empty text; pages without a url form one host.
    """
    placed = pages.select("page_id", "url", "html", F.coalesce(F.lower(F.regexp_extract("url", r"^[a-zA-Z][\w+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1)), F.lit("")).alias("host"))
    known = templates(stored(occurrences(placed), "occurrences"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for page, template, menus, sides in zip(*(c.to_pylist() for c in batch.columns[2:])):
                template, menus, sides, kept, inner = set(template or ()), set(menus or ()), set(sides or ()), [], []
                parsed = list(blocks(page or ""))
                parts, whole = named_parts(parsed)
                sides |= {x for x, size in parts.items() if x not in template and 2 * size < whole}
                own = {part for path, text, _, part in parsed if text_token(path, text) not in template}
                for path, text, _, part in parsed:
                    roles = [role(x) for x in path]
                    if part not in own or "aside" in roles or any(kind and "/".join(path[:i + 1]) in sides for i, kind in enumerate(roles)):
                        continue
                    slot = next((s for i in range(len(path), 0, -1) if (s := "/".join(path[:i])) in template), "")
                    article = any(x.split(".")[0] in ("article", "main") for x in path)
                    if slot not in menus or article:
                        (inner if article else kept).append(text)
                texts.append(" ".join(inner or kept))
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                                             ["page_id", "url", "text", "n_chars"])

    # Pages of a host that has more than its share are dealt over parts, each with a copy of the host's template.
    share = placed.count() / SHARES
    busy = F.broadcast(placed.groupBy("host").count().filter(F.col("count") > share)  # fewer than SHARES hosts
                       .select("host", F.ceil(F.col("count") / max(share, 1e-9)).cast("int").alias("parts")))
    parts = F.coalesce("parts", F.lit(1))
    dealt = placed.join(busy, "host", "left").withColumn("part", F.pmod(F.xxhash64("page_id", "url"), parts).cast("int"))
    copies = known.join(busy, "host", "left").withColumn("part", F.explode(F.sequence(F.lit(0), parts - 1))).drop("parts")
    return (dealt.join(copies, ["host", "part"], "left").select("page_id", "url", "html", "template", "menus", "sides")
            .mapInArrow(run, "page_id long, url string, text string, n_chars long"))
