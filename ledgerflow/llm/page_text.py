"""Extract the main text of web pages by the layout that the pages of a host share.

Every page is read once into blocks of text and the containers that hold them. Menus,
footers, adverts and the like are left out by their tags and names. Each page scores
its containers and votes for the path of the best one: tags with their first class, numbers
removed, as in ``/div.page/article.post``. The path with most votes among a host's pages then says where all of
them have their text, also where a single page would mislead.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from hashlib import md5
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.arrays import slices
from ledgerflow.llm.hot_keys import join_by_frequency
from ledgerflow.llm.tables import corpus_table
from ledgerflow.llm.url_filter import host_of
from ledgerflow.operators.work_tables import written

#: Elements without an end tag.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that never hold main text.
LEFT_OUT = set(
    "aside audio button canvas datalist dialog footer head iframe menu nav noscript object script select style svg template textarea title video".split()
)
#: Elements that may hold the main text of a page.
CONTAINERS = set("article body center div main section td".split())
#: Other elements that begin a new block of text.
BLOCKS = CONTAINERS | set(
    "address blockquote br caption dd details dl dt fieldset figcaption figure form h1 h2 h3 h4 h5 h6 header hr html"
    " legend li ol p pre summary table tbody tfoot th thead tr ul".split()
)
#: An element that ends when one of the same kind begins, and the elements that shield it.
ENDED_BY_NEXT = {
    "li": ("li", {"ol", "ul"}),
    "dd": ("dd", {"dl"}),
    "dt": ("dd", {"dl"}),
    "td": ("td", {"table"}),
    "th": ("td", {"table"}),
    "tr": ("tr", {"table"}),
}
#: Words in class, id or role that mark what surrounds a text.
SURROUNDING = set(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent contentinfo"
    " cookie cookies dialog disqus footer header login masthead menu modal nav navbar navigation newsletter notice pagination"
    " pager popup promo promotion related search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
#: Words before one of these that only describe the layout, as in has-sidebar.
DESCRIBING = {"has", "no", "with", "without"}
#: Words that mark a heading as the text's own, as in entry-header.
OWN_HEADING = {"article", "content", "entry", "post", "story"}
#: How much more likely the text is in these elements, or in one named so.
LIKELY = {"article": 2.5, "main": 2.0}
LIKELY_NAMES = set("article body content entry main post story text".split())
LIKELY_NAME = 1.25
#: A container without such a sign gives way to an inner one that has its headings and this share of its text.
NEARLY_ALL = 0.9
#: Longer paths are replaced by their digest.
LONGEST_PATH = 400
_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


def _surrounds(names: list[str]) -> bool:
    """Whether one of the class names, ids or roles says that an element is not main text."""
    for name in names:
        words = [w.lower() for w in _WORDS.findall(name)]
        if not words or words[0] in DESCRIBING:
            continue
        if words[-1] == "header" and words[0] in OWN_HEADING:
            continue
        if words[0] in SURROUNDING or words[-1] in SURROUNDING:
            return True
    return False


class PageReader(HTMLParser):
    """Reads one page into ``blocks`` of text and ``containers`` (path, likelihood, first block, end)."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.blocks: list[str] = []
        self.linked: list[int] = []
        self.in_form: list[bool] = []
        self.headings: list[bool] = []
        self.containers: list[list] = []
        self.stack: list[tuple[str, int]] = []
        self.open: Counter[str] = Counter()
        self.path, self.left_out, self.links, self.link_size = [("", -1)], 0, 0, 0
        self.buffer: list[str] = []
        self.feed(html)
        self.close()
        self.end_block()
        while self.stack:
            self.leave()

    def end_block(self) -> None:
        text = " ".join("".join(self.buffer).split())
        if text:
            self.blocks.append(text)
            self.linked.append(min(self.link_size, len(text)))
            self.in_form.append(self.open["form"] > 0)
            self.headings.append(self.open["h1"] > 0)
        self.buffer.clear()
        self.link_size = 0

    def handle_data(self, data: str) -> None:
        if not self.left_out:
            self.buffer.append(data)
            if self.open["a"]:
                self.link_size += len(data)

    def leave(self) -> None:
        """Close the innermost open element."""
        tag, kind = self.stack.pop()
        self.open[tag] -= 1
        if kind == 1:
            self.left_out -= 1
        elif kind == 2:
            self.containers[self.path.pop()[1]][3] = len(self.blocks)

    def close_until(self, tags: set[str], shields: set[str]) -> None:
        """Close the innermost element of ``tags`` with all inside it, unless a shield stands between."""
        if any(self.open[tag] > 0 for tag in tags):
            for place in range(len(self.stack) - 1, -1, -1):
                tag = self.stack[place][0]
                if tag in tags:
                    while len(self.stack) > place:
                        self.leave()
                    return
                if tag in shields:
                    return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self.end_block()
            if tag != "br":
                self.close_until({"p"}, CONTAINERS | {"table", "li", "button"})
        if tag in ENDED_BY_NEXT:
            kind, shields = ENDED_BY_NEXT[tag]
            self.close_until({t for t, (k, _) in ENDED_BY_NEXT.items() if k == kind}, shields)
        if tag in VOID:
            return
        values = dict(attrs)
        classes = (values.get("class") or "").split()
        names = classes + [values[key] for key in ("id", "role") if values.get(key)]
        own = self.open["article"] or self.open["main"]
        kind = 0
        if tag in LEFT_OUT or "hidden" in values or tag == "header" and not own:
            kind = 1
        elif names and tag not in ("html", "body", "main") and _surrounds(names):
            kind = 1
        elif tag in CONTAINERS and not self.left_out:
            kind = 2
            step = "" if tag == "body" else f"/{tag}" + "".join(f".{re.sub('[0-9]+', '#', c)}" for c in classes[:1])
            path = self.path[-1][0] + step
            if len(path) > LONGEST_PATH:
                path = md5(path.encode("utf-8", "replace")).hexdigest()
            named = LIKELY_NAME if any(w.lower() in LIKELY_NAMES for n in names for w in _WORDS.findall(n)) else 1.0
            self.path.append((path, len(self.containers)))
            self.containers.append([path, LIKELY.get(tag, named), len(self.blocks), 0])
        if kind == 1:
            self.end_block()
            self.left_out += 1
        self.open[tag] += 1
        self.stack.append((tag, kind))

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS or tag in LEFT_OUT:
            self.end_block()
            self.close_until({tag}, set())
        else:
            self.close_until({tag}, BLOCKS)


def read_page(html: str | None) -> tuple[list[str], list[tuple[str, int, int]], str | None]:
    """The blocks of a page, its containers as (path, first block, number of blocks), and the best one's path.

    Text outside all containers belongs to the page as a whole, whose path is empty. What
    stands in a form counts only if there is no other text.
    """
    page = PageReader(html or "")
    use = [not inside for inside in page.in_form]
    if not any(use):
        use = [True] * len(use)
    # Text weighs by its length, and links against it.
    place, weight, heading = [0], [0], [0]
    for text, linked, titled, used in zip(page.blocks, page.linked, page.headings, use):
        place.append(place[-1] + used)
        weight.append(weight[-1] + (len(text) - 4 * linked if used else 0))
        heading.append(heading[-1] + (titled and used))
    blocks = [text for text, used in zip(page.blocks, use) if used]
    containers, scores, likelihood = [], defaultdict(float), {}
    sums: dict[str, list[int]] = defaultdict(lambda: [0, 0])
    for path, likely, first, end in [["", 1.0, 0, len(page.blocks)], *page.containers]:
        if place[end] > place[first] and (path or not containers):
            containers.append((path, place[first], place[end] - place[first]))
            scores[path] += (weight[end] - weight[first]) * likely
            likelihood[path] = likely
            sums[path][0] += weight[end] - weight[first]
            sums[path][1] += heading[end] - heading[first]
    if not containers:
        return blocks, containers, None
    best = max(scores, key=scores.get)  # of equal ones the outermost, which was met first
    for path, (size, titles) in sums.items():
        inner = path.startswith(best + "/") and size >= NEARLY_ALL * sums[best][0] and titles == sums[best][1]
        if likelihood[best] == 1.0 and inner:
            best = path
    return blocks, containers, best


_CONTAINER = pa.struct([("path", pa.string()), ("first", pa.int32()), ("size", pa.int32())])


def with_main_text(pages: DataFrame) -> DataFrame:
    """All rows of ``pages`` (url, html, any others) with ``text``, the main text, in place of html.

    The text of a block has single spaces and blocks are joined by one. It is empty if html is
    null, empty or has no text. Pages without a host, and those that lack their host's
    path, take their own best container. An existing ``text`` is replaced. Repeated rows
    are extracted alike, and each of them votes.
    """
    rest = pages.drop("text")
    kept = [name for name in rest.columns if name != "html"]
    added = {"__blocks": "array<string>", "__containers": "array<struct<path: string, first: int, size: int>>", "__own": "string"}
    schema = rest.select(*[F.col(f"`{c}`") for c in kept], *[F.lit(None).cast(k).alias(c) for c, k in added.items()]).schema

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "html"):
            blocks, containers, own = zip(*map(read_page, part.column("html").to_pylist()))
            containers = [[dict(zip(("path", "first", "size"), c)) for c in page] for page in containers]
            columns = [pa.array(blocks, pa.list_(pa.string())), pa.array(containers, pa.list_(_CONTAINER)), pa.array(own, pa.string())]
            yield pa.record_batch([*map(part.column, kept), *columns], [*kept, *added])

    read_pages = written(rest.mapInArrow(read, schema).withColumn("__host", host_of(F.col("url"))), "pages")
    votes = read_pages.groupBy("__host", "__own").agg(F.count("*").alias("n"))
    # Pages without text count as rows of their host but have no vote.
    best = F.max(F.when(F.col("__own").isNotNull(), F.struct("n", "__own")))
    hosts = votes.groupBy("__host").agg(F.sum("n").alias("__pages"), best["__own"].alias("__path"))
    hosts = hosts.withColumn("__path", F.when(F.col("__host") != "", F.col("__path")))
    joined = join_by_frequency(read_pages, written(hosts, "hosts"), "__host", "__pages")
    shared = F.filter("__containers", lambda c: c["path"] == F.col("__path"))
    own = F.filter("__containers", lambda c: c["path"] == F.col("__own"))
    chosen = F.when(F.size(shared) > 0, shared).otherwise(own)
    blocks = F.flatten(F.transform(chosen, lambda c: F.slice("__blocks", c["first"] + 1, c["size"])))
    text = F.coalesce(F.array_join(blocks, " "), F.lit(""))
    return joined.select(*[F.col(f"`{c}`") for c in kept], text.alias("text"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    pages = with_main_text(corpus_table(spark, folder, "pages").select("page_id", "url", "html"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))
