"""Main text of web pages by wrapper induction.

Pages of one host share a few layouts. Some pages of each are aligned by simple tree matching: what stays the
same belongs to the template, what varies is content. The part of the tree that holds most of the varying text is
where the layout keeps its articles. Texts inside of it that most pages of the layout repeat are counted over all of
them and belong to the template too.
"""

from __future__ import annotations

import hashlib
import html as entities
import json
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import groupby

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from innsight.llm.corpus import settled, table

#: Pages of a layout that are aligned to find where its content lies.
SAMPLE_PAGES = 8
#: Pages of a layout from which on its repeated texts are looked for, and the share of pages that has to repeat one.
LEAST_PAGES, TEMPLATE_SHARE = 4, 0.6
#: A layout with more than this part of all pages is joined by several tasks.
LARGE = 1024

TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|svg|iframe)\b.*?(?:</\1\s*>|\Z)"
                   r"|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?/][^>]*>", re.S | re.I)
MARK = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
#: Elements that break the text into blocks.
BLOCKS = set("""address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption
figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol option p pre section summary table tbody
td tfoot th thead title tr ul""".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that are never part of an article.
OUTSIDE = set("head title nav footer aside form button select dialog menu".split())
#: Words in class, id or role that mark what isn't part of an article.
OUTSIDE_MARKS = set("""ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments
consent cookie cookies disqus footer login menu modal nav navbar navigation newsletter notice notices popup promo
promoted related reply replies responses search share sharing sidebar signup social sponsor sponsored subscribe
toolbar widget""".split())
#: Words that go with those in one name, as in site-footer or nav-bar; any other word changes what a name says.
LAYOUT_WORDS = set("""area bar block bottom box container global header inner item items left links list main outer page
panel post right row section site top wrap wrapper""".split())
#: Elements that are never dropped for their class.
NEVER_OUTSIDE = {"html", "body", "main"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6", "dt", "th", "caption"}
#: An opening element ends an open one of these kinds.
ENDS = {"p": {"p"}, "li": {"li"}, "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"tr", "td", "th"},
        "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option"}}


@dataclass
class Node:
    """An element: its label, whether it lies outside of articles, and its texts and children in order."""

    tag: str
    label: str
    outside: bool
    parts: list = field(default_factory=list)


def marks_of(attributes: str) -> set[str]:
    """Words in class, id or role by which an element lies outside of articles.

    A name counts if all of its words do or belong to layout: cookie-notice and site-footer do, no-sidebar,
    has-comments and search-result don't.
    """
    out = set()
    for found in MARK.findall(attributes):
        for name in "".join(found).split():
            words = set(re.split(r"[^a-z]+", re.sub(r"([a-z])([A-Z])", r"\1-\2", name).lower())) - {""}
            if words <= OUTSIDE_MARKS | LAYOUT_WORDS:
                out |= words & OUTSIDE_MARKS
    return out


def parse(page: str) -> Node:
    """Tree of a page; formatting elements are dissolved into their block."""
    root = Node("", "", False)
    path, at = [root], 0

    def close(tags: set[str], barrier: set[str]) -> None:
        for k in range(len(path) - 1, 0, -1):
            if path[k].tag in tags:
                del path[k:]
                return
            if path[k].tag in barrier:
                return

    for m in TOKEN.finditer(page):
        if m.start() > at:
            path[-1].parts.append(page[at:m.start()])
        at = m.end()
        tag = (m.group(3) or "").lower()
        if tag == "br":
            path[-1].parts.append(" ")
        if not tag or tag in VOID and tag != "hr":
            continue
        marks = marks_of(m.group(4)) if "=" in m.group(4) and tag not in NEVER_OUTSIDE else set()
        if tag not in BLOCKS and tag not in OUTSIDE and not marks and not m.group(2):
            continue
        if m.group(2):
            if tag in BLOCKS or tag in OUTSIDE or any(n.tag == tag for n in path):
                close({tag}, {"article", "body", "table"} - {tag} if tag in ENDS else set())
            continue
        if tag in BLOCKS:
            close(ENDS.get(tag, {"p"}), {"ul", "ol", "table", "div", "article", "section", "dl", "select"})
        inside = any(n.tag == "article" for n in path)
        outside = tag in OUTSIDE or bool(marks) or tag == "header" and not inside
        node = Node(tag, ".".join([tag, *sorted(marks)]), outside)
        path[-1].parts.append(node)
        if tag != "hr" and not m.group(4).endswith("/"):
            path.append(node)
        if tag in {"main", "h1"}:
            # What holds the main part or the title of the page isn't outside, whatever its class says.
            for above in path:
                above.outside = above.outside and above.tag in OUTSIDE | {"header"}
    path[-1].parts.append(page[at:])
    return root


def blocks(node: Node) -> list[tuple[str, str]]:
    """(label, text) of an element's blocks in page order, without what lies outside of articles."""
    out, text = [], []

    def flush() -> None:
        line = " ".join(entities.unescape("".join(text)).split())
        if line:
            out.append((label[-1], line))
        text.clear()

    stack, label = [iter(node.parts)], [node.label]
    while stack:
        part = next(stack[-1], None)
        if part is None:
            flush()
            stack.pop()
            label.pop()
        elif isinstance(part, str):
            text.append(part)
        elif not part.outside:
            if part.tag in BLOCKS:
                flush()
            stack.append(iter(part.parts))
            label.append(part.label if part.tag in BLOCKS else label[-1])
    return out


def runs(rows: list[tuple[str, str]]) -> list[list[tuple[str, str]]]:
    """Neighbouring blocks of one kind together: a list or a row of paragraphs belongs to the template as a whole."""
    return [list(run) for _, run in groupby(rows, key=lambda row: row[0])]


def layout_of(root: Node) -> str:
    """The containers of a page down to the fourth level, by which pages of one layout are told from others."""
    found, level = set(), [("", root)]
    for _ in range(4):
        level = [(f"{path}/{p.label}", p) for path, n in level for p in n.parts
                 if isinstance(p, Node) and not p.outside and p.tag in {"html", "body", "main", "div", "section", "article", "table"}]
        found |= {path for path, _ in level}
    return " ".join(sorted(found))


def item_hash(label: str, text: str) -> int:
    """Number that stands for an element's text, or for a layout."""
    return int.from_bytes(hashlib.blake2b(f"{label} {text}".encode("utf-8", "replace"), digest_size=8).digest(), "big", signed=True)


def run_hash(run: list[tuple[str, str]]) -> int:
    return item_hash(run[0][0], "\n".join(text for _, text in run))


@dataclass
class Shape:
    """A tree for matching: like neighbours are one node, and each node has the text right under it."""

    label: str
    path: str
    text: str
    children: list


def shape(nodes: list[Node], path: str = "") -> Shape:
    label = nodes[0].label
    path = f"{path}/{label}"
    text = " ".join(" ".join("".join(p for p in n.parts if isinstance(p, str)).split()) for n in nodes).strip()
    groups: list[list[Node]] = []
    for child in (p for n in nodes for p in n.parts if isinstance(p, Node) and not p.outside):
        if groups and groups[-1][0].label == child.label:
            groups[-1].append(child)
        else:
            groups.append([child])
    merged: dict[str, list[Node]] = {}
    for g in groups:
        merged.setdefault(g[0].label, []).extend(g)
    return Shape(label, path, text, [shape(g, path) for g in merged.values()])


def match(a: Shape, b: Shape) -> tuple[int, list[tuple[Shape, Shape]]]:
    """Simple tree matching: the largest number of node pairs that keeps parents and order, and the pairs."""
    if a.label != b.label:
        return 0, []
    best = [[(0, [])] * (len(b.children) + 1) for _ in range(len(a.children) + 1)]
    for i, x in enumerate(a.children, 1):
        for j, y in enumerate(b.children, 1):
            n, pairs = match(x, y)
            both = best[i - 1][j - 1]
            best[i][j] = max(best[i - 1][j], best[i][j - 1], (both[0] + n, both[1] + pairs), key=lambda v: v[0])
    n, pairs = best[-1][-1]
    return n + 1, [(a, b), *pairs]


def induce(pages: list[str]) -> list[str]:
    """Labels on the way to the content of pages that share a layout.

    The content is the deepest element that holds nearly all text that varies between pages, and at least half
    of all text, as pages that are copies of each other vary little. A single page varies from none, so the way is
    empty.
    """
    trees = [shape([parse(p)]) for p in dict.fromkeys(pages)]
    if len(trees) < 2:
        return []
    varying, whole = Counter(), Counter()
    first = trees[0]

    def texts(s: Shape) -> Iterator[Shape]:
        yield s
        for c in s.children:
            yield from texts(c)

    aligned = [match(first, t)[1] for t in trees[1:]]
    for s in texts(first):
        varying[s.path] += len(s.text)
        whole[s.path] += len(s.text)
    for pairs in aligned:
        for a, b in pairs:
            if a.text == b.text:
                varying[a.path] -= len(a.text) / len(aligned)
            else:
                varying[a.path] += len(b.text)

    def below(own: Counter) -> Counter:
        out = Counter()
        for path, n in own.items():
            steps = path.split("/")
            for k in range(1, len(steps) + 1):
                out["/".join(steps[:k])] += n
        return out

    moving, mass = below(varying), below(whole)
    full = [p for p, n in moving.items() if n >= 0.9 * max(moving.values()) and mass[p] >= 0.5 * max(mass.values())
            and p.rpartition("/")[2].split(".")[0] not in {"p", "li", *HEADINGS}]
    return max(full, key=lambda p: p.count("/"), default="/").split("/")[2:]


def articles(root: Node) -> list[Node]:
    """The outermost article elements of a page, at whatever depth."""
    out, stack = [], [root]
    while stack:
        node = stack.pop()
        if node.tag == "article":
            out.append(node)
        else:
            stack.extend(p for p in reversed(node.parts) if isinstance(p, Node) and not p.outside)
    return out


def extract(root: Node, way: list[str], template: frozenset[int] = frozenset()) -> str:
    """Text of a page's content: the blocks at the end of ``way``, without those in ``template``.

    A page without that element, or with a layout of its own, gives its article elements, or all of it if it has
    none. A heading of the template stays if text follows that doesn't belong to it. Where the template would take
    half of the text or more, the pages are copies, and all text stays.
    """
    found = [root] if way else []
    for label in way:
        found = [p for n in found for p in n.parts if isinstance(p, Node) and p.label == label and not p.outside]
    parts = runs([row for n in found or articles(root) or [root] for row in blocks(n)])
    fixed = [run_hash(run) in template for run in parts]
    sizes = [sum(len(text) for _, text in run) for run in parts]
    if 2 * sum(n for n, f in zip(sizes, fixed) if f) >= sum(sizes):
        fixed = [False] * len(parts)
    out, follows = [], False
    for run, f in zip(reversed(parts), reversed(fixed)):
        if not f or follows and run[0][0].split(".")[0] in HEADINGS:
            out += [text for _, text in reversed(run)]
        follows = not f
    return "\n".join(reversed(out))


def extract_texts(pages: DataFrame) -> DataFrame:
    """Main text of every page: page_id, url, text, n_chars.

    Content is looked for per host and layout. The way to it comes from aligning up to ``SAMPLE_PAGES`` pages, drawn
    by hash; template texts inside of it are counted over all pages. Pages without a host share one. A null or
    empty page has an empty text, repeated rows stay, and other columns are not read.
    """
    hosted = pages.select("page_id", "url", "html", F.coalesce(F.lower(F.regexp_extract(
        "url", r"^(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//([^/?#]*)", 1)), F.lit("")).alias("host"))

    def outlines(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            roots = [parse(page) for page in rows["html"]]
            rows["layout"] = [item_hash(layout_of(root), "") for root in roots]
            rows["items"] = [list({run_hash(run) for run in runs(blocks(root))}) for root in roots]
            yield rows

    outlined = hosted.where("html != ''").select("host", "html").mapInPandas(
        outlines, "host string, html string, layout long, items array<long>")
    place = ["host", "layout"]
    # The item null counts the pages of a layout.
    seen = settled(outlined.select(*place, F.explode(F.array_append("items", F.lit(None))).alias("item"))
                   .groupBy(*place, "item").agg(F.count("*").alias("n")))
    totals = seen.where("item IS NULL").select(*place, F.col("n").alias("pages"))
    templates = (seen.where(F.col("item").isNotNull() & (F.col("n") >= LEAST_PAGES)).join(totals, place)
                 .where(F.col("n") >= TEMPLATE_SHARE * F.col("pages")).groupBy(*place)
                 .agg(F.collect_list("item").alias("template")))

    draw = Window.partitionBy(*place).orderBy(F.xxhash64("html"), "html")
    sample = (outlined.select(*place, "html").withColumn("nth", F.dense_rank().over(draw)).where(F.col("nth") <= SAMPLE_PAGES)
              .groupBy(*place, "nth").agg(F.first("html").alias("html")))

    def ways(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"host": [key[0]], "layout": [key[1]], "way": [induce(rows.sort_values("nth")["html"].tolist())]})

    wrappers = (sample.groupBy(*place).applyInPandas(ways, "host string, layout long, way array<string>")
                .join(templates, place, "left").where("size(way) > 0 OR template IS NOT NULL")
                .groupBy("host").agg(F.to_json(F.collect_list(F.struct("layout", "way", "template"))).alias("wrapper")))
    # At most LARGE hosts have more pages than this; each is joined in parts of about so many.
    part_pages = max(1, (totals.agg(F.sum("pages")).first()[0] or 0) // LARGE)
    large = (totals.groupBy("host").agg(F.sum("pages").alias("pages")).where(F.col("pages") > part_pages)
             .select("host", F.ceil(F.col("pages") / part_pages).cast("int").alias("parts")))
    copied = (wrappers.join(F.broadcast(large), "host", "left")
              .select("host", "wrapper", F.explode(F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1)).alias("part")))

    def texts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known: dict[str, dict] = {}
        for rows in batches:
            out = []
            for page, packed in zip(rows["html"], rows["wrapper"]):
                packed = packed if isinstance(packed, str) else "[]"
                if packed not in known:
                    if len(known) > 1000:
                        known.clear()
                    known[packed] = {w["layout"]: (w["way"], frozenset(w.get("template") or ())) for w in json.loads(packed)}
                root = parse(page if isinstance(page, str) else "")
                out.append(extract(root, *known[packed].get(item_hash(layout_of(root), ""), ([],))))
            yield pd.DataFrame({"page_id": rows["page_id"], "url": rows["url"], "text": out, "n_chars": [len(t) for t in out]})

    kind = pages.schema["page_id"].dataType.simpleString()
    return (hosted.join(F.broadcast(large), "host", "left")
            .withColumn("part", F.coalesce(F.pmod(F.xxhash64("page_id", "url"), F.col("parts")), F.lit(0)).cast("int"))
            .join(copied, ["host", "part"], "left").select("page_id", "url", "html", "wrapper")
            .mapInPandas(texts, f"page_id {kind}, url string, text string, n_chars long"))


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The article of every page."""
    return extract_texts(table(spark, sf_dir, "pages"))
