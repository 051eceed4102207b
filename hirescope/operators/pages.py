"""Reading stored listing and detail pages.

Python's standard ``html.parser`` turns each page into flat records (one per
job card, or one per heading block) inside ``mapInPandas``; everything that
chooses, cleans or orders those records is Spark column logic.  The parser is
tolerant of the markup found in stored pages: unclosed ``<p>``/``<br>``, a
``</p>`` inside a script, truncated tags.

Site rules are plain data (``SITE_RULES``), so a new site needs a new entry,
not new code.
"""

from __future__ import annotations

from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
import pyarrow as pa

VOID = {"br", "img", "hr", "input", "meta", "link", "wbr", "source", "col", "area", "base"}
BLOCK = {"p", "div", "ul", "ol", "li", "h1", "h2", "h3", "h4", "h5", "h6", "table", "tr", "section",
         "article", "header", "footer", "form"}
SKIP_TEXT = {"script", "style", "head", "title"}
# Classes of elements that belong to the site, not to the posting: the banner that rates the reader's own chances.
FURNITURE = {"match"}

# Card and field rules per site: (tag, class) pairs, tried in order.  A card rule
# also says how many elements it must find: stray matches are not a result list.
SITE_RULES = {
    "sitea": {
        "card": [("div", "job-item-search-result", 1), ("div", "job-item-default", 1)],
        "title": [("h3", "title")],
        "company": [("a", "company"), ("span", "company-name"), ("", "employer-name")],
        "salary": [("label", "title-salary"), ("", "salary")],
        "city": [("span", "city-text"), ("label", "address")],
        "age": [("span", "time")],
        "tag": [("span", "tag")],
    },
    "siteb": {
        "card": [("div", "view_job_item", 2), ("div", "job-item-search-result", 2), ("article", "", 3)],
        "title": [("a", "job-title")],
        "company": [("a", "company-name")],
        "salary": [("span", "salary")],
        "city": [("div", "location")],
        "age": [("span", "date")],
        "tag": [("li", "")],
    },
}


class Node:
    __slots__ = ("tag", "attrs", "children", "parent")

    def __init__(self, tag, attrs, parent):
        self.tag = tag
        self.attrs = dict(attrs)
        self.children = []
        self.parent = parent

    def classes(self):
        return (self.attrs.get("class") or "").split()

    def text(self, direct=False, sep=""):
        """Text of the element; an explicit stack, since unclosed tags nest without limit."""
        out, todo = [], [*reversed(self.children)]
        while todo:
            c = todo.pop()
            if isinstance(c, str):
                out.append(c)
            elif not direct and c.tag not in SKIP_TEXT:
                edge = [sep] if sep and c.tag in BLOCK else []
                todo += [*edge, *reversed(c.children), *edge]
        return "".join(out)

    def walk(self):
        """All elements below this one, in document order."""
        todo = [c for c in reversed(self.children) if isinstance(c, Node)]
        while todo:
            n = todo.pop()
            yield n
            todo += [c for c in reversed(n.children) if isinstance(c, Node)]


class _Builder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("#root", [], None)
        self.cur = self.root

    def handle_starttag(self, tag, attrs):
        if tag == "p" or tag in BLOCK - {"li"}:
            if self.cur.tag == "p":
                self.cur = self.cur.parent
        if tag == "li":  # a new item ends an open one of the same list
            n = self.cur
            while n.parent is not None and n.tag not in ("li", "ul", "ol"):
                n = n.parent
            if n.tag == "li":
                self.cur = n.parent
        node = Node(tag, attrs, self.cur)
        self.cur.children.append(node)
        if tag not in VOID:
            self.cur = node

    def handle_startendtag(self, tag, attrs):
        self.cur.children.append(Node(tag, attrs, self.cur))

    def handle_endtag(self, tag):
        n = self.cur
        while n is not None and n.tag != tag:
            n = n.parent
        if n is not None and n.parent is not None:
            self.cur = n.parent

    def handle_data(self, data):
        self.cur.children.append(data)


    def parse_marked_section(self, i, report=1):
        """End of a ``<![...]]>`` section; one that the parser does not know ends at the next ``>``."""
        try:
            return super().parse_marked_section(i, report)
        except AssertionError:
            return self.rawdata.find(">", i) + 1 or -1

    def parse_comment(self, i, report=1):
        """End of a comment; one that is never closed ends at the next ``>``, so that no card is lost in it."""
        end = super().parse_comment(i, report)
        return end if end >= 0 else self.rawdata.find(">", i) + 1 or -1


def parse(html: str) -> Node:
    b = _Builder()
    b.feed(html or "")
    b.close()
    return b.root


def _matches(node: Node, rule) -> bool:
    tag, cls = rule
    return (not tag or node.tag == tag) and (not cls or cls in node.classes())


def _first(card: Node, rules):
    for rule in rules:
        for n in card.walk():
            if _matches(n, rule):
                return n
    return None


def _clean(s):
    return " ".join((s or "").split())


def listing_cards(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """mapInPandas: (page_id, site, html) -> one record per job card."""
    cols = ["page_id", "card_no", "rule_rank", "title", "href", "company", "salary", "city", "age",
            "tags", "tag_titles"]
    for pdf in (whole.iloc[k : k + PAGES_AT_ONCE] for whole in batches for k in range(0, len(whole), PAGES_AT_ONCE)):
        out = {c: [] for c in cols}
        for page_id, site, html in zip(pdf["page_id"], pdf["site"], pdf["html"]):
            rules = SITE_RULES.get(site)
            if not rules:
                continue
            root = parse(html)
            for rank, (*rule, fewest) in enumerate(rules["card"]):
                cards = [n for n in root.walk() if _matches(n, rule)]
                if len(cards) >= fewest:
                    break
            else:
                continue
            for i, card in enumerate(cards, 1):
                t = _first(card, rules["title"])
                link = t if t is not None and t.tag == "a" else (
                    next((n for n in t.walk() if n.tag == "a"), None) if t is not None else None)
                title = _clean((link or t).attrs.get("title") if (link or t) is not None else None) or (
                    _clean(link.text()) if link is not None else (_clean(t.text()) if t is not None else ""))
                sal = _first(card, rules["salary"])
                city = _first(card, rules["city"])
                comp = _first(card, rules["company"])
                age = _first(card, rules["age"])
                tag_nodes = [n for n in card.walk() if any(_matches(n, r) for r in rules["tag"])]
                out["page_id"].append(page_id)
                out["card_no"].append(i)
                out["rule_rank"].append(rank)
                out["title"].append(title)
                out["href"].append(link.attrs.get("href") if link is not None else None)
                out["company"].append(_clean(comp.text()) if comp is not None else "")
                out["salary"].append(_clean(sal.text(direct=True)) if sal is not None else "")
                out["city"].append(_clean(city.text()) if city is not None else "")
                out["age"].append(_clean(age.text()) if age is not None else "")
                out["tags"].append([_clean(n.text()) for n in tag_nodes])
                out["tag_titles"].append([n.attrs.get("title") or "" for n in tag_nodes])
        if out[cols[0]]:
            yield pd.DataFrame(out, columns=cols)


def cards_of_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """mapInArrow: as :func:`listing_cards`; only the few pages that are being parsed become Python texts."""
    few = (whole.slice(k, PAGES_AT_ONCE).to_pandas() for whole in batches for k in range(0, whole.num_rows, PAGES_AT_ONCE))
    for cards in listing_cards(few):
        yield pa.RecordBatch.from_pandas(cards, CARD_TYPES, preserve_index=False)


HEADING_TAGS = ["h2", "h3", "h4", "strong", "b"]
CONTAINERS = [("div", "job-description"), ("div", "job-content"), ("div", "description"),
              ("div", "job-detail-content")]


def layout(root: Node) -> tuple[str, dict[Node, tuple[int, int]], dict[Node, Node]]:
    """The text of a page without site furniture, each element's start and end in it, and its next sibling."""
    out, size, spans, following = [], 0, {}, {}
    todo = [(root, None)]
    while todo:
        item, start = todo.pop()
        if isinstance(item, str):
            out.append(item)
            size += len(item)
            continue
        if start is None:
            shown = [c for c in item.children
                     if isinstance(c, str) or (c.tag not in SKIP_TEXT and FURNITURE.isdisjoint(c.classes()))]
            elements = [c for c in shown if isinstance(c, Node)]
            following.update(zip(elements, elements[1:]))
        else:
            spans[item] = (start, size)
        if item.tag in BLOCK:
            out.append("\n")
            size += 1
        if start is None:
            todo += [(item, size), *((c, None) for c in reversed(shown))]
    return "".join(out), spans, following


def detail_blocks(pages: pd.Series) -> pd.DataFrame:
    """Page text, section text, container text and heading blocks of each HTML text.

    A heading block is a heading element with the places in the section text
    where its section can be: the heading's next sibling, its parent's next
    sibling, and the rest of its parent.  Places are a start, counted from 1,
    and a length, so a page with many headings holds its text once.
    """
    rows = []
    for html in pages:
        root = parse(html)
        body = next((n for n in root.walk() if n.tag == "body"), root)
        page_text = "\n".join(x for x in (ln.strip() for ln in body.text(sep="\n").split("\n")) if x)
        text, spans, following = layout(root)

        def place(start, end):
            return {"start": start + 1, "length": end - start}

        def of(node):
            return place(*spans[node]) if node is not None else None

        container = ""
        for rule in CONTAINERS:
            node = next((n for n in root.walk() if n in spans and _matches(n, rule)), None)
            found = text[slice(*spans[node])].strip() if node is not None else ""
            if len(_clean(found)) > 50:
                container = found
                break
        blocks = [
            {"tag": n.tag, "heading": _clean(n.text()), "next": of(following.get(n)),
             "parent_next": of(following.get(n.parent)), "rest": place(spans[n][1], spans[n.parent][1])}
            for n in root.walk() if n.tag in HEADING_TAGS and n in spans
        ]
        rows.append((page_text, text, container, blocks))
    return pd.DataFrame(rows, columns=["page_text", "section_text", "container", "blocks"])


def parsed_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """mapInArrow: rows with ``html`` last -> the same rows with the parts of :func:`detail_blocks` in its place.

    A batch can hold many pages, and their parts take far more memory than their
    text, so only a few pages are parsed before they are passed on.
    """
    for whole in batches:
        for start in range(0, whole.num_rows, PAGES_AT_ONCE):
            batch = whole.slice(start, PAGES_AT_ONCE)
            parts = detail_blocks(batch.column("html").to_pandas())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], *(pa.array(parts[name].to_list(), kind) for name, kind in DETAIL_TYPES.items())],
                [*batch.schema.names[:-1], *DETAIL_TYPES],
            )


PAGES_AT_ONCE = 128
CARD_SCHEMA = (
    "page_id long, card_no int, rule_rank int, title string, href string, company string, salary string, "
    "city string, age string, tags array<string>, tag_titles array<string>"
)
CARD_TYPES = pa.schema([
    ("page_id", pa.int64()), ("card_no", pa.int32()), ("rule_rank", pa.int32()),
    *((name, pa.string()) for name in ("title", "href", "company", "salary", "city", "age")),
    ("tags", pa.list_(pa.string())), ("tag_titles", pa.list_(pa.string())),
])
PLACE = "struct<start:int, length:int>"
DETAIL_SCHEMA = (
    "page_text string, section_text string, container string, "
    f"blocks array<struct<tag:string, heading:string, next:{PLACE}, parent_next:{PLACE}, rest:{PLACE}>>"
)
_PLACE = pa.struct([("start", pa.int32()), ("length", pa.int32())])
DETAIL_TYPES = {
    "page_text": pa.string(), "section_text": pa.string(), "container": pa.string(),
    "blocks": pa.list_(pa.struct([
        ("tag", pa.string()), ("heading", pa.string()), ("next", _PLACE), ("parent_next", _PLACE), ("rest", _PLACE),
    ])),
}
