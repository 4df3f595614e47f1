"""The main text of web pages, found with wrappers inferred for each host.

Pages of one host share a template.  A *wrapper* is a regular expression
without unions for such a template: tags, slots for text, optional groups
``( )?`` and repeated groups ``( )+``.  It is inferred by aligning the token
streams of a few pages one after another.  This is done for all pages of a host,
in small groups, and the wrapper found for most of them is the host's; so a few
pages of another layout don't spoil it.  Stretches that follow
themselves become repeated groups, what only some pages have becomes optional,
and differing texts become slots (Crescenzi et al., "RoadRunner", 2001).  Texts
that all aligned pages have in the same place stay as they are: they belong to
the template.

In the wrapper, the article is the innermost section that every page has once
and that holds all text but that of the template, of menus, notices and the like.
That section is then read from the host's pages, equal texts in it included.  A
page that has other text outside it, as one of another layout may, is read whole.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from difflib import SequenceMatcher

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.operators.joins import join_dimension, size_in_memory

# Pages that are aligned with each other, and bytes of wrappers up to which they are broadcast.
PAGES_ALIGNED, BROADCAST_BYTES = 6, 64 << 20
# Pages with different texts that have to share a text before it counts as the template's.
LEAST_PAGES = 3
LONGEST_REPEAT = 6

RAW = frozenset("script style template noscript svg math iframe object canvas select option textarea button title".split())
BOILERPLATE = frozenset("nav footer aside form menu dialog head".split())
SECTIONS = frozenset("article main section div td body".split())
BLOCKS = frozenset(
    "address article blockquote body center dd details div dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 header hr html li main ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Words in a class, id or role that mark what isn't part of an article.
_MARKS = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|masthead|menu|modal|nav\w*|newsletter|notices?|popup|promo\w*|related|replies|respond|share|sharing|sidebar|social|sponsor\w*|subscribe|widget)(?=$|[\s_-])",
    re.I,
)
_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:=\s*"[^"]*"|=\s*'[^']*'|=(?!\s*["'])|[^=>])*+)>|<[!?/][^>]*>""", re.S)
# A class such as "has-sidebar" tells what an element contains, not what it is.
_CONTAINS = re.compile(r"(?:^|(?<=\s))(?:has|with|without|no)-\S+", re.I)
# Single paragraphs and headings are too small for a mark to make them boilerplate.
_SMALL = frozenset("p h1 h2 h3 h4 h5 h6".split())
_ATTRIBUTE = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_SPACE = re.compile(r"\s+")

Tag = tuple[str, str, str]  # "<", ">" or "#" for text; name or text; marks of an opening tag


def tokens(page: str) -> Iterator[Tag]:
    """Tags and texts of a page in order, without comments and the content of scripts and the like."""
    at, skipped = 0, ""
    for m in _TOKEN.finditer(page):
        closing, name = m[1], (m[2] or "").lower()
        if skipped:
            if closing and name == skipped:
                skipped, at = "", m.end()
            continue
        if m.start() > at:
            yield "#", page[at : m.start()], ""
        at = m.end()
        if name in RAW:
            skipped = "" if closing or m[3].endswith("/") else name
        elif name:
            marks = "" if closing or not m[3] else " ".join(a[2] or a[3] or a[4] or "" for a in _ATTRIBUTE.finditer(m[3]))
            yield ">" if closing else "<", name, marks
    if not skipped and at < len(page):
        yield "#", page[at:], ""


def sections(page: str) -> Iterator[tuple[str, tuple[str, ...], str]]:
    """(token, path, text) of a page outside its boilerplate; the path lists the open elements.

    ``token`` is an element's signature when it opens, ``/`` with its name
    when it closes, and ``#`` for text.  Elements left open end with their parent.
    """
    path: list[str] = []
    out = 0  # depth from which on everything is boilerplate; 0: nothing is
    for kind, name, marks in tokens(page):
        if kind == "<":
            signature = f"{name}.{marks}" if marks and name in SECTIONS else name
            if out and name in ("article", "main"):  # never inside boilerplate: something before it was left open
                del path[out - 1 :]
                out = 0
            if name == "p" and path and path[-1] == "p":
                path.pop()
            if not out:
                inside = any(p.split(".")[0] in ("article", "main") for p in path)
                if name in BOILERPLATE or name == "header" and not inside or name not in _SMALL and name not in ("body", "html") and marks and _MARKS.search(_CONTAINS.sub("", marks)):
                    out = len(path) + 1
                else:
                    yield signature, tuple(path), ""
            if name not in VOID:
                path.append(signature)
            elif out > len(path):
                out = 0
        elif kind == ">":
            names = [p.split(".")[0] for p in path]
            if name in names:
                depth = len(names) - 1 - names[::-1].index(name)
                del path[depth:]
                if out > depth:
                    out = 0
                elif not out:
                    yield f"/{name}", tuple(path), ""
        elif not out:
            yield "#", tuple(path), name


def fold(stream: list) -> list:
    """A token stream with stretches that follow themselves made one repeated group ``("+", ...)``."""
    out: list = []
    for token in stream:
        out.append(token)
        shrunk = True
        while shrunk:
            shrunk = False
            for n in range(1, min(LONGEST_REPEAT, len(out) - 1) + 1):
                tail = tuple(out[-n:])
                if n < len(out) and isinstance(out[-n - 1], tuple) and out[-n - 1] == ("+", *tail):
                    del out[-n:]
                    shrunk = True
                elif tail == tuple(out[-2 * n : -n]) and not (n == 1 and isinstance(tail[0], tuple)):
                    out[-2 * n :] = [("+", *tail)]
                    shrunk = True
                if shrunk:
                    break
    return out


def align(wrapper: list, stream: list) -> list:
    """The wrapper generalised to another folded stream: what only one of them has becomes optional."""
    bare = [w[1] if isinstance(w, tuple) and w[0] == "?" else w for w in wrapper]
    out: list = []
    for what, a, b, c, d in SequenceMatcher(None, bare, stream, autojunk=False).get_opcodes():
        if what == "equal":
            out += wrapper[a:b]
        else:
            out += [w if isinstance(w, tuple) and w[0] == "?" else ("?", w) for w in wrapper[a:b]]
            out += [("?", s) for s in stream[c:d]]
    return out


def _shared_texts(found: list[list[tuple]]) -> set[str]:
    """Texts that every page has outside its article element; none if they could be the articles of copied pages."""
    outside = [{text.strip() for _, path, text in page if text.strip() and not any(p.split(".")[0] in ("article", "main") for p in path)} for page in found]
    shared = set.intersection(*outside) if len(found) >= LEAST_PAGES else set()
    own = ["\n".join(text.strip() for *_, text in page if text.strip() and text.strip() not in shared) for page in found]
    size = sum(map(len, shared))
    return shared if len(set(own)) >= LEAST_PAGES and all(len(text) > size for text in own) else set()


def infer_wrapper(pages: list[str]) -> tuple[str, list[str]]:
    """The section that holds the article in all given pages of one template, and the template's texts outside it.

    The section is its signature, or ``""`` if there is none.
    """
    found = [list(sections(page)) for page in pages]
    shared, wrapper = _shared_texts(found), None
    for page in found:
        stream = fold([f"#{text.strip()}" if text.strip() in shared else token for token, _, text in page if token != "#" or text.strip()])
        wrapper = stream if wrapper is None else align(wrapper, stream)
    template = {w[1:] for w in wrapper or [] if isinstance(w, str) and len(w) > 1 and w[0] == "#"}
    once = [w for w in wrapper or [] if isinstance(w, str) and w.split(".")[0] in SECTIONS]
    holding = [set(path) for page in found for _, path, text in page if text.strip() and text.strip() not in template]
    whole = [s for s in once if once.count(s) == 1 and holding and all(s in path for path in holding)]
    return (whole[-1], sorted(template)) if whole else ("", [])


def main_text(page: str, section: str, template: frozenset[str] = frozenset()) -> str:
    """The blocks of text in a page's article, one a line.

    White space within a block is one space.  A page with text outside the
    section that isn't the template's, or without the section, is read whole
    except for its boilerplate.
    """
    found = list(sections(page))
    if section and (any(section not in path for _, path, text in found if text.strip() and text.strip() not in template) or not any(section in path for _, path, _ in found)):
        section = ""
    blocks, block = [], []
    for token, path, text in found:
        if token == "#":
            if not section or section in path:
                block.append(text)
        elif token.lstrip("/").split(".")[0] in BLOCKS:
            blocks.append("".join(block))
            block = []
        elif token == "br":
            block.append(" ")
    lines = (_SPACE.sub(" ", html.unescape(b)).strip() for b in [*blocks, "".join(block)])
    return "\n".join(line for line in lines if line)


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """(host, section, template) for every host of (id, host, html), from all of its pages.

    The pages are dealt by their hash into groups of about ``PAGES_ALIGNED``, so
    large hosts spread over tasks.  Each group gives a wrapper; the host's is the
    one that was found for most pages.
    """
    pages = pages.where("html <> ''")
    sizes = pages.groupBy("host").agg(F.count(F.lit(1)).alias("_pages")).checkpoint()
    sized = join_dimension(pages, sizes, "host", dim_bytes=size_in_memory(sizes), hot_in=pages)
    groups = F.greatest(F.lit(1), F.floor(F.col("_pages") / PAGES_ALIGNED))
    dealt = sized.select("host", "html", F.pmod(F.xxhash64("id", "html"), groups).alias("_group"))

    def infer(group: pd.DataFrame) -> pd.DataFrame:
        section, template = infer_wrapper(sorted(group["html"]))
        return pd.DataFrame({"host": group["host"].iloc[:1], "section": [section], "template": [template], "pages": [len(group)]})

    found = dealt.groupBy("host", "_group").applyInPandas(infer, "host string, section string, template array<string>, pages long")
    votes = found.groupBy("host", "section", "template").agg(F.sum("pages").alias("pages"))
    most = votes.groupBy("host").agg(F.max_by(F.struct("section", "template"), F.struct("pages", "section", "template")).alias("_most"))
    return most.select("host", "_most.section", "_most.template")


def extract_text(pages: DataFrame, id_col: str = "page_id") -> DataFrame:
    """(id, url, text): the main text of every page of (id, url, html).

    A null or empty page has an empty text.  Pages without a host in their URL
    are taken as one site.
    """
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"(?s)^.*?://([^/?#]*)", 1))
    pages = pages.select(F.col(id_col).alias("id"), "url", F.coalesce("html", F.lit("")).alias("html"), host.alias("host"))
    wrappers = infer_wrappers(pages.select("id", "host", "html")).checkpoint()
    size = wrappers.agg(F.sum(F.length("host") + F.length("section") + F.octet_length(F.array_join("template", "")) + 16 * F.size("template") + 48)).first()[0] or 0
    joined = pages.join(F.broadcast(wrappers) if size <= BROADCAST_BYTES else wrappers, "host", "left").select("id", "url", "html", "section", "template")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page, section or "", frozenset(template or ())) for page, section, template in zip(*(batch.column(i).to_pylist() for i in (2, 3, 4)))]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())], ["id", "url", "text"])

    kind = pages.schema["id"].dataType.simpleString()
    return joined.mapInArrow(extract, f"id {kind}, url string, text string")
