"""Main text of web pages, by paths that the pages of a host agree on.

Every page names the container that encloses its whole article, with heading and
introduction.  Containers are written as paths of tags and
classes without numbers, so pages made from one template name the same path.  The
paths that win the vote of a host are then used for all its pages, which keeps
short or odd pages from going astray.  A page whose own article reaches further
gets a wider container, so nothing of it is lost.
"""

import re
from html import unescape
from itertools import takewhile

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from worklens.session import stored

#: Share of a page's running text by which its article is recognised.
MOST = 0.8
#: Share of a host's votes that a path needs.
WINNING = 0.1

_TAG = re.compile(r"""<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>|<!--|<[!?/][^>]*>""")
_LOOSE = re.compile(r"<(/?)([a-zA-Z][a-zA-Z0-9:-]*)([^>]*)>")
_NAMES = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
#: Elements whose content is not text of the page.
_SKIPPED = frozenset("head script style noscript template iframe object svg math canvas video audio textarea select button title".split())
_CONTAINERS = frozenset(
    "html body main article section div aside nav header footer form fieldset dialog menu ul ol dl table tbody thead tfoot tr td th "
    "figure blockquote details center".split())
_BLOCKS = _CONTAINERS | frozenset("p h1 h2 h3 h4 h5 h6 li dt dd pre hr address figcaption caption summary legend option".split())
_ASIDE = frozenset("nav footer aside form dialog menu".split())
#: Parts of class names, ids and roles that mark what is not the article.
_ASIDE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notices?|alerts?|popup|modal|overlay|nav|navbar|navigation|"
    r"menu|breadcrumbs?|sidebar|side|aside|footer|foot|comments?|replies|respond|disqus|related|recommended|share|sharing|"
    r"social|newsletter|subscribe|signup|login|search|widgets?|pagination|pager|toolbar|complementary|contentinfo)(?:$|[\s_-])", re.I)
_HEADER_NAMES = re.compile(r"(?:^|[\s_-])(?:header|masthead)(?:$|[\s_-])", re.I)
#: Class names that say what a page has or lacks, such as has-sidebar, not what an element is.
_STATES = re.compile(r"(?<!\S)(?:no|has|is|with|without|show|hide)[_-]\S*", re.I)


def _events(html: str):
    """(closes, tag, attributes) for tags and texts between them."""
    at = 0
    while True:
        start = html.find("<", at)
        if start < 0:
            yield html[at:]
            return
        tag = _TAG.match(html, start) or _LOOSE.match(html, start)
        if not tag:
            yield html[at:start + 1]
            at = start + 1
            continue
        yield html[at:start]
        at = tag.end()
        if tag[0] == "<!--":
            at = html.find("-->", at) + 3 if "-->" in html[at:] else len(html)
        elif tag.re is _LOOSE or tag[2]:
            name = tag[2].lower()
            if not tag[1] and name in _SKIPPED:
                end = re.compile(rf"</{name}\s*>" + r"|<body\b" * (name == "head"), re.I).search(html, at)
                at = len(html) if not end else end.end() if end[0][1] == "/" else end.start()
            else:
                yield tag[1], name, tag[3]


def _step(name: str, attributes: str) -> tuple[str, bool, bool]:
    """A container's part of the path, whether it is apart from the article, and
    whether it is a header, which an article can have too."""
    named = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in _NAMES.finditer(attributes)} if attributes else {}
    classes = ".".join(sorted(re.sub(r"\d+", "0", named.get("class", "")).split())[:3])
    classes = classes.replace("/", "|")
    marks = [_STATES.sub("", value) for value in named.values()]
    header = name == "header" or any(map(_HEADER_NAMES.search, marks))
    return f"{name}.{classes}" if classes else name, name in _ASIDE or any(map(_ASIDE_NAMES.search, marks)), header


def page_blocks(html: str) -> list[tuple[str, str, bool]]:
    """The blocks of running text of a page outside menus and the like: the path
    of the container that each lies in, its text, and whether it is a main heading."""
    found, words, stack, heading = [], [], [("", "", False)], False  # stack: (tag, path, apart)

    def close():
        text = " ".join(unescape("".join(words)).split())
        if text and not stack[-1][2]:
            found.append((stack[-1][1], text, heading))
        words.clear()

    for event in _events(html):
        if isinstance(event, str):
            words.append(event)
            continue
        closes, name, attributes = event
        if name not in _BLOCKS:
            if name == "br":
                words.append(" ")
            continue
        close()
        heading = name == "h1" and not closes
        if name not in _CONTAINERS:
            continue
        if closes:
            for k in range(len(stack) - 1, 0, -1):
                if stack[k][0] == name:
                    del stack[k:]
                    break
        else:
            step, apart, header = _step(name, attributes)
            # An article's own header holds its title.
            apart = apart or header and not any(tag == "article" for tag, _, _ in stack)
            stack.append((name, f"{stack[-1][1]}/{step}", stack[-1][2] or apart and name not in ("html", "body")))
    close()
    return found


def _around(paths: list[str]) -> str:
    """The path of the smallest container around all of ``paths``; empty if there is none."""
    return "/".join(steps[0] for steps in takewhile(lambda x: len(set(x)) == 1, zip(*(path.split("/") for path in paths))))


def main_path(blocks: list[tuple[str, str, bool]]) -> str | None:
    """The path of the container that encloses the whole article.

    That is the outermost ``main`` or ``article`` around most of the text, widened
    to hold the main headings.  Pages without such an element do not say where the
    article ends, so all their text counts as part of it.
    """
    held, total = {}, 0
    for path, text, _ in blocks:
        total += len(text)
        while path:
            held[path] = held.get(path, 0) + len(text)
            path = path.rpartition("/")[0]
    fit = [path for path, size in held.items() if size >= MOST * total]
    steps = max(fit, key=lambda path: (path.count("/"), path)).split("/") if fit else []
    named = next((k for k, step in enumerate(steps) if step.partition(".")[0] in ("main", "article")), None)
    if named is None:
        return _around([path for path, _, _ in blocks]) or None
    return _around(["/".join(steps[:named + 1]), *(path for path, _, heading in blocks if heading)]) or None


def _text(html: str, paths: list[str]) -> str:
    blocks = page_blocks(html)
    within = lambda path: [text for at, text, _ in blocks if not path or at == path or at.startswith(path + "/")]
    own = main_path(blocks)
    voted = next((path for path in paths if within(path)), own)
    return "\n".join(within(_around([voted, own]) if voted and own else None))


def main_texts(pages: DataFrame) -> DataFrame:
    """(page_id, url, text) for every row of ``pages`` (page_id, url, html).

    ``text`` holds the article's blocks, one a line, with character references
    decoded and white space joined; it is empty if there is none or ``html`` is
    null.  Pages without a host in their url vote together.
    """
    def vote(batches):
        for batch in batches:
            paths = [main_path(page_blocks(html or "")) for html in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(paths, pa.string())], ["host", "path"])

    def extract(batches):
        for batch in batches:
            texts = [_text(html or "", paths or []) for html, paths in zip(*(batch.column(k).to_pylist() for k in (2, 3)))]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())],
                                             ["page_id", "url", "text"])

    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"://([^/?#]*)", 1)).alias("host")
    votes = (pages.select(host, "html").mapInArrow(vote, "host string, path string").filter("path is not null")
             .groupBy("host", "path").count())
    share = F.col("count") / F.sum("count").over(Window.partitionBy("host"))
    paths = stored(votes.withColumn("share", share).filter(F.col("share") >= WINNING).groupBy("host").agg(
        F.expr("transform(sort_array(collect_list(struct(-count as n, path))), x -> x.path)").alias("paths")), "host-paths")
    return (pages.select("page_id", "url", "html", host).join(paths, "host", "left").select("page_id", "url", "html", "paths")
            .mapInArrow(extract, pages.select("page_id", "url", F.lit("").alias("text")).schema))
