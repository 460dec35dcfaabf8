"""Extracts the main text of web pages, letting the pages of a host agree where it stands.

Each page is read once for its containers (article, main, section, div, ...), and these are
scored by the text in them that is not links. A page with articles or a main part that hold
most of its text votes for those. Any other page votes for the smallest container with nearly
all of its score and all of its headings. What is voted on is the path to the container: the
tags and classes from the body down, digits generalised; articles and main parts go without
their classes, which often name the topic. The path with the most votes on a host wins, and
every page of the host is extracted again from the containers on that path. A short page whose
advert outweighs its article is thereby read like its neighbours. A page without the winning
path, or without a host, uses its own.

Navigation, headers and footers of the page, sidebars, notices, adverts, comments and forms
are left out, by tag or by the class, id or role. In an article or main part, all of a name
must say so ("share-buttons", not "share-price"); elsewhere one word will do. Ids of headings and
sections in an article don't count, as they repeat its words. A form or an element left out by
such a word is read after all if it turns out to hold the page. Outside articles and main parts,
three or more links in a row with nothing else are a menu and left out too. Character references
are decoded. White space in a block becomes one space, and blocks are joined by line breaks.

Reading takes time and memory in proportion to the page, however deep or broken its markup. A tag
that never ends takes the rest of the page with it, as in a browser.

Nulls and empty pages give an empty text. Repeated rows vote and are extracted like any
other. Ties go to the path with more text, then to the first in order. Other columns are
never read.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Set
from dataclasses import dataclass, field
from html import unescape

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.llm.storage import small_side, written
from streamtally.llm.url_filter import host

#: Share of a page's text that its articles and main part must hold to be chosen instead of the body.
MOST = 0.7
#: Share of the text, beyond which an element without an article holds the page, whatever its label says,
#: and share of a container's score that an inner one must have to take its place.
NEARLY_ALL = 0.9
#: Links in a row that make a menu.
MENU = 3

_CONTAINERS = frozenset("article body div main section td".split())
_BLOCKS = _CONTAINERS | frozenset(
    "address aside blockquote center dd details dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr legend li nav ol p pre summary table tbody tfoot th thead tr ul".split()
)
_EMPTY = frozenset("area base br col embed hr img input link meta source track wbr".split())
_LEFT_OUT = frozenset("aside button dialog footer head iframe menu nav object select svg".split())
_LEFT_OUT_WORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary contentinfo commentlist consent cookie cookies disqus footer header masthead menu menubar modal "
    "nav navbar navigation newsletter notice notices pagination popup promo related share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Tags that a new one of the named kind ends.
_ENDED = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}

#: Words that say nothing of their own in the name of an element.
_NEUTRAL = frozenset(
    "area bar block bottom box buttons col column container content div group icons inner item items large left link links list main outer page panel "
    "policy post posts region right row section signup site slot small text title top wrap wrapper".split()
)
_TABLES = frozenset("ul ol dl table select".split())

_WHOLE = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|title)\b[^>]*>.*?(?:</\1\s*>|\Z)|<[!?][^>]*>", re.DOTALL | re.IGNORECASE)
_TAG = re.compile(r"<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]|=\s*(?:\"[^\"]*\"|'[^']*')?)*+)>")
_PLAIN_TAG = re.compile(r"<(/?)([a-zA-Z][^\s/>]*)([^>]*)>")
_OPEN = re.compile(r"<(?=[a-zA-Z/!?])")
_NAMES = re.compile(r"""(?<![\w-])(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
#: Words of a label; a modifier such as "with-sidebar" tells of the layout, not of what the element is.
_WORDS = re.compile(r"(?<![\w-])(?:has|with|no|without)[-_][\w-]+|([a-z]+)")


def _markup(html: str) -> Iterator[tuple[int, int, str, str, str]]:
    """``start, end, "/" or "", name, attributes`` of each tag; comments, scripts and the like have no name."""
    end, last, tag = 0, html.rfind(">"), _TAG
    while found := _OPEN.search(html, end):
        start = found.start()
        if start > last and not html.startswith("<!--", start):
            yield start, len(html), "", "", ""
            return
        if whole := _WHOLE.match(html, start):
            end = whole.end()
            yield start, end, "", "", ""
            continue
        match = tag.match(html, start)
        if not match and tag is _TAG and _PLAIN_TAG.match(html, start):
            tag = _PLAIN_TAG  # a quote is never closed, so quotes mean nothing from here on
            match = tag.match(html, start)
        if match:
            end = match.end()
            yield start, end, match[1], match[2].lower(), match[3]
        else:
            end = start + 1


@dataclass
class Container:
    kind: str
    parent: int
    place: int = 0  # the same number for all containers on one path
    size: int = 0
    main: bool = False  # an article or main part, not inside another
    score: int = 0  # characters in blocks that are not mostly links
    headings: int = 0


@dataclass
class Block:
    container: int
    text: str
    links: int  # 0 unless there is nothing beside links


@dataclass
class Page:
    """Containers in page order and the blocks of text."""

    containers: list[Container]
    blocks: list[Block]

    def own_choice(self) -> int:
        """One of the articles or main parts if they hold most of the text, else the container that scores best.

        If the articles are on several paths, the smallest container around all of them.
        """
        parts = [k for k, c in enumerate(self.containers) if c.main and c.size]
        if not parts or sum(self.containers[k].size for k in parts) < MOST * self.containers[0].size:
            return self._best()
        at, seen = parts[0], {parts[0]}
        if all(self.containers[k].place == self.containers[at].place for k in parts):
            return at
        for k in parts[1:]:  # a container comes after those that hold it, so the later one has to go up
            while k not in seen:
                if k > at:
                    seen.add(k)
                    k = self.containers[k].parent
                else:
                    at = self.containers[at].parent
                    seen.add(at)
        return at

    def _best(self) -> int:
        inner: dict[int, int] = {}
        for k, c in enumerate(self.containers[1:], 1):
            if c.score > (self.containers[inner[c.parent]].score if c.parent in inner else 0):
                inner[c.parent] = k
        at = 0
        while (k := inner.get(at)) and self.containers[k].score >= NEARLY_ALL * self.containers[0].score and self.containers[k].headings == self.containers[at].headings:
            at = k
        return at

    def path(self, k: int) -> str:
        kinds = [self.containers[k].kind]
        while k:
            k = self.containers[k].parent
            kinds.append(self.containers[k].kind)
        return " ".join(reversed(kinds))

    def on_path(self, path: str) -> list[int]:
        """The containers on ``path``."""
        kinds = path.split(" ")
        depth = {0: 1} if kinds[0] == self.containers[0].kind else {}
        for k, c in enumerate(self.containers[1:], 1):
            at = depth.get(c.parent, 0)
            if 0 < at < len(kinds) and kinds[at] == c.kind:
                depth[k] = at + 1
        return [k for k, at in depth.items() if at == len(kinds)]

    def size(self, path: str) -> int:
        return sum(self.containers[k].size for k in self.on_path(path))

    def text(self, path: str | None) -> str:
        """The text in the containers on ``path``, or on the page's own choice if it has none there."""
        chosen = set(self.on_path(path) if path else []) or set(self.on_path(self.path(self.own_choice())))
        whole = {k for k, c in enumerate(self.containers) if c.kind in ("article", "main")}
        for k, c in enumerate(self.containers):
            if c.parent in chosen:
                chosen.add(k)
            if c.parent in whole:
                whole.add(k)
        found, row, links = [], [], 0
        for block in [*(b for b in self.blocks if b.container in chosen), None]:
            if block and block.links and block.container not in whole:
                row.append(block.text)
                links += block.links
                continue
            if links < MENU:
                found += row
            row, links = [], 0
            if block:
                found.append(block.text)
        return "\n".join(found)


@dataclass
class Labelled:
    """An element whose label is one of boilerplate (or the page itself), by the place of its tag."""

    place: int
    parent: int
    size: int = 0
    main: bool = False  # holds an article or main part, not only in a labelled element inside
    inner: list[int] = field(default_factory=list)


def _wrappers(labelled: list[Labelled]) -> set[int]:
    """Places of the labelled elements that hold the page: its articles and half of its text, or nearly all text."""
    for element in reversed(labelled[1:]):
        labelled[element.parent].size += element.size
    found, at = set(), labelled[0]
    while at.inner and not at.main:
        best = max((labelled[k] for k in at.inner), key=lambda x: (x.main and 2 * x.size >= at.size, x.size))
        if not best.size or best.size < (0.5 if best.main else NEARLY_ALL) * at.size:
            break
        found.add(best.place)
        at = best
    return found


def read_page(html: str) -> Page:
    page, labelled = _read(html, frozenset())
    wrappers = _wrappers(labelled)
    return _read(html, wrappers)[0] if wrappers else page


def _says_left_out(name: str) -> bool:
    """Whether all of a class, id or role says that the element is boilerplate."""
    words = set(re.findall("[a-z]+", name))
    return bool(words & _LEFT_OUT_WORDS) and words <= _LEFT_OUT_WORDS | _NEUTRAL


class _Stack:
    """The open elements, each found by its name without a search."""

    def __init__(self) -> None:
        # tag, its container, whether it is left out, the labelled element it is in (-1 in what is left out by tag), "article" or "main" if in one
        self.elements: list[tuple[str, int, bool, int, str]] = [("", 0, False, 0, "")]
        self.places: dict[object, list[int]] = defaultdict(list)

    def push(self, element: tuple[str, int, bool, int, str]) -> None:
        for group in self._groups(element[0]):
            self.places[group].append(len(self.elements))
        self.elements.append(element)

    def _groups(self, name: str) -> list[object]:
        return [name, *(group for group in (_BLOCKS, _CONTAINERS, _TABLES) if name in group)]

    def close(self, names: tuple[str, ...], within: frozenset[str] | None) -> None:
        """Ends the innermost open element of ``names``, unless an element of ``within`` is open inside it."""
        place = max((self.places[name][-1] for name in names if self.places[name]), default=0)
        if not place or within and self.places[within] and self.places[within][-1] > place:
            return
        while len(self.elements) > place:
            for group in self._groups(self.elements.pop()[0]):
                self.places[group].pop()


def _read(html: str, wrappers: Set[int]) -> tuple[Page, list[Labelled]]:
    """The page and its labelled elements; those that begin at ``wrappers`` are not left out."""
    containers, blocks, labelled, stack = [Container("body", 0)], [], [Labelled(-1, 0)], _Stack()
    pending: list[str] = []
    places: dict[tuple[int, str], int] = {}
    linked, links = 0, 0  # characters in links, and links, since the last block
    heading = False

    def add_text(text: str) -> None:
        nonlocal linked
        _, _, out, mark, _ = stack.elements[-1]
        if not out:
            pending.append(unescape(text))
            if stack.places["a"]:
                linked += sum(map(str.isalnum, pending[-1]))
        if mark >= 0:
            labelled[mark].size += len(text) if not text.isspace() else 0

    def end_block() -> None:
        nonlocal linked, links
        text = " ".join("".join(pending).split())
        pending.clear()
        if text:
            at, letters = containers[stack.elements[-1][1]], sum(map(str.isalnum, text)) if linked else 0
            blocks.append(Block(stack.elements[-1][1], text, max(links, 1) if letters and linked >= letters else 0))
            at.size += len(text)
            at.score += len(text) if 2 * linked <= letters else 0
            at.headings += heading
        linked, links = 0, 0

    last, articles = 0, False
    for start, end, closing, name, attributes in _markup(html):
        if start > last:
            add_text(html[last:start])
        last = end
        if name in _BLOCKS or name == "body":
            end_block()
            heading = name in ("h1", "h2") and not closing
        elif name == "br":
            pending.append(" ")
        if not name or name in _EMPTY or name == "html":
            continue
        if closing:
            if name != "body":
                stack.close((name,), None if name in _BLOCKS else _BLOCKS)
            continue
        if name in _BLOCKS:
            stack.close(("p",), _CONTAINERS)
        if name in _ENDED:
            stack.close(_ENDED[name], _TABLES)
        if name == "body":
            continue
        links += name == "a"
        labels = {m[1].lower(): (m[2] or m[3] or m[4] or "").lower() for m in _NAMES.finditer(attributes)} if "=" in attributes else {}
        _, at, out, mark, inside = stack.elements[-1]
        if inside and name in _HEADINGS or name == "section" and (inside == "article" or inside and not articles):
            labels.pop("id", None)
        found = {name} if name == "form" else set()
        if name not in ("article", "main"):
            if inside:
                found.update(word for label in labels.values() for word in label.split() if _says_left_out(word))
            else:
                found |= _LEFT_OUT_WORDS.intersection(word for label in labels.values() for word in _WORDS.findall(label))
        elif mark >= 0:
            labelled[mark].main = True
        articles = articles or name == "article"
        if inside:
            found = {x for x in found if "header" not in x}  # the article's own holds its headline
        if name in _LEFT_OUT or name == "header" and not inside:
            out, mark = True, -1
        elif found and mark >= 0:
            labelled.append(Labelled(start, mark))
            labelled[mark].inner.append(len(labelled) - 1)
            mark = len(labelled) - 1
            out = out or start not in wrappers
        if name in _CONTAINERS and not out:
            main = name in ("article", "main")
            kind = name if main else ".".join([name, *sorted(re.sub(r"\d+", "#", labels.get("class", "")).split())])
            place = places.setdefault((containers[at].place, kind), len(places) + 1)
            containers.append(Container(kind, at, place, main=main and not inside))
            at = len(containers) - 1
        stack.push((name, at, out, mark, "article" if "article" in (name, inside) else "main" if name == "main" else inside))
    add_text(html[last:])
    end_block()
    for container in reversed(containers[1:]):
        above = containers[container.parent]
        above.size += container.size
        above.score += container.score
        above.headings += container.headings
    return Page(containers, blocks), labelled


def votes(html: Column) -> Column:
    """Each page's choice: the path of a container and the characters in it."""

    def choose(column: pa.Array) -> pa.Array:
        paths, sizes = [], []
        for html in column:
            page = read_page(html.as_py() or "")
            paths.append(page.path(page.own_choice()))
            sizes.append(page.size(paths[-1]))
        return pa.StructArray.from_arrays([pa.array(paths, pa.string()), pa.array(sizes, pa.int64())], ["path", "size"])

    return F.arrow_udf(choose, "struct<path:string,size:long>").asNondeterministic()(html)


def main_text(html: Column, path: Column) -> Column:
    """The text of each page in the containers on ``path``."""

    def extract(pages: pa.Array, paths: pa.Array) -> pa.Array:
        return pa.array([read_page(html.as_py() or "").text(path.as_py()) for html, path in zip(pages, paths)], pa.string())

    return F.arrow_udf(extract, "string").asNondeterministic()(html, path)


def extracted(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars, path`` for ``page_id, url, html``; ``path`` is the host's, null without a host."""
    placed = pages.select("page_id", "url", "html", host(F.col("url")).alias("host"))
    voted = placed.where("host != ''").select("host", votes(F.col("html")).alias("vote")).where("vote.size > 0")
    counted = voted.groupBy("host", "vote.path").agg(F.count("*").alias("votes"), F.sum("vote.size").alias("size"))
    winner = F.min_by("path", F.struct(-F.col("votes"), -F.col("size"), "path")).alias("path")
    winners = written(counted.groupBy(F.col("host").alias("name")).agg(winner), "host-paths")
    read = placed.join(small_side(winners), F.col("host") == F.col("name"), "left")
    return read.select("page_id", "url", main_text(F.col("html"), F.col("path")).alias("text"), "path").select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"), "path")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    return extracted(spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url", "html"))
