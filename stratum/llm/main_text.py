"""Extract the main text of web pages by the layout that pages of one host share.

Every page's containers are scored by the running text they hold.  From its best one a
page climbs to the whole article around it and votes for that container's path, with
classes generalised.  The host's favourite is then read from all of its pages.  So a
page with little text or much clutter is read the way its neighbours are.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from functools import lru_cache
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from stratum.llm.shipping import ship_code

#: Hosts whose paths are sent to all tasks; with more of them pages are joined by host.
BROADCAST_HOSTS = 100_000

_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+>|
    <(?P<end>/?)(?P<tag>[a-zA-Z][\w:-]*+)(?P<rest>(?:[^>"']++|"[^"]*+"|'[^']*+')*+)>""",
                    re.DOTALL | re.VERBOSE)
_NAMES = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
_RAW = frozenset("script style textarea title noscript template iframe svg math object".split())
_INLINE = frozenset("a abbr b bdi bdo br cite code data del dfn em font i img ins kbd mark q s samp "
                    "small span strike strong sub sup time tt u var wbr".split())
_CONTAINERS = frozenset("body main article section div td".split())
_CLUTTER_TAGS = frozenset("nav footer aside form button select dialog menu head".split())
#: Words that name a part of a page beside its article.
_CLUTTER = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright disqus menu modal nav navbar navigation "
    "newsletter notice pagination popup promo promotion recommended related replies search share sharing "
    "sidebar social sponsor sponsored subscribe subscription widget widgets alert side footer".split())
#: The same, but inside an article they hold its title.
_TOP = frozenset("header masthead".split())
#: Words that may stand beside them in a name without changing what it names.
_NEUTRAL = frozenset(
    "area articles bar block body bottom box button buttons column container content desktop div fixed "
    "form global group holder icons id inner item items left links list main mobile outer page panel "
    "posts primary right row secondary section site sticky top unit wrap wrapper".split())
_PARTS = re.compile(r"[a-z]+|[A-Z]+(?![a-z])|[A-Z][a-z]*")
_LISTS = frozenset("ul ol table dl".split())
#: Elements that end an open one of the same kind.
_ENDS = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
         "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}


@lru_cache(maxsize=10_000)
def _names_clutter(name: str, in_article: bool) -> bool:
    """Whether a class or id names clutter as a whole: ``site-footer`` does, ``no-sidebar`` doesn't."""
    words = {part.lower() for part in _PARTS.findall(name)}
    named = words & (_CLUTTER if in_article else _CLUTTER | _TOP)
    return bool(named) and words - named <= _NEUTRAL


class Layout:
    """The text blocks of a page outside of clutter, and the paths of the containers around them.

    Paths are numbered so that outer ones come first: ``steps`` holds each one's last
    element with its generalised classes, ``outer`` the number of the path before it.
    Path 0 is the page itself.  A block is its innermost path, its text and the number
    of its letters that are links.
    """

    def __init__(self, page: str, by_name: bool = True):
        self.steps, self.outer = [""], [-1]
        self._known: dict[tuple[int, str], int] = {}
        self.blocks: list[tuple[int, str, int]] = []
        self._read(page, by_name)

    def _path(self, outer: int, step: str) -> int:
        found = self._known.get((outer, step))
        if found is None:
            found = self._known[outer, step] = len(self.steps)
            self.steps.append(step)
            self.outer.append(outer)
        return found

    def _read(self, page: str, by_name: bool) -> None:
        stack: list[tuple[str, int, bool]] = []  # tag, path, clutter
        opened: Counter[str] = Counter()
        parts: list[str] = []
        linked, place = 0, 0

        def finish() -> None:
            text = " ".join(html.unescape("".join(parts)).split())
            parts.clear()
            if text:
                self.blocks.append((stack[-1][1] if stack else 0, text, linked))

        def leave(k: int) -> None:
            for tag, _, _ in stack[k:]:
                opened[tag] -= 1
            del stack[k:]

        while place < len(page):
            found = _TOKEN.search(page, place)
            until = found.start() if found else len(page)
            if until > place and not (stack and stack[-1][2]):
                parts.append(page[place:until])
                if opened["a"]:
                    linked += until - place
            if not found:
                break
            place = found.end()
            tag = (found["tag"] or "").lower()
            if not tag:
                continue
            if tag == "br":
                parts.append(" ")
            if tag not in _INLINE:
                finish()
                linked = 0
            if found["end"]:
                if opened[tag]:
                    leave(next(k for k in range(len(stack) - 1, -1, -1) if stack[k][0] == tag))
                continue
            if tag in _RAW and not found["rest"].endswith("/"):
                close = re.compile(rf"</{tag}\s*>", re.IGNORECASE).search(page, place)
                place = close.end() if close else len(page)
                continue
            if tag in _VOID:
                continue
            closes = _ENDS.get(tag, () if tag in _INLINE else ("p",))
            if any(opened[t] for t in closes):
                for k in range(len(stack) - 1, -1, -1):
                    if stack[k][0] in closes:
                        leave(k)
                        break
                    if stack[k][0] in _CONTAINERS or stack[k][0] in _LISTS:
                        break
            names = {n.lower(): a or b or c for n, a, b, c in _NAMES.findall(found["rest"])}
            in_article = bool(opened["article"] or opened["main"])
            clutter = bool(stack and stack[-1][2]) or (
                tag in _CLUTTER_TAGS and (by_name or tag != "form")) or (
                tag == "header" and not in_article)
            whole = tag in ("html", "body") or (tag in ("main", "article") and not in_article)
            if by_name and not clutter and not whole:
                clutter = any(_names_clutter(name, in_article) for n in names.values() for name in n.split())
            path = stack[-1][1] if stack else 0
            if tag in _CONTAINERS and not clutter:
                kinds = sorted(re.sub(r"\d+", "#", names.get("class", "")).split())
                path = self._path(path, ".".join([tag, *kinds]))
            stack.append((tag, path, clutter))
            opened[tag] += 1
        finish()

    def within(self, path: int) -> list[bool]:
        """For each path, whether it is ``path`` or lies inside of it."""
        found = [False] * len(self.steps)
        for k, outer in enumerate(self.outer):
            found[k] = k == path or (k > 0 and found[outer])
        return found

    def best(self) -> int:
        """The path with most running text; outer ones count half for each step."""
        scores = [0.0] * len(self.steps)
        for path, text, linked in self.blocks:
            weight = float(max(0, len(text) - 2 * linked))
            while path >= 0 and weight > 0.01:
                scores[path] += weight
                weight /= 2
                path = self.outer[path]
        return max(range(len(scores)), key=lambda k: (scores[k], k))

    def article(self) -> int:
        """The path of the whole article around the best container.

        That is the outermost article or main element that holds it.  Without one it is
        the outermost container below the body that adds running text, such as a title or
        a second column, or the body where only it does so.
        """
        best = self.best()
        around = [best]
        while self.outer[around[-1]] >= 0:
            around.append(self.outer[around[-1]])
        marked = [k for k in around if self.steps[k].split(".")[0] in ("article", "main")]
        if marked:
            return marked[-1]
        own = [0] * len(self.steps)
        for path, text, linked in self.blocks:
            own[path] += max(0, len(text) - 2 * linked)
        for k in range(len(own) - 1, 0, -1):
            own[self.outer[k]] += own[k]
        chosen = best
        for k in around[1:]:
            if own[k] > own[chosen]:
                chosen = k
        return chosen

    def name(self, path: int) -> str:
        """The path in words, such as ``body>div.page>article``."""
        steps = []
        while path > 0:
            steps.append(self.steps[path])
            path = self.outer[path]
        return ">".join(reversed(steps))

    def find(self, name: str) -> int | None:
        """The number of a path given in words, if the page has it."""
        path = 0
        for step in name.split(">") if name else ():
            path = self._known.get((path, step))
            if path is None:
                return None
        return path

    def text(self, path: int) -> str:
        """All blocks inside of a path; outside of an article, those that are mostly links are menus."""
        inside = self.within(path)
        article = self.steps[path].split(".")[0] in ("article", "main")
        best = self.within(self.best())
        return "\n\n".join(text for at, text, linked in self.blocks if inside[at] and (
            article or best[at] or len(text) > 2 * linked))


def layout(page: str) -> Layout:
    """The page's layout; if names make all of it clutter, only elements that are clutter by kind."""
    found = Layout(page)
    return found if found.blocks else Layout(page, by_name=False)


def best_path(page: str) -> str | None:
    """The path of the page's article; none if it has no text."""
    found = layout(page)
    return found.name(found.article()) if found.blocks else None


def read_path(page: str, path: str | None) -> str:
    """The text inside of ``path``, or of the page's own article where the page has no text there."""
    found = layout(page)
    at = None if path is None else found.find(path)
    return (at is not None and found.text(at)) or found.text(found.article())


def _votes(urls: pa.Array, pages: pa.Array) -> pa.Array:
    rows = []
    for url, page in zip(urls.to_pylist(), pages.to_pylist(), strict=True):
        rows.append({"host": _host(url), "path": best_path(page or "")})
    return pa.array(rows, pa.struct([("host", pa.string()), ("path", pa.string())]))


def _host(url: str | None) -> str:
    try:
        return urlsplit(url or "").netloc.lower()
    except ValueError:
        return ""


def _hosts(urls: pa.Array) -> pa.Array:
    return pa.array([_host(url) for url in urls.to_pylist()], pa.string())


def _read(pages: pa.Array, paths: pa.Array) -> pa.Array:
    return pa.array([read_path(page or "", path) for page, path in zip(
        pages.to_pylist(), paths.to_pylist(), strict=True)], pa.string())


def host_paths(pages: DataFrame) -> DataFrame:
    """For each ``host`` of ``pages`` (``url``, ``html``) the ``path`` most of its pages favour."""
    ship_code(pages.sparkSession)
    vote = F.arrow_udf(_votes, "struct<host: string, path: string>")
    votes = pages.select(vote("url", "html").alias("vote")).select("vote.*").where("path is not null")
    counts = votes.groupBy("host", "path").agg(F.count("*").alias("n"))
    return counts.groupBy("host").agg(F.max_by("path", F.struct("n", "path")).alias("path"))


def extract_main_text(pages: DataFrame, text: str = "text") -> DataFrame:
    """``pages`` with the main text of each ``html`` in column ``text``, empty if there is none.

    Left out are menus, headers, footers, sidebars, notices, adverts, forms, scripts,
    styles and comments.  Character references are decoded, white space inside a block
    becomes one space, and blocks are joined by an empty line.  A page without a valid
    ``url`` shares its layout with all such pages; a null ``html`` is empty.
    """
    paths = host_paths(pages).toDF("_host", "_path").checkpoint()
    if paths.count() <= BROADCAST_HOSTS:
        paths = F.broadcast(paths)
    placed = pages.withColumn("_host", F.arrow_udf(_hosts, "string")("url")).join(paths, "_host", "left")
    return placed.withColumn(text, F.arrow_udf(_read, "string")("html", "_path")).drop("_host", "_path")
