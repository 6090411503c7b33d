"""Main text of web pages, by deducing the template that pages of a host share.

Start tags, end tags (with their path) and runs of text are tokens. Tokens that occur equally often on each page of a
host have the same occurrence vector and form an equivalence class. A class that spans most different articles of the host and holds
tags is valid if its tokens come in one order, and if each time it begins in the same place of the class around it and ends
before that goes on. The valid classes, nested in this way, are the host's template. Between its tokens are slots, and
what a page has in them is its own. Tags only tell which of this is the article, and which are menus, notices and the like.

An occurrence vector is never written out: its sum of hashes over articles stands for it, so the vectors of any
number of pages are built by partial sums.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from html import unescape
from itertools import chain, repeat

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from horaria.llm.tables import saved
from horaria.llm.words import Remembered

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?P<raw>script|style|noscript|template|textarea|title|svg|iframe|object)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<name>[a-z][a-z0-9:-]*)(?P<rest>(?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?/][^>]*>", re.I | re.S)
NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
# Elements without content, and those that run inside a line of text.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span "
                   "strike strong sub sup time tt u var wbr img".split())
# Elements that are never main text, and values of class, id or role that say the same of others, alone or joined ("cookie-notice").
ASIDE = frozenset("nav footer aside form button select dialog menu head".split())
ASIDE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies disqus footer login masthead menu modal nav navbar navigation newsletter notice "
    "notices pagination popup promo promotion related search share sharing sidebar signup social sponsor "
    "sponsored subscribe toolbar widget".split())


def _says_aside(names: str) -> bool:
    return any(words and ASIDE_NAMES.issuperset(words) for words in (re.findall("[a-z]+", name) for name in names.split()))


_named_aside = Remembered(_says_aside)


def _is_aside(name: str, rest: str, inside: bool, nested: bool, code: bool) -> bool:
    """Whether an element looks like a menu, notice and the like; ``nested`` if it is in an article.

    Names of elements in a line of text or in ``code`` say what the words are, as in a listing's comments.
    """
    if name in ("html", "body", "main") or name == "article" and not nested:
        return False
    if name in ASIDE or name == "header" and not inside:
        return True
    return "=" in rest and not code and name not in INLINE and any(_named_aside["".join(found).lower()] for found in NAMED.findall(rest))


def _token(path: int, text: str) -> int:
    """An odd number for a text in a path."""
    value = xxhash.xxh64_intdigest(f"{path}\n{' '.join(text.split())}") | 1
    return value - (1 << 64) if value >> 63 else value


# A path is the hash of the outer path and a tag, so that it is as short at any depth. It is an even number, and its negative
# stands for the end tag.
_paths = Remembered(lambda step: _token(*step) - 1)


def parse(html: str) -> list[tuple[str | None, int, bool]]:
    """Text runs and tags of a page in order, as (text, path, in the main text).

    The text of a tag is None if it ends a block of text, else empty; its path is 0 if it opens and closes nothing.
    """
    runs: list = []
    # Outermost articles and asides are numbered from 1; of each, the aside around it.
    articles, asides, forms = [0], [0], set()
    stack: list[tuple[str, int, int, int]] = [("", 0, 0, 0)]
    open_tags: Counter = Counter()
    at = 0
    for token in TOKEN.finditer(html):
        _, path, article, aside = stack[-1]
        if token.start() > at:
            runs.append((html[at:token.start()], path, article, aside))
        at = token.end()
        name = (token["name"] or "").lower()
        if not name:
            continue
        text = "" if name in INLINE else None
        if name in VOID or token["end"] and not open_tags[name]:
            runs.append((text, 0, article, aside))
            continue
        if token["end"]:
            closed = ""
            while closed != name:
                closed, path, *_ = stack.pop()
                open_tags[closed] -= 1
            runs.append((text, -path, article, aside))
            continue
        if name == "p" and stack[-1][0] == "p" or name == "li" and stack[-1][0] == "li":
            stack.pop()
            open_tags[name] -= 1
            _, path, article, aside = stack[-1]
        path = _paths[path, name]
        runs.append((text, path, article, aside))
        if _is_aside(name, token["rest"], article > 0, open_tags["article"] > 0,
                     open_tags["pre"] + open_tags["code"] > 0):
            asides.append(aside)
            aside = len(asides) - 1
            if name == "form":
                forms.add(aside)
        if not article and name in ("article", "main"):
            articles.append(aside)
            article = len(articles) - 1
        open_tags[name] += 1
        stack.append((name, path, article, aside))
    if at < len(html):
        runs.append((html[at:], *stack[-1][1:]))
    within, outside = _main_part(runs, articles, asides, forms)
    return [(text, path, aside in outside and (article > 0 or not within)) for text, path, article, aside in runs]


def _main_part(runs: list, articles: list[int], asides: list[int], forms: set[int]) -> tuple[bool, set[int]]:
    """Whether the main text is in articles only, and the asides that are none because they hold it (and 0).

    Those are the ones around the longest article, or the longest form of a page without articles, if no article is
    outside of asides and less text is.
    """
    sizes: Counter = Counter()
    for text, _, article, aside in runs:
        if text and not text.isspace():
            sizes[article, aside] += len(text)
    if any(article and not aside for article, aside in sizes):
        return True, {0}
    held = {(article, aside): n for (article, aside), n in sizes.items()
            if (aside == articles[article] if article else aside in forms)}
    article, aside = max(held, key=lambda part: (part[0] > 0, held[part]), default=(0, 0))
    if held.get((article, aside), 0) <= sizes[0, 0]:
        return False, {0}
    around = {0}
    while aside:
        around.add(aside)
        aside = asides[aside]
    return article > 0, around


def _article(runs: list) -> int:
    """What tells the main text of a page from others. Copies of an article that differ in a counter have the same."""
    return _token(0, re.sub(r"[\d\s]+", "", "".join(text for text, _, is_main in runs if text and is_main)))


def _tokens(runs: list) -> list[int]:
    """The token of each run, 0 for those that have none."""
    return [_token(path, text) if text and not text.isspace() else 0 if text else path for text, path, _ in runs]


def _layout(tokens: list[int], classes: list[list[int]]) -> list[tuple[int, tuple[int, ...]]]:
    """The classes that are valid on a page: the token in whose slot each begins (0 outside of all), and its tokens in order."""
    class_of = {token: number for number, members in enumerate(classes) for token in members}
    found: list[list[int]] = [[] for _ in classes]
    for token in tokens:
        if token in class_of:
            found[class_of[token]].append(token)
    orders = {}
    for number, (members, seen) in enumerate(zip(classes, found)):
        order = seen[:len(members)]
        if order and len(set(order)) == len(members) and seen == order * (len(seen) // len(order)):
            orders[number] = order
    while True:
        places = {token: (number, at) for number, order in orders.items() for at, token in enumerate(order)}
        parents: dict[int, int] = {}
        wrong = set()
        stack = [(-1, 0)]  # open classes, each with its last token
        for token in tokens:
            number, at = places.get(token, (-1, 0))
            if number < 0 or number in wrong:
                continue
            if at:
                while stack[-1][0] != number:
                    wrong.add(stack.pop()[0])
                stack.pop()
            elif parents.setdefault(number, stack[-1][1]) != stack[-1][1]:
                wrong.add(number)
                continue
            if at < len(orders[number]) - 1:
                stack.append((number, token))
        if not wrong:
            return [(parents[number], tuple(order)) for number, order in orders.items()]
        for number in wrong:
            del orders[number]


class Template:
    """Classes as (token in whose slot it begins, tokens in order)."""

    def __init__(self, classes: Iterable[tuple[int, Iterable[int]]] = ()):
        self._places = {}
        for number, (parent, order) in enumerate(classes):
            order = list(order)
            for at, token in enumerate(order):
                self._places[token] = number, at, at == len(order) - 1, parent
        self.has_text = any(token & 1 for token in self._places)

    def slots(self, tokens: list[int]) -> list[bool]:
        """Whether each token of a page is in a slot, and not of the template in its place."""
        result = [True] * len(tokens)
        stack = [(-1, -1, 0)]  # open classes, each with the place of its last token and that token
        open_classes: Counter = Counter()
        for i, token in enumerate(tokens):
            if token not in self._places:
                continue
            number, at, is_last, parent = self._places[token]
            if at:
                if not open_classes[number]:
                    continue
                while stack[-1][0] != number:
                    open_classes[stack.pop()[0]] -= 1
                if stack[-1][1] >= at:
                    continue
                stack.pop()
                open_classes[number] -= 1
            elif stack[-1][2] != parent:
                continue
            result[i] = False
            if not is_last:
                stack.append((number, at, token))
                open_classes[number] += 1
        return result


def templates(pages: DataFrame, share: float = 0.6, least_pages: int = 8, least_articles: int = 4) -> DataFrame:
    """``host`` and ``template``: its classes as ``parent`` and ``tokens``. ``pages`` has ``host`` and ``html``.

    A class must span ``share`` of the host's different articles, ``least_articles`` and ``least_pages`` at least, and have
    the same order and place on ``share`` of those it spans. Pages with copies of an article weigh as one, so that the
    article can't become the template. Equal pages count once. Hosts whose template has no text are left out.
    """
    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            articles, different, tokens = [], [], []
            for html in batch.column("html").to_pylist():
                runs = parse(html or "")
                articles.append(_article(runs))
                different.append(_token(0, html or ""))
                tokens.append([0, *filter(None, _tokens(runs))])
            yield pa.RecordBatch.from_arrays(
                [batch.column("host"), pa.array(articles, pa.int64()), pa.array(different, pa.int64()),
                 pa.array(tokens, pa.list_(pa.int64()))], ["host", "article", "page", "tokens"])

    found = pages.select("host", "html").mapInArrow(read, "host string, article long, page long, tokens array<long>")
    found = found.groupBy("host", "article", "page").agg(F.first("tokens").alias("tokens"))
    found = saved(found.groupBy("host", "article").agg(F.min_by("tokens", "page").alias("tokens"), F.count("*").alias("pages")),
                  "page-tokens")
    # Each token once for every time it occurs, and once more with the number of pages.
    token = F.explode(F.concat(
        F.transform("tokens", lambda t: F.struct(t.alias("token"), F.lit(0).cast("long").alias("pages"))),
        F.transform(F.array_distinct("tokens"), lambda t: F.struct(t.alias("token"), F.col("pages").alias("pages")))))
    vectors = saved(found.select("host", F.xxhash64("article").alias("mark"), token.alias("at")).groupBy("host", "at.token").agg(
        F.count_if(F.col("at.pages") > 0).alias("articles"), F.sum("at.pages").alias("pages"),
        F.sum(F.when(F.col("at.pages") == 0, F.col("mark").cast("decimal(38,0)"))).alias("vector")), "occurrences")
    hosts = vectors.where("token = 0").select("host", F.col("articles").alias("all"))
    wide = vectors.where("token != 0").join(hosts, "host").where(
        (F.col("articles") >= share * F.col("all")) & (F.col("articles") >= least_articles) & (F.col("pages") >= least_pages))
    is_text = F.col("token").bitwiseAND(F.lit(1)) == 1
    classes = wide.groupBy("host", "vector").agg(
        F.max(~is_text).alias("has_tags"), F.max(is_text).alias("has_text"), F.max("articles").alias("articles"),
        F.collect_list("token").alias("tokens")).where("has_tags")
    classes = saved(classes.groupBy("host").agg(
        F.max("has_text").alias("has_text"), F.collect_list(F.struct("articles", "tokens")).alias("classes"))
        .where("has_text").select(F.col("host").alias("of"), "classes"), "token-classes")

    def lay_out(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known: dict = {}
            layouts: Counter = Counter()
            for at, (host, tokens) in enumerate(zip(batch.column("host").to_pylist(), batch.column("tokens").to_pylist())):
                if host not in known:
                    members = batch.column("classes")[at].as_py()
                    known[host] = [x["tokens"] for x in members], {min(x["tokens"]): x["articles"] for x in members}
                for parent, order in _layout(tokens, known[host][0]):
                    layouts[host, min(order), known[host][1][min(order)], parent, order] += 1
            columns = [*zip(*layouts)] or [()] * 5
            kinds = (pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip([*columns, list(layouts.values())], kinds)],
                                             ["host", "class", "articles", "parent", "tokens", "n"])

    layouts = found.join(classes, found["host"] == classes["of"]).select("host", "tokens", "classes").mapInArrow(
        lay_out, "host string, class long, articles long, parent long, tokens array<long>, n long")
    layouts = layouts.groupBy("host", "class", "articles", "parent", "tokens").agg(F.sum("n").alias("n"))
    valid = layouts.where(F.col("n") >= share * F.col("articles")).groupBy("host").agg(
        F.collect_list(F.struct("parent", "tokens")).alias("template"))
    return valid.where(F.exists("template", lambda x: F.exists(x["tokens"], lambda t: t.bitwiseAND(F.lit(1)) == 1)))


def main_text(html: str, template: Template = Template()) -> str:
    """The main text of one page: what its article has in the slots of the template; without an article, all that isn't aside."""
    runs = parse(html)
    own = template.slots(_tokens(runs)) if template.has_text else repeat(True)
    blocks, now = [], []
    for (text, _, is_main), is_own in zip([*runs, (None, 0, False)], chain(own, [True])):
        if text is None:
            blocks.append(" ".join(unescape("".join(now)).split()))
            now = []
        elif is_main and is_own:
            now.append(text)
    return "\n".join(block for block in blocks if block)


def extract(pages: DataFrame, key: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """``key``, ``url`` and ``text`` of every page; a null page counts as empty, and so does one without main text.

    Pages without an address are taken as one host. Repeated rows are extracted each.
    """
    rows = pages.select(F.col(key).alias("key"), F.col(url).alias("url"), F.col(html).alias("html"), F.lower(F.coalesce(
        F.regexp_extract(F.col(url), r"^(?:[A-Za-z][A-Za-z0-9+.\-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)", 1), F.lit(""))).alias("host"))
    known = saved(templates(rows), "page-templates").withColumnRenamed("host", "of")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known: dict = {}
            texts = []
            for at, (host, body) in enumerate(zip(batch.column("host").to_pylist(), batch.column("html").to_pylist())):
                if host not in known:
                    classes = batch.column("template")[at].as_py() or ()
                    known[host] = Template((x["parent"], x["tokens"]) for x in classes)
                texts.append(main_text(body or "", known[host]))
            yield pa.RecordBatch.from_arrays([batch.column("key"), batch.column("url"), pa.array(texts, pa.string())],
                                             ["key", "url", "text"])

    joined = rows.join(known, rows["host"] == known["of"], "left").select("key", "url", "html", "host", "template")
    kind = pages.schema[key].dataType.simpleString()
    return joined.mapInArrow(run, f"key {kind}, url string, text string").withColumnRenamed("key", key)
