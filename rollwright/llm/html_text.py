"""Main text of web pages, with a wrapper learned for each host.

A wrapper is a union-free regular expression over a page's blocks: tags, text
slots, optional groups ``( )?`` and repeated groups ``( )+``. It starts as one page's
token stream with neighbouring repeats folded, and is aligned with the next
streams of its host one by one; what does not match becomes optional or repeated.
Streams with equal tags are merged before the shuffle, so a host with very many pages
sends few; their slots keep a text only if all of these pages have it. A host's streams are aligned
in parties of bounded size, whose wrappers are aligned in the next round.

The wrapper says which element holds a host's main text: one that marks an article by its tag or name. Every text
inside it is kept, also where it is the same on all pages. Without such an element, the slots decide: the main
region is the smallest one around all slots whose text changes from page to page or that only some pages have.
Slots outside it hold the template of the host, and pages are read without the texts found there.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator, Sequence
from difflib import SequenceMatcher
from functools import lru_cache
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollwright.llm.texts import map_texts, plain_texts, text_slices
from rollwright.session import work_path

PARTY_STREAMS = 64
# Tokens that a task holds while it merges streams with equal tags.
HELD_TOKENS = 2_000_000
TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)
    |<svg(?=[\s/>])(?:[^>"']|"[^"]*"|'[^']*')*(?<=/)>
    |<(script|style|noscript|template|textarea|svg|iframe|title)(?=[\s/>])[^>]*>.*?(?:</\1\s*>|\Z)
    |<(/?)([a-z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*)>
    |<[!?][^>]*>""", re.S | re.I | re.X)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>"']+))""", re.I)
# Elements that stand inside a line of text; all others begin and end a block.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp "
                   "small span strike strong sub sup time tt u var wbr img".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# An element that ends when one of these begins beside it.
ENDS_BEFORE = {"p": frozenset("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main "
                              "menu nav ol p pre section table ul".split()),
               "li": frozenset(["li"]), "dt": frozenset(["dt", "dd"]), "dd": frozenset(["dt", "dd"]), "tr": frozenset(["tr"]),
               "td": frozenset(["td", "th", "tr"]), "th": frozenset(["td", "th", "tr"]), "option": frozenset(["option"])}
ASIDE = frozenset("nav footer aside form head menu dialog button select".split())
# Classes, ids and roles that mark what is not the article. A name counts if it is made up of these words and of PARTS only:
# "share-buttons" is one, "has-sidebar" and "content-sidebar-wrap" are not.
ASIDE_NAMES = frozenset("ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie "
                        "cookies disqus footer menu modal nav navbar navigation newsletter notice pagination popup promo related "
                        "replies share sharing sidebar social sponsor sponsored subscribe".split())
PARTS = frozenset("area articles bar block bottom box button buttons container form group icons inner item items left link links list "
                  "message overlay panel posts primary right secondary section site slot stories top unit widget wrap wrapper".split())
MAIN = ("article", "main")
# Elements that can be a page's main region; others are parts of a text.
REGIONS = frozenset("html body div section td center".split())
MAIN_NAMES = frozenset("article content entry main post story".split())
ANY = "body"


class Slot(str):
    """A text slot, ``#``. ``texts`` are the digests of what it holds on every page so far, or None if pages differ."""

    texts: str | None

    def __new__(cls, texts: str | None):
        slot = super().__new__(cls, "#")
        slot.texts = texts
        return slot


def digest(path: tuple[str, ...], text: str) -> str:
    """A short name for a text at its place in a page."""
    return f"{zlib.crc32(text.encode('utf-8', 'replace')):08x}{zlib.crc32('/'.join(path).encode('utf-8', 'replace')):08x}"


def written(wrapper: list[str]) -> str:
    return " ".join(f"#{t.texts or ''}" if isinstance(t, Slot) else t for t in wrapper)


def parsed(wrapper: str) -> list[str]:
    return [Slot(t[1:] or None) if t[0] == "#" else t for t in wrapper.split()]


class Page:
    """A page as blocks: the open elements (tag and names) of each, and its text."""

    def __init__(self, html: str):
        self.blocks: list[tuple[tuple[str, ...], str]] = []
        # For each block, the places where its open elements begin: neighbours with equal names are told apart by them.
        self.begins: list[tuple[int, ...]] = []
        self._open: list[tuple[str, str, int]] = []
        self._line: list[str] = []
        at = 0
        for token in TOKEN.finditer(html):
            if token.start() > at:
                self._line.append(html[at:token.start()])
            at = token.end()
            if token[3]:
                self._tag(token[3].lower(), bool(token[2]), token[4], at)
        self._line.append(html[at:])
        self._end_block()

    def _tag(self, tag: str, closes: bool, attributes: str, at: int) -> None:
        if tag in INLINE:
            return
        self._end_block()
        if tag in VOID:
            return
        if closes:
            if any(tag == name for name, *_ in self._open):
                while self._open.pop()[0] != tag:
                    pass
            return
        while self._open and tag in ENDS_BEFORE.get(self._open[-1][0], ()):
            self._open.pop()
        names = " ".join(a or b or c for a, b, c in NAMES.findall(attributes)) if "=" in attributes else ""
        words = sorted({"-".join(re.findall(r"[a-z]+", name)) for name in names.lower().split()} - {""})
        self._open.append((tag, ".".join([tag, *words]), at))

    def _end_block(self) -> None:
        text = " ".join(unescape("".join(self._line)).split())
        self._line.clear()
        if text:
            self.blocks.append((tuple(name for _, name, _ in self._open), text))
            self.begins.append(tuple(at for *_, at in self._open))


def is_aside(element: str) -> bool:
    tag, *names = element.split(".")
    if tag in MAIN:
        return any(not {"comment", "comments", "reply"}.isdisjoint(n.split("-")) for n in names)
    return tag in ASIDE or (tag not in ("html", "body") and any(
        not ASIDE_NAMES.isdisjoint(words) and (ASIDE_NAMES | PARTS).issuperset(words) for words in (n.split("-") for n in names)))


def stream(page: Page) -> list[str]:
    """Tags and slots of a page, with repeats of neighbouring groups folded."""
    tokens, before, held = [], (), ()
    for (path, text), begins in zip(page.blocks, page.begins, strict=True):
        same = 0
        while same < min(len(path), len(before)) and begins[same] == held[same]:
            same += 1
        same = max(0, min(same, len(path) - 1)) if path == before else same
        tokens += [f"</{e}>" for e in reversed(before[same:])] + [f"<{e}>" for e in path[same:]] + [Slot(digest(path, text))]
        before, held = path, begins
    return fold(tokens + [f"</{e}>" for e in reversed(before)])


def fold(tokens: list[str], longest: int = 12) -> list[str]:
    """Write a group that follows itself once, as ``( )+``: any tokens up to ``longest``, or a whole element."""
    out: list[str] = []
    for token in tokens:
        out.append(token)
        for size in range(1, min(longest, len(out)) + 1):
            group = out[-size:]
            if out[-2 * size:-size] == group and not any("(" in t or ")" in t for t in group):
                out[-2 * size:] = ["(", *joined(out[-2 * size:-size], group), ")+"]
                break
            if out[-2 * size - 2:-size] == ["(", *group, ")+"]:
                out[-2 * size - 2:] = ["(", *joined(out[-2 * size - 1:-size - 1], group), ")+"]
                break
        else:
            if token.startswith("</"):
                fold_element(out, longest)
    return out


def fold_element(out: list[str], longer_than: int) -> None:
    """Fold the element that ends here into an equal one just before it, however long it is."""
    depth = size = 0
    for token in reversed(out):
        if token[0] in "()":
            return
        size += 1
        depth += 0 if isinstance(token, Slot) else 1 if token[1] == "/" else -1
        if not depth:
            break
    group = out[-size:]
    if size <= longer_than:
        return
    if out[-2 * size:-size] == group:
        out[-2 * size:] = ["(", *joined(out[-2 * size:-size], group), ")+"]
    elif out[-2 * size - 2:-size] == ["(", *group, ")+"]:
        out[-2 * size - 2:] = ["(", *joined(out[-2 * size - 1:-size - 1], group), ")+"]


def joined(held: list[str], group: list[str]) -> list[str]:
    """A group whose slots hold the texts of both."""
    return [Slot(f"{a.texts},{b.texts}") if isinstance(a, Slot) else a for a, b in zip(held, group, strict=True)]


def common(one: Sequence[str], two: Sequence[str]) -> list[str]:
    """Equal tokens of two wrappers; a slot keeps its texts if they are the same in both."""
    return [Slot(a.texts if a.texts == b.texts else None) if isinstance(a, Slot) else a for a, b in zip(one, two, strict=True)]


def groups(wrapper: list[str]) -> list[tuple[str, ...]]:
    """Top-level parts of a wrapper: single tokens and whole groups."""
    parts, depth, held = [], 0, []
    for token in wrapper:
        held.append(token)
        depth += (token == "(") - (token in (")+", ")?"))
        if not depth:
            parts.append(tuple(held))
            held = []
    return parts


def core(part: tuple[str, ...]) -> tuple[str, ...]:
    return part[1:-1] if part[0] == "(" else part


def gather(parts: list[tuple[str, ...]], known: list[tuple[str, ...]]) -> list[tuple[str, ...]]:
    """Take tokens that make up a group known from the other side as one part."""
    out, i = [], 0
    while i < len(parts):
        size = next((len(g) for g in known if tuple(t for p in parts[i:i + len(g)] for t in p) == g), 1)
        out.append(parts[i] if size == 1 else tuple(t for p in parts[i:i + size] for t in p))
        i += size
    return out


def align(wrapper: list[str], other: list[str]) -> list[str]:
    """The wrapper, generalised so that it also covers the other stream or wrapper."""
    if wrapper == other:
        return common(wrapper, other)
    a, b = groups(wrapper), groups(other)
    known = sorted({core(p) for p in a + b if p[0] == "("}, key=lambda g: (-len(g), g))
    a, b = gather(a, known), gather(b, known)
    out: list[str] = []

    def optional(parts: list[tuple[str, ...]]) -> None:
        plain: list[str] = []
        for part in [*parts, ("(",)]:
            if part[0] != "(":
                plain.extend(part)
                continue
            if plain:
                out.extend(["(", *plain, ")?"])
                plain = []
            if len(part) > 1:
                out.extend(part if part[-1] == ")?" else ["(", *part, ")?"])

    matcher = SequenceMatcher(None, [core(p) for p in a], [core(p) for p in b], autojunk=False)
    for kind, i, j, k, m in matcher.get_opcodes():
        if kind == "equal":
            for one, two in zip(a[i:j], b[k:m], strict=True):
                # A group that is optional or repeated on either side stays so.
                shape, texts = max(one, two, key=lambda p: (p[-1] == ")?", p[-1] == ")+")), common(core(one), core(two))
                out.extend(["(", *texts, shape[-1]] if shape[0] == "(" else texts)
        else:
            optional(a[i:j])
            optional(b[k:m])
    return out


def main_element(wrapper: list[str]) -> str:
    """The element of a wrapper that holds the main text."""
    path: list[str] = []
    weight: dict[str, int] = {}
    repeats = 0
    for token in wrapper:
        if token == "(":
            repeats += 1
        elif token in (")+", ")?"):
            repeats -= 1
        elif token.startswith("</"):
            if token[2:-1] in path:
                del path[len(path) - 1 - path[::-1].index(token[2:-1]):]
        elif token == "#":
            if not any(map(is_aside, path)):
                for element in path:
                    weight[element] = weight.get(element, 0) + (3 if repeats else 1)
        else:
            path.append(token[1:-1])
    for tag in MAIN:
        if found := [e for e in weight if e.split(".")[0] == tag]:
            return tag if len(found) > 1 else found[0]
    named = [e for e in weight if not MAIN_NAMES.isdisjoint(re.split("[.-]", e.partition(".")[2]))]
    return max(named, key=lambda e: (weight[e], e)) if named else ANY


def template(wrapper: list[str]) -> str:
    """Digests of the texts that every page has outside the main region; empty if no slot changes."""
    path: list[int] = []
    open_groups: list[int] = []
    # A group is optional if it ends so; that is known at its end only.
    optional: set[int] = set()
    for at, token in enumerate(wrapper):
        if token == "(":
            open_groups.append(at)
        elif token in (")+", ")?"):
            begin = open_groups.pop()
            if token == ")?":
                optional.update(range(begin, at))
    fixed: list[tuple[tuple[int, ...], str]] = []
    region: tuple[int, ...] | None = None
    for at, token in enumerate(wrapper):
        if isinstance(token, Slot):
            if token.texts and at not in optional:
                fixed.append((tuple(path), token.texts))
            elif not any(is_aside(wrapper[i][1:-1]) for i in path):
                if region is None:
                    region = tuple(path)
                while region != tuple(path[:len(region)]):
                    region = region[:-1]
        elif token.startswith("</"):
            # An optional group may hold only one end of an element.
            found = next((i for i in range(len(path) - 1, -1, -1) if wrapper[path[i]][1:] == token[2:]), None)
            if found is not None:
                del path[found:]
        elif token[0] == "<":
            path.append(at)
    while region and wrapper[region[-1]][1:-1].split(".")[0] not in REGIONS:
        region = region[:-1]
    if not region:
        return ""
    inside = {t for path, texts in fixed if path[:len(region)] == region for t in texts.split(",")}
    return ",".join(sorted({t for _, texts in fixed for t in texts.split(",")} - inside))


@lru_cache(64)
def digests(template: str) -> frozenset[str]:
    return frozenset(template.split(",")) - {""}


def main_text(page: Page, element: str, outside: frozenset[str] = frozenset()) -> str:
    """Text blocks inside the element, without what stands aside in it, one a line.

    A page that lacks the element uses its own article, also a lone one inside an element that looks like an aside,
    or all of its body. ``outside`` has digests of the template's texts, which are left out of a body.
    """
    def under(element: str, anywhere: bool = False) -> list[tuple[int, str]]:
        """Where the element begins, and the text, of each block in it."""
        found = []
        for (path, text), begins in zip(page.blocks, page.begins, strict=True):
            at = next((i for i, e in enumerate(path) if e == element or e.split(".")[0] == element), None)
            if at is not None and not any(map(is_aside, path[at if anywhere else 0:])):
                found.append((begins[at], text))
        return found

    for choice in dict.fromkeys([element, *MAIN]):
        if choice != ANY and (found := under(choice)):
            return "\n".join(text for _, text in found)
    for choice in MAIN:
        # Several articles in an aside are links to others.
        found = under(choice, anywhere=True)
        if len({begin for begin, _ in found}) == 1:
            return "\n".join(text for _, text in found)
    return "\n".join(text for path, text in page.blocks if not any(e.split(".")[0] == "header" or is_aside(e) for e in path)
                     and not (outside and digest(path, text) in outside))


def wrappers(pages: DataFrame, host: str, html: str, party_streams: int = PARTY_STREAMS) -> DataFrame:
    """The wrapper of each host, as a string of tokens, the main element it shows, and the template's texts if it shows none."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[tuple[str, str], list[str]] = {}
        size = 0

        def rows() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([h for h, _ in held], pa.string()), pa.array([t for _, t in held], pa.string()),
                                               pa.array(map(written, held.values()), pa.string())], names=["host", "tags", "wrapper"])

        for batch in batches:
            texts = plain_texts(batch.column(1))
            for start, stop in text_slices(texts):
                for own, text in zip(batch.column(0).slice(start, stop - start).to_pylist(), texts.slice(start, stop - start).to_pylist(), strict=True):
                    tokens = stream(Page(text))
                    key = own, hashlib.md5(" ".join(tokens).encode("utf-8", "replace")).hexdigest()
                    size += 0 if key in held else len(tokens)
                    held[key] = common(held[key], tokens) if key in held else tokens
                if size > HELD_TOKENS:
                    yield rows()
                    held.clear()
                    size = 0
        if held:
            yield rows()

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, wrapper = None, []

        def row() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([key[0]], pa.string()), pa.array([written(wrapper)])], names=["host", "wrapper"])

        for batch in batches:
            for *own, tokens in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if key != own and key is not None:
                    yield row()
                wrapper = align(wrapper, parsed(tokens)) if key == own else parsed(tokens)
                key = own
        if key is not None:
            yield row()

    def shown(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known = [parsed(w) for w in batch.column(1).to_pylist()]
            elements = [main_element(w) for w in known]
            fixed = [template(w) if e == ANY else "" for w, e in zip(known, elements, strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(elements, pa.string()), pa.array(fixed, pa.string())],
                                             names=["host", "wrapper", "element", "template"])

    # All pages with equal tags tell which slots change: one stream for each host and tags.
    same_tags = (pages.select(host, html).mapInArrow(read, "host string, tags string, wrapper string")
                 .repartition("host", "tags").sortWithinPartitions("host", "tags"))
    rows = same_tags.mapInArrow(merge, "host string, wrapper string").checkpoint()
    while True:
        most = rows.groupBy("host").count().agg(F.max("count")).first()[0] or 0
        parties = -(-most // party_streams)
        party = F.pmod(F.xxhash64("wrapper"), F.lit(max(parties, 1))).alias("_party")
        dealt = rows.select("host", party, "wrapper").repartition("host", "_party").sortWithinPartitions("host", "_party", "wrapper")
        rows = dealt.mapInArrow(merge, "host string, wrapper string")
        if parties <= 1:
            return rows.mapInArrow(shown, "host string, wrapper string, element string, template string")
        rows = rows.checkpoint()


def extract_main_text(pages: DataFrame, url: str = "url", html: str = "html", keep: list[str] | None = None) -> DataFrame:
    """Add ``text``: the main text of every page, its blocks in order, one a line.

    Left out are menus, page headers, footers, sidebars, notices, adverts, forms,
    scripts, styles, markup and reader comments. Character references are decoded and white
    space inside a block is one space. A null or empty page has an empty text; pages
    without a host share a wrapper.
    """
    keep = [c for c in (pages.columns if keep is None else keep) if c != "text"]
    hosted = pages.select(*[F.col(c).alias(f"k{i}") for i, c in enumerate(keep)], F.col(html).alias("_html"),
                          F.coalesce(F.lower(F.regexp_extract(url, "://([^/?#]*)", 1)), F.lit("")).alias("_host"))
    # Written first: Spark then knows their size, and sends them to the pages instead of moving pages if they are small.
    learned = work_path(pages.sparkSession, "wrappers", fresh=True)
    wrappers(hosted, "_host", "_html").select(F.col("host").alias("_host"), "element", "template").write.parquet(learned)
    known = pages.sparkSession.read.parquet(learned)
    both = hosted.join(known, "_host", "left").withColumn("_page", F.concat_ws(
        "\n", F.coalesce("element", F.lit(ANY)), F.coalesce("template", F.lit("")), F.coalesce("_html", F.lit(""))))

    def setup():
        def texts(pages: pa.Array) -> list[pa.Array]:
            found = []
            for page in pages.to_pylist():
                element, fixed, source = page.split("\n", 2)
                found.append(main_text(Page(source), element, digests(fixed)))
            return [pa.array(found, pa.string())]

        return texts

    return map_texts(both, "_page", "text string", setup, [f"k{i}" for i in range(len(keep))]).toDF(*keep, "text")


def run_main_text(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page and its length."""
    found = extract_main_text(spark.read.parquet(f"{root}/pages.parquet"), keep=["page_id", "url"])
    return found.withColumn("n_chars", F.length("text").cast("bigint"))
