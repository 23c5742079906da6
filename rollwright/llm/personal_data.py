"""Personal data in texts: fixed patterns, and further spans by weak supervision.

Four patterns give the base spans, which always stand. Looser patterns propose
more candidates. Labelers then vote on every candidate in the corpus: the strict
pattern, lists of known prefixes and domains, and words around the span; each
may abstain. Expectation-maximisation over the counts of vote patterns estimates how
reliable each labeler is and how likely each pattern marks personal data.
A logistic span classifier is trained on those likelihoods and decides which
candidates become spans. Only counts of patterns are gathered, whose number is
fixed by the labelers and features, not by the corpus.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollwright.llm.texts import map_texts, plain_texts, text_slices

KINDS = ("email", "ip", "card", "phone")
# The base patterns. The guards before a digit and the possessive repeats only save time: a match begins and ends
# where it would without them.
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile("[0-9]")
# Candidates that the base patterns miss: addresses with "at" and "dot" spelled out, numbers without a plus sign.
_SPELLED = re.compile(r"[ ]?[\[(]at[\])][ ]?[A-Za-z0-9-]+(?:(?:[ ]?[\[(]dot[\])][ ]?|\.)[A-Za-z0-9-]+)+")
_NUMBER = re.compile(r"(?<![\w+.-])\(?[0-9](?:[ ().-]{0,2}[0-9])++")

# Gazetteers: endings of mail domains; first digits of payment cards; first digits of numbers dialled abroad or long-distance.
ENDINGS = frozenset("com org net edu gov io de fr es uk eu at ch it nl".split())
CARD_STARTS = ("4", "51", "52", "53", "54", "55", "34", "37", "6011", "65")
DIAL_STARTS = ("00", "0", "1")
# Words that tell what a number or address nearby is, in the corpus's languages.
FOR_PERSONS = re.compile(r"\b(?:tel|phone|call|fax|mobile|cell|contact|mail|e-mail|email|write|card|visa|credit|telefon|anruf|"
                         r"handy|karte|téléphone|appel|carte|correo|llamar|teléfono|tarjeta|ip|address)\b", re.I)
FOR_THINGS = re.compile(r"\b(?:token|hash|key|password|id|version|isbn|order|invoice|page|line|year|copyright|no|nr|total|"
                        r"price|article|section)\b", re.I)
LABELERS = ("pattern", "gazetteer", "person words", "thing words", "shape")
ACCEPT_FROM = 0.5


def luhn(digits: str) -> bool:
    return sum(sum(divmod(2 * int(d), 10)) if i % 2 else int(d) for i, d in enumerate(reversed(digits))) % 10 == 0


def email_spans(text: str, middle: str = "@", rest: re.Pattern = _DOMAIN) -> Iterator[tuple[int, int]]:
    """Addresses from left to right: as many allowed characters as stand before the sign, then a domain."""
    done, at = 0, text.find(middle)
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        domain = rest.match(text, at + len(middle)) if start < at else None
        if domain:
            yield start, domain.end()
            done = domain.end()
        at = text.find(middle, max(at + 1, done))


def base_spans(text: str) -> list[tuple[str, int, int]]:
    """Spans of the fixed patterns by kind, then start; a match that fails its test is dropped."""
    found = [("email", *s) for s in email_spans(text)] if "@" in text else []
    if not _DIGIT.search(text):
        return found
    found += [("ip", *m.span()) for m in _IP.finditer(text)
              if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))]
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 13:
            digits = m[0].replace(" ", "").replace("-", "")
            if 13 <= len(digits) <= 19 and luhn(digits):
                found.append(("card", *m.span()))
    if "+" in text:
        found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= sum(map(str.isdigit, m[0])) <= 15]
    return found


def candidates(text: str, base: list[tuple[str, int, int]]) -> list[tuple[str, int, int]]:
    """Looser matches that touch no base span."""
    found = []
    lower = "at]" in text or "at)" in text
    for middle in ("[at]", "(at)") if lower else ():
        at = text.find(middle)
        while at >= 0:
            stop = at - (at > 0 and text[at - 1] == " ")
            start = stop
            while start > 0 and text[start - 1] in _LOCAL:
                start -= 1
            if start < stop and (rest := _SPELLED.match(text, stop)):
                found.append(("email", start, rest.end()))
            at = text.find(middle, at + 1)
    if _DIGIT.search(text):
        for m in _NUMBER.finditer(text):
            digits = sum(map(str.isdigit, m[0])) if m.end() - m.start() >= 7 else 0
            if 7 <= digits <= 19 and not text[m.end():m.end() + 1].isalnum():
                found.append(("card" if digits >= 13 else "phone", *m.span()))
    taken = sorted((s, e) for _, s, e in base)
    starts, reach = [s for s, _ in taken], list(accumulate((e for _, e in taken), max, initial=0))
    kept, done = [], 0
    for kind, start, end in sorted(found, key=lambda c: (c[1], -c[2])):
        # Free if no base span that begins before the end reaches beyond the start.
        if start >= done and reach[bisect_left(starts, end)] <= start:
            kept.append((kind, start, end))
            done = end
    return kept


def describe(text: str, span: tuple[str, int, int], strict: bool) -> tuple[str, str]:
    """The labelers' votes (1, 0 or - for each) and the span's features, both as short strings."""
    kind, start, end = span
    own, near = text[start:end], text[max(0, start - 40):start]
    digits = "".join(filter(str.isdigit, own))
    separators = len(own) - len(digits)
    person, thing = bool(FOR_PERSONS.search(near)), bool(FOR_THINGS.search(near))
    if kind == "email":
        known, shaped = own.rsplit(".", 1)[-1].rstrip(")] ").lower() in ENDINGS, True
    elif kind == "card":
        known, shaped = digits.startswith(CARD_STARTS), luhn(digits) and separators <= 4
    elif kind == "phone":
        known, shaped = own.startswith("+") or digits.startswith(DIAL_STARTS), 2 <= separators <= 7 and len(digits) >= 9
    else:
        known, shaped = not digits.startswith("0"), True
    votes = "".join(["1" if strict else "-", "1" if known else "0", "1" if person else "-", "0" if thing else "-",
                     "1" if shaped else "0"])
    return votes, f"{kind} {min(len(digits) // 3, 6)} {min(separators, 4)} {int(known)}{int(person)}{int(thing)}{int(shaped)}"


def count_patterns(docs: DataFrame, text: str) -> list[tuple[str, str, int]]:
    """How often each combination of votes and features occurs in the whole corpus."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[tuple[str, str]] = Counter()
        for batch in batches:
            texts = plain_texts(batch.column(0))
            for start, stop in text_slices(texts):
                for t in texts.slice(start, stop - start).to_pylist():
                    base = base_spans(t)
                    seen.update(describe(t, s, True) for s in base)
                    seen.update(describe(t, s, False) for s in candidates(t, base))
        votes, features = zip(*seen, strict=True) if seen else ((), ())
        yield pa.RecordBatch.from_arrays([pa.array(votes, pa.string()), pa.array(features, pa.string()),
                                          pa.array(seen.values(), pa.int64())], names=["votes", "features", "times"])

    counted = docs.select(text).mapInArrow(run, "votes string, features string, times bigint")
    return [tuple(r) for r in counted.groupBy("votes", "features").agg(F.sum("times")).orderBy("votes", "features").collect()]


def reliabilities(votes: np.ndarray, times: np.ndarray, rounds: int = 50) -> tuple[np.ndarray, np.ndarray]:
    """Expectation-maximisation: each pattern's likelihood to be personal data, and each labeler's rates of voting 1.

    ``votes`` holds 1, 0 or -1 (abstains) by pattern and labeler. The start is the share of
    votes for 1, and each rate has a few imagined votes, so that no labeler is ever certain.
    """
    cast = votes >= 0
    likely = np.clip(((votes == 1).sum(1) + 0.5) / (cast.sum(1) + 1), 0.05, 0.95)
    rates = np.zeros((2, votes.shape[1]))
    for _ in range(rounds):
        share = np.clip((likely * times).sum() / times.sum(), 0.01, 0.99)
        for side, weight in enumerate((1 - likely, likely)):
            weight = (weight * times)[:, None]
            rates[side] = ((weight * (votes == 1)).sum(0) + (4 if side else 1)) / ((weight * cast).sum(0) + 5)
        score = np.log(share / (1 - share)) + np.where(
            votes == 1, np.log(rates[1] / rates[0]), np.where(cast, np.log((1 - rates[1]) / (1 - rates[0])), 0)).sum(1)
        likely = 1 / (1 + np.exp(-np.clip(score, -30, 30)))
    return likely, rates


def parts(features: str) -> list[str]:
    kind, digits, separators, flags = features.split()
    return ["", kind, f"{kind} d{digits}", f"{kind} s{separators}", *(f"{kind} f{i}{f}" for i, f in enumerate(flags))]


def train_classifier(patterns: list[tuple[str, str, int]], steps: int = 300) -> dict[str, float]:
    """Weights of the span classifier, a logistic regression on the likelihoods that the votes give."""
    if not patterns:
        return {}
    votes = np.array([[{"1": 1, "0": 0, "-": -1}[v] for v in p[0]] for p in patterns])
    times = np.array([p[2] for p in patterns], float)
    likely, _ = reliabilities(votes, times)
    names = sorted({n for p in patterns for n in parts(p[1])})
    place = {n: i for i, n in enumerate(names)}
    x = np.zeros((len(patterns), len(names)))
    for row, p in zip(x, patterns, strict=True):
        row[[place[n] for n in parts(p[1])]] = 1
    weights = np.zeros(len(names))
    share = times / times.sum()
    for _ in range(steps):
        error = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30))) - likely
        weights -= 1.0 * (x.T @ (error * share) + 1e-4 * weights)
    return dict(zip(names, weights.tolist(), strict=True))


def all_spans(text: str, base: list[tuple[str, int, int]], weights: dict[str, float]) -> list[tuple[str, int, int]]:
    """Base spans and accepted candidates by kind, then start."""
    more = []
    for span in candidates(text, base) if weights else ():
        if span[0] == "card" and not luhn("".join(filter(str.isdigit, text[span[1]:span[2]]))):
            continue  # Such numbers only teach the labelers' reliability.
        score = sum(weights.get(n, 0.0) for n in parts(describe(text, span, False)[1]))
        if 1 / (1 + np.exp(-score)) >= ACCEPT_FROM:
            more.append(span)
    return sorted([*base, *more], key=lambda s: (KINDS.index(s[0]), s[1])) if more else base


def _spans(spans: list[list[tuple[str, int, int]]]) -> pa.Array:
    kind = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("stop", pa.int32())])
    return pa.array([[dict(zip(("kind", "start", "stop"), s, strict=True)) for s in own] for own in spans], pa.list_(kind))


def find_personal_data(docs: DataFrame, text: str = "text", keep: list[str] | None = None, redacted: bool = False) -> DataFrame:
    """Add ``base_spans`` and ``all_spans``: structs of ``kind``, ``start`` and ``stop`` (code points, end exclusive).

    Both are sorted by kind (email, ip, card, phone), then start; all base spans
    are among all spans. With ``redacted`` a column of that name holds the text with each span
    replaced by its kind in brackets. Null and empty texts have no spans. The whole corpus votes
    first, so every text is read twice.
    """
    weights = train_classifier(count_patterns(docs, text))

    def spans(texts: pa.Array) -> list[pa.Array]:
        texts = texts.to_pylist()
        base = [base_spans(t) for t in texts]
        every = [all_spans(t, b, weights) for t, b in zip(texts, base, strict=True)]
        clean = [pa.array([redact(t, e) for t, e in zip(texts, every, strict=True)], pa.string())] if redacted else []
        return [_spans(base), _spans(every), *clean]

    kind = "array<struct<kind:string,start:int,stop:int>>"
    return map_texts(docs, text, f"base_spans {kind}, all_spans {kind}" + ", redacted string" * redacted,
                     lambda: spans, keep)


def redact(text: str, spans: list[tuple[str, int, int]]) -> str:
    """The text with each span replaced by its kind; spans that overlap are replaced together, by the first one's kind."""
    out, done = [], 0
    for kind, start, stop in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= done:
            out += [text[done:start], f"[{kind}]"]
        done = max(done, stop)
    return "".join([*out, text[done:]])


def run_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document: counts of base spans by kind, their digest, and all spans."""
    found = find_personal_data(spark.read.parquet(f"{root}/documents.parquet"), keep=["doc_id"])
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["stop"].cast("string"))), ",")
    count = lambda kind: F.size(F.filter("base_spans", lambda s: s["kind"] == kind)).cast("bigint")
    return found.select("doc_id", *[count(k).alias(f"n_{k}") for k in KINDS], F.sha2(joined("base_spans"), 256).alias("base_sha256"),
                        joined("all_spans").alias("spans"))
