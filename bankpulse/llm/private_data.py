"""Personal data: find it, judge doubtful finds by boosted trees, and redact it.

Four kinds have a strict form: email and IP addresses, card and phone numbers.
Wider patterns propose further spans that may be private, such as credentials,
long numbers or loosely written addresses. Where the text itself says what a
proposal is (``password:`` or ``account`` before it, the form of a date or an
amount), that decides. Boosted trees judge the unclear ones by their form and by
the words around them. They learn from the clear finds of the documents and from
ordinary words, never from unclear ones. The threshold is set on finds held out.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bankpulse.llm.boosting import BoostedTrees, fit_trees
from bankpulse.llm.words import slices
from bankpulse.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone", "secret", "number", "contact")
TRAINING_DOCUMENTS = 5_000
MIN_PRECISION = 0.98

_DIGIT = re.compile("[0-9]")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_ASSIGNED = r"\b(?:token|password|passwd|secret|api[_-]?key|pwd)\b"
_PROPOSALS = re.compile(
    rf"(?P<secret>(?i:{_ASSIGNED})\s{{0,3}}[=:]\s{{0,3}}[\"']?(?P<value>[^\s\"']{{6,}})|\b[A-Z0-9]{{16,}}\b|\b[0-9a-f]{{24,}}\b)"
    r"|(?P<number>(?<![0-9A-Za-z])[0-9][0-9 ().-]{5,}[0-9](?![0-9A-Za-z]))"
)
_SPELLED_AT = re.compile(r" ?(?:\(at\)|\[at\]) ?[A-Za-z0-9.-]{2,}")
_HINTS = re.compile(r"(?i)token|password|passwd|secret|key|phone|tel|mail|card|account|iban|ssn|contact|call")
_LETTER_CODE = re.compile("[A-Z]{16}|[a-f]{24}")
_PASSWORD = re.compile(r"(?i)password|passwd|pwd")
_PLAIN_VALUE = re.compile(r"(?i)[a-z_-]+\s*[=:]\s*[^\W\d_]+[.,;:!?)]*")
_SECRET_WORDS = re.compile(r"(?i)\b(?:token|password|passwd|secret|api[ _-]?key|key|pwd)\b")
_NUMBER_WORDS = re.compile(
    r"(?i)\b(?:(?:tele)?phone|telefon|téléphone|teléfono|mobile|account|konto|passport|identity|social security)\w*"
    r"|\b(?:tel|fax|call|acct|iban|ssn|id|card|compte|cuenta)\b"
)
_DATE_OR_AMOUNT = re.compile(
    r"(?:1[0-9]|20)[0-9]{2}-[01][0-9]-[0-3][0-9](?: [0-2][0-9])?|[0-3]?[0-9]([.-])[01]?[0-9]\1(?:1[0-9]|20)[0-9]{2}"
    r"|(?:1[0-9]|20)[0-9]{2} ?- ?(?:1[0-9]|20)[0-9]{2}|[0-9]+\.[0-9]{1,2}"
)


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def strict_spans(text: str) -> list[tuple[int, int, str]]:
    """Spans of the four strict kinds, leftmost and non-overlapping for each kind: (start, end, kind)."""
    found, last = [], 0
    if "@" not in text and not _DIGIT.search(text):
        return found
    for match in _DOMAIN.finditer(text):
        start = match.start()
        while start > last and text[start - 1] in _LOCAL:
            start -= 1
        if start < match.start():
            found.append((start, match.end(), "email"))
            last = match.end()
    for match in _IP.finditer(text):
        if all(len(part.lstrip("0")) < 4 and int(part) <= 255 for part in match.group().split(".")):
            found.append((*match.span(), "ip"))
    for match in _CARD.finditer(text):
        digits = _digits(match.group())
        if 14 <= len(digits) <= 19 and luhn(digits):
            found.append((*match.span(), "card"))
    for match in _PHONE.finditer(text):
        if 10 <= len(_digits(match.group())) <= 15:
            found.append((*match.span(), "phone"))
    return sorted(found, key=lambda x: (x[0], KINDS.index(x[2])))


def describe(text: str, start: int, end: int) -> list[float]:
    """Form and context of a proposed span."""
    span = text[start:end]
    counts = Counter(span)
    digits, letters = sum(c.isdigit() for c in span), sum(c.isalpha() for c in span)
    spread = -sum(n / len(span) * math.log2(n / len(span)) for n in counts.values())
    turns = sum(a.isdigit() != b.isdigit() for a, b in zip(span, span[1:]))
    before, after = text[max(0, start - 30) : start], text[end : end + 30]
    near = before + " " + after
    return [
        len(span), digits / len(span), letters / len(span), spread, turns / len(span),
        sum(c.isupper() for c in span) / len(span), float("=" in span or ":" in span), sum(c in " -.()" for c in span) / len(span),
        float(bool(_HINTS.search(span))), float(bool(_HINTS.search(near))), sum(c.isdigit() for c in near) / max(1, len(near)),
        float(before[-1:] in ("", " ", "\n")), float("at" in span and not digits),
    ]


def proposals(text: str, strict: list[tuple[int, int, str]]) -> list[tuple[int, int, str]]:
    """Wider finds that touch no strict span, and secrets that no strict span covers whole."""
    found = []
    if not (_DIGIT.search(text) or any(sign in text for sign in ("=", ":", "(at)", "[at]")) or _LETTER_CODE.search(text)):
        return found
    covered, last, i = sorted((a, b) for a, b, _ in strict), 0, 0
    for match in _SPELLED_AT.finditer(text):  # from the sign back to where the name starts
        start = match.start()
        while start > last and text[start - 1] in _LOCAL:
            start -= 1
        at = bisect_left(covered, (match.end(),))
        if match.start() - start > 1 and not any(b > start for _, b in covered[max(0, at - 1) : at]):
            found.append((start, match.end(), "contact"))
            last = match.end()
    covered = sorted(covered + [(a, b) for a, b, _ in found])
    for match in _PROPOSALS.finditer(text):
        while i < len(covered) and covered[i][1] <= match.start():
            i += 1
        touching = covered[i : bisect_left(covered, (match.end(),), i)]
        if match.lastgroup == "secret":
            start, end = match.span("value" if match["value"] else "secret")
            touching = [(a, b) for a, b in touching if a <= start and end <= b]
        if not touching:
            found.append((*match.span(), match.lastgroup))
    return sorted(found)


def known(text: str, start: int, end: int, kind: str) -> bool | None:
    """Whether a proposal is private, as far as its form and the words near it tell; None if they don't.

    A plain word after ``token:`` or ``secret:`` may be prose, after ``password:``
    it is a password. A number of a card's length without such words is harmless,
    as its check digit is wrong.
    """
    value, near = text[start:end], f"{text[max(0, start - 30) : start]} {text[end : end + 15]}"
    if kind == "contact":
        return None
    if any(c.isalpha() for c in value):
        if "=" in value or ":" in value:
            return True if _PASSWORD.match(value) or not _PLAIN_VALUE.fullmatch(value) else None
        return True if any(c.isdigit() for c in value) or _SECRET_WORDS.search(near) else None
    if _DATE_OR_AMOUNT.fullmatch(value):
        return False
    if _NUMBER_WORDS.search(near) or _SECRET_WORDS.search(near):
        return True
    return False if value.isdigit() and 14 <= len(value) <= 19 else None


@dataclass
class PrivateDataModel:
    trees: BoostedTrees
    threshold: float

    def spans(self, text: str) -> tuple[list[tuple[int, int, str]], list[tuple[int, int, str]]]:
        """Strict spans, and all spans including accepted proposals."""
        strict = strict_spans(text)
        wider = proposals(text, strict)
        if not wider:
            return strict, strict
        private = [known(text, *span) for span in wider]
        unclear = [i for i, answer in enumerate(private) if answer is None]
        if unclear:
            chance = self.trees.probability(np.array([describe(text, *wider[i][:2]) for i in unclear]))
            for i, p in zip(unclear, chance):
                private[i] = p >= self.threshold
        kept = [span for span, ok in zip(wider, private) if ok]
        return strict, sorted(strict + kept, key=lambda x: (x[0], KINDS.index(x[2]), x[1]))


def _examples(text: str) -> Iterator[tuple[list[float], float]]:
    """Spans whose nature is known without a person: clear finds, and plain text."""
    strict = strict_spans(text)
    for a, b, _ in strict:
        yield describe(text, a, b), 1.0
    for a, b, kind in proposals(text, strict):
        private = known(text, a, b, kind)
        if private is not None:
            yield describe(text, a, b), float(private)
    for match in list(re.finditer(r"\S{4,}", text))[:: max(1, len(text) // 400)]:
        if not any(a < match.end() and b > match.start() for a, b, _ in strict) and not _PROPOSALS.search(match.group()):
            yield describe(text, *match.span()), 0.0


def train_private_data_model(documents: DataFrame, text: str = "text", max_documents: int = TRAINING_DOCUMENTS) -> PrivateDataModel:
    """Fit the trees to about ``max_documents`` documents with digits or named secrets, chosen by a hash of their text.

    The threshold is the lowest at which ``MIN_PRECISION`` of the accepted
    examples of a held-out fifth are private.
    """
    source = documents.select(F.col(text).alias("text")).filter(F.col("text").rlike(rf"[0-9]|(?i){_ASSIGNED}\s{{0,3}}[=:]"))
    share = min(1.0, max_documents / max(1, source.count()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            rows = [example for text in batch.column(0).to_pylist() for example in _examples(text)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[0] for r in rows], pa.list_(pa.float64())), pa.array([r[1] for r in rows], pa.float64())], names=["x", "y"]
            )

    chosen = source.filter(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < int(share * 1_000_000) + 1).dropDuplicates()
    rows = chosen.mapInArrow(run, "x array<double>, y double").limit(20 * max_documents).collect()
    width = len(describe("0", 0, 1))
    x = np.array([row.x for row in rows], dtype=float).reshape(-1, width)
    y = np.array([row.y for row in rows], dtype=float)
    order = np.lexsort((*x.T, y))
    held = order[::5]
    rest = np.setdiff1d(order, held)
    trees = fit_trees(x[rest], y[rest])
    chance = trees.probability(x[held])
    ranked = np.argsort(-chance, kind="stable")
    precision = np.cumsum(y[held][ranked]) / np.arange(1, len(ranked) + 1)
    good = np.flatnonzero(precision >= MIN_PRECISION)
    return PrivateDataModel(trees, max(0.5, float(chance[ranked][good[-1]])) if len(good) else 1.1)


_SPAN = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
SPAN_SCHEMA = "array<struct<kind:string,start:int,end:int>>"


def find_private_data(
    documents: DataFrame, key: str = "doc_id", text: str = "text", model: PrivateDataModel | None = None
) -> DataFrame:
    """Spans of personal data in every text: (key, strict_spans, spans, redacted).

    Positions count code points; ends are exclusive. ``redacted`` is the text with
    every span replaced by its kind in brackets; overlapping spans become one.
    Null texts have no spans and stay null; repeated rows stay.
    """
    model = model or train_private_data_model(documents, text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            texts = batch.column(1).to_pylist()
            found = [model.spans(t or "") for t in texts]
            as_spans = [pa.array([[{"kind": k, "start": a, "end": b} for a, b, k in f[i]] for f in found], pa.list_(_SPAN)) for i in (0, 1)]
            redacted = [redact(t, f[1]) if f[1] else t for t, f in zip(texts, found)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *as_spans, pa.array(redacted, pa.string())], names=[key, "strict_spans", "spans", "redacted"])

    source = documents.select(key, F.col(text).alias("text"))
    kind = source.schema[key].dataType.simpleString()
    return source.mapInArrow(run, f"`{key}` {kind}, strict_spans {SPAN_SCHEMA}, spans {SPAN_SCHEMA}, redacted string")


def redact(text: str, spans: list[tuple[int, int, str]]) -> str:
    parts, at = [], 0
    for start, end, kind in spans:
        if start >= at:
            parts += [text[at:start], f"[{kind}]"]
        at = max(at, end)
    return "".join(parts) + text[at:]


def redact_documents(documents: DataFrame, text: str = "text") -> DataFrame:
    """All rows and columns, with personal data in the texts replaced by its kind in brackets.

    Null and empty texts stay as they are, and so do repeated rows; an empty table stays empty.
    """
    model = train_private_data_model(documents, text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            at = batch.schema.get_field_index(text)
            texts = [t and redact(t, model.spans(t)[1]) for t in batch.column(at).to_pylist()]
            yield batch.set_column(at, batch.schema.field(at), pa.array(texts, pa.string()))

    return documents.mapInArrow(run, documents.schema)


def private_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and positions of the personal data in every document."""
    found = find_private_data(read_table(spark, data_dir, "documents"))

    def listed(column: str) -> Column:
        return F.array_join(F.transform(column, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    counts = [F.expr(f"size(filter(strict_spans, s -> s.kind = '{kind}'))").cast("long").alias(f"n_{kind}") for kind in KINDS[:4]]
    return found.select("doc_id", *counts, F.sha2(listed("strict_spans").cast("binary"), 256).alias("base_sha256"), listed("spans").alias("spans"))
