"""Personal data in texts, found by several labelers that vote.

Plain rules give the certain spans: e-mail addresses, IP addresses, card numbers
that pass their checksum and international phone numbers.  Those always stay.
Looser patterns propose further spans: written-out addresses, local phone
numbers, card numbers with a wrong digit and secret tokens.  Each proposal is
voted on by labelers that look at its form, at lists of known names and at the words
before it.  Expectation-maximisation estimates from all texts how reliable each
labeler is; the votes so weighed train the classifier that decides on a span
by its form and context.
"""

import hashlib
import re
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyledger.llm.arrow_text import blocks

#: Kinds of spans, in the order in which spans of one start are listed.
KINDS = ("email", "ip", "card", "phone", "secret")
BASE_KINDS = KINDS[:4]

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

#: Looser forms of each kind. A secret may have any length, such as a signature or a key on one line; its run is taken whole, without going back.
_PROPOSALS = {
    "email": re.compile(r"(?<![\w.])[\w.+-]{1,64}(?: ?[\[(] ?at ?[\])] ?| at )[\w-]{1,63}(?:(?: ?[\[(] ?dot ?[\])] ?| dot |\.)[\w-]{1,63}){1,4}"),
    "card": re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9]){11,18}(?![0-9])"),
    "phone": re.compile(r"(?<![0-9+(])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])"),
    "secret": re.compile(r"(?<![\w+/=-])[A-Za-z0-9+/_=-]{16,}+(?![\w+/=-])"),
}
#: Words before a span that speak for its kind.
_CONTEXT = {
    "email": {"email", "e-mail", "mail", "contact", "write", "address", "reach"},
    "card": {"card", "visa", "mastercard", "amex", "credit", "debit", "payment", "pay"},
    "phone": {"phone", "tel", "telephone", "call", "mobile", "cell", "fax", "contact", "whatsapp"},
    "secret": {"token", "password", "passwd", "secret", "key", "apikey", "api_key", "bearer", "pwd"},
}
#: Words before a span that speak against any kind.
_OTHER_NUMBERS = {"isbn", "issn", "version", "order", "invoice", "doi", "page", "sha1", "sha256", "commit", "id"}
#: Known names: top-level domains, first digits of card issuers, area codes of service and test numbers.
_DOMAINS_KNOWN = {"com", "org", "net", "edu", "gov", "io", "info", "de", "fr", "es", "uk", "eu"}
_CARD_ISSUERS = ("34", "35", "36", "37", "4", "51", "52", "53", "54", "55", "60", "62", "65")
_SERVICE_AREAS = {"000", "111", "123", "999"}
LABELERS = ("form", "names", "context", "other")


def passes_luhn(digits: str) -> bool:
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def certain_spans(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of what the plain rules find, by start and then kind."""
    found = []
    at, free = text.find("@"), 0
    while at >= 0:
        # An address starts at the first character before '@' that may be in one; a failed '@' ends its search.
        start = free + len(text[free:at].rstrip(_LOCAL))
        if start < at and (m := _DOMAIN.match(text, at + 1)):
            found.append((start, m.end(), "email"))
            free = m.end()
        else:
            free = at + 1
        at = text.find("@", free)
    for m in _IP.finditer(text):
        if all(len(x.lstrip("0")) <= 3 and int(x.lstrip("0") or 0) <= 255 for x in m[0].split(".")):
            found.append((*m.span(), "ip"))
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "") if m.end() - m.start() <= 38 else ""
        if 12 <= len(digits) <= 19 and passes_luhn(digits):
            found.append((*m.span(), "card"))
    for m in _PHONE.finditer(text):
        if 9 <= sum(m[0].count(d) for d in "0123456789") <= 15:
            found.append((*m.span(), "phone"))
    return sorted(found, key=lambda x: (x[0], KINDS.index(x[2])))


def _votes(kind: str, text: str, start: int, end: int) -> tuple[str, str]:
    """One vote for each labeler ('+', '-' or '0' for none), and the span's features."""
    span, before = text[start:end], text[max(0, start - 48) : start].lower()
    near = set(re.findall(r"[\w-]+", before)[-4:])
    digits = "".join(c for c in span if c in "0123456789")
    context = bool(near & _CONTEXT[kind])
    if kind == "email":
        form = "[" in span or "(" in span
        names = re.split(r"\W+", span.lower().rstrip(")] "))[-1] in _DOMAINS_KNOWN
    elif kind == "card":
        form = len(digits) in (15, 16) and len(set(digits)) > 3
        names = digits.startswith(_CARD_ISSUERS)
    elif kind == "phone":
        form = span[0] == "(" or len(set(re.findall(r"[ .-]", span))) == 1
        names = digits[:3] not in _SERVICE_AREAS
    else:
        kinds = sum(any(lo <= c <= hi for c in span) for lo, hi in ("az", "AZ", "09"))
        form = kinds > 1 and len(digits) >= 4 and len(set(span)) >= 8
        names = text[max(0, start - 1) : start] in ("'", '"') and text[end : end + 1] in ("'", '"')
    votes = ("+" if form else "-") + ("+" if names else "-") + ("+" if context else "0") + ("-" if near & _OTHER_NUMBERS else "0")
    shape = min(9, len(span) // 8), len(digits) * 4 // max(1, len(span)), any(c in " .-" for c in span), bool(re.search(r"[:=] ?[\"']?$", before))
    return votes, "".join(str(int(x)) for x in (*shape, form, names, context, bool(near & _OTHER_NUMBERS)))


def proposals(text: str, certain: list[tuple[int, int, str]]) -> list[tuple[int, int, str, str, str]]:
    """(start, end, kind, votes, features) of looser matches that touch no certain span and no earlier match."""
    has_digit = any(d in text for d in "0123456789")
    taken = [(a, b) for a, b, _ in certain]
    ends = np.maximum.accumulate([b for _, b in taken]).tolist() if taken else []
    starts = [a for a, _ in taken]
    found = []
    for kind, pattern in _PROPOSALS.items():
        if kind == "email" and " at " not in text and "at]" not in text and "at )" not in text and "at)" not in text or kind != "email" and not has_digit:
            continue
        for m in pattern.finditer(text):
            i = bisect_left(starts, m.end())
            if i and ends[i - 1] > m.start() or kind == "secret" and not any(c in "0123456789" for c in m[0]):
                continue
            found.append((*m.span(), kind, *_votes(kind, text, *m.span())))
    out, end = [], 0
    for x in sorted(found, key=lambda x: (x[0], KINDS.index(x[2]))):
        if x[0] >= end:
            out.append(x)
            end = x[1]
    return out


@dataclass(frozen=True)
class SpanModel:
    """What each labeler's votes and each feature are worth.

    ``reliability``: of each kind and labeler, how often a vote for is cast on true and on false spans.
    ``weights``: of each kind, the bias and the weights of the features.
    """

    reliability: dict[str, np.ndarray]
    weights: dict[str, np.ndarray]

    def probability(self, kind: str, features: str) -> float:
        w = self.weights.get(kind)
        return 0.0 if w is None else float(1 / (1 + np.exp(-(_vector(features) @ w))))


def _vector(features: str) -> np.ndarray:
    length, digits, *flags = map(int, features)
    return np.array([1, length / 9, digits / 4, *flags], float)


def _estimate(votes: list[str], counts: np.ndarray, turns: int = 50) -> tuple[np.ndarray, np.ndarray]:
    """Expectation-maximisation over vote patterns: each pattern's probability of being true, and the reliabilities."""
    cast = np.array([[{"-": 0, "0": 1, "+": 2}[v] for v in x] for x in votes])
    true = np.clip((cast - 1).sum(1) / len(LABELERS) * 0.8 + 0.5, 0.05, 0.95)  # starts at the majority's view
    for _ in range(turns):
        # Rows: false, true; a count of one for each possible vote keeps probabilities off zero.
        weight = np.stack([(1 - true) * counts, true * counts])
        rate = np.stack([[[1 + w[cast[:, j] == v].sum() for v in range(3)] for j in range(cast.shape[1])] for w in weight])
        rate /= rate.sum(2, keepdims=True)
        prior = (weight.sum(1) + 1) / (counts.sum() + 2)
        odds = np.log(prior)[:, None] + np.log(rate[:, np.arange(cast.shape[1]), cast]).sum(2)
        true = 1 / (1 + np.exp(np.clip(odds[0] - odds[1], -30, 30)))
    return true, rate


def _train(x: np.ndarray, y: np.ndarray, counts: np.ndarray, turns: int = 30) -> np.ndarray:
    """Logistic regression on soft labels, by Newton's method with a small ridge."""
    w = np.zeros(x.shape[1])
    for _ in range(turns):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (counts * (y - p)) - w
        w = w + np.linalg.solve((x * (counts * p * (1 - p))[:, None]).T @ x + np.eye(len(w)), slope)
    return w


def fit_span_model(docs: DataFrame, text: str = "text") -> SpanModel:
    """Learn the labelers' reliabilities and the span classifier from the proposals in all texts.

    Only counts of vote and feature patterns reach the driver; there are a few thousand patterns at most.
    """

    def patterns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[tuple[str, str, str], int] = {}
        for batch in blocks(batches):
            for t in batch.column("text").to_pylist():
                for _, _, *pattern in proposals(t or "", certain_spans(t or "")):
                    counts[tuple(pattern)] = counts.get(tuple(pattern), 0) + 1
        columns = [pa.array([k[i] for k in counts], pa.string()) for i in range(3)]
        yield pa.RecordBatch.from_arrays([*columns, pa.array(counts.values(), pa.int64())], ["kind", "votes", "features", "n"])

    found = docs.select(F.col(text).alias("text")).mapInArrow(patterns, "kind string, votes string, features string, n long")
    rows = found.groupBy("kind", "votes", "features").agg(F.sum("n").alias("n")).orderBy("kind", "votes", "features").collect()
    reliability, weights = {}, {}
    for kind in sorted({r.kind for r in rows}):
        own = [r for r in rows if r.kind == kind]
        counts = np.array([r.n for r in own], float)
        true, reliability[kind] = _estimate([r.votes for r in own], counts)
        weights[kind] = _train(np.stack([_vector(r.features) for r in own]), true, counts)
    return SpanModel(reliability, weights)


def listed(spans: list[tuple[int, int, str]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


def all_spans(text: str, model: SpanModel, least: float = 0.5) -> tuple[list[tuple[int, int, str]], list[tuple[int, int, str]]]:
    """The certain spans of a text, and those together with the proposals that the classifier accepts."""
    certain = certain_spans(text)
    added = [(a, b, kind) for a, b, kind, _, features in proposals(text, certain) if model.probability(kind, features) >= least]
    return certain, sorted(certain + added, key=lambda x: (x[0], KINDS.index(x[2])))


def _map_texts(docs: DataFrame, text: str, fields: list[T.StructField], values, keep: list[str]) -> DataFrame:
    """Columns ``keep`` of ``docs`` and new ones made of each text by ``values``; new columns replace old ones of their name."""
    names = {f.name.lower() for f in fields}
    kept = [c for c in keep if c.lower() not in names]
    kind = T.StructType([docs.schema[c] for c in kept] + fields)
    to_arrow = {"bigint": pa.int64(), "string": pa.string()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, text):
            rows = [values(t) for t in batch.column(text).to_pylist()]
            new = [pa.array([r[i] for r in rows], to_arrow[f.dataType.simpleString()]) for i, f in enumerate(fields)]
            yield pa.RecordBatch.from_arrays([batch.column(c) for c in kept] + new, kind.names)

    return docs.select(*dict.fromkeys(f"`{c}`" for c in [*kept, text])).mapInArrow(run, kind)


def find_personal_data(docs: DataFrame, model: SpanModel, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``docs``, or its columns ``keep``, with n_email, n_ip, n_card, n_phone, base_sha256 and spans.

    The counts and the digest are of the certain spans; ``spans`` lists all as
    kind:start:end in code points, the end exclusive, by start.  A null text has
    none.  Columns of these names are replaced, all others stay.
    """

    def values(t: str | None) -> tuple:
        certain, every = all_spans(t or "", model)
        kinds = [k for _, _, k in certain]
        return *(kinds.count(k) for k in BASE_KINDS), hashlib.sha256(listed(certain).encode()).hexdigest(), listed(every)

    fields = [T.StructField(f"n_{k}", T.LongType()) for k in BASE_KINDS] + [T.StructField(c, T.StringType()) for c in ("base_sha256", "spans")]
    return _map_texts(docs, text, fields, values, docs.columns if keep is None else keep)


def mask_personal_data(docs: DataFrame, model: SpanModel, text: str = "text") -> DataFrame:
    """``docs`` with every span in the text replaced by its kind, as in ``[EMAIL]``; overlapping spans become one."""

    def values(t: str | None) -> tuple:
        if t is None:
            return (None,)
        out, at = [], 0
        for start, end, kind in all_spans(t, model)[1]:
            if start >= at:
                out += [t[at:start], f"[{kind.upper()}]"]
            at = max(at, end)
        return ("".join([*out, t[at:]]),)

    return _map_texts(docs, text, [T.StructField(text, T.StringType())], values, docs.columns).select(*[f"`{c}`" for c in docs.columns])
