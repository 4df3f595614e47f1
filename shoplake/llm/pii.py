"""Personal data in texts: high-recall candidates, boosted trees, calibrated thresholds.

Strictly formatted addresses and numbers (``BASE_KINDS``) are always reported.
Beside them, loose generators propose overlapping spans, such as phone numbers
without a country code, obscured e-mail addresses and access tokens.
Gradient-boosted trees score every proposal by its format and by the words
around it.  For each kind, a threshold calibrated on examples that the trees
haven't seen decides which proposals are reported too.

The trees are fitted to ``examples`` labelled lines, written from templates
with a fixed seed: a bounded number that doesn't depend on the corpus.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession

BASE_KINDS = ("email", "ip", "card", "phone")
EXTRA_KINDS = ("obscured_email", "local_phone", "token")
EXAMPLES = 3000
LEAST_PRECISION = 0.97

Span = tuple[str, int, int]

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def _emails(text: str) -> Iterator[Span]:
    # Each domain looks back over what may stand before its @: linear even where a text is one long word.
    end = 0
    for m in _DOMAIN.finditer(text):
        start = m.start()
        while start > end and text[start - 1] in _LOCAL_PART:
            start -= 1
        if start < m.start():
            end = m.end()
            yield "email", start, end


def luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of those before it."""
    odd = sum(map(int, digits[-1::-2]))
    return (odd + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def base_spans(text: str) -> list[Span]:
    """Strictly formatted personal data, by kind as in ``BASE_KINDS`` and then by start."""
    found = list(_emails(text)) if "@" in text else []
    if text.count(".") > 2:
        found += [("ip", *m.span()) for m in _IP.finditer(text) if all(len(p := part.lstrip("0")) < 4 and int(p or 0) < 256 for part in m[0].split("."))]
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 16 and 16 <= len(d := _digits(m[0])) <= 19 and luhn(d):
            found.append(("card", *m.span()))
    if "+" in text:
        found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 8 <= len(_digits(m[0])) <= 15]
    return found


# Generators of further candidates, each behind a plain search that most texts fail.
_OBSCURED = re.compile(r"[A-Za-z0-9._-]{1,64} ?[\[(] ?at ?[\])] ?[A-Za-z0-9-]{1,64}(?: ?(?:\.|[\[(] ?dot ?[\])]) ?[A-Za-z0-9-]{1,64}){1,4}", re.I)
# From every start of a number, up to 15 digits however they are grouped, so that numbers before a phone number don't
# hide it; with fewer than 7 digits, only groups.
_LOCAL_PHONE = re.compile(
    r"(?<![0-9+])(?=((?:\(|(?<!\())(?:[0-9](?:[ ()./-]{0,3}[0-9]){6,14}(?![0-9])|[0-9]{2,5}\)?[ /-][0-9]{2,5}(?:[ -][0-9]{2,5}){0,3}(?![0-9A-Za-z]))))"
)
_TOKEN = re.compile(r"[A-Za-z0-9_+/=-]{20,}")
_TOKEN_NEAR = ("token", "key", "secret", "passw")
_HINTS = (
    re.compile(r"phone|call|tel\b|mobile|fax|dial|ring|text me", re.I),
    re.compile(r"mail|contact|write|reach", re.I),
    re.compile(r"token|api|key|secret|passw|auth", re.I),
    re.compile(r"order|invoice|isbn|page|version|item|year|total|score|chapter|commit|sha|digest|checksum|file|part", re.I),
)
_CONTEXT = 40


def candidates(text: str) -> list[Span]:
    """Spans that may be personal data; they can overlap each other and the base spans."""
    found, lower = [], text.lower()
    if any(at in lower for at in ("at)", "at]", "at )", "at ]")):
        found += [("obscured_email", *m.span()) for m in _OBSCURED.finditer(text)]
    if re.search("[0-9][0-9 )./-]{2}", text):
        found += [("local_phone", *m.span(1)) for m in _LOCAL_PHONE.finditer(text)]
    if any(hint in lower for hint in _TOKEN_NEAR):
        found += [("token", *m.span()) for m in _TOKEN.finditer(text) if re.search("[0-9]", m[0])]
    return found


def outermost(spans: list[Span]) -> list[Span]:
    """Spans without those that lie inside an earlier one of their kind; each kind's starts ascend."""
    kept, ends = [], {}
    for kind, start, end in spans:
        if end > ends.get(kind, 0):
            kept.append((kind, start, end))
            ends[kind] = end
    return kept


def features(text: str, span: Span) -> list[float]:
    """Format and context of a candidate as numbers."""
    kind, start, end = span
    own, before = text[start:end], text[max(0, start - _CONTEXT) : start]
    after = text[end : end + _CONTEXT]
    digits = sum(c.isdigit() for c in own)
    return [
        *(float(kind == k) for k in EXTRA_KINDS),
        float(len(own)),
        float(digits),
        digits / len(own),
        float(sum(c in " -/()" for c in own)),
        float(sum(c.isupper() for c in own)),
        len(set(own)) / len(own),
        float(own[0] in "0("),
        float(own.count(".")),
        float(before[-1:].isalpha() or after[:1].isalpha()),
        float(before.rstrip().endswith(("=", ":", '"', "'"))),
        *(float(bool(h.search(before))) for h in _HINTS),
        *(float(bool(h.search(after))) for h in _HINTS[:1]),
    ]


def labelled_lines(examples: int, seed: int = 7) -> list[tuple[str, str, int]]:
    """(kind, line, label): made-up lines, each with one candidate that is (1) or isn't (0) personal data."""
    r = random.Random(seed)
    number = lambda n: "".join(r.choices("0123456789", k=n))
    word = lambda: "".join(r.choices("abcdefghijklmnoprstuvw", k=r.randint(3, 9)))
    coded = lambda n: "".join(r.choices("abcdef0123456789" if r.random() < 0.5 else "ABCDEFGHJKLMNPQRSTabcdefghijkmnopqrst0123456789", k=n))
    fill = lambda: " ".join(word() for _ in range(r.randint(1, 5)))
    lines = []
    for i in range(examples):
        kind, label = EXTRA_KINDS[i % 3], int(r.random() < 0.5)
        if kind == "obscured_email":
            own = f"{word()}{r.choice(['', '.' + word()])} {r.choice(['(at)', '[at]'])} {word()} {r.choice(['(dot)', '[dot]', '.'])} {r.choice(['com', 'org', 'net'])}" if label else f"{word()} (at) {word()} . {word()}"
            lead = r.choice(["mail me:", "contact", "write to", "reach us", word()]) if label else r.choice(["meet", "page", "item", word()])
        elif kind == "local_phone":
            either = [f"{number(3)}-{number(3)}-{number(4)}", f"{number(3)}.{number(3)}.{number(4)}", number(10)]
            phones = [f"0{number(3)} {number(7)}", f"0{number(3)} {number(5)}", f"({number(3)}) {number(3)}-{number(4)}", f"(0{number(2)}) {number(8)}", f"0{number(2)}/{number(4)} {number(3)}"]
            others = [f"20{number(2)}-{number(2)}-{number(2)}", f"{number(3)} {number(3)}", f"{number(4)}-{number(4)}", f"1{number(r.randint(6, 14))}", f"3.{number(9)}", f"a{number(8)}f"]
            own = r.choice([*either, *(phones if label else others)])
            lead = r.choice(["phone", "call", "tel", "mobile", "dial", word() if own in phones else "ring"]) if label else r.choice(["order", "invoice", "isbn", "pages", "version", "total", "year", word()])
        else:
            own = coded(r.choice([20, 32, 40, 40, 64, 300]))
            lead = r.choice(['token = "', "api key: ", "secret=", "password: ", 'auth token "']) if label else r.choice(["commit ", "sha ", "digest: ", "checksum = ", "file ", f"{word()} "])
            lines.append((kind, f"{fill()} {lead}{own} {fill()}", label))
            continue
        lines.append((kind, f"{fill()} {lead} {own} {fill()}", label))
    return lines


@dataclass(frozen=True)
class Scorer:
    """Boosted trees as plain arrays, and each kind's threshold.

    A tree is (feature, threshold, left, right, value) by node; feature -1 marks a leaf.
    """

    trees: tuple[tuple[np.ndarray, ...], ...]
    weights: tuple[float, ...]
    thresholds: dict[str, float]

    def scores(self, rows: list[list[float]]) -> np.ndarray:
        x, total = np.array(rows, float), np.zeros(len(rows))
        for weight, (feature, cut, left, right, value) in zip(self.weights, self.trees):
            node = np.zeros(len(x), int)
            while (inner := feature[node] >= 0).any():
                at = node[inner]
                node[inner] = np.where(x[inner, feature[at]] <= cut[at], left[at], right[at])
            total += weight * value[node]
        return 1 / (1 + np.exp(-2 * total))

    def chosen(self, text: str) -> list[Span]:
        """The candidates of a text that reach their kind's threshold."""
        found = candidates(text)
        scores = self.scores([features(text, s) for s in found]) if found else []
        return outermost([s for s, p in zip(found, scores) if p >= self.thresholds[s[0]]])


def _tree(root) -> tuple[np.ndarray, ...]:
    nodes: list[list[float]] = []

    def add(node) -> int:
        at = len(nodes)
        nodes.append([-1, 0.0, 0, 0, node.prediction()])
        if node.getClass().getSimpleName() == "InternalNode":
            split = node.split()
            nodes[at][:2] = split.featureIndex(), split.threshold()
            nodes[at][2], nodes[at][3] = add(node.leftChild()), add(node.rightChild())
        return at

    add(root)
    feature, cut, left, right, value = zip(*nodes)
    return np.array(feature, int), np.array(cut), np.array(left, int), np.array(right, int), np.array(value)


def fit_scorer(spark: SparkSession, examples: int = EXAMPLES, least_precision: float = LEAST_PRECISION) -> Scorer:
    """Fit the trees to two thirds of the labelled lines and set the thresholds on the rest.

    A kind's threshold is the lowest score from which on ``least_precision`` of
    the unseen candidates are personal data; above 1, so never reached, if none is.
    """
    rows = [(kind, features(line, span), label) for kind, line, label in labelled_lines(examples) for span in outermost(candidates(line)) if span[0] == kind]
    seen, unseen = [r for i, r in enumerate(rows) if i % 3], rows[::3]
    table = spark.createDataFrame([(float(y), Vectors.dense(x)) for _, x, y in seen], ["label", "features"]).coalesce(1)
    model = GBTClassifier(maxIter=10, maxDepth=4, stepSize=0.3, seed=1).fit(table)
    trees = tuple(_tree(t._call_java("rootNode")) for t in model.trees)
    scorer = Scorer(trees, tuple(model.treeWeights), {})
    scores, thresholds = scorer.scores([x for _, x, _ in unseen]), {}
    for kind in EXTRA_KINDS:
        own = sorted(((p, y) for p, (k, _, y) in zip(scores, unseen) if k == kind), reverse=True)
        right, thresholds[kind] = 0, 1.1
        for n, (p, y) in enumerate(own, 1):
            right += y
            if right >= least_precision * n and (n == len(own) or own[n][0] < p):
                thresholds[kind] = p
    return Scorer(scorer.trees, scorer.weights, thresholds)


def find_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", scorer: Scorer | None = None) -> DataFrame:
    """(id, base, extra): personal data in every row's whole text.

    Both are arrays of (kind, start, end) in code points, the end exclusive:
    ``base`` the strictly formatted ones, ``extra`` those that the trees add.
    A null or empty text has none.
    """
    scorer = scorer or fit_scorer(docs.sparkSession)
    spans = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
    as_rows = lambda found: [{"kind": k, "start": s, "end": e} for k, s, e in found]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            base = [as_rows(base_spans(t)) for t in texts]
            extra = [as_rows(scorer.chosen(t)) for t in texts]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(base, spans), pa.array(extra, spans)], ["id", "base", "extra"])

    kind, item = docs.schema[id_col].dataType.simpleString(), "array<struct<kind:string,start:int,end:int>>"
    return docs.select(id_col, text_col).mapInArrow(search, f"id {kind}, base {item}, extra {item}")


def mask(text: str, spans: list[Span]) -> str:
    """``text`` with its spans replaced by their kinds in brackets; overlapping spans become one, named by the first."""
    out, at = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= at:
            out += [text[at:start], f"[{kind.upper()}]"]
        at = max(at, end)
    return "".join([*out, text[at:]])


def redact(docs: DataFrame, text_col: str = "text", scorer: Scorer | None = None) -> DataFrame:
    """``docs`` with the personal data in one column masked; null texts stay null, other columns as they are."""
    scorer = scorer or fit_scorer(docs.sparkSession)
    at = docs.columns.index(text_col)

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t and mask(t, base_spans(t) + scorer.chosen(t)) for t in batch.column(at).to_pylist()]
            yield batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type))

    return docs.mapInArrow(clean, docs.schema)
