"""Find and redact personal data: fixed formats, and boosted trees over further candidates.

Fixed patterns find e-mail and IP addresses, payment cards and international phone
numbers.  They miss what runs into its neighbours or is written in another way, so generous patterns
propose further spans, which may overlap.  Gradient-boosted trees judge each by
its format and the words around it; a calibrated threshold selects, and of
overlapping spans the likeliest stays.  The trees are trained when the job starts, on
labelled examples made up for it.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.learning import BoostedTrees, Calibration, recall_threshold
from ledgerloom.llm.tables import Covered, documents, texts_of

Span = tuple[int, int, int]

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "id", "account")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGIT = re.compile("[0-9]")

#: What follows the name in an address that is written around filters; the name is read backwards from there.
_AT_DOMAIN = re.compile(r" ?(?:\(at\)|\[at\]|@) ?[\w-]++(?: ?(?:\(dot\)|\[dot\]|\.) ?[\w-]++)+", re.A)
_NAME = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789_.+-")
#: Generous patterns and the kind each proposes; their spans may overlap.
PROPOSALS = (
    (1, re.compile(r"(?<![0-9])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?![0-9])")),
    (2, re.compile(r"(?<![0-9])[0-9]{13,19}(?![0-9])")),
    (2, re.compile(r"(?<![0-9])[0-9]{4}(?:[ -][0-9]{4}){3}(?![0-9])")),
    (3, re.compile(r"\+?(?:[0-9]{1,3}[ .-])?\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9])")),
    (3, re.compile(r"(?<![\w+.,/-])(?<![0-9] )\(?[0-9]{2,5}\)?(?:[ ./-][0-9]{2,8}){1,6}(?![\w/-]|[ .][0-9])", re.A)),
    (4, re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])")),
    (5, re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])")),
)
#: Words before a span that speak for a kind, and words that speak for something else.
HINTS = (
    "mail contact write",
    "ip host server address login",
    "card visa credit pay",
    "phone tel call fax mobile handy fono móvil appel llam",
    "ssn social security tax",
    "iban account bank transfer",
    "order invoice isbn serial part version release total ref number build sku",
)
CONTEXT = 32
RECALL = 0.98


def luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def _digits(text: str) -> str:
    return "".join(_DIGIT.findall(text))


def _is_octet(digits: str) -> bool:
    value = digits.lstrip("0")
    return len(value) <= 3 and int(value or 0) <= 255


def _addresses(text: str, domain: re.Pattern, name: frozenset[str]) -> Iterator[Span]:
    """Addresses, found from their domain outwards, so a long run of letters is read once."""
    last = 0
    for match in domain.finditer(text):
        start = match.start()
        while start > last and text[start - 1] in name:
            start -= 1
        if start < match.start():
            yield 0, start, match.end()
            last = match.end()


def base_personal_data(text: str) -> list[Span]:
    """``(kind number, start, end)`` of the fixed formats, by kind and start."""
    found = list(_addresses(text, _DOMAIN, _LOCAL)) if "@" in text else []
    if _DIGIT.search(text):
        found += [(1, *m.span()) for m in _IP.finditer(text) if all(_is_octet(p) for p in m[0].split("."))]
        for match in _CARD.finditer(text):
            digits = _digits(match[0])
            if 13 <= len(digits) <= 19 and luhn(digits):
                found.append((2, *match.span()))
        found += [(3, *m.span()) for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return found


def proposals(text: str) -> list[Span]:
    if not _DIGIT.search(text) and "@" not in text and "at)" not in text and "at]" not in text:
        return []
    return [*_addresses(text, _AT_DOMAIN, _NAME), *((kind, *m.span()) for kind, pattern in PROPOSALS for m in pattern.finditer(text))]


def span_features(text: str, span: Span) -> list[float]:
    """Format and context of a proposed span as numbers."""
    kind, start, end = span
    body, digits = text[start:end], _digits(text[start:end])
    before, after = text[max(start - CONTEXT, 0) : start].lower(), text[end : end + 1]
    last = before[-1:]
    octets = [int(p) if len(p) < 4 and p.isdecimal() else 999 for p in body.split(".")]
    return [
        *(float(kind == k) for k in range(len(KINDS))),
        len(body),
        len(digits),
        len(set(digits)),
        float(len(digits) > 12 and luhn(digits)),
        float(digits[:1] in ("3", "4", "5", "6")),
        float(digits[:3] in ("978", "979")),
        float(max(octets) <= 255),
        float(octets[0] > 9),
        sum(c in " -./()" for c in body),
        float(digits[:1] == "0"),
        float(kind == 3 and 8 <= len(digits) <= 15),
        float(last.isalnum() or last in ("_", "/", "#", "$")),
        float(after.isalnum() or after in ("_", "%", "/")),
        *(float(any(word in before for word in hint.split())) for hint in HINTS),
    ]


def labelled_spans(count: int, seed: int = 17) -> list[tuple[str, Span, bool]]:
    """Made-up texts, each with a proposed span and whether it is personal data."""
    random = np.random.default_rng(seed)
    number = lambda n: "".join(map(str, random.integers(0, 10, n)))
    word = lambda: "".join(random.choice(list("aeinorstlhd"), random.integers(2, 9)))

    def card(first: str = "") -> str:
        body = (first or str(random.integers(3, 7))) + number(14)
        return next(body + d for d in "0123456789" if luhn(body + d))

    def no_card() -> str:
        body = card()
        return body[:-1] + str((int(body[-1]) + random.integers(1, 10)) % 10)

    def spaced(digits: str) -> str:
        return random.choice([" ", "-"]).join(digits[i : i + 4] for i in range(0, 16, 4))

    octets = lambda low: ".".join(str(random.integers(low, 256)) for _ in range(4))
    phone = lambda: f"{random.choice(['', '+1 ', '1-'])}({number(3)}) {number(3)}-{number(4)}"
    makers = [
        (0, True, lambda: f"{word()}.{word()} {random.choice(['(at)', '[at]', '@'])} {word()}.{random.choice(['com', 'org', 'net'])}"),
        (1, True, lambda: octets(10)),
        (2, True, card),
        (2, True, lambda: spaced(card())),
        (3, True, phone),
        (3, True, lambda: f"{number(3)}{random.choice(['-', '.'])}{number(3)}-{number(4)}"),
        (3, True, lambda: f"0{random.integers(1, 10)} " + " ".join(number(2) for _ in range(4))),
        (3, True, lambda: f"0{number(random.integers(2, 5))}{random.choice([' ', '/', '-'])}{random.integers(1, 10)}{number(random.integers(5, 8))}"),
        (3, True, lambda: f"0{number(3)} {random.integers(1, 10)}{number(2)} {number(4)}"),
        (4, True, lambda: f"{number(3)}-{number(2)}-{number(4)}"),
        (5, True, lambda: f"{random.choice(['DE', 'GB', 'FR'])}{number(2)} {number(4)} {number(4)} {number(4)} {number(4)} {number(2)}"),
        (1, False, lambda: ".".join(str(random.integers(0, 10)) for _ in range(4))),
        (1, False, lambda: f"{random.integers(1, 9)}.{random.integers(0, 20)}.{random.integers(256, 999)}.{random.integers(0, 9)}"),
        (3, False, lambda: f"{random.integers(1000, 2030)}{random.choice(['-', '/', '.'])}{number(2)}{random.choice(['-', '/', '.'])}{number(2)}"),
        (3, False, lambda: f"{random.integers(10, 100)}.{number(2)}.{random.integers(1900, 2030)} {number(2)}"),
        (3, False, lambda: f"{random.integers(1000, 2030)}-{random.integers(1000, 2030)}"),
        (3, False, lambda: random.choice([" ", "-", "/"]).join(str(random.integers(10, 10 ** random.integers(2, 6))) for _ in range(random.integers(2, 6)))),
        (2, False, no_card),
        (2, False, lambda: spaced(no_card())),
        (2, False, lambda: "978" + number(10)),
        (5, False, lambda: f"AB{number(2)} {word()[:4].upper():X<4} {word()[:4].upper():X<4} {word()[:4].upper():X<4}"),
    ]
    off_topic = HINTS[-1].split()
    found = []
    while len(found) < count:
        kind, personal, make = makers[random.integers(len(makers))]
        body, lead = make(), " ".join(word() for _ in range(random.integers(1, 6)))
        if personal and random.random() < 0.4:
            lead += f" {random.choice(HINTS[kind].split())}"
        elif not personal and random.random() < 0.6 or personal and kind in (3, 4) and random.random() < 0.3:
            lead, personal = f"{lead} {random.choice(off_topic)}", False
        text = f"{lead} {body} {word()}"
        spans = [s for s in proposals(text) if s[0] == kind and s[2] - s[1] >= len(body) - 3]
        if spans:
            found.append((text, spans[0], personal))
    return found


@dataclass
class PersonalDataModel:
    trees: BoostedTrees
    calibration: Calibration
    threshold: float

    def select(self, text: str, taken: list[Span]) -> list[Span]:
        """Proposed spans that are personal data and don't overlap ``taken`` or likelier ones."""
        proposed = proposals(text)
        if not proposed:
            return []
        covered = Covered(text, (span[1:] for span in taken))
        proposed = [span for span in proposed if not covered.overlaps(*span[1:])]
        if not proposed:
            return []
        chances = self.calibration(self.trees.score(np.array([span_features(text, s) for s in proposed])))
        kept: list[Span] = []
        for i in np.argsort(-chances, kind="stable"):
            if chances[i] >= self.threshold and not covered.overlaps(*proposed[i][1:]):
                covered.add(*proposed[i][1:])
                kept.append(proposed[i])
        return kept


@lru_cache(maxsize=2)
def train_model(count: int = 4000, recall: float = RECALL) -> PersonalDataModel:
    """Train on three quarters of ``count`` made-up examples; calibrate and set the threshold on the rest."""
    examples = labelled_spans(count)
    x, y = np.array([span_features(text, span) for text, span, _ in examples]), np.array([e[2] for e in examples])
    cut = len(x) * 3 // 4
    trees = BoostedTrees().fit(x[:cut], y[:cut])
    scores = trees.score(x[cut:])
    calibration = Calibration.fit(scores, y[cut:])
    return PersonalDataModel(trees, calibration, recall_threshold(calibration(scores), y[cut:], recall))


def redact(text: str, spans: list[Span]) -> str:
    """``text`` with every span replaced by its kind, such as ``<email>``; overlapping spans become one."""
    parts, at = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= at:
            parts += [text[at:start], f"<{KINDS[kind]}>"]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def find_personal_data(docs: DataFrame, model: PersonalDataModel | None = None, redacted: bool = False) -> DataFrame:
    """``doc_id``, a count per fixed format, ``base_sha256`` and ``spans`` for every row of ``docs``.

    ``spans`` lists all findings as ``kind:start:end`` in code points, joined by
    commas, by kind and then start.  The counts and the digest cover the fixed formats.
    With ``redacted``, ``text`` holds the whole text with all findings replaced by
    their kinds.  Null and empty texts have no findings, and null stays null.  Repeated
    rows and null ids stay; other columns are not read.
    """
    model = model or train_model()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name = lambda spans: ",".join(f"{KINDS[kind]}:{start}:{end}" for kind, start, end in spans)
        for batch in batches:
            texts = texts_of(batch)
            base = [base_personal_data(text) for text in texts]
            spans = [sorted(one + model.select(text, one)) for text, one in zip(texts, base)]
            columns = [pa.array([sum(s[0] == kind for s in one) for one in base], pa.int64()) for kind in range(len(BASE_KINDS))]
            digests = [hashlib.sha256(name(one).encode()).hexdigest() for one in base]
            out = [batch.column("doc_id"), *columns, pa.array(digests, pa.string()), pa.array(map(name, spans), pa.string())]
            if redacted:
                nulls = batch.column("text").is_null().to_pylist()
                out.append(pa.array([None if null else redact(text, one) for text, one, null in zip(texts, spans, nulls)], pa.string()))
            yield pa.RecordBatch.from_arrays(out, names=names)

    names = ["doc_id", *(f"n_{kind}" for kind in BASE_KINDS), "base_sha256", "spans", *["text"] * redacted]
    kinds = [docs.schema["doc_id"].dataType.simpleString(), *["bigint"] * len(BASE_KINDS), "string", "string", *["string"] * redacted]
    return docs.select("doc_id", "text").mapInArrow(run, ", ".join(map(" ".join, zip(names, kinds))))


def redact_documents(docs: DataFrame) -> DataFrame:
    """``docs`` (``doc_id, text, lang, source, n_chars``) with personal data replaced, ``n_chars`` counted anew.

    Null texts stay null with a null count; an empty table stays empty.
    The other columns travel through the same task as the text, so nothing is joined back.
    """
    model = train_model()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            clean = [text and redact(text, (base := base_personal_data(text)) + model.select(text, base)) for text in texts]
            yield batch.set_column(batch.schema.get_field_index("text"), "text", pa.array(clean, pa.string()))

    return docs.mapInArrow(run, docs.schema).withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def document_personal_data(spark: SparkSession, tables: str) -> DataFrame:
    """Personal data found in every document."""
    return find_personal_data(documents(spark, tables))
