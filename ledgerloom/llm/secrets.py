"""Find credentials in documents: fixed formats and a character network for the rest.

Fixed patterns find assignments (``token = ...``), access keys and long hexadecimal
strings.  Every other string that could be a key is a candidate: a
convolutional network reads it character by character with the text around it.
The network is trained when the job starts, on labelled findings made up for it:
random keys of common formats, and what is mistaken for keys, such as host
names, identifiers, dates and file names.  Its scores are calibrated on held-out findings, and each
shape of candidate has the highest threshold that still finds nearly all its keys.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import compress, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ledgerloom.llm.learning import Calibration, CharacterNetwork, recall_threshold
from ledgerloom.llm.tables import Covered, documents, texts_of

Span = tuple[int, int]

KINDS = ("assign", "access", "hex")
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ASSIGNED_NAMES = ("passw", "secret", "token", "api")
_ACCESS = re.compile("AKIA[A-Z0-9]+")
_HEX = re.compile("[0-9a-f]{16,}")
#: What could be a key: long enough, and not a word, number or path alone (see ``_is_candidate``).
_CANDIDATE = re.compile("[A-Za-z0-9+/_=-]{16,}")
_DIGIT, _LETTER = re.compile("[0-9]"), re.compile("[A-Za-z]")

#: Characters of context before and after a candidate, and of the candidate read at once.
BEFORE, AFTER, PIECE = 24, 8, 64
#: Characters of candidates scored at once, which bounds memory.
SCORED_CHARS = 1 << 16
_EDGE, _OTHER, SYMBOLS = 96, 97, 98
RECALL = 0.98


def base_secrets(text: str) -> list[tuple[int, int, int]]:
    """``(start, kind number, end)`` of the fixed formats, leftmost first and without overlaps within a kind."""
    found = []
    low = text.lower()
    if any(name in low for name in _ASSIGNED_NAMES):
        found += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 12]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text) if m.end() - m.start() >= 18]
    found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    return sorted(found)


def candidates(text: str) -> list[Span]:
    """Strings of letters and digits together that are long enough for a key."""
    return [m.span() for m in _CANDIDATE.finditer(text) if _DIGIT.search(m[0]) and _LETTER.search(m[0])]


def shape_of(candidate: str) -> int:
    """0 for one case of letters only, 1 for both cases, 2 with other characters."""
    if re.search("[+/_=-]", candidate):
        return 2
    return int(candidate.lower() != candidate != candidate.upper())


def _codes(text: str) -> list[int]:
    return [ord(c) - 31 if " " <= c <= "~" else _OTHER for c in text]


def encode(text: str, start: int, end: int) -> list[list[int]]:
    """A candidate with its context as rows of character numbers; long ones take several rows."""
    before = _codes(text[max(start - BEFORE, 0) : start])
    after = _codes(text[end : end + AFTER])
    rows = []
    for at in range(start, end, PIECE):
        row = [_EDGE] * (BEFORE - len(before)) + before + [_EDGE] + _codes(text[at : min(at + PIECE, end)]) + [_EDGE] + after
        rows.append(row + [0] * (BEFORE + PIECE + AFTER + 2 - len(row)))
    return rows


def labelled_findings(count: int, seed: int = 11) -> list[tuple[str, int, int, bool]]:
    """Made-up texts, each with the span of a candidate and whether it is a key."""
    random = np.random.default_rng(seed)
    letters, upper, digits = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789"
    pick = lambda chars, n: "".join(random.choice(list(chars), n))  # random characters
    parts = "ing the and con tion er ly re de en ver mail user data test file page image order item photo report".split()
    word = lambda: "".join(random.choice(parts, random.integers(1, 4)))
    words = lambda n: " ".join(word() for _ in range(n))
    keys = [
        lambda: pick(letters + upper + digits, random.integers(20, 64)),
        lambda: pick(letters + upper + digits + "+/", random.integers(24, 88)) + "=" * random.integers(0, 3),
        lambda: pick(letters + digits, random.integers(20, 48)),
        lambda: pick(upper + digits, random.integers(18, 40)),
        lambda: random.choice(["sk_live_", "ghp_", "glpat-", "xoxb-", "key-", "pk_"]) + pick(letters + upper + digits, random.integers(20, 40)),
        lambda: pick(letters + upper + digits + "_-", random.integers(24, 64)),
    ]
    others = [
        lambda: "-".join([word(), word(), pick(digits, random.integers(1, 5)), word()]),
        lambda: f"{word()}_{word()}_{random.integers(1, 3000)}_{word()}",
        lambda: f"{word()}/{word()}/{random.integers(1990, 2030)}/{random.integers(1, 13)}/{word()}",
        lambda: f"{random.integers(1990, 2030)}-{random.integers(10, 13)}-{random.integers(10, 29)}T{pick(digits, 6)}-{word()}",
        lambda: word() + word() + pick(digits, random.integers(1, 4)) + word(),
        lambda: word().title() + word().title() + word().title() + pick(digits, random.integers(1, 4)),
        lambda: f"{word()}=={pick(digits, 2)}-{word()}-{word()}",
        lambda: f"{word().upper()}-{pick(digits, 4)}-{pick(digits, 4)}-{word().upper()}",
    ]
    leads = ["", " ", ": ", ' = "', "=", " key ", " credential ", " auth ", " Bearer ", " (", "/", " id "]
    found = []
    while len(found) < count:
        is_key = bool(random.random() < 0.5)
        makers = keys if is_key else others
        body = makers[random.integers(len(makers))]()
        if len(body) < 16 or not _DIGIT.search(body) or not _LETTER.search(body):
            continue
        lead = words(random.integers(0, 5)) + leads[random.integers(len(leads))]
        found.append((lead + body + random.choice(['"', " ", ".", ",", ""]) + " " + words(2), len(lead), len(lead) + len(body), is_key))
    return found


@dataclass
class KeyDetector:
    """A trained network with its calibration and a threshold for each shape."""

    network: CharacterNetwork
    calibration: Calibration
    thresholds: tuple[float, ...]

    def chances(self, found: list[tuple[str, int, int]]) -> np.ndarray:
        """The probability that each candidate is a key; a long one counts as its likeliest piece."""
        if not found:
            return np.zeros(0)
        rows = [encode(*one) for one in found]
        owner = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
        flat = np.array([row for one in rows for row in one])
        scores = np.concatenate([self.network.score(flat[i : i + 512]) for i in range(0, len(flat), 512)])
        best = np.full(len(rows), -np.inf)
        np.maximum.at(best, owner, scores)
        return self.calibration(best)

    def are_keys(self, found: list[tuple[str, int, int]]) -> np.ndarray:
        """Whether each candidate is a key; about ``SCORED_CHARS`` characters of them are read at a time."""
        limits = np.array([self.thresholds[shape_of(text[start:end])] for text, start, end in found])
        sizes = np.cumsum([end - start for _, start, end in found]) // SCORED_CHARS
        shares = np.flatnonzero(np.diff(sizes, prepend=-1)).tolist()
        return np.concatenate([self.chances(found[a:b]) for a, b in zip(shares, [*shares[1:], len(found)])]) >= limits


@lru_cache(maxsize=2)
def train_detector(count: int = 4000, recall: float = RECALL) -> KeyDetector:
    """Train on three quarters of ``count`` made-up findings; calibrate and set thresholds on the rest."""
    found = labelled_findings(count)
    labels = np.array([f[3] for f in found])
    cut = len(found) * 3 // 4
    codes = np.array([encode(*f[:3])[0] for f in found])
    network = CharacterNetwork(SYMBOLS).fit(codes[:cut], labels[:cut])
    detector = KeyDetector(network, Calibration(), (0.5, 0.5, 0.5))
    held_out = [f[:3] for f in found[cut:]]
    scores = np.array([network.score(np.array(encode(*f))).max() for f in held_out])
    detector.calibration = Calibration.fit(scores, labels[cut:])
    chances, shapes = detector.calibration(scores), np.array([shape_of(t[s:e]) for t, s, e in held_out])
    detector.thresholds = tuple(recall_threshold(chances[shapes == k], labels[cut:][shapes == k], recall) for k in range(3))
    return detector


def find_secrets(docs: DataFrame, detector: KeyDetector | None = None) -> DataFrame:
    """``doc_id, n_assign, n_access, n_hex, base_sha256, spans`` for every row of ``docs``.

    ``spans`` lists all findings as ``kind:start:end`` in code points, joined by
    commas, by start and then kind; ``key`` marks those only the network found.
    The counts and the digest cover the fixed formats.  Null and empty texts have
    none.  Repeated rows and null ids stay; other columns are not read.
    """
    detector = detector or train_detector()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = texts_of(batch)
            base = [base_secrets(text) for text in texts]
            found = [(row, start, end) for row, text in enumerate(texts) for start, end in candidates(text)]
            keys = detector.are_keys([(texts[row], start, end) for row, start, end in found]) if found else []
            spans = [list(one) for one in base]
            for row, mine in groupby(compress(found, keys), itemgetter(0)):
                covered = Covered(texts[row], ((start, end) for start, _, end in base[row]))
                spans[row] += [(start, len(KINDS), end) for _, start, end in mine if not covered.overlaps(start, end)]
            name = lambda one: ",".join(f"{(*KINDS, 'key')[kind]}:{start}:{end}" for start, kind, end in sorted(one))
            columns = [pa.array([sum(s[1] == kind for s in one) for one in base], pa.int64()) for kind in range(len(KINDS))]
            digests = [hashlib.sha256(name(one).encode()).hexdigest() for one in base]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *columns, pa.array(digests, pa.string()), pa.array(map(name, spans), pa.string())],
                names=["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, n_assign bigint, n_access bigint, n_hex bigint, base_sha256 string, spans string"
    )


def document_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Credentials found in every document."""
    return find_secrets(documents(spark, tables))
