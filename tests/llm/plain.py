"""Plain single-machine versions of the operators' exact results, to compare with."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict

import xxhash

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def quality_counts(text: str | None) -> tuple[int, int, int, int, int]:
    """Words, characters in words, symbols, duplicate lines and words in repeated 8-word windows."""
    text = text or ""
    words = WORDS.findall(text)
    lines = [line for line in text.split("\n") if WORDS.search(line)]
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    often = {w for w, n in Counter(windows).items() if n > 1}
    repeated = {i + k for i, w in enumerate(windows) if w in often for k in range(8)}
    duplicates = sum(line in lines[:i] for i, line in enumerate(lines))
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), duplicates, len(repeated)


def simhash(text: str | None) -> int:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = WORDS.findall(lowered)
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(prints: dict[int, int], distance: int = 4) -> dict[int, int]:
    """The smallest id reachable over fingerprints at most ``distance`` bits apart."""
    ids = sorted(prints)
    root = {i: i for i in ids}

    def find(i: int) -> int:
        while root[i] != i:
            i = root[i]
        return i

    for n, a in enumerate(ids):
        for b in ids[:n]:
            if (prints[a] ^ prints[b]).bit_count() <= distance:
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {i: find(i) for i in ids}


def digest_of(spans: list[tuple[str, int, int]]) -> str:
    return hashlib.sha256(",".join(f"{k}:{s}:{e}" for k, s, e in spans).encode()).hexdigest()


def secrets(text: str | None) -> list[tuple[str, int, int]]:
    text = text or ""
    assign = re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A)
    found = [("assign", *m.span()) for m in assign.finditer(text) if len(m[2]) >= 12]
    found += [("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
    found += [("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
    return sorted(found, key=lambda f: (f[1], ["assign", "access", "hex"].index(f[0])))


def _luhn(digits: str) -> bool:
    total = 0
    for place, digit in enumerate(reversed(digits)):
        value = int(digit) * (1 + place % 2)
        total += value - 9 if value > 9 else value
    return total % 10 == 0


def personal_data(text: str | None) -> list[tuple[str, int, int]]:
    text = text or ""
    only_digits = lambda m: re.sub("[^0-9]", "", m[0])
    found = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(p) <= 255 for p in m[0].split("."))]
    found += [("card", *m.span()) for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text) if 13 <= len(only_digits(m)) <= 19 and _luhn(only_digits(m))]
    found += [("phone", *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 9 <= len(only_digits(m)) <= 15]
    return found


def targets(sizes: dict[str | None, int], weights=(3, 1, 2), share=1.5, most=2) -> dict[str | None, float]:
    """Share the total by weight; what exceeds a limit is shared again among the others."""
    names = sorted((s for s in sizes if s is not None)) + [s for s in sizes if s is None]
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    done: dict[str | None, float] = {}
    while True:
        left = share * sum(sizes.values()) - sum(done.values())
        open_weight = sum(weight[s] for s in names if s not in done)
        given = {s: left * weight[s] / open_weight for s in names if s not in done}
        over = [s for s in given if given[s] > most * sizes[s]]
        if not over:
            return done | given
        done |= {s: float(most * sizes[s]) for s in over}


def words_by_source(rows) -> dict[str | None, int]:
    total: dict[str | None, int] = defaultdict(int)
    for source, text in rows:
        total[source] += len(WORDS.findall(text or ""))
    return total
