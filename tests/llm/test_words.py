"""Token ids, phrases and spelling variants against other encoders and plain versions."""

from __future__ import annotations

import os
import re
from collections import Counter

import numpy as np
import pytest
import tiktoken

from ledgerloom.llm import byte_pairs, collocations, spelling

# Texts below are made up for these tests.
ODD_TEXTS = [None, "", " \t\n", "a", "don't  stop <|endoftext|>\r\n 12,5 %", "Grüße 世界 \U0001f600　x\x1c\x85y", "ab1" * 5000, "-" * 3000, " " * 3000 + "x", "x" * 5000]


@pytest.fixture(scope="module")
def vocabulary():
    return byte_pairs.Vocabulary.load(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


@pytest.fixture(scope="module")
def reference(vocabulary):
    return tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=vocabulary.ranks, special_tokens={})


def ids_of(packed: bytes) -> list[int]:
    return np.frombuffer(packed, "<u4").tolist()


def test_token_ids_and_round_trip(spark, small, vocabulary, reference):
    given = [row.text for row in spark.read.parquet(f"{small}/documents.parquet").select("text").collect()]
    rows = [(i, text, 7) for i, text in enumerate(ODD_TEXTS + given)] + [(None, "no id", 7), (3, "a", 7)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, ids int")
    shared = spark.sparkContext.broadcast(vocabulary)
    got = byte_pairs.decode_documents(byte_pairs.encode_documents(docs, shared), shared).collect()
    expected = Counter((i, tuple(reference.encode_ordinary(text or "")), (text or "").encode()) for i, text, _ in rows)
    assert Counter((r.doc_id, tuple(ids_of(r.ids)), bytes(r.data)) for r in got) == expected
    assert byte_pairs.encode_documents(docs.limit(0), shared).count() == 0


def test_splitting_does_not_depend_on_the_window(reference, vocabulary):
    import regex

    random, pattern = np.random.default_rng(5), regex.compile(byte_pairs.SPLIT_PATTERN)
    for _ in range(3000):
        text = "".join(random.choice(list("aab'srevl  \n\t1-é世"), random.integers(0, 40)))
        pieces = [p for some in byte_pairs.split_pieces(text, pattern, int(random.integers(1, 9))) for p in some]
        assert pieces == pattern.findall(text)


def test_appending_and_editing_encoded_text(vocabulary):
    random = np.random.default_rng(3)
    words = ["the", "theme", "aaaa", " cat", "é", "----", "1234", "xq"]
    text = lambda most: "".join(random.choice(words, random.integers(0, most))).encode()
    for _ in range(200):
        first, second, new = text(200), text(20), text(4)
        encoded = byte_pairs.PrefixTokens(vocabulary, first)
        encoded.append(second)
        whole = first + second
        assert encoded.ids() == vocabulary.encode(whole) if whole else not encoded.ids()
        start = int(random.integers(0, len(whole) + 1))
        end = min(start + int(random.integers(0, 9)), len(whole))
        encoded.replace(start, end, new)
        assert encoded.data == whole[:start] + new + whole[end:]
        assert encoded.last == byte_pairs.PrefixTokens(vocabulary, encoded.data).last
    long = byte_pairs.PrefixTokens(vocabulary, b"the cat sat on a mat and " * 4000)
    assert long.replace(50_000, 50_003, b"dog") < 1000


def plain_collocations(rows, min_count: int, max_words: int, top: int) -> set[tuple]:
    found: Counter = Counter()
    total: Counter = Counter()
    for lang, text in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", lowered):
            words = re.findall("[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            found.update((lang or "und", tuple(words[i : i + k])) for k in range(1, max_words + 1) for i in range(len(words) - k + 1))
    phrases = {key: n for key, n in found.items() if n >= min_count and len(key[1]) > 1}
    inside: dict = {}
    for (lang, words), n in phrases.items():
        for k in range(2, len(words)):
            for i in range(len(words) - k + 1):
                inside[lang, words[i : i + k]] = max(n, inside.get((lang, words[i : i + k]), 0))
    ranked: dict = {}
    for (lang, words), a in phrases.items():
        if a > inside.get((lang, words), 0):
            cuts = [(found[lang, words[:k]], found[lang, words[k:]]) for k in range(1, len(words))]
            score, k = min((1000 * a * total[lang] // (l * r), k) for k, (l, r) in enumerate(cuts))
            ranked.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), a, *cuts[k], total[lang], score))
    return {(lang, i, row[2].decode(), *row[3:]) for lang, scored in ranked.items() for i, row in enumerate(sorted(scored)[:top], 1)}


def test_collocations(spark, small):
    random = np.random.default_rng(1)
    words = ["New", "york", "city", "Äpfel", "#", "of", "the", "\xa0", "x\x1cy", "end.", "a,b", "|"]
    rows = [(["en", "de", None][i % 3], " ".join(random.choice(words, i % 60))) for i in range(300)]
    rows += [("en", None), ("en", ""), (None, "new york city " * 3000), ("xx", "once only"), ("en", "a a a a a a")] * 2
    docs = spark.createDataFrame([(*row, 1) for row in rows], "lang string, text string, n int")
    for count, longest, top in ((5, 5, 2000), (12, 3, 7), (2, 2, 50)):
        got = {tuple(row) for row in collocations.collocations(docs, count, longest, top).collect()}
        assert got == plain_collocations(rows, count, longest, top)
    given = spark.read.parquet(f"{small}/documents.parquet")
    expected = plain_collocations([(r.lang, r.text) for r in given.collect()], 20, 5, 2000)
    assert {tuple(row) for row in collocations.collocations(given, 20).collect()} == expected
    assert collocations.collocations(docs.limit(0)).count() == 0


def test_scores_beyond_64_bits_are_exact(spark):
    rows = [("en", "", 0, 10**15), ("en", "a", 1, 3 * 10**12), ("en", "b", 1, 10**12 + 1), ("en", "a b", 2, 10**12 - 1)]
    got = collocations.score_phrases(spark.createDataFrame(rows, "lang string, phrase string, words int, n bigint")).first()
    assert got.score == 1000 * (10**12 - 1) * 10**15 // (3 * 10**12 * (10**12 + 1))


def one_edit_apart(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    same = next((i for i in range(len(a)) if a[i] != b[i]), len(a))
    return a != b and (a[same + 1 :] == b[same + 1 :] if len(a) == len(b) else a[same:] == b[same + 1 :])


@pytest.mark.parametrize("min_list", [50, 2])
def test_near_words_are_complete(spark, monkeypatch, min_list):
    monkeypatch.setattr(spelling, "MIN_LIST", min_list)
    random = np.random.default_rng(min_list)
    words = set()
    for _ in range(60):
        word = "".join(random.choice(list("abé"), random.integers(6, 14)))
        for _ in range(6):
            at, kind = int(random.integers(0, len(word) + 1)), int(random.integers(0, 3))
            words.add(word)
            word = word[:at] + "abé"[int(random.integers(0, 3))] * (kind > 0) + word[at + (kind < 2) :]
    words = {w for w in words if len(w) >= 6} | {"anana" * 200, "anana" * 200 + "s"}
    table = spark.createDataFrame([(w, 1) for w in words], "word string, n bigint")
    got = [(r.word, r.near) for r in spelling.near_words(table).collect()]
    assert len(got) == len(set(got))
    assert set(got) == {(a, b) for a in words for b in words if one_edit_apart(a, b)}


def test_spelling_variants(spark):
    counts = {"letter": 130, "leter": 0, "lettter": 25, "letttter": 5, "Letters": 3, "lettre": 7, "straße": 30, "strasse": 40, "strass": 8, "planet": 4}
    text = "; ".join(f"{word} " * n for word, n in counts.items())
    docs = spark.createDataFrame([(text, 1), (None, 2), ("", 3), ("planets PLANETS " * 3, 4), ("planets", 5)], "text string, word int")
    got = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling.spelling_variants(docs).collect()}
    assert got == {
        "letter": (None, "letter", 130, 1, None),
        "lettter": ("letter", "letter", 25, 2, 130),
        "letttter": ("lettter", "letter", 5, 1, 25),
        "lettre": (None, "lettre", 7, 0, None),
        "straße": (None, "straße", 30, 0, None),
        "strasse": (None, "strasse", 40, 1, None),
        "strass": ("strasse", "strasse", 8, 2, 40) if one_edit_apart("strass", "straße") else ("strasse", "strasse", 8, 1, 40),
        "planets": (None, "planets", 7, 0, None),
    }
    assert spelling.spelling_variants(docs.limit(0)).count() == 0
