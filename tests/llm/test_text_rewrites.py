"""Fill-in-the-middle texts, spelling variants and repeated passages against plain Python versions."""

from __future__ import annotations

import hashlib
import re
from collections import Counter

import numpy as np
import pytest

from loanfunnel.llm import fill_in_middle, repeated_passages, spelling_variants

WORDS = "the quick brown fox jumps over a lazy dog while rain falls on every green hill near town".split()
UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def prose(seed: int, n: int) -> str:
    rng = np.random.default_rng(seed)
    return " ".join(WORDS[i] + str(rng.integers(99)) for i in rng.integers(0, len(WORDS), n))


def middle_moved(doc_id: int | None, text: str) -> tuple[int, str, str]:
    units = UNIT.findall(text)
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * k:8 * k + 8], 16) for k in range(4)]
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
        return len(units), "plain", text
    if h[3] % 100 < 80:
        return len(units), "spm", f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_middles_are_moved_and_put_back(spark):
    odd = [None, "", " ", "a", " \n a", "a $1 \\ b ", "é 😀 x y\x0bz", "a <M> b", "x" * 100_000, prose(1, 60_000), "\r\n \t" * 9000]
    rows = [(i, odd[i % len(odd)], "kept") for i in range(8 * len(odd))] + [(None, "no id", "x"), (3, "a", "x"), (3, "a", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, output string")
    found = fill_in_middle.fill_in_middle(docs)
    expected = Counter((i, *middle_moved(i, t or "")) for i, t, _ in rows)
    assert Counter(tuple(r) for r in found.collect()) == expected
    assert {form for _, _, form, _ in expected} == {"plain", "spm", "psm"}
    back = found.select("doc_id", fill_in_middle.restored(found.output, found.form)).collect()
    assert Counter(map(tuple, back)) == Counter((i, t or "") for i, t, _ in rows)


def near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return any(b[:k] + b[k + 1:] == a for k in range(len(b)))


def test_variants_match_brute_force(spark):
    rng, counts = np.random.default_rng(4), Counter({"ÀéÿÀéÿ": 9, "ÀéÿÀéy": 9, "aaaaaaa": 700, "aaaaaaaa": 70, "aaaaaab": 7,
                                                       "chained": 4000, "chainedx": 700, "chainedxy": 100, "chainedxyz": 10})
    for word in ("banana", "letters", "spelling", "frequent", "anagram"):
        counts[word] = 3000
        for _ in range(60):
            k, letter = int(rng.integers(len(word))), "abelnt"[rng.integers(6)]
            word = [word[:k] + word[k + (len(word) > 6):], word[:k] + letter + word[k:], word[:k] + letter + word[k + 1:]][rng.integers(3)][:12]
            counts[word] += int(rng.integers(1, 600))
    words = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    close = {a: [b for b in words if near(a, b)] for a in words}
    form = {w: min(found, key=lambda x: (-words[x], x), default=None) for w, found in close.items()}
    form = {w: f if f and words[f] >= 5 * words[w] else None for w, f in form.items()}

    def root(w: str) -> str:
        return root(form[w]) if form[w] else w

    expected = {(w, form[w], root(w), n, len(close[w]), words.get(form[w])) for w, n in words.items()}
    rows = [(i, " ".join([w] * n), "x") for i, (w, n) in enumerate(counts.items())]
    docs = spark.createDataFrame(rows + [(None, None, "x"), (1, "", "x"), (1, "7 x2", "x")], "doc_id long, text string, word string")
    assert {tuple(r) for r in spelling_variants.variants_in(docs).collect()} == expected
    assert sum(f is not None for f in form.values()) > 9 and any(form[w] and form[form[w]] for w in words)


def without_repeats(rows: list[tuple], window: int) -> Counter:
    texts = [(t or "").encode().split() for _, t, *_ in rows]
    seen = Counter(tuple(w[k:k + window]) for w in texts for k in range(len(w) - window + 1))
    result = Counter()
    for (doc_id, *_), words in zip(rows, texts):
        gone = {k + j for k in range(len(words) - window + 1) if seen[tuple(words[k:k + window])] > 1 for j in range(window)}
        result[doc_id, len(words), len(gone), b" ".join(w for k, w in enumerate(words) if k not in gone).decode()] += 1
    return result


@pytest.mark.parametrize("window, common, group", [(35, 10_000, 1_000_000), (35, 3, 500), (9, 2, 200), (8, 5, 999), (5, 4, 300)])
def test_repeated_passages_match_brute_force(spark, monkeypatch, window, common, group):
    monkeypatch.setattr(repeated_passages, "COMMON", common)
    monkeypatch.setattr(repeated_passages, "GROUP", group)
    shared = [prose(i, n) for i, n in enumerate((34, 35, 36, 80, 300))]
    texts = [f"{prose(100 + i, 40)} {shared[i % 5]} {prose(200 + i, i % 3)}\n{shared[(i * i) % 5]} End" for i in range(30)]
    texts += [None, "", " \n", "one", "x y z " * 40, "X y z " * 40, "same " * 36, shared[4].upper(), prose(7, 20_000), texts[0]]
    rows = [(i if i % 7 else None, t, "x") for i, t in enumerate(texts)] + [(1, texts[1], "y"), (None, texts[0], "y"), (1, "other", "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, places string")
    found = Counter(tuple(r) for r in repeated_passages.without_repeats(docs, window).collect())
    assert found == without_repeats(rows, window)


def test_empty_tables_have_empty_results(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert fill_in_middle.fill_in_middle(none).isEmpty() and spelling_variants.variants_in(none).isEmpty()
    assert repeated_passages.without_repeats(none).isEmpty()
