"""All stages of the corpus pipeline on a small made-up corpus with known results."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

import corpus_pipeline

WORDS = [a + b for a in ("ka", "lo", "mi", "ne", "ru", "so", "ta", "vi") for b in ("ban", "der", "fil", "gor", "hem", "jak", "lun", "pos")]


def prose(seed: int, words: int, line: int = 12) -> str:
    rng = np.random.default_rng(seed)
    found = [WORDS[i] + WORDS[j] for i, j in rng.integers(0, len(WORDS), (words, 2))]
    return "\n".join(" ".join(found[k:k + line]) for k in range(0, words, line))


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """600 near copies of one text, clean texts, short ones and one with a credential."""
    base = prose(1, 240)
    rows = [(i, f"{base}\nedition {i}", "copies") for i in range(600)]
    rows += [(1000 + i, prose(1000 + i, 120), f"s{i % 3}") for i in range(60)]
    rows += [(2000, "too short", "s0"), (2001, None, None), (2002, prose(5, 80) + "\npassword = abcdEFGH1234", None)]
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(f"{folder}/documents.parquet")
    return folder, {i: t for i, t, _ in rows}


def test_stages_keep_one_whole_copy_and_all_clean_texts(spark, corpus):
    folder, texts = corpus
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    stages = dict(corpus_pipeline.STAGES)
    good = stages["quality rules"](spark, docs, folder)
    assert {r.doc_id for r in good.collect()} == set(texts) - {2000, 2001}
    one = stages["near copies"](spark, good, folder)
    kept = {r.doc_id: r.text for r in stages["secrets"](spark, one, folder).collect()}
    assert kept == {0: texts[0], 2002: prose(5, 80) + "\n[secret]"} | {i: t for i, t in texts.items() if 1000 <= i < 2000}


def test_packed_sequences_hold_the_mix(spark, corpus):
    folder, texts = corpus
    packed = corpus_pipeline.run(spark, folder).collect()
    tokens = Counter()
    for r in packed:
        tokens[r.doc_id] += r.n_tokens
    sizes = {i: len((texts[i] or "").split()) + 1 for i in texts} | {2002: 82}
    assert {0} < set(tokens) <= {0, 2002} | set(range(1000, 1060))
    # Each document is there once or twice, and whole.
    assert all(n in (sizes[i], 2 * sizes[i]) for i, n in tokens.items())


def test_quality_rules_need_only_dataframe_operations(spark, corpus, monkeypatch):
    folder, texts = corpus
    docs = spark.read.parquet(f"{folder}/documents.parquet")

    def refuse(*_args, **_options):
        raise AssertionError("Python on the executors")

    for name in ("mapInArrow", "mapInPandas"):
        monkeypatch.setattr(type(docs), name, refuse)
    assert dict(corpus_pipeline.STAGES)["quality rules"](spark, docs, folder).count() == len(texts) - 2
