"""Language identification on invented languages and odd texts."""

import random
from collections import Counter

import numpy as np
import pytest

from sewercast.llm.languages import LanguageFilters, document_languages_job, fit_languages, identify_languages, trigrams


def plain_trigrams(text):
    words = "".join(c if c.isalpha() else " " for c in text.lower()).split()
    return Counter(gram for word in words for gram in zip(*(f" {word} "[i:] for i in range(3))))


def numbers(text):
    found = [grams for grams, _ in trigrams(text)]
    return Counter(np.concatenate(found).tolist()) if found else Counter()


@pytest.mark.parametrize("size", [1, 2, 5, 1 << 20])
def test_trigrams_of_any_slice(monkeypatch, size):
    monkeypatch.setattr("sewercast.llm.languages.SLICE", size)
    for text in ("", " ", "a", "Ab, cd!\n\n(é) x2y", "\U0001f600 Ωmega--ß", "one  two"):
        codes = {gram: [0 if c == " " else ord(c) for c in gram] for gram in plain_trigrams(text)}
        want = {codes[gram][0] << 42 | codes[gram][1] << 21 | codes[gram][2]: n for gram, n in plain_trigrams(text).items()}
        assert numbers(text) == want


def test_filters_return_all_languages_of_a_trigram():
    rng = np.random.default_rng(0)
    grams = {f"l{i}": rng.integers(0, 1 << 62, 3000) for i in range(11)}
    grams["l3"] = np.concatenate([grams["l3"], grams["l9"][:500]])
    filters = LanguageFilters(grams)
    for i, own in enumerate(grams.values()):
        found = np.unpackbits(filters.containing(own), axis=1, count=11, bitorder="little")
        assert found[:, i].all()
    assert np.unpackbits(filters.containing(grams["l9"][:500]), axis=1, count=11, bitorder="little")[:, 3].all()
    strange = np.unpackbits(filters.containing(rng.integers(0, 1 << 62, 100_000)), axis=1, count=11, bitorder="little")
    assert np.allclose(strange.mean(axis=0), filters.false_positives, atol=1e-3)


def test_held_out_accuracy_and_odd_texts(spark, tmp_path):
    rng = random.Random(2)
    sounds = {f"lang{i}": ["".join(rng.choices("aeioubcdfglmnprst", k=3)) for _ in range(40)] for i in range(5)}

    def text(lang):
        return " ".join("".join(rng.choices(sounds[lang], k=rng.randint(1, 3))) for _ in range(30))

    rows = [(i, text(f"lang{i % 5}"), f"lang{i % 5}") for i in range(600)]
    odd = {1000: None, 1001: "", 1002: "12 - 34!", 1003: "Ω", 1004: text("lang4") + " " * 3_000_000 + text("lang4")}
    rows += [(i, odd[i], None) for i in odd]
    spark.createDataFrame([(*row, 0.5, "x") for row in rows], "doc_id long, text string, lang string, score double, lang_pred string").repartition(3).write.parquet(
        f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r for r in document_languages_job(spark, str(tmp_path)).collect()}
    assert len(got) == len(rows)
    held_out = [i for i in range(600) if got[i].held_out]
    assert 100 < len(held_out) < 200
    assert sum(got[i].lang_pred == f"lang{i % 5}" for i in held_out) >= 0.98 * len(held_out)
    assert all(0 <= r.score <= 1 for r in got.values())
    assert [(got[i].lang_pred, got[i].score) for i in (1000, 1001, 1002)] == [("und", 0.0)] * 3
    assert got[1003].lang_pred in sounds and got[1003].score == 0 and got[1004].lang_pred == "lang4"


def test_no_labelled_documents(spark):
    docs = spark.createDataFrame([(1, "Some text.", None), (None, None, "en")], "doc_id long, text string, lang string")
    assert {(r.lang_pred, r.score) for r in identify_languages(docs, fit_languages(docs), "doc_id").collect()} == {("und", 0.0)}
