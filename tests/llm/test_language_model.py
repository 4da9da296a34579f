import math
import random

import numpy as np
import pytest

from sewercast.llm import perplexity, scoring
from sewercast.llm.ngrams import END, START, kneser_ney_levels, word_counts
from sewercast.llm.perplexity import HashedModel, judge_documents, repeated_words
from sewercast.llm.scoring import packed, score_documents, unpacked
from sewercast.llm.trie import WordTrie, decoded, encoded, write_trie

# Texts made up for the test.
TEXTS = ["the cat sat on the mat", "the dog sat on the log and the cat ran", "a cat and a dog", "", None, "thé çat 漢字 🙂", "cat " * 40,
         "the cat sat on the mat"]


def frame(spark, texts):
    return spark.createDataFrame([(i, t, "en", "src", 1) for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string, word int")


@pytest.fixture(scope="module")
def levels(spark):
    words = word_counts(frame(spark, TEXTS).selectExpr("cast(text as binary) as text"))
    return kneser_ney_levels(words, 4, least_share=0.0)


def by_hand(levels, word):
    """Interpolated probability, one dictionary look-up at a time."""
    text, order, total = START * 3 + word + END, len(levels), 0.0
    for i in range(3, len(text)):
        chance = 1e-6
        for k in range(1, order + 1):
            gram = text[i - k + 1:i + 1]
            share = dict(zip(levels[k - 1].grams, levels[k - 1].shares, strict=True)).get(gram, 0.0)
            rest = dict(zip(levels[k - 1].contexts, levels[k - 1].rest, strict=True)).get(gram[:-1], 1.0)
            chance = share + rest * chance
        total += math.log10(chance)
    return total


WORDS = ["the", "cat", "cats", "dog", "", "zebra", "çat", "thethe", "漢", "ca"]


def test_hash_arrays_give_the_models_probabilities(levels):
    assert np.allclose(HashedModel(levels).log_probabilities(WORDS), [by_hand(levels, w) for w in WORDS], atol=0.05)


def chance_by_hand(triples, a, b, c, single):
    """Interpolated Kneser-Ney from a list of (first, middle, last), counted anew for each question."""
    pairs = {t for t in triples if t[1] == b}
    chance = single
    if pairs:
        chance = (max(sum(t[2] == c for t in pairs) - 0.75, 0) + 0.75 * len({t[2] for t in pairs}) * single) / len(pairs)
    same = [t for t in triples if t[:2] == (a, b)]
    if same:
        chance = (max(sum(t[2] == c for t in same) - 0.75, 0) + 0.75 * len({t[2] for t in same}) * chance) / len(same)
    return chance


def test_trie_gives_the_probabilities_of_counts_by_hand():
    rng = np.random.default_rng(3)
    triples = [tuple(map(int, t)) for t in rng.zipf(1.6, (400, 3)) % 9 * 7 + 5]
    grams, counts = np.unique([(b, a, c) for a, b, c in triples], axis=0, return_counts=True)
    def single(keys):
        return np.full(len(keys), 0.01)
    trie = WordTrie(write_trie(*grams.astype(np.uint32).T, counts, single), single)
    asked = rng.integers(0, 10, (300, 3)) * 7 + 5
    got = trie.log_probabilities(asked[:, 1].astype(np.uint32), asked[:, 0].astype(np.uint32), asked[:, 2].astype(np.uint32))
    assert np.allclose(got, [math.log10(chance_by_hand(triples, *map(int, t), 0.01)) for t in asked], atol=0.03)


def test_every_context_adds_up_to_one(levels):
    for level in levels:
        sums = dict(zip(level.contexts, level.rest, strict=True))
        for gram, share in zip(level.grams, level.shares, strict=True):
            sums[gram[:-1]] += share
        assert np.allclose(list(sums.values()), 1)


def test_increasing_sequences_come_back():
    rng = np.random.default_rng(5)
    for values in (np.sort(rng.integers(0, 10 ** 9, 3000)), np.sort(rng.integers(0, 2 ** 50, 9)), np.arange(100), np.zeros(5, int),
                   np.array([7]), np.zeros(0, int)):
        parts, low_bits = encoded(values)
        assert (decoded(parts["low"], parts["high"], low_bits, len(values)) == values).all()


def test_document_scores_match_counts_by_hand(spark):
    rows = {r["doc_id"]: r for r in score_documents(frame(spark, TEXTS * 3)).collect()}
    assert len(rows) == len(TEXTS) * 3
    train = [t or "" for i, t in enumerate(TEXTS * 3) if not rows[i]["held_out"]]
    words = [w for t in train for w in t.lower().split()]
    tokens, distinct = len(words) + len(train), len(set(words)) + 1
    for i, text in enumerate(TEXTS * 3):
        found = (text or "").lower().split()
        counts = [*[words.count(w) for w in found], len(train)]
        base = sum(math.log10((c + 0.1) / (tokens + 0.1 * (distinct + 1))) for c in counts)
        assert (rows[i]["n_tokens"], rows[i]["train_tokens"], rows[i]["n_known"]) == (len(found) + 1, tokens, sum(c > 0 for c in counts))
        assert rows[i]["base_score"] == pytest.approx(base)
        assert rows[i]["score"] <= 0


def test_word_order_counts_and_shards_change_nothing(spark, monkeypatch):
    rng = random.Random(4)
    follows = {i: [rng.randrange(60) for _ in range(3)] for i in range(60)}

    def walk(size):
        word, out = rng.randrange(60), []
        for _ in range(size):
            word = rng.choice(follows[word])
            out.append(f"w{word}")
        return out

    texts = [walk(50) for _ in range(200)]
    mixed = [rng.sample(t, len(t)) for t in texts]
    # Ids decide who is held out, so the mixed copies share their originals' ids.
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    held = {r["doc_id"]: r["score"] for r in score_documents(docs).collect() if r["held_out"]}
    swapped = spark.createDataFrame([(i, " ".join(mixed[i] if i in held else t)) for i, t in enumerate(texts)], "doc_id long, text string")
    after = {r["doc_id"]: r["score"] for r in score_documents(swapped).collect() if r["held_out"]}
    assert len(held) > 5 and all(held[i] > after[i] + 5 for i in held)
    monkeypatch.setattr(scoring, "SHARD_WORDS", 1500)
    monkeypatch.setattr(scoring, "CHUNK_WORDS", 700)
    again = {r["doc_id"]: r["score"] for r in score_documents(docs).collect()}
    assert all(again[i] == pytest.approx(held[i], rel=0.02) for i in held)


def test_unlisted_words_keep_their_own_probability(spark, monkeypatch):
    rng = random.Random(7)
    texts = [" ".join(f"w{min(int(rng.paretovariate(0.7)), 400)}" for _ in range(40)) for _ in range(120)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    whole = {r["doc_id"]: r for r in score_documents(docs).collect()}
    monkeypatch.setattr(scoring, "LISTED_WORDS", 20)
    few = {r["doc_id"]: r for r in score_documents(docs).collect()}
    for i, row in whole.items():
        assert few[i]["n_known"] == row["n_known"] and few[i]["base_score"] == pytest.approx(row["base_score"])
        assert few[i]["score"] == pytest.approx(row["score"], rel=0.03)


def test_unlisted_words_are_sent_packed(spark, monkeypatch):
    docs = spark.createDataFrame([(i, " ".join(f"w{i}x{k}" for k in range(50))) for i in range(40)], "doc_id long, text string")
    kept, stored = {}, scoring.stored
    monkeypatch.setattr(scoring, "stored", lambda df, name: kept.setdefault(name, stored(df, name)))
    monkeypatch.setattr(scoring, "LISTED_WORDS", 20)
    assert score_documents(docs).count() == 40
    assert kept["scored-words"].count() == 2000 and kept["shard-scores"].count() < 40


def test_packed_numbers_come_back_and_take_less_room():
    rng = np.random.default_rng(8)
    for values in (rng.zipf(1.5, 5000).clip(max=10 ** 6).astype(np.uint32), np.array([2 ** 63], np.uint64), np.zeros(0, np.uint8)):
        assert (unpacked(packed(values)) == values).all()
    assert len(packed(rng.zipf(1.5, 5000).clip(max=10 ** 6).astype(np.uint32))) < 5000 * 2


def test_very_long_words_and_texts_take_no_longer(spark):
    docs = spark.createDataFrame([(1, "x" * 3_000_000), (2, "a b " * 300_000), (None, "a b"), (None, None)], "doc_id long, text string")
    assert sorted(r["n_tokens"] for r in score_documents(docs).collect()) == [1, 2, 3, 600_001]


def test_no_documents(spark):
    assert score_documents(frame(spark, TEXTS).limit(0)).count() == 0
    assert judge_documents(frame(spark, TEXTS).limit(0)).count() == 0


def test_repeated_words_cover_every_window_found_twice():
    def brute(words):
        windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        return len({i + j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(5)})

    rng = np.random.default_rng(2)
    for size in (0, 3, 5, 6, 40, 200):
        words = [b"%d" % x for x in rng.integers(0, 3, size)]
        assert repeated_words(words) == brute(words)


def test_rules_count_and_reject_noise(spark):
    clean = [f"the cat sat on the mat and the dog ran {'to a log ' * (i % 2)}then home again number{i}" for i in range(60)]
    noise = ["xq#zv $wkj |pfh qqxz vvkw zzxj jjqw kkzx wwqv xxjk ppzq"]
    rows = {r["doc_id"]: r for r in judge_documents(frame(spark, clean + noise + ["x x x x x x x x x x x x", None, "a\na\n \n\n"])).collect()}
    assert all(rows[i]["kept"] for i in range(60))
    assert not rows[60]["base_failed"] and not rows[60]["kept"] and rows[60]["n_symbols"] == 3
    assert rows[61]["base_failed"] and rows[61]["n_repeat_words"] == 12
    assert (rows[62]["n_words"], rows[62]["kept"]) == (0, False)
    assert (rows[63]["n_dup_lines"], rows[63]["word_chars"]) == (1, 2)


def test_rare_spellings_keep_their_own_probability(spark, levels, monkeypatch):
    docs = frame(spark, TEXTS)
    monkeypatch.setattr(perplexity, "LISTED_GRAMS", 5)
    monkeypatch.setattr(perplexity, "ORDER", 4)
    few = {r["doc_id"]: r["surprise"] for r in judge_documents(docs).collect()}
    for i, text in enumerate(TEXTS):
        words = (text or "").split()
        if words:
            assert few[i] == pytest.approx(-sum(by_hand(levels, w) for w in words) / sum(len(w) + 1 for w in words), rel=1e-4)
        else:
            assert few[i] is None


def test_rare_ngrams_stay_in_a_large_vocabulary(spark):
    words = spark.createDataFrame([("the", 10_000_000), ("zq", 1)], "word string, count long")
    assert "zq" in kneser_ney_levels(words, 2)[1].grams
