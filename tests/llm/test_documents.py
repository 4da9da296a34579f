"""Near copies, recurring lines, benchmark windows, shards, URLs and classifiers on small rows made up for the test."""

import random
import re
import zlib

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from sewercast.llm.boosting import fit
from sewercast.llm.common import fold_of
from sewercast.llm.components import connected_components
from sewercast.llm.decontaminate import benchmark_windows, contamination, drop_contaminated, window_matches
from sewercast.llm.lines import drop_recurring_lines, recurring_lines, line_table
from sewercast.llm.quality import keep_good_documents, quality_scores, fit_quality
from sewercast.llm.sharding import assign_shards, permute
from sewercast.llm.simhash import VantageTree, fingerprint, fingerprint_links, group_points, keep_one_per_group, near_duplicate_groups
from sewercast.llm.toxicity import maximal_segments, toxicity_scores, train_toxicity
from sewercast.llm.urls import judge_urls

SCHEMA = "doc_id long, text string, lang string, source string, number int, fingerprint string"


def frame(spark, texts):
    return spark.createDataFrame([(i, t, None, "s", 0, "clash") for i, t in enumerate(texts)], SCHEMA)


def prose(random_, words):
    return " ".join(random_.choice(["alpha", "beta", "gamma", "delta", "The", "of", "wörld", "x1", "run", "line"]) + str(random_.randint(0, 9))
                    for _ in range(words))


def test_permutation_is_a_bijection():
    for count in (1, 2, 3, 17, 1000, 4097):
        assert sorted(permute(np.arange(count), count)) == list(range(count))


def test_shards_are_even_gapless_and_reproducible(spark):
    docs = frame(spark, ["a", None, "", "a"] * 25 + ["b"])
    first = assign_shards(docs, ["doc_id"], 16).toPandas()
    again = assign_shards(docs.repartition(7), ["doc_id"], 16).toPandas()
    assert dict(zip(first.doc_id, zip(first["shard"], first.slot))) == dict(zip(again.doc_id, zip(again["shard"], again.slot)))
    sizes = first.groupby("shard").slot.agg(["count", "max"])
    assert sizes["count"].max() - sizes["count"].min() <= 1 and (sizes["max"] + 1 == sizes["count"]).all()
    assert assign_shards(docs.limit(0), ["doc_id"]).count() == 0


def test_sharding_keeps_a_column_named_row_number(spark):
    rows = assign_shards(spark.range(20).selectExpr("id", "id * 7 as row_number"), ["id"], shards=3).collect()
    assert all(r["row_number"] == 7 * r["id"] for r in rows)


def test_fingerprints_follow_their_definition():
    text = "One two THREE four\tfive\n one Two é"
    words = re.findall(rb"[^\x20\x09-\x0D]+", re.sub(rb"[A-Z]", lambda m: m[0].lower(), text.encode()))
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + 3]), 42) for i in range(len(words) - 2)]
    assert fingerprint(text.encode()) == sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert fingerprint(b"one two") == xxhash.xxh64_intdigest(b"one two", 42)
    assert fingerprint(None) == fingerprint(b" \n") == 0


def brute_groups(points, distance):
    root = np.arange(len(points))
    near = np.bitwise_count(points[:, None] ^ points[None, :]) <= distance
    while True:
        lower = np.array([root[row].min() for row in near])
        if (lower == root).all():
            return root
        root = lower


def clustered(count):
    """Random points, half of them a few bits from a common centre."""
    rng = np.random.default_rng(9)
    points = rng.integers(0, 1 << 63, count, dtype=np.uint64)
    for i in range(count // 2):
        points[i] = points[-1] ^ np.uint64(sum(1 << int(b) for b in rng.choice(12, 3)))
    return np.unique(points)


def test_vantage_shards_lose_no_link():
    points = clustered(1500)
    tree = VantageTree(points, 100)
    rows, shards = tree.route(points)
    held = [set() for _ in points]
    for row, shard in zip(rows, shards, strict=True):
        held[row].add(shard)
    near = np.argwhere(np.bitwise_count(points[:, None] ^ points[None, :]) <= 2)
    assert tree.shards > 4 and all(held[a] & held[b] for a, b in near)
    assert (group_points(points, 2) == brute_groups(points, 2)).all()


@pytest.mark.parametrize("wide", [50_000, 50])
def test_links_join_the_same_groups_as_all_pairs(spark, monkeypatch, wide):
    monkeypatch.setattr("sewercast.llm.simhash.WIDE_SHARD", wide)
    points = clustered(600)
    frame_ = spark.createDataFrame([(int(p),) for p in points.view(np.int64)], "fingerprint long")
    found = {r["node"]: r["component"] for r in connected_components(fingerprint_links(frame_, shard_size=60)).collect()}
    want = brute_groups(points, 2)
    values = points.view(np.int64).tolist()
    groups = [found.get(v, v) for v in values]
    assert len(set(groups)) == len(set(want)) == len(set(zip(groups, want)))


def test_one_of_each_group_of_copies_stays(spark):
    base = prose(random.Random(1), 300)
    texts = [base, base, base + " more", "something else entirely here", "", None, prose(random.Random(2), 50)]
    groups = {r["doc_id"]: r["component_id"] for r in near_duplicate_groups(frame(spark, texts)).collect()}
    assert groups[1] == 0 and groups[3] == 3 and groups[4] == groups[5] == 4
    kept = keep_one_per_group(frame(spark, texts))
    assert kept.columns == frame(spark, texts).columns
    assert {0, 3, 4, 6} <= {r["doc_id"] for r in kept.collect()} <= {0, 2, 3, 4, 6}
    assert near_duplicate_groups(frame(spark, texts).limit(0)).count() == 0


def test_chains_become_one_component(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(edges, "src long, dst long")).collect()}
    assert found == {i: 0 for i in range(41)} | {100: 100, 101: 100}


def test_recurring_lines_go_from_later_documents(spark):
    boiler = "This page was printed on 3 May by user {} of the town library"
    texts = ["first own line of this text\n" + boiler.format("ann"), boiler.format("bob") + "\nanother own line that stays here",
             None, "", "short one\nshort one", "short one\n\n" + boiler.format("cy"), "first own line of this text"]
    docs = frame(spark, texts)
    rows = {r["doc_id"]: r for r in drop_recurring_lines(docs).collect()}
    assert rows[0]["text"] == texts[0] and rows[4]["text"] == texts[4]
    assert rows[1]["text"] == "another own line that stays here" and rows[1]["dropped_lines"] == [0]
    assert rows[2]["text"] is None and rows[3]["text"] == ""
    assert rows[5]["text"] == "short one\n" and rows[6]["text"] == ""
    assert drop_recurring_lines(docs.limit(0)).count() == 0


def test_rows_with_repeated_or_missing_ids_are_documents_of_their_own(spark):
    shared = "the same long line stands in several texts"
    texts = [(None, shared + "\nowls sleep in the old barn"), (None, "foxes run over the wet field\n" + shared),
             (7, "seven ships left the quiet harbour\n" + shared), (7, "a baker sells bread near the bridge"), (9, shared)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    found = sorted(((r["doc_id"], r["text"]) for r in drop_recurring_lines(docs).collect()), key=str)
    assert found == sorted([(None, "owls sleep in the old barn"), (None, "foxes run over the wet field"), texts[2], texts[3], (9, "")], key=str)
    copies = spark.createDataFrame([*texts, texts[0], texts[3]], docs.schema)
    assert sorted(map(tuple, keep_one_per_group(copies).collect()), key=str) == sorted(texts, key=str)


def test_tables_and_short_formulas_recur_only_as_exact_copies(spark):
    texts = ["12 40 7 9 31\nthe shop opens on monday", "5 5 80 2 1\nthe shop opens on friday\n5 the shop opens on",
             "the shop opens on monday\n12 40 7 9 31"]
    rows = {r["doc_id"]: r["text"] for r in drop_recurring_lines(frame(spark, texts)).collect()}
    assert rows == {0: texts[0], 1: texts[1], 2: ""}


def test_leaves_parsed_in_parts_give_one_template(spark, monkeypatch):
    monkeypatch.setattr("sewercast.llm.lines.LEAF_LINES", 5)
    docs = frame(spark, [f"Report made by the office for visitor name{chr(97 + i)} at noon today" for i in range(26)])
    found = recurring_lines(line_table(docs)).collect()
    assert len(found) == 1 or {r["first"] for r in found} == {0}


def test_benchmark_windows_are_found_as_all_pairs_find_them(spark):
    rng = random.Random(4)
    items = [prose(rng, n) for n in (25, 12, 10, 4, 1)] + ["", None, "the of the of the of the of the of the"]
    docs = [prose(rng, 30) + ", " + (items[i % 8] or "") + "! " + prose(rng, 5) for i in range(20)] + ["", None, items[0].upper()]
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    rows = {r["doc_id"]: r for r in contamination(frame(spark, docs), bench).collect()}
    for i, text in enumerate(docs):
        found, hit, ids = words(text), set(), set()
        for item, passage in enumerate(items):
            need = words(passage)
            for w in {tuple(need[k:k + 10]) for k in range(max(1, len(need) - 9))} - {()}:
                for at in range(len(found) - len(w) + 1):
                    if tuple(found[at:at + len(w)]) == w:
                        hit |= set(range(at, at + len(w)))
                        ids.add(str(item))
        assert (rows[i]["n_words"], rows[i]["n_hit"], rows[i]["items"]) == (len(found), len(hit), sorted(ids)), i
    assert contamination(frame(spark, docs), bench.limit(0)).agg({"n_hit": "sum"}).first()[0] == 0


def test_leaks_are_found_in_rows_without_an_id(spark):
    passage = "one two three four five six seven eight nine ten"
    docs = spark.createDataFrame([(1, passage), (None, "so " + passage), (None, "nothing here"), (None, None)], "doc_id long, text string")
    items = spark.createDataFrame([("a", passage)], "item_id string, text string")
    assert sorted(r["n_hit"] for r in contamination(docs, items).collect()) == [0, 0, 10, 10]
    assert sorted(r["text"] or "" for r in drop_contaminated(docs, items).collect()) == ["", "nothing here"]


def test_proximity_finds_windows_in_another_order(spark):
    bench = spark.createDataFrame([(1, "red green blue")], "item_id long, text string")
    docs = frame(spark, ["so blue red green it was", "red green blue", "red and nothing else"])
    found = window_matches(docs, benchmark_windows(bench), proximity=True).collect()
    assert {(r["doc_id"], r["exact"]) for r in found} == {(0, False), (1, True)}


def test_url_rules_and_learned_verdicts(spark):
    urls = [None, "", "no scheme.org/x", "http://EXAMPLE.org/es/1", "http://a.example.org/en/12?x=1", "https://b.org", "http://x.com/de/1#a",
            "http://x.com/fr/", "http://notorg/", "http://u.net/a/b?c=d://e"]
    many = [f"http://s{i}.com/{'fr' if i % 2 else 'de'}/{i}" for i in range(40)]
    pages = spark.createDataFrame(list(enumerate(urls + many)), "page_id long, url string")
    rows = {r["page_id"]: r for r in judge_urls(pages).collect()}
    assert len(rows) == len(urls + many) and {r["verdict"] for r in rows.values()} == {"allow", "block"}
    got = [(rows[i]["host"], rows[i]["path"], rows[i]["rule"]) for i in range(10)]
    assert got == [("", "", None)] * 3 + [("example.org", "/es/1", "example.org/es/"), ("a.example.org", "/en/12", "example.org/en/1"),
                                          ("b.org", "", None), ("x.com", "/de/1", "com/de/"), ("x.com", "/fr/", "com/fr/"),
                                          ("notorg", "/", None), ("u.net", "/a/b", None)]
    assert judge_urls(pages.limit(0)).count() == 0 and judge_urls(pages.limit(3)).count() == 3


def test_trees_learn_an_interaction():
    rng = np.random.default_rng(3)
    x = rng.random((4000, 5))
    y = ((x[:, 0] > 0.5) ^ (x[:, 3] > 0.3)).astype(float)
    model = fit(x[:3000], y[:3000])
    assert ((model.score(x[3000:]) > 0.5) == y[3000:]).mean() > 0.95
    assert fit(x[:0], y[:0]).score(x[:2]) == pytest.approx([0.5, 0.5])


def test_segments_match_a_search_over_all_spans():
    rng = random.Random(6)
    for _ in range(50):
        words = [rng.choice("abccccc") for _ in range(30)]
        found = maximal_segments(words, {"a": 2.0, "b": 1.0, "c": None}, -0.7)
        value = [{"a": 2.0, "b": 1.0}.get(w, -0.7) for w in words]
        best = max((sum(value[i:j]) for i in range(30) for j in range(i + 1, 31)), default=0)
        if best > 0:
            assert max(s for *_, s in found) == pytest.approx(best)
        assert all(sum(value[a:b]) == pytest.approx(s) for a, b, s in found)


def test_segments_are_the_best_span_and_those_beside_it():
    rng = random.Random(8)
    scores = {f"w{i}": rng.uniform(0.2, 3) for i in range(30)}

    def by_hand(value, low, high):
        best = max(((sum(value[i:j]), i, j) for i in range(low, high) for j in range(i + 1, high + 1)), default=(0,))
        return [] if best[0] <= 0 else by_hand(value, low, best[1]) + [best[1:]] + by_hand(value, best[2], high)

    for _ in range(60):
        words = [rng.choice(list(scores)) if rng.random() < 0.35 else "other" for _ in range(40)]
        found = maximal_segments(words, scores | {"other": None}, -0.8317)
        assert [(a, b) for a, b, _ in found] == by_hand([scores.get(w, -0.8317) for w in words], 0, 40)


def test_many_segments_take_linear_time():
    words = ["hit", *["other"] * 9] * 100_000
    assert len(maximal_segments(words, {"hit": 1.0, "other": None}, -0.5)) == 100_000


def test_classifiers_judge_held_out_texts(spark):
    rng = random.Random(8)
    texts = [prose(rng, 60) + (" you rotten scoundrel " if i % 4 == 0 else " ") + prose(rng, 9) for i in range(400)]
    texts = [t.upper() + "!!!" if i % 3 == 0 else t for i, t in enumerate(texts)] + [None, ""]
    docs = frame(spark, texts)
    labels = spark.createDataFrame([(i, int(i % 3 != 0), int(i % 4 == 0)) for i in range(400)], "doc_id long, quality int, toxic int")
    quality = {r["doc_id"]: r["score"] for r in quality_scores(docs, fit_quality(docs, labels)).collect()}
    toxic = {r["doc_id"]: r["score"] for r in toxicity_scores(docs, train_toxicity(docs, labels)).collect()}
    assert np.mean([(quality[i] >= 0.5) == (i % 3 != 0) for i in range(400)]) > 0.98
    assert np.mean([(toxic[i] >= 0.5) == (i % 4 == 0) for i in range(400)]) > 0.98
    assert quality[400] == quality[401] and toxic[400] == toxic[401] < 0.5
    assert keep_good_documents(docs, labels).columns == docs.columns
    assert quality_scores(docs, fit_quality(docs, labels.limit(0))).count() == 402
    assert toxicity_scores(docs, train_toxicity(docs, labels.limit(0))).count() == 402


def test_folds_follow_the_ids_checksum(spark):
    rows = spark.range(50).select("id", fold_of(F.col("id"), 3).alias("fold"))
    assert all(r["fold"] == zlib.crc32(str(r["id"]).encode()) % 3 for r in rows.collect())
