"""Operators that compare texts or vectors with all others."""

import random
from collections import Counter

import numpy as np

from ipolens.llm import decontamination, near_duplicates, neighbours, repeats, sharding
from ipolens.llm.components import components
from ipolens.llm.storage import shared_folder
from ipolens.llm.text import WordHashes, shingles

DOCS = "doc_id long, text string, digest string"


def documents(spark, texts):
    return spark.createDataFrame([(i, text, "x") for i, text in enumerate(texts)], DOCS)


def words(rng, n):
    return [rng.choice("abcdefghij") + rng.choice("klmnopqrst") + rng.choice("uvwxyz") for _ in range(n)]


def test_repeated_bytes_equal_a_plain_search(spark):
    rng = random.Random(5)
    texts = ["".join(rng.choices("ab", k=n)) for n in (0, 49, 50, 51, 300, 300, 3000)]
    base = "".join(rng.choices("abcdefgh é", k=2000))
    texts += ["a" * 400, "a" * 60, "\0" * 120, "\0" * 70, None, "é" * 40, "é" * 25 + "x", base,
              base[100:900] + "Q" + base[950:1500], "z" * 30 + base[300:349] + "!" + base[400:450] + "!", base, "k" + base]
    got = {r.doc_id: r for r in repeats.remove_repeats(documents(spark, texts).repartition(5)).collect()}
    seen: dict[bytes, int] = {}
    for i, text in enumerate(texts):
        content = (text or "").encode()
        gone = np.zeros(len(content), bool)
        for at in range(len(content) - 49):
            if seen.setdefault(content[at:at + 50], i) < i:
                gone[at:at + 50] = True
        kept = np.frombuffer(content, np.uint8)[~gone].tobytes()
        spans = int((np.diff(np.r_[0, gone]) == 1).sum())
        assert (got[i].n_bytes, got[i].n_removed, got[i].n_spans, bytes(got[i].kept)) == (len(content), gone.sum(), spans, kept)


def test_signatures_are_unbiased_and_independent_of_the_batch():
    rng = np.random.default_rng(0)
    items = rng.integers(1, 1 << 63, 4000, dtype=np.uint64)
    a = rng.integers(0, 6, 4000)
    b = np.where(rng.random(4000) < 0.7, a, rng.integers(0, 9, 4000))
    bags = [(items[a > 0], a[a > 0]), (items[b > 0], b[b > 0])]
    together = near_duplicates.rounded(near_duplicates.signatures(bags))
    true = np.minimum(a, b).sum() / np.maximum(a, b).sum()
    assert abs((together[0] == together[1]).mean() - true) < 0.08
    alone = near_duplicates.rounded(near_duplicates.signatures(bags[1:]))
    assert (alone[0] == together[1]).all()


def test_near_duplicates_equal_all_pairs(spark):
    rng = random.Random(7)
    texts = [None, "", "", "...", "one two", "one two", "ONE two"]
    for size in (8, 60, 400):
        base = words(rng, size)
        for changes in (0, 0, 1, 2, 4, 8, 16):
            copy = list(base)
            for _ in range(changes):
                copy[rng.randrange(size)] = "new"
            texts.append(" ".join(copy))
        texts.append(" ".join(base * 3))  # the same shingles, three times as often
    got = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(documents(spark, texts)).collect()}
    hashes = WordHashes()
    bags = [Counter(shingles(text or "", hashes).tolist()) for text in texts]
    want = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            both, either = (bags[i] & bags[j]).total(), (bags[i] | bags[j]).total()
            if (texts[i] or "") == (texts[j] or "") or either and both / either >= 0.8:
                low, high = sorted((want[i], want[j]))
                want = [low if x == high else x for x in want]
    assert [got[i] for i in range(len(texts))] == want


def test_large_groups_of_near_copies(spark):
    rng = random.Random(17)
    base, texts = words(rng, 150), []
    for i in range(500):
        copy = list(base)
        for _ in range(rng.randint(0, 6)):
            copy[rng.randrange(150)] = f"new{rng.randint(0, 500)}"
        texts.append(" ".join(copy))
    docs, hashes = documents(spark, texts), WordHashes()
    bags = [set(shingles(text, hashes).tolist()) for text in texts]
    want = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if want[i] != want[j] and len(bags[i] & bags[j]) >= 0.8 * len(bags[i] | bags[j]):
                low, high = sorted((want[i], want[j]))
                want = [low if x == high else x for x in want]
    for hubs, recall in ((near_duplicates.HUBS, 1.0), (None, 1.0)):
        got = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(docs, hubs=hubs).collect()}
        # No class has texts of two true ones, and few true ones fall apart.
        assert len({(got[i], want[i]) for i in range(500)}) == len(set(got.values()))
        assert 500 - len(set(got.values())) >= recall * (500 - len(set(want)))


def test_far_copies_of_one_text_are_not_all_compared(spark, monkeypatch):
    rng = random.Random(5)
    base, texts = words(rng, 150), []
    for i in range(300):  # similarity of 0.7 or so to each other
        copy = list(base)
        for at in range(rng.randrange(30), 150, 40):
            copy[at] = f"new{i}x{at}"
        texts.append(" ".join(copy))
    texts += [f"{text} end" for text in texts[:3]]  # links that only the last search can find
    compared = []
    similar = near_duplicates.similar_pairs

    def counted(pairs, bags):
        compared.append(pairs.count())
        return similar(pairs, bags)

    monkeypatch.setattr(near_duplicates, "similar_pairs", counted)
    got = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(documents(spark, texts)).collect()}
    assert all(got[300 + i] == got[i] for i in range(3))
    assert len(set(got.values())) > 100
    assert sum(compared[2:]) < len(texts)  # after each band's texts have met a few


def test_components_of_a_long_path(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 102), (102, 101)]
    got = {r.doc_id: r.class_id for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(41)} | {i: 100 for i in (100, 101, 102)}


def test_contained_items_equal_all_pairs(spark):
    rng = random.Random(8)
    items = [words(rng, n) for n in (5, 9, 20, 45, 90)]
    texts = [None, "", "one two"]
    for item in items:
        for share in (1, 0.95, 0.85, 0.7, 0.4):
            texts.append(" ".join(words(rng, 300) + item[:int(share * len(item))] + words(rng, 500)))
    table = spark.createDataFrame([*enumerate(map(" ".join, items)), (8, None), (9, "one two"), (9, "one two")], "item_id long, text string")
    got = Counter((r.doc_id, r.item_id) for r in decontamination.contained_items(documents(spark, texts), table).collect())
    hashes = WordHashes()
    want = Counter({(2, 9): 2})
    for i, text in enumerate(texts):
        there = set(shingles(text or "", hashes).tolist())
        for j, item in enumerate(items):
            asked = set(shingles(" ".join(item), hashes).tolist())
            want[i, j] += len(asked & there) >= 0.8 * len(asked)
    assert got == +want


def test_neighbours_equal_brute_force(spark):
    rng = np.random.default_rng(9)
    vectors = [row.tolist() for row in rng.normal(size=(900, 6)).round(1)] + [[1.0, 2.0, 3.0, 0.0, 0.0, 0.0]] * 40
    odd = [None, [0.0] * 6, [float("nan")] * 6, [None] + [1.0] * 5, [1.0, 2.0]]
    table = spark.createDataFrame([*enumerate(vectors + odd)], "vec_id long, embedding array<float>")
    got: dict[int, list] = {}
    for r in neighbours.nearest(table, table.filter("vec_id % 20 = 0")).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    x = np.array(vectors, np.float32).astype(float)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    for i in range(0, len(vectors), 20):
        cosine = np.round(x @ x[i], 12)
        cosine[i] = -2
        assert got[i] == np.lexsort((np.arange(len(x)), -cosine))[:5].tolist()
    tree = neighbours.VantageTree(x[:900])
    exact, loose = (tree.search(x[:900], 5, factor)[0] for factor in (1.0, 3.0))
    assert 0.5 < np.mean([len(set(a) & set(b)) / 5 for a, b in zip(exact, loose)]) <= 1


def test_shards_hold_every_record_in_gapless_slots(spark):
    docs = documents(spark, [None, ""] + ["text " * (i % 50) for i in range(3000)])
    placed = sharding.write_shards(docs, shared_folder(spark, "test-shards"), shards=7, bucket_bytes=5_000).collect()
    assert sorted(r.record.doc_id for r in placed) == list(range(3002))
    slots: dict[int, list] = {}
    for r in sorted(placed, key=lambda r: r.slot):
        assert r.grown_shard in (r.shard, 7)
        assert r["size"] == 16 + len(r.record.text or "")
        slots.setdefault(r.shard, []).append(r)
    assert sorted(slots) == list(range(7))
    for rows in slots.values():
        assert [r.slot for r in rows] == list(range(len(rows))) and 330 < len(rows) < 530
        ids = [r.record.doc_id for r in rows]
        assert abs(np.corrcoef(ids, range(len(ids)))[0, 1]) < 0.2


def test_rows_of_a_frequent_key_are_scattered_over_buckets(spark):
    docs = spark.createDataFrame([(7 if i % 3 == 0 else i, f"text {i}", None) for i in range(3000)], DOCS)
    in_bucket = docs.filter("doc_id = 7").groupBy(sharding.bucket_of(docs.columns, 20)).count().collect()
    assert len(in_bucket) == 20 and max(r["count"] for r in in_bucket) < 90
    placed = sharding.write_shards(docs, shared_folder(spark, "test-key"), shards=3, bucket_bytes=2_000).collect()
    assert sorted(r.record.text for r in placed) == sorted(f"text {i}" for i in range(3000))
    assert len({r.shard for r in placed if r.record.doc_id == 7}) == 1
    for shard in range(3):
        slots = sorted(r.slot for r in placed if r.shard == shard)
        assert slots == list(range(len(slots)))


def test_empty_tables(spark):
    none = documents(spark, ["x"]).filter("doc_id < 0")
    items = spark.createDataFrame([], "item_id long, text string")
    assert repeats.remove_repeats(none).count() == 0
    assert near_duplicates.near_duplicate_classes(none).count() == 0
    assert decontamination.contained_items(none, items).count() == 0
    assert sharding.write_shards(none, shared_folder(spark, "test-empty")).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert neighbours.nearest(vectors, vectors).count() == 0
