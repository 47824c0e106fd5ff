"""Near-duplicate documents by weighted MinHash (BagMinHash).

A text is a multiset of word shingles, so a repeated sentence counts as often
as it occurs. Each shingle and each level of its count has Poisson processes of
points in time, drawn from a hash, and a signature holds the first time at
which a point falls on each of its places. Two texts agree on a place with the
probability of their weighted Jaccard similarity. Levels are handled in strips
that double in height, so a count of a million costs twenty strips.

Signatures are cut into bands; texts that share a band are candidates, and
their multisets are compared. Near copies usually stem from one text, and the
closer a text is to it, the more bands it shares with the others. So in each band
all texts meet the one that shares most, and a group of n near copies takes about
n comparisons. Where a band's texts don't end up in one class, they also meet the
next few. What is then still in different classes is searched by prefix filtering:
two similar texts share one of their rarest shingles, which far copies of the same
text do not. So the last links are found without comparing all with all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from .components import components
from .storage import stored
from .text import WordHashes, mixed, parts, release_memory, shingles, with_text_results

BANDS, ROWS = 60, 8
PLACES = BANDS * ROWS
SIMILARITY = 0.8
HUBS = 5  # texts of a band that all others meet
POINTS = 1 << 17  # drawn at a time
STEP = np.uint64(0x9E3779B97F4A7C15)


def signatures(bags: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """The first time at each of the places, for texts given as shingles and their counts."""
    first = np.full((len(bags), PLACES), np.inf)
    owner = np.repeat(np.arange(len(bags)), [len(items) for items, _ in bags])
    if not len(owner):
        return first
    item, count = (np.concatenate(part) for part in zip(*bags))
    # Strip 0 is the first level, strip j > 0 the levels from 2^(j-1) up to 2^j.
    strips = np.ceil(np.log2(count)).astype(int) + 1
    row = np.repeat(np.arange(len(item)), strips)
    strip = np.arange(len(row)) - np.repeat(np.cumsum(strips) - strips, strips)
    floor = np.where(strip == 0, 0, 1 << np.maximum(strip - 1, 0))
    height = np.maximum(floor, 1)
    owner, count = owner[row], count[row]
    seed = mixed(item[row] + STEP * strip.astype(np.uint64))
    time, drawn = np.zeros(len(row)), 0
    flat = first.ravel()
    while len(seed):
        n = max(1, POINTS // len(seed) // 4)
        index = np.arange(drawn, drawn + n, dtype=np.uint64)
        bits = mixed(seed[:, None] + STEP * (2 * index + np.uint64(1)))
        wait = -np.log(((bits >> np.uint64(11)).astype(float) + 0.5) * 2.0 ** -53)
        when = time[:, None] + np.cumsum(wait, axis=1) / (PLACES * height[:, None])
        bits = mixed(bits + STEP)
        place = ((bits >> np.uint64(32)) * np.uint64(PLACES)) >> np.uint64(32)
        kept = np.ones(when.shape, bool)
        if (tall := height > 1).any():
            level = floor[tall, None] + ((bits[tall] & np.uint64(0xFFFFFFFF)) * height[tall, None].astype(np.uint64) >> np.uint64(32))
            kept[tall] = level < count[tall, None]
        np.minimum.at(flat, (owner[:, None] * PLACES + place.astype(np.int64))[kept], when[kept])
        time, drawn = when[:, -1], drawn + n
        active = time < first.max(1)[owner]
        owner, count, seed, time, floor, height = (
            part[active] for part in (owner, count, seed, time, floor, height))
    return first


def rounded(first: np.ndarray) -> np.ndarray:
    """Times as 32 bits each. Their last digits depend on how many points were drawn at once."""
    return first.astype(np.float32).view(np.uint32)


def band_keys(first: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band of each signature."""
    bits = rounded(first).astype(np.uint64).reshape(len(first), BANDS, ROWS)
    keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), bits.shape[:2])
    for i in range(ROWS):
        keys = mixed(keys * STEP + bits[:, :, i])
    return keys.view(np.int64)


def signed(docs: DataFrame, text: str) -> DataFrame:
    """``doc_id``, a digest of the text, and the keys of its bands, if it has a word."""

    def start():
        words = WordHashes()

        def sign(texts: list[str]) -> list:
            bags = [np.unique(shingles(text, words), return_counts=True) for text in texts]
            keys = band_keys(signatures(bags))
            return [[row if len(bag[0]) else None for row, bag in zip(keys, bags)]]

        return sign

    digest = F.unhex(F.md5(F.coalesce(F.col(text), F.lit("")).cast("binary")))
    return with_text_results(docs.withColumn("digest", digest), start, {"keys": "array<long>"}, ("doc_id", "digest"), text)


def shingled(docs: DataFrame, text: str) -> DataFrame:
    """``doc_id`` and ``bag``, the sorted shingles of the text with 4 bytes each."""

    def start():
        words = WordHashes()
        return lambda texts: [[np.sort(shingles(text, words).astype(np.uint32)).tobytes() for text in texts]]

    return with_text_results(docs, start, {"bag": "binary"}, text=text)


def overlap(a: bytes, b: bytes) -> float:
    """Weighted Jaccard similarity of two bags."""
    (x, n), (y, m) = (np.unique(np.frombuffer(part, np.uint32), return_counts=True) for part in (a, b))
    _, i, j = np.intersect1d(x, y, assume_unique=True, return_indices=True)
    common = np.minimum(n[i], m[j]).sum()
    return common / (n.sum() + m.sum() - common)


def unordered(pairs: DataFrame) -> DataFrame:
    """The different pairs of ``doc_id`` and ``hub``, as ``a`` > ``b``."""
    return pairs.filter("doc_id != hub").select(F.greatest("doc_id", "hub").alias("a"), F.least("doc_id", "hub").alias("b")).distinct()


def similar_pairs(pairs: DataFrame, bags: DataFrame) -> DataFrame:
    """The pairs ``a``, ``b`` whose multisets are similar enough.

    Pairs are written first, so that Spark knows their size: while they are few,
    they go to the multisets, and only those of ``b`` and their partners move.
    """
    pairs = stored(pairs, "pairs")

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = batch.column("left").to_pylist(), batch.column("right").to_pylist()
            yield batch.select(["a", "b"]).filter(pa.array([overlap(x, y) >= SIMILARITY for x, y in zip(a, b)], pa.bool_()))
        release_memory()

    left, right = (bags.select("doc_id", "bag").toDF(name, side) for name, side in (("a", "left"), ("b", "right")))
    right = right.join(pairs.select("b"), "b", "left_semi")
    joined = pairs.join(left, "a").join(right, "b").select("a", "b", "left", "right")
    return joined.mapInArrow(verify, pairs.select("a", "b").schema)


def counted_shingles(texts: DataFrame) -> DataFrame:
    """One row for each shingle of a ``bag``, the second of equal ones being another shingle than the first.

    Keeps ``doc_id`` and ``class_id`` and adds ``size``, the shingles of the text, and ``shingle``.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, bags in parts(batches, 2_000_000):
            sizes = np.array([len(bag) // 4 for bag in bags])
            owner = np.repeat(np.arange(len(bags)), sizes)
            shingle = np.frombuffer(b"".join(bags), np.uint32).astype(np.int64)
            first = np.flatnonzero((np.diff(shingle, prepend=-1) != 0) | (np.diff(owner, prepend=-1) != 0))
            level = np.arange(len(shingle)) - np.repeat(first, np.diff(first, append=len(shingle)))
            kept = part.select(["doc_id", "class_id"]).take(pa.array(owner))
            yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(sizes[owner]), pa.array((shingle << 31) + level)],
                                             ["doc_id", "class_id", "size", "shingle"])
        release_memory()

    texts = texts.select("doc_id", "class_id", "bag")
    schema = texts.select("doc_id", "class_id", F.lit(0).cast("long").alias("size"), F.lit(0).cast("long").alias("shingle")).schema
    return texts.mapInArrow(count, schema)


def rare_pairs(texts: DataFrame) -> DataFrame:
    """All pairs ``a``, ``b`` of different classes that can be similar enough, by their rarest shingles.

    ``texts`` has ``doc_id``, ``class_id`` and ``bag``. Put the shingles of each
    text in order, rare ones first. What two texts have in common begins with
    some shingle, and nothing before it counts. So the size of the rest limits
    how large the other text can be, and similar texts meet at a shingle where
    both are within the other's limit.
    """
    common = F.count("*").over(Window.partitionBy("shingle"))
    place = F.row_number().over(Window.partitionBy("doc_id").orderBy("texts", "shingle"))
    largest = F.floor((F.col("size") - F.col("place") + 1) * (1 + 1 / SIMILARITY)) - F.col("size")
    ordered = counted_shingles(texts).withColumn("texts", common).withColumn("place", place).withColumn("largest", largest)
    rare = stored(ordered.filter(F.col("largest") >= F.col("size") * SIMILARITY).filter("texts > 1").select(
        "shingle", "doc_id", "class_id", "size", "largest"), "rare-shingles")

    by_class = rare.groupBy("shingle", "class_id").agg(
        F.count("*").alias("n"), F.min("size").alias("low"), F.max("largest").alias("high"))
    shared = by_class.groupBy("shingle").agg(
        F.max_by("class_id", "n").alias("main"), F.count("*").alias("classes"), F.min("low").alias("low"), F.max("high").alias("high"))
    met = stored(rare.join(shared.filter("classes > 1"), "shingle").filter("largest >= low and size <= high").select(
        *rare.columns, "main"), "rare-shingles")
    # Of two classes, one at most is the main one of a shingle, whose many texts need not meet each other.
    others = met.filter("class_id != main").drop("main").toDF("shingle", "hub", "hub_class", "hub_size", "hub_largest")
    return unordered(met.join(others, "shingle").filter(
        "class_id != hub_class and size <= hub_largest and hub_size <= largest"))


def near_duplicate_classes(docs: DataFrame, text: str = "text", hubs: int | None = HUBS) -> DataFrame:
    """The class of near-duplicates of every document: ``doc_id`` and ``class_id``, its smallest id.

    Classes are the connected components of links between texts whose weighted
    Jaccard similarity on five-word shingles is at least 0.8. Equal texts,
    null and empty ones among them, are in one class; a text without words has
    no other links. Ids should be distinct; an empty table gives an empty
    result.

    ``hubs`` texts of each band (64 with ``None``) are compared with all others in
    it. The rest are compared only with those of other classes with which they
    share rare shingles, which finds the last links on the fringe of large groups,
    where texts are hardly similar enough to any other. So the number changes the
    work, not the classes.
    """
    all_signed = stored(signed(docs, text), "signatures")
    texts = all_signed.groupBy("digest").agg(F.min("doc_id").alias("doc_id"), F.first("keys").alias("keys"))
    bands = texts.select("doc_id", F.explode("keys").alias("key"))
    sizes = bands.groupBy("key").agg(F.count("*").alias("size")).filter("size > 1")
    met = stored(bands.join(sizes, "key"), "bands")
    shares = F.struct(F.sum("size").alias("shared"), F.col("doc_id").alias("hub"))
    shared = stored(met.join(met.groupBy("doc_id").agg(shares.alias("share")), "doc_id").select("key", "doc_id", "share"), "bands")
    compared = stored(shared.select("doc_id").distinct(), "compared")  # of known size: few ids go to the texts, not the other way round
    bags = stored(shingled(docs.join(compared, "doc_id", "left_semi"), text), "shingles")

    firsts = shared.groupBy("key").agg(F.max("share").alias("share")).select("key", "share.hub")
    links = stored(similar_pairs(unordered(shared.join(firsts, "key")), bags), "links")
    classes = components(links)
    hubs = hubs or 64

    def in_open_bands(met: int) -> DataFrame:
        """Texts of bands that are still in several classes, though ``met`` of their texts have met all others."""
        members = shared.join(classes, "doc_id", "left").withColumn("class_id", F.coalesce("class_id", "doc_id"))
        several = (members.groupBy("key").agg(F.count("*").alias("size"), F.min("class_id").alias("low"), F.max("class_id").alias("high"))
                   .filter((F.col("size") > met + 1) & (F.col("low") < F.col("high"))).select("key"))
        return stored(members.join(several, "key"), "open-bands")

    def next_pairs(members: DataFrame) -> DataFrame:
        place = F.row_number().over(Window.partitionBy("key").orderBy(F.desc("share")))
        others = members.withColumn("place", place).filter(F.col("place").between(2, hubs)).select(
            "key", "share.hub", F.col("class_id").alias("hub_class"))
        return unordered(members.join(others, "key").filter("class_id != hub_class"))

    def last_pairs(members: DataFrame) -> DataFrame:
        return rare_pairs(bags.join(members.select("doc_id", "class_id").distinct(), "doc_id"))

    for met, pairs in ((1, next_pairs), (hubs, last_pairs)):
        members = in_open_bands(met)
        if members.isEmpty():
            break
        new = stored(similar_pairs(pairs(members), bags), "links")
        if not new.isEmpty():
            links = links.union(new)
            classes = components(links)
    found = texts.select("digest", "doc_id").join(classes, "doc_id", "left").select(
        "digest", F.coalesce("class_id", "doc_id").alias("class_id"))
    return all_signed.select("doc_id", "digest").join(found, "digest").select("doc_id", "class_id")


def document_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicate_classes(spark.read.parquet(f"{tables_dir}/documents.parquet"))
