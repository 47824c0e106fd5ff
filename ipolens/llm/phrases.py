"""Phrases whose words go together, mined from shards (the SON algorithm).

A phrase that is frequent in all texts is frequent in at least one shard of
them, if a shard asks for its share of the count only. So the work takes two
passes:

1. Each shard counts all its phrases and passes on those that reach its share.
   What the shards report is added up. A phrase that a shard doesn't report can
   still have a little less than the share there; only where even that wouldn't
   make it frequent does it drop out. The rest are candidates.
2. All candidates are counted in all texts, by their words.

Pass one knows phrases by hashes and may let in too many, never too few. Its
candidates form a bitmap of fixed size, so that what every task needs doesn't
grow with the corpus. As the number of shards grows, a share falls to a single
occurrence, and all phrases of each shard are shuffled. So their hashes are short
and travel as the steps from one to the next, which compress well.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator
from itertools import count
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .repeats import packed, unpacked
from .storage import stored
from .text import MULTIPLIER, mixed, release_memory, sliced

LONGEST = 4  # words
FEWEST = 30  # occurrences
MOST_INSIDE = 80  # percent of a phrase's occurrences that may lie in one longer phrase
SHARD_BYTES = 32 << 20  # of text
RECOUNT_BYTES = 8 << 20  # of text whose phrases are counted together in the second pass
RANGE_BYTES = 16 << 20  # of text whose phrases are added up together
FILTER_BITS = 27
KEY_BITS = 40  # of the hashes by which shards report phrases
BLOCK = 1 << 18  # words whose phrases are hashed at a time
NO_LANGUAGE = "und"
STOP = b"."
CLEANED = bytes.maketrans(b",;:!?\n\v\f\r\t", STOP * 9 + b" ")
REPORT = "bucket int, keys binary, excess binary, lang string, n long, slack long"


class Shard:
    """The words of some texts as numbers, by language; 0 stands between pieces."""

    def __init__(self) -> None:
        self.bytes = 0
        self.numbers: dict[bytes, int] = defaultdict(count().__next__)
        self.numbers[STOP]
        self.parts: dict[str, list[np.ndarray]] = defaultdict(list)

    def add(self, languages: list[str | None], texts: list[str]) -> None:
        of_language = defaultdict(list)
        for language, text in zip(languages, texts):
            of_language[NO_LANGUAGE if language is None else language].append(text.encode())
        for language, group in of_language.items():
            self.bytes += sum(map(len, group))
            words = STOP.join([*group, b""]).lower().translate(CLEANED).replace(STOP, b" . ").split()
            self.parts[language].append(np.fromiter(map(self.numbers.__getitem__, words), np.int32, len(words)))

    def languages(self) -> Iterator[tuple[str, np.ndarray]]:
        for language, parts in self.parts.items():
            yield language, np.concatenate(parts)

    def words(self) -> list[str]:
        return [word.decode() for word in self.numbers]


def shards(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[Shard]:
    """Cut a task's texts into shards of about ``size`` bytes or one longer text."""
    shard = Shard()
    for others, texts in sliced(batches, min(size, 2_000_000)):
        shard.add(others.column(0).to_pylist(), texts)
        if shard.bytes >= size:
            yield shard
            shard = Shard()
    if shard.parts:
        yield shard


def phrase_keys(shard: Shard, language: str, words: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each length up to ``LONGEST``, which words start such phrases, and their hashes."""
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, shard.numbers), np.uint64, len(shard.numbers))
    seed = xxhash.xxh3_64_intdigest(language.encode())
    for size in range(1, min(LONGEST, len(words)) + 1):
        rest = len(words) - size + 1
        starts = words[:rest] > 0
        for i in range(1, size):
            starts &= words[i:i + rest] > 0
        keys, done = np.empty(np.count_nonzero(starts), np.uint64), 0
        for block in range(0, rest, BLOCK):
            at = block + np.flatnonzero(starts[block:block + BLOCK])
            part = np.full(len(at), seed, np.uint64)
            for i in range(size):
                part = mixed(part * MULTIPLIER + hashes[words[at + i]])
            keys[done:done + len(at)] = part
            done += len(at)
        yield size, starts, keys


def candidate_filter(docs: DataFrame, total: int, fewest: int) -> tuple[np.ndarray, DataFrame]:
    """Pass one: a bitmap of the hashes of all phrases that can be frequent, and the words of each language."""
    bucket_bits = min(FILTER_BITS - 3, (total // RANGE_BYTES).bit_length())

    def mine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [("bucket", pa.int32()), ("keys", pa.binary()), ("excess", pa.binary()), ("lang", pa.string()),
                 ("n", pa.int64()), ("slack", pa.int64())]
        for shard in shards(batches, SHARD_BYTES):
            share = max(1, ceil(fewest * shard.bytes / max(total, 1)))
            slack = share - 1
            words = keys = first = n = found = bucket = rows = None
            for language, words in shard.languages():
                rows = [(None, None, None, language, int(np.count_nonzero(words)), slack)]
                slack = 0  # a shard's counts once
                for _, _, keys in phrase_keys(shard, language, words):
                    keys >>= np.uint64(64 - KEY_BITS)
                    keys.sort()
                    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]][:len(keys)])
                    n = np.diff(first, append=len(keys))
                    found, n = keys[first[n >= share]], n[n >= share] - (share - 1)
                    bucket = (found >> np.uint64(KEY_BITS - bucket_bits)).astype(np.int64)
                    cuts = np.flatnonzero(np.diff(bucket, prepend=-1))
                    for start, end in zip(cuts, [*cuts[1:], len(found)]):
                        steps = np.diff(found[start:end], prepend=np.uint64(0))
                        rows.append((int(bucket[start]), packed(steps, "<u8"), packed(n[start:end], "<u4"), None, None, None))
                yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, (_, kind) in zip(zip(*rows), kinds)],
                                                 [name for name, _ in kinds])
            del shard, words, keys, first, n, found, bucket, rows
            release_memory()

    reports = stored(docs.mapInArrow(mine, REPORT), "phrase-reports")
    missing = fewest - (reports.agg(F.sum("slack")).first()[0] or 0)
    segment_bits = FILTER_BITS - bucket_bits

    def add_up(rows: pd.DataFrame) -> pd.DataFrame:
        keys, place = np.unique(np.concatenate([unpacked([steps], "<u8").cumsum() for steps in rows["keys"]]), return_inverse=True)
        enough = np.bincount(place, unpacked(rows["excess"], "<u4")) >= missing
        segment = np.zeros(1 << segment_bits, bool)
        segment[(keys[enough] >> np.uint64(KEY_BITS - FILTER_BITS)) & np.uint64(len(segment) - 1)] = True
        return pd.DataFrame({"bucket": rows["bucket"].iloc[:1], "segment": [zlib.compress(np.packbits(segment).tobytes(), 1)]})

    found = reports.filter("bucket is not null").select("bucket", "keys", "excess").groupBy("bucket").applyInPandas(
        add_up, "bucket int, segment binary")
    bitmap = np.zeros((1 << bucket_bits, (1 << segment_bits) // 8), np.uint8)
    for row in found.toLocalIterator():
        bitmap[row["bucket"]] = np.frombuffer(zlib.decompress(row["segment"]), np.uint8)
    sizes = reports.filter("lang is not null").groupBy("lang").agg(F.sum("n").alias("n"))
    return bitmap.ravel(), sizes


def same_words(words: np.ndarray, at: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """A place of each different phrase that starts at one of the places, and how often it does."""
    phrase = words[at].astype(np.int64)
    for i in range(1, size):
        phrase = np.unique(phrase * (int(words.max()) + 1) + words[at + i], return_inverse=True)[1]
    _, first, n = np.unique(phrase, return_index=True, return_counts=True)
    return at[first], n


def frequent_phrases(docs: DataFrame, fewest: int = FEWEST, text: str = "text") -> tuple[DataFrame, DataFrame]:
    """All phrases of up to four words with at least ``fewest`` occurrences in a language.

    Returns them as ``lang``, ``phrase`` and ``a``, their number, and the words
    of each language as ``lang`` and ``n``.
    """
    texts = docs.select(F.col("lang").cast("string").alias("lang"), docs[text].alias("whole_text"))
    total = texts.agg(F.sum(F.octet_length("whole_text"))).first()[0] or 0
    # Fewer shards would leave cores idle. With more, a share is a single occurrence, so only large tables have more.
    bitmap, sizes = candidate_filter(texts.coalesce(max(fewest - 1, total // SHARD_BYTES + 1)), total, fewest)
    shared = docs.sparkSession.sparkContext.broadcast(bitmap)

    def recount(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in shards(batches, RECOUNT_BYTES):
            names = shard.words()
            for language, words in shard.languages():
                for size, starts, keys in phrase_keys(shard, language, words):
                    slot = keys >> np.uint64(64 - FILTER_BITS)
                    chosen = shared.value[slot >> np.uint64(3)] >> (np.uint64(7) - (slot & np.uint64(7))).astype(np.uint8) & 1
                    first, n = same_words(words, np.flatnonzero(starts)[chosen > 0], size)
                    phrases = [" ".join(names[i] for i in row) for row in words[first[:, None] + np.arange(size)].tolist()]
                    yield pa.RecordBatch.from_arrays([pa.array([language] * len(n), pa.string()), pa.array(phrases, pa.string()), pa.array(n)],
                                                     ["lang", "phrase", "a"])
            release_memory()

    counted = texts.mapInArrow(recount, "lang string, phrase string, a long").groupBy("lang", "phrase").agg(F.sum("a").alias("a"))
    return stored(counted.filter(F.col("a") >= fewest), "phrases"), sizes


def collocations(docs: DataFrame, best: int = 2000, fewest: int = FEWEST, text: str = "text") -> DataFrame:
    """The phrases of two to four words that hold together best, ``best`` of them for each language.

    Texts are split into pieces at ``.,;:!?`` and line ends, and these into
    words at spaces and tabs; A to Z count as a to z. A phrase lies within a
    piece. Cutting it after its first words leaves two parts with ``l`` and
    ``r`` occurrences of their own; ``score`` is 2,000,000 a / (l + r), rounded
    down, for the cut where it is lowest, the first of equals. A phrase that
    stands inside a longer frequent one in 80 % of its occurrences gives way to
    it.

    Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (all words
    of the language) and ``score``. A null text is empty, a null language is
    ``und``. Repeated rows count each; an empty table gives an empty result.
    """
    frequent, sizes = frequent_phrases(docs, fewest, text)
    words = frequent.withColumn("words", F.split("phrase", " ")).withColumn("size", F.size("words"))

    def joined(start, length) -> F.Column:
        return F.array_join(F.slice("words", start, length), " ")

    cuts = words.filter("size > 1").select("*", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("cut")).select(
        "lang", "phrase", "a", "cut", joined(F.lit(1), F.col("cut")).alias("left"),
        joined(F.col("cut") + 1, F.col("size") - F.col("cut")).alias("right"))
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(frequent.select("lang", F.col("phrase").alias(side), F.col("a").alias(name)), ["lang", side])
    score = F.expr("cast(2000000 as decimal(7, 0)) * cast(a as decimal(19, 0)) div (cast(l as decimal(19, 0)) + r)")
    scored = cuts.withColumn("score", score).groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("low"))

    # A phrase inside a longer one is also inside the one that is a word longer, which is no less frequent.
    inner = words.filter("size > 2").select("lang", "a", F.explode(F.array(
        joined(F.lit(1), F.col("size") - 1), joined(F.lit(2), F.col("size") - 1))).alias("phrase"))
    longer = inner.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    kept = scored.join(longer, ["lang", "phrase"], "left").filter(
        F.coalesce(F.col("longer") * 100 < F.col("a") * MOST_INSIDE, F.lit(True)))
    order = Window.partitionBy("lang").orderBy(F.desc("low.score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(order).cast("long")).filter(F.col("rank") <= best)
    return ranked.join(sizes, "lang").select("lang", "rank", "phrase", "a", "low.l", "low.r", "n", "low.score")


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The best 2,000 phrases of each language in all documents."""
    return collocations(spark.read.parquet(f"{tables_dir}/documents.parquet"))
