"""Passages that repeat across documents, removed byte by byte by induced suffix sorting.

A byte goes if it lies in a string of ``LENGTH`` bytes that also starts in a
document with a smaller id. Comparing all such strings would mean sorting every
suffix of the corpus. As in induced sorting, only a sample of the suffixes is
sorted, and the order of the others follows from it:

1. The sample has the suffixes that start at a local minimum of a hash, about
   one in sixteen. Every string of ``LENGTH`` bytes has such a start inside, its
   anchor, and equal strings have it in the same place.
2. Sampled suffixes are dealt out by the hash and sorted, one shard at a time.
   Where all strings around an anchor also surround one of a smaller document,
   they are settled at once. Where the anchor isn't shared they are kept.
3. The few anchors between, at the edges of repeated passages, are sorted by
   their text. The common prefixes of neighbours tell which suffixes agree, and
   the order moves on from each suffix to the one that starts a byte earlier.

Shards follow from the hashes, so their number can grow with the corpus. Each is
sorted in the memory of one task. All anchors of one passage share a shard, so a
passage may be in some tens of millions of documents at most.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .storage import stored
from .text import sliced

LENGTH = 50
SEED_BYTES = 20  # hashed to choose the sample
REACH = LENGTH - SEED_BYTES + 1  # strings that can share an anchor
SHARD_BYTES = 8 << 20  # of text whose sampled suffixes are sorted together
PART_BYTES = 2 << 20  # of a long text
BYTES = np.random.default_rng(50).integers(1, 1 << 63, 256, dtype=np.uint64)
MIX = np.array([0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F,
                0xE7037ED1A0B428DB, 0x8EBC6AF09C88C6E3], np.uint64)
# An anchor: its document, the first string around it, the bytes from there to the anchor, and the strings less one.
ANCHOR = {"key": "<u4", "context": "<u8", "doc": "<i8", "start": "<u4", "left": "u1", "more": "u1"}


def joined(a: np.ndarray, b: np.ndarray, level: int) -> np.ndarray:
    """Hashes of strings whose two parts have the hashes a and b."""
    x = a * MIX[level] + b
    return x ^ (x >> np.uint64(29))


def anchors(text: np.ndarray, ends: np.ndarray) -> dict[str, np.ndarray]:
    """All anchors of the texts that end at ``ends``, with the strings around each one.

    ``doc`` is the place of the text. ``key`` is a hash of the bytes at the
    anchor and ``context`` one of all bytes in its strings.
    """
    if len(text) < LENGTH:
        return {name: np.empty(0, kind) for name, kind in (ANCHOR | {"key": "<u8"}).items()}
    hashes, size = {1: BYTES[text]}, 1
    while size < 32:
        half = hashes[size]
        hashes[2 * size] = joined(half[:-size], half[size:], size.bit_length())
        size *= 2
    seeds = joined(hashes[16][:-4], hashes[4][16:], 0)
    # The hash decides and the place, in the lower half, breaks ties.
    low = (seeds * MIX[3] & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(seeds), dtype=np.uint64)
    size = 1
    while 2 * size <= REACH:
        low = np.minimum(low[:-size], low[size:])
        size *= 2
    low = np.minimum(low[:len(low) - (REACH - size)], low[REACH - size:])
    anchor = (low & np.uint64(0xFFFFFFFF)).astype(np.int64)
    doc = np.repeat(np.arange(len(ends)), np.diff(np.r_[0, ends]))[:len(anchor)]
    place = np.flatnonzero(np.arange(len(anchor)) + LENGTH <= ends[doc])
    anchor, doc = anchor[place], doc[place]
    first = np.flatnonzero(np.r_[True, anchor[1:] != anchor[:-1]]) if len(place) else place
    last = np.r_[first[1:], len(place)] - 1
    start, end, anchor = place[first], place[last] if len(place) else place, anchor[first]

    def whole(at: np.ndarray) -> np.ndarray:
        return joined(hashes[32][at], hashes[32][at + LENGTH - 32], 6)

    left, more = anchor - start, end - start
    context = joined(joined(whole(start), whole(end), 0), (left * 64 + more).astype(np.uint64), 3)
    return {"key": seeds[anchor], "context": context, "doc": doc[first], "start": start, "left": left, "more": more}


def packed(values: np.ndarray, kind: str) -> bytes:
    """Numbers byte by byte, first all lowest bytes, so that high bytes, mostly equal, compress well."""
    return values.astype(kind).view(np.uint8).reshape(len(values), -1).T.tobytes()


def unpacked(parts: pd.Series, kind: str) -> np.ndarray:
    width = np.dtype(kind).itemsize
    return np.concatenate([np.frombuffer(part, np.uint8).reshape(width, -1).T.copy().view(kind).ravel() for part in parts])


def by_shard(fields: dict[str, np.ndarray], shard: np.ndarray, kinds: dict[str, str]) -> dict[str, list]:
    """One row for each shard, with the fields of its anchors packed."""
    order = np.argsort(shard, kind="stable")
    starts = np.flatnonzero(np.r_[True, np.diff(shard[order]) != 0]) if len(order) else order
    groups = np.split(order, starts[1:]) if len(order) else []
    return {"shard": [int(shard[group[0]]) for group in groups]} | {
        name: [packed(fields[name][group], kind) for group in groups] for name, kind in kinds.items()}


def fields_of(kinds: dict[str, str]) -> str:
    return ", ".join(["shard long", *(f"{name} binary" for name in kinds)])


def batch_of(columns: dict[str, list], kinds: dict[str, pa.DataType]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict(columns, schema=pa.schema(
        [(name, kinds.get(name, pa.int64() if name in ("shard", "doc_id") else pa.binary())) for name in columns]))


def per_document(docs: np.ndarray, **values: tuple[np.ndarray, str]) -> pd.DataFrame:
    """One row for each document, with its numbers as bytes."""
    order = np.argsort(docs, kind="stable")
    ids, starts = np.unique(docs[order], return_index=True)
    return pd.DataFrame({"doc_id": ids} | {
        name: [part.tobytes() for part in np.split(value[order].astype(kind), starts[1:])] if len(ids) else []
        for name, (value, kind) in values.items()})


def sort_shard(rows: pd.DataFrame) -> pd.DataFrame:
    """Settle the anchors of a shard, or pass them on.

    Where a smaller document has the same strings around its anchor, all of
    them are repeats. Of the others, those whose anchor also stands in other
    surroundings in another document are open.
    """
    key, context, doc, start, left, more = (unpacked(rows[name], kind) for name, kind in ANCHOR.items())
    order = np.lexsort((doc, context, key))
    key, context, doc, start, left, more = (field[order] for field in (key, context, doc, start, left, more))
    new_key = np.r_[True, key[1:] != key[:-1]]
    new_context = new_key | np.r_[True, context[1:] != context[:-1]]
    repeated = doc > doc[np.flatnonzero(new_context)[np.cumsum(new_context) - 1]]
    group, firsts = np.cumsum(new_key) - 1, np.flatnonzero(new_key)
    several = ((np.add.reduceat(new_context.astype(int), firsts) > 1)
               & (np.minimum.reduceat(doc, firsts) < np.maximum.reduceat(doc, firsts)))
    unsettled = several[group] & ~repeated
    strings = (np.uint64(2) << more.astype(np.uint64)) - np.uint64(1)
    out = [per_document(doc[repeated], repeats=((start.astype(np.uint64) << np.uint64(32) | strings)[repeated], "<u8")),
           per_document(doc[unsettled], unsettled=(
               (start.astype(np.uint64) << np.uint64(16) | left.astype(np.uint64) << np.uint64(8) | more)[unsettled], "<u8"))]
    return pd.concat(out).reindex(columns=["doc_id", "repeats", "unsettled"]).replace({np.nan: None})


SURROUNDED = {"doc": "<i8", "start": "<u4", "left": "u1", "more": "u1"}


def induce_shard(rows: pd.DataFrame) -> pd.DataFrame:
    """Sort the suffixes at the open anchors of a shard and find the strings that a smaller document has.

    A string is known by the suffix at its anchor, up to its last byte, and by
    the bytes in front. Suffixes are sorted once, with the length of the common
    prefix of neighbours. Then the classes of equal strings follow step by
    step, for strings that start one byte earlier each time.
    """
    doc, start, left, more = (unpacked(rows[name], kind) for name, kind in SURROUNDED.items())
    text = np.concatenate([np.frombuffer(part, np.uint8).reshape(-1, REACH - 1 + LENGTH) for part in rows["text"]])
    front, behind = text[:, :REACH - 1], np.ascontiguousarray(text[:, REACH - 1:])
    order = np.argsort(behind.view(f"V{LENGTH}").ravel(), kind="stable") if len(behind) else np.empty(0, int)
    doc, start, left, more, front, behind = (x[order] for x in (doc, start, left, more, front, behind))
    differs = behind[1:] != behind[:-1]
    common = np.r_[0, np.where(differs.any(1), differs.argmax(1), LENGTH)]
    earlier = np.zeros(len(doc), np.int64)  # class of the bytes in front of the anchor
    strings = np.zeros(len(doc), np.uint64)
    for step in range(REACH):
        if step:
            earlier = np.unique(earlier * 256 + front[:, REACH - 1 - step], return_inverse=True)[1]
        here = np.flatnonzero((step <= left) & (left.astype(int) - more <= step))
        equal = earlier[here] * (len(doc) + 1) + np.cumsum(common < LENGTH - step)[here]
        _, group = np.unique(equal, return_inverse=True)
        smallest = np.full(len(here), np.iinfo(np.int64).max)
        np.minimum.at(smallest, group, doc[here])
        found = here[smallest[group] < doc[here]]
        strings[found] |= np.uint64(1) << (left[found] - step).astype(np.uint64)
    some = strings > 0
    return per_document(doc[some], repeats=((start.astype(np.uint64) << np.uint64(32) | strings)[some], "<u8"))


def covered(size: int, repeats: np.ndarray) -> np.ndarray:
    """Which bytes of a text lie in repeated strings, given as a start and a bit for each string from there."""
    change = np.zeros(size + 1, np.int64)
    start = (repeats >> np.uint64(32)).astype(np.int64)
    for bit in range(REACH):
        at = start[(repeats >> np.uint64(bit)) & np.uint64(1) > 0] + bit
        np.add.at(change, at, 1)
        np.add.at(change, at + LENGTH, -1)
    return np.cumsum(change[:-1]) > 0


def with_texts(docs: DataFrame, found: DataFrame, text: str, how: str) -> DataFrame:
    """Join results to their documents' texts, which travel compressed."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        press = zstandard.ZstdCompressor(level=3)
        for others, texts in sliced(batches):
            yield pa.RecordBatch.from_arrays([*others.columns, pa.array([press.compress(x.encode()) for x in texts], pa.binary())],
                                             ["doc_id", "content"])

    return docs.select("doc_id", text).mapInArrow(pack, "doc_id long, content binary").join(found, "doc_id", how)


def remove_repeats(docs: DataFrame, text: str = "text") -> DataFrame:
    """Remove from each text every byte of a 50-byte string that also starts in a document with a smaller id.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (runs of removed
    bytes) and ``kept``, the remaining bytes. Strings are those of the input and
    never reach over the end of a text. Null, empty and short texts lose
    nothing, the first of equal texts neither. Ids are distinct whole numbers;
    an empty table gives an empty result.
    """
    total = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    shards = int(total // SHARD_BYTES) + 1

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for others, texts in sliced(batches):
            # Long texts go in parts; a string stands in the part that it starts in.
            content = [value.encode() for value in texts]
            parts = [(i, at) for i, x in enumerate(content) for at in range(0, max(1, len(x) - LENGTH + 1), PART_BYTES)]
            doc, offset = np.array(parts).T
            content = [content[i][at:at + PART_BYTES + LENGTH - 1] for i, at in parts]
            ends = np.cumsum([len(x) for x in content])
            found = anchors(np.frombuffer(b"".join(content), np.uint8), ends)
            part = found["doc"]
            found["start"] = found["start"] - np.r_[0, ends][part] + offset[part]
            found["doc"] = others.column(0).to_numpy()[doc[part]]
            shard = (found["key"] >> np.uint64(32)) % np.uint64(shards)
            yield batch_of(by_shard(found, shard, ANCHOR), {})

    sampled = docs.select(F.col("doc_id").cast("long"), text).mapInArrow(sample, fields_of(ANCHOR))
    settled = stored(sampled.groupBy("shard").applyInPandas(sort_shard, "doc_id long, repeats binary, unsettled binary"), "anchors")

    def surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpress = zstandard.ZstdDecompressor()
        for batch in batches:
            found = {name: [] for name in (*SURROUNDED, "text", "shard")}
            for doc, content, parts in zip(*(batch.column(i).to_pylist() for i in range(3))):
                at = np.frombuffer(b"".join(parts), "<u8")
                start, left, more = at >> np.uint64(16), at >> np.uint64(8) & np.uint64(255), at & np.uint64(255)
                anchor = (start + left).astype(np.int64)
                padded = np.frombuffer(bytes(REACH) + unpress.decompress(content) + bytes(LENGTH), np.uint8)
                around = padded[anchor[:, None] + np.arange(1, REACH + LENGTH)]
                seed = np.ascontiguousarray(around[:, REACH - 1:REACH - 1 + SEED_BYTES])
                shard = (BYTES[seed] * MIX[np.arange(SEED_BYTES) % len(MIX)]).sum(1, dtype=np.uint64)
                for name, value in zip(found, (np.full(len(at), doc), start, left, more, around, shard >> np.uint64(32))):
                    found[name].append(value)
            found = {name: np.concatenate(parts) for name, parts in found.items()}
            shard, around = found.pop("shard") % np.uint64(shards), found.pop("text")
            rows = by_shard(found, shard, SURROUNDED)
            order = np.argsort(shard, kind="stable")
            cuts = np.flatnonzero(np.diff(shard[order])) + 1
            rows["text"] = [part.tobytes() for part in np.split(around[order], cuts)]
            yield batch_of(rows, {})

    asked = settled.filter("unsettled is not null").groupBy("doc_id").agg(F.collect_list("unsettled").alias("unsettled"))
    around = with_texts(docs, asked, text, "inner").mapInArrow(surroundings, fields_of({**SURROUNDED, "text": ""}))
    induced = around.groupBy("shard").applyInPandas(induce_shard, "doc_id long, repeats binary")
    repeats = (settled.select("doc_id", "repeats").filter("repeats is not null").union(induced)
               .groupBy("doc_id").agg(F.collect_list("repeats").alias("repeats")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpress = zstandard.ZstdDecompressor()
        for batch in batches:
            rows = []
            for content, parts in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                content = np.frombuffer(unpress.decompress(content), np.uint8)
                gone = covered(len(content), np.frombuffer(b"".join(parts or []), "<u8"))
                spans = int((gone & ~np.r_[False, gone[:-1]]).sum()) if len(gone) else 0
                rows.append((len(content), int(gone.sum()), spans, content[~gone].tobytes()))
            if rows:
                yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, zip(*rows))],
                                                 ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return with_texts(docs, repeats, text, "left").mapInArrow(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document, as a digest, and how much was removed."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return remove_repeats(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
