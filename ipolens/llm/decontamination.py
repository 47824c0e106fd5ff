"""Benchmark items inside training documents, by containment search with MinHash sketches.

Jaccard similarity is of no use when a short item hides in a long document, so
the search is for containment: the share of an item's word shingles that the
document has. Items are partitioned by size. In a partition of items with up
to n shingles, an item that is contained to the degree t misses at most
(1 - t) n of them, so a document must hold one of its (1 - t) n + 1 smallest
shingle hashes. Those hashes, a bottom-k MinHash sketch whose k follows from
the partition, are all that documents are searched for, and no contained item
can slip through. Each find is then verified on the exact sets of shingles.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from .text import WordHashes, shingles, sliced

BLOCK_BYTES = 16 << 20  # of benchmark text that is searched for at a time
FILTER_BITS = 22


def containment_index(texts: list[str], containment: float) -> dict:
    """The shingles of each item, and the sketch hashes, sorted, with the item of each."""
    hashes = WordHashes()
    items = [np.unique(shingles(text, hashes)) for text in texts]
    sketches = []
    for item in items:
        partition = 1 << max(0, len(item) - 1).bit_length()  # sizes up to the next power of two
        sketches.append(item[:int((1 - containment) * partition + 1e-9) + 1])
    found = np.concatenate([np.empty(0, np.uint64), *sketches])
    owner = np.repeat(np.arange(len(items)), [len(sketch) for sketch in sketches])
    order = np.argsort(found, kind="stable")
    return {"items": items, "hashes": found[order], "owner": owner[order]}


class ContainmentSearch:
    """Finds the items of an index in one document after another."""

    def __init__(self, index: dict, containment: float):
        self.items, self.hashes, self.owner = index["items"], index["hashes"], index["owner"]
        self.containment = containment
        self.words = WordHashes()
        self.maybe = np.zeros(1 << FILTER_BITS, bool)
        self.maybe[self.hashes >> np.uint64(64 - FILTER_BITS)] = True

    def find(self, text: str) -> Iterator[tuple[int, float]]:
        document = shingles(text, self.words)
        near = np.unique(document[self.maybe[document >> np.uint64(64 - FILTER_BITS)]])
        first, last = np.searchsorted(self.hashes, near, "left"), np.searchsorted(self.hashes, near, "right")
        candidates = {i for a, b in zip(first, last) for i in self.owner[a:b]}
        document = np.unique(document) if candidates else document
        for item in sorted(candidates):
            share = np.isin(self.items[item], document, assume_unique=True).mean()
            if share >= self.containment:
                yield item, float(share)


def contained_items(docs: DataFrame, items: DataFrame, containment: float = 0.8, text: str = "text") -> DataFrame:
    """Pairs of a document and a benchmark item of which it holds at least ``containment``.

    ``items`` has ``item_id`` and ``text``. Returns ``doc_id``, ``item_id`` and
    the exact share of the item's shingles as ``containment``. Null and empty
    texts and items match nothing; an item of fewer than five words matches
    only a text of just those words; repeated documents and items are found
    each. A large benchmark is searched for in blocks of bounded size, with one
    pass over the documents for each.
    """
    spark = docs.sparkSession
    items = items.select("item_id", "text").filter(F.length("text") > 0)
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = int(total // BLOCK_BYTES) + 1
    keys = StructType([docs.schema["doc_id"], items.schema["item_id"]])
    schema = StructType([*keys, StructField("containment", DoubleType())])

    def search_block(block: int) -> DataFrame:
        rows = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        ids = [row.item_id for row in rows]
        index = spark.sparkContext.broadcast(containment_index([row.text for row in rows], containment))

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            searcher = ContainmentSearch(index.value, containment)
            for others, texts in sliced(batches):
                finds = [(row, *find) for row, text in enumerate(texts) for find in searcher.find(text)]
                if finds:
                    row, item, share = zip(*finds)
                    yield pa.RecordBatch.from_arrays(
                        [others.column(0).take(pa.array(row)), pa.array([ids[i] for i in item]), pa.array(share)],
                        schema.names)

        return docs.select("doc_id", text).mapInArrow(search, schema)

    return reduce(DataFrame.unionAll, map(search_block, range(blocks)))


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and how much of it."""
    return contained_items(spark.read.parquet(f"{tables_dir}/documents.parquet"),
                           spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
