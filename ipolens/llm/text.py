"""Texts in Python tasks: batches of bounded size, words and shingles as numbers."""

from __future__ import annotations

import ctypes
import re
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

SHINGLE_WORDS = 5
MAX_WORDS = 100_000
WORD = re.compile(r"\w+")
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


ARROW = {"string": pa.string(), "long": pa.int64(), "int": pa.int32(), "double": pa.float64(), "binary": pa.binary(),
         "boolean": pa.bool_(), "array<long>": pa.list_(pa.int64())}


def release_memory() -> None:
    """Give freed memory back to the system, since a Python worker stays for tasks of other stages."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only the GNU C library has it
    if trim:
        trim(0)


def parts(batches: Iterator[pa.RecordBatch], chars: int) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Cut batches, whose last column is a text, so that each holds about ``chars`` bytes of it or one longer row.

    Yields them and their texts, with empty ones for nulls.
    """
    for batch in batches:
        texts = batch.column(batch.num_columns - 1)
        group = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64).cumsum() // chars
        cuts = [0, *(np.flatnonzero(np.diff(group)) + 1), len(batch)]
        for start, end in zip(cuts, cuts[1:]):
            if end > start:
                yield batch.slice(start, end - start), texts.slice(start, end - start).fill_null("").to_pylist()


def sliced(batches: Iterator[pa.RecordBatch], chars: int = 2_000_000) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """The same, with the other columns only."""
    for part, texts in parts(batches, chars):
        yield part.select(range(part.num_columns - 1)), texts


def quoted(name: str) -> str:
    """A column name as Spark reads it, whatever characters it has."""
    return "`" + name.replace("`", "``") + "`"


def passage(text: Column, key: Column, chars: int) -> Column:
    """A text of at most ``chars`` characters, or so many of a longer one, from a place that a hash of ``key`` decides."""
    more = F.greatest(F.length(text) - chars, F.lit(0))
    return F.substring(text, (F.pmod(F.xxhash64(key), more + 1) + 1).cast("int"), F.lit(chars))


def with_text_results(docs: DataFrame, start: Callable[[], Callable[[list[str]], list]], added: dict[str, str],
                      keep: Sequence[str] = ("doc_id",), text: str = "text", chars: int = 2_000_000) -> DataFrame:
    """The columns in ``keep``, followed by results that Python computes from whole texts.

    ``start`` runs once in each task and returns a function from a list of
    texts to one list or array for each column in ``added``. A kept column of
    an added name gives way to it. Texts travel once, also where they are kept.
    """
    kept = [name for name in keep if name not in added]
    others = [name for name in kept if name != text]
    fields = ", ".join(f"{name} {kind}" for name, kind in added.items())
    schema = StructType([*[docs.schema[name] for name in kept], *StructType.fromDDL(fields)])
    places = [len(others) if name == text else others.index(name) for name in kept]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = start()
        for part, texts in parts(batches, chars):
            new = [pa.array(values, ARROW[kind]) for values, kind in zip(results(texts), added.values())]
            yield pa.RecordBatch.from_arrays([*[part.column(place) for place in places], *new], schema.names)
        del results
        release_memory()

    return docs.select(*map(quoted, others), F.col(quoted(text)).alias("whole_text")).mapInArrow(run, schema)


def mixed(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers so that every bit depends on all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class WordHashes(dict):
    """64-bit hashes of words; keeps those of recent words."""

    def __missing__(self, word: str) -> int:
        if len(self) >= MAX_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word.encode(errors="surrogatepass"))
        return value


def shingles(text: str, hashes: WordHashes, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Hashes of all runs of ``size`` lower-case words, in order, repeats included.

    A text of fewer words has one shingle of all its words; one without words has none.
    """
    words = WORD.findall(text.lower())
    values = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    if not len(values):
        return values
    n = max(1, len(values) - size + 1)
    out = np.full(n, min(len(values), size), np.uint64)
    for i in range(min(len(values), size)):
        out = out * MULTIPLIER + values[i:i + n]
    return mixed(out)
