"""Language identification by cross-parsing entropy.

A suffix automaton holds every substring of a sample of each language. A text
is parsed against it from left to right into the longest phrases the sample
has. Text of the same language needs few phrases, since they are long. The
entropy estimate, phrases times the bits that point into the sample for each
letter of text, makes samples and texts of different sizes comparable; the
language with the lowest one wins.
"""

from __future__ import annotations

from zlib import crc32

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .text import with_text_results

UNKNOWN = "und"
SAMPLE_DOCUMENTS = 60  # of each language
SAMPLE_LETTERS = 30_000  # of each language
SAMPLE_PIECE = SAMPLE_LETTERS // 10  # characters of one document
ALPHABET = 94  # letters with a symbol of their own; others are written with two
LANE = 1024
LETTERS = np.array([chr(i).isalpha() for i in range(1 << 18)])  # there are none above


def folded(texts: list[str], letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Codes of the lower-case texts, one after the other, and where each text starts.

    ``letters`` maps characters to codes; each run of other characters is one 0.
    """
    lower = [text.lower() + "\0" for text in texts]
    points = np.frombuffer("".join(lower).encode("utf-32-le", "replace"), np.uint32)
    codes = letters[np.minimum(points, len(letters) - 1)]
    kept = (codes != 0) | np.r_[False, codes[:-1] != 0]
    before = np.r_[0, np.cumsum(kept)]
    return codes[kept], before[np.cumsum([0, *map(len, lower)])]


def alphabet(samples: list[np.ndarray]) -> np.ndarray:
    """The code of each character, from samples of characters, one for each language.

    Letters that take the largest share of any one language have the symbols
    from 2 on. The others in the samples have two symbols, the second one in
    the upper half of the code, so that no two letters are the same. Letters
    that no sample has are all 1, since they match nothing.
    """
    share = np.zeros(len(LETTERS))
    for sample in samples:
        counts = np.bincount(sample, minlength=len(LETTERS))
        counts[0] = 0
        share = np.maximum(share, counts / max(1, counts.sum()))
    order = np.argsort(-share, kind="stable")[:np.count_nonzero(share)]
    letters = LETTERS.astype(np.int32)
    letters[order[:ALPHABET]] = np.arange(2, 2 + len(order[:ALPHABET]))
    others = np.sort(order[ALPHABET:])
    first, second = np.divmod(np.arange(len(others)), int(np.ceil(np.sqrt(max(1, len(others))))))
    letters[others] = (first + ALPHABET + 2) | (second + ALPHABET + 2) << 16
    return letters


def spelled(codes: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The symbols of codes and where each text starts in them."""
    second = codes >> 16
    if not second.any():
        return codes, starts
    ends = np.cumsum(1 + (second > 0))
    symbols = np.empty(ends[-1], np.int32)
    symbols[ends - 1] = second
    symbols[ends - 1 - (second > 0)] = codes & 0xFFFF
    return symbols, np.r_[0, ends][starts]


def suffix_automaton(symbols: list[int]) -> list[dict[int, int]]:
    """Transitions of the smallest automaton that accepts every substring; state 0 is the start."""
    moves: list[dict[int, int]] = [{}]
    link, longest, last = [-1], [0], 0
    for symbol in symbols:
        moves.append({})
        link.append(0)
        longest.append(longest[last] + 1)
        new, at = len(moves) - 1, last
        while at >= 0 and symbol not in moves[at]:
            moves[at][symbol] = new
            at = link[at]
        if at >= 0:
            follow = moves[at][symbol]
            if longest[follow] > longest[at] + 1:
                moves.append(dict(moves[follow]))
                link.append(link[follow])
                longest.append(longest[at] + 1)
                copy = len(moves) - 1
                link[follow] = copy
                while at >= 0 and moves[at].get(symbol) == follow:
                    moves[at][symbol] = copy
                    at = link[at]
                follow = copy
            link[new] = follow
        last = new
    return moves


def parse_table(symbols: list[int], width: int) -> np.ndarray:
    """For each state and symbol: the row of the next state times 4, plus the phrases that end there."""
    moves = suffix_automaton(symbols)
    table = np.full((len(moves), width), -1, np.int64)
    for state, row in enumerate(moves):
        table[state, list(row)] = list(row.values())
    start = table[0]
    ended = np.where(table >= 0, 0, np.where(start >= 0, 1, 2))
    ended[0] = start < 0
    following = np.where(table >= 0, table, np.maximum(start, 0))
    return (following * width * 4 + ended).astype(np.int32).ravel()


def sample_languages(docs: DataFrame, text: str = "text", lang: str = "lang") -> dict[str, list[str]]:
    """Pieces of up to ``SAMPLE_DOCUMENTS`` labelled documents of each language, at places chosen by a hash.

    This is the only bounded sample; at most a tenth of a language's letters
    come from one document. Equal rows count as one document.
    """
    labelled = (docs.filter(F.col(lang).isNotNull() & F.col(text).isNotNull())
                .select(F.col(lang).alias("lang"), F.col(text).alias("text"), F.xxhash64("doc_id", lang, text).alias("hash")))
    order = Window.partitionBy("lang").orderBy("hash")
    chosen = [row.hash for row in labelled.select("lang", "hash").distinct().withColumn("place", F.row_number().over(order))
              .filter(F.col("place") <= SAMPLE_DOCUMENTS).select("hash").collect()]
    places = F.greatest(F.length("text") - SAMPLE_PIECE, F.lit(0)) + 1
    piece = F.substring("text", (F.pmod(F.xxhash64("hash"), places) + 1).cast("int"), F.lit(SAMPLE_PIECE))
    rows = (labelled.filter(F.col("hash").isin(chosen)).select("lang", "hash", piece.alias("text"))
            .distinct().orderBy("hash").collect())
    samples: dict[str, list[str]] = {}
    for row in rows:
        samples.setdefault(row.lang, []).append(row.text)
    return samples


def equal_parts(texts: list[str]) -> np.ndarray:
    """``SAMPLE_LETTERS`` characters of the texts, as many of each, at places chosen by a hash.

    What short texts lack is taken from the longer ones.
    """
    points, starts = folded(texts, LETTERS * np.arange(len(LETTERS), dtype=np.int32))
    sizes, parts, left = np.diff(starts), [], SAMPLE_LETTERS
    for done, i in enumerate(np.argsort(sizes, kind="stable")):
        size = min(sizes[i], left // (len(texts) - done))
        if size:
            start = starts[i] + crc32(texts[i].encode(errors="replace")) % (sizes[i] - size + 1)
            parts += [points[start:start + size - 1], [0]]
            left -= size
    return np.concatenate(parts).astype(np.int32) if parts else np.zeros(0, np.int32)


def learn_languages(samples: dict[str, list[str]]) -> dict:
    """Alphabet and parse tables; a language whose samples have no letter is left out.

    Each table has columns only for the symbols of its own sample, and a last one for all others.
    """
    parts = {name: part for name in sorted(samples) if (part := equal_parts(samples[name])).any()}
    letters = alphabet(list(parts.values()))
    width = int(max((letters & 0xFFFF).max(), (letters >> 16).max())) + 1
    tables = {}
    for name, part in parts.items():
        sample, _ = spelled(letters[part], np.zeros(1, int))
        own = np.unique(sample)
        columns = np.full(width, len(own), np.int32)
        columns[own] = np.arange(len(own))
        tables[name] = parse_table(columns[sample].tolist(), len(own) + 1), np.log2(len(sample) + 1), columns
    return {"letters": letters, "tables": tables}


def phrases(symbols: np.ndarray, starts: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Phrases each text needs. Texts are parsed side by side; after each ``LANE`` letters a new phrase begins."""
    lengths = np.diff(starts)
    lanes = -(-lengths // LANE)
    owner = np.repeat(np.arange(len(lengths)), lanes)
    place = np.arange(len(owner)) - np.repeat(np.cumsum(lanes) - lanes, lanes)
    size = np.minimum(lengths[owner] - place * LANE, LANE)
    order = np.argsort(-size, kind="stable")
    begins, size = (starts[owner] + place * LANE)[order], size[order]
    state = np.zeros(len(order), np.int32)
    ended = np.zeros(len(order), np.int32)
    active = np.searchsorted(-size, -np.arange(size[0] if len(size) else 0), side="left")
    for step, n in enumerate(active):
        move = table[state[:n] + symbols[begins[:n] + step]]
        ended[:n] += move & 3
        state[:n] = move >> 2
    return np.bincount(owner[order], ended + (state != 0), len(lengths))


def identify_languages(docs: DataFrame, model: dict, keep=("doc_id",), text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` to the columns in ``keep``, from every whole text.

    ``score`` is the share by which the winner's entropy undercuts the
    runner-up's: 0 for a tie, which the first name wins, 1 if there is one
    language only. A text that is null, empty or without letters is ``und``
    with score 0, as is every text if no language was learned. Repeated rows
    are judged each; an empty table gives an empty result.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def start():
        letters, tables = sent.value["letters"], sent.value["tables"]
        names = np.array([*tables, UNKNOWN], object)

        def predict(texts: list[str]) -> list:
            symbols, starts = spelled(*folded(texts, letters))
            has_letter = np.r_[0, np.cumsum(symbols != 0)]
            judged = (has_letter[starts[1:]] > has_letter[starts[:-1]]) & bool(tables)
            bits = np.array([phrases(columns[symbols], starts, table) * weight for table, weight, columns in tables.values()]
                            + [np.full(len(texts), np.inf)] * (2 - min(len(tables), 2)))
            best = np.where(judged, bits.argmin(0), len(tables))
            low, second = np.sort(bits, axis=0)[:2]
            with np.errstate(invalid="ignore", divide="ignore"):
                score = np.where(judged, 1 - low / second, 0.0)
            return [names[best], score]

        return predict

    return with_text_results(docs, start, {"lang_pred": "string", "score": "double"}, keep, text)


def held_out(parts: int) -> Column:
    """Documents kept from learning: those whose id has a checksum divisible by ``parts``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == 0


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict the language of every document; a fifth of them is never learned from."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    model = learn_languages(sample_languages(docs.filter(~held_out(5))))
    return identify_languages(docs, model).select("doc_id", held_out(5).alias("held_out"), "lang_pred", "score")
