"""Quality rules on the words and lines of a text, and on what it says twice.

The words of a text form a suffix array: its suffixes in sorted order, built by
doubling the length that they are compared on. Where neighbours in that order
share their first words, these form a repeat. Intervals of neighbours with a
long common prefix hold the maximal repeats of the text. Their places are
united, and a text fails if they cover too much of it or one of them is too
long.

All texts of a batch are sorted at once, each within itself. A text with n
words and a longest repeat of r words takes about 4 n log2(r) bytes.
"""

from __future__ import annotations

from collections import defaultdict
from itertools import count

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from .text import with_text_results

SPACES = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
FEWEST_WORDS = 50
MOST_REPEATED = 0.5  # of the words, in windows of three that occur twice
REPEAT_WORDS = 10  # from here on, a repeat counts as more than a turn of phrase
MOST_COVERED = 0.3  # of the words, in such repeats
LONGEST_REPEAT = 100  # words
COLUMNS = {"n_words": "long", "word_chars": "long", "n_symbols": "long", "n_dup_lines": "long", "n_repeat_words": "long",
           "covered_words": "long", "longest_repeat": "long", "base_failed": "boolean", "kept": "boolean"}


def repeat_lengths(words: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """For each word, how many words from there on also stand elsewhere in its text.

    ``words`` are the numbered words of all texts in a row and ``ends`` the
    places where texts end.
    """
    n = len(words)
    if not n:
        return np.zeros(0, np.int64)
    end = np.repeat(ends, np.diff(ends, prepend=0))
    key = end * (int(words.max()) + 1) + words
    at, place = np.argsort(key, kind="stable"), np.arange(n)
    key, rank, ranks = key[at], np.empty(n, np.int32), []
    while True:
        # Suffixes with the same first words take the rank of the first among them.
        new = np.r_[True, key[1:] != key[:-1]]
        first = np.flatnonzero(new)
        group = np.cumsum(new) - 1
        rank[at] = place[first][group]
        ranks.append(rank.copy())
        tied = (np.diff(first, append=len(at)) > 1)[group]
        if not tied.any():
            break
        at, place = at[tied], place[tied]
        later = at + (1 << len(ranks) - 1)
        key = rank[at] * np.int64(n + 1) + np.where(later < end[at], rank[np.minimum(later, n - 1)] + 1, 0)
        order = np.argsort(key, kind="stable")
        at, key = at[order], key[order]

    suffixes = np.empty(n, np.int64)
    suffixes[rank] = np.arange(n)
    common = np.zeros(n + 1, np.int64)  # words that a suffix shares with the one before it
    near = np.flatnonzero(ranks[0][suffixes[1:]] == ranks[0][suffixes[:-1]]) + 1
    a, b = suffixes[near - 1], suffixes[near]
    end, shared = end[a], np.zeros(len(near), np.int64)
    for level in reversed(range(len(ranks))):
        x, y = a + shared, b + shared
        inside = np.maximum(x, y) < end
        same = inside & (ranks[level][np.where(inside, x, 0)] == ranks[level][np.where(inside, y, 0)])
        shared[same] += 1 << level
    common[near] = shared
    lengths = np.empty(n, np.int64)
    lengths[suffixes] = np.maximum(common[:-1], common[1:])
    return lengths


def covered(lengths: np.ndarray, shortest: int) -> np.ndarray:
    """Which words lie in a repeat of at least ``shortest`` words."""
    place = np.arange(len(lengths))
    reach = np.where(lengths >= shortest, place + lengths, 0)
    return np.maximum.accumulate(reach) > place


def measure(texts: list[str]) -> list[np.ndarray]:
    """The values of ``COLUMNS`` for each text."""
    numbers: dict[bytes, int] = defaultdict(count().__next__)
    split = [text.encode().split() for text in texts]
    ends = np.cumsum([len(words) for words in split])
    words = np.fromiter((numbers[word] for part in split for word in part), np.int64, ends[-1])
    lengths = repeat_lengths(words, ends)
    n_words = np.diff(ends, prepend=0)

    def per_text(found: np.ndarray) -> np.ndarray:
        total = np.r_[0, np.cumsum(found)]
        return total[ends] - total[ends - n_words]

    longest, some = np.zeros(len(texts), np.int64), n_words > 0
    if len(words):
        longest[some] = np.maximum.reduceat(lengths, (ends - n_words)[some])
    n_repeat_words, covered_words = per_text(covered(lengths, 3)), per_text(covered(lengths, REPEAT_WORDS))
    chars, symbols, lines = [], [], []
    for text in texts:
        chars.append(len(text) - sum(map(text.count, SPACES)))
        symbols.append(sum(map(text.count, SYMBOLS)))
        filled = [line for line in text.split("\n") if line.strip(SPACES)]
        lines.append(len(filled) - len(set(filled)))
    failed = (n_words < FEWEST_WORDS) | (n_repeat_words > MOST_REPEATED * n_words)
    kept = ~failed & (covered_words <= MOST_COVERED * n_words) & (longest <= LONGEST_REPEAT)
    return [n_words, np.array(chars), np.array(symbols), np.array(lines), n_repeat_words, covered_words, longest, failed, kept]


def judge_repetition(docs: DataFrame, text: str = "text") -> DataFrame:
    """Count words, symbols and repeats in each text and say which texts to keep.

    Returns ``doc_id`` and, for each row:

    * ``n_words`` (runs of characters other than ASCII white space), their
      characters ``word_chars``, and ``n_symbols`` of ``#*$%&|<>``;
    * ``n_dup_lines``, lines with a word that equal an earlier line;
    * ``n_repeat_words``, words in windows of three that occur twice or more;
    * ``covered_words`` in repeats of at least ten words, and ``longest_repeat``;
    * ``base_failed``, for fewer than 50 words or more than half of them in
      repeated windows;
    * ``kept``: not failed, at most 30 % of the words in repeats of ten or
      more, and no repeat of over 100 words.

    Null and empty texts have no words and fail. Rows are judged one by one, so
    repeated rows have equal results and other columns play no part; an empty
    table gives an empty result.
    """
    return with_text_results(docs, lambda: measure, COLUMNS, text=text)


def document_repetition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict for every document."""
    return judge_repetition(spark.read.parquet(f"{tables_dir}/documents.parquet"))
