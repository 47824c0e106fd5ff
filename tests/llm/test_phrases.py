"""Mined phrases against counting every phrase of a small table."""

import random
import re
from collections import Counter

import pytest

from ipolens.llm import phrases

DOCS = "doc_id long, text string, lang string, n long, phrase string"


def plain_collocations(rows, fewest, best):
    counts, words_of = Counter(), Counter()
    for text, lang in rows:
        lowered = re.sub("[A-Z]", lambda letter: letter[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            words_of[lang or "und"] += len(words)
            for size in range(1, 5):
                for i in range(len(words) - size + 1):
                    counts[lang or "und", tuple(words[i:i + size])] += 1
    frequent = {key: a for key, a in counts.items() if a >= fewest}
    out = {}
    for (lang, phrase), a in frequent.items():
        if len(phrase) == 1:
            continue
        longer = [b for (other, long), b in frequent.items() if other == lang and len(long) > len(phrase)
                  and any(long[i:i + len(phrase)] == phrase for i in range(len(long)))]
        if any(100 * b >= 80 * a for b in longer):
            continue
        cuts = [(counts[lang, phrase[:k]], counts[lang, phrase[k:]]) for k in range(1, len(phrase))]
        score, _, left, right = min((2_000_000 * a // (x + y), k, x, y) for k, (x, y) in enumerate(cuts))
        out.setdefault(lang, []).append((-score, -a, " ".join(phrase).encode(), left, right))
    return sorted((lang, rank, phrase.decode(), -a, left, right, words_of[lang], -score)
                  for lang, found in out.items() for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:best], 1))


@pytest.mark.parametrize("shard_bytes, bits", [(1 << 30, 27), (9_000, 27), (300, 9)])
def test_phrases_equal_plain_counts(spark, monkeypatch, shard_bytes, bits):
    monkeypatch.setattr(phrases, "SHARD_BYTES", shard_bytes)
    monkeypatch.setattr(phrases, "RANGE_BYTES", shard_bytes)
    monkeypatch.setattr(phrases, "FILTER_BITS", bits)
    monkeypatch.setattr(phrases, "BLOCK", 100)
    rng = random.Random(13)
    parts = ["the", "The", "New", "york", "Stock exchange", "é", "É", "of", "\x1c", "a\tb", ".", ",", "\n", "\r", "!", "und so weiter", "x\xa0y"]
    rows = [(" ".join(rng.choices(parts, k=rng.randint(0, 40))), rng.choice(["en", "de", None, "und"])) for _ in range(500)]
    rows += [(None, "en"), ("", None), ("...", "fr"), ("one two three four five " * 40, "en")] + [("same words here", "en")] * 40
    docs = spark.createDataFrame([(i % 7, *row, 1, "x") for i, row in enumerate(rows)], DOCS).repartition(6)
    for best in (2000, 5):
        assert sorted(map(tuple, phrases.collocations(docs, best).collect())) == plain_collocations(rows, 30, best)
    assert phrases.collocations(docs.limit(0)).collect() == []
