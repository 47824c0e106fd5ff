"""Rules that count or compare what filters and repeats do to a table."""

import random
import re
from itertools import permutations

from ipolens.llm import filter_audit, repetition

DOCS = "doc_id long, text string, source string, part string, n long, digest string"


def longest_repeats(words):
    """For each word, the longest run from there that also starts elsewhere, by comparing all places."""
    lengths = [0] * len(words)
    for i in range(len(words)):
        for j in range(i):
            n = 0
            while i + n < len(words) and words[i + n] == words[j + n]:
                n += 1
            lengths[i], lengths[j] = max(lengths[i], n), max(lengths[j], n)
    return lengths


def test_repeats_equal_a_plain_search(spark):
    rng = random.Random(11)
    texts = [None, "", " \n\t ", "one", "again " * 70, "a b\n\na b\n a b\na b", "x y \x1c z\v#é*\r&", "long " + "w " * 40_000]
    texts += [" ".join(rng.choices("abcde", k=rng.randint(0, 60))) for _ in range(40)]
    texts += [" ".join(f"{rng.choice('abcdefgh')}{rng.randint(0, 40)}" for _ in range(120)) + tail for tail in ("", " .", " ," * 60)]
    passage = " ".join(f"p{i}" for i in range(30))
    texts += [f"{passage}\n{' '.join(f'q{i}' for i in range(n))}\n{passage}" for n in (20, 139, 141, 500)]
    docs = spark.createDataFrame([(i, text, "s", "p", 1, "d") for i, text in enumerate(texts)], DOCS).repartition(3)
    got = {r.doc_id: r for r in repetition.judge_repetition(docs).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        text = text or ""
        words, row = re.findall(r"[^\x20\x09-\x0D]+", text), got[i]
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        assert (row.n_words, row.word_chars) == (len(words), sum(map(len, words)))
        assert row.n_symbols == len(re.findall(r"[#*$%&|<>]", text))
        assert row.n_dup_lines == sum(line in lines[:j] for j, line in enumerate(lines))
        if len(words) > 1000:
            assert row.longest_repeat == 39_999 and row.base_failed and not row.kept
            continue
        windows = [tuple(words[j:j + 3]) for j in range(len(words) - 2)]
        twice = {j + k for j, window in enumerate(windows) if windows.count(window) > 1 for k in range(3)}
        lengths = longest_repeats(words)
        covered = {j + k for j, n in enumerate(lengths) if n >= 10 for k in range(n)}
        failed = len(words) < 50 or 100 * len(twice) > 50 * len(words)
        assert (row.n_repeat_words, row.covered_words, row.longest_repeat) == (len(twice), len(covered), max(lengths, default=0))
        assert row.base_failed == failed
        assert row.kept == (not failed and 10 * len(covered) <= 3 * len(words) and max(lengths) <= 100)
    assert {got[len(texts) - 4 + i].kept for i in (0, 1)} == {False} and got[len(texts) - 2].kept
    assert repetition.judge_repetition(docs.limit(0)).collect() == []


def plain_failures(docs):
    """The filters that each row fails, read off their definition."""
    out = []
    for doc_id, text in docs:
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        failures = [len(words) < 50, 100 * len(set(words)) < 65 * len(words),
                    100 * len(re.findall("[A-Z]", text)) > 5 * len(text), bool(re.search(r"[#$%&*|]", text)),
                    any(other == text and i is not None and doc_id is not None and i < doc_id for i, other in docs)]
        out.append({name for name, failure in zip("ABCDE", failures) if failure})
    return out


def test_audit_equals_running_the_filters(spark):
    rng = random.Random(12)
    prose = [" ".join(f"w{rng.randint(0, spread)}" for _ in range(n)) for n in (20, 49, 50, 90) for spread in (40, 4000)]
    rows = []
    for i in range(260):
        text = rng.choice(prose) + rng.choice(["", "", "#", " |", "ABCDEFGHIJKLMNOPQRSTUVWXYZ" * 2])
        rows.append((rng.randint(0, 200), text, rng.choice(["s", "t", None, ""]), "p", 1, "d"))
    rows += [(None, prose[7], "t", "p", 1, "d")] * 2 + [(5, None, "s", "p", 1, "d"), (6, "", "s", "p", 1, "d"), (5, prose[7], "u", "p", 1, "d")]
    marks = [(i, rng.choice([0, 1, None]), rng.choice([0, 1])) for i in range(150)] + [(3, 1, 1)]
    docs, labels = spark.createDataFrame(rows, DOCS).repartition(4), spark.createDataFrame(marks, "doc_id long, quality int, toxic int")
    got = {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in filter_audit.audit_filters(docs, labels).collect()}

    failures = plain_failures([(row[0], row[1] or "") for row in rows])
    good, toxic = ({i for i, *mark in marks if mark[place] == 1} for place in (0, 1))
    expected = {}
    for part in {"", "s", "t", "u"}:
        members = [(row[0], failed) for row, failed in zip(rows, failures) if (row[2] or "") == part]
        total, steps = dict.fromkeys("ABCDE", 0), {}
        for order in permutations("ABCDE"):
            left = members
            for step, name in enumerate(order, 1):
                gone = [member for member in left if name in member[1]]
                left = [member for member in left if name not in member[1]]
                total[name] += len(gone)
                steps["".join(order), step] = (
                    len(left), len(gone), sum(name in failed for _, failed in members) - len(gone),
                    sum(failed == {name} for _, failed in members), sum(i in good for i, _ in gone), sum(i in toxic for i, _ in gone))
        expected |= {(part, order, step): (*values, total[order[step - 1]]) for (order, step), values in steps.items()}
    assert got == expected
    assert filter_audit.audit_filters(docs.limit(0), labels).collect() == []
