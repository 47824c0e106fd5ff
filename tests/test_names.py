"""Pairing by similar names, against comparing all pairs in plain Python."""

import random
from datetime import date

from ipolens.operators import names
from ipolens.operators.names import match_names

ISSUES = "symbol string, ipo_start_date date, company_name string, listing_date date"
PAGES = "page_id long, row int, year int, company string, listing_gain_text string"


def grams(key):
    return {key[i:i + 3] for i in range(max(len(key) - 2, 1))}


def greedy(issues, pages):
    """The expected pairs, with the gain of each company."""
    gains = {}
    for _, _, year, company, gain in sorted(pages, key=lambda page: page[:2]):
        if company and gains.get((year, company)) is None:
            gains[year, company] = float(gain.strip("%")) if gain else None
    pairs = []
    for symbol, start, name, listed in issues:
        for year, key in gains:
            if name and listed and listed.year == year:
                share = len(grams(name) & grams(key)) / len(grams(name) | grams(key))
                if share >= 0.6:
                    pairs.append((-share, symbol, start, key, name, year))
    taken, kept = set(), set()
    for share, symbol, start, key, name, year in sorted(pairs):
        if not taken & {(symbol, start), (year, key)}:
            taken |= {(symbol, start), (year, key)}
            kept.add((symbol, start, name, year, key, -share, gains[year, key]))
    return kept


def test_pairs_equal_those_of_comparing_all(spark):
    draw = random.Random(3)
    stems = ["".join(draw.choices("abcde", k=draw.choice([2, 5, 9, 14]))) for _ in range(25)]

    def spelt():
        letters = list(draw.choice(stems) + draw.choice(["", "", "foods", "infra"]))
        if draw.random() < 0.5:
            letters[draw.randrange(len(letters))] = draw.choice("abcde")
        return "".join(letters)

    issues = [(f"S{i % 90}", date(2020, 1, 1 + i // 90), spelt(), date(draw.choice([2020, 2021]), 3, 1)) for i in range(150)]
    issues += [("N1", date(2020, 1, 1), None, date(2020, 3, 1)), ("N2", date(2020, 1, 1), "", date(2020, 3, 1)), ("N3", date(2020, 1, 1), stems[0], None)]
    pages = [(i // 20, i % 20, draw.choice([2020, 2021]), spelt(), draw.choice([None, "1.5%", "-2%"])) for i in range(160)]
    pages += [(9, 0, 2020, None, "1%"), (9, 1, 2020, "", "1%")]
    expected = greedy(issues, pages)
    got = match_names(spark.createDataFrame(issues, ISSUES), spark.createDataFrame(pages, PAGES)).collect()
    assert len(got) == len(expected) > 50 and set(map(tuple, got)) == expected
    assert any(row.similarity < 1 for row in got)


def test_without_pages(spark):
    issues = spark.createDataFrame([("A", date(2020, 1, 1), "Ab Ltd", date(2020, 1, 9))], ISSUES)
    assert match_names(issues, spark.createDataFrame([], PAGES)).count() == 0


def test_names_that_are_taken_meet_no_others(spark, monkeypatch):
    gone_through, best_pairs = [], names.best_pairs

    def counted(pairs):
        gone_through.append(pairs.count())
        return best_pairs(pairs)

    monkeypatch.setattr(names, "best_pairs", counted)
    # Any two of these names share more than 0.6 of their substrings.
    spelt = [f"{i:03d} Infrastructure Technologies" for i in range(200)]
    issues = [(f"S{i}", date(2020, 1, 1), name, date(2020, 3, 1)) for i, name in enumerate(spelt)]
    pages = [(0, i, 2020, name, "1%") for i, name in enumerate(spelt)]
    found = match_names(spark.createDataFrame(issues, ISSUES),
                        spark.createDataFrame([(p, r, y, name.lower().replace(" ", ""), g) for p, r, y, name, g in pages], PAGES)).collect()
    assert len(found) == 200 and all(row.similarity == 1 for row in found)
    assert sum(gone_through) < 10 * 200
