"""Pairing of issues and published results whose company names are spelt differently."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import name_key
from .crosscheck import first_published_gain, published_rows

SIMILARITY = 0.6
LEVELS = (0.9, 0.8, 0.7)  # at which names are paired before less similar ones are looked for
MARKS = 4
ISSUE = ("symbol", "ipo_start_date")
COMPANY = ("page_year", "page_key")


def grams(key: Column) -> Column:
    """The different three-character substrings of a key; a shorter key is its own only one."""
    starts = F.sequence(F.lit(1), F.greatest(F.length(key) - 2, F.lit(1)))
    return F.array_distinct(F.transform(starts, lambda start: key.substr(start, F.lit(3))))


def ranked_grams(names: DataFrame) -> DataFrame:
    """Each ``year`` and ``key`` of ``names`` with its ``grams``, those of the fewest keys first.

    ``marks`` are the same substrings as 256 bits, one for the hash of each.
    """
    exploded = names.select("year", "key").distinct().select("year", "key", F.explode(grams(F.col("key"))).alias("gram")).checkpoint()
    counts = exploded.groupBy("gram").agg(F.count("*").alias("n"))
    place = F.xxhash64("gram")
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(place, F.lit(64)).cast("int"))
    word = F.pmod(F.shiftright(place, 6), F.lit(MARKS))
    marks = [F.coalesce(F.bit_or(F.when(word == i, bit)), F.lit(0).cast("long")) for i in range(MARKS)]
    return exploded.join(counts, "gram").groupBy("year", "key").agg(
        F.sort_array(F.collect_list(F.struct("n", "gram"))).getField("gram").alias("grams"), F.array(*marks).alias("marks"))


def similar_keys(left: DataFrame, right: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Pairs of ``key`` and ``page_key`` of one ``year`` that share enough of their substrings.

    Both sides come from one table of :func:`ranked_grams`. Two similar keys
    have one of their rarest substrings in common, if each key offers as many as
    it may lack in the other, and one more. So only keys that share one of those
    meet. Each bit in which their marks differ stands for a substring that one
    of them lacks, which rules out most of the others at little cost.
    """
    def rarest(names: DataFrame, side: str) -> DataFrame:
        size = F.size("grams")
        offered = size - F.ceil(size * similarity - 1e-9).cast("int") + 1
        marks = [F.col("marks")[i].alias(f"{side}_{i}") for i in range(MARKS)]
        return names.select("year", F.col("key").alias(side), size.alias(f"{side}_size"), *marks,
                            F.explode(F.slice("grams", F.lit(1), offered)).alias("gram"))

    differing = sum(F.bit_count(F.col(f"own_{i}").bitwiseXOR(F.col(f"other_{i}"))) for i in range(MARKS))
    most = (F.col("own_size") + F.col("other_size")) * ((1 - similarity) / (1 + similarity)) + 1e-9
    met = rarest(left, "own").join(rarest(right, "other"), ["year", "gram"]).filter(differing <= most)
    # Written first, or else Spark would compute the share of each pair that meets, before it looks at the marks.
    met = met.select("year", F.col("own").alias("key"), F.col("other").alias("page_key")).distinct().checkpoint()
    own, other = grams(F.col("key")), grams(F.col("page_key"))
    share = F.size(F.array_intersect(own, other)) / F.size(F.array_union(own, other))
    return met.withColumn("similarity", share).filter(F.col("similarity") >= similarity)


def best_pairs(pairs: DataFrame) -> DataFrame:
    """Go through all pairs from the most similar down and keep each whose issue and company are still free.

    A pair that comes first both for its issue and for its company is kept
    whatever happens elsewhere. So all such pairs are taken at once, what they
    rule out is dropped, and the rest is gone through again.
    """
    place = F.struct((-F.col("similarity")).alias("distance"), *ISSUE, "page_key")
    left, kept = pairs.withColumn("place", place).checkpoint(), []
    while not kept or not left.isEmpty():
        first_of = [left.groupBy(*side).agg(F.min("place").alias("place")) for side in (ISSUE, COMPANY)]
        won = left.join(first_of[0], [*ISSUE, "place"], "left_semi").join(first_of[1], [*COMPANY, "place"], "left_semi").checkpoint()
        kept.append(won)
        left = left.join(won, list(ISSUE), "left_anti").join(won, list(COMPANY), "left_anti").checkpoint()
    return reduce(DataFrame.unionByName, kept).drop("place")


def match_names(issues: DataFrame, page_rows: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Issues and the published companies of their listing year, paired one to one by similar names.

    ``similarity`` is the share of three-character substrings that both names
    have. ``page_gain`` is the company's first published gain that is a number.
    Issues without a listing date or a name take no part.

    The most similar names are paired first, and only issues and companies that
    are still free are compared for less similar ones. The pairs are the same as
    from all similar names at once, whose number grows with the square of the table.
    """
    named = issues.select(*ISSUE, "company_name", name_key(F.col("company_name")).alias("key"), F.year("listing_date").alias("year"))
    named = named.filter("key != '' and year is not null").checkpoint()
    companies = published_rows(page_rows).groupBy("year", "key").agg(first_published_gain().alias("page_gain")).checkpoint()
    ranked = ranked_grams(named.select("year", "key").union(companies.select("year", "key"))).checkpoint()
    free_issues, free_companies, kept = named, companies, []
    for level in [*(level for level in LEVELS if level > similarity), similarity]:
        left, right = (ranked.join(free, ["year", "key"], "left_semi") for free in (free_issues, free_companies))
        pairs = free_issues.join(similar_keys(left, right, level), ["year", "key"]).select(
            *ISSUE, "company_name", F.col("year").alias("page_year"), "page_key", "similarity")
        kept.append(best_pairs(pairs))
        free_issues = free_issues.join(kept[-1], list(ISSUE), "left_anti").checkpoint()
        taken = kept[-1].select(F.col("page_year").alias("year"), F.col("page_key").alias("key"))
        free_companies = free_companies.join(taken, ["year", "key"], "left_anti").checkpoint()
    gains = companies.select(F.col("year").alias("page_year"), F.col("key").alias("page_key"), "page_gain")
    return reduce(DataFrame.unionByName, kept).join(gains, list(COMPANY)).select(
        *ISSUE, "company_name", *COMPANY, "similarity", "page_gain")
