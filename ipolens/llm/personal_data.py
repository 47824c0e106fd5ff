"""Personal data in texts, found by labelers whose reliability is estimated.

Patterns propose spans. Three labelers vote on each one: the exact format, a
gazetteer of known prefixes and endings, and the words in front. No span is
labelled by hand; expectation-maximisation estimates from all votes of the
corpus how far each labeler can be trusted, and so how likely each span is
personal. A logistic classifier learns those likelihoods from features of the
span itself and decides. Emails, IP addresses, card numbers and phone numbers
that pass their checks are always reported.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .text import sliced, with_text_results

KINDS = ("email", "ip", "card", "phone", "secret")
BASE_KINDS = KINDS[:4]
LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# The optional parts let a failed number be skipped as a whole, so that long runs of digits take linear time.
ADDRESS = re.compile(r"[0-9]++(?:\.([0-9]++)\.([0-9]++)\.([0-9]++))?")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])*+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
TOKEN = re.compile(r"(?<!\S)\S{16,}+")
DIGIT = re.compile("[0-9]")
SECRET = re.compile(r"[A-Za-z0-9_+/-]{16,}")

FORMATS = {
    "email": re.compile(r"[A-Za-z0-9][^@]*@.*\.[A-Za-z]{2,}"),
    "ip": re.compile(r"(?!0)[0-9]{1,3}(?:\.[0-9]{1,3}){3}"),
    "card": re.compile(r"[3-6][0-9]{3}(?:[ -]?[0-9]{4}){2,3}[0-9]?|3[47][0-9]{13}"),
    "phone": re.compile(r"\+[1-9][0-9]{0,2}[ (.-]*[0-9]{2,4}[ ).-]+.*"),
    "secret": re.compile(r"[A-Z0-9]{20}|[0-9a-f]{16,}|[A-Za-z0-9_+/-]{32,}"),
}
# Beginnings and endings that speak for a kind, and those that speak against it.
KNOWN = {
    "email": (re.compile(r".*\.(?:com|org|net|edu|gov|io|de|fr|es|uk|eu)"), re.compile(r".*\.(?:png|jpg|js|py|local)")),
    "ip": (re.compile(r"(?:[1-9][0-9]?|1[013-9][0-9]|2[01][0-9])\..*"), re.compile(r"(?:0|127|255)\..*")),
    "card": (re.compile(r"4|5[1-5]|3[47]|6011"), re.compile(r"0|1|9")),
    "phone": (re.compile(r"\+(?:1|33|34|44|49)"), re.compile(r"\+0")),
    "secret": (re.compile(r"AKIA|ASIA|ghp_|gho_|sk-|xox|AIza|eyJ"), re.compile(r"(?:sha|md5|uuid)")),
}
# Words in front of a span that speak for personal data, and those that speak against it.
FOR = re.compile(r"mail|contact|phone|tel|call|fax|card|visa|pay|address|login|host|pass|pwd|secret|token|key", re.I)
AGAINST = re.compile(r"version|release|isbn|section|chapter|page|order|build|commit|checksum", re.I)
FEATURES = (len(KINDS), 4, 4, 3)  # kind, length, characters, what stands in front
PATTERNS = 27 * int(np.prod(FEATURES))


def base_spans(text: str) -> Iterator[tuple[int, int, int]]:
    """Start, kind and end of the spans that are always reported, each kind from left to right."""
    free, at = 0, text.find("@")
    while at >= 0:
        start, domain = at, DOMAIN.match(text, at + 1)
        if domain:
            while start > free and text[start - 1] in LOCAL_PART:
                start -= 1
        if start < at:
            free = domain.end()
            yield start, 0, free
        at = text.find("@", max(free, at + 1))
    if DIGIT.search(text):
        for match in ADDRESS.finditer(text):
            if match[1]:
                parts = [part.lstrip("0") for part in match[0].split(".")]
                if all(len(part) < 4 and int(part or 0) < 256 for part in parts):
                    yield match.start(), 1, match.end()
        for match in CARD.finditer(text):
            if match.end() - match.start() >= 12 and is_card(match[0]):
                yield match.start(), 2, match.end()
        for match in PHONE.finditer(text):
            if 9 <= sum(char.isdigit() for char in match[0]) <= 15:
                yield match.start(), 3, match.end()


def is_card(number: str) -> bool:
    """Whether it has 12 to 19 digits and the last one is the right check digit."""
    digits = [int(char) for char in number if char not in " -"] if len(number) < 38 else []
    doubled = sum(2 * digit - 9 * (digit > 4) for digit in digits[-2::-2])
    return 12 <= len(digits) <= 19 and (sum(digits[-1::-2]) + doubled) % 10 == 0


def spans(text: str) -> list[tuple[int, int, int]]:
    """Start, kind and end of all proposed spans; secrets are long tokens with digits.

    A token inside another span is part of that one. One that reaches over its ends is proposed as well.
    """
    found = sorted(base_spans(text))
    if DIGIT.search(text):
        taken = [(start, end) for start, _, end in found]
        for token in TOKEN.finditer(text):
            for part in SECRET.finditer(token[0]):
                start, end = token.start() + part.start(), token.start() + part.end()
                if (DIGIT.search(part[0]) and re.search("[A-Za-z]", part[0])
                        and not any(a <= start and end <= b for a, b in taken)):
                    found.append((start, 4, end))
        found.sort()
    return found


def pattern(text: str, start: int, kind: int, end: int) -> int:
    """The votes on a span and its features, as one number."""
    span, front, name = text[start:end], text[max(0, start - 24):start], KINDS[kind]
    good, bad = KNOWN[name]
    votes = [2 if FORMATS[name].fullmatch(span) else 1,
             2 if good.match(span) else 1 if bad.match(span) else 0,
             2 if FOR.search(front) else 1 if AGAINST.search(front) else 0]
    characters = span.isascii() + (span.upper() == span) + (span.lower() == span)
    features = (kind, min(3, len(span) // 10), characters,
                0 if not front or front[-1].isspace() else 1 if front[-1] in "=:" else 2)
    return int(np.ravel_multi_index((*votes, *features), (3, 3, 3, *FEATURES)))


def vote_counts(docs: DataFrame, text: str = "text") -> dict[int, int]:
    """How often each pattern of votes and features occurs in all whole texts: at most ``PATTERNS`` numbers."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter(pattern(value, *span) for _, texts in sliced(batches) for value in texts for span in spans(value))
        if counts:
            yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.int64()), pa.array(counts.values(), pa.int64())],
                                             ["pattern", "n"])

    rows = docs.select(text).mapInArrow(count, "pattern long, n long").groupBy("pattern").agg(F.sum("n").alias("n"))
    return {row.pattern: row.n for row in rows.collect()}


def estimate(counts: dict[int, int], rounds: int = 100) -> tuple[np.ndarray, np.ndarray]:
    """Reliability of each labeler and the likelihood that each pattern is personal data.

    The first result is the chance that a labeler that votes on a span is for
    it, first for spans that aren't and then for those that are personal. A
    labeler without an opinion says nothing. Labelers start out as four times
    as often right as wrong, which also tells the two classes apart.
    """
    patterns = np.array(sorted(counts), np.int64)
    weight = np.array([counts[p] for p in patterns], float)
    votes = np.array(np.unravel_index(patterns, (3, 3, 3, *FEATURES)))[:3]
    belief = 1 + 0.02 * weight.sum()
    odds = ((votes == 2).sum(0) - (votes == 1).sum(0)) * np.log(4.0)
    for _ in range(rounds):
        personal = 1 / (1 + np.exp(-odds))
        sides = np.array([1 - personal, personal]) * weight
        good, bad = sides @ (votes == 2).T + belief * np.array([[1], [4]]), sides @ (votes == 1).T + belief * np.array([[4], [1]])
        chance = good / (good + bad)
        share = (sides.sum(1) + belief) / (sides.sum() + 2 * belief)
        odds = (np.log(share[1] / share[0]) + np.log(chance[1] / chance[0]) @ (votes == 2)
                + np.log((1 - chance[1]) / (1 - chance[0])) @ (votes == 1))
    return chance, 1 / (1 + np.exp(-odds))


def learn_classifier(counts: dict[int, int], steps: int = 400, decay: float = 1e-3) -> list[float]:
    """For each pattern, the classifier's likelihood that a span with such features is personal data."""
    inputs = np.array(np.unravel_index(np.arange(PATTERNS), (3, 3, 3, *FEATURES)))[3:]
    columns = np.concatenate([np.eye(size)[values] for size, values in zip(FEATURES, inputs)], axis=1)
    if not counts:
        return [0.0] * PATTERNS
    _, personal = estimate(counts)
    seen = np.array(sorted(counts), np.int64)
    weight = np.sqrt([counts[p] for p in seen])
    weight /= weight.sum()
    x, w = columns[seen], np.zeros(columns.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-x @ w))
        w -= 4 * (x.T @ (weight * (p - personal)) + decay * w)
    return (1 / (1 + np.exp(-columns @ w))).tolist()


def reported(text: str, scores: list[float]) -> list[tuple[int, int, int]]:
    """Start, kind and end of the spans to report."""
    return [span for span in spans(text) if span[1] < len(BASE_KINDS) or scores[pattern(text, *span)] >= 0.5]


def named(found: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in found)


def find_personal_data(docs: DataFrame, scores: list[float], keep=("doc_id",), text: str = "text") -> DataFrame:
    """Add the spans of personal data in each whole text to the columns in ``keep``.

    ``spans`` and ``base_spans`` (only the kinds that are always reported) list
    kind:start:end in code points, by start and kind, joined by commas; the
    ``n_`` columns count the latter by kind. A null or empty text has none;
    repeated rows are searched each; an empty table gives an empty result.
    """

    def start():
        def find(texts: list[str]) -> list:
            found = [reported(value, scores) for value in texts]
            base = [[span for span in row if span[1] < len(BASE_KINDS)] for row in found]
            counts = [[sum(span[1] == kind for span in row) for row in base] for kind in range(len(BASE_KINDS))]
            return [*counts, list(map(named, base)), list(map(named, found))]

        return find

    added = {f"n_{kind}": "long" for kind in BASE_KINDS} | {"base_spans": "string", "spans": "string"}
    return with_text_results(docs, start, added, keep, text)


def redact(text: str, scores: list[float]) -> str:
    """The text with each span replaced by its kind in angle brackets; overlapping spans become one."""
    out, done = [], 0
    for start, kind, end in reported(text, scores):
        if start >= done:
            out += [text[done:start], f"<{KINDS[kind]}>"]
        done = max(done, end)
    return "".join([*out, text[done:]])


def redact_documents(docs: DataFrame, scores: list[float], text: str = "text") -> DataFrame:
    """All columns, the text last, with personal data replaced; a null text becomes empty."""

    def start():
        return lambda texts: [[redact(value, scores) for value in texts]]

    return with_text_results(docs, start, {text: "string"}, docs.columns, text)


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind, a digest of the spans always reported, and all spans."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    found = find_personal_data(docs, learn_classifier(vote_counts(docs)))
    return found.select("doc_id", "n_email", "n_ip", "n_card", "n_phone",
                        F.sha2(F.col("base_spans").cast("binary"), 256).alias("base_sha256"), "spans")
