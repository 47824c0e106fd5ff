"""Exact encoding and decoding with a SentencePiece model of the merge type.

A merge tokenizer joins the best-ranked adjacent pair until none is left. The
same pieces are found here without replaying all merges: a sequence of pieces
is the right one exactly if every two neighbours, merged again on their own,
come out as the same two pieces. So the text is covered from left to right
with the longest piece that gets on with its neighbour; where none does, the
search steps back and marks the position as failed, so that it is never tried
twice.

Pieces never reach over the start of a word, so words are encoded on their own
and the results of recent words are kept.
"""

from __future__ import annotations

import hashlib
import heapq
import os
import re
from collections.abc import Sequence

import ahocorasick
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .text import with_text_results

SPACE = "▁"
RECENT_WORDS = 100_000  # and up to as many older ones
MAX_PAIRS = 250_000


def read_model(path: str) -> dict:
    """The pieces of a SentencePiece model file: small, and sent to every task.

    The model must be of the merge type, leave texts as they are, put one space
    in front and spell unknown characters as bytes.
    """
    from sentencepiece import sentencepiece_model_pb2

    model = sentencepiece_model_pb2.ModelProto()
    with open(path, "rb") as file:
        content = file.read()
    model.ParseFromString(content)
    how, trained = model.normalizer_spec, model.trainer_spec
    if (trained.model_type != trained.BPE or how.precompiled_charsmap or not how.add_dummy_prefix
            or how.remove_extra_whitespaces or trained.treat_whitespace_as_suffix or not trained.byte_fallback):
        raise ValueError(f"{path} isn't a merge model with byte fallback and unchanged text")
    kinds = model.SentencePiece
    pieces = {p.piece: (i, p.score) for i, p in enumerate(model.pieces) if p.type == kinds.NORMAL}
    if any(SPACE in piece.lstrip(SPACE) or (piece[:2] == SPACE * 2 and piece.strip(SPACE)) for piece in pieces):
        raise ValueError(f"{path} has pieces that reach over the start of a word")
    return {"name": hashlib.sha256(content).hexdigest(), "pieces": pieces,
            "bytes": [i for i, p in enumerate(model.pieces) if p.type == kinds.BYTE]}


_codecs: dict[str, Codec] = {}


def codec_of(model: dict) -> Codec:
    """The codec of this Python process, which keeps its words from task to task."""
    if model["name"] not in _codecs:
        _codecs.clear()
        _codecs[model["name"]] = Codec(model)
    return _codecs[model["name"]]


class Codec:
    """Encodes texts to piece ids and decodes them."""

    def __init__(self, model: dict):
        self.pieces: dict[str, tuple[int, float]] = model["pieces"]
        self.bytes: list[int] = model["bytes"]
        self.spelled = {i: piece.encode() for piece, (i, _) in self.pieces.items()}
        self.spelled |= {i: bytes([value]) for value, i in enumerate(self.bytes)}
        self.finder = ahocorasick.Automaton()
        for piece in self.pieces:
            if self.merged(piece) == [piece]:  # others are never the outcome of merges
                self.finder.add_word(piece, piece)
        # All pieces at one place of a text are beginnings of the longest one there.
        self.shorter = {piece: next((piece[:end] for end in range(len(piece) - 1, 0, -1) if piece[:end] in self.finder), "")
                        for piece in self.finder}
        self.finder.make_automaton()
        self.letters = frozenset(piece for piece in self.pieces if len(piece) == 1)
        self.pairs: dict[tuple[str, str], bool] = {}
        self.words: dict[str, str] = {}
        self.older_words: dict[str, str] = {}
        marks = "".join(map(re.escape, self.marks()))
        self.word = re.compile(f" +[{marks}]*[^ {marks}]*|[{marks}]+[^ {marks}]*|[^ {marks}]+")

    def marks(self) -> set[str]:
        """Characters, such as commas, that no piece holds behind a letter: words can be cut there as well."""
        marks = {char for piece in self.pieces for char in piece if not (char.isalpha() or char.isdecimal())} | {"\n"}
        marks.discard(SPACE)
        while True:
            joined = {b for piece in self.pieces for a, b in zip(piece, piece[1:])
                      if b in marks and a not in marks and a != SPACE}
            if not joined:
                return marks
            marks -= joined

    def merged(self, text: str) -> list[str]:
        """Replay the merges: best score first, then leftmost."""
        parts: list[str | None] = list(text)
        after = list(range(1, len(parts) + 1))
        before = list(range(-1, len(parts) - 1))
        queue: list[tuple[float, int, int, str]] = []

        def offer(left: int, right: int) -> None:
            if left >= 0 and right < len(parts) and (piece := parts[left] + parts[right]) in self.pieces:
                heapq.heappush(queue, (-self.pieces[piece][1], left, right, piece))

        for i in range(len(parts) - 1):
            offer(i, i + 1)
        while queue:
            _, left, right, piece = heapq.heappop(queue)
            if parts[left] is None or parts[right] is None or parts[left] + parts[right] != piece or after[left] != right:
                continue
            parts[left], parts[right] = piece, None
            after[left] = after[right]
            if after[left] < len(parts):
                before[after[left]] = left
            offer(before[left], left)
            offer(left, after[left])
        return [part for part in parts if part is not None]

    def fits(self, left: str, right: str) -> bool:
        """Whether the two pieces stay apart when their text is merged again."""
        known = self.pairs.get((left, right))
        if known is None:
            if len(self.pairs) >= MAX_PAIRS:
                self.pairs.clear()
            known = self.pairs[left, right] = self.merged(left + right) == [left, right]
        return known

    def cover(self, text: str) -> list[str]:
        """The pieces of a text in which every character is a piece."""
        longest = [""] * (len(text) + 1)
        for end, piece in self.finder.iter(text):
            longest[end + 1 - len(piece)] = piece  # longer ones end later
        pairs, shorter = self.pairs, self.shorter
        failed = bytearray(len(text) + 1)
        found: list[str] = []
        at, last, piece = 0, "", longest[0]
        while at < len(text):
            while piece:
                if not failed[at + len(piece)]:
                    fits = pairs.get((last, piece)) if last else True
                    if fits or (fits is None and self.fits(last, piece)):
                        break
                piece = shorter[piece]
            if piece:
                found.append(piece)
                at += len(piece)
                last, piece = piece, longest[at]
            else:
                failed[at] = 1
                at -= len(last)
                piece = shorter[found.pop()]
                last = found[-1] if found else ""
        return found

    def word_ids(self, word: str) -> list[int]:
        spaces = len(word) - len(word.lstrip(SPACE))
        if spaces > 1:  # runs of spaces merge last, from the left
            rest = self.word_ids(word[spaces - 1:]) if len(word) > spaces else []
            alone = not rest or rest[0] == self.pieces[SPACE][0]
            run = self.merged(SPACE * (spaces if alone else spaces - 1))
            return [self.pieces[p][0] for p in run] + rest[alone:]
        if self.letters.issuperset(word):
            return [self.pieces[p][0] for p in self.cover(word)]
        ids: list[int] = []
        start = 0
        for at in range(len(word) + 1):
            if at == len(word) or word[at] not in self.letters:
                if at > start:
                    ids += [self.pieces[p][0] for p in self.cover(word[start:at])]
                if at < len(word):
                    ids += [self.bytes[b] for b in word[at].encode()]
                start = at + 1
        return ids

    def coded(self, text: str) -> tuple[str, str]:
        """The ids of a text, joined by commas, and the text they decode to."""
        if not text:
            return "", ""
        known = self.words
        words = self.word.findall(" " + text.replace(SPACE, " "))
        ids = [known.get(word) or self.learn(word) for word in words]
        return ",".join(ids), "".join(words)[1:]

    def learn(self, word: str) -> str:
        """The ids of a word that isn't among the recent ones, which it joins."""
        if len(self.words) >= RECENT_WORDS:
            self.words, self.older_words = {}, self.words
        coded = self.words[word] = self.older_words.get(word) or self.coded_word(word)
        return coded

    def coded_word(self, word: str) -> str:
        """Encode a word, and make sure that its ids decode to the word that ``coded`` then uses."""
        ids = self.word_ids(word.replace(" ", SPACE))
        if self.spell(ids) != word:
            raise ValueError(f"{ids} don't decode to the word they were made from")
        return ",".join(map(str, ids))

    def encode(self, text: str) -> list[int]:
        return [int(i) for i in self.coded(text)[0].split(",") if i]

    def spell(self, ids: list[int]) -> str:
        return b"".join(map(self.spelled.__getitem__, ids)).decode(errors="replace").replace(SPACE, " ")

    def decode(self, ids: list[int]) -> str:
        """The text of ids made by ``encode``, without the space put in front."""
        return self.spell(ids)[1:]


def encode_documents(docs: DataFrame, model: dict, keep: Sequence[str] = ("doc_id",), text: str = "text") -> DataFrame:
    """Encode and decode every whole text.

    Returns the columns in ``keep``, ``n_tokens``, ``ids`` (the piece ids, joined by commas)
    and ``decoded`` (the text they decode to). A null or empty text has no ids;
    repeated rows are coded each; an empty table gives an empty result; other
    columns are not read.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def start():
        codec = codec_of(sent.value)

        def coded(texts: list[str]) -> list:
            ids, decoded = zip(*map(codec.coded, texts))
            return [[row.count(",") + bool(row) for row in ids], ids, decoded]

        return coded

    return with_text_results(docs, start, {"n_tokens": "long", "ids": "string", "decoded": "string"}, keep, text)


def token_digests(docs: DataFrame, model: dict) -> DataFrame:
    """Per document: the number of tokens and SHA-256 digests of its ids and of the decoded text."""
    return encode_documents(docs, model).select(
        "doc_id", "n_tokens", F.sha2(F.col("ids").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def tokenized_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokenize every document with the model in the folder ``TOKENIZER_DIR``."""
    model = read_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return token_digests(spark.read.parquet(f"{tables_dir}/documents.parquet"), model)
