"""Operators that judge or rewrite one text at a time."""

import os
import random
import re

import numpy as np
import sentencepiece

from ipolens.llm import languages, personal_data, quality, sentencepieces, toxicity

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
DOCS = "doc_id long, text string, lang string, score string"
# Made up for the tests: rows with a null text, an empty one, repeats and a column whose name an operator adds.
ODD = [(1, None, "en", "x"), (2, "", "en", "x"), (3, "...", None, "x"), (4, "the same text", "en", "x"), (4, "the same text", "en", "x")]


def test_pieces_equal_those_of_the_library():
    codec = sentencepieces.Codec(sentencepieces.read_model(MODEL))
    library = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    rng = random.Random(1)
    parts = ["the", "ing", " ", "  ", "\n", "▁", "a", "é", "執", "😀", "\t", "23", "...", "$$$", "\0", "ation", " " * 17, "un", "\r\n", "Hello"]
    texts = ["", " ", "x" * 3000, " " * 500] + ["".join(rng.choices(parts, k=rng.randint(1, 12))) for _ in range(3000)]
    for text in texts:
        ids = library.encode(text)
        assert codec.encode(text) == ids
        assert codec.decode(ids) == library.decode(ids)


def test_words_are_cut_before_commas():
    codec = sentencepieces.Codec(sentencepieces.read_model(MODEL))
    codec.encode("one, one. one; one")
    assert set(codec.words) == {" one", ",", ".", ";"}


def test_encoding_odd_rows(spark):
    coded = sentencepieces.encode_documents(spark.createDataFrame(ODD, DOCS), sentencepieces.read_model(MODEL)).collect()
    assert [(r.doc_id, r.n_tokens > 0, r.decoded) for r in sorted(coded)] == [
        (1, False, ""), (2, False, ""), (3, True, "..."), (4, True, "the same text"), (4, True, "the same text")]


def plain_spans(text):
    """The patterns as they are stated, with their checks."""
    out = [(m.start(), 0, m.end()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        if max(map(int, m[0].split("."))) < 256:
            out.append((m.start(), 1, m.end()))
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = re.sub("[ -]", "", m[0])
        total = sum(int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(digits[::-1]))
        if 12 <= len(digits) <= 19 and total % 10 == 0:
            out.append((m.start(), 2, m.end()))
    for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
        if 9 <= len(re.sub("[^0-9]", "", m[0])) <= 15:
            out.append((m.start(), 3, m.end()))
    return sorted(out)


def test_personal_data_equals_the_plain_patterns():
    rng = random.Random(2)
    # Made-up pieces of addresses and numbers.
    parts = ["@", "a", "b.c", ".", "1", "23", "255", "256", "+", "-", " ", "(", ")", "4111 1111 1111 1111", "_", "x@y.z", "é", "٣"]
    for _ in range(20_000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 25)))
        assert sorted(personal_data.base_spans(text)) == plain_spans(text)


def test_personal_data_is_found_and_redacted(spark):
    # Invented addresses and secrets.
    rows = [(i, f"mail a{i}@mail.example.com or +1 (555) 010-2{i:03d}, password=5f{i:04d}c0ffee1234ab now", "en", "x") for i in range(30)]
    docs = spark.createDataFrame(rows + [(99, None, "en", "x"), (100, "clean words", "en", "x")], DOCS)
    scores = personal_data.learn_classifier(personal_data.vote_counts(docs))
    found = {r.doc_id: r for r in personal_data.find_personal_data(docs, scores).collect()}
    assert (found[0].n_email, found[0].n_phone, found[0].n_card) == (1, 1, 0)
    assert [span.split(":")[0] for span in found[0].spans.split(",")] == ["email", "phone", "secret"]
    assert found[99].spans == found[100].spans == ""
    clean = {r.doc_id: r.text for r in personal_data.redact_documents(docs, scores).collect()}
    assert clean[3] == "mail <email> or <phone>, password=<secret> now" and clean[100] == "clean words"


def test_secrets_around_other_numbers_go_as_a_whole():
    sure = [1.0] * personal_data.PATTERNS
    # Made-up tokens, one with a valid card number inside.
    assert personal_data.redact("key c0ffeeab4111111111111111deadbeef end", sure) == "key <secret> end"
    assert personal_data.redact("card 4111111111111111, longlocalpart123456@mail.example.com", sure) == "card <card>, <email>"


def test_languages(spark):
    rng = random.Random(3)
    words = {"en": ["the", "house", "with", "water", "thing"], "de": ["das", "haus", "mit", "wasser", "nicht"],
             "ru": ["дом", "вода", "это", "который"]}
    rows = [(i, " ".join(rng.choices(words[lang], k=40)), lang, "x") for i, lang in enumerate(list(words) * 30)]
    docs = spark.createDataFrame(rows + [(r[0] + 1000, *r[1:]) for r in ODD], DOCS)
    learned = docs.filter("doc_id < 1000 and doc_id % 5 != 0")
    model = languages.learn_languages(languages.sample_languages(learned))
    got = {r.doc_id: r for r in languages.identify_languages(docs, model).collect()}
    assert all(got[i].lang_pred == lang for i, _, lang, _ in rows)
    assert all((got[i].lang_pred, got[i].score) == ("und", 0.0) for i in (1001, 1002, 1003))
    nothing = languages.learn_languages({})
    assert {r.lang_pred for r in languages.identify_languages(docs, nothing).collect()} == {"und"}


def test_languages_with_few_texts_among_many_scripts(spark):
    rng = random.Random(7)

    def made_up(first, letters, texts):
        """Texts of invented words, all of the same length, from the letters after the first."""
        words = ["".join(chr(first + rng.randrange(letters)) for _ in range(4)) for _ in range(40)]
        return [" ".join(rng.choices(words, k=60)) for _ in range(texts)]

    texts = {f"often-{first:x}": made_up(first, 22, 40) for first in (0x61, 0x3B1, 0x430, 0x561, 0x5D0, 0x10D0)}
    texts |= {name: made_up(first, letters, 8) for name, first, letters in (
        ("rare-1", 0x1208, 60), ("rare-2", 0x1208, 60), ("many-1", 0x4E00, 3000), ("many-2", 0x4E00, 3000),
        ("high-1", 0x1E922, 30), ("high-2", 0x1E922, 30))}
    model = languages.learn_languages({name: some[len(some) // 2:] for name, some in texts.items()})
    asked = [(i, text, name, "x") for i, (name, text) in enumerate(
        (name, text) for name, some in texts.items() for text in some[:len(some) // 2])]
    got = languages.identify_languages(spark.createDataFrame(asked, DOCS), model, keep=("lang",)).collect()
    assert [r.lang_pred for r in got] == [r.lang for r in got]


def test_letters_are_told_apart():
    points = np.r_[np.flatnonzero(languages.LETTERS[:0x6000]), 0]
    letters = languages.alphabet([points[::2], points[1::2]])
    assert len(np.unique(letters[points])) == len(points)


def test_language_samples_take_as_much_of_each_document(spark):
    header = "licence " * 500
    docs = spark.createDataFrame([(i, header + chr(0x4E00 + i) * 40_000, "x", "x") for i in range(60)]
                                 + [(99, "same", "y", "x")] * 200 + [(99, f"other{i}", "y", "x") for i in range(9)], DOCS)
    samples = languages.sample_languages(docs)
    assert len(samples["x"]) == 60 and max(map(len, samples["x"])) <= 3000 and len(samples["y"]) == 10
    part = languages.equal_parts(samples["x"])
    assert len(part) == languages.SAMPLE_LETTERS
    assert sum((part == 0x4E00 + i).sum() > 400 for i in range(60)) > 45
    short = ["ab"] * 30 + ["c" * 3000] * 30
    assert len(languages.equal_parts(short)) == languages.SAMPLE_LETTERS


def test_phrases_equal_a_plain_search():
    rng = random.Random(4)
    sample = rng.choices([2, 3, 4, 0], k=300)
    table = languages.parse_table(sample, 6)
    known = bytes(sample)
    for _ in range(200):
        text = rng.choices([2, 3, 4, 0, 5], k=rng.randint(1, 60))
        at = want = 0
        while at < len(text):
            size = 1
            while at + size < len(text) and bytes(text[at:at + size + 1]) in known:
                size += 1
            at, want = at + size, want + 1
        got = languages.phrases(np.array(text, np.int32), np.array([0, len(text)]), table)
        assert got[0] == want


def test_toxicity_of_unseen_documents_and_misspellings(spark):
    rng = random.Random(5)
    syllables = ["ra", "ton", "mi", "lek", "su", "dor", "pan", "vi"]

    def text(toxic):
        words = ["".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(60)]
        if toxic:
            words[rng.randrange(60)] = rng.choice(["horridword", "vileterm"])  # invented stand-ins for insults
        return " ".join(words)

    model = toxicity.learn_toxicity([text(i % 2) for i in range(400)], [i % 2 for i in range(400)])
    scorer = toxicity.WordScores(model)
    new = [(scorer.score(text(i % 2)), i % 2) for i in range(100)]
    assert np.mean([(score > 0.5) == bool(toxic) for score, toxic in new]) > 0.95
    assert scorer["horidword"] > max(scorer[word] for word in ["raton", "milek", "pandor"])
    docs = spark.createDataFrame(ODD, DOCS)
    assert [r.score for r in toxicity.score_toxicity(docs, model).filter("doc_id < 3").collect()] == [0.0, 0.0]
    assert toxicity.learn_toxicity(["a"], [1]) is None
    assert {r.score for r in toxicity.score_toxicity(docs, None).collect()} == {0.0}


def test_toxicity_is_learned_from_few_documents():
    rng = random.Random(8)

    def text(toxic, size=40):
        words = ["".join(rng.choices(["ra", "ton", "mi", "lek"], k=3)) for _ in range(size)]
        return " ".join(words[1:] + ["horridword"] * toxic)  # an invented stand-in for an insult

    for few in (1, 3, 6):
        labels = [1] * few + [0] * 20
        texts = [text(label) for label in labels]
        scorer = toxicity.WordScores(toxicity.learn_toxicity(texts, labels))
        scores = [scorer.score(value) for value in texts]
        assert min(scores[:few]) > 0.5 > max(scores[few:])
    scorer = toxicity.WordScores(toxicity.learn_toxicity(["horridword", "fine words"], [1, 0]))
    assert scorer.score("horridword") > 0.5 > scorer.score("fine words")


def test_grades_are_ordered(spark):
    rng = random.Random(6)

    def text(grade):
        return " ".join(rng.choice(["word", "text", "line"]) + "$$$" * (rng.random() > grade / 2) for _ in range(50))

    model = quality.learn_grades([text(i % 3) for i in range(300)], [i % 3 for i in range(300)])
    assert model["thresholds"][0] < model["thresholds"][1]
    docs = spark.createDataFrame([(i, text(i % 3), "en", "x") for i in range(60)] + [(99, None, "en", "x")], DOCS)
    got = {r.doc_id: r for r in quality.grade_documents(docs, model, least=1).collect()}
    assert np.mean([round(got[i].expected_grade) == i % 3 for i in range(60)]) > 0.9
    assert (got[99].expected_grade, got[99].tail_probability) == (0.0, 0.0)
    assert quality.learn_grades(["a", "b"], [1, 1]) is None


def test_long_documents_alone_teach_toxicity_and_quality(spark):
    # Invented texts above the length of a sampled passage; rude and poor ones have words of their own.
    rng = random.Random(21)
    rows = [(i, " ".join(rng.choice(["vile", "scum", "rot"] if i % 2 and j % 3 == 0 else ["calm", "river", "stone", "lamp"])
                         for j in range(2500)), "en", "x") for i in range(40)]
    docs = spark.createDataFrame(rows, DOCS)
    labels = spark.createDataFrame([(i, i % 2) for i in range(40)], "doc_id long, toxic int")
    model = toxicity.learn_toxicity(*toxicity.labelled_sample(docs, labels))
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, model).collect()}
    assert min(scores[i] for i in range(1, 40, 2)) > max(scores[i] for i in range(0, 40, 2))
    model = quality.learn_grades(*quality.rated_sample(docs, labels.withColumnRenamed("toxic", "grade")))
    grades = {r.doc_id: r.expected_grade for r in quality.grade_documents(docs, model, least=1).collect()}
    assert min(grades[i] for i in range(1, 40, 2)) > max(grades[i] for i in range(0, 40, 2))
