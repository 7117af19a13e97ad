"""Language, toxicity and transcript models on small made-up texts, judged on texts they did not see."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from arflow.llm import language, toxicity, transcripts

# Made-up vocabularies: three "languages" of random words over their own letters, and two abusive stems.
LETTERS = {"aa": "abcdefgh", "bb": "ijklmnop", "cc": "qrstuvwx"}


def words(rng, letters, n):
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(n))


def test_language_of_unseen_texts(spark):
    rng = random.Random(1)
    rows = [(i, words(rng, LETTERS[lang], 30), lang) for i, lang in enumerate(list(LETTERS) * 40)]
    docs = spark.createDataFrame(rows + [(900, None, "aa"), (901, "", None), (902, "12 --", "bb")],
                                 "doc_id long, text string, lang string")
    model = language.train(docs.where("doc_id < 60 or doc_id >= 900"))
    got = {r.doc_id: (r.lang_pred, r.score) for r in language.identify(docs, model).collect()}
    assert all(got[i][0] == lang and 0 <= got[i][1] <= 1 for i, _, lang in rows)
    assert got[900] == got[901] == got[902] == ("und", 0.0)


def test_copies_do_not_fill_the_samples(spark):
    rng = random.Random(3)
    rows = [(words(rng, LETTERS["aa"], 20), "aa", 0) for _ in range(30)] + [("ijkl mnop ijkl", "bb", 1)] * 3000
    docs = spark.createDataFrame(rows, "text string, lang string, toxic int")
    model = language.train(docs, max_texts=10_000)
    assert np.exp(model.prior).round(3).tolist() == [round(30 / 31, 3), round(1 / 31, 3)]
    assert toxicity.score(docs, toxicity.train(docs), keep=("lang",)).count() == len(rows)


def test_rare_language_is_learned(spark):
    rng = random.Random(4)
    rows = [(i, words(rng, LETTERS["aa"], 8), "aa") for i in range(6000)] + [(i, words(rng, LETTERS["bb"], 8), "bb") for i in range(6000, 6004)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.train(docs.where("doc_id <> 6003"), max_texts=50, max_words=200, max_ngrams=50)
    assert model.languages == ("aa", "bb") and np.allclose(np.exp(model.prior), [6000 / 6003, 3 / 6003])
    assert language.identify(docs.where("doc_id = 6003"), model).first().lang_pred == "bb"


def test_numerals_are_no_letters_and_any_language_name_works(spark):
    rng = random.Random(5)
    names = {"word": "abcdefgh", "gram": "ijklmnop", "a`b.c": "qrstuvwx"}
    rows = [(i, words(rng, names[lang], 20), lang) for i, lang in enumerate(list(names) * 20)] + [(900, "½ ² Ⅷ 1", "word")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = {r.doc_id: r.lang_pred for r in language.identify(docs, language.train(docs)).collect()}
    assert got.pop(900) == "und" and got == {i: lang for i, _, lang in rows[:-1]}


def test_language_without_training_rows(spark):
    docs = spark.createDataFrame([(1, "abc")], "doc_id long, text string").withColumn("lang", F.lit(None).cast("string"))
    assert language.identify(docs, language.train(docs)).first().lang_pred == "und"


def test_toxicity_of_unseen_texts(spark):
    rng = random.Random(2)
    rows = []
    for i in range(1200):
        toxic = i % 8 == 0
        text = words(rng, "abcdefgh", 25) + (" " + " ".join(rng.sample(["vexgarn", "vexgaro", "zultrum", "zultrix"], 2)) if toxic else "")
        rows.append((i, text, int(toxic) if i % 3 else None, toxic))
    docs = spark.createDataFrame(rows + [(5000, None, None, False)], "doc_id long, text string, toxic int, truth boolean")
    model = toxicity.train(docs.where("doc_id < 900").select("text", "toxic"))
    found = toxicity.score(docs, model, keep=("doc_id", "truth")).where("doc_id >= 900").collect()
    assert sum(bool(r.predicted) != r.truth for r in found) <= 3
    assert all(0 <= r.score <= 1 for r in found)


def test_toxicity_without_examples(spark):
    docs = spark.createDataFrame([(1, "a b", None)], "doc_id long, text string, toxic int")
    assert toxicity.score(docs, toxicity.train(docs)).first().predicted == 0


def test_roles_of_transcripts(spark):
    # Made-up chats; the last one lacks a marker.
    chats = [("User: how are you?\nAssistant: I am well\nand you\nUser: fine", ["user+", "assistant+", "assistant", "user+"])] * 9
    plain = spark.createDataFrame([(i, t, r) for i, (t, r) in enumerate(chats)], "conv_id long, text string, line_roles array<string>")
    model = transcripts.learn_roles(plain)
    new = spark.createDataFrame([(1, "User: is it?\nAssistant: yes: it is\nand more"), (2, None), (3, "")], "conv_id long, text string")
    got = {r.conv_id: r for r in transcripts.format_chats(new, model).collect()}
    assert [(t.role, t.content) for t in got[1].turns] == [("user", "is it?"), ("assistant", "yes: it is\nand more")]
    assert got[1].chat.startswith("<|user|>\nis it?\n<|end|>\n") and got[2].chat == got[3].chat == ""
    assert transcripts.format_chats(new, transcripts.learn_roles(plain.limit(0))).where("chat <> ''").count() == 0
