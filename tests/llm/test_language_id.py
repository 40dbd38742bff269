"""Languages told apart by compression; the texts are strung together from common words."""

import random

from pyspark.sql import functions as F

from conftest import data_dir
from tidewater.llm import language_id

WORDS = {
    "en": "the and that with have this from they would there their what about which when make like time just know people into year good some could them other than then now look only come over think also back after use two how our work first well way even new want because any these give day most",
    "de": "der die und das nicht mit sich auf eine auch werden aus hat dass nach wird bei einer um noch wie einem über einen so zum war haben nur oder aber vor zur bis mehr durch man sein wurde sei prozent hatte kann gegen vom können schon wenn habe seine ihre dann unter wir soll ich eines",
    "fr": "de la le et les des en un du une que est pour qui dans par plus pas au sur ne se ce il sont mais comme nous ou avec tout faire être cette aux leur bien peut ces deux même encore sans fait aussi celui temps très autre après avant toujours jamais homme où ville été",
}


def _text(rng, lang, n):
    return " ".join(rng.choices(WORDS[lang].split(), k=n))


def test_languages_of_unseen_texts(spark):
    rng = random.Random(4)
    rows = [(i, _text(rng, lang, rng.randrange(20, 80)), lang) for i, lang in enumerate(["en", "de", "fr", "en"] * 150)]
    rows += [(1000 + i, rows[0][1], "en") for i in range(900)] + [(2000, None, "en"), (2001, "123", "de"), (2002, "ohne sprache", None)]
    learned = language_id.learn_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert sorted(learned) == ["de", "en", "fr"] and all(len(text) <= language_id.DICTIONARY_BYTES for _, text in learned.values())
    assert learned["en"][1].count(rows[0][1].encode()) <= 1, "copies of one text count once"
    tests = [(i, _text(rng, lang, 12), lang) for i, lang in enumerate(["en", "de", "fr"] * 50)]
    tests += [(200, _text(rng, "de", 30).upper() + "!! 1", "de"), (201, _text(rng, "fr", 30000), "fr")]
    odd = [(300, None, "und"), (301, "", "und"), (302, "12 + 3 = ?", "und")]
    found = language_id.identify_languages(spark.createDataFrame(tests + odd, "doc_id long, text string, closest string"), learned).collect()
    got = {r["doc_id"]: r for r in found}
    assert sum(got[i]["closest"] == lang for i, _, lang in tests) >= 0.97 * len(tests)
    assert all(got[i]["closest"] == "und" and got[i]["margin"] == 0 and got[i]["language"] is None for i, *_ in odd)
    assert got[201]["language"] == "fr" and all(0 <= r["margin"] <= 1 for r in found)
    mixed = language_id.identify_languages(spark.createDataFrame([(1, "zxq wvk")], "doc_id long, text string"), learned).first()
    assert mixed["language"] is None, "a narrow margin is no answer"


def test_nothing_learned_and_nothing_to_judge(spark):
    none = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert language_id.learn_languages(none) == {}
    assert language_id.identify_languages(none, {}).count() == 0
    assert language_id.identify_languages(spark.createDataFrame([(1, "word")], "doc_id long, text string"), {}).first()["closest"] == "und"


def test_held_out_documents(spark):
    found = language_id.document_languages(spark, data_dir("sf0.01"))
    docs = spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet").select("doc_id", "lang", "text")
    judged = found.where("held_out").join(docs, "doc_id").where("lang is not null and text is not null")
    right, n = judged.agg(F.count_if(F.col("lang_pred") == F.col("lang")), F.count("*")).first()
    assert n > 100 and right / n >= 0.97
