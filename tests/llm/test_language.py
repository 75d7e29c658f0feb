"""Language identification on made-up languages, with held-out accuracy."""

from __future__ import annotations

import random

from strata.llm import language

SCHEMA = "doc_id long, text string, lang string, score string"


def test_held_out_accuracy_and_odd_texts(spark):
    rng = random.Random(12)
    sounds = {"aa": "ka ro mi lu", "bb": "sch ein ung er", "cc": "ção é lh os"}
    say = lambda lang: " ".join("".join(rng.choice(sounds[lang].split()) for _ in range(3)) for _ in range(15))
    rows = [(i, say(lang), lang, "") for i in range(300) for lang in [rng.choice(list(sounds))]]
    model = language.fit(spark.createDataFrame(rows[:200] + [(900, "x", None, "")], SCHEMA))
    assert model.languages == sorted(sounds)
    odd = [(1000, None, None, ""), (1001, "", None, ""), (1002, "12 .. 3\n", None, ""), (1003, say("aa") * 5000, "aa", "")]
    got = {r.doc_id: r for r in language.identify(spark.createDataFrame(rows[200:] + odd, SCHEMA), model).collect()}
    assert sum(got[i].lang_pred == lang for i, _, lang, _ in rows[200:]) >= 98
    assert [got[i].lang_pred for i in range(1000, 1004)] == ["und", "und", "und", "aa"]
    assert all(0 <= r.score <= 1 for r in got.values())


def test_a_rare_language_is_learned_from_a_large_table(spark):
    rng = random.Random(3)
    say = lambda sounds: " ".join("".join(rng.choice(sounds.split()) for _ in range(3)) for _ in range(8))
    rows = [(i, say("ka ro mi lu"), "aa", "") for i in range(9000)]
    rows += [(i, say("sch ein ung er"), "bb", "") for i in range(9000, 9004)]
    model = language.fit(spark.createDataFrame(rows, SCHEMA), rows=100, rows_per_language=50)
    assert model.languages == ["aa", "bb"]
    sample = language.training_sample(spark.createDataFrame(rows, SCHEMA), 100, 50).collect()
    assert sum(r.lang == "bb" for r in sample) == 4 and 60 < len(sample) < 150


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    model = language.fit(none)
    assert language.identify(none, model).collect() == []
    text = spark.createDataFrame([(1, "words", "", "")], SCHEMA)
    assert language.identify(text, model).collect()[0].lang_pred == "und"
