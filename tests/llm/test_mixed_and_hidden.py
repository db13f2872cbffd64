"""Texts in several scripts, hidden terms, graded texts and independent samples; all texts are made up for the tests."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from fraudlens.llm.language import fit_languages, language_of
from fraudlens.llm.quality import fit_quality, quality_of
from fraudlens.llm.text_batches import bounded_sample, share_code
from fraudlens.llm.toxicity import fit_toxicity, fold, toxicity_of

HAN = "今天天气很好我们去公园散步吧然后回家吃饭"
ENGLISH = "the weather is fine today and we will walk in the park before we eat at home"
GREEK = "σήμερα ο καιρός είναι καλός και θα πάμε βόλτα στο πάρκο"


def test_long_stretch_of_another_script_is_its_own_span(spark):
    share_code(spark)
    rows = [(i, text[i % 7:], lang) for i in range(60) for text, lang in ((HAN * 2, "zh"), (ENGLISH, "en"), (GREEK, "el"))]
    model = fit_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    mixed = f"{ENGLISH} {HAN * 10} {ENGLISH}"
    texts = [(0, mixed), (1, f"{ENGLISH}{HAN}"), (2, HAN), (3, GREEK), (4, "α"), (5, "- 12")]
    found = {r[0]: r[1] for r in spark.createDataFrame(texts, "id int, text string").select("id", language_of(model)("text")).collect()}
    start = len(ENGLISH) + 1
    assert found[0].lang == "zh"
    assert found[0].spans == f"0:{start}:en,{start}:{start + 10 * len(HAN) + 1}:zh,{start + 10 * len(HAN) + 1}:{len(mixed)}:en"
    assert found[1].spans == f"0:{len(ENGLISH)}:en,{len(ENGLISH)}:{len(ENGLISH + HAN)}:zh"
    assert [found[i].lang for i in (2, 3, 4, 5)] == ["zh", "el", "el", "und"]


def test_invisible_characters_hide_no_term(spark):
    share_code(spark)
    assert fold("id​i­ot,  Fóo⁠") == "idiot foo"
    rows = [(i, f"you {'idiot' if i % 2 else 'friend'} number{i}" + (" grand idiotype" if i % 4 == 0 else ""), i % 2) for i in range(80)]
    lexicon = fit_toxicity(spark.createDataFrame(rows, "doc_id long, text string, toxic int"), exceptions=("idiot  proof",))
    texts = [(0, "an id​iot"), (1, "an idiotype"), (2, "an idiot - proof plan"), (3, "an 1d1ot"), (4, "a plan")]
    score = {r[0]: r[1].score for r in spark.createDataFrame(texts, "id int, text string").select("id", toxicity_of(lexicon)("text")).collect()}
    assert min(score[0], score[3]) > 0.5 > max(score[1], score[2], score[4])


def test_samples_of_samples_are_drawn_anew(spark):
    df = spark.range(40_000).select("id", F.lit("x").alias("kind"))
    once = bounded_sample(df, "kind", "id", 4000).checkpoint()
    assert abs(once.count() - 4000) < 400
    assert abs(bounded_sample(once, "kind", "id", 2000).count() - 2000) < 250


def test_grades_follow_the_share_of_good_words(spark):
    share_code(spark)
    rng = np.random.default_rng(4)

    def text(grade):
        good = rng.random(60) < (0.2, 0.5, 0.8)[grade]
        return " ".join(f"{'clear' if g else 'junk'}{rng.integers(20)}" for g in good)

    rows = [(i, text(i % 3), i % 3) for i in range(900)]
    df = spark.createDataFrame(rows, "doc_id long, text string, grade int")
    model = fit_quality(df.where("doc_id < 600"))
    assert model.grades == (0, 1, 2) and model.thresholds[0] < model.thresholds[1]
    found = df.where("doc_id >= 600").select("grade", quality_of(model, 2)("text").alias("q")).select("grade", "q.*").toPandas()
    assert (found["expected_grade"].round() == found["grade"]).mean() > 0.9
    assert found["expected_grade"].between(0, 2).all() and found["tail"].between(0, 1).all()
