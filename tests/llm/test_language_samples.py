"""Languages whose documents are mostly copies are learned, and marks without letters have no language."""

from __future__ import annotations

from climetric.llm.language_id import identify_languages, learn_languages


def test_copies_do_not_crowd_the_sample(spark):
    rows = [("the stone lies on the road and the rain falls", "en")] * 5000 + [("der Stein liegt auf der Straße und es regnet", "de")] * 5000
    rows += [(f"la pierre numéro {i} est sur la route", "fr") for i in range(50)]
    learned = learn_languages(spark.createDataFrame(rows, "text string, lang string"), dictionary_bytes=500)
    assert set(learned) == {"en", "de", "fr"} and learned["en"].count(b"stone") == 1


def test_combining_marks_alone_have_no_language(spark):
    docs = spark.createDataFrame([("́̂ ́",), ("🙂",)], "text string")
    assert [r["lang_pred"] for r in identify_languages(docs, {"en": b"the stone", "de": b"der stein"}).collect()] == ["und"] * 2
