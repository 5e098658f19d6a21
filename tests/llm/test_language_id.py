"""Language identification: held-out accuracy and defined results for odd texts."""

import zlib

from pyspark.sql import functions as F

from ledgerline.llm import jobs, language_id
from ledgerline.llm.samples import held_out


def test_held_out_accuracy(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    found = jobs.document_languages(spark, folder).collect()
    truth = {r.doc_id: r.lang for r in jobs.read_table(spark, folder, "documents").select("doc_id", "lang").collect()}
    assert len(found) == len(truth)
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) for r in found)
    tested = [r for r in found if r.held_out]
    assert sum(r.lang_pred == truth[r.doc_id] for r in tested) > 0.97 * len(tested)
    assert all(0 <= r.score <= 1 for r in found)


def test_odd_texts_and_rows(spark):
    rows = [(1, "the cat and the dog", "en"), (2, "der Hund und die Katze", "de"), (3, None, "en"), (4, "the end", None)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.fit(labelled)
    assert model.languages == ["de", "en"]
    assert model.predict(None) == model.predict("") == model.predict("12 !? \n") == ("und", 0.0)
    assert model.predict("THE dog")[0] == "en"
    assert model.predict("und " * 200_000)[0] == "de"
    got = labelled.select(language_id.language(F.col("text"), model, spark).alias("x")).select("x.lang").collect()
    assert [r.lang for r in got] == ["en", "de", "und", "en"]


def test_nothing_to_learn_from(spark):
    model = language_id.fit(spark.createDataFrame([], "doc_id long, text string, lang string"))
    assert model.predict("the") == ("und", 0.0)


def test_pieces_of_a_long_text_lose_no_trigram(monkeypatch):
    text = "abc def ghij " * 40
    whole = sum(len(x) for x in language_id.ngrams(text))
    monkeypatch.setattr(language_id, "PIECE", 100)
    assert sum(len(x) for x in language_id.ngrams(text)) >= whole


def test_null_id_is_in_some_fold(spark):
    assert spark.createDataFrame([(None,)], "doc_id long").select(held_out(F.col("doc_id"))).first()[0] in (True, False)
