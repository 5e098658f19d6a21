"""The corpus pipeline on the smallest tables, and its stages on odd rows. Credentials are made up for the test."""

from pyspark.sql import functions as F

import corpus_pipeline
from ledgerline.llm import jobs


def test_whole_run(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    docs = jobs.read_table(spark, folder, "documents")
    tokens = corpus_pipeline.run(spark, folder)
    rows = tokens.collect()
    assert 0 < len(rows) < docs.count()
    assert all(r.restored and r.n_tokens == len(r.ids) for r in rows)
    assert len({r.doc_id for r in rows}) == len(rows)


def test_stages_on_odd_rows(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    item = jobs.read_table(spark, folder, "benchmark").orderBy("item_id").first().text
    word = lambda n: " ".join(f"w{n}x{i}" for i in range(60))
    rows = [
        (1, word(1), "en", "s", 5, "k"), (2, word(1), "en", "s", 5, "k"), (1, word(1), "en", "s", 5, "k"),
        (3, word(2), None, None, None, "k"), (3, word(3), "en", "s", 5, "k"), (None, word(4), "en", "s", 5, "k"),
        (None, word(5), "en", "s", 5, "k"), (7, None, "en", "s", 5, "k"), (8, "", "en", "s", 5, None),
        (9, f"{word(6)} {item} {word(7)}", "en", "s", 5, "k"), (10, f"{word(8)} password=abcdefgh1", "en", "s", 5, "k"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, key string")
    once = corpus_pipeline.keep_one_of_each_group(spark, docs, folder)
    assert once.columns == docs.columns
    assert sorted(str(r.doc_id) for r in once.collect()) == ["1", "10", "3", "3", "7", "9", "None", "None"]
    clean = corpus_pipeline.drop_benchmark_texts(spark, docs, folder)
    assert clean.count() == len(rows) - 1 and clean.where("doc_id = 9").count() == 0
    masked = corpus_pipeline.mask_secrets(spark, docs, folder).where("doc_id = 10").first()
    assert masked.text.endswith(" [assign]") and masked.n_chars == len(masked.text)
    assert corpus_pipeline.to_tokens(spark, docs, folder).where(F.col("restored")).count() == len(rows)
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.where("false"), folder).count() == 0, name
