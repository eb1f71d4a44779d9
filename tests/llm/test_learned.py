"""Language and toxicity: accuracy on rows that were not learned from."""

from calyx.llm.language import detect_language, document_languages, fit_language_model
from calyx.llm.toxicity import document_toxicity, fit_toxicity, score_toxicity, without_toxic
from pyspark.sql import functions as F


def test_languages_of_held_out_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "lang")
    found = document_languages(spark, f"{data_root}/sf0.01").join(docs, "doc_id").where("held_out and lang is not null")
    assert found.where("lang = lang_pred").count() >= 0.97 * found.count()


def test_odd_texts_have_a_language(odd_docs, no_docs):
    rows = detect_language(odd_docs, fit_language_model(odd_docs)).collect()
    assert all(0 <= r.score <= 1 for r in rows)
    assert {r.lang_pred for r in rows if r.doc_id in (1, 2, 3)} == {"und"} and {r.lang_pred for r in rows if r.doc_id == 8} == {"en"}
    assert {r.lang_pred for r in detect_language(odd_docs, fit_language_model(no_docs)).collect()} == {"und"}
    assert detect_language(no_docs, fit_language_model(odd_docs)).count() == 0


def test_toxicity_of_held_out_documents(spark, data_root):
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    found = document_toxicity(spark, f"{data_root}/sf0.1").join(labels, "doc_id").where("held_out and toxic is not null")
    rates = found.groupBy("toxic").agg(F.avg("predicted").alias("rate")).collect()
    assert {r.toxic: r.rate > 0.8 if r.toxic else r.rate < 0.05 for r in rates} == {0: True, 1: True}


def test_toxicity_is_found_in_every_language(spark, data_root):
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.1/{name}.parquet") for name in ("documents", "labels"))
    found = document_toxicity(spark, f"{data_root}/sf0.1").join(labels, "doc_id").join(docs.select("doc_id", "lang"), "doc_id")
    rates = found.where("held_out and toxic = 1").groupBy("lang").agg(F.avg("predicted").alias("recall")).collect()
    assert len(rates) == 4 and all(r.recall > 0.6 for r in rates), rates


def test_rare_language_keeps_its_toxic_rows(spark):
    # Texts and labels are made up for the test.
    rows = [(i, f"plain words {i} " + ("grim" if i % 4 == 0 else "kind"), "en") for i in range(2000)]
    rows += [(i, f"otras palabras {i} " + ("feo" if i % 4 == 0 else "bueno"), "es") for i in range(2000, 2080)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = fit_toxicity(docs, docs.select("doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("toxic")), 60, 300)
    scores = score_toxicity(docs, model).groupBy((F.col("doc_id") >= 2000).alias("rare"), (F.col("doc_id") % 4 == 0).alias("toxic"))
    found = {(r.rare, r.toxic): (r.low, r.high) for r in scores.agg(F.min("score").alias("low"), F.max("score").alias("high")).collect()}
    assert all(found[rare, True][0] >= 0.3 > found[rare, False][1] for rare in (False, True)), found


def test_toxic_rows_go_and_odd_ones_stay(spark, odd_docs, no_docs, scratch):
    toxic = odd_docs.limit(0).union(spark.createDataFrame([(1000 + i, f"vile{i} grim word {i}", None, None, 0, 0, "") for i in range(30)], odd_docs.schema))
    labels = toxic.select("doc_id", F.lit(1).alias("toxic")).union(odd_docs.select("doc_id", F.lit(0)))
    labels.write.parquet(f"{scratch}/labels.parquet")
    kept = without_toxic(spark, odd_docs.union(toxic), scratch)
    assert kept.columns == odd_docs.columns
    assert kept.where("doc_id >= 1000").count() == 0 and kept.count() == odd_docs.count()
    model = fit_toxicity(odd_docs, labels.limit(0))
    assert score_toxicity(odd_docs, model).agg(F.max("score")).first()[0] < 1e-6
    assert score_toxicity(no_docs, model).count() == 0
