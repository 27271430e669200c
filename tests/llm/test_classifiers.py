"""The language and quality classifiers: held-out accuracy on the sample corpus and defined results for odd rows."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from casebook.llm import language, quality_classifier
from casebook.llm.boosting import fit
from casebook.llm.samples import held_out, per_label_sample


def test_language_accuracy_on_held_out_documents(spark, small_dir):
    truth = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "lang")
    got = language.document_languages(spark, small_dir).join(truth, "doc_id")
    assert got.count() == truth.count()
    right = got.where("held_out").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.95
    assert got.where("score < 0 or score > 1").isEmpty()


def test_language_of_odd_rows(spark):
    learned = {"en": b"the cat and the dog sat on the mat with the other one " * 3, "de": b"der hund und die katze sitzen auf der matte " * 3}
    rows = [(1, None, 1.0), (2, "", 1.0), (3, "123 ½ ² ① !?", 1.0), (4, "The cat and the dog sat on the mat", None), (4, "der hund und die katze", 2.0)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, margin double")
    got = sorted((r.doc_id, r.lang_pred, r.accepted) for r in language.identify(docs, learned).collect())
    assert got == [(1, "und", False), (2, "und", False), (3, "und", False), (4, "de", True), (4, "en", True)]
    assert {r.lang_pred for r in language.identify(docs, {}).collect()} == {"und"}
    assert language.learn_dictionaries(docs.limit(0).withColumn("lang", F.lit("en"))) == {}


def test_quality_accuracy_on_held_out_documents(spark, small_dir):
    labels = spark.read.parquet(f"{small_dir}/labels.parquet")
    got = quality_classifier.document_quality(spark, small_dir)
    assert got.count() == spark.read.parquet(f"{small_dir}/documents.parquet").count()
    assert got.where("score is null or score < 0 or score > 1").isEmpty()
    right = got.join(labels, "doc_id").where("held_out").agg(F.avg((F.col("quality") == F.col("predicted")).cast("int"))).first()[0]
    assert right > 0.95


def test_quality_of_odd_rows_and_labels(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "plain words here"), (3, "plain words here")], "doc_id int, text string")
    labels = spark.createDataFrame([(1, None), (2, 7), (3, 1)], "doc_id int, quality int")
    for forest in (quality_classifier.learn(docs, labels), quality_classifier.learn(docs, labels.limit(0))):
        scores = [r[0] for r in docs.select(quality_classifier.quality_score(forest)).collect()]
        assert len(scores) == 4 and all(0 <= s <= 1 for s in scores)


def test_trees_learn_an_interaction():
    rows = np.random.default_rng(0).normal(size=(4000, 3))
    labels = ((rows[:, 0] > 0) ^ (rows[:, 1] > 0.5)).astype(float)
    forest = fit(rows[:3000], labels[:3000])
    assert ((forest.scores(rows[3000:]) > 0.5) == labels[3000:]).mean() > 0.95


def test_samples_are_bounded_and_repeatable(spark):
    rows = spark.range(20_000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 100 == 0, "rare").otherwise("common").alias("label"))
    sample = per_label_sample(rows, "label", "doc_id", 150)
    counts = {r.label: r["count"] for r in sample.groupBy("label").count().collect()}
    assert counts == {"common": 150, "rare": 150}
    assert sample.exceptAll(per_label_sample(rows.repartition(7), "label", "doc_id", 150)).isEmpty()
    assert spark.range(3).where(held_out(F.col("id"))).count() <= 3
