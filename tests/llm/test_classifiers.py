import random

from pyspark.sql import functions as F

from centsible.llm import language, queries, toxicity


def test_languages_of_held_out_documents(spark, corpus, medium):
    got = queries.document_languages(spark, medium).join(queries.read(spark, medium, "documents").select("doc_id", "lang"), "doc_id")
    held_out = got.where("held_out AND lang IS NOT NULL")
    assert held_out.where("lang = lang_pred").count() > 0.95 * held_out.count()
    assert got.where("score NOT BETWEEN 0 AND 1").count() == 0


def test_texts_without_letters_have_no_language(make_documents):
    docs = make_documents([None, "", "12 ٤٢ ½!", "some plain words", "more plain words"])
    found = lambda model: [r.p.lang_pred for r in docs.select("doc_id", language.predicted_language(F.col("text"), model).alias("p")).orderBy("doc_id").collect()]
    assert found(language.train(docs)) == ["und", "und", "und", "en", "en"]
    assert found(language.train(docs.limit(0))) == ["und"] * 5


def test_toxic_pairs_of_words(make_documents):
    """Either word alone is harmless here; only both together are toxic."""
    rng = random.Random(5)
    texts, labels = [None, ""], [0, 0]
    for _ in range(1200):
        first, second = rng.random() < 0.5, rng.random() < 0.5
        words = [f"w{rng.randrange(400)}" for _ in range(20)] + ["insult"] * first + ["group"] * second
        rng.shuffle(words)
        texts.append(" ".join(words))
        labels.append(int(first and second))
    docs = make_documents(texts).drop("score")
    labelled = docs.withColumn("toxic", F.expr("int(contains(text, 'insult') AND contains(text, 'group'))"))
    model = toxicity.train(docs, labelled.where("doc_id % 4 > 0"))
    rows = labelled.select("doc_id", "toxic", toxicity.toxicity(F.col("text"), model).alias("score")).where("doc_id % 4 = 0").collect()
    assert sum((r.score >= 0.5) == (r.toxic == 1) for r in rows) > 0.95 * len(rows)
    assert docs.select(toxicity.toxicity(F.col("text"), toxicity.train(docs, labelled.limit(0))).alias("s")).where("s BETWEEN 0 AND 0.5").count() == len(texts)
