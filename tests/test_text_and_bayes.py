"""Tokenisers, word count and both Naive Bayes families on hand-built reviews."""

from __future__ import annotations

import math

import pytest
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import functions as F

from ratecraft.functions.text import STOP_WORDS, tokens
from ratecraft.operators import bayes as NB
from ratecraft.operators import multinomial as MN
from ratecraft.operators import text as TX
from ratecraft.plans import reviews as RV

import fixtures as FX


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    return FX.write_tables(spark, str(tmp_path_factory.mktemp("rev")), {"reviews": FX.REVIEWS})


def test_profiles(spark):
    df = spark.createDataFrame([("The well-made film, isn't it?",), ("a\u00a0b  c",), ("",)], "text string")
    got = {p: [r[0] for r in df.select(tokens(F.col("text"), p)).collect()]
           for p in ("raw", "folded", "stop_then_lower", "clean")}
    assert got["raw"][0] == ["The", "well-made", "film,", "isn't", "it?"]
    assert got["folded"][0] == ["the", "well", "made", "film", "isn't", "it?"]
    assert got["stop_then_lower"][0] == ["the", "well", "made", "film", "isn"]
    assert got["clean"][0] == ["well", "made", "film", "isn"]
    # A no-break space stays inside a raw token and splits a folded one.
    assert got["raw"][1] == ["a\u00a0b", "c"] and got["folded"][1] == ["a", "b", "c"]
    assert all(got[p][2] == [] for p in got)


def test_stop_list():
    assert len(STOP_WORDS) == 123 and len(set(STOP_WORDS)) == 123
    assert sum(len(w) > 2 for w in STOP_WORDS) == 95


def test_word_count_literal_lines(spark):
    got = dict(tuple(r) for r in RV.word_count_lines(spark, ["pandas", "i like pandas"]).collect())
    assert got == {"pandas": 2, "i": 1, "like": 1}
    spaced = dict(tuple(r) for r in RV.word_count_lines(spark, [" a  b ", ""]).collect())
    assert spaced == {"": 4, "a": 1, "b": 1}


def test_count_model_constants(spark, root):
    consts = {r["label"]: r.asDict() for r in RV.nb_denominators(spark, root).collect()}
    assert consts[0]["n_terms"] == consts[1]["n_terms"] == 10
    assert (consts[0]["n_tokens"], consts[0]["denominator"]) == (5, 16)
    assert (consts[1]["n_tokens"], consts[1]["denominator"]) == (8, 19)
    priors = {r["label"]: r["prior"] for r in RV.nb_class_priors(spark, root).collect()}
    assert priors == pytest.approx({0: 1 / 3, 1: 2 / 3})


def test_count_scores(spark, root):
    got = {r["doc_id"]: (round(r["score_0"], 6), round(r["score_1"], 6), r["prediction"])
           for r in RV.nb_count_test_predictions(spark, root).collect()}
    assert got == {4: (-9.416378, -7.447023, 1), 5: (-7.624619, -8.545635, 0),
                   6: (-1.098612, -0.405465, 1), 7: (-9.416378, -7.041557, 1)}
    acc = RV.nb_count_accuracy(spark, root).first()
    assert (acc["n_test"], acc["n_correct"], acc["accuracy"]) == (4, 3, 0.75)
    scores = RV.nb_document_scores(spark, root)
    assert scores.count() == 8


def test_unseen_and_seen_partition_terms(spark, root):
    filled = RV.nb_zero_filled_terms(spark, root)
    unseen = RV.nb_unseen_terms(spark, root)
    assert filled.where("n = 0").select("doc_id", "label", "term", "tf").exceptAll(unseen).count() == 0
    assert unseen.count() == filled.where("n = 0").count()
    assert RV.nb_term_log_likelihood(spark, root).where("loglik >= 0").count() == 0


def test_vocab_model_equals_pyspark_ml(spark, root):
    docs = spark.read.parquet(f"{root}/reviews.parquet")
    train = docs.where("split = 'train'")
    vocab = TX.term_frequencies(train, "folded").select("term").distinct()
    weights = MN.count_weights(docs, vocab, "folded")
    theta = {(r["label"], r["term"]): (r["theta"], r["logprior"])
             for r in MN.fit_vocab_nb(train, weights, vocab).theta.collect()}
    assert math.exp(theta[(0, "great")][0]) == pytest.approx(1 / 15)
    assert math.exp(theta[(1, "great")][0]) == pytest.approx(3 / 18)
    assert math.exp(theta[(0, "great")][1]) == pytest.approx(0.4)
    # The same fit through pyspark.ml.
    tok = train.withColumn("tokens", tokens(F.col("text"), "folded")).withColumn("label_d", F.col("label").cast("double"))
    cv = CountVectorizer(inputCol="tokens", outputCol="features").fit(tok)
    ml = NaiveBayes(featuresCol="features", labelCol="label_d", smoothing=1.0).fit(cv.transform(tok))
    for j, term in enumerate(cv.vocabulary):
        for c in (0, 1):
            assert ml.theta.toArray()[c][j] == pytest.approx(theta[(c, term)][0])
    assert list(ml.pi.toArray()) == pytest.approx([theta[(0, "great")][1], theta[(1, "great")][1]])


def test_idf(spark, root):
    docs = spark.read.parquet(f"{root}/reviews.parquet").where("split = 'train'")
    idf = {r["term"]: r["idf"] for r in MN.idf_weights(docs, "folded").collect()}
    assert idf["great"] == pytest.approx(0.693147, abs=1e-6)
    assert idf["film"] == pytest.approx(0.287682, abs=1e-6)


def test_hashed_pipelines_run(spark, tables):
    for job in (RV.nb_hashed_tf_accuracy, RV.nb_tfidf_accuracy):
        r = job(spark, tables).first()
        assert r["n_test"] > 0 and 0 <= r["accuracy"] <= 1
    vec = RV.review_hashed_tf(spark, tables)
    # Each vector's counts add up to the line's number of tokens.
    from pyspark.ml.functions import vector_to_array
    bad = vec.select("n_tokens", F.aggregate(vector_to_array("features"), F.lit(0.0), lambda a, x: a + x).alias("s")) \
             .where("abs(s - n_tokens) > 0")
    assert bad.count() == 0


def test_count_model_round_trip(spark, root, tmp_dir):
    model = RV.train_count_nb(spark, root)
    model.save(f"{tmp_dir}/m")
    loaded = NB.CountNBModel.load(spark, f"{tmp_dir}/m")
    assert sorted(map(tuple, loaded.term_counts.collect())) == sorted(map(tuple, model.term_counts.collect()))


def test_seen_terms_and_priors_override(spark, root):
    docs = spark.read.parquet(f"{root}/reviews.parquet")
    train, test = docs.where("split = 'train'"), docs.where("split = 'test'")
    model = NB.fit_count_nb(train)
    dt = NB.doc_terms_of(test)
    assert NB.seen_terms(model, dt).count() + NB.unseen_terms(model, dt).count() == 2 * dt.count()
    # Priors taken from the test lines instead: document 6 then ties and goes to class 1.
    test_priors = NB.fit_count_nb(train, priors=NB.class_priors(test))
    p6 = NB.predict(test_priors, test.where("doc_id = 6"), NB.doc_terms_of(test.where("doc_id = 6"))).first()
    assert round(p6["score_0"], 6) == round(p6["score_1"], 6) == -0.693147 and p6["prediction"] == 1


def test_all_classifiers_separate_a_separable_corpus(spark, tmp_dir):
    # Made-up reviews: positive lines use one vocabulary, negative lines another.
    pos = ["bright joyful splendid", "splendid warm bright", "joyful warm lovely", "lovely splendid warm"]
    neg = ["gloomy dreary awful", "awful bleak gloomy", "dreary bleak dismal", "dismal awful gloomy"]
    data, i = [], 0
    for split, reps in (("train", 5), ("test", 2)):
        for _ in range(reps):
            for label, lines in ((1, pos), (0, neg)):
                for text in lines:
                    i += 1
                    data.append((i, f"{split}/{'pos' if label else 'neg'}/{i}_5.txt", 1, split, label, text))
    root = FX.write_tables(spark, f"{tmp_dir}/sep", {"reviews": data})
    for job in (RV.nb_count_accuracy, RV.ml_nb_tfidf_vocab_accuracy, RV.ml_nb_tf_vocab_accuracy,
                RV.nb_hashed_tf_accuracy, RV.nb_tfidf_accuracy):
        r = job(spark, root).first()
        assert (r["n_test"], r["n_correct"], r["accuracy"]) == (16, 16, 1.0), job.__name__
