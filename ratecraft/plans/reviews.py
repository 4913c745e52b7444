"""Review-corpus jobs: tokens, term counts and the Naive Bayes classifiers.

Training documents are the rows with split ``train`` and test documents those
with split ``test``; one line is one document.  The count-based classifier is
trained on ``folded`` tokens and scores ``stop_then_lower`` tokens: training
and scoring deliberately tokenise differently (scoring drops stop words
before lower-casing, so a capitalised ``The`` survives as a term).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecraft.functions.text import STOP_WORDS
from ratecraft.operators import bayes as NB
from ratecraft.operators import logistic
from ratecraft.operators import multinomial as MN
from ratecraft.operators import text as TX
from ratecraft.operators.smoothing import smoothing_choice
from ratecraft.session import materialize
from ratecraft.sources import corpus as C
from ratecraft.sources.tables import read_table

TRAIN_PROFILE = "folded"
SCORE_PROFILE = "stop_then_lower"


def _reviews(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "reviews")


def _split(spark: SparkSession, root: str, split: str) -> DataFrame:
    return _reviews(spark, root).where(F.col("split") == split)


def labelled_corpus_load(spark: SparkSession, root: str) -> DataFrame:
    """``doc_id, split, label, text`` with split and label taken from each row's path."""
    corpus, _ = C.labelled_corpus(_reviews(spark, root).select("doc_id", "path", "text"))
    return corpus


LABELLED_CORPUS_LOAD_SQL = """
SELECT doc_id, split_part(path, '/', 1) AS split,
       CASE split_part(path, '/', 2) WHEN 'pos' THEN 1 ELSE 0 END AS label, text
FROM reviews WHERE split_part(path, '/', 2) IN ('pos', 'neg')
"""


def corpus_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Files, lines and non-blank lines per split and label."""
    return C.corpus_manifest(_reviews(spark, root))


def ingest_review_files(spark: SparkSession, root: str) -> DataFrame:
    """Every line of the review files in a folder tree that is held as a table, one line one document."""
    return C.review_lines(read_table(spark, root, "review_files"))


def corpus_file_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Non-empty review files per split and label."""
    files = read_table(spark, root, "review_files").withColumn("length", F.octet_length("content"))
    return C.file_manifest(files).groupBy("split", "label").agg(F.count(F.lit(1)).alias("n_files"))


REVIEW_FILES_SQL = r"""
SELECT path, content, split_part(path, '/', 1) AS split, (split_part(path, '/', 2) = 'pos')::INTEGER AS label FROM review_files
WHERE len(string_split(path, '/')) = 3 AND split_part(path, '/', 1) IN ('train', 'test') AND split_part(path, '/', 2) IN ('pos', 'neg')
  AND path LIKE '%.txt' AND left(split_part(path, '/', 3), 1) NOT IN ('.', '_')
"""

INGEST_REVIEW_FILES_SQL = f"""
WITH plain AS (SELECT path, split, label, replace(replace(ltrim(left(content, 1), chr(65279)) || substr(content, 2), chr(13) || chr(10), chr(10)), chr(13), chr(10)) AS body
               FROM ({REVIEW_FILES_SQL})),
lines AS (SELECT *, string_split(CASE WHEN right(body, 1) = chr(10) THEN left(body, length(body) - 1) ELSE body END, chr(10)) AS lines
          FROM plain WHERE body <> '')
SELECT path, unnest(range(1, len(lines) + 1))::INTEGER AS line_no, split, label, unnest(lines) AS text FROM lines
"""

CORPUS_FILE_MANIFEST_SQL = f"""
SELECT split, label, count(*)::BIGINT AS n_files FROM ({REVIEW_FILES_SQL}) WHERE content <> '' GROUP BY split, label
"""


def word_count(spark: SparkSession, root: str) -> DataFrame:
    """Words split on single spaces over all review lines, with their counts."""
    return TX.word_count(_reviews(spark, root))


def word_count_lines(spark: SparkSession, lines: list[str]) -> DataFrame:
    """The word count of a small literal list of lines."""
    return TX.word_count(spark.createDataFrame([(s,) for s in lines], "text string"))


def review_tokens_raw(spark: SparkSession, root: str) -> DataFrame:
    """Raw tokens of every review line, one row per token."""
    return TX.token_rows(_reviews(spark, root), "raw")


def review_tokens_folded(spark: SparkSession, root: str) -> DataFrame:
    """Folded tokens of every review line, one row per token."""
    return TX.token_rows(_reviews(spark, root), "folded")


def review_tokens_stop_then_lower(spark: SparkSession, root: str) -> DataFrame:
    """Letter-only, stop-filtered then lower-cased tokens of every line."""
    return TX.token_rows(_reviews(spark, root), "stop_then_lower")


def review_tokens_clean(spark: SparkSession, root: str) -> DataFrame:
    """Letter-only, lower-cased then stop-filtered tokens of every line."""
    return TX.token_rows(_reviews(spark, root), "clean")


def class_term_counts(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences of each folded training term in each class."""
    return TX.class_term_counts(_split(spark, root, "train"), TRAIN_PROFILE)


def class_token_totals(spark: SparkSession, root: str) -> DataFrame:
    """Training tokens per class; a class whose lines are all blank has 0."""
    model = train_count_nb(spark, root)
    return model.class_constants.select("label", "n_tokens")


def vocabulary_size(spark: SparkSession, root: str) -> DataFrame:
    """Distinct folded training terms over both classes."""
    return TX.vocabulary_size(class_term_counts(spark, root))


def corpus_term_counts(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences of each folded training term over both classes."""
    return TX.corpus_term_counts(class_term_counts(spark, root))


def doc_term_counts(spark: SparkSession, root: str) -> DataFrame:
    """Term frequency of each stop_then_lower term in each test line."""
    return TX.term_frequencies(_split(spark, root, "test"), SCORE_PROFILE)


def train_count_nb(spark: SparkSession, root: str) -> NB.CountNBModel:
    """The count-based classifier trained on the training lines.

    Both model tables are written once, since scoring reads them in several
    branches (per-term counts, per-class constants, priors).
    """
    model = NB.fit_count_nb(_split(spark, root, "train"), TRAIN_PROFILE)
    return NB.CountNBModel(materialize(model.term_counts), materialize(model.class_constants))


def nb_class_priors(spark: SparkSession, root: str) -> DataFrame:
    """Share of training lines per class, unsmoothed."""
    return train_count_nb(spark, root).class_constants.select("label", "n_docs", "prior")


def nb_denominators(spark: SparkSession, root: str) -> DataFrame:
    """Per class ``N(c)``, ``V`` and the denominator ``N(c) + V + 1``."""
    return train_count_nb(spark, root).class_constants.select("label", "n_tokens", "n_terms", "denominator")


def nb_unseen_terms(spark: SparkSession, root: str) -> DataFrame:
    """Test-line terms never seen in a class's training lines."""
    return NB.unseen_terms(train_count_nb(spark, root), doc_term_counts(spark, root))


def nb_known_terms(spark: SparkSession, root: str) -> DataFrame:
    """Test-line terms that occur in a class's training lines, with both counts."""
    return NB.seen_terms(train_count_nb(spark, root), doc_term_counts(spark, root))


def nb_telling_terms(spark: SparkSession, root: str) -> DataFrame:
    """The ten training terms that speak most strongly for each class."""
    return NB.telling_terms(train_count_nb(spark, root))


def nb_zero_filled_terms(spark: SparkSession, root: str) -> DataFrame:
    """Test-line terms with their training count per class, 0 when unseen."""
    return NB.zero_filled_terms(train_count_nb(spark, root), doc_term_counts(spark, root))


def nb_term_log_likelihood(spark: SparkSession, root: str) -> DataFrame:
    """Per test line, class and term, the term's log-likelihood contribution."""
    return NB.term_log_likelihood(train_count_nb(spark, root), doc_term_counts(spark, root))


def nb_count_test_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Scores and predicted class of every test line."""
    test = _split(spark, root, "test")
    return NB.predict(train_count_nb(spark, root), test, TX.term_frequencies(test, SCORE_PROFILE))


def nb_document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log-posterior score of every test line under each class."""
    return NB.document_scores(nb_count_test_predictions(spark, root))


def nb_predict_no_prior(spark: SparkSession, root: str) -> DataFrame:
    """Predicted class of every test line by term likelihood alone."""
    test = _split(spark, root, "test")
    return NB.predict(train_count_nb(spark, root), test, TX.term_frequencies(test, SCORE_PROFILE),
                      use_prior=False)


def nb_count_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Test accuracy of the count-based classifier, unrounded."""
    return NB.accuracy(nb_count_test_predictions(spark, root))


# TF-IDF and count features with one feature per training term.

def nb_smoothing_choice(spark: SparkSession, root: str) -> DataFrame:
    """Right predictions of held-out training lines under each smoothing, and the chosen one's accuracy on test lines."""
    return smoothing_choice(_split(spark, root, "train"), _split(spark, root, "test"))


def term_idf_weights(spark: SparkSession, root: str) -> DataFrame:
    """Document frequency and idf of every raw training term."""
    return MN.idf_weights(_split(spark, root, "train"), "raw")


def idf_per_split_and_class(spark: SparkSession, root: str) -> DataFrame:
    """Document frequency and idf of raw terms, fitted on each split and class by itself."""
    return MN.idf_weights(_reviews(spark, root), "raw", group=("split", "label"))


def review_tfidf(spark: SparkSession, root: str) -> DataFrame:
    """TF-IDF of training-vocabulary terms in every review line."""
    return MN.tfidf(_reviews(spark, root), term_idf_weights(spark, root), "raw")


def _tfidf_model(spark: SparkSession, root: str) -> tuple[MN.VocabNBModel, DataFrame]:
    idf = materialize(term_idf_weights(spark, root))
    weights = materialize(MN.tfidf(_reviews(spark, root), idf, "raw")
                          .select("doc_id", "term", F.col("tfidf").alias("weight")))
    model = MN.fit_vocab_nb(_split(spark, root, "train"), weights, idf.select("term"))
    return MN.VocabNBModel(materialize(model.theta)), weights


def ml_nb_tfidf_vocab_model(spark: SparkSession, root: str) -> DataFrame:
    """NB parameters fitted on TF-IDF weights of training lines, one feature per term."""
    return _tfidf_model(spark, root)[0].theta


def ml_nb_tfidf_vocab_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Scores and predictions for test lines from the TF-IDF NB model."""
    model, weights = _tfidf_model(spark, root)
    return MN.predict_vocab_nb(model, _split(spark, root, "test"), weights)


def ml_nb_tfidf_vocab_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Test accuracy of the TF-IDF NB model, to 4 decimals."""
    return NB.accuracy(ml_nb_tfidf_vocab_predictions(spark, root), places=4)


def ml_nb_tf_vocab_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Test accuracy of term-count NB over clean tokens, to 5 decimals."""
    train = _split(spark, root, "train")
    vocab = materialize(TX.term_frequencies(train, "clean").select("term").distinct())
    weights = materialize(MN.count_weights(_reviews(spark, root), vocab, "clean"))
    model = MN.VocabNBModel(materialize(MN.fit_vocab_nb(train, weights, vocab).theta))
    return NB.accuracy(MN.predict_vocab_nb(model, _split(spark, root, "test"), weights), places=5)


# Hashed features with pyspark.ml pipelines.

def review_hashed_tf(spark: SparkSession, root: str, profile: str = "raw") -> DataFrame:
    """Every review line as a sparse vector of term counts over 2^20 hashed buckets."""
    docs = MN.with_tokens(_reviews(spark, root), profile)
    tf = MN.HashingTF(inputCol="tokens", outputCol="features", numFeatures=MN.HASH_BUCKETS).transform(docs)
    return tf.select("doc_id", "split", "label", F.size("tokens").alias("n_tokens"), "features")


def _hashed_accuracy(spark: SparkSession, root: str, profile: str, use_idf: bool, places: int,
                     unit: str = "document") -> DataFrame:
    train = MN.with_tokens(_split(spark, root, "train"), profile, unit)
    test = MN.with_tokens(_split(spark, root, "test"), profile, unit)
    model = MN.fit_hashed_nb(train, use_idf)
    return NB.accuracy(MN.hashed_predictions(model, test), places=places)


def nb_hashed_tf_accuracy(spark: SparkSession, root: str, unit: str = "document") -> DataFrame:
    """Accuracy of NB over 2^20 hashed counts of clean tokens, to 5 decimals."""
    return _hashed_accuracy(spark, root, "clean", use_idf=False, places=5, unit=unit)


def nb_tfidf_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy of NB over hashed TF-IDF of raw tokens (idf fitted on training lines), to 4 decimals."""
    return _hashed_accuracy(spark, root, "raw", use_idf=True, places=4)


# SQL statements (DuckDB dialect) of what the review jobs return.  The token expressions
# below restate the four tokenizer profiles over a column named ``text``.

_STOP_LIST_SQL = "[" + ", ".join(f"'{w}'" for w in STOP_WORDS) + "]"
_ASCII_WS = r"\t\n\x0B\f\r "
_UNICODE_WS = _ASCII_WS + r"\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
RAW_TOKENS_SQL = f"regexp_extract_all(text, '[^{_ASCII_WS}]+')"
FOLDED_TOKENS_SQL = f"regexp_extract_all(lower(translate(text, ',.-', '   ')), '[^{_UNICODE_WS}]+')"
STOP_THEN_LOWER_TOKENS_SQL = (
    "list_transform(list_filter(regexp_extract_all(text, '[A-Za-z]+'), "
    f"lambda x: length(x) >= 3 AND NOT list_contains({_STOP_LIST_SQL}, x)), lambda x: lower(x))")
CLEAN_TOKENS_SQL = (
    "list_filter(regexp_extract_all(lower(regexp_replace(text, '[^A-Za-z]+', ' ', 'g')), '[a-z]+'), "
    f"lambda x: length(x) >= 3 AND NOT list_contains({_STOP_LIST_SQL}, x))")


def _token_rows_sql(tokens_sql: str) -> str:
    return f"""
SELECT doc_id, pos::INTEGER AS pos, token FROM (
  SELECT doc_id, unnest(range(0, len(t))) AS pos, unnest(t) AS token
  FROM (SELECT doc_id, {tokens_sql} AS t FROM reviews))
"""


REVIEW_TOKENS_RAW_SQL = _token_rows_sql(RAW_TOKENS_SQL)
REVIEW_TOKENS_FOLDED_SQL = _token_rows_sql(FOLDED_TOKENS_SQL)
REVIEW_TOKENS_STOP_THEN_LOWER_SQL = _token_rows_sql(STOP_THEN_LOWER_TOKENS_SQL)
REVIEW_TOKENS_CLEAN_SQL = _token_rows_sql(CLEAN_TOKENS_SQL)

WORD_COUNT_SQL = """
SELECT word, count(*)::BIGINT AS n FROM (SELECT unnest(string_split(text, ' ')) AS word FROM reviews)
GROUP BY word
"""

CORPUS_MANIFEST_SQL = f"""
SELECT split, label, count(DISTINCT path)::BIGINT AS n_files, count(*)::BIGINT AS n_lines,
       count(*) FILTER (WHERE regexp_matches(text, '[^{_UNICODE_WS}]'))::BIGINT AS n_nonblank
FROM reviews GROUP BY split, label
"""

_CLASS_TERMS_SQL = f"""
SELECT label, term, count(*)::BIGINT AS n
FROM (SELECT label, unnest({FOLDED_TOKENS_SQL}) AS term FROM reviews WHERE split = 'train')
GROUP BY label, term
"""
CLASS_TERM_COUNTS_SQL = _CLASS_TERMS_SQL
CLASS_TOKEN_TOTALS_SQL = f"""
SELECT l.label, coalesce(sum(c.n), 0)::BIGINT AS n_tokens
FROM (SELECT DISTINCT label FROM reviews WHERE split = 'train') l
LEFT JOIN ({_CLASS_TERMS_SQL}) c USING (label) GROUP BY l.label
"""
VOCABULARY_SIZE_SQL = f"SELECT count(DISTINCT term)::BIGINT AS n_terms FROM ({_CLASS_TERMS_SQL})"
CORPUS_TERM_COUNTS_SQL = f"SELECT term, sum(n)::BIGINT AS n FROM ({_CLASS_TERMS_SQL}) GROUP BY term"
DOC_TERM_COUNTS_SQL = f"""
SELECT doc_id, term, count(*)::BIGINT AS tf
FROM (SELECT doc_id, unnest({STOP_THEN_LOWER_TOKENS_SQL}) AS term FROM reviews WHERE split = 'test')
GROUP BY doc_id, term
"""

_NB_WITH = f"""
WITH ct AS ({_CLASS_TERMS_SQL}),
docs AS (SELECT label, count(*) AS nd FROM reviews WHERE split = 'train' GROUP BY label),
consts AS (
  SELECT d.label, d.nd::BIGINT AS n_docs, d.nd / sum(d.nd) OVER () AS prior,
         coalesce(t.ntok, 0)::BIGINT AS n_tokens, v.v::BIGINT AS n_terms,
         (coalesce(t.ntok, 0) + v.v + 1)::BIGINT AS denominator
  FROM docs d LEFT JOIN (SELECT label, sum(n) AS ntok FROM ct GROUP BY label) t USING (label),
       (SELECT count(DISTINCT term) AS v FROM ct) v),
dt AS ({DOC_TERM_COUNTS_SQL}),
cls AS (SELECT * FROM (VALUES (0), (1)) c(label)),
zf AS (SELECT dt.doc_id, cls.label, dt.term, dt.tf, coalesce(ct.n, 0)::BIGINT AS n
       FROM dt CROSS JOIN cls LEFT JOIN ct ON ct.label = cls.label AND ct.term = dt.term),
ll AS (SELECT zf.*, zf.tf * ln((1 + zf.n) / c.denominator) AS loglik FROM zf JOIN consts c USING (label)),
lk AS (SELECT t.doc_id, t.label AS true_label, cls.label, coalesce(sum(ll.loglik), 0.0) AS lk_sum
       FROM (SELECT * FROM reviews WHERE split = 'test') t CROSS JOIN cls
       LEFT JOIN ll ON ll.doc_id = t.doc_id AND ll.label = cls.label
       GROUP BY t.doc_id, t.label, cls.label),
sc AS (SELECT lk.*, lk.lk_sum + ln(c.prior) AS score FROM lk JOIN consts c USING (label)),
pr AS (SELECT doc_id, any_value(true_label) AS label,
              max(score) FILTER (WHERE label = 0) AS score_0, max(score) FILTER (WHERE label = 1) AS score_1,
              max(lk_sum) FILTER (WHERE label = 0) AS like_0, max(lk_sum) FILTER (WHERE label = 1) AS like_1
       FROM sc GROUP BY doc_id)
"""
NB_CLASS_PRIORS_SQL = _NB_WITH + "SELECT label, n_docs, prior FROM consts"
NB_DENOMINATORS_SQL = _NB_WITH + "SELECT label, n_tokens, n_terms, denominator FROM consts"
NB_UNSEEN_TERMS_SQL = _NB_WITH + "SELECT doc_id, label, term, tf FROM zf WHERE n = 0"
NB_KNOWN_TERMS_SQL = _NB_WITH + "SELECT doc_id, label, term, tf, n FROM zf WHERE n > 0"
NB_TELLING_TERMS_SQL = _NB_WITH + """
SELECT label, row_number() OVER (PARTITION BY label ORDER BY (1 + n_own) / (1 + n_other) DESC, term)::INT AS rank, term, n_own, n_other,
       ln((1 + n_own) / own.denominator) - ln((1 + n_other) / other.denominator) AS weight
FROM (SELECT cls.label, term, coalesce(sum(n) FILTER (WHERE ct.label = cls.label), 0)::BIGINT AS n_own,
             coalesce(sum(n) FILTER (WHERE ct.label <> cls.label), 0)::BIGINT AS n_other
      FROM ct CROSS JOIN cls GROUP BY cls.label, term)
JOIN consts own USING (label) JOIN consts other ON other.label = 1 - own.label
QUALIFY rank <= 10"""
NB_ZERO_FILLED_TERMS_SQL = _NB_WITH + "SELECT doc_id, label, term, tf, n FROM zf"
NB_TERM_LOG_LIKELIHOOD_SQL = _NB_WITH + "SELECT doc_id, label, term, tf, loglik FROM ll"
NB_DOCUMENT_SCORES_SQL = _NB_WITH + "SELECT doc_id, label, score FROM sc"
NB_COUNT_TEST_PREDICTIONS_SQL = _NB_WITH + """
SELECT doc_id, label, score_0, score_1, CASE WHEN score_1 >= score_0 THEN 1 ELSE 0 END AS prediction FROM pr"""
NB_PREDICT_NO_PRIOR_SQL = _NB_WITH + """
SELECT doc_id, like_0, like_1, CASE WHEN like_1 >= like_0 THEN 1 ELSE 0 END AS prediction FROM pr"""
NB_COUNT_ACCURACY_SQL = _NB_WITH + """
SELECT count(*)::BIGINT AS n_test, count(*) FILTER (WHERE (score_1 >= score_0) = (label = 1))::BIGINT AS n_correct,
       count(*) FILTER (WHERE (score_1 >= score_0) = (label = 1)) / count(*) AS accuracy FROM pr"""


def _vocab_nb_sql(tokens_sql: str, use_idf: bool, places: int) -> str:
    weight = "tf * idf" if use_idf else "tf::DOUBLE"
    return f"""
WITH tf AS (SELECT doc_id, split, label, term, count(*) AS tf
            FROM (SELECT doc_id, split, label, unnest({tokens_sql}) AS term FROM reviews)
            GROUP BY doc_id, split, label, term),
m AS (SELECT count(*) AS m FROM reviews WHERE split = 'train'),
voc AS (SELECT term, count(*) AS df FROM tf WHERE split = 'train' GROUP BY term),
idf AS (SELECT term, df, ln((m.m + 1) / (df + 1)) AS idf FROM voc, m),
w AS (SELECT tf.doc_id, tf.split, tf.label, tf.term, {weight} AS x FROM tf JOIN idf USING (term)),
cls AS (SELECT * FROM (VALUES (0), (1)) c(label)),
sct AS (SELECT label, term, sum(x) AS s FROM w WHERE split = 'train' GROUP BY label, term),
sc AS (SELECT cls.label, coalesce(sum(sct.s), 0) AS s FROM cls LEFT JOIN sct USING (label) GROUP BY cls.label),
d AS (SELECT count(*) AS d FROM idf),
mc AS (SELECT cls.label, count(r.doc_id) AS mc FROM cls LEFT JOIN reviews r ON r.label = cls.label
       AND r.split = 'train' GROUP BY cls.label),
theta AS (SELECT cls.label, idf.term, ln((coalesce(sct.s, 0) + 1) / (sc.s + d.d)) AS theta,
                 ln((mc.mc + 1) / (m.m + 2)) AS logprior
          FROM idf CROSS JOIN cls JOIN sc ON sc.label = cls.label JOIN mc ON mc.label = cls.label
          CROSS JOIN d CROSS JOIN m LEFT JOIN sct ON sct.label = cls.label AND sct.term = idf.term),
lp AS (SELECT label, any_value(logprior) AS logprior FROM theta GROUP BY label),
ds AS (SELECT t.doc_id, t.label AS true_label, cls.label, lp.logprior + coalesce(sum(w.x * th.theta), 0) AS score
       FROM (SELECT * FROM reviews WHERE split = 'test') t CROSS JOIN cls JOIN lp ON lp.label = cls.label
       LEFT JOIN w ON w.doc_id = t.doc_id
       LEFT JOIN theta th ON th.term = w.term AND th.label = cls.label
       GROUP BY t.doc_id, t.label, cls.label, lp.logprior),
pr AS (SELECT doc_id, any_value(true_label) AS label,
              max(score) FILTER (WHERE label = 0) AS score_0, max(score) FILTER (WHERE label = 1) AS score_1
       FROM ds GROUP BY doc_id),
acc AS (SELECT count(*)::BIGINT AS n_test,
               count(*) FILTER (WHERE (score_1 > score_0) = (label = 1))::BIGINT AS n_correct FROM pr)
"""


TERM_IDF_WEIGHTS_SQL = _vocab_nb_sql(RAW_TOKENS_SQL, True, 4) + "SELECT term, df::BIGINT AS df, idf FROM idf"
IDF_PER_SPLIT_AND_CLASS_SQL = f"""
SELECT split, label, term, count(*)::BIGINT AS df, ln((any_value(m) + 1) / (count(*) + 1)) AS idf
FROM (SELECT split, label, m, unnest(list_distinct({RAW_TOKENS_SQL})) AS term
      FROM reviews JOIN (SELECT split, label, count(*) AS m FROM reviews GROUP BY split, label) USING (split, label))
GROUP BY split, label, term"""
REVIEW_TFIDF_SQL = _vocab_nb_sql(RAW_TOKENS_SQL, True, 4) + """
SELECT tf.doc_id, tf.term, tf.tf::BIGINT AS tf, tf.tf * idf.idf AS tfidf FROM tf JOIN idf USING (term)"""
ML_NB_TFIDF_VOCAB_MODEL_SQL = _vocab_nb_sql(RAW_TOKENS_SQL, True, 4) + "SELECT label, term, theta, logprior FROM theta"
ML_NB_TFIDF_VOCAB_PREDICTIONS_SQL = _vocab_nb_sql(RAW_TOKENS_SQL, True, 4) + """
SELECT doc_id, label, score_0, score_1, CASE WHEN score_1 > score_0 THEN 1 ELSE 0 END AS prediction FROM pr"""
ML_NB_TFIDF_VOCAB_ACCURACY_SQL = _vocab_nb_sql(RAW_TOKENS_SQL, True, 4) + """
SELECT n_test, n_correct, round(n_correct / n_test, 4) AS accuracy FROM acc"""
ML_NB_TF_VOCAB_ACCURACY_SQL = _vocab_nb_sql(CLEAN_TOKENS_SQL, False, 5) + """
SELECT n_test, n_correct, round(n_correct / n_test, 5) AS accuracy FROM acc"""


def nb_hashed_tf_token_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Hashed-TF NB where every clean token is one example hashed by its characters.

    This is what feeding single words to a term hasher computes: the features
    of an example are the letters of one word, and accuracy is counted per
    token rather than per line.
    """
    return nb_hashed_tf_accuracy(spark, root, unit="token")


def review_logistic_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Class and probability of every test line under a logistic classifier of the training lines' clean tokens."""
    return logistic.classify(_split(spark, root, "train"), _split(spark, root, "test"))
