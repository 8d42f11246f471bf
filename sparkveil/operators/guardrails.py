"""Guardrails: denied topics and toxicity.

Denied topics are a word match: words are maximal runs of letters, compared
ignoring case with the caller's topic list (``arrays_overlap``, no UDF).

Toxicity is a Spark ML model: letter-run tokens hashed into binary
presence features, then an elastic-net logistic regression with balanced
class weights, whose L1 part keeps the few words that carry the signal.
Features are computed once and cached; only the regression is refitted per
fold.  Scores for labelled rows come from k-fold models that never saw them,
so they are honest held-out estimates; other rows are scored by a model
trained on every label.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, RegexTokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"\p{L}+"


def words(text: Column) -> Column:
    """Lower-cased maximal runs of letters."""
    return F.transform(F.regexp_extract_all(text, F.lit(WORD), 0), lambda w: F.lower(w))


def denied(text: Column, topics) -> Column:
    topics = [t.lower() for t in topics]
    if not topics:
        raise ValueError("no deny topics given")
    return F.arrays_overlap(words(text), F.array(*[F.lit(t) for t in topics]))


def validation(*fails: Column) -> Column:
    cond = F.lit(False)
    for f in fails:
        cond = cond | F.coalesce(f, F.lit(False))
    return F.when(cond, F.lit("failed")).otherwise(F.lit("passed"))


FEATURES = 1 << 16


def featurize(df: DataFrame, text_col: str = "_text") -> DataFrame:
    """Add ``_features``: hashed presence of lower-cased letter runs."""
    tok = RegexTokenizer(inputCol=text_col, outputCol="_tokens", pattern=r"\P{L}+", toLowercase=True)
    tf = HashingTF(inputCol="_tokens", outputCol="_features", numFeatures=FEATURES, binary=True)
    return tf.transform(tok.transform(df)).drop("_tokens")


def _estimator() -> LogisticRegression:
    return LogisticRegression(featuresCol="_features", labelCol="_label", weightCol="_weight",
                              probabilityCol="_prob", rawPredictionCol="_raw", predictionCol="_pred",
                              maxIter=20, regParam=0.01, elasticNetParam=0.5)


def _weighted(labelled: DataFrame) -> DataFrame:
    counts = labelled.groupBy("_label").count()
    total = labelled.count()
    w = {r["_label"]: total / (2.0 * r["count"]) for r in counts.collect()}
    expr = F.lit(1.0)
    for label, weight in w.items():
        expr = F.when(F.col("_label") == label, F.lit(weight)).otherwise(expr)
    return labelled.withColumn("_weight", expr)


def _prob() -> Column:
    return vector_to_array(F.col("_prob"))[1]


def toxicity_scores(texts: DataFrame, key_col: str, text_col: str, labels: DataFrame,
                    label_col: str = "toxic", folds: int = 3, seed: int = 7) -> DataFrame:
    """(key, toxic_score, toxic) for every text; NULL text gives NULLs.

    ``labels`` has the key and a 0/1 label.  Labelled rows get out-of-fold
    scores; the fold of a row is a hash of its key, so reruns agree.
    """
    base = texts.select(key_col, F.col(text_col).alias("_text"))
    feats = featurize(base.filter(F.col("_text").isNotNull())).drop("_text")
    lab = (feats.join(labels.select(key_col, F.col(label_col).cast("double").alias("_label")), key_col)
           .filter(F.col("_label").isNotNull())
           .withColumn("_fold", F.pmod(F.xxhash64(F.col(key_col), F.lit(seed)), F.lit(folds))))
    lab = _weighted(lab).persist()
    parts = []
    for k in range(folds):
        model = _estimator().fit(lab.filter(F.col("_fold") != k))
        parts.append(model.transform(lab.filter(F.col("_fold") == k)).select(key_col, _prob().alias("toxic_score")))
    held_out = parts[0]
    for p in parts[1:]:
        held_out = held_out.unionByName(p)
    full = _estimator().fit(lab)
    others = feats.join(lab.select(key_col), key_col, "left_anti")
    scores = held_out.unionByName(full.transform(others).select(key_col, _prob().alias("toxic_score")))
    out = base.select(key_col).join(scores, key_col, "left")
    return out.withColumn("toxic", F.col("toxic_score") >= 0.5)


def fit_toxicity(texts: DataFrame, key_col: str, text_col: str, labels: DataFrame,
                 label_col: str = "toxic"):
    """A toxicity model trained on every labelled text."""
    feats = featurize(texts.select(key_col, F.col(text_col).alias("_text")).filter(F.col("_text").isNotNull()))
    lab = (feats.join(labels.select(key_col, F.col(label_col).cast("double").alias("_label")), key_col)
           .filter(F.col("_label").isNotNull()))
    return _estimator().fit(_weighted(lab))


def apply_toxicity(model, df: DataFrame, text_col: str) -> DataFrame:
    """Add ``toxic_score`` and ``toxic`` with a fitted model."""
    scored = model.transform(featurize(df.withColumn("_text", F.col(text_col))))
    s = _prob()
    return scored.select(*df.columns, s.alias("toxic_score"), (s >= 0.5).alias("toxic"))
