"""Mined tags: learned from the documents rather than read from a rule.

* :func:`infer_gender` — users whose gender code is unknown get a predicted gender
  learned from users whose code is known. Features are character n-grams and suffixes
  of the login name (given names carry gender in both pinyin handles and CJK names);
  the gender column itself is never a feature. The model is a naive Bayes classifier on
  hashed features, trained on a hash-chosen 80% of labelled users and scored on the rest.
* :func:`demographic_segments` — k-means over birth year, registration time and the
  coded attributes (one-hot), each user tagged with a segment number.
* :func:`cohort_segments` — k-means over birth year and registration time, numbered from
  the oldest to the youngest segment.

Both run as Spark ML pipelines over the latest document per user, so training and
scoring are distributed and nothing but model coefficients reaches the driver. Both
read their input several times (fit, score, predict); callers should persist it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import (
    HashingTF,
    NGram,
    OneHotEncoder,
    SQLTransformer,
    StandardScaler,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ruletag.functions.dates import date_key, is_well_formed_key

# Share of labelled users held out to measure accuracy.
HOLDOUT_SHARE = 0.2
GUEST_ID = 1


@dataclass
class GenderInference:
    predictions: DataFrame
    holdout_accuracy: float
    holdout_size: int


def clean_name(username: Column) -> Column:
    """Login name lower-cased without digits, spaces and separators ('' when null)."""
    return F.coalesce(F.lower(F.regexp_replace(F.trim(username), r"[0-9\s_.\-]", "")), F.lit(""))


def name_edges(name: Column) -> Column:
    """Suffix (s1..s4) and prefix (p1, p2) tokens of a cleaned name."""
    ends = [F.when(F.length(name) >= k, F.concat(F.lit(f"s{k}:"), F.substring(name, -k, k))) for k in (1, 2, 3, 4)]
    starts = [F.when(F.length(name) >= k, F.concat(F.lit(f"p{k}:"), F.substring(name, 1, k))) for k in (1, 2)]
    return F.array_compact(F.array(*ends, *starts))


def name_token_stages(num_features: int) -> list:
    """ML stages turning (chars, edges) into hashed features: characters, bigrams, trigrams, edges."""
    return [
        NGram(n=2, inputCol="chars", outputCol="_bigrams"),
        NGram(n=3, inputCol="chars", outputCol="_trigrams"),
        SQLTransformer(statement="SELECT *, concat(chars, _bigrams, _trigrams, edges) AS tokens FROM __THIS__"),
        HashingTF(inputCol="tokens", outputCol="features", numFeatures=num_features),
    ]


def _holdout(key: Column) -> Column:
    """True for about HOLDOUT_SHARE of keys, chosen by hash (independent of partitioning)."""
    return F.pmod(F.xxhash64(key, F.lit("holdout")), F.lit(1000)) < F.lit(int(HOLDOUT_SHARE * 1000))


def infer_gender(latest_docs: DataFrame, num_features: int = 1 << 16) -> GenderInference:
    """Predict gender 1 or 2 for users whose latest gender is null, 0 or 3.

    A multinomial naive Bayes model over hashed name tokens: one aggregation pass to
    train, so training cost grows linearly with labelled users.
    """
    name = clean_name(F.col("username"))
    users = latest_docs.where(F.col("id") != GUEST_ID).select(
        F.col("id").alias("userId"),
        "gender",
        F.split(name, "").alias("chars"),
        name_edges(name).alias("edges"),
    )
    labelled = users.where(F.col("gender").isin(1, 2)).withColumn(
        "label", (F.col("gender") == 2).cast("double")
    )
    unknown = users.where(F.col("gender").isNull() | F.col("gender").isin(0, 3))
    pipeline = Pipeline(stages=[*name_token_stages(num_features), NaiveBayes(smoothing=0.5)])
    train = labelled.where(~_holdout(F.col("userId")))
    test = labelled.where(_holdout(F.col("userId")))
    model = pipeline.fit(train)
    scored = model.transform(test).agg(
        F.count(F.lit(1)).alias("n"), F.sum((F.col("prediction") == F.col("label")).cast("int")).alias("ok")
    ).first()
    n = int(scored["n"] or 0)
    accuracy = float(scored["ok"] or 0) / n if n else float("nan")
    probs = vector_to_array(F.col("probability"))
    predictions = model.transform(unknown).select(
        "userId",
        (F.col("prediction").cast("int") + F.lit(1)).alias("predicted_gender"),
        F.array_max(probs).alias("confidence"),
    )
    return GenderInference(predictions, accuracy, n)


CODE_COLUMNS = ("job", "marriage", "politicalFace", "nationality", "vipLevel")


def demographic_segments(latest_docs: DataFrame, k: int = 8, seed: int = 7) -> DataFrame:
    """(userId, segment): k-means segment of every user from demographic attributes only.

    Unknown birth years take the mean of known ones and are flagged; codes are one-hot
    encoded with null as its own category. Features are standardised before clustering.
    """
    key = date_key(F.col("birthday"))
    year = F.when(is_well_formed_key(key), F.substring(key, 1, 4).cast("double"))
    base = latest_docs.select(
        F.col("id").alias("userId"),
        year.alias("_year"),
        (F.unix_seconds(F.col("registerTime").cast("timestamp")) / F.lit(86400.0 * 365.25)).alias("_reg"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("double").alias(f"_{c}") for c in CODE_COLUMNS],
    )
    mean_year = base.agg(F.avg("_year")).first()[0] or 1980.0
    prepared = base.select(
        "userId",
        F.coalesce(F.col("_year"), F.lit(mean_year)).alias("_year"),
        F.col("_year").isNull().cast("double").alias("_year_unknown"),
        F.coalesce(F.col("_reg"), F.lit(0.0)).alias("_reg"),
        *[F.col(f"_{c}") for c in CODE_COLUMNS],
    )
    onehot = OneHotEncoder(
        inputCols=[f"_{c}" for c in CODE_COLUMNS], outputCols=[f"_{c}_v" for c in CODE_COLUMNS], handleInvalid="keep"
    )
    assemble = VectorAssembler(
        inputCols=["_year", "_year_unknown", "_reg", *[f"_{c}_v" for c in CODE_COLUMNS]], outputCol="_raw"
    )
    scale = StandardScaler(inputCol="_raw", outputCol="features", withMean=False, withStd=True)
    kmeans = KMeans(k=k, seed=seed, maxIter=20, initSteps=2)
    model = Pipeline(stages=[onehot, assemble, scale, kmeans]).fit(prepared)
    return model.transform(prepared).select("userId", F.col("prediction").cast("int").alias("segment"))


def cohort_segments(latest_docs: DataFrame, k: int, seed: int = 7) -> DataFrame:
    """(userId, segment): k-means segment from 1 to ``k``, by rising mean birth year.

    Segments are fitted on users whose birth key is a real date; the others are put at the mean
    year. Both features are scaled to variance 1.
    """
    year = F.year(F.try_to_timestamp(date_key(F.col("birthday")), F.lit("yyyyMMdd"))).cast("double")
    users = latest_docs.select(
        F.col("id").alias("userId"), year.alias("_year"), F.unix_seconds(F.col("registerTime").cast("timestamp")).cast("double").alias("_reg")
    )
    mean = users.agg(F.avg("_year").alias("year"), F.avg("_reg").alias("reg")).first()
    known = F.col("_year").isNotNull()
    users = users.select("userId", "_year", known.alias("_known"), *(F.coalesce(f"_{c}", F.lit(mean[c]), F.lit(0.0)).alias(f"_f_{c}") for c in ("year", "reg")))
    stages = [
        VectorAssembler(inputCols=["_f_year", "_f_reg"], outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="features", withMean=True),
        KMeans(k=k, seed=seed, maxIter=30),
    ]
    found = Pipeline(stages=stages).fit(users.where("_known")).transform(users).select("userId", "_year", "prediction")
    by_year = found.groupBy("prediction").agg(F.avg("_year").alias("_mean"))
    numbers = by_year.select("prediction", F.row_number().over(Window.orderBy("_mean", "prediction")).alias("segment"))
    return found.join(numbers, "prediction").select("userId", "segment")
