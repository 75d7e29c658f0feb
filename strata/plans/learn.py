"""Text classifiers trained with Spark ML: good reviews from review text, and personal
attacks from comment text with crowd labels.

Both start from the word tokenizer of the text analyses. Reviews use hashed words
and a multinomial naive Bayes model; comments, with far fewer and imbalanced examples, use hashed words and
word pairs, IDF weighting and a class-balanced logistic regression. Training and scoring
are distributed Spark jobs; the fitted pipeline is stored for later scoring.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.feature import IDF, HashingTF, NGram, RegexTokenizer, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.text import WORD_TOKEN
from strata.operators.lineage import StoredTable
from strata.plans.comments import clean_comments, current_comments, flatten_comment_pages
from strata.plans.labels import assignments
from strata.plans.reviews import unique_reviews
from strata.session import input_key, job_dir
from strata.sources.sinks import sink_csv
from strata.sources.tables import read_table


def text_pipeline(num_features: int = 1 << 18, reg: float = 0.02, weight_col: str | None = None) -> Pipeline:
    """Tokens and adjacent pairs hashed into one sparse vector, IDF-weighted, then a
    logistic regression on ``label``."""
    stages = [
        RegexTokenizer(inputCol="text", outputCol="tokens", pattern=WORD_TOKEN, gaps=False, toLowercase=True),
        NGram(n=2, inputCol="tokens", outputCol="pairs"),
        SQLTransformer(statement="SELECT *, concat(tokens, pairs) AS terms FROM __THIS__"),
        HashingTF(inputCol="terms", outputCol="tf", numFeatures=num_features),
        IDF(inputCol="tf", outputCol="features", minDocFreq=2),
    ]
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=reg, maxIter=100)
    if weight_col:
        lr = lr.setWeightCol(weight_col)
    return Pipeline(stages=stages + [lr])


def hashed_bayes_pipeline(num_features: int = 1 << 20, smoothing: float = 0.01) -> Pipeline:
    """Counts of hashed words, then multinomial naive Bayes on ``label``.

    ``smoothing`` is added to every feature of a class, unused ones too, so with this many it
    has to be small: 1 would outweigh the words themselves and favour the larger class.
    """
    return Pipeline(stages=[
        RegexTokenizer(inputCol="text", outputCol="tokens", pattern=WORD_TOKEN, gaps=False, toLowercase=True),
        HashingTF(inputCol="tokens", outputCol="features", numFeatures=num_features),
        NaiveBayes(featuresCol="features", labelCol="label", modelType="multinomial", smoothing=smoothing),
    ])


def _score(model: PipelineModel, test: DataFrame, key: str) -> DataFrame:
    scored = model.transform(test)
    return scored.select(
        key,
        F.col("label").cast("int").alias("label"),
        F.col("prediction").cast("int").alias("prediction"),
        vector_to_array("probability")[1].alias("probability"),
    )


def _balanced(train: DataFrame) -> DataFrame:
    """Add ``weight`` so that both classes weigh the same in training."""
    counts = train.groupBy("label").agg(F.count("*").alias("_n"))
    total = train.agg(F.count("*").alias("_t"))
    w = counts.crossJoin(total).select("label", (F.col("_t") / (2.0 * F.col("_n"))).alias("weight"))
    return train.join(F.broadcast(w), "label")


# --- reviews ------------------------------------------------------------------------------

def review_examples(reviews: DataFrame) -> DataFrame:
    """``review_id, text, label, is_test``: rated reviews (1-5) with non-empty text; label 1
    for 4 stars or more; test reviews are those whose id ends in A-F."""
    r = unique_reviews(reviews.select("review_id", "stars", "text"))
    r = r.where(F.col("stars").between(1, 5) & F.col("text").isNotNull() & (F.length("text") > 0))
    return r.select(
        "review_id", "text",
        (F.col("stars") >= 4).cast("double").alias("label"),
        F.col("review_id").rlike("[A-F]$").alias("is_test"),
    )


def review_star_classifier(reviews: DataFrame, model_path: str | None = None) -> DataFrame:
    """Train on non-test reviews, store the model, score the test reviews:
    ``review_id, label, prediction, probability``."""
    ex = StoredTable(review_examples(reviews)).rows
    train = ex.where(~F.col("is_test"))
    model = hashed_bayes_pipeline().fit(train)
    if model_path:
        model.write().overwrite().save(model_path)
    return _score(model, ex.where("is_test"), "review_id")


def run_review_star_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    reviews = read_table(spark, tables_dir, "reviews")
    return review_star_classifier(reviews, job_dir(spark, "review_star_classifier", input_key(tables_dir), "model"))


# --- comments ------------------------------------------------------------------------------

def attack_labels(judgments: DataFrame) -> DataFrame:
    """Per comment with at least one usable (voting) assignment: label 1 when more than
    half of its usable assignments include an attack code (1-4)."""
    a = assignments(judgments).where(F.size("codes") > 0)
    attack = F.exists("codes", lambda c: c.between(1, 4))
    return a.groupBy("comment_id").agg(
        (F.count_if(attack) * 2 > F.count("*")).cast("double").alias("label")
    )


def attack_examples(judgments: DataFrame, pages: DataFrame) -> DataFrame:
    """``comment_id, text, label, is_test``: labelled comments with their current message;
    test comments are those whose id ends in 0 or 1."""
    occ, _ = flatten_comment_pages(pages)
    text = current_comments(occ).select("comment_id", F.col("message").alias("text")).where(F.col("text").isNotNull())
    ex = attack_labels(judgments).join(text, "comment_id")
    return ex.withColumn("is_test", F.col("comment_id").rlike("[01]$"))


def attack_comment_classifier(judgments: DataFrame, pages: DataFrame, model_path: str | None = None) -> DataFrame:
    """Train on non-test comments (class-balanced), store the model, score the test ones:
    ``comment_id, label, prediction, probability``."""
    ex = StoredTable(attack_examples(judgments, pages)).rows
    train = ex.where(~F.col("is_test"))
    model = text_pipeline(num_features=1 << 16, reg=0.05, weight_col="weight").fit(_balanced(train))
    if model_path:
        model.write().overwrite().save(model_path)
    return _score(model, ex.where("is_test"), "comment_id")


def run_attack_comment_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    return attack_comment_classifier(
        read_table(spark, tables_dir, "judgments"), read_table(spark, tables_dir, "comment_pages"),
        job_dir(spark, "attack_comment_classifier", input_key(tables_dir), "model"),
    )


def comment_attack_scores(posts: DataFrame, pages: DataFrame, judgments: DataFrame, model_path: str | None = None) -> DataFrame:
    """Attack probability of every clean comment, whatever the date of its post: ``pagename,
    post_id, comment_id, label, probability, attack``.

    The model reads cleaned texts only. It learns from labelled comments whose id doesn't end in 0
    or 1; the other labelled ones stay aside to judge it by. ``label`` is null without crowd votes.
    """
    comments = clean_comments(posts, pages, since=None, until=None).withColumnRenamed("comment", "text")
    labelled = StoredTable(comments.join(attack_labels(judgments), "comment_id", "left")).rows
    train = labelled.where(F.col("label").isNotNull() & ~F.col("comment_id").rlike("[01]$")).select("text", "label")
    model = text_pipeline(num_features=1 << 16, reg=0.05, weight_col="weight").fit(_balanced(train))
    if model_path:
        model.write().overwrite().save(model_path)
    scored = model.transform(labelled).withColumn("probability", vector_to_array("probability")[1])
    return scored.select("pagename", "post_id", "comment_id", F.col("label").cast("int").alias("label"), "probability",
                         (F.col("probability") >= 0.5).alias("attack"))


def attack_report(scores: DataFrame, posts: DataFrame) -> DataFrame:
    """``pagename, month, comments, attacks, share`` by the calendar month of the post."""
    months = posts.select("post_id", F.trunc("created_time", "month").alias("month"))
    return scores.join(months, "post_id").groupBy("pagename", "month").agg(
        F.count("*").alias("comments"), F.count_if("attack").alias("attacks"),
        F.avg(F.col("attack").cast("double")).alias("share"))


def run_comment_attack_scores(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit and store the model, score all comments and write the monthly report per page."""
    out = out_dir or job_dir(spark, "comment_attack_scores", input_key(tables_dir))
    posts = read_table(spark, tables_dir, "posts")
    scores = StoredTable(comment_attack_scores(
        posts, read_table(spark, tables_dir, "comment_pages"), read_table(spark, tables_dir, "judgments"), f"{out}/model")).rows
    sink_csv(attack_report(scores, posts).orderBy("pagename", "month"), f"{out}/report")
    return scores
