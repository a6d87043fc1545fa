"""Sentiment training job: weak labels -> balanced sample -> split -> vocabulary -> classifier -> scores."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkwell.functions.text import tokens
from inkwell.operators import model as mdl
from inkwell.operators.lexicon import distinct_lines, label_corpus, score_corpus, weak_label, with_lexicon_score
from inkwell.operators import sampling
from inkwell.operators import vocabulary as vocab_ops
from inkwell.operators.sampling import TRAIN, VALIDATION, balanced_sample
from inkwell.operators.vocabulary import Vocabulary
from inkwell.operators.articles import first_seen_articles
from inkwell.session import checkpoint_root, scratch_dir
from inkwell.sources import search_pages as sp
from inkwell.sources.tables import Tables

PER_CLASS = 100_000
SAMPLE_SEED = 17
SPLIT_SEED = 29
SCORE_DECIMALS = 5
TEXT_FIELDS = ["headline", "abstract", "lead_paragraph"]


def labelled_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Lexicon score and weak label of every distinct corpus line."""
    t = Tables(spark, folder)
    return label_corpus(t.headline_corpus, t.lexicon)


def lexicon_score_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Lexicon score of every distinct corpus line."""
    t = Tables(spark, folder)
    return score_corpus(t.headline_corpus, t.lexicon)


def weak_label_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Lexicon score and weak label (-1 missing, 1 positive, 0 otherwise) per distinct line."""
    return labelled_corpus(spark, folder)


def sentiment_by_outlet_year(spark: SparkSession, folder: str) -> DataFrame:
    """Share of positive headlines per corpus outlet and publication year; lines without either keep a null there.

    Headlines without text count as headlines but not for the share; neutral ones count as not positive.
    """
    t = Tables(spark, folder)
    lines = t.headline_corpus.select("line_no", "publish_day", "outlet", "headline_text").distinct()
    label = weak_label(F.col("lexicon_score"))
    return (
        with_lexicon_score(lines, t.lexicon).select("outlet", F.expr("publish_day div 10000").cast("int").alias("publication_year"), label.alias("label"))
        .groupBy("outlet", "publication_year")
        .agg(
            F.count(F.lit(1)).alias("headlines"),
            F.count_if(F.col("label") >= 0).alias("labelled_headlines"),
            F.avg(F.when(F.col("label") >= 0, F.col("label"))).alias("positive_share"),
        )
    )


def training_sample(labelled: DataFrame, n: int = PER_CLASS, seed: int = SAMPLE_SEED) -> DataFrame:
    """Up to n lines of label 0 and of label 1, uniformly at random (label -1 left out).

    The labelled lines are stored first: sampling reads their labels for the
    class sizes and the lines again for the candidates, and labelling is the costly step.
    """
    spark = labelled.sparkSession
    path = scratch_dir(spark, "labelled")
    labelled.where(F.col("label").isin(0, 1)).write.parquet(path)
    return balanced_sample(spark.read.parquet(path), "label", "line_no", n, seed)


# CSV options that round-trip text exactly: '' stays '' (nulls are written as \N) and
# surrounding white space is kept.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "nullValue": "\\N",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_training_csv(sample: DataFrame, path: str) -> None:
    """Header CSV of the training set."""
    sample.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_training_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a training set written by ``write_training_csv``."""
    schema = "line_no bigint, headline_text string, lexicon_score double, label int"
    return spark.read.schema(schema).options(**CSV_OPTIONS).option("multiLine", True).csv(path)


def build_training_set(spark: SparkSession, folder: str) -> DataFrame:
    """Class-balanced random sample of labelled lines, written as a header CSV and read back."""
    sample = training_sample(labelled_corpus(spark, folder))
    path = scratch_dir(spark, "training-set")
    write_training_csv(sample.select("line_no", "headline_text", "lexicon_score", "label"), path)
    return read_training_csv(spark, path)


def label_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Lines per weak label in the corpus, and per class in the balanced sample.

    The sample holds PER_CLASS lines of each class, or all of a smaller one, so it needn't be drawn to be counted.
    """
    counts = labelled_corpus(spark, folder).groupBy("label").agg(F.count(F.lit(1)).alias("n"))
    corpus = F.struct(F.lit("corpus").alias("stage"), F.col("n").alias("rows"))
    balanced = F.struct(F.lit("balanced").alias("stage"), F.least("n", F.lit(PER_CLASS)).alias("rows"))
    stages = F.when(F.col("label").isin(0, 1), F.array(corpus, balanced)).otherwise(F.array(corpus))
    return counts.select(F.col("label").cast("int").alias("label"), F.inline(stages)).select("stage", "label", "rows")


def splits_of(sample: DataFrame, seed: int = SPLIT_SEED) -> DataFrame:
    """The sample with its train / validation / test split."""
    return sampling.stratified_split(sample, "label", "line_no", seed)


def stratified_split(spark: SparkSession, folder: str) -> DataFrame:
    """Train / validation / test membership of every line of the balanced sample."""
    sample = training_sample(labelled_corpus(spark, folder))
    return splits_of(sample).select("line_no", F.col("label").cast("int").alias("label"), "split")


def split_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per split and label, per split, and in all."""
    sample = training_sample(labelled_corpus(spark, folder))
    return sampling.split_counts(splits_of(sample).select("label", "split")).select(
        "split", F.col("label").cast("int").alias("label"), "rows"
    )


def tokenize_headlines(spark: SparkSession, folder: str) -> DataFrame:
    """Lower-case tokens without punctuation of every distinct corpus line."""
    lines = distinct_lines(Tables(spark, folder).headline_corpus)
    return lines.select("line_no", tokens(F.col("headline_text")).alias("tokens"))


def build_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """The 5,000-entry vocabulary (pad, unknown, then most frequent tokens) of the corpus."""
    return vocab_ops.build_vocabulary(tokenize_headlines(spark, folder))


def encode_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Ten vocabulary ids per distinct corpus line, cut or padded."""
    toks = tokenize_headlines(spark, folder)
    vocab = Vocabulary.from_table(vocab_ops.build_vocabulary(toks))
    return toks.select("line_no", vocab.encode(F.col("tokens")).alias("ids"))


@dataclass
class Trained:
    model: mdl.HeadlineModel
    splits: DataFrame
    quality: DataFrame


def train(sample: DataFrame, seed: int = SPLIT_SEED) -> Trained:
    """Split the sample, fit the vocabulary on train + validation, fit on train, evaluate every split."""
    spark = sample.sparkSession
    splits = splits_of(sample, seed).withColumn("tokens", tokens(F.col("headline_text")))
    checkpoint_root(spark)
    splits = splits.checkpoint(eager=True)
    vocab = Vocabulary.from_table(vocab_ops.build_vocabulary(splits.where(F.col("split").isin(TRAIN, VALIDATION))))
    encoded = splits.withColumn("ids", vocab.encode(F.col("tokens")))
    model = mdl.fit(encoded.where(F.col("split") == TRAIN), "ids", "label", vocab)
    scored = model.probability(encoded, "headline_text")
    quality = mdl.evaluate(scored, "label")
    order = F.when(F.col("split") == TRAIN, 0).when(F.col("split") == VALIDATION, 1).otherwise(2)
    return Trained(model, splits, quality.orderBy(order))


def trained_model(spark: SparkSession, folder: str) -> Trained:
    """Train the classifier on the balanced sample of the corpus in ``folder``."""
    checkpoint_root(spark)
    return train(training_sample(labelled_corpus(spark, folder)))


def train_headline_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the classifier, save it with its vocabulary, report rows / log loss / accuracy per split."""
    trained = trained_model(spark, folder)
    trained.model.save(scratch_dir(spark, "headline-model"))
    return trained.quality


def evaluate_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Log loss and accuracy of a trained classifier on each split's labelled rows."""
    trained = trained_model(spark, folder)
    scored = trained.model.probability(trained.splits, "headline_text")
    return mdl.evaluate(scored, "label")


def score_text(model: mdl.HeadlineModel, df: DataFrame, text_col: str, out: str = "score") -> DataFrame:
    """p(positive) of ``text_col`` rounded to five decimals; rows with null text are dropped."""
    scored = model.probability(df, text_col, "_p")
    return scored.withColumn(out, F.round(F.col("_p"), SCORE_DECIMALS)).drop("_p")


def export_scores(scores: DataFrame, path: str) -> None:
    """JSON lines of article_id, headline and the score as text."""
    scores.select("article_id", "headline", F.format_string("%.5f", "score").alias("score")).write.mode(
        "overwrite"
    ).json(path)


def read_exported_scores(spark: SparkSession, path: str) -> DataFrame:
    """article_id, headline and score as ``export_scores`` wrote them."""
    stored = spark.read.schema("article_id string, headline string, score string").json(path)
    return stored.withColumn("score", F.col("score").cast("double"))


def classifier_token_effects(spark: SparkSession, folder: str) -> DataFrame:
    """How far each vocabulary word alone moves the score of a freshly trained and saved classifier."""
    path = scratch_dir(spark, "headline-model")
    trained_model(spark, folder).model.save(path)
    return mdl.token_effects(mdl.HeadlineModel.load(spark, path))


def article_texts(spark: SparkSession, folder: str) -> DataFrame:
    """article_id and the scored text fields of every first-seen article in ``folder``."""
    fields = sp.article_fields("headline", "abstract", "lead_paragraph")
    articles = first_seen_articles(sp.usable_documents(Tables(spark, folder).search_pages, fields, print_keys=False))
    return articles.select("article_id", F.col("a.headline.main").alias("headline"), "a.abstract", "a.lead_paragraph")


def score_headlines(spark: SparkSession, folder: str) -> DataFrame:
    """Score every landed article headline with a freshly trained classifier and export the scores."""
    model = trained_model(spark, folder).model
    scored = score_text(model, article_texts(spark, folder).select("article_id", "headline"), "headline")
    path = scratch_dir(spark, "score-export")
    export_scores(scored, path)
    return read_exported_scores(spark, path)


def score_article_text_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Score headline, abstract and lead paragraph of every article."""
    model = trained_model(spark, folder).model
    texts = article_texts(spark, folder)
    stacked = texts.select(
        "article_id",
        F.explode(F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("text")) for f in TEXT_FIELDS])).alias("t"),
    ).select("article_id", "t.field", "t.text")
    return score_text(model, stacked, "text").select("article_id", "field", "score")
