"""Headline sentiment classifier on ten-token id sequences (MLlib).

Each headline is encoded as ten vocabulary ids (pad and unknown included).
The features are the counts of those ids — the mean-pooled bag of the
sequence — and a logistic regression gives p(positive). The model is saved
together with its vocabulary, so scoring needs nothing else.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from inkwell.functions.text import tokens
from inkwell.operators.vocabulary import UNKNOWN_ID, Vocabulary

EPS = 1e-7


def _id_features(size: int) -> CountVectorizerModel:
    return CountVectorizerModel.from_vocabulary(
        [str(i) for i in range(size)], inputCol="_id_text", outputCol="features"
    )


def _with_id_text(df: DataFrame, ids_col: str) -> DataFrame:
    return df.withColumn("_id_text", F.transform(F.col(ids_col), lambda i: i.cast("string")))


@dataclass
class HeadlineModel:
    """Vocabulary plus fitted pipeline (id counts -> logistic regression)."""

    vocabulary: Vocabulary
    pipeline: PipelineModel

    def encode(self, text: Column) -> Column:
        return self.vocabulary.encode(tokens(text))

    def probability(self, df: DataFrame, text_col: str, out: str = "p") -> DataFrame:
        """Add ``out`` = p(positive) for the text column (rows with null text get null)."""
        present = df.where(F.col(text_col).isNotNull())
        encoded = _with_id_text(present.withColumn("_ids", self.encode(F.col(text_col))), "_ids")
        scored = self.pipeline.transform(encoded)
        keep = [c for c in df.columns]
        return scored.select(*keep, vector_to_array("probability")[1].alias(out))

    def save(self, path: str) -> None:
        spark = SparkSession.getActiveSession()
        self.pipeline.write().overwrite().save(f"{path}/pipeline")
        spark.createDataFrame(
            list(zip(self.vocabulary.tokens, self.vocabulary.ids)), "token string, token_id int"
        ).coalesce(1).write.mode("overwrite").parquet(f"{path}/vocabulary")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> HeadlineModel:
        vocab = Vocabulary.from_table(spark.read.parquet(f"{path}/vocabulary"))
        return cls(vocab, PipelineModel.load(f"{path}/pipeline"))


def fit(train: DataFrame, ids_col: str, label_col: str, vocabulary: Vocabulary, max_iter: int = 100, reg: float = 1e-4) -> HeadlineModel:
    """Fit the classifier on encoded rows (``ids_col`` holds ten ids)."""
    lr = LogisticRegression(
        featuresCol="features", labelCol="_y", maxIter=max_iter, regParam=reg, elasticNetParam=0.0
    )
    rows = train.where(F.col(ids_col).isNotNull() & F.col(label_col).isNotNull())
    data = _with_id_text(rows, ids_col).withColumn("_y", F.col(label_col).cast("double"))
    pipeline = Pipeline(stages=[_id_features(max(vocabulary.ids, default=UNKNOWN_ID) + 1), lr]).fit(data)
    return HeadlineModel(vocabulary, pipeline)


def evaluate(scored: DataFrame, label_col: str, p_col: str = "p", group: str = "split") -> DataFrame:
    """rows, log loss (p clipped to [1e-7, 1 - 1e-7]) and accuracy (p > 0.5 equals label) per group."""
    p = F.least(F.greatest(F.col(p_col), F.lit(EPS)), F.lit(1 - EPS))
    y = F.col(label_col).cast("double")
    loss = -(y * F.log(p) + (1 - y) * F.log(1 - p))
    hit = ((F.col(p_col) > 0.5).cast("int") == F.col(label_col).cast("int")).cast("double")
    return scored.groupBy(group).agg(
        F.count(F.lit(1)).alias("rows"), F.avg(loss).alias("log_loss"), F.avg(hit).alias("accuracy")
    )


def token_effects(model: HeadlineModel) -> DataFrame:
    """token and effect: p(positive) of a headline of that word alone, less that of an empty headline."""
    spark = SparkSession.getActiveSession()
    words = spark.createDataFrame([(token,) for token in ["", *model.vocabulary.tokens]], "token string")
    scored = model.probability(words, "token")
    empty = scored.where("token = ''").first().p
    return scored.where("token <> ''").select("token", (F.col("p") - F.lit(empty)).alias("effect"))
