"""Language identification from post text with Spark ML: hashed word counts, multinomial naive Bayes."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, RegexTokenizer, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Language codes the model learns, as the service writes them (exact, lower case).
LANGUAGES = ("en", "es", "pt", "fr", "ja", "ar", "ru", "tr")


def feature_pipeline(num_features: int = 1 << 14) -> list:
    """Lower-cased letter runs (any script, marks and apostrophes kept), hashed into counts.

    A compact hashed space keeps naive Bayes' smoothing from drowning the
    smaller languages; on held-out posts it beats adding character n-grams.
    """
    return [
        RegexTokenizer(inputCol="text", outputCol="words", pattern=r"[^\p{L}\p{M}']+", minTokenLength=1),
        HashingTF(inputCol="words", outputCol="features", numFeatures=num_features),
    ]


@dataclass
class LanguageModel:
    model: PipelineModel
    labels: list

    def predict(self, rows: DataFrame, keep=("post_id",)) -> DataFrame:
        """``(*keep, predicted)`` for ``rows`` with a ``text`` column."""
        to_code = IndexToString(inputCol="prediction", outputCol="predicted", labels=self.labels)
        return to_code.transform(self.model.transform(rows)).select(*keep, "predicted")

    def accuracy(self, labelled: DataFrame) -> float:
        """Share of ``(post_id, text, lang)`` rows predicted right."""
        scored = self.predict(labelled.withColumnRenamed("lang", "truth"), keep=("truth",))
        return scored.agg(F.avg((F.col("predicted") == F.col("truth")).cast("double"))).first()[0]


def fit(labelled: DataFrame, smoothing: float = 1.0) -> LanguageModel:
    """Train multinomial naive Bayes on ``(text, lang)`` rows (one distributed pass per stage)."""
    indexer = StringIndexer(inputCol="lang", outputCol="label").fit(labelled)
    bayes = NaiveBayes(featuresCol="features", labelCol="label", smoothing=smoothing, modelType="multinomial")
    model = Pipeline(stages=[*feature_pipeline(), bayes]).fit(indexer.transform(labelled.select("text", "lang")))
    return LanguageModel(model, list(indexer.labels))
