"""Predict a series' category from its title, tags and frequency."""

from datetime import UTC, datetime

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import DataFrame, SparkSession

from marketflow.functions.times import timestamp_literal
from marketflow.reporting import log_summary
from marketflow.schemas import STORE_SERIES
from marketflow.sources.warehouse import read_table

TRAIN_BEFORE = datetime(2025, 3, 15, tzinfo=UTC)

# Feature hashing keeps the model size independent of the vocabulary size.
HASH_BUCKETS = 1 << 14
SMOOTHING = 0.05

_TOKENS_SQL = r"""concat(
    regexp_extract_all(lower(upper(title)), r'[\p{L}\p{N}]+', 0),
    transform(coalesce(array_compact(tags), array()), tag -> concat('tag:', tag)),
    array(concat('frequency:', coalesce(frequency, ''))))"""


def classify_series(series: DataFrame, train_before: datetime) -> DataFrame:
    """Fit naive Bayes on labelled series last updated before `train_before`; classify the rest."""
    hashing_tf = HashingTF(
        inputCol="tokens", outputCol="features", numFeatures=HASH_BUCKETS, binary=True
    )
    label_expr = "nullif(lower(trim(category)), '') AS label"
    features = hashing_tf.transform(
        series.selectExpr(
            "ticker", "last_updated_ts", label_expr, f"{_TOKENS_SQL} AS tokens"
        )
    )
    is_training = (
        f"(label IS NOT NULL AND last_updated_ts < {timestamp_literal(train_before)})"
    )
    train_df = features.filter(is_training)
    scoring_df = features.filter(f"{is_training} IS NOT TRUE")
    indexer = StringIndexer(inputCol="label", outputCol="label_no").fit(train_df)
    if not indexer.labels:
        return scoring_df.selectExpr("ticker", "label", "string(NULL) AS predicted")
    model = NaiveBayes(labelCol="label_no", smoothing=SMOOTHING).fit(
        indexer.transform(train_df)
    )
    label_decoder = IndexToString(
        inputCol="prediction", outputCol="predicted", labels=indexer.labels
    )
    return label_decoder.transform(model.transform(scoring_df)).select(
        "ticker", "label", "predicted"
    )


def compute_accuracy(predictions: DataFrame) -> DataFrame:
    """Compute prediction accuracy over the labelled series."""
    return predictions.selectExpr(
        "count(label) AS labelled_series", "avg(int(label = predicted)) AS accuracy"
    )


def predict_series_category(
    spark: SparkSession, data_dir: str, *, train_before: datetime = TRAIN_BEFORE
) -> DataFrame:
    """Return the label and predicted category of each unlabelled or recently updated series."""
    predictions = classify_series(
        read_table(spark, data_dir, STORE_SERIES), train_before
    )
    log_summary("Accuracy on the labelled series", compute_accuracy(predictions))
    return predictions
