"""Product category classification from SKU text."""

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import DataFrame, SparkSession

from tillstar.operators.versions import current_versions
from tillstar.registry import job
from tillstar.sources.inputs import read_input
from tillstar.sources.scratch import checkpoint

WORD_BUCKETS = 2**15

# Items whose ID is a multiple of this are held out of training to measure accuracy.
HOLD_OUT_EVERY = 5


def predict_categories(products: DataFrame) -> DataFrame:
    """Return each current item's stored category and a naive Bayes prediction from its SKU.

    Only alphabetic tokens are used, since model numbers are not predictive of the category.
    """
    items = checkpoint(
        current_versions(products, "item_id", ["sku", "category"]).selectExpr(
            "item_id",
            "category AS known_category",
            f"category != '' AND item_id % {HOLD_OUT_EVERY} = 0 AS held_out",
            r"regexp_extract_all(sku, r'\p{L}+', 0) AS words",
        )
    )
    output_columns = ["item_id", "known_category", "held_out"]
    training = items.filter("known_category != '' AND NOT held_out")
    if training.isEmpty():
        return items.selectExpr(*output_columns, "string(NULL) AS predicted_category")

    stages = [
        StringIndexer(inputCol="known_category", outputCol="label"),
        HashingTF(
            inputCol="words",
            outputCol="features",
            numFeatures=WORD_BUCKETS,
            binary=True,
        ),
        NaiveBayes(smoothing=0.05),
    ]
    indexer, hasher, classifier = Pipeline(stages=stages).fit(training).stages
    label_converter = IndexToString(
        inputCol="prediction", outputCol="predicted_category", labels=indexer.labels
    )
    predictions = label_converter.transform(
        classifier.transform(hasher.transform(items))
    )
    return predictions.select(*output_columns, "predicted_category")


@job
def category_from_sku(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier on SKU text to suggest categories for uncategorised items."""
    return predict_categories(read_input(spark, data_dir, "stored_products"))
