"""Transaction-level models: customer segment classification and anomaly detection."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import FeatureHasher, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    ceil,
    coalesce,
    col,
    greatest,
    inline,
    lit,
    log2,
    signum,
    struct,
    try_divide,
    when,
)

from tillstar.frames import collect_distinct_values
from tillstar.operators.joins import broadcast_if_small, lookup_join
from tillstar.plans.versioned import read_current_sales
from tillstar.schema import TEXT
from tillstar.scratch import checkpoint_rows
from tillstar.sources.inputs import Inputs

FIRST_TEST_YEAR = 2024
# The model uses 128 kB per segment.
MAX_SEGMENTS = 1000

# Maps each feature to the column that defines the peer group it is scored against.
PEER_GROUP_KEYS = {
    "price": "product_sku",
    "units": "product_sku",
    "discount": "store_id",
    "category": "store_id",
}
# Weight, in pseudo-counts, of the chain-wide prior used to smooth product and store frequencies.
CHAIN_WEIGHT = 2.0


def _log_bucket(amount: Column, buckets_per_doubling: int) -> Column:
    """Bucket an amount on a logarithmic scale, preserving its sign."""
    amount = amount.cast("double")
    return (signum(amount) * ceil(log2(F.abs(amount) + 1) * buckets_per_doubling)).cast(
        "int"
    )


def _units_bucket() -> Column:
    return _log_bucket(col("units_sold"), 3)


def _discount_bucket() -> Column:
    return ceil(col("discount_applied") * 40)


def predict_segments(
    sales: DataFrame, first_test_year: int = FIRST_TEST_YEAR
) -> DataFrame:
    """Train on the labelled sales before `first_test_year`, and predict the customer segment for all other sales.

    The model is naive Bayes on category, channel, units and discount, trained in one pass on the counts of their
    combinations. Brand and price are largely redundant with category and make the model overconfident and less accurate.
    """
    features = {
        "category": col("category"),
        "channel": col("sales_channel"),
        "units": _units_bucket(),
        "discount": _discount_bucket(),
    }
    is_training_row = coalesce(
        (col("customer_segment") != "") & (col("sale_year") < first_test_year),
        lit(False),
    )
    features_df = sales.withColumns(
        {name: expr.cast(TEXT) for name, expr in features.items()}
    )
    features_df = checkpoint_rows(
        features_df.select(
            "transaction_id",
            "customer_segment",
            *features,
            is_training_row.alias("is_example"),
        )
    )
    training_df = checkpoint_rows(
        features_df.filter("is_example").groupBy("customer_segment", *features).count()
    )
    inference_df = features_df.filter(~col("is_example"))

    predicted_segment = lit(None).cast(TEXT)
    confidence = lit(None).cast("double")
    if collect_distinct_values(training_df, "customer_segment", MAX_SEGMENTS):
        stages = [
            StringIndexer(
                inputCol="customer_segment",
                outputCol="label",
                stringOrderType="alphabetAsc",
            ),
            FeatureHasher(
                inputCols=list(features), outputCol="features", numFeatures=2**14
            ),
            NaiveBayes(weightCol="count", smoothing=0.01),
        ]
        indexer, hasher, model = Pipeline(stages=stages).fit(training_df).stages
        inference_df = model.transform(hasher.transform(inference_df))
        predicted_segment = lit(indexer.labels)[col("prediction").cast("int")]
        confidence = array_max(vector_to_array(col("probability")))
    return inference_df.select(
        "transaction_id",
        "customer_segment",
        predicted_segment.alias("predicted_segment"),
        confidence.alias("confidence"),
    )


def score_anomalies(sales: DataFrame) -> DataFrame:
    """Score each sale by its excess surprisal over its peer groups, in bits, and report the top contributing feature.

    Unit price and units are compared within the product; discount and category are compared within the store.
    A typical sale scores near 0; one that is a thousand times less likely scores about 10.
    """
    features = {
        "price": _log_bucket(try_divide("revenue", "units_sold"), 1),
        "units": _units_bucket(),
        "discount": _discount_bucket(),
        "category": col("category"),
    }
    output_columns = [
        "transaction_id",
        "store_id",
        "product_sku",
        "revenue",
        "units_sold",
        "discount_applied",
    ]
    scored = checkpoint_rows(
        sales.select(
            *output_columns,
            *(expr.cast(TEXT).alias(name) for name, expr in features.items()),
        )
    )
    excess_surprisal = checkpoint_rows(_compute_excess_surprisal(scored))
    for name, peer_key in PEER_GROUP_KEYS.items():
        feature_scores = (
            excess_surprisal.filter(col("aspect") == name)
            .drop("aspect")
            .toDF(peer_key, name, f"{name}_bits")
        )
        scored = lookup_join(
            scored, broadcast_if_small(feature_scores), [peer_key, name]
        )

    top_feature = greatest(
        *(
            struct(col(f"{name}_bits").alias("bits"), lit(name).alias("name"))
            for name in features
        )
    )
    return scored.select(
        *output_columns,
        F.round(sum(col(f"{name}_bits") for name in features), 6).alias(
            "anomaly_score"
        ),
        when(top_feature["bits"] > 0, top_feature["name"]).alias("main_reason"),
    )


def _compute_excess_surprisal(sales: DataFrame) -> DataFrame:
    """Return (aspect, among, value, bits) rows giving each feature value's surprisal above its peer group's mean.

    Frequencies are leave-one-out, so a one-off error does not inflate its own likelihood.
    """
    observations = (
        struct(
            lit(name).alias("aspect"),
            col(peer_key).alias("among"),
            col(name).alias("value"),
        )
        for name, peer_key in PEER_GROUP_KEYS.items()
    )
    group_keys = ["aspect", "among"]
    count = col("count")
    value_counts = checkpoint_rows(
        sales.select(inline(array(*observations))).groupBy(*group_keys, "value").count()
    )
    chain_shares = value_counts.groupBy("aspect", "value").agg(
        (F.sum(count) / max(sales.count(), 1)).alias("chain_share")
    )
    # The frequency's denominator is constant within a group, so it cancels when the group mean is subtracted.
    surprisal = -log2(count - 1 + CHAIN_WEIGHT * col("chain_share"))
    value_scores = lookup_join(
        value_counts, chain_shares, ["aspect", "value"]
    ).withColumn("surprisal", surprisal)
    group_means = value_scores.groupBy(*group_keys).agg(
        (F.sum(count * col("surprisal")) / F.sum(count)).alias("usual")
    )
    excess_bits = F.round(greatest(col("surprisal") - col("usual"), lit(0.0)), 6)
    return lookup_join(value_scores, group_means, group_keys).select(
        *group_keys, "value", excess_bits.alias("bits")
    )


def customer_segment_classifier(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Train a customer segment classifier on earlier years, and apply it to later and unlabelled sales.

    Returns every sale outside the training set, with its recorded segment, predicted segment and prediction probability.
    The prediction and probability are null if there is no training data.
    """
    return predict_segments(read_current_sales(spark, inputs))


def sale_anomaly_scores(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Score each ingested sale for anomalies, so that errors that pass the validation rules can be queued for review.

    Returns every sale with its `anomaly_score` in bits and the top contributing feature: price, units, discount or
    category.
    """
    return score_anomalies(read_current_sales(spark, inputs))
