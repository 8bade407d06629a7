"""Column names and schemas shared across the package."""

from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

# The five model features, in the fixed order every model uses.
FEATURES = ("review_word_count", "products", "page_order", "early_access", "page")

# The nine fields of a review record as it appears in the raw feed.
REVIEW_RECORD_SCHEMA = StructType(
    [
        StructField("username", StringType(), True),
        StructField("hours", DoubleType(), True),
        StructField("products", IntegerType(), True),
        StructField("product_id", StringType(), True),
        StructField("page_order", IntegerType(), True),
        StructField("date", StringType(), True),
        StructField("text", StringType(), True),
        StructField("early_access", BooleanType(), True),
        StructField("page", IntegerType(), True),
    ]
)

# Models whose stored predictions are in hours.
REGRESSION_MODELS = ("baseline_ols", "trimmed_ols", "log_ols", "elastic_net")
# Models whose stored predictions are a 0/1 class.
CLASSIFICATION_MODELS = ("majority", "logistic")
# The recommender; its stored predictions are in log2(hours + 1).
RECOMMENDER_MODEL = "als"
