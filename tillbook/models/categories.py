"""Product category prediction from product names, using naive Bayes on words and character n-grams."""

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.text import STANDARD_CATEGORIES
from tillbook.operators.shaping import aggregate_by
from tillbook.storage import materialize

CATEGORIES = sorted(STANDARD_CATEGORIES)

# Names whose SHA-256 starts with one of these digits are held out as the test set.
HOLDOUT_DIGITS = ("0", "1", "2")
# Terms are hashed into this many features, so the model size is independent of the vocabulary.
NUM_FEATURES = 2**18


def tokenize_name(column_name: str) -> Column:
    """Tokenize a product name into words and character 4-grams, which are robust to most typos."""
    text = F.lower(column_name)
    return F.concat(
        *(
            F.regexp_extract_all(text, F.lit(pattern))
            for pattern in (r"(\p{L}{2,})", r"(?=(\p{L}{4}))")
        )
    )


def label_product_names(sales: DataFrame) -> DataFrame:
    """Label each product name with its most frequent standard category, and count its rows without one."""
    votes = F.array(
        *(F.count_if(F.col("category") == category) for category in CATEGORIES)
    )
    unmapped_count = F.count("*") - F.count_if(F.col("category").isin(CATEGORIES))
    max_votes = F.array_max("votes")
    top_category = F.get(
        F.lit(CATEGORIES), F.array_position("votes", max_votes).cast("int") - 1
    )
    return aggregate_by(
        sales, ["product_name"], votes=votes, unmapped_rows=unmapped_count
    ).select(
        "product_name",
        F.when(max_votes > 0, top_category).alias("known_category"),
        "unmapped_rows",
        F.substring(F.sha2("product_name", 256), 1, 1)
        .isin(*HOLDOUT_DIGITS)
        .alias("held_out"),
    )


def infer_categories(sales: DataFrame) -> DataFrame:
    """Return `label_product_names` with a `predicted_category` for every name. Training excludes the holdout set."""
    names = materialize(label_product_names(sales))
    with_terms = names.withColumn("terms", tokenize_name("product_name"))
    training_set = with_terms.filter(F.isnotnull("known_category") & ~F.col("held_out"))
    classes = sorted(training_set.agg(F.collect_set("known_category")).first()[0])
    if len(classes) < 2:
        return names.withColumn("predicted_category", F.lit((classes or CATEGORIES)[0]))

    label = F.array_position(F.lit(classes), F.col("known_category")) - 1
    hashing_tf = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=NUM_FEATURES, binary=True
    )
    model = Pipeline(stages=[hashing_tf, NaiveBayes()]).fit(
        training_set.withColumn("label", label)
    )
    predicted = F.get(F.lit(classes), F.col("prediction").cast("int"))
    return model.transform(with_terms).select(
        *names.columns, predicted.alias("predicted_category")
    )
