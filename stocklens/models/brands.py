"""Brand prediction from the words in product names.

Each word votes for the most frequent brand among the other products containing it, weighted by
the word's purity. The model consists only of counts, so a product's own brand can be subtracted
exactly, giving leave-one-out predictions from a single fit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stocklens.operators.joins import detect_skew, salted_join
from stocklens.scratch import checkpoint, materialize

# Sentinel word added to every name. Falls back to the most frequent brand when no other word is
# more predictive.
_ANY_NAME = ""


def brand_from_name_model(names: DataFrame) -> DataFrame:
    """Predict a brand and confidence score for each row of ``identity.stock_names``."""
    words = F.array_union(F.split("name", " "), F.lit([_ANY_NAME]))
    product_words = materialize(
        names.select("product_code", "brand", F.explode(words).alias("word"))
    )
    vocabulary = materialize(_build_vocabulary(product_words))
    skew = detect_skew(vocabulary, ["word"], "product_code", weight="n_uses")

    brand = F.col("brand")
    leave_one_out_counts = F.transform(
        "leaders",
        lambda entry: F.struct(
            (entry.n - entry.brand.eqNullSafe(brand).cast("int")).alias("n"),
            entry.brand.alias("brand"),
        ),
    )
    top_brand = F.col("leader")
    # Smooth the denominator by 1 so that a word seen only once cannot have full confidence.
    purity = top_brand.n / (F.col("n_branded") - brand.isNotNull().cast("int") + 1)
    candidate_scores = (
        salted_join(product_words, vocabulary, ["word"], "left", skew)
        .withColumn("leader", F.array_max(leave_one_out_counts))
        .groupBy(
            "product_code",
            "brand",
            F.when(top_brand.n > 0, top_brand.brand).alias("candidate"),
        )
        .agg(
            F.coalesce(F.max(purity), F.lit(0.0)).alias("purity"),
            F.count("*").alias("n_votes"),
        )
    )
    prediction = F.max(F.struct("purity", "n_votes", "candidate"))
    return candidate_scores.groupBy("product_code", brand.alias("known_brand")).agg(
        prediction.candidate.alias("predicted_brand"),
        prediction.purity.alias("confidence"),
    )


def brand_accuracy(predictions: DataFrame) -> DataFrame:
    """Compute leave-one-out accuracy over products with a known brand."""
    is_correct = F.col("known_brand").eqNullSafe(F.col("predicted_brand"))
    return predictions.filter(F.col("known_brand").isNotNull()).agg(
        F.count("*").alias("n_known"), F.avg(is_correct.cast("int")).alias("accuracy")
    )


def _build_vocabulary(product_words: DataFrame) -> DataFrame:
    """Return each word's counts and top two brands.

    Two are enough because leaving out one product cannot move the third brand to first place.
    """
    counts = checkpoint(
        product_words.groupBy("word", "brand").agg(F.count("*").alias("n"))
    )
    has_brand = F.col("brand").isNotNull()
    # Spark applies this rank limit before the shuffle, so words shared by all brands cause no skew.
    rank = F.row_number().over(
        Window.partitionBy("word").orderBy(F.desc("n"), F.desc("brand"))
    )
    top_brands = (
        counts.filter(has_brand)
        .withColumn("rank", rank)
        .filter(F.col("rank") <= 2)
        .groupBy("word")
        .agg(F.collect_list(F.struct("n", "brand")).alias("leaders"))
    )
    totals = counts.groupBy("word").agg(
        F.sum("n").alias("n_uses"),
        F.sum(F.when(has_brand, F.col("n"))).alias("n_branded"),
    )
    return totals.join(top_brands, "word", "left")
