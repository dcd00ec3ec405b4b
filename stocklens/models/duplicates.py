"""Detect duplicate product codes with probabilistic record linkage.

Name similarity only generates candidate pairs, since product variants also have similar names.
Each pair is compared on name, brand, price and sales timeline, and an unsupervised Fellegi-Sunter
model estimates each outcome's probability among matches (m) and non-matches (u). Known matches
anchor the model: each product's earlier prices and brands compared with its later ones. Product
codes are never used as features, so codes that lost leading zeros can serve as a validation set.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from stocklens.functions.dates import in_period
from stocklens.functions.numbers import parse_price
from stocklens.functions.text import normal_name, strip_accents, word_stems
from stocklens.operators.joins import grid_join, skew_aware_join, union_by_name
from stocklens.operators.similarity import find_similar_texts
from stocklens.scratch import checkpoint, materialize
from stocklens.settings import PRODUCT_KEY, Period
from stocklens.sources.tables import Sources

# Initial (m, u) probabilities of each comparison outcome, i.e. among (matches, non-matches).
# They identify the two classes and act as a prior with the weight of PRIOR_PAIRS observed pairs.
INITIAL_PROBABILITIES = {
    "name_match": {"same": (0.8, 0.3), "close": (0.18, 0.3), "resized": (0.02, 0.4)},
    "brand_match": {"same": (0.95, 0.6), "different": (0.05, 0.4)},
    "price_match": {
        "same": (0.85, 0.1),
        "near": (0.13, 0.15),
        "different": (0.02, 0.75),
    },
    "timeline": {
        "handover": (0.4, 0.05),
        "apart": (0.14, 0.1),
        "stray": (0.45, 0.2),
        "parallel": (0.01, 0.65),
    },
}
# Codes that both sell well concurrently are distinct products, however similar. The model cannot
# learn this without labels, so the m probability of this outcome is fixed at its initial value.
FIXED_COMPARISON_LEVEL = ("timeline", "parallel")
PRIOR_PAIRS = 10
EM_ITERATIONS = 100

SAME_PRICE = math.log(1.15)
NEAR_PRICE = math.log(1.5)
HANDOVER_DAYS = 90
OUTLIER_FRACTION = 0.25
# Names shared by more codes than this are down-weighted in proportion to their frequency.
MAX_INFORMATIVE_NAME_FREQUENCY = 5

OutcomeProbabilities = Mapping[str, Mapping[str, tuple[float, float]]]


def match_duplicate_products(
    sources: Sources, history: Period, min_probability: float = 0.5
) -> DataFrame:
    """Return pairs of similarly named codes with comparison outcomes and a match ``probability``.

    Every pair that reaches ``min_probability`` is returned with ``propose_merge`` true: its
    ``duplicate_code`` should be merged into the better-selling ``keep_code``. The remaining rows
    are training pairs (each code's top candidates), included to show why they were rejected.
    """
    descriptions = checkpoint(_count_descriptions(sources))
    products = _detrend_prices(
        materialize(_profiles(descriptions, sources.sales, history))
    )
    names = materialize(_build_name_aliases(descriptions))
    training_pairs = materialize(_build_training_pairs(names, products))
    # Safe to collect: one row per combination of outcomes, regardless of the number of pairs.
    patterns = (
        _compare(training_pairs, products)
        .groupBy(*INITIAL_PROBABILITIES)
        .count()
        .collect()
    )
    drift_match = _price_match(F.col("price_drift")).alias("price_match")
    known_matches = products.groupBy(drift_match, "brand_match").count().collect()
    odds, outcome_probs = fit_linkage(patterns, known_matches)

    # Prune names too frequent to reach the threshold even with the strongest evidence.
    informative_names = names.filter(
        _probability_upper_bound(odds, outcome_probs) >= min_probability
    )
    pairs = (
        union_by_name(
            [
                training_pairs,
                _nominate(informative_names, products).withColumn(
                    "is_leading", F.lit(False)
                ),
            ]
        )
        .groupBy("duplicate_code", "keep_code")
        .agg(F.min("link").alias("link"), F.max("is_leading").alias("is_leading"))
    )
    compared = _compare(materialize(pairs), products)
    scored = compared.withColumn("probability", _probability(odds, outcome_probs))
    scored = scored.withColumn("propose_merge", F.col("probability") >= min_probability)
    return materialize(scored.filter("propose_merge or is_leading").drop("is_leading"))


def summarize_match_quality(scored: DataFrame) -> DataFrame:
    """Count pairs and proposed merges, overall and for codes that differ only in leading zeros."""
    zero = F.lit("0")
    is_known_match = F.ltrim("duplicate_code", zero) == F.ltrim("keep_code", zero)
    return scored.agg(
        F.count("*").alias("n_pairs"),
        F.count_if("propose_merge").alias("n_proposed"),
        F.count_if(is_known_match).alias("n_known"),
        F.count_if(is_known_match & F.col("propose_merge")).alias("n_known_proposed"),
    )


def fit_linkage(
    patterns: Sequence[Row], known_matches: Sequence[Row]
) -> tuple[float, OutcomeProbabilities]:
    """Estimate the prior match odds and (m, u) probabilities by expectation-maximisation.

    Both arguments hold comparison outcomes with a ``count``: ``patterns`` for the unlabelled
    pairs and ``known_matches`` for known duplicates.
    """
    odds, outcome_probs = 1.0, INITIAL_PROBABILITIES
    known_counts = [(pattern, (pattern["count"], 0)) for pattern in known_matches]
    for _ in range(EM_ITERATIONS):
        expected_counts = []
        for pattern in patterns:
            likelihoods = (
                outcome_probs[name][pattern[name]]
                for name in outcome_probs
                if pattern[name]
            )
            posterior_odds = odds * math.prod(m / u for m, u in likelihoods)
            expected_matches = pattern["count"] * posterior_odds / (1 + posterior_odds)
            expected_counts.append(
                (pattern, (expected_matches, pattern["count"] - expected_matches))
            )
        n_matches, n_non_matches = (
            math.fsum(n[class_idx] for _, n in expected_counts) for class_idx in (0, 1)
        )
        odds = (n_matches + PRIOR_PAIRS) / (n_non_matches + PRIOR_PAIRS)
        outcome_probs = {
            name: _estimate_outcome_probabilities(name, expected_counts + known_counts)
            for name in INITIAL_PROBABILITIES
        }
    return odds, outcome_probs


def _estimate_outcome_probabilities(
    name: str, expected_counts: Sequence[tuple[Row, tuple[float, float]]]
) -> dict[str, tuple[float, float]]:
    outcome_counts = [
        (pattern[name], n)
        for pattern, n in expected_counts
        if pattern.asDict().get(name)
    ]

    def estimate_probability(outcome: str, class_idx: int) -> float:
        if class_idx == 0 and (name, outcome) == FIXED_COMPARISON_LEVEL:
            return INITIAL_PROBABILITIES[name][outcome][class_idx]
        n_outcome = math.fsum(
            n[class_idx] for observed, n in outcome_counts if observed == outcome
        )
        n_total = math.fsum(n[class_idx] for _, n in outcome_counts)
        return (
            n_outcome + PRIOR_PAIRS * INITIAL_PROBABILITIES[name][outcome][class_idx]
        ) / (n_total + PRIOR_PAIRS)

    return {
        outcome: (estimate_probability(outcome, 0), estimate_probability(outcome, 1))
        for outcome in INITIAL_PROBABILITIES[name]
    }


def _probability(odds: float, chances: OutcomeProbabilities) -> Column:
    posterior_odds = _prior_odds(odds)
    for name, outcomes in chances.items():
        bayes_factors = (
            F.when(F.col(name) == outcome, m / u)
            for outcome, (m, u) in outcomes.items()
        )
        posterior_odds = posterior_odds * F.coalesce(*bayes_factors, F.lit(1.0))
    return posterior_odds / (1 + posterior_odds)


def _probability_upper_bound(odds: float, chances: OutcomeProbabilities) -> Column:
    """Return an upper bound on ``_probability`` for any candidate pair generated from a name."""
    posterior_odds = _prior_odds(odds)
    for outcomes in chances.values():
        posterior_odds = posterior_odds * max(
            1.0, *(m / u for m, u in outcomes.values())
        )
    return posterior_odds / (1 + posterior_odds)


def _prior_odds(odds: float) -> Column:
    return odds * F.least(
        MAX_INFORMATIVE_NAME_FREQUENCY / F.col("n_namesakes"), F.lit(1.0)
    )


def _count_descriptions(sources: Sources) -> DataFrame:
    """Count rows per product code, name and brand across all sources."""
    name = strip_accents(normal_name(F.col("product_name")))
    return (
        union_by_name(sources)
        .groupBy("product_code", "product_name", "brand")
        .count()
        .select("product_code", name.alias("name"), "brand", "count")
    )


def _profiles(descriptions: DataFrame, sales: DataFrame, history: Period) -> DataFrame:
    most_frequent = F.max(
        F.when(F.col("brand").isNotNull(), F.struct("count", "brand"))
    )
    brands = descriptions.groupBy("product_code").agg(
        F.lower(most_frequent["brand"]).alias("brand")
    )
    # Ignore dates outside the history: mistyped years would inflate a product's sales date range.
    sale_date = F.when(in_period(F.col("invoice_date"), history), F.col("invoice_date"))
    log_price = F.col("log_price")
    midpoint = history.months[history.length // 2]
    price_day = F.when(log_price.isNotNull(), F.datediff(sale_date, F.lit(midpoint)))

    def drift(value: Column) -> Column:
        return F.avg(F.when(sale_date < midpoint, value)) - F.avg(
            F.when(sale_date >= midpoint, value)
        )

    brand_hash = F.when(F.col("brand").isNotNull(), F.xxhash64(F.lower("brand")))
    is_same_brand = F.max(F.when(sale_date < midpoint, brand_hash)) == F.max(
        F.when(sale_date >= midpoint, brand_hash)
    )
    sales_stats = (
        sales.withColumn("log_price", F.log(parse_price(F.col("unit_price"))))
        .groupBy("product_code")
        .agg(
            F.count("*").alias("n_sales"),
            F.min(sale_date).alias("first_sale"),
            F.max(sale_date).alias("last_sale"),
            F.avg(log_price).alias("log_price"),
            F.avg(price_day).alias("price_day"),
            drift(log_price).alias("price_drift"),
            drift(price_day).alias("drift_days"),
            _brand_match(is_same_brand),
            F.regr_sxy(log_price, price_day).alias("price_by_day"),
            F.regr_sxx(log_price, price_day).alias("day_by_day"),
        )
    )
    return brands.join(sales_stats, list(PRODUCT_KEY), "left").fillna({"n_sales": 0})


def _select_name_stems(descriptions: DataFrame) -> DataFrame:
    """Return each code's stemmed names with ``n_namesakes``, the total number of codes per name.

    A common name is dropped for a code that uses a rarer name at least as often. In that case it
    is an uninformative placeholder such as "diversos".
    """
    named = descriptions.filter(F.col("name").isNotNull())
    stems = word_stems(F.col("name")).alias("name")
    usage_counts = checkpoint(
        named.groupBy("product_code", stems).agg(F.sum("count").alias("n_uses"))
    )
    name_frequencies = usage_counts.groupBy("name").agg(
        F.count("*").alias("n_namesakes")
    )
    names = checkpoint(
        skew_aware_join(usage_counts, name_frequencies, ["name"], "product_code")
    )
    main_name_frequency = F.min(F.struct(-F.col("n_uses"), "n_namesakes"))[
        "n_namesakes"
    ].alias("of_main_name")
    max_frequency = F.greatest("of_main_name", F.lit(MAX_INFORMATIVE_NAME_FREQUENCY))
    return (
        skew_aware_join(
            names,
            names.groupBy("product_code").agg(main_name_frequency),
            PRODUCT_KEY,
            "name",
        )
        .filter(F.col("n_namesakes") <= max_frequency)
        .select("product_code", "name", "n_namesakes")
    )


def _detrend_prices(products: DataFrame) -> DataFrame:
    """Adjust prices to the midpoint of the history using the trend pooled across all products.

    The trend is estimated within products, so a shift in product mix is not treated as inflation.
    """
    slope = F.try_divide(F.sum("price_by_day"), F.sum("day_by_day"))
    # Round so that floating-point summation order cannot move a price into another bucket.
    daily_slope = round(products.agg(slope).first()[0] or 0.0, 7)
    return products.withColumns(
        {
            "log_price": F.col("log_price")
            - daily_slope * F.coalesce("price_day", F.lit(0)),
            "price_drift": F.col("price_drift") - daily_slope * F.col("drift_days"),
        }
    ).drop("price_day", "drift_days", "price_by_day", "day_by_day")


def _build_name_aliases(descriptions: DataFrame) -> DataFrame:
    """Map each code's stemmed ``name`` to itself and to every similar name as an ``alias``.

    ``distance`` is 0 for identical stems, 1 for a typo and 2 if the digits differ.
    ``n_namesakes`` is the higher of the two name frequencies. Most names belong to a single code
    and have no similar name. They cannot produce a candidate pair and are omitted.
    """
    names = materialize(_select_name_stems(descriptions))
    spellings = descriptions.select(F.col("name").alias("text")).dropna().distinct()
    similar_pairs = find_similar_texts(
        checkpoint(spellings.withColumn("id", F.monotonically_increasing_id()))
    )
    digits_a, digits_b = (
        F.regexp_replace(text, r"\D", "") for text in ("text_a", "text_b")
    )
    distance = F.when(digits_a == digits_b, 1).otherwise(2)
    a = word_stems(F.col("text_a"))
    b = word_stems(F.col("text_b"))
    symmetric_pairs = similar_pairs.select(a, b, distance).union(
        similar_pairs.select(b, a, distance)
    )
    aliases = symmetric_pairs.toDF("name", "alias", "distance").filter(
        F.col("name") != F.col("alias")
    )
    alias_frequencies = (
        names.select("name", "n_namesakes").distinct().toDF("alias", "of_alias")
    )
    aliases = checkpoint(
        skew_aware_join(
            checkpoint(aliases.distinct()),
            alias_frequencies,
            ["alias"],
            "name",
            "inner",
        )
    )
    is_shared = F.col("n_namesakes") > 1
    alias_names = aliases.select("alias").toDF("name").distinct()
    unique_with_alias = names.filter(~is_shared).join(alias_names, "name", "left_semi")
    names = materialize(union_by_name([names.filter(is_shared), unique_with_alias]))
    fuzzy_aliases = grid_join(
        names, aliases, ["name"], "inner", ("product_code", "alias")
    )
    exact_aliases = names.withColumns({"alias": F.col("name"), "distance": F.lit(0)})
    all_aliases = union_by_name([exact_aliases, fuzzy_aliases]).withColumn(
        "n_namesakes", F.greatest("n_namesakes", "of_alias")
    )
    return all_aliases.drop("of_alias").withColumn("link", _name_match_evidence())


def _name_match_evidence() -> Column:
    """Build a struct that sorts name matches by informativeness, then by smallest distance."""
    frequency = F.greatest("n_namesakes", F.lit(MAX_INFORMATIVE_NAME_FREQUENCY)).alias(
        "commonness"
    )
    return F.struct(frequency, "distance", "n_namesakes")


def _nominate(names: DataFrame, products: DataFrame) -> DataFrame:
    """Generate all pairs with equal or similar names, using a grid join to bound each cell."""
    candidates = materialize(
        _attach_product_profiles(names, products).select("alias", "product", "link")
    )
    partners = candidates.filter("link.distance = 0").select(
        "alias", F.col("product").alias("partner")
    )
    return _aggregate_code_pairs(
        grid_join(candidates, partners, ["alias"], "inner", ("product", "partner"))
    )


def _build_training_pairs(names: DataFrame, products: DataFrame) -> DataFrame:
    """Build training pairs whose count grows linearly, so generic names cannot dominate the fit.

    For its own name and every similar name, a code is paired with the best-selling product
    under each blocking key.
    """
    candidates = materialize(_attach_product_profiles(names, products))
    exact_aliases = candidates.filter("distance = 0")
    index_blocks = _explode_blocking_keys(
        exact_aliases, "name", "first_sale", "last_sale"
    )
    best_sellers = index_blocks.groupBy("block").agg(F.min("product").alias("partner"))
    probe_blocks = _explode_blocking_keys(
        candidates, "alias", "last_sale", "first_sale"
    )
    pairs = skew_aware_join(
        probe_blocks.select("product", "link", "block"),
        best_sellers,
        ["block"],
        "product",
        "inner",
    )
    return _aggregate_code_pairs(pairs).withColumn("is_leading", F.lit(True))


def _attach_product_profiles(names: DataFrame, products: DataFrame) -> DataFrame:
    """Join names to product profiles and add a ``product`` struct that sorts best sellers first."""
    sort_key = F.struct((-F.col("n_sales")).alias("rank"), "product_code")
    return skew_aware_join(
        names, products, PRODUCT_KEY, "alias", how="inner"
    ).withColumn("product", sort_key)


def _aggregate_code_pairs(pairs: DataFrame) -> DataFrame:
    return (
        pairs.filter(F.col("product") != F.col("partner"))
        .groupBy(
            F.greatest("product", "partner")["product_code"].alias("duplicate_code"),
            F.least("product", "partner")["product_code"].alias("keep_code"),
        )
        .agg(F.min("link").alias("link"))
    )


def _explode_blocking_keys(df: DataFrame, name: str, *days: str) -> DataFrame:
    """Emit one row per ``block``: the name with optional brand, price bucket and date bucket.

    Buckets use two offset grids, so values within the tolerance share at least one bucket.
    Probing with ``days`` swapped matches one code's last sale to another's first sale.
    """

    def bucket_hashes(value: Column, tolerance: float, tag: int) -> list[Column]:
        buckets = (
            F.floor((value / tolerance + shift) / 2) * 2 - shift for shift in (0, 1)
        )
        return [F.xxhash64(F.lit(tag), bucket) for bucket in buckets]

    wildcard = F.lit(0).cast("long")
    brand_keys = [wildcard, F.xxhash64("brand")]
    price_keys = [wildcard, *bucket_hashes(F.col("log_price"), SAME_PRICE, 0)]
    date_keys = [wildcard]
    for tag, date_col in enumerate(days):
        date_keys += bucket_hashes(F.unix_date(date_col), HANDOVER_DAYS, tag)
    # A single array of all combinations would generate a method too large for the JVM to compile.
    key_parts = {
        "brand_cell": brand_keys,
        "price_cell": price_keys,
        "season_cell": date_keys,
    }
    for col_name, keys in key_parts.items():
        df = df.withColumn(col_name, F.explode(F.array(*keys)))
    return df.withColumn("block", F.xxhash64(name, *key_parts))


def _compare(pairs: DataFrame, products: DataFrame) -> DataFrame:
    """Compute each pair's comparison outcomes; null where either product lacks the attribute."""
    for side, other_side in (("duplicate", "keep"), ("keep", "duplicate")):
        profiles = products.select(
            F.col("product_code").alias(f"{side}_code"), F.struct("*").alias(side)
        )
        pairs = skew_aware_join(pairs, profiles, [f"{side}_code"], f"{other_side}_code")
    duplicate = F.col("duplicate")
    canonical = F.col("keep")
    overlap_days = F.datediff(
        F.least(duplicate.last_sale, canonical.last_sale),
        F.greatest(duplicate.first_sale, canonical.first_sale),
    )
    days_outside = F.greatest(
        F.datediff(canonical.first_sale, duplicate.first_sale),
        F.datediff(duplicate.last_sale, canonical.last_sale),
    )
    within_span = days_outside <= HANDOVER_DAYS

    def sales_rate(product: Column) -> Column:
        days = F.datediff(product.last_sale, product.first_sale)
        return (product.n_sales - 1) / (days + HANDOVER_DAYS)

    # A mistyped code has a small share of a product's invoice lines, both overall and while active.
    is_rare = (duplicate.n_sales <= canonical.n_sales * OUTLIER_FRACTION) & (
        sales_rate(duplicate) <= sales_rate(canonical) * OUTLIER_FRACTION
    )
    timeline = (
        F.when(within_span & is_rare, "stray")
        .when(F.abs(overlap_days) <= HANDOVER_DAYS, "handover")
        .when(overlap_days < -HANDOVER_DAYS, "apart")
        .when(within_span.isNotNull(), "parallel")
    )
    return pairs.select(
        "duplicate_code",
        "keep_code",
        F.lit(list(INITIAL_PROBABILITIES["name_match"]))[F.col("link.distance")].alias(
            "name_match"
        ),
        _brand_match(duplicate.brand == canonical.brand),
        _price_match(duplicate.log_price - canonical.log_price).alias("price_match"),
        timeline.alias("timeline"),
        "link.n_namesakes",
        "is_leading",
    )


def _brand_match(is_same: Column) -> Column:
    return F.when(is_same, "same").when(~is_same, "different").alias("brand_match")


def _price_match(log_ratio: Column) -> Column:
    abs_log_ratio = F.abs(log_ratio)
    return (
        F.when(abs_log_ratio <= SAME_PRICE, "same")
        .when(abs_log_ratio <= NEAR_PRICE, "near")
        .when(abs_log_ratio > NEAR_PRICE, "different")
    )
