"""Test approximations against exact results, and models against holdout or synthetic data."""

import math
import random
from collections import Counter
from datetime import date, timedelta
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, lit, pmod, when, xxhash64, year

from shelfsignal.feeds import LCL, MTR
from shelfsignal.models import queries
from shelfsignal.models.baseline import unpromoted_baselines
from shelfsignal.models.cannibalization import lift_sources, substitution_shares
from shelfsignal.models.categories import classify_descriptions
from shelfsignal.models.demand import backtest_forecast, price_elasticities
from shelfsignal.models.matching import find_similar_products, suggest_products
from shelfsignal.models.promo_flag import score_promotions, store_week_features
from shelfsignal.models.strategies import cluster_promotion_features
from shelfsignal.operators.sales import stage_sales
from shelfsignal.plans.marts import Marts
from shelfsignal.reports.distribution import estimate_distribution_between
from shelfsignal.reports.queries import (
    approx_points_of_distribution,
    approx_price_quantiles,
)
from shelfsignal.sources.inputs import read_table
from shelfsignal.sources.schemas import LOOKUP_SCHEMAS
from tests.awkward_tables import WEEKS
from tests.helpers import to_multiset, frame, collect_ordered_values

WEEKLY_SALES_SCHEMA = "retail_group STRING, banner STRING, upc_no STRING, week_end_date DATE, unit_sales BIGINT"


def to_pandas(df):
    return df.toArrow().to_pandas()


def make_product_master(spark, products):
    rows = [
        (text, upc, None, None, category, category, None, None, None)
        for text, upc, category in products
    ]
    return frame(spark, LOOKUP_SCHEMAS["product_master"], rows)


@pytest.fixture(params=["training_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_distribution_estimates_are_within_five_percent(spark, warehouse, data_dir):
    marts = Marts.open(spark, data_dir)
    sales_pdf = to_pandas(
        marts.sales.join(marts.weeks, "week_end_date").where("pod IS NOT NULL")
    )
    pods = {
        key: list(group.pod)
        for key, group in sales_pdf.groupby(["retail_group", "week_end_date"])
    }
    estimates = approx_points_of_distribution(
        spark, data_dir, warehouse.root.uri
    ).collect()
    assert {(row.retail_group, row.week_end_date) for row in estimates} == set(pods)
    for retailer, week, row_count, estimate in estimates:
        keys = [(retailer, week - timedelta(weeks=n)) for n in range(13)]
        window_pods = [pod for key in keys for pod in pods.get(key, [])]
        assert row_count == len(window_pods)
        assert estimate == pytest.approx(len(set(window_pods)), rel=0.05, abs=2)

    sketches_df = warehouse.state("distribution_sketches").read()
    exact_counts = sales_pdf.groupby("retail_group").pod.nunique()
    for row in estimate_distribution_between(
        sketches_df, date(2000, 1, 1), date(2030, 1, 1)
    ).collect():
        assert row.pod_estimate == pytest.approx(
            exact_counts[row.retail_group], rel=0.05
        )


def test_price_quantiles_are_within_one_percentile(spark, data_dir):
    sales_pdf = to_pandas(
        Marts.open(spark, data_dir)
        .sales.where(
            "dollar_sales > 0 AND unit_sales > 0 AND week_end_date IS NOT NULL"
        )
        .withColumn("year", year("week_end_date"))
        .withColumn("price", expr("double(dollar_sales) / unit_sales"))
    )
    prices_by_group = dict(list(sales_pdf.groupby(["retail_group", "year"]).price))
    for row in approx_price_quantiles(spark, data_dir).collect():
        prices = prices_by_group.pop((row.retail_group, row.sales_year))
        assert row.row_count == len(prices)
        for quantile, estimate in [(0.1, row.p10), (0.5, row.p50), (0.9, row.p90)]:
            assert (
                (prices < estimate).mean() - 0.01
                <= quantile
                <= (prices <= estimate).mean() + 0.01
            )
    assert not prices_by_group


def test_baselines_remove_outliers_iteratively_and_keep_values_at_threshold(spark):
    series = {
        "hidden": [10] * 30 + [100, 10_000, 10**12, 0],
        "on the limit": [10] * 9 + [20],
    }
    rows = [
        ("r", None, upc, WEEKS[n], units, False)
        for upc in series
        for n, units in enumerate(series[upc])
    ]
    baselines_df = unpromoted_baselines(
        frame(spark, f"{WEEKLY_SALES_SCHEMA}, is_promo_week BOOLEAN", rows)
    )
    actual = to_multiset(baselines_df, "upc_no", "baseline_units", "weeks_removed")
    assert actual == Counter([("hidden", 10.0, 3), ("on the limit", 11.0, 0)])


def make_synthetic_demand(spark):
    """Generate unit sales with elasticity -2 for two banners of very different size and price."""
    rng, rows = random.Random(6), []
    for banner, scale, base_price in [("small", 10**6, 1), (None, 10**9, 3)]:
        for week in WEEKS:
            price = base_price * rng.choice([1.0, 0.8, 0.5])
            store_count = 4
            rows.append(
                ("r", banner, "11", week, round(scale / price**2), price, store_count)
            )
    return frame(
        spark, f"{WEEKLY_SALES_SCHEMA}, avg_price DOUBLE, store_count BIGINT", rows
    )


def test_recovers_known_price_elasticity(spark):
    assert price_elasticities(
        make_synthetic_demand(spark)
    ).first().elasticity == pytest.approx(-2)


def test_forecasts_respond_to_price_without_target_leakage(spark):
    demand_df = make_synthetic_demand(spark)
    split_date = WEEKS[55]
    forecast_df = backtest_forecast(demand_df, split_date)
    predicted = collect_ordered_values(
        forecast_df, "predicted_units", by=["banner", "week_end_date"]
    )
    actual = collect_ordered_values(
        forecast_df, "unit_sales", by=["banner", "week_end_date"]
    )
    assert predicted == pytest.approx(actual, rel=0.01)

    masked_units = when(col("week_end_date") < split_date, col("unit_sales")).otherwise(
        1
    )
    masked_forecast_df = backtest_forecast(
        demand_df.withColumn("unit_sales", masked_units), split_date
    )
    assert (
        collect_ordered_values(
            masked_forecast_df, "predicted_units", by=["banner", "week_end_date"]
        )
        == predicted
    )


def test_forecasts_outperform_training_mean_on_holdout_weeks(spark, training_dir):
    forecast_pdf = to_pandas(queries.forecast_promo_units(spark, training_dir))
    errors = (
        forecast_pdf[["predicted_units", "naive_units"]]
        .sub(forecast_pdf.unit_sales, axis=0)
        .abs()
        .sum()
    )
    assert (
        len(forecast_pdf) >= 1000 and forecast_pdf.predicted_units.between(0, 1e9).all()
    )
    assert errors.predicted_units < 0.85 * errors.naive_units


def test_saved_promotion_model_is_accurate_and_scores_unlabelled_data(
    spark, warehouse, training_dir
):
    scored_df = queries.learn_promo_flag(spark, training_dir, warehouse.root.uri)
    scored_pdf = to_pandas(scored_df)
    labels = scored_pdf.reported_promo.astype(float)
    assert scored_pdf.promo_probability.between(0, 1).all()
    assert ((scored_pdf.promo_probability - labels) ** 2).mean() < 0.4 * labels.var()

    model_df = warehouse.state("promo_flag_model").read()
    lcl_df, mtr_df = (
        stage_sales(read_table(spark, training_dir, f.sales_table), f)
        for f in (LCL, MTR)
    )
    unlabelled_scores_df = score_promotions(
        store_week_features(lcl_df.drop("promo_unit_sales")), model_df
    )
    assert to_multiset(scored_df.drop("reported_promo")) <= to_multiset(
        unlabelled_scores_df.drop("reported_promo")
    )
    features_df = store_week_features(mtr_df)
    assert score_promotions(features_df, model_df).count() == features_df.count() > 0


def test_k_means_converges_and_is_deterministic(spark, training_dir, configure):
    segments_df = queries.cluster_promo_strategies(spark, training_dir)
    segments_pdf = to_pandas(segments_df)
    first_run = to_multiset(segments_df)
    points = segments_pdf[["promo_frequency", "mean_depth"]].to_numpy()
    centroids = segments_pdf[["centre_frequency", "centre_depth"]].to_numpy()
    means = segments_pdf.groupby("segment")[
        ["promo_frequency", "mean_depth"]
    ].transform("mean")
    min_distances = np.linalg.norm(
        points[:, None] - np.unique(centroids, axis=0), axis=2
    ).min(axis=1)
    assert set(segments_pdf.segment) == {0, 1, 2, 3}
    assert np.allclose(centroids, means, atol=1e-6)
    assert (np.linalg.norm(points - centroids, axis=1) <= min_distances + 0.005).all()
    assert ((points - centroids) ** 2).sum() <= (
        (points - points.mean(axis=0)) ** 2
    ).sum() / 2

    configure({"spark.sql.shuffle.partitions": "3"})
    assert (
        to_multiset(queries.cluster_promo_strategies(spark, training_dir)) == first_run
    )


@pytest.mark.parametrize("count", [0, 3])
def test_k_means_handles_fewer_distinct_points_than_clusters(spark, count):
    features_df = frame(
        spark, "promo_frequency DOUBLE, mean_depth DOUBLE", [(0.25, 0.5)] * count
    )
    assert to_multiset(cluster_promotion_features(features_df)) == Counter(
        [(0.25, 0.5, 0, 0.25, 0.5)] * count
    )


def test_category_classifier_accuracy_on_holdout_products(spark, training_dir):
    master_df = read_table(spark, training_dir, "product_master")
    is_holdout = pmod(xxhash64("upc"), lit(5)) == 0
    holdout_df = master_df.where(is_holdout).selectExpr(
        "' ' || lower(product) AS product", "category"
    )
    predictions_pdf = to_pandas(
        classify_descriptions(holdout_df.dropna(), master_df.where(~is_holdout))
    )
    assert (
        predictions_pdf.predicted_category == predictions_pdf.category
    ).mean() >= 0.8


def test_category_classifier_handles_unique_category_per_product(spark):
    names = ["".join(letters) for letters in product("abcdefghijkl", repeat=4)]
    master_df = make_product_master(
        spark, [(f"Cola {name}", "1", name) for name in names]
    )
    descriptions_df = frame(spark, "product STRING", [("COLA LEAF",), ("unheard of",)])
    predictions = dict(classify_descriptions(descriptions_df, master_df).collect())
    assert predictions == {"COLA LEAF": "leaf", "unheard of": "aaaa"}


@pytest.mark.parametrize("category", [None, "Drinks"])
def test_category_classifier_handles_zero_or_one_category(spark, category):
    master_df = make_product_master(spark, [("Cola", "1", category)])
    prediction = classify_descriptions(
        frame(spark, "product STRING", [("",)]), master_df
    ).first()
    assert prediction.predicted_category == category


def test_suggestions_handle_zero_padding_and_abbreviations(spark):
    products = [
        ("Fizz Original Sparkling Water, 6x355 mL", "001", None),
        ("A conflicting row", "001", None),
        ("Fizz Original Spring Water, 6x355 mL", "002", None),
        ("Buzz Maple Cola 2 L", "003", None),
    ]
    sales_rows = [
        ("91", 91, "FIZZ ORIG SPKL WATER 6X355ML"),
        ("3", 3, "ITEM"),
        ("92", 92, "GARDEN HOSE"),
        ("002", 2, "known"),
    ]
    sales_df = frame(
        spark, "upc_no STRING, upc_int BIGINT, product STRING", sales_rows * 2
    )
    top_matches_df = suggest_products(
        sales_df, make_product_master(spark, products)
    ).where("ifnull(match_rank, 1) = 1")
    assert to_multiset(
        top_matches_df, "upc_no", "suggested_upc", "same_number", "similarity"
    ) == Counter(
        [("91", "001", False, 1.0), ("3", "003", True, None), ("92", None, None, None)]
    )
    assert (
        top_matches_df.where("upc_no = '91'").first().suggested_product
        == products[0][0]
    )


def assert_suggestions_match_brute_force(spark, descriptions, products, min_similarity):
    """Assert that suggestions match an all-pairs comparison of descriptions and product texts."""
    word_counts = Counter(word for _, text in products for word in text.split())

    def sum_idf_weights(words):
        idfs = (
            math.log(1 + len(products) / (word_counts[word] or 1)) for word in words
        )
        return sum(math.floor(1000 * idf + 0.5) for idf in idfs)

    matches = find_similar_products(
        frame(spark, "description STRING", [(text,) for text in descriptions]),
        frame(spark, "upc STRING, product STRING", products),
        count=3,
        least_similarity=min_similarity,
    ).collect()
    for description in descriptions:
        query_words, scores = set(description.split()), Counter()
        for upc, words in ((upc, set(text.split())) for upc, text in products):
            scores[upc] = max(
                scores[upc],
                sum_idf_weights(query_words & words)
                / sum_idf_weights(query_words | words),
            )
        expected = sorted(
            (-s, upc) for upc, s in scores.items() if s >= min_similarity
        )[:3]
        assert (
            sorted(
                (-r.similarity, r.upc) for r in matches if r.description == description
            )
            == expected
        )
    return matches


@pytest.mark.parametrize(("vocabulary", "longest"), [(14, 7), (260, 200)])
def test_top_similar_products_match_brute_force(spark, vocabulary, longest):
    rng = random.Random(8)
    lengths = [1, longest, *(rng.randint(1, longest) for _ in range(358))]
    texts = [
        " ".join(map(str, rng.sample(range(vocabulary), length))) for length in lengths
    ]
    products = {(f"{n % 250:03}", text) for n, text in enumerate(texts[:300])}
    truncated_texts = [" ".join([*texts[n].split()[n:], "999"]) for n in range(30)]
    assert_suggestions_match_brute_force(
        spark, {*texts[:2], *texts[300:], *truncated_texts}, products, 0.3
    )


def test_matching_handles_word_common_to_all_products(spark):
    rng = random.Random(2)
    texts = [" ".join(map(str, [0, *rng.sample(range(1, 30), 6)])) for _ in range(9000)]
    products = {(f"{n:04}", text) for n, text in enumerate(texts)}
    matches = assert_suggestions_match_brute_force(
        spark, {"0", "0 999", "0 1", "0 2 3"}, products, 0.01
    )
    assert len(matches) == 4 * 3


def test_matching_tolerates_omitted_words_and_letters(spark):
    long_name_words = [f"{letter}WORD" for letter in "ABCDEFGHIJKLMNOPQ"]
    products = [
        ("1", "Fizz Original Sparkling Water, 6x355 mL"),
        ("2", " ".join(long_name_words)),
    ]
    products += [("3", "Blackcurrants"), ("4", "Blackcurrel")]
    expected = {
        "FIZZ ORIGINAL SPARKLING WATER": ("1", 4 / 7),
        "FIZZ ORIG SPARKLIN WTR 6X355ML": ("1", 1.0),
        " ".join(long_name_words[:15]): ("2", 15 / 17),
        "BLACKCURRAN": ("3", 1.0),
        "BLCKCRRNS": ("3", 1.0),
    }
    descriptions_df = frame(
        spark, "description STRING", [(t,) for t in (*expected, "BLACKCUP")]
    )
    master_df = frame(spark, "upc STRING, product STRING", products)
    matches_df = find_similar_products(
        descriptions_df, master_df, count=3, least_similarity=0.25
    )
    assert {
        row.description: (row.upc, row.similarity) for row in matches_df.collect()
    } == expected


def test_recovers_known_cannibalization(spark):
    rng = random.Random(9)
    weeks = [WEEKS[0] + timedelta(weeks=n) for n in range(150)]
    lift = [200 * (rng.random() < 0.25) for _ in weeks[:-2]] + [0, 0]
    rows = []
    for n, week in enumerate(weeks):
        promo_effect = lift[n] or -0.05 * (lift[n - 1] + lift[n - 2])
        changes = {
            ("a", "1"): promo_effect,
            ("a", "2"): -0.3 * lift[n],
            (None, "1"): -0.2 * lift[n],
        }
        changes |= {("a", f"other {k}"): 0 for k in range(30)}
        for (banner, upc), change in changes.items():
            rows.append(
                (
                    "r",
                    banner,
                    upc,
                    week,
                    round(300 + change + rng.gauss(0, 3)),
                    change > 0,
                )
            )
    promo_df = frame(spark, f"{WEEKLY_SALES_SCHEMA}, is_promo_week BOOLEAN", rows)
    (result,) = lift_sources(
        promo_df, make_product_master(spark, [("", upc, "Cola") for upc in "12"])
    ).collect()
    cannibalized_units = np.array(
        [result.from_siblings, result.from_rivals, result.from_later_weeks]
    )
    assert result.lift_units == pytest.approx(sum(lift), rel=0.05)
    assert cannibalized_units / sum(lift) == pytest.approx([0.3, 0.2, 0.08], abs=0.03)
    assert result.net_units == pytest.approx(
        result.lift_units - cannibalized_units.sum()
    )
    assert 0 < result.share_error < 0.02


def test_sibling_shares_are_scoped_to_category_and_match_linear_regression(spark):
    rng, rows = random.Random(4), []
    for week in (WEEKS[0] + timedelta(weeks=n) for n in range(150)):
        lift = 200 * (rng.random() < 0.25)
        for upc, change in {"1": lift, "2": -0.3 * lift, "3": lift, "4": 0}.items():
            rows.append(
                (
                    "r",
                    "a",
                    upc,
                    week,
                    round(300 + change + rng.gauss(0, 15)),
                    change > 0,
                )
            )
        rows += [("r", "a", f"other {n}", week, 300, False) for n in range(30)]
    master_df = make_product_master(
        spark, [("", upc, "Cola" if upc < "3" else "Tea") for upc in "1234"]
    )
    master_df = master_df.withColumn("subcategory", lit("Diet"))
    shares_df = substitution_shares(
        frame(spark, f"{WEEKLY_SALES_SCHEMA}, is_promo_week BOOLEAN", rows), master_df
    )
    cola, tea = shares_df.where("category IS NOT NULL").orderBy("category").collect()
    expected_std_error = 15 / 200 / math.sqrt(150 * 0.25 * 0.75)
    units = {upc: [row[4] for row in rows if row[2] == upc] for upc in "1234"}
    for result, promoted_upc, sibling_upc in [(cola, "1", "2"), (tea, "3", "4")]:
        slope, _ = np.polyfit(units[promoted_upc], units[sibling_upc], 1)
        assert result.siblings_error == pytest.approx(expected_std_error, rel=0.25)
        assert abs(result.siblings_share + slope) < result.siblings_error
