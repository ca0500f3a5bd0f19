"""Test model fits against Python reference implementations and predictions on held-out data."""

import random
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import avg, col

from dealprism.models import bots, forecast, propensity, queries, segments, taxonomy
from dealprism.models.factors import RateModel
from dealprism.models.features import cross_features
from dealprism.models.uplift import UpliftModel, aggregate_uplift_features
from dealprism.plans.sql import (
    CAMPAIGN_VIEWS,
    DEAL_ROLLUP,
    IMPRESSION_DETAILS,
    VIEW_ORDERS,
)
from dealprism.scratch import materialize
from dealprism.sources.raw import Sources
from dealprism.sources.schemas import (
    CLICKS,
    DEAL_ATTRIBUTES,
    DEALS,
    ORDER_EVENTS,
    RECENT_PAGES,
    WIDGETS,
)
from tests.compare import (
    assert_rows_equal,
    assert_dataframes_equal,
    collect_sorted_rows,
    fetch_duckdb_rows,
)
from tests.plan_shapes import get_physical_plan
from tests.tables import DAY, DAY_BEFORE, make_df, make_sources, write_tables

# Ground truth for the uplift tests: deal taxonomies, base order rates and campaign effects.
TAXONOMIES = {
    "hit": "Food",
    "dud": "Food",
    "overlooked": "Food",
    "sauna": "Spa",
    "bath": "Spa",
}
BASE_RATES = {
    "hit": 0.3,
    "dud": 0.05,
    "overlooked": 0.15,
    "sauna": 0.2,
    "bath": 0.2,
    "cruise": 0.1,
}
LIFTS = {
    None: dict.fromkeys(BASE_RATES, 1),
    "picky": {"hit": 1, "dud": 1},
    "strong": {"hit": 2, "dud": 2},
    "harmful": {"hit": 0.5, "dud": 0.5},
    "wellness": {"hit": 1, "sauna": 3, "bath": 2},
}


def area_under_roc(is_positive, scores):
    positives = is_positive.sum()
    negatives = (~is_positive).sum()
    u_statistic = scores.rank()[is_positive].sum() - positives * (positives + 1) / 2
    return u_statistic / (positives * negatives)


def test_campaign_effects_match_reference_implementation(spark, messy_dir):
    cells = fetch_duckdb_rows(
        "SELECT content_name, page_campaign, sum(deal_impressions), sum(orders)"
        f" FROM ({DEAL_ROLLUP}) GROUP BY ALL",
        messy_dir,
    )
    base_rate = sum(cell[3] for cell in cells) / sum(cell[2] for cell in cells)
    factors = [defaultdict(lambda: 1.0), defaultdict(lambda: 1.0)]
    fitted = {}
    for _ in range(10):
        for axis, feature in enumerate(["deal", "campaign"]):
            for level in {cell[axis] for cell in cells}:
                level_cells = [cell for cell in cells if cell[axis] == level]
                impressions = sum(cell[2] for cell in level_cells)
                orders = sum(cell[3] for cell in level_cells)
                expected = sum(
                    cell[2] * base_rate * factors[1 - axis][cell[1 - axis]]
                    for cell in level_cells
                )
                factors[axis][level] = (orders + 1) / (expected + 1)
                fitted[feature, level] = (
                    feature,
                    level,
                    impressions,
                    orders,
                    factors[axis][level],
                )
    assert_rows_equal(queries.campaign_effects_fit(spark, messy_dir), fitted.values())


def test_campaign_credit_matches_reference_implementation(spark, messy_dir):
    views = fetch_duckdb_rows(
        f"""
        SELECT list(DISTINCT page_campaign), count(DISTINCT order_id)
        FROM ({CAMPAIGN_VIEWS}) AS views LEFT JOIN ({VIEW_ORDERS}) AS sales
          ON sales.event_date = views.event_date AND parent_page_view_id = page_view_id
        WHERE page_campaign IS NOT NULL GROUP BY views.event_date, page_view_id
        """,
        messy_dir,
    )
    view_counts = Counter(campaign for campaigns, _ in views for campaign in campaigns)
    rates = dict.fromkeys(view_counts, 1.0)
    for _ in range(10):
        credit = dict.fromkeys(view_counts, 0.0)
        for campaigns, orders in views:
            for campaign in campaigns if orders else []:
                credit[campaign] += (
                    orders * rates[campaign] / sum(map(rates.get, campaigns))
                )
        rates = {
            campaign: credit[campaign] / count
            for campaign, count in view_counts.items()
        }
    expected = [
        (name, count, credit[name], rates[name]) for name, count in view_counts.items()
    ]
    assert_rows_equal(queries.campaign_credit_fit(spark, messy_dir), expected)


def test_order_propensity_auc_and_calibration_on_held_out_months(spark, medium_dir):
    scored_df = queries.order_propensity_model(spark, medium_dir)
    impressions_sql = f"""
    SELECT log_date, page_id, content_name, count(order_id) > 0
    FROM ({IMPRESSION_DETAILS}) WHERE log_date >= DATE '2015-06-01' GROUP BY ALL
    """
    assert_rows_equal(
        scored_df.drop("score"), fetch_duckdb_rows(impressions_sql, medium_dir)
    )
    scored_pdf = scored_df.toPandas()
    assert scored_pdf.score.between(0, 1).all()
    assert area_under_roc(scored_pdf.ordered, scored_pdf.score) >= 0.6
    assert scored_pdf.score.mean() == pytest.approx(scored_pdf.ordered.mean(), rel=0.2)


def test_future_orders_do_not_leak_into_propensity_scores(messy):
    first_scored_day = date(2015, 7, 26)
    past_orders_df = messy.order_events.where(col("event_date") < first_scored_day)
    truncated_sources = messy.with_tables({ORDER_EVENTS: past_orders_df})
    assert_dataframes_equal(
        propensity.score_order_propensity(messy, first_scored_day).drop("ordered"),
        propensity.score_order_propensity(truncated_sources, first_scored_day).drop(
            "ordered"
        ),
    )


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory):
    """Build synthetic sources with known campaign lifts and selection bias.

    'picky' mostly shows the high-converting deal, and 'strong' the low-converting one.
    """
    rng = random.Random(0)
    deal_weights = {"picky": (9, 1), "strong": (1, 9)}
    deal_keys = {deal: key for key, deal in enumerate(BASE_RATES)}
    tables = defaultdict(list)
    accrued_orders = Counter()
    tables[DEALS] = [(key, deal) for deal, key in deal_keys.items()]
    tables[DEAL_ATTRIBUTES] = [
        (key, TAXONOMIES.get(deal)) for deal, key in deal_keys.items()
    ]
    for view_id in range(60_000):
        day = DAY if view_id % 8 == 0 else DAY_BEFORE
        campaign = rng.choice([None, None, *LIFTS])
        [deal] = rng.choices(list(LIFTS[campaign]), deal_weights.get(campaign))
        tables[CLICKS].append((view_id, day, campaign, 0))
        tables[RECENT_PAGES].append((view_id, day, rng.choice(["home", None]), None))
        tables[WIDGETS].append((day, view_id, deal, "deal"))
        accrued_orders[day, campaign, deal] += BASE_RATES[deal] * LIFTS[campaign][deal]
        if accrued_orders[day, campaign, deal] >= 1:
            accrued_orders[day, campaign, deal] -= 1
            tables[ORDER_EVENTS].append((view_id, day, deal_keys[deal], view_id))
    return Sources.from_folder(
        spark, write_tables(tmp_path_factory.mktemp("planted"), tables)
    )


@pytest.fixture(scope="module")
def planted_uplift(planted):
    return UpliftModel(planted.on_days([DAY_BEFORE]))


def test_uplift_recovers_lifts_that_differ_by_campaign_taxonomy_and_deal(
    planted_uplift,
):
    uplifts = planted_uplift.featured_deals().collect()
    assert len(uplifts) == 9
    for row in uplifts:
        lift = LIFTS[row.page_campaign][row.content_name]
        base_rate = BASE_RATES[row.content_name]
        assert row.lift == pytest.approx(lift, rel=0.1), row
        incremental_orders = 1000 * base_rate * (lift - 1)
        assert row.extra_orders_per_thousand == pytest.approx(
            incremental_orders, abs=200 * base_rate
        )


def test_uplift_outperforms_baseline_models_on_held_out_day(planted, planted_uplift):
    train_df = materialize(aggregate_uplift_features(planted.on_days([DAY_BEFORE])))
    test_df = materialize(aggregate_uplift_features(planted.on_days([DAY])))

    def mean_chi_square(model):
        expected = col("impressions") * col("rate")
        pearson = avg((col("orders") - expected) ** 2 / expected)
        return model.with_rate(test_df).agg(pearson).first()[0]

    no_campaign_model = RateModel.fit(
        train_df, {"placement": 5.0, "content_name": 4.0}, sweeps=1
    )
    main_effects_model = RateModel.fit(
        train_df, {"content_name": 4.0, "page_campaign": 10.0}, sweeps=3
    )
    assert (
        mean_chi_square(planted_uplift)
        < 1.5
        < mean_chi_square(main_effects_model)
        < mean_chi_square(no_campaign_model)
    )


def test_top_k_deals_per_campaign_match_exhaustive_ranking(planted_uplift):
    ranking = collect_sorted_rows(planted_uplift.picks(k=10))
    assert len(ranking) == 4 * len(BASE_RATES)
    best = {
        campaign: (deal, gain) for campaign, rank, deal, gain, _ in ranking if rank == 1
    }
    assert (
        best["strong"][0] == "hit"
        and best["wellness"][0] == "sauna"
        and best["harmful"][1] < 0
    )
    assert_rows_equal(
        planted_uplift.picks(k=1), [row for row in ranking if row[1] == 1]
    )


def test_top_k_deals_do_not_fan_out_candidates_by_placement(planted_uplift):
    assert "placement#" not in get_physical_plan(planted_uplift.picks())


def test_feature_cross_distinguishes_null_position(spark):
    df = make_df(spark, "a string, b string", ("x", None), (None, "x"))
    assert df.select(cross_features("a", "b")).distinct().count() == 2


def test_taxonomy_accuracy_on_held_out_deals(spark, medium_dir):
    deals_pdf = queries.taxonomy_imputation(spark, medium_dir).toPandas()
    test_pdf = deals_pdf[deals_pdf.role == "test"]
    assert deals_pdf.permalink.is_unique and len(test_pdf) >= 50
    assert set(deals_pdf.predicted_name) <= set(
        deals_pdf[deals_pdf.role == "train"].known_name
    )
    assert (test_pdf.predicted_name == test_pdf.known_name).mean() >= 0.6


def test_taxonomy_learns_from_training_deals_only(spark):
    deals = [
        (1, "ramen-bar"),
        (2, "ramen-co"),
        (3, "hot-sauna"),
        (5, "SAUNA-day"),
        (6, "both"),
    ]
    deals += [
        (7, "both"),
        (8, "123"),
        (9, None),
        (10, "cruise"),
        (11, "cruise"),
        (1, "ramen-bar"),
    ]
    labels = [
        (1, "Food"),
        (1, None),
        (2, "Food"),
        (3, "Spa"),
        (5, "Spa"),
        (6, "Food"),
        (7, "Spa"),
    ]
    tables = {DEALS: deals, DEAL_ATTRIBUTES: [*labels, (11, "Boats")]}
    assert_rows_equal(
        taxonomy.impute_taxonomy(make_sources(spark, tables)),
        [
            ("ramen-bar", "train", "Food", "Food"),
            ("ramen-co", "train", "Food", "Food"),
            ("hot-sauna", "train", "Spa", "Spa"),
            ("SAUNA-day", "test", "Spa", "Spa"),
            ("cruise", "test", "Boats", "Food"),
            ("both", "unlabelled", None, "Food"),
            ("123", "unlabelled", None, "Food"),
        ],
    )


def test_taxonomy_prediction_is_null_without_training_data(spark):
    predictions_df = taxonomy.impute_taxonomy(
        make_sources(spark, {DEALS: [(1, "ramen")]})
    )
    assert_rows_equal(predictions_df, [("ramen", "unlabelled", None, None)])


def test_bot_classifier_auc_on_held_out_views(spark, medium_dir):
    scored_df = queries.bot_flag_imputation(spark, medium_dir)
    labels_sql = """
    SELECT page_view_id, if(as_bot = as_person, NULL, as_bot)
    FROM (
        SELECT page_view_id, count(*) FILTER (bot_ind = 1) > 0 AS as_bot,
               count(*) FILTER (bot_ind = 0) > 0 AS as_person
        FROM fact_clickstream GROUP BY ALL
    )
    """
    assert_rows_equal(
        scored_df.select("page_view_id", "known_bot"),
        fetch_duckdb_rows(labels_sql, medium_dir),
    )
    scored_pdf = scored_df.toPandas()
    test_pdf = scored_pdf[scored_pdf.role == "test"]
    assert scored_pdf.score.between(0, 1).all()
    assert area_under_roc(test_pdf.known_bot.astype(bool), test_pdf.score) >= 0.75


def test_bot_scores_when_training_set_has_no_bots(spark):
    bot_flags = [(1, 0), (1, 2), (2, 0), (2, 1), (5, 1)]
    clicks = [(view_id, None, None, flag) for view_id, flag in bot_flags]
    assert_rows_equal(
        bots.score_bots(make_sources(spark, {CLICKS: clicks})),
        [
            (1, "train", False, 1 / 3),
            (2, "unlabelled", None, 1 / 3),
            (5, "test", True, 1 / 3),
        ],
    )


def test_forecast_outperforms_seasonal_naive_baseline(spark, medium_dir):
    daily_sql = f"""
    SELECT browse_header, log_date, sum(deal_impressions) FROM ({DEAL_ROLLUP}) GROUP BY ALL
    """
    series = Counter(
        {
            (header, day): total
            for header, day, total in fetch_duckdb_rows(daily_sql, medium_dir)
        }
    )
    rows = queries.header_impression_forecast(spark, medium_dir).collect()
    assert len(rows) == 28 * len(
        {header for header, day in series if day < date(2015, 7, 1)}
    )

    error = naive_error = 0
    for header, day, actual, predicted in rows:
        assert actual == series[header, day] and predicted >= 0
        error += abs(predicted - actual)
        naive_error += abs(
            series[header, day - timedelta(weeks=(day.day + 6) // 7)] - actual
        )
    assert error < 0.9 * naive_error


def test_forecast_captures_seasonality_and_trend_but_ignores_outliers_and_future_data(
    spark,
):
    def true_value(day_index):
        return (100 + 10 * (day_index // 7)) * (1 if day_index % 7 < 5 else 2)

    days = [date(2015, 1, 5) + timedelta(day_index) for day_index in range(80)]
    series = {day_index: true_value(day_index) for day_index in range(70)} | {
        66: 9000,
        70: 9000,
    }
    rows = [
        *((None, days[n], total) for n, total in series.items()),
        ("new", days[71], 5),
    ]
    rollup_df = make_df(
        spark, "browse_header string, log_date date, deal_impressions bigint", *rows
    )
    assert_rows_equal(
        forecast.forecast_header_impressions(rollup_df, days[69], days_ahead=10),
        [
            (None, days[n], series.get(n, 0), float(true_value(n)))
            for n in range(70, 80)
        ],
    )


def test_oldest_observations_influence_forecast():
    assert forecast.forecast_series([10, 10, *[20] * 7], 1) == [30]
    assert forecast.forecast_series([*[50] * 7 * 60, *range(50, 232)], 1)[0] < 200


@pytest.mark.parametrize("series", [[0] * 7, [1, *[0] * 7] * 7, list(range(70, 0, -5))])
def test_forecast_is_finite_and_non_negative_for_sparse_or_declining_series(series):
    assert all(0 <= value < 100 for value in forecast.forecast_series(series, 28))


def test_segments_explain_most_of_the_variance(spark, medium_dir):
    segments_df = queries.deal_segments(spark, medium_dir)
    features_sql = f"""
    SELECT content_name, sum(deal_impressions) AS total,
           sum(if(page_campaign IS NULL, 0, deal_impressions)) / total,
           sum(if(browse_header = 'query-search', deal_impressions, 0)) / total, sum(orders) / total
    FROM ({DEAL_ROLLUP}) GROUP BY content_name
    """
    assert_rows_equal(
        segments_df.drop("segment"), fetch_duckdb_rows(features_sql, medium_dir)
    )
    features_pdf = segments_df.drop("content_name").toPandas().set_index("segment")
    features_pdf["impressions"] = np.log(features_pdf.impressions)
    features_pdf = (features_pdf - features_pdf.mean()) / features_pdf.std(ddof=0)
    squared_residuals = (
        features_pdf - features_pdf.groupby("segment").transform("mean")
    ) ** 2
    assert set(features_pdf.index) == set(range(6))
    assert squared_residuals.to_numpy().mean() <= 0.5


@pytest.mark.parametrize(
    "impressions, segment_count", [([], 0), ([4, 4], 1), ([4, 4, 9], 2)]
)
def test_fewer_distinct_deals_than_segments(spark, impressions, segment_count):
    schema = "content_name string, page_campaign string, browse_header string, deal_impressions int"
    rows = (
        (f"d{index}", None, None, total, 0) for index, total in enumerate(impressions)
    )
    segments_df = segments.cluster_deals(make_df(spark, f"{schema}, orders int", *rows))
    assert segments_df.select("segment").dropna().distinct().count() == segment_count
