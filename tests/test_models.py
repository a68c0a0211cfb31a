"""Tests that models beat baselines on held-out data, recover known effects and avoid leakage."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pytest

from clickledger.functions.dates import date_range
from clickledger.models import (
    conversions,
    experiments,
    forecast,
    media_mix,
    products,
    segments,
    spend_response,
)
from clickledger.models.least_squares import fit_coefficients, gram_matrices
from tests.inputs import direct_row, fact_row, make_facts_df, make_df, write_inputs


def absolute_error(rows, prediction_col, actual_col):
    return sum(abs(row[prediction_col] - float(row[actual_col])) for row in rows)


class TestProductSuggestions:
    @pytest.mark.parametrize("tables", ["medium_tables", "large_tables"])
    def test_holdout_error_is_at_most_half_of_majority_class_baseline(
        self, spark, request, tables
    ):
        rows = products.predict_campaign_product(
            spark, request.getfixturevalue(tables)
        ).collect()
        train_labels = [row.known_product for row in rows if row.subset == "train"]
        holdout_rows = [row for row in rows if row.subset == "test"]
        majority_class = max(set(train_labels), key=train_labels.count)
        error_count = sum(
            row.predicted_product != row.known_product for row in holdout_rows
        )
        assert len(holdout_rows) >= 50
        assert error_count <= 0.5 * sum(
            row.known_product != majority_class for row in holdout_rows
        )
        assert {row.predicted_product for row in rows} <= set(train_labels)
        assert all(0 <= row.confidence <= 1 for row in rows)

    def test_only_training_labels_are_learned(self, spark, tmp_path):
        train_ts = datetime(2020, 12, 31, 23, 59)
        test_ts = datetime(2021, 1, 1)
        examples = [
            *[("Yd_card_1", "Карта", train_ts), ("yd_card_1", "Кредит", test_ts)],
            *[("yd_card_2", "Карта", train_ts), ("yd_card_6", "Вклад", test_ts)],
            *[
                ("yd_loan_3", label, train_ts)
                for label in ("Кредит", "НД", "нд (архив)")
            ],
            *[("yd_loan_4", "Кредит", train_ts), ("yd_loan_5", "Кредит", train_ts)],
            *[
                ("yd_card_7", None, train_ts),
                ("", "НД", train_ts),
                (None, "Карта", train_ts),
            ],
        ]
        direct = [
            direct_row(campaign=c, product=p, loaded_at=ts) for c, p, ts in examples
        ]
        result = products.predict_campaign_product(
            spark, write_inputs(tmp_path, direct=direct)
        )
        assert sorted(row[:4] for row in result.collect()) == [
            ("", "unlabelled", None, "Кредит"),
            ("yd_card_1", "train", "Карта", "Карта"),
            ("yd_card_2", "train", "Карта", "Карта"),
            ("yd_card_6", "test", "Вклад", "Карта"),
            ("yd_card_7", "unlabelled", None, "Карта"),
            ("yd_loan_3", "train", "Кредит", "Кредит"),
            ("yd_loan_4", "train", "Кредит", "Кредит"),
            ("yd_loan_5", "train", "Кредит", "Кредит"),
        ]

    def test_prediction_is_null_without_training_data(self, spark, tmp_path):
        input_dir = write_inputs(tmp_path, direct=[direct_row(campaign="new")])
        result = products.predict_campaign_product(spark, input_dir)
        assert result.collect() == [("new", "test", "Карта", None, None)]


class TestConversions:
    @pytest.mark.parametrize("tables", ["medium_tables", "large_tables"])
    def test_predictions_beat_global_rate_baseline(self, spark, request, tables):
        rows = conversions.conversion_model(
            spark, request.getfixturevalue(tables)
        ).collect()
        baseline_error = absolute_error(rows, "baseline_goals", "goals")
        assert (
            0 < absolute_error(rows, "expected_goals", "goals") <= 0.85 * baseline_error
        )

    def test_unseen_campaign_falls_back_to_placement_rate(self, spark):
        train_rows = [
            fact_row(placement="поиск", clicks=100_000, goals=9000),
            fact_row(placement="сеть", clicks=100_000, goals=1000),
        ]
        scoring_df = make_facts_df(
            spark, [fact_row(campaign="", placement="сеть", clicks=1000)]
        )
        row = conversions.expected_goals(
            make_facts_df(spark, train_rows), scoring_df.drop("goals")
        ).head()
        assert row.baseline_goals == 50
        assert row.expected_goals == pytest.approx(10, rel=0.03)

    @pytest.mark.parametrize(
        ("later_goals", "prior"), [((2, 18), min), ((10, 10), max)]
    )
    def test_selects_weak_prior_only_when_campaign_rates_are_stable(
        self, spark, later_goals, prior
    ):
        train_df, validation_df = (
            make_facts_df(
                spark,
                [
                    fact_row(campaign=name, clicks=100, goals=n)
                    for name, n in zip("ab", goals)
                ],
            )
            for goals in ((2, 18), later_goals)
        )
        assert conversions.choose_prior(train_df, validation_df) == prior(
            conversions.PRIORS
        )

    def test_predicts_zero_without_training_data(self, spark):
        scoring_df = make_facts_df(spark, [fact_row(clicks=10)])
        row = conversions.expected_goals(make_facts_df(spark, []), scoring_df).first()
        assert (row.baseline_goals, row.expected_goals) == (0, 0)


class TestForecast:
    @pytest.mark.parametrize("tables", ["medium_tables", "large_tables"])
    def test_backtest_beats_four_week_mean_baseline(self, spark, request, tables):
        rows = forecast.month_end_cost_forecast(
            spark, request.getfixturevalue(tables)
        ).collect()
        backtest = [row for row in rows if row.origin_date == date(2021, 3, 3)]
        live_forecast = [row for row in rows if row.origin_date == date(2021, 3, 17)]
        baseline_error = absolute_error(backtest, "baseline_cost", "actual_cost")
        assert (
            absolute_error(backtest, "forecast_cost", "actual_cost")
            <= 0.95 * baseline_error
        )
        assert {row.forecast_date.day for row in backtest} == set(range(4, 18))
        assert {row.forecast_date.day for row in live_forecast} == set(range(18, 32))
        assert all(row.actual_cost is None for row in live_forecast)

    def test_projects_weekly_seasonality_and_ignores_data_after_origin(self, spark):
        def get_daily_cost(day):
            return 100 if day.weekday() < 5 else 30

        origin = date(2021, 3, 3)
        rows = [
            fact_row(get_daily_cost(day), stat_date=day)
            for day in date_range(date(2021, 1, 1), origin)
        ]
        rows += [fact_row(9999, stat_date=date(2021, 3, 4))]
        rows += [fact_row(-5, stat_date=origin, product="refund")]
        daily_costs_df = make_facts_df(spark, rows)
        result = forecast.forecast_costs(
            daily_costs_df, origin, date(2021, 3, 17)
        ).collect()
        assert len(result) == 2 * 14
        for row in result:
            expected = (
                (0, -5 / 28)
                if row.product == "refund"
                else (get_daily_cost(row.forecast_date), 80)
            )
            assert (row.forecast_cost, row.baseline_cost) == pytest.approx(expected)

    def test_weekly_seasonality_uses_full_history(self, spark):
        origin = date(2021, 3, 3)
        monday_rows = [
            fact_row(70, stat_date=date(2020, 3, 2) + timedelta(weeks=n))
            for n in range(20)
        ]
        flat_cost_rows = [
            fact_row(10, stat_date=day) for day in date_range(date(2020, 7, 20), origin)
        ]
        result = forecast.forecast_costs(
            make_facts_df(spark, monday_rows + flat_cost_rows), origin, date(2021, 3, 9)
        )
        cost_by_weekday = {
            row.forecast_date.weekday(): row.forecast_cost for row in result.collect()
        }
        assert cost_by_weekday[0] > 3 * cost_by_weekday[1] > 0


class TestSegments:
    @pytest.mark.parametrize("tables", ["small_tables", "large_tables"])
    def test_clustering_converges_with_low_within_cluster_variance(
        self, spark, request, tables
    ):
        result = segments.campaign_segments(
            spark, request.getfixturevalue(tables)
        ).toPandas()
        points = result[list(segments.PROFILE_COLUMNS)].to_numpy()
        points = (points - points.mean(axis=0)) / points.std(axis=0)
        assert sorted(set(result.segment)) == [0, 1, 2, 3, 4]
        centroids = np.stack(
            [points[result.segment == segment].mean(axis=0) for segment in range(5)]
        )
        distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        assert (distances.argmin(axis=1) == result.segment).mean() >= 0.95
        assert ((points - centroids[result.segment]) ** 2).sum() <= 0.5 * (
            points**2
        ).sum()

    @pytest.mark.parametrize("names", ["a", "abc"])
    def test_single_distinct_point_yields_one_segment(self, spark, names):
        facts_df = make_facts_df(
            spark,
            [fact_row(1, campaign=name, clicks=1) for name in names] + [fact_row(1)],
        )
        result = segments.assign_segments(segments.build_campaign_profiles(facts_df))
        assert sorted(result.collect()) == [(name, 0, 0, 0, 0) for name in names]

    def test_assigns_one_segment_per_point_with_fewer_than_k_points(self, spark):
        facts_df = make_facts_df(
            spark, [fact_row(10**n, campaign=str(n), clicks=1) for n in range(3)]
        )
        result = segments.assign_segments(segments.build_campaign_profiles(facts_df))
        assert sorted(row.segment for row in result.collect()) == [0, 1, 2]


class TestMediaMix:
    def test_fit_matches_ols_unless_nonnegativity_constraint_is_active(self, spark):
        rng = np.random.default_rng(1)
        features = rng.normal(size=(500, 4))
        target = features @ [2.0, 0.5, -1.0, 3.0] + rng.normal(size=500)
        rows = [(vector,) for vector in np.column_stack([features, target]).tolist()]
        df = make_df(spark, "vector array<double>", rows).repartition(3)
        gram = gram_matrices(df, lambda row: [(1, row.vector[None])])[1]
        assert fit_coefficients(gram, 2, 0) == pytest.approx(
            np.linalg.lstsq(features, target)[0]
        )
        assert fit_coefficients(gram, 3, 0)[2] == 0

    def test_fit_is_numerically_stable_with_collinear_controls(self):
        feature, control, noise = np.random.default_rng(1).normal(size=(3, 100))
        rows = np.column_stack(
            [feature, control, control, 2 * feature + control + noise]
        )
        gram = rows.T @ rows
        perturbed_gram = gram * (1 + np.diag([0, 1e-14, 0, 0]))
        assert fit_coefficients(perturbed_gram, 1) == pytest.approx(
            fit_coefficients(gram, 1)
        )

    def test_blockwise_gram_matrices_match_per_series_sum(self, monkeypatch):
        rng = np.random.default_rng(1)
        n_channels, n_periods = 3, 12
        monkeypatch.setattr(spend_response, "BLOCK_CELLS", 20 * n_channels * n_periods)
        period_dummies = np.eye(n_periods)[:, 1:]
        shape = spend_response.ResponseShape(0.5, 0.2)
        period_masks = [np.arange(n_periods) // 4 == i for i in range(2)]
        adstock_weights = np.tril(
            0.5 ** (1.0 + np.subtract.outer(range(n_periods), range(n_periods)))
        )
        series, expected = [], 0
        for start in (0, 5, 9) * 30:
            cost = rng.normal(1, 2, (n_periods, n_channels)) * (
                rng.random(n_channels) < 0.8
            )
            revenue = rng.normal(5, 5, (n_periods, n_channels))
            cost[:start] = 0
            period, channel = np.mgrid[start:n_periods, :n_channels].reshape(2, -1)
            amounts = {"cost": cost[start:].ravel(), "revenue": revenue[start:].ravel()}
            series.append({"period": period, "channel": channel, **amounts})
            if start < 8:
                spend, revenue = cost.clip(0), revenue.sum(axis=1)
                mean_nonzero_spend = np.ma.masked_equal(spend, 0).mean(axis=0).filled(1)
                response = (
                    adstock_weights
                    @ spend
                    / (1 + adstock_weights @ spend / mean_nonzero_spend / 4)
                )
                scale = (np.abs(revenue) + spend.sum(axis=1))[start:8].mean()
                rows = np.column_stack([response, scale * period_dummies, revenue])[
                    start:8
                ]
                rows = (rows - rows.mean(axis=0)) / scale**0.5
                expected += np.array(
                    [rows.T * mask[start:8] @ rows for mask in period_masks]
                )

        batch = pa.RecordBatch.from_pylist(series)
        blocks = list(
            spend_response._iter_series_blocks(batch, n_channels, period_dummies)
        )
        grams = sum(
            np.array(list(block.grams([shape], period_masks))) for block in blocks
        )
        assert len(blocks) == 6
        assert grams == pytest.approx(expected, rel=1e-9, abs=1e-9)

    @pytest.mark.parametrize(("decay", "saturation"), [(0.87, 0.33), (0.13, 0.71)])
    def test_attribution_recovers_true_effects_regardless_of_tracked_channel(
        self, spark, decay, saturation
    ):
        rng = np.random.default_rng(1)
        # Fourteen channels in descending order of spend; the last has no effect on revenue.
        coefficients = [*rng.uniform(0.5, 3, 12), 6.0, 0.0]
        days = [date(2020, 3, 1) + timedelta(days=n) for n in range(300)]
        adstock_weights = (1 - decay) * decay ** np.arange(len(days))
        rows = []
        true_effects = np.zeros(len(coefficients))
        for product, scale in (("Карта", 1_000), ("Кредит", 3_000), ("Вклад", 10_000)):
            revenue = scale * np.array(
                [2 + (d.weekday() < 5) + rng.normal(0, 0.02) for d in days]
            )
            for channel, coefficient in enumerate(coefficients):
                spend = (
                    scale * 0.9**channel * rng.exponential(size=len(days))
                ).round(2)
                adstock = np.convolve(spend, adstock_weights)[: len(days)]
                saturation_factor = saturation / (1 - saturation) / spend.mean()
                effect = coefficient * adstock / (1 + saturation_factor * adstock)
                revenue += effect
                true_effects[channel] += effect.sum()
                rows += [
                    fact_row(
                        cost, stat_date=day, product=product, placement=f"{channel:02}"
                    )
                    for day, cost in zip(days, spend, strict=True)
                ]
            rows += [
                fact_row(
                    stat_date=day,
                    product=product,
                    placement="00",
                    revenue=round(amount),
                )
                for day, amount in zip(days, revenue, strict=True)
            ]

        *effective_channels, zero_effect_channel = sorted(
            media_mix.attribute_revenue(make_facts_df(spark, rows)).collect()
        )
        assert effective_channels[-1].tracked_revenue == 0
        assert [row.attributed_revenue for row in effective_channels] == pytest.approx(
            [*true_effects[:-1]], rel=0.1
        )
        for row in effective_channels:
            assert 0 < row.return_low < row.return_on_spend < row.return_high
            assert 0 < row.marginal_return < row.return_on_spend
        assert zero_effect_channel.return_low == 0
        assert zero_effect_channel.return_high < 0.1
        assert (
            zero_effect_channel.decay,
            zero_effect_channel.saturation,
        ) == pytest.approx((decay, saturation), abs=0.04)
        assert zero_effect_channel.holdout_r_squared > 0.9

    def test_edge_case_input_yields_finite_estimates_for_every_paid_channel(
        self, spark, odd_input
    ):
        rows = media_mix.media_mix_attribution(spark, odd_input).collect()
        assert len(rows) > 8
        assert all(0 <= row.attributed_revenue < np.inf for row in rows)
        assert all(
            row.return_low <= row.return_on_spend <= row.return_high < np.inf
            for row in rows
        )

    def test_single_day_of_data_yields_zero_effect(self, spark):
        (row,) = media_mix.attribute_revenue(
            make_facts_df(spark, [fact_row(5, revenue=9)])
        ).collect()
        assert (row.return_on_spend, row.return_low, row.holdout_r_squared) == (
            0,
            0,
            None,
        )


class TestRegionalBooks:
    def test_holdout_lift_adjusts_for_control_market_growth(self, spark, tmp_path):
        baseline_week = date(2020, 9, 28)
        pause_week = experiments.PAUSE_START
        markets = [{"market_id": market_id, "is_control": True} for market_id in (1, 2)]
        markets.append(
            {
                "market_id": 3,
                "is_control": False,
                "paused_source": "a",
                "paused_placement": "b",
            }
        )
        revenue = [
            {
                "revenue_id": 10 * market_id + n,
                "market_id": market_id,
                "week_start": week,
                "revenue_amount": Decimal(amount),
            }
            for market_id, amounts in (
                (1, (100, 110)),
                (2, (100, 130)),
                (3, (200, 180)),
            )
            for n, (week, amount) in enumerate(
                zip((baseline_week, pause_week), amounts)
            )
        ]
        spend_defaults = {
            "week_start": pause_week,
            "placement": "b",
            "cost_amount": Decimal(10),
        }
        spend = [
            spend_defaults
            | {"spend_id": market_id, "market_id": market_id, "traffic_source": source}
            for market_id, source in ((1, "a"), (1, "a"), (2, "A"))
        ]
        input_dir = write_inputs(
            tmp_path, markets=markets, market_spend=spend, market_revenue=revenue * 2
        )
        (row,) = experiments.holdout_lift(spark, input_dir).collect()
        margin = 1.96 * np.std([1.1, 1.3], ddof=1) * 200 * 1.5**0.5 / 20
        assert row[:3] == ("a", "b", 1)
        assert row[3:] == pytest.approx((20, 60, 3, 3 - margin, 3 + margin))

    def test_modelled_returns_correlate_with_experiment_results(
        self, spark, large_tables
    ):
        modelled, measured = (
            [row.return_on_spend for row in sorted(job(spark, large_tables).collect())]
            for job in (media_mix.regional_media_mix, experiments.holdout_lift)
        )
        assert len(modelled) == len(measured) >= 12
        assert np.corrcoef(modelled, measured)[0, 1] > 0.7
