"""Test the models against NumPy reference fits and evaluate them on held-out data."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel

from marketmart import sql_statements
from marketmart.jobs import JOBS
from marketmart.models import (
    high_impact,
    risk_clusters,
    sector_classifier,
    unemployment_forecast,
)
from marketmart.models.volume_response import price_move_volume_model
from tests.odd_rows import EDGE_CASE_ROWS, company, price, labor_report
from tests.support import (
    assert_rows_equal,
    make_df,
    collect_rows,
    run_sql,
    sample_data_dir,
    write_staging,
)


@pytest.fixture(params=["sample", "odd"])
def folder(request, odd_dir):
    return odd_dir if request.param == "odd" else sample_data_dir("sf0.01")


def query_to_pandas(query: str, staging_dir: str) -> pd.DataFrame:
    return run_sql(sql_statements.with_shared_definitions(query), staging_dir).df()


def fit_ols_if_full_rank(
    features: pd.DataFrame, target: pd.Series
) -> np.ndarray | None:
    design_matrix = np.column_stack([np.ones(len(target)), features])
    weights, _, rank, _ = np.linalg.lstsq(design_matrix, target)
    return weights if rank == design_matrix.shape[1] else None


def roc_area(scores: pd.Series, labels: pd.Series) -> float:
    n_pos, n_neg = labels.sum(), (~labels).sum()
    return (scores.rank()[labels].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


@pytest.mark.parametrize(
    "name", [n for n, job in JOBS.items() if ".models." in job.__module__]
)
def test_empty_input_returns_no_rows(spark, empty_dir, name):
    assert JOBS[name](spark, empty_dir).collect() == []


def test_volume_response_matches_ols_fit(spark, folder):
    query = """
        SELECT
            sector, ln(1 + greatest(percent, 0)) AS rise, ln(1 + greatest(-percent, 0)) AS fall,
            ln(volume) - avg(ln(volume)) OVER (PARTITION BY symbol) AS y
        FROM facts WHERE open_price > 0 AND close_price > 0 AND volume > 0
    """
    expected = []
    for sector, group in query_to_pandas(query, folder).groupby("sector"):
        weights = fit_ols_if_full_rank(group[["rise", "fall"]], group.y)
        if weights is None or group.y.std() < 1e-12:
            expected.append((sector, len(group), None, None, None, None))
        else:
            residuals = group.y - weights[0] - group[["rise", "fall"]] @ weights[1:]
            expected.append(
                (sector, len(group), *weights, 1 - residuals.var() / group.y.var())
            )
    assert_rows_equal(price_move_volume_model(spark, folder), expected)


def test_volume_response_is_null_for_degenerate_input(spark, tmp_path):
    cases = {
        "two points": [(11.0, 5), (11.0, 7), (9.0, 9), (9.0, 4), (9.0, 3)],
        "only rises": [(11.0, 5), (12.0, 7), (13.0, 9)],
        "fixed volume": [(11.0, 7), (12.0, 7), (9.0, 7), (8.0, 7), (10.0, 7)],
    }
    staging_dir = write_staging(
        tmp_path,
        companies=[company(name, sector=name) for name in cases],
        stock_prices=[
            price(name, "2023-1-2", 10.0, *point)
            for name in cases
            for point in cases[name]
        ],
    )
    expected = [(name, len(cases[name]), None, None, None, None) for name in cases]
    assert_rows_equal(price_move_volume_model(spark, staging_dir), expected)


def test_unemployment_forecast_matches_ols_fit(spark, warehouse):
    query = """
        WITH r AS (
            SELECT state_area, date_trunc('month', report_date) AS m, avg(unemployment_rate) AS rate
            FROM labor GROUP BY ALL
        ),
        b AS (
            SELECT date_trunc('month', trade_date) AS m, avg((change > 0)::INT) AS share
            FROM prices GROUP BY ALL
        )
        SELECT r.state_area, r.m, r1.rate AS r1, r.rate, b1.share AS b1, b2.share AS b2
        FROM r JOIN r r1 ON r1.state_area = r.state_area AND r1.m = r.m - INTERVAL 1 MONTH
        JOIN b b1 ON b1.m = r.m - INTERVAL 1 MONTH JOIN b b2 ON b2.m = r.m - INTERVAL 2 MONTH
    """
    staging_dir = sample_data_dir("sf0.01")
    feature_cols = ["r1", "b1", "b2"]
    examples = query_to_pandas(query, staging_dir).dropna()
    train = examples[examples.m < "2023-01-01"]
    test = examples[examples.m >= "2023-01-01"]
    weights = fit_ols_if_full_rank(train[feature_cols], train.rate)
    predicted = weights[0] + test[feature_cols] @ weights[1:]

    result_df = unemployment_forecast.unemployment_forecast_model(
        spark, staging_dir, warehouse.root
    )

    expected = zip(test.state_area, test.m.dt.date, test.r1, test.rate, predicted)
    assert_rows_equal(result_df, list(expected))
    model_df = warehouse.read(unemployment_forecast.FORECAST_MODEL).drop(
        "no_change_rmse"
    )
    assert_rows_equal(
        model_df, [(*weights, np.sqrt(np.mean((predicted - test.rate) ** 2)))]
    )


@pytest.mark.parametrize(
    "closes", [(11.0, 11.0), (11.0, 9.0)], ids=["constant", "collinear"]
)
def test_unemployment_forecast_is_null_when_rank_deficient(spark, tmp_path, closes):
    months = [f"2022-{month}-01" for month in range(1, 13)] + ["2023-01-01"]
    staging_dir = write_staging(
        tmp_path,
        labor_stats=[
            labor_report("Ohio", day, n * n % 7 + 0.1) for n, day in enumerate(months)
        ],
        stock_prices=[
            price("A", day, 10.0, closes[n % 2]) for n, day in enumerate(months)
        ],
    )
    result_df = unemployment_forecast.unemployment_forecast_model(spark, staging_dir)
    assert collect_rows(result_df, "state_area", "predicted_rate") == [("Ohio", None)]


def test_event_classifier_scores_exactly_the_days_with_enough_history(spark, folder):
    query = """
        SELECT symbol, trade_date, avg(max(move)) OVER recent, max(move) > 0.05
        FROM prices WHERE open_price > 0 AND move NOTNULL AND symbol NOTNULL AND trade_date NOTNULL
        GROUP BY symbol, trade_date
        WINDOW recent AS (
            PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING
        )
        QUALIFY count(*) OVER recent = 10 AND trade_date >= DATE '2023-01-01'
    """
    result_df = high_impact.high_impact_event_classifier(spark, folder)
    expected = run_sql(sql_statements.with_shared_definitions(query), folder).fetchall()
    assert_rows_equal(
        result_df.where("probability BETWEEN 0 AND 1").drop("probability"), expected
    )


def test_event_classifier_beats_trailing_move_and_constant_baselines(spark, warehouse):
    result_df = high_impact.high_impact_event_classifier(
        spark, sample_data_dir("sf0.01"), warehouse.root
    )
    predictions = result_df.toArrow().to_pandas()
    model_row = warehouse.read(high_impact.HIGH_IMPACT_MODEL).first()
    auc = roc_area(predictions.probability, predictions.is_high)
    assert auc > roc_area(predictions.trailing_move, predictions.is_high)
    assert model_row.roc_area == pytest.approx(auc, abs=1e-3)
    assert model_row.brier_score == pytest.approx(
        np.mean((predictions.probability - predictions.is_high) ** 2)
    )
    assert model_row.brier_score < np.mean(
        (model_row.training_share - predictions.is_high) ** 2
    )


def test_event_classifier_does_not_leak_same_day_or_future_data(
    spark, odd_dir, tmp_path
):
    days = [
        day
        for symbol, day, *_ in EDGE_CASE_ROWS["stock_prices"]
        if symbol == "LONG" and day > "2023-02"
    ]
    shock_prices = [price("LONG", day, 10.0, 90.0) for day in days]
    shocked_dir = write_staging(
        tmp_path, stock_prices=EDGE_CASE_ROWS["stock_prices"] + shock_prices
    )
    prediction_dfs = [
        high_impact.high_impact_event_classifier(spark, staging_dir).drop("is_high")
        for staging_dir in (odd_dir, shocked_dir)
    ]
    baseline_df, shocked_df = [
        df.where(f"trade_date <= '{min(days)}'") for df in prediction_dfs
    ]
    assert_rows_equal(baseline_df, collect_rows(shocked_df))


def test_event_probability_is_zero_without_positive_training_examples(spark, tmp_path):
    days = [f"2022-12-{day}" for day in range(1, 20)] + ["2023-01-02"]
    staging_dir = write_staging(
        tmp_path, stock_prices=[price("A", day, 10.0, 10.1) for day in days]
    )
    result_df = high_impact.high_impact_event_classifier(spark, staging_dir)
    assert collect_rows(result_df, "probability") == [(0.0,)]


def test_symbols_are_assigned_to_nearest_centroid(spark, folder, warehouse):
    clusters_df = risk_clusters.symbol_risk_clusters(spark, folder, warehouse.root)
    query = """
        SELECT symbol, volatility, avg(volume) FROM prices JOIN symbol_risks USING (symbol)
        WHERE volatility > 1e-9 GROUP BY ALL HAVING avg(volume) > 0
    """
    expected = query_to_pandas(query, folder).itertuples(index=False, name=None)
    assert_rows_equal(clusters_df.drop("cluster_no"), list(expected))

    assignments = clusters_df.toArrow().to_pandas()
    log_features = np.log(assignments[list(risk_clusters.CLUSTER_FEATURES)])
    scaled_features = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = scaled_features.groupby(assignments.cluster_no).mean()
    distances = np.linalg.norm(
        scaled_features.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert (
        list(centroids.index) == [1, 2, 3]
        and centroids.volatility.is_monotonic_increasing
    )
    assert np.mean(distances.argmin(axis=1) + 1 == assignments.cluster_no) >= 0.98
    model_df = warehouse.read(risk_clusters.RISK_CLUSTER_MODEL)
    expected = [(*key, coordinate) for key, coordinate in centroids.stack().items()]
    assert_rows_equal(model_df.select("cluster_no", "measure", "centre"), expected)


@pytest.mark.parametrize(
    "closes", [[11.0] * 3, [11.0, 11.0, 12.0], [11.0] * 200 + [11.01, 19.0]]
)
def test_few_distinct_feature_vectors_get_one_cluster_each(spark, tmp_path, closes):
    prices = [
        price(f"S{i}", "2023-01-02", 10.0, close)
        for i, max_close in enumerate(closes)
        for close in (10.0, max_close)
    ]
    result_df = risk_clusters.symbol_risk_clusters(
        spark, write_staging(tmp_path, stock_prices=prices)
    )
    expected = [
        (f"S{n}", sorted(set(closes)).index(close) + 1)
        for n, close in enumerate(closes)
    ]
    assert_rows_equal(result_df.select("symbol", "cluster_no"), expected)


def test_sector_classifier_beats_majority_baseline_and_saved_model_predicts(
    spark, warehouse
):
    staging_dir = sample_data_dir("sf0.01")
    result_df = sector_classifier.sector_from_summary_classifier(
        spark, staging_dir, warehouse.root
    )
    predictions = result_df.toArrow().to_pandas()
    labelled = predictions.dropna(subset="stated_sector")
    train = labelled[~labelled.held_out]
    test = labelled[labelled.held_out]
    held_out_by_symbol = labelled.groupby("symbol").held_out
    error_rate = np.mean(test.predicted_sector != test.stated_sector)

    query = "FROM companies WHERE symbol NOTNULL AND long_business_summary <> ''"
    assert len(predictions) == len(query_to_pandas(query, staging_dir))
    assert (
        predictions.held_out.sum() == len(test)
        and held_out_by_symbol.nunique().max() == 1
    )
    assert 0.1 <= held_out_by_symbol.max().mean() <= 0.3
    assert set(predictions.predicted_sector) <= set(train.stated_sector)
    assert error_rate <= 0.3 * np.mean(
        test.stated_sector != train.stated_sector.mode()[0]
    )

    model_row = warehouse.read(sector_classifier.SECTOR_MODEL).first()
    assert model_row.accuracy == pytest.approx(1 - error_rate)
    # Synthetic business summary.
    summary = "Supplies antibodies and diagnostics to clinics."
    unseen_df = make_df(
        spark, "long_business_summary string", [(summary,), (summary.upper(),)]
    )
    scored_df = PipelineModel.load(model_row.model_path).transform(unseen_df)
    assert collect_rows(scored_df, "predicted_sector") == [("HEALTHCARE",)] * 2


@pytest.mark.parametrize(("sector", "proposed"), [(" fuels", "FUELS"), (None, None)])
def test_sector_classifier_predicts_only_class_or_null_if_unlabelled(
    spark, tmp_path, sector, proposed
):
    companies = [
        company(f"S{n}", sector=sector, long_business_summary="...") for n in range(9)
    ]
    staging_dir = write_staging(tmp_path, companies=companies)
    result_df = sector_classifier.sector_from_summary_classifier(spark, staging_dir)
    assert collect_rows(result_df, "predicted_sector") == [(proposed,)] * 9


def test_sector_classifier_accepts_blank_label_and_summary_without_tokens(
    spark, tmp_path
):
    summary_by_sector = {"  ": "sells nothing", "Fuels": "drills wells", None: "1984"}
    companies = [
        company(f"S{i}", sector=sector, long_business_summary=summary)
        for i in range(9)
        for sector, summary in summary_by_sector.items()
    ]
    staging_dir = write_staging(tmp_path, companies=companies)
    result_df = sector_classifier.sector_from_summary_classifier(spark, staging_dir)
    prediction_by_label = dict(
        collect_rows(result_df, "stated_sector", "predicted_sector")
    )
    assert prediction_by_label.pop(None) in ("", "FUELS")
    assert prediction_by_label == {"": "", "FUELS": "FUELS"}
