"""Evaluate models on held-out data and check that it does not leak into their predictions."""

from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from starmart.jobs import TOPICS
from starmart.models.destinations import recommend, recommend_destinations
from starmart.models.fares import estimate_missing_fares, score_fares
from starmart.models.forecast import forecast_airline_tickets, forecast_year
from starmart.models.linear import fit_logistic
from starmart.models.premium import predict_premium_class
from starmart.models.renewal import predict_membership_renewal
from starmart.models.segments import assign_segments, segment_passengers
from tests.compare import assert_same_rows, sorted_rows, run_sql
from tests.made_up import make_edge_case_tables, write_sources

ROUTED_TICKETS_SQL = (
    "ticket_transactions JOIN flights USING (flightid) JOIN routes USING (routeid)"
)
VISITS_SQL = f"""
    SELECT DISTINCT passid, destairportid, year(flightdate) >= 2014 FROM {ROUTED_TICKETS_SQL}
    WHERE passid IS NOT NULL AND destairportid IS NOT NULL AND flightdate IS NOT NULL
"""

# SQL for each job's expected rows, excluding the final prediction column.
ROWS_TO_PREDICT = {
    estimate_missing_fares: """
        SELECT flightid, if(fare > 0 AND flightdate IS NOT NULL, 'test', 'repair'), fare
        FROM flights WHERE (fare > 0 AND year(flightdate) < 2014) IS NOT TRUE
    """,
    predict_premium_class: """
        SELECT flightid, passid, bool_or(totalpaid >= 1.5 * fare)
        FROM ticket_transactions JOIN flights USING (flightid) JOIN passengers USING (passid)
        WHERE totalpaid IS NOT NULL AND fare > 0 AND year(flightdate) >= 2014 GROUP BY ALL
    """,
    predict_membership_renewal: """
        SELECT DISTINCT passid, membershiptypeid, joindate, enddate, EXISTS (
            FROM membershipjoinrecords later
            WHERE later.passid = t.passid AND later.joindate > t.joindate
              AND later.joindate <= t.enddate + 30)
        FROM membershipjoinrecords t
        WHERE passid IS NOT NULL AND membershiptypeid IS NOT NULL
          AND enddate >= joindate AND year(enddate) = 2013
    """,
    segment_passengers: """
        SELECT passid, age, count(*), avg(totalpaid)
        FROM ticket_transactions JOIN passengers USING (passid)
        WHERE age >= 0 AND totalpaid > 0 GROUP BY ALL
    """,
    forecast_airline_tickets: f"""
        WITH flown AS (
            SELECT airlineid, date_trunc('month', flightdate)::DATE AS m, 1 AS one FROM {ROUTED_TICKETS_SQL})
        SELECT airlineid, m, count(one)
        FROM (SELECT DISTINCT airlineid, make_date(2014, unnest(range(1, 13)), 1) AS m
              FROM flown WHERE year(flown.m) < 2014 AND airlineid IS NOT NULL)
        LEFT JOIN flown USING (airlineid, m) GROUP BY ALL
    """,
}


def area_under_curve(labels: pd.Series, scores: pd.Series) -> float:
    n_pos, n_neg = labels.sum(), (~labels).sum()
    return (scores.rank()[labels].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


def read_visits(source_dir):
    """Return each passenger's destinations, split into train (before 2014) and test sets."""
    train_visits = defaultdict(set)
    test_visits = defaultdict(set)
    for passenger, airport, is_test in sorted_rows(run_sql(source_dir, VISITS_SQL)):
        (test_visits if is_test else train_visits)[passenger].add(airport)
    return train_visits, test_visits


def collect_recommendations(spark, source_dir):
    recs = defaultdict(list)
    for passenger, rank, airport in sorted_rows(
        recommend_destinations(spark, source_dir)
    ):
        recs[passenger].append(airport)
        assert rank == len(recs[passenger])
    return recs


@pytest.mark.parametrize("sources", ["awkward_dir", "example_dir"])
@pytest.mark.parametrize("job", ROWS_TO_PREDICT)
def test_every_row_has_finite_non_negative_prediction(spark, request, job, sources):
    source_dir = request.getfixturevalue(sources)
    result = sorted_rows(job(spark, source_dir))
    expected = sorted_rows(run_sql(source_dir, ROWS_TO_PREDICT[job]))
    assert_same_rows([row[:-1] for row in result], expected)
    assert all(np.isfinite(row[-1]) and row[-1] >= 0 for row in result)


@pytest.mark.parametrize("job", TOPICS["Models"])
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert sorted_rows(job(spark, empty_dir)) == []


@pytest.mark.parametrize(
    ("job", "outcome"),
    [
        (estimate_missing_fares, "fare"),
        (predict_premium_class, "is_premium"),
        (predict_membership_renewal, "renewed"),
        (forecast_airline_tickets, "actual_tickets"),
        (recommend_destinations, ""),
    ],
)
def test_future_data_does_not_leak_into_predictions(
    spark, awkward_dir, tmp_path, job, outcome
):
    tables = make_edge_case_tables()
    holdout = [
        f for f in tables["flights"] if f["flightdate"] and f["flightdate"].year >= 2014
    ]
    holdout_ids = {flight["flightid"] for flight in holdout}
    tickets = tables["ticket_transactions"]
    if job is predict_premium_class:
        for ticket in tickets:
            if ticket["flightid"] in holdout_ids and ticket["totalpaid"] is not None:
                ticket["totalpaid"] = 5000
    else:
        tables["ticket_transactions"] = [
            t for t in tickets if t["flightid"] not in holdout_ids
        ]
        for flight in holdout:
            flight["fare"] = flight["fare"] and flight["fare"] * 9
        tables["membershipjoinrecords"] += [
            {"passid": passenger, "joindate": date(2013, 12, 31)}
            for passenger in range(60)
        ]
    original_df = job(spark, awkward_dir)
    altered_df = job(spark, write_sources(tmp_path, tables))
    assert not outcome or sorted_rows(original_df.select(outcome)) != sorted_rows(
        altered_df.select(outcome)
    )
    assert_same_rows(
        sorted_rows(original_df.drop(outcome)), sorted_rows(altered_df.drop(outcome))
    )


def test_fare_model_beats_median_and_saved_model_scores_new_flights(
    spark, sample_dir, tmp_path
):
    test_pdf = (
        estimate_missing_fares(spark, sample_dir, tmp_path)
        .where("role = 'test'")
        .toPandas()
    )
    median_sql = "SELECT median(fare::DOUBLE) FROM flights WHERE fare > 0 AND year(flightdate) < 2014"
    ((median,),) = sorted_rows(run_sql(sample_dir, median_sql))
    fares = test_pdf.fare.astype(float)
    assert (fares - test_pdf.predicted_fare).abs().mean() < 0.25 * (
        fares - median
    ).abs().mean()

    new_flights_df = spark.createDataFrame(
        [(500.0, None, None, None), (9000.0, None, None, None)],
        "km double, flightdate date, airlineid long, routeid long",
    )
    (*_, short_haul_fare), (*_, long_haul_fare) = sorted_rows(
        score_fares(new_flights_df, tmp_path)
    )
    assert 0 < 3 * short_haul_fare < long_haul_fare


@pytest.mark.parametrize("job", [predict_premium_class, predict_membership_renewal])
def test_classifiers_meet_auc_threshold_and_are_calibrated(spark, sample_dir, job):
    scored_pdf = job(spark, sample_dir).toPandas()
    labels = scored_pdf.iloc[:, -2]
    probabilities = scored_pdf.iloc[:, -1]
    assert probabilities.between(0, 1).all()
    assert area_under_curve(labels, probabilities) > 0.68
    assert probabilities.mean() == pytest.approx(labels.mean(), abs=0.04)


def test_segments_are_compact_and_reproducible_from_saved_model(
    spark, sample_dir, tmp_path
):
    result_df = segment_passengers(spark, sample_dir, tmp_path)
    pdf = result_df.toPandas()
    features = np.column_stack([pdf.age, np.log(pdf.tickets), np.log(pdf.mean_paid)])
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array(
        [features[pdf.segment == segment].mean(axis=0) for segment in range(5)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert squared_distances[pdf.index, pdf.segment].sum() < 0.5 * (features**2).sum()
    assert (squared_distances.argmin(axis=1) == pdf.segment).mean() > 0.98
    assert sorted_rows(
        assign_segments(result_df.drop("segment"), tmp_path)
    ) == sorted_rows(result_df)


@pytest.mark.parametrize("sources", ["awkward_dir", "example_dir"])
def test_recommendations_fill_top_k_with_unvisited_destinations(
    spark, request, sources
):
    source_dir = request.getfixturevalue(sources)
    train_visits, _ = read_visits(source_dir)
    catalog = set().union(*train_visits.values())
    recs = collect_recommendations(spark, source_dir)
    assert set(recs) <= set(train_visits)
    for passenger, visited in train_visits.items():
        assert set(recs[passenger]) <= catalog - visited
        assert len(set(recs[passenger])) == min(5, len(catalog - visited))


def test_recommendations_beat_popularity_baseline(spark, sample_dir):
    train_visits, test_visits = read_visits(sample_dir)
    visitor_counts = Counter(
        airport for visited in train_visits.values() for airport in visited
    )
    popular = sorted(
        visitor_counts, key=lambda airport: (-visitor_counts[airport], airport)
    )
    baseline = {
        p: [a for a in popular if a not in visited][:5]
        for p, visited in train_visits.items()
    }

    def count_hits(recs):
        return sum(
            bool(test_visits[passenger] & set(airports))
            for passenger, airports in recs.items()
        )

    assert count_hits(collect_recommendations(spark, sample_dir)) > 1.12 * count_hits(
        baseline
    )


def test_forecast_beats_seasonal_naive_baseline(spark, sample_dir):
    counts_sql = f"""
        SELECT airlineid, month(flightdate), count(*) FROM {ROUTED_TICKETS_SQL}
        WHERE year(flightdate) = 2013 GROUP BY ALL
    """
    last_year = Counter(
        {(a, month): n for a, month, n in sorted_rows(run_sql(sample_dir, counts_sql))}
    )
    result = sorted_rows(forecast_airline_tickets(spark, sample_dir))
    model_sse = sum((forecast - actual) ** 2 for *_, actual, forecast in result)
    baseline_sse = sum(
        (last_year[a, start.month] - actual) ** 2 for a, start, actual, _ in result
    )
    assert model_sse < 0.7 * baseline_sse


def test_forecast_extrapolates_trend_and_seasonality(spark):
    def get_ticket_count(month):
        return (1000 + 10 * (month - 2008 * 12)) * (3 if month % 12 == 6 else 1)

    rows = [
        (1, month, get_ticket_count(month)) for month in range(2008 * 12, 2015 * 12)
    ]
    monthly_df = spark.createDataFrame(rows, "airlineid long, month int, tickets long")
    for *_, actual, forecast in sorted_rows(forecast_year(monthly_df, 2014)):
        assert forecast == pytest.approx(actual, rel=0.01)


@pytest.mark.parametrize(
    ("months", "swing", "slope"),
    [(108, 0.3, 0), (108, 0, 5), (23, 0.3, 10), (400, 0.3, 2)],
    ids=["opposite seasons", "opposite trends", "23 months", "33 years"],
)
def test_forecast_fits_trend_and_seasonality_per_airline(spark, months, swing, slope):
    cutoff = 2014 * 12
    poisson = np.random.default_rng(0).poisson
    counts = {
        (sign, month): poisson(
            (1000 + sign * slope * (month - cutoff)) * (1 + sign * swing * season)
        )
        for sign in (1, -1)
        for month in range(cutoff - months, cutoff + 12)
        for season in [np.sin(month * np.pi / 6)]
    }
    rows = [(*key, int(tickets)) for key, tickets in counts.items()]
    monthly_df = spark.createDataFrame(rows, "airlineid long, month int, tickets long")
    result = sorted_rows(forecast_year(monthly_df, 2014))
    model_sse = sum((forecast - actual) ** 2 for *_, actual, forecast in result)
    baseline_sse = sum(
        (counts[a, cutoff + start.month - 13] - n) ** 2 for a, start, n, _ in result
    )
    assert model_sse < 0.8 * baseline_sse


def test_recommendations_use_every_airport_in_passenger_history(spark):
    # Passenger 0 mostly uses airports 1 to 6, but only airport 7 co-occurs with a new destination.
    flights = [(0, airport, airport + 1) for airport in (1, 3, 5)] * 3 + [(0, 7, 1)] * 2
    flights += [(passenger, 7, 100) for passenger in range(1, 200)]
    flights += [(passenger, 8, 101) for passenger in range(200, 410)]
    history_df = spark.createDataFrame(
        flights, ["passid", "sourceairportid", "destairportid"]
    )
    assert sorted_rows(recommend(history_df, count=2).where("passid = 0")) == [
        (0, 1, 100),
        (0, 2, 101),
    ]


def test_logistic_regression_handles_small_scale_features(spark):
    df = spark.range(2000).selectExpr("id / 20000 AS x", "id >= 1000 AS high")
    features = {"x": col("x")}
    model = fit_logistic(df, features, col("high"))
    assert df.where((model.probability(features) > 0.5) != col("high")).count() < 10
