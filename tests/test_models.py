"""Tests that evaluate the models on held-out lots and against naive baselines."""

from collections import Counter
from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import col, lower, when

from lotledger import columns as C
from lotledger.models import anomalies, categories, forecast, segments, tenders
from lotledger.queries import predictions
from lotledger.queries.common import read_lots
from lotledger.queries.predictions import CUTOFF
from tests.builders import euros, lot, make_lots_df
from tests.comparison import sort_rows, rows_of, run_sql

BEFORE_CUTOFF_SQL = f"FROM awarded_lots WHERE {C.DATE} < '{CUTOFF}'"
LATER_DATE = date(2025, 6, 1)


def test_type_classifier_halves_majority_class_error_rate(spark, data_dir):
    pdf = predictions.predict_contract_type(spark, data_dir).toPandas()
    ((majority_class,),) = run_sql(
        data_dir, f"SELECT mode({C.CONTRACT_TYPE}) {BEFORE_CUTOFF_SQL}"
    )
    labelled_pdf = pdf[pdf[C.CONTRACT_TYPE] != "Desconocido"]
    labels = labelled_pdf[C.CONTRACT_TYPE]
    assert 500 <= len(labelled_pdf) < len(pdf)
    assert (labelled_pdf.predicted_type != labels).sum() <= (
        labels != majority_class
    ).sum() / 2
    assert pdf.predicted_type.isin(tenders.TYPE_CLASSES).all()
    assert pdf.groupby(pdf[C.TITLE].str.lower()).predicted_type.nunique().max() == 1


def test_type_classifier_learns_from_few_distinct_titles_and_one_rare_word(spark):
    type_by_title = {"Papel": "Suministros", "Limpieza": "Servicios", "Aceras": "Obras"}
    train_examples = (
        [*type_by_title.items()] * 50
        + [("Papel", "Suministros")] * 9
        + [("Puente", "Obras")]
    )
    lots = [
        lot(titulo_del_contrato=title, tipo_de_contrato=label)
        for title, label in train_examples
    ]
    expected = type_by_title | {
        "PUENTE nuevo": "Obras",
        "nada": "Suministros",
        None: "Suministros",
    }
    lots += [
        lot(titulo_del_contrato=title, fecha_del_contrato=LATER_DATE)
        for title in expected
    ]
    predictions_df = tenders.predict_contract_type(make_lots_df(spark, lots), CUTOFF)
    assert dict(rows_of(predictions_df, C.TITLE, "predicted_type")) == expected


def test_award_model_handles_high_cardinality_procedures(spark):
    lots = (
        lot(
            amount=10 ** (1 + n % 4),
            procedimiento_de_adjudicacion=f"P{n}",
            fecha_del_contrato=day,
        )
        for n in range(700)
        for day in (date(2023, 1, 1), LATER_DATE)
    )
    rows = tenders.predict_award_amount(make_lots_df(spark, lots), CUTOFF).collect()
    assert all(
        row.predicted_award == pytest.approx(float(row[C.AWARD]), rel=0.1)
        for row in rows
    )


def test_risk_model_warns_when_not_converged(spark, awkward_dir, caplog):
    tenders.single_bid_risk(read_lots(spark, awkward_dir), CUTOFF, max_iterations=1)
    assert "not converged" in caplog.text


def test_risk_model_drops_unused_feature_slots_before_fitting(spark, monkeypatch):
    vector_sizes = set()
    original_fit = tenders.LogisticRegression.fit

    def spy_fit(estimator, train_df):
        vector_sizes.update(row.features.size for row in train_df.collect())
        return original_fit(estimator, train_df)

    monkeypatch.setattr(tenders.LogisticRegression, "fit", spy_fit)
    lots = (
        lot(adjudicador=f"A{bids}", no_de_ofertas=bids, fecha_del_contrato=day)
        for bids in (1, 2)
        for day in (date(2023, 1, 1), LATER_DATE)
    )
    risk_df = tenders.single_bid_risk(make_lots_df(spark, lots), CUTOFF, slots=100_000)
    assert vector_sizes == {6}
    assert {row.single_bid: round(row.risk) for row in risk_df.collect()} == {
        True: 1,
        False: 0,
    }


def test_award_model_beats_median_baseline(spark, data_dir):
    pdf = predictions.predict_award_amount(spark, data_dir).toPandas()
    ((median,),) = run_sql(
        data_dir,
        f"SELECT median({C.AWARD}::DOUBLE) {BEFORE_CUTOFF_SQL} AND {C.AWARD} > 0",
    )
    log_errors = np.abs(np.log(pdf.predicted_award / pdf[C.AWARD]))
    assert len(pdf) >= 500 and np.isfinite(log_errors).all()
    assert log_errors.mean() <= 0.7 * np.abs(np.log(median / pdf[C.AWARD])).mean()


def test_risk_model_meets_auc_threshold_and_is_calibrated(spark, data_dir, caplog):
    pdf = predictions.single_bid_risk(spark, data_dir).toPandas()
    pairwise_diffs = np.subtract.outer(
        pdf.risk[pdf.single_bid].values, pdf.risk[~pdf.single_bid].values
    )
    assert len(pdf) >= 500 and pdf.risk.between(0, 1).all()
    assert (np.sign(pairwise_diffs).mean() + 1) / 2 >= 0.7
    assert pdf.risk.mean() == pytest.approx(pdf.single_bid.mean(), abs=0.07)
    assert "not converged" not in caplog.text


@pytest.mark.parametrize(
    ("model", "outcome", "other_value"),
    [
        (tenders.predict_contract_type, C.CONTRACT_TYPE, "Suministros"),
        (tenders.predict_award_amount, C.AWARD, 5),
        (tenders.single_bid_risk, C.BIDS, 7),
    ],
)
def test_no_label_leakage_from_lots_after_cutoff(
    spark, awkward_dir, model, outcome, other_value
):
    lots_df = read_lots(spark, awkward_dir)
    altered_label = when(col(C.DATE) >= CUTOFF, other_value).otherwise(col(outcome))
    before, after = (
        {row[C.LOT]: row[-1] for row in model(input_df, CUTOFF).collect()}
        for input_df in (lots_df, lots_df.withColumn(outcome, altered_label))
    )
    expected = before if outcome == C.CONTRACT_TYPE else pytest.approx(before, rel=1e-3)
    assert (
        before and {lot_number: after[lot_number] for lot_number in before} == expected
    )


@pytest.mark.parametrize("earlier", [0, 1])
@pytest.mark.parametrize(
    "model",
    [
        tenders.predict_contract_type,
        tenders.predict_award_amount,
        tenders.single_bid_risk,
    ],
)
def test_models_predict_with_zero_or_one_training_row(spark, model, earlier):
    lots = [lot(no_de_ofertas=1)] * earlier + [
        lot(no_de_ofertas=2, fecha_del_contrato=LATER_DATE)
    ]
    (row,) = model(make_lots_df(spark, lots), CUTOFF).collect()
    assert row[-1] in tenders.TYPE_CLASSES or 0 < row[-1] < np.inf


def test_clusters_are_compact_and_features_match_sql(spark, data_dir):
    rows = rows_of(predictions.company_segments(spark, data_dir))
    expected = run_sql(
        data_dir,
        f"SELECT {C.TAX_ID}, count(*), avg({C.TOTAL}), count(DISTINCT {C.AUTHORITY}),"
        f" count(*) FILTER ({C.PUBLICATION_TYPE} = 'Contratos menores') / count(*)"
        f" FROM awarded_lots WHERE {C.TAX_ID} IS NOT NULL AND {C.TOTAL} > 0 GROUP BY ALL",
    )
    lot_counts, mean_totals, buyer_counts, minor_shares, labels = np.array(
        [row[1:] for row in rows]
    ).T
    expected_features = [row[1:] for row in sort_rows(expected)]
    assert np.allclose([row[1:5] for row in rows], expected_features, rtol=1e-12)
    points = np.c_[
        np.log(lot_counts), np.log(mean_totals), np.log1p(buyer_counts), minor_shares
    ]
    points = (points - points.mean(0)) / points.std(0)
    centroids = np.array(
        [points[labels == cluster_id].mean(0) for cluster_id in range(6)]
    )
    assert ((points - centroids[labels.astype(int)]) ** 2).sum() <= 0.35 * (
        points**2
    ).sum()
    assert (
        ((points[:, None] - centroids) ** 2).sum(2).argmin(1) == labels
    ).mean() >= 0.9


def test_identical_companies_share_a_cluster(spark):
    lots_df = make_lots_df(spark, (lot(f"B{n}", 0.1) for n in range(9)))
    assert (
        len(set(rows_of(segments.cluster_companies(lots_df, seed=1), "segment"))) == 1
    )


def test_forecast_beats_seasonal_naive_baseline_without_leakage(spark, data_dir):
    query = f"SELECT {C.PUBLICATION_TYPE}, date_trunc('month', {C.DATE})::DATE FROM awarded_lots"
    actuals = Counter(run_sql(data_dir, query))
    rows = rows_of(predictions.forecast_monthly_awards(spark, data_dir))
    assert len(rows) == 12 * len(
        {pub_type for pub_type, month in actuals if pub_type and month.year < 2025}
    )
    assert all(lots == actuals[pub_type, month] for pub_type, month, lots, _ in rows)
    naive_error = sum(
        abs(lots - actuals[pub_type, month.replace(year=2024)])
        for pub_type, month, lots, _ in rows
    )
    assert sum(abs(lots - predicted) for _, _, lots, predicted in rows) < naive_error

    history_df = read_lots(spark, data_dir).where(col(C.DATE) < CUTOFF)
    history_only_forecast = rows_of(forecast.forecast_monthly_awards(history_df, 2025))
    assert [row[3] for row in history_only_forecast] == pytest.approx(
        [row[3] for row in rows]
    )


def test_forecast_is_robust_to_one_outlier_month(spark):
    months = [
        date(year, month, 1) for year in range(2021, 2025) for month in range(1, 13)
    ]
    lots_df = make_lots_df(
        spark, (lot(fecha_del_contrato=day) for day in months * 5 + months[:1] * 120)
    )
    rows = forecast.forecast_monthly_awards(lots_df, 2025).collect()
    assert [row.forecast_lots for row in rows] == pytest.approx([5] * 12, rel=0.1)


def test_forecast_preserves_seasonal_peak(spark):
    monthly_count_expr = "(400 + 20 * (id DIV 12)) * if(id % 12 = 11, 5, 1)"
    lots_df = spark.range(60).selectExpr(
        f"'Convocatoria' AS {C.PUBLICATION_TYPE}",
        f"add_months('2021-01-01', int(id)) AS {C.DATE}",
        f"explode(sequence(1, {monthly_count_expr}))",
    )
    rows = rows_of(forecast.forecast_monthly_awards(lots_df, 2025))
    assert [row[3] for row in rows] == pytest.approx([480] * 11 + [2400])


def test_forecast_for_discontinued_type_is_not_negative(spark):
    lots_df = make_lots_df(spark, [lot(fecha_del_contrato=date(2021, 1, 1))] * 30)
    assert (
        rows_of(forecast.forecast_monthly_awards(lots_df, 2025), "forecast_lots")
        == [(0,)] * 12
    )


def test_categories_depend_on_purchased_item_not_location(spark):
    type_by_item = {
        "guantes de nitrilo": "Suministros",
        "poda de árboles": "Servicios",
        "aceras": "Obras",
    }
    lots = [
        lot(
            titulo_del_contrato=f"{action} de {item} en {location}",
            tipo_de_contrato=contract_type,
        )
        for item, contract_type in type_by_item.items()
        for action in ("Compra", "CONTRATACIÓN")
        for location in ("la sede norte", "el viejo campus sur", "los centros de día")
    ]
    lots_df = make_lots_df(
        spark, [*lots, lot(titulo_del_contrato=None), lot(titulo_del_contrato="1")]
    )
    result_df = categories.spend_categories(lots_df)
    assert rows_of(result_df, "category", "lots", C.TOTAL) == [
        (categories.UNCATEGORISED, 2, 20),
        ("aceras", 6, 60),
        ("guantes nitrilo", 6, 60),
        ("poda árboles", 6, 60),
    ]


def test_same_item_maps_to_one_category_and_rare_item_gets_its_own(spark, data_dir):
    rare_titles = [
        "Compra de telescopios solares",
        "Mejora de telescopios solares en el campus, Villalba",
    ]
    injected_df = make_lots_df(
        spark, (lot(titulo_del_contrato=title) for title in rare_titles)
    )
    titles_df = categories.categorise_titles(
        read_lots(spark, data_dir).unionByName(injected_df)
    )
    category_by_title = dict(rows_of(titles_df, lower(C.TITLE), "category"))
    assert {category_by_title[title.lower()] for title in rare_titles} == {
        "telescopios solares"
    }
    assert {
        category_by_title[title]
        for title in category_by_title
        if "de redes de datos" in (title or "")[:40]
    } == {"redes datos"}
    assert not {"campus", "curso", "urgencias"} & set(
        " ".join(category_by_title.values()).split()
    )


def test_subject_extraction_skips_prefixes_and_locations(spark):
    # The titles and their file numbers are synthetic test data.
    templates = (
        "Compra de {} en el campus",
        "Póliza para {}",
        "Póliza para {} en la sede norte, Villalba",
        "Aval por {} (segunda fase)",
        "Expte. 12/2023: {}",
        "Ref. 7; Expte. 13/2023: Póliza para {} en el campus",
        "Contrato menor para el suministro de {}",
        "{} para el servicio de urgencias",
        "{} en el campus",
    )
    category_by_item = {
        "vacunas": "vacunas",
        "un congreso": "congreso",
        "cursos de remo": "cursos remo",
    }
    expected = {
        template.format(item): name
        for template in templates
        for item, name in category_by_item.items()
    }
    expected |= {
        "Póliza para telescopios en el campus": "telescopios",
        "Expte. 12/2023: Suministro de brújulas": "brújulas",
        "Acuerdo marco para la compra de sextantes": "sextantes",
        "Mapas para el campus: partida 1, vacunas; partida 2, un congreso": "mapas",
        "Póliza": "póliza",
    }
    lots_df = make_lots_df(
        spark, (lot(titulo_del_contrato=title) for title in expected)
    )
    assert (
        dict(rows_of(categories.categorise_titles(lots_df), C.TITLE, "category"))
        == expected
    )


def test_words_in_later_clauses_count_towards_subject(spark):
    titles = ["Compra de placas solares", "Compra de cables; incluidos: placas solares"]
    lots_df = make_lots_df(spark, (lot(titulo_del_contrato=title) for title in titles))
    result_df = categories.categorise_titles(lots_df)
    assert rows_of(result_df, "category") == [("cables",), ("placas solares",)]


def test_injected_anomalies_score_highest_with_expected_reason(spark):
    def make_baseline_lot(index, amount=None, **overrides):
        defaults = {
            C.AUTHORITY: f"A{index % 2}",
            C.PROCEDURE: "Menor",
            C.BIDS: 2 + index % 3,
            C.BUDGET: euros(1200),
            C.DATE: date(2023, 1, 1 + index % 28),
        }
        return lot(f"B{index % 7}", amount or 900 + index % 200) | defaults | overrides

    anomalies_by_reason = {
        "amount": [make_baseline_lot(1, 100_000, presupuesto_de_licitacion=None)],
        "budget": [make_baseline_lot(2, presupuesto_de_licitacion=euros(100))],
        "bids": [make_baseline_lot(3, no_de_ofertas=40)],
        "procedure": [make_baseline_lot(4, procedimiento_de_adjudicacion="Emergencia")],
        "relationship": [
            make_baseline_lot(n, adjudicador="A9", nif_del_adjudicatario="B9")
            for n in range(20)
        ],
    }
    injected_rows = [
        row | {C.TITLE: reason}
        for reason, rows in anomalies_by_reason.items()
        for row in rows
    ]
    lots_df = make_lots_df(
        spark, [*map(make_baseline_lot, range(600)), *injected_rows, lot(None, -5)]
    )
    rows = sorted(
        anomalies.score_award_anomalies(lots_df).collect(), key=lambda row: -row.score
    )
    assert len(rows) == 601 + len(injected_rows) and rows[-1].score >= 0
    assert all(row.main_reason == row[C.TITLE] for row in rows[: len(injected_rows)])
