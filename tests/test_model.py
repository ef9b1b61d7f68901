"""The classifier: splits, fitting on a planted label, prediction, metrics."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from fleetwatch.operators import metrics, model
from fleetwatch.plans import train
from fleetwatch.sources.matrix_csv import read_matrix_csv_as_double
from tests.conftest import as_multiset, data_dir


def labelled(spark, n=400):
    rows = [(f"XY-{i % 7:03d}", f"2020-01-{1 + i % 28:02d}", 1.0 + (i % 13) / 3, 1 + i % 4, i % 50, 20.0 + (i % 17))
            for i in range(n)]
    df = spark.createDataFrame(rows, "aircraft_id string, d string, FH double, FC int, DM int, SensorAVG double")
    df = df.withColumn("day", F.to_date("d")).drop("d")
    # planted label: maintenance exactly when FC = 2
    return df.withColumn("Label", F.when(F.col("FC") == 2, "Maintenance").otherwise("NoMaintenance"))


def test_tree_learns_planted_label_and_round_trips(spark, tmp_path):
    df = labelled(spark)
    indexer = model.fit_label_indexer(df)
    assert list(indexer.labels) == ["NoMaintenance", "Maintenance"]
    fitted = model.fit_tree(indexer.transform(df), indexer, tree_seed=1)
    model.save_model(fitted, str(tmp_path / "m"))
    loaded = model.load_model(str(tmp_path / "m"))
    scored = model.predict(loaded, df)
    assert scored.where(F.col("predicted_label") != F.col("Label")).count() == 0
    p = scored.select("p_maintenance").distinct().collect()
    assert all(0.0 <= r.p_maintenance <= 1.0 for r in p)


def test_one_label_decodes_as_itself(spark):
    df = labelled(spark).withColumn("Label", F.lit("Maintenance"))
    indexer = model.fit_label_indexer(df)
    fitted = model.fit_tree(indexer.transform(df), indexer)
    assert {r.predicted_label for r in model.predict(fitted, df).collect()} == {"Maintenance"}
    assert {r.label_index for r in model.index_label(df).collect()} == {0.0}


def test_key_hash_split_does_not_depend_on_partitioning(spark):
    df = labelled(spark)
    one = model.split_by_key_hash(df.coalesce(1)).collect()
    four = model.split_by_key_hash(df.repartition(4)).collect()
    key = lambda r: repr(tuple(r))
    assert sorted(one, key=key) == sorted(four, key=key)


def test_random_split_keeps_every_row_and_parts_copies(spark):
    copies = spark.range(200).selectExpr("'XY-001' AS aircraft_id", "1.5D AS FH")
    parts = [r.part for r in model.split_random(copies).collect()]
    assert len(parts) == 200 and set(parts) == {"train", "test"}


def test_random_split_laws(spark):
    m = train.split_random(spark, data_dir("sf0.01")).cache()
    n = m.count()
    test = m.where(F.col("part") == "test").count()
    assert m.where(F.col("part").isin("train", "test")).count() == n
    assert abs(test / n - 0.3) <= 4 * math.sqrt(0.21 / n)
    for label in ("Maintenance", "NoMaintenance"):
        sub = m.where(F.col("Label") == label)
        k = sub.count()
        share = sub.where(F.col("part") == "test").count() / k
        assert abs(share - 0.3) <= 4 * math.sqrt(0.21 / k)


def test_metrics_from_known_counts(spark):
    cells = [("NoMaintenance", "NoMaintenance")] * 58 + [("NoMaintenance", "Maintenance")] * 8 + \
        [("Maintenance", "Maintenance")] * 24
    preds = spark.createDataFrame(cells, "actual string, predicted string")
    got = {(r.metric, r.label): r.value for r in metrics.evaluation_metrics(preds).collect()}
    assert got[("accuracy", None)] == pytest.approx(0.9111111111111111)
    assert got[("recall", "NoMaintenance")] == pytest.approx(0.8787878787878788)
    assert got[("recall", "Maintenance")] == pytest.approx(1.0)
    assert got[("precision", "NoMaintenance")] == pytest.approx(1.0)
    assert got[("precision", "Maintenance")] == pytest.approx(0.75)
    grid = {(r.actual, r.predicted): r.n for r in metrics.confusion_matrix(preds).collect()}
    assert grid == {("NoMaintenance", "NoMaintenance"): 58, ("NoMaintenance", "Maintenance"): 8,
                    ("Maintenance", "NoMaintenance"): 0, ("Maintenance", "Maintenance"): 24}


def test_undefined_ratio_is_null(spark):
    preds = spark.createDataFrame([("Maintenance", "NoMaintenance"), ("NoMaintenance", "NoMaintenance")],
                                  "actual string, predicted string")
    got = {(r.metric, r.label): r.value for r in metrics.evaluation_metrics(preds).collect()}
    assert got[("precision", "Maintenance")] is None
    assert got[("recall", "Maintenance")] == 0.0


def test_training_run_metrics_agree_with_holdout(spark):
    folder = data_dir("sf0.01")
    measured = {(r.metric, r.label): r.value for r in train.train_and_evaluate(spark, folder).collect()}
    assert len(measured) == 5
    grid = {(r.actual, r.predicted): r.n for r in train.confusion_matrix(spark, folder).collect()}
    tn, fp = grid[("NoMaintenance", "NoMaintenance")], grid[("NoMaintenance", "Maintenance")]
    fn, tp = grid[("Maintenance", "NoMaintenance")], grid[("Maintenance", "Maintenance")]
    assert measured[("accuracy", None)] == pytest.approx((tn + tp) / (tn + fp + fn + tp))
    assert measured[("recall", "NoMaintenance")] == pytest.approx(tn / (tn + fp))
    assert train.holdout_predictions(spark, folder).count() == tn + fp + fn + tp


def test_held_out_rows_of_the_export_are_those_of_the_matrix(spark):
    run = train.new_training_run(spark, data_dir("sf0.001"))
    columns = ["FH", "FC", "DM", "SensorAVG", "Label", "part"]
    exported = read_matrix_csv_as_double(spark, f"{run}/csv", "part").select(*columns).collect()
    assert as_multiset(exported) == as_multiset(spark.read.parquet(f"{run}/matrix").select(*columns).collect())
    header = spark.read.text(f"{run}/csv/part=train").first().value
    assert header == "FH,FC,DM,SensorAVG,Label"


def test_monthly_drift_agrees_with_backtest(spark):
    folder = data_dir("sf0.01")
    drift = train.fleet_model_drift(spark, folder)
    month = drift.select("month").orderBy("month").first().month
    last = (month.replace(day=28) + dt.timedelta(days=4)).replace(day=1) - dt.timedelta(days=1)
    back = {(r.metric, r.label): r.value for r in
            train.backtest_saved_model(spark, folder, day_from=str(month), day_to=str(last)).collect()}
    one = {(r.metric, r.label): r.value for r in drift.where(F.col("month") == month).collect()}
    assert one.keys() == back.keys()
    for k in one:
        assert (one[k] is None and back[k] is None) or one[k] == pytest.approx(back[k])
