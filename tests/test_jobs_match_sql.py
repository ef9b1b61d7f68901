"""Every job with a `*_SQL` constant returns exactly what the SQL states, on clean and dirty tables."""

from __future__ import annotations

import pytest

from fleetwatch.plans import interruptions, matrix, outcomes, requests, sensors, train, trends, utilization
from tests.conftest import as_multiset, data_dir, duck

CASES = [
    (sensors.sensor_file_keys, sensors.SENSOR_FILE_KEYS_SQL),
    (sensors.load_sensor_files, sensors.LOAD_SENSOR_FILES_SQL),
    (sensors.sensor_readings, sensors.SENSOR_READINGS_SQL),
    (sensors.sensor_readings_all_lines, sensors.SENSOR_READINGS_ALL_LINES_SQL),
    (sensors.file_sensor_mean, sensors.FILE_SENSOR_MEAN_SQL),
    (sensors.daily_sensor_mean, sensors.DAILY_SENSOR_MEAN_SQL),
    (sensors.daily_sensor_mean_all_readings, sensors.DAILY_SENSOR_MEAN_ALL_READINGS_SQL),
    (sensors.sensor_file_quarantine, sensors.SENSOR_FILE_QUARANTINE_SQL),
    (sensors.off_day_readings, sensors.OFF_DAY_READINGS_SQL),
    (sensors.late_sensor_files, sensors.LATE_SENSOR_FILES_SQL),
    (utilization.load_utilization, utilization.LOAD_UTILIZATION_SQL),
    (utilization.utilization_quarantine, utilization.UTILIZATION_QUARANTINE_SQL),
    (utilization.upsert_utilization, utilization.UPSERT_UTILIZATION_SQL),
    (utilization.utilization_versions, utilization.UTILIZATION_VERSIONS_SQL),
    (interruptions.load_interruptions, interruptions.LOAD_INTERRUPTIONS_SQL),
    (interruptions.dedupe_interruptions, interruptions.DEDUPE_INTERRUPTIONS_SQL),
    (interruptions.qualifying_interruptions, interruptions.QUALIFYING_INTERRUPTIONS_SQL),
    (interruptions.qualifying_near_misses, interruptions.QUALIFYING_NEAR_MISSES_SQL),
    (interruptions.horizon_marks, interruptions.HORIZON_MARKS_SQL),
    (interruptions.chronic_defects, interruptions.CHRONIC_DEFECTS_SQL),
    (outcomes.signal_before_interruption, outcomes.SIGNAL_BEFORE_INTERRUPTION_SQL),
    (interruptions.interruption_marks_per_aircraft, interruptions.INTERRUPTION_MARKS_PER_AIRCRAFT_SQL),
    (matrix.training_matrix, matrix.TRAINING_MATRIX_SQL),
    (matrix.training_matrix_one_row_per_key, matrix.TRAINING_MATRIX_ONE_ROW_PER_KEY_SQL),
    (matrix.training_matrix_all_readings, matrix.TRAINING_MATRIX_ALL_READINGS_SQL),
    (matrix.training_matrix_corrected, matrix.TRAINING_MATRIX_CORRECTED_SQL),
    (matrix.training_matrix_current, matrix.TRAINING_MATRIX_CURRENT_SQL),
    (matrix.daily_features, matrix.DAILY_FEATURES_SQL),
    (matrix.feature_coverage, matrix.FEATURE_COVERAGE_SQL),
    (matrix.duplicated_matrix_rows, matrix.DUPLICATED_MATRIX_ROWS_SQL),
    (matrix.label_balance, matrix.LABEL_BALANCE_SQL),
    (matrix.typed_feature_matrix, matrix.TYPED_FEATURE_MATRIX_SQL),
    (matrix.write_training_matrix_csv, matrix.WRITE_TRAINING_MATRIX_CSV_SQL),
    (matrix.read_training_matrix_csv, matrix.READ_TRAINING_MATRIX_CSV_SQL),
    (matrix.day_labels, matrix.DAY_LABELS_SQL),
    (matrix.relabel_on_late_interruptions, matrix.RELABEL_ON_LATE_INTERRUPTIONS_SQL),
    (requests.parse_request_day, requests.PARSE_REQUEST_DAY_SQL),
    (requests.repeated_requests, requests.REPEATED_REQUESTS_SQL),
    (requests.request_status, requests.REQUEST_STATUS_SQL),
    (requests.lookup_utilization, requests.LOOKUP_UTILIZATION_SQL),
    (requests.lookup_sensor_files, requests.LOOKUP_SENSOR_FILES_SQL),
    (train.assemble_features, train.ASSEMBLE_FEATURES_SQL),
    (train.index_label, train.INDEX_LABEL_SQL),
    (train.split_by_key_hash, train.SPLIT_BY_KEY_HASH_SQL),
    (trends.sensor_trend_7d, trends.SENSOR_TREND_7D_SQL),
    (trends.interruption_rate, trends.INTERRUPTION_RATE_SQL),
    (sensors.sensor_gaps, sensors.SENSOR_GAPS_SQL),
]


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_its_sql(spark, tables, job, sql):
    folder = data_dir(tables)
    got = job(spark, folder)
    want = duck(folder).sql(sql)
    assert got.columns == list(want.columns)
    assert as_multiset(got.collect()) == as_multiset(want.fetchall())
