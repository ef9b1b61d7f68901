"""The command line runs a job and writes its result."""

from __future__ import annotations

from fleetwatch.__main__ import main
from tests.conftest import as_multiset, data_dir, duck
from fleetwatch.plans import matrix


def test_prepare_writes_the_matrix(spark, tmp_path):
    out = str(tmp_path / "matrix")
    main(["prepare", data_dir("sf0.001"), "--out", out])
    got = spark.read.parquet(out).collect()
    want = duck(data_dir("sf0.001")).sql(matrix.TRAINING_MATRIX_SQL).fetchall()
    assert as_multiset(got) == as_multiset(want)
