"""Jobs with reference SQL give the same rows as DuckDB on the same tables."""

import pytest

from compare import assert_same_rows, duck
from martforge import jobs
from martforge.oracle import ORACLE_SQL


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_equals_reference_sql(spark, data_dir, name, scale):
    folder = f"{data_dir}/{scale}"
    cols, expected = duck(folder, ORACLE_SQL[name])
    got = getattr(jobs, name)(spark, folder)
    assert got.columns == cols
    assert_same_rows(got.collect(), expected, cols)
