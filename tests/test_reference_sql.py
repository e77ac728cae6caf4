"""Each job with reference SQL returns exactly the rows the SQL states, at sf0.01 and on the
small copy of the tables with nulls, repeated rows and repeated keys."""

import duckdb
import pytest

from tallyhouse import jobs, reports
from tallyhouse.sources.tables import SOURCES
from tallyhouse.sql import reference_sql

from .conftest import rows_of

CASES = sorted(reference_sql())


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_dir):
    base = f"{data_dir}/{request.param}"
    con = duckdb.connect()
    for t in SOURCES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    return base, con


@pytest.mark.parametrize("name", CASES)
def test_job_matches_reference_sql(spark, tables, name):
    base, duck = tables
    df = getattr(jobs if hasattr(jobs, name) else reports, name)(spark, base)
    expected = duck.execute(reference_sql()[name]).fetchall()
    cols = [d[0] for d in duck.description]
    assert df.columns == cols
    assert rows_of(df.collect()) == rows_of(expected)
