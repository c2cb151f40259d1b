"""Every job with reference SQL returns the SQL's rows on the shared and odd tables."""

from __future__ import annotations

import pytest

from conftest import assert_same_rows, duck
from ledgerflow.plans import catalog
from ledgerflow.plans.reference_sql import reference_sql, reference_sql_names


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", reference_sql_names())
def test_job_matches_reference_sql(spark, name, folder_name):
    import os

    from conftest import data_root

    folder = os.path.join(data_root(), folder_name)
    job = catalog.JOBS[name]
    df = job(spark, folder)
    con = duck(folder)
    assert_same_rows(df, con, reference_sql(name))
