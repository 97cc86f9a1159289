"""Every job that has reference SQL returns the same rows as that SQL."""

from __future__ import annotations

import pytest

from lakegate.jobs import cdc, changelog, claim_studies, claims, sql, streams
from tests.conftest import assert_same_rows, data_dir, duck_over

JOBS = {}
for module in (cdc, changelog, claims, claim_studies, streams):
    for name in sql.BY_QUERY:
        if hasattr(module, name):
            JOBS[name] = getattr(module, name)


# The regular tables, and a small copy holding nulls, repeated rows and repeated keys.
FOLDERS = ("sf0.01", "odd")
_CONNECTIONS = {}


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(sql.BY_QUERY))
def test_job_matches_reference_sql(spark, name, folder):
    if folder not in _CONNECTIONS:
        _CONNECTIONS[folder] = duck_over(folder)
    duck = _CONNECTIONS[folder]
    df = JOBS[name](spark, data_dir(folder))
    expected = duck.execute(sql.BY_QUERY[name]).fetchall()
    assert len(df.columns) == len(duck.execute(sql.BY_QUERY[name]).description)
    assert_same_rows(df.collect(), expected)
