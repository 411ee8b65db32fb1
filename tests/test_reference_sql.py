"""Every stage that has a DuckDB statement returns the same rows as that statement."""

import pytest

from panelkit import jobs
from panelkit.plans.sql import available, reference_sql, tables_needed

from .compare import assert_same_rows
from .conftest import duck_for


@pytest.mark.parametrize("name", available())
@pytest.mark.parametrize("folder_fixture", ["sf001", "odd"])
def test_stage_matches_statement(spark, name, folder_fixture, request):
    folder = request.getfixturevalue(folder_fixture)
    duck = duck_for(folder)
    for table in tables_needed(name):
        duck.register(table, getattr(jobs, table)(spark, folder).toPandas())
    expected = duck.sql(reference_sql(name)).df()
    got = getattr(jobs, name)(spark, folder)
    assert_same_rows(got, expected)
