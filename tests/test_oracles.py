import pytest

from tests import oracle


@pytest.mark.parametrize("name", oracle.sql_names())
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_job_matches_sql(spark, request, folder, name):
    root = request.getfixturevalue(folder)
    got, want = oracle.compare(spark, name, root)
    assert len(got) == len(want)
    assert got == want
