import pytest

from shipyard.plans.paths import test_folder_selection as folder_selection


def test_a_named_folder_gives_its_rows_of_the_whole(spark, sf001):
    every = [tuple(r) for r in folder_selection(spark, sf001).collect()]
    folder = next(r[1] for r in every if r[4])
    want = sorted(r for r in every if r[1] == folder)
    for written in (folder, folder.upper().replace("\\", "/") + "/"):
        assert sorted(map(tuple, folder_selection(spark, sf001, written).collect())) == want
    assert [r[5] for r in want if r[4]][0] == 1


def test_an_unknown_folder_is_reported(spark, sf001):
    with pytest.raises(LookupError):
        folder_selection(spark, sf001, "c:\\no such folder")
