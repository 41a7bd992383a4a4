"""Tests for atomic releases: readers see all seven tables from one run, wherever another run fails."""

from datetime import date

import pytest

from lotledger import columns as C
from lotledger import filesystem
from lotledger.plans import releases, transform
from lotledger.schema import RAW_ROWS
from lotledger.sources import store as store_module
from tests.builders import make_contract, make_file_rows, make_df
from tests.comparison import rows_of
from tests.faults import SimulatedCrash, stop_at


def publish(spark, location, *amounts: str):
    rows = make_file_rows("a.csv", [make_contract(amount=amount) for amount in amounts])
    return releases.publish_release(
        make_df(spark, rows, RAW_ROWS), date(2026, 1, 1), str(location)
    )


def totals(spark, location) -> list:
    summary_df = releases.describe_release(
        releases.current_release(spark, str(location))
    )
    return [total for (total,) in rows_of(summary_df, C.TOTAL)]


def test_crash_at_any_step_publishes_nothing_and_can_be_retried(spark, tmp_path):
    first_release_df = publish(spark, tmp_path, "10,00").read(transform.FACTS)
    for crash_point in [
        (store_module, "_write", 4),
        (filesystem, "move", 5),
        (releases, "write_note"),
    ]:
        with stop_at(*crash_point), pytest.raises(SimulatedCrash):
            publish(spark, tmp_path, "20,00", "5,00")
        assert totals(spark, tmp_path) == [10] * 7
    publish(spark, tmp_path, "20,00", "5,00")
    assert totals(spark, tmp_path) == [25] * 7
    assert rows_of(first_release_df, C.TOTAL) == [(10,)]


def test_missing_release_raises_but_empty_release_is_readable(spark, tmp_path):
    with stop_at(store_module, "_write"), pytest.raises(SimulatedCrash):
        publish(spark, tmp_path, "10,00")
    assert not list((tmp_path / "releases").iterdir())
    with pytest.raises(FileNotFoundError, match="nothing has been published"):
        totals(spark, tmp_path)
    publish(spark, tmp_path)
    assert totals(spark, tmp_path) == [None] * 7
