"""Reports against DuckDB check SQL over the same raw feeds (sf0.01 and the odd-rows copy)."""

import os

import pytest

from chequered.plans import ( presentation,
                             )
from chequered.plans.model import RacingData
from compare import assert_same_rows


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def feeds(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} copy of the feeds")
    return path


def test_tables_match_duckdb(spark, feeds):
    m = RacingData(spark, feeds)
    assert_same_rows(m.race_results.drop("created_date"), presentation.RACE_RESULTS_TABLE_SQL, feeds)
    assert_same_rows(m.scored.drop("created_date", "updated_date"), presentation.CALCULATED_RACE_RESULTS_SQL, feeds)
    assert_same_rows(presentation.driver_standings_rows(m.race_results), presentation.DRIVER_STANDINGS_SQL, feeds)
    assert_same_rows(presentation.constructor_standings_rows(m.race_results),
                     presentation.CONSTRUCTOR_STANDINGS_SQL, feeds)
