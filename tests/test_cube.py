"""Tests for how the spending cube partitions its distinct company count."""

import re

from lotledger import columns as C
from lotledger.analytics import spending
from tests.builders import lot, make_lots_df
from tests.comparison import rows_of
from tests.plans import get_plan_text


def test_partitions_by_company_and_root_authority_and_scales_with_row_count(spark):
    lots_df = make_lots_df(
        spark, (lot(f"B{n % 3}", adjudicador_raiz=f"R{n}") for n in range(90))
    )
    cube_df = spending.spend_cube(lots_df, task_rows=10)
    repartition_pattern = rf"hashpartitioning\({C.TAX_ID}#\d+, {C.ROOT_AUTHORITY}#\d+, 9\), REPARTITION_BY_NUM"
    assert re.search(repartition_pattern, get_plan_text(cube_df))
    expected = {
        (grouping_id, 90, 3) if grouping_id & 4 else (grouping_id, 1, 1)
        for grouping_id in range(16)
    }
    assert set(rows_of(cube_df, "rolled_up", "lots", "companies")) == expected
