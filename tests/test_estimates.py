"""Compare sketch estimates with exact results, on enough synthetic lots to force approximation."""

import math

import pytest
from pyspark.sql.functions import count, count_distinct

from lotledger import columns as C
from lotledger.analytics import estimates
from lotledger.plans.marts import with_year
from lotledger.queries.common import published


@pytest.fixture(scope="module")
def lots(spark):
    return spark.range(150_000, numPartitions=6).selectExpr(
        f"CASE id % 50 WHEN 0 THEN NULL WHEN 1 THEN '' ELSE 'R' END AS {C.ROOT_AUTHORITY}",
        f"if(id % 11 = 0, 'obras', 'Obras') AS {C.CONTRACT_TYPE}",
        f"make_date(if(id = 7, 2204, 2021 + id % 2), 1, 1) AS {C.DATE}",
        "CASE id % 41 WHEN 0 THEN NULL WHEN 1 THEN '' ELSE string(floor(exp(18 * rand(1)))) END"
        f" AS {C.TAX_ID}",
        f"CAST(if(id % 5 = 0, 100, exp(12 * rand(2)) - 50) AS DECIMAL(18, 2)) AS {C.TOTAL}",
    )


def test_distinct_company_estimates_are_within_five_percent(lots):
    non_null_df = with_year(lots.dropna(subset=[C.ROOT_AUTHORITY, C.TAX_ID]))
    cube_df = non_null_df.cube(C.ROOT_AUTHORITY, C.YEAR).agg(
        count("*"), count_distinct(C.TAX_ID)
    )
    exact = {row[:3]: row[3] for row in cube_df.collect()}
    estimated = {
        row[:3]: row[3] for row in estimates.distinct_companies(lots).collect()
    }
    assert estimated == pytest.approx(exact, rel=0.05, abs=2)


def test_quantiles_are_observed_amounts_within_half_percent_rank_error(lots):
    amounts_pdf = published(with_year(lots)).toArrow().to_pandas()
    groups = amounts_pdf.groupby([C.YEAR, C.CONTRACT_TYPE])[C.TOTAL]
    rows = estimates.amount_quantiles(lots).collect()
    assert {row[:2]: row.lots for row in rows} == groups.size().to_dict()
    for row in rows:
        values = groups.get_group(row[:2])
        for percentile, value in zip(estimates.PERCENTILES, row[3:], strict=True):
            min_rank = (values < value).sum() + 1
            max_rank = (values <= value).sum()
            assert min_rank <= max_rank
            assert max_rank >= math.floor((percentile / 100 - 0.005) * row.lots)
            assert min_rank <= math.ceil((percentile / 100 + 0.005) * row.lots) + 1


def test_finds_all_frequent_companies_and_excludes_rare_ones(lots):
    counts_df = lots.dropna(subset=C.TAX_ID).groupBy(C.CONTRACT_TYPE, C.TAX_ID).count()
    totals = dict(counts_df.groupBy(C.CONTRACT_TYPE).sum().collect())
    shares = {
        row[:2]: row[2] / totals[row[0]]
        for row in counts_df.where("count > 5").collect()
    }
    rows = estimates.frequent_companies(lots).collect()
    assert {key for key, share in shares.items() if share >= 0.002} <= {
        row[:2] for row in rows
    }
    for row in rows:
        assert row.type_lots == totals[row[0]] and shares[row[:2]] >= 0.001
        assert row.lots / row.type_lots == pytest.approx(shares[row[:2]], abs=0.001)
