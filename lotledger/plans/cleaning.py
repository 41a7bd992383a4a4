"""Cleaning steps that parse and normalise the string columns of raw rows.

Each row is processed independently, and unparseable values become null.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from lotledger import columns as C
from lotledger.functions import text
from lotledger.functions.authorities import hierarchy_leaf, hierarchy_root
from lotledger.functions.dates import parse_spanish_date
from lotledger.functions.numbers import parse_amount, parse_count, total_amount
from lotledger.schema import UNKNOWN_TYPE

# Maps contract type variants to their standard category.
TYPE_SYNONYMS = {
    "Suministro": "Suministros",
    "servicios": "Servicios",
    "Servicio": "Servicios",
    "Concesión de servicios": "Servicios",
    "Concesión de obras": "Obras",
}
CLEANED_TYPE = "cleaned_type"


@dataclass(frozen=True)
class Corrections:
    """Stricter cleaning options. All are off by default because they change published ids and totals."""

    tax_ids: bool = False
    """Remove every separator from tax ids, not only the first."""
    names: bool = False
    """Collapse every run of whitespace in names, not only the first."""
    inherit_type: bool = False
    """Fill an additional lot's missing contract type from its parent contract."""


NO_CORRECTIONS = Corrections()
ALL_CORRECTIONS = Corrections(tax_ids=True, names=True, inherit_type=True)


def clean_tenders(raw: DataFrame) -> DataFrame:
    """Parse the budget and the number of bids."""
    budget = parse_amount(col(C.BUDGET))
    bids = parse_count(col(C.BIDS))
    return raw.withColumns({C.BUDGET: budget, C.BIDS: bids})


def clean_amounts(raw: DataFrame) -> DataFrame:
    """Parse the award, modification, extension and settlement amounts, and add their total."""
    amounts = {name: parse_amount(col(name)) for name in C.AMOUNTS}
    return raw.withColumns(amounts).withColumn(C.TOTAL, total_amount(*C.AMOUNTS))


def clean_dates(raw: DataFrame) -> DataFrame:
    """Parse the contract date."""
    return raw.withColumn(C.DATE, parse_spanish_date(col(C.DATE)))


def clean_awardees(
    raw: DataFrame, corrections: Corrections = NO_CORRECTIONS
) -> DataFrame:
    """Normalise the awardee's tax id and name."""
    normalise_tax_id = text.bare_tax_id if corrections.tax_ids else text.clean_tax_id
    normalise_name = text.single_spaced_name if corrections.names else text.clean_name
    return raw.withColumns(
        {
            C.TAX_ID: normalise_tax_id(col(C.TAX_ID)),
            C.AWARDEE: normalise_name(col(C.AWARDEE)),
        }
    )


def split_authority_paths(raw: DataFrame) -> DataFrame:
    """Add the root and the lowest named level of the authority's hierarchy path."""
    path = col(C.AUTHORITY_PATH)
    return raw.withColumns(
        {C.ROOT_AUTHORITY: hierarchy_root(path), C.AUTHORITY: hierarchy_leaf(path)}
    )


def clean_contract_types(raw: DataFrame) -> DataFrame:
    """Add ``cleaned_type``: the normalised contract type, or null if it is blank."""
    return raw.withColumn(CLEANED_TYPE, text.clean_category(col(C.CONTRACT_TYPE)))


def recode_contract_types(cleaned: DataFrame) -> DataFrame:
    """Default a null ``cleaned_type`` to unknown, and set the contract type to its standard category."""
    filled_df = cleaned.withColumn(
        CLEANED_TYPE, coalesce(CLEANED_TYPE, lit(UNKNOWN_TYPE))
    )
    return filled_df.withColumn(
        C.CONTRACT_TYPE, text.recode(col(CLEANED_TYPE), TYPE_SYNONYMS)
    )
