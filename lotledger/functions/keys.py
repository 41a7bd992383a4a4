"""Multi-column surrogate keys and row hashes."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    lit,
    lpad,
    md5,
    unhex,
)


def surrogate_key(*columns: str) -> Column:
    """Return the MD5 hex digest of the pipe-delimited values, treating nulls as empty strings.

    Pipes within values are not escaped, so distinct rows can collide. Never use it as a merge key.
    """
    parts = (coalesce(col(name).cast("string"), lit("")) for name in columns)
    return md5(concat_ws("|", *parts))


def row_hash(*columns: str, seed: int = 0) -> Column:
    """Return a 64-bit row hash that, unlike plain ``xxhash64``, is sensitive to null positions."""
    parts = (f"isnull(`{name}`), `{name}`" for name in columns)
    return expr(f"xxhash64({seed:d}L, {', '.join(parts)})")


def fingerprint(*columns: str) -> Column:
    """Return a 16-byte hash for comparing wide rows. Nulls and empty values hash differently."""
    hex_hashes = (
        lpad(F.hex(row_hash(*columns, seed=seed)), 16, "0") for seed in (1, 2)
    )
    return unhex(concat(*hex_hashes))
