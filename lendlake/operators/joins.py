"""Join helpers for inputs with skewed keys or wide rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

# Eight bytes each, so at most 16 MB of hashes are broadcast.
MAX_BROADCAST_HASHES = 2_000_000

SALT_BUCKETS = 16
_SKEW_JOIN_CONFIGS = (
    "spark.sql.adaptive.enabled",
    "spark.sql.adaptive.skewJoin.enabled",
)


def lookup_join(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a DataFrame with possibly skewed keys to a lookup with one or a few rows per key.

    Adaptive query execution (AQE) splits a skewed partition only if both sides come directly from a
    shuffle, and a lookup that was just grouped by the join key does not. Also joining on the key's
    hash forces that shuffle. Spark still broadcasts the lookup if it is small enough. If AQE skew
    join handling is disabled in the session, each key is salted across several tasks instead.
    """
    skew_join_enabled = all(
        df.sparkSession.conf.get(name).lower() == "true" for name in _SKEW_JOIN_CONFIGS
    )
    left_key_expr = right_key_expr = f"xxhash64({', '.join(on)})"
    if not skew_join_enabled:
        left_key_expr = f"spark_partition_id() % {SALT_BUCKETS}"
        right_key_expr = f"explode(sequence(0, {SALT_BUCKETS - 1}))"
    joined = df.selectExpr("*", f"{left_key_expr} AS _spreader").join(
        lookup.selectExpr("*", f"{right_key_expr} AS _spreader"),
        [*on, "_spreader"],
        how,
    )
    return joined.drop("_spreader")


def prefilter(df: DataFrame, filter_keys: DataFrame, column: str) -> DataFrame:
    """Return a superset of the rows whose ``column`` occurs in ``filter_keys``, without a shuffle.

    This avoids expensive work on wide rows before an exact join. If there are too many keys to
    broadcast their hashes, all rows are returned.
    """
    if filter_keys.count() > MAX_BROADCAST_HASHES:
        return df
    key_hashes = broadcast(
        filter_keys.selectExpr(f"xxhash64({column}) AS _wanted_hash")
    )
    return df.join(key_hashes, expr(f"xxhash64({column}) = _wanted_hash"), "left_semi")
