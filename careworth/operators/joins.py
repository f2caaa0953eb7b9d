"""Union and join helpers that handle null and skewed join keys."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, ceil, count, desc, expr, xxhash64
from pyspark.sql.types import AtomicType, BinaryType, StringType, StructType

from careworth.operators.staging import stage, stage_with_metrics
from careworth.session import get_conf_bytes

# Keys with more rows than this are salted across multiple tasks.
ROWS_PER_SALT = 50_000
# Only the most frequent keys are salted. Any other key has under 1/100,000 of the rows.
MAX_SALTED_KEYS = 100_000
# Expected number of sampled rows per salt when estimating key frequencies.
_SAMPLES_PER_SALT = 50
# Above this lookup size per task, use a sort-merge join instead of an in-memory hash table.
_HASH_TABLE_BYTES = 32 * 1024**2


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def null_safe_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Join on null-safe equality, keeping the join key columns from the left side."""
    right_keys = {key: f"_right_{key}" for key in on}
    condition = " AND ".join(
        f"{key} <=> {right_key}" for key, right_key in right_keys.items()
    )
    joined_df = left.join(right.withColumnsRenamed(right_keys), expr(condition), how)
    return joined_df.drop(*right_keys.values())


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    spread_by: str,
) -> DataFrame:
    """Null-safe join a table with many rows per key to a lookup table with few rows per key.

    The lookup is staged and its size estimated. If it is within the session's broadcast threshold,
    it is broadcast to avoid shuffling ``rows``. Otherwise a shuffle join is used, with skewed keys
    salted.

    Args:
        how: ``inner``, ``left``, ``left_semi`` or ``left_anti``.
        spread_by: a column of ``rows`` that varies within a key. The salt is derived from its
            hash, so salting is deterministic across task retries.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a lookup cannot be joined as {how!r}")
    if any(rows.schema[key].dataType != lookup.schema[key].dataType for key in on):
        raise TypeError(
            "keys must have the same types on both sides, or they would hash apart"
        )
    lookup, metrics = stage_with_metrics(
        lookup, size=_estimate_size_bytes(lookup.schema)
    )
    spark = rows.sparkSession
    size_bytes = metrics["size"]
    if size_bytes <= get_conf_bytes(spark, "spark.sql.autoBroadcastJoinThreshold"):
        return null_safe_join(rows, broadcast(lookup), on, how)
    fits_in_memory = size_bytes <= _HASH_TABLE_BYTES * int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    salted_rows, salted_lookup = _salt_skewed_keys(rows, lookup, on, spread_by)
    salted_lookup = salted_lookup.hint("shuffle_hash" if fits_in_memory else "merge")
    return null_safe_join(salted_rows, salted_lookup, [*on, "_salt"], how).drop("_salt")


def _estimate_size_bytes(schema: StructType) -> Column:
    """Build an aggregate estimating in-memory size: 8 bytes per field plus variable-length data."""
    size_exprs = [str(8 * (len(schema) + 1))]
    for field in schema:
        if isinstance(field.dataType, (StringType, BinaryType)):
            size_exprs.append(f"coalesce(octet_length({field.name}), 0)")
        elif not isinstance(field.dataType, AtomicType):
            size_exprs.append(f"coalesce(octet_length(to_json({field.name})), 0)")
    return expr(f"coalesce(sum({' + '.join(size_exprs)}), 0)")


def _salt_skewed_keys(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], spread_by: str
) -> tuple[DataFrame, DataFrame]:
    """Salt skewed keys in proportion to their row counts and replicate their lookup rows per salt.

    Estimated row counts only affect how rows are distributed across tasks, never the join result.
    """
    key_hash = xxhash64(*on)
    sample_fraction = min(_SAMPLES_PER_SALT / ROWS_PER_SALT, 1.0)
    skewed_keys = stage(
        rows.select(*on)
        .sample(sample_fraction, seed=0)
        .groupBy(key_hash.alias("_key"))
        .agg(ceil(count("*") / (sample_fraction * ROWS_PER_SALT)).alias("_salts"))
        .filter("_salts > 1")
        .orderBy(desc("_salts"), "_key")
        .limit(MAX_SALTED_KEYS)
    )

    def add_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        joined_df = df.withColumn("_key", key_hash).join(
            broadcast(skewed_keys), "_key", "left"
        )
        return joined_df.fillna({"_salts": 1}).selectExpr(
            *df.columns, f"{salt_expr} AS _salt"
        )

    return (
        add_salt(rows, f"pmod(xxhash64({spread_by}), _salts)"),
        add_salt(lookup, "explode(sequence(0L, _salts - 1))"),
    )
