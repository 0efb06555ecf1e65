"""Assignment of documents to shards by jump consistent hashing.

The shard follows from the key and the number of shards alone, without a ring
table.  When a shard is appended, it receives its fair share of the rows and no
other row moves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedpulse.llm.tables import any_columns, stored

#: Multiplier of the published jump hash's 64-bit linear congruential generator.
JUMP_MULTIPLIER = 2862933555777941757
#: Jumps grow geometrically, so a key needs about ln(shards) of them; the chance of more than this is below 1e-40.
MOST_JUMPS = 128
#: Rows numbered by one task.
ROWS_PER_BUCKET = 20_000


def jump_shard(key: Column, shards: int) -> Column:
    """Shard 0 .. shards - 1 of a bigint key (null: 0), as the published algorithm gives it.

    The generator works modulo 2^64, which decimals hold without overflow.
    """
    if shards < 1:
        raise ValueError("shards must be positive")
    unsigned = F.coalesce(key.cast("bigint"), F.lit(0)).cast("decimal(20,0)")
    two64 = F.lit(str(2**64)).cast("decimal(20,0)")
    start = F.struct(F.lit(-1).cast("bigint").alias("shard"), F.lit(0).cast("bigint").alias("next"),
                     F.when(unsigned < 0, unsigned + two64).otherwise(unsigned).cast("decimal(20,0)").alias("state"))

    def jump(at: Column, _: Column) -> Column:
        state = ((at["state"] * F.lit(str(JUMP_MULTIPLIER)).cast("decimal(19,0)") + 1) % two64).cast("decimal(20,0)")
        high = F.floor(state / F.lit(2**33)).cast("double") + 1
        onward = F.struct(at["next"].alias("shard"), F.floor((at["next"] + 1) * (F.lit(float(2**31)) / high)).alias("next"), state.alias("state"))
        return F.when(at["next"] >= shards, at).otherwise(onward)

    return F.aggregate(F.sequence(F.lit(1), F.lit(min(shards, MOST_JUMPS))), start, jump)["shard"].cast("int")


@any_columns
def assign_shards(docs: DataFrame, shards: int, key: str = "doc_id") -> DataFrame:
    """``docs`` with ``shard`` and ``slot``, the row's place in its shard from 0 on without gaps.

    Slots are numbered in hashed buckets of a bounded size, each offset by the
    rows of the buckets before it, so no task sees a whole shard.  Rows without
    a key count as key 0; rows with equal keys share a shard and have slots of
    their own.  Columns named shard or slot are replaced.
    """
    own = [c for c in docs.columns if c not in ("shard", "slot")]
    buckets = max(1, -(-docs.count() // (shards * ROWS_PER_BUCKET)))
    # A salt from all columns splits rows that share one key, such as a null key.
    salted = docs.select(*own, jump_shard(docs[key], shards).alias("shard"),
                         F.pmod(F.xxhash64(*(docs[c] for c in own)), F.lit(buckets)).alias("_bucket"))
    sizes = stored(salted.groupBy("shard", "_bucket").agg(F.count("*").alias("_rows")), "shard_sizes")
    before = Window.partitionBy("shard").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("shard", "_bucket", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    place = F.row_number().over(Window.partitionBy("shard", "_bucket").orderBy(key)) - 1
    return (salted.withColumn("_place", place).join(offsets, ["shard", "_bucket"])
            .select(*own, "shard", (F.col("_offset") + F.col("_place")).cast("bigint").alias("slot")))
