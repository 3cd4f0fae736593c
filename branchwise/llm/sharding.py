"""Sharding by jump consistent hashing (Lamping and Veach, 2014), in built-in functions only.

A row's shard follows from its key and the number of shards alone, with no ring or table. Going from
``n`` to ``n + 1`` shards moves one row in ``n + 1``, and only into the new shard.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# The multiplier of the paper's 64-bit linear congruential generator.
MULTIPLIER = 2862933555777941757
# A key jumps about ln(shards) times; the chance of more than this is below 1e-50.
MAX_JUMPS = 128

_LOW_32_MASK = (1 << 32) - 1


def jump_hash(key: Column, shards: int) -> Column:
    """The paper's function of a 64-bit key, bit for bit, so that other systems agree with it."""
    if not 0 < shards < 1 << 31:
        raise ValueError(f"shards must be a positive 32-bit number, not {shards}")

    def state(high: Column, low: Column, shard: Column, target: Column) -> Column:
        fields = {"high": high, "low": low, "shard": shard, "target": target}
        return F.struct(
            *(value.cast("long").alias(name) for name, value in fields.items())
        )

    def jump(at: Column, _: Column) -> Column:
        high, low = _next_random(at["high"], at["low"])
        stride = F.lit(float(1 << 31)) / (F.shiftright(high, 1) + 1)
        onward = state(high, low, at["target"], F.floor((at["target"] + 1) * stride))
        return F.when(at["target"] < shards, onward).otherwise(at)

    start = state(
        F.shiftrightunsigned(key, 32), key.bitwiseAND(_LOW_32_MASK), F.lit(0), F.lit(0)
    )
    jumps = F.sequence(F.lit(1), F.lit(min(shards, MAX_JUMPS)))
    return F.aggregate(jumps, start, jump, lambda at: at["shard"].cast("int"))


def get_shard_id(key: Column | str, shards: int) -> Column:
    """The shard of a key of any type. Keys are hashed as text, so 7 is 7 in every integer width."""
    key = F.col(key) if isinstance(key, str) else key
    return jump_hash(F.xxhash64(key.cast("string")), shards)


def assign_shards(
    docs: DataFrame, shards: int, key: str = "doc_id", cell_bits: int = 10
) -> DataFrame:
    """Add each row's ``shard`` and its ``slot`` there, counted from 0 without gaps.

    Slots follow a hash of ``doc_id``, which mixes the documents of a shard. They are counted in
    ``2 ** cell_bits`` cells per shard, so neither a shard nor a hot ``key`` meets in one task.
    A null key is a key like any other. Rows that share a ``doc_id`` take consecutive slots. Other
    columns are passed on, but an earlier ``shard`` or ``slot`` is replaced. No rows give no rows.
    """
    order = F.xxhash64(F.col("doc_id").cast("long"))
    rows = docs.select(
        F.struct("*").alias("row"),
        get_shard_id(key, shards).alias("shard"),
        F.shiftright(F.shiftrightunsigned(order, 1), 63 - cell_bits).alias("cell"),
        order.alias("order"),
    )
    sizes = rows.groupBy("shard", "cell").count()
    before = F.sum("count").over(Window.partitionBy("shard").orderBy("cell")) - F.col(
        "count"
    )
    cells = sizes.select("shard", "cell", before.alias("before"))
    place = F.row_number().over(
        Window.partitionBy("shard", "cell").orderBy("order", "row.doc_id")
    )
    kept = (
        F.col("row")[name].alias(name) for name in docs.drop("shard", "slot").columns
    )
    return rows.join(cells, ["shard", "cell"]).select(
        *kept, "shard", (F.col("before") + place - 1).alias("slot")
    )


def _next_random(high: Column, low: Column) -> tuple[Column, Column]:
    """``key * MULTIPLIER + 1`` modulo 2 ** 64, on 32-bit halves because SQL refuses to overflow."""
    # Taking the multiplier's lower half as negative keeps every product within 63 bits.
    upper = (MULTIPLIER >> 32) + 1
    lower = (MULTIPLIER & _LOW_32_MASK) - (1 << 32)
    product = low * lower + 1
    crossed = (high * lower).bitwiseAND(_LOW_32_MASK) + low * upper
    carried = F.shiftright(product, 32) + crossed
    return carried.bitwiseAND(_LOW_32_MASK), product.bitwiseAND(_LOW_32_MASK)
