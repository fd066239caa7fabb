"""Two-pass external shuffle of a corpus into training shards, using only built-in Spark functions."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.functions.draws import DEFAULT_SEED
from tallyloom.llm.heaps import PartitionStats
from tallyloom.llm.tables import RECORD_COL, pack_record, unpack_record, tie_break_key
from tallyloom.operators.ranking import running_totals

BUCKET_BYTES = 64 << 20
# A record is expected to move at most about ln(rows) times; 64 moves in a million-row bucket has probability < 1e-20.
MAX_MOVES = 64


def fisher_yates(buckets: DataFrame, seed: int) -> DataFrame:
    """Compute a Fisher-Yates permutation, ``places``, for each ``bucket`` with ``rows`` records.

    Step i picks a random index j from 0 to i, moves the record at j to i and inserts record i at j. The indices come
    from hashes and are known up front, which avoids applying swaps sequentially and copying the array. Instead, each
    record is traced: it keeps its position until a later step picks that position, then moves to that step's index.
    """
    step = F.col("step")
    swap_index = F.pmod(F.xxhash64(F.lit(seed), "bucket", step), step + 1)
    placements = F.array(
        F.struct(swap_index.alias("place"), F.lit(True).alias("is_new")),
        F.struct(step.alias("place"), F.lit(False).alias("is_new")),
    )
    steps = buckets.withColumn(
        "step", F.explode(F.sequence(F.lit(0), F.col("rows") - 1))
    )
    next_swap_step = F.lead("step").over(
        Window.partitionBy("bucket", "place").orderBy("step", "is_new")
    )
    intervals = steps.select("*", F.inline(placements)).withColumn(
        "until", next_swap_step
    )
    interval = F.struct("step", "place", "until")
    per_bucket = intervals.groupBy(*buckets.columns).agg(
        F.sort_array(F.collect_list(F.when(F.col("is_new"), interval))).alias(
            "first_stays"
        ),
        F.sort_array(F.collect_list(F.when(~F.col("is_new"), interval))).alias(
            "later_stays"
        ),
    )
    permutation_expr = f"""transform(first_stays, stay -> if(stay.until IS NULL, stay.place, aggregate(
        sequence(1, {MAX_MOVES}), stay.until, (place, move) -> coalesce(later_stays[int(place)].until, place),
        place -> if(later_stays[int(place)].until IS NULL, place, raise_error('A record is still moving.')))))"""
    return per_bucket.select(*buckets.columns, F.expr(permutation_expr).alias("places"))


def shuffle_into_shards(
    docs: DataFrame,
    num_shards: int,
    seed: int = DEFAULT_SEED,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Assign each row a zero-based ``shard`` and a contiguous ``slot`` in it. Shard sizes differ by at most one row.

    The first pass partitions rows into buckets of about ``bucket_bytes`` by a seeded hash of id and text, so duplicate
    texts and rows from the same source are distributed evenly. The second pass shuffles each bucket within its task.
    The concatenated buckets form a uniform permutation, which is split into shards. Texts cross the network once, and
    the order depends only on the input rows and the arguments.

    Null or empty texts and null ids get no special handling, and an oversized text affects only its own bucket.
    Rows with the same id and text each get a slot. They share a bucket unless they would fill a quarter of it, in which
    case they are numbered first, at the cost of an extra shuffle, and distributed individually. Existing ``shard`` and
    ``slot`` columns are replaced. Empty input produces empty output.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard.")
    hashed = docs.select(
        pack_record(docs), F.xxhash64(F.lit(seed), "doc_id", "text").alias("draw")
    )
    stats = PartitionStats(hashed, f"{RECORD_COL}.text")
    num_rows = stats.rows
    num_buckets = max(num_shards, math.ceil(stats.size / bucket_bytes))
    salted = stats.spread(stats.size / num_buckets, tie_break_key(docs))
    bucket = F.pmod("draw", F.lit(num_buckets)).cast("int").alias("bucket")
    bucketed = salted.rows.select("*", bucket)

    sizes = running_totals(
        salted.counts.groupBy(bucket).agg(F.sum("rows").alias("rows")),
        ["bucket"],
        {"rows": "rows"},
    )
    buckets = sizes.select(
        "bucket", "rows", (F.col("rows_so_far") - F.col("rows")).alias("before")
    )
    permutations = fisher_yates(buckets.repartitionById(num_buckets, "bucket"), seed)

    row_index = (
        F.row_number().over(
            Window.partitionBy("bucket").orderBy("draw", tie_break_key(docs))
        )
        - 1
    )
    indexed = bucketed.repartitionById(num_buckets, "bucket").withColumn(
        "number", row_index
    )
    # The hint prevents a broadcast join: the permutations look small to the optimizer but hold one value per input row.
    sharded = (
        indexed.join(permutations.hint("shuffle_hash"), "bucket")
        .select(RECORD_COL, F.expr("before + places[number]").alias("position"))
        .withColumn("shard", F.expr(f"position * {num_shards} div {max(num_rows, 1)}"))
    )
    slot = F.expr(
        f"position - (shard * {num_rows} + {num_shards - 1}) div {num_shards}"
    )
    return unpack_record(sharded, {"shard": F.col("shard").cast("int"), "slot": slot})


def write_shards(
    docs: DataFrame,
    path: str,
    num_shards: int,
    seed: int = DEFAULT_SEED,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Write :func:`shuffle_into_shards` output to a new directory and return the data read back from it.

    The output is Parquet, partitioned by ``shard`` and sorted by ``slot``.
    """
    sharded = shuffle_into_shards(docs, num_shards, seed, bucket_bytes)
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
    return docs.sparkSession.read.schema(sharded.schema).parquet(path)
