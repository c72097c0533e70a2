"""Write token sequences as binary shards in a shuffled, reproducible training order.

Documents are encoded and packed into sequences of a fixed length.  A keyed
Feistel permutation over the number of sequences (walking its cycles until the
result is in range) gives each one a slot of its own, so no global sort or
list of places is needed.  Shards hold consecutive slots at a fixed stride: a
reader that stopped after any number of steps finds the next sequence by
arithmetic alone.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from motorlake.llm.words import mix
from motorlake.operators.ids import materialize
from motorlake.session import scratch_path

#: How the vocabulary's texts were split before their bytes were merged.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Spark's text writer closes each sequence with these two bytes, which keeps ids aligned.
MARK = "\0\0"
ROUNDS = 4
WAVES = 2
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def permuted(index: np.ndarray, size: int, key: int) -> np.ndarray:
    """Places of ``index`` in a keyed permutation of 0 to ``size`` - 1."""
    half = max(1, (max(size - 1, 1).bit_length() + 1) // 2)
    low = np.uint64((1 << half) - 1)
    out = index.astype(np.uint64)
    walking = np.arange(len(out))
    while len(walking):
        left, right = out[walking] >> np.uint64(half), out[walking] & low
        for turn in range(ROUNDS):
            left, right = right, left ^ (mix(right + np.uint64((key * ROUNDS + turn) * 0x9E3779B97F4A7C15 % (1 << 64))) & low)
        out[walking] = (left << np.uint64(half)) | right
        walking = walking[out[walking] >= size]
    return out.astype(np.int64)


def _ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as f:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}


def pack_sequences(docs: DataFrame, ranks_path: str, length: int = 1024) -> DataFrame:
    """Sequences of ``length`` ids: ``part``, ``at`` (place in the part), ``n_tokens`` and ``ids`` (two bytes each, little-endian).

    Each document's whole ``text`` is followed by an end id, the first one after
    the vocabulary.  Documents of a partition follow each other without gaps,
    and its last sequence is filled up with end ids, which ``n_tokens`` leaves
    out.  Null and empty texts add nothing.  Partitions depend on how Spark splits
    the input, so other files or split sizes give other sequences.
    """
    shared = docs.sparkSession.sparkContext.broadcast(_ranks(ranks_path))  # bounded by the vocabulary

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks = shared.value
        end = len(ranks)
        if end >= 1 << 16:
            raise ValueError("ids of this vocabulary don't fit two bytes")
        encoding = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        part, at = TaskContext.get().partitionId(), 0
        waiting, size = [], 0

        def sequences(last: bool) -> pa.RecordBatch:
            nonlocal waiting, size, at
            ids = np.concatenate(waiting) if waiting else np.zeros(0, "<u2")
            real = np.full(len(ids) // length, length)
            if last and len(ids) % length:
                real = np.append(real, len(ids) % length)
                ids = np.append(ids, np.full(-len(ids) % length, end, "<u2"))
            n = len(real)
            rest = ids[n * length:]
            waiting, size, at = [rest], len(rest), at + n
            offsets = pa.array(np.arange(n + 1) * 2 * length, pa.int32())
            binary = pa.BinaryArray.from_buffers(pa.binary(), n, [None, offsets.buffers()[1], pa.py_buffer(ids[:n * length].tobytes())])
            return pa.RecordBatch.from_arrays([pa.array(np.full(n, part)), pa.array(np.arange(at - n, at)), pa.array(real), binary],
                                              ["part", "at", "n_tokens", "ids"])

        for batch in batches:
            for text in batch.column("text"):
                if text.is_valid and (text := text.as_py()):
                    ids = encoding.encode_to_numpy(text, disallowed_special=()).astype("<u2")
                    waiting += [ids, np.array([end], "<u2")]
                    size += len(ids) + 1
                    if size > 1 << 21:
                        yield sequences(False)
        yield sequences(True)

    return docs.select("text").mapInArrow(run, "part long, at long, n_tokens long, ids binary")


def write_training_order(sequences: DataFrame, path: str, key: int = 1, per_shard: int = 4096) -> int:
    """Write sequences to ``path`` in a permuted order and return how many there are.

    Slot s is in the folder ``shard=<s // per_shard>``, in whose file it begins
    at byte ``s % per_shard * (2 * length + 2)``.  Another ``key`` gives another
    order; the same one over the same sequences gives the same.

    Shards are written in ``WAVES`` turns, and each turn's shuffle files are
    removed after it, so that the disk never holds all shuffled sequences at once.
    """
    spark = sequences.sparkSession
    stored = scratch_path(spark, "sequences")  # ids repeat enough for this to take about half their size
    sequences.write.option("compression", "zstd").parquet(stored)
    sequences = spark.read.schema("part long, at long, n_tokens long, ids binary").parquet(stored)
    counts = sequences.groupBy("part").agg(F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    starts = materialize(counts.select("part", F.coalesce(before, F.lit(0)).alias("start"), "n"))  # a row per partition
    total = starts.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]

    @F.arrow_udf("long")
    def slot_of(index: pa.Array) -> pa.Array:
        return pa.array(permuted(index.to_numpy(), total, key))

    slot_of = slot_of.asNondeterministic()  # else choosing a turn's shards would compute it a second time
    # Partitions are few whatever the data, as each is a task's worth of input.
    placed = sequences.join(F.broadcast(starts), "part").select(slot_of(F.col("start") + F.col("at")).alias("slot"), F.col("ids").cast("string").alias("value")) \
        .withColumn("shard", F.expr(f"slot div {per_shard}"))
    shards = max(1, -(-total // per_shard))
    per_wave = -(-shards // WAVES)
    tasks = min(per_wave, int(spark.conf.get("spark.sql.shuffle.partitions")))
    cleanup = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        for first in range(0, shards, per_wave):
            (placed.where(F.col("shard").between(first, first + per_wave - 1))
             .repartitionById(tasks, (F.col("shard") % tasks).cast("int"))
             .sortWithinPartitions("shard", "slot").select("shard", "value")
             .write.mode("append" if first else "error").partitionBy("shard").option("lineSep", MARK).text(path))
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, cleanup)
    return total


def read_training_order(spark: SparkSession, path: str, length: int = 1024, per_shard: int = 4096) -> DataFrame:
    """``slot``, ``shard`` and ``token_ids`` of every sequence in the shards."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, content in zip(batch.column("shard"), batch.column("content")):
                ids = np.frombuffer(content.as_buffer(), "<u2").reshape(-1, length + 1)[:, :length]
                for at in range(0, len(ids), 1024):
                    some = ids[at:at + 1024]
                    lists = pa.ListArray.from_arrays(pa.array(np.arange(len(some) + 1) * length, pa.int32()), pa.array(some.astype(np.int32).ravel()))
                    slots = shard.as_py() * per_shard + at + np.arange(len(some))
                    yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(np.full(len(some), shard.as_py())), lists],
                                                     ["slot", "shard", "token_ids"])

    shard = F.regexp_extract("path", r"/shard=([0-9]+)/", 1).cast("long").alias("shard")
    files = spark.read.format("binaryFile").load(path).select(shard, "content")
    return files.mapInArrow(run, "slot long, shard long, token_ids array<int>")
