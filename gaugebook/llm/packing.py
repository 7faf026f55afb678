"""Pack documents into fixed-size training sequences without splitting those that fit.

The whole corpus is treated as one bin-packing problem. Spark counts the chunks of each length, and
packing patterns are planned from that bounded histogram. The n-th chunk of a given length is then
assigned to the n-th slot that the patterns reserve for that length.
"""

from collections import Counter
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugebook.llm.packing_plan import PackingPattern, plan_sequences
from gaugebook.llm.tokenizing import ID_TYPE, count_tokens
from gaugebook.operators.frames import add_row_numbers, unique_column_name
from gaugebook.workspace import materialize

# Chunks of each length are numbered in at least _MIN_BLOCKS blocks of up to about _BLOCK_ROWS rows.
_MIN_BLOCKS = 64
_BLOCK_ROWS = 50_000

_PLACEMENT_COLUMNS = (
    "place_length",
    "first_rank",
    "end_rank",
    "first_sequence",
    "first_offset",
    "each",
)


def split_into_chunks(
    tokens: DataFrame, capacity: int, token_ids: str = "token_ids"
) -> DataFrame:
    """Split packed token ids into chunks of ``capacity`` tokens. Only a row's last chunk may be shorter.

    Adds ``piece`` (0-based chunk index), ``start`` (token offset in the input row) and ``length``, and
    replaces ``token_ids`` with the chunk's ids. Other columns are copied to each chunk. Rows with no
    tokens produce no chunks.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    all_ids_col = unique_column_name(tokens, "ids")
    index_col = unique_column_name(tokens, "piece")
    num_chunks = F.ceil(count_tokens(all_ids_col) / capacity).cast("int")
    start = F.col(index_col).cast("long") * capacity
    id_bytes = ID_TYPE.itemsize
    return (
        tokens.withColumn(all_ids_col, F.col(token_ids))
        .withColumn(
            index_col,
            F.explode(F.when(num_chunks > 0, F.sequence(F.lit(0), num_chunks - 1))),
        )
        .withColumns(
            {
                "piece": F.col(index_col),
                "start": start,
                "length": F.least(count_tokens(all_ids_col) - start, F.lit(capacity)),
                token_ids: F.col(all_ids_col).substr(
                    (start * id_bytes + 1).cast("int"), F.lit(capacity * id_bytes)
                ),
            }
        )
        .drop(all_ids_col, index_col)
    )


def _length_histogram(chunks: DataFrame, capacity: int) -> dict[int, int]:
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(chunks.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )
    return histogram


def _build_placement_table(patterns: Sequence[PackingPattern]) -> pa.Table:
    """Build one row per pattern and length, with its rank range and starting sequence and offset."""
    rows, next_rank, sequence_id = [], Counter(), 0
    for length_counts, repeats in patterns:
        offset = 0
        for length, count in length_counts:
            first_rank = next_rank[length]
            next_rank[length] += count * repeats
            rows.append(
                dict(
                    zip(
                        _PLACEMENT_COLUMNS,
                        (
                            length,
                            first_rank,
                            next_rank[length],
                            sequence_id,
                            offset,
                            count,
                        ),
                    )
                )
            )
            offset += count * length
        sequence_id += repeats
    return pa.Table.from_pylist(
        rows, pa.schema(dict.fromkeys(_PLACEMENT_COLUMNS, pa.int64()))
    )


def pack_chunks(chunks: DataFrame, capacity: int, length: str = "length") -> DataFrame:
    """Bin-pack chunks into sequences of ``capacity`` tokens, adding ``sequence_id`` and ``offset``.

    Sequences are numbered from 0 and filled contiguously from offset 0. Sequence ids follow pattern
    order, so shuffle the sequences before training. Chunks of equal length are ranked by row hash,
    which mixes the corpus independently of partitioning. Duplicate rows each get their own slot.
    Lengths must be between 1 and ``capacity``, as produced by :func:`split_into_chunks`.
    """
    wrapped = chunks.select(
        F.struct("*").alias("row"), F.col(length).cast("long").alias("length")
    )
    hashed = materialize(
        wrapped.withColumn("draw", F.xxhash64(F.col("row").cast("string"))), "pieces"
    )
    histogram = _length_histogram(hashed, capacity)
    placements = chunks.sparkSession.createDataFrame(
        _build_placement_table(plan_sequences(histogram, capacity))
    )

    num_blocks = max(_MIN_BLOCKS, max(histogram.values(), default=0) // _BLOCK_ROWS)
    with_blocks = hashed.withColumn("block", F.pmod("draw", F.lit(num_blocks)))
    ranked = add_row_numbers(
        with_blocks, "number", block=["block"], order="draw", by=["length"]
    )
    rank = F.col("number") - 1
    join_condition = (
        (F.col("length") == F.col("place_length"))
        & (rank >= F.col("first_rank"))
        & (rank < F.col("end_rank"))
    )
    slot_index = rank - F.col("first_rank")
    packed_row = (
        F.col("row")
        .withField(
            "sequence_id", F.col("first_sequence") + F.floor(slot_index / F.col("each"))
        )
        .withField(
            "offset",
            F.col("first_offset") + slot_index % F.col("each") * F.col("length"),
        )
    )
    # The placement table is safe to broadcast: its size is bounded by the capacity, not the chunk count.
    return (
        ranked.join(F.broadcast(placements), join_condition)
        .select(packed_row.alias("row"))
        .select("row.*")
    )


def assemble_sequences(
    packed_chunks: DataFrame, doc_id: str = "doc_id", token_ids: str = "token_ids"
) -> DataFrame:
    """Return one row per sequence with its concatenated ``token_ids``, plus ``doc_ids`` and ``offsets``."""
    chunk = F.struct(
        "offset", F.col(doc_id).alias("doc_id"), F.col(token_ids).alias("ids")
    )
    chunks = F.col("pieces")
    return (
        packed_chunks.groupBy("sequence_id")
        .agg(F.sort_array(F.collect_list(chunk)).alias("pieces"))
        .select(
            "sequence_id",
            chunks["doc_id"].alias("doc_ids"),
            chunks["offset"].alias("offsets"),
            F.aggregate(
                chunks["ids"], F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("token_ids"),
        )
    )
