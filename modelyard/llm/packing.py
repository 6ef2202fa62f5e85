"""Pack document pieces into as few training sequences as possible, without splitting them further."""

from collections import defaultdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelyard.functions.columns import floor_divide
from modelyard.llm.packing_plan import PackingPattern, plan_sequences
from modelyard.llm.prefix_sums import with_prefix_sum
from modelyard.llm.rows import temp_column_name
from modelyard.plans.frames import small_table
from modelyard.plans.shared import store

PLACEMENT_SCHEMA = "length bigint, first_rank bigint, end_rank bigint, each bigint, first_sequence bigint, offset bigint"


def pack_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Assign each row of ``pieces`` a ``sequence_id`` and the ``offset`` at which its ``length`` tokens start.

    Sequences are numbered from 0, hold at most ``capacity`` tokens and have no gaps. A single global plan is built
    from the length histogram, which is the only data collected to the driver. Pieces of each length are then ranked by
    a hash and joined by rank to the plan, whose size is bounded by the capacity alone.

    Pieces of equal length and duplicate rows each get a distinct, deterministic position. If a piece's length is null,
    below 1 or above the capacity, both output columns are null. Empty input produces no rows, and other columns are
    passed through.
    """
    length = F.when(
        F.col("length").between(1, capacity), F.col("length").cast("bigint")
    )
    rows = store(
        pieces.select(length.alias("length"), F.struct("*").alias("row")), "pieces"
    )
    counts = dict(rows.groupBy("length").count().dropna().collect())
    placements = small_table(
        pieces.sparkSession,
        _compute_placements(plan_sequences(counts, capacity)),
        PLACEMENT_SCHEMA,
    )

    hashable_cols = [
        F.col("row")[name]
        for name, data_type in pieces.dtypes
        if "map<" not in data_type
    ]
    shuffled = rows.withColumn("draw", F.xxhash64(*hashable_cols))
    ranked = with_prefix_sum(shuffled, "length", "draw", F.lit(1), "rank")
    rank = F.col("rank")
    join_condition = (
        (ranked["length"] == placements["length"])
        & (rank >= F.col("first_rank"))
        & (rank < F.col("end_rank"))
    )
    relative_rank = rank - F.col("first_rank")
    position = F.struct(
        (F.col("first_sequence") + floor_divide(relative_rank, F.col("each"))).alias(
            "sequence_id"
        ),
        (F.col("offset") + relative_rank % F.col("each") * placements["length"]).alias(
            "offset"
        ),
    )
    temp_col = temp_column_name(pieces)
    packed = ranked.join(F.broadcast(placements), join_condition, "left").select(
        "row.*", position.alias(temp_col)
    )
    return packed.withColumns(
        {field: F.col(temp_col)[field] for field in ("sequence_id", "offset")}
    ).drop(temp_col)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate the ``ids`` of packed pieces into ``(sequence_id, length, ids, doc_ids, offsets)`` per sequence.

    ``doc_ids`` and ``offsets`` record where each piece starts, for masking attention across documents.
    """
    members = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "members"
    )
    sequences = (
        packed.dropna(subset="sequence_id")
        .groupBy("sequence_id")
        .agg(F.sum("length").alias("length"), members)
    )
    return sequences.select(
        "sequence_id",
        "length",
        F.aggregate(
            "members.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        F.col("members.doc_id").alias("doc_ids"),
        F.col("members.offset").alias("offsets"),
    )


def _compute_placements(patterns: list[PackingPattern]) -> list[tuple[int, ...]]:
    """Return one row per run of each pattern, mapping a range of piece ranks to sequences and offsets."""
    placements = []
    next_rank = defaultdict(int)
    first_sequence = 0
    for runs, n_sequences in patterns:
        offset = 0
        for length, per_sequence in runs:
            placements.append(
                (
                    length,
                    next_rank[length],
                    next_rank[length] + per_sequence * n_sequences,
                    per_sequence,
                    first_sequence,
                    offset,
                )
            )
            next_rank[length] += per_sequence * n_sequences
            offset += per_sequence * length
        first_sequence += n_sequences
    return placements
