"""Encoding and decoding of categorical values, terms and flags."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.functions.columns import constant_array
from modelyard.plans.frames import collect_bounded, small_table
from modelyard.plans.joins import lookup
from modelyard.plans.ordering import row_index

# Dense vectors wider than this are impractical; use dictionary() for high-cardinality columns instead.
MAX_LEVELS = 100_000


def dictionary(df: DataFrame, column: str) -> DataFrame:
    """Assign each distinct non-null value a zero-based, ascending ``<column>_idx``. Supports any cardinality."""
    distinct_values = df.select(column).filter(F.col(column).isNotNull()).distinct()
    return row_index(distinct_values, [column], f"{column}_idx")


def distinct_terms(df: DataFrame, key_col: str, terms: Column) -> DataFrame:
    """Deduplicate each row's term array and explode it into ``(key, term)`` rows."""
    return df.select(key_col, F.explode(F.array_distinct(terms)).alias("term"))


def binary_bag_of_words(
    df: DataFrame, key_col: str, terms: Column, vocabulary: DataFrame
) -> DataFrame:
    """Return ``(key, term, term_idx)`` for each distinct term in a row. Out-of-vocabulary terms are ignored."""
    return lookup(
        distinct_terms(df, key_col, terms), vocabulary, "term", "inner"
    ).select(key_col, "term", "term_idx")


def active_flag_names(flags: Column, names_df: DataFrame) -> Column:
    """Return the names of the flags set to 1, in order, given a DataFrame of ``(position, name)`` pairs."""
    valid_names = names_df.toDF("position", "name").filter(
        F.col("position").try_cast("int") >= 0
    )
    name_records = [
        row.asDict()
        for row in sorted(collect_bounded(valid_names, MAX_LEVELS, "flag names"))
    ]
    flag_lookup = constant_array(name_records, "struct<position: int, name: string>")
    return F.filter(flag_lookup, lambda flag: F.get(flags, flag["position"]) == 1)[
        "name"
    ]


@dataclass(frozen=True)
class OneHot:
    """One-hot encoder that concatenates one block per column of the same type. Levels are sorted; none is dropped."""

    levels: Mapping[str, Sequence]
    level_type: str

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> "OneHot":
        """Collect the distinct levels of all columns in one pass."""
        levels_df = (
            df.select(F.posexplode(F.array(*columns)).alias("block", "level"))
            .dropna()
            .distinct()
        )
        pairs = sorted(
            collect_bounded(levels_df, MAX_LEVELS, f"levels of {', '.join(columns)}")
        )
        levels = {
            name: [level for block, level in pairs if block == idx]
            for idx, name in enumerate(columns)
        }
        return cls(levels, levels_df.schema["level"].dataType.simpleString())

    @classmethod
    def from_table(cls, table: DataFrame) -> "OneHot":
        """Load an encoder from the output of :meth:`to_table`."""
        levels = {}
        rows = collect_bounded(
            table.select("position", "field", "level"), MAX_LEVELS, "levels"
        )
        for _, field, level in sorted(rows):
            levels.setdefault(field, []).append(level)
        return cls(levels, table.schema["level"].dataType.simpleString())

    @property
    def positions(self) -> list[tuple[str, object]]:
        """The ``(column, level)`` pair for each index of the encoded vector."""
        return [
            (field, level) for field, levels in self.levels.items() for level in levels
        ]

    @property
    def width(self) -> int:
        """The length of the encoded vector."""
        return sum(len(levels) for levels in self.levels.values())

    def index(self, column: str) -> Column:
        """Return the value's zero-based index within its block, or null for null and unseen values."""
        return F.nullif(self._ordinal(column), F.lit(0)) - 1

    def vector(self) -> Column:
        """Return the one-hot encoded vector. A null or unseen value produces an all-zero block."""
        blocks = [constant_array([])]
        for column, levels in self.levels.items():
            # Every possible block is a slice of the same constant array: a single 1 zero-padded on both sides.
            zeros = [0.0] * len(levels)
            start = len(levels) + 2 - self._ordinal(column)
            blocks.append(
                F.slice(constant_array([*zeros, 1.0, *zeros]), start, len(levels))
            )
        return F.concat(*blocks)

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return one ``(field, level, level_idx, block_offset, position)`` row per vector index."""
        rows = []
        for field, levels in self.levels.items():
            offset = len(rows)
            rows += [
                (field, level, idx, offset, offset + idx)
                for idx, level in enumerate(levels)
            ]
        schema = f"field string, level {self.level_type}, level_idx int, block_offset int, position int"
        return small_table(spark, rows, schema)

    def _ordinal(self, column: str) -> Column:
        position = F.array_position(
            constant_array(self.levels[column], self.level_type), F.col(column)
        )
        return F.coalesce(position.cast("int"), F.lit(0))
