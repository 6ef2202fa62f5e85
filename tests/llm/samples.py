"""Sample rows and helpers for the corpus operator tests. All text is synthetic."""

import io
import random
import re
from collections import Counter
from contextlib import redirect_stdout

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from modelyard.plans.frames import small_table

SYLLABLES = "ka lo mi ren tus vé or shi dan pu ßel gro wen ax yl".split()
FUNCTION_WORDS = "the of and to in is".split()
# Names that collide with the operators' temporary columns, plus one that needs quoting.
CLASHING_COLUMNS = (
    "_work_0 _WORK_1 _part _salt _salts anchor content count copies draw first fingerprint key line name node rank "
    "root row size start text_hash visit odd.name"
).split()


def generate_text(seed: int, n_words: int) -> str:
    rng = random.Random(seed)

    def generate_word() -> str:
        return (
            rng.choice(FUNCTION_WORDS)
            if rng.random() < 0.3
            else "".join(rng.choices(SYLLABLES, k=3))
        )

    return " ".join(generate_word() for _ in range(n_words))


LONG_TEXT = "\n".join(generate_text(900 + i, 4000) for i in range(10))
EDGE_CASE_ROWS = [
    (901, None),
    (902, ""),
    (903, " \t\r\n\x0b\x0c"),
    (904, "ÉÀ İ ß 漢字 😀 \x00 Word"),
    (905, LONG_TEXT),
    (906, generate_text(906, 90)),
    (906, generate_text(906, 90)),
    (907, generate_text(907, 70)),
    (907, generate_text(908, 70)),
    (None, generate_text(909, 60)),
    (None, generate_text(907, 70)),
    (None, None),
    (-(2**62), "two words"),
]


def documents(spark, rows):
    return small_table(spark, rows, "doc_id bigint, text string")


def with_clashing_columns(df):
    return df.withColumns({name: F.lit(name) for name in CLASHING_COLUMNS})


def has_clashing_columns(rows) -> bool:
    return all(row[name] == name for row in rows for name in CLASHING_COLUMNS)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def id_order(doc_id: int | None) -> tuple:
    return doc_id is None, doc_id or 0


def same_rows(actual, wanted) -> bool:
    return Counter(map(tuple, actual)) == Counter(map(tuple, wanted))


def write_documents(path, rows) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    doc_ids, texts = zip(*rows) if rows else ((), ())
    columns = {
        "doc_id": pa.array(doc_ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
    }
    pq.write_table(
        pa.table(columns | {"locator": columns["doc_id"], "digest": columns["doc_id"]}),
        path,
    )


def components(nodes, edges) -> dict:
    """Map each node to the set of nodes in its connected component."""
    groups = {node: {node} for node in nodes}
    for left, right in edges:
        if groups[left] is not groups[right]:
            groups[left] |= groups[right]
            groups.update(dict.fromkeys(groups[right], groups[left]))
    return groups


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_text_shuffles(df) -> int:
    with redirect_stdout(io.StringIO()) as plan:
        df.explain("formatted")
    return len(re.findall(r"\) Exchange\nInput.*\btext#", plan.getvalue()))
