"""Small test corpora. All text is synthetic."""

from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

SYLLABLES = "ka lo mi ne ru sa ti vo ber dan fel gor ä é ñ".split()

# Names that the operators use for their intermediate columns.
CONFLICTING_COLUMN_NAMES = "row_key cuts content node root salt count shard kind start score digest part".split()


def generate_text(seed, num_words=200):
    rng = Random(seed)
    return " ".join("".join(rng.choices(SYLLABLES, k=3)) for _ in range(num_words))


def edge_case_rows():
    """Return rows with nulls, empty, blank and very long texts, a tie, and a duplicate row."""
    return [
        *enumerate(
            [
                None,
                "",
                " \t\n",
                generate_text(1, 60_000),
                generate_text(2),
                generate_text(2),
            ],
            901,
        ),
        *2 * [(907, generate_text(3))],
        (None, generate_text(4)),
    ]


def table(spark, rows, **column_types):
    """Create a DataFrame of the given Arrow types, plus columns that clash with internal names."""
    rows = list(rows)
    arrow_table = pa.Table.from_pylist(
        [dict(zip(column_types, row)) for row in rows], pa.schema(column_types)
    )
    for name in CONFLICTING_COLUMN_NAMES:
        arrow_table = arrow_table.append_column(
            name, pa.array([name] * len(rows), pa.string())
        )
    return spark.createDataFrame(arrow_table)


def documents(spark, rows):
    return table(spark, rows, doc_id=pa.int64(), text=pa.string())


def read_stored_texts(data_dir):
    docs_table = pq.read_table(f"{data_dir}/documents.parquet")
    return dict(zip(docs_table["doc_id"].to_pylist(), docs_table["text"].to_pylist()))


def reference_connected_components(adjacency):
    """Map each node to the smallest node in its connected component, using depth-first search."""
    components = {}
    for root in sorted(adjacency):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in components:
                components[node] = root
                stack += adjacency[node]
    return components


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
