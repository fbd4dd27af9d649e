"""Small synthetic corpora for the tests."""

import random
import re

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.support import frame, get_test_data_dir

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c",
    "one",
    "Two  WORDS ",
    "  leading and\ttrailing \n",
    "ÉCOLE école İstanbul ß   no break \x1c \x00",
    "日本語のテキスト、句読点。 😀😀 emoji",
    "<s> </s> <unk> <0x41> <|endoftext|>",
    "a" * 20_000,
    " " * 300 + "x",
    "word " * 60_000,
    "same",
    "same",
]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "row_id",
    "text_hash",
    "fingerprint",
    "keeper",
    "count",
    "id",
    "hash",
    "salt",
    "lot",
    "score",
    "found",
    "figures",
    "word",
    "n",
    "excerpts",
    "item_id",
    "toxic",
    "is_toxic",
    "ids",
    "rank",
    "first",
    "place",
)


def documents(spark, rows):
    """Create a three-partition DataFrame of (doc_id, text) rows with ``CONFLICTING_COLUMN_NAMES`` as extra columns."""
    docs_df = frame(spark, "doc_id bigint, text string", rows).repartition(3)
    return docs_df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMN_NAMES})


def write_corpus(output_dir, docs, labels, benchmark, embeddings):
    """Write the four corpus tables from (id, value) pairs, adding extra columns with conflicting names."""
    tables = {
        "documents": ("doc_id", "text", pa.string(), docs),
        "labels": ("doc_id", "toxic", pa.int32(), labels),
        "benchmark": ("item_id", "text", pa.string(), benchmark),
        "embeddings": ("vec_id", "embedding", pa.list_(pa.float32()), embeddings),
    }
    for table_name, (id_col, value_col, value_type, rows) in tables.items():
        extra_cols = (
            *CONFLICTING_COLUMN_NAMES,
            "held_out",
            "shard",
            "slot",
            "size",
            "vector",
            "spans",
        )
        columns = dict.fromkeys(extra_cols, pa.array(["x"] * len(rows), pa.string()))
        columns[id_col] = pa.array([row[0] for row in rows], pa.int64())
        columns[value_col] = pa.array([row[1] for row in rows], value_type)
        pq.write_table(pa.table(columns), output_dir / f"{table_name}.parquet")


def read_test_rows(table_name, *columns, scale="sf0.01"):
    table = pq.read_table(f"{get_test_data_dir(scale)}/{table_name}.parquet")
    return list(zip(*(table[column].to_pylist() for column in columns)))


def evaluate_on_texts(spark, column, texts):
    """Evaluate a column expression on each of ``texts`` and return the results in input order."""
    results = (
        documents(spark, list(enumerate(texts)))
        .select("doc_id", column.alias("result"))
        .toArrow()
    )
    return results.sort_by("doc_id")["result"].to_pylist()


def random_text(seed, n_words):
    """Generate text by sampling ``n_words`` words from a fixed vocabulary of 2000 random strings."""
    rng = random.Random(0)
    vocabulary = [
        "".join(rng.choices("aeioubdfgklmnprst", k=rng.randint(2, 8)))
        for _ in range(2000)
    ]
    return " ".join(random.Random(seed).choices(vocabulary, k=n_words))


def reference_words(text):
    """Split text on ASCII whitespace, lowercasing only A-Z."""
    return re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )


def format_spans(spans):
    """Format (kind, start, end) spans as comma-separated ``kind:start:end`` entries, sorted by start offset."""
    return ",".join(
        f"{kind}:{start}:{end}"
        for kind, start, end in sorted(spans, key=lambda span: span[1])
    )
