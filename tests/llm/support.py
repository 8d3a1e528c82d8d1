"""Synthetic documents, test helpers and reference implementations for the operators."""

import random
import re

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from tests.support.plans import get_physical_plan

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    }
)
BENCHMARK_SCHEMA = pa.schema({"item_id": "int64", "text": "string"})
LABELS_SCHEMA = pa.schema({"doc_id": "int64", "quality": "int64"})

# Synthetic languages, each defined by a small set of syllables.
SYLLABLES = {
    "aa": "ka to mi ra su ne ko ha ri yo".split(),
    "bb": "sch ung ver ein ber äch tz lich pf öl".split(),
    "cc": "на по ст ор ли ве ко да ми ру".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r ",
    "one",
    "Two words",
    "12345 ... !!!",
    "no break and wide\u0085spaces stay inside words",
    "ÉCOLE École école İstanbul ΟΔΟΣ ſ K é",
    "😀 emoji 👩\u200d🚀 and 漢字が続く文章には空白がありません。",
    "a\0b  c\r\n\r\nc\r\n\r\nit's we'll 'quoted' <|endoftext|> x<|startoftext|>y  ",
    "again " * 70,
    "x" * 5000,
]


def generate_text(seed, num_words, lang="aa"):
    """Generate deterministic text from synthetic words, with a few sentences per line."""
    rng = random.Random(f"{seed} {lang}")
    words = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]
    return "".join(
        word + rng.choices([" ", ", ", ". ", ".\n"], [40, 3, 3, 1])[0] for word in words
    ).strip()


def frame(spark, texts, num_partitions=3):
    """Create a documents DataFrame from (doc_id, text) pairs or from texts, which get zero-based IDs."""
    rows = [
        item if isinstance(item, tuple) else (doc_id, item)
        for doc_id, item in enumerate(texts)
    ]
    table = pa.table(
        [pa.array([row[i] for row in rows], DOCUMENTS_SCHEMA[i].type) for i in (0, 1)],
        ["doc_id", "text"],
    )
    return spark.createDataFrame(table).repartition(num_partitions)


def collect_sorted_by_id(df):
    """Collect the rows of a DataFrame, sorted by ``doc_id``."""
    return sorted(df.collect(), key=lambda row: row.doc_id)


def words_of(text):
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def write_corpus(folder, documents=(), benchmark=(), labels=()):
    """Write the documents, benchmark and labels tables to ``folder`` as Parquet."""
    tables = {
        "documents": (documents, DOCUMENTS_SCHEMA),
        "benchmark": (benchmark, BENCHMARK_SCHEMA),
        "labels": (labels, LABELS_SCHEMA),
    }
    for name, (rows, schema) in tables.items():
        records = [dict(zip(schema.names, row, strict=False)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, schema), f"{folder}/{name}.parquet"
        )
    return str(folder)


def read_rows(data_dir, table_name="documents"):
    """Read a Parquet table from ``data_dir`` as a list of dictionaries."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def run_sql(data_dir, sql):
    """Run a DuckDB query over the documents and benchmark tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def assert_no_python_or_shuffle(df):
    """Assert that the physical plan contains no Python execution or shuffle."""
    assert not re.search("Python|Pandas|Arrow|Exchange", get_physical_plan(df))
