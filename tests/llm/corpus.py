"""Small test corpora. All text is synthetic."""

import os
import random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit

from tablewright.runtime import create_local_df

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wa zé ün ço".split()
_LEXICON = [
    a + b + c for a in _SYLLABLES for b in _SYLLABLES for c in ["", *_SYLLABLES[:5]]
]

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = """
    kept score labels matches n_words length offset start ids shard slot curve_index node root row
    identity bucket block component count value n first won quality toxic profile found size part
    weight before _rank _origin _run _key _salt _identity _matches _masked _verdict _digest _found
    _root a.b text_key copies links term key conv rank turns plan
""".split()


def words(n, seed):
    return random.Random(seed).choices(_LEXICON, k=n)


def prose(n_words, seed):
    tokens = words(n_words, seed)
    sentences = (" ".join(tokens[n : n + 11]) for n in range(0, n_words, 11))
    return " ".join(f"{sentence.capitalize()}." for sentence in sentences)


def junk(n_words, seed):
    tokens = words(n_words, seed)
    styles = (
        " | ".join(tokens),
        " ".join(f"{word}$$$" for word in tokens),
        " ".join(f"{word.upper()}!!" for word in tokens),
        " ".join(word for word in tokens[: n_words // 10] for _ in range(10)),
    )
    return styles[seed % len(styles)]


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c"),
    (4, "one"),
    (5, prose(80, 5)),
    (5, prose(80, 5)),
    (5, prose(80, 6)),
    (None, prose(70, 7)),
    (None, None),
    (-9, "İK ß\x00 😀 漢字。 a\n\na\n \n \na <b> CC-BY"),
    (2**62, prose(60_000, 8)),
]


def documents(spark, rows):
    return create_local_df(spark, rows, "doc_id long, text string").repartition(3)


def with_conflicting_columns(docs):
    return docs.select("*", *(lit("mine").alias(name) for name in CONFLICTING_COLUMNS))


def sort_rows(rows):
    """Return rows as tuples, sorted by ``repr`` to handle nulls."""
    return sorted(map(tuple, rows), key=repr)


def write_corpus(data_dir, rows, labels=(), benchmark=()):
    """Write documents, labels and benchmark items as Parquet and return the directory path.

    ``rows`` holds ``(doc_id, text)`` tuples and ``labels`` holds ``(doc_id, quality, toxic)``.
    """
    int64 = pa.int64()
    string = pa.string()
    int32 = pa.int32()
    extra_values = ["mine"] * len(CONFLICTING_COLUMNS)
    doc_rows = [
        (i, t, t and "en", None, None if t is None else len(t), *extra_values)
        for i, t in rows
    ]
    doc_fields = dict(
        doc_id=int64, text=string, lang=string, source=string, n_chars=int64
    )
    tables = {
        "documents": (
            doc_rows,
            doc_fields | dict.fromkeys(CONFLICTING_COLUMNS, string),
        ),
        "labels": (labels, dict(doc_id=int64, quality=int32, toxic=int32)),
        "benchmark": (benchmark, dict(item_id=int64, text=string)),
    }
    for name, (table_rows, fields) in tables.items():
        records = [dict(zip(fields, row)) for row in table_rows]
        pq.write_table(
            pa.Table.from_pylist(records, pa.schema(fields)),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def read_rows(data_dir, table="documents"):
    return pq.read_table(os.path.join(data_dir, f"{table}.parquet")).to_pylist()


def assert_matches_sql(actual_df, sql, data_dir):
    connection = duckdb.connect()
    connection.register(
        "documents", pq.read_table(os.path.join(data_dir, "documents.parquet"))
    )
    expected = connection.sql(sql)
    assert sort_rows(actual_df.select(expected.columns).collect()) == sort_rows(
        expected.fetchall()
    )
