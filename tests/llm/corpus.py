"""Test corpus in synthetic languages. All data, including credentials, is fake."""

import random
from functools import cache
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENT_COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"
CLASHING_NAMES = (
    *(
        "score",
        "spans",
        "fingerprint",
        "row",
        "key",
        "ids",
        "n_tokens",
        "weight",
        "epoch",
    ),
    *("held_out", "rank", "vector", "shard", "kept", "a.b"),
)
SYLLABLES = {
    "north": "sk ra th orn ek vi gr ul st yr".split(),
    "south": "la mi ción do ña que za lo be ío".split(),
    "east": "ка ло ми ст ра но ве ду".split(),
}


class Doc(NamedTuple):
    """A row of the documents table."""

    doc_id: int | None
    text: str | None
    lang: str | None
    source: str | None
    n_chars: int | None


def generate_text(lang: str, num_words: int, seed: int) -> str:
    """Generate text from random words of one to three syllables."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3)))
        for _ in range(num_words)
    )
    return " ".join(words)


@cache
def odd_documents() -> tuple[Doc, ...]:
    """Return regular documents skewed by source, then nulls, duplicates and edge-case texts."""
    languages = list(SYLLABLES)
    rows = [
        (
            n,
            generate_text(languages[n % 3], 20 + 3 * n, n),
            languages[n % 3],
            f"s{min(n % 7, 3)}",
        )
        for n in range(90)
    ]
    long_text = generate_text("north", 30_000, 1)
    rows += [
        (100, None, "north", "s0"),
        (101, "", None, None),
        (102, " \t\n\x0b\x0c\r", "south", None),
        (103, "12 + 34 = 46 !!", "south", "s1"),
        (104, "Skra", None, "s1"),
        (
            105,
            "ÉK Ek ek İ ΣΑΣ é, 😀 \x00 漢字 <|endoftext|> it's A.B,c..",
            "north",
            None,
        ),
        (106, long_text, "north", "s2"),
        (107, long_text + " vigr", "north", "s2"),
        (108, rows[40][1].upper(), "south", "s3"),
        (109, rows[30][1].replace(" ", " \n"), "north", "s3"),
        (110, "x" * 5000, None, "s3"),
        (
            111,
            generate_text("south", 60, 7) + ' user=lami token = "0123456789abcdef"',
            "south",
            "s0",
        ),
        (None, generate_text("east", 40, 500), "east", "s0"),
        (None, rows[12][1], "north", "s1"),
        (5, generate_text("south", 30, 501), "south", "s1"),
        rows[8],
        rows[8],
    ]
    return tuple(Doc(*row, None if row[1] is None else len(row[1])) for row in rows)


def write_table(
    data_dir: Path, rows, schema_ddl: str, table_name: str = "documents"
) -> str:
    """Write rows as three Parquet files, adding columns named after output and internal columns."""
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    (data_dir / f"{table_name}.parquet").mkdir()
    for part in range(3):
        records = [dict(zip(schema.names, row, strict=True)) for row in rows[part::3]]
        table = pa.Table.from_pylist(records, schema)
        for column_name in CLASHING_NAMES:
            table = table.append_column(column_name, pa.repeat("extra", len(table)))
        pq.write_table(
            table, data_dir / f"{table_name}.parquet" / f"part-{part}.parquet"
        )
    return str(data_dir)
