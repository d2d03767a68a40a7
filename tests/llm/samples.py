"""Small test inputs for the corpus operators. All texts are synthetic."""

import random
import re

import pyarrow.parquet as pq

from tillhouse.sources.literals import literal_table

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two  WORDS",
    "12 34 !!",
    "no break spaces \u0085 and\x1cseparators 　x",
    "İSTANBUL ẞ Émile 😀 naïve 漢字 かな \x00 zero",
    "it's  they'll <|endoftext|> \n\n two\n \n  lines \n",
    "same line\nsame line\n\n\nsame line \n \n \nsame line",
    "a b c d e " * 3,
    "x" * 5_000,
]


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text):
    return (text or "").encode().lower().decode()


def generate_prose(
    seed, n_words=60, syllables=("ba", "ko", "mi", "ten", "sul", "ra", "vo", "ne", "li")
):
    """Generate sentences of synthetic words with occasional line breaks."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return "".join(
        word + rng.choice([" "] * 12 + [". ", ", ", ".\n"]) for word in words
    ).strip()


def edge_case_documents():
    """Return (ID, text) rows with a very long text, a duplicate row, a duplicate ID and null IDs."""
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                generate_prose("long", 30_000),
                generate_prose(1),
                generate_prose(2),
            ]
        )
    )
    return [
        *rows,
        rows[-1],
        (rows[-1][0], generate_prose(3)),
        (None, generate_prose(4)),
        (None, None),
    ]


def create_df(spark, rows, schema="doc_id long, text string", clashing=()):
    """Create a three-partition DataFrame, adding ``clashing`` columns to test name collisions."""
    extra_columns = [f"'mine' AS {name}" for name in clashing]
    return (
        literal_table(spark, rows, schema)
        .selectExpr("*", *extra_columns)
        .repartition(3)
    )


def read_table_rows(data_dir, table_name, *columns):
    table = pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    return [tuple(row.values()) for row in table.to_pylist()]
