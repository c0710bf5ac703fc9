"""Helpers for building small test corpora. All text is synthetic."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

SCHEMAS = {
    "documents": {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    },
    "labels": {"doc_id": pa.int64(), "quality": pa.int32()},
    "pages": {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()},
    "embeddings": {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())},
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two Words",
    "no-break\xa0space\x1cand others\x85 too here",
    "ÉCOLE İstanbul ΟΔΟΣ straße é ́ 東京 🙂🙂 \0 ١٢٣ ½",
    "it's  they'll   WE'RE\n\n  indented \n",
    "<|endoftext|> is text",
]

_WORDS = {
    "en": ("the of and to in is that", "th er on an re he in ed nd ing ly wh"),
    "de": ("der die und den von zu das", "en ch sch ung ie ge be keit lich ü ä tz"),
    "es": ("de la que el los y por", "ción as os ado ue ñ rr ll í ez ja co"),
}


def prose(seed, words=120, lang="en"):
    """Generate sentences that mix random pseudo-words with the stop words of ``lang``."""
    rng = random.Random(f"{lang}{seed}")
    stop_words, syllables = map(str.split, _WORDS[lang])

    def make_word():
        pseudo_word = "".join(rng.choices(syllables, k=rng.randint(2, 3)))
        return rng.choice(stop_words) if rng.random() < 0.3 else pseudo_word

    return "".join(
        make_word() + rng.choice([" "] * 14 + [". ", ".\n"]) for _ in range(words)
    ).strip()


def make_arrow_table(name, rows):
    """Build an Arrow table from ``rows``, filling omitted trailing columns with null."""
    columns = SCHEMAS[name]
    return pa.Table.from_pylist(
        [dict(zip(columns, row)) for row in rows], pa.schema(columns)
    )


def table(spark, name, rows):
    return spark.createDataFrame(make_arrow_table(name, rows)).coalesce(2)


def documents(spark, texts):
    """Create a documents DataFrame with sequential IDs starting at zero."""
    return table(spark, "documents", enumerate(texts))


def write_corpus(data_dir, **rows_by_table):
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, rows_by_table.get(name, [])),
            Path(data_dir, f"{name}.parquet"),
        )
    return str(data_dir)


def collect_sorted(df, *columns):
    """Collect ``columns`` sorted by ``df``'s first column, as tuples (or values for one column)."""
    sorted_table = df.toArrow().sort_by(df.columns[0])
    values = [sorted_table[column].to_pylist() for column in columns]
    return values[0] if len(values) == 1 else list(zip(*values))
