"""Helpers for building small test corpora. All texts are synthetic, including the garbled ones."""

import re
from collections.abc import Iterable, Sequence
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carerota.sources.tables import create_small_dataframe

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

SYLLABLES = {
    "north": ["ka", "tor", "sk", "ven", "ul", "hy", "jä", "an", "e"],
    "south": ["la", "mi", "ção", "ro", "di", "be", "qu", "an", "e"],
    "east": ["жи", "ка", "ро", "не", "ст", "ов"],
}

# Inputs on which tokenizers and word splitters tend to disagree.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n \t\r\n",
    "a",
    "It's  what we'LL\tsay,\r\n  isn't it?  ",
    "no\u00a0 break \u2003 space\u3000 \x85 \x1c x \x00",
    "<|endoftext|>mid<|endoftext|> <|endoftext| <|startoftext|>\n<|endoftext|>",
    "İstanbul ΟΔΟΣ e\u0301\u0323 \u0301x 한글 漢字かな 😀👩\u200d👩\u200d👧 1234567 ½",
    "a" * 700 + " " * 300 + "ab" * 400 + "." * 500,
]

# Names of the operators' output and intermediate columns, used to test for name collisions.
COLLIDING_COLUMN_NAMES = """a b at block copy count decoded deleted edited first group held_out ids key kept_0 lang_pred lines
    lot n_bytes n_tokens node offset origin others place row score shard size slot taken target weight words""".split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(random: Random, num_words: int, lang: str = "north") -> str:
    return " ".join(
        "".join(random.choices(SYLLABLES[lang], k=random.randint(2, 4)))
        for _ in range(num_words)
    )


def make_texts_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a DataFrame of texts with sequential ``doc_id`` values starting at 0."""
    return make_df_with_colliding_columns(spark, list(enumerate(texts)))


def make_df_with_colliding_columns(
    spark: SparkSession, rows: Sequence[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a DataFrame with a few partitions, adding a dummy column for each colliding name not in the schema."""
    df = create_small_dataframe(spark, rows, schema).coalesce(3)
    return df.select(
        "*",
        *(
            F.lit("extra").alias(name)
            for name in COLLIDING_COLUMN_NAMES
            if name not in df.columns
        )
    )
