"""Small test corpora. All text is synthetic."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "Über été 東京 😀 İstanbul a b c",
    "It's  a test,of cuts...\r\n\n 1,250.50 <|endoftext|> 'll\x00",
    "y" * 3000,
]
# Names that collide with the operators' output and intermediate columns.
CONFLICTING_COLUMNS = (
    "id key label lane lanes place rank row score size spans shard fingerprint host rate copies "
    "tokens threshold rejected vector verdict shape"
).split()


def generate_text(seed: int, num_words: int, alphabet: str = "abcdefgh") -> str:
    """Generate text of two- and three-letter words with Zipf-distributed frequencies."""
    rng = random.Random(seed)
    vocabulary = [
        a + b + c for c in ["", *alphabet] for a in alphabet for b in alphabet
    ]
    weights = [1 / rank for rank in range(1, len(vocabulary) + 1)]
    return " ".join(rng.choices(vocabulary, weights, k=num_words))


def table(
    spark: SparkSession, rows, schema: pa.Schema, partitions: int = 3
) -> DataFrame:
    """Create a DataFrame from rows, filling missing trailing values with null."""
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema)).repartition(
        partitions
    )


def documents(spark: SparkSession, rows, partitions: int = 3) -> DataFrame:
    return table(spark, rows, SCHEMA, partitions)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit("extra") for name in [*CONFLICTING_COLUMNS, "with.dot"]}
    )


def make_edge_case_corpus(size: int = 60) -> list[tuple]:
    """Build rows with normal, edge-case, long and duplicate text, a duplicate row, and null/extreme IDs."""
    texts = [
        *(generate_text(n, 5 + 7 * (n % 30)) for n in range(size)),
        *EDGE_CASE_TEXTS,
        generate_text(0, 20_000),
    ]
    rows = list(enumerate([*texts, texts[3], texts[3]]))
    return [
        *rows,
        rows[5],
        (None, "no id"),
        (-(1 << 63), "lowest"),
        ((1 << 63) - 1, "highest"),
    ]


def make_reference_encoder(tokenizer_json: str):
    """Return a function that encodes one text to token IDs by calling the tokenizer directly."""
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
