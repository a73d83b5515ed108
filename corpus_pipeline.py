"""From raw documents to packed training sequences.

    spark-submit corpus_pipeline.py TABLES OUTPUT

``TABLES`` contains ``documents.parquet`` and ``labels.parquet``. Each stage writes Parquet that
the next stage reads, so an interrupted job resumes after its last completed stage.

All stages accept null and empty text, nulls in other columns, duplicate rows and empty tables, as
documented by their operators. Every stage except the last returns exactly its input columns.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from waybill.llm import queries
from waybill.llm.mixing import resample
from waybill.llm.pii import fit_pii_tagger, redact_pii
from waybill.llm.simhash import drop_near_duplicates
from waybill.llm.toxicity import fit_toxicity, classify_toxicity
from waybill.runtime.files import (
    SUCCESS_MARKER_OPTIONS,
    list_directory,
    has_success_marker,
)
from waybill.runtime.scratch import create_scratch_dir, scratch_scope
from waybill.runtime.session import build_session

# Fraction of tokens retained by mixing. Nothing is upsampled, since that would undo deduplication.
MIXING_BUDGET = 0.6


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents at or above their language's toxicity threshold. No-op without labels."""
    model = fit_toxicity(docs, queries.training_labels(spark, sf_dir))
    classified_df = classify_toxicity(
        docs.select("text", "lang", struct("*").alias("row")), model
    )
    return classified_df.filter("NOT rejected").select("row.*")


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near duplicates, keeping the lowest ID per group. Texts with no words form one group."""
    return drop_near_duplicates(docs, queries.SHINGLE_WORDS, queries.MAX_DIFFERING_BITS)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders. No rows are dropped, and null text stays null."""
    return redact_pii(docs, fit_pii_tagger(docs))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample documents to the target weights. Null is treated as a separate source."""
    return resample(
        docs, queries.training_mixture(docs, sf_dir, MIXING_BUDGET, max_rate=1.0)
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split documents' token IDs into sequence pieces. Null text yields only the EOS token."""
    return queries.pack_for_training(docs)


PIPELINE_STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_copies),
    ("personal_data", redact),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the packed pieces.

    Each stage writes to ``out_dir/<stage>/attempt-<n>``, and completed output is reused as is.
    Without ``out_dir``, output goes to a scratch directory that lasts until the application exits.
    """
    out_dir = out_dir or create_scratch_dir(spark)
    docs = queries.read_table(spark, sf_dir, "documents")
    for name, stage in PIPELINE_STAGES:
        attempt_count = len(list_directory(spark, f"{out_dir}/{name}"))
        stage_path = f"{out_dir}/{name}/attempt-{attempt_count}"
        if not has_success_marker(spark, stage_path):
            stage_path = f"{out_dir}/{name}/attempt-{attempt_count + 1}"
            with scratch_scope(spark):
                stage(spark, docs, sf_dir).write.options(
                    **SUCCESS_MARKER_OPTIONS
                ).parquet(stage_path)
        docs = spark.read.parquet(stage_path)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="folder for the table of each stage")
    args = parser.parse_args()
    run(build_session(), args.tables, args.output)


if __name__ == "__main__":
    main()
