"""Queries that run the operators on a directory of tables using production settings.

Each query takes a SparkSession and a directory containing ``<table>.parquet``. Large outputs, such
as token ids, are returned as checksums.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    expr,
    lower,
    lpad,
    regexp_extract,
    sha2,
    size,
    to_json,
    transform,
    when,
)

from waybill.llm import bm25
from waybill.llm.distributed.joins import salted_left_join
from waybill.llm.kernels.patterns import PII_TYPES
from waybill.llm.kernels.tokenizing import read_tokenizer
from waybill.llm.mixing import (
    Mixture,
    Shares,
    assign_rates,
    fit_domain_classifier,
    fit_mixture,
    temperature_weights,
)
from waybill.llm.neighbours import find_nearest_neighbours
from waybill.llm.packing import pack_documents
from waybill.llm.pii import find_pii, fit_pii_tagger
from waybill.llm.sharding import assign_shards
from waybill.llm.simhash import find_near_duplicates
from waybill.llm.token_files import read_token_files, write_token_files
from waybill.llm.toxicity import fit_toxicity, classify_toxicity
from waybill.llm.url_filter import UrlRule, fit_templates, classify_urls, extract_path
from waybill.runtime.scratch import materialize, create_scratch_dir

SHARDS = 24
LABEL_FOLDS = 5
FILE_TOKENIZER = "byte_bpe_50k.json"
FILE_END_ID = 0
PACKING_TOKENIZER = "word_bpe_49k.json"
PACKING_END_ID = 1
SEQUENCE_LENGTH = 2048
SHINGLE_WORDS, MAX_DIFFERING_BITS = 4, 4
NEIGHBOURS, NEIGHBOUR_QUERY_STRIDE = 20, 20
SEARCH_HITS, SEARCH_QUERY_STRIDE = 10, 50
URL_RULES = (
    UrlRule("allow", "org"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)
# Shares are raised to this exponent to upweight small sources and languages. Low-quality text is
# treated as a separate domain and gets only a fraction of the weight implied by its share.
MIXING_EXPONENT = 0.7
LOW_QUALITY = "low quality"
LOW_QUALITY_WEIGHT = 0.25


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 20% holdout set reserved for evaluation."""
    return crc32(col("doc_id").cast("string")) % LABEL_FOLDS == 0


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").filter(~is_held_out())


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 24 shards of roughly equal byte size."""
    return assign_shards(read_table(spark, data_dir, "documents"), SHARDS).selectExpr(
        "doc_id",
        "size",
        "crc32(coalesce(text, '')) AS text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity and classify it at both 0.5 and its language's threshold."""
    docs = read_table(spark, data_dir, "documents")
    classified = classify_toxicity(
        docs, fit_toxicity(docs, training_labels(spark, data_dir))
    )
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    held_out = is_held_out().alias("held_out")
    return classified.select(
        "doc_id", held_out, "score", predicted, "threshold", "rejected"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the URL rules, falling back to its path template.

    A page inherits the labels of the document whose id is the last number in its path. It is
    labelled bad if that document is toxic or low quality.
    """
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    labels_by_doc = read_table(spark, data_dir, "labels").groupBy("doc_id")
    doc_flags = labels_by_doc.agg(expr("bool_or(quality = 0 OR toxic = 1) AS bad"))
    doc_id = regexp_extract(
        extract_path(col("url")), r"(?<![0-9])([0-9]++)[^0-9]*+\z", 1
    )
    keyed_pages = pages.withColumn("doc_id", doc_id.try_cast("long"))
    tree = fit_templates(
        salted_left_join(keyed_pages, materialize(doc_flags), ["doc_id"], "page_id")
    )
    return classify_urls(pages, tree, URL_RULES).drop("url")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product for every 20th embedding."""
    vectors = read_table(spark, data_dir, "embeddings")
    queries = vectors.filter(col("vec_id") % NEIGHBOUR_QUERY_STRIDE == 0)
    return find_nearest_neighbours(vectors, queries, NEIGHBOURS).hits


def training_mixture(
    docs: DataFrame, data_dir: str, budget: float, max_rate: float
) -> Mixture:
    """Fit temperature-scaled source and language rates for ``docs``, downsampling low-quality text.

    The domain classifier is trained on the documents and labels in ``data_dir``.
    """
    labelled_docs = read_table(docs.sparkSession, data_dir, "documents")
    labels = training_labels(docs.sparkSession, data_dir).select("doc_id", "quality")
    domain = when(col("quality") == 0, LOW_QUALITY).when(
        col("quality") == 1, col("lang")
    )
    domains = labels.distinct().join(
        labelled_docs.select("doc_id", "lang").distinct(), "doc_id"
    )
    classifier = fit_domain_classifier(
        labelled_docs, domains.withColumn("domain", domain)
    )
    apply_temperature = temperature_weights(MIXING_EXPONENT)

    def compute_domain_weights(shares: Shares) -> Shares:
        weights = apply_temperature(shares)
        return {
            **weights,
            LOW_QUALITY: LOW_QUALITY_WEIGHT * weights.get(LOW_QUALITY, 0),
        }

    return fit_mixture(
        docs,
        classifier,
        compute_domain_weights,
        apply_temperature,
        budget=budget,
        max_rate=max_rate,
    )


def mixing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampling rate and copy count for a corpus-sized mix (max 4 epochs)."""
    docs = read_table(spark, data_dir, "documents")
    with_rates = assign_rates(
        docs, training_mixture(docs, data_dir, budget=1.0, max_rate=4.0)
    )
    posteriors = to_json("posteriors").alias("posteriors")
    return with_rates.select("doc_id", "source", "tokens", posteriors, "rate", "copies")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the lowest id in its near-duplicate group."""
    docs = read_table(spark, data_dir, "documents")
    groups = find_near_duplicates(docs, SHINGLE_WORDS, MAX_DIFFERING_BITS)
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def token_file_contents(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the corpus as token files, then read them back and summarize each document."""
    out_dir = out_dir or create_scratch_dir(spark)
    docs = read_table(spark, data_dir, "documents")
    write_token_files(docs, out_dir, read_tokenizer(FILE_TOKENIZER), FILE_END_ID)
    tokenized_docs = read_token_files(spark, out_dir)
    return tokenized_docs.selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 BM25 matches in the corpus for the full text of every 50th document."""
    docs = read_table(spark, data_dir, "documents")
    queries = docs.filter(col("doc_id") % SEARCH_QUERY_STRIDE == 0)
    return bm25.search(bm25.build_index(docs), queries, SEARCH_HITS)


def pack_for_training(docs: DataFrame) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece with its ``ids`` and checksum."""
    tokenizer = read_tokenizer(PACKING_TOKENIZER)
    return pack_documents(docs, tokenizer, PACKING_END_ID, SEQUENCE_LENGTH).selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece within the training sequences."""
    return pack_for_training(read_table(spark, data_dir, "documents")).drop("ids")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document PII pattern counts, a digest of those matches, and all spans as a string."""
    docs = read_table(spark, data_dir, "documents")
    spans = col("spans")

    def filter_spans(*kinds: str) -> Column:
        return F.filter(spans, lambda span: span["kind"].isin(*kinds))

    def serialize_spans(span_array: Column) -> Column:
        formatted = transform(
            span_array, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    return find_pii(docs, fit_pii_tagger(docs)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in PII_TYPES
        ),
        sha2(serialize_spans(filter_spans(*PII_TYPES)), 256).alias("base_sha256"),
        serialize_spans(spans).alias("spans"),
    )
