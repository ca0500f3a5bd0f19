"""Queries that run each operator on a full table, given a SparkSession and an input directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from dealprism.llm.embedding_duplicates import find_embedding_duplicates
from dealprism.llm.language_id import fit_language_model
from dealprism.llm.mixing import cycled_weights, mix_sources
from dealprism.llm.near_duplicates import cluster_near_duplicates
from dealprism.llm.pseudonyms import PII_COUNT_COLUMNS, pseudonymize
from dealprism.llm.quality import score_quality
from dealprism.llm.secret_scan import find_secrets
from dealprism.llm.sentence_pieces import encode_pieces
from dealprism.llm.token_store import TokenStore
from dealprism.llm.url_filter import apply_url_rules
from dealprism.scratch import new_scratch_path

URL_RULES = """
VALUES ('allow', 'com', '/'),
       ('block', 'example.com', '/en/'),
       ('allow', 'www.example.com', '/en/'),
       ('block', 'net', '/es/'),
       ('block', 'net', '/fr/')
"""
SOURCE_WEIGHTS = (3, 1, 2)
PIECE_MODEL = "piece_bpe_32k.model"
BYTE_TOKENIZER, END_ID = "byte_bpe_50k.json", 2

# Spark redacts configs with "secret" in their name. The default key is public, so for testing only.
PSEUDONYM_KEY_SETTING = "spark.dealprism.pseudonym.secret"
TRIAL_KEY = "trial run"


def read_corpus_table(
    spark: SparkSession, input_dir: str, table_name: str
) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(f"{input_dir}/{table_name}.parquet")


def near_duplicate_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates."""
    return cluster_near_duplicates(read_corpus_table(spark, input_dir, "documents"))


def url_verdicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Allow or block each page using the longest rule that matches its URL."""
    rules = spark.sql(URL_RULES).toDF("verdict", "host", "path")
    pages = read_corpus_table(spark, input_dir, "pages").select("page_id", "url")
    return apply_url_rules(pages, rules).drop("url")


def document_quality(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score each document's quality using the heuristic rules and anomaly detection."""
    docs, labels = (
        read_corpus_table(spark, input_dir, name) for name in ("documents", "labels")
    )
    stats_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    result_columns = ["base_failed", "kept", "anomaly_score"]
    return score_quality(docs, labels).select("doc_id", *stats_columns, *result_columns)


def near_duplicate_embeddings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Link each label's embeddings by cosine similarity, keeping one per connected component."""
    return find_embedding_duplicates(read_corpus_table(spark, input_dir, "embeddings"))


def pseudonymized_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Replace the PII in each document with pseudonyms, and count the matches by PII type."""
    key = spark.conf.get(PSEUDONYM_KEY_SETTING, TRIAL_KEY)
    pseudonymized_df = pseudonymize(
        read_corpus_table(spark, input_dir, "documents"), key
    )
    return pseudonymized_df.select("doc_id", "text", *PII_COUNT_COLUMNS)


def document_secrets(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count and list each document's secret spans, with a digest of the known-pattern spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(formatted, ",")

    pattern_kinds = ["assign", "access", "hex"]
    return find_secrets(
        read_corpus_table(spark, input_dir, "documents"), with_names=True
    ).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in pattern_kinds
        ),
        sha2(format_spans(filter_spans(*pattern_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def document_pieces(spark: SparkSession, input_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ids, with parity and round-trip checks."""
    encoded_df = encode_pieces(
        read_corpus_table(spark, input_dir, "documents"), PIECE_MODEL
    )
    return encoded_df.select("doc_id", "ids", "n_tokens", "parity", "round_trip")


def source_mix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return how many words each document contributes to a mix 1.5 times the corpus size."""
    docs = read_corpus_table(spark, input_dir, "documents")
    return mix_sources(docs, cycled_weights(SOURCE_WEIGHTS)).words_taken()


def stored_token_ids(spark: SparkSession, input_dir: str) -> DataFrame:
    """Write all token ids to a scratch token store, and read back each document's metadata."""
    store = TokenStore(spark, new_scratch_path(spark, "tokens"))
    store.write(
        read_corpus_table(spark, input_dir, "documents"), BYTE_TOKENIZER, END_ID
    )
    return store.documents(with_ids=False)


def document_languages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Train a language classifier on a 75% split, and predict the language of every document."""
    is_held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    docs = read_corpus_table(spark, input_dir, "documents").withColumn(
        "held_out", is_held_out
    )
    model = fit_language_model(docs.filter(~col("held_out")))
    return model.identify(docs).select("doc_id", "held_out", "lang_pred", "score")
