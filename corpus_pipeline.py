"""Turn raw documents into a tokenized training mix in five materialized stages.

Every stage processes texts without truncation and returns empty output for empty input. All stages
except the last preserve their input columns, regardless of column names.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from dealprism.llm.mixing import cycled_weights, mix_sources
from dealprism.llm.near_duplicates import drop_near_duplicates
from dealprism.llm.quality import filter_by_quality
from dealprism.llm.queries import PIECE_MODEL, SOURCE_WEIGHTS, read_corpus_table
from dealprism.llm.secret_scan import redact_secrets
from dealprism.llm.sentence_pieces import encode_pieces
from dealprism.scratch import materialize, release


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the fixed quality rules or the calibrated forest classifier.

    Null and empty texts are dropped. Nulls in other columns are ignored, and duplicate rows are
    either all kept or all dropped.
    """
    return filter_by_quality(docs, read_corpus_table(spark, sf_dir, "labels"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the smallest `doc_id` in each group.

    Rows with the same `doc_id` collapse to one row. Empty texts are duplicates of each other. Null
    texts never match another text, and rows with a null `doc_id` are always kept.
    """
    return drop_near_duplicates(docs)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in each text with a redaction marker and recompute `n_chars`.

    No rows are dropped. Null texts stay null, with a null `n_chars`, and empty texts stay empty.
    """
    return redact_secrets(docs).withColumn("n_chars", length("text").cast("long"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample whole documents to match each source's target share of words.

    A null source is its own group. Documents with no words are dropped, and duplicate rows are
    counted separately.
    """
    return mix_sources(docs, cycled_weights(SOURCE_WEIGHTS)).whole_documents(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as SentencePiece token IDs.

    No rows are dropped, and null or empty texts produce no IDs. Of the input columns, only
    `doc_id`, `lang` and `source` are preserved.
    """
    encoded = encode_pieces(docs, PIECE_MODEL)
    return encoded.select(
        "doc_id", "lang", "source", "ids", "n_tokens", "parity", "round_trip"
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", remove_near_duplicates),
    ("secret_scan", remove_secrets),
    ("source_mix", mix_to_weights),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order on the `documents` table, materializing each stage's output."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    previous_outputs = []
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
        release(*previous_outputs)
        previous_outputs = [docs]
    return docs
