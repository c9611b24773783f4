"""Predefined corpus jobs. Each takes a directory of Parquet tables and applies one operator to a whole table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    length,
    sha1,
    sha2,
    size,
)

from classmill import storage
from classmill.llm import (
    byte_bpe,
    near_duplicates,
    quality_rules,
    slack_packing,
    style_tree,
    token_shards,
    toxicity,
    warc_reader,
    warc_writer,
    weak_labels,
)
from classmill.llm.pools import SequenceFormat
from classmill.llm.tokenizing import ByteLevelTokenizer, tokenizer_path
from classmill.sources.tables import table_path

PACKING_TOKENIZER = "byte_bpe_50k.json"
MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `documents` (doc_id, text, ...), `labels` (doc_id, toxic, ...) or `pages` (page_id, url, html)."""
    return spark.read.parquet(table_path(data_dir, name))


def training_format(tokenizer_dir: str | None = None) -> SequenceFormat:
    """Return the format for 1,024-token training sequences, with EOS id 0 after each document."""
    return SequenceFormat(
        ByteLevelTokenizer(tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)),
        capacity=1024,
        end_id=0,
    )


def pack_with_checksums(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack `docs` using `training_format` and add a CRC-32 checksum of each piece's token ids."""
    pieces = slack_packing.pack_documents(docs, training_format(tokenizer_dir))
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def is_held_out(doc_id: Column) -> Column:
    """Check whether a document is in the 20% holdout set used for model evaluation."""
    return crc32(doc_id.cast("string")) % 5 == 0


def train_toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train a toxicity model on the labelled documents outside the holdout set."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return toxicity.fit_toxicity(docs, labels.filter(~is_held_out(labels.doc_id)))


def score_corpus_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity and flag those in the holdout set."""
    scored = toxicity.score_toxicity(
        read_corpus_table(spark, data_dir, "documents"),
        train_toxicity_model(spark, data_dir),
    )
    predicted = (scored.score >= 0.5).cast("int").alias("predicted")
    return scored.select(
        "doc_id", is_held_out(scored.doc_id).alias("held_out"), "score", predicted
    )


def score_corpus_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a quality model trained only on heuristic labels; scores >= 0.5 are marked `kept`."""
    docs = read_corpus_table(spark, data_dir, "documents")
    scored = weak_labels.score_quality(docs, weak_labels.fit_quality(docs))
    return scored.select("doc_id", "score", (scored.score >= 0.5).alias("kept"))


def cluster_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every document to a cluster of exact and near duplicates, and flag one per cluster to keep."""
    return near_duplicates.find_duplicate_clusters(
        read_corpus_table(spark, data_dir, "documents")
    )


def extract_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    articles = style_tree.extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return articles.withColumn("n_chars", length("text").cast("long"))


def evaluate_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the quality audit table and return each document's results under the base and current policies."""
    audit_df = quality_rules.build_audit_table(
        read_corpus_table(spark, data_dir, "documents")
    )
    base_failed = ~quality_rules.BASE_POLICY.keeps(col("failure_bits"))
    result_df = quality_rules.apply_policy(
        audit_df.withColumn("base_failed", base_failed)
    )
    first_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    return result_df.select(
        *first_cols, *(name for name in result_df.columns if name not in first_cols)
    )


def pack_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents by minimum bin slack and return each piece's placement."""
    return pack_with_checksums(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_dir
    ).drop("ids")


def export_token_shards(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents as shards of packed token id matrices, then read the sequences back."""
    folder = folder or storage.make_unique_path(spark, "token-shards")
    token_shards.write_shards(
        read_corpus_table(spark, data_dir, "documents"),
        folder,
        training_format(tokenizer_dir),
    )
    return token_shards.read_sequences(spark, folder)


def encode_and_decode(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Round-trip every document through the multilingual tokenizer and return digests of the ids and decoded text."""
    tokenizer = byte_bpe.ByteBpe.from_rank_file(
        tokenizer_path(MULTILINGUAL_RANKS, tokenizer_dir)
    )
    docs = read_corpus_table(spark, data_dir, "documents")
    round_trip_df = docs.select(
        "doc_id", tokenizer.round_trip(docs.text).alias("both")
    ).select("doc_id", "both.*")
    return round_trip_df.select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def archive_pages(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write all pages as WARC archives, read them back in byte ranges, and return each page's payload metadata."""
    pages = read_corpus_table(spark, data_dir, "pages")
    archives = warc_writer.write_warc(
        pages, folder or storage.make_unique_path(spark, "warc")
    )
    records = warc_reader.read_warc(archives).select(
        col("fields")[warc_writer.PAGE_ID_FIELD.lower()].cast("long").alias("page_id"),
        length("payload").cast("long").alias("payload_bytes"),
        sha1("payload").alias("payload_digest"),
        "record_type",
        "record_id",
        "refers_to",
    )
    return warc_reader.resolve_revisits(
        storage.store(records), ["page_id", "payload_bytes", "payload_digest"]
    ).select(
        "page_id",
        *(
            coalesce(f"original_{name}", name).alias(name)
            for name in ("payload_bytes", "payload_digest")
        ),
        "record_type",
        col("original_page_id").alias("refers_to"),
    )
