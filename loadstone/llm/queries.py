"""Queries that run the corpus operators with production settings on tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_join,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    size,
)

from loadstone.llm import (
    decontamination,
    main_text,
    near_duplicates,
    packing,
    quality,
    repeats,
    token_ids,
    url_filter,
    word_pieces,
)
from loadstone.llm.tables import read_table
from loadstone.llm.url_filter import UrlRule

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0
TRAINING_TOKENIZER = "word_bpe_49k.json"
COUNTING_VOCABULARY = "byte_bpe_multi_50k.tiktoken"

URL_RULES = (
    UrlRule("block", "net"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
    UrlRule("allow", "org", "/fr/"),
)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document duplicates earlier ones, and hash the remaining text."""
    deduplicated = repeats.find_repeats(read_table(spark, data_dir, "documents"))
    removed_bytes = aggregate(
        "spans.length", lit(0).cast("long"), lambda acc, n: acc + n
    )
    return deduplicated.select(
        "doc_id",
        (octet_length("kept") + removed_bytes).alias("n_bytes"),
        removed_bytes.alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def training_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize documents into pieces that fit a sequence, each with a checksum of its token IDs."""
    tokenizer = token_ids.tokenizer_file(TRAINING_TOKENIZER, tokenizer_dir)
    pieces = token_ids.token_pieces(docs, tokenizer, SEQUENCE_TOKENS, END_OF_DOCUMENT)
    return pieces.withColumn("ids_crc32", crc32("ids"))


def packing_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sequence ID and offset assigned to each document piece."""
    pieces = training_pieces(read_table(spark, data_dir, "documents"))
    return packing.pack(pieces.drop("ids"), SEQUENCE_TOKENS)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap benchmark passages, and hash the matched item IDs."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.contamination_report(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("items").cast("long").alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the base and learned rules."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return quality.quality_report(
        docs, quality.learn_quality_rules(docs, labels)
    ).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "rule",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    extracted = main_text.extract_main_text(read_table(spark, data_dir, "pages"))
    return extracted.withColumn("n_chars", length("text").cast("long"))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's class of exact and near duplicates, and its link count."""
    return near_duplicates.similarity_classes(read_table(spark, data_dir, "documents"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tokens per document using greedy word-piece matching on a multilingual vocabulary."""
    path = token_ids.tokenizer_file(COUNTING_VOCABULARY)
    vocabulary = word_pieces.WordPieces.from_rank_file(path)
    docs = read_table(spark, data_dir, "documents")
    return word_pieces.token_counts(docs, vocabulary, ["doc_id", "lang", "source"])


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked, training the model on rule-labelled URLs."""
    pages = read_table(spark, data_dir, "pages")
    model = url_filter.train_url_model(url_filter.label_by_rules(pages, URL_RULES))
    return url_filter.classify_urls(pages, URL_RULES, model)
