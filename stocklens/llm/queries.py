"""Ready-to-run corpus jobs. Each applies one operator to full tables in a data directory."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stocklens.filesystem import escape_glob, join_path
from stocklens.llm.bpe import BytePairCodec
from stocklens.llm.collocations import mine_collocations
from stocklens.llm.decontamination import find_contamination
from stocklens.llm.html_templates import extract_main_text
from stocklens.llm.language import (
    declared_language,
    identify_languages,
    train_text_model,
)
from stocklens.llm.lexical_search import search_documents
from stocklens.llm.line_chunks import remove_repeated_chunks
from stocklens.llm.minhash import MinHash
from stocklens.llm.near_duplicates import cluster_near_duplicates
from stocklens.llm.packing import pack_documents
from stocklens.llm.sharding import assign_shards
from stocklens.llm.token_shards import write_token_shards
from stocklens.llm.tokens import Tokenizer
from stocklens.llm.voronoi import quantize, top_inner_products
from stocklens.llm.warc import read_archives, write_archives
from stocklens.operators.joins import union_by_name
from stocklens.scratch import materialize, new_scratch_path


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` without enforcing a schema."""
    return spark.read.parquet(join_path(escape_glob(data_dir), f"{name}.parquet"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document match a benchmark 10-gram, and from which items."""
    documents = read_corpus_table(spark, data_dir, "documents")
    contamination = find_contamination(
        documents, read_corpus_table(spark, data_dir, "benchmark")
    )
    return contamination.select(
        "doc_id",
        "n_words",
        F.size("hit_offsets").cast("long").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose three-word shingles have a Jaccard similarity of at least 0.85."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return cluster_near_duplicates(documents, MinHash(shingle_words=3, threshold=0.85))


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's article text, removing its host's template boilerplate."""
    pages = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def packed_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document's sequences to length buckets and training batches."""
    return pack_documents(
        read_corpus_table(spark, data_dir, "documents"), Tokenizer(spark)
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the chunks of lines that occur earlier in the corpus."""
    return remove_repeated_chunks(read_corpus_table(spark, data_dir, "documents"))


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Archive all pages with payload deduplication, then read back and verify the records.

    Fails on a corrupt record instead of returning it.
    """
    files = write_archives(
        read_corpus_table(spark, data_dir, "pages"),
        output_dir or new_scratch_path(spark, "archives"),
        captured_at=datetime.now(timezone.utc),
    )
    error = F.raise_error(F.concat_ws(" ", "path", "offset", "problem"))
    return read_archives(files, with_payload=False).select(
        F.when(F.col("problem").isNull(), F.col("page_id"))
        .otherwise(error)
        .alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("refers_to_page_id").alias("refers_to"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the exact top five neighbours by inner product for every fiftieth embedding."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.select("vec_id", quantize(F.col("embedding")).alias("vector"))
    return top_inner_products(vectors.filter(F.col("vec_id") % 50 == 0), vectors, k=5)


def training_order(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all documents as shuffled token shards and return the index of their token spans."""
    documents = read_corpus_table(spark, data_dir, "documents")
    shard_dir = output_dir or new_scratch_path(spark, "tokens")
    return write_token_shards(
        documents, Tokenizer(spark), shard_dir, key="epoch-1"
    ).index(spark)


def corpus_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's and page's language; a row has a ``doc_id`` or a ``page_id``.

    Pages are classified by their article, markup and URL, and documents by their text and source.
    The documents' ``lang`` column is only used to train the text model.
    """
    documents = read_corpus_table(spark, data_dir, "documents")
    pages = extract_main_text(read_corpus_table(spark, data_dir, "pages")).select(
        "page_id",
        "text",
        F.col("url").alias("address"),
        declared_language(F.col("html")).alias("declared"),
    )
    texts = documents.select("doc_id", "text", F.col("source").alias("address"))
    feature_columns = map(F.col, ("text", "address", "declared"))
    corpus = union_by_name([texts, materialize(pages)])
    model = train_text_model(documents)
    return identify_languages(
        corpus, model, *feature_columns, keep=["doc_id", "page_id"]
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 40 shards of nearly equal byte size, co-locating identical texts.

    A document's size is its UTF-8 length plus 16 bytes of framing. Byte-balanced sharding gives no
    guarantees when a shard is added, so ``grown_shard`` is null. Null and empty texts form one
    group with CRC 0, and a text larger than the target shard size gets its own shard.
    """
    content = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    doc_sizes = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(content).cast("long") + 16).alias("size"),
        F.crc32(content).alias("text_crc32"),
        F.xxhash64(content).alias("text_hash"),
    )
    return assign_shards(
        doc_sizes, 40, F.col("text_hash"), F.col("size"), F.col("doc_id")
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def top_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each language's top 2,000 collocations of 2-4 words that occur at least 30 times.

    ``a`` is the phrase count, ``l`` and ``r`` are the counts of its left and right parts at the
    lowest-scoring split, and ``n`` is the total word count.
    """
    phrases = mine_collocations(read_corpus_table(spark, data_dir, "documents"))
    return phrases.withColumnsRenamed(
        {"n_phrase": "a", "n_left": "l", "n_right": "r", "n_words": "n"}
    )


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Return each document's BPE token count and digests of its token ids and decoded text."""
    codec = BytePairCodec(spark, tokenizer_file)
    tokenized = codec.round_trip(read_corpus_table(spark, data_dir, "documents"))
    return tokenized.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten documents by BM25 score for each benchmark item."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return search_documents(documents, read_corpus_table(spark, data_dir, "benchmark"))
