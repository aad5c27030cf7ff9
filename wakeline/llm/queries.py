"""Queries that run each operator with its production settings on the tables in a data directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.folders import Folder
from wakeline.llm import (
    decontamination,
    language,
    main_text,
    packing,
    personal_data,
    quality,
    suffix_tree,
    token_store,
    vector_search,
)
from wakeline.llm.encoding import Encoder
from wakeline.llm.jaccard_join import JaccardJoin
from wakeline.llm.practice_pages import generate_synthetic_pages
from wakeline.session import (
    tune_shuffle_partitions,
    make_scratch_path,
    configure_session,
)

# Spark's minimum file split size. Even this much text takes seconds to process.
MIN_SPLIT_BYTES = 4 << 20


def _table_size_bytes(spark: SparkSession, data_dir: str, table_name: str) -> int:
    return Folder(spark, f"{data_dir}/{table_name}.parquet").size()


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read all columns of a corpus table and tune the shuffle partition count for its size."""
    tune_shuffle_partitions(
        configure_session(spark), _table_size_bytes(spark, data_dir, table_name)
    )
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def read_texts(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read a text table, repartitioning it if it is too small for its file splits to use every core."""
    df = read_corpus_table(spark, data_dir, table_name)
    num_cores = spark.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores)
        if _table_size_bytes(spark, data_dir, table_name) < num_cores * MIN_SPLIT_BYTES
        else df
    )


def in_fold(num_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of `doc_id` as a string, modulo `num_folds`, is `fold`. Null ids are in no fold."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
    ).eqNullSafe(fold)


def _with_held_out(results: DataFrame, held_out: Column) -> DataFrame:
    return results.select("doc_id", held_out.alias("held_out"), *results.columns[1:])


def _load_encoder(tokenizer_dir: str | None, file_name: str, end_id: int) -> Encoder:
    return Encoder(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], file_name), end_id
    )


def suffix_tree_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a suffix tree trained on 6/7 of the corpus."""
    held_out = in_fold(7, 2)
    return _with_held_out(
        suffix_tree.score_documents(read_texts(spark, data_dir), ~held_out), held_out
    )


def quality_scores(
    spark: SparkSession, data_dir: str, min_score: float = 0.3
) -> DataFrame:
    """Score each document's quality with a model trained on labels from 80% of the corpus."""
    held_out = in_fold(5, 0)
    labels = read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    scores = quality.score_quality(read_texts(spark, data_dir), labels)
    return _with_held_out(scores, held_out).withColumn(
        "predicted", (F.col("score") >= min_score).cast("int")
    )


def stored_tokens(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the documents to a token store, read it back, and return each one's offset, length and checksum."""
    store_dir = store_dir or make_scratch_path(spark, "tokens")
    encoder = _load_encoder(tokenizer_dir, "byte_bpe_50k.json", end_id=2)
    token_store.write_token_store(
        read_corpus_table(spark, data_dir, "documents"), store_dir, encoder
    )
    checksum = token_store.ids_checksum(F.col("ids")).alias("ids_crc32")
    return token_store.read_token_store(spark, store_dir).select(
        "doc_id", "start", "n_tokens", checksum
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count (5-word shingles, Jaccard similarity >= 0.8)."""
    return JaccardJoin(read_texts(spark, data_dir)).classes().drop("leader")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's language with a model trained on labels from 75% of the corpus."""
    documents = read_texts(spark, data_dir)
    held_out = in_fold(4, 2)
    model = language.train_language_model(documents.filter(~held_out))
    return _with_held_out(language.identify_languages(documents, model), held_out)


def plan_packing(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Assign each document chunk a position in a 2,048-token sequence, with a checksum of its token ids."""
    chunks = packing.chunk_documents(
        documents, _load_encoder(tokenizer_dir, "word_bpe_49k.json", end_id=0)
    )
    return packing.pack_chunks(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into training sequences using the minimum bin slack heuristic."""
    return plan_packing(read_texts(spark, data_dir), tokenizer_dir)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect PII in each document, returning counts and a digest for the four base kinds, plus all spans."""
    detections = personal_data.find_personal_data(read_texts(spark, data_dir))

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    return detections.select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in personal_data.BASE_KINDS
        ),
        F.sha2(
            personal_data.format_spans(filter_spans(*personal_data.BASE_KINDS)), 256
        ).alias("base_sha256"),
        personal_data.format_spans(F.col("spans")).alias("spans"),
    )


def read_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the benchmark table and split its items into questions and answers."""
    return decontamination.split_items(read_corpus_table(spark, data_dir, "benchmark"))


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a contamination flag and the matching benchmark items for each document."""
    return decontamination.flag_contaminated(
        read_texts(spark, data_dir), read_benchmark_items(spark, data_dir)
    )


def nearest_embeddings(
    spark: SparkSession, data_dir: str, k: int = 20, query_stride: int = 20
) -> DataFrame:
    """Find the top `k` inner products for each embedding whose id is a multiple of `query_stride`.

    Embeddings are quantized in steps of 1/64.
    """
    vector = vector_search.quantize(F.col("embedding"), 64)
    vectors = read_corpus_table(spark, data_dir, "embeddings").select(
        "vec_id", vector.alias("vector")
    )
    return vector_search.top_inner_products(
        vectors, vectors.filter(F.col("vec_id") % query_stride == 0), k
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page with a model trained on synthetic pages."""
    pages = read_texts(spark, data_dir, "pages").select("page_id", "url", "html")
    texts = main_text.extract_main_text(
        pages, main_text.train_extractor(generate_synthetic_pages(spark))
    )
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))
