"""Queries that run each operator on the tables under a data root with production parameters.

The root contains ``documents`` (doc_id, text, lang), ``labels`` (doc_id, quality, toxic),
``benchmark`` (item_id, text) and ``embeddings`` (vec_id, embedding), each as ``<name>.parquet``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, sha2, size, sort_array

from seasonstats.llm.decontamination import find_contamination
from seasonstats.llm.frames import read_table
from seasonstats.llm.language import identify_language, train_language_model
from seasonstats.llm.line_dedup import dedup_lines
from seasonstats.llm.near_dedup import near_duplicate_classes
from seasonstats.llm.passage_dedup import dedup_passages
from seasonstats.llm.piece_codec import encode_pieces
from seasonstats.llm.token_counts import count_tokens
from seasonstats.llm.toxicity import classify_toxicity, train_chain
from seasonstats.llm.vector_dedup import link_similar_vectors
from seasonstats.llm.vocabulary import default_model_path, load_vocabulary


def _sha256_of(values: Column, separator: str) -> Column:
    return sha2(array_join(values, separator), 256)


def with_toxicity(docs: DataFrame, root: str) -> DataFrame:
    """Score ``docs`` with a classifier chain trained on the labels under ``root``.

    The chain predicts low quality, then toxicity. Low quality is only a feature for the next
    classifier; it does not flag a text as toxic by itself.
    """
    spark = docs.sparkSession
    labels = read_table(spark, root, "labels").withColumn(
        "low_quality", col("quality") == 0
    )
    chain = train_chain(
        read_table(spark, root, "documents"), labels, ["low_quality", "toxic"]
    )
    return classify_toxicity(docs, chain, reject=["toxic"])


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Return each document's toxicity flag and classifier chain probabilities."""
    scored = with_toxicity(read_table(spark, root, "documents"), root)
    return scored.select("doc_id", "toxic", "toxic_score", "low_quality_score")


def deduplicated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Remove lines seen earlier in the corpus and count the removals per document."""
    return dedup_lines(read_table(spark, root, "documents").select("doc_id", "text"))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether it is the copy to keep."""
    clusters = near_duplicate_classes(read_table(spark, root, "documents"))
    return clusters.select("doc_id", "class_id", "kept")


def predicted_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predict each document's language, holding out 20% of the documents from training."""
    held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    docs = read_table(spark, root, "documents").withColumn("held_out", held_out)
    model = train_language_model(docs.where("NOT held_out"))
    return identify_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def piece_round_trip(
    spark: SparkSession, root: str, model_path: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its ids and decoded text."""
    vocabulary = load_vocabulary(model_path or default_model_path())
    encoded = encode_pieces(
        read_table(spark, root, "documents"), vocabulary, decode_again=True
    )
    return encoded.select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        _sha256_of(col("ids").cast("array<string>"), " ").alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def deduplicated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Remove long passages seen in an earlier document and report the removed spans."""
    return dedup_passages(read_table(spark, root, "documents").select("doc_id", "text"))


def benchmark_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Return each document's benchmark overlap, matched item summary and contamination flag."""
    docs, benchmark = (
        read_table(spark, root, name) for name in ("documents", "benchmark")
    )
    item_ids = sort_array(col("item_ids").cast("array<string>"))
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        _sha256_of(item_ids, ",").alias("items_sha256"),
        "contaminated",
    )


def similar_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Return each vector's neighbor count, connected component and whether it is kept."""
    linked = link_similar_vectors(read_table(spark, root, "embeddings"))
    return linked.select("vec_id", "n_links", "component_id", "kept")


def unigram_token_counts(
    spark: SparkSession, root: str, model_path: str | None = None
) -> DataFrame:
    """Return each document's token and pre-token counts and the log probability of its tokens."""
    vocabulary = load_vocabulary(model_path or default_model_path())
    counts = count_tokens(read_table(spark, root, "documents"), vocabulary)
    return counts.select("doc_id", "n_tokens", "n_pre_tokens", "log_prob")
