"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate and tokenize documents.

``sf_dir`` contains the ``documents`` table, the ``labels`` used to train the toxicity filter, and
the ``benchmark`` to exclude from the training data. Every stage except the last preserves its
input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, size, struct

from seasonstats.llm.decontamination import find_contamination
from seasonstats.llm.frames import read_table
from seasonstats.llm.line_dedup import dedup_lines
from seasonstats.llm.near_dedup import near_duplicate_classes
from seasonstats.llm.piece_codec import encode_pieces
from seasonstats.llm.queries import with_toxicity
from seasonstats.llm.vocabulary import default_model_path, load_vocabulary
from seasonstats.workspace import materialize


def _pack_rows(docs: DataFrame) -> DataFrame:
    """Pack the input columns into a struct so same-named output columns can't overwrite them."""
    row = struct("*").withField("text", lit(None).cast("string"))
    return docs.select("doc_id", "text", row.alias("row"))


def _unpack_rows(docs: DataFrame) -> DataFrame:
    return docs.select(col("row").withField("text", col("text")).alias("row")).select(
        "row.*"
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the classifier chain flags as toxic.

    Null and empty texts are treated as non-toxic. Nothing is dropped if the labels contain no
    toxic examples. Duplicate rows are kept or dropped together.
    """
    return _unpack_rows(with_toxicity(_pack_rows(docs), sf_dir).where("NOT toxic"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate similar lines, keeping the first occurrence, and update ``n_chars``.

    Documents that become blank are dropped; those that were already null or blank are kept.
    Duplicate rows are collapsed into one.
    """
    deduped = dedup_lines(_pack_rows(docs)).where(r"n_removed = 0 OR text RLIKE '\\S'")
    if n_chars_type := dict(docs.dtypes).get("n_chars"):
        n_chars = expr("if(n_removed > 0, length(text), row.n_chars)").cast(
            n_chars_type
        )
        deduped = deduped.withColumn("row", col("row").withField("n_chars", n_chars))
    return _unpack_rows(deduped)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate cluster.

    Texts that are null, empty or contain no words never match and are kept. Duplicate rows are
    collapsed into one.
    """
    return _unpack_rows(near_duplicate_classes(_pack_rows(docs)).where("kept"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with benchmark text.

    Null and empty texts are kept. Duplicate rows are kept or dropped together.
    """
    flagged = find_contamination(
        _pack_rows(docs), read_table(spark, sf_dir, "benchmark")
    )
    return _unpack_rows(flagged.where("NOT contaminated"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize ``text`` and replace it with ``ids``, ``n_tokens`` and ``is_lossless``.

    Every sequence ends with the EOS id, which is the only token for a null or empty text.
    ``is_lossless`` is true if the ids decode back to the original text. All rows are kept, and
    existing columns with these names are overwritten.
    """
    vocabulary = load_vocabulary(default_model_path())
    encoded = encode_pieces(_pack_rows(docs), vocabulary, decode_again=True)
    row = (
        col("row")
        .dropFields("text")
        .withField("ids", col("ids"))
        .withField("n_tokens", size("ids").cast("long"))
        .withField("is_lossless", expr("decoded = coalesce(text, '')"))
    )
    return encoded.select(row.alias("row")).select("row.*")


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order, materializing each result as Parquet for the next stage to read."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
