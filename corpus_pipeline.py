"""Build packed training sequences from raw documents: filter, deduplicate, decontaminate, redact and pack.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus directory, and processes the full output
of the previous stage. All stages except the last preserve their input columns; redaction also adds ``n_chars`` if it
is missing. Long texts are not truncated, and empty input produces empty output. Only the deduplication stage removes
duplicate rows; the other stages process them like any other row.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleettrail.llm import (
    decontamination,
    near_duplicates,
    packing,
    personal_data,
    quality,
)
from fleettrail.llm.corpus import read_table
from fleettrail.llm.tokens import Vocabulary
from fleettrail.operators.spreading import repartition_small_input
from fleettrail.session import checkpoint


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents by the current quality policy. Null and empty texts are dropped as too short."""
    return quality.filter_by_policy(repartition_small_input(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles, keeping the lowest id in each group.

    Texts with no words are always kept.
    """
    return near_duplicates.deduplicate(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents where at least 5% of the words overlap benchmark passages. Null texts are kept."""
    return decontamination.decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``. No rows are dropped, and null texts stay null."""
    redacted_df = personal_data.redact(
        repartition_small_input(docs), personal_data.default_model(spark)
    )
    return redacted_df.withColumn("n_chars", F.length("text").cast("bigint"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ``ids`` and sequence position. Null text counts as empty."""
    return packing.pack(packing.split_into_pieces(docs, Vocabulary.load(spark)))


STAGES = [
    ("quality_rules", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal_data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus documents, checkpointing each result as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = checkpoint(stage(spark, docs, sf_dir))
    return docs
