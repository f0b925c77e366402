"""Queries that run the operators over full corpus tables. Each takes ``(spark, folder)`` and returns a report."""

import os
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleettrail.llm import (
    chat,
    decontamination,
    infilling,
    near_duplicates,
    packing,
    personal_data,
    quality,
    token_shards,
    toxicity,
    url_filter,
)
from fleettrail.llm.corpus import read_table
from fleettrail.llm.divergence import SourceAudit
from fleettrail.llm.span_candidates import KINDS
from fleettrail.llm.token_counts import TokenLedger
from fleettrail.llm.tokens import Vocabulary
from fleettrail.operators.spreading import repartition_small_input
from fleettrail.session import checkpoint, make_scratch_folder

TOXICITY_THRESHOLD = 0.7
WORD_VOCABULARY = "word_bpe_49k.json"


def quality_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality metrics, failure bitmask and results under the base and current policies."""
    documents = repartition_small_input(
        read_table(spark, folder, "documents").select("doc_id", "text")
    )
    evaluated_df = quality.apply_policy(quality.ledger(documents))
    evaluated_df = evaluated_df.withColumn(
        "base_failed", ~quality.BASE_POLICY.keeps(F.col("failure_bits"))
    )
    leading_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    return evaluated_df.select(
        *leading_cols,
        *(name for name in evaluated_df.columns if name not in leading_cols),
    )


def token_totals(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return document, token and byte totals by source and language after each decontamination ``batch``.

    ``collected`` inserts the whole corpus, ``dropped`` deletes contaminated documents, and ``trimmed`` upserts retained
    documents with their benchmark passages removed. Rerunning against the ledger in ``output`` is idempotent: the
    batches are replayed, and any that were already committed are skipped.
    """
    documents = repartition_small_input(
        read_table(spark, folder, "documents").select(
            "doc_id", "source", "lang", "text"
        )
    )
    benchmark = read_table(spark, folder, "benchmark")
    overlaps = decontamination.find_overlaps(documents, benchmark)
    affected_df = checkpoint(
        overlaps.filter("n_hit > 0").select(*documents.columns, "contaminated")
    )

    ledger = TokenLedger(
        spark,
        output or make_scratch_folder(spark, "token-ledger"),
        [Vocabulary.load(spark)],
    )
    ledger.commit("collected", upserts=documents)
    ledger.commit("dropped", deletes=affected_df.filter("contaminated"))
    ledger.commit(
        "trimmed",
        upserts=checkpoint(
            decontamination.decontaminate(affected_df, benchmark, cut_spans=True)
        ),
    )
    batch_totals = (
        ledger.totals(after=label).select(F.lit(label).alias("batch"), "*")
        for label in ledger.labels()
    )
    return reduce(DataFrame.unionByName, batch_totals)


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack document pieces into 1,024-token sequences and return each piece's position and token ID checksum."""
    pieces = packing.split_into_pieces(
        read_table(spark, folder, "documents"), Vocabulary.load(spark)
    )
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Assign documents to near-duplicate groups using an 80% Jaccard similarity threshold on two-word shingles."""
    similarity = near_duplicates.JaccardSimilarity(shingle_words=2)
    return near_duplicates.find_duplicate_groups(
        read_table(spark, folder, "documents"), similarity
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's toxicity probability. Labels for the ``held_out`` third are excluded from training."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = toxicity.fit(
        documents, read_table(spark, folder, "labels").filter(~held_out)
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return toxicity.score(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the default URL rules and return each page's allow/block decision and matching rule."""
    return url_filter.apply_url_rules(
        read_table(spark, folder, "pages"), url_filter.build_rule_table(spark)
    ).drop("url")


def rendered_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Render each conversation as ChatML and report any repairs to its role order."""
    return chat.render_conversations(read_table(spark, folder, "conversations"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the spans flagged ``certain``."""
    documents = repartition_small_input(
        read_table(spark, folder, "documents").select("doc_id", "text")
    )
    certain_spans = F.filter("spans", lambda span: span.certain)

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter(certain_spans, lambda span: span.kind == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    return personal_data.find_spans(
        documents, personal_data.default_model(spark)
    ).select(
        "doc_id",
        *map(count_spans, ("email", "ip", "card", "phone")),
        F.sha2(_format_spans(certain_spans), 256).alias("base_sha256"),
        _format_spans(F.col("spans")).alias("spans"),
    )


def benchmark_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's count of words overlapping benchmark passages and a digest of the matched item IDs."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    return decontamination.find_overlaps(
        documents, read_table(spark, folder, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def stored_token_ids(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    tokenizer: str | None = None,
) -> DataFrame:
    """Write the corpus as compressed token shards, and read back each document's offset, token count and checksum."""
    output = output or make_scratch_folder(spark, "token-shards")
    vocabulary = Vocabulary.load(
        spark, tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], WORD_VOCABULARY)
    )
    token_shards.write(read_table(spark, folder, "documents"), output, vocabulary)
    stored_df = token_shards.read_documents(token_shards.open_shards(spark, output))
    return stored_df.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def source_divergences(spark: SparkSession, folder: str) -> DataFrame:
    """Return pairwise source divergences and each source's 200 most distinctive terms, per language."""
    audit = SourceAudit.of(read_table(spark, folder, "documents"))
    pairs = audit.source_pairs()
    terms = audit.telling_terms()
    combined_df = pairs.withColumn("part", F.lit("pair")).union(
        terms.withColumn("part", F.lit("term"))
    )
    return combined_df.select("lang", "source", "part", "item", "value", "rank")


def infilling_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's fill-in-the-middle split, with digests of the training example and the restored text."""
    examples = infilling.build_infilling_examples(
        read_table(spark, folder, "documents"), with_text=False
    )
    return examples.withColumnRenamed("n_units", "n")


def _format_spans(spans: Column) -> Column:
    """Format spans as comma-separated ``kind:start:end`` entries, sorted by ``KINDS`` order and then start offset."""

    def with_sort_key(span: Column) -> Column:
        label = F.concat_ws(":", span.kind, span.start, span.end).alias("label")
        return F.struct(
            F.array_position(F.lit(list(KINDS)), span.kind), span.start, span.end, label
        )

    return F.array_join(F.sort_array(F.transform(spans, with_sort_key))["label"], ",")
