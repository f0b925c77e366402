"""Compute term frequencies by source and language from exact sparse vectors of all documents.

Spark ML's ``CountVectorizer`` collects its vocabulary on the driver and broadcasts it. To bound memory, the number of
distinct terms per language is estimated first, and large vocabularies are hash-partitioned into shards, each with its
own vectorizer. Terms are counted independently, so sharding gives the same result without truncating the vocabulary.
"""

import math
import zlib
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import CountVectorizer, CountVectorizerModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleettrail.llm.expressions import null_to_empty
from fleettrail.llm.words import iter_utf8_texts
from fleettrail.operators.spreading import repartition_small_input
from fleettrail.session import checkpoint, make_scratch_folder, settings

MIN_DOCUMENT_FREQUENCY = 3
TERMS_PER_SHARD = 2_000_000

_MAX_VOCABULARY_SIZE = 2**31 - 1
_TERMS_PER_PROXY_DOCUMENT = 1000
_TERM_SCHEMA = "lang string, term_id bigint, term string"
_COUNT_SCHEMA = "lang string, term_id bigint, source string, count bigint"
# Byte translation table for UTF-8 text: lowercases A-Z and replaces ASCII non-letters with spaces.
_NORMALISATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalpha() else ord(" ") for byte in range(256)
).lower()


def count_terms(
    documents: DataFrame,
    min_doc_freq: int = MIN_DOCUMENT_FREQUENCY,
    terms_per_shard: int = TERMS_PER_SHARD,
) -> tuple[DataFrame, DataFrame]:
    """Return the vocabulary (``lang, term_id, term``) and the term counts (``lang, term_id, source, count``).

    A term is a run of ASCII letters and non-ASCII characters, with A-Z lowercased. It is kept if it occurs in at least
    ``min_doc_freq`` documents of its language. A null ``text``, ``lang`` or ``source`` is treated as an empty string,
    and duplicate rows are counted separately. The driver holds at most about ``terms_per_shard`` terms at a time, plus
    one row per language.
    """
    spark = documents.sparkSession
    texts = repartition_small_input(
        documents.select(
            *(null_to_empty(name).alias(name) for name in ("lang", "source", "text"))
        )
    )
    proxy_docs = checkpoint(_build_proxy_documents(texts, min_doc_freq))
    if not (shards_by_lang := _plan_shards(proxy_docs, min_doc_freq, terms_per_shard)):
        return spark.createDataFrame([], _TERM_SCHEMA), spark.createDataFrame(
            [], _COUNT_SCHEMA
        )

    folder = make_scratch_folder(spark, "terms")
    proxy_docs = _partition_by_shard(proxy_docs, shards_by_lang, f"{folder}/witnesses")
    texts = _partition_by_shard(texts, shards_by_lang, f"{folder}/texts")
    vectorizer = CountVectorizer(
        inputCol="terms",
        outputCol="vector",
        minDF=min_doc_freq,
        vocabSize=_MAX_VOCABULARY_SIZE,
    )
    for lang, shard_id in (
        (lang, shard_id)
        for lang, shard_ids in shards_by_lang.items()
        for shard_id in shard_ids
    ):
        model = vectorizer.fit(proxy_docs.filter(F.col("shelf") == shard_id))
        vectors = model.transform(texts.filter(F.col("shelf") == shard_id))
        key_columns = {
            "lang": F.lit(lang),
            "term_id": F.col("index").cast("bigint") + shard_id * _MAX_VOCABULARY_SIZE,
        }
        for name, df in (
            ("terms", _vocabulary(spark, model)),
            ("counts", _sum_vectors_by_source(vectors)),
        ):
            df.withColumns(key_columns).drop("index").write.mode("append").parquet(
                f"{folder}/{name}"
            )
    return spark.read.schema(_TERM_SCHEMA).parquet(
        f"{folder}/terms"
    ), spark.read.schema(_COUNT_SCHEMA).parquet(f"{folder}/counts")


def _build_proxy_documents(texts: DataFrame, min_doc_freq: int) -> DataFrame:
    """Build compact proxy documents in which a term reaches ``min_doc_freq`` exactly when it does in the originals.

    Within a batch, a term is emitted once per document that contains it, up to ``min_doc_freq`` times. Fitting on the
    proxies gives the same vocabulary as fitting on the original documents.
    """

    def build_proxies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts_by_lang = defaultdict(list)
            for lang, text in zip(
                batch["lang"].to_pylist(), iter_utf8_texts(batch["text"])
            ):
                texts_by_lang[lang].append(text.translate(_NORMALISATION_TABLE))
            for lang, lang_texts in texts_by_lang.items():
                terms, doc_freqs = _count_document_frequencies(lang_texts)
                proxy_texts = pa.concat_arrays(
                    [
                        _join_into_lines(terms.filter(doc_freqs > n))
                        for n in range(min_doc_freq)
                    ]
                )
                yield pa.record_batch(
                    {"lang": pa.repeat(lang, len(proxy_texts)), "text": proxy_texts}
                )

    return (
        texts.select("lang", "text")
        .mapInArrow(build_proxies, "lang string, text string")
        .withColumn("source", F.lit(""))
    )


def _count_document_frequencies(texts: Sequence[bytes]) -> tuple[pa.Array, np.ndarray]:
    """Return the distinct terms in ``texts`` and their document frequencies."""
    term_lists = pc.ascii_split_whitespace(_to_string_array(texts))
    encoded = term_lists.flatten().dictionary_encode()
    term_doc_keys = (
        encoded.indices.to_numpy() * np.int64(len(texts))
        + pc.list_parent_indices(term_lists).to_numpy()
    )
    term_doc_keys.sort()
    doc_freqs = np.bincount(
        term_doc_keys[np.diff(term_doc_keys, prepend=-1) > 0] // len(texts)
    )
    return encoded.dictionary, doc_freqs * (
        pc.binary_length(encoded.dictionary).to_numpy() > 0
    )


def _join_into_lines(terms: pa.Array) -> pa.Array:
    offsets = pa.array(
        [*range(0, len(terms), _TERMS_PER_PROXY_DOCUMENT), len(terms)], pa.int32()
    )
    return pc.binary_join(pa.ListArray.from_arrays(offsets, terms), " ")


def _plan_shards(
    proxy_docs: DataFrame, min_doc_freq: int, terms_per_shard: int
) -> dict[str, range]:
    """Assign a range of shard ids to each language with enough documents to have a vocabulary."""
    terms = proxy_docs.select(
        "lang", F.posexplode(F.split("text", " ")).alias("place", "term")
    )
    lang_stats = terms.groupBy("lang").agg(
        F.approx_count_distinct("term"), F.count_if(F.col("place") == 0).alias("texts")
    )
    vocab_sizes = dict(
        sorted(
            lang_stats.filter(F.col("texts") >= min_doc_freq).drop("texts").collect()
        )
    )
    offsets = accumulate(
        (math.ceil(size / terms_per_shard) for size in vocab_sizes.values()), initial=0
    )
    return {
        lang: range(start, end)
        for lang, (start, end) in zip(vocab_sizes, pairwise(offsets))
    }


def _partition_by_shard(
    texts: DataFrame, shards_by_lang: dict[str, range], folder: str
) -> DataFrame:
    """Return one row of ``terms`` per text and shard, stored partitioned by ``shelf`` to allow partition pruning."""

    def assign_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            records = zip(
                batch["lang"].to_pylist(),
                batch["source"].to_pylist(),
                iter_utf8_texts(batch["text"]),
            )
            for lang, source, text in records:
                if lang_shards := shards_by_lang.get(lang):
                    terms_by_shard = _group_terms_by_shard(
                        text.translate(_NORMALISATION_TABLE), lang_shards
                    )
                    rows += (
                        (source, terms, shard_id)
                        for shard_id, terms in terms_by_shard.items()
                        if terms
                    )
            if rows:
                sources, terms, shard_ids = zip(*rows)
                yield pa.record_batch(
                    {
                        "source": sources,
                        "terms": _to_string_array(terms),
                        "shelf": shard_ids,
                    }
                )

    sharded = texts.mapInArrow(
        assign_shards, "source string, terms string, shelf bigint"
    )
    sharded.write.partitionBy("shelf").parquet(folder)
    return (
        texts.sparkSession.read.schema(sharded.schema)
        .parquet(folder)
        .withColumn("terms", F.split("terms", " "))
    )


def _group_terms_by_shard(terms: bytes, shard_ids: range) -> dict[int, bytes]:
    """Hash-partition space-separated terms across shards, collapsing repeated spaces."""
    if len(shard_ids) == 1:
        while b"  " in terms:
            terms = terms.replace(b"  ", b" ")
        return {shard_ids[0]: terms.strip()}
    terms_by_shard = defaultdict(list)
    for term in terms.split():
        terms_by_shard[shard_ids[zlib.crc32(term) % len(shard_ids)]].append(term)
    return {
        shard_id: b" ".join(shard_terms)
        for shard_id, shard_terms in terms_by_shard.items()
    }


def _to_string_array(texts: Sequence[bytes]) -> pa.Array:
    return pa.array(texts, pa.binary()).view(pa.string())


def _vocabulary(spark: SparkSession, model: CountVectorizerModel) -> DataFrame:
    terms = pa.array(model.vocabulary, pa.string())
    # Avoid a local relation, which would embed the terms in the query plan.
    with settings(spark, {"spark.sql.execution.arrow.localRelationThreshold": 0}):
        indexed_terms = spark.createDataFrame(
            pa.table({"index": np.arange(len(terms)), "term": terms})
        )
    return indexed_terms.coalesce(spark.sparkContext.defaultParallelism)


def _sum_vectors_by_source(documents: DataFrame) -> DataFrame:
    """Sum the document vectors by source and return rows of ``source, index, count``.

    ``Summarizer`` would hold a dense vector per source in every task and merge each source in a single task.
    Aggregating individual entries gives the same sums, keeps them sparse and distributes large sources across tasks.
    """

    def sum_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sources = batch["source"].dictionary_encode()
            source_ids = (
                sources.indices.take(pc.list_parent_indices(batch["indices"]))
                .to_numpy()
                .astype(np.int64)
            )
            packed_keys = source_ids << 32 | batch["indices"].flatten().to_numpy()
            occurrences = packed_keys.repeat(
                batch["values"].flatten().to_numpy().astype(np.int64)
            )
            unique_keys, counts = np.unique(occurrences, return_counts=True)
            source_ids, indices = np.divmod(unique_keys, 2**32)
            yield pa.record_batch(
                {
                    "source": sources.dictionary.take(source_ids),
                    "index": indices,
                    "count": counts,
                }
            )

    vectors = documents.select("source", F.unwrap_udt("vector").alias("vector"))
    entries = vectors.select("source", "vector.indices", "vector.values")
    partial_sums = entries.mapInArrow(
        sum_batches, "source string, index bigint, count bigint"
    )
    return (
        partial_sums.repartition("source", "index")
        .groupBy("source", "index")
        .agg(F.sum("count").alias("count"))
    )
