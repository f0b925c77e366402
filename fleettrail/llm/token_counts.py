"""Maintain token totals by source, language and tokenizer version incrementally, using signed deltas."""

from collections.abc import Iterator, Sequence
from itertools import takewhile

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleettrail.llm.tokens import Vocabulary
from fleettrail.operators.spreading import filter_by_ids, repartition_small_input
from fleettrail.sinks.tables import Table, new_batch_label

_GROUP_FIELDS = {"source": "string", "lang": "string", "tokenizer_version": "string"}
_METRIC_FIELDS = {"n_documents": "bigint", "n_tokens": "bigint", "n_bytes": "bigint"}
# Assign ranges of 65,536 ids round-robin to 1,024 buckets, so a batch of nearby ids reads and writes few partitions.
_ID_BUCKET_EXPR = "int(pmod(shiftright(bigint(coalesce(doc_id, -1)), 16), 1024))"
_COMMIT_PREFIX = "commit."


class TokenLedger:
    """Stores the signed ``deltas`` of every committed batch and their aggregated ``totals`` in one folder.

    An insert is a positive delta, a delete retracts the document's previous counts, and an update is the net of both.
    A batch is committed once its deltas are written. Concurrent writers are not supported.

    Deltas are partitioned by id bucket, and a commit reads only the buckets that contain its ids. Every
    ``settle_every`` commits, the changed buckets are compacted to each document's current counts, so the data a commit
    reads does not grow with the commit history.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        vocabularies: Sequence[Vocabulary],
        settle_every: int = 16,
    ):
        self._vocabularies = list(
            {vocabulary.version: vocabulary for vocabulary in vocabularies}.values()
        )
        self._settle_every = settle_every
        delta_schema = {
            "doc_id": "bigint",
            **_GROUP_FIELDS,
            **_METRIC_FIELDS,
            "id_bucket": "int",
        }
        self._deltas = Table(
            spark, f"{folder}/deltas", delta_schema, partition_by="id_bucket"
        )
        self._totals = Table(
            spark, f"{folder}/totals", {**_GROUP_FIELDS, **_METRIC_FIELDS}
        )

    def commit(
        self,
        label: str,
        upserts: DataFrame | None = None,
        deletes: DataFrame | None = None,
    ) -> bool:
        """Apply a batch of changes unless its label is already committed, and return whether the batch was new.

        ``deletes`` needs a ``doc_id`` column; ``upserts`` also needs ``text``, ``source`` and ``lang``. The rows for an
        id replace its previous counts for all tokenizers, so an id in both inputs is updated. Only upserts are
        tokenised. Null is a valid source or language, and a null text has zero tokens. Duplicate rows are counted
        separately. Rows with a null id are counted but cannot be changed later, and deleting an unknown id is a no-op.
        Long texts are not truncated, all other columns are ignored, and an empty batch leaves the totals unchanged.
        """
        is_new = label not in self.labels()
        if is_new:
            self._deltas.append(
                self._net_changes(upserts, deletes), _COMMIT_PREFIX + label
            )
        # This also recovers any commit that was interrupted between writing its deltas and its totals.
        for pending_label in self._not_in_totals():
            self._totals.replace(self._totals_with([pending_label]), pending_label)
        self._settle()
        return is_new

    def labels(self) -> list[str]:
        """Return the labels of the committed batches, oldest first."""
        return [
            label.removeprefix(_COMMIT_PREFIX)
            for label in self._deltas.labels()
            if label.startswith(_COMMIT_PREFIX)
        ]

    def totals(self, after: str | None = None) -> DataFrame:
        """Return ``n_documents``, ``n_tokens`` and ``n_bytes`` by source, language and tokenizer version.

        Empty groups are omitted. Pass a batch label as ``after`` for the totals as of that batch instead of the latest.
        """
        pending_labels = self._not_in_totals()
        if after is None:
            return self._totals_with(pending_labels)
        if after in pending_labels:
            return self._totals_with(pending_labels[: pending_labels.index(after) + 1])
        return self._totals.read_batch(after)

    def deltas(self, label: str) -> DataFrame:
        """Return the per-document deltas of a batch. Updates with no net change are omitted."""
        return self._deltas.read_batch(_COMMIT_PREFIX + label).drop("id_bucket")

    def counts_of(self, documents: DataFrame) -> DataFrame:
        """Return the current counts for each ``doc_id`` in ``documents``, omitting unknown, deleted and null ids."""
        buckets_expr = F.collect_set(F.expr(_ID_BUCKET_EXPR).cast("string"))
        buckets, min_id, max_id = documents.agg(
            buckets_expr, F.min("doc_id"), F.max("doc_id")
        ).first()
        return _sum_deltas(
            filter_by_ids(
                self._deltas.read(buckets), documents, "doc_id", (min_id, max_id)
            ),
            ["doc_id", *_GROUP_FIELDS],
        )

    def _net_changes(
        self, upserts: DataFrame | None, deletes: DataFrame | None
    ) -> DataFrame:
        affected_ids = self._deltas.read([]).select("doc_id")
        for changes in (upserts, deletes):
            affected_ids = (
                affected_ids
                if changes is None
                else affected_ids.union(changes.select("doc_id"))
            )
        deltas = self.counts_of(affected_ids).withColumns(
            {name: -F.col(name) for name in _METRIC_FIELDS}
        )
        if upserts is not None:
            deltas = deltas.unionByName(count_tokens(upserts, self._vocabularies))
        return _sum_deltas(deltas, ["doc_id", *_GROUP_FIELDS]).withColumn(
            "id_bucket", F.expr(_ID_BUCKET_EXPR)
        )

    def _settle(self) -> None:
        uncompacted_labels = list(
            takewhile(
                lambda label: label.startswith(_COMMIT_PREFIX),
                reversed(self._deltas.labels()),
            )
        )
        if len(uncompacted_labels) >= self._settle_every:
            changed_buckets = {
                bucket
                for label in uncompacted_labels
                for bucket in self._deltas.partitions_of(label)
            }
            compacted = _sum_deltas(
                self._deltas.read(changed_buckets),
                ["doc_id", *_GROUP_FIELDS, "id_bucket"],
            )
            self._deltas.replace(compacted, new_batch_label("settle"))

    def _not_in_totals(self) -> list[str]:
        applied_labels = set(self._totals.labels())
        return [label for label in self.labels() if label not in applied_labels]

    def _totals_with(self, labels: Sequence[str]) -> DataFrame:
        combined = self._totals.read()
        for label in labels:
            combined = combined.unionByName(self.deltas(label).drop("doc_id"))
        return _sum_deltas(combined, list(_GROUP_FIELDS))


def count_tokens(documents: DataFrame, vocabularies: Sequence[Vocabulary]) -> DataFrame:
    """Return one row per document and vocabulary with the token and UTF-8 byte counts of the full text."""

    def count_batch_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoders = None
        for texts in batches:
            encoders = encoders or [vocabulary.encoder() for vocabulary in vocabularies]
            counts = [
                [len(encode(text.as_py() or "")) for encode in encoders]
                for text in texts
            ]
            yield pa.array(counts, pa.list_(pa.int64()))

    versions = F.lit([vocabulary.version for vocabulary in vocabularies])
    counts_by_version = F.map_from_arrays(
        versions, F.arrow_udf(count_batch_tokens, "array<bigint>")("text")
    )
    return repartition_small_input(
        documents.select("doc_id", "source", "lang", "text")
    ).select(
        "doc_id",
        "source",
        "lang",
        F.explode(counts_by_version).alias("tokenizer_version", "n_tokens"),
        F.lit(1).alias("n_documents"),
        F.coalesce(F.octet_length("text"), F.lit(0)).alias("n_bytes"),
    )


def _sum_deltas(deltas: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum the deltas by ``keys``, dropping groups whose metrics all net to zero."""
    sums = deltas.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in _METRIC_FIELDS)
    )
    return sums.filter(" OR ".join(f"{name} <> 0" for name in _METRIC_FIELDS))
