"""Test fill-in-the-middle examples against a non-streaming pure-Python reference and with round trips."""

import random
import re
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from fleettrail.llm import infilling, queries
from fleettrail.llm.infilling import InfillingConfig
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_document_rows,
    make_prose,
    read_saved_texts,
    table,
    write_corpus,
)

NEAR_SENTINELS = [
    "<",
    "<P",
    "P>",
    "<S",
    "M>",
    ">",
    "<p>",
    "ab",
    "Z",
    "é",
    "😀",
    "\n",
    "@[`{",
]


def digest(text):
    return sha256(text.encode()).hexdigest()


def example(doc_id, text):
    """Return the expected row for a document, with the output text preceding the digests."""
    text = text or ""
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    id_hash = digest(f"1:{'' if doc_id is None else doc_id}")
    h1, h2, h3, h4 = (int(id_hash[start : start + 8], 16) for start in range(0, 32, 8))
    if not text or re.search("<[PSM]>", text) or h3 % 100 >= 90:
        return doc_id, len(units), "plain", None, None, text, digest(text), digest(text)
    low, high = sorted((h1 % (len(units) + 1), h2 % (len(units) + 1)))
    prefix, middle, suffix = map("".join, (units[:low], units[low:high], units[high:]))
    form = "spm" if h4 % 100 < 20 else "psm"
    output = (
        f"<S>{suffix}<P>{prefix}<M>{middle}"
        if form == "spm"
        else f"<P>{prefix}<S>{suffix}<M>{middle}"
    )
    return (
        doc_id,
        len(units),
        form,
        len(prefix),
        len(middle),
        output,
        digest(output),
        digest(text),
    )


def test_report_matches_reference_for_all_documents(spark, medium_data, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        "a <M> b",
        make_prose(300_000, 1),
        "x" * 100_000,
        *read_saved_texts(medium_data),
    ]
    report_df = queries.infilling_examples(
        spark, write_corpus(tmp_path, documents=make_document_rows(texts))
    )
    assert report_df.columns == [
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        "output_sha256",
        "restored_sha256",
    ]
    assert sorted(report_df.collect()) == [
        (*row[:5], *row[6:]) for row in map(example, range(len(texts)), texts)
    ]


@pytest.mark.parametrize("piece_units", [1, 3, 4096])
def test_examples_match_reference_and_round_trip_regardless_of_chunk_size(
    spark, piece_units
):
    rng = random.Random(1)
    rows = [
        (n - 200, "".join(rng.choices(NEAR_SENTINELS, k=n % 12))) for n in range(400)
    ]
    rows += [
        (None, "no id at all"),
        (None, "no id at all"),
        (7, "one id"),
        (7, "two texts"),
        (8, None),
    ]
    docs_df = table(spark, "documents", rows).withColumns(
        dict.fromkeys(["form", "n_units"], F.lit("own"))
    )
    examples_df = infilling.build_infilling_examples(
        docs_df.repartition(3), InfillingConfig(piece_units=piece_units)
    )
    actual = examples_df.withColumn(
        "restored", infilling.restored(F.col("text"), F.col("form"))
    ).collect()
    assert sorted(map(tuple, actual), key=repr) == sorted(
        ((*example(*row), row[1] or "") for row in rows), key=repr
    )
    assert {row.form for row in actual} == {"plain", "psm", "spm"}


def test_detects_sentinels_across_chunk_boundaries():
    output = b"<S>c<<P>a<M<M>b<"
    for chunk_size in range(1, len(output)):
        reader = infilling._SectionReader("spm", InfillingConfig())
        sections = [b"", b"", b""]
        for start in range(0, len(output), chunk_size):
            for section, content in reader.read(output[start : start + chunk_size]):
                sections[section] += content
        assert sections == [b"a<M", b"b<", b"c<"]


def test_config_supports_custom_sentinels_and_rates(spark):
    config = InfillingConfig(
        2, 100, 100, ("<|fim_prefix|>", "<|fim_middle|>", "«suffix»")
    )
    examples_df = infilling.build_infilling_examples(
        table(spark, "documents", [(n, "def f(): return <P>") for n in range(20)]),
        config,
    )
    restored = infilling.restored(F.col("text"), F.col("form"), config)
    assert set(examples_df.select(F.substring("text", 1, 8), restored).collect()) == {
        ("«suffix»", "def f(): return <P>")
    }
    with pytest.raises(ValueError, match="too early"):
        InfillingConfig(sentinels=("##", "<M>", "<S>"))


def test_duplicates_are_balanced_across_partitions_with_one_shuffle(spark):
    duplicates_df = spark.range(0, 4_000, 1, 2).selectExpr(
        "7L AS doc_id", "'all the same' AS text"
    )
    examples_df = infilling.build_infilling_examples(duplicates_df)
    partition_sizes = [
        size
        for _, size in examples_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 4_000 and max(partition_sizes) < 1.5 * 4_000 / max(
        spark.sparkContext.defaultParallelism, 2
    )
    assert examples_df.rdd.toDebugString().count(b"ShuffledRDD") == 1


def test_empty_corpus_produces_no_examples(spark, tmp_path):
    assert queries.infilling_examples(spark, write_corpus(tmp_path)).collect() == []
