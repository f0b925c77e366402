"""Read text corpus tables, each stored in the corpus folder as a file or directory named ``<table>.parquet``.

* ``documents(doc_id, text, lang, source, n_chars)``, with ``labels(doc_id, quality, toxic)`` for a subset
* ``benchmark(item_id, text)``: test items that must be excluded from training
* ``pages(page_id, url, html)``: raw web pages
* ``conversations(conv_id, turn, role, text)``
"""

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read a corpus table, including any extra columns in its files."""
    return spark.read.parquet(f"{folder}/{table_name}.parquet")
