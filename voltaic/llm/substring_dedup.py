"""Cut passages that a corpus holds more than once, by relative parsing.

The corpus is its own reference: its blocks, delimited by content-defined
anchors, are indexed by the hash of their words. Each document is then factored
greedily against that index. A whole block that the reference also holds
elsewhere is one factor; neighbouring factors join into long ones. Where the
parse breaks, at an edge of a shared passage or at a changed word, the windows
across the factor boundary are looked up one by one, so that a passage counts
exactly if ``window`` or more consecutive words occur again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltaic.llm.repeats import without_repeats
from voltaic.sources.tables import read_table

WINDOW_WORDS = 35
ANCHOR_WORDS = 8


def drop_repeated_passages(docs: DataFrame, text: str = "text", key: str = "doc_id",
                           window: int = WINDOW_WORDS, in_place: bool = False) -> DataFrame:
    """Remove each word covered by a window of words that also starts elsewhere.

    Words are runs without ASCII white space, compared unchanged. All copies of
    a passage go, repeated rows included; a text shorter than ``window`` words
    is never cut. Null and empty texts have no words. Returns the columns of
    ``docs`` with ``text`` as the kept words joined by single spaces, and
    ``n_words``, ``n_removed`` and ``n_spans``. With ``in_place``, only the
    passages are cut out: line breaks and indentation of the rest stay, and a
    text without repeats is unchanged.
    """
    parsed = without_repeats(docs, text, key, "word", window, min(ANCHOR_WORDS, window), in_place)
    return (parsed.withColumn(text, F.col("kept").cast("string")).drop("kept")
            .withColumnRenamed("n_units", "n_words"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how many words repeated passages cover, and a digest of the rest."""
    cut = drop_repeated_passages(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"), "n_spans")
