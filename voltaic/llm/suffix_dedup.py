"""Cut byte strings that a corpus holds more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltaic.llm.repeats import without_repeats
from voltaic.sources.tables import read_table

WINDOW_BYTES = 400
ANCHOR_BYTES = 32
PART_WINDOWS = 16


def drop_repeated_bytes(docs: DataFrame, text: str = "text", key: str = "doc_id",
                        window: int = WINDOW_BYTES) -> DataFrame:
    """Remove each byte covered by a ``window``-byte string that also starts elsewhere.

    Strings never cross documents and are judged on the input. A null text
    counts as empty. Returns the columns of ``docs`` but ``text``, then
    ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept``, the remaining bytes;
    a cut may fall inside a character, so these stay binary.
    """
    return (without_repeats(docs, text, key, "byte", window, min(ANCHOR_BYTES, window),
                            steps=(min(PART_WINDOWS, window), 1))
            .withColumnRenamed("n_units", "n_bytes"))


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how many bytes repeated strings cover, and a digest of the rest."""
    cut = drop_repeated_bytes(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
