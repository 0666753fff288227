"""Group spelling variants: words one inserted, deleted or replaced letter apart.

Every word is closed with an end mark and rotated. Two words that differ in one
letter have rotations that agree in all but the last letter; a word with one
letter less is what remains without that letter. So all rotations, with and
without their last letter, are sorted, and words that are near stand together.
A group has at most one word for each letter of the alphabet, and a word's
neighbours are counted from figures of its group, without forming any pairs.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voltaic.llm.stages import saved
from voltaic.sources.tables import read_table

MIN_LETTERS, MIN_COUNT = 5, 3
# Maximal runs of Latin-1 letters that are long enough to count.
RUNS = re.compile(rf"[A-Za-zÀ-ÿ]{{{MIN_LETTERS},}}")
# One in this many words of a document loses a letter, as a typist would lose it.
SLIP_EVERY = 97
END = "\x00"
WORDS_AT_ONCE = 500_000


def _slipped(word: str, start: int) -> str:
    """``word``, without one letter where its checksum says so."""
    checksum = zlib.crc32(word.encode(), start)
    if checksum % SLIP_EVERY:
        return word
    place = checksum % len(word)
    return word[:place] + word[place + 1:]


def _count_words(batches: Iterator[pa.RecordBatch], slips: bool):
    counts = Counter()
    for batch in batches:
        for key, text in zip(batch.column(0).to_pylist(), pc.ascii_lower(batch.column(1)).to_pylist()):
            start = zlib.crc32(f"{key}:".encode())
            for word, n in Counter(RUNS.findall(text)).items():
                counts[_slipped(word, start) if slips else word] += n
            if len(counts) > WORDS_AT_ONCE:
                yield pa.RecordBatch.from_pydict({"word": [*counts], "n": [*counts.values()]})
                counts.clear()
    if counts:
        yield pa.RecordBatch.from_pydict({"word": [*counts], "n": [*counts.values()]})


def count_words(docs: DataFrame, text: str = "text", key: str = "doc_id", slips: bool = False) -> DataFrame:
    """Words of at least 5 letters that occur 3 times or more, with their number ``n``.

    Only A to Z are lower-cased. Null texts have no words; repeated rows count each
    time. With ``slips``, words picked by their document's ``key`` lose a letter, which
    gives a corpus known misspellings.
    """
    texts = docs.where(F.col(text).isNotNull()).select(F.col(key).cast("string"), text)
    return (texts.mapInArrow(lambda batches: _count_words(batches, slips), "word string, n long")
            .where(F.char_length("word") >= MIN_LETTERS).groupBy("word").agg(F.sum("n").alias("n"))
            .where(F.col("n") >= MIN_COUNT))


def _rotations(words: DataFrame) -> DataFrame:
    """Sort keys of each word: its rotations whole, and without their last letter.

    ``first`` marks the first of equal letters in a row. Leaving out any of them
    gives one and the same shorter word, which is to be counted once.
    """
    size = F.char_length("word")

    def turned(skipped: int):
        """Rotations that begin behind each letter, without that letter if it is ``skipped``."""
        return lambda place: F.struct(
            F.concat(F.substring("word", place + 1 + skipped, size), F.lit(END), F.substring("word", F.lit(1), place)).alias("key"),
            F.lit(bool(skipped)).alias("short"),
            (F.lit(bool(skipped)) & ((place == 0) | (F.substring("word", place, F.lit(1))
                                                     != F.substring("word", place + 1, F.lit(1))))).alias("first"))

    return words.select((-F.col("n")).alias("rank"), "word", F.inline(F.concat(
        F.transform(F.sequence(F.lit(0), size - 1), turned(1)), F.transform(F.sequence(F.lit(0), size), turned(0)))))


def nearest_forms(words: DataFrame) -> DataFrame:
    """Add ``n_near``, the number of near words, and ``nearest``, the commonest of them with its ``rank``.

    ``words`` has distinct ``word`` and ``n``. Ties go to the smallest word.
    """
    entry = F.struct("rank", "word")
    # Shortened rotations come first in a group, the commonest word at their head.
    group = (Window.partitionBy("key").orderBy(F.desc("short"), "rank", "word")
             .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    scanned = _rotations(words).select(
        "rank", "word", "short", "first", F.count_if("short").over(group).alias("shorts"),
        F.count_if("first").over(group).alias("firsts"), F.first(entry).over(group).alias("head"),
        F.nth_value(entry, 2).over(group).alias("second"), F.min(F.when(F.col("first"), entry)).over(group).alias("longer"),
        F.max(F.when(~F.col("short"), entry)).over(group).alias("whole"))
    replaced = F.when(F.col("shorts") > 1, F.when(F.col("head") == entry, F.col("second")).otherwise(F.col("head")))
    shortened = F.when(F.col("first"), F.col("whole"))
    found = scanned.select(
        "word", F.when(F.col("short"), F.col("shorts") - 1 + shortened.isNotNull().cast("long")).otherwise(F.col("firsts")).alias("n"),
        F.when(F.col("short"), F.least(replaced, shortened)).otherwise(F.col("longer")).alias("nearest")).where("n > 0")
    near = found.groupBy("word").agg(F.sum("n").alias("n_near"), F.min("nearest").alias("nearest"))
    return words.join(near, "word", "left").withColumn("n_near", F.coalesce("n_near", F.lit(0)))


def follow_forms(forms: DataFrame) -> DataFrame:
    """Map each ``word`` with a ``form`` to ``root``, the last word that forms lead to.

    Each step doubles the way covered. A form is at least twice as common as its
    word, so that ways are short and never return.
    """
    roots = saved(forms.select("word", F.col("form").alias("root")))
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = saved(roots.join(ahead, "root", "left"))
        roots = moved.select("word", F.coalesce("next", "root").alias("root"))
        if moved.where("next is not null").isEmpty():
            return roots


def group_variants(words: DataFrame) -> DataFrame:
    """The usual spelling of each word.

    ``words`` has distinct ``word`` and ``n``; other columns are left out. ``form`` is
    the commonest near word if it is at least twice as common, else null, ``form_n`` its
    number; ``root`` is where forms lead in the end, the word itself if it has none.
    """
    near = nearest_forms(words.select("word", "n"))
    usual = -F.col("nearest.rank") >= 2 * F.col("n")
    found = saved(near.select("word", F.when(usual, F.col("nearest.word")).alias("form"), "n", "n_near",
                              F.when(usual, -F.col("nearest.rank")).alias("form_n")))
    roots = follow_forms(found.where("form is not null"))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def document_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spelling variants among the words of all documents, with slips added."""
    return group_variants(saved(count_words(read_table(spark, data_dir, "documents").select("doc_id", "text"), slips=True)))
