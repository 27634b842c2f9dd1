"""Removing lines that an earlier line repeats, exactly or with one small edit.

Near-equal lines are joined through their deletion neighbourhoods: a line
emits a hashed key for itself and for itself without each of its parts.  Two
lines that are equal once a part is left out of each share such a key.  Parts
are words in long lines and characters in short ones.  Only the earliest line
of a key is kept, so a family of thousands of similar lines costs one row per
key, never a row per pair.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tessera.llm.store import stored
from tessera.sources.tables import read_table

# Words from which on a line may differ in a word; shorter ones may differ in a character.
MIN_WORDS_EDITED = 9
# Characters that a shorter line needs for that.
MIN_CHARS_EDITED = 20

# Places in the corpus are numbers: the doc_id times this, plus the number of the line.
_LINES = 1 << 31


def _place() -> Column:
    return F.col("doc_id").cast("decimal(19,0)") * F.lit(_LINES).cast("decimal(10,0)") + F.col("at")


def _lines(docs: DataFrame, min_words: int, min_chars: int) -> DataFrame:
    """Every line with a visible character: doc_id, at, line, whether its parts are words, and their number if it may be edited."""
    lines = docs.where("doc_id IS NOT NULL").select(
        F.col("doc_id").cast("bigint"), F.posexplode(F.split("text", "\n")).alias("at", "line")
    )
    lines = lines.where(F.col("line").rlike(r"(?U)\S"))
    n_words = F.length("line") - F.length(F.replace(F.col("line"), F.lit(" "), F.lit(""))) + 1
    lines = lines.withColumn("n_words", n_words)
    chars = F.when(F.length("line") >= min_chars, F.length("line"))
    return lines.select(
        "doc_id", "at", "line", (F.col("n_words") >= min_words).alias("by_word"),
        F.when(F.col("n_words") >= min_words, F.col("n_words")).otherwise(chars).alias("parts"),
    )


def _outer_parts() -> Column:
    """Hashes of a line's first and last parts, up to half of it: one edit leaves one of the two as it was.

    The number of parts is a power of two, so that a line and one with a part
    more agree on it; where the power changes, the line has hashes for both.
    """
    marks = []
    for fewer in (0, 1):
        n = f"shiftleft(1, cast(floor(log2((parts - {fewer} - 1) / 2)) AS int))"
        marks += [F.expr(f"xxhash64(0, {n}, IF(by_word, substring_index(line, ' ', {n}), left(line, {n})))"),
                  F.expr(f"xxhash64(1, {n}, IF(by_word, substring_index(line, ' ', -{n}), right(line, {n})))")]
    return F.when(F.col("parts").isNotNull(), F.array_distinct(F.array(*marks)))


def _parts(line: str, by_word: str) -> Column:
    return F.when(F.col(by_word), F.split(line, " ")).otherwise(F.split(line, ""))


def _variants(lines: DataFrame) -> DataFrame:
    """Keys of each line and of the line without its ``cut``-th part (0: the whole line), in linear time.

    A key is the exclusive or of the hashes of (part, place in the line);
    behind a removed part every place is one less.  Digits are never the
    edited character of a short line: its key has all of them.
    """
    digits = F.when(~F.col("by_word"), F.xxhash64(F.regexp_replace("line", "[^0-9]", ""))).otherwise(0)
    parts = lines.select("first", "parts", digits.alias("digits"), F.posexplode(_parts("line", "by_word")).alias("i", "part")).select(
        "first", "parts", "digits", "i", F.xxhash64("part", "i").alias("here"), F.xxhash64("part", F.col("i") - 1).alias("shifted")
    )
    before = Window.partitionBy("first").orderBy("i")
    every = Window.partitionBy("first")
    here, shifted = F.col("here"), F.col("shifted")
    sums = parts.select(
        "first", "parts", "digits", "i",
        F.bit_xor(here).over(before).bitwiseXOR(here).alias("head"),
        F.bit_xor(shifted).over(every).bitwiseXOR(F.bit_xor(shifted).over(before)).alias("tail"),
        F.bit_xor(here).over(every).alias("whole"),
    )

    def key(value: Column, left: Column, cut: Column) -> Column:
        return F.struct(value.bitwiseXOR(F.col("digits")).alias("key"), left.alias("left"), cut.cast("int").alias("cut"))

    cut = key(F.col("head").bitwiseXOR(F.col("tail")), F.col("parts") - 1, F.col("i") + 1)
    whole = key(F.col("whole"), F.col("parts"), F.lit(0))
    return sums.select("first", F.inline(F.when(F.col("i") == 0, F.array(cut, whole)).otherwise(F.array(cut))))


def _edited(distinct: DataFrame, lines: DataFrame) -> DataFrame:
    """First occurrences of lines that an earlier line equals but for one part."""
    sides = distinct.where("outer IS NOT NULL").select("first", F.explode("outer").alias("outer"))
    shared = sides.groupBy("outer").agg(F.count("*").alias("n")).where("n > 1")
    suspects = sides.join(shared, "outer", "left_semi").select("first").distinct()
    # Rows that share a doc_id share their places: one line of each place is compared.
    texts = stored(
        lines.where("parts IS NOT NULL").select(_place().alias("first"), "line", "by_word", "parts").join(suspects, "first", "left_semi")
        .dropDuplicates(["first"]),
        "similar-lines",
    )
    keys = stored(_variants(texts), "line-variants")
    # Places and cuts in one number, so that the smallest is found without sorting.
    packed = F.col("first") * F.lit(_LINES).cast("decimal(10,0)") + F.col("cut")
    met = keys.groupBy("key", "left").agg(F.min(packed.cast("decimal(38,0)")).alias("least"), F.count("*").alias("n")).where("n > 1")
    met = met.select(
        "key", "left", F.floor(F.col("least") / F.lit(_LINES)).cast("decimal(31,0)").alias("earlier"),
        F.pmod("least", F.lit(_LINES)).cast("int").alias("earlier_cut"),
    )
    found = keys.join(met, ["key", "left"]).where("earlier < first").select("first", "cut", "earlier", "earlier_cut")

    def without(parts: str, cut: str) -> Column:
        return F.when(F.col(cut) == 0, F.col(parts)).otherwise(
            F.concat(F.slice(parts, 1, F.greatest(F.col(cut) - 1, F.lit(0))), F.slice(parts, F.col(cut) + 1, F.size(parts)))
        )

    # Equal keys are verified on the parts themselves.
    parts = texts.select("first", _parts("line", "by_word").alias("parts"))
    return (
        found.join(parts, "first")
        .join(parts.select(F.col("first").alias("earlier"), F.col("parts").alias("earlier_parts")), "earlier")
        .where(without("parts", "cut") == without("earlier_parts", "earlier_cut"))
        .select(F.col("first").alias("place"))
    )


def remove_repeated_lines(docs: DataFrame, min_words_edited: int = MIN_WORDS_EDITED, min_chars_edited: int = MIN_CHARS_EDITED) -> DataFrame:
    """``docs`` with ``text`` less every line that an earlier line repeats, and ``removed_lines``, their number.

    Earlier means a smaller (doc_id, line number); a line is judged on the
    input, also against lines that go themselves.  Equal lines count whatever
    their length, only blank ones stay.  From ``min_words_edited`` words on,
    lines are also the same if they are equal once a word is left out of one
    or of each.  Shorter ones of at least ``min_chars_edited`` characters are
    the same if that holds for a character that is no digit.  A null text
    stays null; a text that loses every line is empty; rows that share a
    doc_id lose the same lines, never to each other; rows without a doc_id
    stay whole and repeat nothing; an empty table gives no rows.  All other
    columns are kept.
    """
    if min_words_edited < 4 or min_chars_edited < 4:
        raise ValueError("lines of fewer than 4 parts have no outer parts that an edit must leave alone")
    lines = _lines(docs, min_words_edited, min_chars_edited)
    line_id = F.struct(F.xxhash64("line").alias("a"), F.hash("line").alias("b"))
    marks = stored(lines.select("doc_id", "at", line_id.alias("id"), _outer_parts().alias("outer")), "line-marks")
    marks = marks.withColumn("place", _place())
    distinct = stored(
        marks.groupBy("id", "outer").agg(F.min("place").alias("first"), F.count("*").alias("n")), "distinct-lines"
    )
    repeated = marks.select("place", "id").join(distinct.where("n > 1").select("id", "first"), "id").where("place > first").select("place")
    gone = repeated.union(_edited(distinct, lines)).select(
        F.expr(f"CAST(floor(place / {_LINES}) AS BIGINT)").alias("_doc_id"), F.pmod("place", F.lit(_LINES)).cast("int").alias("at")
    )
    gone = gone.groupBy("_doc_id").agg(F.collect_set("at").alias("_gone"))
    columns = [F.col(f"`{c}`") for c in docs.columns if c not in ("text", "removed_lines")]
    joined = docs.join(gone, F.col("doc_id") == F.col("_doc_id"), "left")

    def without_gone(lines: Column) -> Column:
        places = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("_gone"))
        return F.array_join(F.transform(places, lambda i: F.get(lines, i)), "\n")

    # Split after the join, so that only the text itself is moved, and once per text.
    kept = F.get(F.transform(F.array(F.split("text", "\n")), without_gone), F.lit(0))
    return joined.select(
        *columns, F.when(F.col("_gone").isNull(), F.col("text")).otherwise(kept).alias("text"),
        F.coalesce(F.size("_gone"), F.lit(0)).alias("removed_lines"),
    )


def documents_without_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document of the corpus without the lines that an earlier line repeats."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return remove_repeated_lines(docs).select("doc_id", "text", "removed_lines")
