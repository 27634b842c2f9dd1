"""Personal data in texts, and the words that give it away.

Addresses, card and phone numbers are found by their form.  Each is a protected
entity, and the words written near it can reveal it even when it is struck
out.  How much a word reveals is measured over the corpus: the information it
shares with the entity, as a part of all the information there is in naming
the entity.  Words beyond one threshold are generalised, beyond a second one
removed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.store import stored
from tessera.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
# Share of an entity's information from which on a word near it is generalised, and removed.
GENERALISED = 0.5
REMOVED = 0.8
# Different passages in which a word must stand near an entity before it is judged.
MIN_PASSAGES = 3
# Characters on either side of an entity that count as near.
NEAR = 60

# A match starts where the one before ended, or where no character before could belong to it: no run is read twice.
_EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_IP = r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}"
_IP_PARTS = r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])(?:\.|$)){4}"
# Digits with at most one space or hyphen between them, 16 or more.
_CARD = r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){15,}+"
_PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
# A word of letters between white space, apart from punctuation; never part of an entity of the kinds above.
_WORD = r"(?<=[\s(\"«“])\p{L}[\p{L}'’-]*+(?=[.,;:!?)\"»”]*+\s)"

# Values summed in one go by a running total.
_CHUNK = 64


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` refers to it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _running(values: Column, merge: Callable[[Column, Column], Column]) -> Column:
    """For each place of an array of whole numbers from 0 on, all values up to it merged.

    Works in chunks, so that long arrays are not read again for every place.
    """
    def fold(part: Column) -> Column:
        return F.aggregate(part, F.lit(0), merge)

    def chunk(i: Column) -> Column:
        return F.floor(i / _CHUNK).cast("int")

    def within(all_values: Column, before: Column) -> Column:
        return F.transform(all_values, lambda _, i: merge(
            F.get(before, chunk(i)), fold(F.slice(all_values, chunk(i) * _CHUNK + 1, i % _CHUNK + 1))
        ))

    def chunked(all_values: Column) -> Column:
        chunks = F.sequence(F.lit(0), chunk(F.size(all_values)))
        merged = F.transform(chunks, lambda c: fold(F.slice(all_values, c * _CHUNK + 1, F.lit(_CHUNK))))
        before = _let(merged, lambda m: F.transform(m, lambda _, c: fold(F.slice(m, F.lit(1), c))))
        return _let(before, lambda b: within(all_values, b))

    return _let(values, chunked)


def matches(text: Column, pattern: str) -> Column:
    """Every match of ``pattern`` in ``text`` as (start, end, value); start and end count characters."""
    # Each piece reaches from the end of the match before to the end of this one.
    piece = rf"(?s)\G.*?({pattern})"
    ends = _running(F.transform(F.regexp_extract_all(text, F.lit(piece), F.lit(0)), F.length), lambda a, b: a + b)
    pairs = F.arrays_zip(ends.alias("end"), F.regexp_extract_all(text, F.lit(piece), F.lit(1)).alias("value"))
    return F.transform(pairs, lambda m: F.struct(
        (m["end"] - F.length(m["value"])).alias("start"), m["end"].alias("end"), m["value"].alias("value")
    ))


def entities(text: Column) -> Column:
    """Personal data of a text by its form: (kind, start, end, value), by kind and then by place."""
    def digits(value: Column) -> Column:
        return F.regexp_replace(value, "[^0-9]", "")

    def spans(kind: str, possible: Column, pattern: str, holds: Callable[[Column], Column]) -> Column:
        """Matches of one kind; ``possible`` is a quick test whether there can be any."""
        found = F.transform(F.filter(matches(text, pattern), lambda m: holds(m["value"])), lambda m: F.struct(
            F.lit(kind).alias("kind"), m["start"].alias("start"), m["end"].alias("end"), m["value"].alias("value")
        ))
        return F.when(possible, found).otherwise(F.array().cast("array<struct<kind:string,start:int,end:int,value:string>>"))

    return F.concat(
        spans("email", text.contains("@"), _EMAIL, lambda v: F.lit(True)),
        spans("ip", text.rlike(r"[0-9]\.[0-9]++\.[0-9]++\.[0-9]"), _IP, lambda v: v.rlike(_IP_PARTS)),
        spans("card", text.rlike(_CARD), _CARD, lambda v: F.length(digits(v)).between(16, 19) & F.call_function("luhn_check", digits(v))),
        spans("phone", text.contains("+"), _PHONE, lambda v: F.length(digits(v)).between(8, 15)),
    )


def _row(docs: DataFrame) -> Column:
    """A name for a row by its content: equal rows share it, and their spans are the same."""
    return F.struct(F.xxhash64("doc_id", "text").alias("a"), F.hash("text", "doc_id").alias("b"))


def _words_near(found: DataFrame) -> DataFrame:
    """row, entity, passage, term, start and end of every word near an entity."""
    each = found.select("row", F.inline("near"))
    words = each.select("row", "entity", F.xxhash64("passage").alias("passage"), "offset", F.inline(matches(F.col("passage"), _WORD)))
    return words.select(
        "row", "entity", "passage", F.lower("value").alias("term"),
        (F.col("start") + F.col("offset")).alias("start"), (F.col("end") + F.col("offset")).alias("end"),
    )


def _near(text: Column, spans: Column) -> Column:
    """For each entity its name, the passage around it and where that begins.

    The text gets a space at either end, so every whole word has a neighbour.
    Four bytes a character make a passage cheap to cut out of a long text.
    """
    def cut(wide: Column) -> Column:
        def passage(span: Column) -> Column:
            first = F.greatest(span["start"] + 1 - NEAR, F.lit(0))
            around = F.decode(F.substr(wide, first * 4 + 1, (span["end"] + 1 + NEAR - first) * 4), "UTF-32")
            plain = F.when(span["kind"] == "email", F.lower(span["value"])).when(
                span["kind"] == "ip", span["value"]).otherwise(F.regexp_replace(span["value"], "[^0-9]", ""))
            return F.struct(F.concat(span["kind"], F.lit(":"), plain).alias("entity"), around.alias("passage"), (first - 1).alias("offset"))

        return F.transform(spans, passage)

    return _let(F.encode(F.concat(F.lit(" "), text, F.lit(" ")), "UTF-32"), cut)


def disclosing_words(docs: DataFrame, near: DataFrame, min_passages: int = MIN_PASSAGES, least: float = GENERALISED) -> DataFrame:
    """entity, term and disclosure of the words that reveal an entity, from 0 (nothing) to 1 (all of it).

    A word shares log2(p(entity | word) / p(entity)) bits with an entity that
    takes log2(1 / p(entity)) bits to name; p counts documents of the whole
    corpus.  Passages that were copied are evidence once.
    """
    pairs = stored(near.groupBy("entity", "term").agg(
        F.count_distinct("row").alias("both"), F.count_distinct("passage").alias("passages")
    ).where(F.col("passages") >= min_passages).drop("passages"), "words-near-entities")
    mentioned = near.groupBy("entity").agg(F.count_distinct("row").alias("mentioned"))
    # Counted before the join: each word then meets it once, however many texts hold it.
    padded = F.lower(F.concat(F.lit(" "), "text", F.lit(" ")))
    words = docs.select(F.explode(F.array_distinct(F.regexp_extract_all(padded, F.lit(_WORD), F.lit(0)))).alias("term"))
    written = words.groupBy("term").agg(F.count("*").alias("written"))
    size = docs.count()
    shared = F.log2(F.lit(float(size)) * F.col("both") / (F.col("written") * F.col("mentioned")))
    return (
        pairs.join(mentioned.where(F.col("mentioned") < size), "entity").join(written, "term")
        .select("entity", "term", (shared / F.log2(F.lit(float(size)) / F.col("mentioned"))).alias("disclosure"))
        .where(F.col("disclosure") >= least)
    )


def personal_spans(docs: DataFrame, min_passages: int = MIN_PASSAGES, generalised: float = GENERALISED) -> DataFrame:
    """doc_id, row (a name of the row by its content), entities and words, one row per row of ``docs``.

    ``entities`` has (kind, start, end, value), by kind and place; ``words``
    has (start, end, disclosure) of the words that reveal one of them.  A null
    text counts as empty and has none; equal rows get equal spans and count
    once; rows without a doc_id are told apart by their text; an empty table
    gives no rows and further columns are ignored.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    spans = docs.select("doc_id", _row(docs).alias("row"), "text", entities(F.col("text")).alias("entities"))
    # The spans are ready before passages are cut out around them.
    found = stored(
        spans.select("doc_id", "row", _let(F.struct("entities", "text"), lambda s: F.struct(
            s["entities"].alias("entities"), F.when(F.size(s["entities"]) > 0, _near(s["text"], s["entities"])).alias("near")
        )).alias("s")).select("doc_id", "row", "s.*"),
        "personal-data",
    )
    near = stored(_words_near(found), "words-near")
    revealing = disclosing_words(docs, near, min_passages, generalised)
    words = near.join(revealing, ["entity", "term"]).groupBy("row", "start", "end").agg(F.max("disclosure").alias("disclosure"))
    words = words.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("start", "end", "disclosure"))).alias("words"))
    return found.select("doc_id", "row", "entities").join(words, "row", "left").select(
        "doc_id", "row", "entities",
        F.coalesce("words", F.array().cast("array<struct<start:int,end:int,disclosure:double>>")).alias("words"),
    )


def _replaced(text: Column, spans: Column) -> Column:
    """``text`` with each of ``spans`` (start, back, instead) replaced.

    ``back`` is the end with a minus, so that of sorted spans with one start
    the widest comes first; what overlaps a span before it adds no mark.
    """
    def build(s: Column) -> Column:
        def part(first: Column, last: Column) -> Column:
            return F.decode(F.substr(s["wide"], first * 4 + 1, (last - first) * 4), "UTF-32")

        def joined(reach: Column) -> Column:
            def piece(span: Column, i: Column) -> Column:
                # Where the spans before this one end.
                done = F.when(i > 0, F.get(reach, i - 1)).otherwise(0)
                return F.when(span["start"] >= done, F.concat(part(done, span["start"]), span["instead"])).otherwise("")

            last = F.get(reach, F.size(reach) - 1)
            rest = F.decode(F.substr(s["wide"], last * 4 + 1, F.length(s["wide"])), "UTF-32")
            return F.concat(F.array_join(F.transform(s["spans"], piece), ""), rest)

        return _let(_running(F.transform(s["spans"], lambda x: -x["back"]), lambda a, b: F.greatest(a, b)), joined)

    return F.when(F.size(spans) == 0, text).otherwise(
        _let(F.struct(F.encode(text, "UTF-32").alias("wide"), spans.alias("spans")), build)
    )


def sanitise(docs: DataFrame, generalised: float = GENERALISED, removed: float = REMOVED, min_passages: int = MIN_PASSAGES) -> DataFrame:
    """``docs`` with personal data replaced by its kind, and revealing words generalised or removed.

    A generalised word becomes ``[name]`` if it is capitalised and else
    ``[word]``.  A null text stays null; all other columns are kept.
    """
    spans = personal_spans(docs, min_passages, generalised).where("size(entities) > 0").select(
        F.col("row").alias("_row"), "entities", "words").dropDuplicates(["_row"])
    text = F.coalesce("text", F.lit(""))
    joined = docs.join(spans, _row(docs.withColumn("text", text)) == F.col("_row"), "left")
    personal = F.transform("entities", lambda e: F.struct(
        e["start"].alias("start"), (-e["end"]).alias("back"), F.concat(F.lit("["), e["kind"], F.lit("]")).alias("instead")))

    def general(word: Column) -> Column:
        capital = F.substr(F.col("text"), word["start"] + 1, F.lit(1)).rlike(r"\p{Lu}")
        instead = F.when(word["disclosure"] >= removed, "").when(capital, "[name]").otherwise("[word]")
        return F.struct(word["start"].alias("start"), (-word["end"]).alias("back"), instead.alias("instead"))

    both = F.sort_array(F.concat(personal, F.transform("words", general)))
    clean = F.when(F.col("_row").isNull(), F.col("text")).otherwise(_replaced(F.col("text"), both))
    return joined.select(*(clean.alias(c) if c == "text" else docs[f"`{c}`"] for c in docs.columns))


def documents_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Number and places of personal data in every document of the corpus, with the words that reveal it."""
    found = personal_spans(read_table(spark, root, "documents").select("doc_id", "text"))

    def places(spans: Column, kind: Callable[[Column], Column]) -> Column:
        return F.transform(spans, lambda s: F.concat_ws(":", kind(s), s["start"], s["end"]))

    base = places(F.col("entities"), lambda e: e["kind"])

    def number(kind: str) -> Column:
        return F.size(F.filter("entities", lambda e: e["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", *map(number, KINDS),
        F.sha2(F.array_join(base, ","), 256).alias("base_sha256"),
        F.array_join(F.concat(base, places(F.col("words"), lambda w: F.lit("word"))), ",").alias("spans"),
    )
