"""Texts that hold phrases of given passages, such as benchmark questions, found through a positional word index."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.session import stage_table

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def words_of(text: Column) -> Column:
    """The words of a text: runs of digits, letters and characters beyond ASCII, with A to Z in lower case."""
    return F.coalesce(F.regexp_extract_all(F.translate(text, UPPER, UPPER.lower()), F.lit(WORD), F.lit(0)),
                      F.array().cast("array<string>"))


def positional_index(docs: DataFrame, terms: DataFrame, id: str, text: str) -> DataFrame:
    """Every place in ``docs`` of a word that ``terms`` lists (column ``term``), written to the shared folder.

    ``doc`` names the document by its ``id`` and a hash of its text; ``at`` is the
    place, from 1.  Each document also has a row with ``at`` 0 and an empty term,
    which holds its number of words.
    """
    words = docs.select(F.struct(F.col(id).alias("id"), F.xxhash64(text).alias("digest")).alias("doc"), words_of(F.col(text)).alias("words"))
    places = words.select("doc", F.size("words").alias("size"),
                          F.posexplode(F.concat(F.array(F.lit("")), "words")).alias("at", "term"))
    listed = terms.select("term").union(terms.sparkSession.range(1).select(F.lit("").alias("term")))
    return stage_table(places.join(listed, "term").select(
        "doc", "at", "term", F.when(F.col("at") == 0, F.col("size")).alias("n_words")), "positional_index")


def rarest_pairs(passages: DataFrame, counts: DataFrame, window: int) -> DataFrame:
    """The two rarest words of each window of ``window`` words (or a whole shorter passage), by which it is looked up.

    ``passages`` has ``passage``, ``item`` and ``words``; ``counts`` says how often each term stands in the documents.
    Windows in a row often share their rarest words, so each pair of places ``i`` and ``j`` comes once per
    passage.  ``phrase`` holds the words from place ``first`` on that its windows cover; both are NULL if each of
    these windows has a word that no document has.
    """
    length = F.size("words")
    width = F.least(F.lit(window), length)
    places = passages.select("passage", length.alias("length"), width.alias("width"), F.posexplode("words").alias("at", "term")) \
        .withColumn("at", F.col("at") + 1).join(counts, "term")
    starts = F.sequence(F.greatest(F.lit(1), F.col("at") - F.col("width") + 1),
                        F.least(F.col("at"), F.col("length") - F.col("width") + 1))
    windows = places.select("passage", "width", F.explode(starts).alias("start"), F.struct("places", "at", "term").alias("word")) \
        .groupBy("passage", "width", "start").agg(F.sort_array(F.collect_list("word")).alias("found"))
    whole = F.size("found") == F.col("width")
    pair = F.array_sort(F.transform(F.slice("found", 1, 2), lambda w: F.struct(w["at"], w["term"])))
    pairs = windows.where(whole | (F.size("found") > 1)).select(
        "passage", F.element_at(pair, 1).alias("i"), F.element_at(pair, -1).alias("j"),
        F.when(whole, F.col("start")).alias("first"), F.when(whole, F.col("start") + F.col("width")).alias("end")) \
        .groupBy("passage", "i", "j").agg(F.min("first").alias("first"), F.max("end").alias("end"))
    return stage_table(pairs.join(passages, "passage").select(
        F.monotonically_increasing_id().alias("pair"), "passage", "item", width.alias("width"), "i", "j", "first",
        F.when(F.col("first").isNotNull(), F.slice("words", F.col("first"), F.col("end") - F.col("first"))).alias("phrase")), "rarest_pairs")


def matching_places(index: DataFrame, pairs: DataFrame, slack: int) -> DataFrame:
    """Places in documents where both words of a pair stand as far apart as in the passage, up to ``slack`` words.

    Each word's list of places is moved by its place in the passage, and the
    two lists are intersected: ``shift`` is how much further on the first word
    stands in the document, ``exact`` whether the second one agrees.  Lists are cut
    into blocks of ``slack`` + 1 places, so that a frequent word's list is spread out.
    """
    def moved(end: str, name: str) -> DataFrame:
        sought = pairs.select("pair", F.col(f"{end}.at").alias("place"), F.col(f"{end}.term").alias("term"))
        shift = F.col("at") - F.col("place")
        return index.join(sought, "term").select("doc", "pair", shift.alias(name), F.floor(shift / (slack + 1)).alias("block"))

    first = moved("i", "shift").withColumn("block", F.explode(F.array(*[F.col("block") + k for k in (-1, 0, 1)])))
    both = first.join(moved("j", "other"), ["doc", "pair", "block"])
    return both.where(F.abs(F.col("shift") - F.col("other")) <= slack).select(
        "doc", "pair", "shift", (F.col("shift") == F.col("other")).alias("exact"))


def find_phrases(docs: DataFrame, passages: DataFrame, window: int = 10, slack: int = 5, id: str = "doc_id", text: str = "text",
                 item: str = "item_id", item_text: str = "text") -> DataFrame:
    """Which documents repeat ``window`` words in a row of a passage, or the whole of a shorter one.

    Returns one row per document: ``id``, ``n_words``, ``n_hit`` (words inside such a phrase), ``items`` (sorted
    ids, as text, of the passages whose phrases occur) and ``near_items`` (those of passages that have a window
    whose two rarest words stand in the document as they do there, up to ``slack`` words nearer or further apart:
    possible edited copies; the passages in ``items`` are among them).

    Words are those of :func:`words_of`; a NULL text has none.  All documents are returned, repeated rows and rows
    without id too.  Equal passages under several ids all count; a passage without id or words takes no part.
    """
    known = stage_table(passages.select(F.col(item).cast("string").alias("item"), words_of(F.col(item_text)).alias("words"))
                        .where("item is not null and size(words) > 0").distinct()
                        .withColumn("passage", F.monotonically_increasing_id()), "passages")
    index = positional_index(docs, known.select(F.explode("words").alias("term")).distinct(), id, text)
    pairs = rarest_pairs(known, index.where("at > 0").groupBy("term").agg(F.count("*").alias("places")), window)
    places = stage_table(matching_places(index, pairs, slack), "matching_places")

    # Each word around an exact match is looked up at its place; unbroken runs of found words are phrases.
    match = ["doc", "passage", "item", "width", "shift"]
    sought = stage_table(places.where("exact").join(pairs.where("phrase is not null"), "pair").select(
        *match, "first", F.posexplode("phrase").alias("k", "term"))
        .select(*match, (F.col("shift") + F.col("first") + F.col("k")).alias("at"), "term").distinct(), "sought_places")
    found = index.join(sought, ["doc", "at", "term"]).select(*match, "at").distinct()
    run = F.col("at") - F.row_number().over(Window.partitionBy(*match).orderBy("at"))
    phrases = found.withColumn("run", run).groupBy(*match, "run").agg(F.min("at").alias("start"), F.max("at").alias("end")) \
        .where(F.col("end") - F.col("start") + 1 >= F.col("width"))
    hits = phrases.select("doc", "item", F.explode(F.sequence("start", "end")).alias("at")).groupBy("doc").agg(
        F.count_distinct("at").alias("n_hit"), F.sort_array(F.collect_set("item")).alias("items"))
    near = places.join(pairs.select("pair", "item"), "pair").groupBy("doc").agg(F.sort_array(F.collect_set("item")).alias("near_items"))
    none = F.array().cast("array<string>")
    return index.where("at = 0").join(hits, "doc", "left").join(near, "doc", "left").select(
        F.col("doc.id").alias(id), F.col("n_words").cast("bigint").alias("n_words"), F.coalesce("n_hit", F.lit(0)).cast("bigint").alias("n_hit"),
        F.coalesce("items", none).alias("items"), F.coalesce("near_items", none).alias("near_items"))
