"""Benchmark passages in training documents, found through word postings.

A posting says where in which document a word stands. A phrase occurs where the
postings of its words, each shifted back by the word's place in the phrase, agree.
The two rarest words of a phrase come first: hardly any place where both fit is
left to compare with the long postings of common words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.llm.common import ascii_lower
from tillsight.plans.output import write_table
from tillsight.workspace import new_run_dir

# Words, in lower case, are runs of ASCII letters and digits and of all characters beyond
# ASCII. Java matches this much faster than the same class written as what it excludes.
TERM = r"[0-9a-z\x{80}-\x{10FFFF}]+"
PHRASE = 10
REACH = 15
# No word: its posting marks the end of a document, at the position after the last word.
END = ""


def _terms(text: Column) -> Column:
    return F.regexp_extract_all(ascii_lower(F.coalesce(text, F.lit(""))), F.lit(TERM), F.lit(0))


def _keyed(table: DataFrame, key: str, name: str) -> DataFrame:
    """Rows as ``name``, a struct of the key and a hash of the text, so that rows that repeat
    a key stay apart, and the text's words."""
    row = F.struct(F.col(key).alias("id"), F.xxhash64("text").alias("copy"))
    return table.select(row.alias(name), _terms(F.col("text")).alias("terms"))


def item_terms(items: DataFrame) -> DataFrame:
    """One row per word of every item: item, n_terms, place and term."""
    distinct = _keyed(items, "item_id", "item").distinct()
    return distinct.select("item", F.size("terms").alias("n_terms"), F.posexplode("terms").alias("place", "term"))


def store_postings(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """Write the postings of the words in ``terms`` (column term): doc, pos and term.

    Every row of ``docs`` also has one posting of :data:`END`. The wanted words are stored
    first: Spark then knows their size, and shuffles nothing while they are few
    enough to broadcast.
    """
    spark = docs.sparkSession
    wanted = write_table(terms.select("term").union(spark.range(1).select(F.lit(END))).distinct(), new_run_dir(spark, "terms"))
    marked = _keyed(docs, "doc_id", "doc").select("doc", F.posexplode(F.concat("terms", F.array(F.lit(END)))).alias("pos", "term"))
    return write_table(marked.join(wanted, "term", "left_semi"), new_run_dir(spark, "postings"))


def _postings_of(postings: DataFrame, found: DataFrame) -> DataFrame:
    """Postings of the documents in ``found``, whose ids are stored for their size to be known."""
    docs = write_table(found.select("doc").distinct(), new_run_dir(postings.sparkSession, "found"))
    return postings.join(docs, "doc", "left_semi")


def _phrases(postings: DataFrame, words: DataFrame, size: int) -> DataFrame:
    """Phrases of ``size`` words, or an item's only, shorter one: item, at (the place of the
    first word) and words, an array of (n, term, place) with the rarest word first.
    Phrases with a word that no document has are left out."""
    counts = postings.groupBy("term").agg(F.count("*").alias("n"))
    ahead = Window.partitionBy("item").orderBy("place").rowsBetween(0, size - 1)
    listed = words.join(counts, "term", "left").select(
        "item",
        "n_terms",
        F.col("place").alias("at"),
        F.array_sort(F.collect_list(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "term", "place")).over(ahead)).alias("words"),
    )
    whole = F.size("words") == F.least(F.lit(size), F.col("n_terms"))
    return listed.where(whole & (F.col("words")[0]["n"] > 0)).select("item", "at", "words")


def exact_matches(postings: DataFrame, words: DataFrame, size: int = PHRASE) -> DataFrame:
    """Longest stretches of ``size`` or more words that an item and a document share: doc,
    item, start and end (words of the document, end exclusive) and place, where the
    stretch starts in the item. An item of fewer words matches as a whole.

    ``postings`` comes from :func:`store_postings` and ``words`` from :func:`item_terms`.
    """
    spark = postings.sparkSession
    rare, second = F.col("words")[0], F.get("words", F.lit(1))
    pairs = _phrases(postings, words, size).select(
        "item", rare["term"].alias("term"), rare["place"].alias("place"), second["term"].alias("term_2"), second["place"].alias("place_2")
    )
    pairs = write_table(pairs.distinct(), new_run_dir(spark, "phrases"))
    found = postings.join(pairs, "term").select("doc", "item", (F.col("pos") - F.col("place")).alias("shift"), "term_2", "place_2")
    others = postings.join(pairs.select(F.col("term_2").alias("term")).distinct(), "term", "left_semi")
    both = found.where("term_2 IS NOT NULL").select("doc", "item", "shift", F.col("term_2").alias("term"), (F.col("shift") + F.col("place_2")).alias("pos"))
    both = both.join(others, ["doc", "term", "pos"], "left_semi")
    shifts = both.select("doc", "item", "shift").union(found.where("term_2 IS NULL").select("doc", "item", "shift")).distinct()
    shifts = write_table(shifts, new_run_dir(spark, "shifts"))
    near = _postings_of(postings, shifts)
    expected = shifts.join(words, "item").select("doc", "item", "n_terms", "shift", "place", "term", (F.col("shift") + F.col("place")).alias("pos"))
    agreed = expected.join(near, ["doc", "term", "pos"], "left_semi")
    run = F.col("place") - F.row_number().over(Window.partitionBy("doc", "item", "shift").orderBy("place"))
    runs = agreed.withColumn("run", run).groupBy("doc", "item", "shift", "run", "n_terms").agg(F.min("place").alias("place"), F.count("*").alias("n"))
    start = F.col("shift") + F.col("place")
    return runs.where(F.col("n") >= F.least(F.lit(size), F.col("n_terms"))).select(
        "doc", "item", start.cast("long").alias("start"), (start + F.col("n")).cast("long").alias("end"), F.col("place").cast("long").alias("place")
    )


def proximity_matches(postings: DataFrame, words: DataFrame, size: int = PHRASE, reach: int = REACH) -> DataFrame:
    """Items reworded lightly: doc, item, at and near, a position. Items are cut into phrases of
    ``size`` words (the last ones overlap), and all words of the phrase at place ``at``
    stand, in any order, within ``reach`` words of the document; near is a position
    of the phrase's rarest word there."""
    last = F.greatest(F.col("n_terms") - size, F.lit(0))
    cut = words.select("item", "n_terms").distinct().select("item", F.explode(F.array_distinct(F.concat(F.sequence(F.lit(0), last, F.lit(size)), F.array(last)))).alias("at"))
    phrases = _phrases(postings, words, size).join(cut, ["item", "at"])
    phrases = write_table(phrases.select("item", "at", F.array_distinct(F.transform("words", lambda w: w["term"])).alias("terms")), new_run_dir(postings.sparkSession, "phrases"))
    found = postings.join(phrases.withColumn("term", F.col("terms")[0]), "term").select("doc", "item", "at", F.col("pos").alias("near"), "terms")

    def beside(places: DataFrame, terms: Column, among: DataFrame) -> DataFrame:
        """Positions of ``terms`` less than ``reach`` words from each place: only postings
        in the same or a neighbouring stretch of ``reach`` words meet."""
        stretch = F.floor(F.col("near") / reach)
        asked = places.select("*", F.explode(terms).alias("term")).select("*", F.explode(F.array(stretch - 1, stretch, stretch + 1)).alias("stretch"))
        met = asked.join(among.withColumn("stretch", F.floor(F.col("pos") / reach)), ["doc", "term", "stretch"])
        return met.where(F.abs(F.col("pos") - F.col("near")) < reach)

    rare = postings.join(phrases.select(F.explode(F.slice("terms", 1, 2)).alias("term")).distinct(), "term", "left_semi")
    places = beside(found, F.slice("terms", F.least(F.size("terms"), F.lit(2)), 1), rare).select("doc", "item", "at", "near", "terms").distinct()
    places = write_table(places, new_run_dir(postings.sparkSession, "places"))
    around = beside(places, F.col("terms"), _postings_of(postings, places))
    gathered = around.groupBy("doc", "item", "at", "near").agg(F.first(F.size("terms")).alias("n"), F.collect_list(F.struct("pos", "term")).alias("around"))

    def complete(start: Column) -> Column:
        inside = F.filter("around", lambda w: w["pos"].between(start, start + reach - 1))
        return F.size(F.array_distinct(F.transform(inside, lambda w: w["term"]))) == F.col("n")

    starts = F.transform("around", lambda w: w["pos"])
    return gathered.where(F.exists(starts, lambda s: (s <= F.col("near")) & complete(s))).select("doc", "item", "at", "near")


def contaminated_documents(docs: DataFrame, items: DataFrame, size: int = PHRASE, reach: int = REACH) -> DataFrame:
    """What every document shares with the items of a benchmark.

    ``items`` has item_id and text. Returns one row per row of ``docs``: doc_id,
    n_words, n_hit (words inside a shared phrase of ``size`` words), items and
    near_items, the sorted ids of the items with exact and with proximity matches.
    Upper and lower case A-Z are the same. Null and empty texts have no words and
    match nothing, nor do items without words. Rows that repeat an id are
    searched each on their own; an item without an id counts for n_hit but is not
    listed. Empty tables give no rows or no matches.
    """
    words = write_table(item_terms(items), new_run_dir(docs.sparkSession, "items"))
    postings = store_postings(docs, words)
    exact = write_table(exact_matches(postings, words, size), new_run_dir(docs.sparkSession, "matches"))
    hit = exact.select("doc", F.explode(F.sequence("start", F.col("end") - 1)).alias("pos")).distinct().groupBy("doc").agg(F.count("*").alias("n_hit"))

    def listed(matches: DataFrame, name: str) -> DataFrame:
        return matches.groupBy("doc").agg(F.array_sort(F.collect_set(F.col("item.id").cast("string"))).alias(name))

    found = hit.join(listed(exact, "items"), "doc", "full").join(listed(proximity_matches(postings, words, size, reach), "near_items"), "doc", "full")
    ends = postings.where(F.col("term") == END).select("doc", F.col("pos").cast("long").alias("n_words"))
    none = F.expr("cast(array() as array<string>)")
    return ends.join(found, "doc", "left").select(
        F.col("doc.id").alias("doc_id"),
        "n_words",
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", none).alias("items"),
        F.coalesce("near_items", none).alias("near_items"),
    )
