"""Line deduplication by log templates: drops lines that recur across documents, filled in anew.

Navigation, licence notes and captions repeat over many pages, often with another number, date or
name in them. As in a log parser's tree of fixed depth, a line is first sorted by its number of
tokens and its leading tokens; below that, tokens that vary are generalised. A template found in
enough unrelated documents is boilerplate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logscope.session import read_table, staged

#: Leading tokens that lines of one branch of the tree share.
DEPTH = 3
#: Unrelated documents in which a template must occur.
MIN_DOCUMENTS = 10
#: Hashes by which documents are compared. Near copies have at least half of them in common.
SKETCH = 32
#: Least share of a template's tokens that don't vary.
CONSTANT_SHARE = 0.6
#: Most of a template's documents that may have the same token in a place that varies.
FIELD_SHARE = 0.5

VARIABLE = "<*>"

#: Characters of scripts that put no blanks between words: Thai to Tibetan, Burmese, Khmer, kana and Chinese characters.
UNSPACED = "[\\u0E00-\\u0FFF\\u1000-\\u109F\\u1780-\\u17FF\\u3040-\\u9FFF]"


def drop_recurring_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with all its columns and rows, its texts without lines whose template recurs.

    A line's template has ``<*>`` for tokens with digits and for tokens that vary among lines of the
    same length and beginning. Lines are dropped wherever they stand, first occurrences included.
    Copies of one text, near copies too, count as one document, so they keep what only they share.
    Blank lines stay. Null and empty texts stay as they are. Repeated rows are treated alike.
    """
    places = recurring_lines(docs).groupBy("in_doc", "in_text").agg(F.collect_set("line_no").alias("nos"))
    lines, dropped = F.split(docs["text"], "\n"), places["nos"]
    rest = F.array_join(F.filter(lines, lambda line, k: ~F.array_contains(dropped, k)), "\n")
    text = F.when(dropped.isNull(), docs["text"]).otherwise(rest)
    same = docs["doc_id"].eqNullSafe(places["in_doc"]) & (F.xxhash64(docs["text"]) == places["in_text"])
    return docs.join(places, same, "left").select(*(text.alias(name) if name == "text" else docs[name] for name in docs.columns))


def recurring_lines(docs: DataFrame) -> DataFrame:
    """``in_doc``, ``in_text`` (hash) and ``line_no`` from 0 of all lines whose template recurs."""
    # stored without their text, which would take as much disk as the documents
    lines = staged(_lines(docs).drop("line"), "lines")
    # however many copies a text has, each of its lines is looked at once from here on
    kinds = ["literal", "branch", "n_tokens"]
    found = lines.select("in_text", *kinds).distinct().join(related_texts(docs), "in_text", "left")
    found = staged(found.select(F.coalesce("family", "in_text").alias("family"), *kinds).distinct(), "distinct-lines")
    literals = staged(_in_enough_rows(found, "literal"), "recurring-lines")
    # a line no longer than the leading tokens has nothing to generalise
    longer = found.where(F.col("n_tokens") > DEPTH)
    branches = staged(_recurring(longer, "branch"), "recurring-branches")
    varied = staged(longer.join(literals, "literal", "left_anti").join(branches, "branch", "left_semi"), "varied-lines")
    families = varied.select("literal", "family")

    # one text with each of these lines is read again
    sources = lines.join(varied, "literal", "left_semi").groupBy("literal").agg(F.min("in_text").alias("source"))
    sources = staged(sources.select("source").distinct(), "varied-texts")
    texts = _lines(docs.join(sources, F.xxhash64(docs["text"]) == sources["source"], "left_semi"))
    texts = texts.select(*kinds, "line").join(varied, "literal", "left_semi").dropDuplicates(["literal"])
    tokens = texts.select(*kinds, F.posexplode(F.split("line", " ")).alias("place", "token"))
    tokens = staged(tokens.select(*kinds, F.xxhash64("branch", "place", "token").alias("token_key")), "line-tokens")
    known = (
        tokens.join(_recurring(tokens.join(families, "literal"), "token_key"), "token_key")
        .groupBy(*kinds)
        .agg(F.collect_list(F.struct("documents", "token_key")).alias("known"))
        .where(F.size("known") >= CONSTANT_SHARE * F.col("n_tokens"))
    )
    templates = staged(_templates(known), "varied-templates")
    same = templates.join(_recurring(templates.join(families, "literal"), "template"), "template").where(F.col("field_documents") <= FIELD_SHARE * F.col("documents"))
    dropped = staged(literals.select("literal").unionAll(same.select("literal")).distinct(), "dropped-lines")
    return lines.join(dropped, "literal", "left_semi").select("in_doc", "in_text", "line_no")


def related_texts(docs: DataFrame) -> DataFrame:
    """``in_text`` (hash) and ``family`` of texts that are near copies of others.

    Texts that share one of their least hashes meet, and each is compared with the first one there:
    it joins that family if the two have half of the hashes in common. What is left over
    is dealt with in the same way, until no text finds a family.
    """
    hashes = staged(_sketches(docs), "text-hashes")
    first = hashes.groupBy("hash").agg(F.min("in_text").alias("first"), F.count("*").alias("texts")).where("texts > 1")
    shared = staged(hashes.join(first.drop("texts"), "hash").where("in_text != first"), "shared-hashes")
    closest = staged(_closest(shared), "closest-texts")
    found, related = closest, None
    while True:
        joined = staged(found.where("2 * common >= size").select("in_text", "family"), "related-texts")
        related = joined if related is None else related.unionAll(joined)
        if joined.isEmpty():
            return related
        settled = staged(related.select("in_text").unionAll(related.select("family")).distinct(), "settled-texts")
        # where the first text has found its family, the others meet the next one
        left = shared.join(settled.select(F.col("in_text").alias("first")), "first", "left_semi").join(settled, "in_text", "left_anti")
        left = staged(left.select("in_text", "hash"), "left-hashes")
        # that can matter only to texts that would have half in common if all these hashes led to one text
        gains = left.groupBy("in_text").agg(F.count("*").alias("gain")).join(closest, "in_text")
        open_texts = staged(gains.where("2 * (common + gain) >= size").select("in_text"), "open-texts")
        following = left.groupBy("hash").agg(F.min("in_text").alias("next"))
        meeting = shared.join(open_texts, "in_text", "left_semi").join(following, "hash", "left")
        found = _closest(meeting.select("in_text", "size", F.coalesce("next", "first").alias("first")).where("in_text != first"))


def _closest(shared: DataFrame) -> DataFrame:
    """For each text the one with the most hashes in common, ``family``, among the first ones it meets."""
    # dealt by text once, for both groupings
    met = shared.select("in_text", "size", "first").repartition("in_text").groupBy("in_text", "size", "first").agg(F.count("*").alias("common"))
    closest = met.groupBy("in_text", "size").agg(F.max(F.struct("common", "first")).alias("most"))
    return closest.select("in_text", "size", "most.common", F.col("most.first").alias("family"))


def _templates(known: DataFrame) -> DataFrame:
    """The templates that each line may have, and the documents with the most common token in their fields.

    Common names recur in many documents, too, but in far fewer than the words around them. So a line
    is cut wherever its tokens, the most common ones first, become much rarer: those before the cut
    are constant, the others are fields. Tokens that don't recur are always fields.
    """
    ranked = known.withColumn("known", F.sort_array("known", asc=False))
    cuts = ranked.select(
        "*", F.explode(F.sequence(F.ceil(CONSTANT_SHARE * F.col("n_tokens")).cast("int"), F.size("known"))).alias("n_constant")
    )
    next_documents = F.coalesce(F.get("known", F.col("n_constant"))["documents"], F.lit(0))
    cuts = cuts.withColumn("field_documents", next_documents).where(
        F.col("field_documents") <= FIELD_SHARE * F.get("known", F.col("n_constant") - 1)["documents"]
    )
    # the branch and the constant tokens with their places; the sum of hashes stands for them
    constants = F.aggregate(F.slice("known", 1, F.col("n_constant")), F.lit(0).cast("long"), lambda sum_, token: sum_.bitwiseXOR(token["token_key"]))
    return cuts.select("literal", "field_documents", F.xxhash64("branch", constants).alias("template"))


def _lines(docs: DataFrame) -> DataFrame:
    """All lines with a token, with the keys of their branch and of their literal template."""
    blank = F.lit(" ")
    text = F.replace(F.replace(docs["text"], F.lit("\t"), blank), F.lit("\r"), blank)
    whole = docs.select(docs["doc_id"].alias("in_doc"), F.xxhash64(docs["text"]).alias("in_text"), F.split(text, "\n").alias("lines"))
    lines = whole.select("in_doc", "in_text", F.posexplode_outer("lines").alias("line_no", "raw"))
    masked = F.when(F.col("raw").rlike("[0-9]"), F.regexp_replace("raw", "[^ 0-9]*+[0-9][^ ]*+", VARIABLE)).otherwise(F.col("raw"))
    return lines.where("trim(raw) != ''").select(
        "in_doc", "in_text", "line_no", F.trim(masked).alias("line")
    ).select(
        "*",
        (F.octet_length("line") - F.octet_length(F.replace("line", blank, F.lit(""))) + 1).alias("n_tokens"),
        F.xxhash64("line").alias("literal"),
    ).withColumn("branch", F.xxhash64("n_tokens", F.substring_index("line", " ", DEPTH)))


def _sketches(docs: DataFrame) -> DataFrame:
    """``in_text``, the least hashes of a word with the next one, about SKETCH of them (all, if there are fewer), and their number, ``size``.

    Scripts without blanks have words of one character.
    """
    text = docs["text"]
    # plain ASCII, which has a byte for each character, needs no search
    unspaced = (F.octet_length(text) > F.length(text)) & text.rlike(UNSPACED)
    spaced = F.when(unspaced, F.regexp_replace(text, UNSPACED, "$0 ")).otherwise(text)
    words = docs.select(F.xxhash64(text).alias("in_text"), F.split(spaced, " ").alias("words"))
    # hashes are spread evenly, so a bound leaves as many as wanted, the same ones in near copies
    words = words.select("in_text", "words", (F.lit(-(2.0**63)) + 2.0**64 * SKETCH / F.size("words")).alias("bound"))
    pairs = F.zip_with("words", F.slice("words", 2, F.size("words")), lambda word, following: F.xxhash64(word, following))
    least = words.select("in_text", F.array_distinct(F.filter(pairs, lambda pair: pair <= F.col("bound"))).alias("hashes"))
    return least.dropDuplicates(["in_text"]).select("in_text", F.size("hashes").alias("size"), F.explode("hashes").alias("hash"))


def _recurring(rows: DataFrame, key: str) -> DataFrame:
    """The values of ``key`` that occur in enough unrelated documents, and in how many."""
    return _in_enough_rows(rows.select(key, "family").distinct(), key)


def _in_enough_rows(rows: DataFrame, key: str) -> DataFrame:
    """The same for rows that have each value once for a family."""
    return rows.groupBy(key).agg(F.count("*").alias("documents")).where(F.col("documents") >= MIN_DOCUMENTS)


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the lines whose template recurs across documents."""
    return drop_recurring_lines(read_table(spark, data_dir, "documents"))
