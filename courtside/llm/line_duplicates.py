"""Remove lines that repeat, exactly or nearly, across documents: an exact set-similarity join."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtside.llm.columns import set_aside
from courtside.llm.scratch import landed

SIMILARITY_PERCENT = 75
FREQUENCY_SLOTS = 1 << 18
COMMON_SHARE = 1 / 4000
BROADCAST_LINES = 100_000
CODE_BITS = 24


def _words(line: Column) -> Column:
    """Hashes of a line's distinct lower-cased words."""
    words = F.array_remove(F.split(F.lower(line), r"[\x20\x09-\x0D]+"), "")
    return F.array_distinct(F.transform(words, lambda w: F.xxhash64(w)))


def _lines(docs: DataFrame) -> DataFrame:
    """Every line of every text, with the hash that stands for it."""
    text = F.coalesce("text", F.lit(""))
    return docs.select("doc_id", F.xxhash64(text).alias("text_id"), F.posexplode(F.split(text, "\n")).alias("line_no", "line")).withColumn("line_id", F.xxhash64(F.trim(F.lower("line"))))


def _frequencies(lines: DataFrame) -> tuple[Column, int]:
    """How many words fall in each hash slot, as a byte per slot on a log scale, and the first common size.

    The slots bound its size. They need only put common words after rare ones;
    any order shared by all lines keeps the join exact. A slot is common from
    ``COMMON_SHARE`` of all lines on.
    """
    words = F.explode(F.split(F.lower("line"), r"[\x20\x09-\x0D]+")).alias("word")
    slots = lines.select(words).groupBy(F.pmod(F.xxhash64("word"), F.lit(FREQUENCY_SLOTS)).cast("int").alias("slot")).count()
    sizes = bytearray(FREQUENCY_SLOTS)
    for slot, count in slots.collect():
        sizes[slot] = min(127, int(math.log2(count) * 3))
    return F.lit(sizes), int(math.log2(max(lines.count() * COMMON_SHARE, 16)) * 3)


def _by_rarity(words: Column, frequencies: Column) -> Column:
    """A line's words as sorted numbers of 32 bits: the frequency class leads, so rare words come first.

    Words may share a number. That only adds pairs to test, since lines with a
    common word have its number in common.
    """
    def code(word: Column) -> Column:
        slot = F.pmod(word, F.lit(FREQUENCY_SLOTS)).cast("int")
        size = F.ascii(F.substring(frequencies, slot + 1, F.lit(1)).cast("string"))
        return F.shiftleft(size, CODE_BITS).bitwiseOR(F.shiftrightunsigned(word, 64 - CODE_BITS).cast("int"))

    return F.sort_array(F.transform(words, code))


def _sketch(words: Column, half: int) -> Column:
    """64 parities over one half of all words; sets differ in at least as many words as their sketches in bits."""
    def bit(word: Column) -> Column:
        mine = F.shiftright(word, 14).bitwiseAND(F.lit(1)).bitwiseXOR(F.lit(half)).cast("bigint")
        return F.call_function("shiftleft", mine, F.shiftright(word, 8).bitwiseAND(F.lit(63)))

    return F.aggregate(words, F.lit(0).cast("bigint"), lambda bits, word: bits.bitwiseXOR(bit(word)))


def _keys(rare: Column, common: int) -> Column:
    """Join keys of a line from its first words, each with the place of its first word.

    A rare word is a key by itself. Lines that match share at least three words,
    so a common word counts only together with the next word that both have,
    which lies at most one place past the prefix. Lines of one or two words match
    only equal sets.
    """
    def of(word: Column, place: Column) -> Column:
        following = F.slice(rare, place + 2, F.size(rare))
        together = F.transform(following, lambda other: F.struct(F.hash(word, other).alias("key"), place.alias("place")))
        return F.when(word < F.lit(common << CODE_BITS), F.array(F.struct(word.alias("key"), place.alias("place")))).otherwise(together)

    shared = F.filter(F.flatten(F.transform(rare, of)), lambda k: k["place"] < F.size(rare) - 1)
    return F.when(F.col("n") > 2, shared).otherwise(F.array(F.struct(F.hash(rare).alias("key"), F.lit(0).alias("place"))))


def _may_match(a: str, b: str) -> Column:
    """Whether two lines that first meet at these places can be alike enough, by length, place and sketch."""
    col = lambda side, name: F.col(f"{side}{name}")
    both = col(a, "n") + col(b, "n")
    room = F.least(col(a, "n") - col(a, "place"), col(b, "n") - col(b, "place"))
    apart = sum(F.bit_count(col(a, s).bitwiseXOR(col(b, s))) for s in ("bits", "more_bits"))
    return (room * (100 + SIMILARITY_PERCENT) >= SIMILARITY_PERCENT * both) & (apart * (100 + SIMILARITY_PERCENT) <= (100 - SIMILARITY_PERCENT) * both)


def _matches(pairs: DataFrame, known: DataFrame, lines: DataFrame) -> DataFrame:
    """The pairs of lines whose word sets are alike enough; only lines in pairs are read again."""
    met = pairs.select(F.explode(F.array("a", "b")).alias("line")).distinct().join(known.select("line", "line_id"), "line")
    met = landed(met, "met")
    sets = lines.select("line_id", "line").withColumnRenamed("line", "content").join(met, "line_id").dropDuplicates(["line"])
    sets = landed(sets.select("line", _words(F.col("content")).alias("words")), "sets")
    left, right = (sets.select(F.col("line").alias(c), F.col("words").alias(f"words_{c}")) for c in "ab")
    common = F.size(F.array_intersect("words_a", "words_b"))
    alike = 100 * common >= SIMILARITY_PERCENT * (F.size("words_a") + F.size("words_b") - common)
    return landed(pairs.join(left, "a").join(right, "b").where(alike).select("a", "b"), "matches")


def _near_lines(known: DataFrame, lines: DataFrame, common: int) -> DataFrame:
    """Pairs of a line ``a`` and an earlier match ``b``, at least one for every line that has any.

    In each key a line that may match the key's earliest line, or else the
    earliest with as many words, meets only that one, which settles large groups
    of near copies in one step. Lines for which the full sets then show no match
    meet all earlier ones.
    """
    # Stated here, the join adds no such filter to one side alone, and both sides read one shuffle.
    full = known.where("line is not null and n is not null and bits is not null and more_bits is not null")
    entries = full.select("line", "n", "bits", "more_bits", F.inline(_keys(F.col("rare"), common))).where("key is not null and place is not null")
    columns = ("line", "n", "place", "bits", "more_bits")
    dealt = entries.repartition("key")
    side = lambda df, s: df.select("key", *(F.col(c).alias(f"{s}{c}") for c in columns))
    head = F.min(F.struct(*columns))
    later = dealt.withColumn("h", head.over(Window.partitionBy("key", "n"))).withColumn("g", head.over(Window.partitionBy("key")))
    later = later.select("key", *(F.col(c).alias(f"a_{c}") for c in columns), *(F.col(h)[c].alias(f"{h}_{c}") for h in "gh" for c in columns))
    leads = lambda h: F.when(_may_match("a_", f"{h}_") & (F.col("a_line") != F.col(f"{h}_line")), F.col(f"{h}_line"))
    later = later.select("key", *(f"a_{c}" for c in columns), F.coalesce(leads("g"), leads("h")).alias("h_line")).withColumn("led", F.col("h_line").isNotNull())
    earlier = F.col("b_line") < F.col("a_line")
    pairs = later.join(side(dealt, "b_").withColumnRenamed("key", "b_key"), (F.col("key") == F.col("b_key")) & earlier & _may_match("a_", "b_") & (~F.col("led") | (F.col("b_line") == F.col("h_line"))))
    pairs = landed(pairs.select(F.col("a_line").alias("a"), F.col("b_line").alias("b"), "led").groupBy("a", "b").agg(F.max("led").alias("led")), "pairs")
    found = _matches(pairs.select("a", "b"), known, lines)

    open_lines = landed(pairs.where("led").select(F.col("a").alias("line")).distinct().join(found.select(F.col("a").alias("line")), "line", "left_anti"), "open")
    count = open_lines.count()
    if not count:
        return found
    asked = side(entries.join(open_lines, "line", "left_semi"), "a_")
    if count <= BROADCAST_LINES:
        asked = F.broadcast(asked)
    rest = side(entries, "b_").withColumnRenamed("key", "b_key").join(asked, (F.col("key") == F.col("b_key")) & earlier & _may_match("a_", "b_"))
    rest = landed(rest.select(F.col("a_line").alias("a"), F.col("b_line").alias("b")).distinct(), "pairs")
    return found.union(_matches(rest, known, lines))


def repeated_lines(docs: DataFrame) -> DataFrame:
    """Lines that match an earlier one: ``doc_id``, ``text_id``, ``line_no`` and ``first_doc_id``.

    Two lines match if their sets of lower-cased words are at least 75% alike.
    Earlier is by ``doc_id`` (null last), text hash, then line number; a line goes
    if any earlier line matches, even one that goes itself. ``first_doc_id`` holds
    such an earlier line. Lines of any length count, if they have a word; blank
    lines stay. Rows equal in id and text count as one document. Null and empty
    texts have no such lines.

    Exact copies are settled first, and only distinct lines are joined. Their
    words are ordered by rarity. Lines that match must share one of their first
    words (prefix filter), at places and with lengths that leave room for enough
    common words; what passes is tested on whole sets.
    """
    lines = _lines(docs)
    frequencies, common = _frequencies(lines)
    place = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "text_id", "line_no")
    worded = lines.where(F.col("line").rlike(r"[^\x20\x09-\x0D]"))
    ranked = worded.select("line_id", place.alias("place"), _by_rarity(_words(F.col("line")), frequencies).alias("words"))
    n = F.size("words")
    prefix = n - F.ceil(n * SIMILARITY_PERCENT / 100).cast("int") + 1
    about = F.struct(n.alias("n"), _sketch(F.col("words"), 0).alias("bits"), _sketch(F.col("words"), 1).alias("more_bits"), F.slice("words", F.lit(1), prefix + 1).alias("rare"))
    known = ranked.groupBy("line_id").agg(F.min("place").alias("first"), F.count("*").alias("times"), F.any_value(about).alias("about"))
    in_order = known.orderBy("first").select(F.monotonically_increasing_id().alias("line"), "line_id", "first", "times", "about.*")
    known = landed(in_order, "lines")

    near = _near_lines(known, lines, common).groupBy(F.col("a").alias("line")).agg(F.min("b").alias("b"))
    near = near.join(known.select(F.col("line").alias("b"), F.col("first").alias("before")), "b")
    gone = known.select("line", "line_id", "first", "times").join(near, "line", "left").where("b is not null or times > 1")
    gone = landed(gone.select("line_id", F.coalesce("before", "first").alias("before")), "gone")
    return (
        lines.select("doc_id", "text_id", "line_no", "line_id", place.alias("place"))
        .join(gone, "line_id").where(F.col("place") > F.col("before"))
        .select("doc_id", "text_id", "line_no", F.col("before.doc_id").alias("first_doc_id")).distinct()
    )


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with all ``repeated_lines`` cut from ``text``; a text left without words goes.

    Texts that repeat nothing stay as they are, empty and null ones too. A column
    ``n_chars`` is set to the new length.
    """
    gone = repeated_lines(docs).groupBy("doc_id", "text_id").agg(F.collect_set("line_no").alias("_gone")).select(F.struct("doc_id", "text_id").alias("_key"), "_gone")
    docs, own = set_aside(docs, ("doc_id", "text", "n_chars"))
    joined = docs.join(gone, F.struct("doc_id", F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_id")).eqNullSafe(F.col("_key")), "left")
    kept = F.array_join(F.filter(F.split("text", "\n"), lambda line, i: ~F.array_contains("_gone", i)), "\n")
    out = joined.withColumn("text", F.when(F.col("_gone").isNull(), F.col("text")).otherwise(kept)).where(F.col("_gone").isNull() | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.when(F.col("_gone").isNull(), F.col("n_chars")).otherwise(F.length("text")))
    return out.select(*own)
