"""Lines that repeat across a corpus, exactly or but for one character.

Of lines within one edit (a character changed, added or left out) the earliest
in the order of documents stays.  A digit makes another line: "Total: 12" does
not repeat "Total: 13".  The search joins deletion neighbourhoods: two
lines within one edit become equal once a character is deleted from one or
both.  All such variants are hashed and equal ones meet.

Most lines have no partner, so two exact filters come first, and the variants
of a line only grow with its length times that of a short piece:

1. Of two lines within one edit, the first half or the second half is equal.
   Only lines that share a half with a different line go on.
2. Those are cut into pieces, more of them for a longer line; all but one piece
   must be equal, so characters are deleted in that piece only.

A group of equal variants is never paired up: its members are told the earliest
one.  Each pair found is then verified on the texts, without the characters that
were deleted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridgeline.operators.joins import checked_broadcast
from ridgeline.runtime import checkpoint_dir

#: Pieces of a short line; a longer one has as many as the root of its length.
PIECES = 16
#: Characters below which a line repeats only an equal one: in a short line a
#: single character, such as a digit, makes another line.
EXACT_BELOW = 10


def tail(text: Column, n: Column) -> Column:
    """The last ``n`` characters."""
    return F.substring(text, F.length(text) - n + 1, n)


def without_character(text: Column, place: Column) -> Column:
    return F.concat(F.substring(text, F.lit(1), place - 1), F.substring(text, place + 1, F.length(text)))


def shared_parts(lines: DataFrame, pieces: Column) -> DataFrame:
    """What a line shares with one within an edit, for every piece that may hold
    the edit: adds ``shared`` (a hash), ``longer``, ``piece`` and its ``start``.

    Lines compare by the length of the shorter one, so a line stands for its
    own length (``longer`` 0) and as the longer of two (``longer`` 1).  ``pieces``
    may depend on that length, ``size``.
    """
    sized = lines.withColumn("longer", F.explode(F.array(F.lit(0), F.lit(1)))).withColumn("size", F.length("line") - F.col("longer"))
    options = sized.withColumn("_pieces", pieces.cast("int")).withColumn("_k", F.explode(F.sequence(F.lit(0), F.col("_pieces") - 1)))
    start, end = (F.floor(F.col("size").cast("bigint") * (F.col("_k") + n) / F.col("_pieces")).cast("int") for n in (0, 1))
    options = options.withColumn("start", start).withColumn("_end", end)
    head, rest = F.substring(F.col("line"), F.lit(1), F.col("start")), tail(F.col("line"), F.col("size") - F.col("_end"))
    piece = F.substring(F.col("line"), F.col("start") + 1, F.col("_end") - F.col("start") + F.col("longer"))
    return options.withColumn("shared", F.xxhash64("size", "_k", head, F.lit("|"), rest)).withColumn("piece", piece)


def near_lines(lines: DataFrame) -> DataFrame:
    """Lines with an earlier line within one edit: ``line, first``.

    ``lines`` has ``line`` and its place ``at``; ``first`` is the first place
    of the line that is found to repeat an earlier one.
    """
    halves = shared_parts(lines.select("line"), F.lit(2)).select(F.xxhash64("line").alias("hash"), "shared")
    mixed = halves.groupBy("shared").agg(F.min("hash").alias("low"), F.max("hash").alias("high")).filter("low != high").select("shared").checkpoint()
    ids = halves.join(checked_broadcast(mixed), "shared", "left_semi").select("hash").distinct().checkpoint()
    likely = (
        lines.withColumn("hash", F.xxhash64("line"))
        .join(checked_broadcast(ids), "hash", "left_semi")
        .groupBy("line")
        .agg(F.min("at").alias("first"))
        .checkpoint()
    )

    parts = shared_parts(likely, F.greatest(F.lit(PIECES), F.ceil(F.sqrt("size")))).select("first", "shared", "longer", "piece", "start")
    deleted = parts.filter("piece != ''").withColumn("_at", F.explode(F.sequence(F.lit(1), F.length("piece"))))
    deleted = deleted.filter(~F.substring(F.col("piece"), F.col("_at"), F.lit(1)).rlike(r"\p{Nd}"))
    deleted = deleted.withColumn("left", without_character(F.col("piece"), F.col("_at"))).withColumn("place", F.col("start") + F.col("_at"))
    variants = (
        # a changed character: both lines delete it at the same place
        deleted.filter("longer = 0").select("first", "place", F.lit("changed").alias("role"), F.xxhash64("shared", "place", "left").alias("variant"))
        # an added one: the longer line deletes it and equals the shorter
        .union(deleted.filter("longer = 1").select("first", "place", F.lit("longer"), F.xxhash64("shared", F.lit(0), "left")))
        .union(parts.filter("longer = 0").select("first", F.lit(0), F.lit("shorter"), F.xxhash64("shared", F.lit(0), "piece")))
    )
    equal = Window.partitionBy("variant")
    earliest = {role: F.min(F.when(F.col("role") == role, F.struct("first", "place"))).over(equal) for role in ("changed", "longer", "shorter")}
    other = F.when(F.col("role") == "changed", earliest["changed"]).when(F.col("role") == "longer", earliest["shorter"]).otherwise(earliest["longer"])
    met = variants.withColumn("other", other).filter(F.col("other.first") < F.col("first"))
    found = met.groupBy("first").agg(F.min(F.struct(F.col("other.first").alias("kept_first"), "place", F.col("other.place").alias("kept_place"))).alias("pair"))

    own = likely.select("line", "first")
    earlier = likely.select(F.col("line").alias("kept_line"), F.col("first").alias("kept_first"))
    pairs = found.select("first", "pair.*").join(own, "first").join(earlier, "kept_first")
    # place 0: nothing was deleted from that line
    same = [F.when(F.col(place) == 0, F.col(line)).otherwise(without_character(F.col(line), F.col(place))) for line, place in (("line", "place"), ("kept_line", "kept_place"))]
    return pairs.filter(same[0] == same[1]).select("line", "first")


def without_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", exact_below: int = EXACT_BELOW) -> DataFrame:
    """One row per document: ``id_col, n_lines, n_removed, text``.

    A line is removed when the same line, or one within one edit, stands
    earlier: in a document of smaller id, or above it.  The edit is allowed only
    where both lines have ``exact_below`` characters or more, and never in a
    digit.  Blanks around a line do not count; blank lines stay.  Null texts stay
    null and have no lines.  Of rows that share an id each is a document of its own;
    a row that repeats both id and text gives the same result again.  Rows without an
    id come after all others.
    """
    checkpoint_dir(docs.sparkSession)
    known = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text")).withColumn("_hash", F.xxhash64("_text"))
    split = F.split("_text", "\n", -1)
    place = F.struct(F.col("_id").isNull().alias("unnamed"), "_id", "_hash", "no")
    every = known.select("_id", "_hash", F.posexplode(split).alias("no", "raw")).select(place.alias("at"), F.trim("raw").alias("line"))
    lines = every.filter("line != ''")

    repeats = near_lines(lines.filter(F.length("line") >= exact_below)).select(F.col("first").alias("at")).checkpoint()
    # blank lines each count as a line of their own
    content = F.when(F.col("line") == "", F.concat_ws("/", "at._id", "at._hash", "at.no")).otherwise(F.concat(F.lit("="), "line"))
    first = every.groupBy(F.unhex(F.md5(content)).alias("content")).agg(F.min("at").alias("at")).select("at")
    stays = first.join(checked_broadcast(repeats), "at", "left_anti")
    kept = stays.groupBy(F.col("at._id").alias("_kept_id"), F.col("at._hash").alias("_kept_hash")).agg(F.array_sort(F.collect_list("at.no")).alias("numbers"))
    numbers = F.coalesce("numbers", F.array().cast("array<int>"))
    return (
        known.join(kept, F.col("_id").eqNullSafe(F.col("_kept_id")) & (F.col("_hash") == F.col("_kept_hash")), "left")
        .withColumn("_lines", split)
        .select(
            F.col("_id").alias(id_col),
            F.when(F.col("_text").isNull(), 0).otherwise(F.size("_lines")).cast("bigint").alias("n_lines"),
            F.when(F.col("_text").isNull(), 0).otherwise(F.size("_lines") - F.size(numbers)).cast("bigint").alias("n_removed"),
            F.when(F.col("_text").isNotNull(), F.array_join(F.transform(numbers, lambda k: F.col("_lines")[k]), "\n")).alias(text_col),
        )
    )
