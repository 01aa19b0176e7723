"""Document fingerprints from spot signatures, in DataFrame functions only.

Common words are anchors. The chain of the next two content words after an
anchor is a spot; a text's fingerprint is the set of its spots. Spots sit in
running prose, not in menus and lists of names, and an edit changes only the
spots near it, so the Jaccard similarity of two fingerprints follows the share
of prose that two texts have in common.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobwatch.llm.storage import stored

# Frequent function words of English, German, French and Spanish.
COMMON_WORDS = (
    "a", "and", "are", "as", "at", "be", "by", "for", "from", "in", "is", "it", "of", "on", "or", "that", "the", "this",
    "to", "was", "with", "auf", "das", "dem", "den", "der", "des", "die", "ein", "eine", "für", "ist", "mit", "nicht",
    "sich", "und", "von", "zu", "au", "avec", "dans", "de", "du", "elle", "en", "est", "et", "la", "le", "les", "par",
    "pas", "pour", "que", "qui", "un", "une", "con", "del", "el", "los", "no", "para", "por", "se", "su", "y")
TEXT_BYTES_PER_RANGE = 16 << 20


def with_spots(df: DataFrame, text: str, name: str) -> DataFrame:
    """Add the sorted distinct spots of a text column as whole numbers.

    Case and all characters but letters and digits are ignored. The start of a
    text is an anchor as well, so every text with a word has a spot; a chain at
    the end of a text may be short. Null and empty texts have none.
    """
    common = lambda word: word.isin(*COMMON_WORDS)
    words, content, anchors = f"_{name}_words", f"_{name}_content", f"_{name}_anchors"
    df = df.withColumn(words, F.filter(F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), r"[^\p{L}\p{N}]+"), lambda w: w != ""))
    df = (df.withColumn(content, F.filter(words, lambda w: ~common(w)))
          .withColumn(anchors, F.filter(F.transform(words, lambda w, i: F.when(common(w), i).otherwise(-1)), lambda i: i >= 0)))
    # The anchor with j anchors before it, at word p, has p - j content words before it.
    chain = F.transform(anchors, lambda p, j: F.hash(F.get(words, p), F.get(content, p - j), F.get(content, p - j + 1)))
    opening = F.when(F.size(words) > 0, F.array(F.hash(F.lit(""), F.get(content, F.lit(0)), F.get(content, F.lit(1)))))
    spots = F.array_sort(F.array_distinct(F.concat(F.coalesce(opening, F.array().cast("array<int>")), chain)))
    return df.withColumn(name, spots).drop(words, content, anchors)


def likeness(left: Column, right: Column) -> Column:
    """Jaccard similarity of two sets of spots; two empty sets are alike."""
    common = F.size(F.array_intersect(left, right))
    return F.when(F.size(left) + F.size(right) == 0, 1.0).otherwise(common / (F.size(left) + F.size(right) - common))


def similar_fingerprints(prints: DataFrame, percent: int = 80, key: str = "doc_id",
                         spots: str = "spots") -> tuple[DataFrame, DataFrame]:
    """Rows whose sets of spots have a similarity of at least ``percent`` / 100, as pairs and members.

    Rows with equal sets are represented by the one with the smallest key. The
    members are all rows: ``id`` and ``representative``. The pairs are those of
    representatives, ``a < b``, with their ``similarity``. So two rows are similar
    if they have the same representative or theirs are a pair. Empty and null
    sets match nothing and represent themselves. ``key`` is unique. Sets are partitioned by length: bands are so wide that similar sets
    lie in the same or in neighbouring ones. Inside a band only sets meet that
    share one of their rarest spots and whose lengths allow the similarity.
    """
    share = percent / 100
    # Written first: a filter on a computed column would be moved below it and compute it for every word.
    rows = stored(prints.select(F.col(key).alias("id"), F.col(spots).alias("spots")), "spots")
    sets = (rows.where(F.size("spots") > 0).groupBy("spots").agg(F.min("id").alias("id")).withColumn("size", F.size("spots")))
    sets = stored(sets, "spot-sets")
    members = (rows.join(sets.select("spots", F.col("id").alias("representative")), "spots", "left")
               .select("id", F.coalesce("representative", "id").alias("representative")))
    band = F.floor(F.log(F.col("size").cast("double")) / -math.log(share - 1e-9)).cast("int")
    single = sets.select("id", "size", band.alias("band"), F.explode("spots").alias("spot"))
    counts = single.groupBy("spot").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    rarest = Window.partitionBy("id").orderBy("n", "spot")
    alone = F.col("size") - F.count(F.lit(1)).over(Window.partitionBy("id"))  # spots that no other set has come first
    placed = stored(single.join(counts, "spot").withColumn("place", F.row_number().over(rarest) + alone)
                    .where(F.col("place") <= F.col("size") - F.ceil(F.col("size") * share - 1e-9) + 1)
                    .select("id", "size", "band", "spot", "place"), "rare-spots")
    upper = placed.withColumn("band", F.explode(F.array(F.col("band"), F.col("band") + 1)))
    common = (F.col("x.size") + F.col("y.size")) * share / (1 + share) - 1e-9
    fits = ((F.least("x.size", "y.size") >= F.greatest("x.size", "y.size") * share - 1e-9)
            & (F.least(F.col("x.size") - F.col("x.place"), F.col("y.size") - F.col("y.place")) + 1 >= common))
    order = (F.col("x.size") < F.col("y.size")) | ((F.col("x.size") == F.col("y.size")) & (F.col("x.id") < F.col("y.id")))
    pairs = upper.alias("x").join(placed.alias("y"), ["band", "spot"]).where(fits & order).select(
        F.col("x.id").alias("x"), F.col("y.id").alias("y")).distinct()
    both = (pairs.join(sets.select(F.col("id").alias("x"), F.col("spots").alias("left")), "x")
            .join(sets.select(F.col("id").alias("y"), F.col("spots").alias("right")), "y"))
    pairs = (both.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"), likeness(F.col("left"), F.col("right")).alias("similarity"))
             .where(F.col("similarity") >= share - 1e-9))
    return pairs, members


def with_next_text(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Columns ``id, text, spots, next_text, next_spots``: each text beside the one with the next larger key.

    The text with the largest key is followed by the first. ``key`` is a unique
    whole number. The texts are dealt once, by ranges of the key; the first text
    of each range is also sent to the range before, where it is the last.
    """
    rows = docs.select(F.col(key).cast("long").alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ranges = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), size // TEXT_BYTES_PER_RANGE)
    cuts = rows.agg(F.percentile_approx("id", [i / ranges for i in range(ranges)], 10 * ranges)).first()[0] or [0]
    cuts = sorted({*cuts, rows.agg(F.min("id")).first()[0] or 0})
    steps = [1 << bit for bit in reversed(range(len(cuts).bit_length()))]
    bounds = F.array(*map(F.lit, cuts)).cast("array<long>")
    part = F.aggregate(F.array(*map(F.lit, steps)), F.lit(0),
                       lambda at, step: F.when(F.get(bounds, at + step) <= F.col("id"), at + step).otherwise(at))
    before = F.pmod(F.col("part") - 1, F.lit(len(cuts)))
    places = F.when(F.get(bounds, F.col("part")) == F.col("id"),
                    F.array(F.struct(F.col("part"), F.lit(False).alias("copy")), F.struct(before.alias("part"), F.lit(True).alias("copy"))))
    places = places.otherwise(F.array(F.struct(F.col("part"), F.lit(False).alias("copy"))))
    dealt = (rows.withColumn("part", part).withColumn("place", F.explode(places)).select("place.part", "place.copy", "id", "text")
             .repartition("part"))
    order = Window.partitionBy("part").orderBy("copy", "id")
    return (with_spots(dealt, "text", "spots").withColumn("next_text", F.lead("text").over(order))
            .withColumn("next_spots", F.lead("spots").over(order)).where("not copy").drop("part", "copy"))


def fingerprint(spots: str) -> Column:
    """A set of spots as text."""
    return F.array_join(F.transform(spots, lambda s: s.cast("string")), " ")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document, and how they hold when its second half is replaced.

    The edited text ends with the beginning of the next document. Beside the
    likeness to the edited text stands that to the next document.
    """
    rows = with_next_text(spark.read.parquet(f"{folder}/documents.parquet"))
    half = F.floor(F.col("n_chars") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), (F.col("n_chars") - half).cast("int")), F.substring("next_text", F.lit(1), half))
    rows = rows.withColumn("n_chars", F.char_length("text").cast("long")).withColumn("edited", edited)
    rows = with_spots(rows, "edited", "edited_spots")
    return rows.select(
        F.col("id").alias("doc_id"), "n_chars", F.sha2(F.col("edited"), 256).alias("edited_sha256"),
        fingerprint("spots").alias("fingerprint"), fingerprint("edited_spots").alias("edited_fingerprint"),
        likeness(F.col("spots"), F.col("edited_spots")).alias("near_edited"),
        likeness(F.col("spots"), F.col("next_spots")).alias("near_next"))
