"""Finding benchmark items inside training documents, with DataFrame functions only.

A short item inside a long document has a tiny Jaccard similarity with it, so items are
found by containment: the share of an item's word shingles that the document has. Items
are partitioned by size, and each keeps a MinHash sketch of its smallest shingle hashes,
as many as its partition may miss plus one. A document that holds enough of an item must
then hold a hash of its sketch; such pairs are verified by counting exact shingles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.session import materialize

#: Words of a shingle.
SHINGLE = 5
#: A letter of a script that puts no spaces between words.
SPACELESS = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]"
#: Share of an item's shingles from which a document counts as holding it, as a fraction in whole numbers.
CONTAINMENT = (4, 5)


def word_list(text: Column) -> Column:
    """Runs of letters and digits in lower case; in scripts that put no spaces between words, each letter."""
    return F.array_remove(F.split(F.regexp_replace(F.lower(text), SPACELESS, " $0 "), r"[^\p{L}\p{N}]+"), "")


def shingle_hashes(text: Column, short: tuple[int, ...] = ()) -> Column:
    """64-bit hashes of all runs of five words, in order; of the whole text if it has fewer words.

    After them come the hashes of all runs of as many words as ``short`` names. NULL for a text without words.
    """
    words = word_list(text)

    def of(words: Column) -> Column:
        def runs(n: int) -> Column:
            one = lambda word, i: F.xxhash64(word, *[F.get(words, i + k) for k in range(1, n)])
            return F.when(F.size(words) >= n, F.transform(F.slice(words, 1, F.size(words) - (n - 1)), one))

        own = F.coalesce(runs(SHINGLE), F.when(F.size(words) > 0, F.array(F.xxhash64(words))))
        return F.concat(own, *[F.coalesce(runs(n), F.array().cast("array<bigint>")) for n in short]) if short else own

    # the words are bound to a name, so that they are split once
    return F.element_at(F.transform(F.array(words), of), 1)


def sketches(items: DataFrame, key: str = "item_id", text: str = "text") -> DataFrame:
    """Each item's ``key``, numbers of words and of distinct shingles, all of them, and the sketch that its size partition asks for."""
    own = items.select(F.col(key).alias("_item"), F.size(word_list(F.col(text))).alias("words"), F.array_sort(F.array_distinct(shingle_hashes(F.col(text)))).alias("hashes"))
    own = own.where("_item IS NOT NULL AND hashes IS NOT NULL").withColumn("n", F.size("hashes"))
    # partition p holds sizes from 2^p to 2^(p+1) - 1
    largest = F.pow(F.lit(2.0), F.floor(F.log2("n")) + 1) - 1
    held, whole = CONTAINMENT
    may_miss = F.floor(largest * (whole - held) / whole).cast("int")
    return own.withColumn("sketch", F.slice("hashes", 1, may_miss + 1))


def find_items(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id",
               item_text: str = "text") -> DataFrame:
    """Pairs of a document and an item of which it holds at least four fifths of the shingles.

    Columns: ``key``, ``item``, ``n_shared``, ``n_shingles`` (of the item), ``containment``. Rows
    without key or text match nothing; rows with one key count as one document, and items with
    one key as several texts of which the best match is given. An item of fewer than five words
    is found wherever a document has exactly these words in a row.
    """
    known = materialize(sketches(items, item, item_text), "item-sketches")
    short = tuple(sorted(r.words for r in known.where(F.col("words") < SHINGLE).select("words").distinct().collect()))
    texts = docs.select(F.col(key).alias("_doc"), F.col(text).alias("_text")).where("_doc IS NOT NULL AND _text IS NOT NULL")
    probes = known.select("_item", F.explode("sketch").alias("hash"))
    hits = texts.select("_doc", F.explode(shingle_hashes(F.col("_text"), short)).alias("hash")).join(probes, "hash")
    candidates = materialize(hits.select("_doc", "_item").distinct(), "leak-candidates")
    held, whole = CONTAINMENT
    suspects = texts.join(candidates.select("_doc").distinct(), "_doc", "left_semi")
    shingles = suspects.select("_doc", F.explode(shingle_hashes(F.col("_text"), short)).alias("hash"))
    counted = shingles.join(known.select("_item", "n", F.explode("hashes").alias("hash"), F.xxhash64("hashes").alias("version")), "hash").groupBy(
        "_doc", "_item", "version", "n").agg(F.count_distinct("hash").alias("n_shared"))
    found = counted.join(candidates, ["_doc", "_item"], "left_semi").where(F.col("n_shared") * whole >= F.col("n") * held)
    best = found.groupBy("_doc", "_item").agg(F.max(F.struct((F.col("n_shared") / F.col("n")).alias("share"), "n_shared", "n")).alias("best"))
    return best.select(F.col("_doc").alias(key), F.col("_item").alias(item), "best.n_shared",
                       F.col("best.n").alias("n_shingles"), F.col("best.share").alias("containment"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items that documents hold. Columns: ``doc_id``, ``item_id``, ``n_shared``, ``n_shingles``, ``containment``."""
    return find_items(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))
