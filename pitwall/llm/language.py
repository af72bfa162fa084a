"""Language identification by compression.

A text compresses best with a dictionary of its own language. For every language
the model keeps a raw-content Zstandard dictionary of training words; a text is
encoded with each, block by block, and the smallest encoding names its language.
Where two encodings are nearly as small, the text is rejected.
"""

from __future__ import annotations

import random
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .samples import fold, free_name, sample_per_class

#: Answer for texts without a letter.
UNDETERMINED = "und"
#: Training documents drawn for each language.
SAMPLE = 400
#: Bytes of each language's dictionary.
DICTIONARY_BYTES = 200_000
LEVEL = 6
#: Bytes of a text that are encoded at a time. Each block starts from the dictionary alone, since
#: further into a text its own earlier words help more, and all languages' encodings grow alike.
BLOCK_BYTES = 32_768
#: A text is rejected when its second-best encoding is larger by less than this share.
NARROW = 0.004

_ASCII_LETTERS = bytes(c if chr(c).isalpha() or c > 127 else 32 for c in range(256))


def letters(text: str) -> bytes:
    """The words of a text in lower case, without ASCII marks and digits, in UTF-8."""
    return b" ".join(text.lower().encode("utf-8", "replace").translate(_ASCII_LETTERS).split())


def fit_dictionaries(docs: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang",
                     sample: int = SAMPLE) -> dict[str, bytes]:
    """Dictionary content of each language, commonest language first.

    Uses rows with a text and a language; up to ``sample`` documents of each. Their words
    are shuffled, so that passages shared between documents cannot match as a whole.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), F.col(lang).alias("lang")).where(
        "text IS NOT NULL AND lang IS NOT NULL")
    counts = {r.lang: r["count"] for r in rows.groupBy("lang").count().collect()}
    words: dict[str, list[bytes]] = {}
    for r in sample_per_class(rows, "lang", ["key", "text"], sample).orderBy("lang", "key", "text").toLocalIterator():
        words.setdefault(r.lang, []).extend(letters(r.text).split())
    made = {}
    for name in sorted(words, key=lambda x: (-counts[x], x)):
        random.Random(0).shuffle(words[name])
        made[name] = b" ".join(words[name])[:DICTIONARY_BYTES] or b" " * 8
    return made


def encoders(dictionaries: dict[str, bytes]) -> dict[str, zstandard.ZstdCompressor]:
    out = {}
    for name, content in dictionaries.items():
        own = zstandard.ZstdCompressionDict(content.ljust(8), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        own.precompute_compress(level=LEVEL)
        out[name] = zstandard.ZstdCompressor(level=LEVEL, dict_data=own, write_checksum=False,
                                             write_content_size=False, write_dict_id=False)
    return out


def judge(text: str | None, by: dict[str, zstandard.ZstdCompressor]) -> tuple[str, float, bool]:
    """Language, certainty from 0 to 1, and whether the text is rejected."""
    if not text or not by or not any(map(str.isalpha, text)):
        return UNDETERMINED, 0.0, True
    data = letters(text)
    parts = [data[at:at + BLOCK_BYTES] for at in range(0, len(data), BLOCK_BYTES)]
    sizes = {name: sum(len(e.compress(p)) for p in parts) for name, e in by.items()}
    best = min(sizes, key=sizes.__getitem__)
    others = sorted(sizes.values())
    score = 1 / sum(2.0 ** (others[0] - s) for s in others)
    narrow = len(others) > 1 and others[1] - others[0] < NARROW * others[0]
    return best, score, narrow


def identify(docs: DataFrame, dictionaries: dict[str, bytes], text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred``, ``lang_score`` and ``lang_rejected`` added (columns of these names are replaced).

    A NULL text and one without a letter give ``und``, 0.0 and true. Repeated rows stay; equal
    encodings go to the language with more training documents.
    """
    shared = docs.sparkSession.sparkContext.broadcast(dictionaries)
    kept = docs.drop("lang_pred", "lang_score", "lang_rejected")
    source = kept.withColumn(free_name(kept, "_text"), docs[text])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by = encoders(shared.value)
        for batch in batches:
            made = [judge(t, by) for t in batch.column(batch.num_columns - 1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array([m[0] for m in made], pa.string()),
                 pa.array([m[1] for m in made], pa.float64()), pa.array([m[2] for m in made], pa.bool_())],
                [*batch.schema.names[:-1], "lang_pred", "lang_score", "lang_rejected"])

    schema = kept.schema.add("lang_pred", "string").add("lang_score", "double").add("lang_rejected", "boolean")
    return source.mapInArrow(run, schema)


def language_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from four fifths of those with a known one.

    Columns: ``doc_id``, ``held_out`` (in the fifth that nothing is learned from),
    ``lang_pred``, ``score``, ``rejected``.
    """
    docs = spark.read.parquet(f"{root}/documents.parquet")
    held_out = fold(F.col("doc_id"), 5) == 0
    model = fit_dictionaries(docs.where(~held_out))
    return identify(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", F.col("lang_score").alias("score"),
        F.col("lang_rejected").alias("rejected"))
