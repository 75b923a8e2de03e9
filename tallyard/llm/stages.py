"""Operators as stages of a corpus pipeline: documents in, documents out.

Stages keep every column of their input.  They tell rows apart by a hash of id and text, so null
and repeated ids do no harm.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyard.llm import language_id, mixing, simhash
from tallyard.llm.text_arrays import map_slices

_ROW = "_row_of_stage"


def keep_known_languages(docs: DataFrame) -> DataFrame:
    """Drop documents whose language the models reject, and fill in missing languages.

    The models learn from the documents that name their language.  Without any such document
    nothing can be judged, and all stay.
    """
    model = language_id.train(docs)
    if not model.languages:
        return docs
    shared = docs.sparkSession.sparkContext.broadcast(model)
    names = docs.columns

    def judge(piece: pa.RecordBatch) -> dict:
        found, _, rejected = shared.value.predict(piece.column("text").to_pylist())
        lang = [own or new for own, new in zip(piece.column("lang").to_pylist(), found)]
        keep = pa.array(~rejected)
        return {n: (pa.array(lang, pa.string()) if n == "lang" else piece.column(n)).filter(keep) for n in names}

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return map_slices(docs, "text", schema, lambda: judge)


def _with_row(docs: DataFrame) -> DataFrame:
    return docs.withColumn(_ROW, F.xxhash64("doc_id", "text"))


def keep_one_of_each_group(docs: DataFrame, words_per_shingle: int = 4, radius: int = 4) -> DataFrame:
    """Keep one document of each group of near duplicates; a hash decides which.

    Rows equal in id and text are copies too, and one of them stays.
    """
    rows = _with_row(docs)
    found = simhash.near_duplicates(rows, words_per_shingle, radius, id_col=_ROW).checkpoint()
    if found.groupBy("doc_id").count().where("count > 1").limit(1).count():
        rows = rows.dropDuplicates([_ROW])
    staying = found.where(F.col("doc_id") == F.col("component_id")).select(F.col("doc_id").alias(_ROW)).distinct()
    return rows.join(staying, _ROW, "left_semi").select(*docs.columns)


def repeat_to_mix(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), max_repeats: int = 3) -> DataFrame:
    """Each document as often as the mix of sources takes it, which may be never."""
    rows = _with_row(docs)
    taken = (mixing.mix_sources(rows, weights, max_repeats, id_col=_ROW)
             .groupBy(F.col("doc_id").alias(_ROW)).agg(F.max("copies").alias("_copies_in_mix"))
             .where(F.col("_copies_in_mix") > 0))
    repeated = F.explode(F.array_repeat(F.lit(0), F.col("_copies_in_mix")))
    return rows.join(taken, _ROW).select(*docs.columns, repeated.alias("_copy_in_mix")).select(*docs.columns)
