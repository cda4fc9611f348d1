"""A training corpus from landed documents: filtered, without copies, and tokenised.

Each stage reads what the stage before kept.  ``run`` writes every stage to the
shared folder, so a lost executor or a failed stage costs only that stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.llm.decontaminate import decontaminate
from marquee.llm.lines import drop_shared_lines
from marquee.llm.near_copies import near_copies
from marquee.llm.pieces import encode, read_model
from marquee.llm.quality import fit_on_tables, score
from marquee.plans.common import materialize
from marquee.sources.tables import load


#: Words of a test item in a row that are cut from any document: those of a window, and more.
LONGEST_SPAN = 12


def _with_text(docs: DataFrame, changed: DataFrame, touched: str) -> DataFrame:
    """``changed`` in the columns of ``docs``, without the ``touched`` documents of which nothing is left."""
    changed = changed.withColumn("n_chars", F.when(F.expr(touched), F.char_length("text")).otherwise(F.col("n_chars")).cast("long"))
    return changed.where(rf"not ({touched}) or text rlike '[^\\x20\\x09-\\x0D]'").select(*docs.columns)


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that their labelled neighbours call good.

    Null and empty texts are scored alike, as texts without any character, and stay or go together.
    """
    voters = fit_on_tables(load(spark, sf_dir, "documents"), load(spark, sf_dir, "labels"))
    return score(docs, voters, score_col="_score").where("_score >= 0.5").drop("_score")


def without_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that others share; those left empty go."""
    return _with_text(docs, drop_shared_lines(docs), "n_dropped > 0")


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near copies, and all without an id.

    Different texts that share an id are compared as documents of their own; of
    rows that repeat both id and text one is kept.
    """
    named = docs.where("doc_id is not null").withColumn("_text", F.xxhash64("text"))
    by_text = Window.partitionBy("doc_id").orderBy("_text")
    further = materialize(named.select("doc_id", "_text").distinct().withColumn("_n", F.row_number().over(by_text))
                          .where("_n > 1"), "further-texts")
    if further.isEmpty():
        named = named.withColumn("_id", F.col("doc_id"))
    else:  # in the order of the ids, with room for the texts of each
        named = named.join(further, ["doc_id", "_text"], "left").withColumn(
            "_id", F.expr("cast(doc_id * 1000000000000BD + coalesce(_n, 1) as decimal(38, 0))"))
    kept = near_copies(named, "_id").where("_id = component_id").select("_id")
    named = named.join(kept, "_id", "left_semi").dropDuplicates(["_id"])
    return named.select(*docs.columns).unionByName(docs.where("doc_id is null"))


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of test items.

    All are cut where they make up a twentieth of a document or more, and else those of over ``LONGEST_SPAN`` words.
    """
    return _with_text(docs, decontaminate(docs, load(spark, sf_dir, "benchmark"), longest_span=LONGEST_SPAN), "cut")


def tokenised(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with their piece ids, by the model in the folder that TOKENIZER_DIR names.

    An empty text has no pieces and a null text gets null.
    """
    return encode(docs, read_model())


STAGES = [
    ("quality classifier", good_documents),
    ("line dedup", without_shared_lines),
    ("near copies", without_near_copies),
    ("benchmark decontamination", without_benchmark_passages),
    ("pieces", tokenised),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the landed documents."""
    docs = load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
