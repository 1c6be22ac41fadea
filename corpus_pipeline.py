"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the output of the previous stage, and the corpus directory.
All stages except the last return the columns of the documents table and ignore any others.
Every stage accepts empty input, and texts are never truncated on read. The two deduplication
stages read their block size from the `spark.halfstar.blockBytes` config.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from halfstar.llm.blocks import get_block_bytes
from halfstar.llm.decontamination import find_benchmark_items, find_residual_matches
from halfstar.llm.jaccard_join import jaccard_components
from halfstar.llm.jobs import MIN_QUALITY, train_quality_model, build_sequence_layout
from halfstar.llm.quality import score_quality
from halfstar.llm.substring_dedup import remove_repeated_windows
from halfstar.llm.tables import DOCUMENT_COLUMNS, read_corpus_table
from halfstar.sources.scratch import materialize, materialize_with_metrics


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that the quality classifier scores below `MIN_QUALITY`.

    The classifier is trained on the labelled documents in `sf_dir` and scores each row on its text
    only, treating null as empty. If the labels do not include both classes, all rows are kept.
    """
    model = train_quality_model(read_corpus_table(spark, sf_dir, "documents"), sf_dir)
    if model.terms:
        docs = score_quality(docs, model, DOCUMENT_COLUMNS).filter(
            F.col("score") >= MIN_QUALITY
        )
    return docs.select(*DOCUMENT_COLUMNS)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of exact and near duplicates.

    Rows with no words or a null id are not clustered and are kept. Among rows with the same id and
    text, the first when ordered by the remaining columns is kept.
    """
    docs = docs.select(*DOCUMENT_COLUMNS)
    components = jaccard_components(docs, block_bytes=get_block_bytes(spark))
    duplicate_ids, metrics = materialize_with_metrics(
        components.groupBy(
            F.expr("doc_id AS listed_id"), F.expr("doc_id <=> component_id AS leads")
        )
        .count()
        .filter("NOT leads OR count > 1"),
        n_repeated="count_if(leads)",
    )
    join_condition = F.col("doc_id").eqNullSafe(F.col("listed_id"))
    unique_docs = docs.join(duplicate_ids, join_condition, "left_anti")
    if not metrics["n_repeated"]:
        return unique_docs
    dedup_window = Window.partitionBy("doc_id", "text").orderBy(
        "lang", "source", "n_chars"
    )
    return unique_docs.union(
        docs.join(duplicate_ids.filter("leads"), join_condition, "left_semi")
        .withColumn("repeat", F.row_number().over(dedup_window))
        .filter("repeat = 1")
        .drop("repeat")
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every passage of 35 or more words that occurs more than once, and update `n_chars`.

    Documents with all their words removed are dropped, which includes duplicate rows of that
    length. Rows with nothing removed are returned unchanged, including their nulls.
    """
    block_bytes = get_block_bytes(spark)
    deduped = remove_repeated_windows(
        docs, carry=DOCUMENT_COLUMNS, block_bytes=block_bytes
    )
    return (
        deduped.filter("n_removed = 0 OR n_removed < n_words")
        .withColumn("n_chars", F.expr("if(n_removed > 0, length(text), n_chars)"))
        .select(*DOCUMENT_COLUMNS)
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item from `sf_dir`, or a residual fragment of one.

    Passage deduplication can remove part of an item. A document is therefore also dropped if its
    original text contained an item and its current text still contains a shingle of that item.

    Rows with the same id are kept or dropped together, as are all rows with a null id. A null or
    empty text never matches.
    """
    items = read_corpus_table(spark, sf_dir, "benchmark")
    raw_matches = find_benchmark_items(
        read_corpus_table(spark, sf_dir, "documents"), items
    )
    matches = find_benchmark_items(docs, items), find_residual_matches(
        docs, items, raw_matches
    )
    full_match_ids, residual_ids = (
        df.selectExpr("doc_id AS leaked_id") for df in matches
    )
    leaked_ids = materialize(full_match_ids.union(residual_ids).distinct())
    join_condition = F.col("doc_id").eqNullSafe(F.col("leaked_id"))
    return docs.select(*DOCUMENT_COLUMNS).join(leaked_ids, join_condition, "left_anti")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into 4,096-token sequences, returning the `pack_documents` layout with ids.

    Rows are ordered by id (nulls first), then by text length. Duplicate rows are all packed, and a
    null or empty text yields only the end-of-document id. Only `doc_id` and `text` are read, so
    the names and null values of other columns have no effect.
    """
    return build_sequence_layout(docs, with_ids=True)


STAGES = [
    ("quality", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result to scratch storage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
