"""Jobs that run each corpus operator on a full table in a data directory and return a report."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.llm.additive import AdditiveModel
from halfstar.llm.blocks import get_block_bytes
from halfstar.llm.bloom import FILTER_BYTES
from halfstar.llm.collocations import rank_collocations
from halfstar.llm.decontamination import contamination_report, find_benchmark_items
from halfstar.llm.digests import id_list_digests
from halfstar.llm.frequent_phrases import frequent_phrases
from halfstar.llm.inner_product import top_inner_products
from halfstar.llm.jaccard_join import jaccard_components
from halfstar.llm.language import fit_language_model, identify_languages
from halfstar.llm.packing import pack_documents
from halfstar.llm.preferences import SIDES, format_preferences
from halfstar.llm.prefix_trie import PrefixTrie, build_prefix_trie
from halfstar.llm.quality import fit_quality, score_quality
from halfstar.llm.substring_dedup import remove_repeated_windows
from halfstar.llm.suffix_dedup import remove_repeated_bytes
from halfstar.llm.tables import in_fold, read_corpus_table
from halfstar.llm.tokens import get_tokenizer_path
from halfstar.llm.toxicity import fit_toxicity, score_toxicity
from halfstar.llm.warc import read_warc, resolve_revisits, write_warc
from halfstar.sources.store import OutputValidationError, get_job_folder

# The fold excluded from training for each classifier, as (fold, number of folds).
TOXICITY_HOLDOUT = (0, 5)
QUALITY_HOLDOUT = (2, 4)
LANGUAGE_HOLDOUT = (2, 4)

MIN_TOXICITY = 0.5
MIN_QUALITY = 0.7

CHAT_TOKENIZER = "byte_bpe_50k.json"
PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 2


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's 5-word shingle count and its group at a Jaccard threshold of 0.8."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return jaccard_components(docs, block_bytes=get_block_bytes(spark))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each document contains at least 80% of any benchmark item's shingles."""
    docs = read_corpus_table(spark, data_dir, "documents")
    items = read_corpus_table(spark, data_dir, "benchmark")
    return contamination_report(docs, find_benchmark_items(docs, items))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 inner products across all vectors for each id divisible by 100."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return top_inner_products(vectors.filter("vec_id % 100 = 0"), vectors)


def preference_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a prompt and two masked completions for each `chosen`/`rejected` conversation pair."""
    return build_chat_examples(
        *(read_corpus_table(spark, data_dir, side) for side in SIDES)
    )


def repeated_byte_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 100-byte substrings; report per-document removals and a digest of the rest."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return remove_repeated_bytes(docs, block_bytes=get_block_bytes(spark)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def repeated_window_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 35-word windows; report per-document removals and a digest of the rest."""
    text = F.coalesce("text", F.lit(""))
    normalized_text = F.trim(
        F.regexp_replace(text, r"[ \x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    docs = read_corpus_table(spark, data_dir, "documents")
    return remove_repeated_windows(docs, block_bytes=get_block_bytes(spark)).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being toxic, holding out 20% of the labels."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = in_fold(*TOXICITY_HOLDOUT)
    model = fit_toxicity(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    return _classify_scores(score_toxicity(docs, model), held_out, MIN_TOXICITY)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, holding out 25% of the labels."""
    docs = read_corpus_table(spark, data_dir, "documents")
    scores = score_quality(docs, train_quality_model(docs, data_dir))
    return _classify_scores(scores, in_fold(*QUALITY_HOLDOUT), MIN_QUALITY)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and count its spans, holding out 25% of the documents."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = in_fold(*LANGUAGE_HOLDOUT)
    return identify_languages(docs, fit_language_model(docs.filter(~held_out))).select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        "score",
        F.size("spans").alias("n_spans"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in packed 4,096-token training sequences."""
    return build_sequence_layout(read_corpus_table(spark, data_dir, "documents"))


def shared_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each distinct conversation prefix and the tokens saved by sharing its subtree."""
    return trie_report(
        build_prefix_trie(read_corpus_table(spark, data_dir, "conversations"))
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the pages as Zstandard WARC files, then read them back and return record metadata.

    Files are written to the new directory `<output_dir>/warc`. Raises `OutputValidationError` if
    any record is invalid.
    """
    warc_dir = get_job_folder(spark, output_dir, "warc")
    write_warc(read_corpus_table(spark, data_dir, "pages"), warc_dir)
    records = resolve_revisits(read_warc(spark, warc_dir).drop("payload"))
    if invalid := records.filter("error IS NOT NULL").first():
        raise OutputValidationError(
            f"{invalid.archive} at byte {invalid.offset}: {invalid.error}"
        )
    return records.selectExpr(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "original_id AS refers_to",
    )


def top_collocations(
    spark: SparkSession,
    data_dir: str,
    n: int = 2000,
    min_count: int = 100,
    filter_bytes: int = FILTER_BYTES,
) -> DataFrame:
    """Return each language's top `n` frequent phrases of two to five words by association score."""
    docs = read_corpus_table(spark, data_dir, "documents")
    phrases = frequent_phrases(docs, min_count, filter_bytes=filter_bytes)
    return rank_collocations(phrases.counts).filter(F.col("rank") <= n)


def trie_report(trie: PrefixTrie) -> DataFrame:
    """Return each node's statistics and a digest of the ids of the conversations ending there."""
    end_digests = id_list_digests(trie.ends, "node", "conv_id")
    return trie.nodes.join(end_digests, "node", "left").selectExpr(
        *("conv_id", "depth", "parent_conv_id", "n_convs", "n_children"),
        *("n_leaves", "saved_tokens", "nvl(sha256, sha2('', 256)) AS ends_sha256"),
    )


def build_chat_examples(chosen: DataFrame, rejected: DataFrame) -> DataFrame:
    """Format conversations as preference pairs using the default chat tokenizer."""
    return format_preferences(chosen, rejected, get_tokenizer_path(CHAT_TOKENIZER))


def train_quality_model(docs: DataFrame, data_dir: str) -> AdditiveModel:
    """Train the quality classifier on `docs` and the labels in `data_dir`, minus the holdout."""
    labels = read_corpus_table(docs.sparkSession, data_dir, "labels")
    return fit_quality(docs, labels.filter(~in_fold(*QUALITY_HOLDOUT)))


def build_sequence_layout(docs: DataFrame, with_ids: bool = False) -> DataFrame:
    """Pack documents into sequences using the default tokenizer and end-of-document token id."""
    path = get_tokenizer_path(PACKING_TOKENIZER)
    return pack_documents(docs, path, END_OF_DOCUMENT, with_ids=with_ids)


def _classify_scores(
    scores: DataFrame, held_out: Column, threshold: float
) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scores.select("doc_id", held_out.alias("held_out"), "score", predicted)
