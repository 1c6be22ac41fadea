"""Collocation scoring: rank frequent phrases by their observed-to-expected frequency ratio."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.operators.running import with_running_totals
from halfstar.operators.skew import attach
from halfstar.sources.scratch import materialize

# The product of two counts can overflow 64 bits, so scores are computed with 38-digit decimals.
SCORE_EXPR = "(1000 * cast(a AS decimal(19)) * n) div (cast(l AS decimal(19)) * r)"


def rank_collocations(counts: DataFrame, subsumption_percent: int = 100) -> DataFrame:
    """Score and rank the phrases of two or more words in the `counts` of `frequent_phrases`.

    A phrase that occurs `a` times among the `n` words of its language is split at each word
    boundary into two parts, which occur `l` and `r` times. Its `score` is the minimum of
    floor(1000 a n / (l r)) over all splits, with ties going to the first split. A phrase is dropped
    if a longer frequent phrase contains it and has at least `subsumption_percent` of its count.

    Returns `lang`, `rank` (1-based, per language), `phrase`, `a`, `l`, `r`, `n` and `score`. Score
    ties are broken by descending count, then by phrase in byte order. Other columns are ignored.
    The result is empty if there are no phrases.
    """
    lookup = counts.select(_key(F.col("phrase")), "count")
    phrases = counts.filter("n_words > 1").selectExpr(
        "lang", "phrase", "n_words", "count AS a", "split(phrase, ' ') AS words"
    )
    splits = (
        phrases.join(
            _find_subsumed_phrases(phrases, lookup, subsumption_percent),
            ["lang", "phrase"],
            "left_anti",
        )
        .withColumn("cut", F.expr("explode(sequence(1, n_words - 1))"))
        .select(
            *("lang", "phrase", "a", "cut"),
            _key(_part("1", "cut")).alias("head"),
            _key(_part("cut + 1", "n_words")).alias("rest"),
        )
    )
    word_totals = materialize(
        counts.filter("n_words = 0").selectExpr("lang", "count AS n")
    )
    scored = materialize(
        attach(
            splits,
            head=lookup.toDF("head", "l"),
            rest=lookup.toDF("rest", "r"),
            lang=word_totals,
        )
        .groupBy("lang", "phrase", "a", "n")
        .agg(F.expr(f"min(struct({SCORE_EXPR} AS score, cut, l, r)) AS weakest"))
        .select("lang", "phrase", "a", "n", "weakest.*")
    )
    sort_order = [F.desc("score"), F.desc("a"), "phrase"]
    ranked = with_running_totals(scored, sort_order, ["lang"], rank=F.lit(1))
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def _find_subsumed_phrases(
    phrases: DataFrame, lookup: DataFrame, percent: int
) -> DataFrame:
    """Return `lang` and `phrase` where a containing phrase has at least `percent` of the count."""
    subphrases = (
        phrases.withColumn("start", F.expr("explode(sequence(1, n_words - 1))"))
        .withColumn("size", F.expr("explode(sequence(2, n_words - start + 1))"))
        .filter("size < n_words")
        .groupBy("lang", _part("start", "size").alias("phrase"))
        .agg(F.max("a").cast("decimal(19)").alias("longer"))
        .withColumn("key", _key(F.col("phrase")))
        .join(lookup.toDF("key", "a"), "key")
    )
    subsumed = subphrases.filter(
        f"100 * longer >= {int(percent)} * cast(a AS decimal(19))"
    )
    return subsumed.select("lang", "phrase")


def _part(start: str, size: str) -> Column:
    return F.expr(f"array_join(slice(words, {start}, {size}), ' ')")


def _key(phrase: Column) -> Column:
    """Build a join key from a phrase and its language. Phrases never contain a newline."""
    return F.concat(phrase, F.lit("\n"), "lang")
