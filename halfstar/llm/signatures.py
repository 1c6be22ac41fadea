"""Blocking keys for regions that pivots cannot split. Any two similar sets share at least one key.

Both signature schemes take the members from `halfstar.llm.regions`, identified by a `content` hash,
and return one row per member and `signature`.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.functions.measures import sql_columns
from halfstar.llm.voronoi import SLACK
from halfstar.operators.running import with_running_totals
from halfstar.operators.skew import attach
from halfstar.sources.scratch import materialize


def prefix_filter_shingles(threshold: Fraction) -> Column:
    """Return a prefix of the `shared` shingles long enough that similar sets have one in common."""
    min_overlap = (
        f"(n_shingles * {threshold.numerator} - 1) div {threshold.denominator} + 1"
    )
    return _unpack_shingle_hashes(
        f"substr(shared, 1, int(length(shared) - 8 * ({min_overlap})) + 8)"
    )


def rare_signatures(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Return each set's rarest shingles as its signatures.

    These split up long chains of loosely related texts, and the outliers around a large cluster of
    near-duplicates.
    """
    # If this is the first shingle two sets share, the shingles left in either bound their overlap.
    max_overlap = F.col("n_shared") - F.col("position")
    max_partner_size = max_overlap * (float(1 + 1 / threshold) + SLACK) - F.col(
        "n_shingles"
    )
    postings = (
        members.withColumn("n_shared", F.length("shared") / 8)
        .select(
            "*",
            F.posexplode(prefix_filter_shingles(threshold)).alias(
                "position", "signature"
            ),
        )
        .withColumn("largest_partner", max_partner_size)
        .drop("shared")
    )
    min_sizes = postings.groupBy("region", "signature").agg(
        F.min("n_shingles").alias("smallest")
    )
    return postings.join(min_sizes, ["region", "signature"]).filter(
        "largest_partner >= smallest"
    )


def part_signatures(
    members: DataFrame, threshold: Fraction, max_load: int
) -> DataFrame:
    """Split each region's shingles into parts and hash each set's shingles within each part.

    These signatures separate texts built from one template, where no shingle is rare. Shingles that
    occur in exactly the same sets form a group, e.g. those spanning one word. Two similar sets
    differ in so few shingles that they differ in fewer large groups than there are parts, so by the
    pigeonhole principle they match on at least one whole part.

    A region keeps a single part if splitting it would replicate its sets more than twice as often
    as tiling does.
    """
    postings = members.select(
        "region",
        "content",
        F.explode(_unpack_shingle_hashes("shared")).alias("shingle"),
    )
    postings = postings.withColumn("shingle", F.xxhash64("region", "shingle"))
    max_diff_ratio = 2 * (1 - threshold) / (1 + threshold)
    region_stats = members.groupBy("region", "load").agg(
        F.expr("count(*) AS n_sets"),
        F.expr(
            f"max(n_shingles) * {max_diff_ratio.numerator} div {max_diff_ratio.denominator} AS n_differing"
        ),
    )
    shingle_groups = (
        postings.groupBy("region", "shingle")
        .agg(*sql_columns("bit_xor(content) AS holders", "count(*) AS n_holders"))
        .groupBy("region", "holders", "n_holders")
        .agg(*sql_columns("min(shingle) AS shingle", "count(*) AS width"))
    )
    shingle_groups = materialize(
        attach(materialize(shingle_groups), region=materialize(region_stats))
        .withColumn("n_parted", F.expr("least(n_holders, n_sets - n_holders)"))
        .filter("n_parted > 0")
    )
    split_plans = materialize(
        shingle_groups.groupBy("region", "load", "n_differing")
        .agg(F.expr("floor(percentile(width, 0.5, n_parted)) AS least_width"))
        .withColumn("n_parts", F.expr("n_differing div least_width + 1"))
        .filter(f"n_parts <= 4 * load / {max_load}")
        .select("region", "least_width", "n_parts")
    )
    large_groups = attach(shingle_groups, "inner", region=split_plans).filter(
        "width >= least_width"
    )
    ranked_groups = with_running_totals(
        large_groups, ["n_parted", "shingle"], ["region"], turn=F.lit(1)
    )
    parts = materialize(ranked_groups.selectExpr("shingle", "turn % n_parts AS part"))
    by_part = attach(postings, "inner", shingle=parts).groupBy(
        "region", "content", "part"
    )
    return materialize(
        attach(members.drop("shared", "cells", "cell_loads"), region=split_plans)
        .withColumn("part", F.expr("explode(sequence(0L, nvl(n_parts, 1) - 1))"))
        .join(
            by_part.agg(F.bit_xor("shingle").alias("held")),
            ["region", "content", "part"],
            "left",
        )
        .withColumn("signature", F.xxhash64("part", "held"))
    )


def _unpack_shingle_hashes(packed: str) -> Column:
    """Hash each 8-byte chunk. Uses a regex because each slice would copy the whole value."""
    hex_chunks = f"regexp_extract_all(hex({packed}), '.{{16}}', 0)"
    return F.expr(f"transform({hex_chunks}, digits -> xxhash64(digits))")
