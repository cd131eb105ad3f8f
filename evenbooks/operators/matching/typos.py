"""Fuzzy matching of statement and ledger references within an edit distance of two.

Two strings are at most two edits apart only if deleting at most two characters from each makes them
equal (Bocek, Hunt and Stiller, "Fast Similarity Search in Large Dictionaries", 2007). Joining on these
deletion signatures pairs only similar strings, even when they all share a long prefix. The characters
to delete are at the first and last mismatch, so regardless of string length, only the few branch
positions where a string diverges from another need to be tried.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from evenbooks.functions.money import null_safe_difference
from evenbooks.operators.matching.nearest import nearest_on_each_side
from evenbooks.operators.skew import broadcast_if_small
from evenbooks.scratch import materialize

MAX_EDITS = 2


def find_similar_references(
    query_refs: DataFrame, gl_refs: DataFrame, max_edits: int = MAX_EDITS
) -> DataFrame:
    """Return all pairs of a query `reference` and a `gl_reference` at most `max_edits` (1 or 2) edits apart.

    Both inputs must be deduplicated and have the same columns: `reference` plus any exact-match join keys.
    """
    return _find_pairs_within_distance(
        *_with_branch_positions(query_refs, gl_refs), max_edits
    )


def find_closest_references(query_refs: DataFrame, gl_refs: DataFrame) -> DataFrame:
    """Like `find_similar_references`, but return only the closest matches for each query reference.

    A serial number can have thousands of others within two edits, so distance 1 is searched first,
    and distance 2 only for references that are still unmatched.
    """
    probes, index = _with_branch_positions(query_refs, gl_refs)
    one_edit = materialize(_find_pairs_within_distance(probes, index, 1))
    pairs = one_edit.unionByName(
        _find_pairs_within_distance(
            probes.join(one_edit, query_refs.columns, "left_anti"), index, 2
        )
    )
    # The number of strings within two edits of a reference is limited, which bounds the window partition size.
    rank = F.rank().over(
        Window.partitionBy(*query_refs.columns).orderBy("edit_distance")
    )
    return pairs.withColumn("rank", rank).filter(F.col("rank") == 1).drop("rank")


def bank_match_similar_reference(statement: DataFrame, ledger: DataFrame) -> DataFrame:
    """Suggest the best same-day ledger line with a similar reference for each unmatched statement line.

    Candidates are ranked by edit distance, then by absolute variance. The same ledger line may be
    suggested for several statement lines.
    """
    day_keys = ["account", "posting_date"]
    closest = find_closest_references(
        *[
            df.select(*day_keys, "reference").dropna().distinct()
            for df in (statement, ledger)
        ]
    )
    candidates = nearest_on_each_side(
        statement.join(broadcast_if_small(closest), [*day_keys, "reference"]),
        ledger.select(
            *day_keys,
            F.col("reference").alias("gl_reference"),
            "amount",
            "document_number",
        ).dropna(),
        ["gl_reference", *day_keys],
        "amount",
    )
    variance = null_safe_difference("amount", "nearest.amount")
    sort_key = F.struct(
        F.abs(variance),
        "gl_reference",
        "nearest.document_number",
        "nearest.amount",
        variance.alias("variance"),
    )
    return (
        candidates.groupBy(
            "line_id",
            *day_keys,
            F.col("reference").alias("statement_reference"),
            "edit_distance",
        )
        .agg(F.min(sort_key).alias("best"))
        .select(
            "line_id",
            *day_keys,
            "statement_reference",
            "best.gl_reference",
            "best.document_number",
            "edit_distance",
            "best.variance",
        )
    )


def _with_branch_positions(
    query_refs: DataFrame, gl_refs: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Add `from_start` and `from_end`: the positions where a reference first differs from another, from either end."""
    reference = F.col("reference")
    prefix_length = F.col("shared")
    all_refs = query_refs.withColumn("is_asked", F.lit(True)).unionByName(
        gl_refs.withColumn("is_asked", F.lit(False))
    )
    keys = query_refs.drop("reference").columns
    prefixes = (
        all_refs.select(
            "*",
            F.posexplode(F.array(reference, F.reverse(reference))).alias(
                "backwards", "read"
            ),
        )
        .withColumn("shared", F.explode(F.sequence(F.lit(0), F.length(reference))))
        .withColumn(
            "stem", F.xxhash64(*keys, "backwards", F.left("read", prefix_length))
        )
    )
    next_char_hash = F.xxhash64(F.substring("read", prefix_length + 1, 1))
    branch_flags = prefixes.groupBy("stem").agg(
        (F.min(next_char_hash) != F.max(next_char_hash)).alias("forks")
    )
    is_branch = F.isnotnull("forks")
    is_reversed = F.col("backwards") == 1
    positions = materialize(
        prefixes.join(broadcast_if_small(branch_flags.filter("forks")), "stem", "left")
        .filter(is_branch | (prefix_length == 0))
        .groupBy(*all_refs.columns)
        .agg(
            F.collect_list(F.when(is_branch & ~is_reversed, prefix_length + 1)).alias(
                "from_start"
            ),
            F.collect_list(
                F.when(is_branch & is_reversed, F.length(reference) - prefix_length)
            ).alias("from_end"),
        )
    )
    return positions.filter("is_asked").drop("is_asked"), positions.filter(
        "NOT is_asked"
    ).drop("is_asked")


def _find_pairs_within_distance(
    query_refs: DataFrame, gl_refs: DataFrame, max_edits: int
) -> DataFrame:
    return (
        _join_on_signature(query_refs, gl_refs, max_edits)
        .withColumn(
            "edit_distance", F.levenshtein("reference", "gl_reference", max_edits)
        )
        .filter(F.col("edit_distance") >= 0)
        .distinct()
    )


def _join_on_signature(
    query_refs: DataFrame, gl_refs: DataFrame, max_edits: int
) -> DataFrame:
    probes = _build_deletion_signatures(query_refs, max_edits)
    # Spark's size estimate ignores the fan-out of the index, so without the hint it might be broadcast.
    index = (
        _build_deletion_signatures(gl_refs, max_edits)
        .withColumnRenamed("reference", "gl_reference")
        .hint("merge")
    )
    return probes.join(index, probes.drop("reference").columns).drop("signature")


def _build_deletion_signatures(refs: DataFrame, max_deletions: int) -> DataFrame:
    """Return a `signature` hash for each variant of a reference with up to `max_deletions` characters deleted.

    Positions are 1-based, and position 0 means no deletion.
    """

    def delete_at(text: Column, position: Column) -> Column:
        return F.concat(F.left(text, position - 1), F.substr(text, position + 1))

    def hash_variants(first_pos: Column) -> Column:
        later_positions = F.filter(
            F.array_append("from_end", first_pos + 1), lambda pos: pos > first_pos
        )
        second_positions = (
            F.array_append(later_positions, 0)
            if max_deletions > 1
            else F.array(F.lit(0))
        )
        return F.transform(
            second_positions,
            lambda pos: F.xxhash64(
                delete_at(delete_at(F.col("reference"), pos), first_pos)
            ),
        )

    signatures = F.array_distinct(
        F.flatten(F.transform(F.array_append("from_start", 0), hash_variants))
    )
    return refs.select(
        F.explode(signatures).alias("signature"),
        *refs.drop("from_start", "from_end").columns,
    )
