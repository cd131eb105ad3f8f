"""Document-level journal controls. A document is the set of lines sharing a normalized document number."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evenbooks.functions.hashing import multiset_hash
from evenbooks.functions.money import null_safe_difference, signed_amount, total, sum_if
from evenbooks.functions.text import fold
from evenbooks.operators.cleansing import validate_journal
from evenbooks.operators.graphs import connected_components
from evenbooks.operators.skew import broadcast_if_small
from evenbooks.scratch import materialize


def document_key() -> Column:
    return fold("document_number").alias("document_number")


def unbalanced_documents(raw_journal: DataFrame) -> DataFrame:
    """Return documents whose valid lines do not balance, with a count of quarantined lines as a possible cause."""
    is_valid = F.isnull("reason")
    debits = sum_if(is_valid, "amount_dr")
    credits = sum_if(is_valid, "amount_cr")
    return (
        validate_journal(raw_journal.dropna(subset="document_number"))
        .groupBy(document_key())
        .agg(
            F.min(F.when(is_valid, F.col("posting_date"))).alias("posting_date"),
            F.count_if(is_valid).alias("line_count"),
            debits.alias("total_dr"),
            credits.alias("total_cr"),
            null_safe_difference(debits, credits).alias("imbalance"),
            F.count("reason").alias("quarantined_lines"),
        )
        .filter(F.col("imbalance") != 0)
    )


def find_duplicate_documents(journal: DataFrame) -> DataFrame:
    """Return documents that have the same lines as another document, regardless of line order.

    Documents are compared by line count, total debits and two independent 64-bit fingerprints of
    their lines, so lines are never collected, however large the document. Among 10**11 documents the
    probability of any hash collision is below 10**-16.
    """
    hash_columns = [
        "posting_date",
        "amount_dr",
        "amount_cr",
        *map(fold, ("account", "reference_key_3", "transaction_code")),
    ]
    documents = materialize(
        journal.groupBy(document_key()).agg(
            multiset_hash(*hash_columns, seed=1).alias("first_print"),
            multiset_hash(*hash_columns, seed=2).alias("second_print"),
            F.count("*").alias("line_count"),
            total("amount_dr").alias("total_dr"),
        )
    )
    fingerprint_columns = documents.drop("document_number").columns
    duplicates = (
        documents.groupBy(*fingerprint_columns)
        .agg(
            F.min("document_number").alias("first_document"),
            F.count("*").alias("copies"),
        )
        .filter(F.col("copies") > 1)
    )
    return documents.join(broadcast_if_small(duplicates), fingerprint_columns).select(
        "document_number", "first_document", "copies", "line_count", "total_dr"
    )


def build_clearing_groups(journal: DataFrame) -> DataFrame:
    """Group documents that clear one another, directly or transitively, and net their cleared lines."""
    edges = materialize(
        journal.filter(F.rtrim("clearing_document") != "")
        .groupBy(
            fold("document_number").alias("source"),
            fold("clearing_document").alias("target"),
        )
        .agg(total(signed_amount()).alias("net"))
    )
    components = connected_components(edges)
    net_amounts = edges.groupBy(F.col("source").alias("node")).agg(
        total("net").alias("net")
    )
    groups = (
        components.join(net_amounts, "node", "left")
        .groupBy("component")
        .agg(
            F.min("node").alias("group_document"),
            F.count("*").alias("group_size"),
            total("net").alias("group_net"),
        )
    )
    return components.join(broadcast_if_small(groups), "component").select(
        F.col("node").alias("document_number"),
        "group_document",
        "group_size",
        "group_net",
        (F.col("group_net") == 0).alias("is_settled"),
    )
