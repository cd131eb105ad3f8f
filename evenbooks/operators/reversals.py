"""Link reversal documents to the original documents referenced in their journal entry text."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evenbooks.functions.logic import first_matching_label
from evenbooks.functions.money import signed_amount, total
from evenbooks.functions.text import fold
from evenbooks.operators.cleansing import is_reversal_document
from evenbooks.operators.documents import document_key
from evenbooks.operators.graphs import find_roots
from evenbooks.operators.skew import broadcast_if_small
from evenbooks.scratch import materialize
from evenbooks.settings import Settings

REVERSAL_REFERENCE_PATTERN = r"(?i)reversal of ([0-9]+)"


def extract_reversal_references(journal: DataFrame, settings: Settings) -> DataFrame:
    """Return each reversal document that references an original, with the minimum document number it references."""
    return (
        journal.filter(
            is_reversal_document(settings)
            & F.col("je_text").rlike(REVERSAL_REFERENCE_PATTERN)
        )
        .groupBy(document_key())
        .agg(
            F.min(F.regexp_extract("je_text", REVERSAL_REFERENCE_PATTERN, 1)).alias(
                "original_document"
            )
        )
    )


def link_reversals(journal: DataFrame, settings: Settings) -> DataFrame:
    """Classify each reversal reference as 'SELF', 'NOT FOUND', 'FULL' (every account nets to zero) or 'PARTIAL'.

    A reversal is full if it exactly offsets the original on every account where it has a net movement,
    and the original has no net movement on other accounts. Checking from the reversal's side avoids
    join fan-out on the lines of an original that many documents reference.
    """
    links = materialize(extract_reversal_references(journal, settings))
    linked_documents = links.select(
        F.explode(F.array(*links.columns)).alias("document_number")
    ).distinct()
    # Aggregate first to limit skew from very large documents. Catalyst pushes the join down if it is a broadcast.
    net_amounts = materialize(
        journal.select(
            document_key(),
            fold("account").alias("account"),
            signed_amount().alias("amount"),
        )
        .groupBy("document_number", "account")
        .agg(total("amount").alias("net"))
        .join(broadcast_if_small(linked_documents), "document_number", "left_semi")
    )
    original_amounts = net_amounts.withColumnsRenamed(
        {"document_number": "original_document", "net": "original_net"}
    )

    has_net_movement = F.col("net") != 0
    reversals = (
        net_amounts.join(links, "document_number")
        .join(original_amounts, ["original_document", "account"], "left")
        .groupBy(*links.columns)
        .agg(
            F.count_if(has_net_movement).alias("moved"),
            F.count_if(
                has_net_movement & (F.col("net") == -F.col("original_net"))
            ).alias("undone"),
        )
    )
    originals = (
        original_amounts.unionByName(links, allowMissingColumns=True)
        .groupBy("original_document")
        .agg(
            (F.count("original_net") > 0).alias("exists"),
            F.count_if(F.col("original_net") != 0).alias("to_undo"),
            F.count("document_number").alias("times_cited"),
        )
        .filter(F.col("times_cited") > 0)
    )
    status_conditions = {
        "SELF": F.col("original_document") == F.col("document_number"),
        "NOT FOUND": ~F.col("exists"),
        "FULL": (F.col("undone") == F.col("moved"))
        & (F.col("undone") == F.col("to_undo")),
    }
    return reversals.join(broadcast_if_small(originals), "original_document").select(
        *links.columns,
        first_matching_label(status_conditions, otherwise="PARTIAL").alias("status"),
        "times_cited"
    )


def trace_reversal_chains(journal: DataFrame, settings: Settings) -> DataFrame:
    """Trace each reversal to its root document. An odd depth reverses the root and an even depth restores it."""
    links = materialize(
        extract_reversal_references(journal, settings).toDF("node", "parent")
    )
    documents = journal.select(fold("document_number").alias("parent")).distinct()
    existing_parents = documents.join(
        broadcast_if_small(links.select("parent").distinct()), "parent", "left_semi"
    )
    paths = find_roots(
        links.join(
            broadcast_if_small(existing_parents.withColumn("exists", F.lit(True))),
            "parent",
            "left",
        )
    )
    depth = F.col("depth")
    return paths.select(
        F.col("node").alias("document_number"),
        F.col("root").alias("root_document"),
        depth.cast("int").alias("depth"),
        first_matching_label(
            {"LOOP": depth.isNull(), "ROOTED": F.col("exists")}, otherwise="DANGLING"
        ).alias("outcome"),
        first_matching_label(
            {"REVERSES": depth % 2 == 1, "RESTORES": depth % 2 == 0}
        ).alias("effect"),
    )
