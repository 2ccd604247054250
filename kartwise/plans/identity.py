"""Finding customers registered more than once, through shared email or phone.

Customers and their contact tokens (normalised email, phone digits) form a bipartite graph; the
duplicate groups are its connected components. They are found by min-label propagation: each
token takes the smallest label of its customers, each customer the smallest label of its tokens,
until nothing changes. No pairs of customers are ever formed, so a token shared by very many
customers costs one row per customer, and each round's labels are written out to cut lineage.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kartwise.functions import trim_ws

# A phone needs at least this many digits to link customers ...
MIN_PHONE_DIGITS = 10
# ... and links nobody when more customers than this share it (a placeholder number).
MAX_PHONE_SHARERS = 5

Checkpoint = Callable[[DataFrame, int], DataFrame]


def contact_tokens(customers: DataFrame) -> DataFrame:
    """(customer_id, token) edges: lower-cased non-empty emails and usable phone digit strings."""
    email = F.lower(trim_ws("email"))
    emails = customers.select(
        "customer_id", F.concat(F.lit("e:"), email).alias("token")
    ).where(F.col("customer_id").isNotNull() & email.isNotNull() & (email != ""))
    digits = F.regexp_replace(F.col("phone"), "[^0-9]", "")
    phones = customers.select("customer_id", digits.alias("digits")).where(
        F.col("customer_id").isNotNull() & (F.length("digits") >= MIN_PHONE_DIGITS)
    )
    sharers = phones.groupBy("digits").agg(F.countDistinct("customer_id").alias("n"))
    usable = sharers.where(F.col("n") <= MAX_PHONE_SHARERS).select("digits")
    phone_tokens = phones.join(usable, "digits", "left_semi").select(
        "customer_id", F.concat(F.lit("p:"), F.col("digits")).alias("token")
    )
    return emails.unionByName(phone_tokens).distinct()


def connected_groups(edges: DataFrame, checkpoint: Checkpoint) -> DataFrame:
    """(customer_id, label) where label is the smallest customer_id of its component.

    Each round propagates the smallest label through every token, then lets every customer
    adopt its label's own label (pointer jumping), so a long chain of linked customers shrinks
    geometrically instead of by one link per round.
    """
    labels = edges.select("customer_id").distinct().withColumn("label", F.col("customer_id"))
    labels = checkpoint(labels, 0)
    for round_no in count(1):
        token_label = edges.join(labels, "customer_id").groupBy("token").agg(F.min("label").alias("tl"))
        proposed = edges.join(token_label, "token").groupBy("customer_id").agg(F.min("tl").alias("tl"))
        stepped = labels.join(proposed, "customer_id", "left").select(
            "customer_id", F.least(F.col("label"), F.coalesce(F.col("tl"), F.col("label"))).alias("label")
        )
        parents = stepped.select(F.col("customer_id").alias("label"), F.col("label").alias("parent_label"))
        new = stepped.join(parents, "label", "left").select(
            "customer_id", F.least(F.col("label"), F.coalesce(F.col("parent_label"), F.col("label"))).alias("label")
        )
        new = checkpoint(new, round_no)
        changed = new.alias("n").join(labels.alias("o"), "customer_id").where(
            F.col("n.label") != F.col("o.label")
        )
        labels = new
        if not changed.head(1):
            return labels


def duplicate_customer_groups(customers: DataFrame, checkpoint: Checkpoint) -> DataFrame:
    """Customers in a group of two or more: group_id (smallest id) and group_size.

    Emails and phones of a single customer link nobody, so they and customers without others take no part in the
    rounds. The edges are written once (``checkpoint`` round -1), since every round joins them twice.
    """
    tokens = contact_tokens(customers)
    shared = tokens.groupBy("token").count().where("count > 1")
    edges = checkpoint(tokens.join(shared, "token", "left_semi").select("customer_id", "token"), -1)
    labels = connected_groups(edges, checkpoint)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size")).where(F.col("group_size") >= 2)
    return labels.join(sizes, "label", "inner").select(
        "customer_id", F.col("label").alias("group_id"), F.col("group_size").cast("bigint")
    )
