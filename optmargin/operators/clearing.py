"""What counterparties really pay when some of them can't meet their debts."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROUNDS = 6  # between two stored results
SETTLED = 1e-9  # change of any payment, relative to the debt, at which a result counts as final


def debts(bilateral: DataFrame) -> DataFrame:
    """Who owes whom how much, from the margins between each two counterparties; unknown amounts are left out."""
    gains = F.col("amount") >= 0
    return bilateral.where("amount is not null").select(
        F.when(gains, F.col("other_id")).otherwise(F.col("cpty_id")).alias("debtor"),
        F.when(gains, F.col("cpty_id")).otherwise(F.col("other_id")).alias("creditor"),
        F.abs("amount").alias("amount"),
    )


def clearing_payments(owing: DataFrame, funds_share: float, keep: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """The largest payments that all counterparties can make at once: ``cpty_id, owed, paid, received, defaults``.

    Each pays all it owes or, if that is less, its own funds (``funds_share`` of its
    debts) plus all it receives, shared among its creditors in proportion. Starting
    from full payment, every round lowers payments to what the last one left in
    hand, until they stay. ``keep`` stores a table and returns it as read back: a few
    rounds form one job, and a lost executor never takes the search back to its start.
    """
    if not 0 < funds_share <= 1:
        raise ValueError("funds_share must be above 0 and at most 1")
    sides = owing.select(F.inline(F.array(
        F.struct(F.col("debtor").alias("cpty_id"), F.col("amount").alias("owes")),
        F.struct(F.col("creditor").alias("cpty_id"), F.lit(0.0).alias("owes")),
    )))
    parties = keep(sides.groupBy("cpty_id").agg(F.sum("owes").alias("owed")), "parties")
    total = parties.select(F.col("cpty_id").alias("debtor"), "owed")
    claims = keep(
        owing.where("amount > 0").join(total, "debtor").select("debtor", F.col("creditor").alias("cpty_id"), (F.col("amount") / F.col("owed")).alias("share")),
        "claims",
    )

    def received(payments: DataFrame) -> DataFrame:
        paid = payments.select(F.col("cpty_id").alias("debtor"), "paid")
        income = claims.join(paid, "debtor").groupBy("cpty_id").agg(F.sum(F.col("paid") * F.col("share")).alias("received"))
        return parties.join(income, "cpty_id", "left").select("cpty_id", "owed", F.coalesce("received", F.lit(0.0)).alias("received"))

    payments = parties.withColumn("paid", F.col("owed"))
    while True:
        before = payments
        for _ in range(ROUNDS):
            able = F.least(F.col("owed"), F.col("owed") * funds_share + F.col("received"))
            payments = received(payments).select("cpty_id", "owed", able.alias("paid"))
        payments = keep(payments, "payments")
        moved = payments.join(before.select("cpty_id", F.col("paid").alias("_before")), "cpty_id").where("owed > 0")
        change = moved.agg(F.max(F.abs(F.col("_before") - F.col("paid")) / F.col("owed"))).first()[0]
        if (change or 0.0) <= SETTLED:
            break
    result = received(payments).join(payments.select("cpty_id", "paid"), "cpty_id")
    return result.select("cpty_id", "owed", "paid", "received", (F.col("paid") < F.col("owed") * (1 - 1e-9)).alias("defaults"))
