"""Borrower ids that may be the same person."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arrears.operators.components import linked_groups

MONEY = "decimal(28,2)"
PHONE_DIGITS = 10


def phone_key(phone: str) -> Column:
    """The last ten digits of a phone number, without country code or signs; null with fewer."""
    digits = F.regexp_replace(phone, "[^0-9]", "")
    return F.when(F.length(digits) >= PHONE_DIGITS, F.right(digits, F.lit(PHONE_DIGITS)))


def email_key(email: str) -> Column:
    """An email address without outer white space, in lower case; null if empty."""
    return F.nullif(F.lower(F.btrim(email, F.lit(" \t\n\r\f\v"))), F.lit(""))


def linked_borrowers(borrowers: DataFrame, accounts: DataFrame) -> DataFrame:
    """Each borrower id with its group of ids linked by shared phones or emails, and the group's
    accounts and outstanding amount.

    Any snapshot of a borrower counts, and links carry over. An account counts once per group, with
    its largest outstanding amount. The groups are candidates for review; nothing is merged.
    """
    ids = borrowers.select("borrower_id").filter("borrower_id IS NOT NULL").distinct()
    contacts = F.array(F.concat(F.lit("phone:"), phone_key("phone")), F.concat(F.lit("email:"), email_key("email")))
    groups = linked_groups(borrowers.select("borrower_id", F.explode(contacts).alias("contact")), "borrower_id", "contact")
    placed = (ids.join(groups.withColumnRenamed("record", "borrower_id"), "borrower_id", "left")
                 .select("borrower_id", F.coalesce("group", "borrower_id").alias("group_id")))
    sizes = placed.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    largest = accounts.groupBy("account_id").agg(F.max("outstanding_amount").alias("outstanding"))
    owed = (accounts.select("account_id", "borrower_id").join(placed, "borrower_id").select("group_id", "account_id").distinct()
                    .filter("account_id IS NOT NULL").join(largest, "account_id").groupBy("group_id")
                    .agg(F.count(F.lit(1)).alias("accounts"), F.sum("outstanding").cast(MONEY).alias("outstanding")))
    return (placed.join(sizes, "group_id").join(owed, "group_id", "left")
                  .select("borrower_id", "group_id", "group_size", F.coalesce("accounts", F.lit(0)).cast("long").alias("group_accounts"),
                          F.coalesce("outstanding", F.lit(0)).cast(MONEY).alias("group_outstanding")))
