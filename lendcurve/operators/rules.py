"""The six validation rules a ledger row must pass to be included in reports."""

from __future__ import annotations

from functools import cache
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import array_position, coalesce, col, lit, when

from lendcurve.functions.dates import timestamp_ntz_literal, months_on_book
from lendcurve.policy import DEFAULT_POLICY, Policy


class Rule(NamedTuple):
    """A validation check for parsed rows and the exclusion reason assigned when it fails."""

    name: str
    reason: str
    fails: Column


@cache
def validation_rules(policy: Policy = DEFAULT_POLICY) -> tuple[Rule, ...]:
    """Return the rules in priority order. Rules that compare dates pass if a date is null."""
    origination_date = col("origination_date")
    payment_date = col("payment_date")
    is_invalid_advance = coalesce(col("total_advance") <= 0, lit(True))
    rules = [
        Rule(
            "bad_origination_date",
            "Unparseable Origination_Date",
            origination_date.isNull(),
        ),
        Rule("bad_payment_date", "Unparseable Payment_Date", payment_date.isNull()),
        Rule(
            "sentinel_date",
            f"Sentinel / Epoch Payment_Date ({policy.sentinel_date.date()})",
            payment_date == timestamp_ntz_literal(policy.sentinel_date),
        ),
        Rule(
            "paid_before_origination",
            "Payment_Date before Origination_Date",
            payment_date < origination_date,
        ),
        Rule(
            "mob_over_limit",
            f"Months on Book > {policy.max_mob} — likely data entry error",
            months_on_book(origination_date, payment_date) > policy.max_mob,
        ),
        Rule(
            "bad_advance", "Missing or non-positive Total_Advance", is_invalid_advance
        ),
    ]
    return tuple(
        rule._replace(fails=coalesce(rule.fails, lit(False))) for rule in rules
    )


@cache
def exclusion_reason(policy: Policy = DEFAULT_POLICY) -> Column:
    """Return the reason for the first rule a row fails, or null if the row is valid."""
    return coalesce(
        *(when(rule.fails, rule.reason) for rule in validation_rules(policy))
    )


def rule_priority(policy: Policy = DEFAULT_POLICY) -> Column:
    """Return the 1-based priority of the rule matching a row's ``exclusion_reason``."""
    reasons = lit([rule.reason for rule in validation_rules(policy)])
    return array_position(reasons, col("exclusion_reason"))
