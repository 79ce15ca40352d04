"""Internal rate of return (IRR) for a single disbursement followed by cash inflows."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    collect_list,
    exp,
    lit,
    log,
    raise_error,
    sequence,
    struct,
    when,
)

from lendcurve.functions.money import sum_or_zero

MIN_FACTOR = 0.1
MAX_FACTOR = 10.0

_MAX_STEPS = 50
# Newton's method converges quadratically, so iterating past a step this small gains no precision.
_STEP_TOLERANCE = 1e-9


def return_factor(advance: Column, periods: Column, amount: Column) -> Column:
    """Aggregate a group's cash flows into a return factor: one plus the IRR per period.

    Each row is an ``amount`` received ``periods`` after disbursement. Amounts received at or before
    disbursement are netted against ``advance``, which must be constant within the group. Rows are
    collected into an array, so pre-aggregate them by day or month. The result is null unless
    exactly one solution lies between `MIN_FACTOR` and `MAX_FACTOR`.

    The log of the present value is convex and decreasing in the log of the factor, so Newton's
    method converges from any initial guess, usually in five iterations.
    """
    period = when((periods > 0) & (amount > 0), periods.cast("double"))
    cash_flow = struct(period.alias("delay"), amount.cast("double").alias("amount"))
    cash_flows = collect_list(when(period.isNotNull(), cash_flow))
    net_outlay = (advance - sum_or_zero(when(periods <= 0, amount))).cast("double")

    def refine_rate(rate: Column) -> Column:
        # Discount to the most heavily weighted period so that exponents stay <= 0 (no overflow).
        base_period = when(rate < 0, F.max(period)).otherwise(F.min(period))

        def add_present_value(acc: Column, flow: Column) -> Column:
            pv = flow["amount"] * exp(rate * (base_period - flow["delay"]))
            return _record(
                value=acc["value"] + pv, timed=acc["timed"] + pv * flow["delay"]
            )

        def newton_step(acc: Column) -> Column:
            duration = acc["timed"] / acc["value"]
            return (
                rate + (log(acc["value"] / net_outlay) - rate * base_period) / duration
            )

        return aggregate(
            cash_flows, _record(value=0.0, timed=0.0), add_present_value, newton_step
        )

    def has_converged(state: Column) -> Column:
        return F.abs(state["rate"] - state["before"]) < _STEP_TOLERANCE

    def iterate(state: Column, _: Column) -> Column:
        next_state = _record(rate=refine_rate(state["rate"]), before=state["rate"])
        return when(has_converged(state), state).otherwise(next_state)

    def finalize_factor(state: Column) -> Column:
        in_range = state["rate"].between(math.log(MIN_FACTOR), math.log(MAX_FACTOR))
        error = raise_error(f"a rate of return did not converge in {_MAX_STEPS} steps")
        return when(~has_converged(state), error).when(in_range, exp(state["rate"]))

    steps = sequence(lit(1), lit(_MAX_STEPS))
    factor = aggregate(
        steps, _record(rate=0.0, before=math.inf), iterate, finalize_factor
    )
    return when((net_outlay > 0) & F.min(period).isNotNull(), factor)


def _record(**fields: Column | float) -> Column:
    return struct(*(lit(value).alias(name) for name, value in fields.items()))
