"""Pipeline stages from raw ledger to portfolio summary, exposed as lazy DataFrames."""

from __future__ import annotations

from functools import cached_property
from typing import Self

from pyspark.sql import DataFrame

from lendcurve.operators import cleaning, curves, loans, reports
from lendcurve.operators.frames import union_all
from lendcurve.operators.joins import build_hot_key_predicate
from lendcurve.policy import DEFAULT_POLICY, Policy
from lendcurve.schema import DATE_COLUMNS
from lendcurve.sources.scratch import checkpoint_rows


class LoanBook:
    """Lazy analysis of one ledger. Accessing an attribute builds a plan without running a job.

    Each attribute uses the cheapest plan for its own result. Use `SharedLoanBook` when cleaned
    rows are needed together with cohort results or quarantined rows.

    Args:
        ledger: Raw rows with the six required columns and a unique ``row_seq``. Extra columns
            pass through and are included in the deduplication key.
        policy: Validation limits and recovery thresholds.

    Raises:
        LedgerSchemaError: If a required column is missing.
    """

    def __init__(self, ledger: DataFrame, policy: Policy = DEFAULT_POLICY) -> None:
        self.raw = cleaning.require_ledger_columns(cleaning.normalize_headers(ledger))
        self.policy = policy

    def gather_loans(self) -> Self:
        """Eagerly detect hot loan keys and partition the remaining `distinct` rows by loan.

        Attributes first accessed afterwards have the same rows but are much cheaper to aggregate by
        loan. The ledger is parsed once but scanned several times, so this suits columnar files.
        """
        parts = cleaning.parse_by_loan(
            self.raw, build_hot_key_predicate(self.raw, "asset_id"), self.policy
        )
        self.distinct = union_all(map(cleaning.drop_copies, parts))
        return self

    def compute_curves(self) -> Self:
        """Eagerly compute and checkpoint the cohort totals and vintage curves.

        Cohort-level attributes first accessed afterwards do not rescan the ledger, so this is
        worthwhile whenever more than one of them is needed.
        """
        self._totals = checkpoint_rows(self._totals)
        self.curves = checkpoint_rows(
            curves.vintage_curves(*curves.split_totals(self._totals))
        )
        return self

    @cached_property
    def typed(self) -> DataFrame:
        """All rows, with amounts and dates parsed."""
        return cleaning.parse_ledger(self.raw, self.policy)

    @cached_property
    def typed_terms(self) -> DataFrame:
        """Like `typed`, but reads only the columns needed for validation and loan terms."""
        projected = self.raw.select(
            "row_seq", "asset_id", *DATE_COLUMNS, "total_advance"
        )
        return cleaning.parse_ledger(projected, self.policy)

    @cached_property
    def distinct(self) -> DataFrame:
        """Deduplicated rows: the first occurrence of each, with its occurrence count."""
        return cleaning.drop_copies(self.typed)

    @cached_property
    def validated(self) -> DataFrame:
        """Deduplicated rows with their exclusion reason, if any."""
        return cleaning.validate(self.distinct, self.policy)

    @cached_property
    def excluded(self) -> DataFrame:
        """Quarantined rows. Duplicates fail the same rules, so only invalid rows are shuffled."""
        deduplicated = cleaning.drop_copies(
            cleaning.filter_invalid_rows(self.typed, self.policy)
        )
        return cleaning.filter_rejected_rows(
            cleaning.validate(deduplicated, self.policy)
        )

    @cached_property
    def cleaned(self) -> DataFrame:
        """Valid rows with cohort and months on book."""
        return cleaning.cleaned_rows(self.validated)

    @cached_property
    def payments(self) -> DataFrame:
        """Cleaned positive payments, filtered before deduplication to reduce the shuffle."""
        valid_payments = cleaning.filter_valid_payments(self.typed, self.policy)
        deduplicated = cleaning.drop_copies(valid_payments).drop("copies")
        return cleaning.with_cohort(cleaning.with_months_on_book(deduplicated))

    @cached_property
    def terms(self) -> DataFrame:
        """Each loan's first valid row. Duplicates are never first, so no dedup shuffle is needed."""
        validated = cleaning.validate(self.typed_terms, self.policy)
        return loans.loan_terms(cleaning.accepted_rows(validated))

    @cached_property
    def loans(self) -> DataFrame:
        """One row per loan with its terms, cohort, collections and MOIC."""
        return loans.loan_totals(self.cleaned)

    @cached_property
    def _totals(self) -> DataFrame:
        entries = curves.curve_entries(cleaning.validate(self.typed, self.policy))
        return curves.cohort_totals(cleaning.drop_copies(entries))

    @cached_property
    def cohorts(self) -> DataFrame:
        """Loan count and total advance per cohort."""
        return curves.split_totals(self._totals).cohorts

    @cached_property
    def collections(self) -> DataFrame:
        """Collections by cohort and month on book."""
        return curves.split_totals(self._totals).collections

    @cached_property
    def curves(self) -> DataFrame:
        """Gap-filled vintage curves."""
        return curves.vintage_curves(self.collections, self.cohorts)

    @cached_property
    def measures(self) -> DataFrame:
        """KPIs, latest point and threshold crossings for each curve."""
        return reports.curve_measures(self.curves, self.policy)

    @cached_property
    def standings(self) -> DataFrame:
        """All cohorts with loans, joined to their curve metrics."""
        return reports.cohort_standings(self.cohorts, self.measures)

    @cached_property
    def summary(self) -> DataFrame:
        """KPIs for each cohort with loans."""
        return self.standings.select(*reports.SUMMARY_COLUMNS)

    @cached_property
    def ranked(self) -> DataFrame:
        """Cohort metrics with portfolio shares, recovery status, seasoning and rank."""
        return reports.ranked_cohorts(self.standings, self.policy)

    @cached_property
    def insights(self) -> DataFrame:
        """Executive report of the ranked cohorts."""
        return reports.executive_insights(self.ranked)

    @cached_property
    def figures(self) -> DataFrame:
        """One row of unrounded portfolio metrics."""
        return reports.portfolio_figures(self.ranked, self.policy)

    @cached_property
    def portfolio(self) -> DataFrame:
        """The six headline metrics with labels and units."""
        return reports.portfolio_summary(self.figures, self.policy)


class SharedLoanBook(LoanBook):
    """A `LoanBook` that derives all results from ``validated`` to reuse its scan or cache."""

    @classmethod
    def of_validated(
        cls, validated: DataFrame, policy: Policy = DEFAULT_POLICY
    ) -> Self:
        """Create a loan book from rows that are already parsed, deduplicated and validated."""
        book = cls(validated.drop("copies", "exclusion_reason"), policy)
        book.validated = validated
        return book

    @cached_property
    def excluded(self) -> DataFrame:
        return cleaning.filter_rejected_rows(self.validated)

    @cached_property
    def payments(self) -> DataFrame:
        return cleaning.positive_payments(self.cleaned)

    @cached_property
    def terms(self) -> DataFrame:
        return loans.loan_terms(self.cleaned)

    @cached_property
    def _totals(self) -> DataFrame:
        return curves.cohort_totals(curves.curve_entries(self.validated))
