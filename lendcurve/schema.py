"""Ledger column names and types."""

# The six required ledger columns, mapped to their CSV header names.
REQUIRED_HEADERS = {
    "asset_id": "Asset ID",
    "origination_date": "Origination Date",
    "total_advance": "Total Advance",
    "total_emi": "Total EMI",
    "payment_date": "Payment Date",
    "payment_amount": "Payment Amount",
}

DATE_COLUMNS = ("origination_date", "payment_date")
MONEY_COLUMNS = ("total_advance", "total_emi", "payment_amount")

# Business columns, excluding metadata on a row's position in a file, feed or change log.
LEDGER_FIELDS = (*REQUIRED_HEADERS, "remark")

# Reserved columns that are added during cleaning and must not appear in a raw ledger.
DERIVED_COLUMNS = ("copies", "exclusion_reason", "months_on_book", "cohort")

FEED_SCHEMA = (
    "feed_seq bigint, posted_at timestamp_ntz, asset_id bigint, origination_date string, "
    "total_advance string, total_emi string, payment_date string, payment_amount string, "
    "remark string"
)
