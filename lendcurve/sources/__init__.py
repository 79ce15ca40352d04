"""Ledger readers and result writers."""
