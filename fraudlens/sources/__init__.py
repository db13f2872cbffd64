"""Readers for transaction tables and for files delivered to the scoring folder."""

from fraudlens.sources.transactions import load_transactions, nan_to_null, read_table, with_row_ids

__all__ = ["load_transactions", "nan_to_null", "read_table", "with_row_ids"]
