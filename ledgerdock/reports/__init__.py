"""Ledger reporting: the three standard reports, text rendering and custom SQL reports."""
