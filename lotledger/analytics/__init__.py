"""Lot analytics beyond the report pages: spending, competition, audit checks and networks."""
