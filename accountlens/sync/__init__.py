"""Data preparation for syncing cases with a CRM and a ticket tracker.

These jobs write outbox tables and merge receipts. A separate sender calls the external services.
"""
