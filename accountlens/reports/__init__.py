"""Read-only reports, grouped by subject.

Values are not rounded, and accounts with the same name are not merged. Only rankings are ordered,
as recorded in their ``rank`` column. Reports that use several tables pre-aggregate each one per
account before joining, which avoids double counting and hot keys.
"""
