"""Streaming jobs that incrementally update tables as new files arrive.

Late data is never dropped. Most jobs persist their history in tables, and each micro-batch writes
only the rows it changes. Stateful jobs either drive the watermark from their own logical clock (see
``timeline``) or recover the rows that the watermark would drop. Each job stores its checkpoint in
its target directory, so restarting with the same target resumes without losing or duplicating rows.
"""
