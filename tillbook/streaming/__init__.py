"""Tables that are updated incrementally by streaming or batch jobs.

Late data is always accepted, so streaming state cannot be bounded by a watermark. State is therefore
kept in the stored tables themselves, and each batch is applied idempotently.
"""
