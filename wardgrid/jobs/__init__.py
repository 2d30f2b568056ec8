"""Jobs that run the analyses and write their results to a store.

Every job is safe to rerun after an interruption at any point. When called without a store, a job
writes to a new scratch store, so it can be tried out without affecting existing data.
"""
