"""Predefined queries over a campaign archive. Each takes `(spark, data_dir)` and returns a DataFrame.

Addresses are returned as lowercase hex. Queries that wrap a job run it in a fresh warehouse under the session's
checkpoint directory and return its output. If a query has a SQL equivalent, it is stored next to the query as
`<query>.sql`; see `fwdlake.plans.statements`.
"""
