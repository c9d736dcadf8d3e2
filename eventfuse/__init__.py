"""eventfuse: login and activity events from two differently named JSON feeds, normalized
into one typed table with Spark and delivered as registry-framed Avro and CSV, plus the
security and activity reports that run on them.

Start with `eventfuse.jobs` (ready-to-run jobs over a data folder), or compose the
DataFrame transforms in `eventfuse.operators`, `eventfuse.plans` and `eventfuse.streaming`.
"""
