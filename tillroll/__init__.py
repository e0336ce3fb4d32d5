"""tillroll: a Spark-native load of delivered retail sales files.

The package turns raw, dirty sales files into validated sales rows, routes them to one
append-only table per configured brand, keeps a deduplicated customer table, reports row
counts, audits each load and analyses the brand tables. Every job is expressed with the
DataFrame API so Catalyst plans it and the work is spread over the cluster.

Subpackages:

- ``functions``: column expressions (cleaning rules, date parsing, file-name patterns).
- ``sources``: readers for the feed, the country code text and the stored tables.
- ``operators``: DataFrame to DataFrame steps and analyses.
- ``plans``: whole jobs that read and write the warehouse (batch, incremental, retry).
- ``streaming``: Structured Streaming loads and monitors.
"""

from tillroll.schemas import RunContext

__all__ = ["RunContext"]
