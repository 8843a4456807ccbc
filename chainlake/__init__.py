"""chainlake: an EVM chain warehouse built on Spark.

The package lands JSON-RPC documents (blocks, receipts, account code), resolves the
landing log to current documents, models them as bronze text tables, typed silver
facts and dimensions, and gold marts per block, day, address-day and contract-day,
and checks every layer with declarative data-quality tests.  All of the work is
expressed with the DataFrame API so that Catalyst plans it and the cluster runs it.
"""

__version__ = "0.1.0"
