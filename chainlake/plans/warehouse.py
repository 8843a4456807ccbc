"""Wiring of the layers over one landing zone.

Each model is built once per :class:`Warehouse` and reused by every model that reads
it.  With a lakehouse, bronze and silver models are tables: the first reader of a
state of the landing zone writes them, every later one in any session reads them, and
no mart or check parses a document.  Without one, a model is a plan over the documents.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame

from chainlake.operators.ordered import DEFAULT_WIDTH
from chainlake.plans import gold, raw, silver, star
from chainlake.plans.lakehouse import Lakehouse
from chainlake.sources.landing import LandingZone

BRONZE = ("stg_blocks", "stg_transactions", "stg_transaction_receipts")
SILVER = ("fct_blocks", "fct_transactions", "dim_transaction_receipts", "fct_log_events", "dim_addresses", "dim_block_details")
GOLD = ("blocks_metrics", "daily_metrics", "address_activity", "contract_usage")
STAR = ("transaction_fact", "block_dim", "account_dim")


class Warehouse:
    def __init__(self, zone: LandingZone, width: int = DEFAULT_WIDTH, lake: Lakehouse | None = None):
        self.zone = zone
        self.width = width
        self.lake = lake

    @cached_property
    def tables(self) -> Lakehouse | None:
        """Where the tables of the zone's present state are; None keeps every model a plan."""
        return self.lake and self.lake.of(self.zone)

    def _model(self, schema: str, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        return self.tables.keep(schema, name, build) if self.tables else build()

    def publish(self, schema: str, name: str) -> DataFrame:
        """Write the model if need be, and read it by its name in the catalog.

        Bronze, silver and star models are tables; a mart is the view ``gold_<mart>`` over silver.
        """
        model = getattr(self, name)
        if schema != "gold":
            return self.tables.publish(schema, name)
        model.createOrReplaceTempView(f"gold_{name}")
        return model.sparkSession.table(f"gold_{name}")

    # current documents
    @cached_property
    def blocks(self) -> DataFrame:
        return silver.current_blocks(self.zone.block_docs)

    @cached_property
    def receipts(self) -> DataFrame:
        return silver.current_receipts(self.zone.receipt_docs)

    @cached_property
    def codes(self) -> DataFrame:
        return silver.current_codes(self.zone.code_docs)

    # bronze: tables hold every field, plans only what silver reads
    @cached_property
    def stg_blocks(self) -> DataFrame:
        return self._model("bronze", "stg_blocks", lambda: raw.stg_blocks(raw.full_blocks(self.zone) if self.tables else self.blocks))

    @cached_property
    def stg_transactions(self) -> DataFrame:
        return self._model("bronze", "stg_transactions", lambda: raw.stg_transactions(self.stg_blocks))

    @cached_property
    def stg_transaction_receipts(self) -> DataFrame:
        return self._model(
            "bronze", "stg_transaction_receipts",
            lambda: raw.stg_transaction_receipts(raw.full_receipts(self.zone) if self.tables else self.receipts),
        )

    # silver
    @cached_property
    def fct_blocks(self) -> DataFrame:
        return self._model("silver", "fct_blocks", lambda: silver.fct_blocks(self.stg_blocks))

    @cached_property
    def fct_transactions(self) -> DataFrame:
        return self._model(
            "silver", "fct_transactions", lambda: silver.fct_transactions(self.stg_transactions, self.stg_transaction_receipts)
        )

    @cached_property
    def tx_facts(self) -> DataFrame:
        """Transaction facts for readers without need of ``gas_used``: a plan over documents then reads no receipt."""
        return self.fct_transactions if self.tables else silver.transaction_facts(self.stg_transactions)

    @cached_property
    def dim_transaction_receipts(self) -> DataFrame:
        return self._model(
            "silver", "dim_transaction_receipts", lambda: silver.dim_transaction_receipts(self.stg_transaction_receipts)
        )

    @cached_property
    def fct_log_events(self) -> DataFrame:
        return self._model("silver", "fct_log_events", lambda: silver.fct_log_events(self.stg_transaction_receipts))

    @cached_property
    def dim_addresses(self) -> DataFrame:
        return self._model("silver", "dim_addresses", lambda: silver.dim_addresses(self.tx_facts, self.codes))

    @cached_property
    def dim_block_details(self) -> DataFrame:
        return self._model("silver", "dim_block_details", lambda: silver.dim_block_details(self.stg_blocks))

    # gold building blocks
    @cached_property
    def block_times(self) -> DataFrame:
        return gold.block_times(self.fct_blocks, self.width)

    @cached_property
    def daily_blocks(self) -> DataFrame:
        return gold.daily_blocks(self.block_times)

    @cached_property
    def daily_transactions(self) -> DataFrame:
        return gold.daily_transactions(self.fct_transactions)

    @cached_property
    def daily_new_contracts(self) -> DataFrame:
        return gold.daily_new_contracts(self.tx_facts, self.dim_transaction_receipts)

    @cached_property
    def block_transactions(self) -> DataFrame:
        return gold.block_transactions(self.fct_blocks, self.tx_facts, self.dim_addresses)

    @cached_property
    def contract_transactions(self) -> DataFrame:
        return gold.contract_transactions(self.tx_facts, self.dim_addresses)

    @cached_property
    def contract_interactions(self) -> DataFrame:
        return gold.contract_interactions(self.fct_transactions, self.dim_transaction_receipts, self.dim_addresses)

    @cached_property
    def signature_counts(self) -> DataFrame:
        return gold.signature_counts(self.tx_facts, self.fct_log_events)

    @cached_property
    def most_called_function(self) -> DataFrame:
        return gold.most_called_function(self.signature_counts)

    # marts
    @cached_property
    def blocks_metrics(self) -> DataFrame:
        return gold.blocks_metrics(self.fct_blocks, self.dim_block_details, self.block_transactions)

    @cached_property
    def daily_metrics(self) -> DataFrame:
        return gold.daily_metrics(self.daily_blocks, self.daily_transactions, self.daily_new_contracts)

    @cached_property
    def address_activity(self) -> DataFrame:
        return gold.address_activity(self.fct_transactions, self.dim_addresses)

    @cached_property
    def contract_usage(self) -> DataFrame:
        return gold.contract_usage(self.contract_interactions, self.most_called_function)

    # star schema
    @cached_property
    def transaction_fact(self) -> DataFrame:
        return self._model("star", "transaction_fact", lambda: star.transaction_fact(self.fct_transactions, self.dim_transaction_receipts))

    @cached_property
    def block_dim(self) -> DataFrame:
        return self._model("star", "block_dim", lambda: star.block_dim(self.fct_blocks, self.dim_block_details))

    @cached_property
    def account_dim(self) -> DataFrame:
        return self._model(
            "star", "account_dim",
            lambda: star.account_dim(self.dim_addresses, self.fct_blocks, self.fct_transactions, self.dim_transaction_receipts),
        )

    def models(self) -> dict[str, DataFrame]:
        """The models the declared checks read, by name."""
        return {
            "stg_transactions": self.stg_transactions,
            "fct_blocks": self.fct_blocks,
            "fct_transactions": self.fct_transactions,
            "dim_block_details": self.dim_block_details,
            "fct_log_events": self.fct_log_events,
            "dim_addresses": self.dim_addresses,
            "dim_transaction_receipts": self.dim_transaction_receipts,
            "blocks_metrics": self.blocks_metrics,
            "address_activity": self.address_activity,
            "contract_usage": self.contract_usage,
        }
