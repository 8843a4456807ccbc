"""The landing zone: three document tables, the reply log of a fetch run and requests.

Every document table has ``object_key``, ``landed_at`` and ``body`` (JSON text).  A
later landing of a key replaces the earlier one, as in an object store, so most jobs
start from the *current* document of each key.  Resolving it is one shuffle on
``object_key``; callers pass the columns they need so that JSON is parsed and pruned
before that shuffle and the raw bodies never cross the network.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chainlake.functions import schemas as S
from chainlake.functions.quantities import is_quantity
from chainlake.session import path_exists, shared_dir


# Column types of the landing tables, so a read needs no schema inference.
TABLE_SCHEMAS = {
    "block_docs": "object_key string, landed_at timestamp, body string",
    "receipt_docs": "object_key string, landed_at timestamp, body string",
    "code_docs": "object_key string, landed_at timestamp, body string",
    "rpc_replies": (
        "call_id bigint, request_id bigint, method string, params string, requested_at timestamp, "
        "http_status int, body string"
    ),
    "head_block_docs": "object_key string, landed_at timestamp, body string",
    "event_signatures": "signature_id bigint, topic string, signature string, submitted_at timestamp",
    "backfill_requests": (
        "request_id bigint, start_block bigint, end_block bigint, requested_at timestamp, loader string"
    ),
}


# Keys with several landings that may be sent to every task, eight bytes each.
REPEATED_KEYS = 2_000_000

DOCUMENT_TABLES = ("block_docs", "receipt_docs", "code_docs")


def _files_state(spark: SparkSession, folders: list[str]) -> str:
    """A short name that changes with the names, sizes and times of the files in some folders."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load([f for f in folders if path_exists(spark, f)])
    mark = files.agg(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("path", "modificationTime", "length")).alias("x")).first()
    return f"{mark.n}-{(mark.x or 0) % (1 << 64):016x}"


class LandingZone:
    """The raw tables of one landing zone.

    Built from DataFrames, or with :meth:`open` from a folder of Parquet tables, in
    which case each table is read the first time a job uses it.
    """

    def __init__(self, block_docs: DataFrame | None = None, receipt_docs: DataFrame | None = None,
                 code_docs: DataFrame | None = None, rpc_replies: DataFrame | None = None,
                 backfill_requests: DataFrame | None = None, loader=None, state=None):
        self._tables = {
            name: df
            for name, df in (
                ("block_docs", block_docs), ("receipt_docs", receipt_docs), ("code_docs", code_docs),
                ("rpc_replies", rpc_replies), ("backfill_requests", backfill_requests),
            )
            if df is not None
        }
        self._loader = loader
        self._state = state or (lambda: uuid.uuid4().hex)

    @classmethod
    def open(cls, spark: SparkSession, root: str) -> "LandingZone":
        root = root.rstrip("/")

        def read(name: str) -> DataFrame | None:
            path = f"{root}/{name}.parquet"
            return spark.read.schema(TABLE_SCHEMAS[name]).parquet(path) if path_exists(spark, path) else None

        return cls(loader=read, state=lambda: _files_state(spark, [f"{root}/{name}.parquet" for name in DOCUMENT_TABLES]))

    def with_landed(self, spark: SparkSession, folder: str) -> "LandingZone":
        """This zone with the documents that loads have landed in ``folder`` as it is now."""
        tables = {name: f"{folder.rstrip('/')}/{name}" for name in DOCUMENT_TABLES}
        landed = {name: path for name, path in tables.items() if path_exists(spark, path)}
        if not landed:
            return self

        def read(name: str) -> DataFrame | None:
            own = self.table(name)
            return own.unionByName(spark.read.schema(TABLE_SCHEMAS[name]).parquet(landed[name])) if name in landed else own

        return LandingZone(loader=read, state=lambda: f"{self.state}-{_files_state(spark, list(landed.values()))}")

    @cached_property
    def state(self) -> str:
        """A name for the documents landed so far; it changes when files come or go, and is the same in every session.

        A zone made of DataFrames has a new name each time it is built.
        """
        return self._state()

    def table(self, name: str) -> DataFrame | None:
        if name not in self._tables and self._loader is not None:
            self._tables[name] = self._loader(name)
        return self._tables.get(name)

    @property
    def block_docs(self) -> DataFrame:
        return self.table("block_docs")

    @property
    def receipt_docs(self) -> DataFrame:
        return self.table("receipt_docs")

    @property
    def code_docs(self) -> DataFrame:
        return self.table("code_docs")

    @property
    def rpc_replies(self) -> DataFrame | None:
        return self.table("rpc_replies")

    @property
    def backfill_requests(self) -> DataFrame | None:
        return self.table("backfill_requests")

    def docs(self, kind: str) -> DataFrame:
        return {"block": self.block_docs, "receipt": self.receipt_docs, "code": self.code_docs}[kind]


def text(c: Column) -> Column:
    """Empty text means NULL in both dialects."""
    return F.nullif(c, F.lit(""))


def latest(df: DataFrame, key: str = "object_key", order: str = "landed_at") -> DataFrame:
    """One row per ``key``: the one with the greatest ``order``.

    Rows equal in both columns are copies, so any of them may win a tie.  Spark plans
    ``row_number() = 1`` with a partial group limit before the shuffle, so repeated
    landings inside one input split collapse map-side.
    """
    w = Window.partitionBy(key).orderBy(F.col(order).desc())
    return df.withColumn("__rank", F.row_number().over(w)).where(F.col("__rank") == 1).drop("__rank")


def dialect(body: Column) -> Column:
    return F.when(F.instr(body, "\n") > 0, F.lit("indented")).otherwise(F.lit("compact"))


CORRUPT = "_corrupt_record"
_PARSE_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT}


def _with_corrupt(schema):
    from pyspark.sql import types as T

    return T.StructType([*schema.fields, T.StructField(CORRUPT, T.StringType())])


def block_doc(body: Column, fields=S.SILVER_BLOCK_FIELDS, tx_fields=S.SILVER_TX_FIELDS, uncles=False) -> Column:
    """Parse a block body with a fixed schema; malformed text sets ``_corrupt_record``."""
    return F.from_json(body, _with_corrupt(S.block_schema(fields, tx_fields, uncles)), _PARSE_OPTIONS)


def sound(doc: Column, body: Column) -> Column:
    """The body is valid JSON.

    A body that did not fit the schema is checked again with a full parse, so only
    the rare odd document pays for the second parse.
    """
    return F.when(doc[CORRUPT].isNull(), F.lit(True)).otherwise(parses_as_json(body))


def is_block(doc: Column, body: Column) -> Column:
    """A JSON object with a non-null hash and a well-formed number."""
    keyed = text(doc["hash"]).isNotNull() & F.coalesce(is_quantity(doc["number"]), F.lit(False))
    return F.when(keyed, sound(doc, body)).otherwise(F.lit(False))


def receipt_doc(body: Column, fields=S.SILVER_RECEIPT_FIELDS, logs=True) -> Column:
    """Parse a receipt body with a fixed schema; malformed text sets ``_corrupt_record``."""
    return F.from_json(body, _with_corrupt(S.receipt_schema(fields, logs)), _PARSE_OPTIONS)


def is_receipt(doc: Column, body: Column) -> Column:
    """A JSON object with a non-null transactionHash."""
    keyed = text(doc["transactionHash"]).isNotNull()
    return F.when(keyed, sound(doc, body)).otherwise(F.lit(False))


def landed_again(docs: DataFrame) -> DataFrame | None:
    """Hashes (``key_hash``) of the keys that landed more than once; None if they are too many to send to every task."""
    shared_dir(docs.sparkSession)
    keys = docs.groupBy(F.xxhash64("object_key").alias("key_hash")).agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("key_hash").checkpoint()
    return keys if keys.count() <= REPEATED_KEYS else None


def current(docs: DataFrame, read: Callable[[DataFrame], DataFrame] = lambda landings: landings) -> DataFrame:
    """The rows that ``read`` makes of the landings, one for each, for the latest landing of every key.

    Most keys land once.  Their documents stay in the task that reads them; only those of the other keys are
    shuffled and sorted, after ``read``.
    """
    again = landed_again(docs)
    if again is None:
        return latest(read(docs))
    # Two keys with one hash are only shuffled needlessly.
    repeated = F.xxhash64("object_key") == F.col("key_hash")
    once = docs.join(F.broadcast(again), repeated, "left_anti")
    return read(once).unionByName(latest(read(docs.join(F.broadcast(again), repeated, "left_semi"))))


def parsed_current(docs: DataFrame, parse, accept, extra=()) -> DataFrame:
    """Current documents with ``doc`` parsed and ``ok`` telling whether it is usable.

    Parsing happens before the shuffle on ``object_key`` so only the parsed fields move.
    """
    def read(landings: DataFrame) -> DataFrame:
        staged = landings.select("object_key", "landed_at", "body", parse(F.col("body")).alias("doc"))
        row = F.struct(
            "object_key", "landed_at", "doc", accept(F.col("doc"), F.col("body")).alias("ok"),
            *[c(F.col("body"), F.col("doc")) for c in extra],
        )
        # As the elements of a list, so that a later filter on ``ok`` does not parse every body a second time.
        return staged.select(F.inline(F.array(row)))

    return current(docs, read)


def code_shape(body: Column) -> Column:
    """'object', 'string' or NULL by the first non-blank character of the body."""
    first = F.regexp_extract(body, r"\A\s*(\S)", 1)
    return F.when(first == "{", F.lit("object")).when(first == '"', F.lit("string"))


def code_fields(body: Column, object_key: Column) -> tuple[Column, Column, Column, Column]:
    """(shape, address, code, parses) of a code document in either dialect.

    The object dialect carries ``{"address", "address_code"}``; the indented dialect is a
    bare JSON string whose address only appears in the key.
    """
    shape = code_shape(body)
    obj = F.from_json(body, _with_corrupt(S.CODE_SCHEMA), _PARSE_OPTIONS)
    bare = F.from_json(F.concat(F.lit("["), body, F.lit("]")), "array<string>")
    key_address = F.regexp_extract(object_key, r"address_code_([^/]*)\.json$", 1)
    address = F.when(shape == "object", text(obj["address"])).when(shape == "string", text(key_address))
    code = F.when(shape == "object", text(obj["address_code"])).when(
        shape == "string", text(F.get(bare, 0))
    )
    ok = F.when(shape == "object", sound(obj, body)).when(shape == "string", bare.isNotNull())
    return shape, address, code, F.coalesce(ok, F.lit(False))


def parses_as_json(body: Column) -> Column:
    return F.try_parse_json(body).isNotNull()


def json_kind(body: Column) -> Column:
    """'bad_json', 'null' or 'value' for a body, by a full JSON parse."""
    v = F.try_parse_json(body)
    return F.when(v.isNull(), F.lit("bad_json")).when(F.is_variant_null(v), F.lit("null")).otherwise(F.lit("value"))
