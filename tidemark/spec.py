"""Table registry: which source tables are captured, with which row schema and key.

The registry is a small configuration table (one row per captured table and spec
version).  It is read once on the driver because `from_json` needs a schema at plan
time; its size is bounded by the number of captured tables, never by the data.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import types as T

DEFAULT_SERVER = "dbserver1"

# Column name that PERMISSIVE JSON parsing fills with the record text whenever any
# declared field could not be converted (bad JSON, non-object, wrong JSON type).
CORRUPT_COLUMN = "_corrupt"

# Broker record as a consumer receives it (the Kafka source schema).
TRANSPORT_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
    ]
)

# What a record carries next to its row images, or next to its row fields when it is flat.
# Any JSON type can be read into these, so that only row fields can be of a wrong one.
ENVELOPE_METADATA = {"source": T.VariantType(), "op": T.StringType(), "ts_ms": T.VariantType(), "transaction": T.VariantType()}
FLAT_METADATA = {"__op": T.StringType()} | dict.fromkeys(("__table", "__lsn", "__source_ts_ms", "__deleted"), T.VariantType())

ENVELOPE = "envelope"
FLAT = "flat"


def nullable(schema: T.StructType) -> T.StructType:
    """The same fields, all nullable: JSON parsing never enforces NOT NULL."""
    return T.StructType([T.StructField(f.name, f.dataType, True) for f in schema.fields])


@dataclass(frozen=True)
class TableSpec:
    """One captured source table: its row schema, key columns and wire format."""

    name: str
    row_schema: T.StructType
    keys: tuple[str, ...] = ("id",)
    schema_name: str = "public"
    wire_format: str = ENVELOPE
    subscribed: bool = True
    version: int = 1

    def topic(self, server: str = DEFAULT_SERVER) -> str:
        return f"{server}.{self.schema_name}.{self.name}"

    @property
    def row_fields(self) -> list[str]:
        return [f.name for f in self.row_schema.fields]

    @property
    def text_fields(self) -> list[str]:
        return [f.name for f in self.row_schema.fields if isinstance(f.dataType, T.StringType)]

    @property
    def key_fields(self) -> list[T.StructField]:
        return [f for f in self.row_schema.fields if f.name in self.keys]

    @property
    def record_schema(self) -> T.StructType:
        """Schema of a record's JSON object; text is a VARIANT there, which keeps its JSON type."""
        row = [T.StructField(f.name, T.VariantType() if f.name in self.text_fields else f.dataType) for f in self.row_schema.fields]
        flat = self.wire_format == FLAT
        images = row if flat else [T.StructField(image, T.StructType(row)) for image in ("before", "after")]
        metadata = FLAT_METADATA if flat else ENVELOPE_METADATA
        return T.StructType([T.StructField("payload", T.StructType([*images, *[T.StructField(*m) for m in metadata.items()]]))])

    def keys_only(self) -> "TableSpec":
        """The same table with only its key columns declared.

        Enough to tell whether a record is a change of some key (JSON object, object
        payload, known op, image with an integer key) while parsing as little as possible.
        """
        return replace(self, row_schema=T.StructType(self.key_fields))

    @staticmethod
    def from_ddl(name: str, ddl: str, **kwargs) -> "TableSpec":
        return TableSpec(name=name, row_schema=nullable(T.StructType.fromDDL(ddl)), **kwargs)


class Registry:
    """All captured tables, by name and spec version."""

    def __init__(self, specs: list[TableSpec]):
        self._specs = sorted(specs, key=lambda s: (s.name, s.version))

    @staticmethod
    def from_table(capture_tables: DataFrame) -> "Registry":
        """Build the registry from a capture-tables DataFrame (a small config table)."""
        rows = capture_tables.select(
            "table_name", "schema_name", "key_columns", "row_ddl", "wire_format", "subscribed", "spec_version"
        ).distinct().collect()
        specs = [
            TableSpec.from_ddl(
                r.table_name,
                r.row_ddl,
                keys=tuple(r.key_columns),
                schema_name=r.schema_name,
                wire_format=r.wire_format,
                subscribed=bool(r.subscribed),
                version=int(r.spec_version),
            )
            for r in rows
        ]
        return Registry(specs)

    def spec(self, name: str, version: int | None = None) -> TableSpec:
        """The spec of a table; the given version, or the lowest one when not given."""
        matches = [s for s in self._specs if s.name == name and (version is None or s.version == version)]
        if not matches:
            raise KeyError(f"table {name!r} version {version!r} is not registered")
        return matches[0]

    def latest(self, name: str) -> TableSpec:
        return [s for s in self._specs if s.name == name][-1]

    def tables(self, subscribed_only: bool = False, latest: bool = False) -> list[TableSpec]:
        """One spec per table (its lowest version, or its latest), optionally only subscribed tables."""
        seen: dict[str, TableSpec] = {}
        for s in self._specs:
            if subscribed_only and not s.subscribed:
                continue
            if latest:
                seen[s.name] = s
            else:
                seen.setdefault(s.name, s)
        return list(seen.values())

    def topics(
        self, server: str = DEFAULT_SERVER, subscribed_only: bool = True, latest: bool = False
    ) -> dict[str, TableSpec]:
        """Topic name → spec for each table, derived from the registry rather than configured by hand."""
        return {s.topic(server): s for s in self.tables(subscribed_only, latest)}
