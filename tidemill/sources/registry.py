"""Schema registry that maps schema IDs to Avro record schemas."""

from __future__ import annotations

import json
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemill.functions.avro import AvroField, RecordSchema
from tidemill.schema import TABLES, Table

REGISTRY_SCHEMA = (
    "schema_id bigint, subject string, schema_version int, schema_json string"
)
_SPARK_TYPES = {"int": "int", "long": "bigint", "double": "double", "string": "string"}


@dataclass(frozen=True)
class SchemaRegistry:
    """`schemas` maps IDs to supported record schemas, and `first_ids` maps each subject to its lowest ID."""

    schemas: dict[int, RecordSchema]
    first_ids: dict[str, int]

    @classmethod
    def from_table(cls, registry_df: DataFrame) -> SchemaRegistry:
        """Load a registry from rows in `REGISTRY_SCHEMA`. Schemas that are not flat records are treated as unknown.

        The registry is copied to every task, so jobs load only what they need with `for_frames` or `for_topics`.
        """
        rows = sorted(registry_df.collect(), key=lambda row: row.schema_id)
        parsed_schemas = {
            row.schema_id: parse_record(row.schema_json)
            for row in rows
            if 0 <= row.schema_id < 2**32
        }
        return cls(
            schemas={
                schema_id: schema
                for schema_id, schema in parsed_schemas.items()
                if schema is not None
            },
            first_ids={row.subject: row.schema_id for row in reversed(rows)},
        )

    @classmethod
    def for_frames(
        cls, registry_df: DataFrame, messages_df: DataFrame, *frame_columns: str
    ) -> SchemaRegistry:
        """Load the schemas referenced by the wire-format headers in the given columns of `messages_df`."""
        headers_df = messages_df.select(
            F.explode(
                F.array(*[F.substring(column, 2, 4) for column in frame_columns])
            ).alias("header")
        )
        schema_ids_df = headers_df.distinct().select(
            F.conv(F.hex("header"), 16, 10).cast("bigint").alias("schema_id")
        )
        return cls.from_table(registry_df.join(schema_ids_df, "schema_id", "semi"))

    @classmethod
    def for_topics(
        cls, registry_df: DataFrame, tables: Iterable[Table] = TABLES
    ) -> SchemaRegistry:
        """Load the key and value schemas registered for the given tables' topics."""
        subjects = [
            f"{table.topic}-{suffix}" for table in tables for suffix in ("key", "value")
        ]
        return cls.from_table(registry_df.where(F.col("subject").isin(subjects)))

    @classmethod
    def for_tables(cls, tables: Iterable[Table] = TABLES) -> SchemaRegistry:
        """Derive schemas from the table definitions. Value fields are nullable, so any row can be encoded."""
        schemas_by_subject = {}
        for table in tables:
            schemas_by_subject[f"{table.topic}-key"] = (AvroField(table.key, "bigint"),)
            schemas_by_subject[f"{table.topic}-value"] = tuple(
                AvroField(field.name, "int" if field.type == "date" else field.type, 0)
                for field in table.fields
            )
        schema_ids = {
            subject: schema_id
            for schema_id, subject in enumerate(schemas_by_subject, 1)
        }
        return cls(
            {
                schema_ids[subject]: schema
                for subject, schema in schemas_by_subject.items()
            },
            schema_ids,
        )

    def fields(self) -> list[tuple[str, str]]:
        """Return the distinct `(name, type)` pairs across all schemas, sorted."""
        return sorted(
            {
                (field.name, field.type)
                for schema in self.schemas.values()
                for field in schema
            }
        )


def parse_record(schema_json: str) -> RecordSchema | None:
    """Parse a flat Avro record schema into its fields, or return None if it is invalid or unsupported."""
    try:
        schema = json.loads(schema_json)
        fields = tuple(
            _parse_field(field["name"], field["type"]) for field in schema["fields"]
        )
        has_unique_names = len({field.name for field in fields}) == len(fields)
        return fields if schema["type"] == "record" and has_unique_names else None
    except (ValueError, KeyError, TypeError):
        return None


def _parse_field(name: str, declared_type: object) -> AvroField:
    union = declared_type if isinstance(declared_type, list) else [declared_type]
    branches = [
        branch["type"] if isinstance(branch, dict) else branch for branch in union
    ]
    null_index = branches.index("null") if isinstance(declared_type, list) else None
    (avro_type,) = (
        branch for index, branch in enumerate(branches) if index != null_index
    )
    return AvroField(name, _SPARK_TYPES[avro_type], null_index)
