"""Decode the HTML entities remaining in extracted text using native Spark expressions.

Each Python operator in a task needs its own worker process. To avoid an extra one, the page parsing
step also builds an entity lookup table, which Spark applies to the texts selected downstream.
"""

from collections.abc import Iterable
from zlib import crc32

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType

from reelmatch.formats.markup import ENTITY, decode_entities

# Spark map lookups are linear scans, so a page's distinct entities are hash-bucketed into small maps.
ENTITY_TABLE_TYPE = ArrayType(MapType(StringType(), StringType()))
_ENTITIES_PER_MAP = 32


def build_entity_table(texts: Iterable[str]) -> list[dict[str, str]]:
    """Build an `ENTITY_TABLE_TYPE` lookup table mapping each entity in `texts` to its decoded value."""
    entities = dict.fromkeys(
        match[0] for text in texts for match in ENTITY.finditer(text)
    )
    buckets: list[dict[str, str]] = [
        {} for _ in range(len(entities) // _ENTITIES_PER_MAP + 1)
    ]
    for entity in entities:
        buckets[crc32(entity.encode()) % len(buckets)][entity] = decode_entities(entity)
    return buckets


def decode_with_entity_table(text: Column | str, table: Column) -> Column:
    """Decode the entities in `text` once. `table` must come from `build_entity_table` on its source texts."""

    def decode_token(token: Column) -> Column:
        bucket = F.get(
            table, (F.crc32(token.cast("binary")) % F.size(table)).cast("int")
        )
        return F.coalesce(F.try_element_at(bucket, token), token)

    tokens = F.regexp_extract_all(text, F.lit(f"(?i){ENTITY.pattern}|&|[^&]+"), 0)
    return F.array_join(F.transform(tokens, decode_token), "")
