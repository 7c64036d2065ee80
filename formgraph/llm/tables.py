"""Small helpers that the corpus jobs share: safe column names, written steps and checked broadcasts."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formgraph.session import run_dir


#: Document ids (with up to about 100 bytes beside each) that are broadcast to find their documents, so that texts
#: stay where they are. More are joined by shuffle.
MAX_BROADCAST_DOCS = 500_000
#: Entries of array columns (up to about 30 bytes each) that are broadcast.
MAX_BROADCAST_ITEMS = 1_000_000


def spare_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder of the shared storage and read it back, so that later steps don't compute it again."""
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Mark ``df`` for broadcast if it has at most ``max_rows`` rows; otherwise leave the join to Spark."""
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def broadcast_if_light(df: DataFrame, column: str) -> DataFrame:
    """Mark ``df`` for broadcast if its array ``column`` has at most ``MAX_BROADCAST_ITEMS`` entries in all rows together."""
    items = df.agg(F.sum(F.size(column) + 1)).first()[0] or 0
    return F.broadcast(df) if items <= MAX_BROADCAST_ITEMS else df


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character as it is."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
