"""Helpers for building small test DataFrames. All texts are synthetic."""

import base64
import os
import random
from collections.abc import Hashable, Iterable
from functools import cache
from pathlib import Path

import pyarrow as pa
import tiktoken
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from panelcast.llm.pretokenizer import SPLIT_PATTERN
from panelcast.llm.queries import RANK_FILE

DOCUMENTS_SCHEMA = "doc_id long, text string"
EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>, label int"

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "anchor block cell component_id count data digest document fingerprint id_hash n_copies n_tokens node parent"
    " position rank row score size spans start target token weight"
).split()


def table(spark, rows: list[tuple], schema: str = DOCUMENTS_SCHEMA):
    """Create a DataFrame with up to three partitions, adding ``CONFLICTING_COLUMN_NAMES`` as extra columns."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    arrow_table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    return (
        spark.createDataFrame(arrow_table)
        .coalesce(3)
        .withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("extra")))
    )


def random_text(
    rng: random.Random, n_words: int, syllables: str = "ka lo mi ne su ta ri po ve du"
) -> str:
    parts = syllables.split()
    return " ".join(
        "".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def reference_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict:
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def make_tiktoken_encoding(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@cache
def default_encoding() -> tiktoken.Encoding:
    lines = map(
        bytes.split,
        Path(os.environ["TOKENIZER_DIR"], RANK_FILE).read_bytes().splitlines(),
    )
    return make_tiktoken_encoding(
        {base64.b64decode(token): int(rank) for token, rank in lines}
    )
