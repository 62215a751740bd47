"""Options for parsing values in match documents."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame

from wicketworks.functions.variants import NULL_TOKENS

_METADATA_KEY = "wicketworks.read_options"


@dataclass(frozen=True)
class ReadOptions:
    """`null_tokens` are the strings to parse as null. The raw table preserves them verbatim.

    `match_id` is a SQL expression over `info.match_type_number` and `info.match_type` that overrides the match
    number, for sources that number each format's matches separately.

    Options are stored as column metadata on file and document DataFrames, so they apply to every transformation.
    """

    null_tokens: Sequence[str] = NULL_TOKENS
    match_id: str | None = None

    def attach(self, df: DataFrame, column: str = "stg_file_name") -> DataFrame:
        return df.withMetadata(column, {_METADATA_KEY: json.dumps(asdict(self))})

    @classmethod
    def of(cls, df: DataFrame) -> ReadOptions:
        """Return the options attached to any column of `df`, or the defaults if there are none."""
        attached = (
            field.metadata[_METADATA_KEY]
            for field in df.schema
            if _METADATA_KEY in field.metadata
        )
        return cls(**json.loads(next(attached, "{}")))
