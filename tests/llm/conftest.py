"""Fixtures that build small document DataFrames."""

from collections.abc import Callable, Iterable

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.llm.corpus import CONFLICTING_COLUMN_NAMES, DOCUMENTS_SCHEMA, EDGE_CASE_ROWS


@pytest.fixture
def documents(table) -> Callable[[Iterable[str]], DataFrame]:
    """Return a factory that builds documents from texts, with IDs starting at 0 and a fixed language and source."""
    return lambda texts: table(
        DOCUMENTS_SCHEMA,
        [(doc_id, text, "en", "web") for doc_id, text in enumerate(texts)],
    )


@pytest.fixture
def odd(table) -> DataFrame:
    """Return the edge-case documents, with extra columns whose names collide with the operators' internal columns."""
    return table(DOCUMENTS_SCHEMA, EDGE_CASE_ROWS).withColumns(
        dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("extra"))
    )
