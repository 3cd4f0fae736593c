"""Join per-document results back to the input rows without column name collisions."""

import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from branchwise.llm.workers import sanitised_text
from branchwise.operators.joins import null_safe_join_condition

# Identifies rows even with duplicate or null ids (nulls sort last). Only equal rows share a key.
ROW_KEY = {"doc": f"coalesce(bigint(doc_id), {(1 << 63) - 1})", "version": "hash(text)"}


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the ``ROW_KEY`` columns and the sanitised ``text``."""
    key_columns = (F.expr(expr).alias(name) for name, expr in ROW_KEY.items())
    return docs.select(*key_columns, sanitised_text().alias("text"))


def apply_document_facts(
    docs: DataFrame,
    facts: DataFrame,
    transform: Callable[[DataFrame, Column], DataFrame],
    join_keys: Mapping[str, str] = ROW_KEY,
) -> DataFrame:
    """Left-join ``facts`` to ``docs`` and return ``transform(joined, fact)``.

    ``fact`` is a struct of the document's row in ``facts``, or null if there is no match.
    ``join_keys`` maps the unique key columns of ``facts`` to SQL expressions over ``docs``.
    """
    alias = f"fact_{uuid.uuid4().hex}"
    condition = null_safe_join_condition(
        list(join_keys.values()), [f"{alias}.{column}" for column in join_keys], "facts"
    )
    joined = docs.join(facts.select(F.struct("*").alias(alias)), condition, "left")
    return transform(joined, F.col(alias)).drop(alias)
