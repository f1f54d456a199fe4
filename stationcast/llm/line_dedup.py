"""Removal of lines that many documents share, such as menus and licence notices, in built-in functions only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationcast.llm.columns import ascii_lower, ascii_strip, text_or_empty
from stationcast.llm.groups import with_group_totals
from stationcast.llm.tables import deduplicate_by_key, stored, unique_column_name

_KEY_BYTES = 16


def drop_common_lines(
    docs: DataFrame, *, min_chars: int = 20, min_documents: int = 3
) -> DataFrame:
    """Remove common lines from ``text``, and add ``n_lines`` (before) and ``n_dropped``.

    Lines end at a line feed and are compared without the ASCII white space at their ends and with A to Z
    lower-cased. One of at least ``min_chars`` code points that ``min_documents`` or more documents hold stays only
    in the one with the greatest id. A document counts once, however often it holds a line, and keeps or loses all
    its occurrences together.

    A null or empty text is one empty line and stays as it is. A document that loses every line stays, with an
    empty text. A text may be as long as a task can hold a few times over. Null and repeated ids are settled by
    ``one_row_per_id``.
    """
    docs = deduplicate_by_key(docs)
    lines = unique_column_name(docs, "lines")
    dropped = unique_column_name(docs, "dropped")
    losses = _find_lines_to_drop(docs, min_chars, min_documents).toDF("doc_id", dropped)
    marked = docs.join(losses, "doc_id", "left").withColumn(
        lines, F.split(text_or_empty(), "\n")
    )
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), dropped)
    reassembled = F.array_join(
        F.transform(kept, lambda position: F.get(lines, position)), "\n"
    )
    added = {
        "text": F.coalesce(reassembled, "text"),
        "n_lines": F.size(lines).cast("long"),
        "n_dropped": F.coalesce(F.array_size(dropped), F.lit(0)).cast("long"),
    }
    return marked.withColumns(added).drop(lines, dropped)


def _find_lines_to_drop(
    docs: DataFrame, min_chars: int, min_documents: int
) -> DataFrame:
    """Each document that loses lines, with their positions. Only hashes of the lines are shuffled."""
    line = ascii_strip(F.col("line"))
    key = F.substring(F.unhex(F.sha2(ascii_lower(line), 256)), 1, _KEY_BYTES)
    holdings = (
        docs.select(
            "doc_id",
            F.posexplode(F.split(text_or_empty(), "\n")).alias("position", "line"),
        )
        .filter(F.length(line) >= min_chars)
        .groupBy("doc_id", key.alias("key"))
        .agg(F.collect_list("position").alias("positions"))
    )
    common = with_group_totals(
        stored(holdings, "line-keys"),
        "key",
        F.count("*").alias("holders"),
        F.max("doc_id").alias("keeper"),
        spread_by="doc_id",
        having=f"holders >= {min_documents:d}",
    )
    return (
        common.filter("doc_id != keeper")
        .groupBy("doc_id")
        .agg(F.flatten(F.collect_list("positions")))
    )
