"""Parser for review files in `text*stars*product` format, with no header and no quoting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import element_at, size, split, substring_index, when


def parse_reviews(lines: DataFrame) -> DataFrame:
    """Return `line_id`, `text` (first field) and `product` (last field, or null with fewer than three fields)."""
    fields = split("line", r"\*")
    product = when(size(fields) > 2, element_at(fields, -1))
    return lines.select(
        "line_id",
        substring_index("line", "*", 1).alias("text"),
        product.alias("product"),
    )
