"""Small helpers for text values and column names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import regexp_replace

WHITE_SPACE = r"\p{IsWhite_Space}"


def strip(text: Column) -> Column:
    """Trim leading and trailing Unicode whitespace, including tabs and non-breaking spaces."""
    return regexp_replace(text, rf"\A{WHITE_SPACE}++|{WHITE_SPACE}++\z", "")


def quoted(name: str) -> str:
    """Quote a column name that comes from the data and may contain dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def escape_glob_path(path: Column | str) -> Column:
    """Escape glob metacharacters so that Spark's readers treat a file path literally."""
    return regexp_replace(path, r"[*?\[\]{}\\]", r"\\$0")
