"""String formatting expressions for downline reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def indent_name(name: Column | str, level: Column | str, indent: str = "  ") -> Column:
    """Prefix the name with one ``indent`` per level. A null name yields only the indentation."""
    return F.concat_ws("", F.repeat(F.lit(indent), level), name)


def format_path(path: Column, separator: str = "/") -> Column:
    """Format an array as a path such as ``/501/506``. Null elements become empty strings."""
    return F.concat(
        F.lit(separator), F.array_join(path.cast("array<string>"), separator, "")
    )
