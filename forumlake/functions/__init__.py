"""Column expressions. All use built-in Spark functions, so they run in generated JVM code."""

from pyspark.sql import Column
from pyspark.sql.functions import col

ColumnOrName = Column | str


def to_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column and pass a Column through, as Spark's built-in functions do."""
    return col(column) if isinstance(column, str) else column
