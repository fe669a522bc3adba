"""Column expressions and window helpers shared by the operators."""

from dimflow.functions.copies import repeat_rows
from dimflow.functions.ordering import order_key, last_non_null, sort_columns
from dimflow.functions.neighbors import neighbor

__all__ = ["order_key", "last_non_null", "sort_columns", "neighbor", "repeat_rows"]
