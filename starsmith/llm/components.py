"""Connected components, as the operators on texts use them."""

from starsmith.operators.components import components

__all__ = ["components"]
