"""Connected components, as the operators for texts use them."""

from linkrank.operators.components import connected_components

__all__ = ["connected_components"]
