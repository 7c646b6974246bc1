"""The three marts over the alert table, and the parameterised requests served from them."""
