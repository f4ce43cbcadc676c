"""Domain-agnostic, skew-resistant DataFrame operators. None sends all of a key's rows to one task."""
