"""Domain-neutral DataFrame -> DataFrame operators, composed with ``transform``."""
