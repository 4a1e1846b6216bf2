"""Domain-independent DataFrame operators, parameterised by column name."""
