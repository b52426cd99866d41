"""Domain-independent DataFrame operators. All handle data skew, even when one key holds most of the rows."""
