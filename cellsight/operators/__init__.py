"""DataFrame -> DataFrame operators, each keyed by series and cell."""
