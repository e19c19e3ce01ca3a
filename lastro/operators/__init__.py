"""DataFrame -> DataFrame operators: history (SCD2, insert-if-absent, load marks), quality checks."""
