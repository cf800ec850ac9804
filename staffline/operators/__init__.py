"""History operators: validation, the SCD2 fold, merge steps and keys."""
