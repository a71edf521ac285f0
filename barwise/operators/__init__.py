"""DataFrame operators: cleaning, indicators, aggregations, audits, labels and models."""
