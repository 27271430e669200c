"""Column-level building blocks: text keys, dates and ages, lab classes, statistics."""
