"""Column-level building blocks: text parsing, dates, hashing and scaling."""
