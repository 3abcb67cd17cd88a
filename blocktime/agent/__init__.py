"""Ad-hoc questions about the gold tables: SQL generation, validation, execution and result summaries."""
