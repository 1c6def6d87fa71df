"""Data sources and sinks: named inputs, text files, target tables and temporary storage."""
