"""Reading and writing: declared schemas, strict text formats and tables that are safe to reload."""
