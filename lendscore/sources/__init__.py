"""Reading and writing tables: files, folders and the session catalog."""
