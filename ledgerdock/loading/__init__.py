"""Load landing files into tables: validate each file, write it atomically, and verify the load."""
